"""Reducer program: reads ``year<TAB>temperature`` lines grouped and sorted by year
on stdin and writes ``year<TAB>maximum`` once per year."""

import sys

current, best = None, None
for raw in sys.stdin:
    year, temp = raw.rstrip("\n").split("\t")
    value = int(temp)
    if year != current:
        if current is not None:
            sys.stdout.write(f"{current}\t{best}\n")
        current, best = year, value
    elif value > best:
        best = value
if current is not None:
    sys.stdout.write(f"{current}\t{best}\n")
