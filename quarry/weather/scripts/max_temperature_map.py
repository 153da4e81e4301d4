"""Mapper program: reads raw weather lines on stdin, writes ``year<TAB>temperature``
for every valid reading. Runs as an external process fed by Spark's script transform."""

import re
import sys

GOOD = set("01459")
WELL_FORMED = re.compile(r"[+-][0-9]{4}")

for raw in sys.stdin:
    line = raw[:-1] if raw.endswith("\n") else raw
    if len(line) < 93:
        continue
    year, temp, quality = line[15:19], line[87:92], line[92]
    if WELL_FORMED.fullmatch(temp) and temp != "+9999" and quality in GOOD and year.isdigit():
        sys.stdout.write(f"{year}\t{int(temp)}\n")
