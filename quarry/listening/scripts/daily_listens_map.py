"""Mapper program: reads ``path<TAB>listen line`` on stdin and writes ``date<TAB>plays<TAB>skips``
for every line whose counts are integers and whose path holds a real date."""

import datetime
import re
import sys

DATED_PATH = re.compile(r"(?:^|/)listens/([0-9]{4}-[0-9]{2}-[0-9]{2})/")
INTEGER = re.compile(r"-?[0-9]+")

sys.stdin.reconfigure(encoding="utf-8", errors="replace", newline="\n")
for raw in sys.stdin:
    path, _, line = raw.removesuffix("\n").partition("\t")
    found, counts = DATED_PATH.search(path), line.split(" ")[1:5]
    if not found or len(counts) < 4 or not all(INTEGER.fullmatch(count) for count in counts):
        continue
    try:
        datetime.date.fromisoformat(found[1])
    except ValueError:
        continue
    _, scrobbles, radio, skip = map(int, counts)
    sys.stdout.write(f"{found[1]}\t{scrobbles + radio}\t{skip}\n")
