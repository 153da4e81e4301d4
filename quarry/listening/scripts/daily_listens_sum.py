"""Combiner and reducer program: reads ``date<TAB>plays<TAB>skips`` lines sorted by date on stdin
and writes one line with the sums of each date."""

import itertools
import sys

rows = (line.split("\t") for line in sys.stdin)
for date, group in itertools.groupby(rows, key=lambda row: row[0]):
    plays = skips = 0
    for _, more_plays, more_skips in group:
        plays += int(more_plays)
        skips += int(more_skips)
    sys.stdout.write(f"{date}\t{plays}\t{skips}\n")
