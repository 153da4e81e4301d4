import datetime
import decimal
import glob
import os

import duckdb


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex()
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, datetime.date):
        return v.isoformat()
    if hasattr(v, "asDict"):
        return norm(v.asDict())
    if isinstance(v, dict):
        return str(sorted((norm(k), norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return str([norm(x) for x in v])
    return v


def sort_key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def rows(df):
    return sorted((tuple(norm(x) for x in r) for r in df.collect()), key=sort_key)


def sql_rows(table_dir, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(f"{table_dir}/*.parquet"):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return sorted((tuple(norm(x) for x in r) for r in con.execute(sql).fetchall()), key=sort_key)


def lines_df(spark, lines, path="test"):
    return spark.createDataFrame([(path, line) for line in lines], "path string, line string")


def reading(usaf="011990", wban="99999", ts="195005150700", temp="+0000", quality="1", length=105):
    """A fixed-width weather line: fields at their positions, the rest filled with '0'."""
    line = list("0" * max(length, 93))
    line[4:10] = usaf
    line[10:15] = wban
    line[15:27] = ts
    line[87:92] = temp
    line[92] = quality
    return "".join(line)[:length]
