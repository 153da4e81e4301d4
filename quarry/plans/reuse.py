"""Saving results safely and reusing saved stages.

Whether a path exists is read through Hadoop's FileSystem of the session, so the same
code works on HDFS, object stores and local folders.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import cut_lineage

SUCCESS_MARKER, MANIFEST = "_SUCCESS", "_inputs"


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    # The input files of a DataFrame are URIs, in which some characters are escaped.
    is_uri = re.match(r"[a-zA-Z][a-zA-Z0-9+.-]*:", path) and " " not in path
    hpath = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(path) if is_uri else path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def save(df: DataFrame, path: str, fmt: str = "parquet", overwrite: bool = False) -> None:
    """Write ``df`` to ``path``; an existing target is replaced only when ``overwrite`` is set.

    Without it the write fails before touching anything, so earlier output
    stays exactly as it was.
    """
    df.write.mode("overwrite" if overwrite else "errorifexists").format(fmt).save(path)


def list_inputs(spark: SparkSession, inputs: list[str]) -> DataFrame:
    """``path``, ``length`` and ``modificationTime`` of all files in the given files and folders.

    Spark lists the folders; no file is opened.
    """
    paths = [unquote(path) if re.match(r"[a-zA-Z][a-zA-Z0-9+.-]*:", path) else path for path in inputs]
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
    return files.select("path", "length", "modificationTime")


def reuse_or_build(spark: SparkSession, path: str, inputs: list[str], build: Callable[[], DataFrame], fmt: str = "parquet") -> DataFrame:
    """Return the table saved at ``path`` if the files in ``inputs`` are those it was built from.

    Otherwise run ``build`` and save its result, then the list of input files with their
    sizes and times, which marks the result as complete. A file that was added, changed
    or removed since then, also during the build, leads to a new build.
    """
    manifest = f"{path}/{MANIFEST}"
    # Listed before the build, and kept small: one row for each file.
    current = cut_lineage(list_inputs(spark, inputs))
    if path_exists(spark, f"{manifest}/{SUCCESS_MARKER}"):
        known = spark.read.parquet(manifest).withColumn("known", F.lit(True))
        same = current.withColumn("present", F.lit(True)).join(known, current.columns, "full_outer")
        if same.where("known is null or present is null").isEmpty():
            return spark.read.format(fmt).load(path)
    build().write.mode("overwrite").format(fmt).save(path)
    current.write.parquet(manifest)
    return spark.read.format(fmt).load(path)
