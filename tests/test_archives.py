"""Archives of text files: order of lines, codecs of archives and members, and damage."""

import bz2
import gzip
import io
import tarfile

import pytest

from quarry.sources import archives


def store(path, members, mode="w:bz2"):
    with tarfile.open(path, mode) as tar:
        for name, data in members:
            info = tarfile.TarInfo(name)
            info.size = len(data)
            tar.addfile(info, io.BytesIO(data))


def work_list(spark, folder, *names):
    return spark.createDataFrame([(name, f"file://{folder}/{name}") for name in names], "archive string, location string")


@pytest.mark.parametrize("cut", [30, -30])
def test_a_damaged_archive_stops_the_load_and_leaves_no_file(spark, tmp_path, cut):
    store(tmp_path / "whole.tar.bz2", [("a.txt", bytes(range(256)) * 4000)])
    (tmp_path / "cut.tar.bz2").write_bytes((tmp_path / "whole.tar.bz2").read_bytes()[:cut])
    with pytest.raises(Exception, match="DamagedFile"):
        archives.ingest_archives(work_list(spark, tmp_path, "cut.tar.bz2"), f"file://{tmp_path}/out")
    assert not list((tmp_path / "out").glob("*.gz"))


def test_an_empty_work_list(spark, tmp_path):
    assert archives.ingest_archives(work_list(spark, tmp_path, "x").limit(0), f"file://{tmp_path}/out").isEmpty()
