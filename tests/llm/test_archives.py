import os

import pytest

from quarry.llm import warc


@pytest.fixture
def archive(spark, tmp_path):
    """One file of 40 records, with the offset and length of each."""
    pages = spark.createDataFrame([(n, "u", os.urandom(200).hex()) for n in range(40)], "page_id long, url string, html string").coalesce(1)
    files = warc.write_archives(pages, str(tmp_path))
    places = sorted((r["offset"], r["length"]) for r in warc.read_archives(files).collect())
    return files, files.first()["file"], places


def lost(files, split):
    return [(r["start"], r["stop"]) for r in warc.lost_ranges(warc.read_archives(files, split), files).collect()]


@pytest.mark.parametrize("split", [100, 64 << 20])
def test_damaged_records_are_listed(archive, split):
    files, path, places = archive
    assert lost(files, split) == []
    (third, length), (last, _) = places[3], places[-1]
    with open(path, "r+b") as file:
        file.seek(third + length // 2)
        file.write(b"\0" * 20)
        file.truncate(os.path.getsize(path) - 20)
    assert sorted(lost(files, split)) == [(third, third + length), (last, files.first()["bytes"])]
    with pytest.raises(ValueError, match="damaged from byte"):
        warc.page_payloads(warc.read_archives(files, split), files)


def test_damaged_gzip_header(archive):
    files, path, places = archive
    with open(path, "r+b") as file:
        file.write(b"\0")
    assert lost(files, 100) == [(0, places[1][0])]


def test_no_pages(spark, tmp_path):
    files = warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), str(tmp_path))
    assert warc.page_payloads(warc.read_archives(files), files).count() == 0
