import pytest

from quarry.__main__ import main, resolve
from tests.conftest import sf_dir


def test_cli_writes_a_job_result(spark, tmp_path):
    out = str(tmp_path / "top")
    assert main(["wordcount.top_words", sf_dir("0.001"), "--output", out]) == 0
    rows = spark.read.parquet(out).orderBy("rank").collect()
    assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1)) and 0 < len(rows) <= 20


def test_cli_rejects_unknown_jobs():
    with pytest.raises(SystemExit):
        resolve("wordcount")
    with pytest.raises(SystemExit):
        resolve("wordcount.no_such_job")
