import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ["corpus_lines", "count_lines", "address_lines", "record_lines", "point_lines",
          "start_centroids", "labelled_texts", "feed_events", "sentence_pool"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(sf: str = "0.01") -> str:
    return os.path.join(data_root(), f"sf{sf}")


def odd_dir() -> str:
    """The small tables with nulls, repeated rows and repeated keys (skipped where absent)."""
    path = os.path.join(data_root(), "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd-row tables in TEST_DATA_DIR")
    return path


@pytest.fixture(scope="session")
def spark():
    s = (SparkSession.builder.master("local[4]").appName("quarry-tests")
         .config("spark.sql.shuffle.partitions", "8")
         .config("spark.ui.enabled", "false")
         .config("spark.sql.session.timeZone", "UTC")
         .config("spark.sql.adaptive.enabled", "true")
         .config("spark.default.parallelism", "4")
         .getOrCreate())
    s.sparkContext.setLogLevel("ERROR")
    if not (s.conf.get("spark.checkpoint.dir", None) or s.sparkContext.getCheckpointDir()):
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="quarry-tests-"))
    yield s


def duck_for(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


@pytest.fixture(scope="session")
def duck():
    return duck_for(sf_dir("0.01"))


@pytest.fixture(scope="session")
def duck_odd():
    return duck_for(odd_dir())
