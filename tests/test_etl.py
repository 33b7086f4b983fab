import pytest
from pyspark.sql import functions as F

from quarry.operators import address as addr
from quarry.operators import routing
from quarry.plans import etl
from tests.compare import assert_same_rows
from tests.conftest import odd_dir, sf_dir

CASES = [
    (etl.address_flags, etl.ADDRESS_FLAGS_SQL),
    (etl.address_fields, etl.ADDRESS_FIELDS_SQL),
    (etl.address_flag_summary, etl.ADDRESS_FLAG_SUMMARY_SQL),
    (etl.address_state_counts, etl.ADDRESS_STATE_COUNTS_SQL),
    (etl.route_by_label, etl.ROUTE_BY_LABEL_SQL),
    (etl.route_rejects, etl.ROUTE_REJECTS_SQL),
    (etl.route_summary, etl.ROUTE_SUMMARY_SQL),
    (etl.typed_point_scan, etl.TYPED_POINT_SCAN_SQL),
]


@pytest.mark.parametrize("plan,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_sf001(spark, duck, plan, sql):
    assert_same_rows(plan(spark, sf_dir("0.01")), duck, sql)


@pytest.mark.parametrize("plan,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, duck_odd, plan, sql):
    assert_same_rows(plan(spark, odd_dir()), duck_odd, sql)


# Addresses made up for the test; valid and broken endings.
ADDRESSES = [
    ("12 Elm St Dover DE 19901", True), ("9 Oak Ave Reno nv 89501-1234", True),
    ("  4 Pine Rd ZZ 00000\t", True), ("DE 19901", False), ("12 Elm St DE 1990", False),
    ("12 Elm St DE  19901", False), ("12 Elm St DEL 19901", False), ("12 Elm St DE 19901-12", False),
    ("", False), ("　 1 A St XY 12345 \r", True), ("1 A St XY １2345", False),
    (" XY 12345", False), ("a\nb XY 12345", True),
]


def test_address_examples(spark):
    df = spark.createDataFrame([(i, a) for i, (a, _) in enumerate(ADDRESSES)], "line_id long, line string")
    got = {r["line"]: r["valid"] for r in addr.address_flags(df).collect()}
    assert got == dict(ADDRESSES)
    f = addr.with_address_fields(spark.createDataFrame([(" 4 Pine Rd ZZ 00000-0042\t",)], "line string")).first()
    assert (f["place"], f["state"], f["zip"], f["zip_ext"]) == ("4 Pine Rd", "ZZ", "00000", "0042")


# Labelled records made up for the test.
RECORDS = [
    ("1 1:0.50 2:7", "1", "0.50", "7"), ("0 1:-3 2:4e1 3:9", "0", "-3", "4e1"),
    ("1 9:a 4:b", "1", "a", "b"), ("1 1:2:3 2:4", "1", "2", "4"), ("1 1: 2:", "1", "", ""),
    ("+1 1:1 2:2", "dropped", None, None), ("1.0 1:1 2:2", "dropped", None, None),
    (" 1 1:1 2:2", "dropped", None, None), ("1 1:5", "rejected", None, None),
    ("0  1:1 2:2", "rejected", None, None), ("1", "rejected", None, None), ("", "dropped", None, None),
    ("1 1:1\t2:2", "rejected", None, None),
]


def test_routing_examples(spark):
    df = spark.createDataFrame([(i, r[0]) for i, r in enumerate(RECORDS)], "line_id long, line string")
    got = {r["line"]: r for r in routing.parse_records(df).collect()}
    for line, route, x, y in RECORDS:
        assert got[line]["route"] == route, line
        if route in ("1", "0"):
            assert (got[line]["x"], got[line]["y"]) == (x, y), line


def test_routing_partitions_all_rows(spark):
    folder = sf_dir("0.01")
    total = spark.read.parquet(f"{folder}/record_lines.parquet").count()
    s = etl.route_summary(spark, folder).agg(*[F.sum(c) for c in ("ones", "zeros", "dropped", "rejected")]).first()
    assert sum(s) == total


def test_typed_scan_examples(spark):
    lines = ["1.5\t2", "x\t3", "4", "5\t6\t7", "1.5 2", "", " 4e1 \t-1.50", "1.5d\t0x10", "\t"]
    df = spark.createDataFrame([(i, l) for i, l in enumerate(lines)], "point_id long, line string")
    got = {r["point_id"]: (r["x"], r["y"]) for r in etl.scan_points(df).collect()}
    assert [got[i] for i in range(len(lines))] == [
        (1.5, 2.0), (None, 3.0), (4.0, None), (5.0, 6.0), (None, None), (None, None), (40.0, -1.5),
        (None, None), (None, None)]


def test_null_lines_are_kept_and_classified(spark):
    from quarry.operators.wordcount import merge_partial_counts, partial_count_rejects
    df = spark.createDataFrame([(1, None), (2, "1 1:2 2:3")], "line_id long, line string")
    assert {r["line_id"]: r["valid"] for r in addr.address_flags(df).collect()} == {1: False, 2: False}
    assert {r["line_id"]: r["route"] for r in routing.parse_records(df).collect()} == {1: "dropped", 2: "1"}
    shards = spark.createDataFrame([("s", None), ("s", "a\t1")], "shard string, line string")
    assert [tuple(r) for r in partial_count_rejects(shards).collect()] == [("s", None)]
    assert [tuple(r) for r in merge_partial_counts(shards).collect()] == [("a", 1)]
