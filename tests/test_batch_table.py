"""Loading batches again, in any order and after a crash, never doubles or loses rows."""

import pytest

from quarry.plans import etl
from quarry.session import new_work_dir
from quarry.sources.tables import ADDRESS_LINES
from tests.compare import assert_same_rows
from tests.conftest import odd_dir, sf_dir

A = [(1, "a.txt", "1 Elm St Springfield IL 62704"), (2, "a.txt", "2 Oak Ave Salem or 97301-1234 "), (3, "a.txt", "no address")]
B = [(4, "b.txt", "3 Pine Rd Austin TX 73301"), (4, "b.txt", "3 Pine Rd Austin TX 73301")]


def load(spark, path, rows):
    etl.load_addresses(spark.createDataFrame(rows, ADDRESS_LINES), path)


def ids(spark, path):
    return sorted(r["line_id"] for r in etl.loaded_addresses(spark, path).collect())


def test_matches_sql(spark, duck):
    assert_same_rows(etl.address_table_load(spark, sf_dir("0.01")), duck, etl.ADDRESS_TABLE_LOAD_SQL)


def test_matches_sql_on_odd_rows(spark, duck_odd):
    assert_same_rows(etl.address_table_load(spark, odd_dir()), duck_odd, etl.ADDRESS_TABLE_LOAD_SQL)


def test_order_and_repeats_change_nothing(spark):
    paths = [new_work_dir(spark, "addresses") for _ in range(3)]
    for path, loads in zip(paths, ([A + B], [B, A, B], [A, A, B])):
        for rows in loads:
            load(spark, path, rows)
        assert ids(spark, path) == [1, 2, 4]
        assert [tuple(r) for r in etl.invalid_addresses(spark, path).collect()] == [(3, "a.txt", "no address")]
    row = etl.loaded_addresses(spark, paths[0]).where("line_id = 2").first()
    assert tuple(row) == ("OR", "97301", "1234", "2 Oak Ave Salem", 2, "a.txt")


def test_a_batch_that_shrinks_keeps_only_its_new_lines(spark):
    path = new_work_dir(spark, "addresses")
    load(spark, path, A + B)
    load(spark, path, A[1:2])
    assert ids(spark, path) == [2, 4]
    load(spark, path, A[2:])
    assert ids(spark, path) == [4]


def test_a_load_that_dies_before_it_is_published_changes_nothing(spark, monkeypatch):
    path = new_work_dir(spark, "addresses")
    load(spark, path, A)
    with monkeypatch.context() as patch:
        patch.setattr("quarry.sources.batch_table.TablePublisher.publish", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            load(spark, path, A[:1] + B)
    assert ids(spark, path) == [1, 2]
    load(spark, path, A[:1] + B)
    assert ids(spark, path) == [1, 4]
