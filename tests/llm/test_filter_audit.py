import random
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from quarry.llm import filter_audit, jobs

SCHEMA = "part string, A boolean, B boolean, C boolean, good boolean"


def replayed(rows, filters, order):
    """Apply the filters one after the other: what each step keeps and removes."""
    steps = []
    for name in order:
        removed = [r for r in rows if r[1][name]]
        rows = [r for r in rows if not r[1][name]]
        steps.append((len(rows), len(removed), sum(r[2] for r in removed)))
    return steps


def test_equals_filtering_in_every_order(spark):
    pick = random.Random(5)
    rows = [(pick.choice(["x", "y", "", None]), *[pick.random() < share for share in (0.5, 0.3, 0.1, 0.5)]) for _ in range(300)]
    rows += [("hot", True, None, False, None)] * 200
    got = {}
    for r in filter_audit.audit_orders(spark.createDataFrame(rows, SCHEMA), ["A", "B", "C"], ["good"]).collect():
        got[r["part"], r["filter_order"], r["step"]] = r
    assert len(got) == 5 * 6 * 3
    for part in ("x", "y", "", None, "hot"):
        mine = [(r[0], dict(zip("ABC", map(bool, r[1:4]))), bool(r[4])) for r in rows if r[0] == part]
        runs = {"".join(order): replayed(mine, "ABC", order) for order in permutations("ABC")}
        for order, steps in runs.items():
            for step, (name, (kept, removed, good)) in enumerate(zip(order, steps), 1):
                r = got[part, order, step]
                assert (r["filter"], r["kept"], r["removed"], r["good_lost"]) == (name, kept, removed, good)
                assert r["redundant"] == sum(m[1][name] for m in mine) - removed
                assert r["unique_fails"] == sum(m[1][name] and sum(m[1].values()) == 1 for m in mine)
                assert r["shapley"] == sum(s[o.index(name)][1] for o, s in runs.items())


@pytest.mark.parametrize("n", range(1, 7))
def test_swaps_reach_every_order_once(n):
    order = list(range(n))
    seen = [tuple(order)]
    for place in filter_audit.adjacent_swaps(n):
        order[place], order[place + 1] = order[place + 1], order[place]
        seen.append(tuple(order))
    assert sorted(seen) == sorted(permutations(range(n)))


def test_equal_subdiagrams_are_shared_after_swaps():
    # Only the first filter matters here, so the other two levels need one node per outcome.
    diagram = filter_audit.Diagram({mask: (mask & 1,) for mask in range(8)}, 3, 1)
    assert [len(level) for level in diagram.levels] == [1, 2, 2]
    diagram.swap(0), diagram.swap(1)
    assert diagram.order == [1, 2, 0] and [len(level) for level in diagram.levels] == [1, 1, 1]


def test_text_measures(spark):
    long_text = "Wort wort eins \t" * 150_000
    texts = [None, "", " \n\t", "a b a\x0bC", "né É#1 日本\x1cx |", long_text]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, text string")
    got = [tuple(r["m"]) for r in rows.select("id", filter_audit.text_measures(F.col("text")).alias("m")).orderBy("id").collect()]
    assert got[:5] == [(0, 0, 0, 0, 0), (0, 0, 0, 0, 0), (0, 0, 0, 3, 0), (4, 3, 1, 7, 0), (4, 4, 0, 13, 2)]
    assert got[5] == (300_000, 2, 150_000, len(long_text), 0)


def test_only_smaller_ids_make_a_copy(spark):
    rows = [(3, "x"), (1, "x"), (1, "x"), (2, "y"), (None, "y"), (None, "z")] + [(i, "hot") for i in range(10, 60)]
    got = filter_audit.repeats_earlier(spark.createDataFrame(rows, "doc_id long, digest string"), "copy").collect()
    assert len(got) == len(rows)
    assert sorted(r["doc_id"] for r in got if not r["copy"]) == [1, 1, 2, 10]


def write_tables(spark, folder, docs, labels):
    spark.createDataFrame(docs, "doc_id long, text string, source string").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")


def test_job_counts_each_filter(spark, tmp_path):
    good = " ".join(f"word{i}" for i in range(50))
    docs = [(1, good, "s"), (2, good, "s"), (3, good + " #", "s"), (4, good.replace("word", "WORD"), "s"),
            (5, "few", "s"), (6, "a b " * 30, "s"), (7, None, None), (8, good, "")]
    write_tables(spark, str(tmp_path), docs, [(2, 1, 1), (3, 0, None), (5, 1, 0), (7, None, 1)])
    rows = jobs.filter_interactions(spark, str(tmp_path)).collect()
    assert len(rows) == 2 * 120 * 5
    got = {(r["part"], r["step"]): r for r in rows if r["filter_order"] == "ABCDE"}
    assert [got["s", step]["removed"] for step in range(1, 6)] == [1, 1, 1, 1, 1]
    assert [got["s", step]["good_lost"] for step in range(1, 6)] == [1, 0, 0, 0, 1]
    assert [got["", step]["removed"] for step in range(1, 6)] == [1, 0, 0, 0, 1]
    assert got["", 1]["toxic_lost"] == 1 and got["", 5]["kept"] == 0


def test_job_without_documents(spark, tmp_path):
    write_tables(spark, str(tmp_path), [], [])
    assert jobs.filter_interactions(spark, str(tmp_path)).collect() == []
