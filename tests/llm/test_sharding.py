import zlib
from collections import Counter

from quarry.llm import jobs, sharding

SCHEMA = "doc_id long, text string, source string"


def placed(spark, rows, shards, **options):
    return sharding.interleave(spark.createDataFrame(rows, SCHEMA).repartition(3), shards, **options).collect()


def check_slots(rows, shards):
    by_shard = Counter(r["shard"] for r in rows)
    assert all(0 <= shard < shards for shard in by_shard)
    assert max(by_shard.values()) - min(by_shard[i] for i in range(shards)) <= 1
    for shard, n in by_shard.items():
        assert sorted(r["slot"] for r in rows if r["shard"] == shard) == list(range(n))


def test_every_shard_matches_the_mixture(spark):
    sizes = {"hot": 2000, "b": 700, "c": 299, None: 100, "": 41}
    rows = [(i * 7 + len(str(source)), f"text {i}", source) for source, n in sizes.items() for i in range(n)]
    got = placed(spark, rows, 10)
    assert Counter((r["doc_id"], r["text"], r["source"]) for r in got) == Counter(rows)
    check_slots(got, 10)
    for source, n in sizes.items():
        for shard in range(10):
            assert abs(sum(r["source"] == source and r["shard"] == shard for r in got) - n / 10) <= len(sizes)


def test_line_is_sorted_by_fractional_rank(spark):
    sizes = {"x": 60, "y": 30, "z": 10}
    rows = [(i, "", source) for source, n in sizes.items() for i in range(n)]
    line = sorted(placed(spark, rows, 7), key=lambda r: (r["shard"], r["slot"]))
    seen = Counter()
    for i, r in enumerate(line):
        seen[r["source"]] += 1
        assert all(abs(seen[source] - (i + 1) * n / 100) <= 2 for source, n in sizes.items())


def test_many_single_row_sources_are_spread(spark):
    got = placed(spark, [(i, "t", f"s{i}") for i in range(1000)], 8)
    check_slots(got, 8)


def test_reruns_agree_and_seeds_differ(spark):
    rows = [(i, None, "s") for i in range(500)]
    first, again, other = ({r["doc_id"]: (r["shard"], r["slot"]) for r in placed(spark, rows, 4, seed=seed)} for seed in (1, 1, 2))
    assert first == again != other


def test_repeated_rows_few_rows_and_clashing_names(spark):
    rows = [(1, "x", "s", 9, 9)] * 5 + [(None, None, None, 9, 9)]
    docs = spark.createDataFrame(rows, SCHEMA + ", shard int, row int")
    got = sharding.interleave(docs, 40)
    assert got.columns == ["doc_id", "text", "source", "row", "shard", "slot"]
    got = got.collect()
    assert len({r["shard"] for r in got}) == 6 and {r["slot"] for r in got} == {0} and {r["row"] for r in got} == {9}


def test_job_reads_back_what_was_written(spark, tmp_path):
    rows = [(i, None if i % 50 == 0 else "é" * (i % 40), f"s{i % 3}") for i in range(2000)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    got = jobs.document_shards(spark, str(tmp_path)).collect()
    check_slots(got, 40)
    assert {(r["doc_id"], r["size"], r["text_crc32"]) for r in got} == {
        (i, len((text or "").encode()) + 16, zlib.crc32((text or "").encode())) for i, text, _ in rows}
    assert {(r["law"], r["grown_shard"]) for r in got} == {("rows", None)}


def test_no_documents(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    assert jobs.document_shards(spark, str(tmp_path)).collect() == []
