import random
import re

import pytest
import xxhash
from pyspark.sql import functions as F

from quarry.llm import components, simhash


def brute_force_fingerprint(text, width=3):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m.group().lower(), text))
    shingles = [" ".join(words[i:i + width]) for i in range(max(1, len(words) - width + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("at_once", [1, 7, 1 << 19])
def test_fingerprints_do_not_depend_on_how_texts_are_cut(monkeypatch, at_once):
    monkeypatch.setattr(simhash, "_BYTES_AT_ONCE", at_once)
    for text in ("", " ", "a", "A b", "a b c", " a\tB  c d\n", "x" * 50 + " y", "É é\x1cz a\xa0b c d", "one two three four " * 20):
        assert simhash.fingerprint_of(text) == brute_force_fingerprint(text), text


def groups(links, values):
    root = {v: v for v in values}

    def find(v):
        while root[v] != v:
            v = root[v]
        return v

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {v: find(v) for v in values}


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_links_connect_what_all_pairs_connect(spark, distance):
    pick, values = random.Random(distance), {0, 2**63 - 1, -2**63, -1}
    for _ in range(15):
        value = pick.getrandbits(64)
        for _ in range(12):  # chains of small steps, and many values that share a segment
            values.add(value - (1 << 64 if value >> 63 else 0))
            for bit in pick.sample(range(pick.choice([32, 64])), pick.randint(1, 4)):
                value ^= 1 << bit
    apart = {(a, b): ((a ^ b) & (1 << 64) - 1).bit_count() for a in values for b in values if a < b}
    wanted = groups([pair for pair, bits in apart.items() if bits <= distance], values)
    table = spark.createDataFrame([(v,) for v in values], "value long")
    for crowded in (0, 3, simhash.CROWDED):
        links = [tuple(r) for r in simhash.linked_fingerprints(table, distance, crowded).collect()]
        assert all(apart[link] <= distance for link in links)
        assert groups(links, values) == wanted


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(n, n + 1) for n in range(1, 40)] + [(100, 101)], "a long, b long")
    assert {tuple(r) for r in components.components(links).collect()} == {*((n, 1) for n in range(1, 41)), (100, 100), (101, 100)}


def test_matches_are_not_broadcast(spark):
    """Each fingerprint has 33 lookups; a table of them that looks small can fill the driver's memory."""
    values = spark.range(100).select(F.xxhash64("id").alias("value"))
    plan = simhash.linked_fingerprints(values)._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"BroadcastHashJoin \[key#\d+L\], \[key#\d+L\], Inner", plan)
    assert re.search(r"SortMergeJoin.* \[key#\d+L\], \[key#\d+L\], Inner", plan)


def test_the_list_of_rows_that_stay_is_not_broadcast(spark):
    """It has one row for each group, so it grows with the documents."""
    docs = spark.createDataFrame([(1, "a b c d"), (2, "a b c d"), (3, "e f g h")], "doc_id long, text string")
    left = simhash.drop_near_duplicates(docs)
    assert re.search(r"SortMergeJoin.* LeftSemi", left._jdf.queryExecution().executedPlan().toString())
    assert sorted(r.doc_id for r in left.collect()) == [1, 3]
