import math

import pytest

from quarry.functions.hashing import hash_features, token_hashes
from quarry.operators import sampling


def test_hash_examples(spark):
    texts = ["a b", "a  b", "ab ", "", "a b a b a", "é", "\U0001F600"]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    got = {r["text"]: (r["h"], r["f"]) for r in
           df.select("text", token_hashes("text").alias("h"), hash_features("text", 4).alias("f")).collect()}
    assert got["a b"] == ([-2147483582, -2147483581], [-2147483582.0, -2147483581.0, 0.0, 0.0])
    assert got["a  b"][1] == [-2147483582.0, 2147483647.0, -2147483581.0, 0.0]
    assert got["ab "][1] == [-2147481504.0, 2147483647.0, 0.0, 0.0]
    assert got[""] == ([2147483647], [2147483647.0, 0.0, 0.0, 0.0])
    assert got["a b a b a"][1] == [-2147483582.0, -2147483581.0, -2147483582.0, -2147483581.0]
    assert got["é"][0] == [-2147483446]
    assert got["\U0001F600"][0] == [-2147355167]


def test_random_split_is_disjoint_complete_and_layout_free(spark):
    df = spark.range(0, 20000).withColumnRenamed("id", "key")
    parts = sampling.random_split(df, "key", [0.5, 0.3, 0.2], seed=3)
    sizes = [p.count() for p in parts]
    assert sum(sizes) == 20000
    keys = [set(r["key"] for r in p.collect()) for p in parts]
    assert not (keys[0] & keys[1]) and not (keys[0] & keys[2]) and not (keys[1] & keys[2])
    for size, w in zip(sizes, [0.5, 0.3, 0.2]):
        assert abs(size - w * 20000) <= 4 * math.sqrt(w * (1 - w) * 20000)
    again = sampling.random_split(df.repartition(7), "key", [0.5, 0.3, 0.2], seed=3)
    assert set(r["key"] for r in again[1].collect()) == keys[1]
