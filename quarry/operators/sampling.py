"""Repeatable Bernoulli sampling and random splits keyed by a row id.

Each row gets ``u = first 8 hex digits of md5("<salt>:<seed>:<key>") / 2^32``,
a uniform draw that depends only on the key, the seed and a salt, never on
partitioning or row order.  Sampling and splitting use different salts, so
rows kept by a sample are not biased towards either side of a split.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLE_SALT = "sample"
SPLIT_SALT = "split"


def uniform(key: str, seed: int, salt: str) -> Column:
    """Deterministic uniform draw in [0, 1) for each row's ``key``."""
    digest = F.md5(F.concat_ws(":", F.lit(salt), F.lit(str(seed)), F.col(key).cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") / float(2 ** 32)


def bernoulli_sample(df: DataFrame, key: str, fraction: float, seed: int, salt: str = SAMPLE_SALT) -> DataFrame:
    """Keep each row independently with probability ``fraction``."""
    return df.where(uniform(key, seed, salt) < fraction)


def split_label(key: str, weights: Sequence[float], seed: int, names: Sequence[str],
                salt: str = SPLIT_SALT) -> Column:
    """Name of the part each row falls in, by cumulative normalised weights."""
    total = float(sum(weights))
    u = uniform(key, seed, salt)
    expr = None
    acc = 0.0
    for w, name in zip(weights[:-1], names[:-1]):
        acc += w / total
        expr = F.when(u < acc, name) if expr is None else expr.when(u < acc, name)
    return F.lit(names[-1]) if expr is None else expr.otherwise(names[-1])


def random_split(df: DataFrame, key: str, weights: Sequence[float], seed: int,
                 salt: str = SPLIT_SALT) -> list[DataFrame]:
    """Disjoint, complete parts of ``df`` with the given weights."""
    names = [str(i) for i in range(len(weights))]
    labelled = df.withColumn("_part", split_label(key, weights, seed, names, salt))
    return [labelled.where(F.col("_part") == n).drop("_part") for n in names]
