"""Audit of how filters interact: what each one removes, in every order they can run.

Documents are counted by their failure mask, the set of filters they fail.  Each
part of the corpus then has at most 2^filters counts, which a decision diagram
holds: every level tests one filter, equal subdiagrams are shared, and each node
weighs the documents below it.  Swapping two adjacent levels gives the diagram
of another order; the path on which every filter passes reads off what is left
after each step.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

_SPACE = re.compile(rb"[\x20\x09-\x0D]")
_CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
_SYMBOLS = b"#$%&*|"
_CONTINUATION = bytes(range(0x80, 0xC0))  # the bytes of UTF-8 that begin no character
_PIECE = 1 << 20


def _words(text: bytes) -> tuple[int, int]:
    """Number of words and of different words; long texts are split piece by piece."""
    total, different, start = 0, set(), 0
    while start < len(text):
        space = _SPACE.search(text, start + _PIECE)
        end = space.start() if space else len(text)
        words = text[start:end].split()  # bytes split at ASCII white space only
        total += len(words)
        different.update(words)
        start = end
    return total, len(different)


def text_measures(text: Column) -> Column:
    """``struct(words, different_words, capitals, characters, symbols)`` of each text; all 0 for null.

    Words are runs of anything but ASCII white space, capitals are A to Z, and
    symbols are the characters ``# $ % & * |``.
    """

    @F.arrow_udf("words long, different_words long, capitals long, characters long, symbols long")
    def measures(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        names = ["words", "different_words", "capitals", "characters", "symbols"]
        for part in parts:
            rows = []
            for value in part.cast(pa.binary()):
                data = value.as_py() or b""
                without = [len(data) - len(data.translate(None, some)) for some in (_CAPITALS, _CONTINUATION, _SYMBOLS)]
                rows.append((*_words(data), without[0], len(data) - without[1], without[2]))
            columns = zip(*rows) if rows else [()] * len(names)
            yield pa.StructArray.from_arrays([pa.array(column, pa.int64()) for column in columns], names)

    return measures(text)


def repeats_earlier(rows: DataFrame, name: str, id_col: str = "doc_id", digest_col: str = "digest") -> DataFrame:
    """Add the column ``name``: whether a row with a smaller id has the same digest.

    Rows without an id come last, so they repeat any row of their digest.  The
    join is on digest and id, so a large group of copies does not meet in one task.
    """
    first = rows.groupBy(digest_col).agg(F.min(id_col).alias(id_col)).withColumn(name, F.lit(False))
    return rows.join(first, [digest_col, id_col], "left").withColumn(name, F.coalesce(name, F.lit(True)))


class _Node:
    """A test: where documents go that pass or fail it, and what they weigh together."""

    __slots__ = ("passed", "failed", "weight")

    def __init__(self, passed, failed):
        self.passed, self.failed = passed, failed
        self.weight = tuple(map(sum, zip(passed.weight, failed.weight)))


class _Leaf:
    __slots__ = ("weight",)

    def __init__(self, weight):
        self.weight = weight


class Diagram:
    """Decision diagram over the failure masks of one part; level ``i`` tests ``order[i]``."""

    def __init__(self, weights: dict[int, tuple], filters: int, columns: int):
        """``weights`` maps masks (bit ``i`` set: fails filter ``i``) to ``columns`` totals each."""
        self.order = list(range(filters))
        leaves: dict[tuple, _Leaf] = {}
        nodes = []
        for path in range(1 << filters):  # the first filter is the path's highest bit
            mask = sum(1 << i for i in self.order if path >> (filters - 1 - i) & 1)
            weight = weights.get(mask, (0,) * columns)
            nodes.append(leaves.setdefault(weight, _Leaf(weight)))
        self.levels: list[list[_Node]] = []
        while len(nodes) > 1:
            nodes, level = self._joined(list(zip(nodes[::2], nodes[1::2])))
            self.levels.insert(0, level)
        self.root = nodes[0]

    @staticmethod
    def _joined(pairs: list[tuple]) -> tuple[list[_Node], list[_Node]]:
        """A node for each pair of (passed, failed), and the different ones among them."""
        known: dict[tuple, _Node] = {}
        nodes = []
        for pair in pairs:
            if pair not in known:
                known[pair] = _Node(*pair)
            nodes.append(known[pair])
        return nodes, list(known.values())

    def swap(self, level: int) -> None:
        """Exchange the tests of ``level`` and the one below; all other levels stay as they are."""
        upper = self.levels[level]
        below, self.levels[level + 1] = self._joined(
            [pair for node in upper for pair in ((node.passed.passed, node.failed.passed),
                                                 (node.passed.failed, node.failed.failed))])
        for i, node in enumerate(upper):
            node.passed, node.failed = below[2 * i], below[2 * i + 1]
        self.order[level], self.order[level + 1] = self.order[level + 1], self.order[level]

    def steps(self) -> list[tuple[tuple, tuple]]:
        """What each step keeps and removes, along the path on which every filter passes."""
        found, node = [], self.root
        for _ in self.order:
            found.append((node.passed.weight, node.failed.weight))
            node = node.passed
        return found


def adjacent_swaps(n: int) -> list[int]:
    """The places of the adjacent swaps that lead through all orders of ``n`` things, each once.

    The last thing wanders from one end to the other; each time it arrives, the
    others take one step through their own orders.
    """
    if n < 2:
        return []
    down, up = list(range(n - 2, -1, -1)), list(range(n - 1))
    swaps = list(down)
    for turn, place in enumerate(adjacent_swaps(n - 1)):
        at_front = turn % 2 == 0
        swaps.append(place + 1 if at_front else place)
        swaps += up if at_front else down
    return swaps


def audit_orders(rows: DataFrame, filters: list[str], losses: list[str], part_col: str = "part") -> DataFrame:
    """What each filter does at each step of every order, for each part of ``rows``.

    ``filters`` names boolean columns, true where a row fails the filter;
    ``losses`` names boolean columns whose removed rows are counted apart.  A
    null counts as false.  Returns one row per part, order and step:
    ``part_col, filter_order, step, filter, kept`` (after the step), ``removed``
    (by it), ``redundant`` (failing the filter, but removed before),
    ``unique_fails`` (failing this filter only), ``<loss>_lost`` per loss and
    ``shapley`` (what the filter removes, summed over all orders).  An empty
    table has no parts.  The number of orders grows with the factorial of the
    number of filters.
    """
    mask = sum((F.coalesce(F.col(name), F.lit(False)).cast("int") * (1 << i) for i, name in enumerate(filters)), F.lit(0))
    counts = rows.groupBy(F.col(part_col).alias("part"), mask.alias("mask")).agg(
        F.count("*").alias("n"), *[F.count_if(F.col(name)).alias(f"loss_{i}") for i, name in enumerate(losses)])
    totals = ["n", *[f"loss_{i}" for i in range(len(losses))]]
    swaps = adjacent_swaps(len(filters))
    measures = ["kept", "removed", "redundant", "unique_fails", *[f"lost_{i}" for i in range(len(losses))], "shapley"]

    def audit(masks: pd.DataFrame) -> pd.DataFrame:
        weights = {mask: tuple(row) for mask, row in zip(masks["mask"].tolist(), masks[totals].to_numpy().tolist())}
        diagram = Diagram(weights, len(filters), len(totals))
        runs = [(tuple(diagram.order), diagram.steps())]
        for place in swaps:
            diagram.swap(place)
            runs.append((tuple(diagram.order), diagram.steps()))
        fails, alone, shapley = {}, {}, dict.fromkeys(range(len(filters)), 0)
        for order, steps in runs:
            fails[order[0]], alone[order[-1]] = steps[0][1][0], steps[-1][1][0]
            for of, (_, removed) in zip(order, steps):
                shapley[of] += removed[0]
        found = [("".join(filters[i] for i in order), step, filters[of], kept[0], removed[0], fails[of] - removed[0],
                  alone[of], *removed[1:], shapley[of])
                 for order, steps in runs for step, (of, (kept, removed)) in enumerate(zip(order, steps), 1)]
        result = pd.DataFrame(found, columns=["filter_order", "step", "filter", *measures])
        result.insert(0, "part", masks["part"].iloc[0])
        return result

    part_type = rows.schema[part_col].dataType.simpleString()
    audited = counts.groupBy("part").applyInPandas(
        audit, f"part {part_type}, filter_order string, step int, filter string, " + ", ".join(f"{m} long" for m in measures))
    return audited.select(F.col("part").alias(part_col), "filter_order", "step", "filter", *measures[:4],
                          *[F.col(f"lost_{i}").alias(f"{name}_lost") for i, name in enumerate(losses)], "shapley")
