"""Language identification by prediction by partial matching (PPM).

For each language a context tree holds how often each byte followed the one,
two and three bytes before it.  A byte costs its code length under the longest
context known to the language; where the context has never seen the byte, the
cost of an escape is added and the next shorter context decides, down to equal
odds for all 256 bytes.  The statistics are frozen after fitting, and the
language under which a text has the shortest code wins.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from quarry.llm.tables import keep

UNDETERMINED = "und"
ORDER = 3
_BYTES_AT_ONCE = 1_000_000
_START = ord("\n")  # stands before the first byte of a text


def _contexts(data: np.ndarray, starts: np.ndarray, order: int) -> list[np.ndarray]:
    """For each byte the one, two, ... bytes before it; a text's first bytes follow line feeds."""
    before, found = data, []
    for _ in range(order):
        before = np.append(before[:1], before[:-1])
        before[starts] = _START
        found.append(before)
    return found


def _joined(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of non-empty texts in one array, and where each text starts."""
    lengths = np.array(list(map(len, texts)), np.int64)
    return np.frombuffer(b"".join(texts), np.uint8), np.cumsum(lengths) - lengths


def _parts(texts: pa.Array):
    """Non-empty texts as UTF-8 in lists of about a million bytes: ``(positions, texts)``."""
    at, some, size = [], [], 0
    for position, text in enumerate(texts):
        if text.is_valid and (data := text.as_py().encode()):
            at.append(position)
            some.append(data)
            size += len(data)
        if size > _BYTES_AT_ONCE:
            yield at, some
            at, some, size = [], [], 0
    if some:
        yield at, some


@dataclass(frozen=True)
class ContextCounts:
    """How often ``byte`` followed ``context`` (big-endian, ``order`` bytes long) in each language."""

    languages: list[str]
    order: np.ndarray
    language: np.ndarray
    context: np.ndarray
    byte: np.ndarray
    n: np.ndarray


class CodeLengths:
    """Exact code lengths of texts under every language's context tree.

    Only what a language has seen takes memory: sorted keys of contexts and the
    bytes after them, with their costs.
    """

    def __init__(self, counts: ContextCounts):
        self.languages = counts.languages
        gram = (counts.context.astype(np.int64) << 8) | counts.byte
        order = np.lexsort((gram, counts.order, counts.language))
        gram, n = gram[order], counts.n[order]
        of = (counts.language.astype(np.int64) * (ORDER + 1) + counts.order)[order]
        ends = np.searchsorted(of, np.arange(len(self.languages) * (ORDER + 1) + 1))
        self._trees = [self._costs(gram[start:end], n[start:end]) for start, end in zip(ends, ends[1:])]

    @staticmethod
    def _costs(gram: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, ...]:
        """Bytes after contexts of one length with their costs, and the contexts with the cost of an escape."""
        contexts, start, kinds = np.unique(gram >> 8, return_index=True, return_counts=True)
        whole = np.log2(np.add.reduceat(n, start) + kinds) if len(n) else np.zeros(0)
        cost = np.repeat(whole, kinds) - np.log2(n)
        return gram, cost.astype(np.float32), contexts, (whole - np.log2(kinds)).astype(np.float32)

    def _gram_bits(self, grams: np.ndarray) -> np.ndarray:
        """The cost of the last byte of each gram after the bytes before it, under each language."""
        found = np.empty((len(self.languages), len(grams)), np.float32)
        for language, bits in enumerate(found):
            bits[:] = 8  # equal odds for all bytes
            for order in range(ORDER + 1):
                known, cost, contexts, escape = self._trees[language * (ORDER + 1) + order]
                if not len(known):
                    continue
                gram = grams & ((1 << 8 * (order + 1)) - 1)
                at = np.minimum(np.searchsorted(contexts, gram >> 8), len(contexts) - 1)
                bits += np.where(contexts[at] == gram >> 8, escape[at], 0)  # a context new to a language costs no escape
                at = np.minimum(np.searchsorted(known, gram), len(known) - 1)
                np.copyto(bits, cost[at], where=known[at] == gram)
        return found

    def bits(self, texts: list[bytes]) -> np.ndarray:
        """Code length in bits of each non-empty text (rows) under each language (columns)."""
        data, starts = _joined(texts)
        gram = data.astype(np.int64)
        for order, before in enumerate(_contexts(data, starts, ORDER), 1):
            gram |= before.astype(np.int64) << 8 * order
        coded = pa.array(gram).dictionary_encode()  # texts repeat few grams many times
        place, bits = coded.indices.to_numpy(), self._gram_bits(coded.dictionary.to_numpy())
        return np.stack([np.add.reduceat(of[place], starts, dtype=np.float64) for of in bits], axis=1)


def fit(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id",
        documents_per_language: int = 2000) -> ContextCounts:
    """Count contexts over a repeatable sample of labelled rows.

    Rows without text or language are left out.  The sample holds about
    ``documents_per_language`` whole documents of each language (all, if it has
    fewer), which bounds the model whatever the size of the table.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang")) \
        .where("text is not null and lang is not null")
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    number = {name: i for i, name in enumerate(languages)}
    if not languages:
        none = np.zeros(0, np.int64)
        return ContextCounts([], none, none, none, none, none)
    share = F.create_map(*[F.lit(x) for name in languages for x in (name, documents_per_language / sizes[name])])
    sample = rows.where(F.pmod(F.xxhash64("id", F.lit("sample")), F.lit(1 << 30)) < share[F.col("lang")] * (1 << 30))

    def count(batches):
        for batch in batches:
            texts, langs = batch.column("text"), batch.column("lang").to_pylist()
            for at, some in _parts(texts):
                data, starts = _joined(some)
                lengths = np.diff(np.append(starts, len(data)))
                language = np.repeat(np.array([number[langs[i]] for i in at], np.int64), lengths)
                context = np.zeros(len(data), np.int64)
                before = [None, *_contexts(data, starts, ORDER)]
                for order in range(ORDER + 1):
                    if order:
                        context = context | (before[order].astype(np.int64) << (8 * (order - 1)))
                    keys, n = np.unique((language << 40) | (context << 8) | data, return_counts=True)
                    yield pa.RecordBatch.from_pydict(
                        {"context_order": pa.array(np.full(len(keys), order, np.int32)), "key": pa.array(keys), "n": pa.array(n)})

    counts = (sample.select("text", "lang").mapInArrow(count, "context_order int, key long, n long")
              .groupBy("context_order", "key").agg(F.sum("n").alias("n")))
    table = counts.toPandas()
    key = table["key"].to_numpy(np.int64)
    return ContextCounts(languages, table["context_order"].to_numpy(np.uint8), (key >> 40).astype(np.uint16),
                         ((key >> 8) & 0xFFFFFF).astype(np.uint32), (key & 255).astype(np.uint8), table["n"].to_numpy(np.int64))


def predict(text: Column, counts: ContextCounts) -> Column:
    """A struct ``lang_pred, score``: the language with the shortest code and its posterior probability.

    Null texts, texts without a letter, and every text of a model that has seen
    no labelled row give ``und`` with score 0.  Of equal codes, the language
    first in order wins.
    """
    model = SparkSession.active().sparkContext.broadcast(counts)
    key = f"languages {uuid.uuid4()}"

    @F.arrow_udf("lang_pred string, score double")
    def language(texts: pa.Array) -> pa.Array:
        names, scores = np.full(len(texts), UNDETERMINED, object), np.zeros(len(texts))
        if model.value.languages:
            lengths = keep(key, lambda: CodeLengths(model.value))
            for at, some in _parts(texts):
                bits = lengths.bits(some)
                odds = np.exp2(bits.min(axis=1, keepdims=True) - bits)
                names[at] = np.array(lengths.languages, object)[bits.argmin(axis=1)]
                scores[at] = 1 / odds.sum(axis=1)
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores)], ["lang_pred", "score"])

    undetermined = F.struct(F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))
    return F.when(F.coalesce(text.rlike(r"\p{L}"), F.lit(False)), language(text)).otherwise(undetermined)
