"""Byte-pair encoding of many words at once in numpy, and decoding.

Texts are cut into pieces that no token spans; each distinct piece is encoded once
per batch of new pieces.  The symbols of all their words lie in one flat array.
In each round every word merges its pair of lowest rank, wherever it occurs in
the word; ranks come from a binary search over the sorted keys of all pairs.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession, functions as F
from tokenizers import Tokenizer

from quarry.llm.tables import keep

_NONE = np.iinfo(np.int64).max
_MOST_PIECES = 200_000
_CHARS_AT_ONCE = 1_000_000
_IDS_AT_ONCE = 1_000_000
_SPACE = re.compile(r"[\t-\r ]")
# A run of letters before an ASCII character that is none, or else all up to the next ASCII white space.
# (The letter U+0130 is left out: its lower case ends in a mark that joins what follows.)
_PIECE = re.compile(r"[^\W\d_\u0130]+(?=[\t-\r -@\[-`{-~]|$)|[^\t-\r ]+")


class WordBpe:
    """Encoder and decoder for a ``tokenizers`` file whose BPE words carry an end-of-word suffix."""

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        model, special = config["model"], config["added_tokens"]
        if config["decoder"] or config["post_processor"] or model.get("continuing_subword_prefix"):
            raise ValueError("this codec needs a BPE file without decoder, post-processor and subword prefix")
        library = Tokenizer.from_str(tokenizer_json)
        if library.normalizer.normalize_str("Ab") != "ab":
            raise ValueError("this codec needs a tokenizer that lower-cases its words")
        self._normalize, self._split = library.normalizer.normalize_str, library.pre_tokenizer.pre_tokenize_str
        self._suffix = model["end_of_word_suffix"] or ""
        self._vocab = model["vocab"] | {t["content"]: t["id"] for t in special}
        self._names = {number: name for name, number in self._vocab.items()}
        self._special = {t["content"]: t["id"] for t in special}
        self._special_pattern = re.compile("(" + "|".join(map(re.escape, self._special)) + ")") if special else None
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        left, right = (np.array([self._vocab[p[side]] for p in pairs], np.int64) for side in (0, 1))
        merged = np.array([self._vocab[a + b] for a, b in pairs], np.int64)
        self._size = max(self._names) + 1
        order = np.argsort(left * self._size + right)
        self._keys, self._ranks, self._merged = (left * self._size + right)[order], order, merged[order]
        made = np.full(self._size, -1)
        made[merged] = np.arange(len(pairs))
        if (np.maximum(made[left], made[right]) >= np.arange(len(pairs))).any():
            raise ValueError("a merge uses a token that only a later merge makes")
        self._forget()

    def _forget(self) -> None:
        self._pieces: dict[str, int] = {}
        self._ids = np.zeros(0, np.int32)
        self._starts, self._lengths = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def merge(self, symbols: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge the ``symbols`` of all words; ``word`` numbers each symbol's word, in ascending order."""
        done = []
        while len(symbols):
            keys = symbols[:-1] * self._size + symbols[1:]
            at = np.minimum(np.searchsorted(self._keys, keys), len(self._keys) - 1)
            known = (word[:-1] == word[1:]) & (self._keys[at] == keys)
            ranks = np.append(np.where(known, self._ranks[at], _NONE), _NONE)
            first = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            best = np.repeat(np.minimum.reduceat(ranks, first), np.diff(np.append(first, len(symbols))))
            open_ = best < _NONE
            done.append((symbols[~open_], word[~open_]))
            here = np.flatnonzero(open_ & (ranks == best))
            # Of overlapping pairs, as in "aaa", the first, third, ... merge.
            run = np.flatnonzero(np.append(True, np.diff(here) != 1)) if len(here) else here
            nth = np.arange(len(here)) - np.repeat(run, np.diff(np.append(run, len(here))))
            here = here[nth % 2 == 0]
            symbols = symbols.copy()
            symbols[here] = self._merged[at[here]]
            stay = open_.copy()
            stay[here + 1] = False
            symbols, word = symbols[stay], word[stay]
        all_symbols, words = (np.concatenate([d[i] for d in done]) if done else np.zeros(0, np.int64) for i in (0, 1))
        order = np.argsort(words, kind="stable")
        return all_symbols[order], words[order]

    def _learn(self, pieces: list[str]) -> None:
        """Encode new pieces and remember their ids."""
        symbols, word, piece_of_word = [], [], []
        for number, piece in enumerate(pieces):
            if piece.isascii() and piece.isalpha():  # a single word that normalizing only lower-cases
                text = piece.lower()
                symbols.extend(map(self._vocab.__getitem__, text[:-1]))
                symbols.append(self._vocab[text[-1] + self._suffix])
                word.extend([len(piece_of_word)] * len(text))
                piece_of_word.append(number)
                continue
            parts = self._special_pattern.split(piece) if self._special_pattern else [piece]
            for part in parts:
                if part in self._special:
                    symbols.append(self._special[part])
                    word.append(len(piece_of_word))
                    piece_of_word.append(number)
                elif part:
                    for text, _ in self._split(self._normalize(part)):
                        symbols.extend(map(self._vocab.__getitem__, (*text[:-1], text[-1] + self._suffix)))
                        word.extend([len(piece_of_word)] * len(text))
                        piece_of_word.append(number)
        ids, words = self.merge(np.array(symbols, np.int64), np.array(word, np.int64))
        lengths = np.bincount(np.array(piece_of_word, np.int64)[words], minlength=len(pieces)) if len(ids) else np.zeros(len(pieces), np.int64)
        starts = len(self._ids) + np.cumsum(lengths) - lengths
        self._pieces.update(zip(pieces, range(len(self._starts), len(self._starts) + len(pieces))))
        self._ids = np.append(self._ids, ids.astype(np.int32))
        self._starts, self._lengths = np.append(self._starts, starts), np.append(self._lengths, lengths)

    def encode(self, texts: list[str]) -> pa.ListArray:
        """The token ids of each text.  Long texts are read in stretches, so only their ids are held whole."""
        owners: list[int] = []

        def stretches() -> Iterator[str]:
            for number, text in enumerate(texts):
                for stretch in _stretches(text):
                    owners.append(number)
                    yield stretch

        ids, lengths = [np.zeros(0, np.int32)], [np.zeros(0, np.int64)]
        for some in _grouped(stretches()):
            for found, part in zip((ids, lengths), self._encode(some)):
                found.append(part)
        of_text = np.bincount(np.array(owners, np.int64), np.concatenate(lengths), len(texts)).astype(np.int64)
        return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(of_text)), pa.int32()), pa.array(np.concatenate(ids)))

    def _encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all ``texts`` in one array, and how many belong to each."""
        words = list(map(_PIECE.findall, texts))
        if len(self._pieces) > _MOST_PIECES:
            self._forget()
        pieces = list(chain.from_iterable(words))
        if new := set(pieces).difference(self._pieces):
            self._learn(list(new))
        at = np.fromiter(map(self._pieces.__getitem__, pieces), np.int64, len(pieces))
        lengths = self._lengths[at]
        before = np.append(0, np.cumsum(lengths))
        ids = self._ids[np.repeat(self._starts[at] - before[:-1], lengths) + np.arange(before[-1])]
        return ids, np.diff(before[np.append(0, np.cumsum([len(text) for text in words]))])

    def decode(self, ids: np.ndarray) -> str:
        """The text of ``ids``: the names of their tokens, separated by spaces."""
        parts = (ids[start:start + _IDS_AT_ONCE].tolist() for start in range(0, len(ids), _IDS_AT_ONCE))
        return " ".join(" ".join(map(self._names.__getitem__, part)) for part in parts)


def _stretches(text: str) -> Iterator[str]:
    """``text`` in parts of about a million characters, cut before white space, which no piece spans."""
    start = 0
    while len(text) - start > _CHARS_AT_ONCE and (space := _SPACE.search(text, start + _CHARS_AT_ONCE)):
        yield text[start:space.start()]
        start = space.start()
    yield text[start:]


def _grouped(texts: Iterable[str]) -> Iterator[list[str]]:
    """Lists of texts of about a million characters each, however long a single one is."""
    some, chars = [], 0
    for text in texts:
        some.append(text)
        chars += len(text)
        if chars > _CHARS_AT_ONCE:
            yield some
            some, chars = [], 0
    if some:
        yield some


def batches(columns: Iterator[pa.Array]) -> Iterator[list[str]]:
    """The texts of each column (null as empty) in lists of about a million characters."""
    for texts in columns:
        yield from _grouped(text.as_py() or "" for text in texts)


def codec(tokenizer_path: str):
    """A function that gives each Python worker its own :class:`WordBpe` for a tokenizer file."""
    config = SparkSession.active().sparkContext.broadcast(Path(tokenizer_path).read_text(encoding="utf-8"))
    return lambda: keep(f"bpe {tokenizer_path}", lambda: WordBpe(config.value))


def encode(text: Column, tokenizer_path: str) -> Column:
    """Token ids of a text column, without added special tokens; null and empty texts give an empty list."""
    load = codec(tokenizer_path)

    @F.arrow_udf("array<int>")
    def ids(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (load().encode(some) for some in batches(columns))

    return ids(text)


def decode(ids: Column, tokenizer_path: str) -> Column:
    """The text of a column of token ids; null ids give null."""
    load = codec(tokenizer_path)

    @F.arrow_udf("string")
    def text(lists: pa.Array) -> pa.Array:
        return _decoded(load(), lists)

    return text(ids)


def encode_and_decode(text: Column, tokenizer_path: str) -> Column:
    """A struct ``token_ids, decoded`` of a text column, from one pass over each text."""
    load = codec(tokenizer_path)

    @F.arrow_udf("token_ids array<int>, decoded string")
    def both(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for some in batches(columns):
            ids = load().encode(some)
            yield pa.StructArray.from_arrays([ids, _decoded(load(), ids)], ["token_ids", "decoded"])

    return both(text)


def _decoded(bpe: WordBpe, lists: pa.ListArray) -> pa.StringArray:
    return pa.array([bpe.decode(one.values.to_numpy()) if one.is_valid else None for one in lists], pa.string())
