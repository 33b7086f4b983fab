"""Toxicity scores from a learned lexicon, matched despite misspellings.

The lexicon holds words and word beginnings that labelled toxic texts use much
more often than clean ones.  Its trie is intersected with Levenshtein automata,
so one walk over a word finds every term within one edit.  A match counts by
its context: quoted speech, or speech that its sentence reports, takes away most of its weight.
The matches of a text are weighed against the number its length makes likely,
in the whole text and in each stretch of a long one.
"""

from __future__ import annotations

import math
import re
import uuid
from bisect import bisect
from collections import Counter, defaultdict
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from quarry.llm.tables import in_sample, keep, label_sizes

WORD = re.compile(r"[^\W_]+")
QUOTED = 0.1  # what a match in quoted or reported speech keeps of its weight
WINDOW_CHARS = 60
STRETCH_WORDS = 500  # a passage of up to half as many words lies whole in one stretch
TEXTS_PER_LABEL = 3000
SAMPLE = "lexicon"  # the name under which texts are drawn
_STEM_LENGTHS = range(4, 11)
_SHORTEST_MISSPELLED = 5
_MOST_WORDS = 400_000
_CHARS_AT_ONCE = 1_000_000
_CLOSED_BY = dict(zip("\"“„«‹‘", "\"”“»›’"))
_MARK = re.compile(r"[\"“”„«»‹›‘’]|\n\s*\n")  # quotation marks and the ends of paragraphs
# Words that introduce what somebody else said, in English, German, French and Spanish.
_REPORTING = re.compile(r"\b(?:said|says|wrote|writes|quoted?|quotes|called|sagte|schrieb|zitat|zitiert|nannte"
                        r"|dit|écrit|citation|cité|appelé|dijo|escribió|cita|citó|llamó)\b", re.IGNORECASE)


_SENTENCE_END = re.compile(r".*(?:[.!?…][\"”“»«›’)]*\s|[。！？\n])", re.DOTALL)


@dataclass(frozen=True)
class Use:
    """How often toxic texts that use a term use it per word, and how much rarer it is in clean texts (log of the ratio)."""

    rate: float
    log_ratio: float


@dataclass(frozen=True)
class Term:
    """A whole word, or the ``stem`` of words, with its use when spelled right and with one edit."""

    text: str
    stem: bool
    exact: Use
    misspelled: Use


@dataclass(frozen=True)
class Lexicon:
    """Terms, and the line that turns the evidence of a text into log odds."""

    terms: list[Term]
    slope: float = 1.0
    intercept: float = math.log(0.1 / 0.9)


class Matcher:
    """The trie of a lexicon intersected with Levenshtein automata of one edit.

    A state is a set of ``(trie node, edits so far)``; states and their moves
    are built when a word first needs them.
    """

    def __init__(self, lexicon: Lexicon):
        self._lexicon = lexicon
        self._children: list[dict[str, int]] = [{}]
        self._ends: dict[int, int] = {}
        for number, term in enumerate(lexicon.terms):
            node = 0
            for char in term.text:
                if char not in self._children[node]:
                    self._children[node][char] = len(self._children)
                    self._children.append({})
                node = self._children[node][char]
            self._ends[node] = number
        self._numbers: dict[frozenset, int] = {}
        self._places: list[frozenset] = []
        self._moves: list[dict[str, int]] = []
        self._found: list[tuple] = []  # the match if the word goes on here, and if it ends here
        self._start = self._state({(0, 0)})
        self._words: dict[str, tuple[int, int] | None] = {}

    def _state(self, places: set[tuple[int, int]]) -> int:
        # A letter of the term may be missing.
        whole = frozenset(places | {(child, 1) for node, edits in places if not edits
                                    for child in self._children[node].values()})
        if whole not in self._numbers:
            self._numbers[whole] = len(self._places)
            self._places.append(whole)
            self._moves.append({})
            ends = sorted((edits, self._ends[node]) for node, edits in whole if node in self._ends
                          and (not edits or len(self._lexicon.terms[self._ends[node]].text) >= _SHORTEST_MISSPELLED))
            stems = [end for end in ends if self._lexicon.terms[end[1]].stem]
            self._found.append((stems[0] if stems else None, ends[0] if ends else None))
        return self._numbers[whole]

    def _move(self, state: int, char: str) -> int:
        if char not in self._moves[state]:
            after = set()
            for node, edits in self._places[state]:
                if char in self._children[node]:
                    after.add((self._children[node][char], edits))
                if not edits:  # a letter too many, or another letter
                    after.add((node, 1))
                    after.update((child, 1) for child in self._children[node].values())
            self._moves[state][char] = self._state(after)
        return self._moves[state][char]

    def match(self, word: str) -> tuple[int, int] | None:
        """``(edits, term number)`` of the closest term that ``word`` is or begins with."""
        if word not in self._words:
            if len(self._words) >= _MOST_WORDS:
                self._words.clear()
            state, found = self._start, []
            for char in word:
                state = self._move(state, char)
                found.append(self._found[state][0])
            self._words[word] = min([f for f in (*found, self._found[state][1]) if f], default=None)
        return self._words[word]

    def matches(self, text: str) -> tuple[int, list[tuple[int, tuple[int, int], float]]]:
        """The number of words in ``text``, and ``(word number, match, weight by context)`` of each match."""
        total, found, start, quotations = 0, [], 0, None
        while start < len(text):
            stop = start + _CHARS_AT_ONCE
            while stop < len(text) and text[stop].isalnum():  # a cut between words
                stop += 1
            part = text[start:stop]
            words = WORD.findall(part.lower())
            if any([self.match(word) for word in set(words)]):
                quotations = _quotations(text) if quotations is None else quotations
                for number, place in enumerate(WORD.finditer(part), total):
                    if match := self.match(place.group().lower()):
                        found.append((number, match, _context(text, start + place.start(), quotations)))
            total += len(words)
            start = stop
        return total, found

    def evidence(self, text: str) -> float:
        """Log of how much likelier the matches are in a toxic text of this length than in a clean one.

        Of a long text, the strongest of its stretches counts if it says more than
        the whole.  Stretches overlap by half and cover every word.
        """
        total, found = self.matches(text)
        whole, stretches = Counter(), defaultdict(Counter)
        for number, match, weight in found:
            whole[match] += weight
            if total > STRETCH_WORDS:
                half = number // (STRETCH_WORDS // 2)
                stretches[half][match] += weight
                stretches[half - 1][match] += weight
        return max([self._weigh(whole, total), *(self._weigh(some, STRETCH_WORDS) for some in stretches.values())])

    def _weigh(self, found: Counter, words: int) -> float:
        uses = [(weight, self._lexicon.terms[term].misspelled if edits else self._lexicon.terms[term].exact)
                for (edits, term), weight in found.items()]
        return sum(max(0.0, weight * use.log_ratio - words * use.rate) for weight, use in uses)

    def score(self, text: str) -> float:
        """Probability from 0 to 1 that ``text`` is toxic."""
        odds = self._lexicon.intercept + self._lexicon.slope * self.evidence(text)
        return 1 / (1 + math.exp(-min(odds, 500.0)))


def _quotations(text: str) -> list[tuple[int, int]]:
    """Where the quotations of ``text`` start and end, in order and without overlaps; none spans two paragraphs."""
    found, opened = [], {}  # closing mark -> where its quotation began
    for mark in _MARK.finditer(text):
        char, at = mark.group(), mark.start()
        before, after = text[at - 1:at], text[at + 1:at + 2]
        if len(char) > 1:
            opened.clear()
        elif char == "’" and before.isalnum() and after.isalnum():  # an apostrophe
            continue
        elif char in opened and not (char == '"' and not before.strip() and after.isalnum()):
            found.append((opened.pop(char), at))
        elif char in _CLOSED_BY and not (char == '"' and before.isalnum()):  # not an inch mark
            opened[_CLOSED_BY[char]] = at
    apart: list[tuple[int, int]] = []
    for start, end in sorted(found):
        if apart and start <= apart[-1][1]:
            start, end = apart[-1][0], max(end, apart.pop()[1])
        apart.append((start, end))
    return apart


def _context(text: str, start: int, quotations: list[tuple[int, int]]) -> float:
    """1 for plain use of a term, :data:`QUOTED` inside a quotation or after a reporting verb of the same sentence."""
    last = bisect(quotations, (start,)) - 1
    if last >= 0 and start < quotations[last][1]:
        return QUOTED
    before = text[max(0, start - WINDOW_CHARS):start]
    ended = _SENTENCE_END.match(before)
    return QUOTED if _REPORTING.search(before, ended.end() if ended else 0) else 1.0


def _use(toxic_uses: float, toxic_words: float, clean_uses: float, clean_words: float) -> Use:
    rate = toxic_uses / max(1, toxic_words)
    return Use(rate, max(0.0, math.log(max(rate, 1e-12) * max(1, clean_words) / (clean_uses + 0.5))))


def _term_counts(texts: DataFrame) -> DataFrame:
    """Texts, uses and words of the texts by ``term`` (a word, or a stem as ``stem*``; ``*`` for all) and ``label``.

    ``expected`` sums the texts' ``chance`` of being toxic.
    """

    def count(batches):
        for batch in batches:
            counts = {True: {}, False: {}}
            for text, label, chance in zip(batch.column("text"), batch.column("label").to_pylist(), batch.column("chance").to_pylist()):
                words = Counter(WORD.findall((text.as_py() or "").lower()))
                total, terms = sum(words.values()), Counter(words)
                for word, n in words.items():
                    for k in _STEM_LENGTHS:
                        if k > len(word):
                            break
                        terms[word[:k] + "*"] += n
                terms["*"] = total
                for term, n in terms.items():
                    was = counts[label].get(term, (0, 0, 0, 0.0))
                    counts[label][term] = (was[0] + 1, was[1] + n, was[2] + total, was[3] + chance)
            for label, terms in counts.items():
                texts_, uses, words_, expected = zip(*terms.values()) if terms else ((), (), (), ())
                yield pa.RecordBatch.from_pydict({
                    "term": pa.array(list(terms), pa.string()), "label": pa.array([label] * len(terms), pa.bool_()),
                    "texts": pa.array(texts_, pa.int64()), "uses": pa.array(uses, pa.int64()), "words": pa.array(words_, pa.int64()),
                    "expected": pa.array(expected, pa.float64())})

    return texts.mapInArrow(count, "term string, label boolean, texts long, uses long, words long, expected double")


def _family(text: Column) -> Column:
    """A key that near copies of a text mostly share: the smallest hash of its long words."""
    long_words = F.regexp_extract_all(text, F.lit(r"(\w{8,})"), F.lit(1))
    return F.coalesce(F.array_min(F.transform(long_words, lambda word: F.xxhash64(word))), F.xxhash64(text))


def stratum(label: Column, lang: Column) -> Column:
    """A key for the texts of one language that are toxic (``label`` is 1), or for those that are not."""
    return F.concat_ws(" ", F.when(label == 1, "toxic").otherwise("clean"), lang)


def fit(docs: DataFrame, text_col: str = "text", label_col: str = "toxic", id_col: str = "doc_id", lang_col: str = "lang",
        texts_per_label: int = TEXTS_PER_LABEL, sizes: dict | None = None) -> Lexicon:
    """Learn the lexicon from a repeatable sample of about ``texts_per_label`` texts of each label in each language.

    Near copies count once.  A term must occur in four toxic texts, in five
    standard deviations more than chance would have it in the languages of its
    texts, and its users must use it twenty times as often as clean texts do.
    So a language needs enough texts for its terms, whatever its share of all
    texts.  Of a stem and its longer forms, the longest that loses no
    use stands for all.  How far misspelled matches can be trusted is measured
    on the same sample.  Without toxic texts the lexicon is empty.  ``sizes`` tells
    how many texts each :func:`stratum` has, if ``docs`` holds only a sample of them.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"),
                       (F.col(label_col) == 1).alias("label"), F.col(lang_col).alias("lang"),
                       stratum(F.col(label_col), F.col(lang_col)).alias("stratum")).where("label is not null")
    sizes = label_sizes(rows, "stratum") if sizes is None else sizes
    if not any(name.startswith("toxic") for name in sizes):
        return Lexicon([])
    share = F.create_map(*[F.lit(x) for name, n in sizes.items() for x in (name, texts_per_label / n)])[F.col("stratum")]
    sample = (rows.where(in_sample(F.col("id"), SAMPLE, share))
              .withColumn("family", _family(F.col("text"))).dropDuplicates(["family", "stratum"]).select("text", "label", "lang", "stratum"))
    sample = sample.cache()
    try:
        sums = [F.sum(F.when(F.col("label") == label, F.col(part))).alias(f"{name}_{part}")
                for label, name in ((True, "toxic"), (False, "clean")) for part in ("texts", "uses", "words")]
        toxic_shares = {r["lang"]: r["share"] for r in sample.groupBy(F.coalesce("lang", F.lit("")).alias("lang"))
                        .agg(F.avg(F.col("label").cast("int")).alias("share")).collect()}
        if not toxic_shares:
            return Lexicon([])
        chance = F.create_map(*[F.lit(x) for pair in toxic_shares.items() for x in pair])[F.coalesce("lang", F.lit(""))]
        counts = (_term_counts(sample.select("text", "label", chance.alias("chance"))).groupBy("term")
                  .agg(*sums, F.sum("expected").alias("expected")).na.fill(0))
        whole = counts.where("term = '*'").first()
        rarer = 20 * (F.col("clean_uses") + 0.5) / max(1, whole["clean_uses"])
        found = (counts.where((F.col("term") != "*") & (F.col("toxic_texts") >= 4))
                 .where((F.col("toxic_texts") - F.col("expected") >= 5 * F.sqrt(F.col("expected") + 0.5))
                        & (F.col("toxic_uses") >= rarer * F.col("toxic_words")))
                 .collect())
        uses = {r["term"]: _use(r["toxic_uses"], r["toxic_words"], r["clean_uses"], whole["clean_uses"]) for r in found}
        chosen = _shortest_list({r["term"]: r["toxic_uses"] for r in found})
        guess = [Term(t.rstrip("*"), t.endswith("*"), uses[t], uses[t]) for t in chosen]
        return _calibrated(sample, guess, whole["clean_uses"], sizes)
    finally:
        sample.unpersist()


def _shortest_list(uses: dict[str, int]) -> list[str]:
    """Drop the terms that a kept stem covers; prefer a longer form with the same uses to a stem."""
    kept: list[str] = []
    for term in sorted(uses, key=lambda t: (len(t.rstrip("*")), t)):
        text = term.rstrip("*")
        if any(text.startswith(k[:-1]) if k.endswith("*") else k == text for k in kept):
            continue
        if term.endswith("*") and any(other != term and other.startswith(text) and uses[other] >= 0.98 * uses[term]
                                      for other in uses):
            continue
        kept.append(term)
    return kept


def _calibrated(sample: DataFrame, terms: list[Term], clean_words: int, sizes: dict) -> Lexicon:
    """Measure misspelled matches on the sample, then fit the line from evidence to log odds."""
    lexicon = Lexicon(terms)

    def misspelled(batches):
        matcher = Matcher(lexicon)
        for batch in batches:
            for text, label in zip(batch.column("text"), batch.column("label").to_pylist()):
                total, found = matcher.matches(text.as_py())
                uses = Counter()
                for _, (edits, term), weight in found:
                    if edits:
                        uses[term] += weight
                if near := list(uses.items()):
                    yield pa.RecordBatch.from_pydict({
                        "term": pa.array([t for t, _ in near], pa.int32()), "label": pa.array([label] * len(near)),
                        "uses": pa.array([n for _, n in near], pa.float64()), "words": pa.array([total] * len(near), pa.int64())})

    near = (sample.mapInArrow(misspelled, "term int, label boolean, uses double, words long").groupBy("term", "label")
            .agg(F.sum("uses").alias("uses"), F.sum("words").alias("words")).collect())
    seen = {(r["term"], r["label"]): (r["uses"], r["words"]) for r in near}
    known = []
    for number, term in enumerate(terms):
        uses, words = seen.get((number, True), (0.0, 0))
        clean = seen.get((number, False), (0.0, 0))[0]
        # Unseen misspellings get part of the term's own weight; those that clean texts use lose it.
        ratio = 0.6 * term.exact.log_ratio if not uses + clean else _use(uses, words, clean, clean_words).log_ratio
        believed = ratio > math.log(50)
        known.append(replace(term, misspelled=Use(term.exact.rate, ratio if believed else 0.0)))
    lexicon = Lexicon(known)

    def weigh(batches):
        matcher = Matcher(lexicon)
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"evidence": pa.array([matcher.evidence(t.as_py()) for t in batch.column("text")], pa.float64()),
                                              "label": batch.column("label"), "stratum": batch.column("stratum")})

    points = sample.mapInArrow(weigh, "evidence double, label boolean, stratum string").toPandas()
    x, y = np.minimum(points["evidence"].to_numpy(float), 20.0), points["label"].to_numpy(float)
    # Weights undo the equal numbers of labels and languages in the sample.
    weight = (points["stratum"].map(sizes) / points["stratum"].map(points["stratum"].value_counts())).to_numpy(float)
    line, features = np.array([lexicon.intercept, 1.0]), np.stack([np.ones_like(x), x], axis=1)
    prior = line.copy()
    for _ in range(30):  # Newton steps for a logistic line, held near its starting point
        p = 1 / (1 + np.exp(-features @ line))
        slope = features.T @ (weight * (y - p)) - (line - prior)
        step = np.linalg.solve(features.T * (weight * p * (1 - p)) @ features + np.eye(2), slope)
        line = line + np.clip(step, -1, 1)
    return Lexicon(known, max(0.0, float(line[1])), float(line[0]))


def toxicity(text: Column, lexicon: Lexicon) -> Column:
    """Toxicity of a text column from 0 to 1; null and empty texts get the score of a text without a match."""
    model = SparkSession.active().sparkContext.broadcast(lexicon)
    key = f"lexicon {uuid.uuid4()}"

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        matcher = keep(key, lambda: Matcher(model.value))
        return pa.array([matcher.score(t.as_py() or "") for t in texts], pa.float64())

    return score(text)
