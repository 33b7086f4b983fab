"""Linear regression on word counts: a forecast is a base value plus a weight for every word of a text."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.word_blocks import WordBlocks
from quarry.operators.word_svm import score_texts

_PASSES = 1000


class WordRegression:
    """A fitted base value and the table ``(word, weight)`` of all words seen in training; other words weigh 0."""

    def __init__(self, base: float, words: DataFrame):
        self.base, self.words = base, words

    def table(self) -> DataFrame:
        """``word, weight`` of every word; the base value has no word."""
        base = self.words.sparkSession.createDataFrame([(None, self.base)], "word string, weight double")
        return base.unionByName(self.words)

    def weights(self) -> pd.DataFrame:
        """:meth:`table` on the driver, for small vocabularies."""
        return self.table().toPandas()

    def forecast(self, texts: DataFrame, text_col: str = "text") -> DataFrame:
        """``texts`` without ``text_col`` but with ``forecast``."""
        return score_texts(texts, self.words, text_col).withColumn("forecast", F.col("score") + self.base).drop("score")


def fit_word_regression(texts: DataFrame, target: str, penalty: float = 0.005, text_col: str = "text",
                        tol: float = 1e-7) -> WordRegression | None:
    """Minimize the mean squared error over 2 plus ``penalty`` times the sum of squared weights.

    Every occurrence of a word counts; the base value is not penalized.  The
    fit solves for one coefficient per text by conjugate gradients, until the
    remaining error is ``tol`` of the first.  None if there are no texts.
    """
    n, mean = texts.agg(F.count("*"), F.avg(F.col(target).cast("double"))).first()
    if not n:
        return None
    blocks = WordBlocks(texts, [target], text_col=text_col)
    ridge = 2 * penalty * n
    length = turn = centre = 0.0

    def ahead_by(length: float, turn: float, centre: float):
        """Solution, rest and direction after a step of ``length`` along the last direction."""
        def moved(given, state):
            if state is None:
                rest = given[0] - mean
                return np.array([np.zeros_like(rest), rest, rest])
            solution, rest, direction, image = state
            rest = rest - length * (image - centre)
            return np.array([solution + length * direction, rest, rest + turn * direction])
        return moved

    def after_by(moved):
        def after(given, state, coefficients, margins):
            solution, rest, direction = moved(given, state)
            image = margins[0] + ridge * direction
            return [solution, rest, direction, image], [rest @ rest, direction @ image, rest @ image, image @ image, image.sum()]
        return after

    state, first, level = blocks.start(), None, 0.0
    for _ in range(_PASSES):
        moved = ahead_by(length, turn, centre)
        state, (left, along, across, size, total) = blocks.step(state, lambda given, kept, moved=moved: moved(given, kept)[2:], after_by(moved))
        first = left if first is None else first
        if left <= tol ** 2 * first or along <= 0:
            length = turn = centre = 0.0
            break
        centre, length = total / n, left / along
        level += length * centre
        turn = max(0.0, left - 2 * length * across + length ** 2 * (size - n * centre ** 2)) / left
    moved = ahead_by(length, turn, centre)
    words = blocks.weights(state, lambda given, kept: moved(given, kept)[:1]).withColumnRenamed("w0", "weight").checkpoint()
    return WordRegression(float(mean - level), words)
