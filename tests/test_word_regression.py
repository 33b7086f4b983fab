import json
import random

import numpy as np
import pytest

from quarry.operators.word_regression import WordRegression, fit_word_regression
from quarry.plans import feed
from quarry.session import new_work_dir
from quarry.sources.tables import FEED_EVENTS
from tests.conftest import sf_dir


def solved(texts, targets, penalty):
    """The exact minimum from the normal equations."""
    words = sorted({w for t in texts for w in t.split()})
    x = np.array([[t.split().count(w) for w in words] for t in texts], float)
    y, n = np.array(targets, float), len(texts)
    centred = x - x.mean(0)
    weights = np.linalg.solve(centred.T @ centred / n + 2 * penalty * np.eye(len(words)), centred.T @ (y - y.mean()) / n)
    return y.mean() - x.mean(0) @ weights, dict(zip(words, weights))


def test_equals_the_normal_equations(spark):
    pick = random.Random(1)
    texts = [" ".join(pick.choices("abcdefghij", k=pick.randint(0, 8))) for _ in range(200)]
    targets = [t.count("a") * 30 - t.count("b") * 7 + pick.randint(0, 5) for t in texts]
    base, weights = solved(texts, targets, 0.005)
    model = fit_word_regression(spark.createDataFrame(list(zip(texts, targets)), "text string, n long"), "n")
    found = dict(model.weights().itertuples(index=False))
    assert np.isclose(found.pop(None), base, rtol=1e-5)
    assert found.keys() == weights.keys() and all(abs(found[w] - weights[w]) < 1e-4 for w in weights)


def forecasts(spark, payloads):
    rows = [(i, None, json.dumps(p)) for i, p in enumerate(payloads)]
    events = spark.createDataFrame(rows + rows[:2], FEED_EVENTS)
    out = new_work_dir(spark, "reposts")
    return {r["event_id"]: r["forecast"] for r in feed.repost_forecast_job(spark, events, out).collect()}, spark.read.parquet(out)


def test_forecast_of_made_up_statuses(spark):
    found, weights = forecasts(spark, [
        {"text": "up", "repost_count": 10}, {"text": "down", "repost_count": 0}, {"text": "up up new"}, {"text": ""},
        {"text": "down", "repost_count": "3"}])
    assert found.keys() == {2, 3, 4} and abs(found[2] - 14.80392) < 1e-4 and abs(found[3] - 5) < 1e-4
    assert weights.count() == 3


def test_job_keeps_the_vocabulary_off_the_driver(spark, monkeypatch):
    monkeypatch.setattr(WordRegression, "weights", lambda self: pytest.fail("all words were collected"))
    found, weights = forecasts(spark, [{"text": "up", "repost_count": 10}, {"text": "down", "repost_count": 0}, {"text": "up"}])
    assert found.keys() == {2} and weights.count() == 3


def test_forecast_without_words_or_training(spark):
    assert forecasts(spark, [{"text": " ", "repost_count": 4}, {"text": "a"}])[0] == {1: 4.0}
    assert forecasts(spark, [{"text": "a"}, {"text": "b"}])[0] == {0: None, 1: None}


def test_one_forecast_per_status_without_reposts(spark):
    rows = feed.repost_forecast(spark, sf_dir("0.01")).collect()
    assert len({r["event_id"] for r in rows}) == len(rows) > 0 and all(r["forecast"] is not None for r in rows)
