"""The physical plans have the shape the jobs are designed for."""

import contextlib
import io

from quarry.plans import clustering, etl, feed, wordcount
from tests.conftest import sf_dir


def plan_of(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_word_count_aggregates_before_the_shuffle_without_python(spark):
    p = plan_of(wordcount.top_words(spark, sf_dir("0.01")))
    assert "partial_count" in p and "TakeOrderedAndProject" in p
    assert "EvalPython" not in p and "MapInArrow" not in p
    assert "ReadSchema: struct<line:string>" in p


def test_per_corpus_ranking_limits_rows_before_the_shuffle(spark):
    p = plan_of(wordcount.top_words_per_corpus(spark, sf_dir("0.01")))
    assert "WindowGroupLimit" in p and "Partial" in p


def test_nearest_centroid_does_not_move_points(spark):
    p = plan_of(clustering.nearest_centroid(spark, sf_dir("0.01")))
    assert "Exchange" not in p and "Join" not in p
    assert "EvalPython" not in p


def test_line_jobs_read_only_needed_columns(spark):
    p = plan_of(etl.address_state_counts(spark, sf_dir("0.01")))
    assert "ReadSchema: struct<line:string>" in p
    p = plan_of(etl.route_summary(spark, sf_dir("0.01")))
    assert "ReadSchema: struct<file_path:string,line:string>" in p


def test_feed_parsing_stays_in_the_jvm(spark):
    p = plan_of(feed.feed_message_kinds(spark, sf_dir("0.01")))
    assert "EvalPython" not in p and "partial_count" in p


def test_file_keywords_count_the_words_once(spark):
    p = plan_of(wordcount.file_keywords(spark, sf_dir("0.01")))
    assert p.count("ReadSchema") == 1 and "Join" not in p
