import pytest

from quarry.operators import feed
from quarry.plans import feed as fp
from quarry.session import new_work_dir
from quarry.sources.tables import read_table
from quarry.streaming.feed_jobs import quarantined_payloads
from tests.compare import assert_same_rows
from tests.conftest import odd_dir, sf_dir

CASES = [
    (fp.feed_statuses_per_user, fp.FEED_STATUSES_PER_USER_SQL),
    (fp.feed_deleted_statuses, fp.FEED_DELETED_STATUSES_SQL),
    (fp.feed_status_texts, fp.FEED_STATUS_TEXTS_SQL),
    (fp.feed_rejects, fp.FEED_REJECTS_SQL),
    (fp.feed_message_kinds, fp.FEED_MESSAGE_KINDS_SQL),
    (fp.feed_word_count_batch, fp.FEED_WORD_COUNT_BATCH_SQL),
]


@pytest.mark.parametrize("plan,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_sf001(spark, duck, plan, sql):
    assert_same_rows(plan(spark, sf_dir("0.01")), duck, sql)


@pytest.mark.parametrize("plan,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, duck_odd, plan, sql):
    assert_same_rows(plan(spark, odd_dir()), duck_odd, sql)


def test_unparseable_payloads_are_written_aside(spark, duck):
    out = new_work_dir(spark, "feed-ingest-test")
    fp.feed_ingest_job(read_table(spark, sf_dir("0.01"), "feed_events"), out)
    assert_same_rows(quarantined_payloads(spark, out), duck, fp.FEED_REJECTS_SQL)


# Made-up payloads for the test, covering each kind and the parser's edge cases.
PAYLOADS = [
    (None, "keep_alive", None, None),
    ("  ", "keep_alive", None, None),
    ('{"id":5,"text":"hi"}', "status", 5, "hi"),
    (' {"id":5,"text":"h\\u00e9 \\ud83d\\ude00"} ', "status", 5, "hé 😀"),
    ('{"id":"5","text":""}', "status", None, ""),
    ('{"id":1.5,"text":"a\\nb"}', "status", None, "a\nb"),
    ('{"text":null}', "status_without_text", None, None),
    ('{"text":7}', "status_without_text", None, None),
    ('{"delete":{"status":{"id":1}},"text":"x"}', "delete", None, None),
    ('{"limit":{"track":3}}', "limit", None, None),
    ('{"warning":{}}', "other", None, None),
    ('{"id":5,"text":"trunc', "malformed", None, None),
    ('{"id":5} trailing', "malformed", None, None),
    ('{"a":1}{"b":2}', "malformed", None, None),
    ('{"a":1}, "z":5', "malformed", None, None),
    ('{"a":1}}', "malformed", None, None),
    ("123", "malformed", None, None),
    ('"text"', "malformed", None, None),
    ('[{"text":"x"}]', "malformed", None, None),
    ("{}", "other", None, None),
]


def test_payload_kinds(spark):
    df = spark.createDataFrame([(i, p) for i, (p, *_ ) in enumerate(PAYLOADS)], "event_id long, payload string")
    got = {r["event_id"]: (r["kind"], r["status_id"], r["text"]) for r in feed.parse_payloads(df).collect()}
    for i, (p, kind, sid, text) in enumerate(PAYLOADS):
        assert got[i] == (kind, sid, text), p


def test_payload_edge_cases(spark):
    # Payloads made up for this test.
    from quarry.operators import feed as ops
    rows = ['{"id":1,"id":2,"text":"x"}', '{"text":"y"},"__quarry_end_of_payload__"] garbage',
            '{"id":3,"text":"z","user":{"id":1.7}}', '{"id":4,"text":"z","user":{"id":"12"}}',
            '{"id":5,"text":"z","user":{"id":12}}', '{"delete":{"status":{"id":"3"}}}']
    df = spark.createDataFrame(list(enumerate(rows)), "event_id long, payload string").selectExpr("*", "timestamp_seconds(event_id) received_at")
    assert [r["kind"] for r in ops.parse_payloads(df).orderBy("event_id").collect()] == \
        ["status", "malformed", "status", "status", "status", "delete"]
    assert [r["user_id"] for r in ops.statuses_per_user(df).collect()] == [12]
    assert ops.deleted_statuses(df).count() == 0
