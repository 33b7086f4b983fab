import pytest

from quarry.operators.mentions import influence, mention_links
from quarry.plans import feed as fp
from tests.compare import assert_same_rows
from tests.conftest import odd_dir, sf_dir


def test_influence_of_three_accounts(spark):
    links = spark.createDataFrame([("a", "b"), ("b", "a"), ("c", "a")], "author string, account string")
    found = {r["account"]: (r["mentioned_by"], round(r["score"], 5)) for r in influence(links).collect()}
    assert found == {"a": (2, 0.45633), "b": (1, 0.49367), "c": (0, 0.05)}
    assert influence(links.limit(0)).count() == 0


def test_scores_sum_to_one_where_some_mention_nobody(spark):
    links = spark.createDataFrame([("a", "b"), ("a", "c"), ("c", "b")], "author string, account string")
    assert sum(r["score"] for r in influence(links).collect()) == pytest.approx(1)


def test_links_ignore_case_repeats_and_self_mentions(spark):
    # Statuses made up for this test.
    payloads = ['{"text":"hi @Bob, @bob and @ANN!","user":{"screen_name":"Ann"}}', '{"text":"@x","user":{"screen_name":""}}',
                '{"text":"@x","user":{"screen_name":7}}', '{"text":"@ @@c_1\\u00e9","user":{"screen_name":"\\u00c9V"}}', None]
    df = spark.createDataFrame([(p,) for p in payloads], "payload string")
    assert sorted(map(tuple, mention_links(df.union(df)).collect())) == [("ann", "bob"), ("Év", "c_1")]


@pytest.mark.parametrize("folder", [lambda: sf_dir("0.01"), odd_dir], ids=["whole", "odd"])
def test_matches_sql(spark, folder, request):
    con = request.getfixturevalue("duck_odd" if folder is odd_dir else "duck")
    assert_same_rows(fp.mention_rank(spark, folder()), con, fp.MENTION_RANK_SQL)
