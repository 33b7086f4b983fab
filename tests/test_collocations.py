from quarry.operators.collocations import collocations, pair_counts
from quarry.plans import wordcount
from tests.compare import assert_same_rows
from tests.conftest import odd_dir, sf_dir
from tests.test_plans import plan_of


def test_matches_sql(spark, duck):
    assert_same_rows(wordcount.corpus_collocations(spark, sf_dir("0.01")), duck, wordcount.CORPUS_COLLOCATIONS_SQL, digits=3)


def test_matches_sql_on_odd_rows(spark, duck_odd):
    assert_same_rows(wordcount.corpus_collocations(spark, odd_dir()), duck_odd, wordcount.CORPUS_COLLOCATIONS_SQL, digits=3)


def test_pairs_stay_within_a_line(spark):
    lines = spark.createDataFrame([("c", "a b  a b"), ("c", "one"), ("c", ""), ("d", "b a")], "corpus string, line string")
    assert sorted(map(tuple, pair_counts(lines, "line", "corpus").collect())) == [
        ("c", "a", "b", 2), ("c", "b", "a", 1), ("d", "b", "a", 1)]


def test_score_of_one_pair(spark):
    lines = ["New York"] * 2 + ["New x", "New y"] + [f"p{i} q{i}" for i in range(2145)]
    found = collocations(spark.createDataFrame([("c", line) for line in lines], "corpus string, line string"), 5000)
    [row] = found.where("second_word = 'York'").collect()
    assert (row["count"], row["score"]) == (2, 26.371)


def test_pairs_that_occur_once_are_scored_only_where_they_can_rank(spark):
    strong = [("c", "New York")] * 50 + [("c", f"p{i} q{i}") for i in range(20)]
    found = collocations(spark.createDataFrame(strong, "corpus string, line string"), 1)
    assert [*map(tuple, found.collect())] == [("c", 1, "New", "York", 50, 83.758)]
    assert "Join" not in plan_of(found)


def test_a_pair_that_occurs_once_can_be_the_strongest(spark):
    # Made-up lines: in "d" the repeated pair is hardly above chance; lines without a corpus or a text have no pairs.
    lines = [("c", "New York")] * 50 + [("c", f"p{i} q{i}") for i in range(20)] + [
        ("d", "a b"), ("d", "a b"), ("d", "a c"), ("d", "d b"), ("d", "x y"), (None, "a b"), (None, "a b"), ("e", None), ("e", " ")]
    found = collocations(spark.createDataFrame(lines, "corpus string, line string"), 1)
    assert sorted(map(tuple, found.collect())) == [("c", 1, "New", "York", 50, 83.758), ("d", 1, "x", "y", 1, 5.004)]
