"""Corpus operators against brute force, exact round trips and held-out accuracy, on small made-up rows."""

import hashlib
import os
import subprocess
import sys
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from quarry.llm import exact_dedup, language_id, mixing, quality, simhash, token_counts, top_scores, toxicity, warc, word_bpe

SCHEMA = "doc_id long, text string, lang string, source string, kept string, `value` long"
ODD = ["", None, " ", "a", "the cat", "the cat sat on the mat", "the cat sat on the mat", "naïve café 日本 🙂 İ's",
       "x" * 5000, "<|endoftext|> it's 12 a b\x1cc", "line\n\nline\r\n\ttab", "WORD " * 3000]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en" if t else None, [None, "a", "b"][i % 3], "clash", i) for i, t in enumerate(ODD)]
    return spark.createDataFrame([*rows, rows[5], (None, "the cat", None, None, None, None)], SCHEMA)


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_token_counts_equal_the_library_for_any_chunk(spark, docs):
    library = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    for chunk, overlap in ((1 << 16, 1 << 10), (16, 4), (7, 1)):
        count = token_counts.token_count(F.col("text"), tokenizer("byte_bpe_50k.json"), chunk, overlap)
        for row in docs.select("text", count.alias("n")).collect():
            assert row["n"] == len(library.encode(row["text"] or "", add_special_tokens=False))


def test_counting_tokens_starts_no_threads():
    code = """if True:
        import os, sys
        from quarry.llm.token_counts import TokenCounter
        counter = TokenCounter(open(sys.argv[1], encoding="utf-8").read())
        before = len(os.listdir("/proc/self/task"))
        counter.count(" ".join(map(str, range(5000))))
        print(len(os.listdir("/proc/self/task")) - before)"""
    env = {k: v for k, v in os.environ.items() if k != "TOKENIZERS_PARALLELISM"}
    run = subprocess.run([sys.executable, "-c", code, tokenizer("byte_bpe_50k.json")], env=env, capture_output=True, text=True, check=True)
    assert int(run.stdout) == 0


def test_bpe_equals_the_library(spark, docs):
    library = Tokenizer.from_file(tokenizer("word_bpe_49k.json"))
    both = word_bpe.encode_and_decode(F.col("text"), tokenizer("word_bpe_49k.json"))
    for row in docs.select("text", both.alias("both")).collect():
        ids = library.encode(row["text"] or "", add_special_tokens=False).ids
        assert row["both"]["token_ids"] == ids
        assert row["both"]["decoded"] == library.decode(ids, skip_special_tokens=False)


def test_long_texts_are_encoded_in_stretches(monkeypatch):
    path = tokenizer("word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        codec = word_bpe.WordBpe(file.read())
    library = Tokenizer.from_file(path)
    texts = [*(t or "" for t in ODD), "".join(t or "" for t in ODD), " \n" * 50 + "end"]
    for chars in (1, 7, 1000):
        monkeypatch.setattr(word_bpe, "_CHARS_AT_ONCE", chars)
        monkeypatch.setattr(word_bpe, "_IDS_AT_ONCE", chars)
        for text, ids in zip(texts, codec.encode(texts), strict=True):
            assert ids.as_py() == library.encode(text, add_special_tokens=False).ids
            assert codec.decode(ids.values.to_numpy()) == library.decode(ids.as_py(), skip_special_tokens=False)


def test_exact_duplicates(docs):
    groups, rows = defaultdict(list), docs.collect()
    for row in rows:
        groups[row["text"] or ""].append(row["doc_id"])
    found = exact_dedup.exact_duplicates(docs).collect()
    assert len(found) == len(rows) and sum(r["kept"] for r in found) == len(groups)
    by_digest = {hashlib.sha256(t.encode()).hexdigest(): ids for t, ids in groups.items()}
    for r in found:
        ids = by_digest[r["text_sha256"]]
        assert r["group_size"] == len(ids) and r["keep_id"] == max(i for i in ids if i is not None)
    left = exact_dedup.drop_exact_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted(r["text"] or "" for r in left.collect()) == sorted(groups)


def test_near_duplicates_equal_all_pairs(spark):
    rng = np.random.default_rng(1)
    words = [f"w{i}" for i in range(300)]
    texts = ["", None, "a b", "A b"]
    for _ in range(12):
        text = list(rng.choice(words, 150))
        for _ in range(5):
            texts.append(" ".join(text))
            text[rng.integers(150)] = "edit"
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    prints = [simhash.fingerprint_of(t) for t in texts]
    root = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if (a ^ b).bit_count() <= 2:
                    root[i] = root[j] = min(root[i], root[j])
    found = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in simhash.near_duplicates(df).collect()}
    assert found == {i: (f"{p:016x}", r) for i, (p, r) in enumerate(zip(prints, root))}
    assert sorted(r["doc_id"] for r in simhash.drop_near_duplicates(df).collect()) == sorted(set(root))


def test_mix_meets_targets(spark):
    rows = [(i, "w " * (1 + i % 40), [None, "a", "b", "c"][i % 7 % 4]) for i in range(3000)] + [(5000, None, "a"), (5001, "", "z")]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = mixing.mix_plan(df).join(df.select("doc_id", "source"), "doc_id").collect()
    assert len(found) == len(rows) and all(r["taken"] <= 2 * r["size"] for r in found)
    sizes, taken, target = defaultdict(int), defaultdict(int), {}
    for r in found:
        sizes[r["source"]] += r["size"]
        taken[r["source"]] += r["taken"]
        target[r["source"]] = r["target"]
    assert abs(sum(target.values()) - 1.5 * sum(sizes.values())) < 1e-6 * sum(sizes.values())
    for source, aim in target.items():
        assert aim <= 2 * sizes[source] and abs(taken[source] - aim) <= 0.02 * aim + 40
    assert mixing.mix(df).columns == df.columns


@pytest.mark.parametrize("block, bytes_at_once", [(1024, 32 << 20), (1, 1)])
def test_top_scores_equal_brute_force(spark, monkeypatch, block, bytes_at_once):
    monkeypatch.setattr(top_scores, "QUERIES_PER_BLOCK", block)
    monkeypatch.setattr(top_scores, "QUERY_BYTES_AT_ONCE", bytes_at_once)
    rng = np.random.default_rng(2)
    vectors = [[float(x) for x in np.round(rng.normal(size=4), 1)] for _ in range(200)]
    rows = [*enumerate(vectors), (900, None), (901, [1.0, None, 0.0, 0.0]), (902, [float("nan")] * 4), (903, [1.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    whole = np.floor(256 * np.array(vectors)).astype(int)
    found = top_scores.top_scores(df, df.where("vec_id % 50 = 0")).collect()
    want = {(q, n + 1, v, s) for q in range(0, 200, 50) for n, (s, v) in enumerate(
        (-s, v) for s, v in sorted((-int(whole[q] @ whole[v]), v) for v in range(200) if v != q)[:5])}
    assert {tuple(r) for r in found} == want


def test_archives_round_trip_for_any_split(spark, tmp_path):
    pages = [(1, "http://a", "é" * 600), (2, None, "é" * 600), (3, "http://b\r\nX: y", None), (4, "c", "short"), (5, "d", "short")]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    files = warc.write_archives(df, str(tmp_path))
    for split in (64 << 20, 100):
        found = {r["page_id"]: r for r in warc.page_payloads(warc.read_archives(files, split), files).collect()}
        for page, _, html in pages:
            data = (html or "").encode()
            assert (found[page]["payload_bytes"], found[page]["payload_digest"]) == (len(data), hashlib.sha1(data).hexdigest())
        assert {p: r["refers_to"] for p, r in found.items()} == {1: 2, 2: None, 3: None, 4: None, 5: None}


def test_models_on_texts_they_have_not_seen(spark):
    words = {"aa": ["lorem", "ipsum", "dolor"], "bb": ["kato", "miru", "zeko"]}
    rng = np.random.default_rng(3)
    # "grumpf" stands for an insult; texts and labels are made up for this test.
    rows = [(i, " ".join([*rng.choice(words[lang], 12), *["grumpf"] * (2 * toxic)]), lang, toxic, int(i % 5 > 0))
            for i, (lang, toxic) in enumerate([("aa", 0), ("bb", 0), ("aa", 1)] * 60)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int, good int")
    model = language_id.fit(df.where("doc_id < 120"))
    found = df.where("doc_id >= 120").select("lang", language_id.predict(F.col("text"), model).alias("p")).collect()
    assert all(r["lang"] == r["p"]["lang_pred"] for r in found)
    blank = spark.createDataFrame([(None,), ("12 !",)], "text string").select(language_id.predict(F.col("text"), model).alias("p"))
    assert {r["p"]["lang_pred"] for r in blank.collect()} == {"und"}
    lexicon = toxicity.Lexicon([toxicity.Term("grumpf", False, toxicity.Use(0.01, 8.0), toxicity.Use(0.01, 6.0))])
    score = toxicity.Matcher(lexicon).score
    assert score("you grumpf") > 0.3 and score("you grunpf") > 0.3  # one letter wrong
    assert score("they said \"grumpf\" again") < 0.3 and score("") < 0.3
    graded = quality.grade(F.col("text"), quality.fit(df, "toxic", grades=2))
    ranks = df.groupBy("toxic").agg(F.avg(graded["expected_grade"]).alias("mean")).collect()
    assert {r["toxic"]: r["mean"] > 0.5 for r in ranks} == {0: False, 1: True}


def test_lexicon_has_terms_of_a_rare_language(spark):
    # Made-up words: "grumpf" and "zlork" stand for the abusive terms of two languages.
    rng = np.random.default_rng(1)
    rows = [(" ".join([*(f"{lang}{n}" for n in rng.integers(0, 200, 12)), *[term] * 2 * toxic]), lang, toxic)
            for lang, term, toxic, texts in (("aa", "grumpf", 1, 400), ("aa", "grumpf", 0, 400), ("bb", "zlork", 1, 12), ("bb", "zlork", 0, 100))
            for _ in range(texts)]
    df = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "doc_id long, text string, lang string, toxic int")
    matcher = toxicity.Matcher(toxicity.fit(df))
    assert matcher.match("grumpf") and matcher.match("zlork") and not matcher.match("bb17")


def test_abusive_passage_in_a_long_text():
    terms = ["grumpf", "zlorkig", "brambo"]  # made-up words that stand for abusive terms
    use = toxicity.Use(0.002, 5.0)
    score = toxicity.Matcher(toxicity.Lexicon([toxicity.Term(term, False, use, use) for term in terms])).score
    for before in (0, 245, 4000, 9990):
        assert score("word " * before + " ".join(terms) + " word" * (9990 - before)) > 0.3
    assert score("word " * 9990) < 0.3


def test_only_terms_inside_a_quotation_count_as_quoted():
    # Made-up sentences; "grumpf" stands for an abusive term.
    use, far = toxicity.Use(0.0, 5.0), "and so on " * 10
    matcher = toxicity.Matcher(toxicity.Lexicon([toxicity.Term("grumpf", False, use, use)]))
    for text, weight in ((f'"{far}" you grumpf "yes"', 1.0), (f'"{far} grumpf {far}"', toxicity.QUOTED),
                         (f"„{far} grumpf {far}“", toxicity.QUOTED), (f"“{far} ‘no’ grumpf {far}”", toxicity.QUOTED),
                         (f"‘{far} don’t grumpf {far}’", toxicity.QUOTED), ('a 5" pipe, you grumpf, "yes"', 1.0),
                         ('"never closed\n\nyou grumpf "yes"', 1.0), ('"a" grumpf', 1.0), ('"grumpf"', toxicity.QUOTED)):
        assert [w for _, _, w in matcher.matches(text)[1]] == [weight], text


def test_texts_stay_when_no_language_is_known(spark):
    df = spark.createDataFrame([(0, "the cat", None), (1, "12 !", None), (3, None, None), (4, "日本", None)], "doc_id long, text string, lang string")
    assert {r["doc_id"] for r in corpus_pipeline.name_languages(spark, df, "").collect()} == {0, 4}


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    assert exact_dedup.exact_duplicates(none).count() == mixing.mix_plan(none).count() == simhash.near_duplicates(none).count() == 0
    assert language_id.fit(none).languages == [] and toxicity.fit(none.withColumn("toxic", F.lit(1))).terms == []
