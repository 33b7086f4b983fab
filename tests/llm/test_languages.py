import math
import random
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from quarry.llm import language_id

SCHEMA = "doc_id long, text string, lang string, source string"


def brute_force_bits(texts, data, order=3):
    """Code length by walking down the contexts of every byte, one at a time."""
    after = defaultdict(Counter)
    for text in texts:
        padded = b"\n" * order + text
        for i in range(order, len(padded)):
            for k in range(order + 1):
                after[padded[i - k:i]][padded[i]] += 1
    total, padded = 0.0, b"\n" * order + data
    for i in range(order, len(padded)):
        for k in range(order, -2, -1):
            if k < 0:
                total += 8
                break
            seen = after.get(padded[i - k:i])
            if seen:
                whole = sum(seen.values()) + len(seen)
                if padded[i] in seen:
                    total += math.log2(whole / seen[padded[i]])
                    break
                total += math.log2(whole / len(seen))
    return total


def test_code_lengths_equal_brute_force(spark):
    pick = random.Random(3)
    alphabets = {"aa": "abc d", "bb": "cdeé f", "cc": "日本 c"}
    rows = [(i, "".join(pick.choices(alphabets[lang], k=pick.randint(1, 60))), lang, None)
            for i, lang in enumerate(list(alphabets) * 20)]
    model = language_id.fit(spark.createDataFrame(rows, SCHEMA))
    tests = [text.encode() for text in ("abc", "x", "日", "de de zz", "cab " * 50, "\n\na")]
    got = language_id.CodeLengths(model).bits(tests)
    for column, lang in enumerate(model.languages):
        texts = [r[1].encode() for r in rows if r[2] == lang]
        assert np.allclose(got[:, column], [brute_force_bits(texts, test) for test in tests], rtol=1e-5)


def test_a_rare_language_keeps_all_its_contexts(spark):
    pick = random.Random(4)
    many = [(i, " ".join("".join(pick.choices("abcdefghijklmnopqrstuvwxyz", k=5)) for _ in range(60)), "many", None) for i in range(300)]
    model = language_id.fit(spark.createDataFrame([*many, (1000, "ⴰⵣⵓⵍ ⴼⵍⵍⴰⵡⵏ", "rare", None)], SCHEMA))
    here = (model.order == 3) & (model.language == model.languages.index("rare"))
    assert model.n[here].sum() == len("ⴰⵣⵓⵍ ⴼⵍⵍⴰⵡⵏ".encode())


def test_pipeline_stage_names_missing_languages(spark):
    english, german = "the cat sat on the mat and then it ran", "der Hund und die Katze sind nicht im Haus"
    rows = [(i, english if i % 2 else german, "en" if i % 2 else "de", "s") for i in range(60)]
    rows += [(100, german + " heute", None, "s"), (101, english, "xx", "s"), (102, "12 !", None, "s"), (103, None, "en", "s")]
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("found", F.lit(1))
    left = corpus_pipeline.name_languages(spark, docs, "")
    assert left.columns == docs.columns
    assert {r["found"] for r in left.collect()} == {1}
    langs = {r["doc_id"]: r["lang"] for r in left.collect()}
    assert len(langs) == 62 and langs[100] == "de" and langs[101] == "xx"
