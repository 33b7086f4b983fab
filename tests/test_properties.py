"""Spark expressions against plain-Python versions of the same rules on generated text."""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from quarry.functions.hashing import token_hashes
from quarry.functions.text import ustrip
from quarry.functions.tokenize import tokenize
from quarry.operators.address import address_flags
from quarry.operators.routing import parse_records
from quarry.operators.wordcount import parse_count_lines

ALPHABET = st.sampled_from(list("ab A1:-.,\"()*\t\n\x0b\x0c\r  ​　é\U0001F600+e0") + ["XY 12345", "\t7"])
TEXTS = st.lists(st.lists(ALPHABET, max_size=14).map("".join), min_size=30, max_size=60)
SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))

WS = "[ \t\n\x0b\x0c\r]+"


def py_tokens(s, mode):
    if mode == "whitespace":
        return [t for t in re.split(WS, s) if t]
    if mode == "space":
        return s.split(" ")
    if mode == "delimiters":
        return [t for t in re.split('[ ",()*]+', s) if t]
    if s == "":
        return [""]
    parts = re.split(WS, s)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def py_hash(tok):
    h = 2147483647
    for ch in tok:
        h = (31 * h + ord(ch) + 2 ** 31) % 2 ** 32 - 2 ** 31
    return h


def _frame(spark, texts):
    return spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "line_id long, line string")


@SETTINGS
@given(TEXTS)
def test_tokenizers_match_python(spark, texts):
    df = _frame(spark, texts)
    modes = ("whitespace", "space", "delimiters", "regex_split")
    rows = df.select("line_id", *[tokenize("line", m).alias(m) for m in modes]).collect()
    for r in rows:
        for m in modes:
            assert r[m] == py_tokens(texts[r["line_id"]], m), (m, texts[r["line_id"]])


@SETTINGS
@given(TEXTS)
def test_token_hashes_match_python(spark, texts):
    rows = _frame(spark, texts).select("line_id", token_hashes("line").alias("h")).collect()
    for r in rows:
        assert r["h"] == [py_hash(t) for t in texts[r["line_id"]].split(" ")]


def py_strip(s):
    return s.strip()


ADDRESS = re.compile(r"(.*) ([A-Za-z]{2}) ([0-9]{5})(-[0-9]{4})?", re.S)


@SETTINGS
@given(st.lists(st.tuples(st.lists(ALPHABET, max_size=6).map("".join),
                          st.sampled_from(["", " XY 12345", " xy 12345-0001", " XYZ 12345", " XY 1234",
                                           " XY 12345-1", "XY 12345", " X1 12345"]),
                          st.sampled_from(["", " ", "\t", "\r", "　", "\xa0", "​"])).map("".join),
                min_size=30, max_size=60))
def test_address_flags_match_python(spark, texts):
    rows = address_flags(_frame(spark, texts)).collect()
    for r in rows:
        s = texts[r["line_id"]]
        assert r["valid"] == bool(ADDRESS.fullmatch(py_strip(s))), s
    stripped = _frame(spark, texts).select("line_id", ustrip("line").alias("s")).collect()
    for r in stripped:
        assert r["s"] == py_strip(texts[r["line_id"]]).strip("\x1c\x1d\x1e\x1f")


def py_route(line):
    t = line.split(" ")
    label = t[0]
    if label not in ("1", "0"):
        return "dropped", None, None

    def piece(i):
        if len(t) <= i:
            return None
        p = t[i].split(":")
        return p[1] if len(p) > 1 else None
    x, y = piece(1), piece(2)
    if x is None or y is None:
        return "rejected", None, None
    return label, x, y


@SETTINGS
@given(st.lists(st.lists(st.sampled_from(["1", "0", " ", ":", "2", "a", "\t", "+1", "1.0", "::"]),
                         max_size=10).map("".join), min_size=30, max_size=60))
def test_routing_matches_python(spark, texts):
    rows = parse_records(_frame(spark, texts)).collect()
    for r in rows:
        route, x, y = py_route(texts[r["line_id"]])
        assert r["route"] == route, texts[r["line_id"]]
        if route in ("1", "0"):
            assert (r["x"], r["y"]) == (x, y)


def py_count_line(line):
    s = line.strip()
    if "\t" not in s:
        return None
    word, rest = s.split("\t", 1)
    c = rest.strip()
    if not re.fullmatch(r"[+-]?[0-9]+", c):
        return None
    v = int(c)
    if not -2 ** 63 <= v < 2 ** 63:
        return None
    return word, v


@SETTINGS
@given(st.lists(st.lists(st.sampled_from(["w", "W", " ", "\t", "5", "-", "+", ".", "0", "99999999999",
                                          "\xa0", "x y"]), max_size=8).map("".join), min_size=30, max_size=60))
def test_count_lines_match_python(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "shard long, line string")
    for r in parse_count_lines(df).collect():
        want = py_count_line(texts[r["shard"]])
        got = (r["word"], r["count"]) if r["valid"] else None
        assert got == want, repr(texts[r["shard"]])


# Payload fragments made up for the test: whole objects, pieces of objects and stray text.
PAYLOAD_PARTS = st.sampled_from([
    '{"id":1,"text":"a b"}', '{"delete":{"status":{"id":2}}}', '{"limit":{"track":1}}', '{"text":null}',
    '{"text":5}', '{"warning":{}}', '{}', '[1]', '7', '"s"', '{"id":1,"text":"tr', ' ', '\t', 'x', '}', ',',
    '{"a":1}', '"text":"y"', 'null', '{"text":"\\u00e9"}', '{"a":{"b":[1,{"c":"}"}]}}'])
PAYLOADS = st.lists(st.lists(PAYLOAD_PARTS, max_size=3).map("".join), min_size=30, max_size=60)


def py_kind(p):
    import json
    if p.strip() == "":
        return "keep_alive"
    try:
        o = json.loads(p, parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
    except ValueError:
        return "malformed"
    if not isinstance(o, dict):
        return "malformed"
    if "delete" in o:
        return "delete"
    if "limit" in o:
        return "limit"
    if isinstance(o.get("text"), str):
        return "status"
    if "text" in o:
        return "status_without_text"
    return "other"


@SETTINGS
@given(PAYLOADS)
def test_feed_kinds_match_strict_python_json(spark, payloads):
    from quarry.operators.feed import parse_payloads
    df = spark.createDataFrame([(i, p) for i, p in enumerate(payloads)], "event_id long, payload string")
    for r in parse_payloads(df).collect():
        assert r["kind"] == py_kind(payloads[r["event_id"]]), payloads[r["event_id"]]
