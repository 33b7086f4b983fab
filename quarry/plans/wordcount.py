"""Word-count jobs over ``corpus_lines`` and merges of partial counts.

Inputs: ``corpus_lines(line_id, corpus, file_path, line_no, line)`` and
``count_lines(shard, line)``.  Every row counts, repeated rows included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.tokenize import tokenize
from quarry.operators.collocations import collocations
from quarry.operators.sketches import frequent_items
from quarry.operators.wordcount import (approx_distinct_words, count_words, distinct_words,
                                        explode_words, merge_partial_counts as merge_counts,
                                        partial_count_rejects as count_rejects, rank_top,
                                        tokens_per_file as file_token_stats)
from quarry.session import in_small_parts, new_work_dir
from quarry.sources.files import read_lines, read_tsv, write_lines, write_tsv
from quarry.sources.tables import CORPUS_LINES, COUNT_LINES, read_table, table_path

WORD_COUNT_SCHEMA = T.StructType([T.StructField("word", T.StringType()),
                                  T.StructField("count", T.LongType())])


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "corpus_lines")


# ---------------------------------------------------------------------------
# Publishing word counts

def write_word_counts(counts: DataFrame, path: str) -> None:
    """One ``word<TAB>count`` text line per row."""
    write_tsv(counts, path, ["word", "count"])


def read_word_counts(spark: SparkSession, path: str) -> DataFrame:
    """Read ``word<TAB>count`` lines, splitting at the last tab.

    Splitting at the last tab keeps words that themselves hold tabs (the
    ``space`` and ``delimiters`` tokenizers produce them) intact.
    """
    pattern = "(?s)\\A(.*)\\t([^\\t]*)\\z"
    return read_lines(spark, path, "value").select(
        F.regexp_extract("value", pattern, 1).alias("word"),
        F.regexp_extract("value", pattern, 2).cast("bigint").alias("count"))


def read_corpus(spark: SparkSession, path: str, input_format: str = "parquet") -> DataFrame:
    """Corpus lines from a corpus-lines Parquet table or from plain-text files.

    Text input gives ``file_path`` and ``line`` (no ids or corpus names).
    """
    if input_format == "text":
        return read_lines(spark, path, "line", with_file="file_path")
    if input_format != "parquet":
        raise ValueError(f"input_format must be 'parquet' or 'text', not {input_format!r}")
    return spark.read.schema(CORPUS_LINES).parquet(path)


def word_count_job(spark: SparkSession, input_path: str, output_path: str,
                   mode: str = "whitespace", first_field_only: bool = False,
                   input_format: str = "parquet") -> DataFrame:
    """Count the words of corpus lines and publish ``word<TAB>count`` lines.

    ``input_path`` is a corpus-lines Parquet table or, with
    ``input_format="text"``, plain-text files; ``output_path`` is a new
    folder.  Returns the published counts, read back from ``output_path``.
    """
    lines = read_corpus(spark, input_path, input_format).select("line")
    counts = count_words(lines, "line", mode, first_field_only=first_field_only)
    write_word_counts(counts, output_path)
    return read_word_counts(spark, output_path)


def _word_count(spark: SparkSession, folder: str, mode: str, first_field_only: bool = False) -> DataFrame:
    name = f"word_count_{mode}" + ("_first_field" if first_field_only else "")
    return word_count_job(spark, table_path(folder, "corpus_lines"), new_work_dir(spark, name),
                          mode, first_field_only)


def word_count_whitespace(spark: SparkSession, folder: str) -> DataFrame:
    """Words are maximal runs of non-ASCII-whitespace characters."""
    return _word_count(spark, folder, "whitespace")


def word_count_space(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens cut at every single space; the empty token counts."""
    return _word_count(spark, folder, "space")


def word_count_delimiters(spark: SparkSession, folder: str) -> DataFrame:
    """Words between spaces, double quotes, commas, parentheses and asterisks."""
    return _word_count(spark, folder, "delimiters")


def word_count_delimiters_first_field(spark: SparkSession, folder: str) -> DataFrame:
    """Delimiter words of the text before each line's first tab only."""
    return _word_count(spark, folder, "delimiters", first_field_only=True)


def word_count_regex_split(spark: SparkSession, folder: str) -> DataFrame:
    """Whitespace-run split keeping a leading empty token, dropping trailing ones."""
    return _word_count(spark, folder, "regex_split")


# ---------------------------------------------------------------------------
# Reports over whitespace words

def word_count_unique_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Whitespace word counts with re-read copies of a line (same ``line_id``) counted once.

    Few lines are copies.  Repeated ids are found first, from the ids alone, and
    only the lines that carry one are deduplicated.
    """
    lines = _lines(spark, folder).select("line_id", "line")
    repeated = lines.groupBy("line_id").count().where("count > 1").select("line_id")
    once = lines.join(repeated, "line_id", "left_anti")
    copies = lines.join(repeated, "line_id", "left_semi").dropDuplicates(["line_id"])
    return count_words(once.union(copies).select("line"))


def top_words(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The ``k`` most frequent whitespace words: rank, word, count."""
    return rank_top(count_words(_lines(spark, folder).select("line")), k)


def top_words_per_corpus(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent whitespace words of each corpus."""
    counts = count_words(_lines(spark, folder).select("corpus", "line"), by=["corpus"])
    return rank_top(counts, k, by=["corpus"])


def word_count_per_file(spark: SparkSession, folder: str) -> DataFrame:
    """Whitespace word counts per input file."""
    lines = _lines(spark, folder).select("file_path", "line_no", "line")
    # Lines of a file stay together in long stretches, so most of its counts are added up before the shuffle.
    return count_words(in_small_parts(lines, "line", "file_path", F.floor(F.col("line_no") / 5000)), by=["file_path"])


def file_keywords(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """``(file_path, rank, word, count, score)``: the words that set each file apart from the others.

    A word scores its count times the log of ``(files + 1) / (files with the word + 1)``.
    """
    files = _lines(spark, folder).agg(F.count_distinct("file_path")).first()[0]
    counts = word_count_per_file(spark, folder)
    holding = F.count(F.lit(1)).over(Window.partitionBy("word"))
    score = F.round(F.col("count") * F.log((files + 1) / (F.col("holding") + 1)), 6)
    best = Window.partitionBy("file_path").orderBy(F.desc("score"), "word")
    return (counts.withColumn("holding", holding).withColumn("score", score).where("score > 0")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("file_path", "rank", "word", "count", "score"))


def corpus_collocations(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    """Each corpus's hundred strongest collocations."""
    return collocations(_lines(spark, folder), k)


def word_count_per_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Whitespace word counts per corpus."""
    return count_words(_lines(spark, folder).select("corpus", "line"), by=["corpus"])


def tokens_per_file(spark: SparkSession, folder: str) -> DataFrame:
    """Per file: lines, blank lines, whitespace words, single-space tokens."""
    return file_token_stats(_lines(spark, folder).select("file_path", "line"))


def distinct_words_per_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Exact number of different whitespace words per corpus."""
    return distinct_words(_lines(spark, folder).select("corpus", "line"))


def approx_distinct_words_per_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """HyperLogLog estimate of the vocabulary size per corpus (well within 5%)."""
    return approx_distinct_words(_lines(spark, folder).select("corpus", "line"))


def approx_top_words(spark: SparkSession, folder: str, support: float = 0.001,
                     error: float = 0.0001) -> DataFrame:
    """Every word above ``support`` of all words, with counts within ``error``·N."""
    words = explode_words(_lines(spark, folder).select("line"), "line")
    return frequent_items(words, "word", support=support, error=error)


# ---------------------------------------------------------------------------
# Tokenized lines

def _tokenized(spark: SparkSession, folder: str, mode: str) -> DataFrame:
    return _lines(spark, folder).select("line_id", tokenize("line", mode).alias("tokens"))


def tokenize_whitespace(spark: SparkSession, folder: str) -> DataFrame:
    """``(line_id, tokens)``: runs of non-ASCII-whitespace characters."""
    return _tokenized(spark, folder, "whitespace")


def tokenize_space(spark: SparkSession, folder: str) -> DataFrame:
    """``(line_id, tokens)``: cut at every single space, empty tokens kept."""
    return _tokenized(spark, folder, "space")


def tokenize_delimiters(spark: SparkSession, folder: str) -> DataFrame:
    """``(line_id, tokens)``: cut at spaces, double quotes, commas, parentheses and asterisks."""
    return _tokenized(spark, folder, "delimiters")


def tokenize_regex_split(spark: SparkSession, folder: str) -> DataFrame:
    """``(line_id, tokens)``: whitespace-run split, leading empty token kept, trailing ones dropped."""
    return _tokenized(spark, folder, "regex_split")


# ---------------------------------------------------------------------------
# File round trips

def text_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Write every corpus line to a new plain-text folder and read it back."""
    out = new_work_dir(spark, "text_roundtrip")
    write_lines(_lines(spark, folder).select("line"), out, "line")
    return read_lines(spark, out, "line")


def tsv_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Write whitespace word counts as unquoted TSV and read them back typed."""
    out = new_work_dir(spark, "tsv_roundtrip")
    write_tsv(count_words(_lines(spark, folder).select("line")), out, ["word", "count"])
    return read_tsv(spark, out, WORD_COUNT_SCHEMA)


# ---------------------------------------------------------------------------
# Partial counts

def merge_partial_counts_job(spark: SparkSession, input_path: str, output_path: str,
                             rejects_path: str, input_format: str = "parquet") -> DataFrame:
    """Merge ``word<TAB>count`` shard lines into totals; quarantine bad lines.

    The input is a count-lines Parquet table or, with ``input_format="text"``,
    the shard files themselves (``shard`` is then each line's file path).
    Writes the totals as ``word<TAB>count`` lines to ``output_path`` and the
    malformed ``(shard, line)`` rows as Parquet to ``rejects_path``.
    """
    if input_format == "text":
        shards = read_lines(spark, input_path, "line", with_file="shard")
    else:
        shards = spark.read.schema(COUNT_LINES).parquet(input_path)
    count_rejects(shards).write.parquet(rejects_path)
    write_word_counts(merge_counts(shards), output_path)
    return read_word_counts(spark, output_path)


def merge_partial_counts(spark: SparkSession, folder: str) -> DataFrame:
    """One total per word over all valid partial-count lines."""
    base = new_work_dir(spark, "merge_partial_counts")
    return merge_partial_counts_job(spark, table_path(folder, "count_lines"),
                                    f"{base}/totals", f"{base}/rejects")


def partial_count_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """The partial-count rows that do not parse as word, tab, integer."""
    return count_rejects(read_table(spark, folder, "count_lines"))


# ---------------------------------------------------------------------------
# The same results in SQL (DuckDB dialect), over tables registered as views.

_WS = r"[ \t\n\x0B\f\r]"
_UWS = (r"[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
        r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]")

WHITESPACE_WORDS_SQL = f"""
SELECT w AS word FROM (
  SELECT unnest(regexp_split_to_array(line, '{_WS}+')) AS w FROM corpus_lines) WHERE w <> ''"""

WORD_COUNT_WHITESPACE_SQL = f"""
SELECT word, CAST(count(*) AS BIGINT) AS count FROM ({WHITESPACE_WORDS_SQL}) GROUP BY word"""

WORD_COUNT_UNIQUE_LINES_SQL = f"""
SELECT w AS word, CAST(count(*) AS BIGINT) AS count
FROM (SELECT unnest(regexp_split_to_array(line, '{_WS}+')) AS w
      FROM (SELECT line_id, any_value(line) AS line FROM corpus_lines GROUP BY line_id))
WHERE w <> '' GROUP BY w"""

WORD_COUNT_SPACE_SQL = """
SELECT word, CAST(count(*) AS BIGINT) AS count
FROM (SELECT unnest(string_split(line, ' ')) AS word FROM corpus_lines) GROUP BY word"""

WORD_COUNT_DELIMITERS_SQL = """
SELECT word, CAST(count(*) AS BIGINT) AS count
FROM (SELECT unnest(regexp_split_to_array(line, '[ ",()*]+')) AS word FROM corpus_lines)
WHERE word <> '' GROUP BY word"""

WORD_COUNT_DELIMITERS_FIRST_FIELD_SQL = """
SELECT word, CAST(count(*) AS BIGINT) AS count
FROM (SELECT unnest(regexp_split_to_array(split_part(line, chr(9), 1), '[ ",()*]+')) AS word
      FROM corpus_lines)
WHERE word <> '' GROUP BY word"""

REGEX_SPLIT_TOKENS_SQL = f"""
CASE WHEN line = '' THEN ['']
     WHEN regexp_full_match(line, '{_WS}*') THEN CAST([] AS VARCHAR[])
     ELSE regexp_split_to_array(regexp_replace(line, '{_WS}+$', ''), '{_WS}+') END"""

WORD_COUNT_REGEX_SPLIT_SQL = f"""
SELECT word, CAST(count(*) AS BIGINT) AS count
FROM (SELECT unnest({REGEX_SPLIT_TOKENS_SQL}) AS word FROM corpus_lines) GROUP BY word"""

TOP_WORDS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY count DESC, word) AS INTEGER) AS rank, word, count
FROM ({WORD_COUNT_WHITESPACE_SQL}) QUALIFY rank <= 20"""

TOP_WORDS_PER_CORPUS_SQL = f"""
SELECT corpus, CAST(row_number() OVER (PARTITION BY corpus ORDER BY count DESC, word) AS INTEGER) AS rank,
       word, count
FROM (SELECT corpus, w AS word, CAST(count(*) AS BIGINT) AS count
      FROM (SELECT corpus, unnest(regexp_split_to_array(line, '{_WS}+')) AS w FROM corpus_lines)
      WHERE w <> '' GROUP BY corpus, w)
QUALIFY rank <= 10"""

WORD_COUNT_PER_FILE_SQL = f"""
SELECT file_path, w AS word, CAST(count(*) AS BIGINT) AS count
FROM (SELECT file_path, unnest(regexp_split_to_array(line, '{_WS}+')) AS w FROM corpus_lines)
WHERE w <> '' GROUP BY file_path, w"""

FILE_KEYWORDS_SQL = f"""
WITH counts AS ({WORD_COUNT_PER_FILE_SQL}),
spread AS (SELECT word, count(*) AS holding FROM counts GROUP BY word),
scored AS (
  SELECT file_path, word, count,
         round(count * ln(((SELECT count(DISTINCT file_path) FROM corpus_lines) + 1) / (holding + 1)), 6) AS score
  FROM counts JOIN spread USING (word))
SELECT file_path, CAST(row_number() OVER (PARTITION BY file_path ORDER BY score DESC, word) AS INTEGER) AS rank,
       word, count, score
FROM scored WHERE score > 0 QUALIFY rank <= 10"""

CORPUS_COLLOCATIONS_SQL = f"""
WITH t AS (SELECT corpus, regexp_extract_all(line, '[^ \\t\\n\\x0B\\f\\r]+') AS w FROM corpus_lines),
p AS (SELECT corpus, w[i] AS first_word, w[i + 1] AS second_word, CAST(count(*) AS BIGINT) AS count
      FROM (SELECT corpus, w, unnest(range(1, len(w))) AS i FROM t) GROUP BY ALL),
c AS (SELECT *, sum(count) OVER (PARTITION BY corpus)::DOUBLE AS n,
             sum(count) OVER (PARTITION BY corpus, first_word)::DOUBLE AS f,
             sum(count) OVER (PARTITION BY corpus, second_word)::DOUBLE AS s FROM p),
g AS (SELECT *, round(2 * (count * ln(count / (f * s / n))
        + CASE WHEN f > count THEN (f - count) * ln((f - count) / (f * (n - s) / n)) ELSE 0 END
        + CASE WHEN s > count THEN (s - count) * ln((s - count) / ((n - f) * s / n)) ELSE 0 END
        + CASE WHEN n - f - s + count > 0
               THEN (n - f - s + count) * ln((n - f - s + count) / ((n - f) * (n - s) / n)) ELSE 0 END), 3) AS score
      FROM c WHERE count * n > f * s)
SELECT corpus, CAST(row_number() OVER (PARTITION BY corpus ORDER BY score DESC, first_word, second_word) AS INTEGER) AS rank,
       first_word, second_word, count, score FROM g WHERE score > 0 QUALIFY rank <= 100"""

WORD_COUNT_PER_CORPUS_SQL = f"""
SELECT corpus, w AS word, CAST(count(*) AS BIGINT) AS count
FROM (SELECT corpus, unnest(regexp_split_to_array(line, '{_WS}+')) AS w FROM corpus_lines)
WHERE w <> '' GROUP BY corpus, w"""

TOKENS_PER_FILE_SQL = f"""
SELECT file_path, CAST(count(*) AS BIGINT) AS lines,
       CAST(count(*) FILTER (WHERE regexp_full_match(line, '{_WS}*')) AS BIGINT) AS blank_lines,
       CAST(sum(len(list_filter(regexp_split_to_array(line, '{_WS}+'), lambda x: x <> ''))) AS BIGINT) AS words,
       CAST(sum(strlen(line) - strlen(replace(line, ' ', '')) + 1) AS BIGINT) AS space_tokens
FROM corpus_lines GROUP BY file_path"""

DISTINCT_WORDS_PER_CORPUS_SQL = f"""
SELECT corpus, CAST(count(DISTINCT w) AS BIGINT) AS distinct_words
FROM (SELECT corpus, unnest(regexp_split_to_array(line, '{_WS}+')) AS w FROM corpus_lines)
WHERE w <> '' GROUP BY corpus"""

TOKENIZE_WHITESPACE_SQL = f"""
SELECT line_id, list_filter(regexp_split_to_array(line, '{_WS}+'), lambda x: x <> '') AS tokens
FROM corpus_lines"""

TOKENIZE_SPACE_SQL = "SELECT line_id, string_split(line, ' ') AS tokens FROM corpus_lines"

TOKENIZE_DELIMITERS_SQL = """
SELECT line_id, list_filter(regexp_split_to_array(line, '[ ",()*]+'), lambda x: x <> '') AS tokens
FROM corpus_lines"""

TOKENIZE_REGEX_SPLIT_SQL = f"SELECT line_id, {REGEX_SPLIT_TOKENS_SQL} AS tokens FROM corpus_lines"

TEXT_ROUNDTRIP_SQL = "SELECT line FROM corpus_lines"

_PARSED_COUNT_LINES_SQL = f"""
WITH s AS (SELECT shard, line, regexp_replace(line, '^{_UWS}+|{_UWS}+$', '', 'g') AS t FROM count_lines),
p AS (SELECT shard, line, t, strpos(t, chr(9)) AS tp FROM s),
q AS (SELECT shard, line,
             CASE WHEN tp > 0 THEN substr(t, 1, tp - 1) END AS word,
             CASE WHEN tp > 0 THEN regexp_replace(substr(t, tp + 1), '^{_UWS}+|{_UWS}+$', '', 'g') END AS c
      FROM p)
SELECT shard, line, word, c,
       coalesce(regexp_full_match(c, '[+-]?[0-9]+') AND TRY_CAST(c AS BIGINT) IS NOT NULL, false) AS valid
FROM q"""

MERGE_PARTIAL_COUNTS_SQL = f"""
SELECT word, CAST(sum(CAST(c AS HUGEINT)) AS BIGINT) AS count
FROM ({_PARSED_COUNT_LINES_SQL}) WHERE valid GROUP BY word"""

PARTIAL_COUNT_REJECTS_SQL = f"SELECT shard, line FROM ({_PARSED_COUNT_LINES_SQL}) WHERE NOT valid"
