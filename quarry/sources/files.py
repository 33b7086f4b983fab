"""Plain-text and tab-separated files.

Lines are written and read with ``\\n`` as the only separator, so a trailing
CR, tabs, edge spaces and empty lines survive a round trip unchanged (the
default reader would also split at CR).  A value holding LF cannot be one
record of a line-oriented file.

Tab-separated files carry no header, quoting or escaping: fields are joined
with tabs exactly as they are and read back with a declared schema.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LINE_SEP = "\n"
_NO_QUOTING = {"sep": "\t", "quote": "\u0000", "escape": "\u0000", "header": "false",
               "lineSep": LINE_SEP, "ignoreLeadingWhiteSpace": "false",
               "ignoreTrailingWhiteSpace": "false", "nullValue": "\u0000null\u0000"}


def _marked(value):
    """The lines to write, with a second U+FEFF where a file's first line starts with one.

    Readers take one such mark at the start of a file for a byte order mark and drop it.
    """
    first_of_task = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)) == 0
    return F.when(first_of_task & value.startswith("\ufeff"), F.concat(F.lit("\ufeff"), value)).otherwise(value)


def write_lines(df: DataFrame, path: str, col: str = "line", mode: str = "errorifexists") -> None:
    """Write one text line per row of ``col`` into the folder ``path``."""
    df.select(_marked(F.col(col)).alias("value")).write.mode(mode).option("lineSep", LINE_SEP).text(path)


def read_lines(spark: SparkSession, path: str, col: str = "line", with_file: str | None = None) -> DataFrame:
    """Read a file or folder of text files, one row per line, as ``col string``.

    ``with_file`` names an extra leading column holding each line's file path.
    """
    schema = T.StructType([T.StructField("value", T.StringType())])
    df = spark.read.schema(schema).option("lineSep", LINE_SEP).text(path)
    cols = [F.col("value").alias(col)]
    if with_file:
        cols.insert(0, F.col("_metadata.file_path").alias(with_file))
    return df.select(*cols)


def tsv_line(cols: Sequence[str]):
    """``c1<TAB>c2...`` with nulls written as empty fields."""
    return F.concat_ws("\t", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in cols])


def write_tsv(df: DataFrame, path: str, cols: Sequence[str] | None = None,
              mode: str = "errorifexists") -> None:
    """Write rows as unquoted tab-separated text lines, without a header."""
    cols = list(cols or df.columns)
    df.select(_marked(tsv_line(cols)).alias("value")).write.mode(mode).option("lineSep", LINE_SEP).text(path)


def read_tsv(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Read unquoted tab-separated text with a declared schema.

    Quote and escape characters are disabled, so double quotes, commas and
    backslashes are ordinary characters.  Fields that do not fit their type
    become null.
    """
    return spark.read.schema(schema).options(**_NO_QUOTING).csv(path)


def parse_delimited(line, schema: T.StructType, sep: str = "\t"):
    """Parse a delimited text column into a struct of the declared schema.

    Field ``i`` is the ``i``-th piece of the line cut at ``sep``; missing
    pieces are null, extra pieces are ignored.  Numeric fields accept only
    plain decimal or scientific literals (after trimming spaces) and are null
    otherwise; string fields are kept as they are.
    """
    from quarry.functions.text import to_bigint_strict, to_double_strict
    line = F.col(line) if isinstance(line, str) else line
    parts = F.split(line, _regex_quote(sep), -1)
    fields = []
    for i, f in enumerate(schema.fields):
        piece = F.get(parts, i)
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            v = to_double_strict(piece).cast(f.dataType)
        elif isinstance(f.dataType, (T.LongType, T.IntegerType, T.ShortType)):
            v = to_bigint_strict(F.trim(piece)).try_cast(f.dataType)
        else:
            v = piece.cast(f.dataType)
        fields.append(v.alias(f.name))
    return F.struct(*fields)


def _regex_quote(s: str) -> str:
    return "".join("\\" + ch if ch in ".[]{}()\\*+?^$|" else ch for ch in s)
