"""Address-line validation by its ``STATE ZIP`` ending.

A line is valid when, stripped of Unicode whitespace, it is: any text, one
space, two ASCII letters (the state, either case), one space, five ASCII
digits (the ZIP) and optionally a hyphen with four ASCII digits.  Every row is
kept; the original, unstripped line is returned with its flag.  A null line
is invalid.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.text import ustrip

# place, state, ZIP, optional ZIP extension; DOTALL so "any text" spans any character.
ADDRESS_PATTERN = "(?s)\\A(.*) ([A-Za-z]{2}) ([0-9]{5})(?:-([0-9]{4}))?\\z"


def with_address_fields(df: DataFrame, line_col: str = "line") -> DataFrame:
    """Adds ``valid``, ``place``, ``state``, ``zip`` and ``zip_ext`` (null when invalid)."""
    s = ustrip(line_col)
    valid = F.coalesce(s.rlike(ADDRESS_PATTERN), F.lit(False))

    def group(i):
        return F.when(valid, F.regexp_extract(s, ADDRESS_PATTERN, i))

    ext = group(4)
    return df.select("*", valid.alias("valid"), group(1).alias("place"), group(2).alias("state"),
                     group(3).alias("zip"), F.when(ext != "", ext).alias("zip_ext"))


def address_flags(df: DataFrame, line_col: str = "line", keep=("line_id",)) -> DataFrame:
    """``(*keep, line, valid)`` for every row; a null line is invalid."""
    valid = F.coalesce(ustrip(line_col).rlike(ADDRESS_PATTERN), F.lit(False))
    return df.select(*keep, line_col, valid.alias("valid"))


def flag_lines(flags: DataFrame, line_col: str = "line"):
    """``line<TAB>Y`` or ``line<TAB>N`` text for each flagged row."""
    return F.concat(F.col(line_col), F.lit("\t"), F.when(F.col("valid"), "Y").otherwise("N"))


def flag_summary(flags: DataFrame, by: str = "file_path") -> DataFrame:
    """Per group: lines, valid lines and invalid lines."""
    return flags.groupBy(by).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("valid"), True)).alias("valid_lines"),
        F.count(F.when(~F.col("valid"), True)).alias("invalid_lines"))


def state_counts(fields: DataFrame) -> DataFrame:
    """Valid lines per upper-cased state, and how many carry a ZIP extension."""
    return (fields.where("valid").groupBy(F.upper("state").alias("state"))
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count("zip_ext").alias("zip_ext_lines")))
