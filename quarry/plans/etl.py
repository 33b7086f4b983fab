"""Line-level extract jobs: address validation, label routing, typed point scans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.operators import address as addr
from quarry.operators import routing
from quarry.session import new_work_dir
from quarry.sources.batch_table import load_batches, read_batches
from quarry.sources.files import parse_delimited, read_lines
from quarry.sources.tables import ADDRESS_LINES, RECORD_LINES, read_table, table_path

POINT_SCHEMA = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])


# ---------------------------------------------------------------------------
# Addresses

def _line_input(spark: SparkSession, path: str, schema, input_format: str) -> tuple[DataFrame, tuple]:
    """Lines from a Parquet table (with ``line_id``) or from plain-text files (with ``file_path``)."""
    if input_format == "text":
        return read_lines(spark, path, "line", with_file="file_path"), ("file_path",)
    if input_format != "parquet":
        raise ValueError(f"input_format must be 'parquet' or 'text', not {input_format!r}")
    return spark.read.schema(schema).parquet(path), ("line_id",)


def address_flags_job(spark: SparkSession, input_path: str, output_path: str,
                      input_format: str = "parquet") -> DataFrame:
    """Flag every address line and publish ``line<TAB>Y|N`` text lines.

    The input is an address-lines Parquet table or, with
    ``input_format="text"``, plain-text files.
    """
    lines, keep = _line_input(spark, input_path, ADDRESS_LINES, input_format)
    flags = addr.address_flags(lines, keep=keep)
    flags.select(addr.flag_lines(flags).alias("value")).write.option("lineSep", "\n").text(output_path)
    return flags


def address_flags(spark: SparkSession, folder: str) -> DataFrame:
    """``(line_id, line, valid)`` for every address line, repeated rows included."""
    return address_flags_job(spark, table_path(folder, "address_lines"), new_work_dir(spark, "address_flags"))


def address_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Place, state, ZIP and ZIP extension of every line (nulls when invalid)."""
    fields = addr.with_address_fields(read_table(spark, folder, "address_lines"))
    return fields.select("line_id", "place", "state", "zip", "zip_ext")


def address_flag_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per input file: lines, valid lines, invalid lines."""
    return addr.flag_summary(addr.address_flags(read_table(spark, folder, "address_lines"), keep=("file_path",)))


ADDRESSES = T.StructType([T.StructField(name, T.LongType() if name == "line_id" else T.StringType())
                          for name in ("state", "zip", "zip_ext", "place", "line_id", "file_path")])


def load_addresses(lines: DataFrame, path: str) -> None:
    """Load address batches (the lines of one ``file_path`` each) into the table at ``path``.

    What a batch brings replaces what the table held for it.  Valid lines are
    partitioned by state; the others are set aside in the same load.
    """
    fields = addr.with_address_fields(lines.dropDuplicates(["line_id"])).withColumn("state", F.upper("state"))
    load_batches(fields.withColumn("line", F.when(~F.col("valid"), F.col("line"))), lines.select("file_path"), path, "valid", "state")


def loaded_addresses(spark: SparkSession, path: str) -> DataFrame:
    """The valid addresses of every batch as it was loaded last."""
    schema = T.StructType([*ADDRESSES, T.StructField("valid", T.BooleanType())])
    return read_batches(spark, path, schema, "file_path").where("valid").drop("valid")


def invalid_addresses(spark: SparkSession, path: str) -> DataFrame:
    """``(line_id, file_path, line)`` of the lines set aside."""
    schema = T.StructType([*ADDRESS_LINES, T.StructField("valid", T.BooleanType())])
    return read_batches(spark, path, schema, "file_path").where("NOT valid").drop("valid")


def address_table_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load all address batches, a part of them twice, and read the table of valid addresses."""
    lines, path = read_table(spark, folder, "address_lines"), new_work_dir(spark, "address_table")
    load_addresses(lines.where(F.crc32("file_path") % 2 == 0), path)
    load_addresses(lines, path)
    return loaded_addresses(spark, path)


def address_state_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Valid lines per state code (case-folded) and those with a ZIP extension."""
    return addr.state_counts(addr.with_address_fields(read_table(spark, folder, "address_lines")))


# ---------------------------------------------------------------------------
# Label routing

def route_records_job(spark: SparkSession, input_path: str, output_path: str,
                      input_format: str = "parquet", strict: bool = False) -> DataFrame:
    """Parse record lines once and write label-1, label-0 and rejects outputs.

    The input is a record-lines Parquet table or, with ``input_format="text"``,
    plain-text files.  With ``strict``, a malformed record fails the job.
    """
    lines, _ = _line_input(spark, input_path, RECORD_LINES, input_format)
    parsed = routing.parse_records(lines, strict=strict)
    routing.write_routes(parsed, output_path)
    return parsed


def route_by_label(spark: SparkSession, folder: str) -> DataFrame:
    """``(line_id, label, x, y)`` of every well-formed record labelled 1 or 0."""
    parsed = route_records_job(spark, table_path(folder, "record_lines"), new_work_dir(spark, "route_by_label"))
    return routing.routed(parsed)


def route_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Records with an accepted label but missing or colon-less feature tokens."""
    return routing.rejected(routing.parse_records(read_table(spark, folder, "record_lines")))


def route_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per record file: rows routed to 1 and 0, dropped and rejected."""
    return routing.route_summary(routing.parse_records(read_table(spark, folder, "record_lines")))


# ---------------------------------------------------------------------------
# Points

def scan_points(lines: DataFrame, line_col: str = "line", keep=("point_id",)) -> DataFrame:
    """``x<TAB>y`` text into typed doubles; bad or missing fields become null."""
    p = parse_delimited(line_col, POINT_SCHEMA, "\t")
    return lines.select(*keep, p["x"].alias("x"), p["y"].alias("y"))


def typed_point_scan(spark: SparkSession, folder: str) -> DataFrame:
    """``(point_id, x, y)`` for every point line, no row dropped."""
    return scan_points(read_table(spark, folder, "point_lines"))


# ---------------------------------------------------------------------------
# The same results in SQL (DuckDB dialect).

_UWS = (r"[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
        r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]")
_ADDR = r"(?s)(.*) ([A-Za-z]{2}) ([0-9]{5})(-([0-9]{4}))?"

_ADDRESS_PARSED_SQL = f"""
SELECT line_id, file_path, line, s, coalesce(regexp_full_match(s, '{_ADDR}'), false) AS valid
FROM (SELECT *, regexp_replace(line, '^{_UWS}+|{_UWS}+$', '', 'g') AS s FROM address_lines)"""

ADDRESS_FLAGS_SQL = f"SELECT line_id, line, valid FROM ({_ADDRESS_PARSED_SQL})"

ADDRESS_FIELDS_SQL = f"""
SELECT line_id,
       CASE WHEN valid THEN regexp_extract(s, '{_ADDR}', 1) END AS place,
       CASE WHEN valid THEN regexp_extract(s, '{_ADDR}', 2) END AS state,
       CASE WHEN valid THEN regexp_extract(s, '{_ADDR}', 3) END AS zip,
       CASE WHEN valid AND regexp_extract(s, '{_ADDR}', 5) <> '' THEN regexp_extract(s, '{_ADDR}', 5) END AS zip_ext
FROM ({_ADDRESS_PARSED_SQL})"""

ADDRESS_TABLE_LOAD_SQL = f"""
SELECT DISTINCT upper(f.state) AS state, f.zip, f.zip_ext, f.place, f.line_id, l.file_path
FROM ({ADDRESS_FIELDS_SQL}) f JOIN address_lines l USING (line_id) WHERE f.state IS NOT NULL"""

ADDRESS_FLAG_SUMMARY_SQL = f"""
SELECT file_path, CAST(count(*) AS BIGINT) AS lines,
       CAST(count(*) FILTER (WHERE valid) AS BIGINT) AS valid_lines,
       CAST(count(*) FILTER (WHERE NOT valid) AS BIGINT) AS invalid_lines
FROM ({_ADDRESS_PARSED_SQL}) GROUP BY file_path"""

ADDRESS_STATE_COUNTS_SQL = f"""
SELECT upper(state) AS state, CAST(count(*) AS BIGINT) AS lines,
       CAST(count(zip_ext) AS BIGINT) AS zip_ext_lines
FROM ({ADDRESS_FIELDS_SQL}) WHERE state IS NOT NULL GROUP BY upper(state)"""

_RECORDS_PARSED_SQL = """
SELECT line_id, file_path, line, t[1] AS label,
       string_split(t[2], ':')[2] AS x, string_split(t[3], ':')[2] AS y,
       CASE WHEN NOT coalesce(t[1] IN ('1', '0'), false) THEN 'dropped'
            WHEN string_split(t[2], ':')[2] IS NULL OR string_split(t[3], ':')[2] IS NULL THEN 'rejected'
            ELSE t[1] END AS route
FROM (SELECT *, string_split(line, ' ') AS t FROM record_lines)"""

ROUTE_BY_LABEL_SQL = f"SELECT line_id, label, x, y FROM ({_RECORDS_PARSED_SQL}) WHERE route IN ('1', '0')"

ROUTE_REJECTS_SQL = f"SELECT line_id, label, line FROM ({_RECORDS_PARSED_SQL}) WHERE route = 'rejected'"

ROUTE_SUMMARY_SQL = f"""
SELECT file_path,
       CAST(count(*) FILTER (WHERE route = '1') AS BIGINT) AS ones,
       CAST(count(*) FILTER (WHERE route = '0') AS BIGINT) AS zeros,
       CAST(count(*) FILTER (WHERE route = 'dropped') AS BIGINT) AS dropped,
       CAST(count(*) FILTER (WHERE route = 'rejected') AS BIGINT) AS rejected
FROM ({_RECORDS_PARSED_SQL}) GROUP BY file_path"""

_NUM = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"

TYPED_POINTS_SQL = f"""
SELECT point_id,
       CASE WHEN regexp_full_match(trim(f[1], ' '), '{_NUM}') THEN CAST(trim(f[1], ' ') AS DOUBLE) END AS x,
       CASE WHEN regexp_full_match(trim(f[2], ' '), '{_NUM}') THEN CAST(trim(f[2], ' ') AS DOUBLE) END AS y
FROM (SELECT point_id, string_split(line, chr(9)) AS f FROM point_lines)"""

TYPED_POINT_SCAN_SQL = TYPED_POINTS_SQL
