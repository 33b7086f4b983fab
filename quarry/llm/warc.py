"""WARC archives: writing records from a table, and a splittable reader.

An archive is a row of gzip members, one per record.  A reading task gets a byte
range of a file and looks for gzip magic numbers in it.  A candidate counts as a
record only if its first bytes inflate to a WARC header; the task owns every
record that starts inside its range and reads the last one past the range's end.

Records follow each other without a gap, so bytes that belong to no record are
damaged: :func:`lost_ranges` lists them.
"""

from __future__ import annotations

import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from quarry.llm.tables import stored

SPLIT_BYTES = 64 << 20
LEAST_SHARED_BYTES = 1000
_MAGIC = b"\x1f\x8b\x08"
_READ = 1 << 18
_URN = "urn:page:"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_WRITTEN = "file string, bytes long, records long"
_RECORDS = ("file string, offset long, length long, record_id string, record_type string, refers_to string, uri string, "
            "payload binary")


def _header(fields: dict[str, str | None]) -> bytes:
    lines = [f"{name}: {re.sub(r'[\r\n]+', ' ', value)}" for name, value in fields.items() if value is not None]
    return ("\r\n".join(["WARC/1.1", *lines]) + "\r\n\r\n").encode()


def _record(page_id: int | None, uri: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One gzip member: a response with its payload, or a revisit that names an earlier response."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    revisit = refers_to is not None
    block = http if revisit else http + payload
    header = _header({
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<{_URN}{page_id}>" if page_id is not None else f"<urn:uuid:{uuid.uuid4()}>",
        "WARC-Date": "1970-01-01T00:00:00Z", "WARC-Target-URI": uri, "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Refers-To": f"<{_URN}{refers_to}>" if revisit else None, "WARC-Profile": _PROFILE if revisit else None,
        "Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))})
    packer = zlib.compressobj(level=3, wbits=31)
    return packer.compress(header + block + b"\r\n\r\n") + packer.flush()


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", uri_col: str = "url",
                   text_col: str = "html") -> DataFrame:
    """Write one record per row of ``pages`` to WARC files below ``folder``; returns the list of files.

    The payload is the text in UTF-8, empty for null.  Of equal payloads of at
    least 1000 bytes only the one with the largest id is stored; the others
    revisit it.  Rows that repeat that id, and rows without an id, are stored in
    full.  A retried task writes a new file: only files on the returned list count.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = pages.select(F.col(id_col).alias("id"), F.col(uri_col).alias("uri"), text.alias("text"), F.sha1(text).alias("digest"))
    copies = (rows.where(F.octet_length("text") >= LEAST_SHARED_BYTES).groupBy("digest")
              .agg(F.max("id").alias("first"), F.count("*").alias("n")).where("n > 1 and first is not null"))
    named = rows.join(stored(copies.select("digest", "first"), "shared-payloads"), "digest", "left")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = pyarrow.fs.FileSystem.from_uri(folder if "://" in folder or folder.startswith("file:") else f"file://{folder}")
        files.create_dir(root, recursive=True)
        name, size, records = f"{uuid.uuid4().hex}.warc.gz", 0, 0
        with files.open_output_stream(f"{root}/{name}", compression=None) as out:
            for batch in batches:
                for id_, uri, text, digest, first in zip(*(batch.column(c) for c in ("id", "uri", "text", "digest", "first"))):
                    id_, first = id_.as_py(), first.as_py()
                    refers_to = first if id_ is not None and first != id_ else None
                    size += out.write(_record(id_, uri.as_py(), text.as_py().encode(), digest.as_py(), refers_to))
                    records += 1
        if records:
            yield pa.RecordBatch.from_pydict({"file": [f"{folder}/{name}"], "bytes": pa.array([size], pa.int64()),
                                              "records": pa.array([records], pa.int64())})
        else:
            files.delete_file(f"{root}/{name}")

    return stored(named.select("id", "uri", "text", "digest", "first").mapInArrow(write, _WRITTEN), "archives")


def _members(file: pa.NativeFile, start: int, stop: int) -> Iterator[tuple[int, int, bytes]]:
    """Offset, packed length and content of each record whose gzip member starts in ``start <= offset < stop``."""
    held, at = b"", start  # bytes read but not used, and the place of the first of them

    def more() -> bytes:
        file.seek(at + len(held))
        return file.read(_READ)

    while at < stop:
        if len(held) < len(_MAGIC):
            new = more()
            if not new:
                return
            held += new
        found = held.find(_MAGIC)
        if found < 0:
            if not (new := more()):
                return
            at, held = at + len(held) - 2, held[-2:] + new  # the magic number may be cut in two
            continue
        at, held = at + found, held[found:]
        if at >= stop:
            return
        unpacker, parts, used, valid = zlib.decompressobj(wbits=31), [], 0, None
        while True:
            try:
                parts.append(unpacker.decompress(held[used:]))
            except zlib.error:
                valid = False
            used = len(held)
            if valid is None and (len(parts[0]) >= 5 or unpacker.eof):
                valid = b"".join(parts).startswith(b"WARC/")
            if valid is False or unpacker.eof:
                break
            if not (new := more()):
                valid = False
                break
            held += new
        if valid:
            used = len(held) - len(unpacker.unused_data)
            yield at, used, b"".join(parts)
        else:
            used = 1
        at, held = at + used, held[used:]


def _parsed(record: bytes) -> dict[str, str | bytes | None]:
    """Header fields in lower case, and the ``payload`` behind the block's own HTTP header, if it has one."""
    header, _, rest = record.partition(b"\r\n\r\n")
    fields = {name.strip().lower(): value.strip() for name, _, value in
              (line.partition(":") for line in header.decode("utf-8", "replace").split("\r\n")[1:])}
    block = rest[:int(fields.get("content-length", len(rest)))]
    if fields.get("content-type", "").startswith("application/http"):
        block = block.partition(b"\r\n\r\n")[2]
    return fields | {"payload": block if fields.get("warc-type") != "revisit" else None}


def read_archives(files: DataFrame, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """All records of the WARC files listed in ``files(file, bytes)``.

    Returns ``file, offset, length, record_id, record_type, refers_to, uri, payload``;
    a revisit has no payload of its own.  ``split_bytes`` changes how many tasks
    share a file, not the records.  Damaged records are left out; see :func:`lost_ranges`.
    """
    starts = F.sequence(F.lit(0).cast("long"), F.greatest(F.col("bytes") - 1, F.lit(0)), F.lit(split_bytes).cast("long"))
    splits = files.select("file", "bytes", F.explode(starts).alias("start"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for split in (row for batch in batches for row in batch.to_pylist()):
            system, path = pyarrow.fs.FileSystem.from_uri(split["file"] if ":" in split["file"] else f"file://{split['file']}")
            with system.open_input_file(path) as file:
                rows, size = [], 0
                for offset, length, record in _members(file, split["start"], min(split["start"] + split_bytes, split["bytes"])):
                    f = _parsed(record)
                    rows.append((split["file"], offset, length, (f.get("warc-record-id") or "").strip("<>"), f.get("warc-type"),
                                 (f["warc-refers-to"].strip("<>") if "warc-refers-to" in f else None),
                                 f.get("warc-target-uri"), f["payload"]))
                    size += len(record)
                    if size > 8 << 20:
                        yield _batch(rows)
                        rows, size = [], 0
                if rows:
                    yield _batch(rows)

    tasks = files.agg(F.sum(F.ceil(F.col("bytes") / split_bytes))).first()[0] or 1
    return splits.repartition(int(tasks)).mapInArrow(read, _RECORDS)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    types = [pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.string(), pa.binary()]
    names = [column.split()[0] for column in _RECORDS.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(values, kind) for values, kind in zip(zip(*rows), types)], names)


def lost_ranges(records: DataFrame, files: DataFrame) -> DataFrame:
    """The stretches of ``files(file, bytes)`` that belong to none of the ``records`` read from them.

    Returns ``file, start, stop``, one row per gap: a damaged record, several in a
    row, or the end of a file that was cut short.  A file cut exactly between two
    records shows only against the size it should have, which ``bytes`` may give.
    """
    ends = files.select("file", F.col("bytes").alias("offset"), F.lit(0).cast("long").alias("length"))
    before = Window.partitionBy("file").orderBy("offset", "length")
    start = F.coalesce(F.lag(F.col("offset") + F.col("length")).over(before), F.lit(0))
    placed = records.select("file", "offset", "length").union(ends)
    return placed.select("file", start.alias("start"), F.col("offset").alias("stop")).where("start < stop")


def page_payloads(records: DataFrame, files: DataFrame) -> DataFrame:
    """Per page record its full payload's size and digest, revisits resolved through the response they name.

    Returns ``page_id, payload_bytes, payload_digest, record_type, refers_to``.
    Fails if any part of the ``files`` that the records come from is damaged.
    """
    number = {c: F.regexp_extract(c, f"^{_URN}(-?[0-9]+)$", 1) for c in ("record_id", "refers_to")}
    number = {c: F.when(n != "", n).cast("long") for c, n in number.items()}
    rows = stored(records.select("file", "offset", "length", number["record_id"].alias("page_id"), F.octet_length("payload").cast("long").alias("payload_bytes"),
                                 F.sha1("payload").alias("payload_digest"), "record_type", number["refers_to"].alias("refers_to")), "page-records")
    if lost := lost_ranges(rows, files).first():
        raise ValueError(f"{lost['file']} is damaged from byte {lost['start']} to {lost['stop']}")
    rows = rows.drop("file", "offset", "length")
    responses = rows.where("record_type = 'response' and page_id is not null")
    named = responses.groupBy(F.col("page_id").alias("refers_to")).agg(
        F.max("payload_bytes").alias("payload_bytes"), F.max("payload_digest").alias("payload_digest"))
    revisits = rows.where("record_type = 'revisit'").select("page_id", "record_type", "refers_to").join(named, "refers_to", "left")
    return rows.where("record_type <> 'revisit'").unionByName(revisits)
