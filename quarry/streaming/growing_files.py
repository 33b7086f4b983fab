"""A streaming source for text files that are still being written.

Spark's file source takes a file once and as a whole.  This one remembers how
far each file has been read, so appended lines arrive with the next micro-batch.
A line counts once its line feed is there; until then it is held back.

Register it with ``spark.dataSource.register(GrowingFiles)`` and read it with
``spark.readStream.format("growing_files").load(folder)``.
"""

from __future__ import annotations

import io
import posixpath
from collections.abc import Iterator
from dataclasses import dataclass
from fnmatch import fnmatch

import pyarrow as pa
from pyarrow import fs
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

_BLOCK = 1 << 16
_BATCH_BYTES = 1 << 22


def _file_system(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path) if ":" in path.split("/")[0] else (fs.LocalFileSystem(), path)


@dataclass
class Stretch(InputPartition):
    """The lines of a file that begin between two bytes."""

    path: str
    start: int
    end: int


class GrowingFiles(DataSource):
    """Lines appended to the files of one folder, as ``file, position`` (of the first byte) and ``line``.

    Options: ``path``; ``glob``, a pattern for file names (default ``*``);
    ``stretchBytes``, about how much one task reads (default 64 MB).  Files may
    be added at any time and may only grow.  Every executor and the driver must
    reach ``path``.  The checkpoint keeps one number per file.
    """

    @classmethod
    def name(cls) -> str:
        return "growing_files"

    def schema(self) -> str:
        return "file string, position long, line string"

    def streamReader(self, schema) -> DataSourceStreamReader:
        return _GrowingReader(self.options["path"], self.options.get("glob", "*"),
                              int(self.options.get("stretchBytes", 64 << 20)))


class _GrowingReader(DataSourceStreamReader):
    def __init__(self, path: str, glob: str, stretch: int):
        self.path, self.glob, self.stretch = path, glob, stretch
        self.known: dict[str, int] = {}

    def initialOffset(self) -> dict:
        return {}

    def latestOffset(self) -> dict:
        """For each file, where its last complete line ends."""
        system, folder = _file_system(self.path)
        files = system.get_file_info(fs.FileSelector(folder))
        self.known = {posixpath.basename(f.path): self._complete(system, f) for f in files
                      if f.is_file and fnmatch(f.base_name, self.glob)}
        return dict(sorted(self.known.items()))

    def _complete(self, system: fs.FileSystem, file: fs.FileInfo) -> int:
        known, end = self.known.get(file.base_name, 0), file.size
        if end <= known:
            return known
        with system.open_input_file(file.path) as data:
            while end > known:
                start = max(known, end - _BLOCK)
                found = data.read_at(end - start, start).rfind(b"\n")
                if found >= 0:
                    return start + found + 1
                end = start
        return known

    def partitions(self, start: dict, end: dict) -> list[Stretch]:
        return [Stretch(f"{self.path.rstrip('/')}/{name}", at, min(at + self.stretch, upto))
                for name, upto in end.items() for at in range(start.get(name, 0), upto, self.stretch)]

    def read(self, partition: Stretch) -> Iterator[pa.RecordBatch]:
        system, path = _file_system(partition.path)
        with io.BufferedReader(system.open_input_file(path), _BLOCK) as data:
            at = partition.start
            if at:  # a line that began before belongs to the stretch before
                data.seek(at - 1)
                at += len(data.readline()) - 1
            positions, lines, size = [], [], 0
            while at < partition.end:
                line = data.readline()
                positions.append(at)
                lines.append(line[:-1].decode(errors="replace"))
                at, size = at + len(line), size + len(line)
                if size >= _BATCH_BYTES or at >= partition.end:
                    yield pa.RecordBatch.from_pydict({
                        "file": pa.array([posixpath.basename(path)] * len(lines), pa.string()),
                        "position": pa.array(positions, pa.int64()), "line": pa.array(lines, pa.string())})
                    positions, lines, size = [], [], 0
