"""A data source for folders of photo files that leaves out no name.

Spark's own file readers pass over names that start with ``_`` or ``.``, even
where the exact path is given, and photo ids may start so.  This source lists
the folder itself and deals its files to tasks by size.  It reads any storage
that ``pyarrow.fs`` can open: local paths and ``file:``, ``hdfs:``, ``s3:`` and
``gs:`` addresses.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

SCHEMA = "path string, modified_at timestamp_ntz, n_bytes bigint, content binary"
ARROW_SCHEMA = pa.schema([("path", pa.string()), ("modified_at", pa.timestamp("us")), ("n_bytes", pa.int64()), ("content", pa.binary())])

#: Bytes of files that a task reads, what a file counts for besides its size, and the bytes that are in memory at a time.
TASK_BYTES, FILE_COST, BATCH_BYTES = 64 << 20, 16 << 10, 8 << 20


@dataclass
class Files(InputPartition):
    """Files that one task reads: path in its file system and time of change in microseconds."""

    files: list[tuple[str, int]]


def open_folder(folder: str) -> tuple[fs.FileSystem, str, str]:
    """The file system of a folder, the folder's path in it, and what stands before such paths in full addresses."""
    system, path = fs.FileSystem.from_uri(folder)
    address = folder.split("?")[0].rstrip("/")
    return system, path, address.removesuffix(path.rstrip("/"))


class PhotoFolderReader(DataSourceReader):
    def __init__(self, folder: str, task_bytes: int):
        self.folder, self.task_bytes = folder, task_bytes

    def partitions(self) -> list[Files]:
        system, path, _ = open_folder(self.folder)
        dealt, held = [Files([])], 0
        for found in sorted(system.get_file_info(fs.FileSelector(path, recursive=True)), key=lambda info: info.path):
            if found.type != fs.FileType.File:
                continue
            if held and held + found.size + FILE_COST > self.task_bytes:
                dealt.append(Files([]))
                held = 0
            dealt[-1].files.append((found.path, (found.mtime_ns or 0) // 1000))
            held += found.size + FILE_COST
        return dealt

    def read(self, partition: Files) -> Iterator[pa.RecordBatch]:
        system, _, before = open_folder(self.folder)
        rows, held = [], 0
        for path, changed in partition.files:
            with system.open_input_stream(path) as stream:
                content = stream.read()
            rows.append((before + path, changed, len(content), content))
            held += len(content)
            if held > BATCH_BYTES:
                yield self.batch(rows)
                rows, held = [], 0
        yield self.batch(rows)

    @staticmethod
    def batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([row[i] for row in rows], field.type) for i, field in enumerate(ARROW_SCHEMA)], schema=ARROW_SCHEMA)


class PhotoFolder(DataSource):
    """``spark.read.format("photo_folder").load(folder)``; the option ``task_bytes`` sets how much a task reads."""

    @classmethod
    def name(cls) -> str:
        return "photo_folder"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> PhotoFolderReader:
        return PhotoFolderReader(self.options["path"], int(self.options.get("task_bytes", TASK_BYTES)))
