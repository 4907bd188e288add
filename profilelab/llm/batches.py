"""Shared helpers: running Python code over Arrow batches of texts."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from profilelab.session import ship_package

GROUP_CHARS = 1 << 20


def map_batches(df: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
                schema: str) -> DataFrame:
    """``df.mapInArrow`` with this package importable in the workers."""
    ship_package(df.sparkSession)
    return df.mapInArrow(function, schema)


def in_parts(batches: Iterable[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """Batches cut into shorter ones, for work whose results take much more memory than what it reads."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def text_groups(texts: Iterable[str | bytes | None], chars: int = GROUP_CHARS) -> Iterator[list]:
    """Consecutive texts in lists of about ``chars`` characters, so that what is built from a list stays small.

    A null becomes an empty text; a longer text forms a list of its own.
    """
    group, held = [], 0
    for text in texts:
        text = text or ""
        if group and held + len(text) > chars:
            yield group
            group, held = [], 0
        group.append(text)
        held += len(text)
    if group:
        yield group


def tokenizer_file(name: str, path: str | None = None) -> str:
    """The text of a tokenizer file: ``path``, or ``name`` in the folder that TOKENIZER_DIR names.

    It is read on the driver and travels to the workers with the job, since
    the file need not exist on their machines.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()
