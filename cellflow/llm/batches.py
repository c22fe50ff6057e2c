"""Feeding text columns to vectorised functions in pieces of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellflow.sources.storage import run_folder

#: Scratch arrays take up to a hundred times the text, in each of an executor's Python workers.
SLICE_BYTES = 1 << 20


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch, without copying, into runs of rows whose texts hold about `limit` bytes (one row at least)."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < batch.num_rows:
        before = sizes[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(sizes, before + limit, side="right")))
        yield batch.slice(start, end - start)
        start = end


def map_texts(rows: DataFrame, column: str, convert: Callable[[pa.RecordBatch], dict[str, object]],
              schema: str) -> DataFrame:
    """Apply `convert`, which returns the columns of `schema` in order, to bounded slices of the rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, column):
                made = convert(part)
                yield pa.RecordBatch.from_arrays(
                    [x if isinstance(x, pa.Array) else pa.array(x) for x in made.values()], names=list(made))

    return rows.mapInArrow(run, schema)


def with_texts(docs: DataFrame, convert: Callable[[pa.RecordBatch], list[str | None]], given: DataFrame | None = None) -> DataFrame:
    """The documents with new texts from `convert`, and `n_chars`, where there is one, to match; all else stays.

    `given` may hold the same columns and further ones for `convert` to use.
    """
    names = docs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                texts = convert(part)
                new = {"text": pa.array(texts, part.column("text").type)}
                if "n_chars" in names:
                    new["n_chars"] = pa.array([None if text is None else len(text) for text in texts]).cast(part.column("n_chars").type)
                yield pa.RecordBatch.from_arrays([new.get(name, part.column(name)) for name in names], names=names)

    return (docs if given is None else given).mapInArrow(run, docs.schema)


def texts_of(batch: pa.RecordBatch, column: str = "text") -> list[str]:
    """The texts of a batch; a null text is empty."""
    return [text or "" for text in batch.column(column).to_pylist()]


def fold(key: Column, folds: int) -> Column:
    """A fold number from 0 to folds - 1 that depends on the key's text alone."""
    return F.crc32(F.coalesce(key.cast("string"), F.lit(""))) % folds


def written(rows: DataFrame, purpose: str) -> DataFrame:
    """The rows written to the shared folder and read back, so that later steps don't compute them again."""
    path = run_folder(rows.sparkSession, purpose)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
