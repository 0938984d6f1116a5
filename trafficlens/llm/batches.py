"""Arrow batches of whole texts with bounded memory, and written intermediates."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from trafficlens.session import brief_shuffles, run_dir

BATCH_BYTES = 2_000_000


def bounded(batches: Iterator[pa.RecordBatch], column: str, max_bytes: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that each holds at most ``max_bytes`` of ``column``.

    A text is never cut: one that is longer than the bound is a batch of its own.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0)
        ends = np.cumsum(sizes.to_numpy(zero_copy_only=False).astype(np.int64))
        start = 0
        while start < batch.num_rows:
            base = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, base + max_bytes, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def utf8_texts(batch: pa.RecordBatch, column: str) -> list[bytes]:
    """The texts of a batch as UTF-8 bytes; null is empty."""
    values = batch.column(column).cast(pa.large_string()).cast(pa.large_binary())
    return [v or b"" for v in values.to_pylist()]


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared folder and read it back.

    Steps that are read more than once are computed once this way, and a lost
    executor does not have to compute them again. The files are compressed well, as they stay
    until the session ends; the shuffles behind them don't.
    """
    path = run_dir(df.sparkSession, name)
    with brief_shuffles(df.sparkSession):
        df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def per_text(function: Callable[[bytes], dict], schema: str) -> Callable[..., Column]:
    """A column function that applies ``function`` to each whole text.

    ``function`` takes UTF-8 bytes (null is empty) and returns one value per
    field of ``schema``. It is evaluated once per row, even when a filter uses
    the result.
    """
    kind = to_arrow_type(StructType.fromDDL(schema))

    @F.arrow_udf(schema)
    def run(texts: pa.Array) -> pa.Array:
        values = texts.cast(pa.large_string()).cast(pa.large_binary())
        return pa.array((function(value.as_py() or b"") for value in values), kind, size=len(values))

    return run.asNondeterministic()
