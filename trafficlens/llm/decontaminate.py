"""Benchmark passages in documents, found by winnowing.

The unit of comparison is a window of ten words (a shorter benchmark item is
one window). The fingerprint of a window is the least hash of the five-word
runs in it. Documents and items that share a window share its fingerprint, so
joining fingerprints misses no shared passage of ten words or more. Each hit
is extended to all windows with that fingerprint, which must then be equal word by word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficlens.llm.batches import bounded, stored, utf8_texts
from trafficlens.llm.words import NOT_ALNUM, hashed_runs, hashed_words, joined

WINDOW_WORDS = 10
RUN_WORDS = 5
FILTER_BITS = 24  # size of the bitmap of benchmark fingerprints

_HIT = pa.struct([("start", pa.int32()), ("width", pa.int32()), ("fp", pa.int64()), ("words", pa.string())])


def least_run_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Fingerprint of every window of ``width`` words: the least hash of the runs in it."""
    runs = hashed_runs(words, min(width, RUN_WORDS))
    size = max(0, len(words) - width + 1)
    least = runs[:size]
    for i in range(1, len(runs) - size + 1 if size else 0):
        least = np.minimum(least, runs[i : i + size])
    return least


def windows(texts: list[bytes], widths: list[int], whole_items: bool, bitmap: np.ndarray | None = None) -> tuple[np.ndarray, list[list[dict]]]:
    """Number of words of each text, and its windows.

    ``whole_items`` makes a text of fewer words than the only width one window.
    With a ``bitmap``, only windows whose fingerprint is marked in it are returned.
    """
    data, begins = joined(texts)
    starts, words = hashed_words(data, NOT_ALNUM)
    of = np.searchsorted(begins, starts, side="right") - 1
    counts = np.bincount(of, minlength=len(texts))[: len(texts)]
    first = np.concatenate([[0], np.cumsum(counts)])
    found: list[list[dict]] = [[] for _ in texts]
    raw = data.tobytes()
    table = bytes(32 if separator else byte for byte, separator in enumerate(NOT_ALNUM))
    if whole_items:
        widths = sorted({min(int(n), WINDOW_WORDS) for n in counts if n})
    for width in widths:
        prints = least_run_hashes(words, width)
        fits = of[: len(prints)] == of[width - 1 :] if len(prints) else np.zeros(0, bool)
        if whole_items and width < WINDOW_WORDS:
            fits &= counts[of[: len(prints)]] == width
        if bitmap is not None:
            low = (prints & np.uint64((1 << FILTER_BITS) - 1)).astype(np.int64)
            fits &= bitmap[low]
        for at in np.flatnonzero(fits).tolist():
            text = int(of[at])
            stop = int(starts[at + width]) if at + width < len(starts) else len(raw)
            passage = b" ".join(raw[int(starts[at]) : min(stop, int(begins[text + 1]))].translate(table).split())
            found[text].append(
                {"start": at - int(first[text]), "width": width, "fp": int(prints[at].view(np.int64)), "words": passage.decode()}
            )
    return counts, found


def benchmark_windows(benchmark: DataFrame) -> DataFrame:
    """``item_id``, ``width``, ``fp`` and ``words`` of every window of every item."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, "text"):
            _, found = windows(utf8_texts(batch, "text"), [], True)
            yield pa.RecordBatch.from_arrays([batch.column("item_id"), pa.array(found, pa.list_(_HIT))], ["item_id", "hits"])

    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), F.col("text").cast("string").alias("text"))
    rows = items.mapInArrow(run, "item_id string, hits array<struct<start:int,width:int,fp:long,words:string>>")
    return rows.select("item_id", F.inline("hits")).select("item_id", "width", "fp", "words").distinct()


def _hit_words(spans) -> F.Column:
    """How many words the spans (start, width), sorted by start, cover together."""
    zero = F.struct(F.lit(0).alias("total"), F.lit(0).alias("end"))
    return F.aggregate(
        spans,
        zero,
        lambda sofar, span: F.struct(
            (sofar.total + F.greatest(F.lit(0), span.start + span.width - F.greatest(sofar.end, span.start))).alias("total"),
            F.greatest(sofar.end, span.start + span.width).alias("end"),
        ),
        lambda sofar: sofar.total.cast("long"),
    )


def benchmark_overlap(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """What each document shares with the benchmark.

    One row per document: ``doc_id``, ``version`` (hash of the text), ``n_words``, ``n_hit``
    (words inside a shared window), ``n_items`` and ``item_ids`` (sorted as
    strings) of the items with a shared window. Words are runs of letters and
    digits; A-Z are lower-cased. Null and empty texts have no words; items without
    words or id match nothing. Rows that repeat an id are judged by their own text.
    """
    items = stored(benchmark_windows(benchmark.where("item_id is not null")), "benchmark-windows")
    widths = sorted(row.width for row in items.select("width").distinct().collect())
    bitmap = np.zeros(1 << FILTER_BITS, bool)
    marks = items.select(F.col("fp").bitwiseAND((1 << FILTER_BITS) - 1).alias("low")).distinct()
    bitmap[[row.low for row in marks.collect()]] = True  # at most one row per bit
    shared = documents.sparkSession.sparkContext.broadcast(np.packbits(bitmap))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marked = np.unpackbits(shared.value).view(bool)
        for batch in bounded(batches, "text"):
            counts, found = windows(utf8_texts(batch, "text"), widths, False, marked)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("version"), pa.array(counts), pa.array(found, pa.list_(_HIT))],
                ["doc_id", "version", "n_words", "hits"],
            )

    text = F.col("text").cast("string")
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(text).alias("version"), text.alias("text"))
    schema = "doc_id long, version long, n_words long, hits array<struct<start:int,width:int,fp:long,words:string>>"
    found = stored(texts.mapInArrow(run, schema), "document-windows")
    hits = (
        found.select("doc_id", "version", F.inline("hits"))
        .join(items, ["fp", "width", "words"])
        .groupBy(F.col("doc_id").alias("_tl_id"), F.col("version").alias("_tl_version"))
        .agg(
            F.array_sort(F.collect_set(F.struct("start", "width"))).alias("spans"),
            F.array_sort(F.collect_set("item_id")).alias("items"),
        )
    )
    return found.drop("hits").join(
        hits, F.col("doc_id").eqNullSafe(F.col("_tl_id")) & (F.col("version") == F.col("_tl_version")), "left"
    ).select(
        "doc_id",
        "version",
        "n_words",
        F.coalesce(_hit_words(F.col("spans")), F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce(F.size("items"), F.lit(0)).cast("long").alias("n_items"),
        F.coalesce("items", F.array().cast("array<string>")).alias("item_ids"),
    )


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``documents`` without those that share a window of words with the benchmark."""
    hit = benchmark_overlap(documents, benchmark).where("n_hit > 0").select(
        F.col("doc_id").alias("_tl_id"), F.col("version").alias("_tl_version")
    )
    same = F.col("doc_id").cast("long").eqNullSafe(F.col("_tl_id")) & (F.xxhash64(F.col("text").cast("string")) == F.col("_tl_version"))
    return documents.join(hit, same, "left_anti")
