"""Near-duplicate lines across documents, by an exact set-similarity join.

A line is the set of its five-word shingles (a shorter line is one shingle).
Two lines match if the Jaccard similarity of their sets reaches the threshold;
the later one, by document id and line number, is removed. Shingles are ordered by
rarity: a match must share one of the first few (the prefix), the sets must be
of similar size, and enough shingles must follow the shared one. Only pairs
that pass these filters are compared in full. Equal sets count as one.

A line needs one earlier match only. So that a large group of near copies does not
give all its pairs, every line is first compared with the earliest line
of each shingle in its prefix; only lines without a match there are joined with all others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trafficlens.llm.batches import bounded, stored, utf8_texts
from trafficlens.llm.words import SPACES, hashed_runs, hashed_words, joined, mixed

SHINGLE_WORDS = 5
THRESHOLD = 0.8
RARITY_BITS = 18  # shingle counts are kept in 2**18 bins, whatever the size of the corpus
GROUP_BYTES = 500_000  # text whose lines are hashed at once
FILTER_BITS = 24  # size of the bitmap that finds the lines to compare


def line_groups(texts: list[bytes], max_bytes: int = GROUP_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray, list[bytes]]]:
    """Cut texts between lines and gather the pieces into groups of at most ``max_bytes``.

    Yields the text number and the first line's number of each piece, and the pieces. A line is never
    cut: one that is longer than the bound is a group of its own.
    """
    places, pieces, size = [], [], 0
    for number, text in enumerate(texts):
        start = line = 0
        while start <= len(text):
            end = len(text)
            if end - start > max_bytes:
                end = text.rfind(b"\n", start, start + max_bytes)
                end = text.find(b"\n", start + max_bytes) if end < 0 else end
                end = len(text) if end < 0 else end
            if pieces and size + end - start > max_bytes:
                yield *np.array(places).T, pieces
                places, pieces, size = [], [], 0
            piece = text[start:end]
            places.append((number, line))
            pieces.append(piece)
            size += len(piece)
            start, line = end + 1, line + piece.count(b"\n") + 1
    if pieces:
        yield *np.array(places).T, pieces


def line_shingles(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The shingles of every line with a word, repeats included.

    Returns the line of each shingle (numbered through the texts), the
    shingles, and the line number at which each text begins.
    """
    data, begins = joined(texts)
    starts, words = hashed_words(data, SPACES)
    feeds = np.flatnonzero(data == 10)
    line = np.searchsorted(feeds, starts)
    first = np.flatnonzero(np.diff(line, prepend=-1))
    counts = np.diff(first, append=len(line))
    at, shingles = [], []
    for width in range(1, SHINGLE_WORDS + 1):
        runs = hashed_runs(words, width)
        if width < SHINGLE_WORDS:
            where = first[counts == width]
        else:
            where = np.flatnonzero(line[: len(runs)] == line[width - 1 :]) if len(runs) else np.zeros(0, np.int64)
        at.append(line[where])
        shingles.append(runs[where])
    return np.concatenate(at), np.concatenate(shingles), np.searchsorted(feeds, begins)


def line_sets(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The shingle set of every line with a word.

    Returns text number and line number of each line, where its shingles begin
    (with the end of the last), and the distinct shingles in ascending order.
    """
    at, shingles, begins = line_shingles(texts)
    order = np.lexsort((shingles, at))
    at, shingles = at[order], shingles[order]
    new = np.ones(len(at), bool)
    new[1:] = (at[1:] != at[:-1]) | (shingles[1:] != shingles[:-1])
    at, shingles = at[new], shingles[new]
    first = np.flatnonzero(np.diff(at, prepend=-1))
    lines = at[first]
    text = np.searchsorted(begins, lines, side="right") - 1
    return text, lines - begins[text], np.append(first, len(at)), shingles


def batch_lines(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """``line_sets`` of a batch in groups of bounded size; texts and lines are numbered as in the batch."""
    for owners, offsets, pieces in line_groups(utf8_texts(batch, "text")):
        piece, line, bounds, shingles = line_sets(pieces)
        yield owners[piece], offsets[piece] + line, bounds, shingles


def set_keys(bounds: np.ndarray, shingles: np.ndarray) -> np.ndarray:
    """A 64-bit identity of each shingle set."""
    if len(bounds) < 2:
        return np.zeros(0, np.int64)
    return mixed(np.add.reduceat(mixed(shingles + np.uint64(1)), bounds[:-1])).view(np.int64)


def shingle_rarity(texts: DataFrame) -> np.ndarray:
    """How many shingles of all lines fall into each of 2**18 bins."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << RARITY_BITS, np.int64)
        for batch in bounded(batches, "text"):
            for _, _, pieces in line_groups(utf8_texts(batch, "text")):
                bins = line_shingles(pieces)[1] >> np.uint64(64 - RARITY_BITS)
                counts += np.bincount(bins.astype(np.int64), minlength=len(counts))
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["bin", "n"])

    total = np.zeros(1 << RARITY_BITS, np.int64)
    for row in texts.select("text").mapInArrow(run, "bin long, n long").groupBy("bin").agg(F.sum("n").alias("n")).collect():
        total[row.bin] = row.n
    return total


def _lines(texts: DataFrame, rarity: np.ndarray) -> DataFrame:
    """One row per line: its place, the key and size of its set, and the prefix.

    The prefix is null for a line whose set already occurred in the batch.
    """
    shared = texts.sparkSession.sparkContext.broadcast(rarity)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, "text"):
            for text, number, bounds, shingles in batch_lines(batch):
                keys, sizes = set_keys(bounds, shingles), np.diff(bounds)
                of = np.repeat(np.arange(len(sizes)), sizes)
                counts = shared.value[(shingles >> np.uint64(64 - RARITY_BITS)).astype(np.int64)]
                by_rarity = np.argsort((of << 40) + np.minimum(counts, (1 << 40) - 1), kind="stable")
                ranked = shingles[by_rarity].view(np.int64)
                length = sizes - np.ceil(THRESHOLD * sizes - 1e-9).astype(np.int64) + 1
                new = np.zeros(len(keys), bool)
                new[np.unique(keys, return_index=True)[1]] = True
                length[~new] = 0
                inside = np.arange(len(ranked)) - np.repeat(bounds[:-1], sizes) < np.repeat(length, sizes)
                ends = np.concatenate([[0], np.cumsum(length)]).astype(np.int32)
                prefix = pa.ListArray.from_arrays(pa.array(ends, mask=np.append(~new, False)), pa.array(ranked[inside]))
                place = [batch.column(name).take(pa.array(text)) for name in ("doc_id", "version")]
                yield pa.RecordBatch.from_arrays(
                    [*place, pa.array(number), pa.array(keys), pa.array(sizes), prefix],
                    ["doc_id", "version", "line", "key", "size", "prefix"],
                )

    return texts.mapInArrow(run, "doc_id long, version long, line long, key long, size long, prefix array<long>")


_ENTRY = ("doc_id", "line", "key", "size", "at")


def _shared_entries(lines: DataFrame, firsts: DataFrame) -> DataFrame:
    """The prefix shingles that at least two sets have, each with its earliest set (``lead``).

    Most shingles occur once; only the others get the place and size of their set.
    """
    entries = (
        lines.where("prefix is not null")
        .select("key", F.posexplode("prefix").alias("at", "shingle"))
        .repartition("shingle")
        .dropDuplicates(["shingle", "key"])
    )
    common = entries.withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("shingle"))).where("n > 1").drop("n")
    placed = stored(common.join(firsts.select("key", "first.*"), "key"), "common-shingles")
    leads = placed.groupBy("shingle").agg(F.min(F.struct(*_ENTRY)).alias("lead"))
    return placed.select("shingle", *_ENTRY).join(leads, "shingle")


def _may_match(a: str, b: str) -> Column:
    """The length and position filters for two entries with the same shingle."""
    sizes = F.col(f"{a}.size"), F.col(f"{b}.size")
    rest = F.least(sizes[0] - F.col(f"{a}.at"), sizes[1] - F.col(f"{b}.at"))
    return (F.least(*sizes) >= F.lit(THRESHOLD) * F.greatest(*sizes) - 1e-9) & (
        rest >= F.lit(THRESHOLD / (1 + THRESHOLD)) * (sizes[0] + sizes[1]) - 1e-9
    )


def _bitmap(keys: DataFrame) -> np.ndarray:
    """A bitmap of fixed size with the low bits of each ``key`` set."""
    low = F.col("key").bitwiseAND((1 << FILTER_BITS) - 1)
    words = keys.groupBy(F.shiftright(low, 6).alias("word")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, cast(key & 63 as int))")).alias("bits")
    )
    bitmap = np.zeros(1 << (FILTER_BITS - 6), np.int64)
    for row in words.collect():
        bitmap[row.word] = row.bits
    return bitmap.view(np.uint64)


def _full_sets(texts: DataFrame, keys: DataFrame) -> DataFrame:
    """``key`` and ``shingles`` of the lines whose key is in the bitmap of ``keys`` (a superset)."""
    shared = texts.sparkSession.sparkContext.broadcast(_bitmap(keys))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, "text"):
            for _, _, bounds, shingles in batch_lines(batch):
                key = set_keys(bounds, shingles)
                low = key & ((1 << FILTER_BITS) - 1)
                wanted = (shared.value[low >> 6] >> (low & 63).astype(np.uint64)) & np.uint64(1) == 1
                found = np.unique(key, return_index=True)[1]
                rows = found[wanted[found]]
                sets = [shingles[bounds[i] : bounds[i + 1]].view(np.int64) for i in rows]
                yield pa.RecordBatch.from_arrays([pa.array(key[rows]), pa.array(sets, pa.list_(pa.int64()))], ["key", "shingles"])

    return texts.mapInArrow(run, "key long, shingles array<long>").dropDuplicates(["key"])


def _matches(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The keys ``b`` of pairs (``a``, ``b``) whose Jaccard similarity reaches the threshold."""
    common = F.size(F.array_intersect("x", "y"))
    return (
        pairs.distinct()
        .join(sets.select(F.col("key").alias("a"), F.col("shingles").alias("x")), "a")
        .join(sets.select(F.col("key").alias("b"), F.col("shingles").alias("y")), "b")
        .where(common >= F.lit(THRESHOLD) * (F.size("x") + F.size("y") - common) - 1e-9)
        .select(F.col("b").alias("key"))
        .distinct()
    )


def repeating_sets(texts: DataFrame, lines: DataFrame, firsts: DataFrame) -> DataFrame:
    """``key`` of every shingle set that is similar to another, earlier one.

    ``firsts`` has the key of each set and its first one of ``lines``.
    """
    shared = stored(_shared_entries(lines, firsts), "shared-shingles")
    sets = stored(_full_sets(texts, shared.select("key").distinct()), "line-sets")
    led = shared.withColumn("own", F.struct(*_ENTRY)).where((F.col("lead.key") != F.col("key")) & _may_match("lead", "own"))
    found = stored(_matches(led.select(F.col("lead.key").alias("a"), F.col("key").alias("b")), sets), "led-lines")
    a, b = shared.drop("lead").alias("a"), shared.drop("lead").join(found, "key", "left_anti").alias("b")
    earlier = F.struct("a.doc_id", "a.line", "a.key") < F.struct("b.doc_id", "b.line", "b.key")
    rest = a.join(b, (F.col("a.shingle") == F.col("b.shingle")) & earlier & _may_match("a", "b"))
    return found.unionByName(_matches(rest.select(F.col("a.key").alias("a"), F.col("b.key").alias("b")), sets))


def _without_lines(texts: pa.Array, removed: pa.Array) -> pa.Array:
    """Each text without the lines whose numbers (from 0) are in ``removed``; null leaves it as it is."""
    changed = removed.is_valid()
    cut = []
    for text, numbers in zip(texts.filter(changed).to_pylist(), removed.filter(changed).to_pylist()):
        gone = set(numbers)
        cut.append("\n".join(line for number, line in enumerate(text.split("\n")) if number not in gone))
    return pc.replace_with_mask(texts, changed, pa.array(cut, texts.type))


def dedup_lines(documents: DataFrame, counts: bool = False) -> DataFrame:
    """``documents`` with every line removed that matches an earlier one.

    A line matches whether or not the earlier one is itself removed. Lines
    without a word stay. Null and empty texts and rows without a ``doc_id`` are returned
    as they are; rows that repeat an id count as one document if their texts are equal. With ``counts``,
    ``n_lines`` (lines with a word) and ``n_removed`` are added.
    """
    version = F.xxhash64(F.col("text").cast("string"))
    texts = documents.where("doc_id is not null").select(
        F.col("doc_id").cast("long").alias("doc_id"), version.alias("version"), F.col("text").cast("string").alias("text")
    )
    lines = stored(_lines(texts, shingle_rarity(texts)), "lines")
    place = F.struct("doc_id", "line", "version")
    first = F.min(F.struct("doc_id", "line", "version", "size"))
    firsts = stored(lines.groupBy("key").agg(first.alias("first")), "first-lines")
    later = repeating_sets(texts, lines, firsts).withColumn("similar", F.lit(True))
    classes = firsts.select("key", F.struct("first.doc_id", "first.line", "first.version").alias("first"))
    judged = lines.join(stored(classes.join(later, "key", "left"), "line-classes"), "key").select(
        "doc_id", "version", "line", (F.col("similar").isNotNull() | (place != F.col("first"))).alias("repeats")
    )
    removed = judged.groupBy(F.col("doc_id").alias("_tl_id"), F.col("version").alias("_tl_version")).agg(
        F.count_distinct("line").alias("_tl_lines"),
        F.collect_set(F.when(F.col("repeats"), F.col("line"))).alias("_tl_removed"),
    )
    if not counts:
        removed = removed.where(F.size("_tl_removed") > 0)
    removed = stored(removed, "removed-lines")
    text = F.col("text").cast("string")
    cut = documents.join(
        removed, (F.col("doc_id").cast("long") == F.col("_tl_id")) & (F.xxhash64(text) == F.col("_tl_version")), "left"
    )
    shorter = F.arrow_udf(_without_lines, "string").asNondeterministic()(text, "_tl_removed")  # once per row, also under a filter
    columns = [shorter.alias(c) if c == "text" else F.col(c) for c in documents.columns]
    if counts:
        columns += [
            F.coalesce("_tl_lines", F.lit(0)).cast("long").alias("n_lines"),
            F.coalesce(F.size("_tl_removed"), F.lit(0)).cast("long").alias("n_removed"),
        ]
    return cut.select(*columns)
