"""Exact removal of repeated substrings across documents, by suffix arrays of shards.

Every byte inside a string of ``length`` bytes that also starts earlier in the corpus is
removed. Equal strings must be sorted in the same shard, so each string is assigned to its
anchor: the short run inside it with the least hash. Neighbouring strings mostly share their
anchor and travel as one segment. Anchors that occur only once cannot
belong to a repeated string and are dropped first; equal segments count as one. A suffix
array of the remaining segments then brings equal strings together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trafficlens.llm.batches import bounded, stored, utf8_texts
from trafficlens.llm.suffix_array import common_prefixes, suffix_array
from trafficlens.llm.words import mixed

LENGTH = 100
RUN = 20  # bytes of an anchor
SHARD_BYTES = 1_000_000  # segments are sorted together up to about this size
CROWD = 200_000  # anchors with more occurrences are dealt out by longer common parts
MOST_CROWDED = 100_000  # so many of them, the most common first; any way of dealing gives the same result
PART_STARTS, CROWD_STARTS = 41, 4  # starts per part of a segment; fewer for crowded anchors
PARTS_AT_ONCE = 50_000  # rows of an Arrow batch of parts

_BASE = 0xB492B66FBE98F273
_INVERSE = pow(_BASE, -1, 1 << 64)


def _run_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` bytes from each position."""
    up, down = np.full(len(data), _BASE, np.uint64), np.full(len(data), _INVERSE, np.uint64)
    up[0] = down[0] = 1
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * np.cumprod(up), out=sums[1:])
    return mixed((sums[size:] - sums[:-size]) * np.cumprod(down)[: len(data) - size + 1])


def _sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """Least value of each run of ``width`` values, by running minima of blocks."""
    size = -(-len(values) // width) * width
    padded = np.full(size, np.iinfo(values.dtype).max, values.dtype)
    padded[: len(values)] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    count = len(values) - width + 1
    return np.minimum(behind[:count], ahead[width - 1 : width - 1 + count])


def segments(texts: list[bytes], length: int = LENGTH) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Neighbouring strings of ``length`` bytes with the same anchor.

    Returns, per segment: the text's number, the first start, the number of
    starts, the anchor's distance from the first start, and its hash.
    """
    empty = np.zeros(0, np.int64)
    data = np.frombuffer(b"".join(texts), np.uint8)
    if len(data) < length:
        return empty, empty, empty, empty, empty
    sizes = np.array([len(text) for text in texts])
    ends = np.cumsum(sizes)
    hashes = _run_hashes(data, RUN)
    # Of equal least hashes the leftmost counts: the place is in the low bits.
    least = _sliding_least((hashes >> np.uint64(31) << np.uint64(31)) | np.arange(len(hashes), dtype=np.uint64), length - RUN + 1)
    anchors = (least & np.uint64((1 << 31) - 1)).astype(np.int64)
    of = np.repeat(np.arange(len(texts)), sizes)[: len(anchors)]
    valid = np.flatnonzero(np.arange(len(anchors)) + length <= ends[of])
    if not len(valid):
        return empty, empty, empty, empty, empty
    first = np.flatnonzero(np.append(True, (anchors[valid][1:] != anchors[valid][:-1]) | (np.diff(valid) != 1)))
    begin = valid[first]
    counts = np.diff(np.append(first, len(valid)))
    text = of[begin]
    return text, begin - (ends - sizes)[text], counts, anchors[begin] - begin, hashes[anchors[begin]].view(np.int64)


def _anchors(texts: DataFrame, length: int) -> DataFrame:
    """One row per segment. ``n`` occurrences of an anchor are dealt out by ``deal``.

    The first segment of a batch with an anchor stands for all of them and meets those of other
    batches. The others are known to repeat and are dealt out evenly, so a
    common anchor sends one row per batch to its task.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, "text"):
            text, start, _, _, key = segments(utf8_texts(batch, "text"), length)
            _, first, counts = np.unique(key, return_index=True, return_counts=True)
            deal = mixed(key.view(np.uint64) + np.arange(1, len(key) + 1, dtype=np.uint64)).view(np.int64)
            n = np.full(len(key), 2)
            deal[first], n[first] = key[first], counts
            yield pa.RecordBatch.from_arrays(
                [pa.array(deal), pa.array(n.astype(np.int32)), batch.column("doc_id").take(pa.array(text)), pa.array(start.astype(np.int32))],
                ["deal", "n", "doc_id", "start"],
            )

    return texts.select("doc_id", "text").mapInArrow(run, "deal long, n int, doc_id long, start int")


def _parts(
    data: np.ndarray, start: np.ndarray, count: np.ndarray, distance: np.ndarray, key: np.ndarray, crowded: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Cut segments of ``data`` into parts: segment number, key, first start and number of starts of each.

    Parts begin at fixed distances from the anchor, and their key adds the bytes that all strings
    of the part have in common. Equal strings still meet, and few others do.
    """
    width = np.where(crowded, CROWD_STARTS, PART_STARTS)
    farthest = distance // width
    parts = farthest - (distance - count + 1) // width + 1
    of = np.repeat(np.arange(len(start)), parts)
    group = farthest[of] - (np.arange(len(of)) - np.repeat(np.cumsum(parts) - parts, parts))
    width, last = width[of], (start + distance)[of] - group * width[of]
    begin = np.maximum(start[of], last - width + 1)
    stop = np.minimum((start + count)[of], last + 1)
    common = np.zeros(len(of), np.uint64)
    for size in (CROWD_STARTS, PART_STARTS):
        mine = width == size
        if mine.any():
            common[mine] = _run_hashes(data, length + 1 - size)[last[mine]]
    return of, mixed(key.view(np.uint64)[of] + common + group.astype(np.uint64)).view(np.int64), begin, stop - begin


def _marked(marks: pa.Array, text: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Which segments are in the list of starts of their text."""
    starts = marks.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    row = np.repeat(np.arange(len(marks)), marks.value_lengths().to_numpy(zero_copy_only=False))
    return np.isin((text << 32) + start, (row << 32) + starts)


def _shared_segments(texts: DataFrame, length: int, crowd: int) -> DataFrame:
    """The segments whose anchor occurs at least twice, with their bytes."""
    total = F.sum("n").over(Window.partitionBy("deal"))
    repeated = _anchors(texts, length).withColumn("total", total).where("total > 1")
    crowded = F.when(F.col("total") > crowd, F.struct("total", "deal"))
    marks = stored(repeated.select("doc_id", "start", crowded.alias("crowded")), "repeated-anchors")
    most = marks.where("crowded is not null").select("crowded.*").distinct().orderBy(F.desc("total"), "deal").limit(MOST_CROWDED)
    dealt = texts.sparkSession.sparkContext.broadcast(np.array([row.deal for row in most.collect()], np.int64))
    marked = texts.join(marks.groupBy("doc_id").agg(F.collect_list("start").alias("marks")), "doc_id")
    names = ["anchor", "doc_id", "version", "start", "count", "segment"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, "text"):
            raw = utf8_texts(batch, "text")
            text, start, count, distance, key = segments(raw, length)
            chosen = _marked(batch.column("marks"), text, start)
            if not chosen.any():
                continue
            whole, begins = b"".join(raw), np.cumsum([0] + [len(t) for t in raw])
            text, key = text[chosen], key[chosen]
            of, key, begin, count = _parts(
                np.frombuffer(whole, np.uint8), start[chosen] + begins[text], count[chosen], distance[chosen], key, np.isin(key, dealt.value), length
            )
            text = text[of]
            for low in range(0, len(of), PARTS_AT_ONCE):
                part = slice(low, low + PARTS_AT_ONCE)
                ends = (begin[part] + count[part] + length - 1).tolist()
                take = pa.array(text[part])
                columns = [pa.array(key[part]), batch.column("doc_id").take(take), batch.column("version").take(take)]
                columns += [pa.array((begin - begins[text])[part].astype(np.int32)), pa.array(count[part].astype(np.int32))]
                columns.append(pa.array([whole[a:b] for a, b in zip(begin[part].tolist(), ends)], pa.binary()))
                yield pa.RecordBatch.from_arrays(columns, names)

    return marked.mapInArrow(run, "anchor long, doc_id long, version long, start int, count int, segment binary")


def repeated_starts(pieces: list[bytes], places: np.ndarray, length: int) -> list[list[tuple[int, int]]]:
    """Ranges of starts in each piece whose string also starts at an earlier place.

    ``places`` has columns (document, version, start) for the first byte of each piece.
    """
    joined = np.frombuffer(b"\xff".join([*pieces, b""]), np.uint8).astype(np.int64) + 1
    text = np.append(joined, 0)  # a byte that UTF-8 never has ends each piece
    order = suffix_array(text)
    shared = common_prefixes(text, order)[order] >= length
    group = np.cumsum(~shared)
    member = shared.copy()
    member[:-1] |= shared[1:]
    at, group = order[member], group[member]
    sizes = np.array([len(piece) + 1 for piece in pieces])
    begins = np.cumsum(sizes) - sizes
    piece = np.searchsorted(begins, at, side="right") - 1
    offset = at - begins[piece]
    inside = offset + length < sizes[piece]  # a match across the end of a piece is none
    at, group, piece, offset = at[inside], group[inside], piece[inside], offset[inside]
    rank = np.lexsort((places[piece, 2] + offset, places[piece, 1], places[piece, 0], group))
    later = np.append(False, group[rank][1:] == group[rank][:-1]) if len(rank) else np.zeros(0, bool)
    found: list[list[tuple[int, int]]] = [[] for _ in pieces]
    hits = np.sort(at[rank[later]])
    if len(hits):
        cuts = np.flatnonzero(np.diff(hits) != 1) + 1
        for run in np.split(hits, cuts):
            i = int(np.searchsorted(begins, run[0], side="right") - 1)
            found[i].append((int(run[0] - begins[i]), int(run[-1] - begins[i]) + 1))
    return found


def _sorted_shards(classes: DataFrame, length: int) -> DataFrame:
    """For each distinct segment, the ranges of starts that repeat an earlier place."""
    span = pa.list_(pa.struct([("begin", pa.int32()), ("end", pa.int32())]))

    def shard(rows: list[dict]) -> pa.RecordBatch:
        places = np.array([(row["doc_id"], row["version"], row["start"]) for row in rows], np.int64)
        found = repeated_starts([row["segment"] for row in rows], places, length)
        spans = [[{"begin": a, "end": b} for a, b in ranges] for ranges in found]
        return pa.RecordBatch.from_arrays(
            [pa.array([row[name] for row in rows], pa.int64()) for name in ("anchor", "digest")] + [pa.array(spans, span)],
            ["anchor", "digest", "spans"],
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ready: list[dict] = []
        group: list[dict] = []
        size = 0
        for batch in batches:
            for row in batch.to_pylist():
                if group and group[-1]["anchor"] != row["anchor"]:
                    if len(group) > 1:  # a segment alone with its anchor repeats nothing
                        ready += group
                        size += sum(len(r["segment"]) for r in group)
                    group = []
                    if size > SHARD_BYTES:
                        yield shard(ready)
                        ready, size = [], 0
                group.append(row)
        if len(group) > 1:
            ready += group
        if ready:
            yield shard(ready)

    columns = ["anchor", "digest", "doc_id", "version", "start", "segment"]
    dealt = classes.select(*columns).repartition("anchor").sortWithinPartitions("anchor")
    return dealt.mapInArrow(run, "anchor long, digest long, spans array<struct<begin:int,end:int>>")


def remove_repeats(documents: DataFrame, length: int = LENGTH, crowd: int = CROWD) -> DataFrame:
    """Add ``kept``, ``n_bytes``, ``n_removed`` and ``n_spans`` to every document.

    ``kept`` has the UTF-8 bytes of ``text`` that are in no string of ``length`` bytes that
    also starts in a document with a smaller ``doc_id``, or earlier in the same one;
    ``n_spans`` counts the gaps. Null texts are empty. Documents without an
    id lose nothing; rows that repeat an id count as one document if
    their texts are equal, else the order of their text hashes decides.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    texts = documents.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(text).alias("version"), text.alias("text"))
    pieces = stored(_shared_segments(texts, length, crowd).withColumn("digest", F.xxhash64("segment")), "segments")
    place = F.struct("doc_id", "version", "start")
    classes = pieces.groupBy("anchor", "digest", "segment").agg(F.min(place).alias("first")).select("anchor", "digest", "segment", "first.*")
    classes = stored(classes, "distinct-segments")
    firsts = classes.select("anchor", "digest", F.struct("doc_id", "version", "start").alias("first"))
    found = firsts.join(_sorted_shards(classes, length), ["anchor", "digest"], "left")
    whole = F.array(F.struct(F.lit(0).alias("begin"), F.col("count").alias("end")))
    spans = (
        pieces.drop("segment")
        .join(stored(found, "repeated-segments"), ["anchor", "digest"])
        .select("doc_id", "version", "start", F.explode(F.when(place == F.col("first"), F.col("spans")).otherwise(whole)).alias("span"))
        .groupBy(F.col("doc_id").alias("_tl_id"), F.col("version").alias("_tl_version"))
        .agg(F.array_sort(F.collect_set(F.struct((F.col("start") + F.col("span.begin")).alias("begin"), (F.col("start") + F.col("span.end") + length - 1).alias("end")))).alias("_tl_spans"))
    )
    spans = stored(spans, "removed-spans")

    @F.arrow_udf("struct<kept:binary,n_removed:long,n_spans:long>")
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        rows = []
        for text, ranges in zip(texts.cast(pa.large_string()).cast(pa.large_binary()), spans):
            raw, kept, end, runs = text.as_py() or b"", [], 0, 0
            for span in ranges.as_py() or ():
                if span["begin"] > end or not runs:
                    kept.append(raw[end : span["begin"]])
                    runs += 1
                end = max(end, span["end"])
            kept = b"".join([*kept, raw[end:]])
            rows.append({"kept": kept, "n_removed": len(raw) - len(kept), "n_spans": runs})
        return pa.array(rows, pa.struct([("kept", pa.binary()), ("n_removed", pa.int64()), ("n_spans", pa.int64())]))

    same = (F.col("doc_id").cast("long") == F.col("_tl_id")) & (F.xxhash64(text) == F.col("_tl_version"))
    added = ("kept", "n_bytes", "n_removed", "n_spans")
    return (
        documents.join(spans, same, "left")
        .withColumn("_tl_cut", cut.asNondeterministic()(text, "_tl_spans"))
        .select(*(c for c in documents.columns if c not in added), "_tl_cut.kept", F.octet_length(text).cast("long").alias("n_bytes"), "_tl_cut.n_removed", "_tl_cut.n_spans")
    )
