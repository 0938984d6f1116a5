"""Near-duplicate documents by SimHash fingerprints and Golay-code keys.

Each text becomes a 64-bit fingerprint of its word shingles; documents whose
fingerprints differ in at most four bits are linked. To find such pairs
without comparing everything, a fingerprint is cut into five blocks. At most
four bits differ, so one block is equal in both. The other four blocks form
two segments, and one of these differs in at most two bits. The perfect
binary Golay code assigns each 23-bit word to the only codeword within three
bits; two words at most two bits apart have a neighbour in common, so the
codewords of a word and of its 23 neighbours (six at most) contain a shared
one. The untouched block and the codeword together are the join key.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from xxhash import xxh64_intdigest

from trafficlens.llm.batches import bounded, stored, utf8_texts
from trafficlens.llm.components import connected_components

MAX_BITS = 4
BLOCKS = (13, 13, 13, 13, 12)  # bits of each block, from the lowest bit
GENERATOR = 0b110001110101  # generator polynomial of the (23, 12) Golay code
_hash = partial(xxh64_intdigest, seed=42)


def fingerprint(text: bytes, shingle_words: int) -> int:
    """64-bit SimHash of a text: a bit is set if more than half of the shingle hashes set it.

    Words are separated by ASCII white space and A-Z are lower-cased. A text
    of fewer words than a shingle is one shingle; one without words gives 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = [end - 1 for end in accumulate(len(word) + 1 for word in words)]
    starts = [0, *(end + 1 for end in ends)]
    lasts = ends[shingle_words - 1 :] or ends[-1:]
    hashes = np.fromiter((_hash(joined[a:b]) for a, b in zip(starts, lasts)), np.uint64, len(lasts))
    ones = np.zeros(64, np.int64)
    for part in range(0, len(hashes), 65_536):
        rows = hashes[part : part + 65_536].astype(">u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(rows, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprints(documents: DataFrame, shingle_words: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``version`` (hash of the text) and signed 64-bit ``fp`` for every row, in the partitions of the scan."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, "text"):
            values = np.array([fingerprint(t, shingle_words) for t in utf8_texts(batch, "text")], np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("version"), pa.array(values.view(np.int64))], ["doc_id", "version", "fp"]
            )

    text = F.col(text_col).cast("string")
    rows = documents.select(F.col(id_col).cast("long").alias("doc_id"), F.xxhash64(text).alias("version"), text.alias("text"))
    return rows.mapInArrow(run, "doc_id long, version long, fp long")


def _syndromes(words: np.ndarray) -> np.ndarray:
    """Remainder of each 23-bit word after division by the generator polynomial."""
    rest = words.astype(np.int64)
    for bit in range(22, 10, -1):
        rest ^= ((rest >> bit) & 1) * (GENERATOR << (bit - 11))
    return rest


def _error_patterns() -> np.ndarray:
    """The pattern of at most three wrong bits that belongs to each of 2,048 syndromes."""
    bits = 1 << np.arange(23)
    two = (bits[:, None] ^ bits).ravel()
    patterns = np.unique(np.concatenate([[0], bits, two, (two[:, None] ^ bits).ravel()]))
    table = np.zeros(2048, np.int64)
    table[_syndromes(patterns)] = patterns
    return table


def near_codewords(words: np.ndarray, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Indices (12 bits) of the codewords nearest to each 23-bit word and its neighbours.

    Returns the row of each index and the index; words at most two bits apart
    have an index in common.
    """
    around = words.astype(np.int64)[:, None] ^ np.concatenate([[0], 1 << np.arange(23)])
    index = np.sort((around ^ patterns[_syndromes(around)]) >> 11, axis=1)
    first = np.ones(index.shape, bool)
    first[:, 1:] = index[:, 1:] != index[:, :-1]
    return np.nonzero(first)[0], index[first]


def golay_keys(fps: np.ndarray, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row and key of every (equal block, near codeword) combination of each fingerprint.

    A key holds the block's number (from bit 26), which half of the rest was
    decoded (bit 25), the block's value and the codeword index.
    """
    lows = np.concatenate([[0], np.cumsum(BLOCKS)[:-1]])
    blocks = [(fps >> np.uint64(low)) & np.uint64((1 << size) - 1) for low, size in zip(lows, BLOCKS)]
    rows, keys = [], []
    for equal in range(5):
        rest = [(blocks[i], BLOCKS[i]) for i in range(5) if i != equal]
        for half in (0, 1):
            (a, size), (b, _) = rest[2 * half : 2 * half + 2]
            segment = (a | (b << np.uint64(size))) & np.uint64((1 << 23) - 1)
            row, index = near_codewords(segment, patterns)
            rows.append(row)
            keys.append(((2 * equal + half) << 25) | (blocks[equal].astype(np.int64)[row] << 12) | index)
    return np.concatenate(rows), np.concatenate(keys)


def _first_equal_block(changed) -> F.Column:
    """Number of the lowest block without a changed bit."""
    low, number = sum(BLOCKS[:-1]), F.lit(4)
    for i in (3, 2, 1, 0):
        low -= BLOCKS[i]
        mask = F.lit(((1 << BLOCKS[i]) - 1) << low)
        number = F.when(changed.bitwiseAND(mask) == 0, F.lit(i)).otherwise(number)
    return number


def near_links(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs (``a``, ``b``) of nodes whose fingerprints differ in at most ``max_bits`` bits.

    ``distinct`` has one row per fingerprint: ``node`` and ``fp``. A pair is
    reported only under its first equal block, and exactly: the distance is
    part of the join condition.
    """
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"max_bits must be 0 to {MAX_BITS}")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        patterns = _error_patterns()
        for batch in batches:
            for start in range(0, batch.num_rows, 10_000):
                part = batch.slice(start, 10_000)
                fps = part.column("fp").to_numpy().view(np.uint64)
                rows, keys = golay_keys(fps, patterns)
                take = pa.array(rows)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys), part.column("node").take(take), part.column("fp").take(take)], ["key", "node", "fp"]
                )

    schema = StructType().add("key", "long").add("node", distinct.schema["node"].dataType).add("fp", "long")
    # Spark takes the keys for as small as the fingerprints, which are some fifty times fewer: without the hint it would broadcast them.
    keyed = distinct.select("node", "fp").mapInArrow(run, schema).hint("merge")
    a, b = keyed.alias("a"), keyed.alias("b")
    changed = F.col("a.fp").bitwiseXOR(F.col("b.fp"))
    near = (
        (F.col("a.key") == F.col("b.key"))
        & (F.col("a.fp") < F.col("b.fp"))
        & (F.bit_count(changed) <= max_bits)
        & (_first_equal_block(changed) == F.shiftright(F.col("a.key"), 26))
    )
    return a.join(b, near).select(F.col("a.node").alias("a"), F.col("b.node").alias("b")).distinct()


def _first_of_groups(documents: DataFrame, shingle_words: int, max_bits: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``version``, ``fp`` and ``first`` for every row: the least id and version of its near-duplicate group.

    Id and version together stand for a fingerprint, so texts that share an id are not taken for one.
    """
    prints = stored(fingerprints(documents, shingle_words, id_col, text_col), "fingerprints")
    node = F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "version"))
    distinct = stored(prints.groupBy("fp").agg(F.min(node).alias("node")), "distinct-fingerprints")
    groups = connected_components(near_links(distinct.where("node is not null"), max_bits), "a", "b")
    # These tables grow with the corpus but are small as files: without the hints Spark would gather them on the driver to broadcast them.
    classes = distinct.join(groups.hint("merge"), "node", "left").select("fp", F.coalesce("component", "node").alias("first"))
    return prints.join(stored(classes, "fingerprint-groups").hint("merge"), "fp")


def simhash_groups(
    documents: DataFrame, shingle_words: int = 4, max_bits: int = MAX_BITS, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Group near-duplicate documents: ``doc_id``, ``fingerprint`` (hex), ``component_id``.

    ``component_id`` is the smallest document id that can be reached over
    links. Null and empty texts have fingerprint zero and are linked like any
    other. One row comes back per input row; rows that repeat an id are
    linked by their own texts, and a row without an id takes part only
    through the ids of equal fingerprints (null if there are none).
    """
    return _first_of_groups(documents, shingle_words, max_bits, id_col, text_col).select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), F.col("first.doc_id").alias("component_id")
    )


def keep_one_per_group(documents: DataFrame, shingle_words: int = 4, max_bits: int = MAX_BITS) -> DataFrame:
    """Keep one document of each near-duplicate group, that with the smallest ``doc_id``.

    Rows are told apart by id and text: of rows that repeat both, one is kept.
    Rows without an id are all kept.
    """
    rows = stored(_first_of_groups(documents, shingle_words, max_bits).where("doc_id is not null"), "grouped-rows")
    own = rows.select(F.col("doc_id").alias("_tl_id"), F.col("version").alias("_tl_version"), "first")
    leads = (F.col("_tl_id") == F.col("first.doc_id")) & (F.col("_tl_version") == F.col("first.version"))
    copies = own.where(~leads).drop("first").hint("merge")
    repeated = stored(own.where(leads).groupBy("_tl_id", "_tl_version").count().where("count > 1").drop("count"), "repeated-rows").hint("merge")
    version = F.xxhash64(F.col("text").cast("string"))
    same = (F.col("doc_id").cast("long") == F.col("_tl_id")) & (version == F.col("_tl_version"))
    kept = documents.join(copies, same, "left_anti")
    if repeated.isEmpty():
        return kept
    single = documents.join(repeated, same, "left_semi").withColumn("_tl_version", version).dropDuplicates(["doc_id", "_tl_version"])
    return kept.join(repeated, same, "left_anti").unionByName(single.drop("_tl_version"))
