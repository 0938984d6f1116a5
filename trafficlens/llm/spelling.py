"""Spelling variants: words that differ by one letter, grouped under the most common form.

Two words one edit apart have letter multisets that differ in at most two
letters. Seen as a binary vector (one dimension per letter and how often it occurred
before), that is a Hamming distance of at most two. The letters are dealt into three
parts; two changed letters touch two parts at most, so one part is equal in both
words, and each word gets one signature per part. One edit also leaves two of the three
thirds of a word as they were, so a signature holds these as well; without them, words
made of the same syllables would all meet. Words with equal signatures are joined and verified.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficlens.llm.batches import bounded, stored, utf8_texts
from trafficlens.llm.words import mixed

WORD = re.compile("[A-Za-zÀ-ÿ]+")
PARTS = 3  # parts of the alphabet
CHANGED = 2  # letters that one edit changes at most: one taken out, one put in

_BASE = 0xD6E8FEB86659FD93
_INVERSE = pow(_BASE, -1, 1 << 64)


def word_counts(documents: DataFrame, text_col: str = "text") -> DataFrame:
    """``word`` and ``n`` of every run of Latin letters in the texts, with A-Z lower-cased."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, "text"):
            counts = Counter()
            for text in utf8_texts(batch, "text"):
                counts.update(WORD.findall(text.lower().decode()))
            yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

    texts = documents.select(F.col(text_col).cast("string").alias("text"))
    return texts.mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def signatures(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Row and 64-bit signature of each word; words one edit apart have one in common."""
    letters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
    lengths = np.array([len(word) for word in words], np.int64)
    ends = np.cumsum(lengths)
    starts = ends - lengths
    values = mixed(letters.astype(np.uint64))

    def sums(of: np.ndarray) -> np.ndarray:
        return np.concatenate([np.zeros(1, np.uint64), np.cumsum(of, dtype=np.uint64)])

    up, down = np.full(len(letters) + 1, _BASE, np.uint64), np.full(len(letters) + 1, _INVERSE, np.uint64)
    up[0] = down[0] = 1
    up, down = np.cumprod(up), np.cumprod(down)
    placed = sums(values * up[:-1])

    def piece(begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((placed[end] - placed[begin]) * down[begin] + (end - begin).astype(np.uint64))

    held = [sums(np.where(letters % PARTS == part, values, np.uint64(0))) for part in range(PARTS)]
    parts = [mixed(total[ends] - total[starts]) for total in held]
    found = []
    for shorter in (0, 1):  # the word as the shorter or equal one of a pair, then as the longer one
        size = lengths - shorter
        first, second = size // 3, 2 * size // 3
        unchanged = (
            piece(ends - size + first, ends),
            piece(starts, starts + first) + np.uint64(3) * piece(ends - size + second, ends),
            piece(starts, starts + second),
        )
        for third, same in enumerate(unchanged):
            for equal in combinations(range(PARTS), PARTS - CHANGED):
                number = np.uint64(third + 3 * sum(1 << part for part in equal))
                found.append(mixed(same + mixed(sum(parts[part] for part in equal) + number) + mixed(size.astype(np.uint64))))
    rows = np.tile(np.arange(len(words)), len(found))
    return rows, np.concatenate(found)


def near_words(vocabulary: DataFrame) -> DataFrame:
    """Pairs of distinct words (``a`` < ``b``, with ``a_n`` and ``b_n``) that are one edit apart."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, "word", 200_000):
            rows, found = signatures(batch.column("word").to_pylist())
            take = pa.array(rows)
            yield pa.RecordBatch.from_arrays(
                [pa.array(found.view(np.int64)), batch.column("word").take(take), batch.column("n").take(take)], ["signature", "word", "n"]
            )

    # Spark takes the signatures for as small as the vocabulary, which has one row for eighteen of them: without the hint it would broadcast them.
    signed = vocabulary.select("word", "n").mapInArrow(run, "signature long, word string, n long").hint("merge")
    a, b = signed.alias("a"), signed.alias("b")
    one_edit = F.levenshtein("a.word", "b.word", 1) == 1
    pairs = a.join(b, (F.col("a.signature") == F.col("b.signature")) & (F.col("a.word") < F.col("b.word")) & one_edit)
    return pairs.select(
        F.col("a.word").alias("a"), F.col("b.word").alias("b"), F.col("a.n").alias("a_n"), F.col("b.n").alias("b_n")
    ).distinct()


def last_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``: where following ``form`` from word to word ends.

    Every round doubles the steps taken, so a few rounds follow any chain.
    """
    current = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        onward = current.select(F.col("word").alias("root"), F.col("root").alias("further"))
        longer = stored(current.join(onward, "root", "left").select("word", "root", "further"), "roots")
        current = longer.select("word", F.coalesce("further", "root").alias("root"))
        if longer.where("further is not null").isEmpty():
            return current


def spelling_variants(
    documents: DataFrame, min_length: int = 5, min_count: int = 3, ratio: int = 2, text_col: str = "text"
) -> DataFrame:
    """Each common word with the more common spelling that it is a variant of.

    One row per word of at least ``min_length`` letters and ``min_count``
    occurrences: ``word``, ``form`` (the most common word one letter away, the first in code-point order
    if several are, null unless it occurs ``ratio`` times as often), ``root`` (the last form
    of the chain, or the word), ``n``, ``n_near`` (words one letter away) and ``form_n``. ``ratio`` is above 1, so
    chains end. Null and empty texts hold no words, repeated rows all count, an empty table gives
    no rows, and only the text column is read.
    """
    if ratio <= 1:
        raise ValueError("ratio must be above 1")
    common = (F.col("n") >= min_count) & (F.char_length("word") >= min_length)
    vocabulary = stored(word_counts(documents, text_col).where(common), "vocabulary")
    pairs = stored(near_words(vocabulary), "near-words")
    both = pairs.select(F.col("a").alias("word"), F.struct((-F.col("b_n")).alias("less"), F.col("b").alias("near")).alias("best")).unionByName(
        pairs.select(F.col("b").alias("word"), F.struct((-F.col("a_n")).alias("less"), F.col("a").alias("near")).alias("best"))
    )
    best = both.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min("best").alias("best"))
    leads = -F.col("best.less") >= ratio * F.col("n")
    judged = stored(
        vocabulary.join(best, "word", "left").select(
            "word",
            F.when(leads, F.col("best.near")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(leads, -F.col("best.less")).alias("form_n"),
        ),
        "word-forms",
    )
    roots = last_forms(judged.where("form is not null"))
    return judged.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
