"""Document quality from line labels of a linear-chain conditional random field.

Every line with a word is described by a few binned measures. A two-label
chain model, trained on labelled documents, marks each line as content or
boilerplate; Viterbi decoding picks the best labels for the whole text, so a
line is judged with its neighbours. A document is kept if content lines hold
at least half of its words and the base rules on length and repetition pass.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficlens.llm.batches import per_text

SPACE = b" \t\n\r\x0b\x0c"
SYMBOLS = b"#*$%&|<>"
UPPER = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LOWER = b"abcdefghijklmnopqrstuvwxyz"
DIGITS = b"0123456789"
CONTENT = 1

#: Upper bounds of the bins of each line measure; values above the last bound have a bin of their own.
BINS = {
    "words": (1, 4, 9, 24, 79),
    "symbols per character": (0.0, 0.02, 0.1),
    "capitals per letter": (0.02, 0.1, 0.4),
    "digits per character": (0.0, 0.05, 0.2),
    "characters per word": (2.5, 4.0, 7.0, 12.0),
    "distinct words per word": (0.3, 0.6, 0.9),
    "ends like a sentence": (0.5,),
    "repeats an earlier line": (0.5,),
}
STARTS = np.cumsum([0] + [len(bounds) + 1 for bounds in BINS.values()])
N_FEATURES = int(STARTS[-1])
_BOUNDS = list(BINS.values())


def _without(line: bytes, characters: bytes) -> int:
    return len(line) - len(line.translate(None, characters))


def line_measures(line: bytes, words: list[bytes], repeated: bool) -> list[int]:
    """Index of the bin that each measure of a line falls into, one per measure."""
    size, capitals = len(line), _without(line, UPPER)
    values = (
        len(words),
        _without(line, SYMBOLS) / size,
        capitals / max(1, capitals + _without(line, LOWER)),
        _without(line, DIGITS) / size,
        sum(map(len, words)) / len(words),
        len(set(words)) / len(words),
        words[-1][-1:] in (b".", b"!", b"?", b":", b'"'),
        repeated,
    )
    found = []
    for start, bounds, value in zip(STARTS.tolist(), _BOUNDS, values):
        found.append(start + sum(value > bound for bound in bounds))
    return found


def lines_of(text: bytes) -> tuple[list[list[int]], list[int], int]:
    """Measures and word count of each line with a word, and how many repeat an earlier line."""
    seen: set[bytes] = set()
    measures, sizes, repeats = [], [], 0
    for line in text.split(b"\n"):
        words = line.split()
        if words:
            repeated = line in seen
            repeats += repeated
            seen.add(line)
            measures.append(line_measures(line, words, repeated))
            sizes.append(len(words))
    return measures, sizes, repeats


def repeated_window_words(words: list[bytes], width: int = 5) -> int:
    """Words inside windows of ``width`` words that occur at least twice in the text."""
    n = len(words) - width + 1
    if n < 2:
        return 0
    codes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    windows = np.zeros(n, np.uint64)
    for i in range(width):
        windows = (windows ^ (windows >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + codes[i : i + n]
    _, inverse, counts = np.unique(windows, return_inverse=True, return_counts=True)
    edges = np.zeros(len(words) + 1, np.int64)
    starts = np.flatnonzero(counts[inverse] > 1)
    edges[starts] += 1
    edges[starts + width] -= 1
    return int(np.count_nonzero(np.cumsum(edges)))


@dataclass(frozen=True)
class LineModel:
    """Weights of a two-label chain: ``emit[bin][label]`` and ``step[previous][label]``."""

    emit: list[list[float]]
    step: list[list[float]]

    def decode(self, measures: list[list[int]]) -> list[int]:
        """The most likely label of each line (Viterbi); ties are content."""
        back, best = [], None
        (s00, s01), (s10, s11) = self.step
        for bins in measures:
            e0 = sum(self.emit[b][0] for b in bins)
            e1 = sum(self.emit[b][1] for b in bins)
            if best is None:
                best = (e0, e1)
                continue
            a, b = best
            from0, from1 = int(b + s10 >= a + s00), int(b + s11 >= a + s01)
            back.append((from0, from1))
            best = (e0 + (b + s10 if from0 else a + s00), e1 + (b + s11 if from1 else a + s01))
        if best is None:
            return []
        labels = [int(best[1] >= best[0])]
        for came in reversed(back):
            labels.append(came[labels[-1]])
        return labels[::-1]


def join_unlike(texts: list[list[list[int]]], labels: list[int]) -> tuple[list[list[list[int]]], list[list[int]]]:
    """The documents, then pairs of unlike ones joined, each line with the label of its own document.

    The chain thus sees texts that turn from content to boilerplate and back, although only whole
    documents are labelled.
    """
    joined, marks = list(texts), [[label] * len(text) for text, label in zip(texts, labels)]
    good, bad = ([(t, y) for t, y in zip(texts, labels) if t and y == side] for side in (1, 0))
    for i, parts in enumerate(zip(good, bad)):
        if i % 2:
            parts = parts[::-1]
        joined.append([line for text, _ in parts for line in text])
        marks.append([label for text, label in parts for _ in text])
    return joined, marks


def fit_chain(texts: list[list[list[int]]], labels: list[list[int]], rounds: int = 150, penalty: float = 1.0) -> LineModel:
    """Maximum-likelihood weights of the chain, by gradient ascent.

    ``texts`` has the measures and ``labels`` the label of each line of each text. Without texts all weights are zero.
    """
    pairs = sorted(((t, y) for t, y in zip(texts, labels) if t), key=lambda pair: -len(pair[0]))
    emit, step = np.zeros((N_FEATURES, 2)), np.zeros((2, 2))
    if not pairs:
        return LineModel(emit.tolist(), step.tolist())
    lengths = np.array([len(t) for t, _ in pairs])
    # Lines are laid out step by step, so that all documents advance together.
    active = [int(np.searchsorted(-lengths, -t, side="left")) for t in range(lengths[0])]
    rows = np.concatenate([np.array([pairs[d][0][t] for d in range(n)]) for t, n in enumerate(active)])
    truth = np.concatenate([np.array([pairs[d][1][t] for d in range(n)]) for t, n in enumerate(active)])
    begins = np.concatenate([[0], np.cumsum(active)])
    total = len(rows)
    seen = np.zeros_like(emit)
    np.add.at(seen, (rows, truth[:, None]), 1.0)
    moves = np.zeros((2, 2))
    for _, marks in pairs:
        np.add.at(moves, (marks[:-1], marks[1:]), 1.0)
    first, second = [np.zeros_like(emit), np.zeros_like(step)], [np.zeros_like(emit), np.zeros_like(step)]
    for turn in range(1, rounds + 1):
        scores = emit[rows].sum(axis=1)
        forward, backward = np.zeros((total, 2)), np.zeros((total, 2))
        for t, n in enumerate(active):
            here = slice(begins[t], begins[t] + n)
            forward[here] = scores[here]
            if t:
                before = forward[begins[t - 1] : begins[t - 1] + n]
                forward[here] += np.logaddexp(before[:, :1] + step[0], before[:, 1:] + step[1])
        expected_moves = np.zeros((2, 2))
        for t in range(len(active) - 2, -1, -1):
            n = active[t + 1]
            here, after = slice(begins[t], begins[t] + n), slice(begins[t + 1], begins[t + 1] + n)
            ahead = scores[after] + backward[after]
            backward[here] = np.logaddexp(step[:, 0] + ahead[:, :1], step[:, 1] + ahead[:, 1:])
            joint = forward[here][:, :, None] + step + ahead[:, None, :]
            joint = np.exp(joint - joint.max(axis=(1, 2), keepdims=True))
            expected_moves += (joint / joint.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
        share = forward + backward
        share = np.exp(share - share.max(axis=1, keepdims=True))
        share /= share.sum(axis=1, keepdims=True)
        expected = np.stack([np.bincount(rows.ravel(), np.repeat(share[:, y], rows.shape[1]), N_FEATURES) for y in (0, 1)], 1)
        slopes = [(seen - expected - penalty * emit) / total, (moves - expected_moves - penalty * step) / total]
        for i, (weights, slope) in enumerate(zip((emit, step), slopes)):
            first[i] = 0.9 * first[i] + 0.1 * slope
            second[i] = 0.99 * second[i] + 0.01 * slope**2
            weights += 0.1 * (first[i] / (1 - 0.9**turn)) / (np.sqrt(second[i] / (1 - 0.99**turn)) + 1e-8)
    return LineModel(emit.tolist(), step.tolist())


def fit_line_model(documents: DataFrame, labels: DataFrame, max_documents: int = 2_000) -> LineModel:
    """Train the chain on at most ``max_documents`` documents with a 0/1 ``quality`` label.

    The documents are those with the lowest hash of their id, so the sample
    does not depend on order or partitioning; their whole texts are used. Labels other
    than 0 and 1 and rows without id are ignored.
    """
    chosen = (
        labels.where("doc_id is not null and quality in (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("quality").cast("int").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_documents)
    )
    measure = per_text(lambda text: {"lines": lines_of(text)[0]}, "lines array<array<int>>")
    rows = (
        documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
        .join(F.broadcast(chosen), "doc_id")
        .select("doc_id", "quality", measure("text").alias("m"))
        .select("doc_id", "quality", "m.lines")
        .collect()
    )
    rows.sort(key=lambda row: (row.doc_id, row.lines))
    return fit_chain(*join_unlike([row.lines for row in rows], [row.quality for row in rows]))


def judge(documents: DataFrame, model: LineModel, column: str = "quality", min_share: float = 0.5) -> DataFrame:
    """Add a struct ``column`` with the counts and the verdict on every document.

    Words are separated by ASCII white space. Fields: ``n_words``,
    ``word_chars`` (characters in words), ``n_symbols`` (``#*$%&|<>``),
    ``n_dup_lines`` (lines equal to an earlier one), ``n_repeat_words`` (words in
    five-word windows that occur twice or more), ``content_share`` (share of
    words in content lines), ``base_failed`` (fewer than ten words, or more than a fifth of them
    repeated) and ``kept``. Null and empty texts have no words and
    fail. All other columns and rows stay as they are.
    """

    def measure(text: bytes) -> dict:
        words = text.split()
        measures, sizes, repeats = lines_of(text)
        labels = model.decode(measures)
        share = sum(n for n, label in zip(sizes, labels) if label == CONTENT) / max(1, len(words))
        repeated = repeated_window_words(words)
        failed = len(words) < 10 or 100 * repeated > 20 * len(words)
        return {
            "n_words": len(words),
            "word_chars": len(text.translate(None, SPACE).decode()),
            "n_symbols": _without(text, SYMBOLS),
            "n_dup_lines": repeats,
            "n_repeat_words": repeated,
            "content_share": share,
            "base_failed": failed,
            "kept": not failed and share >= min_share,
        }

    schema = (
        "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
        "content_share double, base_failed boolean, kept boolean"
    )
    return documents.withColumn(column, per_text(measure, schema)(F.col("text").cast("string")))
