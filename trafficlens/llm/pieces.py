"""Encoding text to subword pieces and back, with a SentencePiece vocabulary.

A space is part of the piece that follows it, and one is put before the text.
Text is therefore cut before every run of spaces; the distinct words of a batch are segmented
once, and words of equal length advance together through a Viterbi search for
the most probable pieces. Characters without a piece, and the space sign
itself, are spelled in bytes, so decoding returns exactly the text that was encoded.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from trafficlens.llm.batches import bounded
from trafficlens.llm.words import HashIndex, mixed

SPACE_SIGN = 0x2581
LITERAL_SIGN = 0x110000  # stands for a space sign in the text; no character has this code
_BASE = 0xA3EC647659359ACD
_INVERSE = pow(_BASE, -1, 1 << 64)
_CELLS = 60_000  # characters that are segmented at once


def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(size, _BASE, np.uint64), np.full(size, _INVERSE, np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def _values(codes: np.ndarray) -> np.ndarray:
    return mixed(codes.astype(np.uint64) + np.uint64(1))


@dataclass(frozen=True)
class Vocabulary:
    """Pieces as sorted substring hashes with their ids and log probabilities.

    ``raw`` holds the bytes each id stands for; ``byte_ids`` the id of each byte.
    """

    keys: HashIndex
    ids: np.ndarray
    scores: np.ndarray
    longest: int
    byte_ids: np.ndarray
    raw: list[bytes]


def load_vocabulary(model_file: str) -> Vocabulary:
    """Read the pieces of a SentencePiece model that can spell single bytes.

    Unigram models store log probabilities, which are used as they are. Models
    made by merging store only the order of the merges (whole numbers); a
    piece of rank r then gets a probability in proportion to 1 / (r + 2).
    """
    model = SentencePieceProcessor(model_file=model_file)
    size = model.get_piece_size()
    raw, byte_ids, plain = [b""] * size, np.full(256, -1, np.int32), []
    for i in range(size):
        piece = model.id_to_piece(i)
        if model.is_byte(i):
            raw[i] = bytes([int(piece[3:5], 16)])
            byte_ids[raw[i][0]] = i
        elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
            raw[i] = piece.replace(chr(SPACE_SIGN), " ").encode()
            plain.append(i)
    if (byte_ids < 0).any():
        raise ValueError("the vocabulary has no pieces for single bytes")
    scores = np.array([model.get_score(i) for i in plain])
    if (scores == np.round(scores)).all():
        shares = 1 / (np.arange(len(plain)) + 2.0)
        scores = np.log(shares / shares.sum())
    pieces = [model.id_to_piece(i) for i in plain]
    longest = max(map(len, pieces))
    up, _ = _powers(longest)
    keys = np.array([(_values(np.array([*map(ord, p)])) * up[: len(p)]).sum(dtype=np.uint64) for p in pieces], np.uint64)
    index = HashIndex(keys)
    order = index.order
    return Vocabulary(index, np.array(plain, np.int32)[order], scores[order].astype(np.float32), longest, byte_ids, raw)


def _segment(words: np.ndarray, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Best pieces of words of one length (one row of character codes each).

    Returns ids (-1 for a character without a piece) and the position where each piece begins,
    both with one row per word, filled from the right; unused cells begin at -1.
    """
    n, length = words.shape
    up, down = _powers(length)
    sums = np.zeros((n, length + 1), np.uint64)
    np.cumsum(_values(words) * up, axis=1, out=sums[:, 1:])
    reach = min(length, vocabulary.longest)
    scores = np.full((reach, n, length + 1), -np.inf, np.float32)
    ids = np.full((reach, n, length + 1), -1, np.int32)
    for size in range(1, reach + 1):
        keys = (sums[:, size:] - sums[:, : length + 1 - size]) * down[: length + 1 - size]
        cells, found = vocabulary.keys.find(keys.ravel())
        row, at = np.divmod(cells, length + 1 - size)
        scores[size - 1, row, at + size] = vocabulary.scores[found]
        ids[size - 1, row, at + size] = vocabulary.ids[found]
    spelled = vocabulary.scores.min() * 3
    scores[0][np.isinf(scores[0])] = spelled  # a single character can always be spelled in bytes
    best = np.full((n, length + 1), -np.inf)
    best[:, 0] = 0
    back = np.zeros((n, length + 1), np.int64)
    rows = np.arange(n)
    for end in range(1, length + 1):
        sizes = min(end, reach)
        totals = scores[:sizes, :, end] + best[:, end - sizes : end][:, ::-1].T
        back[:, end] = totals.argmax(axis=0)
        best[:, end] = totals[back[:, end], rows]
    pieces, begins = np.full((n, length), -1, np.int32), np.full((n, length), -1, np.int64)
    end = np.full(n, length)
    for column in range(length - 1, -1, -1):
        live = np.flatnonzero(end)
        if not len(live):
            break
        size = back[live, end[live]]
        pieces[live, column] = ids[size, live, end[live]]
        end[live] -= size + 1
        begins[live, column] = end[live]
    return pieces, begins


def _spelled(ids: np.ndarray, codes: np.ndarray, owner: np.ndarray, byte_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Replace the id -1 by the ids of the bytes of its character; also returns the owners."""
    unknown = ids < 0
    characters, which = np.unique(codes[unknown], return_inverse=True)
    spellings = [chr(SPACE_SIGN if c == LITERAL_SIGN else c).encode() for c in characters.tolist()]
    sizes = np.ones(len(ids), np.int64)
    sizes[unknown] = np.array([len(s) for s in spellings], np.int64)[which]
    out, begins = np.repeat(ids, sizes), np.cumsum(sizes) - sizes
    at = begins[unknown]
    for i in range(4):
        has = np.array([len(s) > i for s in spellings], bool)[which]
        byte = np.array([s[i] if len(s) > i else 0 for s in spellings], np.int64)[which]
        out[at[has] + i] = byte_ids[byte[has]]
    return out, np.repeat(owner, sizes)


def encode(texts: list[str], vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Piece ids of all texts in one array, and where each text begins (with the end)."""
    empty = np.zeros(len(texts) + 1, np.int64)
    marked = "".join(" " + text for text in texts if text)
    if not marked:
        return np.zeros(0, np.int32), empty
    codes = np.frombuffer(marked.encode("utf-32-le"), np.uint32).astype(np.int64)
    codes[codes == SPACE_SIGN] = LITERAL_SIGN
    codes[codes == 32] = SPACE_SIGN
    sizes = np.array([len(text) + 1 if text else 0 for text in texts])
    first = np.zeros(len(codes) + 1, bool)
    first[np.cumsum(sizes) - sizes] = True
    space = codes == SPACE_SIGN
    starts = np.flatnonzero(first[:-1] | (space & ~np.concatenate([[False], space[:-1]])))
    lengths = np.diff(np.concatenate([starts, [len(codes)]]))
    up, down = _powers(len(codes))
    keys = np.add.reduceat(_values(codes) * up, starts) * down[starts]
    _, example, word = np.unique(keys, return_index=True, return_inverse=True)
    parts = []
    for length in np.unique(lengths[example]).tolist():
        members = np.flatnonzero(lengths[example] == length)
        step = max(1, _CELLS // length)
        for group in (members[i : i + step] for i in range(0, len(members), step)):
            chosen = codes[starts[example[group]][:, None] + np.arange(length)]
            ids, begins = _segment(chosen, vocabulary)
            row, column = np.nonzero(begins >= 0)
            parts.append(_spelled(ids[row, column], chosen[row, begins[row, column]], group[row], vocabulary.byte_ids))
    ids, owner = np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])
    counts = np.bincount(owner, minlength=len(example))
    ids = ids[np.argsort(owner, kind="stable")]
    begins = np.cumsum(counts) - counts
    used = counts[word]
    ends = np.cumsum(used)
    flat = ids[np.arange(ends[-1]) + np.repeat(begins[word] - (ends - used), used)]
    text = np.searchsorted(np.cumsum(sizes), starts, side="right")
    empty[1:] = np.cumsum(np.bincount(text, used, len(texts)).astype(np.int64))
    return flat, empty


def with_pieces(documents: DataFrame, model_file: str, column: str = "pieces") -> DataFrame:
    """Add the piece ids of every whole ``text``; null and empty texts have none.

    The vocabulary is read where the job is started and sent to the executors;
    its size does not depend on the data.
    """
    shared = documents.sparkSession.sparkContext.broadcast(load_vocabulary(model_file))

    @F.arrow_udf("array<int>")
    def run(texts: pa.Array) -> pa.Array:
        parts = [pa.array([], pa.list_(pa.int32()))]
        for batch in bounded([pa.record_batch([texts], ["text"])], "text"):
            ids, begins = encode(pc.fill_null(batch.column("text"), "").to_pylist(), shared.value)
            parts.append(pa.ListArray.from_arrays(pa.array(begins.astype(np.int32)), pa.array(ids)))
        return pa.concat_arrays(parts)

    return documents.withColumn(column, run.asNondeterministic()(F.col("text").cast("string")))


def with_text(encoded: DataFrame, model_file: str, pieces: str = "pieces", column: str = "text") -> DataFrame:
    """Add the text that the ids in ``pieces`` stand for; no ids give an empty text.

    Ids that do not come from ``with_pieces`` may spell broken UTF-8, which is
    shown as replacement characters; unknown ids are an error.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(load_vocabulary(model_file).raw)

    @F.arrow_udf("string")
    def run(ids: pa.Array) -> pa.Array:
        raw, values = shared.value, ids.flatten().to_numpy(zero_copy_only=False)
        ends = np.cumsum(pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        rows = (values[begin:end].tolist() for begin, end in zip([0, *ends[:-1]], ends))
        texts = (b"".join(map(raw.__getitem__, row)).decode(errors="replace")[1:] for row in rows)
        return pa.array(texts, pa.string(), size=len(ids))

    return encoded.withColumn(column, run.asNondeterministic()(F.col(pieces)))
