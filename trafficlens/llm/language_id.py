"""Language identification with Kneser-Ney character models.

Every language has an interpolated Kneser-Ney model of four-character
sequences, learned from labelled texts. The probabilities of all languages lie side by
side in arrays sorted by the hash of the sequence, so one probe per character scores every
language. The language with the least cross-entropy per character wins; a
text whose cross-entropy is above nearly all labelled texts of that language is marked as rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trafficlens.llm.batches import bounded
from trafficlens.llm.words import HashIndex, mixed

ORDER = 4
_CODES = np.arange(0x40000)  # no letters lie beyond
#: Letters keep their (lower-case) code, everything else is a space; letters above U+FFFF share the code 0xFFFF, which is no character.
_LETTERS = np.array([min(c, 0xFFFF) if chr(c).isalpha() else 32 for c in _CODES.tolist()], np.uint64)


def character_runs(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Packed runs of four characters of all texts, and the text of each.

    A run ends at each letter or single space; texts begin with three spaces.
    Texts without a letter have none.
    """
    joined = "".join(f"   {text.lower()} " for text in texts)
    sizes = np.array([len(text.lower()) + 4 for text in texts], np.int64)
    codes = _LETTERS[np.minimum(np.frombuffer(joined.encode("utf-32-le", "replace"), np.uint32), len(_LETTERS) - 1)]
    owner = np.repeat(np.arange(len(texts)), sizes)
    begins = np.cumsum(sizes) - sizes
    keep = np.ones(len(codes), bool)
    keep[1:] = (codes[1:] != 32) | (codes[:-1] != 32)
    keep[(begins[:, None] + np.arange(3)).ravel()] = True
    codes, owner = codes[keep], owner[keep]
    runs = codes[3:].copy()
    for back in (1, 2, 3):
        runs |= codes[3 - back : -back] << np.uint64(16 * back)
    inside = (owner[3:] == owner[:-3]) & np.isin(owner[3:], np.unique(owner[codes != 32]))
    return runs[inside], owner[3:][inside]


@dataclass(frozen=True)
class LanguageModels:
    """Log probabilities of character runs per language, one level per run length.

    ``seen[k]`` and ``back[k]`` hold an index of runs (or contexts) of level k
    and one column per language; ``floor`` is for characters never seen.
    """

    languages: list[str]
    seen: list[tuple[HashIndex, np.ndarray]]
    back: list[tuple[HashIndex, np.ndarray]]
    floor: float
    limits: np.ndarray | None = None

    def log_probabilities(self, runs: np.ndarray) -> np.ndarray:
        """Log probability of the last character of each run, a column per language."""
        out = np.zeros((len(runs), len(self.languages)), np.float32)
        left = np.arange(len(runs))
        for level in range(ORDER - 1, -1, -1):
            index, values = self.seen[level]
            part = runs[left] & np.uint64((1 << 16 * (level + 1)) - 1)
            hit, place = index.find(mixed(part))
            out[left[hit]] += values[place]
            missed = np.ones(len(left), bool)
            missed[hit] = False
            left = left[missed]
            if not len(left):
                return out
            contexts, weights = self.back[level]
            hit, place = contexts.find(mixed(part[missed] >> np.uint64(16)))
            out[left[hit]] += weights[place]
        out[left] += np.float32(self.floor)
        return out

    def cross_entropies(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Nats per character of each text under each language, and the number of characters."""
        runs, owner = character_runs(texts)
        sums = np.zeros((len(texts), len(self.languages)))
        if len(runs):
            used, first = np.unique(owner, return_index=True)
            sums[used] = np.add.reduceat(self.log_probabilities(runs), first, axis=0, dtype=np.float64)
        counts = np.bincount(owner, minlength=len(texts))
        return -sums / np.maximum(counts, 1)[:, None], counts


def _sum_by(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    found, inverse = np.unique(keys, return_inverse=True)
    return found, np.bincount(inverse, values, len(found))


def kneser_ney(counts: dict[str, tuple[np.ndarray, np.ndarray]]) -> LanguageModels:
    """Build the models from the distinct four-character runs of each language and their counts."""
    languages = sorted(counts)
    levels = []  # per level and language: runs and counts; below the top, how many characters precede a run
    runs = {name: counts[name] for name in languages}
    for level in range(ORDER - 1, -1, -1):
        levels.append(runs)
        mask = np.uint64((1 << 16 * level) - 1)
        runs = {name: _sum_by(keys & mask, np.ones(len(keys))) for name, (keys, _) in runs.items()}
    levels.reverse()
    alphabet = len(np.unique(np.concatenate([keys for keys, _ in levels[0].values()]))) + 1
    floor = -np.log(alphabet)
    lower_keys, lower = np.zeros(1, np.uint64), np.full((1, len(languages)), 1 / alphabet)
    seen, back = [], []
    for level, by_language in enumerate(levels):
        keys = np.unique(np.concatenate([k for k, _ in by_language.values()]))
        contexts = np.unique(keys >> np.uint64(16))
        shares, weights = np.zeros((len(keys), len(languages))), np.ones((len(contexts), len(languages)))
        for column, name in enumerate(languages):
            own, n = by_language[name]
            once, twice = np.count_nonzero(n == 1), np.count_nonzero(n == 2)
            discount = once / (once + 2 * twice) if once and twice else 0.5
            heads, which = np.unique(own >> np.uint64(16), return_inverse=True)
            totals = np.bincount(which, n)
            shares[np.searchsorted(keys, own), column] = (n - discount) / totals[which]
            weights[np.searchsorted(contexts, heads), column] = discount * np.bincount(which) / totals
        mask = np.uint64((1 << 16 * level) - 1)
        lower = shares + weights[np.searchsorted(contexts, keys >> np.uint64(16))] * lower[np.searchsorted(lower_keys, keys & mask)]
        lower_keys = keys
        for into, names, values in ((seen, keys, lower), (back, contexts, weights)):
            index = HashIndex(mixed(names))
            into.append((index, np.log(values[index.order]).astype(np.float32)))
    return LanguageModels(languages, seen, back, float(floor))


def _sample(labelled: DataFrame, per_language: int) -> DataFrame:
    """Text, language and rank of the rows with the lowest id hashes of each language."""
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    ids = labelled.select("doc_id", "lang").distinct().withColumn("rank", F.row_number().over(order))
    ids = ids.where(F.col("rank") <= per_language)
    if ids.count() <= 1_000_000:
        ids = F.broadcast(ids)
    return labelled.join(ids, ["doc_id", "lang"]).select("lang", "rank", "text")


def fit_languages(labelled: DataFrame, per_language: int = 1_000, rejected: float = 0.001) -> LanguageModels | None:
    """Learn from at most ``per_language`` labelled whole texts of each language.

    Rows without id, text or language are ignored; None if nothing is left. A
    fifth of the sample is kept from learning and sets the rejection limits: a
    share ``rejected`` of it lies above its language's limit.
    """
    rows = labelled.where("doc_id is not null and lang is not null and text is not null").select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("lang").cast("string").alias("lang"), F.col("text").cast("string").alias("text")
    )
    sample = _sample(rows, per_language)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, "text"):
            names, texts = np.array(batch.column("lang").to_pylist(), object), batch.column("text").to_pylist()
            for name in set(names):
                runs, n = np.unique(character_runs([t for t, m in zip(texts, names) if m == name])[0], return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([name] * len(runs), pa.string()), pa.array(runs.view(np.int64)), pa.array(n)], ["lang", "run", "n"]
                )

    counted = sample.where("rank % 5 != 0").mapInArrow(count, "lang string, run long, n long")
    table = counted.groupBy("lang", "run").agg(F.sum("n").alias("n")).toArrow()
    if not table.num_rows:
        return None
    names = np.array(table.column("lang").to_pylist(), object)
    runs, n = table.column("run").to_numpy().view(np.uint64), table.column("n").to_numpy().astype(float)
    models = kneser_ney({name: (runs[names == name], n[names == name]) for name in sorted(set(names))})
    checked = identify(sample.where("rank % 5 = 0"), models, "found").where("found.lang = lang")
    limits = dict(checked.groupBy("lang").agg(F.percentile("found.cross_entropy", 1 - rejected)).collect())
    return LanguageModels(
        models.languages, models.seen, models.back, models.floor, np.array([limits.get(name, np.inf) for name in models.languages])
    )


def identify(documents: DataFrame, models: LanguageModels | None, column: str = "language") -> DataFrame:
    """Add the struct ``column``: ``lang``, ``score``, ``cross_entropy``, ``rejected``.

    ``score`` is the probability of the language among all learned ones, given
    the text. Null texts and texts without a letter are ``und`` with score 0; so is
    everything without models. Ties go to the first language by name.
    """
    shared = documents.sparkSession.sparkContext.broadcast(models)

    @F.arrow_udf("struct<lang:string,score:double,cross_entropy:double,rejected:boolean>")
    def run(texts: pa.Array) -> pa.Array:
        models, parts = shared.value, []
        for batch in bounded([pa.record_batch([texts], ["text"])], "text", 1_000_000):
            size = batch.num_rows
            if models is None:
                entropy, n = np.zeros((size, 1)), np.zeros(size, np.int64)
            else:
                entropy, n = models.cross_entropies([t or "" for t in batch.column("text").to_pylist()])
            best = entropy.argmin(axis=1)
            least = entropy[np.arange(size), best]
            score = 1 / np.exp((least[:, None] - entropy) * n[:, None]).sum(axis=1)
            lang = [models.languages[i] if m else "und" for i, m in zip(best, n)]
            over = np.zeros(size, bool) if models is None or models.limits is None else least > models.limits[best]
            columns = [lang, np.where(n > 0, score, 0.0), least, over | (n == 0)]
            kinds = [pa.string(), pa.float64(), pa.float64(), pa.bool_()]
            parts.append(pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["lang", "score", "cross_entropy", "rejected"]))
        return pa.concat_arrays(parts) if parts else pa.array([], pa.struct([("lang", pa.string()), ("score", pa.float64()), ("cross_entropy", pa.float64()), ("rejected", pa.bool_())]))

    return documents.withColumn(column, run.asNondeterministic()(F.col("text").cast("string")))
