"""Each query over a folder of small tables against a plain computation of its columns. All texts are made up for the test."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter
from zlib import crc32

import pytest
import xxhash

import corpus_pipeline
from tests.llm.test_documents import ODD, prose
from trafficlens.llm import queries
from trafficlens.llm.line_quality import fit_chain, join_unlike, lines_of

PASSAGE = "The quick measure of ten known words is hidden inside this longer passage here"
LETTERS = {"aa": "abcde", "bb": "vwxyz"}


def sentence(lang, seed, n=60):
    rng = random.Random(f"{lang}{seed}")
    return " ".join("".join(rng.choices(LETTERS[lang], k=rng.randint(3, 8))) for _ in range(n)) + "."


def junk(seed):
    return "\n".join(f"## {word} ** | $$ 17" for word in prose(seed, 14).split())


TEXTS = {i: (text, None) for i, text in enumerate(ODD)}
TEXTS |= {100 + i: (sentence(lang, i), lang) for i, lang in enumerate(["aa", "bb"] * 30)}
TEXTS |= {200 + i: (junk(i), None) for i in range(20)}
TEXTS |= {300: (TEXTS[101][0] + "\n" + sentence("bb", 900, 12), None), 301: (TEXTS[101][0], None), 302: (TEXTS[104][0] + " x", "aa")}
TEXTS |= {
    310: (f"{sentence('aa', 950)} {PASSAGE.upper()} {sentence('aa', 951)}", None),
    311: (f"{sentence('bb', 952)} a short-item, {' '.join(PASSAGE.split()[2:13])}", None),
}
BENCHMARK = [("9", PASSAGE), ("10", "short ITEM"), ("11", None), ("12", "!"), ("13", PASSAGE)]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    rows = [(i, text, lang, "web", len(text or "")) for i, (text, lang) in TEXTS.items()]
    labels = [(i, int(i < 200)) for i in TEXTS if 100 <= i < 300 and i % 4]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int").write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame(BENCHMARK, "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def compare(rows, columns, expected):
    """Every document has one row, whose ``columns`` are those that ``expected`` computes from its text."""
    got = {row.doc_id: tuple(row[c] for c in columns) for row in rows.select("doc_id", *columns).collect()}
    assert rows.count() == len(TEXTS)
    assert got == {i: expected(i, text or "") for i, (text, _) in TEXTS.items()}


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def sha256(data):
    return hashlib.sha256(data).hexdigest()


def test_languages(spark, folder):
    rows = queries.document_languages(spark, folder)
    compare(rows, ["held_out"], lambda i, _: (crc32(str(i).encode()) % 4 == 2,))
    found = {row.doc_id: row for row in rows.collect()}
    assert all(found[i].lang_pred == lang for i, (_, lang) in TEXTS.items() if lang)
    assert all(found[i].lang_pred == "und" for i in range(3)) and all(0 <= r.score <= 1 for r in found.values())


def test_benchmark_passages(spark, folder):
    split = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(text))

    def expected(_, text):
        words, hit, items = split(text), set(), []
        for item, passage in BENCHMARK:
            own = split(passage or "")
            width = min(10, len(own))
            windows = {tuple(own[a : a + width]) for a in range(len(own) - width + 1)} if own else set()
            found = [a for a in range(len(words)) if tuple(words[a : a + width]) in windows]
            hit |= {a + k for a in found for k in range(width)}
            items += [item] if found else []
        return len(words), len(hit), len(items), sha256(",".join(sorted(items)).encode()), bool(hit)

    compare(queries.benchmark_hits(spark, folder), ["n_words", "n_hit", "n_items", "items_sha256", "contaminated"], expected)


def test_unrepeated_bytes(spark, folder):
    seen = set()

    def expected(_, text):
        raw = text.encode()
        covered = bytearray(len(raw))
        for a in range(len(raw) - 99):
            if raw[a : a + 100] in seen:
                covered[a : a + 100] = b"\x01" * 100
            seen.add(raw[a : a + 100])
        kept = bytes(b for b, gone in zip(raw, covered) if not gone)
        return len(raw), sum(covered), len(re.findall(b"\x01+", covered)), sha256(kept)

    compare(queries.unrepeated_bytes(spark, folder), ["n_bytes", "n_removed", "n_spans", "kept_sha256"], expected)


def test_near_duplicate_groups(spark, folder):
    def fingerprint(text):
        words = [w for w in re.split("[ \t\n\r\x0b\x0c]+", lowered(text)) if w]
        shingles = [" ".join(words[a : a + 4]) for a in range(max(1, len(words) - 3))] if words else []
        counts = Counter(shingles)
        ones = [0] * 64
        for shingle, n in counts.items():
            h = xxhash.xxh64_intdigest(shingle.encode(), seed=42)
            for bit in range(64):
                ones[bit] += n * (h >> bit & 1)
        return sum(1 << bit for bit in range(64) if 2 * ones[bit] > len(shingles))

    prints = {i: fingerprint(text or "") for i, (text, _) in TEXTS.items()}
    group = {i: i for i in prints}
    for _ in prints:
        group = {i: min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 4) for i in prints}
    rows = queries.near_duplicate_groups(spark, folder)
    compare(rows, ["fingerprint", "component_id"], lambda i, _: (f"{prints[i]:016x}", group[i]))


def test_token_lengths(spark, folder):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))

    def expected(_, text):
        n = len(tokenizer.encode(text, add_special_tokens=False))
        return len(text.encode()), n, n > 512

    compare(queries.token_lengths(spark, folder), ["n_bytes", "n_tokens", "over_limit"], expected)


def test_document_quality(spark, folder):
    split = lambda text: re.findall("[^ \t\n\r\x0b\x0c]+", text)

    def expected(_, text):
        words, lines = split(text), [line for line in text.split("\n") if split(line)]
        windows = Counter(tuple(words[a : a + 5]) for a in range(len(words) - 4))
        repeated = {a + k for a in range(len(words) - 4) if windows[tuple(words[a : a + 5])] > 1 for k in range(5)}
        failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
        symbols = len(re.findall(r"[#*$%&|<>]", text))
        return len(words), len("".join(words)), symbols, len(lines) - len(set(lines)), len(repeated), failed

    rows = queries.document_quality(spark, folder)
    compare(rows, ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"], expected)
    kept = {row.doc_id for row in rows.where("kept").collect()}
    assert kept == {i for i in TEXTS if 100 <= i < 200 or i >= 300}


def test_lines_are_labelled_within_a_text():
    good, bad = ["\n".join(sentence("aa", n + k, 30) for k in range(3)) for n in range(0, 90, 3)], [junk(n) for n in range(30)]
    lines = lambda text: lines_of(text.encode())[0]
    model = fit_chain(*join_unlike([lines(t) for t in good[:20] + bad[:20]], [1] * 20 + [0] * 20))
    for above, below in zip(good[20:], bad[20:]):
        assert model.decode(lines(f"{above}\n{below}")) == [1] * 3 + [0] * 14
        assert model.decode(lines(f"{below}\n{above}\n{below}")) == [0] * 14 + [1] * 3 + [0] * 14


def test_pipeline_from_end_to_end(spark, folder):
    rows = {row.doc_id: row for row in corpus_pipeline.run(spark, folder).collect()}
    # Junk and odd texts go, then copies of earlier documents, then those with benchmark passages.
    # Document 300 repeats 101 and keeps its second line.
    assert set(rows) == set(range(100, 160)) | {300}
    assert all(row.restored and row.pieces for row in rows.values())
