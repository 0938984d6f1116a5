"""The text operators against brute force on small rows, odd ones included. All texts are made up for the tests."""

from __future__ import annotations

import os
import random
import re
import time
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import encoding
from trafficlens.llm.batches import stored
from trafficlens.llm.components import connected_components
from trafficlens.llm.decontaminate import benchmark_overlap, drop_contaminated
from trafficlens.llm.language_id import fit_languages, identify
from trafficlens.llm.line_dedup import dedup_lines, line_groups, line_sets
from trafficlens.llm.line_quality import fit_chain, fit_line_model, judge, lines_of
from trafficlens.llm.pieces import encode, load_vocabulary, with_pieces, with_text
from trafficlens.llm.simhash import fingerprint, keep_one_per_group, near_links, simhash_groups
from trafficlens.llm.substring_dedup import remove_repeats
from trafficlens.llm.suffix_array import common_prefixes, suffix_array
from trafficlens.llm.token_counts import cached_counts, count_tokens
from trafficlens.session import run_dir

SCHEMA = "doc_id long, text string, key long, version string, _id long, _version string"  # the others could clash with helper columns


def documents(spark, texts, start=1):
    return spark.createDataFrame([(i, t, 7, "x", 8, "y") for i, t in enumerate(texts, start)], SCHEMA)


def prose(seed, n, vocabulary=4000):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n))


ODD = [None, "", " \n\t ", "one", "é\n\nß 世界 🎉", "word " * 30_000]


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(10, 60)] + [(100, n) for n in range(101, 140)] + [(5, 5), (None, 3), (101, 100)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()}
    assert got == {**{i: 10 for i in range(10, 61)}, **{i: 100 for i in range(100, 140)}}


def test_fingerprint_links_miss_no_pair(spark):
    rng = random.Random(4)
    prints = set()
    for _ in range(60):
        base = rng.getrandbits(64)
        prints.add(base)
        for _ in range(6):
            prints.add(base ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 6))))
    prints = sorted(prints)
    rows = [(i, int(np.array(p, np.uint64).view(np.int64))) for i, p in enumerate(prints)]
    got = {tuple(sorted(r)) for r in near_links(spark.createDataFrame(rows, "node long, fp long")).collect()}
    assert got == {(i, j) for (i, a), (j, b) in combinations(enumerate(prints), 2) if (a ^ b).bit_count() <= 4}


def test_fingerprint_keys_are_never_broadcast(spark, capsys):
    near_links(spark.range(9).selectExpr("id as node", "id as fp")).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_tables_that_grow_with_the_corpus_are_never_broadcast(spark, capsys):
    rows = documents(spark, ["a b c d e", "a b c d e", "f g h i j"])
    simhash_groups(rows).explain()
    keep_one_per_group(rows).explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_near_duplicate_groups_of_odd_rows(spark):
    text = prose(1, 400)
    rows = documents(spark, [*ODD, text, text.upper(), text + " more", prose(2, 400)])
    groups = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash_groups(rows).collect()}
    assert groups[1] == groups[2] == groups[3] == ("0" * 16, 1)
    assert groups[7][1] == groups[8][1] == groups[9][1] == 7 and groups[10][1] == 10
    assert groups[10][0] == f"{fingerprint(prose(2, 400).encode(), 4):016x}"
    kept = keep_one_per_group(rows)
    assert kept.columns == rows.columns and {r.doc_id for r in kept.collect()} == {1, 4, 5, 6, 7, 10}
    assert simhash_groups(documents(spark, [])).count() == 0


def test_rows_that_share_an_id_are_judged_by_their_texts(spark):
    first, own, other = prose(1, 400), prose(2, 400), prose(3, 400)
    rows = [(1, first), (5, first.upper()), (5, own), (5, own), (5, other), (6, own + " more"), (7, other + " more"), (None, own)]
    kept = keep_one_per_group(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect()) == sorted([(0, own), (1, first), (5, own), (5, other)])


def test_a_stored_step_leaves_no_shuffle_files(spark):
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def shuffles() -> set[str]:
        return set(re.findall(r"shuffle_\d+_\d+_\d+\.data", disk.getAllFiles().mkString(" ")))

    before = shuffles()
    rows = stored(spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count(), "counts")
    end = time.monotonic() + 20
    while shuffles() - before and time.monotonic() < end:  # they are removed in the background
        time.sleep(0.1)
    assert not shuffles() - before
    assert rows.count() == 7


def test_near_lines_are_removed_after_the_first(spark):
    line, other = prose(3, 60), prose(4, 60)
    rows = documents(spark, [f"{line}\n\n{other}\nshort one", f"{line} end\nnew here\nSHORT  one", f"{other[:200]}\n{line}", *ODD])
    got = {r.doc_id: (r.text, r.n_removed) for r in dedup_lines(rows, counts=True).collect()}
    assert got[1] == (f"{line}\n\n{other}\nshort one", 0)
    assert got[2] == ("new here", 2) and got[3] == (other[:200], 1)
    assert [got[i][0] for i in range(4, 10)] == ODD
    assert dedup_lines(rows).columns == rows.columns and dedup_lines(documents(spark, [])).count() == 0


def kept_lines(texts):
    """Every text without the lines that match an earlier line, by comparing all of them."""
    seen, kept = [], []
    for text in texts:
        lines = []
        for line in text.split("\n"):
            words = line.encode().lower().split()
            own = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
            if not any(5 * len(own & other) >= 4 * len(own | other) for other in seen if own):
                lines.append(line)
            seen += [own] if own else []
        kept.append("\n".join(lines))
    return kept


def test_line_dedup_equals_comparing_all_lines(spark):
    rng = random.Random(9)
    lines = [prose(n, rng.choice([1, 3, 5, 12, 30]), 60) for n in range(40)]
    texts = []
    for _ in range(60):
        chosen = [rng.choice(lines).split() for _ in range(rng.randint(1, 9))]
        for words in chosen:
            for _ in range(rng.randint(0, 2)):
                words[rng.randrange(len(words))] = f"w{rng.randrange(60)}"
        texts.append("\n".join(" ".join(words) for words in chosen) + rng.choice(["", "\n", "\n \n"]))
    got = dedup_lines(documents(spark, texts).repartition(6)).orderBy("doc_id").collect()
    assert [r.text for r in got] == kept_lines(texts)


def test_lines_are_hashed_alike_in_groups_of_any_size():
    texts = [t.encode() for t in ["a b\n\nc", "", "x" * 300_000 + " y\n" + prose(1, 50_000), "\n".join(prose(n, 7) for n in range(3000)) + "\n"]]
    found = []
    for size in (1000, 10_000_000):
        rows = []
        for owners, offsets, pieces in line_groups(texts, size):
            piece, line, bounds, shingles = line_sets(pieces)
            rows += [(int(owners[p]), int(offsets[p] + n), shingles[a:b].tolist()) for p, n, a, b in zip(piece, line, bounds, bounds[1:])]
        found.append(rows)
    assert found[0] == found[1] and [row[:2] for row in found[0][:4]] == [(0, 0), (0, 2), (2, 0), (2, 1)]


def test_long_texts_and_many_repeated_lines_take_seconds(spark):
    repeated = "\n".join(["the same line again and again"] * 100_000 + ["the end"])
    rows = dedup_lines(documents(spark, [repeated, "word " * 4_000_000]), counts=True).orderBy("doc_id").collect()
    assert rows[0].text == "the same line again and again\nthe end" and rows[0].n_removed == 99_999
    assert rows[1].text == "word " * 4_000_000


def test_benchmark_passages_at_every_offset(spark):
    items = [(1, prose(5, 14)), (2, "Only three words"), (3, None), (None, "ignored")]
    words = items[0][1].split()
    texts = [f"{prose(n, n)} {' '.join(words[n % 5 : n % 5 + 10])}, {prose(n + 50, 9)}" for n in range(12)]
    texts += [" ".join(words[:9]), "so ONLY-three words here", *ODD]
    rows = documents(spark, texts)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = {r.doc_id: (r.n_hit, r.item_ids) for r in benchmark_overlap(rows, benchmark).collect()}
    assert all(got[i] == (10, ["1"]) for i in range(1, 13)) and got[13] == (0, []) and got[14] == (3, ["2"])
    assert all(got[i] == (0, []) for i in range(15, 21))
    clean = drop_contaminated(rows, benchmark)
    assert clean.columns == rows.columns and clean.count() == 7
    assert drop_contaminated(rows, benchmark.limit(0)).count() == len(texts)


def test_pieces_give_the_text_back(spark):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    texts = [*ODD, "  two  spaces ", "a ▁ sign", "tab\tand\nline", "x\x00y"]
    rows = with_text(with_pieces(documents(spark, texts).withColumnRenamed("text", "source").withColumn("text", F.col("source")), model), model)
    assert [(r.text, len(r.pieces) > 0) for r in rows.orderBy("doc_id").collect()] == [(t or "", bool(t)) for t in texts]


def test_last_stage_decodes_what_it_encodes(spark):
    texts = [*ODD, "  two  spaces ", "a ▁ sign"]
    rows = documents(spark, texts).selectExpr("doc_id", "text", "'en' lang", "'web' source")
    got = encoding(spark, rows, "").collect()
    assert len(got) == len(texts) and all(r.restored and bool(r.pieces) == bool(texts[r.doc_id - 1]) for r in got)


def test_pieces_are_the_most_probable_ones():
    vocabulary = load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    scores = {vocabulary.raw[i].decode(): float(s) for i, s in zip(vocabulary.ids, vocabulary.scores)}
    words = ["international", "strengths", "qqxzj", "unbelievable", "aaaaaaaaaaaaaaaaaaaaaaa"]
    ids, begins = encode(words, vocabulary)
    for n, word in enumerate(words):
        best = [0.0]
        for end in range(1, len(word) + 2):
            cuts = range(max(0, end - vocabulary.longest), end)
            best.append(max(best[a] + scores[p] for a in cuts if (p := f" {word}"[a:end]) in scores))
        found = sum(scores[vocabulary.raw[i].decode()] for i in ids[begins[n] : begins[n + 1]])
        assert found == pytest.approx(best[-1], abs=1e-3)


def test_suffix_arrays_of_random_texts():
    rng = np.random.default_rng(0)
    for _ in range(300):
        text = np.append(rng.integers(1, rng.integers(2, 6), rng.integers(0, 40)), 0)
        order = suffix_array(text)
        assert order.tolist() == sorted(range(len(text)), key=lambda i: text[i:].tolist())
        shared = common_prefixes(text, order)
        for a, b in zip(order[:-1], order[1:]):
            assert shared[b] == next(n for n in range(len(text)) if text[a + n] != text[b + n])


@pytest.mark.parametrize("crowd", [200_000, 2])
def test_repeated_bytes_are_those_that_start_earlier(spark, crowd):
    passage = prose(6, 60)
    texts = [*ODD, passage, f"é {passage[20:260]} tail {passage[:130]}", passage, prose(7, 40) + passage[5:180], "ab" * 200]
    got = {r.doc_id: (bytes(r.kept), r.n_removed, r.n_spans) for r in remove_repeats(documents(spark, texts), crowd=crowd).collect()}
    seen = set()
    for number, text in enumerate(texts, 1):
        raw = (text or "").encode()
        covered = np.zeros(len(raw) + 1, bool)
        for start in range(len(raw) - 99):
            if raw[start : start + 100] in seen:
                covered[start : start + 100] = True
            seen.add(raw[start : start + 100])
        kept = bytes(b for b, c in zip(raw, covered) if not c)
        assert got[number] == (kept, covered.sum(), np.count_nonzero(np.diff(np.append(False, covered).astype(int)) == 1))


def test_token_counts_come_from_the_cache(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts, cache = [*ODD, "one", "<|endoftext|> again"], run_dir(spark, "test-counts")
    first = {r.doc_id: (r.n_bytes, r.n_tokens) for r in count_tokens(documents(spark, texts), path, cache).collect()}
    tokenizer = Tokenizer.from_file(path)
    assert first == {i: (len((t or "").encode()), len(tokenizer.encode(t or "", add_special_tokens=False))) for i, t in enumerate(texts, 1)}
    folder = next(iter(spark.read.parquet(cache).select("tokenizer").distinct().collect())).tokenizer
    stored = cached_counts(spark, f"{cache}/tokenizer={folder}")
    assert stored.count() == spark.read.parquet(cache).count() == 6  # null equals "", and "one" occurs twice
    assert count_tokens(documents(spark, ["one", "new text"]), path, cache).count() == 2
    assert spark.read.parquet(cache).count() == 7


def test_line_labels_learn_from_documents(spark):
    good = [prose(n, 40) + ".\n" + prose(n + 500, 30) + "." for n in range(40)]
    bad = ["\n".join(f"## {w} ** | $$" for w in prose(n, 12).split()) for n in range(900, 940)]
    rows = documents(spark, good + bad)
    labels = spark.createDataFrame([(i, int(i <= 40)) for i in range(1, 81) if i % 4] + [(None, 1), (3, 9)], "doc_id long, quality int")
    judged = judge(rows, fit_line_model(rows, labels), "verdict").select("doc_id", "verdict.*").collect()
    assert all(r.kept == (r.doc_id <= 40) for r in judged if r.doc_id % 4 == 0)
    odd = {r.doc_id: r.verdict for r in judge(documents(spark, ODD), fit_chain([], []), "verdict").collect()}
    assert [odd[i].n_words for i in range(1, 7)] == [0, 0, 0, 1, 4, 30_000] and not any(v.kept for v in odd.values())
    assert (odd[5].word_chars, odd[6].n_repeat_words) == (5, 30_000) and lines_of(b"a\n\na\nb")[2] == 1


def test_languages_of_texts_not_learned_from(spark):
    letters = {"aa": "abcde", "bb": "bdfgh", "cc": "xyzab"}

    def text(name, seed):
        rng = random.Random(f"{name}{seed}")
        return " ".join("".join(rng.choices(letters[name], k=rng.randint(2, 8))) for _ in range(40))

    rows = [(i, text(name, i), name) for i, name in enumerate(sorted(letters) * 30)]
    labelled = spark.createDataFrame([*rows, (999, None, "aa"), (998, "abc", None)], "doc_id long, text string, lang string")
    models = fit_languages(labelled)
    fresh = spark.createDataFrame([(i, text(name, i + 5000), name) for i, name in enumerate(sorted(letters) * 10)], labelled.schema)
    assert identify(fresh, models).where("language.lang != lang or not language.score between 0.5 and 1").count() == 0
    odd = [r.language.lang for r in identify(documents(spark, [None, "", "12 !"]), models).collect()]
    assert odd == ["und"] * 3 and fit_languages(labelled.limit(0)) is None
    rare = [r.language for r in identify(documents(spark, ["𠀀𠀁 𠀂", "𞤀𞤣𞤤𞤢𞤥", "🎉 😀"]), models).collect()]
    assert [r.lang == "und" for r in rare] == [False, False, True] and rare[0].score > 0
