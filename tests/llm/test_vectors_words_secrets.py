"""Vector clusters, spelling variants and secrets against brute force. All vectors, texts and credentials are made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random

import pytest
from pyspark.sql import functions as F

from trafficlens.llm.centroids import cluster_vectors, with_inertia
from trafficlens.llm.credentials import find_secrets, secret_spans, span_list
from trafficlens.llm.queries import text_secrets, vector_clusters
from trafficlens.llm.spelling import near_words, spelling_variants


def expected_clusters(vectors, clusters, rounds, dimensions):
    def usable(v):
        return v is not None and len(v) == dimensions and all(x is not None and math.isfinite(x) for x in v)

    points = [(i, [math.floor(64 * x) for x in v]) for i, v in vectors if usable(v)]
    draw = sorted((hashlib.sha256(f"1:{i}".encode()).hexdigest(), p) for i, p in points)
    centroids = [p for _, p in draw[:clusters]]

    def assigned():
        return [min((sum((a - b) ** 2 for a, b in zip(p, c)), k) for k, c in enumerate(centroids)) for _, p in points]

    for _ in range(rounds):
        near = assigned()
        for k in range(len(centroids)):
            own = [p for (_, p), (_, at) in zip(points, near) if at == k]
            if own:
                centroids[k] = [sum(column) // len(own) for column in zip(*own)]
    return [(i, k, d) for (i, _), (d, k) in zip(points, assigned())], centroids


def test_clusters_equal_a_plain_loop(spark):
    rng = random.Random(5)
    vectors = [(i, [rng.uniform(-1, 1) for _ in range(6)]) for i in range(300)]
    vectors += [(i, [0.25] * 6) for i in range(300, 400)]  # many equal vectors
    vectors += [(400, None), (401, []), (402, [0.1] * 5), (403, [0.1] * 5 + [None]), (404, [float("nan")] * 6), (405, [float("inf")] * 6)]
    table = spark.createDataFrame([(*v, 1, "x") for v in vectors], "vec_id long, embedding array<float>, cluster int, point string")
    rows = [(i, v and [None if x is None else float(x) for x in v]) for i, v, *_ in table.collect()]
    want, centroids = expected_clusters(rows, 5, 3, 6)
    got, found = cluster_vectors(table, clusters=5, dimensions=6)
    assert found == centroids and sorted(tuple(r) for r in got.collect()) == sorted(want)
    inertia = {(r.cluster, r.cluster_inertia, r.inertia) for r in with_inertia(got).collect()}
    total = sum(d for _, _, d in want)
    assert inertia == {(k, sum(d for _, at, d in want if at == k), total) for _, k, _ in want}


def test_few_repeated_huge_and_no_vectors(spark):
    schema = "vec_id long, embedding array<double>"
    few, centroids = cluster_vectors(spark.createDataFrame([(1, [0.5, 0.5]), (1, [0.5, 0.5]), (None, [1e300, -1e300])], schema), dimensions=2)
    assert len(centroids) == 2 and few.count() == 3 and with_inertia(few).where("inertia is null").count() == 0
    none, centroids = cluster_vectors(spark.createDataFrame([(1, None)], schema))
    assert centroids == [] and with_inertia(none).count() == 0


def test_the_cluster_report(spark, tmp_path):
    rng = random.Random(6)
    vectors = [(i, [rng.gauss(0, 0.2) for _ in range(64)]) for i in range(120)]
    spark.createDataFrame(vectors, "vec_id long, embedding array<double>").write.parquet(f"{tmp_path}/embeddings.parquet")
    want, centroids = expected_clusters(vectors, 16, 3, 64)
    total = sum(d for _, _, d in want)
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    rows = [(i, k, d, sum(e for _, at, e in want if at == k), total, digest[k]) for i, k, d in want]
    report = vector_clusters(spark, str(tmp_path))
    assert sorted(tuple(r) for r in report.collect()) == rows
    assert [t for _, t in report.dtypes] == ["bigint", "int", "bigint", "bigint", "bigint", "string"]


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected_variants(counts):
    counts = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    forms, near = {}, {}
    for word, n in counts.items():
        near[word] = [other for other in counts if one_edit(word, other)]
        best = min(near[word], key=lambda w: (-counts[w], w), default=None)
        forms[word] = best if best and counts[best] >= 2 * n else None
    rows = []
    for word, n in counts.items():
        root = word
        while forms[root]:
            root = forms[root]
        rows.append((word, forms[word], root, n, len(near[word]), forms[word] and counts[forms[word]]))
    return sorted(rows)


def test_spelling_variants_miss_no_pair(spark):
    rng = random.Random(8)
    words = {"".join(rng.choice("abcdeéÿ") for _ in range(rng.randint(4, 9))) for _ in range(60)}
    for word in list(words):
        for _ in range(8):
            at, letter = rng.randrange(len(word)), rng.choice("abcdeéÿ")
            words |= {word[:at] + word[at + 1 :], word[:at] + letter + word[at:], word[:at] + letter + word[at + 1 :]}
    counts = {w: int(3 * 2 ** rng.uniform(-1, 9)) for w in sorted(words)}
    chain = ["straßen", "straßene", "straßenet", "straßenets", "straßenetst", "straßenetste"]
    counts |= {w: 3 * 3**i for i, w in enumerate(chain)}
    texts = [(1, " ".join([w] * n), "x") for w, n in counts.items()] + [(2, None, "x"), (2, "", "x"), (3, "12 _ 3", "x")]
    rows = spark.createDataFrame(texts, "doc_id long, text string, word string").repartition(5)
    assert sorted((tuple(r) for r in spelling_variants(rows).collect()), key=lambda r: r[0]) == expected_variants(counts)


def test_only_latin_capitals_a_to_z_are_lowered(spark):
    texts = [(1, "Écoles écoles ÉCOLES écoles-Écoles 3Écoles"), (1, "x" * 3_000_000)]
    got = spelling_variants(spark.createDataFrame(texts, "doc_id long, text string"))
    assert [tuple(r) for r in got.collect()] == [("Écoles", None, "Écoles", 4, 0, None)]
    assert spelling_variants(spark.createDataFrame([], "text string")).count() == 0
    with pytest.raises(ValueError):
        spelling_variants(spark.createDataFrame([], "text string"), ratio=1)


KEY = "wJalrXUtnFEMI/K7MDENG+bPxRfiCYEXAMPLEKEY"


def kinds(text):
    return [kind for kind, _, _ in secret_spans(text)]


def test_plain_secrets_are_found_as_written():
    assert secret_spans('é🎉 PassWord" : "abc=12"') == [("assign", 3, 22)]
    assert secret_spans("token = abc secret:abcdef") == [("assign", 12, 25)]
    assert secret_spans("paſſword=abcdef toKen=abcdef") == []
    assert secret_spans("AKIA" + "A" * 15 + " AKIA" + "Z9" * 8) == [("access", 20, 40)]
    assert secret_spans("api_key=" + "0f" * 12) == [("assign", 0, 32), ("hex", 8, 32)]
    assert secret_spans("0f" * 11 + "0 " + "F" * 30) == []


def test_weak_parts_count_only_together():
    access = "AKIA" + "Q7" * 8
    assert kinds(KEY) == [] and kinds(f"{access} {KEY}") == ["access", "key"]
    assert kinds(f"{access}\n\n{KEY}") == ["access"] and kinds(access + " " * 500 + KEY) == ["access"]
    assert kinds("user: alice") == [] and kinds("pass: hunter2!") == []
    assert kinds("user: alice\npass: hunter2!") == ["login", "phrase"]
    assert kinds("see https://example.com/page") == [] and kinds("user: alice at https://example.com/page") == []
    assert kinds("https://db.example.com user=alice password=hunter22") == ["endpoint", "login", "assign"]


def test_many_parts_in_one_text_take_linear_time():
    text = "user=alice pass=hunter2! host=db.example.com\n" * 20_000
    assert len(secret_spans(text)) == 60_000
    assert secret_spans("password " * 100_000 + "=" + "a" * 1_000_000 + " " * 1_000_000) is not None


def test_secrets_of_whole_documents(spark, tmp_path):
    texts = [None, "", "x" * 2_000_000 + " secret=abcdef", "user: alice\npass: hunter2!", "secret=abcdef"]
    rows = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, spans int")
    rows.write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r for r in text_secrets(spark, str(tmp_path)).collect()}
    digest = lambda spans: hashlib.sha256(spans.encode()).hexdigest()
    assert [got[i].spans for i in range(5)] == ["", "", "assign:2000001:2000014", "login:0:11,phrase:12:26", "assign:0:13"]
    assert [got[i].base_sha256 for i in range(5)] == [digest(s) for s in ("", "", "assign:2000001:2000014", "", "assign:0:13")]
    assert [got[i].n_assign for i in range(5)] == [0, 0, 1, 0, 1] and got[4].n_access == got[4].n_hex == 0
    assert rows.limit(0).select(span_list(find_secrets(F.col("text"))["spans"])).count() == 0


def test_signatures_of_words_are_never_broadcast(spark, capsys):
    near_words(spark.range(9).selectExpr("cast(id as string) as word", "id as n")).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
