"""The text operators applied to the tables of a data folder.

Every function takes (spark, data_dir) and returns one row per document or page.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlens.llm.centroids import cluster_vectors, with_inertia
from trafficlens.llm.credentials import find_secrets, span_list
from trafficlens.llm.decontaminate import benchmark_overlap
from trafficlens.llm.language_id import fit_languages, identify
from trafficlens.llm.line_dedup import dedup_lines
from trafficlens.llm.line_quality import fit_line_model, judge
from trafficlens.llm.main_text import extract_text
from trafficlens.llm.pieces import with_pieces, with_text
from trafficlens.llm.simhash import simhash_groups
from trafficlens.llm.substring_dedup import remove_repeats
from trafficlens.llm.token_counts import count_tokens
from trafficlens.session import run_dir
from trafficlens.sources import read_table

PIECE_MODEL = "piece_bpe_32k.model"
TOKENIZER = "byte_bpe_50k.json"


def tokenizer_path(name: str) -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones.

    The quarter with ``held_out`` is never learned from, so its labels measure the accuracy.
    """
    documents = read_table(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    models = fit_languages(documents.where(~held_out))
    return identify(documents.select("doc_id", "text"), models).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("language.lang").alias("lang_pred"),
        "language.score",
        "language.cross_entropy",
        "language.rejected",
    )


def benchmark_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold benchmark passages: words hit, items, and a digest of the item ids."""
    found = benchmark_overlap(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        "n_items",
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def subword_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as subword ids, and whether decoding them gives back its text."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = tokenizer_path(PIECE_MODEL)
    decoded = with_text(with_pieces(documents, model), model, column="decoded")
    return decoded.select(
        "doc_id",
        F.size("pieces").cast("long").alias("n_pieces"),
        "pieces",
        (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("restored"),
    )


def unrepeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats earlier 100-byte strings, and a digest of the rest."""
    return remove_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that nearly repeat an earlier line of the corpus."""
    return dedup_lines(read_table(spark, data_dir, "documents"), counts=True).select("doc_id", "text", "n_lines", "n_removed")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page and its length in characters."""
    pages = extract_text(read_table(spark, data_dir, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash_groups(read_table(spark, data_dir, "documents"))


def token_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document, with a cache that starts empty, so all distinct texts are encoded."""
    documents = read_table(spark, data_dir, "documents")
    return count_tokens(documents, tokenizer_path(TOKENIZER), run_dir(spark, "token-counts"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length, symbol and repetition counts of every document, and whether it is worth keeping."""
    documents = read_table(spark, data_dir, "documents")
    model = fit_line_model(documents, read_table(spark, data_dir, "labels"))
    return judge(documents.select("doc_id", "text"), model).select(
        "doc_id",
        *(f"quality.{name}" for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")),
        "quality.base_failed",
        "quality.kept",
        "quality.content_share",
    )


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cluster of every embedding, its squared distance to the centroid, and how tight the clusters are."""
    assigned, centroids = cluster_vectors(read_table(spark, data_dir, "embeddings"))
    digests = [hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest() for centroid in centroids]
    digest = F.get(F.lit(digests).cast("array<string>"), F.col("cluster"))
    return with_inertia(assigned).withColumn("centroid_sha256", digest)


def text_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document holds secrets, those made of several parts included, and a digest of the plain ones."""
    found = read_table(spark, data_dir, "documents").select("doc_id", find_secrets(F.col("text")).alias("found"))
    spans = F.col("found.spans")

    def count(kind: str) -> Column:
        return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    plain = F.filter(spans, lambda s: s["kind"].isin("assign", "access", "hex"))
    return found.select(
        "doc_id",
        count("assign"),
        count("access"),
        count("hex"),
        F.sha2(span_list(plain), 256).alias("base_sha256"),
        span_list(spans).alias("spans"),
    )
