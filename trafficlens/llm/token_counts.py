"""Token counts of whole texts, with a cache of counts by content digest.

Tokenising is the dear part, so a text is encoded only if neither an equal text nor an
earlier run has been counted with the same tokenizer. The cache is a folder of
Parquet files, one subfolder per tokenizer digest; new counts are appended.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pyarrow as pa
import tokenizers
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from trafficlens.llm.batches import bounded
from trafficlens.session import path_exists

_SCHEMA = "digest binary, n_tokens long"


def _encoded(texts: DataFrame, definition: str) -> DataFrame:
    """``digest`` and ``n_tokens`` of every row of (``digest``, ``text``)."""
    shared = texts.sparkSession.sparkContext.broadcast(definition)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        tokenizer = None
        for batch in bounded(batches, "text", 500_000):
            if tokenizer is None:
                tokenizer = Tokenizer.from_str(shared.value)
                tokenizer.no_truncation()
                tokenizer.no_padding()
            rows = tokenizer.encode_batch_fast(batch.column("text").to_pylist(), add_special_tokens=False)
            counts = pa.array([len(row) for row in rows], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("digest"), counts], ["digest", "n_tokens"])

    return texts.select("digest", "text").mapInArrow(run, _SCHEMA)


def cached_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The counts stored in ``folder``, one row per digest; none if it does not exist."""
    if not path_exists(spark, folder):
        return spark.createDataFrame([], _SCHEMA)
    return spark.read.schema(_SCHEMA).parquet(folder).groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))


def count_tokens(documents: DataFrame, tokenizer_file: str, cache_dir: str, limit: int = 512) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` of every document.

    ``tokenizer_file`` is the JSON definition of a tokenizer. Begin, end and
    other added special tokens are not counted and nothing is cut or padded.
    Null counts as an empty text, apart from that texts are compared byte by
    byte, since any other change could change the count. One row
    comes back per input row, whatever its id. An interrupted run leaves the counts
    it had committed or none; both are safe to use.
    """
    spark = documents.sparkSession
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    version = hashlib.sha256(f"{tokenizers.__version__}\n{definition}".encode()).hexdigest()
    folder = f"{cache_dir.rstrip('/')}/tokenizer={version}"
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = documents.select("doc_id", text.alias("text")).withColumn("digest", F.unhex(F.sha2("text", 256)))
    texts = rows.select("digest", "text")
    if path_exists(spark, folder):
        texts = texts.join(cached_counts(spark, folder), "digest", "left_anti")
    _encoded(texts.dropDuplicates(["digest"]), definition).write.mode("append").parquet(folder)
    return rows.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), "digest").join(
        cached_counts(spark, folder), "digest"
    ).select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
