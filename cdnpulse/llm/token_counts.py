"""Token counts with a cache keyed by content.

The cache holds the token count of every text seen so far, by the SHA-256 of the text and that
of the tokenizer file. Only distinct texts that it lacks are encoded, and their counts added.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cdnpulse.llm.byte_pairs import vocabulary_path
from cdnpulse.llm.common import table
from cdnpulse.session import work_dir
from cdnpulse.sinks.storage import exists

CONTEXT = 512


def _encode(texts: DataFrame, tokenizer: str) -> DataFrame:
    """digest and n_tokens of each text."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the tasks are the parallel part
        from tokenizers import Tokenizer

        model = Tokenizer.from_str(tokenizer)
        model.no_truncation()
        model.no_padding()
        for batch in batches:
            counts = []
            for at in range(0, len(batch), 16):  # few at once, as the library's results are large
                texts = batch.column(1).slice(at, 16).to_pylist()
                counts += map(len, model.encode_batch_fast(texts, add_special_tokens=False))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64())], ["digest", "n_tokens"])

    return texts.select("digest", "text").mapInArrow(read, "digest binary, n_tokens long")


def token_counts(
    docs: DataFrame, tokenizer_path: str, cache: str, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Per row: doc_id, n_bytes, n_tokens and over_limit (more than 512 tokens).

    `cache` is a folder that one run at a time may extend; it need not exist. A null text counts
    as an empty one, which has no tokens. Equal texts are encoded once, whatever their number.
    """
    tokenizer = Path(tokenizer_path).read_text()
    store = f"{cache}/tokenizer={hashlib.sha256(tokenizer.encode()).hexdigest()}"
    spark = docs.sparkSession
    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = docs.select(F.col(id_column).alias("doc_id"), text.alias("text"), F.unhex(F.sha2(text, 256)).alias("digest"))

    def known() -> DataFrame:
        return spark.read.schema("digest binary, n_tokens long").parquet(store)

    distinct = rows.groupBy("digest").agg(F.first("text").alias("text"))
    missing = distinct.join(known(), "digest", "left_anti") if exists(spark, store) else distinct
    _encode(missing, tokenizer).write.mode("append").parquet(store)
    return rows.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), "digest").join(known(), "digest").select(
        "doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > CONTEXT).alias("over_limit")
    )


def document_token_counts(spark: SparkSession, folder: str, cache: str | None = None) -> DataFrame:
    """How many tokens each document has, and whether it exceeds the context length."""
    path = vocabulary_path(name="byte_bpe_50k.json")
    return token_counts(table(spark, folder, "documents"), path, cache or work_dir(spark, "token-counts"))
