"""From raw documents to training tokens in five stages.

Each stage works on what the one before it kept, as a table in a work folder. A run that names
its folder can be started again after an interruption: it goes on behind the last finished
stage. All stages but the last return the columns of `documents`. Identifiers may be null or shared; rows count.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from cdnpulse.llm import byte_pairs, contamination, copies, near_duplicates, toxicity
from cdnpulse.llm.common import table, written
from cdnpulse.session import work_dir
from cdnpulse.sinks.storage import exists, file_names


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the model of toxic passages accepts; it learns from the folder's labels."""
    model = toxicity.fit_from_labels(table(spark, folder, "documents"), table(spark, folder, "labels"))
    return toxicity.drop_toxic(docs, model)


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document for each distinct text."""
    return copies.drop_exact_duplicates(docs)


def drop_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without much text of the folder's benchmark."""
    return contamination.drop_contaminated(docs, table(spark, folder, "benchmark"))


def tokenise(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The tokens of each document, with digests that prove the way back to its text."""
    return byte_pairs.round_trip(docs, byte_pairs.load_ranks(byte_pairs.vocabulary_path()))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact duplicates", drop_copies),
    ("near duplicates", drop_similar),
    ("benchmark decontamination", drop_benchmark_text),
    ("byte-pair encoding", tokenise),
]


def run(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """All stages in order over the `documents` of a data folder.

    `work` is a folder that all machines share, for the tables between the stages. Stages that it
    holds already are not run again; by default every run has a new one.
    """
    work = work or work_dir(spark, "corpus-pipeline")
    docs = table(spark, folder, "documents")
    for number, (name, step) in enumerate(STAGES[:-1]):
        path = f"{work}/{number}-{name.replace(' ', '-')}"
        done = [attempt for attempt in file_names(spark, path) if exists(spark, f"{path}/{attempt}/_SUCCESS")]
        if done:
            docs = spark.read.schema(docs.schema).parquet(f"{path}/{done[0]}")
        else:
            docs = written(step(spark, docs, folder), f"{path}/{uuid.uuid4().hex[:12]}")
    return STAGES[-1][1](spark, docs, folder)
