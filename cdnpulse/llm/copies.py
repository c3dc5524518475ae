"""Exact duplicates by a content sort.

Sampled splitters range-partition the documents by the start of their normalised text and a hash of
it, an external sort puts equal texts next to each other, and comparing neighbours in full
finds the runs of equal texts. The smallest identifier of a run stays.

The rows of a very frequent text are dealt over as many pieces as it takes for none to hold more
than a thousandth of the table. One row of each piece is then sorted and compared again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cdnpulse.llm.common import stage, table

# A blank is U+0020 or U+0009 to U+000D. Single spaces stay as they are, so they need no match.
BLANKS = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"
PARTS = 1000  # a text in more than this part of all rows is dealt over several pieces


def normalised(text: Column) -> Column:
    """The text with each run of blanks as one space; null is the empty text."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), BLANKS, " ")


def _frequent_names(rows: DataFrame) -> DataFrame:
    """The hashes of very frequent texts (`name`), and over how many `pieces` to deal each; fewer than PARTS rows."""
    name = F.xxhash64(normalised(F.col("text")))
    counts = rows.groupBy(name.alias("name")).agg(F.count(F.lit(1)).alias("copies"))
    limit = rows.count() // PARTS + 1
    return counts.where(F.col("copies") > limit).select("name", F.ceil(F.col("copies") / limit).alias("pieces"))


def _runs(rows: DataFrame, keep: list[str], frequent: DataFrame) -> DataFrame:
    """Each of the rows (doc_id, text, ...) with its run of equal texts: `run_id`, `run_size`, and its `place` in the run.

    `piece` is null unless the text is very frequent; then each of its pieces is a run.
    """
    rows = rows.select(*keep, normalised(F.col("text")).alias("content")).withColumn("name", F.xxhash64("content"))
    rows = rows.join(F.broadcast(frequent), "name", "left")
    rows = rows.select(
        *keep, "content", "name", F.substring("content", 1, 64).alias("head"),
        F.pmod(F.xxhash64("doc_id"), "pieces").alias("piece"),
    )
    order = ["head", "name", "piece"]
    run = Window.partitionBy(*order, "content")
    return rows.repartitionByRange(*order).select(
        *keep,
        "piece",
        "content",
        F.min("doc_id").over(run).alias("run_id"),
        F.count(F.lit(1)).over(run).alias("run_size"),
        F.row_number().over(run.orderBy(F.col("doc_id").asc_nulls_last())).alias("place"),
    )


def exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per row its identifier, `keep_id`, `group_size`, `kept` and `text_sha256`.

    Null and empty texts are equal to each other. Of equal texts the smallest identifier
    stays; of rows that repeat this identifier, one is marked as kept. A null identifier
    never stays in place of one that is set. An empty table gives an empty
    result, and other columns of `docs` play no part.
    """
    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    first_of_piece = F.col("piece").isNotNull() & (F.col("place") == 1)
    runs = _runs(rows, ["doc_id"], _frequent_names(rows)).select(
        "doc_id", "piece", "run_id", "run_size", "place", F.sha2("content", 256).alias("text_sha256"),
        F.when(first_of_piece, F.col("content")).alias("content"),
    )
    runs = stage(runs, "text-runs")
    text = Window.partitionBy("content")  # one row for each piece
    pieces = runs.where("content is not null").select(
        "text_sha256",
        "piece",
        F.min("run_id").over(text).alias("keep_id"),
        F.sum("run_size").over(text).alias("group_size"),
    )
    joined = runs.join(F.broadcast(pieces), ["text_sha256", "piece"], "left")  # fewer than 2 * PARTS rows
    keep_id = F.when(F.col("group_size").isNull(), F.col("run_id")).otherwise(F.col("keep_id"))
    return joined.select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", "run_size").alias("group_size"),
        ((F.col("place") == 1) & F.col("doc_id").eqNullSafe(keep_id)).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The rows of `docs` that stay, with all their columns: one for each distinct text.

    Rows travel whole through the sort, so identifiers that are null or shared lose no text. Of a very
    frequent text, each task sends on one row.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"), row)
    frequent = stage(_frequent_names(rows), "frequent-texts")
    firsts = _runs(rows, ["doc_id", "row"], frequent).where("piece is null and place = 1").select("row.*")
    if frequent.isEmpty():
        return firsts
    content = normalised(F.col("text"))
    copies = rows.withColumn("name", F.xxhash64(content)).join(F.broadcast(frequent), "name", "left_semi")
    order = F.struct(F.col("doc_id").isNull(), "doc_id")
    return firsts.union(copies.groupBy(content).agg(F.min_by("row", order).alias("row")).select("row.*"))


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are exact copies, and which one of each group stays."""
    return exact_duplicates(table(spark, folder, "documents"))
