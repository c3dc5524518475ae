"""Near duplicates by bottom-k sketches.

One hash function names the word shingles of a document; the smallest `SKETCH` names are
its sketch. Inverted lists of retained names bring documents together, the sketch of the
union estimates their similarity, and the full shingle sets confirm each link.

Similar documents share most of their retained names, so they also share one of their rarest.
Only those are indexed, which keeps common passages out of the lists. Small sketches find the
documents that can have a partner at all; larger ones of these few make the lists to work on.

A list never becomes all its pairs. In each round a few members of every list lead it and
are compared with those members that no link has yet joined to them; then they leave the
list. The number of leaders grows fourfold a round, so every pair is either compared or
already in one component after a few rounds, and a group of many copies costs about one
comparison for each. Only documents that hold a name among their very rarest lead: of two
similar documents the smaller one does.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cdnpulse.llm.common import TEXTS_AT_ONCE, byte_rows, list_column, mix, numbered_rows, stage, table, tidy
from cdnpulse.llm.words import BASE, word_names

ROW = "row number of this run"

SKETCH = 64
FINE_SKETCH = 1024
# Pairs whose estimate is this far below the threshold are not compared in full: five standard errors.
MARGIN = 0.25

_BLANK = np.isin(np.arange(256), [32, *range(9, 14)])


def shingle_names(text: np.ndarray, width: int) -> np.ndarray:
    """The distinct shingles of a UTF-8 text as sorted 64-bit names."""
    words = word_names(text, _BLANK)[0]
    if not len(words):
        return np.empty(0, np.int64)
    width = min(width, len(words))
    names = np.full(len(words) - width + 1, width, np.uint64)
    for i in range(width):
        names = mix(names * np.uint64(BASE) + words[i : len(words) - width + 1 + i])
    return np.unique(names.view(np.int64))


def _sets(docs: DataFrame, width: int, keep: int | None) -> DataFrame:
    """Per row: doc_id, n_shingles, the `keep` smallest names (or all), and a 128-bit name of the set."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.slice(at, 1000)
                sets = [shingle_names(x, width) for x in byte_rows(part.column(1))]
                spread = [x.view(np.uint64) for x in sets]
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0),
                        pa.array([len(x) for x in sets], pa.int64()),
                        pa.array([int(mix(x).sum().view(np.int64)) for x in spread], pa.int64()),
                        pa.array([int(mix(x ^ np.uint64(BASE)).sum().view(np.int64)) for x in spread], pa.int64()),
                        list_column([x[:keep] for x in sets], pa.int64()),
                    ],
                    ["doc_id", "n_shingles", "name_a", "name_b", "names"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(
        read, f"doc_id {kind}, n_shingles long, name_a long, name_b long, names array<long>"
    )


def _similar(common: Column, a: Column, b: Column, percent: int) -> Column:
    return 100 * common >= percent * (a + b - common)


def components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each node of the links (a, b): columns `node` and `root`.

    Every round takes the smallest root among a node's neighbours and then that root's own
    root, so long chains shrink quickly. Each round reads and writes tables, never the driver.
    """
    both = stage(links.union(links.select("b", "a")).toDF("node", "other").distinct(), "links")
    roots = both.groupBy("node").agg(F.least("node", F.min("other")).alias("root"))
    while True:
        roots = stage(roots, "roots")
        near = both.join(roots.toDF("other", "near"), "other").groupBy("node").agg(F.min("near").alias("near"))
        step = roots.join(near, "node").select("node", "root", F.least("root", "near").alias("next"))
        far = roots.toDF("next", "far")
        step = stage(step.join(far, "next").select("node", "root", F.least("next", "far").alias("next")), "roots")
        roots = step.select("node", F.col("next").alias("root"))
        if step.where("root <> next").isEmpty():
            return roots


def _compared(pairs: DataFrame, sketches: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) that are similar: first by the sketch of their union, then by their full sets."""

    def both(rows: DataFrame, names: DataFrame) -> DataFrame:
        for side in "ab":
            rows = rows.join(names.toDF(side, f"names_{side}"), side)
        return rows

    near = both(pairs, sketches).withColumn(
        "joint", F.slice(F.array_sort(F.array_union("names_a", "names_b")), 1, SKETCH)
    )
    common = F.size(F.array_intersect(F.array_intersect("joint", "names_a"), "names_b"))
    near = near.where(common >= (percent / 100 - MARGIN) * F.size("joint")).select("a", "b")
    common = F.size(F.array_intersect("names_a", "names_b"))
    return both(near, sets).where(_similar(common, F.size("names_a"), F.size("names_b"), percent)).select("a", "b")


@tidy
def near_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", width: int = 5, percent: int = 80
) -> DataFrame:
    """Per row: doc_id, n_shingles, component_id and kept.

    Documents are linked when their sets of `width`-word shingles have a Jaccard similarity of
    at least `percent` per cent; component_id is the smallest identifier reachable by links.
    A text of fewer words is one shingle; a null, empty or blank text has none and stands alone.
    Rows that repeat an identifier repeat in the result. Rows without an identifier are left out.
    """
    docs = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text")).where("doc_id is not null")
    read = stage(_sets(docs, width, SKETCH), "sketches", TEXTS_AT_ONCE)
    # Equal sets are one class, named by its smallest document; only classes are compared.
    same = ["name_a", "name_b", "n_shingles"]
    classes = stage(read.where("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("class_id")), "classes")
    members = read.select("doc_id", *same).join(classes, same, "left").select("doc_id", "n_shingles", "class_id")
    sketches = read.join(classes.select(F.col("class_id").alias("doc_id")), "doc_id", "left_semi")
    sketches = stage(sketches.dropDuplicates(["doc_id"]).select("doc_id", "n_shingles", "names"), "class-sketches")

    wanted = stage(_inverted_lists(sketches, SKETCH, percent).select("doc_id").distinct(), "candidates")
    sets = docs.join(wanted, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    sets = stage(_sets(sets, width, None).select("doc_id", "n_shingles", "names"), "shingle-sets", TEXTS_AT_ONCE)
    lists = _inverted_lists(sets.withColumn("names", F.slice("names", 1, FINE_SKETCH)), FINE_SKETCH, percent)
    names, sets = sketches.select("doc_id", "names"), sets.select("doc_id", "names")

    roots = stage(wanted.select("doc_id", F.col("doc_id").alias("root")), "components")
    leaders = 1
    while not lists.isEmpty():
        lead = F.max(F.struct("weight", "doc_id", "root", "n_shingles")).alias("lead")
        share = F.pmod(F.xxhash64("doc_id", F.lit(leaders)), F.lit(leaders)).alias("share")
        led = stage(lists.where("rarest").groupBy("name", share).agg(lead).select("name", "lead"), "leaders")
        small, large = F.least("n_shingles", "lead.n_shingles"), F.greatest("n_shingles", "lead.n_shingles")
        fit = (100 * small >= percent * large) & (F.col("rarest") | (F.col("n_shingles") > F.col("lead.n_shingles")))
        pairs = lists.join(led, "name").where((F.col("root") != F.col("lead.root")) & fit)
        pairs = pairs.select(F.least("doc_id", "lead.doc_id").alias("a"), F.greatest("doc_id", "lead.doc_id").alias("b"))
        links = stage(_compared(stage(pairs.distinct(), "pairs"), names, sets, percent), "confirmed")
        if not links.isEmpty():
            for side in "ab":
                links = links.join(roots.toDF(side, f"root_{side}"), side)
            merged = components(links.select(F.col("root_a").alias("a"), F.col("root_b").alias("b")))
            merged = merged.toDF("root", "new_root")
            moved = F.coalesce("new_root", "root").alias("root")
            roots = stage(roots.join(merged, "root", "left").select("doc_id", moved), "components")
            lists = lists.join(merged, "root", "left").select("name", "doc_id", "n_shingles", "weight", "rarest", moved)
        lists = lists.join(led.select("name", "lead.doc_id"), ["name", "doc_id"], "left_anti")
        lists = _open_lists(stage(lists, "lists"))
        leaders *= 4
    component = F.coalesce("root", "class_id", "doc_id").alias("component_id")
    return (
        members.join(roots.toDF("class_id", "root"), "class_id", "left")
        .select("doc_id", "n_shingles", component)
        .withColumn("kept", F.col("doc_id") == F.col("component_id"))
    )


def _open_lists(lists: DataFrame) -> DataFrame:
    """Those inverted lists that can still lead to a link between two components."""
    state = lists.groupBy("name").agg(
        F.min("root").alias("low"), F.max("root").alias("high"), F.max("rarest").alias("rarest")
    )
    return stage(lists.join(state.where("low <> high and rarest").select("name"), "name", "left_semi"), "open-lists")


def _inverted_lists(sketches: DataFrame, size: int, percent: int) -> DataFrame:
    """The inverted lists of the rarest names of each sketch, for names that several documents retain.

    Of n shingles, a similar document holds a share t = percent / 100 at least, and the smaller of
    two similar documents shares 2 t / (1 + t) of its own. So one of the n - t n + 1 rarest names is
    shared, and for the smaller one this holds among fewer: the rows marked `rarest`. A sketch that
    is cut off holds a sample of the set; five standard errors are then allowed for.

    `weight` is the mean number of documents that retain a document's names. The text that copies
    were made from has the highest among them, so it leads first.
    """
    t = percent / 100
    rows = sketches.select("doc_id", "n_shingles", F.size("names").alias("kept"), F.explode("names").alias("name"))
    shared = stage(rows.groupBy("name").agg(F.count(F.lit(1)).alias("held")).where("held > 1"), "shared-names")
    own = Window.partitionBy("doc_id")
    alone = F.col("kept") - F.count(F.lit(1)).over(own)  # names that no other document retains come first
    whole = F.col("n_shingles") <= t * size
    error = F.when(whole, 0.0).otherwise(5 * F.sqrt(F.col("kept") * t * (1 - t)))
    common = F.ceil(t * F.col("kept") - error - 1e-6)
    common_of_smaller = F.when(whole, F.ceil(2 * t / (1 + t) * F.col("kept") - 1e-6)).otherwise(common)
    rows = rows.join(shared, "name").select(
        "name",
        "doc_id",
        "n_shingles",
        ((F.sum("held").over(own) + alone) / F.col("kept")).alias("weight"),
        F.col("doc_id").alias("root"),
        (F.row_number().over(own.orderBy("held", "name")) + alone).alias("place"),
        (F.col("kept") - common + 1).alias("last"),
        (F.col("kept") - common_of_smaller + 1).alias("last_of_smaller"),
    )
    rows = rows.where("place <= last").withColumn("rarest", F.col("place") <= F.col("last_of_smaller"))
    return _open_lists(stage(rows.drop("place", "last", "last_of_smaller"), "lists"))


def drop_near_duplicates(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """The rows of `docs` that stay, with all their columns: one document of each group of near duplicates.

    Rows are told apart by numbers of their own, so identifiers may be null or shared.
    """
    docs = numbered_rows(docs, ROW)
    dropped = near_duplicates(docs, ROW, text_column).where("not kept").select(F.col("doc_id").alias(ROW))
    return docs.join(stage(dropped, "near-copies"), ROW, "left_anti").drop(ROW)  # fewer rows than stay


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their four-word shingles."""
    return near_duplicates(table(spark, folder, "documents"), width=4, percent=80)
