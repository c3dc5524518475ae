"""A trie of conversations: every distinct opening sequence of turns, with what shares it.

Each conversation becomes rows of a few positional turn columns. ROLLUP over these columns groups
all openings of a row together, and a long conversation goes on in further rows, keyed by the
node where its row before ended. A node is named by a running sum over its turns, so a row
knows its key without a lookup.

Totals over subtrees need no walk down the trie either. The smallest conversation of a node stands
for it, and it also stands for all further nodes on its way. What a conversation shares with
smaller ones is therefore one opening, and one number for each conversation, added up by a
second ROLLUP, gives the total of every subtree.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cdnpulse.llm.common import stage, tidy

COLUMNS = 4  # turns of a row
CHUNK = 1 << 16  # identifiers that are joined to one text at once
HEAVY = 1000  # a node with more than this part of all nodes as children is looked up by broadcast
PATH = "decimal(38,0)"


def _turn_rows(turns: DataFrame, columns: int) -> DataFrame:
    """Each turn with its row and column, its name and size, and the path and size before it.

    Names are 92-bit numbers that depend on the place, so their sum names a sequence of turns.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    digest = F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text), 256)
    rows = turns.select("conv_id", "turn", digest.alias("digest"), F.octet_length(text).cast("long").alias("size"))
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "digest")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("place", F.row_number().over(order) - 1)
    high = F.pmod(F.xxhash64("digest", "place"), F.lit(1 << 60)).cast("decimal(19,0)")
    low = F.pmod(F.xxhash64("place", "digest"), F.lit(1 << 32)).cast("decimal(10,0)")
    name = (high * F.lit(1 << 32).cast("decimal(10,0)") + low).cast("decimal(28,0)")
    rows = rows.withColumn("name", name)
    return rows.select(
        "conv_id",
        F.floor(F.col("place") / columns).cast("long").alias("block"),
        (F.col("place") % columns).alias("slot"),
        F.struct("name", "size").alias("turn"),
        F.coalesce(F.sum("name").over(before), F.lit(0)).cast(PATH).alias("path"),
        F.coalesce(F.sum("size").over(before), F.lit(0)).alias("size"),
    )


def _blocks(turns: DataFrame, conversations: DataFrame, columns: int) -> DataFrame:
    """One row for each conversation and stretch of `columns` turns: t0, t1, ... and the node before them."""
    start = conversations.select("conv_id", F.lit(0).cast("long").alias("block"))  # also for those without turns
    rows = _turn_rows(turns, columns).unionByName(start, allowMissingColumns=True)
    first = F.col("slot") == 0
    return rows.groupBy("conv_id", "block").agg(
        F.coalesce(F.max(F.when(first, F.col("path"))), F.lit(0).cast(PATH)).alias("path"),
        F.coalesce(F.max(F.when(first, F.col("size"))), F.lit(0)).alias("size"),
        *[F.max(F.when(F.col("slot") == i, F.col("turn"))).alias(f"t{i}") for i in range(columns)],
    )


def _total(field: str, turns: list[str]) -> Column:
    """The path or size of a row's node plus those of its turns that are set."""
    parts = [F.coalesce(F.col(t)["name" if field == "path" else "size"], F.lit(0)) for t in turns]
    return sum(parts, F.col(field)).cast(PATH if field == "path" else "long")


def _rolled_up(blocks: DataFrame, columns: int, **measures: str) -> DataFrame:
    """The `measures` of every node, with its path, its depth, and its parent's path and size."""
    names = [f"t{i}" for i in range(columns)]
    wanted = ", ".join(f"{sql} AS {name}" for name, sql in measures.items())
    grouped = blocks.sparkSession.sql(
        f"""SELECT block, path, size, {", ".join(names)}, {columns} - bit_count(grouping_id()) AS level, {wanted}
        FROM {{blocks}} GROUP BY block, path, size, ROLLUP ({", ".join(names)})""",
        blocks=blocks,
    )
    # A row's own start is a node of the row before, but for the root. Conversations that ended earlier are no node.
    last = F.element_at(F.array(*names), F.greatest(F.col("level"), F.lit(1)).cast("int"))
    root = (F.col("block") == 0) & (F.col("level") == 0)
    nodes = grouped.where(root | ((F.col("level") > 0) & last.isNotNull()))
    path = _total("path", names)
    return nodes.select(
        path.alias("path"),
        F.when(F.col("level") > 0, path - last["name"]).cast(PATH).alias("parent"),
        (F.col("block") * columns + F.col("level")).cast("long").alias("depth"),
        F.when(F.col("level") > 0, _total("size", names) - last["size"]).otherwise(0).alias("before"),
        *measures,
    )


def _end_digests(ends: DataFrame) -> DataFrame:
    """Per path the SHA-256 of the sorted identifiers of the conversations that end there.

    Identifiers are joined in chunks of a bounded range each, so the many copies of one
    conversation are spread over tasks; one task then reads the chunks of a path as a stream.
    """
    chunk = F.floor(F.col("conv_id") / CHUNK)
    text = F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda c: c.cast("string")), ",")
    chunks = ends.groupBy("path", chunk.alias("chunk")).agg(text.alias("ids"))
    ordered = chunks.repartition("path").sortWithinPartitions("path", "chunk").select("path", "ids")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, digest = None, None
        for batch in batches:
            done = []
            for at, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                if at == path:
                    digest.update(b"," + ids.encode())
                    continue
                if digest:
                    done.append((path, digest.hexdigest()))
                path, digest = at, hashlib.sha256(ids.encode())
            yield _digest_batch(done)
        if digest:
            yield _digest_batch([(path, digest.hexdigest())])

    return ordered.mapInArrow(read, f"path {PATH}, ends_sha256 string")


def _digest_batch(rows: list[tuple]) -> pa.RecordBatch:
    paths, digests = zip(*rows, strict=True) if rows else ((), ())
    arrays = [pa.array(paths, pa.decimal128(38, 0)), pa.array(digests, pa.string())]
    return pa.RecordBatch.from_arrays(arrays, ["path", "ends_sha256"])


def _with_parents(nodes: DataFrame) -> DataFrame:
    """Adds parent_conv_id. Parents of very many nodes are few, so those are sent to every task."""
    limit = nodes.count() // HEAVY
    parents = nodes.select(F.col("path").alias("parent"), F.col("conv_id").alias("parent_conv_id"), "n_children")
    heavy = F.broadcast(parents.where(F.col("n_children") > limit).drop("n_children"))  # HEAVY rows at most
    known = nodes.join(heavy, "parent", "left")
    alone = F.col("parent").isNull() | F.col("parent_conv_id").isNotNull()
    rest = known.where(~alone).drop("parent_conv_id").join(parents.where(F.col("n_children") <= limit).drop("n_children"), "parent")
    return known.where(alone).unionByName(rest)


@tidy
def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, columns: int = COLUMNS) -> DataFrame:
    """One row for each distinct opening of the conversations in `turns` (conv_id, turn, role, text).

    Per node: `conv_id`, the smallest conversation that starts so; `depth`, its number of turns;
    `parent_conv_id`; `n_convs`; `n_children`; `n_leaves`, the childless nodes of its subtree;
    `saved_tokens`, the bytes of text that its subtree stores once instead of for each
    conversation; and `ends_sha256`, of the joined identifiers of conversations that end here.

    Turns are ordered by `turn`, null first, then by content; a null role or text counts as
    empty, and repeated rows are turns of their own. `conversations` may name further ones by
    conv_id, which have no turns. Without any conversation the result is empty; else it has a root.
    """
    turns = turns.where("conv_id is not null")
    everyone = turns.select("conv_id")
    if conversations is not None:
        everyone = everyone.union(conversations.where("conv_id is not null").select("conv_id"))
    blocks = stage(_blocks(turns, everyone.distinct(), columns), "conversation-blocks")
    names = [f"t{i}" for i in range(columns)]
    own = blocks.groupBy("conv_id").agg(F.max(_total("path", names)).alias("path"), F.max(_total("size", names)).alias("shared"))

    found = _rolled_up(blocks, columns, n_convs="count(*)", conv_id="min(conv_id)")
    children = found.where("parent is not null").select(F.col("parent").alias("path"), F.lit(1).alias("child"))
    described = ("parent", "depth", "before", "n_convs", "conv_id")
    nodes = found.unionByName(children, allowMissingColumns=True).groupBy("path").agg(
        *[F.max(c).alias(c) for c in described], F.count("child").alias("n_children")
    )
    nodes = stage(nodes, "conversation-nodes")

    # What a conversation shares ends where it first stands for a node; one that never does shares everything.
    stands = nodes.groupBy("conv_id").agg(F.min("before").alias("new"), F.count_if(F.col("n_children") == 0).alias("leaf"))
    shares = own.join(stands, "conv_id", "left").select(
        "conv_id", F.least("shared", "new").alias("shared"), F.coalesce("leaf", F.lit(0)).alias("leaf")
    )
    sums = {"all_shared": "sum(shared)", "first_shared": "min_by(shared, conv_id)", "n_leaves": "sum(leaf)"}
    totals = _rolled_up(blocks.join(shares, "conv_id"), columns, **sums).select("path", *sums)
    saved = F.col("all_shared") - F.col("first_shared") - (F.col("n_convs") - 1) * F.col("before")
    nothing = F.lit(hashlib.sha256(b"").hexdigest())
    return (
        _with_parents(nodes)
        .join(totals, "path")
        .join(_end_digests(own.select("path", "conv_id")), "path", "left")
        .select(
            "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
            saved.alias("saved_tokens"), F.coalesce("ends_sha256", nothing).alias("ends_sha256"),
        )
    )
