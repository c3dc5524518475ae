"""Documents packed into training sequences of a fixed length by a grouping genetic algorithm.

Tokens come first: each document becomes pieces that fit a sequence. Pieces are then dealt into
groups of a bounded size, and every group evolves on several islands. An island holds a few
packings of the whole group. A child takes over whole well-filled sequences of one parent; the other
parent's sequences that hold the same pieces are broken up, and the pieces this sets
free go where they fit best. After each epoch an island's best packings migrate to the next island.
The emptiest sequence of every group is packed again together with those of other groups.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cdnpulse.llm.byte_pairs import PATTERN, vocabulary_path
from cdnpulse.llm.common import stage, table

CONTEXT = 2048
END = 0  # the token after each document
GROUP = 1 << 14  # pieces that are packed together, which bounds a task's memory
ISLANDS = 2
EPOCHS = 3
GENERATIONS = 40  # of each epoch, on each island
POPULATION = 8
ELITE = 2  # packings that migrate

Packing = tuple[np.ndarray, np.ndarray]  # each piece's sequence, and each sequence's tokens


class Tokens:
    """Token numbers of texts by a byte-level vocabulary in the JSON form of the `tokenizers` library."""

    def __init__(self, vocabulary: str):
        import tiktoken

        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        other = [b for b in range(256) if b not in printable]  # written as the characters from 256 on
        byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(other)}
        content = json.loads(vocabulary)
        special = {t["content"]: t["id"] for t in content["added_tokens"]}
        ranks = {bytes(map(byte.get, word)): n for word, n in content["model"]["vocab"].items() if word not in special}
        self.vocabulary, self.special = vocabulary, set(special)
        self.fast = tiktoken.Encoding("packing", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)._core_bpe
        self.plain = None

    def __call__(self, text: str) -> np.ndarray:
        try:
            return np.frombuffer(self.fast.encode_to_tiktoken_buffer(text, self.special), "<u4")
        except ValueError:  # a run of very many blanks exceeds this library's stack
            if self.plain is None:
                from tokenizers import Tokenizer

                self.plain = Tokenizer.from_str(self.vocabulary)
            return np.array(self.plain.encode(text, add_special_tokens=False).ids, "<u4")


def token_pieces(docs: DataFrame, vocabulary: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Each document's tokens with an end token, cut to pieces of at most CONTEXT tokens; the first may be shorter.

    Per piece: doc_id, piece, start, length, ids_crc32. A null text has the end token alone.
    """
    kind = docs.schema[id_column].dataType.simpleString()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = Tokens(vocabulary)
        for batch in batches:
            row, piece, start, length, check = [], [], [], [], []
            for i, text in enumerate(batch.column(1)):
                ids = np.append(tokens(text.as_py()), np.uint32(END))
                cuts = [0, *range(len(ids) % CONTEXT or CONTEXT, len(ids) + 1, CONTEXT)]
                row += [i] * (len(cuts) - 1)
                piece += range(len(cuts) - 1)
                start += cuts[:-1]
                length += np.diff(cuts).tolist()
                check += [zlib.crc32(ids[a:b]) for a, b in zip(cuts, cuts[1:], strict=False)]
            numbers = [pa.array(piece, pa.int32()), *(pa.array(x, pa.int64()) for x in (start, length, check))]
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(row, pa.int32())), *numbers], names)

    rows = docs.select(F.col(id_column).alias("doc_id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    return rows.mapInArrow(read, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long")


def best_fit(loose: np.ndarray, lengths: np.ndarray, sequence: np.ndarray, filled: np.ndarray) -> Packing:
    """Puts the `loose` pieces, in turn, into the fullest sequence with room, or into a new one."""
    with_room: list[list[int]] = [[] for _ in range(CONTEXT + 1)]
    rooms, full = 0, filled.tolist()  # bit n of `rooms` is set if some sequence has room for exactly n tokens
    for s, tokens in enumerate(full):
        with_room[CONTEXT - tokens].append(s)
        rooms |= 1 << (CONTEXT - tokens)
    for i, n in zip(loose.tolist(), lengths[loose].tolist(), strict=True):
        fitting = rooms >> n
        room = n + (fitting & -fitting).bit_length() - 1 if fitting else CONTEXT
        if fitting:
            s = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            s = len(full)
            full.append(0)
        sequence[i] = s
        full[s] += n
        with_room[room - n].append(s)
        rooms |= 1 << (room - n)
    return sequence, np.array(full, np.int64)


def cross(a: Packing, b: Packing, lengths: np.ndarray, rng: np.random.Generator) -> Packing:
    """A child of `a` that takes over about half of the sequences of `b`, all from its fuller half."""
    (in_a, filled_a), (in_b, filled_b) = a, b
    taken = (filled_b >= np.median(filled_b)) & (rng.random(len(filled_b)) < 0.9)
    moved = taken[in_b]
    stays = np.ones(len(filled_a), bool)
    stays[in_a[moved]] = False  # it holds a piece that the child has already
    stays[np.argpartition(filled_a, len(filled_a) // 50)[: len(filled_a) // 50 + 1]] = False  # the emptiest ones
    loose = np.flatnonzero(~moved & ~stays[in_a])
    child = np.where(moved, np.cumsum(taken)[in_b] + stays.sum(), np.cumsum(stays)[in_a]) - 1
    filled = np.concatenate((filled_a[stays], filled_b[taken]))
    return best_fit(loose[np.argsort(-lengths[loose], kind="stable")], lengths, child, filled)


def quality(packing: Packing) -> float:
    """Higher for fewer sequences; among equally many, for more uneven ones, whose gaps are of more use."""
    return float((packing[1].astype(float) ** 2).mean())


def evolve(lengths: np.ndarray, elite: list[np.ndarray], rng: np.random.Generator) -> list[np.ndarray]:
    """One epoch of an island: its best packings, the best first. It ends early if no better one can exist."""
    fewest = -(-int(lengths.sum()) // CONTEXT)
    packings = [(x, np.bincount(x, lengths).astype(np.int64)) for x in elite]
    while len(packings) < POPULATION:
        nowhere, nothing = np.empty(len(lengths), np.int64), np.empty(0, np.int64)
        packings.append(best_fit(rng.permutation(len(lengths)), lengths, nowhere, nothing))
    packings.sort(key=quality, reverse=True)
    for _ in range(GENERATIONS):
        if len(packings[0][1]) == fewest:
            break
        better, worse = sorted(rng.choice(POPULATION, 2, replace=False))
        child = cross(packings[better], packings[worse], lengths, rng)
        if quality(child) > quality(packings[-1]):
            packings[-1] = child
            packings.sort(key=quality, reverse=True)
    return [x for x, _ in packings[:ELITE]]


_ISLAND = "part long, island int, keys array<long>, lengths array<int>, elite array<binary>, sequences int"


def _epoch(islands: DataFrame, number: int) -> DataFrame:
    """Every island evolves for one epoch. The seed follows from its place, so a lost task gives the same again."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                part, island, _, lengths, elite, _ = (column[i] for column in batch.columns)
                rng = np.random.default_rng([part.as_py(), island.as_py(), number])
                start = [np.frombuffer(x, "<i4").astype(np.int64) for x in elite.as_py()]
                best = evolve(lengths.values.to_numpy().astype(np.int64), start, rng)
                kept = pa.array([[x.astype("<i4").tobytes() for x in best]], pa.list_(pa.binary()))
                count = pa.array([int(best[0].max()) + 1], pa.int32())
                row = batch.slice(i, 1)
                yield pa.RecordBatch.from_arrays([*row.columns[:4], kept, count], row.schema.names)

    return islands.mapInArrow(read, _ISLAND)


def _migrated(islands: DataFrame) -> DataFrame:
    """Each island's elite joined by that of the island before it; the last one sends to the first."""
    ring = Window.partitionBy("part").orderBy("island")
    last = F.last("elite").over(ring.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    arrived = F.concat("elite", F.coalesce(F.lag("elite").over(ring), last))
    return islands.select("part", "island", "keys", "lengths", arrived.alias("elite"), "sequences")


def _placed(best: DataFrame) -> DataFrame:
    """Per piece its key, length, sequence and offset, and whether its sequence is the emptiest of the group."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                part, keys, lengths, packing = (column[i] for column in batch.columns)
                length, sequence = lengths.values.to_numpy().astype(np.int64), np.frombuffer(packing.as_py(), "<i4")
                order = np.argsort(sequence, kind="stable")
                ends = np.cumsum(length[order])
                filled = np.bincount(sequence, length).astype(np.int64)
                offset = np.empty(len(length), np.int64)
                offset[order] = ends - length[order] - (np.cumsum(filled) - filled)[sequence[order]]
                spare = sequence == filled.argmin()
                arrays = [keys.values, length, sequence + np.int64(part.as_py() * GROUP * 4), offset, spare]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in arrays], ["key", "length", "sequence_id", "offset", "spare"])

    return best.mapInArrow(read, "key long, length long, sequence_id long, offset long, spare boolean")


def pack(pieces: DataFrame) -> DataFrame:
    """A sequence_id and offset for each of the `pieces` (key, length), in as few sequences as evolution finds.

    Keys must differ. Sequences have CONTEXT tokens at most, and their pieces leave no gaps.
    """
    done, first = [], 0
    while True:
        groups = -(-pieces.count() // GROUP)
        if not groups:
            break
        part = F.pmod(F.xxhash64("key"), F.lit(groups)) + first
        items = pieces.groupBy(part.alias("part")).agg(F.array_sort(F.collect_list(F.struct("key", "length"))).alias("items"))
        islands = items.select(
            "part",
            F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1))).alias("island"),
            F.col("items.key").alias("keys"),
            F.col("items.length").cast("array<int>").alias("lengths"),
            F.array().cast("array<binary>").alias("elite"),
            F.lit(0).alias("sequences"),
        ).repartition("part", "island")
        for epoch in range(EPOCHS):
            islands = _epoch(_migrated(islands) if epoch else islands, epoch)
        rank = F.row_number().over(Window.partitionBy("part").orderBy("sequences", "island"))
        best = islands.withColumn("rank", rank).where("rank = 1").select("part", "keys", "lengths", F.col("elite")[0])
        placed = stage(_placed(best), "packed")
        if groups == 1:
            done.append(placed)
            break
        done.append(placed.where("not spare"))
        pieces, first = placed.where("spare").select("key", "length"), first + groups
    if not done:
        return pieces.sparkSession.createDataFrame([], "key long, sequence_id long, offset long")
    result = done[0]
    for more in done[1:]:
        result = result.unionByName(more)
    return result.select("key", "sequence_id", "offset")


def packed_sequences(docs: DataFrame, vocabulary: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per piece of a document: doc_id, piece, start, length, ids_crc32, sequence_id and offset.

    Every row of `docs` is a document of its own, repeated ones and those without identifier
    included. Only documents of more than CONTEXT tokens are cut. An empty table gives an
    empty result; other columns play no part.
    """
    pieces = token_pieces(docs, vocabulary, id_column, text_column).withColumn("key", F.monotonically_increasing_id())
    pieces = stage(pieces, "token-pieces")  # keys are fixed from here on
    full = F.col("length") == CONTEXT  # such a piece is a sequence by itself
    alone = pieces.where(full).select("*", (-1 - F.col("key")).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    together = pieces.where(~full)
    together = together.join(pack(together.select("key", "length")), "key")
    return alone.unionByName(together).drop("key")


def document_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of a data folder packed into training sequences."""
    vocabulary = Path(vocabulary_path(name="byte_bpe_50k.json")).read_text()
    return packed_sequences(table(spark, folder, "documents"), vocabulary)
