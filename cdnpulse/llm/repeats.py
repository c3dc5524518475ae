"""Removal of long byte strings that occur earlier in the corpus.

Positions are named by prefix doubling: the names of two neighbouring strings are paired into the
name of the string twice as long, until names stand for strings of the wanted length. A name that
is unique drops out of the work at once.

Naming every position of a large corpus would take many times its size. So the first round keeps
one anchor among the short strings inside each long one, chosen by content alone: equal long
strings have equal anchors. Consecutive positions with one anchor form a run, and runs are
compared as wholes. Only where runs share an anchor but not all their bytes, at the edges of
repeated passages, do longer anchors and then single positions decide.

A `place` holds a run's first position and its number of positions in one number, to save room in
the shuffles: position * length + number - 1.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cdnpulse.llm.common import byte_rows, discard, joined_bytes, mix, stage, table, tidy
from cdnpulse.llm.words import BASE

LENGTH = 100  # bytes; a multiple of 10, 20 at least
_BLOCK = 1 << 14  # positions that are worked on at once: their names fit into a processor's cache
_ROWS = 500  # texts that are read as one array
_NONE = np.uint32(2**32 - 1)


def _names(text: np.ndarray, size: int) -> np.ndarray:
    """A name for every string of `size` bytes, 8 at least, by pairing the names of shorter ones."""
    names = np.ndarray(len(text) - 7, np.uint64, text, strides=(1,)) * np.uint64(BASE)
    names ^= names >> np.uint64(32)
    names *= np.uint64(BASE)
    names ^= names >> np.uint64(29)
    have = 8
    while have < size:
        step = min(have, size - have)
        longer = names[:-step] * np.uint64(BASE + 2 * step)
        longer += names[step:]
        names, have = longer, have + step
    return names


def _whole(names: np.ndarray, places: np.ndarray, size: int, length: int) -> np.ndarray:
    """Names of the strings of `length` bytes at some places, from the names of all strings of `size` bytes."""
    whole = np.zeros(len(places), np.uint64)
    for offset in np.linspace(0, length - size, -(-length // size)).astype(int):
        whole = mix(whole * np.uint64(BASE) + names[places + offset])
    return whole


def _anchors(names: np.ndarray, width: int) -> np.ndarray:
    """For each position the place of the smallest of the next `width` names, the leftmost of equal ones."""
    places = np.uint32(2 * _BLOCK - 1)
    least = (mix(names) >> np.uint64(32)).astype(np.uint32)
    least &= ~places
    least |= np.arange(len(names), dtype=np.uint32)
    size = 1
    while size < width:
        step = min(size, width - size)
        least, size = np.minimum(least[:-step], least[step:]), size + step
    return least & places


def _runs(text: np.ndarray, inside: np.ndarray, length: int, size: int) -> Iterator[tuple[np.ndarray, ...]]:
    """The runs of positions that share an anchor of `size` bytes, block by block.

    Yields the block's place and names, and for each run the place of its anchor, its first position
    and its number of positions. Only the positions marked in `inside` count.
    """
    for at in range(0, len(text) - length + 1, _BLOCK):
        wanted = inside[at : at + _BLOCK]
        if wanted.any():
            names = _names(text[at : at + _BLOCK + length - 1], size)
            anchor = _anchors(names, length - size + 1)
            anchor[~wanted[: len(anchor)]] = _NONE
            start = np.flatnonzero(np.concatenate(([True], anchor[1:] != anchor[:-1])))
            count = np.diff(start, append=len(anchor))
            kept = anchor[start] != _NONE
            yield at, names, anchor[start[kept]], start[kept], count[kept]


def _joined(blocks: Iterator[tuple[np.ndarray, ...]]) -> Iterator[tuple[np.ndarray, ...]]:
    """The columns of up to 64 blocks at a time."""
    while some := list(islice(blocks, 64)):
        yield tuple(np.concatenate(x) for x in zip(*some, strict=True))


def _read_runs(docs: DataFrame, length: int, anchors_only: bool = False) -> DataFrame:
    """anchor, run, doc_id and place of every run; or just the anchors, which takes half the time."""
    size = length * 2 // 5

    def runs(text: np.ndarray, ends: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        sizes = np.diff(ends)
        starts = np.maximum(sizes - length + 1, 0)  # positions of a text where a long string starts
        inside = np.repeat(np.tile([True, False], len(sizes)), np.column_stack((starts, sizes - starts)).ravel())
        for at, names, anchor, start, count in _runs(text, inside, length, size):
            anchor = mix(names[anchor]).view(np.int64)
            if anchors_only:
                yield (anchor,)
                continue
            first, last = (_whole(names, x, size, length) for x in (start, start + count - 1))
            run = mix(first * np.uint64(BASE) + last + count.astype(np.uint64))
            row = np.searchsorted(ends[1:], start + at, "right")
            yield anchor, run.view(np.int64), (start + at - ends[row]) * length + count - 1, row

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(at, _ROWS) for at in range(0, len(batch), _ROWS)):
                for anchor, *more in _joined(runs(*joined_bytes(part.column(1)))):
                    columns = {"anchor": anchor}
                    if more:
                        run, place, row = more
                        columns |= {"run": run, "doc_id": part.column(0).take(pa.array(row)), "place": place}
                    yield pa.RecordBatch.from_pydict(columns)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(read, "anchor long" if anchors_only else f"anchor long, run long, doc_id {kind}, place long")


def _later(rows: DataFrame, keys: list[str], name: str, least: int = 1) -> tuple[DataFrame, DataFrame]:
    """The first row of each group of `least` rows or more, by doc_id and place, and all the others."""
    first = rows.groupBy(*keys).agg(F.min(F.struct("doc_id", "place")).alias("first"), F.count(F.lit(1)).alias("size"))
    first = stage(first.where(F.col("size") >= least).drop("size"), name)
    others = rows.join(first, keys).where(F.struct("doc_id", "place") != F.col("first"))
    return first, others.drop("first")


def _edge_runs(docs: DataFrame, edges: DataFrame, length: int) -> DataFrame:
    """The positions of the runs in `edges` by anchors of four fifths of `length`: anchor, doc_id, start
    and the names of the long strings from there on, one for each position."""
    kind, size = docs.schema["doc_id"].dataType.simpleString(), length * 4 // 5

    def places(text: np.ndarray, ends: np.ndarray, row: np.ndarray, start: np.ndarray, count: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        last = np.maximum(ends[row + 1] - length + 1, ends[row])
        change = np.zeros(len(text) + 1, np.int32)
        np.add.at(change, np.minimum(ends[row] + start, last), 1)
        np.add.at(change, np.minimum(ends[row] + start + count, last), -1)
        for at, names, anchor, start, count in _runs(text, np.cumsum(change[:-1]) > 0, length, size):
            row = np.searchsorted(ends[1:], start + at, "right")
            # The positions of all runs in order: each run's first one and those that follow it.
            place = np.arange(count.sum()) + np.repeat(start - np.cumsum(count) + count, count)
            yield mix(names[anchor]).view(np.int64), row, start + at - ends[row], count, _whole(names, place, size, length).view(np.int64)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(at, _ROWS) for at in range(0, len(batch), _ROWS)):
                given = np.repeat(np.arange(len(part)), np.asarray(part.column(2).value_lengths()))
                start, count = np.divmod(np.asarray(part.column(2).flatten()), length)
                # An array holds the positions of up to 64 blocks, so 32-bit ends are enough.
                for anchor, row, start, count, name in _joined(places(*joined_bytes(part.column(1)), given, start, count + 1)):
                    ends = pa.array(np.append(0, np.cumsum(count)).astype(np.int32))
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(anchor),
                            part.column(0).take(pa.array(row)),
                            pa.array(start.astype(np.int32)),
                            pa.ListArray.from_arrays(ends, pa.array(name)),
                        ],
                        ["anchor", "doc_id", "start", "names"],
                    )

    rows = docs.join(edges.groupBy("doc_id").agg(F.collect_list("place").alias("places")), "doc_id").select("doc_id", "text", "places")
    return rows.mapInArrow(read, f"anchor long, doc_id {kind}, start int, names array<long>")


def _repeated(rows: DataFrame, anchors: DataFrame, name: str) -> DataFrame:
    """The rows whose anchor occurs more than once in `anchors`."""
    anchors = anchors.groupBy("anchor").agg(F.count(F.lit(1)).alias("size")).where("size > 1").select("anchor")
    return rows.join(stage(anchors, name), "anchor", "left_semi")


@tidy
def repeated_spans(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """doc_id and `spans`, an array of start and end: bytes in strings of `length` that start earlier.

    Earlier means a smaller doc_id, or the same one and an earlier start; identifiers must be unique.
    """
    anchors = _read_runs(docs, length, anchors_only=True)
    shared = stage(_repeated(_read_runs(docs, length), anchors, "repeated-anchors"), "shared-runs")
    first, later = _later(shared, ["anchor", "run"], "first-runs")
    later = stage(later.select("doc_id", "place"), "later-runs")
    discard(shared)  # the largest table of all steps
    mixed = first.groupBy("anchor").agg(F.count(F.lit(1)).alias("runs")).where("runs > 1").select("anchor")
    edges = first.join(stage(mixed, "edge-anchors"), "anchor", "left_semi").select("first.*")
    longer = stage(_edge_runs(docs, edges, length), "edge-runs")
    longer = _repeated(longer, longer, "repeated-edge-anchors")
    single = longer.select("anchor", "doc_id", "start", F.posexplode("names").alias("more", "name"))
    place = ((F.col("start") + F.col("more")).cast("long") * length).alias("place")
    single = stage(single.select("anchor", "doc_id", place, "name"), "edge-positions")
    _, single = _later(single, ["anchor", "name"], "first-positions", least=2)
    start = F.floor(F.col("place") / length).cast("int")
    end = (start + F.col("place") % length + length).cast("int")
    marks = later.select("doc_id", "place").union(single.select("doc_id", "place"))
    marks = marks.select("doc_id", F.struct(start.alias("start"), end.alias("end")).alias("span"))
    return marks.groupBy("doc_id").agg(F.collect_list("span").alias("spans"))


def remove_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", length: int = LENGTH) -> DataFrame:
    """Per row: doc_id, n_bytes, `removed` (array of start and end, apart from each other) and `kept`, the bytes left.

    A byte goes if it lies in any string of `length` bytes that also starts earlier in the corpus; strings
    are judged on the given texts. Null texts are empty. Texts shorter than `length` never change.
    """
    kind = docs.schema[id_column].dataType.simpleString()
    docs = docs.select(F.col(id_column).alias("doc_id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), _ROWS):
                part, kept, removed = batch.slice(at, _ROWS), [], []
                for text, spans in zip(byte_rows(part.column(1)), part.column(2), strict=True):
                    if not spans.is_valid:
                        removed.append([])
                        kept.append(text.tobytes())
                        continue
                    change = np.zeros(len(text) + 1, np.int32)
                    for side, step in ((0, 1), (1, -1)):
                        np.add.at(change, np.minimum(np.asarray(spans.values.field(side)), len(text)), step)
                    gone = np.cumsum(change[:-1]) > 0
                    edges = np.flatnonzero(np.diff(np.concatenate(([False], gone, [False])))).tolist()
                    removed.append([{"start": a, "end": b} for a, b in zip(edges[::2], edges[1::2], strict=True)])
                    kept.append(text[~gone].tobytes())
                kinds = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(removed, kinds), pa.array(kept, pa.binary())], ["doc_id", "removed", "kept"])

    rows = docs.join(repeated_spans(docs.where("doc_id is not null"), length), "doc_id", "left")
    return rows.select("doc_id", "text", "spans").mapInArrow(read, f"doc_id {kind}, removed array<struct<start:int,end:int>>, kept binary")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without its repeated passages."""
    size = F.aggregate("removed", F.lit(0).cast("long"), lambda n, x: n + x.end - x.start)
    return remove_repeats(table(spark, folder, "documents")).select(
        "doc_id",
        (F.octet_length("kept") + size).alias("n_bytes"),
        size.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
