"""Toxic passages by maximum-scoring segments.

Every word has a log-odds score, learned from labelled documents: how much more often it
stands in toxic ones. Rare words lean on a prior, the score of words that begin alike. A
linear-time scan finds every passage whose scores sum to a local maximum. By the theory of
such sums, a passage of score s arises by chance about n * exp(-scale * s) times among n
words of clean text; a logistic curve turns these figures into a probability for the document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cdnpulse.llm.common import TEXTS_AT_ONCE, byte_rows, stage, table, text_digest
from cdnpulse.llm.words import word_names

DIGEST = "digest of the text"
SAMPLE = 20_000  # labelled documents to learn from, at most
PRIOR = 5.0  # a word's prior counts as so many occurrences
BEGINNING = 4  # bytes
ECHO = 5  # words
DRIFT = 0.3  # taken off each word's score, so that clean text sums to less than nothing
CHANCE = 0.01  # passages expected by chance below this number are significant

_SEPARATOR = np.array([i < 128 and not chr(i).isalnum() for i in range(256)])


@dataclass
class Model:
    """Scores of words and of word beginnings (names in ascending order), and the calibration."""

    words: np.ndarray
    word_scores: np.ndarray
    beginnings: np.ndarray
    beginning_scores: np.ndarray
    scale: float = 1.0
    weights: tuple[float, float, float] = (0.0, 0.0, 0.0)

    def scores(self, text: np.ndarray) -> np.ndarray:
        """The score of each word of a text. A word said again within `ECHO` words is no new evidence for toxicity."""
        names, beginnings = word_names(text, _SEPARATOR, (BEGINNING,))
        out = np.zeros(len(names))
        for keys, known, values in (
            (beginnings, self.beginnings, self.beginning_scores),
            (names, self.words, self.word_scores),
        ):
            if len(known):
                at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
                out = np.where(known[at] == keys, values[at], out)
        order = np.argsort(names, kind="stable")
        echo = (np.diff(names[order]) == 0) & (np.diff(order) < ECHO)
        again = np.zeros(len(names), bool)
        again[order[1:][echo]] = True
        return np.where(again, np.minimum(out, 0), out) - DRIFT

    def evidence(self, text: np.ndarray) -> tuple[float, float, list[tuple[int, int, float]]]:
        """For the document: -log of the number of passages as good as its best expected by chance,
        the log of what all significant passages score beyond chance, and these passages."""
        scores = self.scores(text)
        limit = np.log(len(scores) + 1.0)
        passages = segments(scores)
        best = max((self.scale * s for _, _, s in passages), default=0.0) - limit
        found = [x for x in passages if self.scale * x[2] - limit > -np.log(CHANCE)]
        return best, float(np.log1p(sum(self.scale * s - limit for _, _, s in found))), found

    def probability(self, best: float, total: float) -> float:
        a, b, c = self.weights
        return float(1 / (1 + np.exp(-np.clip(a + b * best + c * total, -30, 30))))


def segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal scoring segments (first word, end, sum) of a sequence of scores, in linear time.

    Each positive score opens a segment, which takes in earlier ones while that raises the sum.
    """
    sums = np.concatenate(([0.0], np.cumsum(scores)))
    found: list[tuple[int, int, float, float]] = []  # start, end, sum before, sum after
    for i in np.flatnonzero(scores > 0).tolist():
        start, low, high = i, sums[i], sums[i + 1]
        at = len(found) - 1
        while at >= 0:
            while at >= 0 and found[at][2] >= low:
                at -= 1
            if at < 0 or found[at][3] >= high:
                break
            start, low = found[at][0], found[at][2]
            del found[at:]
            at -= 1
        found.append((start, i + 1, low, high))
    return [(a, b, float(high - low)) for a, b, low, high in found]


def _shares(counts: pa.Table, prior: np.ndarray, toxic_share: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Names in ascending order with their share of toxic occurrences, and their clean counts."""
    names = counts["name"].to_numpy().view(np.uint64)
    toxic, clean = counts["toxic"].to_numpy() / toxic_share, counts["clean"].to_numpy() / (1 - toxic_share)
    return names, (toxic + PRIOR * prior) / (toxic + clean + PRIOR), counts["clean"].to_numpy()


def _word_counts(rows: DataFrame) -> DataFrame:
    """kind (0 word, 1 beginning), name, prefix name, and the number of toxic and clean documents."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic = batch.column(1).to_pylist()
            for label, text in zip(toxic, byte_rows(batch.column(0)), strict=True):
                names, beginnings = word_names(text, _SEPARATOR, (BEGINNING,))
                names, first = np.unique(names, return_index=True)
                parts = [(0, names, beginnings[first]), (1, x := np.unique(beginnings), x)]
                for kind, own, prefix in parts:
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(np.full(len(own), kind, np.int32)),
                            pa.array(own.view(np.int64)),
                            pa.array(prefix.view(np.int64)),
                            pa.array(np.full(len(own), label, np.int64)),
                        ],
                        ["kind", "name", "beginning", "toxic"],
                    )

    words = rows.select("text", "toxic").mapInArrow(read, "kind int, name long, beginning long, toxic long")
    return words.groupBy("kind", "name", "beginning").agg(
        F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean")
    )


def _fit_logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float, float]:
    """Weights of a logistic curve over two features, by Newton's method with a small ridge."""
    x = np.column_stack((np.ones(len(x)), x))
    w = np.zeros(3)
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (y - p) - 0.1 * w
        w = w + np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(3), slope)
    return tuple(map(float, w))


def fit(labelled: DataFrame) -> Model:
    """Learn from rows with `text` and `toxic` (0 or 1); three quarters give the word scores, the rest
    the calibration. Callers bound the number of rows. Without rows of both kinds every score is 0.5."""
    labelled = stage(labelled.select(F.coalesce("text", F.lit("")).alias("text"), F.col("toxic").cast("long")), "labelled")
    part = F.pmod(F.xxhash64("text"), F.lit(4))
    first, second = labelled.where(part > 0), labelled.where(part == 0)
    sizes = {r.toxic: r["count"] for r in first.groupBy("toxic").count().collect()}
    if not sizes.get(0) or not sizes.get(1):
        return Model(*(np.empty(0, t) for t in (np.uint64, float, np.uint64, float)))
    share = sizes[1] / (sizes[0] + sizes[1])
    counts = stage(_word_counts(first), "word-counts", TEXTS_AT_ONCE).where("toxic + clean >= 3")
    tables = [
        counts.where(F.col("kind") == kind).toArrow()
        for kind in (1, 0)
    ]
    tables = [t.take(np.argsort(t["name"].to_numpy().view(np.uint64))) for t in tables]
    beginnings, shares, _ = _shares(tables[0], np.full(len(tables[0]), 0.5), share)
    own = tables[1]["beginning"].to_numpy().view(np.uint64)
    at = np.minimum(np.searchsorted(beginnings, own), max(len(beginnings) - 1, 0))
    prior = np.where(beginnings[at] == own, shares[at], 0.5) if len(beginnings) else np.full(len(own), 0.5)
    words, word_shares, clean = _shares(tables[1], prior, share)
    odds = lambda x: np.log(x / (1 - x))
    model = Model(words, odds(word_shares), beginnings, odds(shares))
    model.scale = _scale(odds(word_shares) - DRIFT, clean)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.evidence(x)[:2] for x in byte_rows(batch.column(0))]
            columns = [pa.array([x[i] for x in found], pa.float64()) for i in (0, 1)]
            yield pa.RecordBatch.from_arrays([*columns, batch.column(1)], ["best", "total", "toxic"])

    seen = second.mapInArrow(read, "best double, total double, toxic long").toArrow()
    if len(seen):
        x = np.column_stack((seen["best"].to_numpy(), seen["total"].to_numpy()))
        model.weights = _fit_logistic(x, seen["toxic"].to_numpy())
    return model


def _scale(scores: np.ndarray, clean: np.ndarray) -> float:
    """The positive scale at which exp(scale * score) has a mean of one over clean text."""
    weights = clean / max(clean.sum(), 1)
    low, high = 0.0, 5.0
    for _ in range(50):
        middle = (low + high) / 2
        low, high = (middle, high) if (weights * np.exp(middle * scores)).sum() < 1 else (low, middle)
    return max(low, 0.1)


def score_documents(docs: DataFrame, model: Model, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per row: doc_id, score (0 to 1), predicted (1 from 0.5) and the significant passages, as
    first word, end and score. A null or empty text scores like clean text without words."""
    kind = docs.schema[id_column].dataType.simpleString()
    passage = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.evidence(x) for x in byte_rows(batch.column(1))]
            scores = [model.probability(*x[:2]) for x in found]
            passages = [[{"start": a, "end": b, "score": s} for a, b, s in x[2]] for x in found]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(scores, pa.float64()),
                    pa.array([int(s >= 0.5) for s in scores], pa.int32()),
                    pa.array(passages, pa.list_(passage)),
                ],
                ["doc_id", "score", "predicted", "passages"],
            )

    rows = docs.select(F.col(id_column).alias("doc_id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    passages = "passages array<struct<start:int,end:int,score:double>>"
    return rows.mapInArrow(read, f"doc_id {kind}, score double, predicted int, {passages}")


def drop_toxic(docs: DataFrame, model: Model, text_column: str = "text") -> DataFrame:
    """The rows of `docs` that stay, with all their columns: those that the model doesn't call toxic.

    Equal texts have equal scores, so texts are dropped and not identifiers, which may be null or shared.
    """
    docs = docs.withColumn(DIGEST, text_digest(F.col(text_column)))
    found = score_documents(docs, model, DIGEST, text_column).where("predicted = 1").select(F.col("doc_id").alias(DIGEST))
    return docs.join(stage(found, "toxic-texts", TEXTS_AT_ONCE), DIGEST, "left_anti").drop(DIGEST)


def held_out(doc_id: Column) -> Column:
    """One document in five, by its identifier, is never learned from."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def fit_from_labels(docs: DataFrame, labels: DataFrame) -> Model:
    """Fit on up to `SAMPLE` labelled documents that aren't held out, chosen by a hash of their identifier."""
    chosen = labels.where("doc_id is not null and toxic in (0, 1)").where(~held_out(F.col("doc_id")))
    chosen = chosen.select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(SAMPLE)
    return fit(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The probability that each document is toxic, with the passages that say so."""
    docs = table(spark, folder, "documents")
    found = score_documents(docs, fit_from_labels(docs, table(spark, folder, "labels")))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted", "passages")
