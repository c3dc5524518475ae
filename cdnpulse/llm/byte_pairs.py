"""Byte-level byte-pair encoding and decoding with a vocabulary of ranked byte strings.

A text is split by a pattern. Within each piece, neighbouring byte strings merge in the order
of their joint rank until no pair has one. Each distinct piece is merged once for a run of
documents; the documents then put their pieces' tokens together. Decoding joins the tokens'
byte strings. Token lists are stored as little-endian 32-bit numbers, ready for training files.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable, Iterator
from heapq import heapify, heappop, heappush
from itertools import pairwise
from struct import pack

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cdnpulse.llm.common import TEXTS_AT_ONCE, stage, table

# The split pattern that belongs to the vocabulary: contractions, words, numbers, other signs, blanks.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
KNOWN_PIECES = 200_000  # distinct pieces that a task remembers
SHORT = 64  # bytes; up to this length a piece merges faster without a heap


def load_ranks(path: str) -> dict[bytes, int]:
    """The ranks of a vocabulary file with a base64 byte string and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}


def splitter() -> Callable[[str], list[str]]:
    """A function that splits a text by `PATTERN`.

    Python's own `re` is more than twice as fast as `regex` but knows no classes such as letters. So the characters
    of each class are spelt out, up to U+FFFF; `regex` itself splits the texts with characters beyond.
    """
    every = "".join(map(chr, range(0x10000)))

    def members(name: str) -> str:
        runs = (m.span() for m in regex.finditer(name + "+", every))
        return "".join(f"\\u{a:04x}-\\u{b - 1:04x}" for a, b in runs)

    letter, number, blank = map(members, (r"\p{L}", r"\p{N}", r"\s"))
    spelt = PATTERN.replace(r"[^\s\p{L}\p{N}]", f"[^{blank}{letter}{number}]").replace(r"\S", f"[^{blank}]")
    spelt = spelt.replace(r"\p{L}", f"[{letter}]").replace(r"\p{N}", f"[{number}]").replace(r"\s", f"[{blank}]")
    split, split_any, beyond = re.compile(spelt).findall, regex.compile(PATTERN).findall, re.compile("[^\0-\uffff]").search
    return lambda text: split(text) if text.isascii() or not beyond(text) else split_any(text)


def merge(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The tokens of one piece. The pair of lowest rank merges first, the leftmost of equal ones."""
    if piece in ranks:
        return [ranks[piece]]
    return _merge_short(piece, ranks) if len(piece) <= SHORT else _merge_long(piece, ranks)


def _merge_short(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Looks through all pairs for each merge."""
    none, rank = 1 << 32, ranks.get  # tokens are 32-bit numbers
    ends = list(range(len(piece) + 1))
    pairs = [rank(piece[i : i + 2], none) for i in range(len(piece) - 1)]
    while pairs and (best := min(pairs)) < none:
        i = pairs.index(best)
        del ends[i + 1], pairs[i]
        if i < len(pairs):
            pairs[i] = rank(piece[ends[i] : ends[i + 2]], none)
        if i:
            pairs[i - 1] = rank(piece[ends[i - 1] : ends[i + 1]], none)
    return [ranks[piece[a:b]] for a, b in pairwise(ends)]


def _merge_long(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Keeps the pairs in a heap."""
    n = len(piece)
    after = list(range(1, n + 1))  # where the part that starts here ends; 0: no part starts here
    before = list(range(-1, n))
    pairs = [(ranks[piece[i : i + 2]], i, i + 2) for i in range(n - 1) if piece[i : i + 2] in ranks]
    heapify(pairs)
    while pairs:
        _, start, end = heappop(pairs)
        middle = after[start]
        if not middle or middle >= n or after[middle] != end:
            continue  # one of the two has merged otherwise
        after[start], after[middle], before[end] = end, 0, start
        for a, b in ((before[start], end), (start, after[end] if end < n else 0)):
            if a >= 0 and b and (rank := ranks.get(piece[a:b])) is not None:
                heappush(pairs, (rank, a, b))
    return [ranks[piece[i : after[i]]] for i in range(n) if after[i]]


def encode(docs: DataFrame, ranks: dict[bytes, int], id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per row: doc_id and `tokens`, binary. Special tokens have no meaning here: their text is text.

    A null or empty text has no tokens. Every row gives one row, repeated ones too.
    """
    kind = docs.schema[id_column].dataType.simpleString()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split, known = splitter(), {}
        for batch in batches:
            for at in range(0, len(batch), 500):
                part, out = batch.slice(at, 500), []
                for text in part.column(1):
                    pieces = split(text.as_py())
                    for piece in set(pieces).difference(known):
                        tokens = merge(piece.encode(), ranks)
                        known[piece] = pack(f"<{len(tokens)}I", *tokens)
                    out.append(b"".join(map(known.__getitem__, pieces)))
                    if len(known) > KNOWN_PIECES:
                        known.clear()
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(out, pa.binary())], ["doc_id", "tokens"])

    rows = docs.select(F.col(id_column).alias("doc_id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    return rows.mapInArrow(read, f"doc_id {kind}, tokens binary")


def decode(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """The rows of `encode` with `decoded`, the UTF-8 bytes of the text."""
    kind = encoded.schema["doc_id"].dataType.simpleString()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = {rank: piece for piece, rank in ranks.items()}
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                tokens = (np.frombuffer(x.as_buffer(), "<u4").tolist() if x.is_valid else [] for x in part.column(1))
                decoded = pa.array([b"".join(map(pieces.__getitem__, x)) for x in tokens], pa.binary())
                yield pa.RecordBatch.from_arrays([*part.columns, decoded], ["doc_id", "tokens", "decoded"])

    return encoded.select("doc_id", "tokens").mapInArrow(read, f"doc_id {kind}, tokens binary, decoded binary")


def vocabulary_path(folder: str | None = None, name: str = "byte_bpe_multi_50k.tiktoken") -> str:
    """A file of the tokenizer folder, which the environment variable TOKENIZER_DIR names by default."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def round_trip(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Per document: doc_id, n_tokens, and digests of its tokens and of the text decoded from them."""
    digests = decode(encode(docs, ranks), ranks).select(
        "doc_id",
        (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"),
        F.sha2("tokens", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
    return stage(digests, "token-digests", TEXTS_AT_ONCE)


def tokenised_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded and decoded again."""
    return round_trip(table(spark, folder, "documents"), load_ranks(vocabulary_path()))
