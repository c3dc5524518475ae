"""Packing: whole tokens in gapless sequences, and fewer of them than plain best fit needs."""

import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from cdnpulse.llm import packing
from cdnpulse.llm.byte_pairs import vocabulary_path

SCHEMA = "doc_id long, text string, key long, length string, part int"  # further columns clash with inner names


@pytest.fixture(scope="module")
def vocabulary():
    with open(vocabulary_path(name="byte_bpe_50k.json")) as file:
        return file.read()


def sequences(rows):
    found = {}
    for r in rows:
        found.setdefault(r.sequence_id, []).append((r.offset, r.length))
    return found


def assert_gapless(rows):
    for parts in sequences(rows).values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= packing.CONTEXT


def test_pieces_hold_the_tokens_of_the_library(spark, vocabulary):
    # Made-up texts: empty, odd signs, the end-of-text mark as text, and runs too long for the fast library.
    texts = [None, "", "a", "é <|endoftext|> x", "word " * 5000, "tab\t\n  " * 700, " " * 1_100_000 + "b", "a", "x y" * 1365]
    docs = spark.createDataFrame([(None if i == 7 else i, t, 1, "z", 2) for i, t in enumerate(texts)], SCHEMA)
    rows = packing.packed_sequences(docs, vocabulary).collect()
    library, found = Tokenizer.from_str(vocabulary), {}
    for r in sorted(rows, key=lambda r: r.piece):
        found.setdefault(r.doc_id, []).append((r.start, r.length, r.ids_crc32))
    for i, text in enumerate(texts):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        at = 0
        for start, length, check in found[None if i == 7 else i]:
            assert (start, check) == (at, zlib.crc32(ids[at : at + length]))
            assert length == packing.CONTEXT or at == 0
            at += length
        assert at == len(ids)
    assert_gapless(rows)


def test_an_empty_table_has_no_sequences(spark, vocabulary):
    assert packing.packed_sequences(spark.createDataFrame([], SCHEMA), vocabulary).count() == 0


def test_repeated_rows_are_documents_of_their_own(spark, vocabulary):
    rows = packing.packed_sequences(spark.createDataFrame([(1, "same text", 1, "", 1)] * 5, SCHEMA), vocabulary).collect()
    assert len(rows) == 5 and len(sequences(rows)) == 1
    assert_gapless(rows)


def test_groups_share_their_emptiest_sequences(spark, monkeypatch):
    monkeypatch.setattr(packing, "GROUP", 64)
    lengths = np.random.default_rng(4).integers(1, 700, 1000).tolist()
    rows = spark.createDataFrame(list(enumerate(lengths)), "key long, length long")
    placed = packing.pack(rows).join(rows, "key").collect()
    assert len(placed) == len(lengths)
    assert_gapless(placed)
    assert len(sequences(placed)) <= 1.03 * sum(lengths) / packing.CONTEXT


def test_evolution_beats_best_fit_by_falling_length():
    lengths = np.random.default_rng(1).integers(500, 1100, 2000)
    plain = packing.best_fit(np.argsort(-lengths), lengths, np.empty(2000, np.int64), np.empty(0, np.int64))
    elite = packing.evolve(lengths, [], np.random.default_rng(2))
    assert np.bincount(elite[0], lengths).max() <= packing.CONTEXT
    assert elite[0].max() + 1 < len(plain[1])
    again = packing.evolve(lengths, elite, np.random.default_rng(3))
    assert again[0].max() <= elite[0].max()
