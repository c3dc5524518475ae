"""The filters of the corpus pipeline keep clean documents, whatever their identifiers, and the pipeline can resume."""

import os
import random

import pyarrow as pa
import pytest

import corpus_pipeline
from cdnpulse.llm import byte_pairs, common, contamination, copies, near_duplicates, secret_scan, toxicity

SCHEMA = "doc_id long, text string, lang string, content string, row int"  # the last two clash with inner names


def texts_of(df):
    return sorted((r.text or "") for r in df.collect())


@pytest.fixture(scope="module")
def clean():
    rng = random.Random(9)  # made-up prose without anything in common
    return [" ".join(f"w{rng.randrange(10**6)}" for _ in range(60)) for _ in range(6)]


def frame(spark, rows):
    return spark.createDataFrame([(i, t, "xx", "c", 1) for i, t in rows], SCHEMA).repartition(3)


def test_copies_go_and_identifiers_lose_nothing(spark, clean, monkeypatch):
    rows = [(None, clean[0]), (1, clean[1]), (1, clean[2]), (2, clean[1]), (None, clean[3]), (None, clean[3]), (3, None), (4, "")]
    for parts in (copies.PARTS, 3):  # with 3, copies are dealt over several pieces
        monkeypatch.setattr(copies, "PARTS", parts)
        kept = copies.drop_exact_duplicates(frame(spark, [*rows, *[(i, clean[4]) for i in range(10, 60)]]))
        assert kept.columns == SCHEMA.replace(",", "").split(" ")[::2]
        assert texts_of(kept) == sorted([*clean[:5], ""])
        assert [r.doc_id for r in kept.where(kept.text == clean[4]).collect()] == [10]
    assert copies.drop_exact_duplicates(frame(spark, [])).count() == 0


def test_frequent_texts_are_one_group(spark, clean, monkeypatch):
    monkeypatch.setattr(copies, "PARTS", 4)
    rows = [(i, clean[i % 2]) for i in range(100)] + [(None, clean[0]), (200, clean[2])]
    got = copies.exact_duplicates(frame(spark, rows)).collect()
    assert {(r.keep_id, r.group_size) for r in got} == {(0, 51), (1, 50), (200, 1)}
    assert sorted(r.doc_id for r in got if r.kept) == [0, 1, 200] and len(got) == 102


def test_near_copies_go_and_identifiers_lose_nothing(spark, clean):
    near = clean[0] + " more"
    rows = [(None, clean[0]), (None, near), (1, clean[1]), (1, clean[2]), (None, clean[3]), (5, None), (5, "")]
    kept = texts_of(near_duplicates.drop_near_duplicates(frame(spark, rows)))
    assert len(kept) == 6 and set(clean[1:4]) < set(kept) and len({clean[0], near} & set(kept)) == 1


def test_benchmark_text_goes_and_identifiers_lose_nothing(spark, clean):
    items = spark.createDataFrame([("a", clean[0])], "item_id string, text string")
    rows = [(1, clean[0]), (1, clean[1]), (None, clean[0]), (None, clean[2]), (3, None)]
    assert texts_of(contamination.drop_contaminated(frame(spark, rows), items)) == sorted([clean[1], clean[2], ""])


def test_filters_by_text_leave_no_copy_of_the_table(spark, clean, tmp_path, monkeypatch):
    monkeypatch.setattr(common, "work_dir", lambda _, name: str(tmp_path / f"{name}-{len(os.listdir(tmp_path))}"))
    rng = random.Random(4)  # made-up letters that don't compress
    docs = frame(spark, [(i, "".join(rng.choices("abcdefghijklmnopqrstuvwxyz ", k=20_000))) for i in range(50)])
    items = spark.createDataFrame([("a", clean[0])], "item_id string, text string")
    model = toxicity.fit(spark.createDataFrame([], "text string, toxic int"))
    model.weights = (-1.0, 0.0, 0.0)
    for kept in (
        toxicity.drop_toxic(docs, model),
        copies.drop_exact_duplicates(docs),
        contamination.drop_contaminated(docs, items),
    ):
        left = sum(os.path.getsize(os.path.join(at, name)) for at, _, names in os.walk(tmp_path) for name in names)
        assert left < 100_000 and kept.count() == 50  # bytes, of 600,000 for the table


def test_every_toxic_passage_is_found(spark):
    # Made-up insults among made-up words.
    rng, bad = random.Random(3), ["grobble", "snarkface", "dimwort", "blockhat", "numbfuzz"]
    prose = lambda n: [f"{w}{rng.randint(0, 2)}" for w in rng.choices(["lorem", "ipsum", "dolor", "amet"], k=n)]
    rows = [(" ".join([*prose(40), *(rng.sample(bad, 3) if i % 4 == 0 else []), *prose(40)]), int(i % 4 == 0)) for i in range(1200)]
    model = toxicity.fit(spark.createDataFrame(rows, "text string, toxic int"))
    alone = [w for b in bad for w in [b, *prose(60)]]
    texts = [[*prose(50), *bad, *prose(300), *bad, *prose(50)], [*alone, *bad, *prose(50)]]
    found = toxicity.score_documents(frame(spark, list(enumerate(map(" ".join, texts)))), model).collect()
    spans = {r.doc_id: [(p.start, p.end) for p in r.passages] for r in found}
    assert spans[0] == [(50, 55), (355, 360)] and (305, 310) in spans[1]
    kept = toxicity.drop_toxic(frame(spark, [(None, " ".join(texts[0])), (None, " ".join(prose(50))), (1, None)]), model)
    assert kept.count() == 2


def test_random_letters_are_secrets_and_long_texts_are_quick(spark):
    # Made-up keys and words.
    rng = random.Random(8)
    key = "".join(rng.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz", k=48))
    word = lambda: "".join(rng.choices(["ta", "ri", "no", "me", "sul", "con"], k=20))
    rows = [(i, " ".join(word() for _ in range(20))) for i in range(50)] + [(100, f"see {key} here"), (101, "token=abcdef1 é " * 3000)]
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.found] for r in secret_scan.find_secrets(frame(spark, rows)).collect()}
    assert found[100] == [(3, 4, 52)] and sum(map(len, found.values())) == 3001
    assert found[101] == [(0, i * 16, i * 16 + 13) for i in range(3000)]


def test_texts_are_handed_to_python_in_small_batches(spark, monkeypatch):
    def sizes(docs, ranks):
        """The number of rows of each batch in place of an identifier."""
        def read(batches):
            for batch in batches:
                yield pa.RecordBatch.from_pydict({"doc_id": [len(batch)], "tokens": [b""]})

        return docs.mapInArrow(read, "doc_id long, tokens binary")

    monkeypatch.setattr(byte_pairs, "encode", sizes)
    before = spark.conf.get(common.AT_ONCE)
    seen = [r.doc_id for r in byte_pairs.round_trip(spark.range(0, 3000, 1, 1), {}).collect()]
    assert sum(seen) == 3000 and max(seen) <= common.TEXTS_AT_ONCE
    assert spark.conf.get(common.AT_ONCE) == before


def test_the_pipeline_goes_on_behind_finished_stages(spark, sf_dir, tmp_path, monkeypatch):
    first = sorted(map(tuple, corpus_pipeline.run(spark, sf_dir, str(tmp_path)).collect()))
    assert len(os.listdir(tmp_path)) == 4 and 0 < len(first) < spark.read.parquet(f"{sf_dir}/documents.parquet").count()

    def never(*_):
        raise AssertionError("a finished stage ran again")

    stages = [(name, never) for name, _ in corpus_pipeline.STAGES[:-1]] + corpus_pipeline.STAGES[-1:]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    assert sorted(map(tuple, corpus_pipeline.run(spark, sf_dir, str(tmp_path)).collect())) == first
