"""Each stage on documents made up for the test: nulls, repeated rows, copies,
benchmark text, and columns named like those that the operators add."""

from __future__ import annotations

import pytest

import corpus_pipeline

LONG = "Most of the words in this plain sentence are common and it goes on for a while number "
QUESTION = "which planet of the solar system has the shortest day and the most moons"
CLASHES = ["score", "predicted", "Hits", "items", "n_words", "_lines", "N_Lines", "n_dropped", "component_id", "lang"]


@pytest.fixture(scope="module")
def docs(spark):
    texts = {1: LONG + "one", 2: LONG + "one", 3: None, 4: "", 5: f"Before it, {QUESTION.upper()}? And after.", 6: f"{LONG}six\nA line that is here twice", 7: "Its own\n a LINE that is here twice \nend"}
    rows = [(i, t, len(t or ""), *[f"{c} {i}" for c in CLASHES]) for i, t in texts.items()]
    rows += [rows[-1], (None, "no id", None, *[None] * len(CLASHES))]
    return spark.createDataFrame(rows, "doc_id bigint, text string, n_chars bigint, " + ", ".join(f"{c} string" for c in CLASHES)).repartition(3).cache()


@pytest.fixture(scope="module")
def tables(spark, docs, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([("q", QUESTION), ("none", None)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame([(i, i % 2) for i in range(1, 8)], "doc_id bigint, quality int").write.parquet(f"{folder}/labels.parquet")
    docs.write.parquet(f"{folder}/documents.parquet")
    return folder


def _rows(frame):
    return sorted((tuple(r) for r in frame.collect()), key=repr)


def _without(docs, *gone):
    return [r for r in _rows(docs) if r[0] not in gone]


def test_quality_keeps_rows_as_they_are(spark, docs, tables):
    kept = corpus_pipeline.keep_good_quality(spark, docs, tables)
    assert kept.columns == docs.columns and set(_rows(kept)) <= set(_rows(docs))


def test_lines_are_cut_in_later_documents(spark, docs, tables):
    cut = corpus_pipeline.drop_lines_seen_before(spark, docs, tables)
    assert cut.columns == docs.columns
    text = {r.doc_id: (r.text, r.n_chars) for r in cut.collect()}
    assert text[7] == ("Its own\nend", 11) and text[2] == ("", 0) and text[3] == ("", 0)
    assert [r[3:] for r in _rows(cut)] == [r[3:] for r in _rows(docs)]


def test_one_of_the_copies_stays(spark, docs, tables):
    assert _rows(corpus_pipeline.keep_one_of_near_copies(spark, docs, tables)) == _without(docs, 2)


def test_benchmark_text_goes(spark, docs, tables):
    assert _rows(corpus_pipeline.drop_benchmark_text(spark, docs, tables)) == _without(docs, 5)


def test_all_stages(spark, docs, tables):
    pieces = corpus_pipeline.run(spark, tables)
    assert set(pieces.columns) >= {"doc_id", "piece", "length", "sequence_id", "offset", "ids"}
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), tables).count() == 0
