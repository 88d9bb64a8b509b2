"""The pipeline from raw documents to a training mix."""

from __future__ import annotations

import corpus_pipeline
import pytest

PASSAGE = "this long passage of more than two hundred bytes is repeated word for word in two otherwise different documents, " * 2
LEAK = "which of these eleven words would a test item have asked about today"


def texts():
    own = [" ".join(f"word{i}x{k}" for k in range(60)) for i in range(8)]
    return [
        (1, own[0], "en", "web"),
        (2, own[0] + " again", "en", "web"),
        (3, own[1] + PASSAGE, "en", "books"),
        (4, own[2] + PASSAGE, None, "books"),
        (5, own[3] + " " + LEAK, "en", None),
        (6, "123 456", "en", "web"),
        (7, None, "en", "web"),
        (8, own[4], "en", "books"),
        (8, own[4], "en", "books"),
    ]


@pytest.fixture()
def tables(spark, documents, scratch_dir):
    documents(texts()).write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(1, LEAK)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    return scratch_dir


def test_stages_take_effect(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    seen = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, tables)
        assert kept.schema.simpleString() == docs.schema.simpleString()
        rows = kept.collect()
        docs = spark.createDataFrame(rows, kept.schema)
        seen[name] = {r.doc_id: r for r in rows}
        assert len(seen[name]) == len(rows) or name == "language"
    assert set(seen["language"]) == {1, 2, 3, 4, 5, 8}
    assert set(seen["near duplicates"]) == {1, 3, 4, 5, 8}
    assert PASSAGE not in seen["repeated passages"][3].text + seen["repeated passages"][4].text
    last = seen["benchmark passages"]
    assert LEAK not in last[5].text and last[5].n_chars == len(last[5].text)
    assert last[1].text == texts()[0][1]


def test_documents_without_any_known_language_stay(spark, documents, tables):
    docs = documents([(1, "a clean text", None, "web"), (None, "another text", "en", "web"), (3, "12 34", None, "web")])
    kept = corpus_pipeline.identify_language(spark, docs, tables).collect()
    assert sorted((r.text, r.lang) for r in kept) == [("a clean text", None), ("another text", "en")]


def test_run_returns_the_training_order(spark, tables):
    mixed = corpus_pipeline.run(spark, tables).collect()
    assert {r.doc_id for r in mixed} == {1, 3, 4, 5, 8}
    assert {r.text for r in mixed if r.doc_id == 1} == {texts()[0][1]} and all(PASSAGE not in r.text for r in mixed)
    positions = [r.position for r in mixed if r.position is not None]
    assert positions and positions == sorted(positions)


def test_further_columns_pass_every_stage(spark, tables):
    """Named like columns that stages use themselves."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").selectExpr(
        "*", "cast(doc_id as int) as hit_words", "concat('r', doc_id) as rest", "array(doc_id) as text_key", "'x' as lang_pred",
        "map('id', doc_id) as `a.b`",
    )
    for _, stage in corpus_pipeline.STAGES:
        found = stage(spark, docs, tables)
        assert found.columns[: len(docs.columns)] == docs.columns
        rows = found.collect()
        assert rows and all(
            (r.hit_words, r.rest, r.text_key, r.lang_pred, r["a.b"]) == (r.doc_id, f"r{r.doc_id}", [r.doc_id], "x", {"id": r.doc_id})
            for r in rows
        )


def test_repeated_rows_keep_their_own_columns(spark, documents, tables):
    rows = [(1, "one text here", "en", "web")] * 3 + [(None, "one text here", "en", None), (2, "other text", "en", "web")]
    docs = spark.createDataFrame([(*r, i) for i, r in enumerate(documents(rows).collect())], "doc_id long, text string, lang string, source string, n_chars long, row long")
    mixed = corpus_pipeline.mix_sources(spark, docs, tables).collect()
    assert {(r.row, r.text) for r in mixed} == {(r.row, r.text) for r in docs.collect()}


def test_stages_take_empty_tables(spark, documents, tables):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, documents([]), tables).count() == 0
