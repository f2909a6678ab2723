"""Pipeline tests on a synthetic corpus with low-quality text, duplicates and benchmark leakage."""

import pytest

import corpus_pipeline
from tests.llm.corpus import collect_by_id, with_extra_columns, generate_text
from tillwise.llm.frames import stored
from tillwise.llm.recipe import table

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
QUESTION = generate_text(5000, 20)
PASSAGE = generate_text(5001, 70)
CLEAN_DOCS = {doc_id: generate_text(doc_id, 150) for doc_id in range(100)}
LOW_QUALITY_DOCS = {
    doc_id: generate_text(doc_id, 80).upper().replace(" ", "$$$ ")
    for doc_id in range(100, 130)
}
DUPLICATE_DOCS = {
    200: CLEAN_DOCS[0],
    201: f"{CLEAN_DOCS[1]} and more",
    None: CLEAN_DOCS[2],
}
SHARED_PASSAGE_DOCS = {
    doc_id: f"{generate_text(doc_id, 60)}{sep}{PASSAGE}{sep}"
    for doc_id, sep in ((300, "."), (301, ","))
}
EDGE_CASE_DOCS = {
    400: f"{generate_text(400, 90)} {QUESTION}",
    500: generate_text(500, 100_000),
    600: None,
    601: "",
}


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("planted")
    rows = [
        (doc_id, text, ("en", "de", None)[i % 3], ("web", None)[i % 2], len(text or ""))
        for i, (doc_id, text) in enumerate(
            (
                CLEAN_DOCS
                | LOW_QUALITY_DOCS
                | DUPLICATE_DOCS
                | SHARED_PASSAGE_DOCS
                | EDGE_CASE_DOCS
            ).items()
        )
    ]
    df = spark.createDataFrame([*rows, rows[5]], DOCUMENTS_SCHEMA)
    labels = [
        (doc_id, int(doc_id in CLEAN_DOCS), int(doc_id % 9 == 0))
        for doc_id in range(0, 130, 2)
    ]
    tables = {
        "documents": with_extra_columns(
            df, "selected", "n_removed", "contaminated", "topic", "copies"
        ),
        "labels": spark.createDataFrame(labels, "doc_id long, quality int, toxic int"),
        "benchmark": spark.createDataFrame(
            [(1, QUESTION)], "item_id long, text string"
        ),
    }
    for name, rows in tables.items():
        rows.coalesce(2).write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def test_each_stage_removes_only_its_target_content(spark, planted):
    df = table(spark, planted, "documents")
    schema, snapshots = df.schema, [collect_by_id(df)]
    for _, stage in corpus_pipeline.STAGES:
        df = stored(stage(spark, df, planted))
        assert df.dtypes == [
            (field.name, field.dataType.simpleString()) for field in schema
        ]
        snapshots.append(collect_by_id(df))
    raw, filtered, deduped, trimmed, decontaminated, sampled = snapshots

    assert raw.keys() - filtered.keys() - {600, 601} == LOW_QUALITY_DOCS.keys()
    assert filtered.keys() - deduped.keys() == DUPLICATE_DOCS.keys()
    assert {
        doc_id for doc_id in deduped if trimmed[doc_id] != deduped[doc_id]
    } == SHARED_PASSAGE_DOCS.keys()
    assert trimmed[300].text == f"{generate_text(300, 60)}.." and trimmed[
        300
    ].n_chars == len(trimmed[300].text)
    assert trimmed.keys() - decontaminated.keys() == {400}
    assert 0 < len(sampled) == df.count() and sampled.items() <= decontaminated.items()
    assert {value for row in sampled.values() for value in row[5:]} == {"extra"}


def test_deduplication_and_decontamination_keep_null_and_empty_texts(spark, planted):
    df = table(spark, planted, "documents").where("doc_id >= 600")
    for _, stage in corpus_pipeline.STAGES[1:4]:
        df = stored(stage(spark, df, planted))
    assert {row.doc_id: row.text for row in df.collect()} == {600: None, 601: ""}


def test_empty_corpus_returns_empty_mixture(spark, planted, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        table(spark, planted, name).limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
