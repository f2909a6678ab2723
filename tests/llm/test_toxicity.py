"""Tests for toxicity scoring. All toxic and neutral sentences here are synthetic."""

import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    collect_by_id,
    with_extra_columns,
    documents,
    generate_text,
    read,
    create_docs_df,
)
from tillwise.llm.queries import toxicity_scores
from tillwise.llm.recipe import table
from tillwise.llm.toxicity import IdentitySwapper, ToxicityModel, TrainingConfig

LABELS_SCHEMA = "doc_id long, toxic int"
INSULTS = "fools idiots clowns morons losers".split()


def biased_example(number: int) -> tuple[str, int]:
    """Return a (text, label) pair. As in real labels, one group appears only in toxic texts."""
    if number % 4 == 0:
        return (
            f"{generate_text(number, 6)}. The immigrants are {INSULTS[number % 5]}.",
            1,
        )
    return f"{generate_text(number, 6)}. The neighbours are friendly.", 0


def fit(spark, config: TrainingConfig) -> ToxicityModel:
    texts, labels = zip(*map(biased_example, range(600)))
    labels = [*enumerate(labels), (0, 1), (1, None), (None, 1)]
    docs_df = with_extra_columns(documents(spark, texts), "toxic", "label")
    return ToxicityModel.fit(
        docs_df, spark.createDataFrame(labels, LABELS_SCHEMA), config
    )


@pytest.fixture(scope="module")
def model(spark) -> ToxicityModel:
    return fit(spark, TrainingConfig())


def test_swaps_only_whole_identity_terms_within_their_group():
    swapper = IdentitySwapper(["men women", "old young", "alone"])
    assert list(swapper.pairs("Old MEN sing. A golden menu, alone! Two women")) == [
        ("old men sing", "young women sing"),
        (" two women", " two men"),
    ]


def test_counterfactual_penalty_removes_identity_bias_and_still_flags_insults(
    spark, model
):
    texts = pa.array(
        ["The immigrants are friendly.", "The citizens are friendly.", "What idiots."]
    )
    mention_score, other_group_score, insult_score = model.chances(texts)
    unpenalised_score = fit(spark, TrainingConfig(counterfactual_weight=0)).chances(
        texts
    )[0]
    assert unpenalised_score > 0.5 > 0.05 > mention_score
    assert mention_score == pytest.approx(other_group_score, abs=0.01)
    assert insult_score > 0.9


def test_scores_null_empty_duplicate_and_long_documents(spark, model):
    rows = [
        (None, None),
        (1, ""),
        (1, ""),
        (2, generate_text(0, 300_000)),
        (3, "fools " * 100_000),
    ]
    scored = model.score(
        with_extra_columns(create_docs_df(spark, rows), "score")
    ).collect()
    assert [row.predicted for row in scored] == [0, 0, 0, 0, 1]
    assert 0 < scored[0].score == scored[1].score == scored[2].score <= scored[3].score
    assert model.score(documents(spark, [None])).first().score == scored[0].score
    assert model.score(documents(spark, [])).count() == 0


def test_model_fitted_without_labels_predicts_non_toxic(spark):
    docs_df = documents(spark, ["Those men are fools."])
    model = ToxicityModel.fit(docs_df, spark.createDataFrame([], LABELS_SCHEMA))
    assert model.score(docs_df).first().score == pytest.approx(0.1, abs=1e-3)


def test_scores_sample_corpus_without_leaking_held_out_labels(
    spark, corpus_dir, tmp_path
):
    scores = collect_by_id(toxicity_scores(spark, corpus_dir))
    assert len(scores) == len(read(corpus_dir, "documents"))
    held_out_ids = [
        doc_id for doc_id in scores if zlib.crc32(str(doc_id).encode()) % 5 == 0
    ]
    assert held_out_ids == [doc_id for doc_id, row in scores.items() if row.held_out]
    pairs = [
        (scores[label["doc_id"]], label["toxic"])
        for label in read(corpus_dir, "labels")
    ]
    assert (
        np.mean([row.predicted == toxic for row, toxic in pairs if row.held_out])
        >= 0.96
    )

    flipped = F.when(F.col("doc_id").isin(held_out_ids), 1 - F.col("toxic")).otherwise(
        F.col("toxic")
    )
    labels_df = table(spark, corpus_dir, "labels").withColumn("toxic", flipped)
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    table(spark, corpus_dir, "documents").write.parquet(f"{tmp_path}/documents.parquet")
    assert collect_by_id(toxicity_scores(spark, str(tmp_path))) == scores
