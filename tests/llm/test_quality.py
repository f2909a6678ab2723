"""The graded texts in these tests, including the low-quality ones, are synthetic."""

import numpy as np
import pytest

from tests.llm.corpus import (
    collect_by_id,
    with_extra_columns,
    documents,
    generate_text,
    read,
    create_docs_df,
)
from tillwise.llm.linear import Features
from tillwise.llm.quality import QualityModel, fit_cumulative_link
from tillwise.llm.queries import quality_grades

RATINGS_SCHEMA = "doc_id long, grade int"
GRADES = (1, 2, 4, 5)


def graded_text(number: int) -> str:
    """Generate text where lower grades have more words uppercased and suffixed with "!!"."""
    words = generate_text(number, 120).split()
    num_noisy = (100, 45, 12, 0)[number % 4]
    return " ".join(
        [f"{word.upper()}!!" for word in words[:num_noisy]] + words[num_noisy:]
    )


@pytest.fixture(scope="module")
def model(spark) -> QualityModel:
    docs = with_extra_columns(
        documents(spark, map(graded_text, range(300))), "grade", "label"
    )
    ratings = [(doc_id, GRADES[doc_id % 4]) for doc_id in range(300)]
    ratings += [(0, 1), (1, None), (None, 3), (9999, 3)]
    return QualityModel.fit(
        docs, spark.createDataFrame(ratings, RATINGS_SCHEMA), max_examples=200
    )


def test_fit_recovers_known_weights_and_thresholds():
    rng = np.random.default_rng(0)
    inputs = rng.standard_normal((20_000, 3))
    weights = [1.5, -1, 0]
    thresholds = [-1, 0.5, 2.5]
    levels = np.searchsorted(
        thresholds, inputs @ weights + rng.logistic(size=len(inputs))
    )
    features = Features.of_entries(len(inputs), (*np.nonzero(inputs), inputs.ravel()))
    fitted = np.concatenate(fit_cumulative_link(features, levels, 3, ridge=0.01))
    assert fitted == pytest.approx(thresholds + weights, abs=0.08)


def test_predicts_grades_for_unseen_texts(spark, model):
    assert (np.diff(model.thresholds) > 0).all() and tuple(model.grades) == GRADES
    unseen = create_docs_df(
        spark, [(doc_id, graded_text(doc_id)) for doc_id in range(1000, 1100)]
    )
    for row in model.score(unseen, min_grade=4).collect():
        grade = GRADES[row.doc_id % 4]
        assert row.expected_grade == pytest.approx(grade, abs=0.5)
        assert row.selected == (grade >= 4)


def test_score_handles_edge_case_inputs(spark, model):
    rows = [(None, None), (1, ""), (1, ""), (2, generate_text(0, 300_000)), (3, "x")]
    docs = with_extra_columns(create_docs_df(spark, rows), "selected", "slots")
    null, empty, duplicate, long, _ = (
        model.score(docs, 4).drop("doc_id", "text").collect()
    )
    assert null == empty == duplicate and 0 <= empty.tail_probability <= 1
    assert long.selected is True and long.slots == "extra"
    assert model.score(documents(spark, []), 4).count() == 0


@pytest.mark.parametrize(
    ("ratings", "expected"), [([], (None, 1, True)), ([(0, 2)], (2, 0, False))]
)
def test_fit_handles_fewer_than_two_grades(spark, ratings, expected):
    docs = documents(spark, ["some text"])
    model = QualityModel.fit(docs, spark.createDataFrame(ratings, RATINGS_SCHEMA))
    assert model.score(docs, min_grade=3).first()[2:] == expected


def test_held_out_accuracy_on_sample_corpus(spark, corpus_dir):
    scores = collect_by_id(quality_grades(spark, corpus_dir))
    assert len(scores) == len(read(corpus_dir, "documents"))
    pairs = [
        (scores[label["doc_id"]], label["quality"])
        for label in read(corpus_dir, "labels")
    ]
    assert (
        np.mean([row.selected == expected for row, expected in pairs if row.held_out])
        >= 0.98
    )
