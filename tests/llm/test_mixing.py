from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import with_extra_columns, documents, generate_text, read
from tillwise.llm.mixing import Mixture, Tempered, rake
from tillwise.llm.queries import source_mixture
from tillwise.llm.recipe import MIX_BUDGET, MIX_TARGETS
from tillwise.llm.stages import draw_mixture
from tillwise.llm.topics import with_topic

TARGETS = {
    "source": {"web": 0.4, "books": 0.35, "news": 0.25},
    "lang": {"en": 3, "de": 2},
    "topic": Tempered(0),
}
ROWS = np.array([0, 0, 1, 1])
COLUMNS = np.array([0, 1, 0, 1])


@pytest.fixture(scope="module")
def corpus(spark):
    """Create a corpus with 60% web documents and correlated dimensions."""
    return spark.range(0, 100_000, 1, 4).selectExpr(
        "id AS doc_id",
        "array('web', 'web', 'web', 'books', 'news')[int(id % 5)] AS source",
        "IF(id % 5 = 3 AND id % 2 = 0 OR id % 7 < 2, 'de', 'en') AS lang",
        "least(id % 11 DIV 3, 2) AS topic",
        "10 + id % 97 AS n_tokens",
    )


def test_raking_matches_marginals_and_preserves_odds_ratio():
    tokens = np.array([40.0, 10.0, 10.0, 10.0])
    weighted = tokens * rake(
        tokens, [(ROWS, np.array([6, 6])), (COLUMNS, np.array([6, 6]))], 1
    )
    assert weighted == pytest.approx([4, 2, 2, 4])


def test_raking_redistributes_shortfall_from_capped_cell():
    tokens = np.array([900.0, 30.0, 30.0, 2.0])
    weighted = tokens * rake(
        tokens, [(ROWS, np.array([20, 20])), (COLUMNS, np.array([20, 20]))], 1
    )
    assert weighted == pytest.approx([2, 18, 18, 2], rel=1e-6)


@pytest.mark.parametrize(("budget", "max_epochs"), [(0.4, 1), (1.5, 5)])
def test_sample_matches_target_shares(corpus, budget, max_epochs):
    mixture = Mixture.fit(corpus, TARGETS, budget, max_epochs=max_epochs)
    docs = mixture.draw(corpus).toPandas()
    sample = mixture.sample(corpus).toPandas()
    expected = TARGETS | {
        "lang": {"en": 0.6, "de": 0.4},
        "topic": dict.fromkeys(range(3), 1 / 3),
    }
    for dim, shares in expected.items():
        for value, share in shares.items():
            group = docs[docs[dim] == value]
            target_tokens = share * budget * docs.n_tokens.sum()
            assert (group.rate * group.n_tokens).sum() == pytest.approx(target_tokens)
            stddev = np.sqrt(
                (group.rate % 1 * (1 - group.rate % 1) * group.n_tokens**2).sum()
            )
            assert (
                abs(sample[sample[dim] == value].n_tokens.sum() - target_tokens)
                < 4 * stddev
            )
    assert (sample.epoch.max() > 1) == (max_epochs > 1)


def test_sample_depends_on_seed_but_not_partitioning(corpus):
    mixture = Mixture.fit(corpus, TARGETS, 0.1)

    def sample_ids(df, seed):
        return set(mixture.sample(df, seed).select("doc_id").collect())

    assert (
        sample_ids(corpus, 1)
        == sample_ids(corpus.repartition(5), 1)
        != sample_ids(corpus, 2)
    )


def test_documents_with_null_ids_are_sampled_independently(spark):
    df = spark.range(0, 4000, 1, 2).selectExpr(
        "bigint(NULL) AS doc_id",
        "concat('text ', id) AS text",
        "'en' AS lang",
        "'web' AS source",
    )
    assert draw_mixture(spark, df, "").count() == pytest.approx(
        4000 * MIX_BUDGET, rel=0.1
    )


def test_handles_edge_cases_and_infeasible_targets(spark):
    schema = "doc_id long, source string, n_tokens long"
    rows = [(1, "web", 45)] * 2 + [
        (None, None, 10),
        (3, "spam", 100),
        (4, "bare", None),
    ]
    df = with_extra_columns(
        spark.createDataFrame([*rows, (5, "web", -7)], schema), "rate", "key0"
    )
    targets = {"source": {"web": 1, None: 1, "bare": 1, "absent": 1}}
    mixture = Mixture.fit(df, targets, budget=0.45)
    assert [row.rate for row in mixture.draw(df).collect()] == [0.5, 0.5, 1, 0, 0, 0.5]
    assert {row.value: row[2:] for row in mixture.report(spark).collect()} == {
        "web": (90, 45, 45),
        None: (10, 45, 10),
        "spam": (100, 0, 0),
        "bare": (0, 0, 0),
    }
    empty_mixture = Mixture.fit(df.limit(0), targets, 0.5)
    assert empty_mixture.sample(df).count() == empty_mixture.report(spark).count() == 0


def test_assigns_topics_and_counts_words(spark):
    texts = [
        None,
        "",
        "The COURT, the law and a price",
        "price of the law",
        generate_text(0, 200_000),
    ]
    actual = with_topic(documents(spark, texts)).select("topic", "n_words").collect()
    assert actual == [("general", 0)] * 2 + [
        ("law", 7),
        ("commerce", 4),
        ("general", 200_000),
    ]


def test_sample_corpus_is_calibrated_in_every_dimension(spark, corpus_dir):
    rows = source_mixture(spark, corpus_dir).collect()
    assert len(rows) == len(read(corpus_dir, "documents"))
    for dim, target in MIX_TARGETS.items():
        available, expected = Counter(), Counter()
        for row in rows:
            available[row[dim]] += row.n_words
            expected[row[dim]] += row.n_words * row.probability
        scale = (
            MIX_BUDGET
            * available.total()
            / sum(n**target.power for n in available.values())
        )
        assert expected == pytest.approx(
            {k: scale * n**target.power for k, n in available.items()}
        )
