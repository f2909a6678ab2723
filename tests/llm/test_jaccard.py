import random
from fractions import Fraction
from itertools import combinations

import pytest

from tests.llm.corpus import (
    collect_by_id,
    with_extra_columns,
    documents,
    find_component_roots,
    generate_text,
    read,
    create_docs_df,
)
from tillwise.llm.components import EDGES_SCHEMA, connected_components
from tillwise.llm.jaccard import JaccardJoin, Similarity, drop_near_duplicates
from tillwise.llm.queries import near_duplicate_classes


def shingles(text: str | None, width: int) -> frozenset:
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - width + 1, bool(words)))
    return frozenset(b" ".join(words[start : start + width]) for start in starts)


def brute_force_edges(
    shingle_sets: dict[int, frozenset], threshold: Fraction
) -> dict[tuple[int, int], float]:
    edges = {}
    for (left_id, left_set), (right_id, right_set) in combinations(
        sorted(shingle_sets.items()), 2
    ):
        if overlap := len(left_set & right_set):
            union = len(left_set) + len(right_set) - overlap
            if overlap >= threshold * union:
                edges[left_id, right_id] = overlap / union
    return edges


def assert_components(
    actual: dict, shingle_sets: dict[int, frozenset], edges: dict
) -> None:
    roots = find_component_roots(shingle_sets, edges)
    expected = {
        doc_id: (len(members), roots[doc_id])
        for doc_id, members in shingle_sets.items()
    }
    assert {
        key: (row.n_shingles, row.component_id) for key, row in actual.items()
    } == expected


def generate_mutated_texts(seed: int) -> list[str]:
    """Repeatedly mutate small-vocabulary texts to create chains, ties and frequent shingles."""
    rng = random.Random(seed)
    texts = [rng.choices("abcdefg", k=rng.randint(1, 45)) for _ in range(12)]
    for _ in range(400):
        words = list(rng.choice(texts))
        start = rng.randrange(len(words) + 1)
        words[start : start + rng.randint(0, 2)] = rng.choices(
            "abcdefg", k=rng.randint(0, 2)
        )
        texts.append(words)
    return [" ".join(words) for words in texts]


def test_sample_corpus_matches_brute_force(spark, corpus_dir):
    shingle_sets = {
        doc["doc_id"]: shingles(doc["text"], 5) for doc in read(corpus_dir, "documents")
    }
    edges = brute_force_edges(shingle_sets, Fraction(4, 5))
    assert min(edges.values()) < 1
    assert_components(
        collect_by_id(near_duplicate_classes(spark, corpus_dir)), shingle_sets, edges
    )


@pytest.mark.parametrize(("threshold", "width"), [("0.8", 2), ("0.55", 3)])
def test_components_and_edges_match_brute_force(spark, threshold, width):
    texts = generate_mutated_texts(width)
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in enumerate(texts)}
    edges = brute_force_edges(shingle_sets, Fraction(threshold))
    assert float(threshold) in edges.values()

    similarity = Similarity(float(threshold), width)
    join = JaccardJoin(documents(spark, texts), similarity, block_shingles=12_000)
    actual = collect_by_id(join.classes())
    assert_components(actual, shingle_sets, edges)
    representatives = {row.representative_id for row in actual.values()}
    expected = [
        (*pair, value)
        for pair, value in edges.items()
        if representatives.issuperset(pair)
    ]
    assert sorted(join.links().collect()) == expected


def test_deduplication_handles_edge_cases(spark):
    long_text = generate_text(1, 150_000)
    rows = [
        (1, None),
        (2, ""),
        (3, " \t\n"),
        (4, "Two WORDS"),
        (5, "two\x0bwords "),
        (6, "É"),
    ]
    rows += [
        (7, "é"),
        (8, long_text),
        (9, f"{long_text} more"),
        (None, "two words"),
        (4, "another text"),
    ]
    rows += [(10, "repeated row")] * 3
    df = with_extra_columns(
        create_docs_df(spark, rows), "key", "size", "node", "component_id"
    )
    deduped_df = drop_near_duplicates(df)
    assert deduped_df.columns == df.columns
    assert sorted(row.doc_id for row in deduped_df.collect()) == [
        1,
        2,
        3,
        4,
        4,
        6,
        7,
        8,
        10,
    ]


def test_handles_empty_input(spark):
    assert JaccardJoin(documents(spark, [])).classes().count() == 0


def test_connected_components_resolves_long_chains_across_tasks(spark):
    nodes = random.Random(0).sample(range(1000), 120)
    edges = [(a, b) for i, (a, b) in enumerate(zip(nodes, nodes[1:])) if i % 50 != 49]
    edges_df = spark.createDataFrame(
        [*edges, *edges[:5], (nodes[0], nodes[0])], EDGES_SCHEMA
    )
    actual = dict(connected_components(edges_df, links_per_task=25).collect())
    assert actual == {
        n: root for n, root in find_component_roots(nodes, edges).items() if n != root
    }
