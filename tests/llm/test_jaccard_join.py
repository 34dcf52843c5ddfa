import random
from collections import Counter
from itertools import combinations

import pytest

from tests.llm.corpora import (
    collect_row_counts,
    compute_component_ids,
    create_corpus_df,
    apply_random_edits,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
    split_words,
)
from tillwatch.llm.jaccard_join import JaccardJoin


def brute_force_clusters(rows, shingle_size, threshold_percent):
    shingle_sets = []
    for _, text in rows:
        words = split_words(text, lower=True)
        shingle_sets.append(
            {
                tuple(words[start : start + shingle_size])
                for start in range(max(len(words) - shingle_size + 1, bool(words)))
            }
        )
    edges = [
        (i, j)
        for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2)
        if (overlap := len(left & right))
        and 100 * overlap >= threshold_percent * (len(left) + len(right) - overlap)
    ]
    ids = [doc_id for doc_id, _ in rows]
    degrees = Counter(index for edge in edges for index in edge)
    component_ids = compute_component_ids(ids, edges)
    return Counter(
        (ids[index], len(shingle_sets[index]), component_ids[index], degrees[index])
        for index in range(len(rows))
    )


@pytest.fixture(scope="module")
def rows():
    """Return near-threshold pairs, an edit chain, large exact and near-duplicate clusters, and boilerplate-heavy texts."""
    rng = random.Random(0)
    texts = [prose(rng, rng.randint(3, 200)) for _ in range(90)]
    texts += [apply_random_edits(rng, text, rng.randint(0, 4)) for text in texts]
    chain = [prose(rng, 150)]
    frequent_text = prose(rng, 120)
    boilerplate = prose(rng, 100)
    for _ in range(25):
        chain.append(apply_random_edits(rng, chain[-1], 2))
    texts += (
        chain
        + [frequent_text] * 60
        + [
            apply_random_edits(rng, frequent_text, rng.randint(1, 3))
            for _ in range(150)
        ]
    )
    texts += [f"{prose(rng, rng.randint(1, 30))} {boilerplate}" for _ in range(60)]
    rng.shuffle(texts)
    return [*enumerate(texts), *make_edge_case_rows(), (None, frequent_text)]


@pytest.mark.parametrize(
    "join",
    [
        JaccardJoin(4, 85),
        JaccardJoin(5, 80, group_members=16, block_bytes=20_000),
        JaccardJoin(1, 100),
    ],
    ids=["default groups", "tiny groups and blocks", "equal word sets"],
)
def test_clusters_and_degrees_match_brute_force(spark, rows, join, many_partitions):
    clusters_df = join.classes(create_corpus_df(spark, rows)).drop("kept")
    assert collect_row_counts(clusters_df) == brute_force_clusters(
        rows, join.width, join.percent
    )


def test_filled_templates_cluster_directly_via_base_template_or_not_at_all(spark):
    def fill_template(template, num_fields, doc_id):
        return " ".join(
            [
                *(f"{template}{i}" for i in range(90)),
                *(f"{doc_id}.{i}" for i in range(num_fields)),
            ]
        )

    specs = (
        [("close", 2)] * 50
        + [("loose", 10)] * 50
        + [("bridged", 10)] * 50
        + [("bridged", 0)]
    )
    rows = [(doc_id, fill_template(*spec, doc_id)) for doc_id, spec in enumerate(specs)]
    expected = [(n, 0, 49) for n in range(50)] + [(n, n, 0) for n in range(50, 100)]
    expected += [(n, 100, 1) for n in range(100, 150)] + [(150, 100, 50)]
    clusters_df = JaccardJoin(1, 85).classes(create_corpus_df(spark, rows))
    assert collect_row_counts(
        clusters_df.select("doc_id", "component_id", "n_links")
    ) == Counter(expected)


def test_threshold_is_inclusive(spark):
    words = [f"w{i}" for i in range(60)]
    word_lists = [words[:20], words[:17], words[30:50], words[30:46]]
    clusters_df = JaccardJoin(1, 85).classes(
        create_corpus_df(spark, enumerate(map(" ".join, word_lists)))
    )
    assert collect_row_counts(clusters_df.select("doc_id", "component_id")) == Counter(
        [(0, 0), (1, 0), (2, 2), (3, 3)]
    )


def test_deduplicate_keeps_one_row_per_cluster_and_preserves_schema(spark):
    rows = [
        (5, "a b"),
        (3, "A  b"),
        (None, "a b"),
        (7, "c"),
        (7, "c"),
        (7, "d"),
        (None, "e"),
        (8, None),
        (9, None),
    ]
    docs = with_conflicting_columns(
        create_corpus_df(spark, rows), "kept", "component_id"
    )
    deduplicated_df = JaccardJoin().deduplicate(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert collect_row_counts(deduplicated_df.select("doc_id", "text")) == Counter(
        [rows[1], *rows[4:]]
    )


def test_handles_empty_input(spark):
    assert JaccardJoin().deduplicate(create_corpus_df(spark, [])).count() == 0
