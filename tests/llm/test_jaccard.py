import random
import re
from collections import Counter
from itertools import combinations

import pytest

from tests.builders import make_df
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    BLANK_TEXTS,
    documents,
    with_conflicting_columns,
    words,
)
from trailmark.llm import jaccard
from trailmark.llm.jaccard import (
    SimilarityConfig,
    drop_near_duplicates,
    count_similar_documents,
    near_duplicates,
    find_similar_pairs,
)
from trailmark.llm.shingle_sets import build_shingle_tables

INTERNAL_COLUMN_NAMES = [
    "key",
    "_key",
    "row",
    "digest",
    "group",
    "shingles",
    "n_shingles",
    "stays",
]


def reference_shingles(text: str | None, width: int) -> frozenset:
    tokens = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return frozenset(
        tuple(tokens[i : i + width])
        for i in range(max(len(tokens) - width + 1, 1))
        if tokens
    )


def expected_similar_pairs(
    shingle_sets: dict[int, frozenset], percent: int
) -> list[tuple]:
    all_pairs = [
        (
            a,
            b,
            len(shingle_sets[a] & shingle_sets[b]),
            len(shingle_sets[a] | shingle_sets[b]),
        )
        for a, b in combinations(sorted(shingle_sets), 2)
    ]
    return [
        pair for pair in all_pairs if pair[2] and 100 * pair[2] >= percent * pair[3]
    ]


def make_near_duplicate_texts() -> list[str | None]:
    """Generate chains of near duplicates, templated pages, texts at the similarity threshold and edge cases."""
    rng, texts = random.Random(0), []
    for length in (8, 30, 60, 60, 120, 400):
        variants = [words(rng, length)]
        for _ in range(30):
            variant = list(rng.choice(variants[-3:]))
            position = rng.randrange(length)
            variant[position : position + rng.randrange(2)] = words(
                rng, rng.randrange(2)
            )
            variants.append(variant)
        texts += variants
    template = words(rng, 70)
    unique_words = [f"w{i}" for i in range(105)]
    texts += [template + words(rng, rng.randrange(25)) for _ in range(50)] + [
        words(rng, 50) for _ in range(30)
    ]
    texts += [
        unique_words[:83],
        unique_words[:84],
        unique_words[:104],
        unique_words[:105],
        unique_words[1:9],
        unique_words[1:8],
    ]
    texts = [" ".join(text) for text in texts] + [
        *BLANK_TEXTS,
        None,
        "A b",
        "a\tB",
        "a b c",
        "É",
        "é",
        "x " * 9,
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "rule",
    [SimilarityConfig(group_members=3), SimilarityConfig(shingle_words=2, percent=55)],
)
def test_similarity_join_matches_brute_force(spark, rule):
    texts = make_near_duplicate_texts()
    shingle_sets = [reference_shingles(text, rule.shingle_words) for text in texts]
    representative_ids = [
        shingle_sets.index(shingles) if shingles else doc_id
        for doc_id, shingles in enumerate(shingle_sets)
    ]
    pairs, members = find_similar_pairs(documents(spark, texts), rule)
    assert_same_rows(
        pairs,
        expected_similar_pairs(
            {doc_id: shingle_sets[doc_id] for doc_id in representative_ids},
            rule.percent,
        ),
    )
    assert_same_rows(
        members,
        zip(range(len(shingle_sets)), map(len, shingle_sets), representative_ids),
    )


def test_counts_similar_documents_per_row_with_duplicate_texts_and_ids(spark):
    texts = make_near_duplicate_texts()
    texts += texts[:40]
    shingle_sets = [reference_shingles(text, 5) for text in texts]
    degrees = Counter(
        node
        for pair in expected_similar_pairs(dict(enumerate(shingle_sets)), 80)
        for node in pair[:2]
    )
    doc_ids = [i // 2 or None for i in range(len(texts))]
    counts_df = count_similar_documents(
        with_conflicting_columns(
            make_df(spark, DOCUMENT_SCHEMA, zip(doc_ids, texts)), INTERNAL_COLUMN_NAMES
        )
    )
    assert_same_rows(
        counts_df,
        [
            (doc_ids[i], len(shingles), degrees[i])
            for i, shingles in enumerate(shingle_sets)
        ],
    )


def test_connected_components_match_brute_force_with_small_tasks(cramped):
    texts = make_near_duplicate_texts()
    shingle_sets = [reference_shingles(text, 5) for text in texts]
    components = list(range(len(texts)))
    for a, b, _, _ in expected_similar_pairs(dict(enumerate(shingle_sets)), 80):
        min_id, max_id = sorted((components[a], components[b]))
        components = [
            min_id if component == max_id else component for component in components
        ]
    result = near_duplicates(
        with_conflicting_columns(documents(cramped, texts), INTERNAL_COLUMN_NAMES),
        SimilarityConfig(group_members=2),
    )
    assert_same_rows(
        result, zip(range(len(shingle_sets)), map(len, shingle_sets), components)
    )


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    rng = random.Random(1)
    long_text = " ".join(words(rng, 100_000))
    other_text = " ".join(words(rng, 40_000))
    expected_rows = [
        (1, long_text),
        (2, long_text[:300_000] + other_text),
        (3, "repeated row"),
        (5, None),
        (6, None),
        (None, "a"),
        (9, "b"),
    ]
    duplicate_rows = [
        (4, long_text + " more"),
        (3, "repeated row"),
        (7, "Repeated Row"),
        (5, None),
        (None, "b"),
    ]
    result = drop_near_duplicates(
        with_conflicting_columns(
            make_df(spark, DOCUMENT_SCHEMA, duplicate_rows + expected_rows),
            INTERNAL_COLUMN_NAMES,
        )
    )
    assert_same_rows(
        result,
        with_conflicting_columns(
            make_df(spark, DOCUMENT_SCHEMA, expected_rows), INTERNAL_COLUMN_NAMES
        ),
    )


def test_large_near_duplicate_cluster_compares_few_group_pairs(spark, monkeypatch):
    rng = random.Random(2)
    call_counts = []
    original_links = jaccard._links

    def links_spy(groups, pairs, rule):
        call_counts.append((groups.count(), pairs.count()))
        return original_links(groups, pairs, rule)

    monkeypatch.setattr(jaccard, "_links", links_spy)
    base_text = " ".join(words(rng, 100))
    docs = documents(spark, [f"{base_text} copy {i} of many" for i in range(2000)])
    assert_same_rows(
        near_duplicates(docs, SimilarityConfig(group_members=8))
        .select("component_id")
        .distinct(),
        [(0,)],
    )
    assert (
        call_counts[0][0] > 200
        and sum(num_pairs for _, num_pairs in call_counts) < 2 * call_counts[0][0]
    )


def test_large_cluster_just_below_threshold_compares_few_group_pairs(
    spark, monkeypatch
):
    rng = random.Random(4)
    call_counts = []
    original_links = jaccard._links

    def links_spy(groups, pairs, rule):
        call_counts.append((groups.count(), pairs.count()))
        return original_links(groups, pairs, rule)

    monkeypatch.setattr(jaccard, "_links", links_spy)
    # Two pages built from this template are similar if their suffixes total at most 24 words.
    template = words(rng, 100)
    suffix_lengths = [8, 16, 17, 20] * 150
    texts = [
        " ".join(template + [f"w{doc_id}x{i}" for i in range(length)])
        for doc_id, length in enumerate(suffix_lengths)
    ]
    result = near_duplicates(
        documents(spark, texts), SimilarityConfig(group_members=4)
    ).drop("n_shingles")
    assert_same_rows(
        result,
        [
            (doc_id, 0 if length <= 16 else doc_id)
            for doc_id, length in enumerate(suffix_lengths)
        ],
    )
    assert (
        call_counts[0][0] > 100
        and sum(num_pairs for _, num_pairs in call_counts) < 4 * call_counts[0][0]
    )


def test_documents_sharing_only_a_passage_are_pruned_before_join(spark):
    rng = random.Random(3)
    passage = words(rng, 30)
    texts = [" ".join(passage + words(rng, 600)) for _ in range(40)]
    rows_df, candidates_df = build_shingle_tables(
        documents(spark, [*texts, texts[0], texts[1] + " again"]), 5, 80
    )
    assert rows_df.count() == 42 and candidates_df.count() == 2


def test_empty_table_has_no_components(spark):
    assert near_duplicates(documents(spark, [])).isEmpty()
