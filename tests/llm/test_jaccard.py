"""Tests for the Jaccard similarity join and its connected components."""

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from noticemill.llm import arrays
from noticemill.llm.jaccard.index import SignatureIndex
from noticemill.llm.jaccard.join import (
    drop_near_duplicates,
    near_duplicate_components,
    find_similar_pairs,
)
from noticemill.llm.jaccard.signatures import prefix_signatures
from noticemill.llm.queries import near_duplicates
from noticemill.llm.statements import NEAR_DUPLICATES_SQL
from tests.llm.support import (
    EDGE_CASE_DOCS,
    assert_matches_reference_sql,
    assert_passed_through,
    add_colliding_columns,
    corpus,
    random_words,
    build_shingles,
    brute_force_similar_pairs,
)
from tests.support import sort_rows, sample_dir, to_sorted_tuples


def brute_force_clusters(docs, width=5, percent=80):
    shingle_sets = [build_shingles(text, width) for _, text in docs]
    clusters = [{i} for i in range(len(docs))]
    for left, right in brute_force_similar_pairs(shingle_sets, percent):
        merged = clusters[left] | clusters[right]
        for member in merged:
            clusters[member] = merged
    min_ids = [
        min({docs[i][0] for i in cluster} - {None}, default=None)
        for cluster in clusters
    ]
    return sort_rows(
        zip(
            [doc[0] for doc in docs],
            map(len, shingle_sets),
            min_ids,
            map(len, clusters),
        )
    )


def make_text_families(rng, families):
    """Generate text families by repeated edits, so many pairs are near the similarity threshold."""
    texts = []
    for _ in range(families):
        family = [random_words(rng, rng.choice([3, 8, 20, 66, 130]))]
        for _ in range(rng.choice([1, 5, 40])):
            words = list(rng.choice(family))
            pos = rng.choice([0, len(words), rng.randrange(len(words) + 1)])
            words[pos : pos + rng.randint(0, 3)] = random_words(rng, rng.randint(1, 3))
            family.append(words)
        texts += map(" ".join, family)
    rng.shuffle(texts)
    return list(enumerate(texts))


@settings(max_examples=400, deadline=None, database=None)
@given(st.integers(1, 300), st.integers(1, 100), st.integers(0, 2**32))
def test_sets_at_threshold_share_signature_with_sufficient_overlap_bound(
    overlap, percent, seed
):
    rng = np.random.default_rng(seed)
    union_size = overlap * 100 // percent
    shingles = arrays.mix64(np.arange(union_size, dtype=np.uint64) + np.uint64(seed))
    levels = rng.choice(rng.integers(1, 14, size=3), size=union_size)
    order = np.lexsort((shingles, levels)) if seed % 2 else rng.permutation(union_size)
    # Shingles unique to one set come first, which is the worst case for prefix filtering.
    exclusive, shared = np.split(order, [union_size - overlap])
    is_left = rng.random(len(exclusive)) < rng.random()
    index_sets = (
        np.concatenate([part, shared])
        for part in (exclusive[is_left], exclusive[~is_left])
    )
    left, right = (
        dict(zip(*prefix_signatures(shingles[s], levels[s], percent)))
        for s in index_sets
    )
    assert any(
        min(left[key], right[key]) >= overlap for key in left.keys() & right.keys()
    )


def test_common_shingles_are_indexed_only_in_combination():
    shingles = arrays.mix64(np.arange(1000, dtype=np.uint64))
    rare, common = (
        prefix_signatures(shingles, np.full(1000, level), 80)[0] for level in (1, 12)
    )
    assert len(rare) == 201 and np.isin(rare, shingles).all()
    assert 201 < len(common) < 2000 and not np.isin(common, shingles).any()


def test_components_match_brute_force(spark, at_any_size):
    docs = make_text_families(random.Random(10), families=20)
    assert to_sorted_tuples(
        near_duplicate_components(corpus(spark, docs))
    ) == brute_force_clusters(docs)


@pytest.mark.parametrize("tasks", [1, 4])
def test_clusters_near_duplicates_with_swapped_words_or_moved_lines(spark, tasks):
    rng, texts = random.Random(22), []
    for _ in range(5):
        words = random_words(rng, 200)
        texts.append(" ".join(words))
        words[50], words[120] = words[120], words[50]
        texts.append(" ".join(words))
        lines = [" ".join(random_words(rng, 30)) for _ in range(8)]
        texts.append("\n".join(lines))
        lines.insert(5, lines.pop(2))
        texts.append("\n".join(lines))
    docs = list(enumerate(texts))
    actual = to_sorted_tuples(
        near_duplicate_components(corpus(spark, docs).repartition(tasks, "doc_id"))
    )
    assert actual == brute_force_clusters(docs)
    assert {size for *_, size in actual} == {2}


@pytest.mark.parametrize("width, percent", [(5, 80), (1, 50)])
def test_all_pairs_match_brute_force(spark, width, percent):
    docs = [*make_text_families(random.Random(11), families=12), (900, None), (901, "")]
    sets = [build_shingles(text, width) for _, text in docs]
    canonical_ids = [
        docs[sets.index(s)][0] if s else doc[0] for doc, s in zip(docs, sets)
    ]
    expected = {
        (
            *sorted((canonical_ids[i], canonical_ids[j])),
            len(sets[i] & sets[j]) / len(sets[i] | sets[j]),
        )
        for i, j in brute_force_similar_pairs(sets, percent)
        if canonical_ids[i] != canonical_ids[j]
    }
    pairs_df, membership_df = find_similar_pairs(corpus(spark, docs), width, percent)
    assert to_sorted_tuples(pairs_df) == sort_rows(expected)
    assert to_sorted_tuples(membership_df) == sort_rows(
        zip([doc[0] for doc in docs], canonical_ids)
    )


@pytest.fixture
def compared(monkeypatch):
    """Record the number of set pairs intersected by each SignatureIndex.compare call."""
    counts = []
    original_compare = SignatureIndex.compare

    def counting_compare(index, candidates):
        results = original_compare(index, candidates)
        counts.append(results.rows.count())
        return results

    monkeypatch.setattr(SignatureIndex, "compare", counting_compare)
    return counts


def make_near_duplicates(rng, words, count):
    edits = zip(rng.choices(range(len(words)), k=count), random_words(rng, count))
    return [" ".join([*words[:pos], word, *words[pos + 1 :]]) for pos, word in edits]


def test_comparisons_are_linear_for_large_clusters_just_below_merge_threshold(
    spark, compared
):
    rng = random.Random(21)
    body = random_words(rng, 150)
    footer = random_words(rng, 45)
    texts = make_near_duplicates(rng, body, 600) + make_near_duplicates(
        rng, body + footer, 600
    )
    # Make the footer common, so prefix filtering cannot use it to separate the two clusters.
    texts += [" ".join(random_words(rng, 30) + footer) for _ in range(2000)]
    components_df = near_duplicate_components(corpus(spark, enumerate(texts))).filter(
        "component_size > 1"
    )
    assert Counter(row.component_id for row in components_df.collect()) == {
        0: 600,
        600: 600,
    }
    assert sum(compared) < 20 * 1200


def test_comparisons_are_linear_for_large_near_duplicate_cluster(spark, compared):
    rng = random.Random(12)
    original = random_words(rng, 150)
    texts = make_near_duplicates(rng, original, 1500)
    # This text has every signature of the large cluster but belongs to a different one.
    superset_text = " ".join(original + random_words(rng, 45))
    docs = list(enumerate([*texts, superset_text, superset_text + " more"]))
    rows = near_duplicate_components(corpus(spark, docs)).collect()
    assert Counter(row.component_id for row in rows) == {0: 1500, 1500: 2}
    assert sum(compared) < 12 * len(docs)


def test_handles_edge_cases_and_exact_threshold(spark):
    long_text = " ".join(random_words(random.Random(13), 100_000))
    docs = [
        *EDGE_CASE_DOCS,
        (1, long_text),
        (2, long_text[5000:]),
        (None, "ONE  id"),
        (3, "É"),
        (4, "é"),
    ]
    docs += [(5, "a b c d e f g h"), (6, "a b c d e f g h i"), (7, "b c d e f g h")]
    components_df = near_duplicate_components(
        add_colliding_columns(corpus(spark, docs))
    )
    assert to_sorted_tuples(components_df) == brute_force_clusters(docs)
    assert {(5, 4, 5, 2), (6, 5, 5, 2), (7, 3, 7, 1)} <= set(
        to_sorted_tuples(components_df)
    )


def test_deduplication_keeps_one_row_per_component(spark):
    docs = [*EDGE_CASE_DOCS, (None, "ONE id"), (1, "a row without an ID")]
    deduped_df = drop_near_duplicates(add_colliding_columns(corpus(spark, docs)))
    expected = set(docs) - {(None, "ONE id"), (None, "a row without an id")}
    assert to_sorted_tuples(deduped_df.select("doc_id", "text")) == sort_rows(expected)
    assert_passed_through(deduped_df)


@pytest.mark.parametrize("docs", [[], [(1, None), (2, " ")]])
def test_handles_empty_or_blank_input(spark, docs):
    assert to_sorted_tuples(
        near_duplicate_components(corpus(spark, docs))
    ) == brute_force_clusters(docs)


def test_query_matches_reference_sql(spark):
    data_dir = sample_dir("sf0.01")
    assert_matches_reference_sql(
        near_duplicates(spark, data_dir), data_dir, NEAR_DUPLICATES_SQL
    )
