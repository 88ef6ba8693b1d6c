import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    ascii_lower,
    collect_by_doc_id,
    create_docs_df,
    replace_random_words,
    generate_text,
    split_words,
)
from votegaps.llm import jaccard_join, queries
from votegaps.llm.divide_skip import InvertedIndex
from votegaps.llm.jaccard_join import (
    drop_near_duplicates,
    near_duplicates,
    similar_pairs,
)


def shingles(text, width=5):
    words = split_words(ascii_lower(text))
    starts = range(max(len(words) - width + 1, min(len(words), 1)))
    return frozenset(tuple(words[start : start + width]) for start in starts)


def reference_similar_pairs(shingle_sets, threshold):
    postings = defaultdict(list)
    for doc_id, doc_shingles in sorted(shingle_sets.items()):
        for shingle in doc_shingles:
            postings[shingle].append(doc_id)
    overlaps = Counter(
        pair for ids in postings.values() for pair in combinations(ids, 2)
    )
    sizes = {
        (a, b): (n, len(shingle_sets[a]) + len(shingle_sets[b]) - n)
        for (a, b), n in overlaps.items()
    }
    min_similarity = Fraction(str(threshold))
    return {
        pair: size for pair, size in sizes.items() if Fraction(*size) >= min_similarity
    }


def reference_components(shingle_sets, threshold=0.75):
    labels = {doc_id: doc_id for doc_id in shingle_sets}
    edges = reference_similar_pairs(shingle_sets, threshold)
    while any(labels[a] != labels[b] for a, b in edges):
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def test_components_match_all_pairs_reference(spark, corpus_dir, corpus):
    shingle_sets = {doc_id: shingles(text) for doc_id, text in corpus.items()}
    labels = reference_components(shingle_sets)
    sizes = Counter(labels.values())
    result = queries.jaccard_join(spark, corpus_dir)
    assert collect_by_doc_id(
        result, "n_shingles", "component_id", "component_size"
    ) == {
        doc_id: (len(doc_shingles), labels[doc_id], sizes[labels[doc_id]])
        for doc_id, doc_shingles in shingle_sets.items()
    }


@pytest.mark.parametrize("threshold", [0.6, 0.75])
def test_finds_all_similar_pairs_when_all_shingles_are_frequent(
    spark, as_if_huge, threshold
):
    rng = random.Random(threshold)
    texts = [
        " ".join(rng.sample("abcdefghijklmnop", rng.randint(1, 11))) for _ in range(250)
    ]
    shingle_sets = {doc_id: shingles(text, 1) for doc_id, text in enumerate(texts)}
    docs = create_docs_df(spark, enumerate(texts))
    labels = collect_by_doc_id(near_duplicates(docs, threshold, 1), "component_id")
    assert labels == reference_components(shingle_sets, threshold)

    edges, members = similar_pairs(docs, threshold, 1)
    distinct_sets = {
        set_id: shingle_sets[doc_id]
        for doc_id, set_id in collect_by_doc_id(members, "set_id").items()
    }
    actual = [
        ((row.low, row.high), (row.overlap, row.union)) for row in edges.collect()
    ]
    assert sorted(actual) == sorted(
        reference_similar_pairs(distinct_sets, threshold).items()
    )


def test_similarity_threshold_is_inclusive(spark):
    texts = ["a b c d e f g h", "A b c d e f g", "a b c d e f"]
    texts += ["p q r s t u v w x", "p q r s t u v"]
    labels = collect_by_doc_id(
        near_duplicates(create_docs_df(spark, enumerate(texts))), "component_id"
    )
    assert labels == {0: 0, 1: 0, 2: 2, 3: 3, 4: 4}


def test_large_near_duplicate_cluster_needs_about_one_search_per_document(
    spark, monkeypatch
):
    search_counts = []
    original_search = jaccard_join._search

    def search_spy(sets, visits, *args):
        search_counts.append(visits.count())
        return original_search(sets, visits, *args)

    monkeypatch.setattr(jaccard_join, "_search", search_spy)
    base_text = generate_text("story", 200)
    docs = create_docs_df(
        spark, [(n, replace_random_words(base_text, n, 2)) for n in range(3_000)]
    )
    assert set(collect_by_doc_id(near_duplicates(docs), "component_id").values()) == {0}
    assert sum(search_counts) <= 4_000


def test_keeps_one_row_per_near_duplicate_group(spark):
    base_text = generate_text("story", 100)
    rows = [
        (None, base_text),
        (8, replace_random_words(base_text, 1, 1)),
        (7, replace_random_words(base_text, 2, 1)),
        (7, generate_text(1, 30)),
    ]
    rows += [(1, None), (2, ""), (3, "twice"), (3, "twice"), (None, "alone")]
    deduplicated = Counter(
        map(tuple, drop_near_duplicates(create_docs_df(spark, rows)).collect())
    )
    assert deduplicated == Counter(set(rows[2:]))


SETS = st.sets(st.integers(0, 11), min_size=1)
THRESHOLDS = st.fractions(Fraction(1, 10), 1, max_denominator=10)


@settings(max_examples=300, deadline=None)
@given(st.lists(SETS, min_size=1, max_size=30), SETS, THRESHOLDS)
def test_divide_skip_matches_brute_force(indexed_sets, query, threshold):
    index = InvertedIndex(
        [np.array(sorted(indexed_set)) for indexed_set in indexed_sets]
    )
    matches = index.similar(
        np.array(sorted(query)), threshold, lambda set_id: set_id % 5 != 3
    )
    assert list(matches) == [
        (set_id, len(indexed_set & query))
        for set_id, indexed_set in enumerate(indexed_sets)
        if set_id % 5 != 3
        and len(indexed_set & query) >= threshold * len(indexed_set | query)
    ]
