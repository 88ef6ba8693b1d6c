"""Test gap sequence similarity and connected components against brute-force results."""

import random
from itertools import accumulate, combinations, pairwise

import pytest

from tests.support.build import table, make_votes
from tests.support.compare import assert_rows_equal
from votegaps.operators import joins, rhythms
from votegaps.operators.components import connected_components
from votegaps.session import create_local_dataframe


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_similarity_join_matches_brute_force(
    spark, as_if_large, monkeypatch, threshold
):
    monkeypatch.setattr(joins, "PAIRING_ROWS", 4)
    rng = random.Random(4)
    base_gaps = rng.choices(range(1, 40), k=70)

    def sample_gaps():
        return [0] * rng.choice([0, 4, 5, 30]) + base_gaps[
            rng.randrange(25) : rng.randint(40, 70)
        ]

    gaps = {f"m{i:02}": sample_gaps() for i in range(60)}
    gaps |= {f"same{i}": base_gaps[:44] for i in range(10)} | {
        "half": base_gaps[:24],
        "few": base_gaps[:23],
    }
    shingles = {
        name: {tuple(sequence[i : i + 5]) for i in range(len(sequence) - 4)}
        for name, sequence in gaps.items()
    }
    pairs = combinations(sorted(name for name in gaps if len(shingles[name]) >= 20), 2)
    scored_pairs = [
        (a, b, len(shingles[a] & shingles[b]) / len(shingles[a] | shingles[b]))
        for a, b in pairs
    ]
    assert ("half", "same0", 0.5) in scored_pairs

    rows = make_votes(
        **{
            name: accumulate(sequence, initial=len(name))
            for name, sequence in gaps.items()
        }
    )
    rows += make_votes(turno=1, same0=accumulate(gaps["same0"], initial=0))
    result_df = rhythms.find_similar_rhythms(
        table(spark, "log_records", rows), threshold
    )
    expected = [pair for pair in scored_pairs if pair[2] >= threshold]
    assert_rows_equal(
        result_df.select("arquivo_a", "arquivo_b", "similarity"), expected
    )


def test_path_star_and_random_graphs_each_form_one_component(spark):
    rng = random.Random(6)
    nodes = rng.sample(range(10_000), 400)
    path, sorted_path, star, random_graph = (
        nodes[start : start + 100] for start in range(0, 400, 100)
    )
    edges = [*pairwise(path), *pairwise(sorted(sorted_path)), *pairwise(random_graph)]
    edges += [(max(star), node) for node in star if node != max(star)]
    edges += [rng.sample(random_graph, 2) for _ in range(200)]
    edges_df = create_local_dataframe(
        spark, [(max(edge), min(edge)) for edge in edges], "high int, low int"
    )
    expected = [
        (node, min(group))
        for group in (path, sorted_path, star, random_graph)
        for node in group
    ]
    assert_rows_equal(connected_components(edges_df), expected)
