"""Test the models against brute-force fits on unaggregated gaps and on synthetic patterns."""

import math
import random
from collections import defaultdict
from fractions import Fraction
from itertools import accumulate, pairwise
from statistics import fmean, median_low, pstdev, pvariance

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.support import plain
from tests.support.build import make_log_record, table, make_votes
from tests.support.compare import (
    assert_rows_equal,
    read_input_records,
    collect_sorted_rows,
)
from votegaps.models import (
    anomalies,
    baseline,
    change_points,
    clusters,
    mixture,
    pace,
    templates,
)
from votegaps.queries import models, timeline
from votegaps.sources.inputs import read_input


@pytest.fixture
def series(data_dir):
    return plain.series_gaps(read_input_records(data_dir, "log_records"))


def make_votes_from_gaps(turno=2, **gaps_by_machine):
    times = {
        name: accumulate(gaps, initial=0) for name, gaps in gaps_by_machine.items()
    }
    return make_votes(turno=turno, **times)


def create_logs_df(spark, rows):
    return table(spark, "log_records", rows)


def group_gaps(series, key_func):
    groups = defaultdict(list)
    for series_key, gaps in series.items():
        groups[key_func(*series_key)] += [gap for *_, gap in gaps]
    return {group_key: gaps for group_key, gaps in groups.items() if gaps}


def test_clipped_baseline_matches_reference_sigma_clipping(spark, data_dir, series):
    def sigma_clip(gaps, iterations=0):
        mean = Fraction(sum(gaps), len(gaps))
        max_squared_deviation = 9 * pvariance(map(Fraction, gaps))
        inliers = [gap for gap in gaps if (gap - mean) ** 2 <= max_squared_deviation]
        if inliers != gaps:
            return sigma_clip(inliers, iterations + 1)
        return len(gaps), iterations, float(mean), pstdev(gaps), max(gaps)

    gaps_by_state_round = group_gaps(series, lambda uf, turno, _: (uf, turno))
    expected = [
        (*key, len(gaps), *sigma_clip(gaps))
        for key, gaps in gaps_by_state_round.items()
    ]
    assert_rows_equal(models.clipped_gap_baseline(spark, data_dir), expected)


@pytest.mark.parametrize(("equal_gaps", "kept"), [(9, 10), (10, 10)])
def test_clipping_keeps_gap_at_exactly_three_sigma(spark, equal_gaps, kept):
    logs_df = create_logs_df(spark, make_votes_from_gaps(a=[7] * equal_gaps + [40]))
    assert collect_sorted_rows(
        baseline.compute_clipped_gap_baseline(logs_df), "kept"
    ) == [(kept,)]


def test_mixture_matches_em_fit_on_unaggregated_gaps(spark, data_dir, series):
    expected = []
    for turno, gaps in group_gaps(series, lambda _, turno, __: turno).items():
        log_gaps = np.log([[gap] for gap in gaps if gap])
        weight = np.array([0.8, 0.2])
        mean = np.log([60, 600])
        sigma = np.array([0.5, 1])
        for _ in range(50):
            posterior = weight / sigma * np.exp(-(((log_gaps - mean) / sigma) ** 2) / 2)
            posterior /= posterior.sum(1, keepdims=True)
            weight = posterior.mean(0)
            mean = (posterior * log_gaps).sum(0) / posterior.sum(0)
            sigma = np.sqrt(
                (posterior * (log_gaps - mean) ** 2).sum(0) / posterior.sum(0)
            ).clip(0.05)
        expected += zip([turno] * 2, [1, 2], weight, np.exp(mean), sigma, strict=True)
    assert_rows_equal(models.gap_mixture(spark, data_dir), expected)


def test_mixture_requires_100_positive_gaps_and_handles_zero_variance(spark):
    rows = make_votes_from_gaps(turno=1, a=[30] * 99 + [0]) + make_votes_from_gaps(
        a=[30] * 100
    )
    mixture_df = mixture.fit_gap_mixture(create_logs_df(spark, rows)).drop("weight")
    assert_rows_equal(mixture_df, [(2, 1, 30.0, 0.05), (2, 2, 30.0, 0.05)])


def test_hour_effects_match_least_squares_with_machine_fixed_effects(
    spark, data_dir, series
):
    expected = []
    for turno in (1, 2):
        observations = [
            (machine, timestamp.hour, math.log(gap))
            for machine, (key, gaps) in enumerate(series.items())
            for _, timestamp, gap in gaps
            if key[1] == turno and 1 <= gap <= 300
        ]
        machine, hour, log_gap = map(np.array, zip(*observations, strict=True))
        hours, counts = np.unique(hour, return_counts=True)
        design = np.hstack(
            [hour[:, None] == hours, machine[:, None] == np.unique(machine)]
        )
        ridge_design = np.vstack([design, np.eye(len(hours), design.shape[1])])
        effects = np.linalg.lstsq(ridge_design, np.append(log_gap, hours * 0))[0][
            : len(hours)
        ]
        expected += zip(
            [turno] * len(hours), hours, counts, np.exp(effects), strict=True
        )
    assert_rows_equal(models.hour_effects(spark, data_dir), expected)


def reference_segments(series):
    def split_segment(gaps):
        prefix_sums = [0, *accumulate(gap for _, gap in gaps)]
        sum_squares = sum(gap * gap for _, gap in gaps)
        size = len(gaps)

        def cost(*bounds):
            terms = (
                Fraction((prefix_sums[b] - prefix_sums[a]) ** 2, b - a)
                for a, b in pairwise(bounds)
            )
            return sum_squares - sum(terms)

        best_split = min(
            range(20, size - 19), key=lambda i: cost(0, i, size), default=None
        )
        if best_split and cost(0, best_split, size) < Fraction(4, 5) * cost(0, size):
            return split_segment(gaps[:best_split]) + split_segment(gaps[best_split:])
        return [(gaps[0][0], size, prefix_sums[-1] / size)] if gaps else []

    for key, gaps in series.items():
        non_idle_gaps = [(vote_id, gap) for vote_id, _, gap in gaps if gap <= 300]
        for segment_number, segment in enumerate(split_segment(non_idle_gaps), 1):
            yield (*key, segment_number, *segment)


def test_change_points_match_exhaustive_split_search(spark, data_dir, series):
    assert_rows_equal(
        models.pace_change_points(spark, data_dir), reference_segments(series)
    )


def test_change_points_break_ties_and_split_between_same_second_votes(
    spark, as_if_large
):
    rng = random.Random(5)

    def make_piecewise_gaps():
        return [
            gap
            for _ in range(6)
            for gap in [rng.choice([0, 0, 9])] * rng.randint(1, 40)
        ]

    rows = make_votes_from_gaps(
        tie=[0] * 30 + [50] * 30 + [0] * 30,
        early=[200] * 12 + [0] * 60,
        late=[0] * 60 + [200] * 12,
        flat=[5] * 80,
        idle=[301] * 3,
        **{f"random{i}": make_piecewise_gaps() for i in range(60)},
    )
    segments_df = change_points.detect_pace_change_points(create_logs_df(spark, rows))
    assert_rows_equal(segments_df, reference_segments(plain.series_gaps(rows)))


def test_clusters_converge_with_inertia_near_best_random_restart(
    spark, data_dir, series
):
    rows = collect_sorted_rows(models.machine_clusters(spark, data_dir))
    eligible_series = {
        key: [gap for *_, gap in gaps]
        for key, gaps in series.items()
        if len(gaps) >= 20
    }
    assert [row[:4] for row in rows] == sorted(
        (*key, len(gaps)) for key, gaps in eligible_series.items()
    )
    bin_edges = [0, 11, 31, 61, 121, 301, 10**6]
    features = np.array(
        [np.histogram(eligible_series[row[:3]], bin_edges)[0] / row[3] for row in rows]
    )

    def compute_centroid_distances(labels):
        centroids = [features[labels == label].mean(0) for label in np.unique(labels)]
        return np.linalg.norm(features[:, None] - centroids, axis=2)

    def compute_kmeans_inertia(seed):
        initial_centroids = np.random.default_rng(seed).choice(
            features, 4, replace=False
        )
        distances = np.linalg.norm(features[:, None] - initial_centroids, axis=2)
        for _ in range(15):
            distances = compute_centroid_distances(distances.argmin(1))
        return (distances.min(1) ** 2).sum()

    labels, actual_distances = (np.array([row[i] for row in rows]) for i in (4, 5))
    assert set(labels) == {0, 1, 2, 3}
    assert actual_distances == pytest.approx(
        compute_centroid_distances(labels)[np.arange(len(rows)), labels]
    )
    assert (compute_centroid_distances(labels).argmin(1) == labels).mean() >= 0.98
    assert (actual_distances**2).sum() <= 1.1 * min(
        map(compute_kmeans_inertia, range(300))
    )


@pytest.mark.parametrize("distinct", [1, 3, 4, 6])
def test_no_empty_clusters_with_near_identical_features(spark, distinct):
    gaps = {f"m{i}": [5] * (400 + i % distinct) + [20] for i in range(12)}
    labels = collect_sorted_rows(
        clusters.cluster_machines(create_logs_df(spark, make_votes_from_gaps(**gaps))),
        "cluster",
    )
    assert set(labels) == {(label,) for label in range(min(distinct, 4))}


def test_held_out_error_is_close_to_in_sample_linear_fit(spark, sample_dir):
    series = plain.series_gaps(read_input_records(sample_dir, "log_records"))
    eligible_series = {key: gaps for key, gaps in series.items() if len(gaps) >= 20}
    medians = {
        key: median_low(gap for *_, gap in gaps)
        for key, gaps in eligible_series.items()
    }
    paired_keys = sorted(
        {(uf, name) for uf, turno, name in medians if (uf, 3 - turno, name) in medians}
    )
    first_round, second_round = (
        np.array([medians[uf, turno, name] for uf, name in paired_keys])
        for turno in (1, 2)
    )
    rows = collect_sorted_rows(models.second_round_pace_model(spark, sample_dir))
    assert [row[:3] for row in rows] == [
        (*key, gap) for key, gap in zip(paired_keys, second_round, strict=True)
    ]
    baseline_mae = np.abs(
        np.polyval(np.polyfit(first_round, second_round, 1), first_round) - second_round
    ).mean()
    assert (
        fmean(abs(actual - predicted) for *_, actual, predicted in rows)
        <= 1.15 * baseline_mae
    )


def predictions(spark, **paces):
    rows = [
        row
        for turno in (1, 2)
        for row in make_votes_from_gaps(
            turno,
            **{
                name: [round_gaps[turno - 1]] * 20 for name, round_gaps in paces.items()
            },
        )
    ]
    return dict(
        collect_sorted_rows(
            pace.predict_runoff_pace(create_logs_df(spark, rows)),
            "arquivo",
            "predicted_gap",
        )
    )


def test_machine_target_does_not_leak_into_own_prediction(spark):
    other_machines = {"b": (90, 47), "c": (61, 33), "d": (130, 71)}
    before, after = (
        predictions(spark, a=(80, runoff_gap), **other_machines)
        for runoff_gap in (40, 999)
    )
    assert before["a"] == after["a"] == pytest.approx(43, abs=1)
    assert before["b"] != after["b"]


def test_single_machine_prediction_falls_back_to_first_round_pace(spark):
    assert predictions(spark, a=(80, 40)) == {"a": 80.0}


def test_injected_anomalies_rank_first_with_reasons(spark):
    rng = random.Random(2)
    gaps = {f"normal{i}": rng.choices([50, 60, 60, 60, 70], k=40) for i in range(100)}
    gaps |= {"stuffed": [60] * 25 + [2] * 15, "stalled": [60] * 37 + [4_000] * 3}
    rows = make_votes_from_gaps(**gaps)
    rows += [
        make_log_record(10_000 + i, 500 - i, "normal7", tipo="ERRO", evento="X")
        for i in range(9)
    ]
    ranked = collect_sorted_rows(
        anomalies.rank_anomalies(create_logs_df(spark, rows)),
        "place",
        "arquivo",
        "reasons",
    )
    assert [rank for rank, *_ in ranked] == list(range(1, 103))
    reasons = {name: text for _, name, text in ranked[:3]}
    assert "15 votes in rapid runs (1 machine in 102)" in reasons["stuffed"]
    assert "3 long pauses" in reasons["stalled"]
    assert "time steps back 9 times" in reasons["normal7"]
    assert "warnings or errors" in reasons["normal7"]


def test_every_series_is_ranked_by_descending_score(spark, data_dir):
    ranked = collect_sorted_rows(models.machine_anomaly_ranking(spark, data_dir))
    series_keys = {
        (row["turno"], row["uf"], row["arquivo"])
        for row in read_input_records(data_dir, "log_records")
    }
    assert sorted((row[0], *row[2:4]) for row in ranked) == sorted(series_keys)
    assert all(a[4] >= b[4] >= 0 for a, b in pairwise(ranked) if a[0] == b[0])


def test_templates_detect_word_slots_without_merging_distinct_messages(spark):
    seals = [
        "azul do visor",
        "azul do fone",
        "azul do leitor",
        "verde do fone",
        "lilás do fone",
    ]
    expected = {
        f"Lacre {seal} conferido": "Lacre <*> do <*> conferido" for seal in seals
    }
    notices = ["aguarde", "fila única", "sala 2"]
    expected |= {f'Aviso "{notice}" exibido': "Aviso <*> exibido" for notice in notices}
    expected |= {"Versão 3.10 #": "Versão <*>.<*> #", "007": "<*>"}
    expected |= {
        f"Despejo: {'r1=20 ' * item_count}fim": "Despejo: <*> fim"
        for item_count in (3, 4, 30)
    }
    expected |= {'Senha "balcão 12" chamada': "Senha <*> chamada"}
    constant_messages = [
        "Diário aberto",
        "Diário fechado",
        "Ligada",
        "Pronta",
        "Parada",
        "",
    ]
    expected |= {message: message for message in constant_messages}
    logs_df = create_logs_df(
        spark, [make_log_record(i, 0, mensagem=text) for i, text in enumerate(expected)]
    )
    templated_df = templates.assign_templates(
        logs_df, templates.learn_templates(logs_df)
    )
    assert dict(collect_sorted_rows(templated_df, "mensagem", "template")) == expected


def assert_messages_round_trip(logs_df):
    templated_df = templates.assign_templates(
        logs_df, templates.learn_templates(logs_df)
    )
    assert collect_sorted_rows(
        templated_df, "uf", "turno", "id"
    ) == collect_sorted_rows(logs_df, "uf", "turno", "id")
    for message, template, values in collect_sorted_rows(
        templated_df, "mensagem", "template", "slot_values"
    ):
        parts = zip(template.split(templates.SLOT), [*values, ""], strict=True)
        assert "".join(literal + value for literal, value in parts) == message


def test_templates_and_slot_values_reconstruct_every_message(spark, data_dir):
    assert_messages_round_trip(read_input(spark, data_dir, "log_records"))


def test_random_text_round_trips_through_templates(spark):
    # The messages are synthetic random noise.
    rng = random.Random(3)
    tokens = ["a", "é", "0", "17", "r1 ", "r1 ", " ", " ", '"', "=", "\t"]
    messages = ["".join(rng.choices(tokens, k=rng.randrange(14))) for _ in range(2_000)]
    rows = [make_log_record(i, 0, mensagem=text) for i, text in enumerate(messages)]
    assert_messages_round_trip(create_logs_df(spark, rows))


def test_unseen_message_pattern_has_null_template(spark):
    logs_df = create_logs_df(
        spark,
        [
            make_log_record(1, 0, mensagem="Tecla 1"),
            make_log_record(2, 0, mensagem="Tela 1"),
        ],
    )
    templated_df = templates.assign_templates(
        logs_df, templates.learn_templates(logs_df.filter(col("id") == 1))
    )
    assert collect_sorted_rows(templated_df, "template", "slot_values") == [
        (None, None),
        ("Tecla <*>", ["1"]),
    ]


def test_active_machines_are_estimated_within_five_percent(spark, data_dir):
    groups = defaultdict(list)
    for row in read_input_records(data_dir, "log_records"):
        for uf in (row["uf"], "ALL") if row["voto_computado"] else ():
            for hour in (row["data_hora"].hour, -1):
                groups[uf, row["turno"], hour].append((row["uf"], row["arquivo"]))
    expected = [
        (*key, len(machines), pytest.approx(len(set(machines)), rel=0.05))
        for key, machines in sorted(groups.items())
    ]
    assert (
        collect_sorted_rows(timeline.approx_active_machines(spark, data_dir))
        == expected
    )
