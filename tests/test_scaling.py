"""Test the physical plan properties that determine whether jobs scale to large tables."""

import random
import re
from itertools import accumulate

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, input_file_name, least, lit, sequence

from tests.support import plain
from tests.support.build import (
    line,
    make_log_content,
    make_log_file,
    make_log_record,
    table,
    make_votes,
)
from tests.support.compare import collect_sorted_rows
from votegaps.election import OPENING_MESSAGE
from votegaps.functions.records import in_state_rounds
from votegaps.operators import joins, ordering, resends, sessions
from votegaps.operators.gaps import (
    find_dense_series,
    gap_histogram,
    compute_vote_gaps,
    aggregate_votes_by_hour,
    aggregate_votes_by_second,
)
from votegaps.operators.machines import rank_rapid_machines, vote_profiles
from votegaps.operators.parse import is_accepted_vote, validate_logs
from votegaps.operators.runs import run_threshold_sweep, vote_bursts
from votegaps.plans import refresh
from votegaps.plans.maintain import merge_logs
from votegaps.schemas import SERIES_KEY
from votegaps.sources import tables
from votegaps.sources.inputs import read_input


@pytest.fixture
def logs(spark, sample_dir):
    return read_input(spark, sample_dir, "log_records")


@pytest.fixture
def plan_of(capsys, settings):
    settings({"spark.sql.maxMetadataStringLength": "1000"})

    def explain(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def max_partition_size(df):
    return max(df.rdd.glom().map(len).collect())


@pytest.mark.parametrize(
    ("operator", "shuffles"),
    [
        (vote_bursts, 2),
        (vote_profiles, 2),
        (gap_histogram, 3),
        (run_threshold_sweep, 3),
    ],
)
def test_votes_are_preaggregated_and_windows_share_a_shuffle(
    logs, plan_of, operator, shuffles
):
    plan = plan_of(operator(logs))
    assert plan.count("Exchange") == shuffles
    assert "partial_count" in plan.rpartition("Exchange")[2]
    assert "SinglePartition" not in plan


def test_report_scan_prunes_partitions_and_columns_and_pushes_down_vote_filter(
    logs, warehouse, plan_of
):
    warehouse.logs.append(logs)
    plan = plan_of(
        gap_histogram(warehouse.logs.read().where(in_state_rounds([("SP", 2)])))
    )
    assert re.search(r"PartitionFilters: \[[^]]*turno#\d+ = 2[^]]*uf#\d+ = SP", plan)
    assert "EqualTo(voto_computado,true)" in plan
    assert (
        "struct<data_hora:timestamp_ntz,voto_computado:boolean,arquivo:string>" in plan
    )


def test_window_input_is_bounded_by_distinct_seconds_not_vote_count(spark):
    votes_df = table(spark, "log_records", make_votes(a=range(10))).withColumn(
        "id", explode(sequence(col("id") * 10**6, col("id") * 10**6 + 99_999))
    )
    assert (
        collect_sorted_rows(aggregate_votes_by_second(votes_df), "votos")
        == [(100_000,)] * 10
    )
    assert collect_sorted_rows(
        aggregate_votes_by_hour(votes_df), "votos", "seconds"
    ) == [(1_000_000, list(range(10)))]


def test_only_dense_series_are_run_candidates(spark):
    machines = {
        "across_the_hour": range(3_570, 3_640, 10),
        "stuck": [5] * 7,
        "too_few": range(6),
        "too_slow": [0, 10, 20, 30, 40, 50, 61],
        "in_pairs": [minute * 60 + second for minute in range(50) for second in (0, 1)],
    }
    dense_df = find_dense_series(
        table(spark, "log_records", make_votes(**machines)), max_gap=10, gaps=6
    )
    assert collect_sorted_rows(dense_df, "arquivo") == [
        ("across_the_hour",),
        ("stuck",),
    ]


@pytest.mark.parametrize(
    ("max_gap", "gaps"), [(10, 6), (10, 1), (700, 4), (2_000, 9), (9_000, 3)]
)
def test_dense_series_filter_has_no_false_negatives_across_hour_boundaries(
    spark, max_gap, gaps
):
    rng = random.Random(gaps)
    gap_choices = [0, 1, max_gap, max_gap, max_gap, max_gap + 1]
    machines = {
        f"m{n}": accumulate(
            [-rng.randrange(gaps * max_gap), *rng.choices(gap_choices, k=gaps)]
        )
        for n in range(600)
    }
    rows = make_votes(**machines)
    series = plain.series_gaps(rows)
    keys_with_runs = {
        key for key in series if plain.find_series_runs(series[key], max_gap, gaps - 1)
    }
    dense_df = find_dense_series(table(spark, "log_records", rows), max_gap, gaps)
    assert set() < keys_with_runs <= set(collect_sorted_rows(dense_df))


def test_gaps_read_source_table_directly_and_skewed_series_is_split(
    spark, logs, as_if_large
):
    assert set(compute_vote_gaps(logs).inputFiles()) == set(logs.inputFiles())
    other_machines = {f"m{n}": [0] for n in range(900)}
    skewed_df = table(
        spark, "log_records", make_votes(hot=[0] * 4_000, **other_machines)
    )
    blocks_df = ordering.with_blocks(skewed_df, SERIES_KEY, ("data_hora", "id"))
    assert max(
        collect_sorted_rows(
            blocks_df.groupBy(*SERIES_KEY, ordering.BLOCK).count(), "count"
        )
    ) < (1_000,)


def test_session_and_gap_partitions_scale_with_row_count(spark, settings, monkeypatch):
    settings({"spark.sql.shuffle.partitions": "1"})
    monkeypatch.setattr(ordering, "TASK_ROWS", 200)
    materialize = sessions.materialize
    max_partition_sizes = []

    def spy(df):
        max_partition_sizes.append(max_partition_size(df))
        return materialize(df)

    monkeypatch.setattr(sessions, "materialize", spy)
    opening_records = [
        make_log_record(-n, 10 * n, mensagem=OPENING_MESSAGE) for n in range(1_000)
    ]
    logs_df = table(
        spark, "log_records", opening_records + make_votes(a=range(3, 10_000, 10))
    )
    grouped_sessions = sessions.voter_sessions(logs_df).groupBy(
        "votos", "voting_seconds", "idle_seconds"
    )
    assert set(collect_sorted_rows(grouped_sessions.count())) == {
        (1, 3, None, 1),
        (1, 3, 7, 999),
    }
    gaps_df = compute_vote_gaps(logs_df)
    assert set(collect_sorted_rows(gaps_df.groupBy(gaps_df.columns[-1]).count())) == {
        (None, 1),
        (10, 999),
    }
    assert max(max_partition_sizes) < 500 and max_partition_size(gaps_df) < 700


@pytest.mark.parametrize("file_rows", [100, 4_000])
def test_copy_limits_rows_sorted_per_task_regardless_of_input_file_size(
    spark, warehouse, tmp_path, monkeypatch, file_rows
):
    monkeypatch.setattr(tables, "SORTED_ROWS", 200)
    logs_df = table(spark, "log_records", make_votes(a=range(4_000)))
    writer = logs_df.coalesce(1).write.option("maxRecordsPerFile", file_rows)
    writer.parquet(f"{tmp_path}/log_records.parquet")
    warehouse.logs.copy_from(read_input(spark, str(tmp_path), "log_records"))
    stored_df = warehouse.logs.read()
    assert collect_sorted_rows(stored_df) == collect_sorted_rows(logs_df)
    assert max(
        collect_sorted_rows(stored_df.groupBy(input_file_name()).count(), "count")
    ) <= (400,)
    assert spark.conf.get("spark.sql.files.minPartitionNum", None) is None


def test_range_partitions_scale_with_log_count(spark, settings):
    settings({"spark.sql.shuffle.partitions": "1"})
    assert (
        max_partition_size(ordering.range_partition(spark.range(10_000), ["id"]))
        < 2_000
    )


def test_merge_and_refresh_semi_join_to_affected_series_at_scale(
    spark, warehouse, as_if_large, monkeypatch, plan_of
):
    filtered_dfs = []

    def spy(df, *args):
        filtered_dfs.append(joins.join_lookup(df, *args))
        assert re.search("SortMergeJoin.*LeftSemi", plan_of(filtered_dfs[-1]))
        assert set(collect_sorted_rows(filtered_dfs[-1], "arquivo")) == {("a",)}
        return filtered_dfs[-1]

    for module in (resends, refresh):
        monkeypatch.setattr(module, "join_lookup", spy)
    warehouse.logs.append(table(spark, "log_records", make_votes(a=[0], b=[0, 5])))
    refresh.rebuild_histogram(warehouse.logs.read(), warehouse, ["AC"])
    merge_logs(
        table(
            spark,
            "log_files",
            [make_log_file(1, make_log_content(line(9)), arquivo="a")],
        ),
        warehouse,
    )
    refresh.refresh_histogram(warehouse.logs.read(), warehouse)
    assert len(filtered_dfs) == 2


def test_top_n_limit_is_applied_before_shuffle(logs, plan_of):
    assert re.search(
        r"WindowGroupLimit.*10, Partial", plan_of(rank_rapid_machines(logs))
    )


def test_lines_are_parsed_once_in_jvm_within_jit_method_size_limit(
    spark, sample_dir, plan_of
):
    validated_df = validate_logs(
        read_input(spark, sample_dir, "log_files"), keep_empty=True
    )
    plan = plan_of(validated_df.where(is_accepted_vote()))
    assert not re.search("Exchange|Python|Arrow|Pandas", plan)
    assert plan.count("regexp_extract_all") == plan.count("ISO-8859-1") == 1
    method_sizes = re.findall(
        r"maxMethodCodeSize:(\d+)", plan_of(validated_df, "codegen")
    )
    assert max(map(int, method_sizes)) < 8_000


def test_lookup_is_broadcast_only_within_row_limit(
    spark, settings, monkeypatch, plan_of
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 10)
    assert "Broadcast" in plan_of(
        joins.join_lookup(spark.range(99), spark.range(10), ["id"])
    )
    assert "Broadcast" not in plan_of(
        joins.join_lookup(spark.range(99), spark.range(11), ["id"])
    )


def test_skew_join_splits_hot_key_between_aggregations_on_join_key(
    spark, settings, plan_of
):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    skewed_df = spark.range(100_000, numPartitions=8).withColumn(
        "key", least("id", lit(1_000))
    )
    joined_df = joins.join_skewed(skewed_df, skewed_df.groupBy("key").count(), ["key"])
    result_df = joined_df.groupBy("key").agg(F.max("id"), F.max("count"))
    assert len(result_df.collect()) == 1_001
    assert "skew=true" in plan_of(result_df)


def test_blockwise_windows_match_native_window_functions(spark, as_if_large):
    df = spark.range(500).selectExpr(
        "hash(id) % 3 AS key", "id * 3 - 99 AS n", "hash(-id) AS v"
    )
    order_col = col("n")
    blockwise_results = {
        "lag(v) OVER (%s)": ordering.with_lag(df, ["key"], order_col, {"x": "v"}),
        "min(v) OVER (%s ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)": (
            ordering.with_preceding_min(df, ["key"], order_col, "v", "x")
        ),
        "rank() OVER (%s)": ordering.with_rank(df, ["key"], order_col, "x"),
        "row_number() OVER (%s)": ordering.with_row_number(df, ["key"], ["n"], "x"),
    }
    for window_expr, result_df in blockwise_results.items():
        expected_df = df.selectExpr("n", window_expr % "PARTITION BY key ORDER BY n")
        assert collect_sorted_rows(result_df, "n", "x") == collect_sorted_rows(
            expected_df
        )
