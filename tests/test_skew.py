"""Skew-aware operators match the plain operators and distribute hot keys across tasks."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from haunts.operators import skew
from haunts.operators.offers import MAX_LOCATIONS_PER_PACK, materialize_packs
from haunts.operators.ordered import rank_within_groups, top_k, with_previous
from haunts.operators.profiles import normalize_preferences, count_visits
from haunts.operators.skew import (
    SizeStats,
    fanout_join,
    compute_group_sizes,
    join_aggregate,
    materialize_with_stats,
    measure_load,
)
from haunts.session import ROWS_PER_TASK_SETTING, SKEW_SPLITTING_SETTING, overriding
from haunts.sources.network import Network
from haunts.sources.scratch import materialize
from tests.support import assert_rows, count_jobs, get_physical_plan


@pytest.fixture(autouse=True)
def as_on_a_cluster(spark):
    """Disable broadcast joins, partition coalescing and forced skew splitting for small inputs."""
    overrides = {
        ROWS_PER_TASK_SETTING: 200,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
        SKEW_SPLITTING_SETTING: False,
    }
    with overriding(spark, overrides):
        yield


@pytest.fixture(scope="module")
def lopsided(spark):
    """Return 6,000 skewed rows, two thirds with key 0, with many duplicate and null values."""
    df = spark.range(6_000).selectExpr(
        "if(id % 3 > 0, 0, id % 500 + 1) AS key", "id", "nullif(id % 5, 4) AS value"
    )
    return materialize(df)


def get_largest_partition_share(df) -> float:
    """Return the fraction of rows in the largest partition, forcing evaluation of all columns."""
    counts = (
        df.select(F.spark_partition_id().alias("task"), "*")
        .toPandas()
        .task.value_counts()
    )
    return counts.max() / counts.sum()


def test_size_stats_skip_count_job_without_missing_hot_keys(spark, lopsided):
    df = lopsided.where("id < 900")
    materialized_df, id_stats, key_stats = materialize_with_stats(df, ["id", "key"])
    assert_rows(materialized_df, df.collect())
    assert id_stats.rows == key_stats.rows == 900 and key_stats.most >= 600
    assert (
        count_jobs(
            spark,
            lambda: measure_load(
                compute_group_sizes(materialized_df, ["id"]), id_stats
            ),
        )
        == 0
    )
    for stats in (key_stats, None):
        load = measure_load(compute_group_sizes(materialized_df, ["key"]), stats)
        assert load.rows == 900 and load.hot.collect() == [(0, 600)]


@pytest.mark.parametrize("nothing", ["false", "id < 0"])
def test_empty_tables_have_no_load(lopsided, nothing):
    sizes_df = compute_group_sizes(lopsided.where(nothing), ["key"])
    assert materialize_with_stats(sizes_df, ["key"], "rows")[1] == SizeStats(0, 0)
    assert measure_load(sizes_df).rows == 0


def test_fanout_join_splits_hot_key_across_partitions(lopsided):
    left_df = lopsided.where("id < 300").select("key", "id")
    right_df = left_df.withColumnRenamed("id", "other").union(
        left_df.selectExpr("NULL", "id")
    )
    joined_df = fanout_join(left_df, right_df, ["key"])
    assert_rows(joined_df, left_df.join(right_df, "key").collect())
    assert get_largest_partition_share(joined_df) < 0.25


def test_fanout_join_keeps_all_rows_when_hot_key_limit_is_exceeded(spark, monkeypatch):
    monkeypatch.setattr(skew, "MAX_HOT_KEYS", 1)
    left_df = spark.range(60).selectExpr("id % 3 AS key", "id")
    assert (
        fanout_join(left_df, left_df.withColumnRenamed("id", "other"), ["key"]).count()
        == 3 * 20 * 20
    )


def test_rank_within_groups_splits_skewed_group(lopsided):
    order_by = [F.desc_nulls_last("value"), "id"]
    ranked_df = rank_within_groups(lopsided, ["key"], order_by)
    expected_rank = F.row_number().over(Window.partitionBy("key").orderBy(*order_by))
    assert_rows(ranked_df, lopsided.withColumn("rank", expected_rank).collect())
    assert get_largest_partition_share(ranked_df) < 0.3


def test_top_k_applies_partial_limit_before_shuffle(lopsided):
    assert "row_number(), 3, Partial" in get_physical_plan(
        top_k(lopsided, ["key"], ["id"], 3)
    )


def test_with_previous_matches_lag_across_slice_boundaries(lopsided):
    expected_previous = F.lag(F.struct("id")).over(
        Window.partitionBy("key").orderBy("id")
    )
    expected = lopsided.withColumn("previous", expected_previous).collect()
    assert_rows(with_previous(lopsided, ["key"], ["id"]), expected)


def test_hot_user_locations_are_packed_across_multiple_tasks(lopsided):
    profiles_df = lopsided.toDF("user_id", "location_id", "pref")
    packs_df = materialize_packs(profiles_df, ["user_id"])
    assert_rows(
        packs_df.selectExpr("user_id", "inline(arrays_zip(location_ids, prefs))"),
        profiles_df.collect(),
    )
    pack_sizes = packs_df.select("_metadata.file_name", "entries").toPandas()
    assert pack_sizes.entries.max() <= MAX_LOCATIONS_PER_PACK
    assert (
        pack_sizes.groupby("file_name").entries.sum().max()
        < 0.3 * pack_sizes.entries.sum()
    )


@pytest.fixture
def early_splits(spark):
    small_thresholds = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    }
    with overriding(spark, small_thresholds):
        yield


@pytest.mark.usefixtures("early_splits")
def test_join_aggregate_lets_aqe_split_hot_key(lopsided):
    assert (
        get_largest_partition_share(
            join_aggregate(lopsided, compute_group_sizes(lopsided, ["key"]), "key")
        )
        < 0.3
    )


@pytest.mark.usefixtures("early_splits")
def test_network_enables_skew_splitting_unless_explicitly_disabled(spark, lopsided):
    def uses_skew_join() -> bool:
        joined_df = join_aggregate(
            lopsided, compute_group_sizes(lopsided, ["key"]), "key"
        )
        aggregated_df = joined_df.groupBy("key").agg(F.expr("sum(id / rows)"))
        aggregated_df.collect()
        return "skew=true" in get_physical_plan(aggregated_df)

    Network(spark, "unused")
    assert not uses_skew_join()
    spark.conf.unset(SKEW_SPLITTING_SETTING)
    assert not uses_skew_join()
    Network(spark, "unused")
    assert uses_skew_join()


def test_profiles_scan_checkins_once_with_column_pruning(spark, five_users):
    profiles_df = normalize_preferences(
        count_visits(Network(spark, five_users).checkins)
    )
    profiles_df.collect()
    final_plan = get_physical_plan(profiles_df).split("== Initial Plan ==")[0]
    assert final_plan.count("FileScan") == 1
    assert "ReadSchema: struct<user_id:bigint,location_id:bigint>" in final_plan
