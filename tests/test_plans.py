"""Physical plan properties that affect performance at scale."""

import re

import pytest
from pyspark.sql import functions as F

from courtcast.features.table import build_game_features
from courtcast.operators.joins import join_summary
from courtcast.plans import catalog
from courtcast.plans.inputs import Inputs
from tests.support import settings

# Make the sample tables behave like large ones: disable auto-broadcast and lower skew thresholds.
LARGE_TABLE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


@pytest.fixture
def plan_of(spark, capsys):
    def explain(df):
        capsys.readouterr()
        with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
            df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "name",
    ["training_set", "backtest_threshold_sweep", "odds_match_audit", "slate_report"],
)
def test_no_python_udf_cross_join_or_forced_broadcast(spark, sample_dir, plan_of, name):
    with settings(spark, LARGE_TABLE_SETTINGS):
        plan = plan_of(catalog()[name](spark, sample_dir))
    assert not re.search("Python|Pandas|Cartesian|Broadcast|SinglePartition", plan)


def test_scans_use_predicate_pushdown_and_column_pruning(spark, sample_dir, plan_of):
    plan = plan_of(catalog()["home_away_splits"](spark, sample_dir))
    assert "EqualTo(season_type,Regular Season)" in plan
    assert "fga" not in plan and "season_ratings" not in plan
    plan = plan_of(catalog()["slate_market"](spark, sample_dir))
    for predicate in (
        "EqualTo(game_date",
        "EqualTo(report_date",
        "GreaterThanOrEqual(fetched_at",
    ):
        assert predicate in plan


def test_snapshots_apply_date_filter_and_group_limit_before_windowing(
    spark, sample_dir, plan_of
):
    snapshots = catalog()["team_snapshots"](spark, sample_dir)
    (max_date,) = (
        spark.read.parquet(*snapshots.inputFiles()).agg(F.max("game_date")).first()
    )
    assert "2024-03-10" < max_date.isoformat() < "2024-03-15"
    plan = plan_of(snapshots)
    assert re.search(r"WindowGroupLimit .* 11, Partial", plan)


def test_game_features_use_one_shuffle_per_side(spark, sample_dir, plan_of):
    plan = plan_of(build_game_features(Inputs(spark, sample_dir).rated_games()))
    assert re.findall(r"Exchange hashpartitioning\((\w+)", plan) == [
        "team_id_away",
        "team_id_home",
    ]


def test_game_windows_partition_skewed_teams_by_slice(
    spark, sample_dir, thin_slices, plan_of
):
    plan = plan_of(catalog()["recent_form"](spark, sample_dir))
    shuffles = re.findall(r"Exchange hashpartitioning\((.*?)\)", plan)
    assert len(shuffles) == 2 and all("_slice" in keys for keys in shuffles)


def test_join_summary_uses_skew_join_for_hot_key(spark, plan_of):
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 1000)
    df = spark.range(0, 100_000, 1, 8).withColumn("key", key)
    with settings(spark, LARGE_TABLE_SETTINGS):
        joined = join_summary(df, df.groupBy("key").count(), ["key"])
        assert len(joined.collect()) == 100_000
    assert "skew=true" in plan_of(joined)


def test_top_bets_avoids_global_sort(spark, sample_dir, plan_of):
    plan = plan_of(catalog()["top_bets"](spark, sample_dir))
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan
