import random
from datetime import date, timedelta
from statistics import mean

import pytest
from pyspark.sql import functions as F

from courtcast.operators.slices import (
    MIN_SLICE_ROWS_SETTING,
    SLICE,
    find_slices,
    rows_per_slice,
)
from courtcast.operators.timeline import (
    RunningCount,
    Timeline,
    days_since_previous,
    previous,
    trailing_mean,
)
from courtcast.sources.scratch import materialize
from tests.support import settings

ORDER_COLUMNS = ["day", "id"]


@pytest.fixture(scope="module")
def records():
    """Generate records with a hot key, a hot null key, a skewed date and single-row keys."""
    rng = random.Random(1)
    return [
        {
            "id": row_id,
            "key": rng.choice(["hot", "hot", None, f"cold-{rng.randrange(60)}"]),
            "day": date(2021, 1, 1)
            + timedelta(days=rng.choice([9, rng.randrange(70)])),
            "value": rng.choice([None, *range(20)]),
            "weight": rng.randrange(4),
        }
        for row_id in range(700)
    ]


@pytest.fixture(scope="module")
def table(spark, records):
    schema = "id int, key string, day date, value int, weight int"
    return materialize(spark.createDataFrame(records, schema))


def brute_force_window_features(record, records):
    def sort_key(row):
        return row["day"], row["id"]

    partition = [row for row in records if row["key"] == record["key"]]
    preceding = sorted(
        (row for row in partition if sort_key(row) < sort_key(record)), key=sort_key
    )
    last_3, last_40 = (
        [p["value"] for p in preceding[-n:] if p["value"] is not None] for n in (3, 40)
    )
    recent = [
        row for row in [*preceding, record] if (record["day"] - row["day"]).days < 7
    ]
    return {
        "previous": preceding[-1]["value"] if preceding else None,
        "gap": (record["day"] - preceding[-1]["day"]).days if preceding else None,
        "mean3": mean(last_3) if last_3 else None,
        "mean40": mean(last_40) if len(last_40) >= 38 else None,
        "position": len(preceding) + 1,
        "recent": len(recent),
        "recent_weight": sum(row["weight"] for row in recent),
    }


@pytest.mark.parametrize("min_slice_rows", [5, 100, 1_000_000])
def test_measures_match_brute_force_for_any_slice_size(
    spark, table, records, min_slice_rows
):
    measures = {
        "previous": previous("value"),
        "gap": days_since_previous("day"),
        "mean3": trailing_mean("value", 3),
        "mean40": trailing_mean("value", 40, min_values=38),
        "position": RunningCount(),
        "recent": RunningCount(days=7),
        "recent_weight": RunningCount("weight", days=7),
    }
    with settings(spark, {MIN_SLICE_ROWS_SETTING: str(min_slice_rows)}):
        result_df = Timeline.of(table).measure(["key"], ORDER_COLUMNS, measures).rows
    assert result_df.columns == [*table.columns, *measures]
    for row, record in zip(result_df.orderBy("id").collect(), records, strict=True):
        actual = {name: row[name] for name in measures}
        assert actual == pytest.approx(brute_force_window_features(record, records))


def test_measures_can_be_chained_and_partition_key_is_optional(
    table, records, thin_slices
):
    timeline = (
        Timeline.of(table)
        .measure(["key"], ORDER_COLUMNS, {"previous": previous("id")})
        .measure([], ORDER_COLUMNS, {"position": RunningCount()})
    )
    expected = [
        record["id"] for record in sorted(records, key=lambda r: (r["day"], r["id"]))
    ]
    rows = timeline.rows.orderBy("position").collect()
    assert [(row.position, row.id) for row in rows] == list(
        enumerate(expected, start=1)
    )


def test_hot_key_on_single_date_is_sliced_evenly(spark):
    is_hot = F.col("id") % 3 == 0
    df = spark.range(90_000).select(
        "id",
        F.when(is_hot, -1).otherwise(F.col("id") % 1000).alias("key"),
        F.lit(1).alias("day"),
    )
    with settings(spark, {MIN_SLICE_ROWS_SETTING: "3000"}):
        slices = find_slices(df, 90_000, ["key"], ORDER_COLUMNS)
    sizes = slices.assign(df).groupBy("key", SLICE).count()
    assert sizes.agg(F.max("count")).first()[0] < 2 * 3000
    assert sizes.filter((F.col("key") != -1) & (F.col(SLICE) > 0)).isEmpty()


def test_no_slices_without_hot_key(spark):
    df = spark.range(20_000).withColumn("key", F.col("id") % 500)
    with settings(spark, {MIN_SLICE_ROWS_SETTING: "1000"}):
        assert find_slices(df, 20_000, ["key"], ["id"]) is None


def test_slice_count_does_not_grow_with_table_size(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "2000"}):
        assert 10**12 / rows_per_slice(spark, 10**12) == 8000
