"""Cost and numerical exactness of operations that run on every row of a large table."""

import math
import re

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from courtcast.operators.timeline import RunningCount, Timeline, trailing_mean
from tests.support import executed_plan


def test_only_floating_point_sums_use_sliding_frame(spark):
    df = spark.range(30).selectExpr(
        "id", "id % 2 AS key", "int(id) AS pts", "id / 7 AS efg"
    )
    means = {
        "mean_pts": trailing_mean("pts", 10, 10),
        "mean_efg": trailing_mean("efg", 10, 10),
    }
    plan = executed_plan(Timeline.of(df).measure(["key"], ["id"], means).rows)
    sliding_aggs = re.findall(
        r"(\w+)\((\w+)#\d+\) windowspec\w+\([^(]*\(RowFrame, -10, -1\)", plan
    )
    assert sliding_aggs == [("sum", "efg")]


@pytest.mark.parametrize(
    "kind, values",
    [
        ("int", [2**31 - 1, 2**31 - 1, -(2**31), 7]),
        ("bigint", [2**61] * 4),
        ("double", [1e300, 0.1, math.nan, 0.2, 0.3, 0.7, math.inf]),
    ],
)
def test_trailing_mean_matches_sliding_frame_exactly(spark, kind, values):
    rows = list(enumerate([None, *values, None, None, None] * 3))
    df = spark.createDataFrame(rows, f"id int, value {kind}")
    window = Window.orderBy("id").rowsBetween(-3, -1)
    total = F.sum("value").over(window)
    count = F.count("value").over(window)
    actual = [
        trailing_mean("value", 3, min_values).over(Window.orderBy("id"))
        for min_values in range(4)
    ]
    expected = [F.when(count >= min_values, total / count) for min_values in range(4)]
    for row in df.select(F.array(*actual), F.array(*expected)).collect():
        assert repr(row[0]) == repr(row[1])


def test_rolling_count_can_overwrite_its_weight_column(spark):
    df = spark.range(1, 5).selectExpr("date_from_unix_date(id) AS day", "id AS games")
    result_df = (
        Timeline.of(df)
        .measure([], ["day"], {"games": RunningCount("games", days=2)})
        .rows
    )
    assert result_df.columns == ["day", "games"]
    assert [row.games for row in result_df.orderBy("day").collect()] == [1, 3, 5, 7]
