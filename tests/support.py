"""Helpers for building small test inputs and comparing results."""

import io
from contextlib import contextmanager, redirect_stdout
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from courtcast.history.games import load_games
from courtcast.plans import sql
from courtcast.sources import schemas


def parse_utc_timestamp(text):
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def make_log_row(log_id, game_id, team_id, matchup, pts, **changes):
    box_score = dict(
        fgm=40, fga=80, fg3m=10, ftm=10, fta=20, oreb=10, reb=40, ast=20, tov=12
    )
    return {
        "log_id": log_id,
        "game_id": game_id,
        "league_id": 1,
        "season": "2020-21",
        "season_type": "Regular Season",
        "game_date": "2021-01-01",
        "team_id": team_id,
        "team_name": f"Team {team_id}",
        "matchup": matchup,
        "pts": pts,
        "fetched_at": parse_utc_timestamp("2021-06-01"),
        **box_score,
        **changes,
    }


def make_game_rows(game_id, day, home, away, pts_home=100, pts_away=90, **changes):
    """Return the home and away log rows for one game."""
    return [
        make_log_row(
            2 * game_id, game_id, home, "H vs. A", pts_home, game_date=day, **changes
        ),
        make_log_row(
            2 * game_id + 1, game_id, away, "A @ H", pts_away, game_date=day, **changes
        ),
    ]


def create_games_df(spark, *games):
    """Build a games DataFrame from ``make_game_rows`` argument tuples or lists of log rows."""
    rows = [
        row
        for game in games
        for row in (game if isinstance(game, list) else make_game_rows(*game))
    ]
    return load_games(spark.createDataFrame(rows, schemas.HISTORY))


def make_bookmaker(*outcomes, market="h2h"):
    """Build a bookmaker record with a single market from (name, price) outcomes."""
    outcome_records = [{"name": name, "price": price} for name, price in outcomes]
    return {"key": "book", "markets": [{"key": market, "outcomes": outcome_records}]}


def create_raw_df(spark, table, rows):
    return spark.createDataFrame(rows, schemas.RAW_TABLES[table])


def write_parquet(path, table, rows):
    path.parent.mkdir(parents=True, exist_ok=True)
    schema = to_arrow_schema(StructType.fromDDL(schemas.RAW_TABLES[table]))
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_tables(folder, **tables):
    for table, rows in tables.items():
        write_parquet(folder / f"{table}.parquet", table, rows)
    return str(folder)


def inject_failure(df):
    """Return a DataFrame that raises on evaluation, simulating an interrupted job."""
    return df.withColumn("id", F.raise_error("stopped").cast("int"))


def executed_plan(df):
    """Run a query and return its final physical plan after adaptive query execution."""
    df.collect()
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue().partition("== Initial Plan ==")[0]


def run_sql(data_dir, query_name):
    """Run the library's reference SQL for a query in DuckDB and return an Arrow table."""
    with duckdb.connect() as connection:
        for table in schemas.RAW_TABLES:
            connection.read_parquet(
                str(Path(data_dir) / f"{table}.parquet")
            ).create_view(table)
        return connection.sql(sql.build_statement(query_name)).to_arrow_table()


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert equal columns, types and rows, ignoring row order. Accepts DataFrames or Arrow tables."""
    actual = _normalize_for_comparison(actual)
    expected = _normalize_for_comparison(expected)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        if pa.types.is_floating(actual[name].type):
            assert actual[name].is_null().equals(expected[name].is_null()), name
            np.testing.assert_allclose(
                actual[name], expected[name], 0, tolerance, err_msg=name
            )
        else:
            assert actual[name].to_pylist() == expected[name].to_pylist(), name


def values(df, *columns, by="game_id"):
    """Collect one column as a list, or several as a list of tuples, sorted on ``by``."""
    rows = [tuple(row) for row in df.orderBy(by).select(*columns).collect()]
    return rows if len(columns) > 1 else [value for (value,) in rows]


def pairwise_auc(labels, scores):
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    score_diffs = scores[labels == 1][:, None] - scores[labels == 0]
    return (np.sign(score_diffs).mean() + 1) / 2


def log_loss(labels, scores):
    true_class_probs = np.where(np.asarray(labels) == 1, scores, 1 - np.asarray(scores))
    return -np.log(np.clip(true_class_probs, 1e-15, 1 - 1e-15)).mean()


@contextmanager
def settings(spark, changes):
    original_conf = {name: spark.conf.get(name, None) for name in changes}
    for name, value in changes.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _normalize_for_comparison(data):
    table = data if isinstance(data, pa.Table) else data.toArrow()
    utc_type = pa.timestamp("us", "UTC")
    columns = [
        c.cast(utc_type) if pa.types.is_timestamp(c.type) else c for c in table.columns
    ]
    table = pa.table(columns, names=table.column_names)
    sort_columns = sorted(
        table.column_names, key=lambda n: pa.types.is_floating(table[n].type)
    )
    return table.sort_by([(name, "ascending") for name in sort_columns])
