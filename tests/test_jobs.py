"""End-to-end tests for CLI commands and the tables they write."""

import numpy as np
import pytest

from courtcast import cli
from courtcast.features.store import FeatureStore
from courtcast.jobs.history import open_history_table
from courtcast.jobs.prediction import predict
from tests.support import (
    assert_same_rows,
    run_sql,
    values,
)


def run_cli(command, **options):
    cli.main([command, *(f"--{name}={value}" for name, value in options.items())])


def test_cli_commands_persist_expected_tables(spark, odd_dir, tmp_path):
    history_path, features_path, games_path = (
        str(tmp_path / name) for name in ("history", "features", "games")
    )
    run_cli("upsert", data=odd_dir, table=history_path)
    run_cli("refresh", data=odd_dir, table=features_path, since="2024-03-01")
    run_cli(
        "stream",
        job="games",
        data=odd_dir,
        table=games_path,
        progress=tmp_path / "progress",
    )
    assert_same_rows(
        open_history_table(spark, history_path).read(),
        run_sql(odd_dir, "history_upsert"),
    )
    assert_same_rows(
        FeatureStore(spark, features_path).read(), run_sql(odd_dir, "feature_table")
    )
    assert_same_rows(
        spark.read.parquet(games_path), run_sql(odd_dir, "stream_pair_games")
    )


def test_queries_are_listed_and_run_by_name(spark, odd_dir, capsys):
    run_cli("list")
    assert "daily_slate: A day's games" in capsys.readouterr().out
    run_cli("query", name="daily_slate", data=odd_dir, day="2024-03-12")
    assert "Gulls" in capsys.readouterr().out
    with pytest.raises(SystemExit, match="no query"):
        run_cli("query", name="unheard_of", data=odd_dir)
    with pytest.raises(SystemExit, match="takes no --day"):
        run_cli("query", name="top_bets", data=odd_dir, day="2024-03-12")
