"""Each streaming job is tested with multiple micro-batches, a restart and a replayed batch."""

import re
from functools import partial

import pytest

from courtcast.jobs.prediction import add_history_features, load_slate
from courtcast.models.forecasters import rating_forecast
from courtcast.plans.inputs import Inputs
from courtcast.serving.snapshots import team_snapshots
from courtcast.sources import keyed
from courtcast.sources.tables import Tables
from courtcast.streaming import injuries, logs, odds
from tests.made_up import SLATE_DAY
from tests.support import assert_same_rows, executed_plan, run_sql, write_parquet


def history_job(static):
    return partial(logs.ingest_history, ratings=static.read("season_ratings"))


def injury_job(static):
    return partial(injuries.latest_injury_scores, teams=static.read("teams"))


def signal_job(static):
    snapshots = team_snapshots(static.rated_games(), SLATE_DAY)
    slate = add_history_features(load_slate(static, SLATE_DAY), snapshots)
    return partial(
        odds.bet_signals, slate=slate, day=SLATE_DAY, forecaster=rating_forecast
    )


JOBS = {
    "stream_history_ingest": ("team_game_logs", history_job),
    "stream_pair_games": ("team_game_logs", lambda _: logs.pair_games),
    "stream_team_form": ("team_game_logs", lambda _: logs.team_form),
    "stream_latest_odds": ("odds_events", lambda _: odds.latest_odds),
    "stream_odds_windows": ("odds_events", lambda _: odds.odds_windows),
    "stream_bet_signals": ("odds_events", signal_job),
    "stream_injury_scores": ("injury_reports", injury_job),
}


def delete_last_commit(checkpoint_dir):
    """Delete the latest checkpoint commit to simulate a crash between batch write and commit."""
    last_batch_id = max(
        int(path.name) for path in (checkpoint_dir / "commits").glob("[0-9]*")
    )
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (checkpoint_dir / "commits" / name).unlink(missing_ok=True)


@pytest.mark.parametrize("name", JOBS)
def test_batching_and_restarts_do_not_change_result(
    spark, odd_tables, odd_dir, tmp_path, name
):
    table, make_job_factory = JOBS[name]
    job_factory = make_job_factory(Inputs(spark, odd_dir))
    checkpoint_dir = tmp_path / "progress"

    def write_parts_and_run(*parts):
        for part in parts:
            path = tmp_path / f"{table}.parquet" / f"{part}.parquet"
            write_parquet(path, table, odd_tables[table][part::3])
        stream_df = Tables(spark, str(tmp_path)).stream(table, files_per_batch=1)
        return job_factory(stream_df, path=str(tmp_path / "stored")).catch_up(
            str(checkpoint_dir)
        )

    write_parts_and_run(2, 0)
    delete_last_commit(checkpoint_dir)
    assert_same_rows(write_parts_and_run(1), run_sql(odd_dir, name))


def test_job_uses_rocksdb_state_store_without_changing_session_conf(
    spark, odd_dir, tmp_path
):
    conf_before = spark.conf.getAll
    job = odds.odds_windows(
        Tables(spark, odd_dir).stream("odds_events"), str(tmp_path / "stored")
    )
    query = job.start(str(tmp_path / "progress"), interval="1 second")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert "RocksDB" in (tmp_path / "progress" / "offsets" / "0").read_text()
    assert spark.conf.getAll == conf_before
    assert_same_rows(job.read(), run_sql(odd_dir, "stream_odds_windows"))


def test_ingestion_does_not_shuffle_digests(spark, odd_dir, tmp_path, monkeypatch):
    plans = []
    original_writer = keyed.draft_writer
    tables = Tables(spark, odd_dir)

    def spy_writer(df):
        plans.append(executed_plan(df))
        return original_writer(df)

    monkeypatch.setattr(keyed, "draft_writer", spy_writer)
    stream_df = tables.stream("team_game_logs")
    ratings = tables.read("season_ratings")
    job = logs.ingest_history(stream_df, ratings.union(ratings), str(tmp_path))
    result_df = job.catch_up(str(tmp_path / "progress"))
    assert_same_rows(result_df, run_sql(odd_dir, "stream_history_ingest"))
    assert plans and not re.search("Exchange.*digest", "".join(plans))
