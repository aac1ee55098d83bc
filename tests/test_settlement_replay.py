"""Settling historical signals using the stored form features the model was trained on."""

from datetime import date
from unittest.mock import patch

from pyspark.sql import functions as F

from courtcast.features import form
from courtcast.jobs.prediction import settle_past_signals
from courtcast.plans.inputs import Inputs
from courtcast.plans.serving import settle_live_bets
from courtcast.serving import slate, snapshots
from tests.support import assert_same_rows, run_sql


def test_backfill_from_stored_form_sorts_only_recent_games(spark, odd_dir):
    inputs = Inputs(spark, odd_dir)
    stored_form = inputs.stored_form()
    scheduled = slate.announced_games(inputs.read("scoreboard")).drop("source_pos")
    backfilled = snapshots.backfill_features(scheduled, stored_form, is_stored=True)
    assert_same_rows(backfilled, run_sql(odd_dir, "slate_replay"))
    assert snapshots.backfill_features(
        scheduled.limit(0), stored_form, is_stored=True
    ).isEmpty()

    postponed = scheduled.withColumn("game_date", F.lit(date(2030, 1, 1)))
    with patch.object(
        snapshots, "last_per_key", wraps=snapshots.last_per_key
    ) as last_per_key:
        backfilled = snapshots.backfill_features(postponed, stored_form, is_stored=True)
    assert last_per_key.call_args.args[0].count() < stored_form.count() / 4
    assert_same_rows(
        backfilled, snapshots.backfill_features(postponed, stored_form), tolerance=0
    )
