"""Queries on historical and live odds."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtcast.defaults import SLATE_DAY
from courtcast.history.games import FIXTURE_COLUMNS, GAME_KEY, GAME_ORDER
from courtcast.jobs.odds import archive_feed, decode_archive, merge_landed_odds
from courtcast.market import historical, live, responses
from courtcast.market.cache import cached_odds
from courtcast.models import validation
from courtcast.models.dataset import ROW_IDS
from courtcast.operators import metrics
from courtcast.operators.latest import last_per_key
from courtcast.operators.ranking import top_rows
from courtcast.plans.inputs import Inputs
from courtcast.sources.scratch import create_scratch_output_path


def merge_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join games with their historical home moneyline and market-implied home-win probability."""
    inputs = Inputs(spark, data_dir)
    return merge_landed_odds(inputs.games().select(*FIXTURE_COLUMNS), inputs).select(
        *ROW_IDS,
        "game_date",
        "home_team_name",
        "away_team_name",
        "moneyline_home",
        "market_prob"
    )


def fair_closing_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate games to their latest ingested logs and join the last valid quote, de-vigged."""
    inputs = Inputs(spark, data_dir)
    tables = map(inputs.read, ("historical_odds", "teams", "team_aliases"))
    games = last_per_key(inputs.games().select(*FIXTURE_COLUMNS), ["game_id"], GAME_KEY)
    joined_df = historical.merge_odds(games, *tables, devig=True, dedup=True)
    return joined_df.select(
        *ROW_IDS, "game_date", F.col("market_prob").alias("fair_home_prob")
    )


def odds_match_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report why each historical odds row does or does not match a game."""
    inputs = Inputs(spark, data_dir)
    tables = map(inputs.read, ("historical_odds", "teams", "team_aliases"))
    return historical.audit_matches(inputs.games(), *tables)


def odds_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of games matched to a home moneyline, per season and overall."""
    inputs = Inputs(spark, data_dir)
    return historical.coverage(inputs.with_odds(inputs.games()))


def market_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact summary statistics of the market home-win probability over all priced games."""
    return historical.market_summary(Inputs(spark, data_dir).priced_games())


def fair_market_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert both moneylines of each historical quote to implied and de-vigged probabilities."""
    return historical.fair_odds(Inputs(spark, data_dir).read("historical_odds"))


def earliest_priced_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten earliest priced games to spot-check the odds join."""
    columns = [*ROW_IDS, "game_date", "team_id_home", "team_id_away", "market_prob"]
    games = Inputs(spark, data_dir).priced_games().select(*columns)
    return top_rows(games, [*GAME_ORDER, "odds_id"], 10, "row_no")


def market_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate market probabilities per league and season as a benchmark for the models."""
    games = Inputs(spark, data_dir).priced_games()
    group_columns = ["league_id", "season"]
    metrics_df = metrics.forecast_metrics(games, "market_prob", by=group_columns)
    return metrics_df.select(*group_columns, "games", "accuracy", "log_loss", "roc_auc")


def market_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare observed home-win rates with market probabilities in ten calibration bins."""
    games = Inputs(spark, data_dir).priced_games()
    return metrics.calibration_bands(games, "market_prob", by=["data_split"])


def approx_market_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the market's ROC AUC to within 0.002, per season and overall."""
    season_groups = F.explode(F.array("season", F.lit(historical.ALL_SEASONS)))
    games = Inputs(spark, data_dir).priced_games().withColumn("season", season_groups)
    estimates = metrics.approximate_auc(games, "market_prob", by=["season"])
    return estimates.withColumnRenamed("wins", "home_wins")


def market_fold_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate market probabilities per walk-forward fold as a benchmark for model validation."""
    return validation.fold_metrics(
        Inputs(spark, data_dir).priced_folds(), "market_prob"
    )


def market_fold_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the variation in market metrics across the walk-forward folds."""
    return validation.summarize_fold_metrics(market_fold_metrics(spark, data_dir))


def live_odds_cache(
    spark: SparkSession, data_dir: str, day: date = SLATE_DAY
) -> DataFrame:
    """Load a day's live moneylines and fair probabilities through a new CSV cache."""
    return cached_odds(Inputs(spark, data_dir), create_scratch_output_path(spark), day)


def decode_odds_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse archived raw responses into per-bookmaker prices, quarantining malformed responses."""
    return decode_archive(
        Inputs(spark, data_dir).read("odds_responses"),
        create_scratch_output_path(spark),
    )


def rejected_odds_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return archived responses that cannot be decoded, with their rejection reasons."""
    decoded_df = responses.decode_responses(
        Inputs(spark, data_dir).read("odds_responses")
    )
    return responses.rejected_responses(decoded_df)


def bookmaker_consensus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each game's closing consensus probability and best prices across all bookmakers."""
    return live.closing_consensus(Inputs(spark, data_dir).read("odds_events"))


def line_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the movement in each game's fair home probability from the first poll to tip-off."""
    return live.line_movement(Inputs(spark, data_dir).read("odds_events"))


def archive_feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive each scheduled game's latest moneylines, spread and total from the live feed."""
    return archive_feed(Inputs(spark, data_dir), create_scratch_output_path(spark))
