"""Cache one day's live odds so that repeated predictions do not have to reread the feed."""

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from courtcast.market.live import polls_of_day
from courtcast.sources import schemas
from courtcast.sources.csv import overwrite_csv, read_csv
from courtcast.sources.outputs import has_output
from courtcast.sources.tables import Tables, empty_table

logger = logging.getLogger(__name__)

# Column names used for the fair probabilities in caches written by other tools.
_COLUMN_ALIASES = {
    "vegas_home_prob": "fair_home_prob",
    "vegas_away_prob": "fair_away_prob",
}


def cached_odds(
    tables: Tables, cache_path: str, day: date, refresh: bool = False
) -> DataFrame:
    """Return the usable polls for ``day`` from the CSV cache at ``cache_path``.

    The feed is read only if the cache is missing or ``refresh`` is set. The cache does not record
    its date and never expires, so use a separate path for each day. Extra columns such as spreads
    are ignored. Returns an empty DataFrame if neither the cache nor the feed exists.
    """
    schema = StructType.fromDDL(schemas.ODDS_CACHE)
    cache_exists = has_output(tables.spark, cache_path)
    if (refresh or not cache_exists) and tables.has("odds_events"):
        overwrite_csv(
            polls_of_day(tables.read("odds_events"), day).to(schema), cache_path
        )
    elif not cache_exists:
        logger.warning(
            "No odds feed and no cache at %s; all games stay unpriced", cache_path
        )
        return empty_table(tables.spark, schema)
    return read_csv(
        tables.spark,
        cache_path,
        schema,
        optional=["event_id"],
        synonyms=_COLUMN_ALIASES,
        row_id="source_pos",
    )
