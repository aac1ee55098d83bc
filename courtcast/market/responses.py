"""Parse archived raw JSON responses from the odds feed."""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtcast.functions.dates import parse_instant
from courtcast.sources import schemas

_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}
# Matches an object or array under any key other than the feed's three array fields.
_UNEXPECTED_CONTAINER = r'"(?=\s*+:\s*+[\[{])(?<!"bookmakers"|"markets"|"outcomes")'


def decode_responses(responses: DataFrame) -> DataFrame:
    """Add ``events``: the parsed payload, or null unless it is a single valid array of events."""
    # With a top-level array schema, Spark would coerce a single object to an array, ignore trailing
    # text and keep partially parsed rows. Inside a wrapper object, all of these mark the record as
    # corrupt. The payload is placed between two random sentinel keys that it cannot forge, so
    # trailing text either adds a third key or separates the sentinels.
    sentinels = [uuid.uuid4().hex for _ in range(2)]
    prefix = f'{{"body":{{"{sentinels[0]}":'
    suffix = f',"{sentinels[1]}":null}}}}'
    wrapped = F.concat(F.lit(prefix), "payload", F.lit(suffix))
    schema = f"body map<string, array<{schemas.FEED_EVENT}>>, broken string"
    decoded = responses.select(
        "*", F.inline(F.array(F.from_json(wrapped, schema, _STRICT_JSON)))
    )
    is_single_value = F.map_keys("body") == F.lit(sentinels)
    is_valid = (
        F.col("broken").isNull() & is_single_value & ~_has_container_in_text_field()
    )
    events = F.when(is_valid, F.col("body")[sentinels[0]])
    return decoded.withColumn("events", events).drop("body", "broken")


def rejected_responses(decoded: DataFrame) -> DataFrame:
    """Return unparseable responses with a reason: ``missing``, ``not_an_array``, ``malformed``."""
    reason = (
        F.when(F.col("payload").isNull(), "missing")
        .when(~F.col("payload").rlike(r"\A\s*\["), "not_an_array")
        .otherwise("malformed")
    )
    rejected = decoded.filter(F.col("events").isNull())
    return rejected.select(
        "response_id", "fetched_at", reason.alias("reason"), "payload"
    )


def flat_prices(decoded: DataFrame) -> DataFrame:
    """Flatten to one row per outcome, with its 1-based position in each of the four arrays."""
    exploded = decoded
    for array_col, level in [
        ("events", "event"),
        ("event.bookmakers", "book"),
        ("book.markets", "market"),
        ("market.outcomes", "outcome"),
    ]:
        exploded = exploded.select(
            "*", F.posexplode(array_col).alias(f"{level}_index", level)
        )
    return exploded.filter(F.col("outcome").isNotNull()).select(
        "response_id",
        *(
            (F.col(f"{level}_index") + 1).alias(f"{level}_pos")
            for level in ("event", "book", "market", "outcome")
        ),
        F.col("event.id").alias("event_id"),
        parse_instant(F.col("event.commence_time")).alias("commence_time"),
        "event.home_team",
        "event.away_team",
        F.col("book.key").alias("bookmaker"),
        F.col("market.key").alias("market"),
        F.col("outcome.name").alias("outcome_name"),
        "outcome.price",
        "outcome.point",
    )


def _has_container_in_text_field() -> Column:
    """Check for an object or array in a string field, which Spark would coerce to JSON text.

    Only the rare payloads that match the unexpected-container pattern are parsed a second time.
    """
    variant_schema = f"array<{schemas.FEED_EVENT.replace('string', 'variant')}>"
    known_fields = F.to_json(F.from_json("payload", variant_schema))
    needs_reparse = F.col("payload").rlike(_UNEXPECTED_CONTAINER)
    return needs_reparse & known_fields.rlike(r"(?<!\\)" + _UNEXPECTED_CONTAINER)
