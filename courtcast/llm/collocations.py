"""Mine collocations (phrases whose words tend to co-occur) for vocabularies and boilerplate lists.

A phrase's cohesion is its symmetric conditional probability at its weakest split (da Silva and
Lopes, 1999): its count squared divided by the product of the counts of the two parts. A phrase that
mostly occurs inside one of its left or right extensions is considered a fragment and filtered out.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtcast.llm.batches import shuffle_partitions
from courtcast.llm.phrase_counts import ShardingOptions, count_phrases
from courtcast.sources.scratch import WorkingTables

SCORE_SCALE = 1_000_000

_PHRASE_KEY = ["lang", "phrase"]
_MERGE_FAN_IN = 64


@dataclass(frozen=True)
class CollocationRules:
    """Thresholds for selecting collocations.

    Attributes:
        max_words: maximum number of words in a candidate; the minimum is two.
        min_count: minimum number of occurrences of a candidate in its language.
        fragment_percent: a candidate is dropped if a longer one that contains it, dropped or not,
            accounts for at least this percentage of its occurrences.
        top: maximum number of phrases returned per language.
    """

    max_words: int = 3
    min_count: int = 10
    fragment_percent: int = 50
    top: int = 2000

    def __post_init__(self):
        if self.max_words < 2 or self.min_count < 1 or self.top < 1:
            raise ValueError(
                "Phrases need two words or more; min_count and top must be positive"
            )


def mine_collocations(
    docs_df: DataFrame,
    rules: CollocationRules = CollocationRules(),
    sharding: ShardingOptions = ShardingOptions(),
) -> DataFrame:
    """Find the most cohesive phrases per language in rows of ``doc_id``, ``text`` and ``lang``.

    See ``count_phrases`` for the definition of a phrase and ``rank_collocations`` for the output
    schema. Null and empty texts are ignored, long texts are not truncated, a null ``lang`` becomes
    ``und`` and rows are not deduplicated. Other columns are ignored. A language without candidates
    produces no rows.
    """
    with WorkingTables(docs_df.sparkSession) as scratch:
        counts_df = scratch.store(
            count_phrases(docs_df, rules.max_words, rules.min_count, sharding)
        )
        return scratch.keep(scratch.store(rank_collocations(counts_df, rules)))


def rank_collocations(
    counts_df: DataFrame, rules: CollocationRules = CollocationRules()
) -> DataFrame:
    """Rank the candidates in the materialized output of ``count_phrases``.

    Returns ``lang``, a 1-based ``rank``, the ``phrase``, its count ``a``, the counts ``l`` and
    ``r`` of the parts at its weakest split, the language's word count ``n`` and the ``score``:
    exactly ``floor(1000000 * a * a / (l * r))``. If splits tie, the first is used. Phrases with
    equal scores are ordered by descending count, then by the phrase's bytes.
    """
    n_words = F.col("n_words")
    frequent_df = counts_df.filter(
        (F.col("count") >= rules.min_count) & (n_words <= rules.max_words)
    )
    candidates_df = frequent_df.filter(n_words > 1).withColumnRenamed("count", "a")
    joined_df = candidates_df.join(
        _max_extension_counts(candidates_df), _PHRASE_KEY, "left"
    )
    is_fragment = 100 * _widen_count(
        "extension"
    ) >= rules.fragment_percent * _widen_count("a")
    non_fragments_df = joined_df.filter(F.col("extension").isNull() | ~is_fragment)
    scored_df = _score_weakest_splits(
        non_fragments_df, frequent_df.filter(n_words.between(1, rules.max_words - 1))
    )
    totals_df = frequent_df.filter(n_words == 0).select(
        "lang", F.col("count").alias("n")
    )
    top_df = _top_k_per_language(scored_df, rules.top).join(totals_df, "lang")
    return top_df.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def _widen_count(name: str) -> Column:
    """Cast a count column to decimal so that multiplication does not overflow."""
    return F.col(name).cast("decimal(19, 0)")


def _first_words(n_words: Column) -> Column:
    return F.call_function("substring_index", F.col("phrase"), F.lit(" "), n_words)


def _last_words(n_words: Column) -> Column:
    return _first_words(-n_words)


def _max_extension_counts(candidates_df: DataFrame) -> DataFrame:
    """Return the count of each phrase's most frequent one-word extension, left or right.

    Longer extensions contain a one-word extension, so they cannot be more frequent.
    """
    subphrase_len = F.col("n_words") - 1
    subphrases = F.explode(
        F.array(_first_words(subphrase_len), _last_words(subphrase_len))
    ).alias("phrase")
    extensions_df = candidates_df.filter(subphrase_len > 1).select(
        "lang", subphrases, "a"
    )
    return extensions_df.groupBy(*_PHRASE_KEY).agg(F.max("a").alias("extension"))


def _score_weakest_splits(
    candidates_df: DataFrame, part_counts_df: DataFrame
) -> DataFrame:
    """Return each candidate with the ``score``, ``l`` and ``r`` of its lowest-scoring split."""
    split_pos = F.col("cut")
    both_parts = F.array(
        _first_words(split_pos), _last_words(F.col("n_words") - split_pos)
    )
    parts_df = candidates_df.withColumn(
        "cut", F.explode(F.sequence(F.lit(1), F.col("n_words") - 1))
    )
    parts_df = parts_df.select(
        *_PHRASE_KEY, "a", "cut", F.posexplode(both_parts).alias("side", "part")
    )

    def get_part_count(side: int) -> Column:
        return F.max(F.when(F.col("side") == side, F.col("count")))

    splits_df = _with_part_counts(parts_df, part_counts_df).groupBy(
        *_PHRASE_KEY, "a", "cut"
    )
    splits_df = splits_df.agg(
        get_part_count(0).alias("l"), get_part_count(1).alias("r")
    )
    score = F.call_function(
        "div",
        SCORE_SCALE * _widen_count("a") * _widen_count("a"),
        _widen_count("l") * _widen_count("r"),
    )
    weakest = F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("weakest")
    return (
        splits_df.groupBy(*_PHRASE_KEY, "a")
        .agg(weakest)
        .select(*_PHRASE_KEY, "a", "weakest.*")
    )


def _with_part_counts(parts_df: DataFrame, part_counts_df: DataFrame) -> DataFrame:
    """Add the ``count`` of each row's ``part`` using a salted join.

    A common word can be a hot key, so the join key is salted to avoid skew. Each count is looked up
    once per salt value that its part occurs with.
    """
    join_keys = ["lang", "part", "salt"]
    salted_df = parts_df.withColumn(
        "salt", F.pmod(F.xxhash64("phrase"), shuffle_partitions(parts_df))
    )
    lookup_df = part_counts_df.select("lang", F.col("phrase").alias("part"), "count")
    return salted_df.join(
        salted_df.select(*join_keys).distinct().join(lookup_df, join_keys[:2]),
        join_keys,
    )


def _top_k_per_language(scored_df: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` rows per language by ranking within progressively fewer hash buckets."""
    sort_order = F.desc("score"), F.desc("a"), "phrase"
    n_buckets = shuffle_partitions(scored_df)
    while True:
        window = Window.partitionBy(
            "lang", F.pmod(F.xxhash64("phrase"), n_buckets)
        ).orderBy(*sort_order)
        scored_df = scored_df.withColumn(
            "rank", F.row_number().over(window).cast("long")
        )
        scored_df = scored_df.filter(F.col("rank") <= k)
        if n_buckets == 1:
            return scored_df
        n_buckets = math.ceil(n_buckets / _MERGE_FAN_IN)
