"""Sample a corpus to match target token shares by source, language and topic."""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtcast.llm import raking, topics
from courtcast.llm.batches import split_batches, select_texts
from courtcast.llm.joins import broadcast_if_small
from courtcast.llm.tokenizer import SharedTokenizer
from courtcast.sources.scratch import WorkingTables

# Listed in raking order. When targets conflict, the last dimension takes precedence.
DIMENSIONS = ("topic", "lang", "source")


@dataclass(frozen=True)
class MixTargets:
    """Target data mixture.

    Sampling is without replacement. A value with too few tokens for its target share is included
    in full, and the shortfall is redistributed to the other values of its dimension.

    Attributes:
        weights: relative weight of each value, for any of ``source``, ``lang`` and ``topic``.
            Unlisted values are excluded, and values missing from the corpus are ignored.
        exponent: for dimensions without weights, each value is weighted by its token count raised
            to this power. 1 keeps the natural distribution and 0 makes it uniform.
        token_budget: expected number of tokens in the sample.
        budget_share: fraction of the corpus's tokens to sample when ``token_budget`` is not set.
    """

    weights: Mapping[str, Mapping[str, float]] = field(default_factory=dict)
    exponent: float = 0.7
    token_budget: int | None = None
    budget_share: float = 0.5
    seed: int = 0

    def __post_init__(self):
        if unknown := set(self.weights) - set(DIMENSIONS):
            raise ValueError(f"There are no such dimensions: {sorted(unknown)}")
        if self.budget_share <= 0 or (
            self.token_budget is not None and self.token_budget <= 0
        ):
            raise ValueError("The token budget must be positive")


def build_mixing_plan(
    docs: DataFrame,
    tokenizer_path: str,
    targets: MixTargets = MixTargets(),
    topic_column: str | None = None,
) -> DataFrame:
    """Build a per-row sampling plan from ``doc_id``, ``text``, ``source`` and ``lang``.

    Returns ``doc_id``, ``row_key``, ``source``, ``lang``, ``topic``, ``n_tokens``, the calibrated
    ``probability``, ``sampled``, and the target shares of the row's values in ``source_target``,
    ``lang_target`` and ``topic_target``. If ``topic_column`` is not set, topics are derived by
    clustering the texts. Texts are read once and never shuffled.

    Token counts include an end token, even for null texts. A null source, language or topic becomes
    ``""``. Sampling uses a hash of the row, so it is deterministic across retries and
    repartitioning, and duplicate rows get the same decision. Use ``build_mixture_report`` to check
    how closely the targets were met.
    """
    column_map = {"source": "source", "lang": "lang"} | (
        {"topic": topic_column} if topic_column else {}
    )
    labels = [
        F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n)
        for n, c in column_map.items()
    ]
    texts = select_texts(docs, _row_key(docs).alias("row_key"), *labels)
    base_schema = ", ".join(
        f"{name} {dtype}" for name, dtype in texts.drop("text").dtypes
    )
    count_fn = partial(
        _count_tokens, tokenizer=SharedTokenizer(docs.sparkSession, tokenizer_path)
    )
    with WorkingTables(docs.sparkSession) as work:
        doc_stats = work.store(
            texts.mapInArrow(count_fn, f"{base_schema}, n_tokens long, vector binary")
        )
        doc_stats = doc_stats if topic_column else topics.with_topics(doc_stats)
        doc_stats = doc_stats.select(
            "doc_id", "row_key", "source", "lang", "topic", "n_tokens"
        )
        return calibrate_plan(work.keep(work.store(doc_stats)), targets)


def sample_mixture(
    docs: DataFrame,
    tokenizer_path: str,
    targets: MixTargets = MixTargets(),
    topic_column: str | None = None,
) -> DataFrame:
    """Return the rows sampled by ``build_mixing_plan``, preserving all columns."""
    plan = build_mixing_plan(docs, tokenizer_path, targets, topic_column)
    sampled_keys = plan.filter("sampled").select("doc_id", "row_key").distinct()
    join_condition = docs["doc_id"].eqNullSafe(sampled_keys["doc_id"]) & (
        _row_key(docs) == sampled_keys["row_key"]
    )
    return docs.join(broadcast_if_small(sampled_keys), join_condition, "left_semi")


def calibrate_plan(doc_stats: DataFrame, targets: MixTargets) -> DataFrame:
    """Build a plan from materialised rows with the dimensions, ``n_tokens`` and ``row_key``."""
    with WorkingTables(doc_stats.sparkSession) as work:
        cells = work.store(
            doc_stats.groupBy(*DIMENSIONS).agg(F.sum("n_tokens").alias("tokens"))
        )
        marginals = work.store(_compute_marginals(cells, targets))
        totals = (
            marginals.groupBy("dimension")
            .agg(F.sum("weight"), F.sum("supply"))
            .collect()
        )
        total_weights = {dimension: weight for dimension, weight, _ in totals}
        available_tokens = max((tokens for *_, tokens in totals), default=1)
        n_tokens = cells.agg(F.sum("tokens")).first()[0] or 0
        budget = min(
            targets.token_budget or targets.budget_share * n_tokens, available_tokens
        )

        marginals = raking.allocate_token_budget(marginals, budget)
        sample_rates = raking.rake(
            cells, marginals, DIMENSIONS, budget / available_tokens, work
        )
        for name in reversed(DIMENSIONS):
            share = (F.col("weight") / total_weights.get(name, 1)).alias(
                f"{name}_target"
            )
            marginal = marginals.filter(F.col("dimension") == name)
            sample_rates = sample_rates.join(
                marginal.select(F.col("value").alias(name), share), name
            )
        sample_rates = work.keep(work.store(sample_rates))

    added_cols = [name for name in sample_rates.columns if name not in DIMENSIONS]
    plan = doc_stats.join(
        broadcast_if_small(sample_rates), list(DIMENSIONS), "left"
    ).fillna(0.0, added_cols)
    uniform_hash = (
        F.shiftrightunsigned(F.xxhash64("row_key", F.lit(targets.seed)), 11) / 2**53
    )
    sampled = (uniform_hash < F.col("probability")).alias("sampled")
    return plan.select(*doc_stats.columns, "probability", sampled, *added_cols[1:])


def build_mixture_report(plan: DataFrame) -> DataFrame:
    """Summarise a plan's ``n_tokens`` and token shares by ``dimension`` and ``value``.

    Reports the ``target_share``, the ``expected_share`` implied by the sampling probabilities and
    the actual ``sampled_share``. ``is_scarce`` flags values that were included in full.
    """
    tokens = F.col("n_tokens")
    token_aggs = {
        "expected": F.sum(tokens * F.col("probability")),
        "sampled": F.sum(F.when(F.col("sampled"), tokens).otherwise(0)),
    }
    totals = dict(zip(token_aggs, plan.agg(*token_aggs.values()).first()))
    unpivoted = plan.select(
        "n_tokens", "probability", "sampled", _unpivot_dimensions("target")
    )
    return unpivoted.groupBy("dimension", "value").agg(
        F.sum(tokens).alias("n_tokens"),
        F.max("target").alias("target_share"),
        *(
            F.try_divide(token_aggs[n], F.lit(totals[n] or 0)).alias(f"{n}_share")
            for n in token_aggs
        ),
        (F.min("probability") > 1 - 1e-3).alias("is_scarce"),
    )


def _row_key(docs: DataFrame) -> Column:
    return F.xxhash64(
        *(docs[name].cast("string") for name in ("doc_id", "text", "source", "lang"))
    )


def _count_tokens(
    batches: Iterator[pa.RecordBatch], tokenizer: SharedTokenizer
) -> Iterator[pa.RecordBatch]:
    for chunk in split_batches(batches):
        n_tokens = np.diff(tokenizer.local().encode(chunk["text"])[1]) + 1
        with_counts = chunk.drop_columns("text").append_column(
            "n_tokens", pa.array(n_tokens)
        )
        yield with_counts.append_column("vector", topics.topic_vectors(chunk["text"]))


def _compute_marginals(cells: DataFrame, targets: MixTargets) -> DataFrame:
    """Return ``weight`` and ``supply`` (tokens in eligible cells) for each dimension and value."""
    for name in DIMENSIONS:
        if name in targets.weights:
            weights = {
                str(value): w for value, w in targets.weights[name].items() if w > 0
            }
            columns = [
                pa.array(weights.keys(), pa.string()),
                pa.array(weights.values(), "double"),
            ]
            weight_table = pa.table(columns, [name, f"{name}_weight"])
            cells = cells.join(cells.sparkSession.createDataFrame(weight_table), name)
        else:
            cells = cells.withColumn(f"{name}_weight", F.lit(None).cast("double"))
    available_tokens = F.sum("tokens")
    weight = F.coalesce(F.min("weight"), F.pow(available_tokens, targets.exponent))
    grouped = cells.select("tokens", _unpivot_dimensions("weight")).groupBy(
        "dimension", "value"
    )
    return grouped.agg(available_tokens.alias("supply"), weight.alias("weight")).filter(
        "supply > 0"
    )


def _unpivot_dimensions(metric: str) -> Column:
    """Unpivot to one row per ``dimension``, with its ``value`` and ``<dimension>_<metric>``."""
    stack_args = ", ".join(f"'{name}', {name}, {name}_{metric}" for name in DIMENSIONS)
    return F.expr(f"stack({len(DIMENSIONS)}, {stack_args})").alias(
        "dimension", "value", metric
    )
