"""Audit corpus filter overlap by reporting what each filter removes in every possible order.

A filter that runs late can look ineffective because earlier filters removed the same documents.
Each document is therefore reduced to a bitmask of all the filters it fails. Counts per mask are
additive across corpus partitions and give the metrics for every order without rescanning the text.
"""

import json
import math
from collections.abc import Callable, Mapping, Sequence
from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtcast.llm.counting_bloom import screened
from courtcast.sources.scratch import WorkingTables

# Seven filters have 5,040 permutations, which produce 35,280 rows per ``part``.
MAX_FILTERS = 7

_STEPS_SCHEMA = "array<struct<filter_order: string, step: int, own: int, earlier: int>>"
_ROW_KEY = ["doc_id", "hash"]


def standard_rules() -> dict[str, Column]:
    """Return rules for short ``text`` (A), repetition (B), excess capitals (C) and markup (D)."""
    text = F.col("text")
    words = F.regexp_extract_all(text, F.lit(r"[^\x20\x09-\x0D]+"), 0)
    n_words = F.size(words).cast("long")
    n_distinct = F.size(F.array_distinct(words)).cast("long")
    n_uppercase = F.regexp_count(text, F.lit("[A-Z]")).cast("long")
    return {
        "A": n_words < 50,
        "B": 100 * n_distinct < 65 * n_words,
        "C": 100 * n_uppercase > 5 * F.length(text).cast("long"),
        "D": text.rlike("[#$%&*|]"),
    }


def audit_filters(
    docs: DataFrame,
    labels: DataFrame,
    rules: Mapping[str, Column] | None = None,
    duplicate_filter: str = "E",
    group_column: str = "source",
) -> DataFrame:
    """Run ``count_by_mask`` and then ``build_order_report``, using ``standard_rules`` by default."""
    rules = standard_rules() if rules is None else rules
    filter_names = [*rules, duplicate_filter]
    _validate_filter_names(filter_names)
    return build_order_report(
        count_by_mask(docs, labels, rules, group_column), filter_names
    )


def count_by_mask(
    docs: DataFrame,
    labels: DataFrame,
    rules: Mapping[str, Column],
    group_column: str = "source",
) -> DataFrame:
    """Return the ``n_docs``, ``n_good`` and ``n_toxic`` counts for each ``part`` and ``mask``.

    ``part`` is the value of ``group_column``. Bit ``i`` of the mask is set if the ``i``-th rule, a
    predicate on the columns of ``docs``, is true. The bit after the rule bits is set if a smaller
    ``doc_id`` anywhere in the table has the same text. That check shuffles only the texts that a
    counting Bloom filter flags as possible duplicates.

    Null texts and group values are treated as empty, and texts are never truncated. A rule that
    evaluates to null counts as a pass. Repeated rows are counted separately but are not duplicates
    of each other. Rows with a null ``doc_id`` are excluded from duplicate detection. A document is
    good or toxic if any row of ``labels`` has ``quality`` or ``toxic`` set to 1 for its ``doc_id``.
    Empty input produces empty output.
    """
    normalized = docs.withColumn(
        "text", F.coalesce(F.col("text").cast("string"), F.lit(""))
    )
    bits = (
        F.when(predicate, 1 << bit).otherwise(0)
        for bit, predicate in enumerate(rules.values())
    )
    evaluated = normalized.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(F.col(group_column).cast("string"), F.lit("")).alias("part"),
        sum(bits, F.lit(0)).alias("mask"),
        "text",
    )
    doc_labels = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.bool_or(F.col("quality").cast("int") == 1).alias("is_good"),
        F.bool_or(F.col("toxic").cast("int") == 1).alias("is_toxic"),
    )
    with WorkingTables(docs.sparkSession) as work:
        flagged = _with_duplicate_flag(evaluated, work)
        mask = F.col("mask") + F.when(F.col("is_duplicate"), 1 << len(rules)).otherwise(
            0
        )
        grouped = flagged.join(doc_labels, "doc_id", "left").groupBy(
            "part", mask.alias("mask")
        )
        counts = grouped.agg(
            F.count("*").alias("n_docs"),
            F.count_if("is_good").alias("n_good"),
            F.count_if("is_toxic").alias("n_toxic"),
        )
        return work.keep(work.store(counts))


def build_order_report(counts: DataFrame, filter_names: Sequence[str]) -> DataFrame:
    """Build a report with one row per ``part``, ``filter_order`` and 1-based ``step``.

    ``counts`` may be a union of several ``count_by_mask`` results, and ``filter_names`` lists the
    filters in bit order. The metric columns are document counts:

    - ``kept`` remain after the step, and ``removed`` are dropped by it;
    - ``redundant`` fail its filter but were already removed, and ``unique_fails`` fail no other;
    - ``good_lost`` and ``toxic_lost`` are the removed documents with each label;
    - ``shapley`` sums the filter's removals over all orders; their mean is its Shapley value.
    """
    _validate_filter_names(filter_names)
    steps = [
        {
            "filter_order": "".join(filter_names[bit] for bit in order),
            "step": position + 1,
            "own": 1 << bit,
            "earlier": sum(1 << earlier_bit for earlier_bit in order[:position]),
        }
        for order in permutations(range(len(filter_names)))
        for position, bit in enumerate(order)
    ]
    measures = [F.sum(name).alias(name) for name in ("n_docs", "n_good", "n_toxic")]
    cells = F.collect_list(F.struct("mask", "n_docs", "n_good", "n_toxic")).alias(
        "cells"
    )
    part_counts = (
        counts.groupBy("part", "mask").agg(*measures).groupBy("part").agg(cells)
    )
    step_mask = F.col("own")
    earlier_mask = F.col("earlier")

    def sum_where(
        measure: Callable[[Column], Column], predicate: Callable[[Column], Column]
    ) -> Column:
        matching = F.filter("cells", lambda cell: predicate(cell["mask"]))
        return F.aggregate(
            matching, F.lit(0).cast("long"), lambda acc, cell: acc + measure(cell)
        )

    def get_doc_count(cell: Column) -> Column:
        return cell["n_docs"]

    def fails(mask: Column, filter_mask: Column = step_mask) -> Column:
        return mask.bitwiseAND(filter_mask) != 0

    def is_removed_at_step(mask: Column) -> Column:
        return fails(mask) & ~fails(mask, earlier_mask)

    def get_shapley_contribution(cell: Column) -> Column:
        # Among the filters a document fails, each comes first in the same number of orders.
        n_orders = F.lit(math.factorial(len(filter_names)))
        return cell["n_docs"] * F.call_function(
            "div", n_orders, F.bit_count(cell["mask"])
        )

    return part_counts.select(
        "*", F.inline(F.from_json(F.lit(json.dumps(steps)), _STEPS_SCHEMA))
    ).select(
        "part",
        "filter_order",
        "step",
        sum_where(
            get_doc_count, lambda mask: ~fails(mask, step_mask + earlier_mask)
        ).alias("kept"),
        sum_where(get_doc_count, is_removed_at_step).alias("removed"),
        sum_where(
            get_doc_count, lambda mask: fails(mask) & fails(mask, earlier_mask)
        ).alias("redundant"),
        sum_where(get_doc_count, lambda mask: mask == step_mask).alias("unique_fails"),
        sum_where(lambda cell: cell["n_good"], is_removed_at_step).alias("good_lost"),
        sum_where(lambda cell: cell["n_toxic"], is_removed_at_step).alias("toxic_lost"),
        sum_where(get_shapley_contribution, fails).alias("shapley"),
    )


def _validate_filter_names(filter_names: Sequence[str]) -> None:
    if len(set(filter_names)) < len(filter_names) or len(filter_names) > MAX_FILTERS:
        raise ValueError(
            f"Up to {MAX_FILTERS} filters with different names can be ordered"
        )


def _with_duplicate_flag(docs: DataFrame, work: WorkingTables) -> DataFrame:
    """Replace ``text`` with ``is_duplicate``, pre-aggregating duplicates before the shuffle.

    The first row for each text is joined back by its id, so large groups do not create hot keys.
    """
    with screened(docs) as rows:
        candidate_text = F.when(
            ~F.col("is_unique") & F.col("doc_id").isNotNull(), F.col("text")
        )
        rows = rows.select("doc_id", "part", "mask", candidate_text.alias("text"))
        text_hash = F.when(F.col("text").isNotNull(), F.xxhash64("text"))
        rows = work.store(rows.withColumn("hash", text_hash))
    grouped = rows.filter("text IS NOT NULL").groupBy("hash", "text")
    first_rows = (
        grouped.agg(F.min("doc_id").alias("doc_id")).select(*_ROW_KEY).distinct()
    )
    flagged = rows.drop("text").join(
        first_rows.withColumn("is_first", F.lit(True)), _ROW_KEY, "left"
    )
    return flagged.withColumn(
        "is_duplicate", F.expr("hash IS NOT NULL AND is_first IS NULL")
    )
