import re
from collections import Counter
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from courtcast.llm import queries, statements
from courtcast.llm.counting_bloom import add_counters, screened
from courtcast.llm.filter_audit import audit_filters, count_by_mask, build_order_report
from tests.llm import made_up
from tests.support import assert_same_rows, settings

LABELS_SCHEMA = "doc_id long, quality int, toxic int"


def get_failed_filters(doc_id, text, rows):
    words = re.findall("[^ \t-\r]+", text)
    same_text_ids = [
        row[0] for row in rows if (row[1] or "") == text and row[0] is not None
    ]
    checks = {
        "A": len(words) < 50,
        "B": 100 * len(set(words)) < 65 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
        "D": any(symbol in text for symbol in "#$%&*|"),
        "E": doc_id is not None and min(same_text_ids) < doc_id,
    }
    return {name for name, failed in checks.items() if failed}


def brute_force_filter_audit(rows, labels):
    """Yield the expected audit rows by applying the filters sequentially in every order."""
    rows = [(*row, None, None)[:4] for row in rows]
    good_ids, toxic_ids = (
        {row[0] for row in labels if row[i] == 1} - {None} for i in (1, 2)
    )
    for source in {row[3] or "" for row in rows}:
        docs = [
            (i, get_failed_filters(i, text or "", rows))
            for i, text, _, s in rows
            if (s or "") == source
        ]
        steps, shapley = [], Counter()
        for order in map("".join, permutations("ABCDE")):
            remaining = docs
            for step, name in enumerate(order, start=1):
                removed = [doc_id for doc_id, failed in remaining if name in failed]
                remaining = [doc for doc in remaining if name not in doc[1]]
                shapley[name] += len(removed)
                n_redundant = sum(name in failed for _, failed in docs) - len(removed)
                n_exclusive = sum(failed == {name} for _, failed in docs)
                removed_by_label = (
                    sum(doc_id in ids for doc_id in removed)
                    for ids in (good_ids, toxic_ids)
                )
                steps.append(
                    (
                        source,
                        order,
                        step,
                        len(remaining),
                        len(removed),
                        n_redundant,
                        n_exclusive,
                        *removed_by_label,
                    )
                )
        yield from ((*row, shapley[row[1][row[2] - 1]]) for row in steps)


def test_counters_saturate_without_carrying_over():
    blocks = np.array([0b01_01_00, 0b01_11_00, 0b01_10_01, 3 << 62, 3 << 62], np.uint64)
    assert add_counters(blocks, np.array([0, 3, 5])).tolist() == [0b11_11_01, 3 << 62]


def test_bloom_filter_marks_most_unique_texts_and_no_duplicates_as_unique(
    spark, tmp_path
):
    # A third of the rows share one text, a third come in pairs and a third are unique.
    text_expr = (
        "string(CASE id % 3 WHEN 0 THEN -1 WHEN 1 THEN id % 15000 ELSE id END) AS text"
    )
    spark.range(0, 30_000, 1, 6).selectExpr("id", text_expr).write.parquet(
        str(tmp_path / "texts")
    )

    def count_unique_by_group(df):
        return dict(df.groupBy(F.col("id") % 3).agg(F.count_if("is_unique")).collect())

    with screened(spark.read.parquet(str(tmp_path / "texts"))) as screened_df:
        assert count_unique_by_group(screened_df) == {
            0: 0,
            1: 0,
            2: pytest.approx(10_000, rel=0.01),
        }
        with settings(spark, {"spark.sql.files.minPartitionNum": "1"}):
            repartitioned_counts = count_unique_by_group(screened_df)
    assert repartitioned_counts[0] == repartitioned_counts[1] == 0
    assert repartitioned_counts[2] < 5000


def test_all_filter_orders_match_brute_force_on_edge_cases(spark):
    distinct_words = [made_up.number_to_word(n) for n in range(100)]
    texts = [" ".join(distinct_words[:n]) for n in (49, 50)]
    texts += ["\v".join(distinct_words[:n] + ["ba"] * (100 - n)) for n in (64, 65)]
    texts += ["A" + "😀" * 19, "A" + "😀" * 18, "É" * 9, "a\xa0" * 60]
    texts += [*"#$%&*|<", "BA ba " * 40 + "#"]
    rows = [
        (n, texts[n % len(texts)], "en", ["web", "", None][n % 4 % 3])
        for n in range(60)
    ]
    rows += [
        (-9, texts[1], "en", "books"),
        (None, texts[1]),
        *made_up.make_edge_case_documents(),
    ]
    labels = [(n, n % 2, int(n % 5 == 0)) for n in range(-9, 50)]
    labels += [(3, 1, 1), (4, None, None), (None, 1, 1), (1004, 1, 0), (7777, 1, 1)]
    actual = audit_filters(
        made_up.create_documents_df(spark, rows),
        made_up.table(spark, labels, LABELS_SCHEMA),
    )
    assert sorted(map(tuple, actual.collect())) == sorted(
        brute_force_filter_audit(rows, labels)
    )


def test_custom_filter_counts_are_additive(spark):
    rows = [(1, "a", "en"), (2, "a", "de"), (3, "b", None), (4, "c", "de")]
    docs = made_up.create_documents_df(spark, rows)
    labels = made_up.table(spark, [], LABELS_SCHEMA)
    counts = count_by_mask(docs, labels, {"L": F.col("lang") != "en"})
    report = build_order_report(counts.union(counts), ["L", "E"])
    actual = report.select(
        "filter_order", "step", "kept", "removed", "shapley"
    ).collect()
    expected = [
        ("EL", 1, 6, 2, 2),
        ("EL", 2, 4, 2, 6),
        ("LE", 1, 4, 4, 6),
        ("LE", 2, 4, 0, 2),
    ]
    assert sorted(actual) == expected
    with pytest.raises(ValueError, match="different names"):
        audit_filters(docs, labels, {"E": F.lit(True)})


def test_empty_input_returns_no_rows(spark):
    assert audit_filters(
        made_up.create_documents_df(spark, []), made_up.table(spark, [], LABELS_SCHEMA)
    ).isEmpty()


def test_query_matches_sql(spark, sample_dir):
    expected = made_up.run_sql(sample_dir, statements.FILTER_INTERACTIONS)
    assert_same_rows(queries.filter_interactions(spark, sample_dir), expected)
