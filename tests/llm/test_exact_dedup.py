import hashlib
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from courtcast.llm import exact_dedup, queries, statements
from courtcast.llm.exact_dedup import (
    PartitionOptions,
    drop_exact_duplicates,
    group_exact_duplicates,
)
from courtcast.llm.radix_trie import RadixTrie
from courtcast.sources.scratch import WorkingTables
from tests.llm import made_up
from tests.support import assert_same_rows

KEY_PARTS = [b"a", b"b", b"\0", b"\xff", b"ab" * 900]
KEYS = st.lists(st.sampled_from(KEY_PARTS), max_size=4).map(b"".join)


def brute_force_exact_dedup(rows, choose):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[text or ""].append(doc_id)
    for text, ids in groups.items():
        keep_id = choose((doc_id for doc_id in ids if doc_id is not None), default=None)
        digest = hashlib.sha256(text.encode()).digest()
        yield from (
            (doc_id, keep_id, len(ids), doc_id == keep_id, digest) for doc_id in ids
        )


def make_duplicate_and_edge_case_rows():
    texts = [
        made_up.generate_text(n % 23, 30) if n % 3 else "the hot text"
        for n in range(150)
    ]
    texts += [
        "a",
        "a ",
        "A",
        "ab",
        "é",
        "e\u0301",
        made_up.generate_text(1, 30_000, 10**6),
    ]
    texts += [made_up.generate_text(1, 30_000, 10**6)[:-1] + "#"]
    id_edge_cases = [
        (None, "no id"),
        (None, "no id"),
        (-(2**63), "a"),
        (2**63 - 1, "a"),
    ]
    return [*enumerate(texts), *id_edge_cases, *made_up.make_edge_case_documents()]


@settings(deadline=None, max_examples=300)
@given(st.lists(KEYS, max_size=60), st.sampled_from([1, 4000, 12_000, 10**9]))
def test_trie_retains_or_spills_all_occurrences_of_each_key(keys, max_bytes):
    trie, spilled = RadixTrie(max_bytes), Counter()
    for key in keys:
        if node := trie.insert(key):
            node.value = (node.value or 0) + 1
            spilled.update(dict(trie.spill()))
        else:
            spilled[key] += 1
        assert trie.n_bytes <= max_bytes or len(list(trie.items())) == 1
    retained = dict(trie.items())
    assert list(retained) == sorted(set(keys))[: len(retained)] and bool(
        retained
    ) == bool(keys)
    assert not retained.keys() & spilled.keys() and {**retained, **spilled} == Counter(
        keys
    )


def test_trie_stores_shared_prefix_once():
    trie = RadixTrie(10**9)
    for suffix in range(100):
        trie.insert(b"x" * 100_000 + bytes([suffix]))
    assert trie.n_bytes < 150_000


@pytest.mark.parametrize("keep, choose", [("smallest", min), ("largest", max)])
def test_groups_duplicates_and_edge_case_rows(spark, keep, choose):
    rows = make_duplicate_and_edge_case_rows()
    actual = group_exact_duplicates(
        made_up.create_documents_df(spark, rows), keep, PartitionOptions(slice_rows=4)
    ).collect()
    assert made_up.sort_rows(actual) == made_up.sort_rows(
        brute_force_exact_dedup(rows, choose)
    )


def test_hash_collisions_spill_without_merging_distinct_texts(spark, monkeypatch):
    passes = []

    def with_constant_partition_key(df):
        passes.append(df)
        return df.withColumns({"length": F.lit(0), "hash": F.lit(0)})

    monkeypatch.setattr(exact_dedup, "_with_owner", with_constant_partition_key)
    rows = make_duplicate_and_edge_case_rows()
    actual = group_exact_duplicates(
        made_up.create_documents_df(spark, rows),
        owners=PartitionOptions(trie_bytes=300_000),
    )
    assert made_up.sort_rows(actual.collect()) == made_up.sort_rows(
        brute_force_exact_dedup(rows, min)
    )
    assert len(passes) > 2


def test_large_group_ids_are_never_collected_into_one_array(spark, monkeypatch):
    max_array_sizes = []
    original_store = WorkingTables.store

    def store_spy(scratch, df):
        table = original_store(scratch, df)
        if "ids" in table.columns:
            max_array_sizes.append(table.agg(F.max(F.size("ids"))).first()[0])
        return table

    monkeypatch.setattr(WorkingTables, "store", store_spy)
    monkeypatch.setattr(exact_dedup, "shuffle_partitions", lambda df: 16)
    docs = spark.range(0, 8000, 1, 16).selectExpr("id AS doc_id", "'same' AS text")
    actual = group_exact_duplicates(docs, owners=PartitionOptions(slice_rows=500))
    assert actual.groupBy("keep_id", "group_size").count().collect() == [
        (0, 8000, 8000)
    ]
    assert max(max_array_sizes) <= 2000


def test_drop_exact_duplicates_preserves_full_rows(spark):
    rows = [
        (1, "a"),
        (2, "a"),
        (2, "b"),
        (None, "b"),
        (3, None),
        (4, ""),
        (5, "c"),
        (5, "c"),
    ]
    docs = made_up.create_documents_df(spark, rows)
    deduplicated = drop_exact_duplicates(docs)
    assert deduplicated.columns == docs.columns
    expected = [(1, "a"), (2, "b"), (3, None), (5, "c"), (5, "c")]
    assert (
        made_up.sort_rows(deduplicated.select("doc_id", "text").collect()) == expected
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        group_exact_duplicates(made_up.create_documents_df(spark, [])).collect() == []
    )


def test_query_matches_reference_sql(spark, sample_dir):
    expected = made_up.run_sql(sample_dir, statements.EXACT_DUPLICATES)
    assert not all(expected["kept"].to_pylist())
    assert_same_rows(queries.exact_duplicates(spark, sample_dir), expected)
