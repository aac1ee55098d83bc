import re

import pyarrow.parquet as pq
import pytest

from courtcast.sources import keyed
from courtcast.sources.keyed import BUCKETS_SETTING, KeyedTable
from courtcast.sources.runs import RunFolder
from tests.support import executed_plan, inject_failure, settings, values

PEOPLE_SCHEMA = "id int, name string"
VERSIONED_SCHEMA = "id int, version int, note string"


def get_shuffled_runs(spark, df):
    """Return the numbers of the runs scanned below an Exchange in the executed plan."""
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        plan_lines = executed_plan(df).splitlines()
    run_numbers, shuffle_depth = set(), None
    for line in filter(str.strip, plan_lines):
        operator = line.lstrip(" :+-")
        depth = len(line) - len(operator)
        if shuffle_depth is None or depth <= shuffle_depth:
            shuffle_depth = depth if operator.startswith("Exchange") else None
        else:
            run_numbers.update(map(int, re.findall(r"/r(\d{6})-", line)))
    return run_numbers


def get_data_file_mtimes(folder):
    return {path: path.stat().st_mtime_ns for path in folder.rglob("part-*")}


def test_small_upserts_do_not_rewrite_base_files(spark, tmp_path):
    def make_batch(num_rows, key_expr):
        columns = f"int({key_expr}) id", "int(id) version", "md5(string(id)) note"
        return spark.range(num_rows).selectExpr(*columns)

    table = KeyedTable(
        spark, str(tmp_path), VERSIONED_SCHEMA, ["id"], newest_by=["version"]
    )
    table.upsert(make_batch(20_000, "id"))
    base_mtimes = get_data_file_mtimes(tmp_path)
    table.upsert(make_batch(50, "7"))
    (new_file,) = set(get_data_file_mtimes(tmp_path)) - set(base_mtimes)
    assert pq.read_table(new_file)["version"].to_pylist() == [49]
    matched_df = table.read(matching=make_batch(1, "7"))
    assert all(f"/{new_file.parent.name}/" in path for path in matched_df.inputFiles())

    for _ in range(8):
        table.upsert(make_batch(1, "7"))
    assert base_mtimes.items() <= get_data_file_mtimes(tmp_path).items()
    assert (
        table.read().count() == 20_000
        and table.read().filter("id = 7").first().version == 49
    )


def test_keeps_latest_version_across_upserts(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), VERSIONED_SCHEMA, ["id"], newest_by=["version"]
    )
    assert table.read().isEmpty()
    for version in [3, 1, 4, 1, 5, 9, 2, 6, 5, 3]:
        note = None if version == 9 else "old"
        table.upsert(
            spark.createDataFrame(
                [(0, version, note), (version, 0, "own")], VERSIONED_SCHEMA
            )
        )
    reopened = KeyedTable(
        spark, str(tmp_path), VERSIONED_SCHEMA, ["id"], newest_by=["version"]
    )
    expected = [(0, None), *((key, "own") for key in (1, 2, 3, 4, 5, 6, 9))]
    assert values(reopened.read(), "id", "note", by="id") == expected
    assert (
        values(reopened.read(matching=spark.range(2)), "id", "note", by="id")
        == expected[:2]
    )
    assert len({path.split("/")[-3] for path in reopened.read().inputFiles()}) < 8


def test_last_committed_write_wins_without_ordering_columns(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), PEOPLE_SCHEMA, ["id"])
    for name in ("first", "second"):
        table.upsert(spark.createDataFrame([(1, name)], PEOPLE_SCHEMA), delivery=name)
    with pytest.raises(Exception, match="stopped"):
        table.upsert(
            inject_failure(spark.createDataFrame([(1, "third")], PEOPLE_SCHEMA)),
            delivery="third",
        )
    assert values(table.read(), "name", by="id") == ["second"]
    assert table.has_delivery("second") and not table.has_delivery("third")


@pytest.mark.parametrize("newest_by", [["version"], []])
def test_read_shuffles_only_small_runs(spark, tmp_path, monkeypatch, newest_by):
    def make_batch(start, end, version_expr):
        note_expr = f"concat('{start}:', md5(string(id))) AS note"
        return spark.range(start, end).selectExpr(
            "int(id) id", f"int({version_expr}) version", note_expr
        )

    # Small runs written before and after the large run cover null, older, equal and newer versions.
    batches = [
        make_batch(-20, 80, "nullif(id % 4, 0)"),
        make_batch(0, 20_000, "if(id % 7 = 0, NULL, 2)"),
        make_batch(-50, 50, "nullif(id % 5, 0)"),
    ]
    table = KeyedTable(spark, str(tmp_path), VERSIONED_SCHEMA, ["id"], newest_by)
    expected = {}
    for batch_df in batches:
        table.upsert(batch_df)
        for row in batch_df.collect():
            candidates = [row, expected.get(row.id, row)]
            sort_key = (
                (lambda r: -99 if r.version is None else r.version)
                if newest_by
                else bool
            )
            expected[row.id] = max(candidates, key=sort_key)

    assert get_shuffled_runs(spark, table.read()) == {1, 3}
    assert sorted(table.read().collect()) == sorted(expected.values())
    monkeypatch.setattr(keyed, "_MAX_BROADCAST_KEYS", 199)
    assert get_shuffled_runs(spark, table.read()) == {1, 2, 3}
    table.compact()
    assert len(RunFolder(spark, str(tmp_path)).live()) == 1
    assert not get_shuffled_runs(spark, table.read())
    assert sorted(table.read().collect()) == sorted(expected.values())


def test_bucket_count_is_fixed_at_table_creation(spark, tmp_path):
    for n_buckets in ("20", "3"):
        with settings(spark, {BUCKETS_SETTING: n_buckets}):
            table = KeyedTable(spark, str(tmp_path), PEOPLE_SCHEMA, ["id"])
            table.upsert(
                spark.range(500).selectExpr("int(id) AS id", f"'{n_buckets}' AS name")
            )
    assert len(list(tmp_path.glob("*/bucket=*"))) == 40
    matched_df = table.read(matching=spark.range(17, 18))
    assert matched_df.collect() == [(17, "3")] and len(matched_df.inputFiles()) == 2


def test_replace_avoids_shuffle_with_few_buckets(spark, tmp_path, monkeypatch):
    written_dfs = []
    original_writer = keyed.draft_writer
    monkeypatch.setattr(
        keyed, "draft_writer", lambda df: written_dfs.append(df) or original_writer(df)
    )
    table = KeyedTable(spark, str(tmp_path), PEOPLE_SCHEMA, ["id"])
    table.replace(spark.range(100).selectExpr("int(id) AS id", "'any' AS name"))
    assert "Exchange" not in executed_plan(*written_dfs)
    assert values(table.read(), "id", by="id") == list(range(100))


def test_read_of_equal_sized_runs_deduplicates_only_overlapping_keys(
    spark, tmp_path, monkeypatch
):
    table = KeyedTable(spark, str(tmp_path), PEOPLE_SCHEMA, ["id"])
    for start in (0, 990, 1980):
        table.upsert(
            spark.range(start, start + 1000).selectExpr("int(id) id", f"'{start}' name")
        )
    dedup_inputs = []
    original_dedup = keyed.last_per_key
    monkeypatch.setattr(
        keyed,
        "last_per_key",
        lambda *args: dedup_inputs.append(args[0]) or original_dedup(*args),
    )
    assert (
        values(table.read(), "name", by="id")
        == ["0"] * 990 + ["990"] * 990 + ["1980"] * 1000
    )
    assert 40 <= sum(df.count() for df in dedup_inputs) < 50
