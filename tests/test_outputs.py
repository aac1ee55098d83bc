"""Outputs are overwritten atomically, regardless of where the job fails."""

from collections import Counter
from functools import partial

import pytest

from courtcast.sources import files, outputs
from courtcast.sources.csv import overwrite_csv, read_csv
from tests.support import assert_same_rows, inject_failure, values

PEOPLE_SCHEMA = "id int, name string"


def create_people_df(spark, name, n_files=2):
    return spark.range(0, n_files, 1, n_files).selectExpr(
        "int(id) AS id", f"'{name}' AS name"
    )


def get_path_mtimes(folder):
    return {path: path.stat().st_mtime_ns for path in folder.rglob("*")}


def test_failed_overwrite_preserves_old_table_and_rerun_replaces_it(spark, tmp_path):
    path = str(tmp_path / "table")
    old_df, new_df = (
        spark.createDataFrame([(row_id, "x")], PEOPLE_SCHEMA) for row_id in (1, 2)
    )
    with pytest.raises(Exception, match="stopped"):
        overwrite_csv(inject_failure(old_df), path)
    with pytest.raises(FileNotFoundError):
        outputs.require_output(spark, path)
    overwrite_csv(old_df, path)
    with pytest.raises(Exception, match="stopped"):
        overwrite_csv(inject_failure(new_df), path)
    assert_same_rows(read_csv(spark, path, PEOPLE_SCHEMA), old_df)
    overwrite_csv(new_df, path)
    assert_same_rows(read_csv(spark, path, PEOPLE_SCHEMA), new_df)


def test_readers_see_only_latest_version_and_old_versions_are_archived(spark, tmp_path):
    table = tmp_path / "table"
    overwrite_csv(create_people_df(spark, "first"), str(table))
    (table / "notes.txt").write_text("kept")
    assert_same_rows(
        read_csv(spark, str(table), PEOPLE_SCHEMA), create_people_df(spark, "first")
    )
    for name in ("second", "third"):
        overwrite_csv(create_people_df(spark, name), str(table))

    for folder in (table, tmp_path):
        df = spark.read.csv(
            str(folder), PEOPLE_SCHEMA, header=True, recursiveFileLookup=True
        )
        assert_same_rows(df, create_people_df(spark, "third"))
    assert {path.name for path in tmp_path.iterdir()} == {"table", outputs.SUPERSEDED}
    first, second = sorted((tmp_path / outputs.SUPERSEDED / "table").iterdir())
    assert (first / "notes.txt").read_text() == "kept"
    assert_same_rows(
        read_csv(spark, str(second), PEOPLE_SCHEMA), create_people_df(spark, "second")
    )


@pytest.mark.parametrize(
    "moves_before_the_stop, visible", [(0, "old"), (1, "old"), (2, "new")]
)
def test_failure_during_commit_leaves_one_complete_output(
    spark, tmp_path, monkeypatch, moves_before_the_stop, visible
):
    table = tmp_path / "table"
    overwrite_csv(create_people_df(spark, "old"), str(table))
    allowed_moves = [files.move] * moves_before_the_stop
    with monkeypatch.context() as patch, pytest.raises(IndexError):
        patch.setattr(files, "move", lambda *paths: allowed_moves.pop()(*paths))
        overwrite_csv(create_people_df(spark, "new"), str(table))

    mtimes_after_failure = get_path_mtimes(tmp_path)
    assert_same_rows(
        read_csv(spark, str(table), PEOPLE_SCHEMA), create_people_df(spark, visible)
    )
    if table.exists():
        assert_same_rows(
            spark.read.csv(str(table), PEOPLE_SCHEMA, header=True),
            create_people_df(spark, visible),
        )
    assert get_path_mtimes(tmp_path) == mtimes_after_failure

    overwrite_csv(create_people_df(spark, "rerun"), str(table))
    assert_same_rows(
        spark.read.csv(str(table), PEOPLE_SCHEMA, header=True),
        create_people_df(spark, "rerun"),
    )
    assert len(list(tmp_path.rglob("part-*"))) == 6


def test_overwrite_and_read_filesystem_calls_are_independent_of_file_count(
    spark, tmp_path, monkeypatch
):
    def count_call(name, func, *args):
        call_counts[name] += 1
        return func(*args)

    for name in ("locate", "move", "names_in"):
        monkeypatch.setattr(
            files, name, partial(count_call, name, getattr(files, name))
        )
    run_counts = []
    for n_files in (1, 40):
        call_counts, path = Counter(), str(tmp_path / f"table{n_files}")
        for name in ("old", "new"):
            overwrite_csv(create_people_df(spark, name, n_files), path)
        assert len(read_csv(spark, path, PEOPLE_SCHEMA).inputFiles()) == n_files
        run_counts.append(call_counts)
    assert (
        run_counts[0] == run_counts[1]
        and run_counts[0]["move"] == 5
        and not run_counts[0]["names_in"]
    )


def test_overwrite_can_read_from_its_target_path(spark, tmp_path):
    path = str(tmp_path / "table")
    stored = outputs.overwrite_parquet(create_people_df(spark, "x", 4), path)
    assert values(
        outputs.overwrite_parquet(stored.filter("id > 1"), path), "id", by="id"
    ) == [2, 3]


def test_overwrite_replaces_files_and_third_party_tables_but_rejects_other_dirs(
    spark, tmp_path
):
    for name in (
        "single.csv",
        "exported/people.csv",
        "home/people.csv",
        "home/letters/a.txt",
    ):
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text("id,name\n7,theirs\n")
    for name in ("single.csv", "exported"):
        overwrite_csv(create_people_df(spark, "ours"), str(tmp_path / name))
        assert_same_rows(
            read_csv(spark, str(tmp_path / name), PEOPLE_SCHEMA),
            create_people_df(spark, "ours"),
        )
        (archived_path,) = (tmp_path / outputs.SUPERSEDED / name).iterdir()
        assert read_csv(spark, str(archived_path), PEOPLE_SCHEMA).collect() == [
            (7, "theirs")
        ]

    mtimes_before = get_path_mtimes(tmp_path)
    with pytest.raises(FileExistsError, match="a.txt"):
        overwrite_csv(create_people_df(spark, "ours"), str(tmp_path / "home"))
    assert get_path_mtimes(tmp_path) == mtimes_before
