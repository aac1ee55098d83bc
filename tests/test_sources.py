from datetime import date
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from courtcast.sources import files
from courtcast.sources.scratch import (
    CHECKPOINT_SETTING,
    WorkingTables,
    ensure_checkpoint_folder,
    materialize,
)
from courtcast.sources.tables import Tables
from tests.support import assert_same_rows, values


def test_season_partitions_are_unioned_by_name(spark, tmp_path):
    for season, columns in [
        (
            "2019-20",
            {"team_id": [1], "pace": [99.0], "team_name": ["A"], "off_rating": [1.0]},
        ),
        (
            "2020-21",
            {
                "net_rating": [2.0],
                "team_id": [2],
                "def_rating": [1.0],
                "unknown": ["x"],
            },
        ),
    ]:
        partition_dir = tmp_path / "season_ratings.parquet" / f"season={season}"
        partition_dir.mkdir(parents=True)
        pq.write_table(pa.table(columns), partition_dir / "part.parquet")
    ratings = Tables(spark, str(tmp_path)).read("season_ratings")
    assert ratings.columns[:2] == ["team_id", "season"]
    assert values(ratings, "season", "pace", "net_rating", by="team_id") == [
        ("2019-20", 99.0, None),
        ("2020-21", None, 2.0),
    ]


def test_injury_csv_is_read_by_position_with_date_from_filename(spark, tmp_path):
    folder = tmp_path / "injury_reports.csv"
    folder.mkdir()
    # Synthetic player data.
    (folder / "2024-03-15.csv").write_text(
        'Who,Club,State,Note,Since\nP. One,T1,Out,"a,\nb",May\n'
    )
    reports = Tables(spark, str(tmp_path)).read("injury_reports")
    assert reports.columns == ["player", "team", "status", "injury", "report_date"]
    assert tuple(reports.first()) == ("P. One", "T1", "Out", "a,\nb", date(2024, 3, 15))


def test_injury_reports_with_different_column_counts_are_unioned(spark, tmp_path):
    folder = tmp_path / "injury_reports.csv"
    folder.mkdir()
    # Synthetic player data.
    (folder / "2024-03-15.csv").write_text(
        'Who,Club,State,Note,Since\nP. One,T1,Out,"a,\nb",May\n'
    )
    (folder / "2024-03-16.csv").write_text(
        "Team,Player,,\nP. Two,T2,Probable,\nP. Two,T2,Out,x\n"
    )
    (folder / "2024-03-17.csv").write_text(
        "Player,Team,Status,Injury,Position,Return\n"
    )
    (folder / "2024-03-18.csv").touch()
    assert sorted(
        map(tuple, Tables(spark, str(tmp_path)).read("injury_reports").collect())
    ) == [
        ("P. One", "T1", "Out", "a,\nb", date(2024, 3, 15)),
        ("P. Two", "T2", "Out", "x", date(2024, 3, 16)),
        ("P. Two", "T2", "Probable", None, date(2024, 3, 16)),
    ]

    (folder / "2024-03-19.csv").write_text("Who,Club,State,Note\nP. Three,T3\n")
    with pytest.raises(Exception, match="2024-03-19.csv has a MALFORMED record"):
        Tables(spark, str(tmp_path)).read("injury_reports").collect()
    (folder / "2024-03-20.csv").write_text("Who,Club\n")
    with pytest.raises(ValueError, match="2024-03-20.csv has 2 columns, too few"):
        Tables(spark, str(tmp_path)).read("injury_reports")


def test_read_or_empty_allows_missing_table_but_raises_on_malformed_table(
    spark, tmp_path
):
    tables = Tables(spark, str(tmp_path))
    assert tables.read_or_empty("injury_reports").isEmpty()
    with pytest.raises(FileNotFoundError):
        tables.read("injury_reports")
    (tmp_path / "injury_reports.csv").mkdir()
    (tmp_path / "injury_reports.csv" / "_SUCCESS").touch()
    assert tables.read_or_empty("injury_reports").isEmpty()
    (tmp_path / "injury_reports.csv" / "2024-03-15.csv").write_text(
        "Who,Club\nP. One,T1\n"
    )
    with pytest.raises(ValueError, match="too few"):
        tables.read_or_empty("injury_reports")


def test_parquet_with_missing_schema_columns_raises(spark, tmp_path):
    for table, missing_col in [
        ("injury_reports", "player"),
        ("team_game_logs", "matchup"),
    ]:
        pq.write_table(pa.table({"x": [1]}), tmp_path / f"{table}.parquet")
        for read in (Tables.read_or_empty, Tables.stream):
            with pytest.raises(ValueError, match=missing_col):
                read(Tables(spark, str(tmp_path)), table)


def test_injury_parquet_is_read_by_position(spark, sample_dir, tmp_path):
    reports = pq.read_table(f"{sample_dir}/injury_reports.parquet")
    renamed = reports.rename_columns(["Who", "Club", "State", "Note", "Day"])
    pq.write_table(renamed, tmp_path / "injury_reports.parquet")
    assert_same_rows(Tables(spark, str(tmp_path)).read("injury_reports"), reports)


def test_working_tables_are_cleaned_up_unless_kept(spark):
    with WorkingTables(spark) as scratch:
        temp_df = scratch.store(spark.range(3))
        result_df = scratch.keep(scratch.store(spark.range(4)))
    assert not any(files.exists(spark, path) for path in temp_df.inputFiles())
    assert result_df.count() == 4


def test_working_tables_are_written_to_checkpoint_dir(spark):
    materialized = materialize(spark.range(3))
    assert materialized.count() == 3
    assert all(
        spark.conf.get(CHECKPOINT_SETTING) in path for path in materialized.inputFiles()
    )


def test_cluster_does_not_fall_back_to_local_checkpoint_dir():
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        ensure_checkpoint_folder(SimpleNamespace(sparkContext=sc, conf={}))
