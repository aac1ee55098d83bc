import csv
import gzip
import math
import random
import re
from datetime import date

import pytest
from pyspark.sql import functions as F

from courtcast import cli
from courtcast.history.logs import read_history
from courtcast.sources import csv as reading
from courtcast.sources import csv_headers, files
from courtcast.sources.csv import overwrite_csv, read_csv
from courtcast.sources.tables import Tables
from tests.support import (
    assert_same_rows,
    executed_plan,
    parse_utc_timestamp,
    run_sql,
    settings,
    values,
)

PEOPLE_SCHEMA = "id int, name string"
SMALL_SPLIT_SETTINGS = {"spark.sql.files.maxPartitionBytes": "16k"}
# Synthetic names that cover CSV edge cases other than line breaks.
NAMES = [
    "plain",
    " padded ",
    'say "hi"',
    "a,b",
    '"',
    '",',
    "back\\",
    "#",
    "é語\u2028",
    "id",
]


def write_csv_file(path, header, rows, **dialect):
    path.parent.mkdir(parents=True, exist_ok=True)
    opener = gzip.open if path.suffix == ".gz" else open
    with opener(
        path, "wt", newline="", encoding=dialect.pop("encoding", "utf-8")
    ) as file:
        csv.writer(file, **dialect).writerows([header, *rows])


def count_non_empty_partitions(df):
    return df.select(F.spark_partition_id()).distinct().count()


def test_csv_round_trip_preserves_text_and_precision(spark, tmp_path):
    # Synthetic strings that cover CSV edge cases.
    texts = [
        None,
        "",
        " ",
        " a ",
        '"',
        'a,"b"',
        "a\\",
        "a\r\nb",
        "\r",
        "\n\n",
        "#",
        "null",
        "é\0",
    ]
    timestamp = parse_utc_timestamp("2021-03-04T05:06:07.123456")
    schema = "id int, text string, number double, at timestamp, day date, last string"
    rows = [
        (n, text, 0.1 + n / 3, timestamp, timestamp.date(), text)
        for n, text in enumerate(texts)
    ]
    df = spark.createDataFrame([*rows, (99, *[None] * 5)], schema)
    overwrite_csv(df, str(tmp_path))
    assert_same_rows(read_csv(spark, str(tmp_path), schema), df, tolerance=0)


def test_csv_is_read_by_trimmed_header_name(spark, tmp_path):
    (tmp_path / "in.csv").write_bytes(b" NAME ,extra, Id\r\nAda,x,1\r\n,y,2\r\n")
    df = read_csv(spark, str(tmp_path / "in.csv"), PEOPLE_SCHEMA)
    assert values(df, "id", "name", by="id") == [(1, "Ada"), (2, None)]


def test_csv_reports_missing_columns_and_rejects_invalid_types(spark, tmp_path):
    (tmp_path / "in.csv").write_text("id\nseven\n")
    with pytest.raises(ValueError, match="name"):
        read_csv(spark, str(tmp_path), PEOPLE_SCHEMA)
    with pytest.raises(Exception, match="FAILED_READ_FILE|MALFORMED"):
        read_csv(spark, str(tmp_path), PEOPLE_SCHEMA, optional=["name"]).collect()


def test_csv_files_are_unioned_by_name(spark, tmp_path):
    (tmp_path / "a one.csv").write_text("id,name\n1,Ada\n")
    (tmp_path / "b.csv").write_text("name,extra,id\nBo,x,2\n")
    (tmp_path / "c.csv").write_text("id\n3\n")
    df = read_csv(spark, str(tmp_path), PEOPLE_SCHEMA, optional=["name"])
    assert values(df, "id", "name", by="id") == [(1, "Ada"), (2, "Bo"), (3, None)]


def test_odds_csv_without_ids_gets_generated_ids(spark, tmp_path):
    text = " Date,HOME ,Away,MoneyLine_Home\n2021-01-01,a,b,-150\n2021-01-01,a,b,\n"
    (tmp_path / "historical_odds.csv").write_text(text)
    odds = Tables(spark, str(tmp_path)).read("historical_odds")
    assert values(
        odds, "odds_id", "game_date", "moneyline_home", "total_line", by="odds_id"
    ) == [
        (0, "2021-01-01", -150.0, None),
        (1, "2021-01-01", None, None),
    ]


def test_large_odds_file_is_split_into_multiple_partitions(spark, sample_dir, tmp_path):
    odds = Tables(spark, sample_dir).read("historical_odds").toArrow()
    rows = [row.values() for row in odds.to_pylist()]
    header = [f" {name.upper()}" for name in odds.column_names]
    write_csv_file(
        tmp_path / "historical_odds.csv", header, rows, quoting=csv.QUOTE_NOTNULL
    )
    with settings(spark, SMALL_SPLIT_SETTINGS):
        split_df = Tables(spark, str(tmp_path)).read("historical_odds")
        multiline_df = Tables(spark, str(tmp_path), ["historical_odds"]).read(
            "historical_odds"
        )
        assert (
            count_non_empty_partitions(split_df) > 20
            and count_non_empty_partitions(multiline_df) == 1
        )
        for df in (split_df, multiline_df):
            assert_same_rows(df, odds, tolerance=0)


@pytest.mark.parametrize("splits", [{}, SMALL_SPLIT_SETTINGS])
def test_row_ids_follow_file_order_regardless_of_partitioning(spark, tmp_path, splits):
    rows = [(n, NAMES[n % len(NAMES)]) for n in range(9000)]
    for name, file_rows in {
        "a.csv": rows[:10],
        "b.csv": rows[10:7000],
        "c.csv": rows[7000:],
    }.items():
        write_csv_file(tmp_path / name, ["id", "name"], file_rows)
    with settings(spark, splits):
        df = read_csv(
            spark, str(tmp_path), f"place bigint, {PEOPLE_SCHEMA}", row_id="place"
        )
        assert sorted(df.collect()) == [(n, n, name) for n, name in rows]


@pytest.mark.parametrize("text", ['1,"a\n2,b"\n', '1,"a""\r\n"\n', '1,"\n\n"\n'])
def test_embedded_line_break_raises_unless_multiline_is_enabled(spark, tmp_path, text):
    (tmp_path / "in.csv").write_bytes(f"id,name\n{text}".encode())
    with pytest.raises(Exception, match="in.csv has an open quote"):
        read_csv(spark, str(tmp_path / "in.csv"), PEOPLE_SCHEMA).filter(
            "id = 2"
        ).count()
    df = read_csv(spark, str(tmp_path / "in.csv"), PEOPLE_SCHEMA, multiline=True)
    assert [(row.id, "\n" in row.name) for row in df.collect()] == [(1, True)]


@pytest.mark.parametrize("multiline", [False, True])
def test_parses_number_and_null_formats_from_other_tools(spark, tmp_path, multiline):
    lines = [
        "pts,line,day,note",
        "110.0,+150,2021-01-02,NA",
        " 7 ,-inf,NaT, x ",
        '"",N/A,null,""',
    ]
    (tmp_path / "in.csv").write_text("\n".join(lines))
    schema = "pts int, line double, day date, note string"
    assert read_csv(
        spark, str(tmp_path / "in.csv"), schema, multiline=multiline
    ).collect() == [
        (110, 150.0, date(2021, 1, 2), "NA"),
        (7, -math.inf, None, " x "),
        (None, None, None, ""),
    ]


@pytest.mark.parametrize(
    "line, fault", [("1", "record"), ("1,a,b", "record"), ("1.5,a", "id")]
)
def test_rejects_malformed_records(spark, tmp_path, line, fault):
    (tmp_path / "in.csv").write_text(f"id,name\n0,6'7\" tall\n{line}\n")
    with pytest.raises(Exception, match=f"in.csv has a MALFORMED {fault}: 1"):
        read_csv(spark, str(tmp_path / "in.csv"), PEOPLE_SCHEMA).select(
            "name"
        ).collect()


@pytest.mark.parametrize(
    "last_name, is_split", [("one line", True), ("two\nlines", False)]
)
def test_output_is_splittable_unless_values_contain_line_breaks(
    spark, tmp_path, last_name, is_split
):
    names = [*[*NAMES, "", " ", None] * 1000, last_name]
    df = spark.createDataFrame(list(enumerate(names)), PEOPLE_SCHEMA)
    path = str(tmp_path / "table")
    overwrite_csv(df.coalesce(1), path)
    with settings(spark, SMALL_SPLIT_SETTINGS):
        assert (
            count_non_empty_partitions(read_csv(spark, path, PEOPLE_SCHEMA)) > 1
        ) == is_split
        assert_same_rows(read_csv(spark, path, PEOPLE_SCHEMA), df)


def test_file_added_to_output_directory_is_unioned_by_name(spark, tmp_path):
    overwrite_csv(
        spark.createDataFrame([(1, "Ada")], PEOPLE_SCHEMA), str(tmp_path / "table")
    )
    write_csv_file(tmp_path / "table" / "more.csv", ["name", "id"], [("Bo", 2)])
    df = read_csv(spark, str(tmp_path / "table"), PEOPLE_SCHEMA)
    assert sorted(df.collect()) == [(1, "Ada"), (2, "Bo")]


@pytest.mark.parametrize(
    "case", ["split", "multiline", "storage of Spark only", "no broadcast"]
)
def test_files_with_different_headers_are_unioned_in_one_scan(
    spark, tmp_path, monkeypatch, case
):
    rng, expected = random.Random(0), []
    names = NAMES + ["two\nlines", '"\r\n\r\n",'] * (case == "multiline")
    headers = [["id", "name"], ["Name ", "ID"], ["", "name", "a,b", "", "id"], ["id"]]
    for index in range(24):
        header = headers[index % len(headers)]
        has_name = len(header) > 1
        people = [
            (len(expected) + n, rng.choice(names))
            for n in range(rng.choice([0, 3, 2000]))
        ]
        expected += [(key, name if has_name else None) for key, name in people]
        records = [{"id": key, "name": name} for key, name in people]
        rows = [
            [row.get(column.strip().lower(), "x") for column in header]
            for row in records
        ]
        write_csv_file(
            tmp_path
            / f"100% é+{index % 3}"
            / f"{index} a{rng.choice(['.csv', '.csv.gz'])}",
            header,
            rows,
            lineterminator=rng.choice(["\n", "\r\n"]),
            encoding=rng.choice(["utf-8", "utf-8-sig"]),
        )
    (tmp_path / "empty.csv").touch()
    (tmp_path / "joined.csv").write_text("\n \nid,name\n-1,a\n\nid,name\n-2,b")
    if case == "storage of Spark only":
        monkeypatch.setattr(
            files, "locate_for_tasks", lambda *_: open(tmp_path / "absent")
        )
    if case == "no broadcast":
        monkeypatch.setattr(reading, "_MAX_BROADCAST_FILES", 0)

    with settings(
        spark, {**SMALL_SPLIT_SETTINGS, "spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        df = read_csv(
            spark, str(tmp_path), PEOPLE_SCHEMA, ["name"], multiline=case == "multiline"
        )
        assert sorted(df.collect()) == [(-2, "b"), (-1, "a"), *expected]
        plan = executed_plan(df)
    assert plan.count("FileScan text") == 1 and "FileScan csv" not in plan
    assert bool(re.search(r"\bExchange", plan)) == (case == "no broadcast")


def test_header_discovery_avoids_full_reads_and_collecting_files(
    spark, tmp_path, monkeypatch
):
    rng = random.Random(0)
    for index in range(30):
        path = tmp_path / f"{index}.csv.gz"
        rows = [(n, rng.randbytes(50).hex()) for n in range(6000)]
        write_csv_file(path, ["name", "id"] if index < 10 else ["id", "name"], rows)
        # Truncate the file so that reading it to the end would fail.
        path.write_bytes(path.read_bytes()[:-1000])
    headers = csv_headers.find_headers(spark, str(tmp_path), {}).distinct
    assert [(header.line, header.n_files) for header in headers] == [
        ("id,name", 20),
        ("name,id", 10),
    ]
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        spark.read.text(str(tmp_path)).count()

    monkeypatch.setattr(csv_headers, "MAX_HEADERS", 1)
    with pytest.raises(ValueError, match="different headers"):
        csv_headers.find_headers(spark, str(tmp_path), {})


def test_collect_builds_history_from_season_partitioned_csv(spark, odd_dir, tmp_path):
    rng = random.Random(0)
    for table in ("team_game_logs", "season_ratings"):
        rows = Tables(spark, odd_dir).read(table).toArrow().to_pylist()
        for index, season in enumerate(sorted({row["season"] for row in rows})):
            # In alternating files, the season appears only in the partition directory name.
            header = [name for name in rows[0] if name != "season" or index % 2]
            rng.shuffle(header)
            season_rows = [
                [row[name] for name in header]
                for row in rows
                if row["season"] == season
            ]
            path = tmp_path / f"{table}.csv" / f"season={season}" / "landed.csv"
            write_csv_file(path, header, season_rows)

    history_path = str(tmp_path / "history")
    multiline_args = ["--multiline", "team_game_logs", "season_ratings"]
    cli.main(
        ["collect", f"--data={tmp_path}", f"--history={history_path}", *multiline_args]
    )
    assert_same_rows(
        read_history(spark, history_path), run_sql(odd_dir, "build_history")
    )


def test_partition_column_missing_from_header_is_required_in_path(spark, tmp_path):
    write_csv_file(tmp_path / "NAME=a b+c" / "in.csv", ["id"], [[1]])
    assert read_csv(
        spark, str(tmp_path), PEOPLE_SCHEMA, from_folders=["name"]
    ).collect() == [(1, "a b+c")]
    write_csv_file(tmp_path / "loose.csv", ["id"], [[2]])
    with pytest.raises(
        Exception, match="loose.csv has neither a column nor a folder for name"
    ):
        read_csv(spark, str(tmp_path), PEOPLE_SCHEMA, from_folders=["name"]).collect()
