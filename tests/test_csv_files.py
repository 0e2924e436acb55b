"""Tests for reading raw CSV snapshots. The files are synthetic, and some are deliberately malformed."""

import random
from datetime import date
from functools import reduce

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions.day_folders import (
    format_day_folder,
    format_day_folder_column,
    parse_folder_day,
    extract_day_from_path,
)
from larder.model.shop import get_csv_schema
from larder.plans.csv_refresh import CsvRefresh
from larder.sources.csv_files import (
    get_invalid_records,
    filter_data_files,
    get_valid_records,
    read_records,
)
from larder.sources.raw_files import read_raw_files
from tests.comparing import to_multiset
from tests.odd_tables import EDGE_CASE_TEXTS, format_csv

FIRST = date(2021, 9, 30)
SECOND = date(2021, 10, 1)
HEADER = ["client_id", "fullname"]


def create_client_files_df(spark, *csv_texts, day=FIRST):
    rows = [
        (f"clients/{format_day_folder(day)}/{index}.csv", text)
        for index, text in enumerate(csv_texts)
    ]
    return spark.createDataFrame(rows, "file_path string, file_text string")


def read_client_records(spark, *csv_texts):
    return read_records(
        filter_data_files(create_client_files_df(spark, *csv_texts)),
        get_csv_schema("clients"),
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_round_trip_preserves_arbitrary_text(spark, line_end):
    rng = random.Random(3)
    names = EDGE_CASE_TEXTS + [
        "".join(rng.choices('a ,"\\\n\r🙂', k=rng.randrange(8))) for _ in range(1200)
    ]
    rows = [*enumerate(names), (None, '",' * 100_000)]
    records_df = read_client_records(spark, format_csv(HEADER, rows, line_end))
    assert to_multiset(get_valid_records(records_df)) == to_multiset(
        (FIRST, client_id, name or None) for client_id, name in rows
    )
    assert to_multiset(records_df.select("record_no")) == to_multiset(
        (index + 1,) for index in range(len(rows))
    )


def test_parses_each_file_with_its_own_header(spark):
    csv_texts = [
        "fullname,area,client_id\na,x,1",
        "\n\nclient_id\n\n2\n",
        '"client_id","fullname"\r\n"3",c\r\n',
        "",
        "id",
    ]
    assert to_multiset(
        get_valid_records(read_client_records(spark, *csv_texts)).drop("ds")
    ) == to_multiset([(1, "a"), (2, None), (3, "c")])


def test_invalid_records_include_record_number_reason_and_raw_text(spark):
    records_df = read_client_records(
        spark, "client_id,fullname\n1,a\n2\n3,a,b\n 4,a\n9223372036854775808,a\n"
    )
    assert to_multiset(
        get_invalid_records(records_df).drop("ds", "file_path")
    ) == to_multiset(
        [
            (2, "field_count", "2"),
            (3, "field_count", "3,a,b"),
            (4, "client_id:type", " 4,a"),
            (5, "client_id:type", "9223372036854775808,a"),
        ]
    )


def test_unclosed_quote_does_not_consume_later_records(spark):
    records_df = read_client_records(spark, 'client_id,fullname\n1,"open\n2,b\n')
    assert to_multiset(get_valid_records(records_df).drop("ds")) == to_multiset(
        [(1, '"open'), (2, "b")]
    )


def test_day_folders_require_unpadded_and_consistent_date_parts(spark):
    assert format_day_folder(date(2021, 9, 1)) == "2021/2021_9/2021_9_1"
    assert parse_folder_day("/lake/2021/2021_9/2021_9_1") == date(2021, 9, 1)
    assert parse_folder_day("/lake/2021/2021_9/notes") is None
    invalid_folders = [
        "2021/2021_09/2021_09_1",
        "2021/2021_2/2021_2_30",
        "2020/2021_9/2021_9_1",
        "2021/2021_8/2021_9_1",
    ]
    folders_df = spark.createDataFrame(
        [(folder,) for folder in ["2021/2021_9/2021_9_1", *invalid_folders]],
        "folder string",
    )
    round_trip_col = format_day_folder_column(
        extract_day_from_path(F.concat(F.lit("t/"), "folder", F.lit("/a.csv")))
    )
    assert to_multiset(folders_df.select(round_trip_col)) == to_multiset(
        [("2021/2021_9/2021_9_1",)] + [(None,)] * len(invalid_folders)
    )


def test_rebuild_overwrites_only_input_date_partitions(spark, lake):
    files_df = create_client_files_df(spark, "client_id\n1\nx").union(
        create_client_files_df(spark, "client_id\n2\ny", day=SECOND)
    )
    CsvRefresh(lake, "clients", files_df).rebuild_days()
    refresh = CsvRefresh(
        lake, "clients", create_client_files_df(spark, "client_id\n", day=SECOND)
    )
    assert to_multiset(refresh.rebuild_days()) == to_multiset([(FIRST, 1, None)])
    assert to_multiset(refresh.quarantine.read().select("ds", "record")) == to_multiset(
        [(FIRST, "x")]
    )
    assert to_multiset(refresh.day_counts.read()) == to_multiset(
        [(FIRST, 1, 2, 1, 1), (SECOND, 1, 0, 0, 0)]
    )


def test_refresh_loads_latest_snapshot_by_date_and_logs_row_counts(spark, lake):
    files_df = create_client_files_df(spark, "client_id\n1").union(
        create_client_files_df(spark, "client_id\n2\n2\nx", day=SECOND)
    )
    assert to_multiset(
        CsvRefresh(lake, "clients", files_df).refresh_latest()
    ) == to_multiset([(2, None), (2, None)])
    steps_df = lake.log.completed_steps("csv_refresh")
    assert to_multiset(
        steps_df.select("ds", "row_count", "rejected_rows")
    ) == to_multiset([(SECOND, 2, 1)])


def test_replication_deltas_track_duplicate_row_counts(spark, lake):
    files_df = create_client_files_df(spark, "client_id\n1\n1\n1\n2").union(
        create_client_files_df(spark, "client_id\n1\n3\n3", day=SECOND)
    )
    refresh = CsvRefresh(lake, "clients", files_df)
    assert to_multiset(refresh.replicate().select("client_id", "delta")) == to_multiset(
        [(1, -2), (2, -1), (3, 2)]
    )
    assert to_multiset(refresh.replica.read()) == to_multiset(
        [(1, None, 1), (3, None, 2)]
    )


def test_replication_resumes_from_last_applied_snapshot(spark, lake):
    third_day = date(2021, 10, 5)

    def replicate(*csv_texts):
        dated_texts = zip(csv_texts, (FIRST, SECOND, third_day), strict=False)
        snapshot_dfs = [
            create_client_files_df(spark, text, day=day) for text, day in dated_texts
        ]
        deltas_df = CsvRefresh(
            lake, "clients", reduce(DataFrame.union, snapshot_dfs)
        ).replicate()
        return to_multiset(deltas_df.drop("fullname"))

    replicate("client_id\n1", "client_id\n1\n2")
    for _ in range(2):
        assert replicate(
            "no longer read", "client_id\n1\n2", "client_id\n2"
        ) == to_multiset([(SECOND, 2, 1), (third_day, 1, -1)])
    with pytest.raises(RuntimeError, match="differs"):
        replicate("", "", "client_id\n7")
    with pytest.raises(FileNotFoundError, match="is gone"):
        replicate("client_id\n1")


def test_refresh_latest_does_not_read_older_raw_files(
    spark, lake, tmp_path, session_settings
):
    session_settings({"spark.sql.sources.binaryFile.maxLength": "20"})
    for day, text in {
        FIRST: "a file that is too long to be read",
        SECOND: "client_id\n1",
    }.items():
        folder = tmp_path / "raw/clients" / format_day_folder(day)
        folder.mkdir(parents=True)
        (folder / "a.csv").write_text(text)
    files_df = read_raw_files(spark, str(tmp_path / "raw"))
    with pytest.raises(Py4JJavaError, match="exceeds the max length"):
        files_df.collect()
    assert to_multiset(
        CsvRefresh(lake, "clients", files_df).refresh_latest()
    ) == to_multiset([(1, None)])


def test_reads_raw_files_with_paths_relative_to_root(spark, tmp_path):
    root = tmp_path / "raw files+more"
    for name, text in {
        "t/a b+c%.csv": "x\r\né\n",
        "t/notes.txt": "no",
        "t/_temporary/b.csv": "half",
    }.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(text.encode())
    files_df = read_raw_files(spark, str(root), "*.csv")
    assert to_multiset(files_df.select("file_path", "file_text")) == to_multiset(
        [("t/a b+c%.csv", "x\r\né\n")]
    )
