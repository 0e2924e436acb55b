"""Tests for the out-of-stock feed load, from API request to publishing. All responses and credentials are synthetic."""

import io
import json
from dataclasses import replace
from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import patch
from urllib.error import HTTPError

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from larder.functions import json_text
from larder.operators.days import DayRange
from larder.plans import feed_files, feed_upkeep
from larder.plans.feed_files import replay_day_files, write_day_files
from larder.plans.feed_load import FeedLoad
from larder.plans.feed_takeover import import_history
from larder.quality.feed import find_feed_gaps
from larder.sources import feed, feed_service
from larder.sources.feed_service import (
    FeedService,
    pull,
    build_requests,
    send_over_http,
)
from larder.storage.lake import Lake
from larder.storage.tiered_table import TieredTable
from tests.comparing import to_multiset, get_physical_plan

FIRST, SECOND, THIRD = (date(2021, 9, day) for day in (1, 2, 3))
NO_DATA_BODY = '{"message": "nothing today"}'


def build_feed_document(*product_ids, day=FIRST):
    return json.dumps(
        [{"date": str(day), "product_id": product_id} for product_id in product_ids]
    )


def create_responses_df(spark, *responses, fetched=datetime(2021, 9, 4)):
    """Create a responses DataFrame from (feed_id, ds, body) tuples, ordered from oldest to newest."""
    rows = [
        (response_id, feed_id, day, fetched, body)
        for response_id, (feed_id, day, body) in enumerate(responses)
    ]
    return spark.createDataFrame(rows, feed.RESPONSE_SCHEMA)


def history(spark, *rows):
    return spark.createDataFrame(rows, feed.HISTORY_SCHEMA)


def create_stub_service(password="made-up"):
    def stub_transport(method, url, headers, payload, timeout):
        if url == "login":
            return json.dumps(
                {"access_token": "t"}
                if json.loads(payload)["password"] == "made-up"
                else {}
            )
        assert (method, headers["Authorization"], timeout) == ("GET", "JWT t", 10)
        if url == "feeds/4":
            raise TimeoutError("no answer")
        return {
            "feeds/1": f"[{payload}]",
            "feeds/2": '{"message": 1}',
            "feeds/3": "<html>",
        }[url]

    return FeedService(
        "login", "feeds/{feed_id}", "loader", password, transport=stub_transport
    )


def test_pull_classifies_responses_by_status(spark):
    feeds_df = spark.createDataFrame([(1,), (1,), (2,), (3,), (4,)], "feed_id bigint")
    responses_df = pull(
        build_requests(feeds_df, [FIRST]), create_stub_service(), connections=2
    )
    assert to_multiset(
        responses_df.select("feed_id", "status", "body", "error")
    ) == to_multiset(
        [
            (1, "data", '[{"date": "2021-09-01"}]', None),
            (2, "no_data", '{"message": 1}', None),
            (3, "invalid", "<html>", None),
            (4, "failed", None, "TimeoutError: no answer"),
        ]
    )


def test_pull_raises_on_failed_login_without_leaking_password(spark):
    with pytest.raises(PythonException, match="no access token") as exc_info:
        pull(
            build_requests(spark.range(1).toDF("feed_id"), [FIRST]),
            create_stub_service("wrong-word"),
        )
    assert "wrong-word" not in str(exc_info.value) + repr(
        create_stub_service("wrong-word")
    )


def test_token_is_reused_until_expiry(monkeypatch):
    clock = SimpleNamespace(now=0, monotonic=lambda: clock.now)
    monkeypatch.setattr(feed_service, "time", clock)
    tokens = replace(
        create_stub_service(),
        transport=lambda *request: json.dumps({"access_token": clock.now}),
    ).tokens()
    used_tokens = []
    for clock.now in (0, 59, 60, 119, 500):
        used_tokens.append(next(tokens))
    assert used_tokens == [0, 0, 60, 60, 500]


def test_send_over_http_returns_body_of_404_response(monkeypatch):
    def raise_not_found(request, timeout):
        assert (request.method, request.data, timeout) == ("GET", b"{}", 10)
        raise HTTPError(
            request.full_url, 404, "Not Found", {}, io.BytesIO(NO_DATA_BODY.encode())
        )

    monkeypatch.setattr(feed_service.request, "urlopen", raise_not_found)
    assert (
        send_over_http("GET", "https://stock.example.com", {}, "{}", 10) == NO_DATA_BODY
    )


@pytest.mark.parametrize("status", [401, 403, 429, 500, 503])
def test_auth_throttling_and_server_errors_are_marked_failed_and_reported_as_gaps(
    spark, status
):
    def failing_transport(method, url, headers, payload, timeout):
        if method == "POST":
            return '{"access_token": "t"}'
        http_error = HTTPError(
            url, status, "Refused", {}, io.BytesIO(b'{"message": "Too Many Requests"}')
        )
        with patch("urllib.request.urlopen", side_effect=http_error):
            return send_over_http(
                method, f"https://stock.example.com/{url}", headers, payload, timeout
            )

    responses_df = pull(
        build_requests(spark.range(1).toDF("feed_id"), [FIRST]),
        replace(create_stub_service(), transport=failing_transport),
    )
    assert to_multiset(responses_df.select("status", "error")) == to_multiset(
        [("failed", f"HTTPError: HTTP Error {status}: Refused")]
    )
    assert to_multiset(
        find_feed_gaps(responses_df, DayRange(FIRST, FIRST))
    ) == to_multiset([(0, FIRST, 1, "failed")])


def test_land_stores_latest_document_and_latest_error_separately(spark, lake):
    load = FeedLoad(lake)
    load.land(
        create_responses_df(
            spark,
            (1, FIRST, "[1]"),
            (1, FIRST, NO_DATA_BODY),
            (2, FIRST, "[2]"),
            (2, FIRST, None),
        )
    )
    load.land(
        create_responses_df(spark, (1, FIRST, "[0]"), fetched=datetime(2021, 9, 2))
    )
    load.land(
        create_responses_df(
            spark, (2, FIRST, "[3]"), (1, FIRST, "[cut"), fetched=datetime(2021, 9, 9)
        )
    )
    landed_df = (
        load.documents.read()
        .union(load.errors.read())
        .select("feed_id", "file_name", "body")
    )
    assert to_multiset(landed_df) == to_multiset(
        [
            (1, "2021-09-01.json", "[1]"),
            (2, "2021-09-01.json", "[3]"),
            (1, "Error_2021-09-01.json", "[cut"),
        ]
    )


def test_load_overwrites_only_partitions_with_a_document(spark, lake):
    load = FeedLoad(lake)
    load.adopt(
        history(
            spark,
            (FIRST, 1, FIRST),
            (FIRST, 2, SECOND),
            (FIRST, 2, SECOND),
            (FIRST, 3, THIRD),
        )
    )
    responses_df = create_responses_df(
        spark,
        (1, FIRST, build_feed_document(2, 2, "x")),
        (2, FIRST, build_feed_document(2, 2**31)),
        (1, SECOND, NO_DATA_BODY),
        (1, THIRD, "[]"),
    )
    for _ in range(2):
        load.run(responses_df, [FIRST, SECOND, THIRD])
        assert to_multiset(load.warehouse.read("fact_oos")) == to_multiset(
            [(2, FIRST), (2, FIRST)]
        )
    assert to_multiset(load.quarantine.read().select("reason")) == to_multiset(
        [("product_id_invalid",)]
    )
    assert to_multiset(
        lake.rejects("fact_oos", THIRD).read().select("reject_reason")
    ) == to_multiset([("product_id:range",)])
    steps_df = (
        lake.log.completed_steps("oos")
        .filter("attempt = 2")
        .select("layer", "row_count", "rejected_rows")
    )
    assert to_multiset(steps_df) == to_multiset(
        [("bronze", 3, 1), ("silver", 2, 1), ("warehouse", 2, 1)]
    )


def test_reloading_one_feed_preserves_other_feeds_for_same_day(spark, lake):
    load = FeedLoad(lake)
    load.run(
        create_responses_df(
            spark,
            (1, FIRST, build_feed_document(1)),
            (2, FIRST, build_feed_document(2)),
        ),
        [FIRST],
    )
    load.run(
        create_responses_df(
            spark, (2, FIRST, build_feed_document(3)), fetched=datetime(2021, 9, 9)
        ),
        [FIRST],
    )
    assert to_multiset(load.warehouse.read("fact_oos")) == to_multiset(
        [(1, FIRST), (3, FIRST)]
    )


def test_restarted_backfill_skips_loaded_days(spark, lake):
    responses_df = create_responses_df(
        spark,
        (1, FIRST, build_feed_document(1, 1, None)),
        (1, SECOND, NO_DATA_BODY),
        (1, THIRD, "[]"),
    )
    requested_days = []

    def fetch_with_transient_failure(days):
        requested_days.extend(days)
        if requested_days == [FIRST, SECOND, THIRD]:
            raise ConnectionError
        return responses_df

    with pytest.raises(ConnectionError):
        FeedLoad(lake).backfill(
            fetch_with_transient_failure, FIRST, THIRD, days_per_step=2
        )
    status_df = FeedLoad(lake).backfill(
        fetch_with_transient_failure, FIRST, THIRD, days_per_step=2
    )
    assert requested_days[3:] == [SECOND, THIRD]
    assert to_multiset(status_df) == to_multiset(
        [
            (FIRST, "loaded", 1, 1, 3, 1, 1),
            (SECOND, "no_data", 1, 0, 0, 0, 0),
            (THIRD, "loaded", 1, 1, 0, 0, 0),
        ]
    )
    assert to_multiset(lake.feed_history.read()) == to_multiset([(FIRST, 1, FIRST)])


def test_backfill_through_bronze_reuses_documents_no_longer_served(spark, lake):
    load = FeedLoad(lake)
    load.land(create_responses_df(spark, (1, FIRST, build_feed_document(1))))
    responses_df = create_responses_df(
        spark,
        (1, FIRST, NO_DATA_BODY),
        (2, FIRST, build_feed_document(2)),
        (2, SECOND, build_feed_document(3)),
    )
    load.backfill(lambda days: responses_df, FIRST, FIRST, through_bronze=True)
    assert to_multiset(load.silver.read()) == to_multiset(
        [(FIRST, 1, FIRST), (FIRST, 2, FIRST)]
    )


def test_in_place_compaction_is_idempotent(spark, lake):
    silver = lake.feed_history
    silver.replace(
        history(
            spark,
            (FIRST, 1, FIRST),
            (FIRST, 1, FIRST),
            (FIRST, 1, SECOND),
            (None, 1, SECOND),
        )
    )
    first_report = to_multiset(feed_upkeep.compact_history(silver.read(), silver))
    assert first_report == to_multiset(
        [(FIRST, 2, 0, 1, 1, True), (SECOND, 2, 1, 0, 1, False)]
    )
    second_report = to_multiset(feed_upkeep.compact_history(silver.read(), silver))
    assert second_report == to_multiset(
        [(FIRST, 1, 0, 0, 1, False), (SECOND, 1, 0, 0, 1, False)]
    )


def test_merge_reports_is_order_independent_and_idempotent(spark, lake):
    early_df = history(spark, (FIRST, 1, FIRST), (SECOND, 1, SECOND))
    late_df = history(spark, (SECOND, 1, THIRD))
    for name, batches in {
        "forward": [early_df, late_df, late_df],
        "backward": [late_df, early_df.limit(0), early_df],
    }.items():
        table = TieredTable(spark, lake.path("warehouse", name), "oos_date")
        for reports_df in batches:
            feed_upkeep.merge_reports(table, reports_df)
        assert to_multiset(table.read()) == to_multiset(
            [(1, FIRST, FIRST, FIRST), (1, SECOND, SECOND, THIRD)]
        )


def test_late_arriving_report_updates_historical_month(spark, lake):
    march_day = date(2021, 3, 9)
    early_reports = [(march_day, 1, march_day), (march_day, 2, march_day)]
    late_reports = [(march_day, 1, SECOND)]
    for reports in (
        early_reports,
        [(FIRST, 1, FIRST)],
        late_reports,
        [(THIRD, 1, THIRD)],
    ):
        feed_upkeep.merge_reports(lake.distinct_stock_outs, history(spark, *reports))
    assert to_multiset(lake.distinct_stock_outs.read()) == to_multiset(
        [
            (1, march_day, march_day, SECOND),
            (2, march_day, march_day, march_day),
            (1, FIRST, FIRST, FIRST),
            (1, THIRD, THIRD, THIRD),
        ]
    )


def test_paginated_history_export_round_trips(spark, tmp_path):
    rows = [
        (day, product_id, THIRD)
        for day in (FIRST, SECOND)
        for product_id in (-1, 2, 10, 2**63 - 1)
    ]
    feed_upkeep.export_history(
        history(spark, *rows, rows[0], (None, 1, THIRD)),
        str(tmp_path / "out"),
        page_size=3,
    )
    lines = [
        line
        for path in Path(tmp_path, "out", "ds=2021-09-03").glob("part-*")
        for line in path.open()
    ]
    assert [len(json.loads(line)) for line in lines] == [3, 3, 2]
    exported_df = spark.read.schema(feed.ELEMENT_SCHEMA).json(str(tmp_path / "out"))
    assert to_multiset(
        exported_df.select(F.col("date"), "product_id", "ds")
    ) == to_multiset(rows)


def test_corrected_response_clears_quarantine_partition(spark, lake):
    for responses in (
        [(1, FIRST, build_feed_document("x")), (1, SECOND, build_feed_document("x"))],
        [(1, FIRST, build_feed_document(1))],
    ):
        feed_upkeep.merge_responses(
            lake.distinct_stock_outs,
            lake.feed_quarantine,
            create_responses_df(spark, *responses),
        )
    assert to_multiset(lake.feed_quarantine.read().select("ds")) == to_multiset(
        [(SECOND,)]
    )


def test_day_files_overwrite_previous_export_and_round_trip(spark, lake, tmp_path):
    root = tmp_path / "export"
    write_day_files(history(spark, (FIRST, 5, FIRST), (FIRST, 5, SECOND)), str(root))
    replay_day_files(FeedLoad(lake), str(root))
    rows = [(FIRST, 1, FIRST), (FIRST, 2**63 - 1, FIRST)]
    write_day_files(history(spark, *rows, rows[0], (None, 1, SECOND)), str(root))

    written_files = {
        str(path.relative_to(root)): json.loads(path.read_text())
        for path in root.rglob("*.json")
    }
    assert written_files == {
        "2021/2021_9/2021_9_1/2021-09-01.json": json.loads(
            build_feed_document(1, 2**63 - 1)
        ),
        "2021/2021_9/2021_9_2/2021-09-02.json": [],
    }
    (root / "2021/2021_9/2021_9_2/Error_2021-09-02.json").write_text(
        build_feed_document(3)
    )
    status_df = replay_day_files(FeedLoad(lake), str(root))
    assert to_multiset(status_df.select("ds", "silver_rows")) == to_multiset(
        [(FIRST, 2), (SECOND, 0)]
    )
    assert to_multiset(lake.feed_history.read()) == to_multiset(rows)


def test_replays_day_file_exceeding_binary_file_max_length(
    spark, lake, tmp_path, session_settings
):
    rows = [(FIRST, product_id, FIRST) for product_id in range(300)]
    write_day_files(history(spark, *rows), str(tmp_path / "export"))
    session_settings(
        {
            "spark.sql.sources.binaryFile.maxLength": "2000",
            "spark.sql.files.maxPartitionBytes": "2000",
        }
    )
    status_df = replay_day_files(FeedLoad(lake), str(tmp_path / "export"))
    assert to_multiset(status_df) == to_multiset([(FIRST, "loaded", 1, 1, 300, 0, 300)])
    assert to_multiset(lake.feed_history.read()) == to_multiset(rows)


def test_day_file_replay_matches_whole_document_parsing_for_any_layout(
    spark, lake, tmp_path, session_settings
):
    # The files are synthetic, and some are intentionally malformed.
    element = build_feed_document(1)[1:-1]
    mixed_elements = "\n,".join(
        [element, "null", build_feed_document("x")[1:-1], '"text"', "[1, 2]"] * 40
    )
    bodies = [
        f"[{mixed_elements}\n]\n",
        "[\n]\n",
        f"[{element}\n]",
        build_feed_document(1, 2),
        f"[{element},{element}\n]\n",
        f"[{element}\r\n]\r\n",
    ]
    bodies += [
        f"[{mixed_elements}\n",
        f"[\n,{element}\n]\n",
        f"[{element}\n]\n,{element}\n",
        f"[{element}\n,\n]\n",
        f"\ufeff[{element}\n]\n",
    ]
    responses = [(0, date(2021, 9, day), body) for day, body in enumerate(bodies, 1)]
    for _, day, body in responses:
        path = tmp_path / f"export/2021/2021_9/2021_9_{day.day}/{day}.json"
        path.parent.mkdir(parents=True)
        path.write_bytes(body.encode())
    baseline_load = FeedLoad(Lake(spark, str(tmp_path / "whole")))
    replay_load = FeedLoad(lake)
    baseline_load.refine(
        create_responses_df(spark, *responses), [day for _, day, _ in responses]
    )
    session_settings({"spark.sql.files.maxPartitionBytes": "1500"})
    assert to_multiset(
        replay_day_files(replay_load, str(tmp_path / "export"))
    ) == to_multiset(baseline_load.day_status.read())
    assert to_multiset(replay_load.silver.read()) == to_multiset(
        baseline_load.silver.read()
    )
    actual_df, expected_df = (
        load.quarantine.read().drop("response_id")
        for load in (replay_load, baseline_load)
    )
    assert actual_df.dtypes == expected_df.dtypes and to_multiset(
        actual_df
    ) == to_multiset(expected_df)


def test_day_file_replay_does_not_parse_file_path_per_line(
    spark, lake, tmp_path, monkeypatch
):
    write_day_files(history(spark, (FIRST, 5, FIRST)), str(tmp_path / "export"))
    plans = []
    original_materialize = feed_files.materialize

    def spy_materialize(df):
        plans.append(get_physical_plan(df))
        return original_materialize(df)

    monkeypatch.setattr(feed_files, "materialize", spy_materialize)
    replay_day_files(FeedLoad(lake), str(tmp_path / "export"))
    (scan_plan,) = (plan for plan in plans if "Scan text" in plan)
    assert "file_path" not in scan_plan


def test_single_element_parsing_matches_document_parsing(spark):
    # The elements are synthetic, and most are intentionally invalid.
    days = [
        '"2021-09-01"',
        '"2021-02-30"',
        '"~"',
        '""',
        '"😀"',
        r'"\u0032021-09-01"',
        "7",
        "null",
    ]
    product_ids = [
        "0",
        "-0",
        "-7",
        '"7"',
        "1.0",
        str(2**63 - 1),
        str(2**63),
        '1,"product_id":2',
        '1,"more":"}]"',
    ]
    bodies = [
        *(
            f'{{"date":{day},"product_id":{product_id}}}'
            for day in days
            for product_id in product_ids
        ),
        '{"Date":1}',
        "{}",
    ]
    rows = [(response_id, FIRST, 0, body) for response_id, body in enumerate(bodies)]
    elements_df = spark.createDataFrame(
        rows, "response_id long, ds date, element_index int, body string"
    )
    documents_df = elements_df.drop("element_index").withColumn(
        "body", F.concat(F.lit("["), "body", F.lit("]"))
    )
    assert to_multiset(feed.read_single_elements(elements_df)) == to_multiset(
        feed.read_elements(documents_df)
    )

    malformed_bodies = [
        '{"a":01}',
        '{"a":1,}',
        '{"a":1}}',
        '{"a":"\t"}',
        '{"a":"\\"}',
        '{"a":-}',
        '{"a":1},{"a":1}',
    ]
    candidates_df = spark.createDataFrame(
        [(body,) for body in bodies + malformed_bodies], "body string"
    )
    assert to_multiset(
        candidates_df.filter(json_text.is_well_formed_element(F.col("body")))
    ) == to_multiset((body,) for body in bodies)


@pytest.mark.parametrize("load_first", [True, False])
def test_loaded_days_take_precedence_over_legacy_history_without_load_dates(
    spark, lake, tmp_path, load_first
):
    legacy_rows = [
        (FIRST, 1),
        (FIRST, 1),
        (SECOND, 2),
        (THIRD, 3),
        (None, 4),
        (FIRST, None),
    ]
    spark.createDataFrame(legacy_rows, "date date, product_id bigint").write.parquet(
        str(tmp_path / "old")
    )
    load = FeedLoad(lake)
    load.adopt(history(spark, (FIRST, 8, FIRST)))
    if not load_first:
        import_history(load, str(tmp_path / "old"), THIRD)
    responses_df = create_responses_df(
        spark,
        (1, FIRST, NO_DATA_BODY),
        (1, SECOND, build_feed_document(9)),
        (1, THIRD, "[]"),
    )
    load.refine(responses_df, [FIRST, SECOND, THIRD])

    assert to_multiset(
        import_history(load, str(tmp_path / "old"), THIRD)
    ) == to_multiset([(6, 4, 1, 1)])
    assert to_multiset(load.silver.read()) == to_multiset(
        [(FIRST, 8, FIRST), (FIRST, 1, FIRST), (FIRST, 9, SECOND)]
    )
    reason_counts_df = (
        lake.table("quarantine/oos_takeover", str(THIRD))
        .read()
        .groupBy("reason")
        .count()
    )
    assert dict(reason_counts_df.collect()) == {
        "day_already_loaded": 2,
        "date_missing": 1,
        "product_id_missing": 1,
    }
