"""Tests for streaming jobs with late-arriving data and failures between a batch write and its checkpoint commit."""

import json
import os
from datetime import date, datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from larder.streaming.feed_ingest import FeedIngest
from larder.streaming.order_files import OrderFilesIngest
from larder.streaming.orders_while_out import OutOfStockOrders
from larder.streaming.product_upsert import ProductUpsert
from larder.streaming.stock_alerts import StockAlerts
from larder.streaming.store_totals import StoreTotals
from tests.comparing import to_multiset

DAY, LATER = date(2021, 3, 27), date(2021, 11, 1)


@pytest.fixture
def deliver(spark, lake, tmp_path):
    """Provide a helper that writes a list of rows per input stream, runs the job to completion and returns its result.

    With `fail_after_write`, an initial run fails right after writing the batch, forcing Spark to replay it.
    """

    def run_job(job):
        input_dirs = [
            str(tmp_path / f"inbox{index}") for index in range(len(job.inputs))
        ]
        job.start(*job.watch(*input_dirs)).awaitTermination()

    def write_inputs_and_run(job_class, *input_batches, fail_after_write=False):
        class FailingJob(job_class):
            def store(self, batch_df, batch_id):
                super().store(batch_df, batch_id)
                raise ConnectionError("stopped")

        for index, (schema, rows) in enumerate(
            zip(job_class.inputs, input_batches, strict=True)
        ):
            input_dir = tmp_path / f"inbox{index}"
            if job_class is OrderFilesIngest:
                for path, text in rows:
                    (input_dir / path).parent.mkdir(parents=True, exist_ok=True)
                    (input_dir / path).write_text(text)
            else:
                spark.createDataFrame(rows, schema).coalesce(1).write.parquet(
                    str(input_dir), mode="append"
                )
        if fail_after_write:
            with pytest.raises(StreamingQueryException, match="stopped"):
                run_job(FailingJob(lake))
        run_job(job_class(lake))
        return to_multiset(job_class(lake).result())

    return write_inputs_and_run


def test_each_stock_out_is_published_once(deliver, lake):
    def create_response(response_id, *product_ids):
        body = json.dumps(
            [{"date": str(DAY), "product_id": product_id} for product_id in product_ids]
        )
        return response_id, 1, LATER, datetime(2021, 11, 2), body

    assert deliver(FeedIngest, [create_response(1, 5, 5)]) == to_multiset([(5, DAY)])
    error_responses = [
        (3, 1, DAY, datetime(2021, 11, 2), '{"message": ""}'),
        (4, 1, DAY, datetime(2021, 11, 2), None),
    ]
    assert deliver(
        FeedIngest,
        [create_response(2, 5, 6, "7"), *error_responses],
        fail_after_write=True,
    ) == to_multiset([(5, DAY), (6, DAY)])
    quarantined_df = FeedIngest(lake).quarantine.read().select("response_id", "reason")
    assert to_multiset(quarantined_df) == to_multiset(
        [(2, "product_id_invalid"), (3, "message")]
    )


def test_order_files_are_appended_under_their_load_date(deliver, lake):
    date_dir = "orders/2021/2021_11/2021_11_1"
    header = "order_id,client_id,product_id,quantity,order_date\n"
    deliver(
        OrderFilesIngest,
        [
            (f"{date_dir}/a.csv", f"{header}1,1,1,2,{DAY}\n"),
            ("clients/x.csv", "id\n1\n"),
        ],
    )
    # The second record is intentionally malformed.
    late_file = (
        f"{date_dir}/b.csv",
        f"{header}1,1,1,2,{DAY}\nx,1,1,1,{DAY}\n1,1,1,1,2021-01-31\n",
    )
    assert deliver(OrderFilesIngest, [late_file], fail_after_write=True) == to_multiset(
        [(LATER, 2, 4, 1, 2, 4)]
    )
    job = OrderFilesIngest(lake)
    assert to_multiset(job.silver.read()) == to_multiset(
        [(LATER, 1, 1, 1, 2, DAY, None)] * 2
    )
    assert to_multiset(
        job.quarantine.read().select("file_path", "reject_reason")
    ) == to_multiset([(late_file[0], "order_id:type")])


def test_upsert_does_not_overwrite_newer_product_with_stale_row(deliver):
    deliver(ProductUpsert, [(1, None, None, 2, LATER), (2, "stays", 1, 9, DAY)])
    result = deliver(ProductUpsert, [(1, "old", 1, 1, DAY)] * 2, fail_after_write=True)
    assert result == to_multiset(
        [(1, None, None, 102, DAY, LATER), (2, "stays", 1, 9, DAY, DAY)]
    )


def test_late_order_line_is_counted_once_for_its_order_date(deliver):
    deliver(StoreTotals, [(1, 1, 1, 3, DAY, None), (2, 1, 1, 1, LATER, 7)])
    result = deliver(
        StoreTotals,
        [(3, 1, 1, -2, DAY, None), (4, None, 1, 1, DAY, None)],
        fail_after_write=True,
    )
    assert result == to_multiset([(None, DAY, 2, 3, 2), (7, LATER, 1, 1, 0)])


def test_late_row_filling_date_gap_triggers_all_resulting_alerts(deliver):
    days = [DAY + timedelta(days=offset) for offset in range(9)]
    assert deliver(
        StockAlerts, [(day, 1, LATER) for day in days if day != days[3]]
    ) == to_multiset([])
    expected_alerts = to_multiset((1, day) for day in days[6:])
    assert (
        deliver(StockAlerts, [(days[3], 1, LATER)], fail_after_write=True)
        == expected_alerts
    )
    assert deliver(StockAlerts, [(day, 1, LATER) for day in days]) == expected_alerts


def test_order_line_is_joined_once_regardless_of_arrival_order(deliver):
    early_line, late_line, same_batch_line, in_stock_line = (
        (product_id, 1, product_id, 1, DAY, None) for product_id in range(4)
    )
    assert deliver(
        OutOfStockOrders,
        [early_line, early_line, in_stock_line],
        [(DAY, 1, DAY), (LATER, 3, LATER)],
    ) == to_multiset([])
    stock_out_reports = [(DAY, 0, LATER), (DAY, 0, LATER), (DAY, 2, DAY)]
    expected_matches = to_multiset([early_line, early_line, late_line, same_batch_line])
    assert (
        deliver(
            OutOfStockOrders,
            [late_line, same_batch_line],
            stock_out_reports,
            fail_after_write=True,
        )
        == expected_matches
    )
    assert deliver(OutOfStockOrders, [], stock_out_reports) == expected_matches


def test_backlog_is_processed_in_bounded_micro_batches(spark, lake, tmp_path):
    job = StoreTotals(lake)
    input_dir = str(tmp_path / "inbox")
    job.batch_bytes = 1
    for _ in range(3):
        spark.createDataFrame([(1, 1, 1, 2, DAY, 7)], job.inputs[0]).coalesce(
            1
        ).write.parquet(input_dir, mode="append")
    query = job.start(*job.watch(input_dir))
    query.awaitTermination()
    assert [progress.numInputRows for progress in query.recentProgress] == [1, 1, 1]
    assert to_multiset(job.result()) == to_multiset([(7, DAY, 3, 6, 0)])


def test_late_file_with_old_modification_time_is_processed(spark, lake, tmp_path):
    job = StoreTotals(lake)
    input_dir = tmp_path / "inbox"
    for name, modified_at in {
        "new": datetime(2021, 11, 1),
        "old": datetime(2020, 1, 1),
    }.items():
        spark.createDataFrame([(1, 1, 1, 2, DAY, 7)], job.inputs[0]).coalesce(
            1
        ).write.parquet(str(input_dir / name))
        for path in (input_dir / name).iterdir():
            os.utime(path, (modified_at.timestamp(), modified_at.timestamp()))
        job.start(*job.watch(str(input_dir))).awaitTermination()
    assert to_multiset(job.result()) == to_multiset([(7, DAY, 2, 4, 0)])


def test_small_upsert_batch_does_not_rewrite_compacted_files(deliver, lake):
    deliver(
        ProductUpsert, [(product_id, "tea", 1, 4, DAY) for product_id in range(100)]
    )
    compacted_files = ProductUpsert(lake).settled.read().inputFiles()
    deliver(ProductUpsert, [(7, "coffee", 1, 4, LATER)], fail_after_write=True)
    assert ProductUpsert(lake).settled.read().inputFiles() == compacted_files
    assert to_multiset(
        ProductUpsert(lake).result().filter("product_id = 7")
    ) == to_multiset([(7, "coffee", 1, 4, DAY, LATER)])
