"""Tests for erasing clients from a raw file archive. Clients are fictional; some records are deliberately malformed."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from larder.plans.erasure import erase_unlisted_clients
from larder.storage import files
from tests.comparing import to_multiset

# Maps each file path to its contents before and after erasing every client except client 1.
CSV_ERASURE_CASES = {
    "clients/a.csv": (
        '\r\nfullname,client_id\r\n"Gone,\nfor good",2\r\n\r\nAnn,1\r\nGone,"3"',
        "\r\nfullname,client_id\r\n\r\nAnn,1\r\n",
    ),
    "orders/_temporary/b.csv": (
        "client_id,x\n2\n 2,a\n2.0,b\n,c\n01,d",
        "client_id,x\n 2,a\n2.0,b\n,c\n01,d",
    ),
    "orders/c.csv": ("order_id\n2\n",) * 2,
    "orders/d.csv": ("",) * 2,
    "products/e.csv": ("client_id\n2\n",) * 2,
}


def test_interrupted_erasure_resumes_and_rewrites_only_affected_files(
    spark, lake, tmp_path, monkeypatch
):
    archive_dir = tmp_path / "archive"
    archive_dir.mkdir()
    for file_id, (path, (text, _)) in enumerate(CSV_ERASURE_CASES.items()):
        pq.write_table(
            pa.table({"file_id": [file_id], "file_path": [path], "file_text": [text]}),
            archive_dir / f"{file_id}",
        )
    original_mtimes = {
        path.name: path.stat().st_mtime_ns for path in archive_dir.iterdir()
    }
    clients_df = spark.range(1, 2).toDF("client_id")
    original_replace_file = files.replace_file

    def fail_on_second_file(spark, source, target):
        if target.endswith("/1"):
            raise ConnectionError
        original_replace_file(spark, source, target)

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(files, "replace_file", fail_on_second_file)
        erase_unlisted_clients(str(archive_dir), clients_df, lake.erasures)
    for expected_erased in (1, 0):
        counts_df = erase_unlisted_clients(str(archive_dir), clients_df, lake.erasures)
        assert to_multiset(counts_df) == to_multiset(
            [(0, 0, 1), (1, expected_erased, 4), (2, 0, 1), (3, 0, 0)]
        )

    assert dict(spark.read.parquet(str(archive_dir)).drop("file_id").collect()) == {
        path: CSV_ERASURE_CASES[path][1] for path in CSV_ERASURE_CASES
    }
    assert to_multiset(lake.erasures.read()) == to_multiset([(0, 2, 1), (1, 1, 4)])
    assert files.list_names(spark, str(archive_dir)) == sorted(
        original_mtimes
    ) and not list(archive_dir.glob("_*"))
    assert {
        name
        for name in original_mtimes
        if (archive_dir / name).stat().st_mtime_ns != original_mtimes[name]
    } == {"0", "1"}
