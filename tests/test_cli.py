"""End-to-end tests for the CLI, run against the edge-case tables."""

import json
from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest

from larder import cli
from larder.model.sql import ACCEPTED_LINES
from larder.plans import sql as plans_sql
from larder.quality.sql import ORPHAN_KEYS_SQL
from larder.settings import Settings, SettingsError
from larder.sinks.database import DatabaseWarehouse
from larder.sinks.warehouse import LakeWarehouse
from larder.sources import feed_service
from larder.sources.database import embedded_database
from larder.sources.named_tables import read_table
from larder.streaming.sql import STORE_TOTALS_SQL
from larder.streaming.store_totals import StoreTotals
from tests.comparing import assert_matches_sql, to_multiset, connect


@pytest.fixture
def larder(spark, lake, odd_tables, tmp_path):
    """Return a CLI runner configured with the test lake, the edge-case tables and any extra settings sections."""

    def run_cli(command, *args, **sections):
        sections = {
            "lake": {"root": lake.root},
            "source": {"exports": odd_tables},
            "feed": {"responses": f"{odd_tables}/oos_responses.parquet"},
            **sections,
        }
        lines = (
            f"{name}.{key} = {json.dumps(value)}\n"
            for name in sections
            for key, value in sections[name].items()
        )
        (tmp_path / "larder.toml").write_text("".join(lines))
        cli.main(
            [
                "--settings",
                str(tmp_path / "larder.toml"),
                *command.split(),
                *map(str, args),
            ]
        )

    return run_cli


def write_file(path: Path, text: str) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(text)


def test_loads_lake_and_runs_reports(spark, larder, lake, odd_tables, capsys):
    larder(
        "load-shop --day 2021-11-17 --tables orders,clients,products,aisles,departments,stores"
    )
    assert "fact_orders" in capsys.readouterr().out
    larder("compact-feed --history", f"{odd_tables}/oos_history.parquet")
    larder("load-calendar --day 2021-11-17")
    larder("infer-clients")
    larder("report orders_backdated")
    larder("report star_orphan_keys --exports", odd_tables)
    larder("show-log --day 2021-11-17")
    assert "calendar" in capsys.readouterr().out

    warehouse = LakeWarehouse(lake)
    assert_matches_sql(
        warehouse.read("fact_orders"), plans_sql.PUBLISHED_ORDERS_SQL, odd_tables
    )
    assert_matches_sql(
        warehouse.read("dim_clients_complete"),
        plans_sql.CLIENTS_WITH_INFERRED_SQL,
        odd_tables,
    )
    assert_matches_sql(
        lake.table("reports", "star_orphan_keys").read(), ORPHAN_KEYS_SQL, odd_tables
    )
    calendar_df = warehouse.read("dim_time").withColumnRenamed(
        "action_date", "order_date"
    )
    assert (
        warehouse.read("fact_orders")
        .join(calendar_df, "order_date", "left_anti")
        .isEmpty()
    )
    assert to_multiset(read_table(spark, lake.root, "shop_orders")) == to_multiset(
        read_table(spark, odd_tables, "shop_orders")
    )
    assert not lake.table("reports", "orders_backdated").read().isEmpty()


def test_loads_database_warehouse_with_layers_as_separate_tasks(
    spark, larder, odd_tables
):
    with embedded_database(spark) as database:
        warehouse_settings = {"url": database.url}
        larder("declare-warehouse", warehouse=warehouse_settings)
        larder(
            "load-shop --day 2021-11-17 --tables orders --layers bronze --bronze-format csv"
        )
        larder(
            "load-shop --day 2021-11-17 --tables orders --layers silver warehouse",
            source={},
            warehouse=warehouse_settings,
        )
        published_df = DatabaseWarehouse(database).read("fact_orders")
        assert to_multiset(published_df) == to_multiset(
            connect(odd_tables).sql(f"FROM {ACCEPTED_LINES}").fetchall()
        )

        larder(
            "verify-shop --day 2021-11-17 --against-source",
            warehouse=warehouse_settings,
        )
        database.execute('UPDATE "fact_orders" SET "quantity" = 0')
        with pytest.raises(SystemExit, match="fact_orders differ"):
            larder("verify-shop --day 2021-11-17", warehouse=warehouse_settings)
        with pytest.raises(SystemExit, match="nothing was published"):
            larder("verify-shop --day 2021-11-18", warehouse=warehouse_settings)


def test_route_tables_lists_name_collisions_first_for_database_source(
    spark, larder, capsys
):
    with embedded_database(spark) as database:
        database.execute(
            "CREATE TABLE information_schema.tables"
            " (table_schema VARCHAR(20), table_name VARCHAR(20), table_type VARCHAR(20))",
            "INSERT INTO information_schema.tables VALUES"
            " ('public', 'aisles', 'BASE TABLE'), ('public', 'orders', 'BASE TABLE'), ('old', 'orders', 'BASE TABLE')",
        )
        larder("--show 2 route-tables", source={"url": database.url})
    assert capsys.readouterr().out.count("|fact_orders|true") == 2


def test_queries_warehouse_and_samples_clients(spark, larder, lake, odd_tables, capsys):
    larder("list-tables")
    assert "orders" in capsys.readouterr().out.splitlines()
    larder("load-shop --day 2021-11-17 --tables orders,clients")
    larder(
        "sql",
        "SELECT concat(count(*), ' lines') FROM {fact_orders} LEFT JOIN {dim_clients} USING (client_id)",
    )
    assert (
        f"|{LakeWarehouse(lake).read('fact_orders').count()} lines"
        in capsys.readouterr().out
    )
    larder("sample-clients --share 1")
    assert to_multiset(lake.table("sample", "clients").read()) == to_multiset(
        read_table(spark, odd_tables, "shop_clients")
    )


def test_loads_backfills_merges_and_exports_feed(larder, lake, odd_tables, tmp_path):
    warehouse_settings = {"layout": "changed_days"}
    larder("load-feed --day 2021-02-08", warehouse=warehouse_settings)
    larder(
        "backfill-feed --first 2021-02-07 --last 2021-03-10",
        warehouse=warehouse_settings,
    )
    silver_df = lake.feed_history.read().select("ds", "feed_date", "product_id")
    assert_matches_sql(silver_df, plans_sql.FEED_SILVER_SQL, odd_tables)
    in_range_df = silver_df.filter(
        "product_id BETWEEN -2147483648 AND 2147483647"
    ).select("product_id", "feed_date")
    assert to_multiset(LakeWarehouse(lake).read("fact_oos")) == to_multiset(in_range_df)

    larder("merge-stock-outs --first 2021-02-07 --last 2021-03-10")
    assert (
        lake.distinct_stock_outs.read().count()
        == silver_df.drop("ds").distinct().count()
    )
    larder("export-feed --pages", tmp_path / "export")
    assert (
        sum(
            len(json.loads(path.read_text()))
            for path in tmp_path.glob("export/*/part-*")
        )
        == silver_df.count()
    )

    replay_lake = replace(lake, root=str(tmp_path / "other"))
    larder("export-feed", tmp_path / "days")
    larder("replay-feed", tmp_path / "days", lake={"root": replay_lake.root})
    assert to_multiset(replay_lake.feed_history.read()) == to_multiset(
        lake.feed_history.read()
    )


def test_migrates_legacy_feed_and_restores_earlier_snapshot(
    spark, larder, lake, tmp_path
):
    spark.createDataFrame(
        [(date(2021, 9, 1), 7)], "date date, product_id bigint"
    ).write.parquet(str(tmp_path / "old"))
    larder("take-over-feed", tmp_path / "old")
    assert to_multiset(LakeWarehouse(lake).read("fact_oos")) == to_multiset(
        [(7, date(2021, 9, 1))]
    )
    for day in ("2021-11-16", "2021-11-17"):
        larder("load-shop --tables aisles --day", day)
    larder("restore-shop aisles 2021-11-16")
    assert lake.silver("aisles").label() == "2021-11-16"


def test_refetches_gaps_in_imported_feed_files(larder, lake, tmp_path, monkeypatch):
    # The files, service and credentials are fake.
    write_file(
        tmp_path / "api/2021/2021_9/2021_9_1/2021-09-01.json",
        '[{"date": "2021-09-01", "product_id": 1}]',
    )
    write_file(
        tmp_path / "api/2021/2021_9/2021_9_3/Error_2021-09-03.json",
        '{"message": "none"}',
    )
    larder("import-feed-files", tmp_path / "api")

    def fake_transport(method, url, headers, payload, timeout):
        return (
            '{"access_token": "t"}'
            if method == "POST"
            else json.dumps([{**json.loads(payload), "product_id": 2}])
        )

    original_pull = feed_service.pull
    monkeypatch.setattr(
        feed_service,
        "pull",
        lambda requests, service: original_pull(
            requests, replace(service, transport=fake_transport)
        ),
    )
    monkeypatch.setenv("FEED_PASSWORD", "made-up")
    feed_settings = {
        "login_url": "login",
        "data_url": "data",
        "user": "loader",
        "password_variable": "FEED_PASSWORD",
    }
    larder("refetch-feed", feed=feed_settings)
    larder("load-feed --day 2021-09-04", feed=feed_settings)
    expected = [(1, date(2021, 9, 1)), (2, date(2021, 9, 2)), (2, date(2021, 9, 4))]
    assert to_multiset(LakeWarehouse(lake).read("fact_oos")) == to_multiset(expected)


def test_logs_service_outage_and_refetches_failed_day(
    larder, lake, monkeypatch, caplog
):
    # The service and credentials are fake.
    def run_with_fake_service(command, is_down):
        def fake_transport(method, url, headers, payload, timeout):
            if method == "POST":
                return '{"access_token": "t"}'
            if is_down:
                raise TimeoutError("no answer")
            return json.dumps([{**json.loads(payload), "product_id": 2}])

        monkeypatch.setattr(
            feed_service,
            "pull",
            lambda requests, service: original_pull(
                requests, replace(service, transport=fake_transport)
            ),
        )
        larder(
            command,
            feed={
                "login_url": "login",
                "data_url": "data",
                "user": "loader",
                "password_variable": "WORD",
            },
        )

    original_pull = feed_service.pull
    monkeypatch.setenv("WORD", "made-up")
    run_with_fake_service("load-feed --day 2021-09-04", is_down=True)
    assert "1 requests to the stock service failed" in caplog.text
    run_with_fake_service("refetch-feed", is_down=False)
    run_with_fake_service("refetch-feed", is_down=True)
    assert to_multiset(LakeWarehouse(lake).read("fact_oos")) == to_multiset(
        [(2, date(2021, 9, 4))]
    )


def test_builds_product_history_from_backfilled_snapshots(larder, lake, odd_tables):
    larder("catch-up products", f"{odd_tables}/product_snapshots.parquet")
    larder("report dim_products_history")
    larder("merge-products")
    assert_matches_sql(
        lake.table("reports", "dim_products_history").read(),
        plans_sql.PRODUCT_VERSIONS_SQL,
        odd_tables,
    )
    assert to_multiset(
        LakeWarehouse(lake)
        .read("dim_products_merged")
        .select("merge_action")
        .distinct()
    ) == to_multiset([("insert",)])


def test_refreshes_silver_from_csv_directory(larder, lake, tmp_path):
    write_file(
        tmp_path / "raw/clients/2021/2021_9/2021_9_30/a.csv",
        "fullname,client_id\n007,1\n",
    )
    larder("refresh-from-csv clients", tmp_path / "raw")
    assert to_multiset(lake.silver("clients").read()) == to_multiset([(1, "007")])


def test_stream_ingests_files_from_input_directory(
    spark, larder, lake, odd_tables, tmp_path
):
    read_table(spark, odd_tables, "shop_orders").write.parquet(str(tmp_path / "inbox"))
    larder("stream store_totals", tmp_path / "inbox")
    assert_matches_sql(StoreTotals(lake).result(), STORE_TOTALS_SQL, odd_tables)


def test_error_names_missing_setting(larder, capsys):
    with pytest.raises(SystemExit) as exc_info:
        larder("load-shop", source={})
    assert exc_info.value.code == 2 and "url in [source]" in capsys.readouterr().err


def test_error_names_missing_settings_file(spark, tmp_path):
    with pytest.raises(SettingsError, match="nowhere.toml"):
        Settings.read(spark, tmp_path / "nowhere.toml")


def test_example_settings_read_passwords_from_environment(spark, monkeypatch):
    settings = Settings.read(spark, Path(__file__).parents[1] / "larder.example.toml")
    monkeypatch.delenv("WAREHOUSE_PASSWORD", raising=False)
    with pytest.raises(SettingsError, match="WAREHOUSE_PASSWORD"):
        settings.warehouse()
    # The password is fake.
    monkeypatch.setenv("SHOP_DB_PASSWORD", "made-up")
    source = settings.source()
    assert source.database.properties == {"user": "loader", "password": "made-up"}
    assert "made-up" not in repr(source)
