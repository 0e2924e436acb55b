"""Tests for the models: holdout accuracy, absence of data leakage, and recovery of patterns in synthetic data."""

import random
from collections import Counter
from datetime import date, timedelta
from unittest.mock import patch

import numpy as np
import pytest
from pyspark.sql import functions as F

from larder.learning import (
    demand,
    departments,
    duplicates,
    recommendations,
    segments,
    stock_risk,
)
from larder.learning.demand import HOLDOUT_START_WEEK
from larder.learning.stock_risk import HOLDOUT_START_DAY
from larder.model.sql import OUT_OF_STOCK_DAYS, LINES, PRODUCTS
from larder.sources.feed import HISTORY_SCHEMA
from larder.sources.named_tables import read_lines, read_products, read_table
from tests.comparing import to_multiset, connect

TRAINING_LINES = f"(FROM {LINES} WHERE order_date < '{HOLDOUT_START_WEEK}')"


@pytest.fixture(params=["odd_tables", "sample_tables"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_demand_forecast_covers_all_training_products(spark, folder):
    forecast_df = demand.product_demand_forecast(spark, folder)
    actuals = connect(folder).sql(f"""
        SELECT product_id, week_start,
               (SELECT coalesce(sum(quantity), 0) FROM {LINES} l
                WHERE l.product_id = p.product_id AND order_date - week_start BETWEEN 0 AND 6)
        FROM (SELECT DISTINCT product_id, DATE '{HOLDOUT_START_WEEK}' + unnest([0, 7, 14, 21]) AS week_start
              FROM {TRAINING_LINES}) p
        """)
    assert to_multiset(forecast_df.drop("forecast_units")) == to_multiset(
        actuals.fetchall()
    )
    assert all(0 <= row.forecast_units < float("inf") for row in forecast_df.collect())


def test_demand_forecast_outperforms_last_week_baseline(spark, sample_tables):
    connection = connect(
        sample_tables, forecast=demand.product_demand_forecast(spark, sample_tables)
    )
    ((absolute_error_ratio, squared_error_ratio),) = connection.sql(f"""
        SELECT sum(abs(forecast_units - actual_units)) / sum(abs(coalesce(last_week, 0) - actual_units)),
               sum((forecast_units - actual_units) ** 2) / sum(actual_units ** 2)
        FROM forecast LEFT JOIN (
            SELECT product_id, sum(quantity) AS last_week FROM {TRAINING_LINES}
            WHERE order_date >= DATE '{HOLDOUT_START_WEEK}' - 7 GROUP BY ALL
        ) USING (product_id)
        """).fetchall()
    assert absolute_error_ratio < 0.95 and squared_error_ratio < 0.6


def test_holdout_lines_do_not_leak_into_forecasts_or_recommendations(
    spark, sample_tables
):
    lines_df = read_lines(spark, sample_tables)
    training_df = lines_df.where(F.col("order_date") < HOLDOUT_START_WEEK)
    for model, label_col in {
        demand.forecast_demand: "actual_units",
        recommendations.recommend: "bought_later",
    }.items():
        with_holdout, without_holdout = (
            to_multiset(model(df, HOLDOUT_START_WEEK).drop(label_col))
            for df in (lines_df, training_df)
        )
        assert with_holdout == without_holdout


def test_recommends_ten_distinct_known_products_per_training_client(spark, folder):
    recommended_rows = recommendations.product_recommendations(spark, folder).collect()
    connection = connect(folder)
    client_ids, product_ids = connection.sql(
        f"SELECT list(client_id), list(product_id) FROM {TRAINING_LINES}"
    ).fetchall()[0]
    holdout_sql = f"SELECT client_id, product_id FROM {LINES} WHERE order_date >= '{HOLDOUT_START_WEEK}'"
    holdout_purchases = set(connection.sql(holdout_sql).fetchall())
    assert to_multiset(row[:2] for row in recommended_rows) == to_multiset(
        (client_id, rank) for client_id in set(client_ids) for rank in range(1, 11)
    )
    assert len({(row.client_id, row.product_id) for row in recommended_rows}) == len(
        recommended_rows
    )
    assert {row.product_id for row in recommended_rows} <= set(product_ids)
    assert all(
        row.bought_later == ((row.client_id, row.product_id) in holdout_purchases)
        for row in recommended_rows
    )
    if len(set(client_ids)) >= 1000:
        best_sellers = [
            product_id for product_id, _ in Counter(product_ids).most_common(10)
        ]
        best_seller_hits = sum(
            (client_id, product_id) in holdout_purchases
            for client_id in set(client_ids)
            for product_id in best_sellers
        )
        assert (
            sum(row.bought_later for row in recommended_rows) > 1.1 * best_seller_hits
        )


def test_stock_out_risk_outperforms_constant_baseline(spark, sample_tables):
    risks_pdf = stock_risk.oos_risk_forecast(spark, sample_tables).toPandas()
    stock_out_days = set(
        connect(sample_tables).sql(f"FROM {OUT_OF_STOCK_DAYS}").fetchall()
    )
    product_ids = {
        product_id for product_id, day in stock_out_days if day < HOLDOUT_START_DAY
    }
    expected_keys = [
        (product_id, HOLDOUT_START_DAY + timedelta(days=offset))
        for product_id in product_ids
        for offset in range(14)
    ]
    assert to_multiset(risks_pdf.drop(columns="risk").values) == to_multiset(
        (*key, key in stock_out_days) for key in expected_keys
    )
    assert risks_pdf.risk.between(0, 1).all()
    assert np.mean((risks_pdf.risk - risks_pdf.was_out) ** 2) < 0.7 * np.var(
        risks_pdf.was_out.astype(float)
    )


def test_stock_out_risk_uses_only_prior_days(spark, sample_tables):
    history_df = read_table(spark, sample_tables, "oos_history")
    cutoff_day = HOLDOUT_START_DAY + timedelta(days=3)
    full_history_risks, truncated_history_risks = (
        to_multiset(
            stock_risk.forecast_stock_outs(df, HOLDOUT_START_DAY)
            .where(F.col("risk_date") <= cutoff_day)
            .drop("was_out")
        )
        for df in (history_df, history_df.where(F.col("feed_date") < cutoff_day))
    )
    assert full_history_risks == truncated_history_risks


def test_stock_out_risk_covers_products_with_only_old_stock_outs(spark, odd_tables):
    risks = stock_risk.oos_risk_forecast(spark, odd_tables).collect()
    ((product_count,),) = (
        connect(odd_tables)
        .sql(f"SELECT count(DISTINCT product_id) FROM {OUT_OF_STOCK_DAYS}")
        .fetchall()
    )
    assert len(risks) == 14 * product_count and all(
        0 < row.risk < 0.1 and not row.was_out for row in risks
    )


def test_imputes_known_department_for_all_unlabelled_and_holdout_products(
    spark, folder
):
    predictions = departments.product_department_fill(spark, folder).collect()
    products = (
        connect(folder)
        .sql(f"SELECT product_id, department_id FROM {PRODUCTS}")
        .fetchall()
    )
    training_rows = [
        (product_id, department_id)
        for product_id, department_id in products
        if department_id is not None and product_id % 5
    ]
    assert to_multiset(
        (row.product_id, row.department_id) for row in predictions
    ) == to_multiset(products) - to_multiset(training_rows)
    assert {row.predicted_department_id for row in predictions} <= {
        department_id for _, department_id in training_rows
    }
    if len(training_rows) >= 500:
        assert (
            np.mean(
                [row[2] == row[3] for row in predictions if row.split_name == "test"]
            )
            > 0.7
        )


def test_holdout_labels_do_not_leak_into_department_predictions(spark, sample_tables):
    products_df = read_products(spark, sample_tables)
    masked_department = F.when(F.col("product_id") % 5 == 0, 0).otherwise(
        F.col("department_id")
    )
    original_predictions_df, masked_predictions_df = (
        departments.impute_departments(df).select(
            "product_id", "predicted_department_id"
        )
        for df in (
            products_df,
            products_df.withColumn("department_id", masked_department),
        )
    )
    assert to_multiset(original_predictions_df) == to_multiset(masked_predictions_df)


def test_segments_have_low_inertia_and_correct_centroid_distances(spark, folder):
    segments_pdf = (
        segments.client_segments(spark, folder)
        .toPandas()
        .set_index("client_id")
        .sort_index()
    )
    lines_pdf = (
        connect(folder)
        .sql(
            f"FROM {LINES} JOIN {PRODUCTS} USING (product_id) WHERE department_id IS NOT NULL"
        )
        .df()
    )
    counts_pdf = (
        lines_pdf.groupby(["client_id", "department_id"]).size().unstack(fill_value=0)
    )
    profiles = counts_pdf.div(counts_pdf.sum(axis=1), axis=0).to_numpy()
    assert segments_pdf.line_count.to_dict() == counts_pdf.sum(axis=1).to_dict()
    assert set(segments_pdf.segment_id) == set(range(6))
    centroids = np.array(
        [
            profiles[segments_pdf.segment_id == segment_id].mean(axis=0)
            for segment_id in range(6)
        ]
    )
    distances = ((profiles[:, None] - centroids) ** 2).sum(axis=2)
    np.testing.assert_allclose(
        segments_pdf.distance,
        distances[np.arange(len(segments_pdf)), segments_pdf.segment_id],
        atol=1e-9,
    )
    assert np.mean(segments_pdf.distance <= distances.min(axis=1) + 1e-9) >= 0.97
    assert (
        segments_pdf.distance.sum()
        < 0.72 * ((profiles - profiles.mean(axis=0)) ** 2).sum()
    )


@pytest.mark.parametrize("kinds", [2, 6])
def test_assigns_one_segment_per_distinct_profile(spark, kinds):
    shares = [0.0] * 300 + [i / 1000 for i in range(1, kinds)]
    rows = [
        (client_id, 1, [share, 1 - share]) for client_id, share in enumerate(shares)
    ]
    profiles_df = spark.createDataFrame(
        rows, "client_id bigint, line_count bigint, profile array<double>"
    )
    sizes_df = segments.segment_clients(profiles_df).groupBy("segment_id").count()
    assert sorted(size for _, size in sizes_df.collect()) == [1] * (kinds - 1) + [300]


def test_matches_duplicate_registrations_but_not_unrelated_clients_with_same_name(
    spark,
):
    # The client records are synthetic.
    duplicates_by_original = {
        (1, "Olena Kovalenko", 1): [
            (11, "KOVALENKO,  olena", 1),
            (12, "Олена Коваленко", 1),
        ],
        (2, "Renée Dubois", 2): [(21, "Rene Dubois", 2)],
        (3, "Taras Melnyk", 3): [(31, "Taras Melynk", None)],
    }
    unrelated_clients = [(4, "Iryna Bondar", 4), (41, "Iryna Bondar", 5)]
    unrelated_clients += [(5, "NULL", 6), (51, "null", 6), (6, None, 6), (61, "", 6)]
    common_name_clients = [(1000 + i, "Anna Smith", 7 + i % 40) for i in range(400)]
    clients = [
        *duplicates_by_original,
        *(
            duplicate
            for duplicate_rows in duplicates_by_original.values()
            for duplicate in duplicate_rows
        ),
        *unrelated_clients,
        *common_name_clients,
    ]
    clients_df = spark.createDataFrame(
        clients, "client_id bigint, fullname string, location_area_id bigint"
    )
    purchases = [
        (client_id, product_id) for client_id in (3, 31) for product_id in range(4)
    ] + [(4, 1), (41, 2)]
    lines_df = spark.createDataFrame(purchases, "client_id bigint, product_id bigint")
    matches_df = duplicates.find_duplicates(clients_df, lines_df).select(
        "client_id", "duplicate_of"
    )
    assert to_multiset(matches_df) == to_multiset(
        (duplicate[0], original[0])
        for original, duplicate_rows in duplicates_by_original.items()
        for duplicate in duplicate_rows
    )


def test_matches_transliterated_and_shared_names_by_area_and_purchases(spark):
    # The client records are synthetic. Clients in each group have the same area and identical purchases.
    duplicate_groups = [
        ((1, "Александр Петров"), (2, "Alexander Petrov")),
        ((3, "Юлия Соколова"), (4, "Julia Sokolova")),
        ((5, "Сергей Достоевский"), (6, "Sergey Dostoevsky")),
        ((7, "Jon Kim"), (8, "Jon Kin")),
        ((9, "Ola " + "ab" * 700), (10, "Ola " + "ab" * 300 + "z" + "ab" * 400)),
        ((11, "Mia Berg"),),
        ((12, "Mia Berg"), (13, "Mia Berg")),
        ((2001, "Anna Smith"), (2002, "Anna Smith")),
        tuple((3000 + i, "Max Mustermann") for i in range(40)),
    ]
    clients = [
        (client_id, name, 100 + group_index)
        for group_index, group in enumerate(duplicate_groups)
        for client_id, name in group
    ]
    purchases = [
        (client_id, 10 * area_id + offset)
        for client_id, _, area_id in clients
        for offset in range(5)
    ]
    common_name_clients = [(1000 + i, "Anna Smith", i % 40) for i in range(400)]
    purchases += [
        (client_id, product_id)
        for client_id, _, _ in common_name_clients
        for product_id in (0, client_id * 10)
    ]
    clients_df = spark.createDataFrame(
        clients + common_name_clients,
        "client_id bigint, fullname string, location_area_id bigint",
    )
    matches_df = duplicates.find_duplicates(
        clients_df,
        spark.createDataFrame(purchases, "client_id bigint, product_id bigint"),
    )
    assert to_multiset(matches_df.select("client_id", "duplicate_of")) == to_multiset(
        (client_id, group[0][0])
        for group in duplicate_groups
        for client_id, _ in group[1:]
    )


def test_large_block_with_similar_purchases_is_matched_in_linear_comparisons(spark):
    # The client records are synthetic. Clients with the same name share five products and have one unique product each.
    clients = [(client_id, "Max Mustermann", 1) for client_id in range(40)]
    clients += [
        (client_id, f"Client {client_id}", 2 + client_id % 9)
        for client_id in range(40, 400)
    ]
    purchases = [
        (client_id, product_id)
        for client_id in range(40)
        for product_id in (*range(5), 100 + client_id)
    ]
    clients_df = spark.createDataFrame(
        clients, "client_id bigint, fullname string, location_area_id bigint"
    )
    lines_df = spark.createDataFrame(purchases, "client_id bigint, product_id bigint")
    with patch.object(
        duplicates, "_with_purchases", wraps=duplicates._with_purchases
    ) as spy_with_purchases:
        matches_df = duplicates.find_duplicates(clients_df, lines_df).select(
            "client_id", "duplicate_of"
        )
    assert to_multiset(matches_df) == to_multiset(
        (client_id, 0) for client_id in range(1, 40)
    )
    assert sum(call.args[0].count() for call in spy_with_purchases.call_args_list) == 39


@pytest.mark.parametrize("least_confidence", [0.002, 0.5])
def test_large_block_matching_equals_all_pairs_comparison(spark, least_confidence):
    # The client records are synthetic.
    rng = random.Random(3)
    names = [
        "Max Mustermann",
        "Mustermann Max",
        "Max Musterman",
        "Maks Mustermann",
        "Anna Smith",
    ]
    clients = [
        (client_id, rng.choice(names), rng.choice([1, 1, 1, 1, 2, 3, None]))
        for client_id in range(300)
    ]
    purchases = [
        (client_id, product_id)
        for client_id in range(300)
        for product_id in rng.sample(range(12), rng.randint(0, 9))
    ]
    clients_df = spark.createDataFrame(
        clients, "client_id bigint, fullname string, location_area_id bigint"
    )
    lines_df = spark.createDataFrame(purchases, "client_id bigint, product_id bigint")
    matches = duplicates.find_duplicates(
        clients_df, lines_df, least_confidence
    ).collect()
    with patch.object(duplicates, "_SMALL_BLOCK", len(clients)):
        assert matches and to_multiset(matches) == to_multiset(
            duplicates.find_duplicates(clients_df, lines_df, least_confidence)
        )


@pytest.mark.parametrize("namesakes_are_one_person", [True, False])
def test_name_only_match_requires_other_same_name_pairs_to_be_duplicates(
    spark, namesakes_are_one_person
):
    # The client records are synthetic. The last client has no area or purchases, so it can only match on name.
    area_offset = 0 if namesakes_are_one_person else 1
    clients = [(i, f"Client {i}", i % 50) for i in range(201)]
    clients += [(1000 + i, f"Client {i}", (i + area_offset) % 50) for i in range(200)]
    schema = "client_id bigint, fullname string, location_area_id bigint"
    clients_df = spark.createDataFrame([*clients, (2000, "Client 200", None)], schema)
    matches_df = duplicates.find_duplicates(
        clients_df, spark.createDataFrame([], "client_id bigint, product_id bigint")
    )
    assert (
        (2000, 200) in to_multiset(matches_df.select("client_id", "duplicate_of"))
    ) == namesakes_are_one_person


def test_area_shared_by_all_clients_does_not_produce_matches(spark, odd_tables):
    assert duplicates.client_fuzzy_duplicates(spark, odd_tables).collect() == []


def test_fuzzy_duplicates_reference_a_lower_client_id(spark, sample_tables):
    matches = duplicates.client_fuzzy_duplicates(spark, sample_tables).collect()
    assert matches and len({row.client_id for row in matches}) == len(matches)
    assert all(
        row.duplicate_of < row.client_id and 0.5 <= row.confidence <= 1
        for row in matches
    )
