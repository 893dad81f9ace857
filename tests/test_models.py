"""Evaluate models on held-out data and check for data leakage."""

from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from tests.builders import day, make_source_df, invoice, item, sale
from tests.comparison import rows, run_duckdb_sql, count_shuffled_rows
from tillbook.models import recommendations
from tillbook.models.demand import forecast_demand
from tillbook.models.families import predict_families
from tillbook.models.payment_risk import predict_unpaid_risk
from tillbook.models.recommendations import recommend_products
from tillbook.models.segments import segment_clients
from tillbook.plans import models
from tillbook.sources.tables import read_table


def test_family_classifier_holdout_accuracy(spark, small_shop):
    predictions = models.family_classifier(spark, small_shop).toPandas()

    labelled = predictions.dropna(subset="familia")
    assert (labelled.familia == labelled.predicted_familia).mean() > 0.8
    assert set(predictions.predicted_familia) <= set(labelled.familia)


@pytest.mark.parametrize("label", [None, "AUDIO", "CABLES", "UNIQUE"])
def test_family_prediction_ignores_own_label(spark, label):
    training_items = [
        item(1, "cable usb", "CABLES"),
        item(2, "speaker", "AUDIO"),
        item(3, None, "AUDIO"),
    ]

    def predict_family(name):
        items_df = make_source_df(
            spark, "catalog_items", [*training_items, item(9, name, label)]
        )
        return predict_families(items_df).where("id = 9").first().predicted_familia

    assert (predict_family("CABLE HDMI"), predict_family("mystery")) == (
        "CABLES",
        "AUDIO",
    )


def test_family_prediction_is_null_for_only_labelled_item(spark):
    items_df = make_source_df(
        spark, "catalog_items", [item(1, "cable", "CABLES"), item(2, "")]
    )

    assert rows(predict_families(items_df), "id", "predicted_familia") == [
        (1, None),
        (2, "CABLES"),
    ]


def test_forecast_beats_zero_and_last_week_baselines(spark, small_shop):
    last_week = run_duckdb_sql(
        """SELECT nombre, sum(cantidad)::DOUBLE AS last_week FROM sales_history
           WHERE cantidad > 0 AND fecha BETWEEN '2024-11-25' AND '2024-12-01' GROUP BY nombre""",
        small_shop,
    ).to_pandas()
    weekly = (
        models.demand_forecast(spark, small_shop)
        .toPandas()
        .merge(last_week, how="left")
    )

    def msle(forecast):
        return np.mean(
            (np.log1p(forecast) - np.log1p(weekly.actual.astype(float))) ** 2
        )

    assert (weekly.forecast >= 0).all()
    assert msle(weekly.forecast) < 0.7 * min(msle(0), msle(weekly.last_week.fillna(0)))


def test_constant_demand_forecast_ignores_sales_after_cutoff(spark):
    sundays = pd.date_range(end="2024-12-01", periods=70, freq="7D").strftime(
        "%Y-%m-%d"
    )
    lines = [
        *(sale(1, dated=sunday, quantity=3) for sunday in sundays),
        sale(2, dated="2024-12-09", quantity=500),
        sale(3, dated="2024-11-30", quantity=-9),
        sale(4, "NEW", dated="2024-12-02"),
    ]

    forecast_df = forecast_demand(
        make_source_df(spark, "sales_history", lines), day("2024-12-02"), weeks=2
    )

    assert rows(forecast_df) == [
        ("CABLE", day("2024-12-02"), 0, 3),
        ("CABLE", day("2024-12-09"), 500, 3),
    ]


def test_segments_explain_most_of_the_variance(spark, small_shop):
    clients = models.client_segments(spark, small_shop).toPandas()

    log_features = np.log1p(
        clients[["recency_days", "invoice_count", "spend"]].astype(float).clip(lower=0)
    )
    scaled = (log_features - log_features.mean()) / log_features.std(ddof=0)
    squared_residuals = (
        scaled - scaled.groupby(clients.segment).transform("mean")
    ) ** 2
    assert set(clients.segment) == set(range(5))
    assert squared_residuals.to_numpy().mean() < 0.4


@pytest.mark.parametrize(
    ("totals", "segments"), [([5], 1), ([-1, -2, None], 1), ([5, 5, 90], 2)]
)
def test_clients_with_identical_features_share_a_segment(spark, totals, segments):
    lines = [sale(i, total=total, cliente=str(i)) for i, total in enumerate(totals)]

    clients_df = segment_clients(
        make_source_df(spark, "sales_history", lines), day("2024-12-31"), 5
    )

    assert clients_df.count() == len(totals)
    assert clients_df.select("segment").distinct().count() == segments


def purchases_by_client(data_dir, date_filter):
    table = run_duckdb_sql(
        f"""SELECT cliente, list(nombre) AS names FROM sales_history
            WHERE cliente IS NOT NULL AND nombre IS NOT NULL AND fecha {date_filter} GROUP BY cliente""",
        data_dir,
    )
    return {row["cliente"]: set(row["names"]) for row in table.to_pylist()}


def assert_five_new_products_per_client(recs, purchased):
    products = set().union(*purchased.values())
    assert [rec[:2] for rec in recs] == [
        (client, i + 1)
        for client in sorted(purchased)
        for i in range(min(5, len(products) - len(purchased[client])))
    ]
    assert len({(client, name) for client, _, name in recs}) == len(recs)
    assert all(
        name in products and name not in purchased[client] for client, _, name in recs
    )


def test_recommendations_beat_popularity_baseline(spark, large_shop):
    train, holdout = (
        purchases_by_client(large_shop, f"{op} '2024-10-01'") for op in ("<", ">=")
    )
    buyer_counts = Counter(name for names in train.values() for name in names)
    best_sellers = sorted(buyer_counts, key=lambda name: (-buyer_counts[name], name))
    baseline = [
        (client, name)
        for client, names in train.items()
        for name in [
            name for name in best_sellers[: len(names) + 5] if name not in names
        ][:5]
    ]

    recs = rows(models.product_recommendations(spark, large_shop))

    assert_five_new_products_per_client(recs, train)
    hits = sum(name in holdout.get(client, ()) for client, _, name in recs)
    assert hits > 1.5 * sum(
        name in holdout.get(client, ()) for client, name in baseline
    )


def test_recommendations_ignore_sales_after_cutoff(spark, awkward_shop):
    sales_df = read_table(spark, awkward_shop, "sales_history")
    cutoff = day("2024-10-01")
    common_sales_df = sales_df.where("nombre NOT LIKE 'RARE%'")

    recs = rows(recommend_products(common_sales_df, cutoff, 5))

    train_df = common_sales_df.where(col("fecha") < cutoff)
    assert recs == rows(recommend_products(train_df, cutoff, 5))
    purchased = purchases_by_client(
        awkward_shop, "< '2024-10-01' AND nombre NOT LIKE 'RARE%'"
    )
    assert_five_new_products_per_client(recs, purchased)


def make_three_segment_sales(spark):
    lines = [
        sale(client, f"PRODUCT {client % 3} {product}", cliente=f"CLIENT {client}")
        for client in range(120)
        for product in range(50)
        if (client + product) % 7
    ]
    return make_source_df(spark, "sales_history", lines)


def test_recommender_iteration_shuffles_votes_but_not_purchases(spark, as_if_large):
    rng = np.random.default_rng(0)
    pairs = {tuple(pair) for pair in rng.integers(300, size=(9_000, 2))}
    sales_df = make_source_df(
        spark, "sales_history", [sale(1, f"P{p}", cliente=f"C{c}") for c, p in pairs]
    )

    def measure_shuffle(passes):
        cutoff = day("2024-10-01")
        return count_shuffled_rows(
            spark, lambda: recommend_products(sales_df, cutoff, 5, passes).collect()
        )

    assert len(pairs) < measure_shuffle(2) - measure_shuffle(1) < 2.5 * len(pairs)


def test_disabling_broadcast_joins_does_not_reshuffle_purchases(spark, settings):
    sales_df = make_three_segment_sales(spark)
    cutoff = day("2024-10-01")

    def measure_shuffle(broadcast_threshold):
        settings({"spark.sql.autoBroadcastJoinThreshold": broadcast_threshold})
        return count_shuffled_rows(
            spark, lambda: recommend_products(sales_df, cutoff, 5, 1).collect()
        )

    assert measure_shuffle("-1") - measure_shuffle("64m") < sales_df.count()


def test_recommender_reads_beyond_first_page_of_candidates(spark):
    lines = [
        sale(1, f"P{product:02d}", cliente=f"C{num_purchased}")
        for num_purchased in (11, 12, 16, 27, 38, 40)
        for product in range(num_purchased)
    ]
    repeat_purchases = [sale(1, "P00", cliente="C11")] * 500
    sales_df = make_source_df(spark, "sales_history", lines + repeat_purchases)

    assert rows(recommend_products(sales_df, day("2024-10-01"), 5, passes=1)) == [
        (f"C{num_purchased}", rank, f"P{product:02d}")
        for num_purchased in (11, 12, 16, 27, 38)
        for rank, product in enumerate(
            range(num_purchased, min(num_purchased + 5, 40)), 1
        )
    ]


def test_recommendations_are_independent_of_chunk_size(spark, monkeypatch):
    sales_df = make_three_segment_sales(spark)
    cutoff = day("2024-10-01")
    expected = rows(recommend_products(sales_df, cutoff, 5, passes=2))

    monkeypatch.setattr(recommendations, "_PURCHASES_PER_PIECE", 34)

    assert rows(recommend_products(sales_df, cutoff, 5, passes=2)) == expected
    assert len(expected) == 120 * 5


def test_unpaid_invoices_score_higher_without_target_leakage(spark, small_shop):
    cutoff = day("2025-07-01")
    invoices_df = read_table(spark, small_shop, "invoices")
    scored_df = predict_unpaid_risk(invoices_df, cutoff)

    labelled = scored_df.dropna().toPandas()
    unpaid, paid = (
        labelled.risk[labelled.unpaid == outcome].to_numpy()
        for outcome in (True, False)
    )
    assert labelled.risk.between(0, 1).all()
    assert (unpaid[:, None] > paid).mean() > 0.7

    is_training_row = ~col("id").isin(
        [invoice_id for (invoice_id,) in rows(scored_df, "id")]
    )
    outcome_cols = ["totalPaid", "balance", "status", "payments", "paymentMethod"]
    masked_df = invoices_df.withColumns(
        {name: when(is_training_row, col(name)) for name in outcome_cols}
    )
    assert rows(predict_unpaid_risk(masked_df, cutoff), "id", "risk") == rows(
        scored_df, "id", "risk"
    )


@pytest.mark.parametrize(
    ("payments", "risk"), [([], 0.5), ([10, 10], 0), ([0, None], 1)]
)
def test_risk_with_empty_or_single_class_training_data(spark, payments, risk):
    training_invoices = [
        invoice(invoice_id, paid=paid) for invoice_id, paid in enumerate(payments)
    ]
    invoices_df = make_source_df(
        spark,
        "invoices",
        [*training_invoices, invoice(9, dated="2025-07-01", total=None)],
    )

    assert rows(predict_unpaid_risk(invoices_df, day("2025-07-01"))) == [
        (9, None, risk)
    ]


def test_edge_case_invoices_get_valid_risk_scores(spark, awkward_shop):
    risks = [
        risk
        for (risk,) in rows(models.unpaid_invoice_risk(spark, awkward_shop), "risk")
    ]

    assert risks
    assert all(0 <= risk <= 1 for risk in risks)
