"""Tests for sketch error bounds, model accuracy on held-out data, and data leakage."""

from collections import defaultdict
from datetime import date, datetime

import numpy as np
import pytest

from starmart.estimates import jobs
from starmart.estimates.classifier import Classifier
from starmart.estimates.models import CART_CONVERSION, DECLINE_RISK
from starmart.estimates.sketches import find_frequent_values
from starmart.plans.staging import Staging
from starmart.sources.warehouse import Warehouse
from starmart.specifications import inline_dependencies
from tests import awkward
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    connect_duckdb,
    table,
    write_sources,
)

CUTOFF = datetime(2026, 6, 16)

SCORED_ROWS = {
    "cart_conversion_model": """
        SELECT DISTINCT cart_id, EXISTS (FROM raw_orders o WHERE o.cart_id = c.cart_id) AS is_converted
        FROM raw_carts c SEMI JOIN raw_cart_items USING (cart_id) WHERE created_ts >= '2026-06-16'""",
    "decline_risk_model": """
        SELECT DISTINCT txn_id, status = 'declined' AS is_declined
        FROM raw_transactions WHERE status IN ('approved', 'declined') AND txn_ts >= '2026-06-16'""",
}


@pytest.fixture(params=["awkward_dir", "medium_dir"])
def source_dir(request):
    return request.getfixturevalue(request.param)


def test_distinct_counts_are_within_five_percent(spark, source_dir):
    exact_sql = """
-- uses: paid_lines
SELECT grain, member, count(*), count(DISTINCT order_id), count(DISTINCT user_id)
FROM (SELECT *, unnest(['total', 'month', 'merchant_category']) AS grain,
             unnest(['all', strftime(order_date, '%Y-%m'), coalesce(category, 'unknown')]) AS member
      FROM paid_lines LEFT JOIN raw_merchants USING (merchant_id) WHERE in_calendar)
GROUP BY ALL
"""
    expected_rows = sorted(
        connect_duckdb(source_dir).execute(inline_dependencies(exact_sql)).fetchall()
    )
    for actual, expected in zip(
        sorted(jobs.approx_distinct_orders(spark, source_dir).collect()),
        expected_rows,
        strict=True,
    ):
        assert actual[:3] == expected[:3]
        assert actual[3:] == pytest.approx(expected[3:], rel=0.05, abs=2)


def test_quantiles_are_observed_values_within_rank_error(spark, source_dir):
    exact_sql = inline_dependencies(
        "-- uses: paid_lines\nSELECT ship_country, sum(net) FROM paid_lines GROUP BY 1, order_id"
    )
    values_by_country = defaultdict(list)
    for country, value in connect_duckdb(source_dir).execute(exact_sql).fetchall():
        values_by_country[country].append(value)

    for row in jobs.approx_order_value_quantiles(spark, source_dir).collect():
        values = values_by_country.pop(row.ship_country)
        assert row.orders == len(values) and row.aov == pytest.approx(
            float(sum(values)) / len(values)
        )
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert estimate in values
            assert np.mean([value < estimate for value in values]) <= quantile + 0.005
            assert np.mean([value <= estimate for value in values]) >= quantile - 0.005
    assert not values_by_country


def assert_finds_frequent_values(actual_rows, exact_counts):
    total = sum(exact_counts.values())
    assert {
        value for value, count in exact_counts.items() if count >= 0.002 * total
    } <= {row[0] for row in actual_rows}
    for value, estimate, reported_total in actual_rows:
        assert reported_total == total and exact_counts[value] >= 0.001 * total
        assert abs(estimate - exact_counts[value]) <= max(0.0005 * total, 1)


def test_approx_hot_products_finds_heavy_hitters(spark, source_dir):
    counts = (
        connect_duckdb(source_dir)
        .execute("SELECT product_id, count(*) FROM raw_cart_items GROUP BY 1")
        .fetchall()
    )
    assert_finds_frequent_values(
        jobs.approx_hot_products(spark, source_dir).collect(), dict(counts)
    )


def test_finds_frequent_values_when_cardinality_exceeds_sketch_capacity(spark):
    df = spark.range(300_000, numPartitions=6).selectExpr(
        "if(id % 500 < 100, -(id % 500) - 1, id) AS value"
    )
    actual_rows = find_frequent_values(df, "value", 0.0015).collect()
    assert len(actual_rows) == 100
    assert_finds_frequent_values(
        actual_rows, dict(df.groupBy("value").count().collect())
    )


@pytest.mark.parametrize(
    ("model", "min_auc", "max_bias"),
    [(CART_CONVERSION, 0.64, 0.08), (DECLINE_RISK, 0.65, 0.04)],
)
def test_model_meets_holdout_thresholds_and_saved_model_reproduces_scores(
    spark, medium_dir, warehouse_dir, model, min_auc, max_bias
):
    scores = getattr(jobs, model.name)(spark, medium_dir, warehouse_dir).collect()
    _, labels, probabilities = map(np.array, zip(*scores))
    auc = (
        np.sign(probabilities[labels, None] - probabilities[None, ~labels]).mean() + 1
    ) / 2
    assert auc >= min_auc
    assert abs(probabilities.mean() - labels.mean()) <= max_bias
    assert_rows_equal(
        model.score(
            Staging(spark, medium_dir), Warehouse(spark, warehouse_dir), CUTOFF.date()
        ),
        scores,
    )


@pytest.mark.parametrize("name", SCORED_ROWS)
def test_edge_case_rows_get_valid_probabilities(spark, awkward_dir, name):
    scores_df = getattr(jobs, name)(spark, awkward_dir).filter(
        "probability BETWEEN 0 AND 1"
    )
    assert_matches_sql(scores_df.drop("probability"), SCORED_ROWS[name], awkward_dir)


def test_cart_scores_have_no_leakage_from_statuses_or_holdout_orders(
    spark, awkward_dir, tmp_path
):
    tables = awkward.generate_marketplace(seed=1)
    scored_cart_ids = {
        cart_id
        for cart_id, _, created_ts, _ in tables["raw_carts"]
        if created_ts >= CUTOFF
    }
    tables["raw_orders"] = [
        order for order in tables["raw_orders"] if order[2] not in scored_cart_ids
    ]
    tables["raw_carts"] = [(*cart[:3], "active") for cart in tables["raw_carts"]]

    before_df = jobs.cart_conversion_model(spark, awkward_dir).drop("is_converted")
    after_df = jobs.cart_conversion_model(spark, write_sources(tmp_path, tables)).drop(
        "is_converted"
    )
    assert_rows_equal(after_df, before_df.collect())


def test_decline_scores_have_no_leakage_from_current_or_future_outcomes(
    spark, awkward_dir, tmp_path
):
    tables = awkward.generate_marketplace(seed=1)
    opposite_status = {"approved": "declined", "declined": "approved"}
    cutoff_txn_ids = {
        row[0]
        for row in tables["raw_transactions"]
        if row[2] == CUTOFF and row[6] in opposite_status
    }
    tables["raw_transactions"] = [
        (
            (*row[:6], opposite_status.get(row[6], row[6]), "changed", *row[8:])
            if row[2] >= CUTOFF
            else row
        )
        for row in tables["raw_transactions"]
    ]
    scores_before, scores_after = (
        {
            row.txn_id: row.probability
            for row in jobs.decline_risk_model(spark, input_dir).collect()
        }
        for input_dir in (awkward_dir, write_sources(tmp_path, tables))
    )
    assert cutoff_txn_ids and all(
        scores_before[txn_id] == scores_after[txn_id] for txn_id in cutoff_txn_ids
    )


def test_training_excludes_incident_day(spark, awkward_dir, warehouse_dir):
    jobs.decline_risk_model(spark, awkward_dir, warehouse_dir)
    training_txn_ids = {
        txn_id
        for txn_id, _, txn_ts, _, _, _, status, *_ in awkward.generate_marketplace(
            seed=1
        )["raw_transactions"]
        if status in ("approved", "declined")
        and txn_ts < CUTOFF
        and txn_ts.date() != date(2026, 6, 10)
    }
    assert Warehouse(spark, warehouse_dir).read(
        "estimates/decline_risk_model"
    ).first().training_rows == len(training_txn_ids)


@pytest.mark.parametrize(
    ("labels", "chance"),
    [([], 0.5), ([True, True], 1.0), ([False], 0.0), ([True, False], 0.5)],
)
def test_classifier_predicts_base_rate_for_degenerate_training_data(
    spark, warehouse_dir, labels, chance
):
    model_table = Warehouse(spark, warehouse_dir).table("estimates/model")
    Classifier.fit(
        table(spark, "x string, y boolean", *((None, label) for label in labels)),
        ["x"],
        "y",
    ).save(model_table)
    assert_rows_equal(
        Classifier.load(model_table).score(table(spark, "x string", ("new",))),
        [("new", chance)],
    )
