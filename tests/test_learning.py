"""Tests for the ML models, evaluated on held-out data."""

from datetime import timedelta
from decimal import Decimal
from random import Random

import pytest
from pyspark.sql.functions import array_repeat, col, explode, lit

from tests.support.comparison import run_sql, values
from tests.support.environment import get_sample_dir
from tests.support.tables import at, make_branch, make_transaction, write_tables
from tillhouse.learning.fraud import train_fraud_model
from tillhouse.plans.transactions import get_current_transactions
from tillhouse.queries import learning
from tillhouse.queries import shared_sql as sql
from tillhouse.sources.inputs import Inputs


def days_from_march(num_days):
    return [
        f"{at('03-01') + timedelta(days=offset):%m-%d}" for offset in range(num_days)
    ]


@pytest.mark.parametrize("copies", [1, 1_000])
def test_fraud_model_meets_auc_and_calibration_targets_regardless_of_training_size(
    spark, data, copies
):
    transactions_df = get_current_transactions(
        Inputs(spark, data["sample"]).read("raw_transactions"), through="fraud_flag"
    )
    is_training = col("transaction_ts") < learning.SCORING_START
    train_df = transactions_df.where(is_training).repartition(8)
    model = train_fraud_model(
        train_df.withColumn("copy", explode(array_repeat(lit(0), copies)))
    )
    holdout_pdf = (
        transactions_df.where(~is_training)
        .select("fraud_flag", model.score().alias("score"))
        .dropna()
        .toArrow()
        .to_pandas()
    )
    is_fraud = holdout_pdf.fraud_flag
    auc = (holdout_pdf.score.rank()[is_fraud].mean() - (is_fraud.sum() + 1) / 2) / (
        ~is_fraud
    ).sum()
    assert auc >= 0.70
    assert holdout_pdf.score.mean() == pytest.approx(is_fraud.mean(), rel=0.25)


@pytest.mark.parametrize("data_set", ["awkward", "empty"])
def test_every_holdout_transaction_gets_a_score_between_zero_and_one(
    spark, data, data_set
):
    scored_rows = values(learning.learn_fraud_score(spark, data[data_set]))
    holdout_sql = f"SELECT transaction_id, is_fraud FROM {sql.CURRENT_TRANSACTIONS} WHERE transaction_ts >= '2026-05-01' ORDER BY 1"
    assert [row[:2] for row in scored_rows] == [
        tuple(row.values()) for row in run_sql(data[data_set], holdout_sql).to_pylist()
    ]
    assert all(0 <= score <= 1 for *_, score in scored_rows)


def test_holdout_labels_do_not_leak_into_training(spark, tmp_path):
    def make_labeled_transactions(sale_day, count, **flag_by_channel):
        return [
            make_transaction(
                f"{sale_day}-{channel}-{n}", sale_day, channel=channel, fraud_flag=flag
            )
            for channel, flag in flag_by_channel.items()
            for n in range(count)
        ]

    rows = make_labeled_transactions(
        "04-01", 50, WEB="Y", BRANCH="N"
    ) + make_labeled_transactions("05-01", 500, WEB="N", BRANCH="Y")
    scored_df = learning.learn_fraud_score(
        spark, write_tables(tmp_path, raw_transactions=rows)
    )
    scores = dict(values(scored_df, "transaction_id", "fraud_score"))
    assert scores["05-01-WEB-0"] > 0.5 > scores["05-01-BRANCH-0"]


def test_rare_value_of_high_cardinality_feature_affects_score(spark, tmp_path):
    rows = [
        make_transaction(f"{n}-{c}", "04-01", merchant_category=f"K{n}", channel=c)
        for n in range(2_000)
        for c in "AB"
    ]
    rows += [
        make_transaction(
            f"rare-{n}", "04-01", merchant_category="RARE", channel="A", fraud_flag="Y"
        )
        for n in range(9)
    ]
    rows += [
        make_transaction(category, "05-01", merchant_category=category, channel="A")
        for category in ("K1", "RARE")
    ]
    scored_df = learning.learn_fraud_score(
        spark, write_tables(tmp_path, raw_transactions=rows)
    )
    scores = dict(values(scored_df, "transaction_id", "fraud_score"))
    assert scores["RARE"] > 5 * scores["K1"]


@pytest.mark.parametrize(("scale", "limit"), [("sf0.001", 1.1), ("sf0.1", 0.85)])
def test_forecast_rmse_relative_to_branch_mean_baseline_is_within_limit(
    spark, scale, limit
):
    data_dir = get_sample_dir(scale)
    training_means_sql = f"""
        SELECT branch_id, count(*) / 71 AS usual
        FROM {sql.CURRENT_TRANSACTIONS} WHERE sale_day BETWEEN '2026-03-01' AND '2026-05-10' GROUP BY branch_id
    """
    forecast_pdf = (
        learning.learn_branch_volume_baseline(spark, data_dir).toArrow().to_pandas()
    )
    joined_pdf = forecast_pdf.merge(
        run_sql(data_dir, training_means_sql).to_pandas(), how="left"
    ).fillna({"usual": 0})
    rmse, baseline_rmse = (
        ((joined_pdf.actual_rows - prediction) ** 2).mean() ** 0.5
        for prediction in (joined_pdf.expected_rows, joined_pdf.usual)
    )
    assert rmse <= limit * baseline_rmse
    assert (
        len(joined_pdf) == 14 * joined_pdf.branch_id.nunique()
        and (joined_pdf.expected_rows >= 0).all()
    )


def test_forecast_captures_weekly_seasonality_without_holdout_leakage(spark, tmp_path):
    def get_daily_volume(sale_day):
        return 30 if sale_day > "05-10" else 6 if at(sale_day).weekday() == 5 else 2

    rows = [
        make_transaction(f"{sale_day}-{n}", sale_day)
        for sale_day in days_from_march(85)
        for n in range(get_daily_volume(sale_day))
    ]
    rows.append(make_transaction("elsewhere", branch_id=None))
    data_dir = write_tables(
        tmp_path,
        raw_transactions=rows,
        raw_branches=[make_branch("B1"), make_branch("B1"), make_branch("idle")],
    )
    forecast = values(learning.learn_branch_volume_baseline(spark, data_dir))
    assert [row[2:] for row in forecast] == [
        (30, n) for n in [2, 2, 2, 2, 2, 6, 2] * 2
    ] + [(0, 0)] * 14


def test_flags_exactly_the_loads_with_injected_anomalies(spark, tmp_path):
    rng = Random(11)
    anomalies_by_day = {
        "03-10": {"amount": None},
        "03-20": {"channel": "PARTNER"},
        "03-25": {"updated": "12-01"},
    }

    def make_row(load_day, index):
        defaults = {
            "sold": load_day,
            "updated": load_day,
            "channel": rng.choice(["WEB", "MOBILE"]),
        }
        defaults["amount"] = None if rng.random() < 0.02 else Decimal(10)
        overrides = anomalies_by_day.get(load_day, {}) if index % 2 else {}
        return make_transaction(
            f"{load_day}-{index}", loaded=load_day, **defaults | overrides
        )

    row_counts = {
        load_day: rng.randrange(190, 210) for load_day in days_from_march(35)
    } | {"03-15": 20, "03-18": 0}
    rows = [
        make_row(load_day, index)
        for load_day, row_count in row_counts.items()
        for index in range(row_count)
    ]
    scored_df = learning.learn_load_anomalies(
        spark, write_tables(tmp_path, raw_transactions=rows)
    )
    flagged = values(scored_df.where("is_anomaly"), "load_day", "top_metric")
    assert [(f"{day:%m-%d}", metric.partition(":")[0]) for day, metric in flagged] == [
        ("03-10", "null"),
        ("03-15", "volume"),
        ("03-18", "volume"),
        ("03-20", "mix"),
        ("03-25", "lag"),
    ]


@pytest.mark.parametrize("data_set", ["awkward", "empty"])
def test_forecasts_and_anomaly_scores_are_finite_on_edge_case_data(
    spark, data, data_set
):
    volumes = values(
        learning.learn_branch_volume_baseline(spark, data[data_set]), "expected_rows"
    )
    scores = values(
        learning.learn_load_anomalies(spark, data[data_set]), "anomaly_score"
    )
    assert all(0 <= value < float("inf") for value in volumes + scores)
