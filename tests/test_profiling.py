from pyspark.sql.functions import col

from tests.support.comparison import values
from tillhouse.operators.profiling import histogram
from tillhouse.plans.source_metrics import compare_metrics
from tillhouse.sources.literals import create_literal_df


def compute_histogram_bins(spark, numbers):
    return values(
        histogram(
            create_literal_df(spark, [(n,) for n in numbers], "n int"),
            col("n"),
            bins=2,
            margin=5,
        )
    )


def test_bins_include_lower_bound_and_last_bin_includes_upper_bound(spark):
    assert compute_histogram_bins(spark, [-10, -1, 0, 10, None]) == [
        (0, -10, 0, 2),
        (1, 0, 10, 2),
    ]


def test_histogram_range_is_padded_when_all_values_are_equal(spark):
    assert compute_histogram_bins(spark, [7, 7]) == [(0, 2, 7, 0), (1, 7, 12, 2)]


def test_counts_must_match_exactly_and_other_metrics_within_tolerance(spark):
    rows = [
        ("amount_min", None, None),
        ("lag_max", 2.0, 2.1),
        ("lag_mean", 1.02, 1.0),
        ("txn_unique", 5.0, 5.01),
    ]
    comparison_df = compare_metrics(
        create_literal_df(
            spark, rows, "metric string, computed double, expected double"
        )
    )
    assert values(comparison_df.filter("is_match"), "metric") == ["lag_mean"]
