import pytest
from pyspark.sql.functions import col, nullifzero

from tests.support.comparison import assert_same_frame, values
from tests.support.tables import at, make_customer, frame
from tillhouse.operators import sieve
from tillhouse.plans.customers import (
    build_customer_history,
    stage_customers_prefiltered,
    build_customer_history_prefiltered,
    staged_customers,
)
from tillhouse.plans.transactions import (
    get_current_transactions,
    get_current_transactions_prefiltered,
)
from tillhouse.sources.inputs import Inputs


@pytest.mark.parametrize("words", [1, 2**20])
def test_bloom_filter_never_misses_matching_or_duplicate_keys_regardless_of_saturation(
    spark, monkeypatch, words
):
    monkeypatch.setattr(sieve, "_FILTER_WORDS", words)
    df = spark.range(330).select("id", nullifzero(col("id") % 300).alias("key"))
    lookup_keys_df = spark.range(30).select(nullifzero("id").cast("int").alias("key"))
    for candidates_df, remaining_df in sieve.split_by_keys(
        df, lookup_keys_df, "key"
    ), sieve.split_possible_duplicates(df, ["key"]):
        candidate_ids, remaining_ids = values(candidates_df, "id"), values(
            remaining_df, "id"
        )
        assert sorted(candidate_ids + remaining_ids) == list(range(330))
        assert remaining_ids and all(30 <= id_ < 300 for id_ in remaining_ids)


def test_prefiltered_current_transactions_match_full_shuffle_result(
    spark, data, tmp_path
):
    raw_df = Inputs(spark, data["awkward"]).read("raw_transactions")
    assert_same_frame(
        get_current_transactions_prefiltered(raw_df, "source_file", str(tmp_path)),
        get_current_transactions(raw_df, "source_file"),
    )


def test_prefiltered_staged_customers_match_full_shuffle_result(spark, data):
    raw_df = Inputs(spark, data["awkward"]).read("raw_customers")
    assert_same_frame(stage_customers_prefiltered(raw_df), staged_customers(raw_df))


def test_prefiltered_customer_history_matches_full_shuffle_result(
    spark, data, tmp_path
):
    late_customer = make_customer("late", "01-02")
    extra_rows = [
        late_customer,
        make_customer(None),
        make_customer("untimed", ingestion_ts=None),
        make_customer("twice"),
        make_customer("twice"),
    ]
    raw_df = (
        Inputs(spark, data["awkward"])
        .read("raw_customers")
        .unionByName(frame(spark, "raw_customers", extra_rows))
    )
    arrival_times = {late_customer["source_file"]: at("06-01")}
    assert_same_frame(
        build_customer_history_prefiltered(raw_df, arrival_times, str(tmp_path)),
        build_customer_history(raw_df, arrival_times),
    )
