import re
from datetime import timedelta
from itertools import pairwise
from random import Random

import pytest
from pyspark.sql.functions import (
    col,
    count_distinct,
    raise_error,
    timestamp_seconds,
    when,
)

from tests.support.comparison import assert_matches_sql, values
from tests.support.plans import get_formatted_plan
from tests.support.tables import at, day
from tillhouse.operators import asof, skew
from tillhouse.operators.skew import DAY, SALT, TASK, DayPartitioner, Salting
from tillhouse.plans.transactions import staged_transactions
from tillhouse.queries import marts, marts_sql, staging, staging_sql
from tillhouse.session import changed_settings
from tillhouse.sources.inputs import Inputs
from tillhouse.sources.literals import create_literal_df


@pytest.fixture(params=["broadcast", "sorted"])
def strategy(request, monkeypatch):
    if request.param == "sorted":
        monkeypatch.setattr(asof, "BROADCAST_BYTES", 0)
    return request.param


def test_asof_join_matches_brute_force_lookup(spark, strategy):
    rng = Random(1)
    keys = ["hot"] * 10 + list("abcdefgh") + [None]
    timestamps = [*range(30), None]
    left_rows = [
        (row_id, rng.choice([*keys, "absent"]), rng.choice(timestamps))
        for row_id in range(600)
    ]
    right_values = {
        (rng.choice(keys), rng.choice(timestamps)): rng.choice([None, 1, 2])
        for _ in range(100)
    }

    def find_latest_match(key, ts):
        candidates = [
            (t, v)
            for (k, t), v in right_values.items()
            if None not in (k, t, ts) and k == key and t <= ts
        ]
        return max(candidates, default=(None, None))

    left_df = create_literal_df(spark, left_rows, "id int, key string, at int")
    right_df = create_literal_df(
        spark,
        [(*key_and_ts, value) for key_and_ts, value in right_values.items()],
        "key string, since int, v int",
    )
    joined_df = asof.asof_join(left_df, right_df, "key", "at", "since")
    assert values(joined_df) == [
        (*row, *find_latest_match(*row[1:])) for row in left_rows
    ]
    assert (SALT in get_formatted_plan(joined_df)) == (strategy == "sorted")


def test_point_in_time_join_includes_valid_from_and_excludes_valid_to(spark, strategy):
    versions = [
        ("a", 10, 20, "first"),
        ("a", 20, 30, "second"),
        ("a", 40, None, "returned"),
    ]
    history_df = create_literal_df(
        spark, versions, "key string, valid_from int, valid_to int, name string"
    )
    events_df = create_literal_df(
        spark, [("a", ts) for ts in (9, 10, 20, 30, 39, 40, None)], "key string, at int"
    )
    assert values(
        asof.point_in_time_join(events_df, history_df, "key", "at"), "at", "name"
    ) == [
        (9, None),
        (10, "first"),
        (20, "second"),
        (30, None),
        (39, None),
        (40, "returned"),
        (None, None),
    ]


def test_point_in_time_join_by_day_matches_brute_force_lookup(spark, monkeypatch):
    monkeypatch.setattr(skew, "_ROWS_PER_TASK", 100)
    rng = Random(2)
    epoch = at("01-01").replace(year=1970)
    timestamps = [epoch + timedelta(hours=hours) for hours in range(-120, 120, 8)]
    keys = ["hot"] * 30 + [f"k{index}" for index in range(60)] + [None]
    versions = [
        (key, *interval)
        for key in dict.fromkeys(keys)
        for interval in pairwise([*sorted(rng.sample(timestamps, 6)), None])
        if rng.random() < 0.8
    ]
    left_rows = [
        (row_id, rng.choice([*keys, "absent"]), rng.choice([*timestamps, None]))
        for row_id in range(2000)
    ]
    left_rows = sorted(left_rows + left_rows[::50], key=lambda row: row[0])

    def find_validity_interval(key, ts):
        intervals = (
            interval for k, *interval in versions if None not in (key, ts) and k == key
        )
        return next(
            (
                (start, end)
                for start, end in intervals
                if start <= ts and (end is None or ts < end)
            ),
            (None, None),
        )

    left_df = create_literal_df(spark, left_rows, "id int, key string, at timestamp")
    history_df = create_literal_df(
        spark, versions, "key string, valid_from timestamp, valid_to timestamp"
    )
    for sample_df in left_df, left_df.filter(col("at") >= epoch), left_df.limit(0):
        partitioner = DayPartitioner(sample_df, col("at"))
        joined_df = asof.point_in_time_join_by_day(
            partitioner.deal(left_df, col("at"), "id"),
            history_df,
            "key",
            "at",
            partitioner.count,
        )
        assert values(joined_df) == [
            (*row, *find_validity_interval(*row[1:])) for row in left_rows
        ]


def test_day_partitioner_splits_only_skewed_and_null_days(spark, monkeypatch):
    monkeypatch.setattr(skew, "_ROWS_PER_TASK", 2000)
    row_id = col("id")
    epoch_day = when(row_id % 3 == 0, 0).when(row_id % 3 == 1, 1 + row_id % 50)
    df = spark.range(60_000).withColumn("at", timestamp_seconds(epoch_day * 86_400))
    partitioned_df = DayPartitioner(df, col("at")).deal(df, col("at"), "id")
    assert max(values(partitioned_df.groupBy(TASK).count(), "count")) < 3 * 2000
    tasks_per_day = dict(
        values(partitioned_df.groupBy(DAY).agg(count_distinct(TASK).alias("tasks")))
    )
    assert tasks_per_day.pop(0) > 8 and tasks_per_day.pop(None) > 8
    assert set(tasks_per_day.values()) == {1}


def test_join_planning_does_not_scan_right_side_when_size_is_known(spark):
    left_df = spark.range(3).selectExpr("'a' AS key", "id AS at")
    right_df = spark.range(3).selectExpr("'a' AS key", "id AS since", "'four' AS name")
    assert asof.measure_bytes(right_df) == 3 * (3 * 8 + 5)
    unreadable_df = right_df.withColumn(
        "name", raise_error("the right side was read").cast("string")
    )
    assert "BroadcastHashJoin" in get_formatted_plan(
        asof.asof_join(left_df, unreadable_df, "key", "at", "since", right_bytes=87)
    )


def test_staging_shuffles_transactions_once_with_ten_years_of_daily_rates(spark, data):
    raw_df = Inputs(spark, data["sample"]).read("raw_transactions")
    rates_df = spark.range(3653).selectExpr(
        "'USD' AS currency",
        "DATE '2020-01-01' + int(id) AS rate_date",
        "CAST(id AS DECIMAL(18, 4)) AS rate_to_idr",
    )
    staged_df = staged_transactions(raw_df, rates_df, day("06-03"))
    shuffle_keys = re.findall(
        r"Arguments: hashpartitioning\((.*), \d+\)", get_formatted_plan(staged_df)
    )
    assert [
        "transaction_id" in keys
        for keys in shuffle_keys
        if not keys.startswith("_key#")
    ] == [True]
    expected = "if(year(transaction_date) >= 2020, least(datediff(transaction_date, '2020-01-01'), 3652), NULL)"
    assert staged_df.filter(
        f"currency = 'USD' AND NOT rate_to_idr <=> {expected}"
    ).isEmpty()


def test_salting_splits_only_hot_and_null_keys(spark):
    row_id = col("id")
    key = when(row_id % 3 == 0, "hot").when(
        row_id % 3 == 1, (row_id % 3000).cast("string")
    )
    df = spark.range(30_000).withColumn("key", key)
    salting = Salting(df, "key")
    assert (
        max(values(salting.scatter(df).groupBy("key", SALT).count(), "count"))
        < 30_000 / 40
    )
    replicas_per_key = dict(
        values(salting.replicate(df.select("key").distinct()).groupBy("key").count())
    )
    assert replicas_per_key.pop("hot") > 8
    assert set(replicas_per_key.values()) == {1}


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (marts.build_fact_transactions, marts_sql.TRANSACTION_FACT),
        (staging.asof_customer_record, staging_sql.RECORD_AT_TIME_OF_SALE),
        (staging.lookup_history_with_gaps, staging_sql.VERSION_AT_TIME_OF_SALE),
    ],
    ids=["fact", "records", "history"],
)
def test_lookups_match_reference_sql_with_broadcast_disabled(
    spark, data, monkeypatch, query, sql
):
    monkeypatch.setattr(asof, "BROADCAST_BYTES", 0)
    with changed_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        assert_matches_sql(query(spark, data["awkward"]), data["awkward"], sql)
