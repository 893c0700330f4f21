import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col, lit, udf

from tests.support.comparison import values
from tests.support.tables import at, day
from tillhouse.operators import sieve
from tillhouse.operators.merge import (
    get_changed_rows,
    get_lookback_start,
    refresh_rollup,
    upsert,
)
from tillhouse.sources.literals import create_literal_df
from tillhouse.sources.table import DayPartitioning


def make_sales_df(spark, *rows):
    typed_rows = [
        (id_, sold_at and at(sold_at), revision) for id_, sold_at, revision in rows
    ]
    return create_literal_df(
        spark, typed_rows, "id string, sold timestamp, revision int"
    )


@pytest.fixture
def table(spark, warehouse):
    table = warehouse.mart("sales", DayPartitioning("day", day_of="sold"))
    upsert(
        table,
        make_sales_df(
            spark,
            ("a", "05-01", 1),
            ("b", "05-02", 1),
            ("c", "05-03", 1),
            ("d", None, None),
        ),
        "id",
    )
    return table


def test_upsert_moves_rows_between_partitions_without_duplicates_or_rewriting_other_partitions(
    spark, table
):
    merge_log_df = upsert(
        table,
        make_sales_df(spark, ("b", "05-03", 0), ("d", "05-03", 2), ("e", "05-09", 1)),
        "id",
    )
    assert values(merge_log_df) == [
        ("b", "updated", day("05-02"), day("05-03")),
        ("d", "updated", None, day("05-03")),
        ("e", "inserted", None, day("05-09")),
    ]
    assert values(table.read(), "id", "revision") == [
        ("a", 1),
        ("b", 0),
        ("c", 1),
        ("d", 2),
        ("e", 1),
    ]
    assert table.days() == {day("05-01"), day("05-03"), day("05-09")}
    assert day("05-01") not in table.days_changed_since(1)


def test_conditional_upsert_applies_only_greater_revisions_and_rerun_is_a_noop(
    spark, table
):
    incoming_df = make_sales_df(
        spark,
        ("a", "05-07", 1),
        ("b", "05-07", 2),
        ("c", "05-07", None),
        ("d", "05-07", 5),
    )
    merge_log_df = upsert(table, incoming_df, "id", only_if_greater=col("revision"))
    assert values(merge_log_df, "id", "action") == [
        ("a", "kept"),
        ("b", "updated"),
        ("c", "kept"),
        ("d", "kept"),
    ]
    assert table.days_changed_since(1) == {day("05-02"), day("05-07")}
    upsert(table, incoming_df, "id", only_if_greater=col("revision"))
    assert table.version().number == 2


def test_empty_increment_still_evolves_schema(spark, table):
    upsert(table, make_sales_df(spark).withColumn("note", lit("x")), "id")
    assert values(table.read(), "note") == [None] * 4


def test_upsert_tolerates_task_retries(spark, table):
    @udf("int", useArrow=False)
    def fail_on_first_attempt(revision):
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made up for the test: the executor is gone")
        return revision

    incoming_df = make_sales_df(spark, ("a", "05-02", 2), ("e", "05-02", 2))
    upsert(
        table,
        incoming_df.withColumn("revision", fail_on_first_attempt("revision")),
        "id",
    )
    assert values(table.read(), "id", "revision") == [
        ("a", 2),
        ("b", 1),
        ("c", 1),
        ("d", None),
        ("e", 2),
    ]


def test_value_moved_to_another_column_is_detected_as_a_change(spark):
    schema = "id int, first string, second string, stamp int"
    stored_df = create_literal_df(spark, [(1, "a", None, 0), (2, "a", None, 0)], schema)
    incoming_df = create_literal_df(
        spark, [(1, "a", None, 9), (2, None, "a", 9), (3, None, None, 9)], schema
    )
    assert values(
        get_changed_rows(incoming_df, stored_df, "id", ignoring=["stamp"]), "id"
    ) == [2, 3]


def test_lookback_is_relative_to_watermark_unless_capped(table):
    stored_df = table.read()
    assert get_lookback_start(stored_df, column="sold") == at("04-30")
    assert get_lookback_start(stored_df, column="sold", cap=at("05-02")) == at("04-29")
    assert get_lookback_start(stored_df.filter("sold IS NULL"), column="sold") is None


def test_rollup_catches_up_after_missed_refreshes(spark, table, warehouse):
    def count_by_day(df):
        return df.groupBy("day").count()

    rollup = warehouse.mart("sales_per_day")
    refresh_rollup(table, rollup, count_by_day)
    upsert(table, make_sales_df(spark, ("a", "05-02", 2)), "id")
    upsert(table, make_sales_df(spark, ("d", "05-09", 2)), "id")
    refresh_rollup(table, rollup, count_by_day)
    assert values(rollup.read()) == [
        (day("05-02"), 2),
        (day("05-03"), 1),
        (day("05-09"), 1),
    ]


def test_upsert_compacts_partition_with_many_small_files(spark, table):
    for i in range(12):
        table.append(make_sales_df(spark, (f"n{i:02}", "05-01", 1)))
    upsert(table, make_sales_df(spark, ("a", "05-01", 2)), "id")
    assert values(table.read().filter(table.on_days({day("05-01")})), "revision") == [
        1
    ] * 12 + [2]
    assert len(table.read().inputFiles()) == len(table.days())


def test_upsert_preserves_false_positives_from_saturated_bloom_filter(
    spark, table, monkeypatch
):
    monkeypatch.setattr(sieve, "_FILTER_WORDS", 1)
    stored_rows = [(f"n{i:03}", "05-01", 1) for i in range(200)]
    table.replace(
        make_sales_df(spark, *stored_rows, stored_rows[1], (None, "05-01", 1))
    )
    merge_log_df = upsert(
        table,
        make_sales_df(spark, *stored_rows[::2]).withColumn("revision", lit(2)),
        "id",
    )
    assert values(merge_log_df, "action") == ["updated"] * 100
    assert values(table.read(), "revision") == [1] * 102 + [2] * 100
