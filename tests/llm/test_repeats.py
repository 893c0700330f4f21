from collections import Counter

from pyspark.sql.functions import spark_partition_id, unix_micros

from tests.support.comparison import values
from tillhouse.llm.repeats import replicate_rows, resolve_hash_collisions
from tillhouse.sources.literals import create_literal_df


def test_replication_numbers_copies_consecutively_and_spreads_skew_across_tasks(spark):
    counts = {"once": 1, "a full run": 10, "one more": 11, "frequent": 800}
    replicated_df = replicate_rows(
        create_literal_df(spark, list(counts.items()), "name string, count long"),
        run_copies=10,
    )
    rows = values(
        replicated_df.withColumn("task", spark_partition_id()), "name", "copy", "task"
    )
    assert [row[:2] for row in rows] == sorted(
        (name, copy) for name in counts for copy in range(counts[name])
    )
    assert (
        max(Counter(task for name, _, task in rows if name == "frequent").values())
        <= 200
    )


def test_colliding_rows_get_unique_hashes_and_preserve_other_columns(spark):
    df = spark.range(90).selectExpr(
        "if(id < 60, 0, id) AS tie", "map('n', nullif(id % 3, 0)) AS row", "1 AS count"
    )
    resolved_dfs = [
        resolve_hash_collisions(df.repartition(partitions), "tie", df.filter("tie = 0"))
        for partitions in (1, 4)
    ]
    first, second = (
        values(resolved_df.selectExpr("tie", "row.n", "count"))
        for resolved_df in resolved_dfs
    )
    assert first == second
    hashes = {row[0] for row in first}
    assert len(hashes) == 90 and hashes >= set(range(60, 90))
    assert Counter(row[1:] for row in first) == {(None, 1): 30, (1, 1): 30, (2, 1): 30}


def test_rows_one_microsecond_apart_are_not_duplicates(spark):
    df = spark.range(6).selectExpr("0L AS tie", "timestamp_micros(id % 3) AS seen")
    assert values(
        resolve_hash_collisions(df, "tie", df).select(unix_micros("seen"))
    ) == [0, 0, 1, 1, 2, 2]


def test_empty_input_returns_no_rows(spark):
    df = create_literal_df(spark, [], "tie long")
    assert values(resolve_hash_collisions(df, "tie", df)) == []
