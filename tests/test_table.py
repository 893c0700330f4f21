from datetime import timedelta
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col, lit, xxhash64

from tests.support.comparison import values
from tests.support.plans import get_plan_details
from tests.support.tables import at, day
from tillhouse.session import changed_settings
from tillhouse.sources.literals import create_literal_df
from tillhouse.sources.table import DayPartitioning, Table

BY_DAY = DayPartitioning("day", day_of="at", cluster_by=("id",))


@pytest.fixture
def table(spark, tmp_path):
    table = Table(spark, str(tmp_path / "events"), BY_DAY)
    table.replace(
        make_events_df(
            spark, (3, "05-01 23:59:59"), (1, "05-01"), (2, "05-02"), (4, None)
        )
    )
    return table


def make_events_df(spark, *rows):
    return create_literal_df(
        spark,
        [(id_, event_time and at(event_time)) for id_, event_time in rows],
        "id bigint, at timestamp",
    )


def test_rows_are_partitioned_by_day_and_sorted_within_partitions(table):
    ids_per_file = [
        pq.ParquetFile(urlparse(path).path).read()["id"].to_pylist()
        for path in table.read().inputFiles()
    ]
    assert sorted(ids_per_file) == [[1, 3], [2], [4]]
    assert table.days() == {day("05-01"), day("05-02"), None}


def test_day_filter_prunes_partitions(table):
    filtered_df = table.read().filter(table.on_days({day("05-02"), None}))
    assert values(filtered_df, "id") == [2, 4]
    assert "day" in get_plan_details(filtered_df, "PartitionFilters")


def test_skewed_partition_is_written_by_multiple_tasks(spark, table):
    skewed_df = spark.range(0, 200_000, numPartitions=8).withColumn(
        "at", lit(at("05-01"))
    )
    with changed_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "128k"}
    ):
        table.replace(skewed_df)
    assert len(table.read().inputFiles()) >= 4
    assert table.read().count() == 200_000


def test_reads_have_snapshot_isolation(spark, table):
    snapshot_df = table.read()
    Table(spark, table.path, BY_DAY).replace(make_events_df(spark, (9, "06-01")))
    assert (values(snapshot_df, "id"), values(table.read(), "id")) == (
        [1, 2, 3, 4],
        [9],
    )


def test_failed_write_leaves_no_partial_data(spark, tmp_path):
    table = Table(spark, str(tmp_path / "numbers"))
    table.replace(spark.range(3))
    with pytest.raises(PySparkException):
        table.append(spark.range(1000).filter(assert_true(col("id") != 990).isNull()))
    assert values(table.read()) == [0, 1, 2]
    assert table.retired_folders() == []


def test_orphan_files_from_killed_write_are_ignored_and_listed_as_retired(table):
    orphan_dir = Path(table.path, "data", "table_write=w-killed", "day=2026-05-01")
    orphan_dir.mkdir(parents=True)
    (orphan_dir / "part-0.parquet").write_text("made up for the test: half a file")
    table.drop_days({None})
    assert values(table.read(), "id") == [1, 2, 3]
    retired_dirs = table.retired_folders()
    assert len(retired_dirs) == 2 and str(orphan_dir) in retired_dirs
    assert all(Path(directory).exists() for directory in retired_dirs)


def test_reclaim_deletes_only_unreferenced_files_written_by_the_same_run(spark, table):
    second_writer = Table(spark, table.path, BY_DAY)
    second_writer.append(make_events_df(spark, (5, "05-02"), (6, "05-03")))
    second_writer.drop_days({day("05-02")})
    active_files = sorted(second_writer.read().inputFiles())
    assert (second_writer.reclaim(), second_writer.stored_rows()) == (0, 6)

    zero_retention = timedelta(0)
    assert (
        second_writer.reclaim(zero_retention) > 0 and second_writer.stored_rows() == 5
    )
    assert table.reclaim(zero_retention) > 0 and table.stored_rows() == 4
    assert table.reclaim(zero_retention) == second_writer.reclaim(zero_retention) == 0
    assert sorted(table.read().inputFiles()) == active_files and values(
        table.read(), "id"
    ) == [1, 3, 4, 6]


def test_schema_evolution_allows_new_or_missing_columns_but_rejects_type_changes(
    spark, table
):
    table.append(
        make_events_df(spark, (5, "05-01")).select("at", lit("new").alias("note"))
    )
    assert values(table.read(), "note", "id") == [
        ("new", None),
        (None, 1),
        (None, 2),
        (None, 3),
        (None, 4),
    ]
    with pytest.raises(TypeError, match="note"):
        table.append(make_events_df(spark, (6, "05-01")).withColumn("note", lit(1)))


def test_finds_latest_version_after_many_commits(table):
    for expected_version in range(2, 20):
        table.drop_days(())
        assert table.version().number == expected_version


def test_append_to_adopted_data_leaves_source_files_unchanged(spark, tmp_path):
    source_dir = tmp_path / "existing"
    spark.range(2).write.parquet(str(source_dir))
    original_files = sorted(source_dir.iterdir())
    table = Table(spark, str(tmp_path / "continued"))
    table.adopt(str(source_dir))
    table.append(spark.range(2, 3))
    assert values(table.read()) == [0, 1, 2]
    assert sorted(source_dir.iterdir()) == original_files


def test_clustering_key_compresses_to_about_the_size_of_its_distinct_values(
    spark, table
):
    num_keys = 10_000
    table.replace(
        spark.range(3 * num_keys)
        .select(xxhash64(col("id") % num_keys), lit(at("05-01")))
        .toDF("id", "at")
    )
    assert values(table.read().groupBy("id").count(), "count") == [3] * num_keys
    assert (
        sum(
            Path(urlparse(path).path).stat().st_size
            for path in table.read().inputFiles()
        )
        / num_keys
        < 10
    )
