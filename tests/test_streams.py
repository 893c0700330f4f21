"""Tests for streaming queries across multiple micro-batches, restarts and batch replays."""

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.support.awkward import generate_edge_case_tables
from tests.support.comparison import assert_matches_sql, run_sql, values
from tests.support.tables import append_rows, write_landing_file, make_transaction
from tillhouse.entities import TRANSACTIONS
from tillhouse.queries import shared_sql, streams, streams_sql
from tillhouse.queries.workspace import unpack_landing_files
from tillhouse.sources.inputs import Inputs
from tillhouse.sources.table import Table
from tillhouse.sources.warehouse import BY_TRANSACTION_DAY
from tillhouse.streaming.landing import start_landing_to_fact


@pytest.fixture
def crash_after_first_write(monkeypatch):
    """Return a runner that crashes a stream after its first table write, before Spark commits the micro-batch."""
    original_publish = Table._publish_after

    def publish_then_fail(table, version):
        original_publish(table, version)
        if version.folders:
            raise OSError("made up for the test: the stream dies")

    def run(run_stream):
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="the stream dies"
        ):
            patch.setattr(Table, "_publish_after", publish_then_fail)
            run_stream()

    return run


@pytest.fixture
def run_in_batches(spark, tmp_path, warehouse, crash_after_first_write):
    """Return a runner that feeds a query out-of-order edge-case rows in three micro-batches, replaying the second."""

    def run(query, table_name):
        tables = generate_edge_case_tables()
        append_rows(tmp_path, "exchange_rates", tables["exchange_rates"])
        for batch_index in range(3):
            append_rows(tmp_path, table_name, tables[table_name][batch_index::3])
            if batch_index == 1:
                crash_after_first_write(
                    lambda: query(spark, str(tmp_path), warehouse.root)
                )
            else:
                result_df = query(spark, str(tmp_path), warehouse.root)
        assert len(list(Path(warehouse.root).glob("progress/*/commits/[0-9]"))) == 3
        return result_df

    return run


@pytest.mark.parametrize(
    ("query", "table", "sql"),
    [
        (streams.stream_fact_upsert, "raw_transactions", streams_sql.LIVE_FACT),
        (
            streams.stream_quarantine_mirror,
            "raw_transactions",
            streams_sql.LIVE_QUARANTINE,
        ),
        (streams.stream_daily_revenue, "raw_transactions", streams_sql.DAILY_TOTALS),
        (
            streams.stream_hourly_reject_rate,
            "raw_transactions",
            streams_sql.HOURLY_REJECT_RATE,
        ),
        (streams.stream_customer_history, "raw_customers", streams_sql.TRACKED_HISTORY),
    ],
    ids=["fact", "quarantine", "revenue", "reject rate", "history"],
)
def test_result_is_independent_of_row_order_batching_and_replays(
    run_in_batches, data, query, table, sql
):
    assert_matches_sql(run_in_batches(query, table), data["awkward"], sql)


def test_streaming_deduplication_emits_one_input_row_per_version(run_in_batches, data):
    deduplicated_df = run_in_batches(
        streams.stream_drop_resent_rows, "raw_transactions"
    )
    versions_sql = (
        f"SELECT transaction_id, updated_at FROM ({streams_sql.DISTINCT_VERSIONS})"
    )
    assert_matches_sql(
        deduplicated_df.select("transaction_id", "updated_at"),
        data["awkward"],
        versions_sql,
    )
    input_rows_sql = f"SELECT transaction_id, updated_ts::TIMESTAMPTZ, amount, source_file FROM {shared_sql.TRANSACTION_VERSIONS}"
    assert set(values(deduplicated_df)) <= {
        tuple(row.values())
        for row in run_sql(data["awkward"], input_rows_sql).to_pylist()
    }


def test_landing_stream_recovers_from_crash_between_raw_and_fact_writes(
    spark, data, warehouse, crash_after_first_write
):
    landing_dir = unpack_landing_files(
        Inputs(spark, data["awkward"]), warehouse, [TRANSACTIONS]
    )
    fact = warehouse.mart("landed_transactions", BY_TRANSACTION_DAY)

    def ingest_files():
        start_landing_to_fact(
            warehouse, landing_dir, fact, parts_per_batch=5
        ).awaitTermination()

    crash_after_first_write(ingest_files)
    ingest_files()
    fact_df = streams.stream_landing_to_fact(spark, data["awkward"], warehouse.root)
    assert_matches_sql(fact_df, data["awkward"], streams_sql.LANDED_FACT)
    valid_records = run_sql(
        data["awkward"], f"FROM {shared_sql.valid_file_records(TRANSACTIONS)}"
    )
    assert warehouse.read("raw_transactions").count() == valid_records.num_rows
    assert "failed" in values(warehouse.report("load_log").read(), "status")


def test_running_stream_picks_up_new_landing_file(tmp_path, warehouse):
    fact = warehouse.mart("landed_transactions", BY_TRANSACTION_DAY)
    stream = start_landing_to_fact(
        warehouse, str(tmp_path / "landing"), fact, every="200 milliseconds"
    )
    try:
        write_landing_file(
            tmp_path / "upload",
            "05-02",
            "transactions",
            TRANSACTIONS.columns,
            make_transaction("T1"),
        )
        (tmp_path / "upload").rename(tmp_path / "landing")
        # Wait twice: the first call may return after a trigger that started before the file arrived.
        stream.processAllAvailable()
        stream.processAllAvailable()
    finally:
        stream.stop()
    assert values(fact.read(), "transaction_id") == ["T1"]
