from pyspark.sql.functions import col, lit, pmod, xxhash64

from tests.support.awkward import EXTRACT_DATES
from tests.support.comparison import assert_matches_sql, values
from tests.support.tables import at, make_customer, day, frame
from tillhouse.jobs.customers import update_customer_dimension, update_customer_history
from tillhouse.operators.history import apply_snapshots, build_history
from tillhouse.plans.customers import build_load_snapshots, build_extract_snapshots
from tillhouse.queries import marts_sql, staging_sql
from tillhouse.sources.inputs import Inputs


def make_load_snapshots(spark, *rows):
    return build_load_snapshots(frame(spark, "raw_customers", rows))


def test_only_tracked_column_changes_create_new_version(spark):
    snapshots = make_load_snapshots(
        spark,
        make_customer("C1", "05-01", city="Medan"),
        make_customer("C1", "05-02", city="Bogor", kyc_status="pending"),
        make_customer("C1", "05-03", city="Bogor", kyc_status=None),
        make_customer(
            "C1",
            "05-04",
            city="Depok",
            kyc_status="VERIFIED",
            registration_date="2020-01-01 00:00:00",
        ),
        make_customer("C1", "05-05", city="Depok"),
    )
    assert values(
        build_history(snapshots), "valid_from", "valid_to", "city", "kyc_status"
    ) == [
        (at("05-01"), at("05-03"), "Medan", "PENDING"),
        (at("05-03"), at("05-05"), "Bogor", None),
        (at("05-05"), None, "Depok", "PENDING"),
    ]


def test_hard_delete_closes_version_and_reinsert_opens_new_version(spark):
    ids_by_extract_date = {"03-01": ["C1", "C2"], "04-01": ["C2"], "05-01": ["C1"]}
    rows = [
        make_customer(id_, extract_date=day(extract_date))
        for extract_date, ids in ids_by_extract_date.items()
        for id_ in ids
    ]
    history_df = build_history(
        build_extract_snapshots(frame(spark, "customer_extracts", rows))
    )
    assert values(history_df, "customer_id", "valid_from", "valid_to") == [
        ("C1", at("03-01"), at("04-01")),
        ("C1", at("05-01"), None),
        ("C2", at("03-01"), at("05-01")),
    ]


def test_incremental_loads_with_replays_match_full_rebuild(spark, data, warehouse):
    raw_df = Inputs(spark, data["awkward"]).read("raw_customers")
    history_table = warehouse.table("snap_customers")
    for cutoff in ("01-01", "04-15", "04-15", "05-25", "07-01", "07-01"):
        apply_snapshots(
            history_table,
            build_load_snapshots(raw_df.filter(col("ingestion_ts") < at(cutoff))),
        )
    assert_matches_sql(
        warehouse.read(history_table.name),
        data["awkward"],
        staging_sql.CUSTOMER_HISTORY,
    )


def test_incremental_extracts_with_replays_match_full_rebuild(spark, data, warehouse):
    extracts_df = Inputs(spark, data["awkward"]).read("customer_extracts")
    history_table = warehouse.table("snap_customers")
    for extract_date in (*EXTRACT_DATES[:2], *EXTRACT_DATES[1:], EXTRACT_DATES[0]):
        apply_snapshots(
            history_table,
            build_extract_snapshots(
                extracts_df.filter(col("extract_date") == day(extract_date))
            ),
        )
    assert_matches_sql(
        warehouse.read(history_table.name),
        data["awkward"],
        staging_sql.HISTORY_FROM_EXTRACTS,
    )


def test_out_of_order_extract_is_ignored_even_if_latest_extract_had_no_changes(
    spark, warehouse
):
    history_table = warehouse.table_in("snapshots", "extracts")
    for extract_date, status in [
        ("03-01", "PENDING"),
        ("05-01", "PENDING"),
        ("04-01", "REJECTED"),
        ("05-01", "PENDING"),
    ]:
        rows = [make_customer("C1", extract_date=day(extract_date), kyc_status=status)]
        apply_snapshots(
            history_table,
            build_extract_snapshots(frame(spark, "customer_extracts", rows)),
        )
    assert values(history_table.read(), "valid_from", "valid_to", "kyc_status") == [
        (at("03-01"), None, "PENDING")
    ]


def test_history_and_dimension_match_full_rebuild_after_out_of_order_loads(
    spark, data, warehouse
):
    raw_df = Inputs(spark, data["awkward"]).read("raw_customers")
    history_table = warehouse.table("snap_customers")
    for num_loaded_buckets in (0, 1, 2, 2, 3):
        update_customer_history(
            history_table,
            raw_df.filter(pmod(xxhash64("ingestion_ts"), lit(3)) < num_loaded_buckets),
        )
        update_customer_dimension(warehouse.table("dim_customer"), history_table)
    assert_matches_sql(
        warehouse.read("snap_customers"), data["awkward"], staging_sql.CUSTOMER_HISTORY
    )
    assert_matches_sql(
        warehouse.read("dim_customer"), data["awkward"], marts_sql.CUSTOMER_DIMENSION
    )


def test_late_loads_are_backdated_and_on_time_load_does_not_rewrite_closed_months(
    spark, warehouse
):
    history_table = warehouse.table("snap_customers")
    rows = [
        make_customer("C1", "03-01"),
        make_customer("C2", "03-01"),
        make_customer("C2", "04-05", email=None),
    ]
    update_customer_history(history_table, frame(spark, "raw_customers", rows))
    rows += [
        make_customer("C1", "03-02", kyc_status="REJECTED"),
        make_customer("C1", "03-03", kyc_status="VERIFIED"),
    ]
    update_customer_history(history_table, frame(spark, "raw_customers", rows))
    update_customer_history(
        history_table,
        frame(spark, "raw_customers", [*rows, make_customer("C1", "05-07")]),
    )
    assert values(
        history_table.read().filter("customer_id = 'C1'"),
        "valid_from",
        "valid_to",
        "kyc_status",
    ) == [
        (at("03-01"), at("03-02"), "PENDING"),
        (at("03-02"), at("03-03"), "REJECTED"),
        (at("03-03"), at("05-07"), "VERIFIED"),
        (at("05-07"), None, "PENDING"),
    ]
    assert history_table.days_changed_since(2) == {None, day("05-01")}
    assert history_table.version().notes["restatements"] == 1
