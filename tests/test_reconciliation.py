from tests.support.comparison import values
from tests.support.tables import at, frame, make_transaction
from tillhouse.entities import TRANSACTIONS
from tillhouse.plans.drift import detect_schema_drift
from tillhouse.plans.integrity import rows_not_in
from tillhouse.plans.reconciliation import find_quarantine_mismatches
from tillhouse.sources.literals import create_literal_df


def test_reports_every_mismatch_type_between_fact_and_quarantine(spark):
    schema = "transaction_id string, dq_reason string"
    fact_df = create_literal_df(
        spark, [("a", "x"), ("b", "x"), ("c", "x"), ("d", None), ("e", None)], schema
    )
    quarantine_df = create_literal_df(
        spark, [("a", "x"), ("c", "y"), ("d", "x"), ("f", "x")], schema
    )
    mismatches_df = find_quarantine_mismatches(
        fact_df.selectExpr("*", "dq_reason IS NOT NULL AS is_quarantined"),
        quarantine_df,
    )
    assert values(mismatches_df, "transaction_id", "problem") == [
        ("b", "not_mirrored"),
        ("c", "other_reason"),
        ("d", "not_flagged"),
        ("f", "not_flagged"),
    ]


def test_schema_drift_reports_renamed_column_as_missing_and_unexpected(spark):
    raw_df = frame(spark, "raw_transactions", [make_transaction("T1")]).select(
        *TRANSACTIONS.raw_schema.names
    )
    drift_df = detect_schema_drift(
        raw_df.withColumnRenamed("channel", "sales.channel"), TRANSACTIONS
    )
    assert values(drift_df.filter("status != 'expected'")) == [
        ("channel", "missing", 0, None),
        ("sales.channel", "unexpected", 1, at("05-02")),
    ]


def test_rows_not_in_follows_sql_semantics_for_null_keys_and_empty_reference_table(
    spark,
):
    def make_keys_df(*ids):
        return create_literal_df(spark, [(id_,) for id_ in ids], "id string")

    df = make_keys_df("a", "b", "b", None)
    assert values(rows_not_in(df, make_keys_df("a", "a"), "id")) == ["b", "b"]
    assert values(rows_not_in(df, make_keys_df("a", None), "id")) == []
    assert values(rows_not_in(df, make_keys_df(), "id")) == ["a", "b", "b", None]
