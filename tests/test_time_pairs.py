from itertools import product

from pyspark.sql.functions import col, timestamp_micros

from tests.support.comparison import values
from tillhouse.operators.time_pairs import TimestampPairCodec
from tillhouse.sources.literals import create_literal_df


def test_timestamp_pairs_round_trip(spark):
    now = 1_780_000_000
    max_epoch_seconds = 253_402_300_799
    seconds = [
        -62_135_596_800,
        -1,
        0,
        now,
        now + 1,
        now + 2**24 - 1,
        now + 2**24,
        max_epoch_seconds,
        2**39 - 1,
        2**39,
    ]
    micros = [None, -1, now * 10**6 + 1, *(second * 10**6 for second in seconds)]
    pairs_df = create_literal_df(
        spark, list(product(micros, repeat=2)), "first bigint, second bigint"
    )
    codec = TimestampPairCodec("sold", "updated")
    df = pairs_df.withColumns(
        {"sold": timestamp_micros("first"), "updated": timestamp_micros("second")}
    )
    encoded_df = codec.encode(df)
    decoded_df = codec.with_times(encoded_df).selectExpr(
        "unix_micros(sold) <=> first AND unix_micros(updated) <=> second ok"
    )
    assert values(decoded_df, "ok") == [True] * len(micros) ** 2
    assert (
        encoded_df.filter(
            col("_times").isNull() & (col("first") == now * 10**6)
        ).count()
        == 3
    )
