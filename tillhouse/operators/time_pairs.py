"""Pack two nearby timestamps into a single long to reduce shuffle size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    shiftleft,
    shiftright,
    struct,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    when,
)

# Bits reserved for the offset in seconds from the first timestamp to the second, enough for 194 days.
_LAG_BITS = 24


class TimestampPairCodec:
    """Packs two timestamp columns, where ``second`` usually follows ``first`` closely and both are whole seconds.

    The encoding is lossless: pairs that do not fit are stored unpacked, at the cost of extra bytes.
    """

    def __init__(self, first: str, second: str) -> None:
        self._columns = (first, second)

    def encode(self, df: DataFrame) -> DataFrame:
        """Replace both columns with the packed ``_seconds``, or with the struct ``_times`` if packing would be lossy."""
        start, end = map(unix_seconds, self._columns)
        is_whole_second = [unix_micros(name) % 1_000_000 == 0 for name in self._columns]
        is_in_range = start.between(0, 2 ** (63 - _LAG_BITS) - 1) & (
            end - start
        ).between(0, 2**_LAG_BITS - 1)
        packed = when(
            is_whole_second[0] & is_whole_second[1] & is_in_range,
            shiftleft(start, _LAG_BITS) + (end - start),
        )
        fallback = when(col("_seconds").isNull(), struct(*self._columns))
        return (
            df.withColumn("_seconds", packed)
            .withColumn("_times", fallback)
            .drop(*self._columns)
        )

    def time(self, name: str) -> Column:
        """Decode the timestamp column ``name`` from an encoded row."""
        start = shiftright("_seconds", _LAG_BITS)
        lag = col("_seconds") % 2**_LAG_BITS
        seconds = start if name == self._columns[0] else start + lag
        return coalesce(timestamp_seconds(seconds), col("_times")[name])

    def with_times(self, df: DataFrame) -> DataFrame:
        """Restore both timestamp columns. The encoded columns are kept so they can be decoded again after a shuffle."""
        return df.withColumns({name: self.time(name) for name in self._columns})
