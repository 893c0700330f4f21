"""Tests for manually maintained seed files. The malformed examples are synthetic."""

import pytest
from py4j.protocol import Py4JJavaError

from tillhouse.sources.seeds import RATE_SCHEMA, read_seed


@pytest.mark.parametrize(
    "text",
    [
        "currency,rate_date,rate_to_idr\nUSD,2026-01-01,14.ooo\n",
        "code,since,rate\nUSD,2026-01-01,14000\n",
    ],
    ids=["value", "header"],
)
def test_malformed_seed_raises_instead_of_returning_nulls(spark, tmp_path, text):
    (tmp_path / "rates.csv").write_text(text)
    with pytest.raises(Py4JJavaError, match="FAILED_READ_FILE"):
        read_seed(spark, str(tmp_path / "rates.csv"), RATE_SCHEMA).collect()
