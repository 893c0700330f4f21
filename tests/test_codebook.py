from tests.support.comparison import assert_same_frame
from tillhouse.operators.codebook import Codebook


def test_encoding_round_trips_common_rare_empty_and_null_values(spark):
    df = spark.range(3000).selectExpr(
        "id",
        "array('a', 'A', '', NULL)[int(id % 4)] AS first",
        "if(id < 2990, 'x', string(id)) AS second",
    )
    for sample_df, expected_encoded_count in (
        (df.filter("id < 2990"), 2990),
        (df.limit(0), 0),
    ):
        codebook = Codebook(sample_df, ["first", "second"])
        encoded_df = codebook.encode(df)
        assert encoded_df.filter("_texts IS NULL").count() == expected_encoded_count
        assert_same_frame(codebook.decode(encoded_df), df)
