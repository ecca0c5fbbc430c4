from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from trailmark.llm.training import balanced_sample, bounded_sample


def test_duplicate_rows_do_not_shrink_or_bias_sample(spark):
    base_df = spark.range(200).selectExpr("id AS doc_id", "int(id % 2) AS label")
    skewed_df = base_df.union(
        spark.range(100_000).select(F.lit(0).cast("long"), F.lit(0))
    )
    for sample_fn in (balanced_sample, bounded_sample):
        expected = sample_fn(base_df, 40).collect()
        assert len(expected) == 40
        assert_same_rows(sample_fn(skewed_df, 40), expected)
