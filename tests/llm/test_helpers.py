"""Tests for size-limited batching and balanced sampling."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, least, lit, when

from salestrata.llm.sampling import balanced_sample
from salestrata.llm.workers import split_by_size
from tests.helpers import assert_same_rows, collect_tuples


def test_batches_cover_all_items_and_only_single_item_batches_exceed_limit():
    sizes = np.array([0, 4, 6, 1, 30, 0, 5, 5, 1])
    batches = [sizes[batch_slice].tolist() for batch_slice in split_by_size(sizes, 10)]
    assert batches == [[0, 4, 6], [1], [30], [0, 5, 5], [1]]
    assert not list(split_by_size(sizes[:0], 10))


def test_sample_is_bounded_balanced_and_independent_of_partitioning(spark):
    label = when(col("id") < 20, "rare").when(col("id") < 5020, "common")
    df = spark.range(6000).withColumn("label", label)
    sample_df = balanced_sample(df, 100)
    assert_same_rows(sample_df, balanced_sample(df.repartition(3), 100))
    counts = Counter(row.label for row in sample_df.collect())
    assert counts == {"rare": 20, "common": pytest.approx(50, abs=3 * 50**0.5)}
    weights = dict(collect_tuples(sample_df.select("label", "weight")))
    assert weights == pytest.approx({"rare": 1, "common": 100}, rel=0.1)


def test_duplicate_rows_do_not_dominate_sample(spark):
    df = spark.range(9000).select(
        least("id", lit(40)).alias("id"), lit(0).alias("label")
    )
    assert_same_rows(balanced_sample(df, 50).select("id"), spark.range(41))
    assert all(balanced_sample(df, size).count() <= size for size in (5, 10, 20))


def test_raises_when_label_count_exceeds_sample_size(spark):
    with pytest.raises(ValueError, match="labels"):
        balanced_sample(spark.range(20).withColumn("label", col("id")), 10)
