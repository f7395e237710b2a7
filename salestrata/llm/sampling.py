"""Bounded, deterministic samples of labelled rows, the only training data the classifiers use."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    col,
    create_map,
    lit,
    xxhash64,
)

MAX_LABELS = 1000


def _lookup_by_label(values: dict) -> Column:
    return create_map(*(lit(item) for pair in values.items() for item in pair))[
        col("label")
    ]


def balanced_sample(df: DataFrame, size: int) -> DataFrame:
    """Sample at most ``size`` distinct rows, stratified roughly evenly by non-null ``label``.

    Rows are selected by a hash of all columns, so the sample is independent of partitioning. The
    added ``weight`` is the number of input rows each sampled row represents. Rows are filtered
    before the shuffle, so only about ``size`` are shuffled. Raises ``ValueError`` if the number of
    labels exceeds ``MAX_LABELS`` or ``size``.
    """
    labelled_df = df.filter(col("label").isNotNull())
    row_hash = xxhash64(*df.columns)
    label_limit = min(size, MAX_LABELS)
    counts_df = labelled_df.groupBy("label").agg(
        F.count("*"), approx_count_distinct(row_hash)
    )
    counts = sorted(counts_df.limit(label_limit + 1).collect())
    if len(counts) > label_limit:
        raise ValueError(
            f"a sample of {size} rows can't cover more than {label_limit} labels"
        )
    if not counts:
        return labelled_df.withColumn("weight", lit(1.0))
    quota = size // len(counts)
    # Approximate rank of each row within its label, ordered by hash.
    rank = (row_hash / 2.0**64 + 0.5) * _lookup_by_label(
        {label: distinct for label, _, distinct in counts}
    )
    weight = _lookup_by_label(
        {label: count / min(distinct, quota) for label, count, distinct in counts}
    )
    sample_df = labelled_df.filter(rank <= quota).distinct().orderBy(rank).limit(size)
    return sample_df.withColumn("weight", weight)


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, label_col: str, size: int
) -> DataFrame:
    """Return ``doc_id``, ``text``, ``label`` and ``weight`` for a balanced sample of ``labels``.

    The sampled labels are broadcast, so only sampled texts are shuffled. If several documents share
    an id, the lexicographically smallest text is used.
    """
    sample_df = balanced_sample(
        labels.select("doc_id", col(label_col).alias("label")), size
    )
    texts_df = docs.select("doc_id", "text").join(broadcast(sample_df), "doc_id")
    return texts_df.groupBy("doc_id", "label", "weight").agg(
        F.min("text").alias("text")
    )
