"""Compact document keys that let operators defer fetching the text until the last step."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, row_number, struct, xxhash64

# Match the exact type that keys have when read from Parquet. Even a nullability mismatch would make
# a join cast them and reshuffle rows that are already partitioned by key.
_KEY_TYPE = "struct<anonymous: boolean, doc_id: long, digest: long>"


def document_key(*content_cols: str) -> Column:
    """Build a key that sorts documents by id (nulls last), then by content hash.

    The key is never null and distinguishes rows even when ids are missing or duplicated.
    """
    return struct(col("doc_id").isNull(), "doc_id", xxhash64(*content_cols)).cast(
        _KEY_TYPE
    )


def deduplicate_by_key(docs: DataFrame, key: Column) -> DataFrame:
    """Return one full ``row`` struct per ``key``. Duplicates are dropped before the shuffle."""
    keyed = docs.select(key.alias("key"), struct("*").alias("row"))
    window = Window.partitionBy("key").orderBy(
        col("row").dropFields("text").cast("string")
    )
    ranked = keyed.withColumn("copy", row_number().over(window))
    return ranked.filter(col("copy") == 1).drop("copy")
