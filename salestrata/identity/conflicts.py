"""Detection of accounts whose order lines have conflicting names, segments or countries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, unix_date

from salestrata.operators.dedup import filter_non_null_keys
from salestrata.operators.skew import left_join_lookup
from salestrata.schemas import CUSTOMER_DETAIL_COLUMNS, CUSTOMER_GROUP_COLUMNS
from salestrata.storage.workspace import materialize


def find_identity_conflicts(lines: DataFrame) -> DataFrame:
    """Return all variants of each account that has several, flagging exactly one as the latest.

    The latest variant has the most recent order date. Ties are broken by highest line count, then
    by ascending lexicographic order.
    """
    variants = materialize(
        filter_non_null_keys(lines, "customer_id")
        .groupBy(*CUSTOMER_GROUP_COLUMNS)
        .agg(
            count("*").alias("line_count"),
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
        )
    )
    last_date = col("last_order_date")
    sort_key = struct(
        last_date.isNull(),
        -unix_date(last_date),
        -col("line_count"),
        *CUSTOMER_DETAIL_COLUMNS
    )
    accounts = variants.groupBy("customer_id").agg(
        F.min(sort_key).alias("best"), count("*").alias("variant_count")
    )
    conflicting_accounts = accounts.filter(col("variant_count") > 1)
    return (
        left_join_lookup(variants, conflicting_accounts, ["customer_id"])
        .filter(col("variant_count").isNotNull())
        .select(*variants.columns, (sort_key == col("best")).alias("is_latest"))
    )
