"""Customer activity, ranking and retention reports."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    last_day,
    lit,
    row_number,
    sequence,
    struct,
    trunc,
    when,
    xxhash64,
)

from salestrata.functions.dates import month_index, trailing_window_starts
from salestrata.operators.activity import (
    ACTIVITY_COUNTS,
    filter_complete_lines,
    line_activity,
)
from salestrata.operators.dedup import filter_non_null_keys
from salestrata.storage.workspace import materialize

# 2 ** 13 HyperLogLog registers give a standard error of 1.2% in 8 kB.
_SKETCH_BITS = 13


def compute_activity_subtotals(lines: DataFrame) -> DataFrame:
    """Aggregate activity by segment and country, by each alone and overall, labeled by ``grain``.

    Lines are pre-aggregated per customer before the grouping sets multiply the rows.
    """
    dimensions = ["segment", "country"]
    activity_sums = [F.sum(name).alias(name) for name in ACTIVITY_COUNTS]
    segment_rolled_up = grouping("segment") == 1
    country_rolled_up = grouping("country") == 1
    grain = (
        when(segment_rolled_up & country_rolled_up, "all")
        .when(country_rolled_up, "segment")
        .when(segment_rolled_up, "country")
        .otherwise("segment_country")
    )
    grouping_sets = [
        ["customer_id", *level] for level in (dimensions, ["segment"], ["country"], [])
    ]
    customers = (
        line_activity(lines, ["customer_id", *dimensions])
        .groupingSets(grouping_sets, "customer_id", *dimensions)
        .agg(grain.alias("grain"), *activity_sums)
    )
    is_active = col("customer_id").isNotNull() & (col("qty_orders_last_12m") > 0)
    return customers.groupBy("grain", *dimensions).agg(
        count("customer_id").alias("customer_count"),
        count_if(is_active).alias("active_count"),
        *activity_sums,
    )


def get_top_customers(lines: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each country's most active customers of the last 12 months and their share of its lines.

    Spark applies the rank limit in every partition before the shuffle, so no task has to rank an
    entire country.
    """
    qty_last_12m = col("qty_orders_last_12m")
    activity = filter_non_null_keys(
        line_activity(lines, ["country", "customer_id"]), "customer_id"
    )
    # Wrap the join key in a struct to make the join null-safe.
    country_key = struct("country").alias("at")
    customers = activity.filter(qty_last_12m > 0).select(
        country_key, "customer_id", qty_last_12m
    )
    rank_window = Window.partitionBy("at").orderBy(qty_last_12m.desc(), "customer_id")
    ranked = customers.withColumn("customer_rank", row_number().over(rank_window))
    country_totals = customers.groupBy("at").agg(F.sum(qty_last_12m).alias("all_lines"))
    return (
        ranked.filter(col("customer_rank") <= top_n)
        .join(country_totals, "at")
        .withColumn("line_share", qty_last_12m / col("all_lines"))
        .select(
            "at.country", "customer_rank", "customer_id", qty_last_12m, "line_share"
        )
    )


def compute_cohort_retention(lines: DataFrame) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by the month of their first order."""
    # Deduplicating first limits each customer's window to one row per calendar month.
    customer_months = (
        filter_complete_lines(lines)
        .select("customer_id", trunc("order_date", "month").alias("month"))
        .distinct()
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
    )
    months_since = month_index(col("month")) - month_index(col("cohort_month"))
    # Every customer is active in their first month, so the maximum count is the cohort size.
    cohort_size = F.max("active_count").over(Window.partitionBy("cohort_month"))
    return (
        customer_months.groupBy("cohort_month", months_since.alias("months_since"))
        .agg(count("*").alias("active_count"))
        .withColumn("cohort_size", cohort_size)
        .withColumn("retention", col("active_count") / col("cohort_size"))
    )


def _split_windows_into_periods(days: DataFrame) -> DataFrame:
    """Split each day's trailing windows into whole months, plus single days for partial months."""
    as_of = col("as_of")
    start = col("start")
    day = col("day")
    spans = [
        struct(lit(span).alias("span"), window_start.alias("start"))
        for span, window_start in trailing_window_starts(as_of).items()
    ]
    month = trunc(day, "month")
    return (
        days.select("as_of", "line_count", inline(array(*spans)))
        .withColumn("day", explode(sequence(start, as_of)))
        .withColumn("whole_month", (month >= start) & (last_day(day) <= as_of))
        .filter(~col("whole_month") | (day == month))
    )


def _estimate_distinct_count(sketch: Column) -> Column:
    """Estimate cardinality, unioning the sketch with itself to make it independent of input order."""
    return hll_sketch_estimate(hll_union(sketch, sketch))


def estimate_active_customers(lines: DataFrame) -> DataFrame:
    """Estimate the distinct customers in each trailing window for every order date.

    The lines are scanned once to build one HyperLogLog sketch per day. All later steps use these
    sketches, so their cost depends only on the number of days.
    """
    daily_sketches = materialize(
        filter_complete_lines(lines)
        .groupBy(col("order_date").alias("as_of"))
        .agg(
            count("*").alias("line_count"),
            hll_sketch_agg(xxhash64("customer_id"), _SKETCH_BITS).alias("sketch"),
        )
    )
    day_periods = daily_sketches.select(
        col("as_of").alias("day"), "sketch", lit(False).alias("whole_month")
    )
    month_periods = daily_sketches.groupBy(trunc("as_of", "month").alias("day")).agg(
        hll_union_agg("sketch").alias("sketch"), lit(True).alias("whole_month")
    )
    estimates = [
        _estimate_distinct_count(
            hll_union_agg(when(col("span") == span, col("sketch")))
        ).alias(f"active_{span}")
        for span in trailing_window_starts(col("as_of"))
    ]
    return (
        _split_windows_into_periods(daily_sketches)
        .join(day_periods.unionByName(month_periods), ["day", "whole_month"])
        .groupBy("as_of", "line_count")
        .agg(*estimates)
    )
