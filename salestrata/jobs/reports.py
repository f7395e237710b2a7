"""Jobs that compute customer, shipping and revenue metrics for dashboards."""

from pyspark.sql import DataFrame, SparkSession

from salestrata.reports import customers, revenue, shipping
from salestrata.sources.inputs import InputReader


def activity_by_segment_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate customer counts and activity by segment and country, with all subtotals."""
    return customers.compute_activity_subtotals(InputReader(spark, data_dir).lines())


def top_customers_by_country(
    spark: SparkSession, data_dir: str, *, places: int = 10
) -> DataFrame:
    """Rank each country's most active customers of the last year, with their share of its lines."""
    return customers.get_top_customers(InputReader(spark, data_dir).lines(), places)


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by first order month."""
    return customers.compute_cohort_retention(InputReader(spark, data_dir).lines())


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers over the trailing 1, 6 and 12 months for each order date."""
    return customers.estimate_active_customers(InputReader(spark, data_dir).lines())


def ship_days_by_mode_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the distribution of days to ship by ship mode and order month."""
    return shipping.compute_ship_days_distribution(
        InputReader(spark, data_dir).history()
    )


def ship_mode_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report order transitions from first to last ship mode, with the ship date delay."""
    return shipping.compute_ship_mode_transitions(
        InputReader(spark, data_dir).history()
    )


def order_backlog_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count placed, shipped and pending orders by day and ship mode."""
    return shipping.compute_daily_backlog(InputReader(spark, data_dir).history())


def monthly_revenue_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly revenue by each order's current city, with a year-over-year comparison."""
    inputs = InputReader(spark, data_dir)
    return revenue.compute_revenue_by_city(inputs.lines(), inputs.history())


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of order value for each segment and country."""
    return revenue.estimate_order_value_quantiles(InputReader(spark, data_dir).bronze())
