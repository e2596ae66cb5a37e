"""Monthly revenue reports: averages, yearly totals, labelled extremes and a trend fit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators.relational import max_with_label, min_with_label
from tablewright.sources.tables import read_table


def _revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "monthly_revenue")


def mean_expenses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean of the known monthly expenses, as a decimal with 6 places."""
    return _revenue(spark, source_dir).agg(F.avg("expenses").cast("decimal(18,6)").alias("avg_expenses"))


MEAN_EXPENSES_SQL = """
SELECT CASE WHEN count(expenses) = 0 THEN NULL ELSE CAST(
  CAST((CAST(sum(expenses) * 100 AS HUGEINT) * 20000 + count(expenses) * sign(sum(expenses)))
       // (2 * count(expenses)) AS DECIMAL(24,0)) * CAST(0.000001 AS DECIMAL(7,6)) AS DECIMAL(18,6)) END
  AS avg_expenses
FROM monthly_revenue
"""


def yearly_new_customers(spark: SparkSession, source_dir: str, year: str = "2023") -> DataFrame:
    """Total new customers over the months whose label contains ``year``."""
    rows = _revenue(spark, source_dir).where(F.col("month").contains(year))
    return rows.agg(F.sum("new_customers").cast("bigint").alias("total_new_customers"))


YEARLY_NEW_CUSTOMERS_SQL = """
SELECT CAST(sum(new_customers) AS BIGINT) AS total_new_customers FROM monthly_revenue WHERE month LIKE '%2023%'
"""


def peak_revenue_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """The highest gross revenue and its month (the greatest label on ties)."""
    return max_with_label(_revenue(spark, source_dir), "gross_revenue", "month").select(
        "month", F.col("gross_revenue").alias("max_gross_revenue")
    )


PEAK_REVENUE_MONTH_SQL = """
SELECT max(month) FILTER (WHERE gross_revenue = (SELECT max(gross_revenue) FROM monthly_revenue)) AS month,
       max(gross_revenue) AS max_gross_revenue
FROM monthly_revenue
"""


def lowest_revenue_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """The lowest gross revenue and its month (the smallest label on ties)."""
    return min_with_label(_revenue(spark, source_dir), "gross_revenue", "month").select(
        "month", F.col("gross_revenue").alias("min_gross_revenue")
    )


LOWEST_REVENUE_MONTH_SQL = """
SELECT min(month) FILTER (WHERE gross_revenue = (SELECT min(gross_revenue) FROM monthly_revenue)) AS month,
       min(gross_revenue) AS min_gross_revenue
FROM monthly_revenue
"""


def revenue_trend_fit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Least-squares line of gross revenue against months since 2015-01, with its R².

    Uses Spark's ``regr_*`` aggregates, which keep running moments per task
    and merge them, so the fit is one aggregation over any number of months.
    """
    rev = _revenue(spark, source_dir)
    ok = F.col("month").rlike("^[0-9]{4}-(0[1-9]|1[0-2])$") & F.col("gross_revenue").isNotNull()
    year = F.substring("month", 1, 4).cast("int")
    mon = F.substring("month", 6, 2).cast("int")
    points = rev.where(ok).select(
        ((year - 2015) * 12 + mon - 1).cast("double").alias("x"),
        F.col("gross_revenue").cast("double").alias("y"),
    )
    fit = points.agg(
        F.regr_slope("y", "x").alias("slope"),
        F.regr_intercept("y", "x").alias("intercept"),
        F.regr_r2("y", "x").alias("r2"),
        F.count(F.lit(1)).alias("n"),
    )
    enough = F.col("n") >= 2
    return fit.select(
        F.when(enough, F.col("slope")).alias("slope"),
        F.when(enough, F.col("intercept")).alias("intercept"),
        F.when(enough, F.col("r2")).alias("r2"),
        F.col("n").cast("bigint").alias("n"),
    )


REVENUE_TREND_FIT_SQL = """
WITH p AS (
  SELECT CAST((CAST(substr(month, 1, 4) AS INTEGER) - 2015) * 12 + CAST(substr(month, 6, 2) AS INTEGER) - 1 AS DOUBLE) AS x,
         CAST(gross_revenue AS DOUBLE) AS y
  FROM monthly_revenue
  WHERE regexp_full_match(month, '[0-9]{4}-(0[1-9]|1[0-2])') AND gross_revenue IS NOT NULL)
SELECT CASE WHEN count(*) >= 2 THEN regr_slope(y, x) END AS slope,
       CASE WHEN count(*) >= 2 THEN regr_intercept(y, x) END AS intercept,
       CASE WHEN count(*) >= 2 THEN regr_r2(y, x) END AS r2,
       count(*) AS n
FROM p
"""
