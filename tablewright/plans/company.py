"""The company as a whole, month by month: revenue beside the people employed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.sources.tables import read_table


def _month_number(date: str) -> F.Column:
    return F.year(date) * 12 + F.month(date) - 1


def monthly_business_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue, expenses and profit of each month, with employees, jobs started and ended, and salaries.

    Jobs are first counted by the months in which they start and end, so only one row for each
    such pair is spread over its months. Of an employee's overlapping jobs, each counts from
    where the ones before it end, so that nobody is counted twice in a month.
    """
    revenue = read_table(spark, source_dir, "monthly_revenue").where(F.col("month").rlike(r"\A[0-9]{4}-(0[1-9]|1[0-2])\z"))
    revenue = revenue.withColumn("number", F.left("month", F.lit(4)).cast("int") * 12 + F.right("month", F.lit(2)).cast("int") - 1)
    first, last = revenue.agg(F.min("number"), F.max("number")).first()
    jobs = read_table(spark, source_dir, "job_history").where("end_date is null or end_date >= start_date")
    jobs = jobs.select("employee_id", "salary", _month_number("start_date").alias("begin"), _month_number("end_date").alias("end"))

    def spread(pairs: DataFrame, *measures: F.Column) -> DataFrame:
        """Sum ``measures`` of ``pairs`` over all months from ``begin`` to ``end`` that the report has."""
        months = F.sequence(F.greatest("begin", F.lit(first)), F.least("end", F.lit(last)))
        inside = pairs.where((F.coalesce("end", F.lit(last)) >= F.lit(first)) & (F.col("begin") <= F.lit(last)))
        return inside.withColumn("number", F.explode(months)).groupBy("number").agg(*measures)

    salaries = spread(jobs.groupBy("begin", "end").agg(F.sum("salary").alias("salary")), F.sum("salary").alias("salary_total"))
    held = jobs.where("employee_id is not null").select("employee_id", "begin", F.coalesce("end", F.lit(last), F.lit(0)).alias("end")).distinct()
    before = Window.partitionBy("employee_id").orderBy("begin", "end").rowsBetween(Window.unboundedPreceding, -1)
    alone = held.withColumn("begin", F.greatest("begin", F.max("end").over(before) + 1)).where("begin <= end")
    employees = spread(alone.groupBy("begin", "end").agg(F.count(F.lit(1)).alias("n")), F.sum("n").alias("employees"))
    started = jobs.groupBy(F.col("begin").alias("number")).agg(F.count(F.lit(1)).alias("jobs_started"))
    ended = jobs.groupBy(F.col("end").alias("number")).agg(F.count(F.lit(1)).alias("jobs_ended"))
    for counts in (employees, started, ended, salaries):
        revenue = revenue.join(counts, "number", "left")
    count = lambda c: F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
    profit = (F.col("gross_revenue") - F.col("expenses")).cast("decimal(15,2)").alias("profit")
    return revenue.select(
        "month", "gross_revenue", "expenses", profit, count("employees"), count("jobs_started"), count("jobs_ended"), "salary_total"
    )


MONTHLY_BUSINESS_REPORT_SQL = """
WITH m AS (
  SELECT *, CAST(month || '-01' AS DATE) AS first, last_day(CAST(month || '-01' AS DATE)) AS last
  FROM monthly_revenue WHERE regexp_full_match(month, '[0-9]{4}-(0[1-9]|1[0-2])')),
j AS (SELECT * FROM job_history WHERE end_date IS NULL OR end_date >= start_date)
SELECT month, gross_revenue, expenses, CAST(gross_revenue - expenses AS DECIMAL(15,2)) AS profit,
  (SELECT count(DISTINCT employee_id) FROM j WHERE start_date <= last AND (end_date IS NULL OR end_date >= first)) AS employees,
  (SELECT count(*) FROM j WHERE start_date BETWEEN first AND last) AS jobs_started,
  (SELECT count(*) FROM j WHERE end_date BETWEEN first AND last) AS jobs_ended,
  (SELECT sum(salary) FROM j WHERE start_date <= last AND (end_date IS NULL OR end_date >= first)) AS salary_total
FROM m
"""
