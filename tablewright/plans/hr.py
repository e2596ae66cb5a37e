"""HR reports and maintenance over the job history table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.operators.mutations import delete_where
from tablewright.operators.relational import latest_per_key, top_k
from tablewright.sources.tables import read_table, table_path
from tablewright.sources.warehouse import Warehouse

JOB_COLUMNS = ["job_id", "employee_id", "employee_name", "department", "role", "salary", "start_date", "end_date"]
DEFAULT_ROLES = ("Analyst", "Manager", "Engineer")


def _jobs(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "job_history")


def jobs_role_ended(spark: SparkSession, source_dir: str, role: str = "Engineer") -> DataFrame:
    """Ended jobs of one role (exact match)."""
    return _jobs(spark, source_dir).where((F.col("role") == role) & F.col("end_date").isNotNull())


JOBS_ROLE_ENDED_SQL = "SELECT * FROM job_history WHERE role = 'Engineer' AND end_date IS NOT NULL"


def jobs_role_either(spark: SparkSession, source_dir: str, first: str = "Analyst", second: str = "Manager") -> DataFrame:
    """Jobs whose role is exactly one of two roles."""
    r = F.col("role")
    return _jobs(spark, source_dir).where((r == first) | (r == second))


JOBS_ROLE_EITHER_SQL = "SELECT * FROM job_history WHERE role = 'Analyst' OR role = 'Manager'"


def jobs_role_in_list(spark: SparkSession, source_dir: str, roles: Sequence[str] = DEFAULT_ROLES) -> DataFrame:
    """Jobs whose role is in a literal list."""
    return _jobs(spark, source_dir).where(F.col("role").isin(list(roles)))


JOBS_ROLE_IN_LIST_SQL = "SELECT * FROM job_history WHERE role IN ('Analyst', 'Manager', 'Engineer')"


def jobs_role_not_in_list(spark: SparkSession, source_dir: str, roles: Sequence[str] = DEFAULT_ROLES) -> DataFrame:
    """Jobs whose role is known and not in a literal list (``NOT IN`` drops NULL roles)."""
    return _jobs(spark, source_dir).where(~F.col("role").isin(list(roles)))


JOBS_ROLE_NOT_IN_LIST_SQL = "SELECT * FROM job_history WHERE role NOT IN ('Analyst', 'Manager', 'Engineer')"


def jobs_ongoing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Jobs with no end date."""
    return _jobs(spark, source_dir).where(F.col("end_date").isNull())


JOBS_ONGOING_SQL = "SELECT * FROM job_history WHERE end_date IS NULL"


def jobs_ended(spark: SparkSession, source_dir: str) -> DataFrame:
    """Jobs with an end date."""
    return _jobs(spark, source_dir).where(F.col("end_date").isNotNull())


JOBS_ENDED_SQL = "SELECT * FROM job_history WHERE end_date IS NOT NULL"


def department_jobs(spark: SparkSession, source_dir: str, department: str = "Sales") -> DataFrame:
    """Jobs of one department, matched exactly."""
    return _jobs(spark, source_dir).where(F.col("department") == department)


DEPARTMENT_JOBS_SQL = "SELECT * FROM job_history WHERE department = 'Sales'"


def ended_jobs_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number of jobs that have ended."""
    return _jobs(spark, source_dir).where(F.col("end_date").isNotNull()).agg(F.count(F.lit(1)).alias("ended_jobs"))


ENDED_JOBS_COUNT_SQL = "SELECT count(*) AS ended_jobs FROM job_history WHERE end_date IS NOT NULL"


def top_salaries_ended_jobs(spark: SparkSession, source_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` best-paid ended jobs, ties by job id, numbered 1..k."""
    ended = _jobs(spark, source_dir).where(F.col("end_date").isNotNull() & F.col("salary").isNotNull())
    return top_k(ended, [F.col("salary").desc(), F.col("job_id").asc()], k)


TOP_SALARIES_ENDED_JOBS_SQL = """
SELECT *, CAST(ROW_NUMBER() OVER (ORDER BY salary DESC, job_id) AS INTEGER) AS row_pos
FROM job_history WHERE end_date IS NOT NULL AND salary IS NOT NULL
ORDER BY salary DESC, job_id LIMIT 5
"""


def role_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Jobs per role, counting the role column itself so the NULL group shows 0."""
    return _jobs(spark, source_dir).groupBy("role").agg(F.count("role").alias("role_count"))


ROLE_COUNTS_SQL = "SELECT role, count(role) AS role_count FROM job_history GROUP BY role"


def department_salary_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per department as stored: jobs, employees, mean and top salary, ongoing jobs."""
    return _jobs(spark, source_dir).groupBy("department").agg(
        F.count(F.lit(1)).alias("job_count"),
        F.countDistinct("employee_id").alias("employee_count"),
        F.avg("salary").alias("avg_salary"),
        F.max("salary").alias("max_salary"),
        F.count_if(F.col("end_date").isNull()).alias("ongoing_jobs"),
    )


DEPARTMENT_SALARY_SUMMARY_SQL = """
SELECT department, count(*) AS job_count, count(DISTINCT employee_id) AS employee_count,
       avg(salary) AS avg_salary, max(salary) AS max_salary,
       count(*) FILTER (WHERE end_date IS NULL) AS ongoing_jobs
FROM job_history GROUP BY department
"""


def employee_current_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each employee's ongoing job, else the latest ended one; then latest start, greatest id."""
    order = [F.col("end_date").isNull(), F.col("end_date"), F.col("start_date"), F.col("job_id")]
    return latest_per_key(_jobs(spark, source_dir), ["employee_id"], order).select(*JOB_COLUMNS)


EMPLOYEE_CURRENT_JOB_SQL = """
SELECT job_id, employee_id, employee_name, department, role, salary, start_date, end_date FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY employee_id
            ORDER BY (end_date IS NULL) DESC, end_date DESC NULLS LAST, start_date DESC, job_id DESC) AS rn
  FROM job_history) WHERE rn = 1
"""


def employment_periods(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each employee's unbroken periods of employment, with the days without a job before each return.

    A job that starts at the latest on the day after all earlier ones have ended goes on with their period.
    Jobs with the same dates are counted before they are put in order.
    """
    jobs = _jobs(spark, source_dir).where("end_date is null or end_date >= start_date")
    held = jobs.groupBy("employee_id", "start_date", "end_date").agg(F.count(F.lit(1)).alias("n"))
    # A job without an end outlasts all others.
    end = F.coalesce("end_date", F.lit("9999-12-31").cast("date"))
    in_order = Window.partitionBy("employee_id").orderBy("start_date", end)
    free = F.datediff("start_date", F.max(end).over(in_order.rowsBetween(Window.unboundedPreceding, -1))) - 1
    held = held.withColumn("free", free)
    held = held.withColumn("period_no", 1 + F.count_if(F.col("free") > 0).over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    return held.groupBy("employee_id", F.col("period_no").cast("int").alias("period_no")).agg(
        F.min("start_date").alias("start_date"),
        F.when(~F.bool_or(F.col("end_date").isNull()), F.max("end_date")).alias("end_date"),
        F.sum("n").alias("job_count"),
        F.max(F.when(F.col("free") > 0, F.col("free"))).alias("gap_days"),
    )


EMPLOYMENT_PERIODS_SQL = """
WITH j AS (
  SELECT employee_id, start_date, end_date, coalesce(end_date, DATE '9999-12-31') AS last
  FROM job_history WHERE end_date IS NULL OR end_date >= start_date),
s AS (  -- the first days of periods: no other job covers the day or the one before
  SELECT DISTINCT employee_id, start_date FROM j
  WHERE NOT EXISTS (SELECT 1 FROM j e WHERE e.employee_id = j.employee_id AND e.start_date < j.start_date AND e.last + 1 >= j.start_date)),
p AS (
  SELECT *, row_number() OVER w AS period_no, lead(start_date) OVER w AS following FROM s
  WINDOW w AS (PARTITION BY employee_id ORDER BY start_date)),
a AS (
  SELECT p.employee_id, p.period_no, p.start_date, max(j.last) AS last, count(*) AS job_count
  FROM p JOIN j ON j.employee_id = p.employee_id AND j.start_date >= p.start_date AND (following IS NULL OR j.start_date < following)
  GROUP BY ALL)
SELECT employee_id, CAST(period_no AS INTEGER) AS period_no, start_date, nullif(last, DATE '9999-12-31') AS end_date, job_count,
       CAST(start_date - lag(last) OVER (PARTITION BY employee_id ORDER BY period_no) - 1 AS INTEGER) AS gap_days
FROM a
"""


# -- maintenance ----------------------------------------------------------------------


def delete_role(warehouse: Warehouse, table: str, role: str) -> DataFrame:
    """Delete the rows of ``table`` whose role equals ``role``; NULL roles stay. Writes the new state."""
    return warehouse.commit(table, delete_where(warehouse.read(table), F.col("role") == role))


def job_history_role_delete(spark: SparkSession, source_dir: str, role: str = "Intern") -> DataFrame:
    """Job history after deleting one role's rows."""
    wh = Warehouse.for_run(spark, "jobs")
    wh.attach("job_history", table_path(source_dir, "job_history"))
    return delete_role(wh, "job_history", role)


JOB_HISTORY_ROLE_DELETE_SQL = "SELECT * FROM job_history WHERE role IS NULL OR role <> 'Intern'"


def job_history_truncate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Empty the job history table, keeping its schema, and report the rows left."""
    wh = Warehouse.for_run(spark, "jobs")
    wh.attach("job_history", table_path(source_dir, "job_history"))
    emptied = wh.truncate("job_history")
    if len(emptied.columns) != len(JOB_COLUMNS):
        raise RuntimeError("truncate changed the job history schema")
    return emptied.agg(F.count(F.lit(1)).alias("remaining_rows"))


JOB_HISTORY_TRUNCATE_SQL = "SELECT CAST(0 AS BIGINT) AS remaining_rows"
