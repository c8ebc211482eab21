"""Queries on employee files and on the payroll table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, desc_nulls_last, isnotnull

from tallymill.jobs import employees as jobs
from tallymill.operators.aggregates import partial_sums
from tallymill.operators.ranking import top_k_per_group
from tallymill.operators.sketches import percentile_cutoffs
from tallymill.plans.skew import many_to_one_join
from tallymill.queries.inputs import new_output_path, restore_text_folder
from tallymill.sources.tables import read_table, table_path
from tallymill.streaming import records


def high_earners_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ID and salary of everyone in the employee files earning at least 3,500,000."""
    return jobs.high_earners(
        spark, restore_text_folder(spark, data_dir, "employees"), new_output_path(spark)
    )


def top_earners_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three distinct records by salary from the employee files."""
    return jobs.top_earners(
        spark, restore_text_folder(spark, data_dir, "employees"), new_output_path(spark)
    )


def load_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the employee files into a typed table."""
    return jobs.load_employees(
        spark, restore_text_folder(spark, data_dir, "employees"), new_output_path(spark)
    )


def stream_high_earners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all employee files and return the final table of high earners."""
    source = restore_text_folder(spark, data_dir, "employees")
    return records.stream_high_earners(spark, source, new_output_path(spark)).wait()


def export_employee_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the payroll table in both text layouts and read the lines back."""
    source = table_path(data_dir, "employees")
    return jobs.export_employees(
        spark, source, new_output_path(spark), new_output_path(spark)
    )


def high_earners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ID and salary of payroll records with salary >= 3,500,000, via filter pushdown."""
    return jobs.select_high_earners(read_table(spark, data_dir, "employees"))


def top_earners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three distinct payroll records by salary."""
    return jobs.rank_earners(read_table(spark, data_dir, "employees"), 3)


def top_earners_per_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three records by salary per department, ranking duplicates separately."""
    employees = read_table(spark, data_dir, "employees").filter(isnotnull("dept_id"))
    order = [
        desc_nulls_last("salary"),
        asc_nulls_last("emp_id"),
        asc_nulls_last("emp_info"),
    ]
    return top_k_per_group(employees, "dept_id", order, 3)


def earners_above_department_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records whose salary is above their department's mean."""
    salaries = _load_salaries(spark, data_dir)
    joined = many_to_one_join(
        salaries, partial_sums(salaries, "dept_id", "salary"), "dept_id"
    )
    # Compare using exact arithmetic, since the mean loses precision for very large departments.
    above_mean = joined.filter(
        col("salary") * col("n").cast("decimal(19)") > col("salary_sum")
    )
    return above_mean.select(
        *salaries.columns, (col("salary_sum") / col("n")).alias("dept_mean")
    )


def approx_salary_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 50th, 90th and 99th salary percentiles for each department."""
    cutoffs = percentile_cutoffs(
        _load_salaries(spark, data_dir), "dept_id", "salary", [50, 90, 99]
    )
    return cutoffs.withColumn("cutoff", col("cutoff").cast("bigint"))


def _load_salaries(spark: SparkSession, data_dir: str) -> DataFrame:
    employees = read_table(spark, data_dir, "employees")
    return employees.select("emp_id", "dept_id", "salary").dropna(
        subset=["dept_id", "salary"]
    )
