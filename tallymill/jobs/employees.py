"""Jobs for employee files in the format ``emp_id|dept_id|salary|emp_info``."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallymill.arguments import require_positive
from tallymill.jobs.run import JobRun, require_disjoint_paths, write_table
from tallymill.operators.aggregates import distinct_rows
from tallymill.operators.ranking import (
    is_top_k_score,
    reverse_ranking,
    top_k,
    top_k_distinct,
)
from tallymill.operators.relational import select_where, union_all
from tallymill.plans.scratch import checkpoint
from tallymill.sources.layouts import EMPLOYEE, EMPLOYEE_WITH_TEXT_ID
from tallymill.sources.outputs import write_key_value, write_tuples
from tallymill.sources.records import get_valid_records
from tallymill.sources.text import read_lines

# Default salary threshold (inclusive) for high earners.
HIGH_SALARY = 3_500_000

_COLUMNS = ["emp_id", "dept_id", "salary", "emp_info"]
_TIE_BREAK_COLUMNS = ["emp_id", "dept_id", "emp_info"]


def high_earners(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    min_salary: int = HIGH_SALARY,
    strict: bool = False,
) -> DataFrame:
    """List employees who earn at least ``min_salary``.

    Writes ``emp_id|salary<TAB>`` lines without a shuffle. Ids are preserved as text, and lines
    with fewer than four fields are skipped.
    """
    layout = replace(EMPLOYEE_WITH_TEXT_ID, skip_miscounted=True)
    with JobRun(spark, [source], output, strict) as run:
        employees = layout.read(spark, source)
        earners = run.store(
            employees, ["emp_id", "salary"], col("salary") >= min_salary
        )
        write_key_value(earners, output, earners.columns, [], key_sep="|")
    return _cast_salary_to_bigint(earners)


def top_earners(
    spark: SparkSession, source: str, output: str, *, k: int = 3, strict: bool = False
) -> DataFrame:
    """Find the top k employees by salary.

    Writes full records in reverse rank order. Records are deduplicated, and ties are broken by
    ascending ``emp_id``, ``dept_id`` and ``emp_info``.
    """
    require_positive(k=k)
    with JobRun(spark, [source], output, strict) as run:
        parsed_df = EMPLOYEE.read(spark, source)
        candidates = run.store(
            parsed_df,
            _COLUMNS,
            is_top_k_score(get_valid_records(parsed_df), "salary", k),
        )
        top_k_df = checkpoint(
            top_k(
                distinct_rows(_cast_salary_to_bigint(candidates)),
                "salary",
                k,
                _TIE_BREAK_COLUMNS,
            )
        )
        write_key_value(reverse_ranking(top_k_df), output, _COLUMNS, None, key_sep="|")
    return top_k_df


def load_employees(
    spark: SparkSession, source: str, output: str, *, strict: bool = False
) -> DataFrame:
    """Load employee files into a typed Parquet table, including each record's source file."""
    with JobRun(spark, [source], output, strict) as run:
        return write_table(
            _cast_salary_to_bigint(run.accept(EMPLOYEE.read(spark, source))), output
        )


def export_employees(
    spark: SparkSession, table: str, key_value_output: str, tuple_output: str
) -> DataFrame:
    """Export a Parquet table of employees in the key-value and tuple text layouts.

    The key-value directory is overwritten, and the tuple directory must not already exist. Returns
    the ``layout`` and ``line`` of every written record.
    """
    require_disjoint_paths(spark, [table, tuple_output], key_value_output)
    with JobRun(spark, [table], tuple_output, replace=False):
        employees = spark.read.parquet(table)
        write_key_value(
            employees, key_value_output, _COLUMNS[0], _COLUMNS[1:], value_sep="|"
        )
        write_tuples(
            employees, tuple_output, "({emp_id},({dept_id},{salary},{emp_info}))"
        )
    output_dfs = [
        read_lines(spark, path).select(lit(layout).alias("layout"), "line")
        for layout, path in [("key_value", key_value_output), ("tuple", tuple_output)]
    ]
    return union_all(*output_dfs)


def select_high_earners(
    employees: DataFrame, min_salary: int = HIGH_SALARY
) -> DataFrame:
    """Return the id and salary of employees who earn at least ``min_salary``."""
    return select_where(employees, col("salary") >= min_salary, ["emp_id", "salary"])


def rank_earners(employees: DataFrame, k: int) -> DataFrame:
    """Return the top k distinct employee records by salary."""
    records = employees.select(*_COLUMNS)
    return top_k_distinct(records, "salary", k, _TIE_BREAK_COLUMNS)


def _cast_salary_to_bigint(employees: DataFrame) -> DataFrame:
    return employees.withColumn("salary", col("salary").cast("bigint"))
