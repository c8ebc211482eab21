"""Readers and writers for the ``key<TAB>value`` and ``(key,value)`` text output formats.

Nulls are written as empty fields and line breaks as spaces. Fields are not quoted, so a line
round-trips as long as no field other than the first contains a separator.
"""

import re
from collections.abc import Sequence
from string import Formatter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    left,
    length,
    lit,
    monotonically_increasing_id,
    replace,
    substring_index,
    when,
)
from pyspark.sql.types import StructType

from tallymill import storage
from tallymill.arguments import Names, as_names
from tallymill.functions.text import join_fields

_ROW_IDS_PER_PARTITION = 1 << 33


def write_key_value(
    df: DataFrame,
    path: str,
    keys: Names,
    values: Names | None,
    key_sep: str = ",",
    value_sep: str = ",",
    mode: str = "overwrite",
) -> None:
    """Write ``key<TAB>value`` lines in row order, overwriting existing output by default.

    If ``values`` is an empty list, each line ends with a tab. If it is None, the tab is omitted.
    """
    parts = [join_fields(as_names(keys), key_sep)]
    if values is not None:
        parts.append(join_fields(as_names(values), value_sep))
    _write_lines(df, join_fields(parts, "\t"), path, mode)


def write_tuples(
    df: DataFrame, path: str, template: str, mode: str = "errorifexists"
) -> None:
    """Write lines using a template like ``"({word},{count})"``. By default, the path must be new."""
    parts = []
    for literal, name, _, _ in Formatter().parse(template):
        parts += [lit(literal), name] if name else [lit(literal)]
    _write_lines(df, join_fields(parts, ""), path, mode)


def read_key_value(
    spark: SparkSession,
    path: str,
    key_schema: str,
    value_schema: str,
    key_sep: str = ",",
    value_sep: str = ",",
) -> DataFrame:
    """Read ``write_key_value`` output. Schemas are DDL strings; ``value_schema`` may be empty."""
    fields = StructType.fromDDL(key_schema).fields
    literals = ["", *[key_sep] * (len(fields) - 1), "\t"]
    if value_schema:
        value_fields = StructType.fromDDL(value_schema).fields
        fields += value_fields
        literals += [*[value_sep] * (len(value_fields) - 1), ""]
    return _read_fields(spark, path, StructType(fields), literals)


def read_tuples(
    spark: SparkSession, path: str, template: str, schema: str
) -> DataFrame:
    """Read ``write_tuples`` output, keeping each raw line as ``out_line``.

    ``schema`` is a DDL string listing the template's fields in order.
    """
    literals = re.split(r"\{\w+\}", template)
    return _read_fields(
        spark, path, StructType.fromDDL(schema), literals, keep_line=True
    )


def _write_lines(df: DataFrame, line: Column, path: str, mode: str) -> None:
    for line_break in "\r\n":
        line = replace(line, lit(line_break), lit(" "))
    storage.save(
        df.select(line.alias("line")).select(_escape_leading_bom("line")),
        path,
        "text",
        mode,
    )


def _escape_leading_bom(line_col: str) -> Column:
    """Duplicate a byte-order mark at the start of a file's data, since readers strip the first."""
    is_first_row = monotonically_increasing_id() % _ROW_IDS_PER_PARTITION == 0
    needs_escape = is_first_row & col(line_col).startswith("\ufeff")
    return when(needs_escape, concat(lit("\ufeff"), line_col)).otherwise(col(line_col))


def _read_fields(
    spark: SparkSession,
    path: str,
    schema: StructType,
    literals: Sequence[str],
    keep_line: bool = False,
) -> DataFrame:
    """Parse fields from right to left. ``literals`` holds the prefix, separators and suffix."""
    prefix, *seps, suffix = literals
    body = col("out_line").substr(
        lit(len(prefix) + 1), length("out_line") - len(prefix + suffix)
    )
    df = spark.read.text(path).toDF("out_line").withColumn("_rest", body)
    for name, sep in reversed(list(zip(schema.names[1:], seps, strict=True))):
        df = df.withColumn(name, substring_index("_rest", sep, -1))
        remaining_length = length("_rest") - length(name) - len(sep)
        df = df.withColumn("_rest", left("_rest", remaining_length))
    df = df.withColumnRenamed("_rest", schema.names[0])
    typed_cols = [col(field.name).cast(field.dataType) for field in schema]
    return df.select(*typed_cols, *(["out_line"] if keep_line else []))
