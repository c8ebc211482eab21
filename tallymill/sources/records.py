"""Parse lines of positional fields into typed records.

Spark's CSV reader is unsuitable here: quotes are literal characters, the field count is
significant, and its malformed-record detection depends on which columns a query selects.

Malformed records do not fail parsing and are not dropped. Instead, a ``reason`` column holds the
first validation error (``field_count`` or ``bad_<field>``), or null for a valid record.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    format_string,
    get,
    isnotnull,
    isnull,
    monotonically_increasing_id,
    raise_error,
    struct,
    when,
)
from pyspark.sql.types import StructType

from tallymill.arguments import ColumnOrName
from tallymill.functions.dates import parse_mdy
from tallymill.functions.numbers import parse_number
from tallymill.functions.text import WHITESPACE, split_fields, tokenize, trim_field
from tallymill.operators.relational import filter_arity, has_arity
from tallymill.plans.shaping import select_without_pushdown
from tallymill.sources.text import read_lines, route_by_arity

WRONG_FIELD_COUNT = "field_count"

_BAD_RECORD_COLUMNS = ("file_name", "line", "reason")

Splitter = Callable[[str, str], Column]


@dataclass(frozen=True)
class Field:
    """A positional field: ``string``, ``int``, ``bigint``, ``double`` or month/day/year ``date``.

    An unparseable value becomes null and invalidates the record unless the field is ``optional``.
    """

    name: str
    data_type: str = "string"
    trim: bool = False
    optional: bool = False

    def value_at(self, position: int) -> Column:
        """Parse the element at ``position`` in the ``fields`` array as this field's type."""
        text = get("fields", position)
        if self.trim:
            text = trim_field(text)
        if self.data_type == "string":
            return text
        return (
            parse_mdy(text)
            if self.data_type == "date"
            else parse_number(text, self.data_type)
        )


@dataclass(frozen=True)
class Layout:
    """The splitter, separator and field definitions of a delimited record.

    Extra fields are ignored unless ``exact`` is set. A line with the wrong field count is marked
    invalid, or skipped as a non-record line if ``skip_miscounted`` is set.
    """

    splitter: Splitter
    sep: str
    fields: Sequence[Field]
    exact: bool = False
    skip_miscounted: bool = False

    def parse(self, lines: DataFrame) -> DataFrame:
        """Parse the ``line`` column, adding the typed fields and an error ``reason``."""
        split_df = select_without_pushdown(
            lines, "*", self.splitter("line", self.sep).alias("fields")
        )
        if self.skip_miscounted:
            split_df = filter_arity(split_df, "fields", len(self.fields), self.exact)
        typed_df = split_df.withColumns(
            {
                field.name: field.value_at(position)
                for position, field in enumerate(self.fields)
            }
        )
        has_wrong_arity = ~has_arity("fields", len(self.fields), self.exact)
        return _with_error_reason(
            typed_df,
            [
                when(has_wrong_arity, WRONG_FIELD_COUNT),
                *_build_field_checks(self.fields),
            ],
        )

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        """Read and parse a text file or folder."""
        return self.parse(read_lines(spark, path))


@dataclass(frozen=True)
class MixedLayout:
    """A layout for files with multiple record types, distinguished by field count.

    All types are parsed in a single pass. Fields with the same name share a column, and columns
    that do not belong to a record's type are null.
    """

    splitter: Splitter
    sep: str
    relations: Mapping[str, Sequence[Field]]
    skip_miscounted: bool = False

    def parse(self, lines: DataFrame) -> DataFrame:
        """Parse the ``line`` column, adding ``relation``, typed fields and an error ``reason``."""
        split_df = select_without_pushdown(
            lines, "*", self.splitter("line", self.sep).alias("fields")
        )
        routed_df = route_by_arity(
            split_df,
            "fields",
            {len(fields): name for name, fields in self.relations.items()},
        )
        relation = col("relation")
        if self.skip_miscounted:
            routed_df = routed_df.filter(relation.isNotNull())

        field_exprs: dict[str, list[Column]] = {}
        checks = [when(relation.isNull(), WRONG_FIELD_COUNT)]
        for name, fields in self.relations.items():
            matches_relation = relation == name
            checks += [
                when(matches_relation, check) for check in _build_field_checks(fields)
            ]
            for position, field in enumerate(fields):
                field_exprs.setdefault(field.name, []).append(
                    when(matches_relation, field.value_at(position))
                )
        typed_df = routed_df.withColumns(
            {name: coalesce(*cases) for name, cases in field_exprs.items()}
        )
        return _with_error_reason(typed_df, checks)

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        """Read and parse a text file or folder."""
        return self.parse(read_lines(spark, path))

    def records_of(self, records: DataFrame, relation: str) -> DataFrame:
        """Filter parsed records to one relation and select only its fields."""
        field_names = [field.name for field in self.relations[relation]]
        return records.filter(col("relation") == relation).select(*field_names)


def get_valid_records(parsed_df: DataFrame) -> DataFrame:
    """Return valid records without the ``line`` and ``reason`` columns."""
    return parsed_df.filter(col("reason").isNull()).drop("line", "reason")


def get_bad_records(parsed_df: DataFrame) -> DataFrame:
    """Return the ``file_name``, ``line`` and ``reason`` of each invalid record."""
    return parsed_df.filter(col("reason").isNotNull()).select(*_BAD_RECORD_COLUMNS)


def select_with_errors(
    parsed_df: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Select ``columns`` (default: all but ``line`` and ``reason``) plus the error struct."""
    return parsed_df.select(
        *(columns or get_valid_records(parsed_df).columns),
        _build_error_struct(_BAD_RECORD_COLUMNS),
    )


def aggregate_with_errors(
    parsed_df: DataFrame,
    keys: Sequence[ColumnOrName],
    agg_exprs: Sequence[Column],
    error_cols: Sequence[str] = _BAD_RECORD_COLUMNS,
) -> DataFrame:
    """Aggregate valid records and keep the ``error_cols`` of each invalid one in a single pass."""
    bad_row_id = when(isnotnull("reason"), monotonically_increasing_id()).alias(
        "_bad_row"
    )
    grouped = parsed_df.select(
        "*", _build_error_struct(error_cols), bad_row_id
    ).groupBy(*keys, "_fault", "_bad_row")
    return grouped.agg(*agg_exprs).drop("_bad_row")


def split_valid_and_errors(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split on ``_fault`` into valid records and errors. Persist ``df`` to avoid recomputing it."""
    valid_df = df.filter(isnull("_fault.reason")).drop("_fault")
    return valid_df, df.filter(isnotnull("_fault.reason")).select("_fault.*")


def reject_where(parsed_df: DataFrame, condition: Column, reason: str) -> DataFrame:
    """Mark matching records as invalid, for validation rules that a layout cannot express."""
    return parsed_df.withColumn("reason", coalesce("reason", when(condition, reason)))


def read_delimited(
    spark: SparkSession, path: str, sep: str, schema: str, on_bad: str = "fail"
) -> DataFrame:
    """Read records delimited by a literal separator, preserving interior empty fields.

    ``schema`` is a DDL string such as ``"id bigint, name string"``. A malformed line raises an
    error at query execution, or is dropped with ``on_bad="drop"``.
    """
    return _read_with_layout(
        spark, path, Layout(split_fields, sep, _parse_ddl_fields(schema)), on_bad
    )


def read_tokens(
    spark: SparkSession,
    path: str,
    schema: str,
    delimiters: str = WHITESPACE,
    on_bad: str = "fail",
) -> DataFrame:
    """Like ``read_delimited``, but treat consecutive delimiters as one."""
    return _read_with_layout(
        spark, path, Layout(tokenize, delimiters, _parse_ddl_fields(schema)), on_bad
    )


def _read_with_layout(
    spark: SparkSession, path: str, layout: Layout, on_bad: str
) -> DataFrame:
    if on_bad not in ("fail", "drop"):
        raise ValueError(f"on_bad must be 'fail' or 'drop', got {on_bad!r}")
    is_valid = col("reason").isNull()
    if on_bad == "fail":
        message = format_string("%s in %s: %s", "reason", "file_name", "line")
        is_valid = when(is_valid, True).otherwise(raise_error(message))
    return (
        layout.read(spark, path)
        .filter(is_valid)
        .select(*(f.name for f in layout.fields))
    )


def _parse_ddl_fields(schema: str) -> list[Field]:
    return [
        Field(f.name, f.dataType.simpleString()) for f in StructType.fromDDL(schema)
    ]


def _build_error_struct(columns: Sequence[str]) -> Column:
    return when(isnotnull("reason"), struct(*columns)).alias("_fault")


def _build_field_checks(fields: Sequence[Field]) -> list[Column]:
    fields_to_check = [
        field for field in fields if field.data_type != "string" and not field.optional
    ]
    return [when(isnull(field.name), f"bad_{field.name}") for field in fields_to_check]


def _with_error_reason(typed_df: DataFrame, checks: Sequence[Column]) -> DataFrame:
    output_cols = [name for name in typed_df.columns if name != "fields"]
    return select_without_pushdown(
        typed_df, *output_cols, coalesce(*checks).alias("reason")
    )
