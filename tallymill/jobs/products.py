"""Jobs for product files (``product_id|price|code``) and code files (``code|description``)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallymill.jobs.run import JobRun, write_table
from tallymill.operators.joins import inner_join, lookup_join, merge_lookup_join
from tallymill.operators.ordering import secondary_sort
from tallymill.plans.scratch import materialize
from tallymill.sources import layouts
from tallymill.sources.outputs import write_key_value, write_tuples
from tallymill.sources.text import read_lines, route_by_filename

# Filename substring that identifies product files in a shared directory. The rest are code files.
PRODUCT_FILE_MARKER = "relation_a"

# Output line format for a joined product and code record.
PAIR_LINE_TEMPLATE = (
    "({code},(id : {product_id}, price : {price}, code : {code},"
    "code : {code}, desc: {description}))"
)


def product_lookup(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    merge: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Enrich products with code descriptions, reading both from the same directory.

    Writes ``product_id<TAB>price description`` sorted by code. Unmatched codes get an empty
    description. IDs and prices keep their source formatting. ``merge`` forces a sort-merge join.
    """
    join_fn = merge_lookup_join if merge else lookup_join
    with JobRun(spark, [source], output, strict) as run:
        product_lines, code_lines = _read_relations(spark, source)
        products = run.accept(layouts.PRODUCT_AS_TEXT.parse(product_lines)).drop(
            "file_name"
        )
        codes = run.store(layouts.CODE.parse(code_lines), ["code", "description"])
        # Materialize the join, or the sort would run it an extra time to sample range boundaries.
        enriched_df = materialize(join_fn(products, codes, "code", "description"))
        sorted_df = secondary_sort(enriched_df, "code", ["product_id", "price"])
        write_key_value(
            sorted_df, output, "product_id", ["price", "description"], value_sep=" "
        )
    return enriched_df.drop("code")


def product_code_join(
    spark: SparkSession, products: str, codes: str, output: str, *, strict: bool = False
) -> DataFrame:
    """Inner join products and codes on ``code`` and write the result to a new directory.

    Duplicate join keys produce one row per matching pair. Unmatched records are dropped.
    """
    with JobRun(spark, [products, codes], output, strict, replace=False) as run:
        left = run.accept(layouts.PRODUCT_WITH_EMPTY_FIELDS.read(spark, products))
        parsed_codes = layouts.CODE_WITH_EMPTY_FIELDS.read(spark, codes)
        right = run.store(parsed_codes, ["code", "description"])
        joined_df = materialize(
            inner_join(_cast_price_to_bigint(left).drop("file_name"), right, "code")
        )
        write_tuples(joined_df, output, PAIR_LINE_TEMPLATE)
    return joined_df


def load_relations(
    spark: SparkSession, source: str, output: str, *, strict: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Load a directory into the ``products`` and ``codes`` Parquet tables, routing by filename."""
    with JobRun(spark, [source], output, strict) as run:
        product_lines, code_lines = _read_relations(spark, source)
        products = _cast_price_to_bigint(
            run.accept(layouts.PRODUCT.parse(product_lines))
        )
        codes = run.accept(layouts.CODE.parse(code_lines))
        return write_table(products, f"{output}/products"), write_table(
            codes, f"{output}/codes"
        )


def _read_relations(spark: SparkSession, source: str) -> tuple[DataFrame, DataFrame]:
    lines = route_by_filename(
        read_lines(spark, source), {PRODUCT_FILE_MARKER: "product"}, "code"
    )
    is_product = col("relation") == "product"
    return lines.filter(is_product).drop("relation"), lines.filter(~is_product).drop(
        "relation"
    )


def _cast_price_to_bigint(products: DataFrame) -> DataFrame:
    return products.withColumn("price", col("price").cast("bigint"))
