"""Queries on products and product code descriptions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, try_divide

from tallymill.jobs import products as jobs
from tallymill.operators.joins import join_audit, lookup_join
from tallymill.queries.inputs import new_output_path, restore_text_folder
from tallymill.sources.tables import read_table, table_path, table_pattern
from tallymill.streaming import records


def product_lookup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each product line's description by code, defaulting to an empty string."""
    return jobs.product_lookup(
        spark, restore_text_folder(spark, data_dir, "relations"), new_output_path(spark)
    )


def product_merge_lookup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up product descriptions with a sort-merge join, so neither side is held in memory."""
    source = restore_text_folder(spark, data_dir, "relations")
    return jobs.product_lookup(spark, source, new_output_path(spark), merge=True)


def product_code_join_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join product lines and code lines on the product code."""
    is_product_file = col("file_name").contains(jobs.PRODUCT_FILE_MARKER)
    products_path = restore_text_folder(spark, data_dir, "relations", is_product_file)
    codes_path = restore_text_folder(spark, data_dir, "relations", ~is_product_file)
    return jobs.product_code_join(
        spark, products_path, codes_path, new_output_path(spark)
    )


def load_relation_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the product and code tables from one folder and return their union."""
    source = restore_text_folder(spark, data_dir, "relations")
    products, codes = jobs.load_relations(spark, source, new_output_path(spark))
    return products.select(lit("product").alias("relation"), "*").unionByName(
        codes.withColumn("relation", lit("code")), allowMissingColumns=True
    )


def product_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product with exactly one description, even with skewed or duplicate codes."""
    return _with_descriptions(spark, data_dir, read_table(spark, data_dir, "products"))


def product_code_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the join keys of products and codes to show what a join would drop or duplicate."""
    products, codes = (
        read_table(spark, data_dir, name) for name in ("products", "product_codes")
    )
    audit = join_audit(products, codes, "code")
    return audit.withColumnsRenamed(
        {"left_rows": "products", "right_rows": "code_records"}
    )


def price_summary_by_description(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, sum and mean of prices per description.

    Products are pre-aggregated by code, so a hot key contributes only one row to the lookup join.
    """
    totals_by_code = (
        read_table(spark, data_dir, "products")
        .groupBy("code")
        .agg(
            count("*").alias("products"),
            count("price").alias("priced"),
            F.sum("price").alias("total_price"),
        )
    )
    sum_exprs = (
        F.sum(name).alias(name) for name in ("products", "priced", "total_price")
    )
    summary = (
        _with_descriptions(spark, data_dir, totals_by_code)
        .groupBy("description")
        .agg(*sum_exprs)
    )
    return summary.withColumn("avg_price", try_divide("total_price", "priced"))


def stream_product_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all products through the description lookup and return the enriched table."""
    source = table_pattern(data_dir, "products")
    codes_path = table_path(data_dir, "product_codes")
    return records.stream_product_lookup(
        spark, source, codes_path, new_output_path(spark)
    ).wait()


def _with_descriptions(
    spark: SparkSession, data_dir: str, rows: DataFrame
) -> DataFrame:
    return lookup_join(
        rows, read_table(spark, data_dir, "product_codes"), "code", "description"
    )
