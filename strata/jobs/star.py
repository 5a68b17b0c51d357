"""Gold jobs: the star schema and the reads a reporting tool makes of it."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.jobs.cleaning import LOAD_TS
from strata.plans import gold, silver
from strata.operators.relational import preview_top
from strata.sources.parquet import read_table


@dataclass
class Star:
    dim_customers: DataFrame
    dim_products: DataFrame
    fact_sales: DataFrame


def build_dim_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gold.dim_customers(
        silver.silver_customers(read_table(spark, tables_dir, "crm_cust_info"), LOAD_TS),
        silver.silver_demographics(read_table(spark, tables_dir, "erp_cust_az12"), LOAD_TS),
        silver.silver_locations(read_table(spark, tables_dir, "erp_loc_a101"), LOAD_TS),
    )


def build_dim_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gold.dim_products(
        silver.silver_products(read_table(spark, tables_dir, "crm_prd_info"), LOAD_TS),
        silver.silver_categories(read_table(spark, tables_dir, "erp_px_cat_g1v2"), LOAD_TS),
    )


def build_star(spark: SparkSession, tables_dir: str, attributes: bool = False, products_first: bool = False) -> Star:
    """Both dimensions (materialised once by their key numbering) and the fact that reads them, with the
    ``attributes`` of its keys if asked for. ``products_first`` is explained at ``gold.fact_sales``."""
    customers = build_dim_customers(spark, tables_dir)
    products = build_dim_products(spark, tables_dir)
    sales = silver.silver_sales(read_table(spark, tables_dir, "crm_sales_details"), LOAD_TS)
    return Star(customers, products, gold.fact_sales(
        sales, products, customers, attributes=attributes, products_first=products_first))


def dim_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The customer dimension: CRM customers with ERP birth date, gender fallback and country."""
    return build_dim_customers(spark, tables_dir)


def dim_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The product dimension: current product versions with category attributes."""
    return build_dim_products(spark, tables_dir)


def fact_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sales fact: cleaned order lines with product and customer surrogate keys."""
    return build_star(spark, tables_dir).fact_sales


def preview_top_fact_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten arbitrary rows of the sales fact."""
    return preview_top(fact_sales(spark, tables_dir), 10)


def preview_top_dim_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten arbitrary rows of the customer dimension."""
    return preview_top(dim_customers(spark, tables_dir), 10)


def preview_top_dim_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten arbitrary rows of the product dimension."""
    return preview_top(dim_products(spark, tables_dir), 10)


def sales_star_view(spark: SparkSession, tables_dir: str, products_first: bool = False) -> DataFrame:
    """Each fact row with customer and product attributes resolved through the surrogate keys."""
    star = build_star(spark, tables_dir, attributes=True, products_first=products_first)
    return gold.sales_star(star.fact_sales, star.dim_customers, star.dim_products)


def duplicate_customer_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers that repeated ERP rows gave several surrogate keys, with their row count."""
    dim = dim_customers(spark, tables_dir)
    return (
        dim.groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("count_id"))
        .filter(F.col("count_id") > 1)
    )


def fact_orphan_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact rows, source lines, and facts without a product or customer key, in one row.

    Both inputs are tagged and summed in one aggregation, so each is scanned once and the partial
    sums are combined map-side.
    """
    fact = fact_sales(spark, tables_dir).select(
        F.lit(1).alias("fact_rows"),
        F.lit(0).alias("sales_rows"),
        F.col("product_key").isNull().cast("int").alias("null_product_key"),
        F.col("customer_key").isNull().cast("int").alias("null_customer_key"),
    )
    lines = read_table(spark, tables_dir, "crm_sales_details").select(
        F.lit(0).alias("fact_rows"), F.lit(1).alias("sales_rows"),
        F.lit(0).alias("null_product_key"), F.lit(0).alias("null_customer_key"),
    )
    both = fact.unionByName(lines)
    return both.agg(*[F.sum(c).cast("long").alias(c) for c in both.columns])

