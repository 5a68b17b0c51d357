"""Report jobs: profit, sales and customer value for reporting tools."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.jobs import cleaning, star
from strata.plans import reports
from strata.sources.parquet import read_table


def profit_by_product_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly sales, cost and gross profit per product version, each line costed by the version of its day."""
    return reports.profit_by_version(cleaning.silver_sales(spark, tables_dir), cleaning.silver_products(spark, tables_dir))


def sales_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders, quantity and sales by month, country and category, with every subtotal and the grand total."""
    return reports.sales_cube(star.sales_star_view(spark, tables_dir, products_first=True))


def customer_value_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every buying customer scored from 1 to 5 on recency, frequency and amount of purchases."""
    schema = star.build_star(spark, tables_dir)
    return reports.customer_value_scores(schema.fact_sales, schema.dim_customers)


def customer_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each month of first purchases, the customers who buy again in each later month."""
    return reports.customer_retention(cleaning.silver_sales(spark, tables_dir), cleaning.silver_customers(spark, tables_dir))


def products_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every pair of products that share an order, how often, and how that compares with chance."""
    return reports.products_bought_together(read_table(spark, tables_dir, "crm_sales_details"))
