"""Warehouse jobs: layer loads, gold publishing and the whole refresh, each run in a fresh
warehouse of its own under the session's checkpoint folder."""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.jobs import bronze as bronze_jobs
from strata.jobs.cleaning import LOAD_TS
from strata.jobs.star import build_dim_products
from strata.plans import gold, pipeline, silver
from strata.schemas import BRONZE, BRONZE_ORDER, SOURCE_FILES, SOURCE_LINES
from strata.session import scratch_path
from strata.sources import extracts, tables
from strata.sources.parquet import read_table
from strata.sources.tables import Warehouse, new_warehouse


def given_tables(spark: SparkSession, tables_dir: str):
    """The extract tables in ``tables_dir`` as a bronze layer."""
    return lambda name: read_table(spark, tables_dir, name)


def load_bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the six bronze tables from the delivered file lines; one status row per table."""
    wh = new_warehouse(spark)
    lines = pipeline.staged_lines(spark, bronze_jobs.source_lines(spark, tables_dir))
    audit = pipeline.load_bronze(spark, lines, wh, on_error="report")
    return audit.to_df(spark).select(
        "table_name", F.col("rows").alias("rows_loaded"), "rows_rejected", "status"
    )


def load_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refresh the six silver tables from the given tables as bronze; rows per table."""
    wh = new_warehouse(spark)
    audit = pipeline.load_silver(spark, given_tables(spark, tables_dir), wh, LOAD_TS, on_error="report")
    return audit.to_df(spark).select("table_name", F.col("rows").alias("row_count"), "status")


def _view_counts(spark: SparkSession, views: dict[str, DataFrame]) -> DataFrame:
    rows = [(name, df.count()) for name, df in views.items()]
    return spark.createDataFrame(rows, "view_name string, row_count bigint")


def publish_gold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refresh silver from the given tables, publish the three gold views, and count a full
    read of each."""
    wh = new_warehouse(spark)
    pipeline.load_silver(spark, given_tables(spark, tables_dir), wh, LOAD_TS)
    return _view_counts(spark, pipeline.publish_gold(spark, wh))


def gold_views_in_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the star schema over the delivered files, refresh silver from the given tables, and read
    the star by its view names in another session: it shows the given tables."""
    wh = new_warehouse(spark)
    run_warehouse(spark, bronze_jobs.source_lines(spark, tables_dir), wh)
    pipeline.publish_gold(spark, wh)
    pipeline.load_silver(spark, given_tables(spark, tables_dir), wh, LOAD_TS)
    reader = spark.newSession()
    fact, customers, products = (tables.scan_table(reader, wh.view(n)) for n in ("fact_sales", "dim_customers", "dim_products"))
    return gold.sales_star(fact, customers, products)


def load_export_folders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load each base folder of exports in turn into the same bronze tables; what every table holds after
    each load."""
    wh = new_warehouse(spark)
    exports = read_table(spark, tables_dir, "export_lines", SOURCE_LINES)
    folder = F.regexp_extract("file_name", r"^(.*?)/source_(?:crm|erp)/[^/]*$", 1)
    staged = scratch_path(spark, "exports")
    exports.withColumn("base_folder", folder).where("base_folder <> ''").write.partitionBy("base_folder").parquet(staged)
    lines = spark.read.schema("file_name string, line_no long, line string, base_folder string").parquet(staged)
    rows = []
    for (base,) in sorted(lines.select("base_folder").distinct().collect()):  # one load each
        delivered = pipeline.lines_from_table(lines.where(F.col("base_folder") == base).drop("base_folder"))
        for run in pipeline.load_bronze(spark, delivered, wh, on_error="report").runs:
            held = tables.scan_table(spark, wh.table("bronze", run.table_name)).count()
            rows.append((base, run.table_name, run.status, run.rows_rejected, held))
    return spark.createDataFrame(
        rows, "base_folder string, table_name string, status string, rows_rejected bigint, rows_held bigint")


def run_warehouse(spark: SparkSession, lines: DataFrame, wh: Warehouse) -> list[pipeline.Audit]:
    """Bronze load, silver refresh and gold publish as one job; stops at the first failure."""
    bronze = pipeline.load_bronze(spark, pipeline.staged_lines(spark, lines), wh, on_error="report")
    if not bronze.ok:
        return [bronze]
    silver = pipeline.load_silver(spark, pipeline.bronze_tables(spark, wh), wh, LOAD_TS, on_error="report")
    return [bronze, silver]


def refresh_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole warehouse from delivered files to gold views; what every object holds."""
    wh = new_warehouse(spark)
    audits = run_warehouse(spark, bronze_jobs.source_lines(spark, tables_dir), wh)
    rows = [(r.layer, r.table_name, r.rows) for a in audits for r in a.runs if r.status != pipeline.NOT_RUN]
    if all(a.ok for a in audits):
        views = pipeline.publish_gold(spark, wh)
        rows += [("gold", name, df.count()) for name, df in views.items()]
    return spark.createDataFrame(rows, "layer string, table_name string, row_count bigint")


TRACE = ("file_name string, line_no bigint, reject_reason string, order_number string, product_key bigint, "
         "customer_key bigint, sales_amount int, price int, repaired boolean")


def sales_line_trace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each delivered sales line ended up: the facts made from it and whether their amounts were
    repaired, or why it was rejected. Empty if a table failed to load."""
    wh, lines = new_warehouse(spark), bronze_jobs.source_lines(spark, tables_dir)
    if not all(audit.ok for audit in run_warehouse(spark, lines, wh)):
        return spark.createDataFrame([], TRACE)
    views = pipeline.publish_gold(spark, wh)
    place = ["file_name", "line_no"]
    delivered = {"delivered_sales": F.col("sls_sales"), "delivered_price": F.col("sls_price")}
    accepted = extracts.accepted_rows(lines, pipeline.SALES, place).withColumns(delivered)
    kept = [*place, *delivered]
    facts = gold.fact_sales(silver.silver_sales(accepted, LOAD_TS, kept), views["dim_products"], views["dim_customers"], keep=kept)
    same = F.col("sales_amount").eqNullSafe(F.col("delivered_sales")) & F.col("price").eqNullSafe(F.col("delivered_price"))
    traced = facts.select(*place, "order_number", "product_key", "customer_key", "sales_amount", "price", (~same).alias("repaired"))
    rejects = extracts.reject_lines(lines, {pipeline.SALES: SOURCE_FILES[pipeline.SALES]})
    rejected = rejects.select(*place, F.col("reason").alias("reject_reason"))
    return rejected.unionByName(traced, allowMissingColumns=True)


def load_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seconds and rows per bronze and silver table load, and per layer in total."""
    wh = new_warehouse(spark)
    audits = run_warehouse(spark, bronze_jobs.source_lines(spark, tables_dir), wh)
    rows = []
    for a in audits:
        for r in a.runs:
            rows.append((r.layer, r.table_name, r.rows, r.seconds, r.status))
        done = [r for r in a.runs if r.seconds is not None]
        rows.append((a.runs[0].layer, "total", sum(r.rows or 0 for r in done),
                     sum(r.seconds for r in done), "loaded" if a.ok else "failed"))
    return spark.createDataFrame(
        rows, "layer string, table_name string, rows bigint, seconds double, status string"
    )


def full_refresh_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the sales lines into a table twice by full refresh; the table holds them once."""
    wh = new_warehouse(spark)
    tables.create_layer_tables(spark, wh, "bronze", {"crm_sales_details": BRONZE["crm_sales_details"]})
    target = wh.table("bronze", "crm_sales_details")
    sales = read_table(spark, tables_dir, "crm_sales_details")
    tables.full_refresh(sales, target)
    tables.full_refresh(sales, target)
    return spark.table(target)


def publish_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the product dimension as view ``gold_dim_products`` (twice, the second replacing
    the first) and read it back by name."""
    name = "gold_dim_products"
    tables.publish_view(build_dim_products(spark, tables_dir), name)
    tables.publish_view(build_dim_products(spark, tables_dir), name)
    return spark.table(name)


# The same results in DuckDB SQL, for cross-checking.
LOAD_BRONZE_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name,
       CAST(count(*) FILTER (WHERE reason IS NULL) AS BIGINT) AS rows_loaded,
       CAST(count(*) FILTER (WHERE reason IS NOT NULL) AS BIGINT) AS rows_rejected,
       'loaded' AS status
FROM ({bronze_jobs.parsed_lines_sql(t)}) p"""
    for t in BRONZE_ORDER
)


FULL_REFRESH_TABLE_SQL = "SELECT * FROM crm_sales_details"

