"""Jobs over successive full exports of the source systems."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.cleanse import key_tail, match_key
from strata.plans import exports, pipeline
from strata.schemas import SOURCE_LINES
from strata.sources import tables
from strata.sources.parquet import read_table


def exported_lines(spark: SparkSession, tables_dir: str):
    """The lines of all exports, by bronze table."""
    return pipeline.staged_lines(spark, read_table(spark, tables_dir, "export_lines", SOURCE_LINES))


def export_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record that appeared, vanished or changed its number of copies from one export to the next."""
    changes = exports.export_changes(exported_lines(spark, tables_dir))
    return changes.select("table_name", "export_date", "previous_date", "line", "copies_before", "copies_after")


def stable_dimension_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers and products with surrogate keys that stay the same through all exports."""
    lines, wh = exported_lines(spark, tables_dir), tables.new_warehouse(spark)
    values = {
        "customer": ("crm_cust_info", F.col("cst_id")),
        "product": ("crm_prd_info", match_key(key_tail("prd_key"))),
    }
    tables.create_layer_tables(spark, wh, "keys", {name: exports.KEYS for name in values})
    result = None
    for name, (source, value) in values.items():
        table, rows = wh.table("keys", name), exports.exported_rows(lines(source), source)
        dates = exports.accepted_files(lines(source), source).select("export_date").distinct().orderBy("export_date").collect()
        for (date,) in dates:  # one load each
            exports.extend_keys(spark, table, rows.where(F.col("export_date") == date).select(value.alias("value")), date)
        keys = tables.scan_table(spark, table).select(F.lit(name).alias("dimension"), "*")
        result = keys if result is None else result.unionByName(keys)
    return result
