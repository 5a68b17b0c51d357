"""Bronze jobs: typed rows and quarantined lines from the delivered extract files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DateType, IntegerType, LongType, StringType

from strata.plans import pipeline
from strata.schemas import BRONZE, MAX_TEXT_LENGTH, QUARANTINE_TABLE, SOURCE_FILES, SOURCE_LINES
from strata.sources import extracts, tables
from strata.sources.parquet import read_table


def source_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The delivered file lines, spread over all cores when stored in fewer splits: parsing is the
    heaviest per-row work of the library."""
    return read_table(spark, tables_dir, "source_lines", spread=True)


def load_csv(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    """Typed rows of one bronze table from its delivered files (see ``strata.sources.extracts``)."""
    return extracts.load_extract(source_lines(spark, tables_dir), table)


def load_cust_info_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer records from the delivered cust_info.csv files."""
    return load_csv(spark, tables_dir, "crm_cust_info")


def load_prd_info_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product versions from the delivered prd_info.csv files."""
    return load_csv(spark, tables_dir, "crm_prd_info")


def load_sales_details_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order lines from the delivered sales_details.csv files."""
    return load_csv(spark, tables_dir, "crm_sales_details")


def load_cust_az12_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ERP demographics from the delivered CUST_AZ12.csv files."""
    return load_csv(spark, tables_dir, "erp_cust_az12")


def load_loc_a101_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ERP locations from the delivered LOC_A101.csv files."""
    return load_csv(spark, tables_dir, "erp_loc_a101")


def load_px_cat_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product categories from the delivered PX_CAT_G1V2.csv files."""
    return load_csv(spark, tables_dir, "erp_px_cat_g1v2")


def csv_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every delivered line the bronze load rejects, with its place in the file and the fault,
    written to the quarantine table of a fresh warehouse and read back from it."""
    wh = tables.new_warehouse(spark)
    pipeline.quarantine_rejects(spark, source_lines(spark, tables_dir), wh)
    rejects = tables.scan_table(spark, wh.table("bronze", QUARANTINE_TABLE))
    return rejects.select("file_name", "line_no", "line", "reason")


def bronze_load_with_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load all exported files into bronze at once; every line rejected on the way, with the fault, the
    table it was meant for and how that table's load ended."""
    wh = tables.new_warehouse(spark)
    lines = pipeline.staged_lines(spark, read_table(spark, tables_dir, "export_lines", SOURCE_LINES))
    pipeline.load_bronze(spark, lines, wh, on_error="report", quarantine=True)
    return tables.scan_table(spark, wh.table("bronze", QUARANTINE_TABLE))


# The same results in DuckDB SQL, for cross-checking, generated from the declared schemas.
def _value_sql(i: int) -> str:
    return f"nullif(f[{i + 1}], '')"


def _field_rules_sql(table: str) -> tuple[list[str], str]:
    typed, ok = [], []
    for i, fld in enumerate(BRONZE[table].fields):
        v = _value_sql(i)
        t = fld.dataType
        if isinstance(t, StringType):
            typed.append(f"{v} AS {fld.name}")
            ok.append(f"({v} IS NULL OR length({v}) <= {MAX_TEXT_LENGTH})")
        elif isinstance(t, (IntegerType, LongType)):
            sql_type = "INTEGER" if isinstance(t, IntegerType) else "BIGINT"
            typed.append(f"TRY_CAST({v} AS {sql_type}) AS {fld.name}")
            ok.append(f"({v} IS NULL OR (regexp_full_match({v}, '-?[0-9]+') "
                      f"AND TRY_CAST({v} AS {sql_type}) IS NOT NULL))")
        elif isinstance(t, DateType):
            typed.append(f"CAST(try_strptime({v}, '%Y-%m-%d') AS DATE) AS {fld.name}")
            ok.append(f"({v} IS NULL OR (regexp_full_match({v}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
                      f"AND try_strptime({v}, '%Y-%m-%d') IS NOT NULL))")
    n = len(BRONZE[table].fields)
    reason = (f"CASE WHEN len(f) != {n} THEN 'fields' "
              f"WHEN NOT ({' AND '.join(ok)}) THEN 'value' END")
    return typed, reason


def parsed_lines_sql(table: str) -> str:
    """Every data line of ``table``'s files with typed columns and the reject reason."""
    typed, reason = _field_rules_sql(table)
    return f"""
SELECT file_name, line_no, line, {', '.join(typed)}, {reason} AS reason
FROM (SELECT file_name, line_no, line, string_split(line, ',') AS f
      FROM source_lines
      WHERE suffix(file_name, '{SOURCE_FILES[table]}') AND line_no != 1) l
"""


def load_csv_sql(table: str, max_errors: int = extracts.DEFAULT_MAX_ERRORS) -> str:
    cols = ", ".join(BRONZE[table].fieldNames())
    return f"""
WITH p AS ({parsed_lines_sql(table)})
SELECT {cols} FROM p
WHERE reason IS NULL
  AND NOT EXISTS (SELECT file_name FROM p WHERE reason IS NOT NULL
                  GROUP BY file_name HAVING count(*) > {max_errors})
"""


LOAD_CUST_INFO_CSV_SQL = load_csv_sql("crm_cust_info")
LOAD_PRD_INFO_CSV_SQL = load_csv_sql("crm_prd_info")
LOAD_SALES_DETAILS_CSV_SQL = load_csv_sql("crm_sales_details")
LOAD_CUST_AZ12_CSV_SQL = load_csv_sql("erp_cust_az12")
LOAD_LOC_A101_CSV_SQL = load_csv_sql("erp_loc_a101")
LOAD_PX_CAT_CSV_SQL = load_csv_sql("erp_px_cat_g1v2")

CSV_REJECTS_SQL = " UNION ALL ".join(
    f"SELECT file_name, line_no, line, reason FROM ({parsed_lines_sql(t)}) WHERE reason IS NOT NULL"
    for t in SOURCE_FILES
)
