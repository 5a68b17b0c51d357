"""Layer pipelines: delivered files to bronze, bronze to silver, silver to gold.

Each run returns an audit of what it did per table: rows, seconds and status. A run stops at the
first failing table; earlier tables keep their fresh contents, the failing table ends empty and
later tables keep what they held, so a rerun simply replaces everything it loads.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from strata.plans import gold, silver
from strata.schemas import BRONZE, BRONZE_ORDER, GOLD, QUARANTINE, SILVER, SILVER_ORDER, SOURCE_FILES
from strata.session import scratch_path
from strata.sources import extracts, tables
from strata.sources.tables import Warehouse

LOADED, FAILED, NOT_RUN = "loaded", "failed", "not run"

AUDIT_SCHEMA = StructType([
    StructField("layer", StringType()),
    StructField("table_name", StringType()),
    StructField("rows", LongType()),
    StructField("rows_rejected", LongType()),
    StructField("seconds", DoubleType()),
    StructField("status", StringType()),
    StructField("error", StringType()),
])


@dataclass
class TableRun:
    layer: str
    table_name: str
    rows: int | None = None
    rows_rejected: int | None = None
    seconds: float | None = None
    status: str = NOT_RUN
    error: str | None = None


@dataclass
class Audit:
    """What one layer run did, one entry per table in load order."""

    runs: list[TableRun] = field(default_factory=list)

    @property
    def ok(self) -> bool:
        return all(r.status == LOADED for r in self.runs)

    def to_df(self, spark: SparkSession) -> DataFrame:
        rows = [(r.layer, r.table_name, r.rows, r.rows_rejected, r.seconds, r.status, r.error)
                for r in self.runs]
        return spark.createDataFrame(rows, AUDIT_SCHEMA)


class LoadFailed(RuntimeError):
    def __init__(self, audit: Audit, cause: BaseException):
        super().__init__(f"load stopped: {cause}")
        self.audit = audit


def _run_layer(
    layer: str,
    names: list[str],
    step: Callable[[str, TableRun], int],
    on_error: str,
    on_failure: Callable[[str], None],
) -> Audit:
    audit = Audit([TableRun(layer, n) for n in names])
    for run in audit.runs:
        start = time.monotonic()
        try:
            run.rows = step(run.table_name, run)
            run.status = LOADED
        except Exception as exc:  # the audit records any failure, then the run stops
            run.status, run.rows, run.error = FAILED, 0, f"{type(exc).__name__}: {exc}"[:1000]
            on_failure(run.table_name)
            run.seconds = time.monotonic() - start
            if on_error == "raise":
                raise LoadFailed(audit, exc) from exc
            return audit
        run.seconds = time.monotonic() - start
    return audit


def lines_from_folder(spark: SparkSession, base_path: str) -> Callable[[str], DataFrame]:
    """Delivered lines per bronze table, read from ``base_path/source_crm/...`` files, or from those of
    several deliveries, each in its own folder below ``base_path``."""
    def lines_for(table: str) -> DataFrame:
        file = SOURCE_FILES[table]
        return extracts.read_extract_files(spark, f"{base_path.rstrip('/')}/{{{file},*/{file}}}")
    return lines_for


def lines_from_table(lines: DataFrame) -> Callable[[str], DataFrame]:
    """Delivered lines per bronze table, from one table of ``(file_name, line_no, line)``."""
    def lines_for(table: str) -> DataFrame:
        return lines.filter(F.col("file_name").endswith(SOURCE_FILES[table]))
    return lines_for


def staged_lines(spark: SparkSession, lines: DataFrame) -> Callable[[str], DataFrame]:
    """Delivered lines per bronze table, staged once partitioned by file kind.

    One pass over the lines writes each kind to its own partition under the checkpoint folder, so
    each table's load reads only its own lines instead of scanning all of them again (the file
    name suffix cannot be pushed into the Parquet scan). Lines of other kinds are left out.
    """
    kind = None
    for table, suffix in SOURCE_FILES.items():
        hit = F.col("file_name").endswith(suffix)
        kind = F.when(hit, F.lit(table)) if kind is None else kind.when(hit, F.lit(table))
    path = scratch_path(spark, "lines-by-kind")
    (
        lines.select("file_name", "line_no", "line", kind.alias("kind"))
        .filter(F.col("kind").isNotNull())
        .write.partitionBy("kind").parquet(path)
    )

    def lines_for(table: str) -> DataFrame:
        staged = spark.read.schema("file_name string, line_no bigint, line string, kind string")
        return staged.parquet(path).filter(F.col("kind") == table).drop("kind")
    return lines_for


def load_bronze(
    spark: SparkSession,
    lines_for: Callable[[str], DataFrame] | str,
    wh: Warehouse,
    max_errors: int = extracts.DEFAULT_MAX_ERRORS,
    on_error: str = "raise",
    create: bool = True,
    quarantine: bool = False,
) -> Audit:
    """Refresh the six bronze tables from their delivered files, in load order.

    A table fails, and ends empty, when it has no file or one of its files has more than
    ``max_errors`` rejected lines. With ``on_error="raise"`` a failure raises ``LoadFailed``
    (carrying the audit); with ``"report"`` the audit is returned. ``lines_for`` gives the
    delivered lines of each table (``lines_from_folder``, ``lines_from_table``, ``staged_lines``);
    a string is taken as the base path of a landing folder. With ``quarantine`` each table's
    rejected lines are also written to the bronze quarantine table, which the run first empties.
    """
    if isinstance(lines_for, str):
        lines_for = lines_from_folder(spark, lines_for)
    if create:
        ensure_layer(spark, wh, "bronze", BRONZE)
    if quarantine:
        quarantine_table = tables.create_quarantine_table(spark, wh)
        tables.truncate(spark, quarantine_table)

    def step(name: str, run: TableRun) -> int:
        table = wh.table("bronze", name)
        path, files, outcomes = tables.next_version(spark, table), Observation(), Observation()
        lines = extracts.files_of_kind(lines_for(name), name).observe(files, F.count_if(F.col("line_no") == 1).alias("files"))
        is_row = F.col("outcome") == "rows"
        # One pass parses every line and writes accepted and rejected ones apart.
        extracts.split_outcomes(lines, name).observe(
            outcomes, F.count_if(is_row).alias("rows"), F.count_if(~is_row).alias("rejects")
        ).write.mode("overwrite").partitionBy("outcome").parquet(path)
        if not files.get["files"]:
            raise extracts.ExtractLoadError(f"{name}: no delivered file")
        rows, run.rows_rejected = int(outcomes.get["rows"]), int(outcomes.get["rejects"])
        worst = 0
        if run.rows_rejected:
            rejects = spark.read.schema(QUARANTINE).parquet(f"{path}/outcome=rejects")
            worst = rejects.groupBy("file_name").count().agg(F.max("count")).first()[0]
            if quarantine:
                status = FAILED if worst > max_errors else LOADED
                rejects.withColumns({"table_name": F.lit(name), "table_status": F.lit(status)}).write.insertInto(quarantine_table)
        if worst > max_errors:
            raise extracts.ExtractLoadError(f"{name}: a file has {worst} rejected lines")
        if rows:
            tables.show_version(spark, table, f"{path}/outcome=rows")
        else:
            tables.truncate(spark, table)
        return rows

    return _run_layer("bronze", BRONZE_ORDER, step, on_error,
                      lambda n: tables.truncate(spark, wh.table("bronze", n)))


def quarantine_rejects(spark: SparkSession, lines: DataFrame, wh: Warehouse) -> int:
    """Replace the bronze quarantine table with every delivered line the bronze load rejects, checked
    for all kinds in one pass over the lines without loading them; returns the number of lines
    quarantined."""
    table = tables.create_quarantine_table(spark, wh)
    rejects = extracts.reject_lines(lines).withColumn("table_status", F.lit(None).cast("string"))
    return tables.full_refresh(rejects.select(*QUARANTINE.names), table)


def ensure_layer(spark: SparkSession, wh: Warehouse, layer: str, schemas: Mapping) -> None:
    """Create the layer's tables unless they all exist already."""
    missing = [n for n in schemas if not spark.catalog.tableExists(wh.table(layer, n))]
    if missing:
        tables.create_layer_tables(spark, wh, layer, {n: schemas[n] for n in missing})


def bronze_tables(spark: SparkSession, wh: Warehouse) -> Callable[[str], DataFrame]:
    """The bronze tables of a warehouse, by name."""
    return lambda name: spark.table(wh.table("bronze", name))


def load_silver(
    spark: SparkSession,
    bronze_for: Callable[[str], DataFrame] | None,
    wh: Warehouse,
    load_ts: dt.datetime | None = None,
    on_error: str = "raise",
    create: bool = True,
) -> Audit:
    """Refresh the six silver tables from bronze in order, all stamped with one ``load_ts`` (the
    start of the run when not given). ``bronze_for`` gives each bronze table by name; None reads
    the warehouse's own bronze tables. Once all are loaded, published gold views show them too;
    after a failure they keep showing the refresh before."""
    load_ts = load_ts or dt.datetime.now().replace(microsecond=0)
    bronze_for = bronze_for or bronze_tables(spark, wh)
    if create:
        ensure_layer(spark, wh, "silver", SILVER)

    def step(name: str, run: TableRun) -> int:
        return tables.full_refresh(silver.clean(name, bronze_for(name), load_ts), wh.table("silver", name))

    audit = _run_layer("silver", SILVER_ORDER, step, on_error,
                       lambda n: tables.truncate(spark, wh.table("silver", n)))
    if audit.ok and spark.catalog.tableExists(shown_versions(wh)):
        refresh_gold(spark, wh)
    return audit


GOLD_VIEWS = ["dim_customers", "dim_products", "fact_sales"]
DIMENSIONS = {name: GOLD[name] for name in GOLD_VIEWS[:2]}
SALES = "crm_sales_details"


def shown_versions(wh: Warehouse) -> str:
    """The view that names the version of each table which the gold views show."""
    return wh.table("dimensions", "shown_versions")


def refresh_gold(spark: SparkSession, wh: Warehouse) -> None:
    """Number both dimensions anew from the silver tables, then let all gold views show them together
    with the sales of the same refresh.

    The views change at one moment, by replacing the one view that all of them ask for versions. Until
    then they show the refresh before, whole: new sales never meet old keys.
    """
    def s(name: str) -> DataFrame:
        return tables.scan_table(spark, wh.table("silver", name))

    dimensions = {
        "dim_customers": gold.dim_customers(s("crm_cust_info"), s("erp_cust_az12"), s("erp_loc_a101")),
        "dim_products": gold.dim_products(s("crm_prd_info"), s("erp_px_cat_g1v2")),
    }
    for name, rows in dimensions.items():
        tables.full_refresh(rows, wh.table("dimensions", name))
    sources = {SALES: wh.table("silver", SALES), **{n: wh.table("dimensions", n) for n in dimensions}}
    slots = {name: tables.version_of(spark, table)[1] for name, table in sources.items()}
    tables.publish_catalog_view(
        spark, shown_versions(wh), "SELECT " + ", ".join(f"'{slot}' AS {name}" for name, slot in slots.items()))
    for table in sources.values():
        tables.pin_version(spark, table)


def publish_gold(spark: SparkSession, wh: Warehouse) -> dict[str, DataFrame]:
    """Publish the star schema as catalog views: both dimensions, then the fact, which reads them by name.

    Any session can read them, and they follow every later ``load_silver`` without being published
    again. Publishing again replaces them.
    """
    ensure_layer(spark, wh, "dimensions", DIMENSIONS)
    sales_table = wh.table("silver", SALES)
    if tables.version_of(spark, sales_table)[1] is None:  # filled by other means than a refresh
        tables.full_refresh(tables.scan_table(spark, sales_table), sales_table)
    refresh_gold(spark, wh)
    tables.create_database(spark, wh, wh.gold)

    def shown(table: str, name: str) -> str:
        root, _ = tables.version_of(spark, table)
        return f"(SELECT * FROM parquet.`{root}` WHERE slot = (SELECT {name} FROM {shown_versions(wh)}))"

    views = {
        name: f"SELECT {', '.join(schema.names)} FROM {shown(wh.table('dimensions', name), name)}"
        for name, schema in DIMENSIONS.items()
    }
    views["fact_sales"] = gold.fact_sales_sql(
        shown(sales_table, SALES), wh.view("dim_products"), wh.view("dim_customers"))
    return {name: tables.publish_catalog_view(spark, wh.view(name), sql) for name, sql in views.items()}
