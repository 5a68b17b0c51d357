"""Layer tables and views: create, refresh and publish.

A warehouse has three layers, each a Spark database: ``bronze`` and ``silver`` hold Parquet tables
that every load replaces whole; ``gold`` holds catalog views over them.

A refresh writes a table's new contents beside the old ones and then points the table to them, so a
reader sees the old rows or the new ones, never an empty or half-written table. A table keeps three
versions (slots) at most; a refresh writes over one that neither the table nor a gold view shows.
"""

from __future__ import annotations

import re
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from strata.schemas import QUARANTINE, QUARANTINE_TABLE
from strata.session import scratch_path


@dataclass(frozen=True)
class Warehouse:
    """Where the layer databases live.

    ``location`` is the storage folder for the databases (the session's warehouse folder when
    None); ``prefix`` is prepended to the names of the table databases, so several warehouses can
    share one catalog. ``gold`` is the database of the published views, which readers know by name;
    the warehouse that published last serves them.
    """

    location: str | None = None
    prefix: str = ""
    gold: str = "gold"

    def database(self, layer: str) -> str:
        return f"{self.prefix}{layer}"

    def table(self, layer: str, name: str) -> str:
        return f"{self.database(layer)}.{name}"

    def view(self, name: str) -> str:
        return f"{self.gold}.{name}"


def column_ddl(schema: StructType) -> str:
    """Column list of a CREATE TABLE statement. Text has no length limit: only the load of delivered
    files rejects over-long values, and stored ones stay as they are."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def create_database(spark: SparkSession, wh: Warehouse, name: str) -> None:
    location = f" LOCATION '{wh.location.rstrip('/')}/{name}.db'" if wh.location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}`{location}")


def create_layer_tables(spark: SparkSession, wh: Warehouse, layer: str, schemas: dict[str, StructType]) -> None:
    """Create the layer's database if needed, then drop and recreate each of its tables."""
    db = wh.database(layer)
    create_database(spark, wh, db)
    for name, schema in schemas.items():
        spark.sql(f"DROP TABLE IF EXISTS `{db}`.`{name}`")
        spark.sql(f"CREATE TABLE `{db}`.`{name}` ({column_ddl(schema)}) USING parquet")


def create_quarantine_table(spark: SparkSession, wh: Warehouse) -> str:
    """Create the bronze quarantine table for rejected lines unless it exists; its text is not
    length-limited, since an over-long line is one reason to quarantine it."""
    create_database(spark, wh, wh.database("bronze"))
    name = wh.table("bronze", QUARANTINE_TABLE)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({column_ddl(QUARANTINE)}) USING parquet")
    return name


def new_warehouse(spark: SparkSession) -> Warehouse:
    """An empty warehouse with its own database names and storage folder under the checkpoint
    folder."""
    return Warehouse(location=scratch_path(spark, "warehouse"), prefix=f"strata_{uuid.uuid4().hex[:8]}_")


def scan_table(spark: SparkSession, name: str) -> DataFrame:
    """All of a table or view, by name."""
    return spark.table(name)


SLOTS = ("a", "b", "c")
PINNED = "strata.pinned"


def version_of(spark: SparkSession, table: str) -> tuple[str, str | None]:
    """The folder of a table's versions, and the slot its readers see (None before the first refresh)."""
    details = spark.sql(f"DESCRIBE FORMATTED {table}").collect()
    location = [r.data_type for r in details if r.col_name == "Location"][-1]
    found = re.fullmatch(r"(.*)/slot=(\w)(/.*)?", location)
    return found.group(1, 2) if found else (f"{location}-versions", None)


def pin_version(spark: SparkSession, table: str) -> str:
    """Keep the version that a table shows now through later refreshes, instead of the one kept before."""
    _, slot = version_of(spark, table)
    spark.sql(f"ALTER TABLE {table} SET TBLPROPERTIES ('{PINNED}' = '{slot}')")
    return slot


def next_version(spark: SparkSession, table: str) -> str:
    """The folder for a table's next contents, which no reader sees yet."""
    root, slot = version_of(spark, table)
    properties = {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {table}").collect()}
    return f"{root}/slot={next(s for s in SLOTS if s not in (slot, properties.get(PINNED)))}"


def show_version(spark: SparkSession, table: str, path: str) -> None:
    """Let a table's readers see the contents written to ``path``."""
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{path}'")


def full_refresh(df: DataFrame, table: str) -> int:
    """Replace a table's whole contents with ``df``, binding columns by position, and return the
    number of rows written (counted during the write, not by a second pass).

    Rerunning a load therefore never appends. ``df`` may read the table itself.
    """
    spark = df.sparkSession
    schema = scan_table(spark, table).schema
    if len(schema) != len(df.columns):
        raise ValueError(f"{table} has {len(schema)} columns, the load has {len(df.columns)}")
    rows = df.toDF(*schema.names).select(*[F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in schema])
    obs, path = Observation(), next_version(spark, table)
    rows.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(path)
    show_version(spark, table, path)
    return int(obs.get["rows"])


def truncate(spark: SparkSession, table: str) -> None:
    """Empty a table."""
    full_refresh(scan_table(spark, table).limit(0), table)


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Publish ``df`` as a named, unmaterialised session view, replacing any earlier view of that
    name; returns what a reader of the view gets."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def publish_catalog_view(spark: SparkSession, name: str, sql: str) -> DataFrame:
    """Store SQL text in the catalog as view ``name`` (qualified by a database), replacing an earlier one.
    Every session can read it, and each read runs the text anew."""
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS {sql}")
    return spark.table(name)
