"""Read extract tables stored as Parquet, one file or folder per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from strata.operators.relational import ensure_parallelism
from strata.schemas import BRONZE, SOURCE_LINES

KNOWN = {**BRONZE, "source_lines": SOURCE_LINES}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession,
    tables_dir: str,
    name: str,
    schema: StructType | None = None,
    spread: bool = False,
) -> DataFrame:
    """Read table ``name`` from ``tables_dir`` with its declared column order and types.

    Only the declared columns are selected, so Spark reads nothing else from the files. With
    ``spread``, a table stored in fewer splits than there are cores is spread over all of them
    (see ``ensure_parallelism``); large tables are read as they are.
    """
    df = spark.read.parquet(table_path(tables_dir, name))
    schema = schema or KNOWN.get(name)
    if schema is not None:
        df = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    return ensure_parallelism(df) if spread else df
