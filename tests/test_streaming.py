"""Streaming ingestion: whole files arrive over time; a stopped job resumes from its checkpoint
without losing or repeating a file, and the tables equal the batch results."""

from __future__ import annotations

from pyspark.sql import functions as F

from strata.plans.silver import silver_sales
from strata.schemas import SOURCE_LINES
from strata.session import scratch_path
from strata.sources import extracts
from strata.sources.parquet import read_table
from strata.streaming import sales
from tests.helpers import multiset

SALES_FILE = "source_crm/sales_details.csv"
HEADER = "sls_ord_num,sls_prd_key,sls_cust_id,sls_order_dt,sls_ship_dt,sls_due_dt,sls_sales,sls_quantity,sls_price"


def delivered(folder, body):
    name = f"landing/{folder}/{SALES_FILE}"
    return [(name, 1, HEADER)] + [(name, i + 2, line) for i, line in enumerate(body)]


def test_bronze_stream_resumes_without_loss_or_repeats(spark):
    # Extract lines made up for the test, deliberately malformed ones included.
    good = [f"SO{i},P-{i % 3},{i},20130101,20130105,20130110,10,1,10" for i in range(30)]
    f1 = delivered("d000", good[:10])
    f2 = delivered("d001", good[10:20] + ["SO99,P-1,1,2013,x,y,1,1,1"])  # one malformed line
    f3 = delivered("d002", ["bad"] * 11 + good[20:])  # too many rejects: the file gives nothing
    f4 = delivered("d003", good[:3])  # repeated lines arrive again in a later file
    root = scratch_path(spark, "test-stream")
    landing, table, checkpoint = f"{root}/landing", f"{root}/table", f"{root}/ckpt"

    for arrival in ([f1, f2], [f3], [f4]):
        rows = [r for f in arrival for r in f]
        spark.createDataFrame(rows, SOURCE_LINES).coalesce(1).write.mode("append").parquet(landing)
        sales.start_bronze_sales_ingest(spark, landing, table, checkpoint).awaitTermination()
    # a restart with nothing new reads nothing twice
    sales.start_bronze_sales_ingest(spark, landing, table, checkpoint).awaitTermination()

    all_lines = spark.createDataFrame(f1 + f2 + f4, SOURCE_LINES)
    expected = extracts.accepted_rows(all_lines, "crm_sales_details").collect()
    got = sales.read_bronze_sales(spark, table).collect()
    assert len(got) == 23
    assert multiset(got) == multiset(expected)


def test_silver_stream_equals_batch_cleaning(spark, sf0001):
    rows = read_table(spark, sf0001, "crm_sales_details")
    root = scratch_path(spark, "test-silver-stream")
    landing, table, checkpoint = f"{root}/landing", f"{root}/table", f"{root}/ckpt"
    part = F.pmod(F.xxhash64(*rows.columns), F.lit(3))
    for k in range(3):
        rows.filter(part == k).write.mode("append").parquet(landing)
        sales.start_silver_sales_stream(spark, landing, table, checkpoint, max_files_per_trigger=1).awaitTermination()
    got = sales.read_silver_sales(spark, table).collect()
    assert multiset(got) == multiset(silver_sales(rows).collect())


def test_file_stream_equals_batch_load_of_the_same_files(spark, tmp_path):
    # Extract files made up for the test, one with a malformed line.
    root = scratch_path(spark, "test-file-stream")
    landing, table, checkpoint = tmp_path / "landing", f"{root}/table", f"{root}/ckpt"
    bodies = {
        "d000": [f"SO{i},P-{i % 3},{i},20130101,20130105,20130110,10,1,10" for i in range(5)],
        "d001": ["SO9,P-1,1,2013,x,y,1,1,1"] + [f"SO{i},P-1,{i},20130101,20130105,20130110,5,1,5" for i in range(4)],
        "d002": [f"SO{i},P-2,{i},20130101,20130105,20130110,7,1,7" for i in range(3)],
    }
    for arrival in (["d000", "d001"], ["d002"]):
        for folder in arrival:
            path = landing / folder / "source_crm"
            path.mkdir(parents=True)
            (path / "sales_details.csv").write_text("\n".join([HEADER] + bodies[folder]) + "\n")
        sales.start_bronze_sales_file_ingest(
            spark, f"{landing}/*/{SALES_FILE}", table, checkpoint, max_files_per_trigger=1
        ).awaitTermination()
    got = sales.read_bronze_sales(spark, table).collect()
    want = extracts.load_csv(spark, f"{landing}/*/{SALES_FILE}", "crm_sales_details").collect()
    assert len(got) == 12
    assert multiset(got) == multiset(want)
