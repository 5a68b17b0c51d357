"""Ready-to-run jobs over a folder of extract tables.

Every job takes ``(spark, tables_dir)`` and returns a DataFrame. ``tables_dir`` holds one Parquet
table per extract (``crm_cust_info.parquet`` and so on, or ``source_lines.parquet`` with the
delivered file lines). Jobs with a fixed answer also carry DuckDB SQL (a ``*_SQL`` constant
beside the job) that states the same result over the same tables, for cross-checking with DuckDB.
"""
