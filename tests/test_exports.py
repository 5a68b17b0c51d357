"""Changes between exports rebuild each file from the one before it, and keys outlive their exports."""

from __future__ import annotations

import datetime as dt
import uuid
from collections import Counter, defaultdict

from strata.jobs import exports as jobs
from strata.plans import exports
from strata.schemas import SOURCE_FILES, SOURCE_LINES
from strata.session import scratch_path
from strata.sources import extracts, tables
from strata.sources.parquet import read_table
from strata.sources.tables import Warehouse


def test_changes_lead_from_each_file_to_the_next(spark, sf0001):
    lines = read_table(spark, sf0001, "export_lines", SOURCE_LINES)
    changes = defaultdict(list)
    for r in jobs.export_changes(spark, sf0001).collect():
        changes[r.table_name, r.export_date, r.previous_date].append(r)
    seen = set()
    for name in SOURCE_FILES:
        files, rejects = defaultdict(Counter), Counter()
        for r in extracts.parse_extract(lines, name).collect():
            if r.reason:
                rejects[r.file_name] += 1
            else:
                files[r.file_name][r.line] += 1
        names = [f for f in sorted(files) if rejects[f] <= 10]
        for before, after in zip(names, names[1:]):
            where = (name, *[dt.date.fromisoformat(f.split("/")[1]) for f in (after, before)])
            seen.add(where)
            different = {x for x in files[before] | files[after] if files[before][x] != files[after][x]}
            assert {(r.line, r.copies_before, r.copies_after) for r in changes[where]} == {
                (x, files[before][x], files[after][x]) for x in different}
            assert len(changes[where]) == len(different)
    assert {k for k, rows in changes.items() if rows} <= seen


def test_keys_stay_and_new_values_get_the_next_ones(spark):
    wh = Warehouse(location=scratch_path(spark, "test-keys"), prefix=f"t{uuid.uuid4().hex[:8]}_")
    tables.create_layer_tables(spark, wh, "keys", {"customer": exports.KEYS})
    table = wh.table("keys", "customer")
    first, second, third = (dt.date(2014, m, 1) for m in (1, 2, 3))
    # Ids made up for the test; 100 is new after 9, and 20 leaves and returns.
    for date, ids in ((first, [9, 20, 9, None]), (second, [100, 9, 3]), (third, [20, 101]), (third, [20, 101]), (second, [100, 9, 3])):
        exports.extend_keys(spark, table, spark.createDataFrame([(i,) for i in ids], "id long"), date)
    assert sorted(map(tuple, spark.table(table).collect()), key=lambda r: r[1]) == [
        ("9", 1, first, second), ("20", 2, first, third), ("3", 3, second, second), ("100", 4, second, second), ("101", 5, third, third)]


def test_keys_of_all_exports(spark, sf0001):
    keys = defaultdict(list)
    for r in jobs.stable_dimension_keys(spark, sf0001).collect():
        keys[r.dimension].append(r)
    assert set(keys) == {"customer", "product"}
    for name, rows in keys.items():
        order = sorted(rows, key=lambda r: (r.first_export, int(r.natural_key) if name == "customer" else r.natural_key))
        assert [r.surrogate_key for r in order] == list(range(1, len(rows) + 1))
        assert len({r.natural_key for r in rows}) == len(rows) and all(r.first_export <= r.last_export for r in rows)
