"""Operators for preparing text corpora: deduplication, filtering, mixing, packing and search.

Each module holds one operator with a general interface, and a ready-to-run query over a folder of
tables that applies it to a whole table.
"""
