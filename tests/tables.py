"""Helpers that write small hand-made tables into a scratch folder."""

from __future__ import annotations

import datetime as dt

from heldout.sources.tables import SCHEMAS

T0 = dt.datetime(2026, 2, 3, 12, 0, 0)


def write_tables(spark, folder: str, **rows) -> str:
    """Write each keyword's rows as ``<name>.parquet`` with the table's fixed schema."""
    for name, data in rows.items():
        spark.createDataFrame(data, SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")
    return folder


def raw_lines(values: list[str], shard: str = "tri-0.seq") -> list[tuple]:
    """ngram_lines rows, one per value, keyed by position."""
    return [(i, v, shard, T0 + dt.timedelta(minutes=i)) for i, v in enumerate(values)]
