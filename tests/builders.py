"""Building small source folders from rows written in the test."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal

from ordersight.sources.schemas import SOURCES


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def money(text: str) -> Decimal:
    return Decimal(text)


def write_sources(spark, tables: dict[str, list[tuple]]) -> str:
    """Write the given rows as Parquet source tables (absent tables are empty)."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name, spec in SOURCES.items():
        rows = tables.get(name, [])
        spark.createDataFrame(rows, spec.schema).coalesce(1).write.parquet(
            f"{folder}/{name}.parquet"
        )
    return folder
