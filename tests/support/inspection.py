"""Helpers for inspecting DataFrames, query plans and output files."""

import contextlib
import io
from pathlib import Path

from pyspark.sql import Column, DataFrame


def collect_records(df: DataFrame, *sort_cols: str) -> list[dict]:
    """Collect rows as dicts with UTC timestamps, sorted by ``sort_cols``."""
    return sorted(
        df.toArrow().to_pylist(), key=lambda row: [row[name] for name in sort_cols]
    )


def tuples(df: DataFrame, *columns: Column | str) -> list[tuple]:
    """Collect rows as tuples in a deterministic order, selecting ``columns`` if given."""
    rows = collect_records(df.select(*columns) if columns else df)
    return sorted((tuple(row.values()) for row in rows), key=repr)


def collect_column_by_id(df: DataFrame, column: Column | str) -> list:
    """Collect the values of one column, ordered by ``id``."""
    return [
        row["value"]
        for row in collect_records(df.select("id", column).toDF("id", "value"), "id")
    ]


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan, which includes the final AQE plan once ``df`` is collected."""
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def get_parquet_mtimes(directory: str | Path) -> dict[Path, int]:
    """Map each Parquet file under ``directory`` to its modification time in nanoseconds."""
    files = (path for path in Path(directory).rglob("*.parquet") if path.is_file())
    return {path: path.stat().st_mtime_ns for path in files}
