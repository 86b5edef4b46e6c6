"""Helpers for writing input tables and for reading and comparing results."""

import re
from collections import Counter
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from skyledger.sources.tables import SCHEMAS

T0 = datetime(2024, 1, 1, tzinfo=UTC)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "timestamp": pa.timestamp("us", "UTC"),
    "timestamp_ntz": pa.timestamp("us"),
}


def timestamp_at(**elapsed):
    """Return the UTC timestamp at the given offset from the start of 2024."""
    return T0 + timedelta(**elapsed)


def append_rows(folder, table, rows):
    """Append rows, given as dicts or as tuples in column order, to a table as one new Parquet file."""
    schema = pa.schema(
        [
            (name, _ARROW_TYPES[data_type])
            for name, data_type in re.findall(r"(\w+) (\w+)", SCHEMAS[table])
        ]
    )
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    table_dir = Path(folder, f"{table}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    # Write to a temporary name, then rename, so that a running stream never reads a partial file.
    pq.write_table(pa.Table.from_pylist(records, schema), table_dir / "_draft")
    (table_dir / "_draft").rename(
        table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet"
    )


def write_tables(folder, **tables):
    """Write all input tables to a folder and return its path; omitted tables are written empty."""
    for table in SCHEMAS:
        append_rows(folder, table, tables.get(table, []))
    return str(folder)


def read_table(folder, table):
    """Read an input table as a list of dicts."""
    return pq.read_table(Path(folder, f"{table}.parquet")).to_pylist()


def run_sql(folder, sql):
    """Run a DuckDB query against the tables in an input folder."""
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for table in SCHEMAS:
            connection.register(table, pq.read_table(Path(folder, f"{table}.parquet")))
        return connection.sql(sql).to_arrow_table()


def to_dicts(result):
    """Convert a DataFrame or an Arrow table to a list of dicts, preserving timestamp time zones."""
    return (result if isinstance(result, pa.Table) else result.toArrow()).to_pylist()


def to_sorted_tuples(result):
    """Return the rows of a result as sorted tuples, nulls first."""
    rows = [tuple(row.values()) for row in to_dicts(result)]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_same_rows(actual, expected):
    """Assert that two results, or lists of dicts, have the same rows, ignoring order but counting duplicates."""
    actual_counts = _to_multiset(actual)
    expected_counts = _to_multiset(expected)
    if actual_counts != expected_counts:
        unexpected, missing = (
            sorted(map(dict, rows), key=repr)
            for rows in (
                actual_counts - expected_counts,
                expected_counts - actual_counts,
            )
        )
        raise AssertionError(
            f"{len(unexpected)} unexpected rows: {unexpected[:2]}\n{len(missing)} missing: {missing[:2]}"
        )


def _to_multiset(rows):
    return Counter(
        map(_to_hashable, rows if isinstance(rows, list) else to_dicts(rows))
    )


def _to_hashable(value):
    if isinstance(value, dict):
        return tuple((name, _to_hashable(value[name])) for name in sorted(value))
    if isinstance(value, list):
        return tuple(map(_to_hashable, value))
    return (
        value.astimezone(UTC) if isinstance(value, datetime) and value.tzinfo else value
    )
