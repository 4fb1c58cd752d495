"""Test helpers for building small inputs and comparing results."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from starcast.operators.ratings import union_ratings, filter_valid_rows
from starcast.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def add_rows(data_dir, table, rows):
    """Append ``rows`` (tuples, or dicts with a subset of the columns) to a table as one Parquet file."""
    columns = [column.split() for column in SCHEMAS[table].split(", ")]
    schema = pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in columns])
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    table_dir = Path(data_dir) / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    name = f"part-{len(list(table_dir.iterdir())):03d}.parquet"
    # Write to a hidden file, then rename it so that a running stream never reads a partial file.
    pq.write_table(pa.Table.from_pylist(records, schema), table_dir / f"_{name}")
    (table_dir / f"_{name}").rename(table_dir / name)


def with_line_numbers(rows):
    return [(line_no, *row) for line_no, row in enumerate(rows, start=1)]


def ratings_frame(spark, rows):
    """Build a DataFrame of valid ratings from ``(user, business, stars)`` tuples given in file order."""
    return filter_valid_rows(
        union_ratings(
            {
                "train": spark.createDataFrame(
                    with_line_numbers(rows), SCHEMAS["ratings_train"]
                )
            }
        )
    )


def requests_frame(spark, pairs):
    return spark.createDataFrame(with_line_numbers(pairs), SCHEMAS["score_pairs"])


def collect_rows(df):
    return [tuple(row) for row in df.collect()]


def run_sql(sql, data_dir):
    """Run a DuckDB query over the tables in ``data_dir`` and return the result as an Arrow table."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in SCHEMAS:
            path = Path(data_dir) / f"{table}.parquet"
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {table} AS FROM read_parquet('{files}')"
                )
        return pa.table(connection.sql(sql))


def assert_same_rows(actual, expected):
    """Assert that the rows are equal as multisets of tuples, with a tolerance for floats."""
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert actual_row == expected_row or _is_close(
            actual_row, expected_row
        ), f"{actual_row} != {expected_row}"


def assert_matches_sql(df, sql, data_dir):
    actual = df.toArrow()
    expected = run_sql(sql, data_dir)
    assert _schema_signature(actual) == _schema_signature(expected)
    assert_same_rows(
        *(list(zip(*table.to_pydict().values())) for table in (actual, expected))
    )


def _schema_signature(table):
    return [
        (field.name, getattr(field.type, "value_type", field.type).id)
        for field in table.schema
    ]


def _sort_key(row):
    exact_values = [
        repr(value) for value in row if not isinstance(value, (float, list))
    ]
    return exact_values, [
        repr(round(value, 6) + 0.0) for value in row if isinstance(value, float)
    ]


def _is_close(a, b):
    if isinstance(a, (tuple, list)) and isinstance(b, (tuple, list)):
        return len(a) == len(b) and all(map(_is_close, a, b))
    if isinstance(a, float) and isinstance(b, (float, int)):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b
