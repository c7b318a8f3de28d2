"""Test helpers for writing small input tables and comparing results."""

import json
from collections import Counter
from pathlib import Path
from reprlib import Repr

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from dossier.sources.inputs import SCHEMAS, table_location
from tests import model

ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "timestamp_ntz": pa.timestamp("us"),
}
SPARK_TYPES = {
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
}
INPUT_SCHEMAS = {**SCHEMAS, "backup_catalog": "table_name string, description string"}


def write_parquet(path, table_name, rows):
    """Write dictionaries to a Parquet file using the input table's schema. Omitted columns are null."""
    fields = [column.split() for column in INPUT_SCHEMAS[table_name].split(", ")]
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            rows, pa.schema([(name, ARROW_TYPES[dtype]) for name, dtype in fields])
        ),
        path,
    )
    return str(path)


def write_table(data_dir, table_name, rows):
    return write_parquet(table_location(data_dir, table_name), table_name, rows)


def make_input_df(spark, table_name, rows):
    """Create a DataFrame from dictionaries using the input table's schema. Omitted columns are null."""
    return spark.createDataFrame(rows, SCHEMAS[table_name]).coalesce(2)


def load_table(data_dir, table_name):
    return pq.read_table(table_location(data_dir, table_name)).to_pylist()


def collect_dicts(df):
    return [row.asDict(recursive=True) for row in df.collect()]


def run_duckdb_query(sql, data_dir):
    """Run a DuckDB query over the tables in ``data_dir`` and return its column names, Spark type names and rows."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(table_path)).create_view(table_path.stem)
        result = connection.sql(sql)
        spark_types = [
            SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in result.types
        ]
        return (
            result.columns,
            spark_types,
            [dict(zip(result.columns, row)) for row in result.fetchall()],
        )


def _to_hashable(value):
    if isinstance(value, dict):
        return tuple(sorted((name, _to_hashable(item)) for name, item in value.items()))
    if isinstance(value, list):
        return tuple(map(_to_hashable, value))
    return float(f"{value:.12g}") if isinstance(value, float) else value


def assert_same_rows(actual, expected):
    """Assert that two lists of dictionaries are equal, ignoring row order but counting duplicates."""
    actual_counts = Counter(map(_to_hashable, actual))
    expected_counts = Counter(map(_to_hashable, expected))
    short_repr = Repr(maxstring=60, maxtuple=30).repr
    unexpected, missing = (
        sorted(map(short_repr, diff.elements()))
        for diff in (actual_counts - expected_counts, expected_counts - actual_counts)
    )
    if unexpected or missing:
        raise AssertionError(
            f"{len(unexpected)} surplus rows: {unexpected[:2]}\n{len(missing)} lacking rows: {missing[:2]}"
        )


def only(rows, *columns):
    return [{name: row.get(name) for name in columns} for row in rows]


def normalize_json_column(rows, column):
    """Return the rows with the JSON in ``column`` reserialized with sorted keys and consistent formatting."""
    return [
        row
        | {column: row[column] and json.dumps(json.loads(row[column]), sort_keys=True)}
        for row in rows
    ]


def collect_by_key(df):
    return {row["original_id"]: row for row in collect_dicts(df)}


def assert_fresh_vectors(df, stop_words):
    for row in df.collect():
        assert row.search_vector == model.lexemes(
            row.full_json, stop_words
        ), row.original_id


def get_executed_plan(df):
    """Execute the DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
