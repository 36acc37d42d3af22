"""Helpers for building test inputs and comparing results with each other or with reference SQL."""

from collections import Counter
from contextlib import contextmanager
from datetime import UTC, date, datetime
from decimal import Decimal
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit, raise_error
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from vaultmere.sources.extracts import SCHEMAS
from vaultmere.sources.warehouse import Warehouse
from vaultmere.sql_specs import sql_spec


def parse_utc(text):
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def customer(customer_id, **overrides):
    """Build a valid raw customer record with synthetic personal data."""
    return {
        "customer_id": customer_id,
        "first_name": "Ana",
        "last_name": "Ek",
        "email": f"ana{customer_id}@mail.example",
        "phone": "+1-555-010-0199",
        "ssn": "900001234",
        "dob": date(1990, 1, 1),
    } | overrides


def account(account_id, customer_id, **overrides):
    """Build a valid raw account record."""
    return {
        "account_id": account_id,
        "customer_id": customer_id,
        "account_type": "CHECKING",
        "open_date": date(2020, 1, 1),
        "status": "ACTIVE",
    } | overrides


def transaction(
    transaction_id, account_id, amount="10.00", at="2025-06-01", **overrides
):
    """Build a valid raw transaction record."""
    return {
        "transaction_id": transaction_id,
        "account_id": account_id,
        "txn_timestamp": parse_utc(at),
        "amount": Decimal(amount),
        "currency": "USD",
        "country": "USA",
    } | overrides


@contextmanager
def failing_writes_to(table):
    """Inject a Spark failure partway through writes to `table` and assert that the block raises."""
    original_write = Warehouse._write

    def failing_write(warehouse, target, df, *args):
        if target == table:
            error_expr = raise_error(lit("made-up crash"))
            columns = [error_expr.cast(field.dataType) for field in df.schema]
            df = df.union(warehouse.spark.range(1).select(columns))
        return original_write(warehouse, target, df, *args)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="made-up crash"
    ):
        patch.setattr(Warehouse, "_write", failing_write)
        yield


def append_to_extract(folder, extract, rows):
    """Append rows, given as dicts, to an extract as a single Parquet file."""
    extract_dir = Path(folder, f"{extract}.parquet")
    extract_dir.mkdir(parents=True, exist_ok=True)
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[extract]))
    # Write to a temporary path and rename so a running stream never reads a partial file.
    temp_file = Path(folder, f"{uuid4().hex}.parquet")
    pq.write_table(pa.Table.from_pylist(rows, schema), temp_file)
    temp_file.rename(extract_dir / temp_file.name)


def write_extracts(folder, **extracts):
    """Write the given extracts to a source directory. Unspecified extracts are written empty."""
    for name in SCHEMAS:
        append_to_extract(folder, name, extracts.get(name, []))
    return str(folder)


def collect_dicts(df):
    """Collect rows as dicts, with timestamps in UTC."""
    return df.toArrow().to_pylist()


def collect_tuples(df):
    """Collect rows as tuples, with timestamps in UTC."""
    renamed_df = df.toDF(*map(str, range(len(df.columns))))
    return [tuple(record.values()) for record in collect_dicts(renamed_df)]


def collect_multiset(df):
    """Collect rows as a multiset, ignoring order but counting duplicates."""
    return Counter(collect_tuples(df))


def run_sql(source_dir, statement):
    """Run DuckDB SQL over the extracts in a source directory and return an Arrow table."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            path = Path(source_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
        return connection.sql(statement).to_arrow_table()


def get_expected_rows(source_dir, name):
    """Run `<name>.sql` and return its rows as dicts."""
    return run_sql(source_dir, sql_spec(name)).to_pylist()


def assert_matches_sql(df, source_dir, name):
    """Assert that the schema and rows match `<name>.sql`, with a tolerance for doubles only."""
    expected = run_sql(source_dir, sql_spec(name))
    assert df.schema.simpleString() == from_arrow_schema(expected.schema).simpleString()
    double_columns = [
        column for column, data_type in df.dtypes if data_type == "double"
    ]

    def row_key(row):
        return " | ".join(
            repr(value) if isinstance(value, str) else str(value)
            for column, value in row.items()
            if column not in double_columns
        )

    actual_rows, expected_rows = (
        sorted(rows, key=row_key) for rows in (collect_dicts(df), expected.to_pylist())
    )
    actual_keys = Counter(map(row_key, actual_rows))
    expected_keys = Counter(map(row_key, expected_rows))
    if actual_keys != expected_keys:
        unexpected = list(actual_keys - expected_keys)
        missing = list(expected_keys - actual_keys)
        pytest.fail(
            f"{name}: surplus rows {unexpected[:3]}, missing rows {missing[:3]}"
        )
    for column in double_columns:
        assert [row[column] for row in actual_rows] == [
            _approx(row[column]) for row in expected_rows
        ]


def _approx(value):
    return None if value is None else pytest.approx(value, rel=1e-9, abs=1e-12)


def get_final_plan(df):
    """Execute the DataFrame and return the final physical plan after adaptive query execution."""
    df.collect()
    return get_current_plan(df)


def get_current_plan(df):
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
