"""Source extract readers. Each extract is a `<name>.parquet` file or directory with a schema."""

from dataclasses import dataclass
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from vaultmere.sources.files import Folder

SCHEMAS = {
    "customers_raw": """
        customer_id bigint, first_name string, last_name string, email string, phone string,
        ssn string, dob date, address string, city string, state string, zip string,
        country string, risk_segment string, created_at timestamp""",
    "accounts_raw": """
        account_id bigint, customer_id bigint, account_type string, open_date date,
        status string, branch_country string""",
    "transactions_raw": """
        transaction_id bigint, account_id bigint, txn_timestamp timestamp, amount decimal(15,2),
        currency string, merchant string, txn_type string, channel string, country string""",
    "transaction_feed": "line_id bigint, file_name string, received_at timestamp, raw_line string",
    "account_changes": """
        change_id bigint, op string, changed_at timestamp, account_id bigint, customer_id bigint,
        account_type string, open_date date, status string, branch_country string""",
    "fraud_labels": "transaction_id bigint, is_fraud boolean, decided_at timestamp",
    "audit_log": """
        event_id bigint, event_time timestamp, service_name string, action_name string,
        user_identity struct<email: string>, request_params map<string, string>,
        response struct<status_code: int, error_message: string>""",
    "table_lineage": """
        record_id bigint, event_time timestamp, source_table_full_name string, source_type string,
        target_table_full_name string, target_type string, target_table_catalog string,
        created_by string""",
    "catalog_columns": """
        catalog_name string, schema_name string, table_name string, column_name string,
        ordinal_position int, data_type string, mask_name string""",
    "catalog_tags": """
        catalog_name string, schema_name string, table_name string, column_name string,
        tag_name string, tag_value string""",
    "catalog_grants": """
        grantee string, privilege_type string, table_catalog string, table_schema string,
        table_name string""",
    "group_members": "group_name string, member_name string, member_type string",
    "column_lineage": """
        record_id bigint, event_time timestamp, source_table_full_name string,
        source_column_name string, target_table_full_name string, target_column_name string""",
}

# One sentinel per type, below any real value, so Parquet min/max statistics can skip the data.
_SENTINEL_DEFAULTS = {
    "bigint": "-9223372036854775807L",
    "decimal(15,2)": "-9999999999999.99BD",
    "string": r"'\u0000\u0001'",
    "date": "DATE '1600-01-01'",
    "timestamp": "TIMESTAMP '1600-01-01 00:00:00Z'",
}


@dataclass(frozen=True)
class LoadedSource:
    """An extracts directory and the warehouse it was loaded into.

    Pass this to a job instead of the extracts directory to read the warehouse's existing silver
    tables, including all merges and erasures, rather than recompute them.
    """

    extracts_dir: str
    warehouse_dir: str


Source = str | LoadedSource


class SchemaMismatchError(ValueError):
    """Raised when an extract is missing a declared column or stores it with a different type."""


def extracts_dir(source: Source) -> str:
    """Return the directory that contains the extracts."""
    return source.extracts_dir if isinstance(source, LoadedSource) else str(source)


def extract_path(source: Source, name: str) -> str:
    """Return the path of the extract `name`."""
    return f"{extracts_dir(source)}/{name}.parquet"


def read_extract(spark: SparkSession, source: Source, name: str) -> DataFrame:
    """Read an extract with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(extract_path(source, name))


def read_verified_extract(spark: SparkSession, source: Source, name: str) -> DataFrame:
    """Read an extract after validating each file's footer against the declared schema.

    Without this check, a missing column would be read as nulls. Footers are read on the executors.
    """
    df = read_extract(spark, source, name)
    path = extract_path(source, name)
    _require_schema(df, name, path)
    if len(df.inputFiles()) > 1:
        for (file_uri,) in _find_files_missing_columns(df, path).toLocalIterator():
            _require_schema(df, file_uri, unquote(file_uri))
    return df


def _require_schema(df: DataFrame, name: str, path: str) -> None:
    try:
        actual_types = dict(df.sparkSession.read.parquet(path, mergeSchema=True).dtypes)
    except Py4JJavaError as error:
        if "CANNOT_MERGE_SCHEMAS" not in str(error):
            raise
        raise SchemaMismatchError(
            f"{name}: its files give a column different types"
        ) from error
    mismatches = [
        f"{column} should be {expected_type} but is {actual_types.get(column, 'missing')}"
        for column, expected_type in df.dtypes
        if actual_types.get(column) != expected_type
    ]
    if mismatches:
        raise SchemaMismatchError(f"{name}: {'; '.join(mismatches)}")


def _find_files_missing_columns(df: DataFrame, path: str) -> DataFrame:
    """Find files that may be missing a column by reading with sentinel column defaults."""
    defaults = {
        column: _SENTINEL_DEFAULTS[data_type] for column, data_type in df.dtypes
    }
    fields = [
        StructField(
            field.name,
            field.dataType,
            metadata={"EXISTS_DEFAULT": defaults[field.name]},
        )
        for field in df.schema
    ]
    defaulted_df = df.sparkSession.read.schema(StructType(fields)).parquet(path)
    has_sentinel = " OR ".join(
        f"{column} = {value}" for column, value in defaults.items()
    )
    return defaulted_df.filter(has_sentinel).select("_metadata.file_path").distinct()


def stream_extract(
    spark: SparkSession, source: Source, name: str, max_files_per_trigger: int
) -> DataFrame:
    """Read an extract as a file stream, in arrival order."""
    if not Folder(spark, extracts_dir(source)).exists(f"{name}.parquet"):
        raise FileNotFoundError(extract_path(source, name))
    # The streaming file source only accepts a single file through a glob, hence the braces.
    glob = f"{extracts_dir(source)}/{{{name}.parquet}}"
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxFilesPerTrigger", max_files_per_trigger
    )
    return reader.parquet(glob)
