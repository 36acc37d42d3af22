"""The silver layer: deduplicated customers and accounts, with types, validation and fraud flags."""

import json
from collections import ChainMap
from collections.abc import Callable, Iterable, Mapping
from dataclasses import asdict, dataclass, replace
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_repeat,
    col,
    count,
    explode,
    isnotnull,
    isnull,
    lit,
    lower,
    struct,
    trim,
    when,
)

from vaultmere.functions.fraud_rule import STANDARD_RULE, FraudRule
from vaultmere.operators.constraints import (
    Rule,
    all_rules_pass,
    failed_rule_names,
    check,
    conform_to_schema,
    not_null,
    find_violations,
)
from vaultmere.operators.dedupe import latest_per_key_sparse, latest_per_key
from vaultmere.plans.medallion import bronze
from vaultmere.session import run_concurrently, is_small
from vaultmere.settings import RUN_TIME
from vaultmere.sources.extracts import SCHEMAS, LoadedSource, Source, read_extract
from vaultmere.sources.scratch import materialize_if_needed
from vaultmere.sources.table_files import SET_ASIDE
from vaultmere.sources.warehouse import Table, Warehouse

ACTIVE = "ACTIVE"
DORMANT = "DORMANT"
CLOSED = "CLOSED"

TRANSACTION_COLUMNS = (
    "transaction_id",
    "account_id",
    "txn_timestamp",
    "amount",
    "currency",
    "merchant",
    "txn_type",
    "channel",
    "country",
)
"""Transaction columns provided by the source system; the other silver columns are derived."""

FLAG_COLUMNS = ("is_foreign", "is_high_value", "is_flagged", "flagged_reason")

_RULE_SETTING = "fraud_rule"
_UNIQUE_SETTING = "version_with_unique_transaction_ids"


@dataclass(frozen=True)
class Entity:
    """Defines how a bronze table is transformed into a silver table.

    Rows that fail any of the `rules` are quarantined. The primary key and the foreign key to
    `parent` are reported on but not enforced. If `latest_by` is set, only the latest record per
    key is validated, with no fallback to an older record if it is rejected.
    """

    raw_table: Table
    table: Table
    schema: str
    rules: Callable[[datetime], list[Rule]]
    derived: Callable[[], Mapping[str, Column]] = dict
    latest_by: str | None = None
    parent: "Entity | None" = None

    @property
    def key(self) -> str:
        """The primary key column."""
        return self.table.key[0]

    @property
    def quarantine(self) -> Table:
        """The quarantine table for rejected rows."""
        name = self.table.name
        return Table(
            "silver",
            f"{name}_quarantine",
            f"Rejected {name}, with the rules they break.",
        )

    def read_raw(self, spark: SparkSession, source: Source) -> DataFrame:
        """Read the entity's source extract."""
        return read_extract(spark, source, self.raw_table.name)

    def read(
        self, spark: SparkSession, source: Source, run_time: datetime = RUN_TIME
    ) -> DataFrame:
        """Read the silver table of a `LoadedSource`, or derive its rows from the extract."""
        if isinstance(source, LoadedSource):
            return self.stored(Warehouse(spark, source.warehouse_dir))
        return self.accepted(self.read_raw(spark, source), run_time)

    def stored(self, warehouse: Warehouse) -> DataFrame:
        """Read the silver table from the warehouse, excluding merge metadata columns."""
        return conform_to_schema(
            warehouse.read(self.table), self.schema, "_ingested_at"
        )

    def current(
        self, warehouse: Warehouse, source: Source, run_time: datetime
    ) -> DataFrame:
        """Read the silver rows from the warehouse if the table exists, else from the source."""
        if warehouse.exists(self.table):
            return self.stored(warehouse)
        return self.read(warehouse.spark, source, run_time)

    def candidates(self, raw: DataFrame) -> DataFrame:
        """Return unvalidated rows with a non-null key, deduplicated if `latest_by` is set."""
        keyed_df = raw.filter(isnotnull(self.key))
        return (
            latest_per_key(keyed_df, [self.key], [self.latest_by])
            if self.latest_by
            else keyed_df
        )

    def is_valid(self, run_time: datetime = RUN_TIME) -> Column:
        """Return a predicate that is true for raw rows that pass all rules."""
        return all_rules_pass(self.rules(run_time))

    def accepted(self, raw: DataFrame, run_time: datetime = RUN_TIME) -> DataFrame:
        """Return the valid candidates, conformed to the silver schema."""
        return self.conformed(
            self.candidates(raw).filter(self.is_valid(run_time)), run_time
        )

    def examined(self, raw: DataFrame) -> DataFrame:
        """Return the candidates and the null-key rows in a single scan."""
        if not self.latest_by:
            return raw
        # Group null-key rows by all their columns, then restore their duplicates with explode.
        null_key_row = when(isnull(self.key), struct("*"))
        keys = [self.key, "_keyless"]
        row_count = count("*").cast("int").alias("_copies")
        latest_df = latest_per_key(
            raw.withColumn("_keyless", null_key_row), keys, [self.latest_by], row_count
        )
        repeat_count = when(isnull(self.key), col("_copies")).otherwise(1)
        repeats = array_repeat(lit(0), repeat_count)
        return latest_df.withColumn("_copies", explode(repeats)).select(*raw.columns)

    def rejected(self, raw: DataFrame, run_time: datetime = RUN_TIME) -> DataFrame:
        """Return null-key rows and invalid candidates, with their rejection `reasons`."""
        return find_violations(self.examined(raw), self.rules(run_time))

    def judged(self, df: DataFrame, run_time: datetime) -> DataFrame:
        """Conform valid rows; move invalid rows into `SET_ASIDE` and null their source columns."""
        is_valid = self.is_valid(run_time)
        reasons = failed_rule_names(self.rules(run_time))
        rejected_row = when(~is_valid, struct("*", reasons.alias("reasons"))).alias(
            SET_ASIDE
        )
        valid_cols = (when(is_valid, col(name)).alias(name) for name in df.columns)
        return self.conformed(df.select(*valid_cols, rejected_row), run_time, SET_ASIDE)

    def conformed(
        self, valid_df: DataFrame, run_time: datetime, *extra_cols: str
    ) -> DataFrame:
        """Add derived columns and `_ingested_at`, then cast to the schema, keeping `extra_cols`."""
        enriched_df = valid_df.withColumns(
            {**self.derived(), "_ingested_at": lit(run_time)}
        )
        return conform_to_schema(
            enriched_df, f"{self.schema}, _ingested_at timestamp", *extra_cols
        )


def _customer_rules(run_time: datetime) -> list[Rule]:
    run_date = run_time.astimezone(UTC).date()
    return [
        *not_null("customer_id", "first_name", "last_name", "email", "ssn", "dob"),
        check("chk_customers_dob", "dob", lambda dob: dob < run_date),
    ]


def _account_rules(_: datetime) -> list[Rule]:
    return [
        *not_null("account_id", "customer_id", "account_type", "open_date", "status"),
        check(
            "chk_accounts_status",
            "status",
            lambda status: status.isin(ACTIVE, DORMANT, CLOSED),
        ),
    ]


def _transaction_rules(_: datetime) -> list[Rule]:
    return [
        *not_null(
            "transaction_id", "account_id", "txn_timestamp", "amount", "currency"
        ),
        check("chk_transactions_amount", "amount", lambda amount: amount > 0),
        check("amount_overflow", "amount", lambda amount: amount < 10**10),
    ]


def _customer_cleaning_exprs() -> dict[str, Column]:
    trimmed_names = {name: trim(name) for name in ("first_name", "last_name")}
    return trimmed_names | {"email": lower(trim("email"))}


CUSTOMERS = Entity(
    raw_table=bronze.CUSTOMERS,
    table=Table(
        "silver", "customers", "Latest valid record per customer.", ("customer_id",)
    ),
    schema=SCHEMAS["customers_raw"],
    rules=_customer_rules,
    derived=_customer_cleaning_exprs,
    latest_by="created_at",
)
ACCOUNTS = Entity(
    raw_table=bronze.ACCOUNTS,
    table=Table(
        "silver",
        "accounts",
        "Latest valid record per account.",
        key=("account_id",),
        internal=("changed_at", "last_change_id"),
    ),
    schema=SCHEMAS["accounts_raw"],
    rules=_account_rules,
    latest_by="open_date",
    parent=CUSTOMERS,
)
TRANSACTIONS = Entity(
    raw_table=bronze.TRANSACTIONS,
    table=Table(
        "silver",
        "transactions",
        "Valid transactions with the verdict of the fraud rule.",
        key=("transaction_id",),
        time_column="txn_timestamp",
        internal=("line_id", "outcome"),
    ),
    schema="""
        transaction_id bigint, account_id bigint, txn_timestamp timestamp, amount decimal(12,2),
        currency string, merchant string, txn_type string, channel string, country string,
        is_foreign boolean, is_high_value boolean, is_flagged boolean, flagged_reason string""",
    rules=_transaction_rules,
    derived=STANDARD_RULE.flags,
    parent=ACCOUNTS,
)
ENTITIES = (CUSTOMERS, ACCOUNTS, TRANSACTIONS)


def get_stored_fraud_rule(warehouse: Warehouse) -> FraudRule:
    """Return the fraud rule the warehouse was built with, which applies to all its transactions."""
    return FraudRule(**json.loads(warehouse.setting(_RULE_SETTING) or "{}"))


def get_source_fraud_rule(spark: SparkSession, source: Source) -> FraudRule:
    """Return the fraud rule applied to the source's silver transactions."""
    is_loaded = isinstance(source, LoadedSource)
    return (
        get_stored_fraud_rule(Warehouse(spark, source.warehouse_dir))
        if is_loaded
        else STANDARD_RULE
    )


def build_transactions_entity(fraud_rule: FraudRule) -> Entity:
    """Return the transactions entity configured with the given fraud rule."""
    return replace(TRANSACTIONS, derived=fraud_rule.flags)


def load(
    warehouse: Warehouse,
    raw: Mapping[Entity, DataFrame],
    run_time: datetime,
    fraud_rule: FraudRule | None = None,
) -> dict[Table, DataFrame]:
    """Overwrite each entity's silver and quarantine tables, and return the written tables.

    Transactions are flagged with `fraud_rule`, which is saved in the warehouse settings and
    defaults to the previously saved rule.
    """
    fraud_rule = fraud_rule or get_stored_fraud_rule(warehouse)
    entity_overrides = {TRANSACTIONS: build_transactions_entity(fraud_rule)}
    load_tasks = (
        partial(
            _load_entity,
            warehouse,
            entity_overrides.get(entity, entity),
            raw_df,
            run_time,
        )
        for entity, raw_df in raw.items()
    )
    written_tables = dict(ChainMap(*run_concurrently(warehouse.spark, load_tasks)))
    if TRANSACTIONS in raw:
        warehouse.remember(_RULE_SETTING, json.dumps(asdict(fraud_rule)))
    return written_tables


def _load_entity(
    warehouse: Warehouse, entity: Entity, raw: DataFrame, run_time: datetime
) -> dict[Table, DataFrame]:
    """Write the silver and quarantine tables. The input is scanned once, unless it is small."""
    staged_df = entity.examined(warehouse.without_erased(raw))
    if entity.table.time_column and not is_small(staged_df):
        validated_df = entity.judged(staged_df, run_time)
        return warehouse.replace_both(entity.table, entity.quarantine, validated_df)
    staged_df = materialize_if_needed(staged_df)
    valid_df = entity.conformed(staged_df.filter(entity.is_valid(run_time)), run_time)
    rejected_df = find_violations(staged_df, entity.rules(run_time))
    return warehouse.replace_all(
        {entity.table: valid_df, entity.quarantine: rejected_df}
    )


def ensure_stored(
    warehouse: Warehouse,
    source: Source,
    run_time: datetime,
    entities: Iterable[Entity] = ENTITIES,
) -> None:
    """Build any missing silver tables from the source extracts."""
    read_args = warehouse.spark, source, run_time
    warehouse.ensure(
        {entity.table: partial(entity.read, *read_args) for entity in entities}
    )


def stored(warehouse: Warehouse) -> list[DataFrame]:
    """Read silver customers, accounts and transactions from the warehouse."""
    return [entity.stored(warehouse) for entity in ENTITIES]


def read_all(
    spark: SparkSession, source: Source, run_time: datetime = RUN_TIME
) -> list[DataFrame]:
    """Read silver customers, accounts and transactions using `Entity.read`."""
    return [entity.read(spark, source, run_time) for entity in ENTITIES]


def deduplicate_transactions(
    transactions: DataFrame, through: str = "country"
) -> DataFrame:
    """Return the latest valid row per transaction id, with the id's row count as `copy_count`.

    Only the source columns up to and including `through` are read and returned. Ties are broken
    in column order, so omitting later columns does not affect the result. The fraud flags are
    included when all source columns are selected.
    """
    columns = TRANSACTION_COLUMNS[: TRANSACTION_COLUMNS.index(through) + 1]
    flag_cols = FLAG_COLUMNS if columns == TRANSACTION_COLUMNS else ()
    projected_df = transactions.select(*columns, *flag_cols)
    return latest_per_key_sparse(
        projected_df, columns[:1], ["txn_timestamp"], "copy_count"
    )


def read_deduplicated_transactions(spark: SparkSession, source: Source) -> DataFrame:
    """Read the source's silver transactions, deduplicating them unless a merge already has."""
    transactions = TRANSACTIONS.read(spark, source)
    if isinstance(source, LoadedSource) and has_unique_ids(
        Warehouse(spark, source.warehouse_dir)
    ):
        return transactions.drop("_ingested_at").withColumn(
            "copy_count", lit(1).cast("bigint")
        )
    return deduplicate_transactions(transactions)


def has_unique_ids(warehouse: Warehouse) -> bool:
    """Return whether the transactions table is unchanged since `mark_ids_unique` was called."""
    return warehouse.setting(_UNIQUE_SETTING) == warehouse.version(TRANSACTIONS.table)


def mark_ids_unique(warehouse: Warehouse) -> None:
    """Record that the current version of the transactions table has one row per id."""
    warehouse.remember(_UNIQUE_SETTING, warehouse.version(TRANSACTIONS.table))
