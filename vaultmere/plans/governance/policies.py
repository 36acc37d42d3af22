"""Column masks and row filters, bound to a table once and applied on every read.

Policies are enforced only for reads through this module. Open-source Spark cannot stop users
with file access from reading unmasked data, so storage permissions must restrict that access.
"""

from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    arrays_overlap,
    col,
    explode,
    expr,
    lit,
    when,
)

from vaultmere.functions.masks import MASKS, mask_column, mask_column_sql
from vaultmere.plans.governance.directory import (
    ADMINS,
    COMPLIANCE,
    ENGINEERS,
    INVESTIGATORS,
)
from vaultmere.sources.literals import literal_table
from vaultmere.sources.warehouse import Table, Warehouse

POLICY_BINDINGS = Table(
    "governance",
    "policy_bindings",
    "Masks and row filter bound to each table.",
    ("table_name",),
)
_BINDING_SCHEMA = "table_name string, masks map<string, string>, row_filter string"

UNMASKED_ROLES = (COMPLIANCE, ENGINEERS, ADMINS)


def is_mask_exempt(groups: Column) -> Column:
    """Check whether a user in `groups` is exempt from masking."""
    return arrays_overlap(groups, lit([*UNMASKED_ROLES]))


def is_investigator(groups: Column) -> Column:
    """Check whether a user in `groups` is a fraud investigator, regardless of other roles."""
    return array_contains(groups, INVESTIGATORS)


ROW_FILTERS = {"flagged_customers": (INVESTIGATORS, "flagged_txn_count > 0")}
"""Maps each filter name to a group and the SQL predicate restricting the rows its members see."""


@dataclass(frozen=True)
class Policy:
    """Access policy for a table.

    `masks` maps column names to keys in `MASKS`; `row_filter` is a key in `ROW_FILTERS`.
    """

    masks: Mapping[str, str] = field(default_factory=dict)
    row_filter: str | None = None

    def __post_init__(self) -> None:
        if unknown_masks := set(self.masks.values()) - MASKS.keys():
            raise ValueError(f"no such mask: {', '.join(sorted(unknown_masks))}")
        if self.row_filter and self.row_filter not in ROW_FILTERS:
            raise ValueError(f"no such row filter: {self.row_filter}")

    def as_seen_by(self, df: DataFrame, groups: Iterable[str]) -> DataFrame:
        """Apply the policy for a user in `groups`. Downstream operations see only the result."""
        return self._apply(df, lit(list(groups)).cast("array<string>"))

    def as_seen_by_each(self, df: DataFrame, roles: Iterable[str]) -> DataFrame:
        """Apply the policy separately for each role in a single scan, adding a `role` column."""
        per_role_df = df.select(explode(lit(list(roles))).alias("role"), "*")
        return self._apply(per_role_df, array("role"))

    def shows_row(self, groups: Column) -> Column:
        """Return the row filter predicate for the `groups` array, evaluated on unmasked values."""
        if not self.row_filter:
            return lit(True)
        group, condition = ROW_FILTERS[self.row_filter]
        return when(array_contains(groups, group), expr(condition)).otherwise(True)

    def as_sql(
        self, table_name: str, columns: Iterable[str], groups: Collection[str]
    ) -> str:
        """Build a SELECT statement equivalent to `as_seen_by`."""
        masks = self.masks if set(groups).isdisjoint(UNMASKED_ROLES) else {}
        mask_exprs = {name: mask_column_sql(mask, name) for name, mask in masks.items()}
        select_exprs = (
            f"{mask_exprs.get(name, f'`{name}`')} AS `{name}`" for name in columns
        )
        group, condition = ROW_FILTERS.get(self.row_filter, (None, None))
        source_sql = (
            f"{table_name} WHERE {condition}" if group in groups else table_name
        )
        return f"SELECT {', '.join(select_exprs)} FROM {source_sql}"

    def _apply(self, df: DataFrame, groups: Column) -> DataFrame:
        is_exempt = is_mask_exempt(groups)
        return df.filter(self.shows_row(groups)).withColumns(
            {
                column: when(is_exempt, col(column)).otherwise(
                    mask_column(mask, column)
                )
                for column, mask in self.masks.items()
            }
        )


CUSTOMER_POLICY = Policy(
    {"ssn": "ssn", "email": "email", "phone": "phone"}, "flagged_customers"
)


class NoPolicyError(LookupError):
    """Raised when a table has no bound policy, so reads fail instead of exposing unmasked data."""


def bind_policies(warehouse: Warehouse, policies: Mapping[Table, Policy]) -> None:
    """Upsert policy bindings for the given tables, leaving other bindings unchanged."""
    rows = [
        (table.full_name, dict(policy.masks), policy.row_filter)
        for table, policy in policies.items()
    ]
    warehouse.upsert(
        POLICY_BINDINGS, literal_table(warehouse.spark, rows, _BINDING_SCHEMA)
    )


def get_bound_policy(warehouse: Warehouse, table: Table) -> Policy:
    """Return the policy bound to a table, or raise `NoPolicyError` if there is none."""
    binding = None
    if warehouse.exists(POLICY_BINDINGS):
        binding = (
            warehouse.read(POLICY_BINDINGS)
            .filter(col("table_name") == table.full_name)
            .first()
        )
    if binding is None:
        raise NoPolicyError(f"no policy is bound to {table.full_name}")
    return Policy(binding.masks, binding.row_filter)


def read_with_policy(
    warehouse: Warehouse, table: Table, groups: Iterable[str]
) -> DataFrame:
    """Read a table and apply its bound policy for a user in `groups`."""
    return get_bound_policy(warehouse, table).as_seen_by(warehouse.read(table), groups)
