"""Quality gate that blocks the whole silver load instead of quarantining invalid rows."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, lit

from vaultmere.functions.fraud_rule import FraudRule
from vaultmere.operators.combine import union_all
from vaultmere.operators.constraints import (
    count_with_orphans,
    duplicate_row_count,
    violation_counts,
)
from vaultmere.plans.medallion import silver
from vaultmere.sources.warehouse import Table, Warehouse

REPORT = Table(
    "governance", "constraint_report", "Violations found by the latest strict load."
)


class LoadBlockedError(RuntimeError):
    """An enforced constraint failed: silver was not published and downstream stages must wait."""


@dataclass(frozen=True)
class GateResult:
    """The stored constraint report and any constraints that blocked the silver load."""

    report: DataFrame
    blocking: list[str]

    def raise_if_blocked(self) -> None:
        """Raise if the load was blocked, so downstream stages do not read stale silver tables."""
        if self.blocking:
            raise LoadBlockedError(f"silver load blocked by {', '.join(self.blocking)}")


def strict_load(
    warehouse: Warehouse,
    raw_dfs: Mapping[silver.Entity, DataFrame],
    run_time: datetime,
    fraud_rule: FraudRule | None = None,
) -> GateResult:
    """Overwrite the silver tables only if no enforced constraint is violated in any of them."""
    report = warehouse.replace(REPORT, build_constraint_report(raw_dfs, run_time))
    blocking_df = report.filter("blocks_load").select(
        concat_ws(".", "table_name", "constraint_name")
    )
    # Collects at most one row per declared constraint.
    blocking_constraints = sorted(name for (name,) in blocking_df.collect())
    if not blocking_constraints:
        silver.load(warehouse, raw_dfs, run_time, fraud_rule)
    return GateResult(report, blocking_constraints)


def build_constraint_report(
    raw_dfs: Mapping[silver.Entity, DataFrame], run_time: datetime
) -> DataFrame:
    """Return one row per declared constraint with the number of candidate rows that violate it."""
    report_dfs = []
    for entity, raw_df in raw_dfs.items():
        name, parent, rules = entity.table.name, entity.parent, entity.rules(run_time)
        candidates = entity.candidates(raw_df)
        if parent:
            counts = count_with_orphans(
                candidates, raw_dfs[parent], parent.key, *violation_counts(rules)
            ).drop("row_count")
            fk_name = f"fk_{name}_{parent.key.removesuffix('_id')}"
            counts = counts.withColumnRenamed("orphan_count", fk_name)
        else:
            counts = candidates.agg(*violation_counts(rules))

        is_enforced = col("constraint_name").isin([rule.name for rule in rules])
        report_dfs += [
            df.unpivot([], None, "constraint_name", "violation_count").select(
                lit(name).alias("table_name"),
                "constraint_name",
                is_enforced.alias("enforced"),
                "violation_count",
                (is_enforced & (col("violation_count") > 0)).alias("blocks_load"),
            )
            for df in (
                counts,
                candidates.agg(duplicate_row_count(entity.key).alias(f"pk_{name}")),
            )
        ]
    return union_all(report_dfs)
