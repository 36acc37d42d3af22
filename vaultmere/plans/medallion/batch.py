"""The end-to-end batch job, from source extracts to governed gold tables and reports."""

import logging
from collections.abc import Callable, Collection
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, zeroifnull

from vaultmere.functions.fraud_rule import FraudRule
from vaultmere.functions.money import GRAND_TOTAL_TYPE
from vaultmere.operators.combine import union_all, union_with_labels
from vaultmere.plans.audit import activity
from vaultmere.plans.governance import grants, policies, serving, tags
from vaultmere.plans.lineage import dependencies
from vaultmere.plans.medallion import bronze, gold, silver
from vaultmere.plans.quality import checks, gate
from vaultmere.settings import CATALOG, RUN_TIME
from vaultmere.sources.extracts import SCHEMAS, Source, read_extract
from vaultmere.sources.literals import literal_table
from vaultmere.sources.run_log import FAILED, SKIPPED, SUCCEEDED, Run
from vaultmere.sources.warehouse import Table, Warehouse

log = logging.getLogger(__name__)

AUDIT_REPORT = Table(
    "governance", "audit_recent", "Latest catalog events on the bank's objects."
)
LINEAGE_REPORT = Table(
    "governance", "lineage_recent", "Latest writes into the bank's catalog."
)
TAG_REPORT = Table("governance", "column_tags_report", "Tags on the bank's columns.")
PRIVILEGE_REPORT = Table(
    "governance", "privileges_report", "Grants in the bank's catalog."
)

STAGES = ("setup", "bronze", "silver", "gold", "governance", "quality", "reports")

DATA_TABLES = {
    "bronze": bronze.TABLES,
    "silver": tuple(entity.table for entity in silver.ENTITIES),
    "gold": gold.TABLES,
    "quality": (checks.DQ_RESULTS,),
}
"""Tables listed in the inventory, keyed by the stage that writes them."""

ALL_TABLES = (
    *chain(*DATA_TABLES.values()),
    *(entity.quarantine for entity in silver.ENTITIES),
    policies.POLICY_BINDINGS,
    tags.TAGS,
    grants.GRANTS,
    AUDIT_REPORT,
    LINEAGE_REPORT,
    TAG_REPORT,
    PRIVILEGE_REPORT,
)

_CLASSIFIED_TABLES = (silver.CUSTOMERS.table, gold.CUSTOMER_360)
_AMOUNT_COLUMNS = ("amount", "total_amount", "total_txn_amount")


@dataclass(frozen=True)
class BatchJob:
    """Seven stages that share data only through stored tables, so a run can start at any stage.

    With `strict`, a constraint violation fails the silver stage instead of quarantining the row.
    `owner` is granted full access in addition to the role grants. `schema_prefix` prefixes the SQL
    schema names. Both it and `fraud_rule` default to the warehouse's stored settings. If
    `catalog_extracts` is false, the catalog-wide tags, grants, audit log and lineage are not read.
    """

    warehouse: Warehouse
    source: Source
    run_time: datetime = RUN_TIME
    catalog: str = CATALOG
    fraud_rule: FraudRule | None = None
    strict: bool = False
    owner: str | None = None
    schema_prefix: str | None = None
    catalog_extracts: bool = True

    def run(
        self,
        selected_stages: Collection[str] = STAGES,
        *,
        resume: bool = False,
        take_over: bool = False
    ) -> Run:
        """Run the selected stages in order, recording each outcome. A failure skips the rest.

        `resume` omits the stages completed by the previous run, provided it used the same
        settings. `take_over` starts the run even if the previous one never ended.
        """
        stages = self._stages()
        folder = self.warehouse.folder
        with Run.start(
            folder, self._settings(), resume=resume, take_over=take_over
        ) as run:
            finished = run.finished_stages()
            pending = [
                name
                for name in stages
                if name in selected_stages and name not in finished
            ]
            for index, name in enumerate(pending):
                log.info("run %d: stage %s", run.number, name)
                try:
                    run.check_not_taken_over()
                    stages[name]()
                except BaseException as error:
                    run.record(name, FAILED, repr(error))
                    for skipped_stage in pending[index + 1 :]:
                        run.record(skipped_stage, SKIPPED)
                    raise
                run.record(name, SUCCEEDED)
        return run

    def _stages(self) -> dict[str, Callable[[], None]]:
        actions = (
            self._set_up,
            self._land_extracts,
            self._load_silver,
            self._build_gold,
            self._apply_governance,
            self._check_quality,
            self._write_reports,
        )
        return dict(zip(STAGES, actions, strict=True))

    def _set_up(self) -> None:
        self.warehouse.set_up(self.schema_prefix)

    def _land_extracts(self) -> None:
        bronze.ingest(self.warehouse, self.source)

    def _load_silver(self) -> None:
        raw = {
            entity: self.warehouse.read(entity.raw_table) for entity in silver.ENTITIES
        }
        if self.strict:
            gate.strict_load(
                self.warehouse, raw, self.run_time, self.fraud_rule
            ).raise_if_blocked()
        else:
            silver.load(self.warehouse, raw, self.run_time, self.fraud_rule)

    def _build_gold(self) -> None:
        self.warehouse.replace_all(gold.build_all(*silver.stored(self.warehouse)))

    def _apply_governance(self) -> None:
        spark = self.warehouse.spark
        pii_columns = tags.find_pii_columns_by_name(
            spark, self.catalog, _CLASSIFIED_TABLES
        )
        columns = (
            self._extract("catalog_columns")
            .select(pii_columns.columns)
            .union(pii_columns)
        )
        tag_policy = tags.policy_tags(columns, self.catalog)
        merged_tags = tags.merge_tags(self._extract("catalog_tags"), tag_policy)
        grant_policy = grants.policy_grants(spark, self.catalog, self.owner)
        merged_grants = grants.merge(
            self._extract("catalog_grants"), grant_policy, self.catalog
        )
        policies.bind_policies(self.warehouse, serving.GOLD_POLICIES)
        self.warehouse.replace_all(
            {
                tags.TAGS: merged_tags.drop("outcome"),
                grants.GRANTS: merged_grants.drop("outcome"),
            }
        )

    def _check_quality(self) -> None:
        results = checks.run_checks(*silver.stored(self.warehouse), self.run_time)
        self.warehouse.replace(checks.DQ_RESULTS, results)

    def _write_reports(self) -> None:
        reports = {
            AUDIT_REPORT: (activity.recent_events, self._extract("audit_log")),
            LINEAGE_REPORT: (
                dependencies.recent_writes,
                self._extract("table_lineage"),
            ),
            TAG_REPORT: (tags.column_report, self.warehouse.read(tags.TAGS)),
            PRIVILEGE_REPORT: (grants.report, self.warehouse.read(grants.GRANTS)),
        }
        self.warehouse.replace_all(
            {
                table: build_report(df, self.catalog)
                for table, (build_report, df) in reports.items()
            }
        )

    def _extract(self, name: str) -> DataFrame:
        if not self.catalog_extracts:
            return literal_table(self.warehouse.spark, [], SCHEMAS[name])
        return read_extract(self.warehouse.spark, self.source, name)

    def _settings(self) -> dict[str, str]:
        settings = vars(self) | {"run_time": self.run_time.astimezone(UTC)}
        return {
            name: str(value) for name, value in settings.items() if name != "warehouse"
        }


def ensure_built(warehouse: Warehouse, source: Source, run_time: datetime) -> bool:
    """Run the batch job if any of its tables is missing, and return whether it ran."""
    is_incomplete = not all(map(warehouse.exists, ALL_TABLES))
    if is_incomplete:
        BatchJob(warehouse, source, run_time).run()
    return is_incomplete


def summary_metrics(warehouse: Warehouse, value_column: str) -> DataFrame:
    """Return silver and gold totals and quality check metrics per `table_name` and `measure`."""

    def build_aggregates(columns: Collection[str]) -> dict[str, Column]:
        aggregates = {"row_count": count("*")}
        aggregates |= {
            "amount_total": F.sum(name) for name in _AMOUNT_COLUMNS if name in columns
        }
        for flag_column in {"is_flagged", "flagged_txn_count"}.intersection(columns):
            aggregates["flagged_count"] = zeroifnull(
                F.sum(col(flag_column).cast("bigint"))
            )
        return aggregates

    def compute_metrics(table: Table) -> DataFrame:
        df = warehouse.read(table)
        if table == checks.DQ_RESULTS:
            return df.select("check_name", col("metric_value").cast(GRAND_TOTAL_TYPE))
        metrics = (
            expr.cast(GRAND_TOTAL_TYPE).alias(name)
            for name, expr in build_aggregates(df.columns).items()
        )
        return df.agg(*metrics).unpivot([], None, "measure", value_column)

    tables = chain(*(DATA_TABLES[stage] for stage in ("silver", "gold", "quality")))
    return union_with_labels(
        "table_name",
        {t.name: compute_metrics(t).toDF("measure", value_column) for t in tables},
    )


def table_inventory(warehouse: Warehouse, run: Run) -> DataFrame:
    """List each stored data table with its row count, total amount and the run that built it."""
    run_by_stage = run.finished_stages()

    def summarize_table(stage: str, table: Table) -> DataFrame:
        df = warehouse.read(table)
        amount_column = next(
            (name for name in _AMOUNT_COLUMNS if name in df.columns), None
        )
        return df.agg(
            lit(table.layer).alias("layer"),
            lit(table.name).alias("table_name"),
            count("*").alias("row_count"),
            (F.sum(amount_column) if amount_column else lit(None))
            .cast(GRAND_TOTAL_TYPE)
            .alias("amount_total"),
            lit(run_by_stage[stage]).alias("finished_in_run"),
        )

    return union_all(
        summarize_table(stage, table)
        for stage, tables in DATA_TABLES.items()
        for table in tables
    )
