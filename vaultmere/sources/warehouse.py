"""Manage the output tables, their SQL views and the settings they were built with.

Each table write is atomic, so a failed job never exposes a partial write; see `table_files`.
Upserts into time-partitioned tables rewrite the affected partitions (copy-on-write), so reads need
no join. Unpartitioned tables are much smaller, and upserts write only changed rows (merge-on-read).
"""

from collections.abc import Callable, Collection, Mapping, Sequence
from datetime import date, timedelta
from functools import partial
from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, expr, lit, struct

from vaultmere.functions.utc import utc_date
from vaultmere.operators.joins import matching, without, without_few
from vaultmere.session import run_concurrently
from vaultmere.settings import CATALOG
from vaultmere.sources.catalog import LAYERS, Catalog
from vaultmere.sources.files import Folder
from vaultmere.sources.scratch import materialize_if_needed, scratch_location
from vaultmere.sources.table_files import (
    DELETED,
    Commit,
    Table,
    TableFiles,
    list_tables,
)

ERASED_IDS = Table(
    "governance",
    "erased_ids",
    "The ids of erased customers and of their accounts, which no table takes in again.",
    key=("customer_id", "account_id"),
)
ERASURE_LOG = Table(
    "governance",
    "erasure_log",
    "Which customers were erased and how much went with them. No personal data.",
    key=("customer_id", "purged_at"),
)

_PREFIX_SETTING = "schema_prefix"
_ROW_KEY = "_row_key"


class Warehouse:
    """A collection of tables under one root directory.

    Each write to a table in one of the `LAYERS` refreshes its SQL view. Without a root, tables are
    temporary, lasting at most until the application exits, and get views only after `set_up`.

    Appends and upserts support schema evolution: columns may be added or omitted, and missing ones
    are null. A partition or unpartitioned table is compacted once it exceeds `max_folders`.
    """

    def __init__(
        self, spark: SparkSession, root: str | None = None, max_folders: int = 32
    ):
        self.spark = spark
        self.folder = Folder(spark, str(root or scratch_location(spark)))
        self._is_lasting = root is not None
        self._max_folders = max_folders

    @property
    def catalog(self) -> Catalog:
        """The SQL catalog. The default prefix hashes the location, so warehouses do not collide."""
        default_prefix = (
            f"{CATALOG}_{sha256(self.folder.location.encode()).hexdigest()[:8]}"
        )
        return Catalog(self.spark, self.setting(_PREFIX_SETTING) or default_prefix)

    def set_up(self, schema_prefix: str | None = None) -> None:
        """Create any missing layer schemas and persist their prefix for later jobs."""
        self.remember(_PREFIX_SETTING, schema_prefix or self.catalog.prefix)
        for layer, comment in LAYERS.items():
            self.catalog.create_schema(layer, comment, self.folder.path(layer))

    def publish(self, table: Table) -> None:
        """Publish the table's current snapshot as a SQL view with the table's comment."""
        catalog = self.catalog
        catalog.create_schema(
            table.layer, LAYERS[table.layer], self.folder.path(table.layer)
        )
        catalog.create_view(
            table.layer, table.name, table.comment, self._files(table).as_sql()
        )

    def sql_name(self, table: Table) -> str:
        """Return the table's qualified SQL name."""
        return self.catalog.name_of(table.layer, table.name)

    def setting(self, name: str) -> str | None:
        """Return the latest non-empty value of a setting, or None if there is none."""
        values = map(self.folder.read, reversed(self.folder.glob(f"settings/{name}/*")))
        return next(filter(None, values), None)

    def remember(self, name: str, value: str) -> None:
        """Persist a short string setting for later jobs on this warehouse."""
        if value != self.setting(name):
            version = len(self.folder.glob(f"settings/{name}/*")) + 1
            self.folder.create(f"settings/{name}/{version:010d}", value)

    def tables(self) -> list[Table]:
        """List all stored tables."""
        return list_tables(self.folder)

    def exists(self, table: Table) -> bool:
        """Return whether the table has at least one completed commit."""
        return bool(self._files(table).commits())

    def version(self, table: Table) -> str:
        """Return the table's latest commit number, which changes with every write."""
        return self._files(table).current()[-1].number

    def periods(self, table: Table) -> list[date]:
        """Return the sorted partition start dates of a time-partitioned table."""
        files = self._files(table)
        return sorted(files.folders(files.current()))

    def read(
        self,
        table: Table,
        *,
        periods: Collection[date] | None = None,
        days: Collection[date] | None = None,
        with_deleted: bool = False,
    ) -> DataFrame:
        """Read the table's current snapshot. Later writes do not affect the returned DataFrame.

        `periods` selects partitions by start date, and `days` filters rows to the given UTC
        dates. `with_deleted` includes tombstone rows, along with the `DELETED` column that
        flags them.
        """
        files = self._files(table)
        if days is None:
            df = files.read(files.current(), periods)
        else:
            df = files.read(files.current(), {table.period_of(day) for day in days})
            df = df.filter(_date_range_predicate(table.time_column, days))
        return df if with_deleted else _drop_soft_deleted(df)

    def replace(self, table: Table, rows: DataFrame) -> DataFrame:
        """Overwrite the table with `rows` and return the stored copy."""
        return _drop_soft_deleted(
            self._files(table).read([self._write(table, rows, "replace")])
        )

    def replace_all(
        self, dfs_by_table: Mapping[Table, DataFrame]
    ) -> dict[Table, DataFrame]:
        """Overwrite several tables concurrently and return the stored copies."""
        writes = (
            partial(self.replace, table, df) for table, df in dfs_by_table.items()
        )
        return dict(zip(dfs_by_table, run_concurrently(self.spark, writes)))

    def replace_both(
        self, table: Table, other: Table, rows: DataFrame
    ) -> dict[Table, DataFrame]:
        """In one pass, overwrite a partitioned `table`, and `other` with the `SET_ASIDE` rows."""
        files = self._files(table)
        commit = self._write(table, rows, "replace")
        with files.set_aside(commit, rows.schema) as side_output_df:
            other_df = self.replace(other, side_output_df)
        return {table: _drop_soft_deleted(files.read([commit])), other: other_df}

    def replace_periods(
        self, table: Table, rows: DataFrame, periods: Collection[date]
    ) -> None:
        """Overwrite the partitions in `periods`. All `rows` must belong to those partitions."""
        self._write(table, rows, "rewrite", None, periods)

    def ensure(self, builders: Mapping[Table, Callable[[], DataFrame]]) -> None:
        """Build and write any of the given tables that do not exist yet."""
        self.replace_all(
            {t: build() for t, build in builders.items() if not self.exists(t)}
        )

    def append(
        self, table: Table, rows: DataFrame, label: str | None = None
    ) -> DataFrame:
        """Append rows and return their stored copy. `label` is an optional idempotency key."""
        files = self._files(table)
        existing = [
            commit for commit in files.commits() if label and commit.label == label
        ]
        appended_df = files.read(
            existing or [self._write(table, rows, "append", label)]
        )
        self.compact(table, self._max_folders)
        return _drop_soft_deleted(appended_df)

    def append_missing(
        self, table: Table, rows: DataFrame, on: Sequence[str] = ()
    ) -> None:
        """Append rows that are not already stored, matching on `on` (default: the table key).

        The first join key should be an increasing ID. The lookup scans only the dates of the
        incoming rows, and uses Parquet statistics to skip files outside their ID range.
        """
        if self.exists(table):
            rows = materialize_if_needed(rows)
            on = on or table.key
            days = collect_dates(rows, table.time_column) if table.time_column else None
            ids = col(on[0])
            in_range = (
                ids.between(*rows.agg(F.min(ids), F.max(ids)).first()) | ids.isNull()
            )
            candidates_df = self.read(table, days=days).filter(in_range)
            # Unlike an anti join against the whole table, this lets a small batch be broadcast.
            existing_df = _filter_by_key_null_safe(
                matching, candidates_df.select(*on), rows, on
            ).distinct()
            rows = materialize_if_needed(
                _filter_by_key_null_safe(without, rows, existing_df, on)
            )
            if rows.isEmpty():
                return
        self.append(table, rows)

    def upsert(
        self,
        table: Table,
        rows: DataFrame,
        replacing: DataFrame | None = None,
        periods: Collection[date] | None = None,
        kept: DataFrame | None = None,
    ) -> None:
        """Upsert `rows`, replacing all stored rows with the same keys (null-safe comparison).

        Keys that are in `replacing` but not in `rows` are deleted. Pass all affected partitions as
        `periods` to skip scanning for them. Also pass the stored rows to retain in those
        partitions as `kept` to skip the key comparison.
        """
        if not table.key:
            raise ValueError(f"{table.full_name} has no key to upsert on")
        if not self.exists(table):
            self._write(table, rows, "replace")
            return
        if DELETED not in rows.columns:
            rows = rows.withColumn(DELETED, lit(False))
        if replacing is not None:
            joined_df = rows.join(
                replacing.select(*table.key).distinct(), [*table.key], "full"
            )
            rows = joined_df.fillna({DELETED: True}).select(*rows.columns)
        if kept is None:
            rows = materialize_if_needed(rows)
        if table.time_column:
            self._rewrite(
                table, rows, periods or self._periods_touched(table, rows), kept
            )
        elif not rows.isEmpty():
            self._write(table, rows, "upsert")
            self.compact(table, self._max_folders)

    def compact(self, table: Table, max_folders: int = 1) -> None:
        """Compact each partition, or an unpartitioned table, with over `max_folders` folders."""
        files = self._files(table)
        folders = files.folders(files.current())
        fragmented = [
            period for period in folders if len(folders[period]) > max_folders
        ]
        if fragmented and table.time_column:
            self.replace_periods(
                table, self.read(table, periods=fragmented), fragmented
            )
        elif fragmented:
            self._write(table, self.read(table, with_deleted=True), "replace")

    def without_erased(self, rows: DataFrame) -> DataFrame:
        """Filter out rows with an erased `customer_id` or `account_id`, if those columns exist."""
        id_columns = [column for column in ERASED_IDS.key if column in rows.columns]
        for column in id_columns if id_columns and self.exists(ERASED_IDS) else ():
            rows = without(rows, self.read(ERASED_IDS), column)
        return rows

    def superseded(self, table: Table) -> list[str]:
        """Return the directories no longer in the table: overwritten data and aborted writes."""
        return [
            self.folder.path(rel_path) for rel_path in self._files(table).superseded()
        ]

    def remove_own_superseded(self, table: Table) -> None:
        """Delete only the superseded directories that the current run created."""
        self._files(table).remove_own_superseded()

    def _files(self, table: Table) -> TableFiles:
        return TableFiles(self.spark, self.folder, table)

    def _periods_touched(self, table: Table, changes_df: DataFrame) -> list[date]:
        times_df = changes_df.select(table.time_column)
        if table.time_column not in table.key:
            existing_df = self.read(table).select(*table.key, table.time_column)
            times_df = times_df.union(
                _filter_by_key_null_safe(
                    matching, existing_df, changes_df, table.key
                ).select(times_df.columns)
            )
        # Safe to collect: at most one row per calendar month or day.
        period_rows = (
            times_df.dropna().select(table.period_of_rows()).distinct().collect()
        )
        return [period for (period,) in period_rows]

    def _rewrite(
        self,
        table: Table,
        changes_df: DataFrame,
        periods: Collection[date],
        kept: DataFrame | None,
    ) -> None:
        if periods:
            if kept is None:
                kept = _filter_by_key_null_safe(
                    without_few,
                    self.read(table, periods=periods),
                    changes_df,
                    table.key,
                )
            merged_df = kept.unionByName(
                _drop_soft_deleted(changes_df), allowMissingColumns=True
            )
            self.replace_periods(table, merged_df, periods)

    def _write(
        self,
        table: Table,
        rows: DataFrame,
        kind: str,
        label: str | None = None,
        periods: Collection[date] = (),
    ) -> Commit:
        if table not in (ERASED_IDS, ERASURE_LOG):
            rows = self.without_erased(rows)
        commit = self._files(table).write(rows, kind, label, periods)
        if table.layer in LAYERS and (
            self._is_lasting or self.setting(_PREFIX_SETTING)
        ):
            self.publish(table)
        return commit


def collect_dates(
    rows: DataFrame, time_column: str, margin: timedelta = timedelta(0)
) -> list[date]:
    """Collect the distinct UTC dates of `time_column`, plus or minus a `margin` of up to a day."""
    timestamp = col(time_column)
    days = array(
        *(utc_date(ts) for ts in (timestamp - margin, timestamp, timestamp + margin))
    )
    # Safe to collect: at most one row per calendar day.
    return [day for (day,) in rows.select(explode(days)).dropna().distinct().collect()]


def _date_range_predicate(time_column: str, days: Collection[date]) -> Column:
    """Build a timestamp range predicate for `days`, so Parquet can skip files within a month."""
    ordinals = sorted(day.toordinal() for day in set(days))
    start_dates = [date.fromordinal(n) for n in ordinals if n - 1 not in ordinals]
    end_dates = [date.fromordinal(n) for n in ordinals if n + 1 not in ordinals]
    ranges = (
        f"{time_column} BETWEEN TIMESTAMP '{start} 00:00:00Z' "
        f"AND TIMESTAMP '{end} 23:59:59.999999Z'"
        for start, end in zip(start_dates, end_dates)
    )
    return expr(" OR ".join(ranges) or "false")


def _drop_soft_deleted(rows: DataFrame) -> DataFrame:
    return rows.filter(f"NOT {DELETED}").drop(DELETED)


def _filter_by_key_null_safe(
    join_fn: Callable[..., DataFrame],
    rows: DataFrame,
    other_df: DataFrame,
    on: Sequence[str],
) -> DataFrame:
    """Apply a semi join (`matching`) or anti join (`without`) with null-safe key equality."""
    join_key = struct(*on).alias(_ROW_KEY)
    return join_fn(
        rows.select("*", join_key), other_df.select(join_key), _ROW_KEY
    ).drop(_ROW_KEY)
