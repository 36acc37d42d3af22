"""Storage layout of a single table: plain Parquet with atomic commits.

Each write goes to a new directory, `<root>/<layer>/<table>/commit=<number>-<kind>[-<label>]`, and
becomes visible once Spark writes `_SUCCESS`. The current snapshot is the latest `replace` commit
plus all later commits: an `append` adds rows, a `rewrite` overwrites its month or day partitions,
and an `upsert` supersedes earlier rows with the same keys.
"""

import json
from collections import defaultdict
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from datetime import date
from itertools import chain
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import StructType

from vaultmere.functions.utc import utc_date, utc_month_date
from vaultmere.session import recommended
from vaultmere.sources.catalog import identifier
from vaultmere.sources.files import Folder

DELETED = "_deleted"
"""Tombstone flag: an upserted row with this column set to true deletes its key."""

SET_ASIDE = "_set_aside"
"""Holds another table's row in rows with a null timestamp, which are excluded from this table."""

_COMMIT = "commit"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_SCHEMA_FILE, _TABLE_FILE = "_SCHEMA", "_TABLE"

_WRITE_OPTIONS = {"parquet": {"compression": "zstd"}}
_WRITE_CONF_KEYS = (
    "spark.sql.parquet.outputTimestampType",
    "spark.sql.maxConcurrentOutputFileWriters",
)

# Commit directories created by the current run. Only these are ever deleted.
_made_in_this_run: set[str] = set()


@dataclass(frozen=True)
class Table:
    """An output table. Upserts match on `key`; `time_column` partitions it by UTC `period`.

    `internal` lists the metadata columns used by merges, which are hidden from SQL users.
    """

    layer: str
    name: str
    comment: str
    key: tuple[str, ...] = ()
    time_column: str | None = None
    period: Literal["month", "day"] = "month"
    internal: tuple[str, ...] = ()
    file_format: str = "parquet"

    @property
    def full_name(self) -> str:
        """The qualified name, `layer.table`."""
        return f"{self.layer}.{self.name}"

    @property
    def partition_column(self) -> str:
        """The name of the partition column."""
        return f"utc_{self.period}"

    def period_of_rows(self) -> Column:
        """Return each row's partition value: the start date of its period."""
        return (utc_month_date if self.period == "month" else utc_date)(
            self.time_column
        )

    def period_of(self, day: date) -> date:
        """Return the start date of the period that contains `day`."""
        return day.replace(day=1) if self.period == "month" else day


class Commit(NamedTuple):
    """A single write to a table."""

    folder: str
    number: str
    kind: str
    label: str | None = None

    @classmethod
    def around(cls, name: str) -> "Commit":
        """Parse the enclosing commit from the relative path of a table file or directory."""
        folder = "/".join(name.split("/")[:3])
        return cls(folder, *folder.partition("=")[2].split("-", 2))


def list_tables(root: Folder) -> list[Table]:
    """Return the latest definition of each table that has at least one completed commit."""
    commits = map(Commit.around, root.glob(f"*/*/{_COMMIT}=*/_SUCCESS"))
    latest = {commit.folder.rpartition("/")[0]: commit.folder for commit in commits}
    definitions = (
        json.loads(root.read(f"{folder}/{_TABLE_FILE}")) for folder in latest.values()
    )
    return [
        Table(**fields | {name: tuple(fields[name]) for name in ("key", "internal")})
        for fields in definitions
    ]


@dataclass(frozen=True)
class TableFiles:
    """Reads and writes a table's commit directories. Concurrent writers are not supported."""

    spark: SparkSession
    root: Folder
    table: Table

    def commits(self, marker: str = "_SUCCESS") -> list[Commit]:
        """Return the commits that contain `marker` (by default, completed ones), oldest first."""
        return [Commit.around(path) for path in self._glob(marker)]

    def current(self) -> list[Commit]:
        """Return the commits in the current snapshot, from the latest `replace` onward."""
        commits = self.commits()
        if not commits:
            raise FileNotFoundError(
                f"{self.table.full_name} is not stored in {self.root.location}"
            )
        replace_indices = [
            i for i, commit in enumerate(commits) if commit.kind == "replace"
        ]
        return commits[max(replace_indices, default=0) :]

    def folders(self, commits: Sequence[Commit]) -> dict[date | None, list[str]]:
        """Return the commits' active data directories by partition (None if unpartitioned)."""
        if not self.table.time_column:
            return {None: [commit.folder for commit in commits]}
        by_period = defaultdict(list)
        selected = set(commits)
        for path in self._partitions():
            if (commit := Commit.around(path)) in selected and not path.endswith(
                _NULL_PARTITION
            ):
                period = date.fromisoformat(path.rpartition("=")[2])
                if commit.kind == "rewrite":
                    by_period[period].clear()
                by_period[period].append(path)
        return by_period

    def read(
        self, commits: Sequence[Commit], periods: Collection[date] | None = None
    ) -> DataFrame:
        """Read and merge the commits, including `DELETED`, optionally pruned to `periods`."""
        fields = [field for field in self._schema(commits[-1]) if field.name != DELETED]
        schema = StructType([*fields]).add(DELETED, "boolean").add(_COMMIT, "string")
        reader = self.spark.read.format(self.table.file_format)
        reader = reader.schema(schema.add(self.table.partition_column, "date"))
        reader = reader.option("basePath", self.root.path(self._path))

        selected = (
            f
            for p, f in self.folders(commits).items()
            if periods is None or p in periods
        )
        df = reader.load(self._fewest_paths({*chain(*selected)}))
        upsert_paths = [
            self.root.path(c.folder) for c in commits[1:] if c.kind == "upsert"
        ]
        if upsert_paths:
            upserts_df = reader.load(upsert_paths).alias("later")
            df = df.alias("own").join(upserts_df, expr(self._is_hidden()), "left_anti")
        data_columns = f"* EXCEPT ({DELETED}, {_COMMIT}, {self.table.partition_column})"
        return df.selectExpr(data_columns, f"{DELETED} IS TRUE AS {DELETED}")

    def as_sql(self) -> str:
        """Build a SELECT statement for the current snapshot, excluding internal columns."""
        commits = self.current()
        excluded = (DELETED, *self.table.internal)
        schema = StructType(
            [f for f in self._schema(commits[-1]) if f.name not in excluded]
        )
        periods = defaultdict(list)
        for period, folders in self.folders(commits).items():
            for folder in folders:
                periods[Commit.around(folder)].append(period)
        selects = {
            c: self._select(c, schema, periods[c])
            for c in periods
            if self._has_files(c)
        }
        if not selects:
            return f"SELECT * FROM inline(CAST(NULL AS array<{schema.simpleString()}>))"
        source = f"({' UNION ALL '.join(selects.values())}) AS own"
        if upserts := [
            selects[commit] for commit in commits[1:] if commit.kind == "upsert"
        ]:
            source += f" ANTI JOIN ({' UNION ALL '.join(upserts)}) AS later ON {self._is_hidden()}"
        return f"SELECT * EXCEPT ({DELETED}, {_COMMIT}) FROM {source} WHERE {DELETED} IS NOT TRUE"

    def write(
        self,
        rows: DataFrame,
        kind: str,
        label: str | None = None,
        periods: Collection[date] = (),
    ) -> Commit:
        """Write a new commit. A rewrite must list its `periods`, as it may leave some empty."""
        table = self.table
        started_commits = self.commits(marker=_SCHEMA_FILE)
        number = int(started_commits[-1].number) + 1 if started_commits else 1
        folder = f"{self._path}/{_COMMIT}={number:010d}-{kind}" + (
            f"-{label}" if label else ""
        )
        previous_commits = [] if kind == "replace" else self.commits()[-1:]
        schemas = (*map(self._schema, previous_commits), rows.schema)
        fields = {field.name: field for schema in schemas for field in schema}
        fields.pop(SET_ASIDE, None)
        missing = (field for name, field in fields.items() if name not in rows.columns)
        rows = rows.withColumns(
            {field.name: lit(None).cast(field.dataType) for field in missing}
        )

        # Store the schema, since an empty partitioned write leaves no data file to infer it from.
        self.root.create(
            f"{folder}/{_SCHEMA_FILE}", StructType([*fields.values()]).json()
        )
        _made_in_this_run.add(self.root.path(folder))
        self.root.create(f"{folder}/{_TABLE_FILE}", json.dumps(asdict(table)))
        for period in periods:
            self.root.create(f"{folder}/{table.partition_column}={period}/_REWRITTEN")
        partition_col = table.time_column and table.partition_column
        if partition_col:
            rows = rows.withColumn(partition_col, table.period_of_rows())
            rows = (
                rows.hint("rebalance", partition_col) if table.period == "day" else rows
            )
        writer = (
            rows.write.format(table.file_format)
            .mode("append")
            .options(**_WRITE_OPTIONS.get(table.file_format, {}))
            .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
        )
        with recommended(rows.sparkSession, *_WRITE_CONF_KEYS):
            writer.save(self.root.path(folder), partitionBy=partition_col)
        return Commit.around(folder)

    @contextmanager
    def set_aside(
        self, commit: Commit, write_schema: StructType
    ) -> Iterator[DataFrame]:
        """Yield the `SET_ASIDE` rows of a commit from this run, and delete them after the block."""
        folder = f"{commit.folder}/{self.table.partition_column}={_NULL_PARTITION}"
        paths = [self.root.path(folder)] if self.root.exists(folder) else []
        reader = self.spark.read.format(self.table.file_format).schema(write_schema)
        yield reader.load(paths).select(f"{SET_ASIDE}.*")
        if self.root.path(commit.folder) in _made_in_this_run:
            self.root.remove(folder)

    def superseded(self) -> list[str]:
        """Return the directories no longer in the table: overwritten data and aborted writes."""
        current = self.current()
        in_use = {
            folder for folders in self.folders(current).values() for folder in folders
        }
        started = self.commits(marker=_SCHEMA_FILE)
        partitions = self._partitions()
        return [
            *(
                c.folder
                for c in started
                if c not in current and c.number < current[-1].number
            ),
            *(
                path
                for path in partitions
                if Commit.around(path) in current and path not in in_use
            ),
        ]

    def remove_own_superseded(self) -> None:
        """Delete only the superseded directories that the current run created."""
        for path in self.superseded():
            if self.root.path(Commit.around(path).folder) in _made_in_this_run:
                self.root.remove(path)

    @property
    def _path(self) -> str:
        return f"{self.table.layer}/{self.table.name}"

    def _glob(self, pattern: str) -> list[str]:
        return self.root.glob(f"{self._path}/{_COMMIT}=*/{pattern}")

    def _partitions(self) -> list[str]:
        return (
            self._glob(f"{self.table.partition_column}=*")
            if self.table.time_column
            else []
        )

    def _fewest_paths(self, folders: set[str]) -> list[str]:
        """Collapse each fully read commit to one path, as Spark runs a job to list many paths."""
        pruned = {
            Commit.around(path) for path in self._partitions() if path not in folders
        }
        folder_commits = zip(folders, map(Commit.around, folders))
        return sorted(
            {self.root.path(f if c in pruned else c.folder) for f, c in folder_commits}
        )

    def _schema(self, commit: Commit) -> StructType:
        return StructType.fromJson(
            json.loads(self.root.read(f"{commit.folder}/{_SCHEMA_FILE}"))
        )

    def _has_files(self, commit: Commit) -> bool:
        return commit.kind != "rewrite" or self.root.has_match(
            f"{commit.folder}/*/part-*"
        )

    def _is_hidden(self) -> str:
        keys_match = (
            f"own.{name} <=> later.{name}" for name in map(identifier, self.table.key)
        )
        return " AND ".join([*keys_match, f"later.{_COMMIT} > own.{_COMMIT}"])

    def _select(
        self, commit: Commit, schema: StructType, periods: Sequence[date | None]
    ) -> str:
        stored_columns = self._schema(commit).names
        columns = [
            f"CAST({identifier(field.name) if field.name in stored_columns else 'NULL'} "
            f"AS {field.dataType.simpleString()}) AS {identifier(field.name)}"
            for field in StructType([*schema]).add(DELETED, "boolean")
        ]
        source = f"{self.table.file_format}.{identifier(self.root.path(commit.folder))}"
        select = f"SELECT {', '.join(columns)}, {int(commit.number)} AS {_COMMIT} FROM {source}"
        if not self.table.time_column:
            return select
        partition_values = ", ".join(f"DATE '{period}'" for period in periods)
        return f"{select} WHERE {self.table.partition_column} IN ({partition_values})"
