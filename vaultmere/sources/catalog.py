"""Register warehouse tables as views in the Spark catalog for SQL access."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

LAYERS = {
    "bronze": "Source extracts exactly as they arrived.",
    "silver": "Typed rows that meet the constraints. Holds personal data in the clear.",
    "gold": "Rollups and alerts for analysts and investigators.",
    "governance": "Access policies, tags, grants, quality results and audit reports.",
}


@dataclass(frozen=True)
class Catalog:
    """Manages views in schemas named `<prefix>_<schema>`. Replacing a view never deletes data."""

    spark: SparkSession
    prefix: str

    def create_schema(self, schema: str, comment: str, location: str) -> None:
        """Create a schema if it does not exist."""
        self.spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {self._schema(schema)} COMMENT {_sql_string_literal(comment)} "
            f"LOCATION {_sql_string_literal(location)}"
        )

    def create_view(self, schema: str, view: str, comment: str, query: str) -> None:
        """Atomically create or replace a view from a SELECT statement."""
        name = self.name_of(schema, view)
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {name} COMMENT {_sql_string_literal(comment)} AS {query}"
        )

    def drop_view(self, schema: str, view: str) -> None:
        """Drop a view if it exists."""
        self.spark.sql(f"DROP VIEW IF EXISTS {self.name_of(schema, view)}")

    def name_of(self, schema: str, view: str) -> str:
        """Return the quoted, schema-qualified view name."""
        return f"{self._schema(schema)}.{identifier(view)}"

    def _schema(self, schema: str) -> str:
        return identifier(f"{self.prefix}_{schema}")


def identifier(name: str) -> str:
    """Quote and escape a name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def _sql_string_literal(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
