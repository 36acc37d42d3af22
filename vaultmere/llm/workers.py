"""Helpers for running this package's NumPy code on Spark executors."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf, col, explode_outer

from vaultmere.llm.corpus import text_of, unique_column_name
from vaultmere.llm.texts import TextBatch
from vaultmere.sources.scratch import shared_folder

_PACKAGE_DIR = Path(__file__).resolve().parents[1]


def ship_package(spark: SparkSession) -> None:
    """Distribute this package like `--py-files`, so executors do not need it installed."""
    # If the package was imported from an archive, it was already distributed at job submission.
    if _PACKAGE_DIR.is_dir():
        _ship_once(spark.sparkContext)


@cache
def _ship_once(context: SparkContext) -> None:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in sorted(_PACKAGE_DIR.rglob("*.py")):
            archive.writestr(
                source.relative_to(_PACKAGE_DIR.parent).as_posix(), source.read_bytes()
            )
    folder = shared_folder(SparkSession.active())
    zip_name = f"vaultmere-{uuid4().hex}.zip"
    folder.create(zip_name, buffer.getvalue())
    folder.remove_at_exit(zip_name)
    context.addPyFile(folder.path(zip_name))


def map_batches(
    df: DataFrame,
    transform: Callable[[Iterator[pa.RecordBatch]], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Ship this package to the executors and apply `transform` with `mapInArrow`."""
    ship_package(df.sparkSession)
    return df.mapInArrow(transform, schema)


def apply_text_udf(
    docs: DataFrame, func: Callable[[TextBatch], pa.Array], return_type: str
) -> Column:
    """Apply `func` to the `text` column as an Arrow UDF, in cache-sized chunks of rows."""

    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(chunk) for _, chunk in TextBatch.of(texts).chunks()]
        )

    ship_package(docs.sparkSession)
    return arrow_udf(process_batch, return_type)(text_of())


def with_struct_fields(docs: DataFrame, struct: Column) -> DataFrame:
    """Add a struct's fields as columns, evaluating it once even if they are later filtered on."""
    temp_col = unique_column_name(docs, "fields")
    # The optimizer inlines projected expressions into downstream filters, but not generators.
    with_struct = docs.withColumn(temp_col, explode_outer(array(struct)))
    fields = with_struct.schema[temp_col].dataType.names
    return with_struct.withColumns(
        {field: col(temp_col)[field] for field in fields}
    ).drop(temp_col)
