"""Corpus reader and column expressions shared by all operators."""

from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, regexp_count

WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD = r"[^\x20\x09-\x0D]+"

GREATEST_ID = 2**63 - 1


def read_table(
    spark: SparkSession, corpus_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the Parquet file or folder `<name>.parquet` of a corpus."""
    return spark.read.parquet(f"{corpus_dir.rstrip('/')}/{name}.parquet")


def text_of(column: str = "text") -> Column:
    """Cast `column` to string, mapping null to an empty string and invalid UTF-8 to U+FFFD."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, cast to the types that executor-side code expects."""
    return docs.select(
        col("doc_id").cast("bigint").alias("doc_id"), text_of().alias("text")
    )


def dedup_sort_key() -> Column:
    """Return the key that decides which document keeps duplicate content: `doc_id`, nulls last."""
    return coalesce(col("doc_id").cast("bigint"), lit(GREATEST_ID))


def word_count() -> Column:
    """Count the words in `text`."""
    return regexp_count(text_of(), lit(WORD)).cast("bigint")


def unique_column_name(df: DataFrame, prefix: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing = {name.lower() for name in df.columns}
    return next(
        name for suffix in count() if (name := f"_{prefix}_{suffix}") not in existing
    )
