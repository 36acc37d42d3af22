"""From raw documents to a packing plan for training: filter, deduplicate, mix and pack.

Each stage takes the Spark session, the previous stage's output, and the corpus directory.
All stages except the last preserve the input columns.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from vaultmere.llm import jobs, mixing
from vaultmere.llm.corpus import read_table
from vaultmere.llm.line_dedup import drop_repeated_lines
from vaultmere.llm.near_dedup import drop_near_duplicates
from vaultmere.llm.repetition import drop_repetitive
from vaultmere.session import build_session
from vaultmere.sources.files import Folder
from vaultmere.sources.scratch import scratch_location

_MARK_SUCCESS = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that are too short or too repetitive."""
    return drop_repetitive(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep each line only in the first document containing it. Emptied documents are retained."""
    deduped_df = drop_repeated_lines(docs)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document per near-duplicate cluster (5-word shingle similarity >= 80%)."""
    return drop_near_duplicates(docs)


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target weight. Copies keep the original ID."""
    return mixing.mix_sources(docs, mixing.plan_mix(docs, jobs.SOURCE_WEIGHTS))


def sequence_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each chunk of each document copy a position in a training sequence."""
    return jobs.plan_packing(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("source_mixing", source_mixing),
    ("sequence_packing", sequence_packing),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on a corpus, each reading the previous stage's Parquet output.

    If `output_dir` is set (use a separate one per corpus), stage outputs persist after the
    application exits, under `<stage>/attempt-<number>`. A rerun then resumes after the last
    completed stage.
    """
    output = Folder(spark, output_dir or scratch_location(spark))
    docs = read_table(spark, sf_dir)
    for name, stage in STAGES:
        if not output.has_match(f"{name}/attempt-*/_SUCCESS"):
            attempt_dir = f"{name}/attempt-{len(output.glob(f'{name}/attempt-*')) + 1}"
            writer = stage(spark, docs, sf_dir).write.option(_MARK_SUCCESS, True)
            writer.parquet(output.path(attempt_dir))
        completed_dir = output.glob(f"{name}/attempt-*/_SUCCESS")[0].removesuffix(
            "/_SUCCESS"
        )
        docs = spark.read.parquet(output.path(completed_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line: `spark-submit corpus_pipeline.py CORPUS OUTPUT`."""
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("corpus", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="the folder for the table of each stage")
    args = parser.parse_args()
    run(build_session(), args.corpus, args.output)


if __name__ == "__main__":
    main()
