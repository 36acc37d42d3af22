"""Jobs that run each operator on a full corpus with its production settings.

A corpus is a directory with the Parquet tables `documents` and, for web pages, `pages`. The jobs
output digests instead of full text so that two runs can be compared cheaply.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    octet_length,
    sha2,
    size,
    transform,
)

from vaultmere.llm import mixing
from vaultmere.llm.corpus import read_table, word_count
from vaultmere.llm.fingerprints import with_fingerprints
from vaultmere.llm.html_extraction import extract_main_text, infer_wrappers
from vaultmere.llm.line_dedup import drop_repeated_lines
from vaultmere.llm.minhash import MinHash
from vaultmere.llm.near_dedup import near_duplicate_groups
from vaultmere.llm.packing import pack_pieces
from vaultmere.llm.pii import Tagger, detect_pii
from vaultmere.llm.pii_examples import generate_weak_examples
from vaultmere.llm.repetition import measure_repetition
from vaultmere.llm.substring_dedup import remove_repeated_substrings
from vaultmere.llm.token_matrices import pack_token_matrices, write_token_matrices
from vaultmere.llm.tokenizing import Vocabulary, split_into_pieces
from vaultmere.sources.scratch import scratch_location

SOURCE_WEIGHTS = mixing.cyclic_weights([1, 2, 3])
WORD_VOCABULARY = Vocabulary("word_bpe_49k.json", end_id=0)
BYTE_VOCABULARY = Vocabulary("byte_bpe_50k.tiktoken", end_id=50256)


def substring_dedup(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Remove 50-byte substrings seen in an earlier document and return per-document stats."""
    return remove_repeated_substrings(read_table(spark, corpus_dir)).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        size("removed").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def source_mix(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Resample sources to their target weights and report each document's sampled word count."""
    docs = read_table(spark, corpus_dir)
    sampled = mixing.sample_copy_counts(docs, mixing.plan_mix(docs, SOURCE_WEIGHTS))
    sampled_size = (col("size") * col("n_copies")).alias("taken")
    return sampled.withColumn("size", word_count()).select(
        "doc_id", "size", "source_size", "target", sampled_size
    )


def repetition_verdicts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Compute each document's repetition metrics and whether it passes the filter."""
    return measure_repetition(
        read_table(spark, corpus_dir).select("doc_id", "text")
    ).drop("text")


def token_matrices(
    spark: SparkSession, corpus_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Tokenize and pack all documents, write the binary sequences, and return what was written."""
    sequences = pack_token_matrices(read_table(spark, corpus_dir), BYTE_VOCABULARY)
    return write_token_matrices(
        sequences, output_dir or f"{scratch_location(spark)}/sequences"
    )


def page_texts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Infer each host's template from its pages and extract the main text of every page."""
    pages = read_table(spark, corpus_dir, "pages").select("page_id", "url", "html")
    n_chars = length("text").cast("bigint").alias("n_chars")
    return extract_main_text(pages, infer_wrappers(pages)).select(
        "page_id", "url", "text", n_chars
    )


def packing_plan(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Bin-pack all document pieces into as few training sequences as possible."""
    return plan_packing(read_table(spark, corpus_dir))


def plan_packing(docs: DataFrame) -> DataFrame:
    """Return each piece's placement. A checksum replaces its token ids to avoid shuffling them."""
    pieces = split_into_pieces(docs, WORD_VOCABULARY)
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def line_dedup(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Remove lines seen in an earlier document and return per-document stats."""
    deduplicated = drop_repeated_lines(read_table(spark, corpus_dir), with_counts=True)
    digest = sha2("text", 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_lines", "n_dropped", digest)


def document_fingerprints(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Compute a fingerprint per document for detecting edited copies and excerpts."""
    return with_fingerprints(read_table(spark, corpus_dir)).select(
        "doc_id", "fingerprint"
    )


def personal_data(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Count pattern-matched PII per document and list all spans, including model predictions."""

    def format_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(parts, ",")

    def count_matches(kind: str) -> Column:
        return size(F.filter(pattern_spans, lambda span: span.kind == kind)).cast(
            "bigint"
        )

    docs = read_table(spark, corpus_dir).select("doc_id", "text")
    pattern_spans = F.filter("spans", lambda span: span.by_pattern)
    return detect_pii(
        docs, Tagger.fit_in_shards(spark, generate_weak_examples(docs))
    ).select(
        "doc_id",
        *(
            count_matches(kind).alias(f"n_{kind}")
            for kind in ("email", "ip", "card", "phone")
        ),
        sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def near_duplicates(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Cluster documents at >= 85% Jaccard similarity of 5-word shingles, keeping the first."""
    return near_duplicate_groups(read_table(spark, corpus_dir), MinHash(min_percent=85))
