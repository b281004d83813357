"""Queries that run each corpus operator with its standard settings on the full tables in a data directory."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from framecast.llm import pii_candidates, secret_scan, warc
from framecast.llm.corpus import text_or_empty
from framecast.llm.decontamination import flag_contaminated
from framecast.llm.jaccard_join import cluster_near_duplicates
from framecast.llm.mixing import plan_mix
from framecast.llm.pii import detect_pii, fit_span_model
from framecast.llm.quality_classifier import classify_quality
from framecast.llm.quality_rules import apply_quality_rules
from framecast.llm.sharding import assign_shards, row_size
from framecast.llm.spans import summarize_spans
from framecast.llm.token_files import read_token_files, write_token_files
from framecast.operators.concurrency import ensure_min_partitions
from framecast.sources.inputs import input_path
from framecast.sources.scratch import create_scratch_folder

SOURCE_WEIGHTS = (5, 2, 1)
NUM_SHARDS = 16
TOKENIZER_FILE = "byte_bpe_50k.json"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table: ``documents``, ``labels``, ``benchmark`` or ``pages``."""
    return spark.read.parquet(input_path(data_dir, name))


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text metrics and quality rule results, with cutoffs certified per language."""
    results = apply_quality_rules(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    )
    return results.select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
            "base_failed",
            "kept",
        ),
        F.array_join("broken_rules", ",").alias("broken_rules"),
        "false_rejection_bound",
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the spans of secrets and related credential parts in each document."""
    scanned = secret_scan.scan_secrets(read_table(spark, data_dir, "documents"))
    return summarize_spans(scanned, secret_scan.BASE_KINDS)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability that each document is good, using ``source`` as the host and ``lang`` as the path."""
    docs = ensure_min_partitions(read_table(spark, data_dir, "documents"))
    labels = read_table(spark, data_dir, "labels")
    scored = classify_quality(docs, labels, host=F.col("source"), path=F.col("lang"))
    return scored.select(
        "doc_id", "kept", "quality_score", "evidence", "host_prior", "path_prior"
    )


def personal_data_report(docs: DataFrame, examples: DataFrame) -> DataFrame:
    """Report the PII spans in each document, using a model trained on annotated ``examples``."""
    return summarize_spans(
        detect_pii(ensure_min_partitions(docs), fit_span_model(examples)),
        pii_candidates.BASE_KINDS,
    )


def token_file_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents to token files, then read back each document's offset, token count and checksum."""
    path = create_scratch_folder(spark).child("tokens")
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    write_token_files(read_table(spark, data_dir, "documents"), path, tokenizer_file)
    return read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to size-balanced shards and return each one's shard, slot, post-shuffle size and checksum."""
    return assign_shards(read_table(spark, data_dir, "documents"), NUM_SHARDS).select(
        "doc_id",
        row_size().alias("size"),
        F.crc32(text_or_empty().cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard similarity threshold of 0.85 on 4-word shingles."""
    clusters = cluster_near_duplicates(
        ensure_min_partitions(read_table(spark, data_dir, "documents")),
        width=4,
        threshold=0.85,
    )
    return clusters.select("doc_id", "n_shingles", "component_id")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark passages, and report the number and total length of the leaks."""
    docs = ensure_min_partitions(read_table(spark, data_dir, "documents"))
    benchmark = read_table(spark, data_dir, "benchmark")
    zero = F.lit(0).cast("bigint")
    leaked_chars = F.aggregate(
        "leaks", zero, lambda acc, leak: acc + leak["end"] - leak["start"]
    )
    return flag_contaminated(docs, benchmark).select(
        "doc_id",
        "contaminated",
        F.coalesce(F.array_size("leaks"), zero).alias("n_leaks"),
        F.coalesce(leaked_chars, zero).alias("leaked_chars"),
    )


def web_archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, make them seekable, and read back each record's metadata via the index."""
    scratch_dir = create_scratch_folder(spark)
    solid_dir = scratch_dir.child("solid")
    seekable_dir = scratch_dir.child("seekable")
    warc.normalize_archives(
        warc.write_archives(read_table(spark, data_dir, "pages"), solid_dir),
        seekable_dir,
    )
    fields = F.col("fields")
    return warc.fetch_records(
        warc.read_index(spark, seekable_dir), seekable_dir
    ).select(
        fields[warc.PAGE_FIELD.lower()].cast("bigint").alias("page_id"),
        F.col("http_fields")["content-length"].cast("bigint").alias("payload_bytes"),
        F.substring_index(fields["warc-payload-digest"], ":", -1).alias(
            "payload_digest"
        ),
        fields["warc-type"].alias("record_type"),
        fields[warc.ORIGINAL_PAGE_FIELD.lower()].cast("bigint").alias("refers_to"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the mix, cycling source weights through 5, 2 and 1."""
    mix_plan = plan_mix(read_table(spark, data_dir, "documents"), SOURCE_WEIGHTS)
    return mix_plan.select("doc_id", "size", "source_size", "target", "taken", "copies")
