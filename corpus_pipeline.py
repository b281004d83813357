"""Pipeline from raw documents to training shards: filter, deduplicate, decontaminate, mix and shard.

Each stage takes a session, the previous stage's output and the corpus table directory. All stages preserve
their input columns, and the last adds ``shard`` and ``slot``. See ``framecast.llm`` for how nulls, empty
and long texts, duplicate rows, empty tables and extra columns are handled.
"""

from pyspark.sql import DataFrame, SparkSession

from framecast.llm.decontamination import drop_contaminated
from framecast.llm.jaccard_join import drop_near_duplicates
from framecast.llm.mixing import mix_sources
from framecast.llm.quality_rules import drop_low_quality
from framecast.llm.queries import NUM_SHARDS, SOURCE_WEIGHTS, read_table
from framecast.llm.sharding import assign_shards
from framecast.sources.scratch import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents, including null and empty texts, using thresholds certified on ``labels``."""
    return drop_low_quality(docs, read_table(spark, sf_dir, "labels"))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest-id row of each near-duplicate cluster (Jaccard similarity >= 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from ``benchmark``. Null and empty texts never match."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to match the source weights. Each document appears up to three times and keeps its id."""
    return mix_sources(docs, SOURCE_WEIGHTS)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every row, including duplicates, a shard and a unique slot within it."""
    return assign_shards(docs, NUM_SHARDS)


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("source_mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared scratch directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
