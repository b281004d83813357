"""Mix sources to target weights by upsampling and downsampling whole documents.

A source's sampling rate is its target size divided by its actual size. Each document gets ``floor(rate)``
copies, and pivotal sampling selects which get one more, so that the source's word count closely matches
its target. Everything runs as column expressions.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from framecast.llm.corpus import doc_key, unique_column_name, text_or_empty, words
from framecast.llm.pivotal import sample_units
from framecast.operators.ordering import with_global_row_number
from framecast.sources.scratch import materialize

SourceWeights = Mapping[str | None, float] | Sequence[float]


def _sampling_unit() -> Column:
    return doc_key().withField("source", F.col("source"))


def _with_source_weights(sources: DataFrame, weights: SourceWeights) -> DataFrame:
    values = [
        float(weight)
        for weight in (weights.values() if isinstance(weights, Mapping) else weights)
    ]
    if not values or min(values) < 0:
        raise ValueError("give at least one weight, and none below 0")
    if isinstance(weights, Mapping):
        names = F.array(*[F.array(F.lit(name).cast("string")) for name in weights])
        weight_index = F.array_position(names, F.array("source")) - 1
    else:
        sources = with_global_row_number(
            sources.withColumn("unnamed", F.isnull("source")),
            ["unnamed", "source"],
            "position",
        )
        weight_index = (F.col("position") - 1) % len(values)
    weight = F.coalesce(F.get(F.lit(values), weight_index.cast("int")), F.lit(0.0))
    return sources.select("source", "source_size", "peers", weight.alias("weight"))


def _with_target_sizes(sources: DataFrame, share: float, max_copies: int) -> DataFrame:
    """Allocate the word budget by weight, redistributing the excess until no source exceeds its capacity."""
    capacity = F.col("source_size") * float(max_copies)
    weight = F.col("weight")
    words_per_weight = 0.0
    while True:
        is_capped = (weight > 0) & (capacity <= weight * words_per_weight)
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, capacity).otherwise(0)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        next_words_per_weight = (
            (share * total_words - capped_words) / uncapped_weight
            if uncapped_weight
            else 0
        )
        if next_words_per_weight <= words_per_weight * (1 + 1e-12):
            return sources.withColumn(
                "target", F.least(capacity, weight * words_per_weight)
            )
        words_per_weight = next_words_per_weight


def plan_mix(
    docs: DataFrame,
    weights: SourceWeights,
    *,
    share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0
) -> DataFrame:
    """Compute each row's word count (``size``), ``source_size``, ``target``, ``copies`` and sampled words (``taken``).

    The word budget is ``share`` times the corpus word count. ``weights`` is either a mapping from ``source``
    to weight (0 if unlisted) or a sequence cycled over the sources in code-point order, nulls last. Each
    document is capped at ``max_copies`` copies; a source's shortfall is redistributed to the other sources.

    Each source's sampled word count differs from its target by at most half its largest document. Documents
    without words are never sampled. Rows with the same ID, text and source are sampled as one document of
    their combined size.
    """
    word_count = F.size(words(text_or_empty())).cast("bigint")
    doc_sizes = materialize(
        docs.select(_sampling_unit().alias("unit"), "source", word_count.alias("size"))
    )
    source_totals = doc_sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("peers")
    )
    sources = _with_target_sizes(
        materialize(_with_source_weights(source_totals, weights)), share, max_copies
    )
    sources = sources.withColumnRenamed("source", "group").drop("weight")
    sampling_rate = F.col("target") / F.greatest("source_size", F.lit(1))
    doc_rates = doc_sizes.join(
        sources, F.col("source").eqNullSafe(F.col("group"))
    ).withColumn("chance", sampling_rate % 1)
    fractional_units = (
        doc_rates.filter((F.col("chance") > 0) & (F.col("size") > 0))
        .groupBy("group", "peers", "unit", "chance")
        .agg(F.sum("size").alias("weight"))
    )
    extra_copies = sample_units(fractional_units, seed).withColumn("extra", F.lit(1))
    copies = F.when(
        F.col("size") > 0, F.floor(sampling_rate) + F.coalesce("extra", F.lit(0))
    ).otherwise(0)
    return doc_rates.join(extra_copies, "unit", "left").select(
        *("unit", "unit.doc_id", "source", "size", "source_size", "target"),
        copies.cast("int").alias("copies"),
        (copies * F.col("size")).alias("taken"),
    )


def mix_sources(docs: DataFrame, weights: SourceWeights, **settings) -> DataFrame:
    """Resample ``docs``, emitting each row as many times as ``plan_mix`` specifies."""
    unit_col = unique_column_name(docs, "unit")
    copies_col = unique_column_name(docs, "copies")
    copy_counts = (
        plan_mix(docs, weights, **settings)
        .filter(F.col("copies") > 0)
        .select("unit", "copies")
        .distinct()
    )
    return (
        docs.withColumn(unit_col, _sampling_unit())
        .join(copy_counts.toDF(unit_col, copies_col), unit_col)
        .withColumn(copies_col, F.explode(F.sequence(F.lit(1), copies_col)))
        .drop(unit_col, copies_col)
    )
