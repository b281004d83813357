"""Rule-based quality filtering with a statistical guarantee on the false-rejection rate.

Two fixed rules drop documents that are very short or very repetitive. Cutoffs for the other rules are
tuned and then tested (Angelopoulos et al., "Learn then Test", 2021):

1. A third of the labelled texts is used to build a sequence of candidate cutoff sets, lenient to strict.
2. The other two thirds are the holdout set. In each stratum, a candidate's false rejections on the
   holdout give an exact binomial upper bound on its false-rejection rate.
3. Each stratum accepts candidates in order while that bound stays within the limit. Fixed-sequence
   testing corrects for multiple candidates, and a Bonferroni correction for multiple strata.
4. All accepted candidates are certified simultaneously, so each stratum can use the most accurate one.

Everything runs as column expressions, and the texts are read once and never shuffled.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from framecast.functions.literals import typed_literal
from framecast.llm.binomial import clopper_pearson_upper_bound
from framecast.llm.corpus import (
    DOC_KEY_COL,
    WORD_PATTERN,
    bind_once,
    select_key_and_text,
    resolve_labels,
    exclude_documents,
    words,
)
from framecast.operators.dedupe import keep_last
from framecast.sources.scratch import materialize

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8

# (numerator, denominator) columns for each tuned rule. A document is rejected if the ratio exceeds the cutoff.
RULES = {
    "symbols": ("n_symbols", "word_chars"),
    "non_letters": ("n_non_letters", "word_chars"),
    "capitals": ("n_capitals", "word_chars"),
    "short_words": ("n_words", "word_chars"),
    "short_lines": ("n_lines", "n_words"),
    "repeated_lines": ("n_dup_lines", "n_lines"),
    "repeated_words": ("n_repeat_words", "n_words"),
}
# Ratios are rounded down to multiples of 1 / RATIO_STEPS to bound the size of the histograms used for tuning.
RATIO_STEPS = 1000
# Bad documents a cutoff must reject per false rejection, ordered from lenient to strict candidates.
FALSE_REJECTION_COSTS = (32, 8, 2)


def _has_duplicate_window_hash(tokens: Column) -> Column:
    """Check whether any two token windows share a checksum, which is much cheaper than comparing the windows."""

    def combine_hashes(hashes: Column, width: int) -> Column:
        next_hashes = F.slice(hashes, width + 1, F.size(hashes))
        return F.zip_with(
            hashes,
            next_hashes,
            lambda left, right: F.shiftleft(left, width).bitwiseXOR(right),
        )

    hashes, width = F.transform(tokens, lambda word: F.crc32(word.cast("binary"))), 1
    while width < REPEAT_WINDOW:
        hashes, width = (
            bind_once(hashes, partial(combine_hashes, width=width)),
            2 * width,
        )
    # Windows that run past the end are all null, which adds one distinct value.
    return F.size(F.array_distinct(hashes)) - 1 < F.size(tokens) - REPEAT_WINDOW + 1


def _count_repeated_words(tokens: Column) -> Column:
    """Count the words covered by token windows that occur more than once in the text."""

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return entry["window"].isin(
                F.get(sorted_windows, i - 1)["window"],
                F.get(sorted_windows, i + 1)["window"],
            )

        return F.sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        word_counts = F.transform(
            starts,
            lambda start, i: F.least(
                F.get(starts, i + 1) - start, F.lit(REPEAT_WINDOW)
            ),
        )
        return F.aggregate(word_counts, F.lit(0), lambda acc, count: acc + count)

    def build_window(start: Column) -> Column:
        return F.struct(
            F.array_join(F.slice(tokens, start, REPEAT_WINDOW), " ").alias("window"),
            start.alias("start"),
        )

    windows = F.transform(
        F.sequence(F.lit(1), F.size(tokens) - REPEAT_WINDOW + 1), build_window
    )
    count = bind_once(
        bind_once(F.sort_array(windows), find_duplicate_starts), count_covered_words
    )
    return F.when(
        (F.size(tokens) > REPEAT_WINDOW) & _has_duplicate_window_hash(tokens), count
    ).otherwise(0)


def compute_text_metrics(docs: DataFrame, stratum: str) -> DataFrame:
    """Return each row's document key, ``stratum``, the counts used by the rules, and ``base_failed``."""
    text = F.col("text")
    tokens = F.col("tokens")
    lines = F.col("lines")
    tokenized = select_key_and_text(docs, F.col(stratum).alias("stratum")).withColumns(
        {
            "tokens": words(text),
            "lines": F.filter(
                F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
            ),
        }
    )
    counts = {
        "n_words": F.size(tokens),
        "word_chars": F.length(F.array_join(tokens, "")),
        "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": bind_once(tokens, _count_repeated_words),
        "n_lines": F.size(lines),
        "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
        "n_non_letters": F.regexp_count(text, F.lit(r"[^\p{L}\x20\x09-\x0D\p{M}]")),
    }
    metrics = tokenized.select(
        DOC_KEY_COL,
        "stratum",
        *[count.cast("bigint").alias(name) for name, count in counts.items()],
    )
    too_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    return metrics.withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS) | too_repetitive
    )


def _rule_ratio(rule: str) -> Column:
    numerator, denominator = RULES[rule]
    return (
        F.floor(RATIO_STEPS * F.col(numerator) / F.greatest(denominator, F.lit(1)))
        / RATIO_STEPS
    )


def _violated_rules(cutoffs: Column) -> Column:
    return F.array_compact(
        F.array(
            *[F.when(_rule_ratio(rule) > cutoffs[rule], F.lit(rule)) for rule in RULES]
        )
    )


def _build_cutoff_sequence(tuning_set: DataFrame) -> list[Column]:
    """Build one struct of cutoffs per candidate, from lenient to strict. A null cutoff disables its rule.

    The first candidate disables all tuned rules. Each later one greedily tightens the rule with the highest
    gain on the remaining documents, so no rule incurs false rejections for bad documents already rejected.
    """

    def to_cutoff_struct(cutoffs: dict[str, float]) -> Column:
        return typed_literal(cutoffs, ", ".join(f"{rule} double" for rule in RULES))

    candidates = [{}]
    best_by_cost = _find_best_cutoffs(tuning_set)
    for cost in FALSE_REJECTION_COSTS:
        for _ in RULES:
            if best := best_by_cost[cost]:
                candidates.append(candidates[-1] | {best.rule: best.cutoff})
                best_by_cost = _find_best_cutoffs(
                    tuning_set.filter(
                        F.size(_violated_rules(to_cutoff_struct(candidates[-1]))) == 0
                    )
                )
    return list(map(to_cutoff_struct, candidates))


def _find_best_cutoffs(tuning_set: DataFrame) -> dict[int, Row | None]:
    """Return the ``rule`` and ``cutoff`` with the highest gain for each cost, breaking ties by widest margin."""
    ratios = tuning_set.select(
        "is_good", *[_rule_ratio(rule).alias(rule) for rule in RULES]
    )
    histogram = (
        ratios.unpivot("is_good", list(RULES), "rule", "share")
        .groupBy("rule", "share")
        .agg(
            F.count_if("is_good").alias("good"),
            F.count_if(~F.col("is_good")).alias("bad"),
        )
    )
    by_ratio_desc = Window.partitionBy("rule").orderBy(F.desc("share"))
    cutoff_stats = histogram.select(
        "rule",
        ((F.col("share") + F.lead("share").over(by_ratio_desc)) / 2).alias("cutoff"),
        (F.col("share") - F.lead("share").over(by_ratio_desc)).alias("margin"),
        F.sum("good").over(by_ratio_desc).alias("lost"),
        F.sum("bad").over(by_ratio_desc).alias("caught"),
    ).dropna()

    def select_best_cutoff(cost: int) -> Column:
        gain = F.col("caught") - cost * F.col("lost")
        return F.max(F.when(gain > 0, F.struct(gain, "margin", "rule", "cutoff")))

    return dict(
        zip(
            FALSE_REJECTION_COSTS,
            cutoff_stats.agg(*map(select_best_cutoff, FALSE_REJECTION_COSTS)).first(),
        )
    )


def certify_cutoffs(
    metrics: DataFrame,
    labels: DataFrame,
    label: str,
    max_false_rejection: float,
    risk: float,
) -> DataFrame:
    """Return each stratum's best certified ``cutoffs``, with ``false_rejection_bound`` and the holdout counts.

    Strata with no certified candidate are omitted. Duplicate texts count as one trial and always fall
    on the same side of the tuning/holdout split.
    """
    labelled = materialize(
        metrics.filter(~F.col("base_failed"))
        .select(
            f"{DOC_KEY_COL}.*",
            "stratum",
            *sorted({name for ratio_cols in RULES.values() for name in ratio_cols}),
        )
        .join(resolve_labels(labels, label), "doc_id")
        .drop("doc_id")
        .distinct()
    )
    is_tuning = F.pmod("text_hash", F.lit(3)) == 0
    candidates = _build_cutoff_sequence(labelled.filter(is_tuning))
    rejection_flags = [F.size(_violated_rules(cutoffs)) > 0 for cutoffs in candidates]
    is_good = F.col("is_good")
    holdout_stats = (
        labelled.filter(~is_tuning)
        .select(
            "stratum",
            is_good,
            F.posexplode(F.array(*rejection_flags)).alias("rung", "rejects"),
        )
        .groupBy("stratum", "rung")
        .agg(
            F.count_if(is_good).alias("holdout_size"),
            F.count_if(is_good & F.col("rejects")).alias("false_rejections"),
            F.count_if(is_good != F.col("rejects")).alias("right_verdicts"),
        )
    )
    risk_per_stratum = risk / max(labelled.select("stratum").distinct().count(), 1)
    bound = clopper_pearson_upper_bound(
        F.col("false_rejections"), F.col("holdout_size"), risk_per_stratum
    )
    # Candidates are nested, so their bounds are non-decreasing and this filter keeps a prefix of the sequence.
    certified = holdout_stats.withColumn("false_rejection_bound", bound).filter(
        F.col("false_rejection_bound") <= max_false_rejection
    )
    best = keep_last(certified, ["stratum"], ["right_verdicts", "rung"])
    return best.withColumn("cutoffs", F.get(F.array(*candidates), "rung"))


def apply_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    *,
    stratum: str = "lang",
    label: str = "quality",
    max_false_rejection: float = 0.03,
    risk: float = 0.05,
) -> DataFrame:
    """Return each row's metrics, ``base_failed``, ``broken_rules``, ``kept`` and its stratum's bound.

    ``labels`` has ``doc_id`` and a ``label`` column in which 1 means good and 0 means bad. If the labels
    are a random sample, then with probability ``1 - risk`` the tuned rules reject at most
    ``max_false_rejection`` of the good texts that pass the fixed rules, in all strata simultaneously.

    Null is treated as its own stratum. If a stratum has too few labels to certify any cutoffs, only the
    fixed rules apply and the bound is null. A ratio equal to its cutoff passes. A null or empty text
    has all-zero counts and fails.
    """
    metrics = materialize(compute_text_metrics(docs, stratum))
    certified = materialize(
        certify_cutoffs(metrics, labels, label, max_false_rejection, risk)
    )
    certified = certified.withColumnRenamed("stratum", "certified_stratum")
    violations = _violated_rules(F.col("cutoffs"))
    return metrics.join(
        certified, F.col("stratum").eqNullSafe(F.col("certified_stratum")), "left"
    ).select(
        f"{DOC_KEY_COL}.doc_id",
        *metrics.columns,
        violations.alias("broken_rules"),
        (~F.col("base_failed") & (F.size(violations) == 0)).alias("kept"),
        "false_rejection_bound",
    )


def drop_low_quality(docs: DataFrame, labels: DataFrame, **kwargs) -> DataFrame:
    """Return the rows of ``docs`` that pass ``apply_quality_rules``."""
    return exclude_documents(
        docs, apply_quality_rules(docs, labels, **kwargs).filter(~F.col("kept"))
    )
