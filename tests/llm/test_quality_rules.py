import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from framecast.llm.binomial import clopper_pearson_upper_bound
from framecast.llm.quality_rules import apply_quality_rules
from tests.llm.corpora import (
    documents,
    labels,
    make_edge_case_rows,
    generate_text,
    split_words,
)
from tests.support import assert_same_rows

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    base_failed = len(words) < 20 or 100 * n_repeat_words > 30 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_counts_and_base_rules_match_reference(spark):
    repeated_phrase = " ".join(generate_text(1, 9).split())
    rows = make_edge_case_rows() + [
        (1, "a " * 9),
        (2, "a " * 8),
        (3, f"{repeated_phrase} {generate_text(2, 42)} {repeated_phrase}"),
        (4, f"{repeated_phrase} {generate_text(2, 41)} {repeated_phrase}"),
        (5, "x\nx\n x\n\n \n \nx\r\nx <#> 5% & $|*"),
        (6, generate_text(3, 20)),
        (7, generate_text(3, 19)),
    ]
    result = apply_quality_rules(
        documents(spark, rows), labels(spark, [(None, 1), (1, None), (6, 1), (6, 0)])
    )
    expected = [
        (row[0], *reference_counts(row[1]), not reference_counts(row[1])[-1], None)
        for row in rows
    ]
    assert_same_rows(
        result.select("doc_id", *COUNT_COLUMNS, "kept", "false_rejection_bound"),
        expected,
    )
    assert [reference_counts(text)[-1] for _, text in rows[-5:-3]] == [False, True]
    assert not re.search(
        "Python|Arrow|Pandas", result._jdf.queryExecution().executedPlan().toString()
    )


def test_binomial_cdf_at_upper_bound_equals_alpha(spark):
    cases = [(0, 100), (3, 50), (40, 1000), (5, 5), (0, 0)]
    bounds = (
        spark.range(1)
        .select(
            [clopper_pearson_upper_bound(F.lit(k), F.lit(n), 0.01) for k, n in cases]
        )
        .first()
    )
    for (k, n), p in zip(cases[:3], bounds):
        assert sum(
            math.comb(n, i) * p**i * (1 - p) ** (n - i) for i in range(k + 1)
        ) == pytest.approx(0.01, rel=1e-6)
    assert bounds[3:] == (1.0, 1.0)


def test_thresholds_apply_only_to_strata_validated_on_holdout(spark):
    def generate_noisy_text(seed):
        return generate_text(seed, 40).replace(" ", " | ")

    groups = [
        ("en", 1, [generate_text(f"en{n}", 40) for n in range(600)]),
        ("en", 0, [generate_noisy_text(f"junk{n}") for n in range(400)]),
        (None, 1, [generate_text(f"null{n}", 40) for n in range(600)]),
        (None, None, [generate_noisy_text("unlabelled")]),
        ("rare", 1, [generate_text(f"rare{n}", 40) for n in range(30)]),
        ("rare", 0, [generate_noisy_text("rare")]),
    ]
    examples = [
        (text, lang, quality) for lang, quality, texts in groups for text in texts
    ]
    docs = documents(
        spark,
        [
            (doc_id, text, lang, "web")
            for doc_id, (text, lang, _) in enumerate(examples)
        ],
    )
    labels_df = labels(spark, [(doc_id, row[2]) for doc_id, row in enumerate(examples)])
    result = (
        apply_quality_rules(docs, labels_df, max_false_rejection=0.1)
        .orderBy("doc_id")
        .collect()
    )

    accepted_counts = Counter(examples[row.doc_id][1:] for row in result if row.kept)
    assert accepted_counts["en", 0] == accepted_counts[None, None] == 0
    assert accepted_counts["en", 1] >= 540 and accepted_counts[None, 1] >= 540
    assert (accepted_counts["rare", 1], accepted_counts["rare", 0]) == (30, 1)
    bounds = {row.stratum: row.false_rejection_bound for row in result}
    assert bounds["rare"] is None and 0 < bounds["en"] <= 0.1
    assert "symbols" in result[600].broken_rules


def test_limits_false_rejections_in_stratum_with_valid_symbol_heavy_text(spark):
    texts = [
        generate_text(n, 40).replace(" ", " | " if n >= 300 else " ")
        for n in range(1500)
    ]
    docs = documents(
        spark,
        [
            (n, text, "tables" if n >= 1200 else "en", "web")
            for n, text in enumerate(texts)
        ],
    )
    labels_df = labels(spark, [(n, int(not 300 <= n < 1200)) for n in range(1500)])
    result = apply_quality_rules(docs, labels_df, max_false_rejection=0.2)
    rejected_counts = Counter(row.stratum for row in result.where("not kept").collect())
    # Only false rejections are bounded. The threshold is fitted on both strata, so a few low-quality texts may pass.
    assert rejected_counts["en"] >= 0.98 * 900 and rejected_counts["tables"] <= 60


def test_empty_input_returns_no_rows(spark):
    assert apply_quality_rules(documents(spark, []), labels(spark, [])).count() == 0
