import random
import string
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from framecast.llm.block_verification import SimilarityVerifier
from framecast.llm.components import connected_components
from framecast.llm.jaccard_join import cluster_near_duplicates
from framecast.llm.queries import near_duplicate_classes, read_table
from framecast.llm.shingles import ShingleSets
from framecast.sources.rows import create_local_dataframe
from tests.llm.corpora import documents, make_edge_case_rows, generate_text, split_words
from tests.support import assert_same_rows

ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def shingles(text, width):
    words = split_words((text or "").translate(ASCII_LOWERCASE_MAP))
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_jaccard_join(rows, width, threshold):
    shingle_sets = [shingles(row[1], width) for row in rows]
    components = [{i} for i in range(len(rows))]
    degrees = [0] * len(rows)
    numerator, denominator = Fraction(str(threshold)).as_integer_ratio()
    for i, j in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[i] & shingle_sets[j])
        if overlap and overlap * denominator >= numerator * (
            len(shingle_sets[i]) + len(shingle_sets[j]) - overlap
        ):
            degrees[i] += 1
            degrees[j] += 1
            if components[i] is not components[j]:
                for member in (merged := components[i] | components[j]):
                    components[member] = merged
    min_ids = [
        min((rows[i][0] for i in component if rows[i][0] is not None), default=None)
        for component in components
    ]
    return [
        (row[0], len(shingle_set), min_id, degree)
        for row, shingle_set, min_id, degree in zip(
            rows, shingle_sets, min_ids, degrees
        )
    ]


def make_near_duplicates(seed):
    """Generate edited, truncated and extended copies of varying length, with pairs near every threshold and band."""
    rng = random.Random(seed)
    texts = []
    passage = generate_text("passage", 60)
    for size in (1, 3, 5, 9, 12, 15, 20, 22, 30, 44, 64, 95, 140, 215):
        original = generate_text(f"{seed}-{size}", size).split()
        for _ in range(25):
            words = original[: max(size - rng.randint(0, size // 5), 1)]
            words += generate_text(rng.random(), rng.randint(0, 2)).split()
            for _ in range(rng.randint(0, size // 40)):
                words[rng.randrange(len(words))] = generate_text(rng.random(), 1)
            texts.append(" ".join(words))
    texts += [f"{passage} {generate_text(n, n % 20)}" for n in range(60)] + [
        passage
    ] * 30
    texts += [" ".join(rng.choices("ab", k=rng.randint(1, 60))) for _ in range(80)]
    chain_words = generate_text("chain", 400).split()
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 6)]
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize(
    ("width", "threshold", "block_texts", "count_links"),
    [(4, 0.85, 7, True), (4, 0.85, 4, False), (5, 0.8, 1024, True), (2, 0.5, 20, True)],
)
def test_clusters_and_link_counts_match_brute_force(
    spark, width, threshold, block_texts, count_links
):
    boundary_words = generate_text("tie", 23).split()
    rows = (
        make_near_duplicates(width)
        + make_edge_case_rows()
        + [(5000, " ".join(boundary_words)), (5001, " ".join(boundary_words[:20]))]
    )
    rows += [
        (5002, "ONE\tTWO  É"),
        (5003, "one two É\n"),
        (5004, "one two é"),
        (None, "One Two É"),
        (5005, ""),
    ]
    rows += [(5006, generate_text("long", 40_000) + " more")]
    settings = {
        "width": width,
        "threshold": threshold,
        "block_texts": block_texts,
        "count_links": count_links,
    }
    clusters = cluster_near_duplicates(documents(spark, rows), **settings).drop(
        "doc_key", "component_key"
    )
    assert_same_rows(
        clusters,
        [
            row[: 3 + count_links]
            for row in brute_force_jaccard_join(rows, width, threshold)
        ],
    )


def test_comparison_count_scales_linearly_with_cluster_size(spark, monkeypatch):
    original_compare = SimilarityVerifier._compare
    pair_counts = []

    def compare_spy(verifier, candidates):
        pair_counts.append(candidates.select("node", "other").distinct().count())
        return original_compare(verifier, candidates)

    monkeypatch.setattr(SimilarityVerifier, "_compare", compare_spy)
    words = generate_text("family", 150).split()
    rows = [
        (n, " ".join([*words[: n % 150], f"edit{n}", *words[n % 150 + 1 :]]))
        for n in range(3000)
    ]
    clusters = cluster_near_duplicates(documents(spark, rows), block_texts=30)
    assert_same_rows(clusters.groupBy("component_id").count(), [(0, 3000)])
    assert sum(pair_counts) < 4 * len(rows)


def test_query_matches_brute_force_on_sample_documents(spark, small_dir):
    rows = read_table(spark, small_dir, "documents").select("doc_id", "text").collect()
    assert_same_rows(
        near_duplicate_classes(spark, small_dir),
        [row[:3] for row in brute_force_jaccard_join(rows, 4, 0.85)],
    )


def test_overlaps_are_exact_across_multiple_matrix_products():
    words = generate_text(1, 9000).split()
    texts = [
        " ".join(words[start : start + 5000]) for start in (0, 1000, 4000, 8000)
    ] + [""]
    expected = [
        [len(shingles(left, 3) & shingles(right, 3)) for right in texts[2:]]
        for left in texts[:2]
    ]
    assert np.array_equal(
        ShingleSets(pa.array(texts), 3).overlaps(slice(0, 2), slice(2, 5)), expected
    )


def test_connected_components_on_long_path_and_star_graphs(spark):
    shuffled = random.Random(1).sample(range(100, 140), 40)
    edges = [
        *zip(range(40), range(1, 41)),
        *zip(shuffled, shuffled[1:]),
        *[(n, 999) for n in range(200, 260)],
        (7, 7),
    ]
    expected = [(n, 0) for n in range(1, 41)] + [(n, 100) for n in range(101, 140)]
    expected += [(n, 200) for n in [*range(201, 260), 999]]
    assert_same_rows(
        connected_components(
            create_local_dataframe(spark, edges * 2, "a bigint, b bigint")
        ),
        expected,
    )
