import random
from itertools import product

import numpy as np
import pytest

from framecast.llm import qgram_filter
from framecast.llm.decontamination import find_leaks, flag_contaminated
from framecast.llm.qgram_filter import LeakRule, find_leaked_passages, index_passages
from tests.llm.corpora import benchmark, documents, make_edge_case_rows, generate_text
from tests.support import assert_same_rows


def substring_edit_distance(passage, text):
    """Return the minimum edit distance from ``passage`` to any substring of ``text``, using unpruned DP."""
    chars = np.array(list(text), "U1")
    offsets = np.arange(len(text) + 1)
    costs = np.zeros(len(text) + 1, int)
    for char in passage:
        costs = np.append(
            costs[0] + 1, np.minimum(costs[1:] + 1, costs[:-1] + (chars != char))
        )
        costs = np.minimum.accumulate(costs - offsets) + offsets
    return costs.min()


def is_contaminated(item, text, rule):
    size = min(len(item), rule.passage_chars)
    starts = {*range(0, len(item) - size, rule.stride), len(item) - size}
    return size >= rule.min_chars and any(
        substring_edit_distance(item[i : i + size], text) <= rule.edits(size)
        for i in starts
    )


@pytest.mark.parametrize(
    ("rule", "hits_per_pass"), [(LeakRule(), 100_000), (LeakRule(30, 7, 0.15, 14), 150)]
)
def test_qgram_filter_matches_brute_force_alignment(monkeypatch, rule, hits_per_pass):
    monkeypatch.setattr(qgram_filter, "HITS_PER_PASS", hits_per_pass)
    rng = random.Random(1)

    def generate_chars(count):
        return "".join(rng.choices("abcdé", k=count))

    def apply_random_edits(item):
        for _ in range(rng.randint(0, 7)):
            pos = rng.randrange(len(item))
            item = (
                item[:pos]
                + generate_chars(rng.randint(0, 1))
                + item[pos + rng.randint(0, 1) :]
            )
        return (
            generate_chars(rng.choice([0, 15]))
            + item
            + generate_chars(rng.choice([0, 15]))
        )

    items = [generate_chars(count) for count in (13, 24, 40, 60, 85)]
    texts = [apply_random_edits(item) for item in items for _ in range(20)] + [""]
    actual = {
        leak[:2]
        for leak in find_leaked_passages(texts, index_passages(items, rule), rule)
    }
    pairs = product(enumerate(texts), enumerate(items))
    assert actual == {
        (text_idx, item_idx)
        for (text_idx, text), (item_idx, item) in pairs
        if is_contaminated(item, text, rule)
    }
    assert 20 < len(actual) < 80


def test_passage_does_not_match_across_document_boundaries():
    item = generate_text(1, 30).replace("\n", " ")[:60].strip()
    rule = LeakRule()
    assert not find_leaked_passages(
        [item[:30], item[30:]], index_passages([item], rule), rule
    )


def test_repetitive_text_produces_single_leak():
    rule = LeakRule()
    assert find_leaked_passages(
        ["a" * 20_000], index_passages(["a" * 70], rule), rule
    ) == [(0, 0, 0, 20_000)]


def test_locates_leaks_regardless_of_case_punctuation_and_blocking(spark):
    items = [(n, generate_text(f"item{n}", 30)) for n in range(3)]
    reformatted_item = " | ".join(items[1][1].upper().split())
    rows = [
        (1, f"Straße \U0001f600: {items[0][1]}"),
        (2, f"{reformatted_item}!!"),
        (3, generate_text(3, 200)),
        (4, items[2][1][20:120]),
    ]
    leaks = find_leaks(documents(spark, rows), benchmark(spark, items), block_chars=200)
    leaks_by_doc = {
        row.doc_key.doc_id: (row.item_id, row.start, row.end) for row in leaks.collect()
    }
    assert set(leaks_by_doc) == {1, 2, 4} and leaks_by_doc[4][0] == 2
    assert leaks_by_doc[1] == (0, 10, len(rows[0][1])) and leaks_by_doc[2] == (
        1,
        0,
        len(reformatted_item),
    )


def test_handles_edge_case_documents_and_benchmark_items(spark):
    long_doc_suffix = " ".join(generate_text("long", 40_000).split()[-15:])
    items = [(1, None), (2, ""), (3, "?!"), (4, "a"), (None, long_doc_suffix)]
    items += [(5, generate_text("twice", 50))] * 2 + [(6, generate_text("no id", 40))]
    flagged = flag_contaminated(
        documents(spark, make_edge_case_rows()), benchmark(spark, items)
    )
    expected = [
        (row[0], row[0] in (9004, 9005) or row[1] == items[-1][1])
        for row in make_edge_case_rows()
    ]
    assert_same_rows(flagged.select("doc_id", "contaminated"), expected)


def test_empty_input_returns_no_leaks(spark):
    assert (
        flag_contaminated(
            documents(spark, []), benchmark(spark, [(1, generate_text(1, 30))])
        ).count()
        == 0
    )
    assert (
        find_leaks(
            documents(spark, make_edge_case_rows()), benchmark(spark, [])
        ).count()
        == 0
    )
    assert not find_leaked_passages(
        ["some text"], index_passages(["tiny"], LeakRule()), LeakRule()
    )
