from collections import Counter

import corpus_pipeline
from framecast.llm.queries import read_table
from framecast.sources.scratch import materialize
from tests.llm.corpora import (
    benchmark,
    documents,
    labels,
    make_edge_case_rows,
    generate_text,
)

BENCHMARK_ITEM = generate_text("item", 25)


def write_corpus(spark, data_dir, rows, label_rows=()):
    tables = {
        "documents": documents(spark, rows),
        "labels": labels(spark, label_rows),
        "benchmark": benchmark(spark, [(1, BENCHMARK_ITEM)]),
    }
    for name, df in tables.items():
        df.write.parquet(str(data_dir / f"{name}.parquet"))
    return str(data_dir)


def ids(docs):
    return Counter(doc_id for (doc_id,) in docs.select("doc_id").collect())


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    clean = [(n, generate_text(n, 120), "en", f"source{n % 4}") for n in range(600)]
    low_quality = [
        (n, generate_text(n, 60).replace(" ", "### "), "en", "source0")
        for n in range(1000, 1060)
    ] + [(1060, "too short")]
    duplicates = [(2000, clean[1][1]), (2001, clean[2][1] + " and a few more words")]
    contaminated = [
        (3000, f"{generate_text(3000, 50)} {BENCHMARK_ITEM} {generate_text(3001, 50)}")
    ]
    label_rows = [(row[0], 1) for row in clean] + [
        (row[0], 0) for row in low_quality[:50]
    ]
    data_dir = write_corpus(
        spark, tmp_path, clean + low_quality + duplicates + contaminated, label_rows
    )
    stage_dfs = [read_table(spark, data_dir, "documents")]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], data_dir)))
    id_counts = list(map(ids, stage_dfs))
    for before, after, expected_removed in zip(
        id_counts, id_counts[1:], (low_quality, duplicates, contaminated)
    ):
        assert before - after == Counter(row[0] for row in expected_removed)
    assert set(id_counts[4]) < set(id_counts[3]) and max(id_counts[4].values()) == 2
    assert id_counts[5] == id_counts[4]
    assert (
        stage_dfs[5].select("shard", "slot").distinct().count() == id_counts[5].total()
    )
    assert [df.columns for df in stage_dfs[1:]] == [stage_dfs[0].columns] * 4 + [
        [*stage_dfs[0].columns, "shard", "slot"]
    ]


def test_each_stage_handles_edge_case_rows(spark, tmp_path):
    data_dir = write_corpus(spark, tmp_path, make_edge_case_rows())
    docs = read_table(spark, data_dir, "documents")
    results = {
        name: ids(stage(spark, docs, data_dir))
        for name, stage in corpus_pipeline.STAGES
    }
    assert results["quality_rules"] == {9004: 1, None: 2, 9005: 2, 9006: 2}
    assert results["near_duplicates"] == ids(docs) - Counter([9005])
    assert results["decontamination"] == results["sharding"] == ids(docs)
    assert results["source_mixing"] == {9004: 1, None: 6, 9005: 6, 9006: 6, 9007: 3}


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [])).count() == 0
