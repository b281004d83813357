from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from framecast.llm.sharding import assign_shards, write_shards
from tests.llm.corpora import documents, make_edge_case_rows, generate_text
from tests.support import assert_same_rows


def group_by_shard(sharded_df):
    shards = defaultdict(list)
    for row in sharded_df.select("doc_id", "text", "shard", "slot").collect():
        shards[row.shard].append(row)
    for rows in shards.values():
        assert sorted(row.slot for row in rows) == list(range(len(rows)))
    return shards


def test_shards_are_balanced_with_skewed_text(spark):
    rows = [
        (
            n,
            (
                "the same text " * 9
                if n % 3 == 0
                else generate_text(n // 6, 1 + n // 6 % 50)
            ),
        )
        for n in range(9000)
    ]
    docs_df = documents(spark, rows)
    sharded_df = assign_shards(docs_df, 8)
    shards = group_by_shard(sharded_df)
    sizes = [
        sum(len(row.text.encode()) + 1 for row in shards[shard]) for shard in range(8)
    ]
    assert sizes == pytest.approx([sum(sizes) / 8] * 8, rel=0.02)
    shards_by_text = defaultdict(set)
    for shard, shard_rows in shards.items():
        for row in shard_rows:
            shards_by_text[row.text].add(shard)
    assert [
        text for text, shard_ids in shards_by_text.items() if len(shard_ids) > 1
    ] == [rows[0][1]]
    columns = ["doc_id", "shard", "slot"]
    assert_same_rows(
        assign_shards(docs_df.repartition(5), 8).select(columns),
        sharded_df.select(columns),
    )


def test_shards_are_balanced_with_heavily_duplicated_row(spark):
    rows = [
        (None, "the same row " * 9) if n % 3 == 0 else (n, generate_text(n, 15))
        for n in range(6000)
    ]
    docs_df = documents(spark, rows)
    sharded_df = assign_shards(docs_df, 8)
    shards = group_by_shard(sharded_df)
    sizes = [
        sum(len(row.text.encode()) + 1 for row in shards[shard]) for shard in range(8)
    ]
    assert sizes == pytest.approx([sum(sizes) / 8] * 8, rel=0.02)
    assert_same_rows(sharded_df.drop("shard", "slot"), docs_df)
    assert_same_rows(assign_shards(docs_df.repartition(5), 8), sharded_df)


def test_assign_shards_preserves_edge_case_rows_and_other_columns(spark):
    docs_df = documents(spark, make_edge_case_rows() + [(None, None)] * 50)
    sharded_df = assign_shards(
        docs_df.withColumns({"shard": F.lit("old"), "Slot": F.lit("old")}), 4
    )
    assert sharded_df.columns == [*docs_df.columns, "shard", "slot"]
    assert set(group_by_shard(sharded_df)) <= {0, 1, 2, 3}
    assert_same_rows(sharded_df.drop("shard", "slot"), docs_df)


def test_shard_files_contain_consecutive_slots(spark, out_dir):
    write_shards(
        documents(
            spark, [(n, generate_text(n, 10)) for n in range(300)], clashing=False
        ),
        out_dir,
        3,
    )
    written_df = spark.read.parquet(out_dir)
    assert sum(map(len, group_by_shard(written_df).values())) == 300
    for _, slots in (
        written_df.groupBy("_metadata.file_path").agg(F.collect_list("slot")).collect()
    ):
        assert slots == list(range(slots[0], slots[0] + len(slots)))


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(documents(spark, [])).count() == 0
