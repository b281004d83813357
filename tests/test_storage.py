from pathlib import Path

import pytest
from py4j.java_gateway import JavaMember
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from framecast.sources.csv_files import read_csv
from framecast.sources.files import Folder
from framecast.sources.rows import create_local_dataframe
from framecast.sources.scratch import checkpoint_root, materialize
from framecast.sources.tables import CsvTable, KeyedTable, Table
from tests.support import assert_same_rows

SCHEMA = "id int, value string, version int"


def make_df(spark, *rows):
    return create_local_dataframe(spark, rows, SCHEMA)


def make_failing_df(spark):
    """Return a DataFrame that raises an error partway through evaluation."""
    value = F.when(F.col("id") == 5, F.raise_error(F.lit("lost power"))).otherwise(
        "new"
    )
    return spark.range(0, 6, 1, 1).select(
        "id", value.alias("value"), F.lit(9).alias("version")
    )


def test_replace_overwrites_rows_and_retains_previous_version(spark, out_dir):
    table = Table(spark, out_dir, SCHEMA)
    assert not table.exists()
    assert table.read().count() == 0
    previous_df = table.replace(make_df(spark, (1, "a", 1)))
    table.replace(previous_df.withColumn("value", F.lit("b")))
    assert_same_rows(Table(spark, out_dir).read(), [(1, "b", 1)])
    assert_same_rows(previous_df, [(1, "a", 1)])


@pytest.mark.parametrize("write", ["replace", "upsert"])
def test_failed_write_leaves_table_unchanged(spark, out_dir, write):
    table = KeyedTable(spark, out_dir, ["id"], SCHEMA)
    table.replace(make_df(spark, (1, "a", 1)))
    with pytest.raises(SparkRuntimeException, match="lost power"):
        getattr(table, write)(make_failing_df(spark))
    assert_same_rows(table.read(), [(1, "a", 1)])
    getattr(table, write)(make_df(spark, (1, "b", 2)))
    assert_same_rows(table.read(), [(1, "b", 2)])


def test_read_raises_without_commit_marker(spark, out_dir):
    make_df(spark, (1, "a", 1)).write.parquet(f"{out_dir}/00000001-full")
    with pytest.raises(FileNotFoundError):
        Table(spark, out_dir).read()


def test_append_is_idempotent_per_batch_id(spark, out_dir):
    table = Table(spark, out_dir, SCHEMA)
    written = [
        table.append(make_df(spark, (batch_id, "a", 1)), batch_id)
        for batch_id in (0, 1, 1)
    ]
    assert written == [True, True, False]
    assert_same_rows(table.read(), [(0, "a", 1), (1, "a", 1)])


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 1, 0), (1, 2, 2, 0, 1)])
def test_conditional_upserts_are_order_independent_and_idempotent(
    spark, out_dir, order
):
    batches = [
        [(1, "old", None), (2, "only", 1)],
        [(1, "mid", 2), (3, "x", 2)],
        [(1, None, 3)],
    ]
    table = KeyedTable(spark, out_dir, ["id"], SCHEMA)
    for index in order:
        table.upsert_newer(make_df(spark, *batches[index]), ["version"])
    assert_same_rows(table.read(), [(1, None, 3), (2, "only", 1), (3, "x", 2)])


def test_upserts_are_compacted_beyond_max_parts(spark, out_dir):
    table = KeyedTable(spark, out_dir, ["id"], SCHEMA, max_parts=2)
    for version in range(4):
        table.upsert(
            make_df(spark, (0, "shared", version), (version + 1, "own", version))
        )
    assert len(table.versions.live()) == 2
    assert_same_rows(
        table.read(), [(0, "shared", 3), *[(n + 1, "own", n) for n in range(4)]]
    )


def test_append_compaction_limits_live_versions_without_rewriting_base(spark, out_dir):
    table = Table(spark, out_dir, SCHEMA, max_parts=4)
    table.replace(
        spark.range(5000).withColumns(
            {"value": F.md5(F.col("id").cast("string")), "version": F.lit(-1)}
        )
    )
    (base_version,) = table.versions.live()
    for batch_id in range(30):
        table.append(make_df(spark, (batch_id, "a", 1)), batch_id)
        assert len(table.versions.live()) <= 4
    assert not table.append(make_df(spark, (3, "a", 1)), 3)
    assert table.versions.live()[0] == base_version
    assert_same_rows(
        table.read().filter("version = 1"),
        [(batch_id, "a", 1) for batch_id in range(30)],
    )
    assert Path(out_dir, "_CURRENT").read_text().split() == [
        Path(path).name for path in table.versions.live()
    ]


def test_csv_table_writes_header_and_doubles_embedded_quotes(spark, out_dir):
    table = CsvTable(spark, out_dir, SCHEMA)
    table.replace(make_df(spark, (1, ' say "hi", \\', 2)))
    (csv_file,) = Path(table.versions.live()[0]).glob("*.csv")
    assert csv_file.read_text() == 'id,value,version\n1," say ""hi"", \\",2\n'


def test_read_csv_infers_schema_and_drops_index_columns(spark, tmp_path):
    (tmp_path / "saved.csv").write_text(',Unnamed: 0,code,units\n0,0,"A,1",5\n1,1,,\n')
    df = read_csv(spark, str(tmp_path / "saved.csv"))
    assert df.dtypes == [("code", "string"), ("units", "int")]
    assert_same_rows(df, [("A,1", 5), (None, None)])


def test_materialize_writes_to_shared_checkpoint_directory(spark):
    root = checkpoint_root(spark).removeprefix("file:")
    files = materialize(spark.range(3)).inputFiles()
    assert files
    assert all(root in file for file in files)


def test_directory_listing_uses_bounded_number_of_py4j_calls(
    spark, tmp_path, monkeypatch
):
    folder = Folder(spark, tmp_path)
    calls = []
    original_call = JavaMember.__call__
    assert folder.names() == []
    names = sorted(
        [f"{version:08d}-added" for version in range(200)]
        + ["a b, c", "100%20", "two\nlines", "#1?"]
    )
    for name in names:
        (tmp_path / name).mkdir()
    monkeypatch.setattr(
        JavaMember, "__call__", lambda *args: calls.append(1) or original_call(*args)
    )
    assert folder.names() == names
    assert len(calls) < 10
