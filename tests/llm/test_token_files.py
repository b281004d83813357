import os
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from framecast.llm.patched_blocks import BLOCK_SIZE, decode_blocks, encode_blocks
from framecast.llm.queries import TOKENIZER_FILE, read_table, token_file_round_trip
from framecast.llm.task_files import create_file
from framecast.llm.token_files import (
    TokenFileReader,
    TokenFileWriter,
    read_token_files,
    write_token_files,
)
from framecast.llm.tokenizing import TextEncoder, splits_at_word_ends
from tests.llm.corpora import documents, make_edge_case_rows, generate_text
from tests.support import assert_same_rows

TOKENIZER_PATH = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
TOKENIZER = Tokenizer.from_file(TOKENIZER_PATH)
TEXT_FRAGMENTS = [
    *" \n\t.,'sé1!  \u0085中\U0001f600",
    "the",
    "  ",
    "'ll",
    "...",
    "<|endoftext|>",
]


def plain_ids(text, tokenizer=TOKENIZER):
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


@pytest.mark.parametrize("percentile", [1, 50, 97, 100])
def test_blocks_round_trip_at_every_bit_width(percentile):
    rng = np.random.default_rng(1)
    values = np.concatenate(
        [rng.integers(0, 1 << width, BLOCK_SIZE) for width in [*range(33)] * 2]
    ).astype(np.uint32)
    values[33 * BLOCK_SIZE :: 97] = 2**32 - 1
    for count in (0, 1, BLOCK_SIZE, len(values) - 5):
        assert np.array_equal(
            decode_blocks(*encode_blocks(values[:count], percentile))[:count],
            values[:count],
        )


def test_outlier_adds_one_word_without_increasing_bit_width():
    values = 1_000_000 + np.arange(BLOCK_SIZE, dtype=np.uint32) % 8
    values[9] += 1 << 20
    words, _ = encode_blocks(values, 97)
    assert len(words) == 2 + 8 * 3 + 1
    assert words[[0, 1, -1]].tolist() == [1_000_000, 3 | 1 << 8, 1 << 17 << 8 | 9]


@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=15).map("".join),
        min_size=1,
        max_size=4,
    )
)
@settings(max_examples=400, deadline=None, database=None)
def test_piecewise_encoding_matches_tokenizer(texts):
    ids, sizes = TextEncoder(TOKENIZER, True, {}).encode(pa.array(texts), 0)
    assert [
        token_ids.tolist() for token_ids in np.split(ids, np.cumsum(sizes)[:-1])
    ] == list(map(plain_ids, texts))


def test_tokenizer_without_word_boundary_splits_encodes_full_text():
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    )
    assert splits_at_word_ends(TOKENIZER) and not splits_at_word_ends(tokenizer)
    ids, _ = TextEncoder(tokenizer, False, {}).encode(pa.array(["One, two.", ""]), 0)
    assert ids.tolist() == plain_ids("One, two.", tokenizer) + [0]


def test_reader_supports_range_reads_and_rejects_truncated_files():
    sink = pa.BufferOutputStream()
    ids = np.arange(1000, dtype=np.uint32) ** 2
    writer = TokenFileWriter(sink, 97)
    writer.add(pa.array([7]), ids[:300], np.array([300]))
    writer.add(pa.array([8]), ids[300:], np.array([700]))
    writer.finish()
    content = sink.getvalue()
    for start, count in ((0, 1), (255, 2), (256, 256), (990, 10)):
        assert np.array_equal(
            TokenFileReader(pa.BufferReader(content)).ids(start, count),
            ids[start : start + count],
        )
    with pytest.raises(ValueError, match="complete"):
        TokenFileReader(pa.BufferReader(content[:-1]))


def test_failed_write_leaves_no_visible_file(tmp_path):
    with pytest.raises(KeyError), create_file(tmp_path.as_uri(), "out") as stream:
        stream.write(b"half")
        raise KeyError
    assert not list(tmp_path.glob("[!.]*"))
    for content in (b"first", b"second"):
        with create_file(tmp_path.as_uri(), "out") as stream:
            stream.write(content)
    assert [file.read_bytes() for file in tmp_path.glob("[!.]*")] == [b"second"]


def test_edge_case_rows_round_trip_in_doc_id_order_across_files(
    spark, tmp_path, many_partitions
):
    rows = (
        make_edge_case_rows()
        + [(-n, generate_text(n, 20)) for n in range(40)]
        + [(n, "word " * 250_000) for n in (1, 2, 3)]
    )
    token_dir = str(tmp_path / "token files")
    manifest_df = write_token_files(
        documents(spark, rows), token_dir, TOKENIZER_PATH, tokens_per_file=1000
    )
    assert manifest_df.count() == len(list(Path(token_dir).glob("*.pfor"))) > 8
    actual = sorted(
        read_token_files(spark, token_dir).collect(), key=lambda row: row.start
    )
    assert [row.doc_id for row in actual] == [
        None,
        None,
        *sorted(row[0] for row in rows if row[0] is not None),
    ]
    assert [row.start for row in actual] == np.cumsum(
        [0] + [row.n_tokens for row in actual]
    )[:-1].tolist()
    ids = {
        text: np.array(plain_ids(text), "<u4").tobytes()
        for text in {row[1] for row in rows}
    }
    assert_same_rows(
        [(r.doc_id, zlib.crc32(r.ids)) for r in actual],
        [(r[0], zlib.crc32(ids[r[1]])) for r in rows],
    )
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, []), token_dir, TOKENIZER_PATH)


def test_duplicate_rows_are_distributed_across_tasks(spark, out_dir, many_partitions):
    docs_df = spark.range(0, 4000, 1, 8).selectExpr(
        "7L AS doc_id", "'the same row' AS text"
    )
    assert (
        max(
            file.n_documents
            for file in write_token_files(docs_df, out_dir, TOKENIZER_PATH).collect()
        )
        <= 1500
    )
    size = len(plain_ids("the same row"))
    assert_same_rows(
        read_token_files(spark, out_dir).select("doc_id", "start"),
        [(7, n * size) for n in range(4000)],
    )


def test_round_trip_query_matches_tokenizer(spark, small_dir):
    expected, start = [], 0
    for row in read_table(spark, small_dir, "documents").orderBy("doc_id").collect():
        ids = np.array(plain_ids(row.text), "<u4")
        expected.append((row.doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert_same_rows(token_file_round_trip(spark, small_dir), expected)


def test_empty_input_writes_no_files(spark, out_dir):
    assert write_token_files(documents(spark, []), out_dir, TOKENIZER_PATH).count() == 0
    assert read_token_files(spark, out_dir).count() == 0
