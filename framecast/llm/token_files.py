"""Compact binary storage for a tokenized corpus, with random access to any range of token ids.

File layout (all little-endian):

    blocks       the concatenated token ids of all documents, encoded with ``patched_blocks``
    block index  int64: the start offset of each block in 32-bit words, then the end offset of the last
    documents    int64 document id, int64 token count, and one byte that is 0 if the document id is null
    footer       int64 number of blocks, int64 number of documents, and the eight bytes ``TOKPFOR1``

File names sort in corpus order. A Parquet manifest in the same folder lists the files and their sizes.
"""

import itertools
import posixpath
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from framecast.llm.arrays import split_by_weight, run_offsets
from framecast.llm.batches import map_partitions, iter_text_slices
from framecast.llm.corpus import DOC_KEY_COL, select_key_and_text
from framecast.llm.patched_blocks import (
    BLOCK_SIZE,
    WORD_DTYPE,
    decode_blocks,
    encode_blocks,
)
from framecast.llm.task_files import (
    commit_manifest,
    create_file,
    create_output_folder,
    open_file,
    read_manifest,
    repartition_by_file,
)
from framecast.llm.tokenizing import TextEncoder, splits_at_word_ends
from framecast.sources.files import Folder

MAGIC = b"TOKPFOR1"
FOOTER_FORMAT = "<qq8s"
INDEX_ENTRY_DTYPE = np.dtype("<i8")
DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("n_tokens", "<i8"), ("has_id", "?")])
IDS_PER_READ = 1 << 19


class TokenFileWriter:
    """Streams documents into one file, buffering only the indexes and a partial block."""

    def __init__(self, stream: pa.NativeFile, percentile: float):
        self.stream, self.percentile = stream, percentile
        self.n_documents = self.n_tokens = self._words = 0
        self._pending = np.empty(0, WORD_DTYPE)
        self._starts = []
        self._documents = [np.empty(0, DOCUMENT_DTYPE)]

    def add(
        self, doc_ids: pa.Array, token_ids: np.ndarray, token_counts: np.ndarray
    ) -> None:
        """Append documents whose tokens are concatenated in ``token_ids``."""
        columns = (
            doc_ids.fill_null(0).to_numpy(),
            token_counts,
            doc_ids.is_valid().to_numpy(zero_copy_only=False),
        )
        self._documents.append(np.rec.fromarrays(columns, dtype=DOCUMENT_DTYPE))
        self.n_documents += len(token_counts)
        self.n_tokens += len(token_ids)
        buffer = np.concatenate([self._pending, token_ids])
        full_blocks, self._pending = np.split(
            buffer, [len(buffer) // BLOCK_SIZE * BLOCK_SIZE]
        )
        self._write_blocks(full_blocks)

    def finish(self) -> int:
        """Write the last block, the indexes and the footer, and return the file's size."""
        self._write_blocks(self._pending)
        index = np.concatenate([*self._starts, [self._words]]).astype(INDEX_ENTRY_DTYPE)
        self.stream.write(index.tobytes() + np.concatenate(self._documents).tobytes())
        self.stream.write(
            struct.pack(FOOTER_FORMAT, len(index) - 1, self.n_documents, MAGIC)
        )
        return self.stream.tell()

    def _write_blocks(self, token_ids: np.ndarray) -> None:
        words, block_offsets = encode_blocks(token_ids, self.percentile)
        self.stream.write(words.tobytes())
        self._starts.append(block_offsets + self._words)
        self._words += len(words)


class TokenFileReader:
    """Random-access reader for one token file, usable with or without Spark."""

    def __init__(self, file: pa.NativeFile):
        self.file = file
        footer_size = struct.calcsize(FOOTER_FORMAT)
        footer = file.read_at(footer_size, max(file.size() - footer_size, 0))
        if len(footer) < footer_size or not footer.endswith(MAGIC):
            raise ValueError("not a complete token file")
        n_blocks, n_documents, _ = struct.unpack(FOOTER_FORMAT, footer)
        documents_offset = (
            file.size() - footer_size - n_documents * DOCUMENT_DTYPE.itemsize
        )
        self.documents = self._read(DOCUMENT_DTYPE, documents_offset, n_documents)
        self._index = self._read(
            INDEX_ENTRY_DTYPE,
            documents_offset - (n_blocks + 1) * INDEX_ENTRY_DTYPE.itemsize,
            n_blocks + 1,
        )

    def ids(self, start: int, count: int) -> np.ndarray:
        """Return ``count`` token ids from token offset ``start``, reading only the blocks that contain them."""
        first_block, offset_in_block = divmod(start, BLOCK_SIZE)
        offsets = self._index[
            first_block : (start + count + BLOCK_SIZE - 1) // BLOCK_SIZE + 1
        ]
        words = self._read(
            WORD_DTYPE, offsets[0] * WORD_DTYPE.itemsize, offsets[-1] - offsets[0]
        )
        return decode_blocks(words, offsets[:-1] - offsets[0])[
            offset_in_block : offset_in_block + count
        ]

    def _read(self, dtype: np.dtype, offset: int, count: int) -> np.ndarray:
        return np.frombuffer(
            self.file.read_at(int(count * dtype.itemsize), int(offset)), dtype
        )


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    *,
    end_id: int = 0,
    percentile: float = 97,
    tokens_per_file: int = 1 << 28,
) -> DataFrame:
    """Tokenize ``docs`` into a new folder, in ascending ``doc_id`` order, and return the manifest.

    No special tokens are added except ``end_id`` after each document, so a null or empty text encodes to just
    that token. Null document ids sort first, ties are broken by a hash of the text, and duplicate rows are
    preserved. A PFOR exception costs as much as one extra bit for 32 values, so at or above the default
    ``percentile``, patching never makes a block larger.
    """
    if not 0 < percentile <= 100:
        raise ValueError("percentile must lie above 0 and be at most 100")
    tokenizer = Tokenizer.from_file(str(tokenizer_file))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    folder = create_output_folder(docs.sparkSession, path)
    uri = folder.uri()
    # Python workers retain broadcast values between tasks, so the encoder's piece cache is reused too.
    encoder_args = docs.sparkSession.sparkContext.broadcast(
        (tokenizer, splits_at_word_ends(tokenizer), {})
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        slices = iter_text_slices(batches)
        for file_index, first_slice in enumerate(slices):
            name = f"tokens-{TaskContext.get().partitionId():08d}-{file_index:06d}.pfor"
            with create_file(uri, name) as stream:
                encoder, writer = TextEncoder(*encoder_args.value), TokenFileWriter(
                    stream, percentile
                )
                for text_slice in itertools.chain([first_slice], slices):
                    writer.add(
                        text_slice["doc_id"],
                        *encoder.encode(text_slice["text"], end_id),
                    )
                    if writer.n_tokens >= tokens_per_file:
                        break
                size = writer.finish()
            yield {
                "file": [name],
                "n_documents": [writer.n_documents],
                "n_tokens": [writer.n_tokens],
                "size": [size],
            }

    sort_keys = ["doc_id", "text_hash"]
    # The order of duplicate rows is irrelevant, so salt with the source partition id to spread them across tasks.
    texts = select_key_and_text(docs).select(
        f"{DOC_KEY_COL}.*", "text", F.spark_partition_id().alias("origin")
    )
    sorted_texts = texts.repartitionByRange(*sort_keys, "origin").sortWithinPartitions(
        *sort_keys
    )
    files = map_partitions(
        sorted_texts,
        write_partition,
        "file string, n_documents bigint, n_tokens bigint, size bigint",
    )
    return commit_manifest(files, folder)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per document: ``doc_id``, ``start`` (its token offset in the corpus), ``n_tokens`` and ``ids``.

    ``ids`` is a binary column of little-endian unsigned 32-bit integers.
    """
    uri = Folder(spark, path).uri()

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for entry in itertools.chain.from_iterable(
            batch.to_pylist() for batch in batches
        ):
            with open_file(posixpath.join(uri, entry["file"])) as file:
                yield from _documents(TokenFileReader(file), entry["start"])

    file_start = F.sum("n_tokens").over(Window.orderBy("file")) - F.col("n_tokens")
    files = repartition_by_file(
        read_manifest(spark, path).select("file", file_start.alias("start")), "file"
    )
    return map_partitions(
        files,
        read_partition,
        "doc_id bigint, start bigint, n_tokens bigint, ids binary",
    )


def _documents(reader: TokenFileReader, file_start: int) -> Iterator[dict]:
    token_counts = np.ascontiguousarray(reader.documents["n_tokens"])
    offsets = run_offsets(token_counts)
    for start, stop in split_by_weight(token_counts, IDS_PER_READ):
        batch_docs, batch_counts = (
            reader.documents[start:stop],
            token_counts[start:stop],
        )
        token_ids = reader.ids(offsets[start], batch_counts.sum())
        yield {
            "doc_id": pa.array(
                np.ascontiguousarray(batch_docs["doc_id"]), mask=~batch_docs["has_id"]
            ),
            "start": file_start + offsets[start:stop],
            "n_tokens": batch_counts,
            "ids": [
                doc_tokens.tobytes()
                for doc_tokens in np.split(token_ids, np.cumsum(batch_counts)[:-1])
            ],
        }
