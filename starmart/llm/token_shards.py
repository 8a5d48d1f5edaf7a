"""Read and write token ids as Simple-8b shard files, sorted by ascending document id.

A folder contains ``shards/*.s8b`` and a Parquet ``manifest`` with one row per shard: its file name, its documents and
the global offset of its first token. Each task attempt writes uniquely named files, and only those listed in the
manifest, which Spark commits, are valid. Retried or speculative tasks therefore never lose or duplicate tokens.

A shard consists entirely of little-endian 64-bit integers:

====================  ==========================================================================================
words                 the packed token ids of its documents, concatenated
block table           per block, plus a final end entry: the word offset and the token offset
document table        per document: its id, a null flag for the id, and its token count
footer                the counts of words, block entries and documents, followed by ``MAGIC``
====================  ==========================================================================================
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from starmart.llm import simple8b
from starmart.llm.arrays import RaggedArray, sizes_to_offsets
from starmart.llm.tasks import (
    iter_chunks,
    resolve_file_system,
    map_batches,
    materialise,
    qualify_path,
    select_id_and_text,
)
from starmart.llm.tokens import text_encoder

MAGIC = b"S8BIDS01"
MANIFEST_SCHEMA = "file string, first_doc_id long, last_doc_id long, n_docs long, n_tokens long, start long"

_TEXT_BYTES_PER_STEP = 4 << 20
_IDS_PER_STEP = 1 << 20
_FOOTER_BYTES = 32


def write_token_shards(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    shard_tokens: int = 1 << 24,
) -> DataFrame:
    """Tokenize each full text, append ``end_id``, write the shards to a new ``folder`` and return the manifest.

    A shard is closed at the first chunk boundary once it reaches ``shard_tokens`` tokens. A null or empty text produces
    only ``end_id``. Rows are not deduplicated, so a document repeated in a data mix is written once per occurrence.
    Rows with the same id are adjacent in a deterministic order, and null ids sort last. Other columns are ignored, and
    empty input produces no shards.
    """
    folder = qualify_path(docs.sparkSession, folder)
    sort_keys = col("doc_id").asc_nulls_last(), xxhash64("text")
    sorted_df = (
        select_id_and_text(docs)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        partition_id = TaskContext.get().partitionId()
        encode = text_encoder(tokenizer_file)
        encoded_chunks = (
            (chunk["doc_id"], _append_end_id(encode(chunk["text"]), end_id))
            for chunk in iter_chunks(batches, _TEXT_BYTES_PER_STEP)
        )
        token_offset = 0
        for shard_index, first_chunk in enumerate(encoded_chunks):
            file_name = f"{partition_id:06}-{shard_index:04}-{uuid.uuid4().hex}.s8b"
            doc_ids, n_tokens = write_shard(
                f"{folder}/shards/{file_name}",
                chain([first_chunk], encoded_chunks),
                shard_tokens,
            )
            yield [
                [file_name],
                doc_ids[:1],
                doc_ids[-1:],
                [len(doc_ids)],
                [n_tokens],
                [token_offset],
                [partition_id],
            ]
            token_offset += n_tokens

    shards_df = materialise(
        map_batches(sorted_df, write_partition, f"{MANIFEST_SCHEMA}, part int")
    )
    # The unpartitioned window for this running total only processes one row per task.
    totals_df = shards_df.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    offsets_df = totals_df.select(
        "part",
        (F.sum("total").over(Window.orderBy("part")) - col("total")).alias("earlier"),
    )
    manifest_df = shards_df.join(offsets_df, "part").withColumn(
        "start", col("start") + col("earlier")
    )
    return materialise(manifest_df.drop("part", "earlier"), f"{folder}/manifest")


def read_token_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``doc_id``, ``start`` (the global token offset), ``n_tokens`` and ``ids`` for each stored document.

    ``ids`` is a binary column of little-endian unsigned 32-bit integers, including the end-of-document id.
    """
    folder = qualify_path(spark, folder)
    manifest_df = (
        spark.read.schema(MANIFEST_SCHEMA)
        .parquet(f"{folder}/manifest")
        .select("file", "start")
    )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for row in chain.from_iterable(batch.to_pylist() for batch in batches):
            file_system, path = resolve_file_system(f"{folder}/shards/{row['file']}")
            with file_system.open_input_file(path) as file:
                for doc_ids, chunk_offset, token_ids in ShardReader.open(
                    file
                ).documents():
                    buffers = [
                        None,
                        pa.py_buffer(token_ids.offsets * 4),
                        pa.py_buffer(token_ids.values),
                    ]
                    binary_ids = pa.Array.from_buffers(
                        pa.large_binary(), len(token_ids), buffers
                    )
                    yield [
                        doc_ids,
                        row["start"] + chunk_offset + token_ids.offsets[:-1],
                        token_ids.sizes,
                        binary_ids,
                    ]

    repartitioned_df = manifest_df.repartition(max(manifest_df.count(), 1))
    return map_batches(
        repartitioned_df,
        read_partition,
        "doc_id long, start long, n_tokens long, ids binary",
    )


def _append_end_id(token_ids: RaggedArray, end_id: int) -> RaggedArray:
    return RaggedArray(
        np.insert(token_ids.values.view(np.uint32), token_ids.offsets[1:], end_id),
        sizes_to_offsets(token_ids.sizes + 1),
    )


def write_shard(
    path: str, chunks: Iterable[tuple[pa.Array, RaggedArray]], shard_tokens: int
) -> tuple[pa.Array, int]:
    """Write ``chunks`` of document and token ids until the shard is full. Return its document ids and token count."""
    file_system, path = resolve_file_system(path)
    file_system.create_dir(path.rpartition("/")[0])
    block_entries = []
    doc_id_chunks = []
    doc_sizes = []
    n_words = n_tokens = 0
    with file_system.open_output_stream(path) as file:
        for chunk_doc_ids, token_ids in chunks:
            words, word_offsets = simple8b.encode(token_ids.values)
            file.write(words.astype("<u8", copy=False))
            token_offsets = np.arange(len(word_offsets)) * simple8b.BLOCK_VALUES
            block_entries.append(
                np.column_stack([n_words + word_offsets, n_tokens + token_offsets])
            )
            # Copy the ids, because a slice would keep its entire batch of texts in memory.
            doc_id_chunks.append(pa.concat_arrays([chunk_doc_ids]))
            doc_sizes.append(token_ids.sizes)
            n_words, n_tokens = n_words + len(words), n_tokens + len(token_ids.values)
            if n_tokens >= shard_tokens:
                break
        doc_ids = pa.concat_arrays(doc_id_chunks)
        block_table = np.vstack([*block_entries, [n_words, n_tokens]])
        document_table = np.column_stack(
            [doc_ids.fill_null(0), doc_ids.is_null(), np.concatenate(doc_sizes)]
        )
        for table in (
            block_table,
            document_table,
            [n_words, len(block_table), len(doc_ids)],
        ):
            file.write(np.asarray(table, "<i8").tobytes())
        file.write(MAGIC)
    return doc_ids, n_tokens


@dataclass(frozen=True)
class ShardReader:
    """Random-access reader for a single shard file, usable with or without Spark."""

    file: pa.NativeFile
    block_words: np.ndarray
    block_ids: np.ndarray
    doc_ids: pa.Array
    doc_offsets: np.ndarray

    @classmethod
    def open(cls, file: pa.NativeFile) -> ShardReader:
        """Create a reader from the footer, block table and document table of an open file."""
        footer = file.read_at(_FOOTER_BYTES, max(file.size() - _FOOTER_BYTES, 0))
        if len(footer) < _FOOTER_BYTES or not footer.endswith(MAGIC):
            raise ValueError("This is not a complete token shard.")
        n_words, n_blocks, n_docs = np.frombuffer(footer, "<i8", 3).tolist()
        tables = np.frombuffer(
            file.read_at(8 * (2 * n_blocks + 3 * n_docs), 8 * n_words), "<i8"
        )
        blocks = tables[: 2 * n_blocks].reshape(-1, 2).T.copy()
        documents = tables[2 * n_blocks :].reshape(-1, 3).T
        return cls(
            file,
            *blocks,
            pa.array(documents[0], mask=documents[1] > 0),
            sizes_to_offsets(documents[2]),
        )

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids at offsets ``[start, stop)`` in this shard, reading only the blocks that hold them."""
        start_block = np.searchsorted(self.block_ids, start, "right") - 1
        stop_block = np.searchsorted(self.block_ids, stop)
        packed = self.file.read_at(
            8 * (self.block_words[stop_block] - self.block_words[start_block]),
            8 * self.block_words[start_block],
        )
        values = simple8b.decode(np.frombuffer(packed, "<u8"))
        return values[
            start - self.block_ids[start_block] : stop - self.block_ids[start_block]
        ].astype("<u4")

    def documents(self) -> Iterator[tuple[pa.Array, int, RaggedArray]]:
        """Yield all documents in bounded chunks, as tuples of document ids, starting token offset and token ids."""
        _, first_docs, doc_counts = np.unique(
            self.doc_offsets[:-1] // _IDS_PER_STEP,
            return_index=True,
            return_counts=True,
        )
        for first_doc, n_docs in zip(first_docs, doc_counts):
            offsets = self.doc_offsets[first_doc : first_doc + n_docs + 1]
            token_ids = RaggedArray(
                self.ids(offsets[0], offsets[-1]), offsets - offsets[0]
            )
            yield self.doc_ids.slice(first_doc, n_docs), offsets[0], token_ids
