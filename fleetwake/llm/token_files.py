"""Compact binary shards of token IDs, for a trainer to read in document order.

Token IDs are replaced by their frequency rank in the corpus, so that common tokens take a
single byte in Stream VByte encoding. A dataset is a directory containing:

- `ids_by_rank.bin`: the token ID for each rank, as little-endian 32-bit integers.
- `shard-N.bin`, where N is the shard's global token offset: blocks of documents sorted by `doc_id`
  within and across shards. A block holds its document count and the CRC-32 of its body (32 bits
  each), one `DOCUMENT_DTYPE` entry per document, and the Stream VByte-encoded ranks.
- `blocks/`: a Parquet index of the blocks. It is written last, so it marks the dataset as complete.
"""

import struct
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline, xxhash64

from fleetwake.llm import arrays, stream_vbyte
from fleetwake.llm.columns import select_id_and_text
from fleetwake.llm.token_encoder import encoder_for
from fleetwake.llm.workspace import (
    Batches,
    map_batches,
    create_output_dir,
    staging,
    open_task_input,
    task_output,
    write_table,
)
from fleetwake.session import get_shuffle_partitions
from fleetwake.sources.files import Location

RANKS_FILE = "ids_by_rank.bin"
INDEX_FOLDER = "blocks"
INDEX_SCHEMA = "file string, offset long, n_bytes long, start long, n_tokens long"
ENCODED_BLOCK_SCHEMA = (
    "task long, start long, n_tokens long, documents binary, ids binary,"
    " counts array<struct<id: long, uses: long>>"
)
BLOCK_HEADER = struct.Struct("<II")
DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<u4")])


def write_token_files(
    docs: DataFrame, path: str, tokenizer_file: str, end_id: int
) -> None:
    """Tokenize texts with a `tokenizers` file, append `end_id` to each, and write shards to `path`.

    `path` must not exist. A null or empty text yields only `end_id`. Null `doc_id`s sort first,
    ties are broken by text hash, and duplicate rows are kept. Equally frequent tokens are ranked
    by token ID.
    """
    spark = docs.sparkSession
    definition = spark.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )
    folder = create_output_dir(spark, path)
    sort_keys = [col("doc_id"), xxhash64("text")]
    sorted_docs = (
        select_id_and_text(docs)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    with staging(spark) as stage:
        # Ranks are known only once the whole corpus is tokenized, so stage the compressed IDs.
        encoded_blocks = stage(
            map_batches(
                sorted_docs,
                partial(_encode_blocks, definition, end_id),
                ENCODED_BLOCK_SCHEMA,
            )
        )
        token_counts = (
            encoded_blocks.select(inline("counts"))
            .groupBy("id")
            .agg(F.sum("uses").alias("uses"))
        )
        ranked = token_counts.toArrow().sort_by(
            [("uses", "descending"), ("id", "ascending")]
        )
        ids_by_rank = ranked["id"].to_numpy().astype("<u4")
        (folder / RANKS_FILE).write_bytes(ids_by_rank.tobytes())
        tokens_per_task = dict(
            sorted(encoded_blocks.groupBy("task").agg(F.sum("n_tokens")).collect())
        )
        task_starts = dict(
            zip(
                tokens_per_task,
                arrays.lengths_to_offsets([*tokens_per_task.values()]).tolist(),
            )
        )
        write_partition = partial(_write_shards, str(folder), ids_by_rank, task_starts)
        write_table(
            map_batches(encoded_blocks.drop("counts"), write_partition, INDEX_SCHEMA),
            folder / INDEX_FOLDER,
        )


def read_token_files(
    spark: SparkSession, path: str, with_ids: bool = True
) -> DataFrame:
    """Read each document's `doc_id`, global token offset `start`, `n_tokens`, `ids_crc32` and `ids`.

    The checksum covers the decoded IDs as little-endian 32-bit integers. Audits that only need
    the checksum can pass `with_ids=False` to omit `ids`. A corrupt block raises an error.
    """
    folder = Location.at(spark, path)
    ids_by_rank = np.frombuffer((folder / RANKS_FILE).read_bytes(), "<u4")
    block_index = spark.read.schema(INDEX_SCHEMA).parquet(str(folder / INDEX_FOLDER))
    return map_batches(
        block_index.repartition(get_shuffle_partitions(spark), "start"),
        partial(_read_blocks, str(folder), ids_by_rank, with_ids),
        "doc_id long, start long, n_tokens long, ids_crc32 long"
        + ", ids array<int>" * with_ids,
    )


def _encode_blocks(definition: Broadcast, end_id: int, batches: Batches) -> Batches:
    """Yield one row per block, with its unranked token IDs and partition-relative `start` offset."""
    start = 0
    for batch in batches:
        ids, offsets = encoder_for(definition.value).encode(batch["text"])
        ids = np.insert(ids, offsets[1:], end_id).astype("<u4")
        documents = np.empty(len(batch), DOCUMENT_DTYPE)
        documents["doc_id"] = batch["doc_id"].fill_null(0).to_numpy()
        documents["has_id"] = batch["doc_id"].is_valid().to_numpy(zero_copy_only=False)
        documents["n_tokens"] = np.diff(offsets) + 1
        frequencies = np.bincount(ids)
        counts = pa.StructArray.from_arrays(
            [np.flatnonzero(frequencies), frequencies[frequencies > 0]], ["id", "uses"]
        )
        yield pa.record_batch(
            {
                "task": [TaskContext.get().partitionId()],
                "start": [start],
                "n_tokens": [len(ids)],
                "documents": [documents.tobytes()],
                "ids": [zstandard.compress(stream_vbyte.encode(ids), 1)],
                "counts": arrays.to_list_array(counts, np.array([0, len(counts)])),
            }
        )
        start += len(ids)


def _write_shards(
    folder: str, ids_by_rank: np.ndarray, task_starts: dict[int, int], batches: Batches
) -> Batches:
    rank_by_id = np.zeros(ids_by_rank.max(initial=0) + 1, np.uint32)
    rank_by_id[ids_by_rank] = np.arange(len(ids_by_rank))
    for filename, encoded_blocks in groupby(
        _assign_blocks_to_shards(batches, task_starts), itemgetter("file")
    ):
        with task_output(
            f"{folder}/{filename}", TaskContext.get().taskAttemptId()
        ) as shard:
            for encoded in encoded_blocks:
                ids = stream_vbyte.decode(
                    zstandard.decompress(encoded["ids"]), encoded["n_tokens"]
                )
                body = encoded["documents"] + stream_vbyte.encode(rank_by_id[ids])
                n_documents = len(encoded["documents"]) // DOCUMENT_DTYPE.itemsize
                block = BLOCK_HEADER.pack(n_documents, zlib.crc32(body)) + body
                byte_range = {
                    "file": filename,
                    "offset": shard.tell(),
                    "n_bytes": shard.write(block),
                }
                token_range = {
                    "start": encoded["start"],
                    "n_tokens": encoded["n_tokens"],
                }
                yield pa.RecordBatch.from_pylist([byte_range | token_range])


def _assign_blocks_to_shards(
    batches: Batches, task_starts: dict[int, int]
) -> Iterator[dict]:
    """Convert each block's `start` to a global offset and assign one `file` per contiguous run."""
    filename = end = None
    for block in arrays.iter_records(batches):
        start = task_starts[block["task"]] + block["start"]
        if start != end:
            filename = f"shard-{start:016d}.bin"
        end = start + block["n_tokens"]
        yield block | {"start": start, "file": filename}


def _read_blocks(
    folder: str, ids_by_rank: np.ndarray, with_ids: bool, batches: Batches
) -> Batches:
    for index_entry in arrays.iter_records(batches):
        with open_task_input(path := f"{folder}/{index_entry['file']}") as shard:
            block = memoryview(
                shard.read_at(index_entry["n_bytes"], index_entry["offset"])
            )
        (n_documents, checksum), body = (
            BLOCK_HEADER.unpack_from(block),
            block[BLOCK_HEADER.size :],
        )
        if zlib.crc32(body) != checksum:
            raise ValueError(
                f"The block at byte {index_entry['offset']} of {path} is damaged."
            )
        documents = np.frombuffer(body, DOCUMENT_DTYPE, n_documents)
        offsets = arrays.lengths_to_offsets(documents["n_tokens"])
        ids = ids_by_rank[stream_vbyte.decode(body[documents.nbytes :], offsets[-1])]
        columns = {
            "doc_id": pa.array(documents["doc_id"].copy(), mask=~documents["has_id"]),
            "start": index_entry["start"] + offsets[:-1],
            "n_tokens": np.diff(offsets),
            "ids_crc32": [
                zlib.crc32(doc_tokens) for doc_tokens in np.split(ids, offsets[1:-1])
            ],
        }
        if with_ids:
            columns["ids"] = arrays.to_list_array(ids.astype(np.int32), offsets)
        yield pa.record_batch(columns)
