"""Token ids stored with as few bits as the vocabulary needs.

A token table is a Parquet folder on shared storage; Spark commits its files,
so a lost executor leaves no half-written one. A row is a block of whole
documents: their ids, packed with a fixed number of bits each, and the numbers
to find any of them. Shards follow ascending doc_id, blocks follow each other
inside a shard, and ``start`` says how many ids of the shard come before a block,
so a reader can fetch the ids at any position from one block.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emporium.llm.tokens import encoder, shipped_tokenizer, tokenizer_path
from emporium.sources.files import read_source, scratch_table

END_ID = 2
# A block is closed once it holds so many ids.
BLOCK_IDS = 1 << 18
BLOCKS = "shard long, start long, n_ids long, bits int, doc_ids array<long>, lengths array<long>, packed binary"


def pack_bits(ids: np.ndarray, bits: int) -> bytes:
    """Ids with ``bits`` bits each, the lowest first; 64 ids make ``bits`` 64-bit words."""
    lanes = np.zeros((-(-len(ids) // 64), 64), dtype="<u8")
    lanes.reshape(-1)[: len(ids)] = ids
    words = np.zeros((len(lanes), bits), dtype="<u8")
    for lane in range(64):
        word, shift = divmod(lane * bits, 64)
        words[:, word] |= lanes[:, lane] << np.uint64(shift)
        if shift + bits > 64:
            words[:, word + 1] |= lanes[:, lane] >> np.uint64(64 - shift)
    return words.tobytes()


def unpack_bits(packed: bytes, bits: int, first: int, n: int) -> np.ndarray:
    """``n`` ids from position ``first``, touching only the words that hold them."""
    begin, end = first // 64, -(-(first + n) // 64)
    words = np.frombuffer(packed, dtype="<u8")[begin * bits : end * bits].reshape(-1, bits)
    lanes, mask = np.empty((len(words), 64), dtype="<u4"), np.uint64((1 << bits) - 1)
    for lane in range(64):
        word, shift = divmod(lane * bits, 64)
        value = words[:, word] >> np.uint64(shift)
        if shift + bits > 64:
            value = value | words[:, word + 1] << np.uint64(64 - shift)
        lanes[:, lane] = value & mask
    return lanes.reshape(-1)[first - begin * 64 :][:n]


def id_bits(tokenizer: str) -> int:
    """Bits that hold every id of the tokenizer file's vocabulary."""
    with open(tokenizer, encoding="utf-8") as file:
        definition = json.load(file)
    ids = [*definition["model"]["vocab"].values(), *(t["id"] for t in definition["added_tokens"])]
    return max(1, max(ids).bit_length())


def token_blocks(docs: DataFrame, tokenizer: str, end_id: int = END_ID) -> DataFrame:
    """Blocks of packed ids of all documents in ascending doc_id order, ready to be written.

    Each document ends with ``end_id``; null and empty texts have it alone. A
    null doc_id comes first, repeated rows are kept, other columns are ignored.
    """
    definition, bits = shipped_tokenizer(docs.sparkSession, tokenizer), id_bits(tokenizer)
    end = end_id.to_bytes(4, "little")
    schema = pa.schema([("shard", pa.int64()), ("start", pa.int64()), ("n_ids", pa.int64()), ("bits", pa.int32()),
                        ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())), ("packed", pa.binary())])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, shard, start = encoder(definition.value).encode, TaskContext.get().partitionId(), 0
        doc_ids, texts, held = [], [], 0

        def block() -> pa.RecordBatch:
            row = {"shard": shard, "start": start, "n_ids": held, "bits": bits, "doc_ids": doc_ids,
                   "lengths": [len(t) // 4 for t in texts],
                   "packed": pack_bits(np.frombuffer(b"".join(texts), dtype="<u4"), bits)}
            return pa.RecordBatch.from_pylist([row], schema=schema)

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                doc_ids.append(doc_id)
                texts.append(encode(text.as_py()) + end)
                held += len(texts[-1]) // 4
                if held >= BLOCK_IDS:
                    yield block()
                    start, doc_ids, texts, held = start + held, [], [], 0
        if texts:
            yield block()

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id")
    return ordered.sortWithinPartitions("doc_id").mapInArrow(write, BLOCKS)


def read_documents(blocks: DataFrame) -> DataFrame:
    """Documents of a token table: doc_id, start (ids of all documents before it), n_tokens, ids.

    ``ids`` holds little-endian unsigned 32-bit integers.
    """
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = blocks.groupBy("shard").agg(F.sum("n_ids").alias("n"))  # one row per written file
    shards = shards.select("shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("shard_start"))
    schema = "doc_id long, start long, n_tokens long, ids binary"

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                block = {name: batch[name][row].as_py() for name in batch.schema.names}
                ids = unpack_bits(block["packed"], block["bits"], 0, block["n_ids"]).tobytes()
                ends = np.cumsum(block["lengths"])
                starts = ends - block["lengths"]
                texts = [ids[4 * a : 4 * b] for a, b in zip(starts.tolist(), ends.tolist())]
                columns = [pa.array(block["doc_ids"], pa.int64()), pa.array(starts + block["start"]),
                           pa.array(block["lengths"], pa.int64()), pa.array(texts, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "start", "n_tokens", "ids"])

    # One row per written file: small enough to send to every task, so that the blocks stay where they are.
    placed = blocks.join(F.broadcast(shards), "shard").withColumn("start", F.col("start") + F.col("shard_start"))
    return placed.select("start", "n_ids", "bits", "doc_ids", "lengths", "packed").mapInArrow(unpack, schema)


def ids_at(blocks: DataFrame, shard: int, position: int, n: int) -> np.ndarray:
    """``n`` ids of a shard from ``position``, read from the blocks that hold them alone."""
    found = blocks.where((F.col("shard") == shard) & (F.col("start") < position + n)
                         & (F.col("start") + F.col("n_ids") > position)).orderBy("start").collect()
    parts = [np.empty(0, dtype="<u4")]
    for b in found:
        first = max(0, position - b.start)
        parts.append(unpack_bits(b.packed, b.bits, first, min(b.n_ids, position + n - b.start) - first))
    return np.concatenate(parts)


def encoded_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Writes the ids of every document to a token table and lists the documents read back from it."""
    blocks = scratch_table(token_blocks(read_source(spark, source_dir, "documents"), tokenizer_path()), "tokens")
    return read_documents(blocks).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
