"""Packing documents into fixed-length training sequences with almost no padding.

A document's ids are cut into whole windows of the sequence length; what is
left over (one piece shorter than a window) is packed with other leftovers by
the minimum bin slack method: take the longest piece left, and let a bitset
subset-sum choose the lengths that fill the rest of the window closest to
capacity. Only the counts per length matter for that choice, a table of at most
``window`` rows however large the corpus is, and a filling found once is used
as often as the counts allow.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.llm.ranks import total_before
from emporium.llm.tokens import CACHED_WORDS, encoder, shipped_tokenizer, tokenizer_path
from emporium.sources.files import SMALL_BATCH, read_source, scratch_table

WINDOW = 2048
END_ID = 1


def pieces(docs: DataFrame, tokenizer: str, window: int = WINDOW, end_id: int = END_ID, cached_words: int = CACHED_WORDS) -> DataFrame:
    """Each document's ids (and the end id) cut into windows: one row per piece.

    Null and empty texts have the end id alone. Columns: doc_id, start (ids of
    the document before the piece), length, ids_crc32 (of the ids as
    little-endian unsigned 32-bit integers), doc_tokens.
    """
    definition = shipped_tokenizer(docs.sparkSession, tokenizer)
    end = end_id.to_bytes(4, "little")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(definition.value, cached_words).encode
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = encode(text.as_py()) + end
                total = len(ids) // 4
                for start in range(0, total, window):
                    piece = ids[4 * start : 4 * (start + window)]
                    rows.append((doc_id, start, len(piece) // 4, zlib.crc32(piece), total))
            columns = list(zip(*rows)) or [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=names)

    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
    columns = docs.select(F.col("doc_id").cast("long"), "text")
    return columns.mapInArrow(cut, ", ".join(f"{n} long" for n in names))


def closest_filling(counts: np.ndarray, room: int) -> dict[int, int]:
    """How many pieces of each length fill ``room`` best, from ``counts[length]`` pieces.

    Bit s of ``sums`` says that some choice adds up to s. Each step adds a
    batch of 1, 2, 4 ... pieces of one length; the sums before each step are kept
    to trace the choice back. Ends as soon as the room can be filled exactly.
    """
    sums, steps, mask = 1, [], (1 << (room + 1)) - 1
    for length in np.flatnonzero(counts[: room + 1])[::-1].tolist():
        left, batch = min(int(counts[length]), room // length), 1
        while left:
            batch = min(batch, left)
            steps.append((sums, length, batch))
            sums |= sums << (length * batch) & mask
            left -= batch
            batch *= 2
        if sums >> room:
            break
    total, chosen = sums.bit_length() - 1, {}
    for before, length, batch in reversed(steps):
        if not before >> total & 1:
            total -= length * batch
            chosen[length] = chosen.get(length, 0) + batch
    return chosen


def plan_sequences(counts: np.ndarray) -> np.ndarray:
    """Where the pieces of each length go, from the number of pieces per length.

    ``counts[n]`` pieces have length n; the largest index is the window. Rows:
    length, first (number of the first piece of that length that the row
    covers), each (pieces of it in one sequence), sequence (the first one),
    offset. Every filling uses up a length or leaves less of it than one
    sequence takes, so the rows depend on the window, not on the corpus.
    """
    counts, window = counts.copy(), len(counts) - 1
    used, sequence, rows = np.zeros_like(counts), 0, []
    while counts.any():
        longest = int(np.flatnonzero(counts)[-1])
        counts[longest] -= 1
        chosen = closest_filling(counts, window - longest)
        counts[longest] += 1
        chosen[longest] = chosen.get(longest, 0) + 1
        times = min(int(counts[n]) // each for n, each in chosen.items())
        offset = 0
        for length, each in sorted(chosen.items(), reverse=True):
            rows.append((length, used[length], each, sequence, offset))
            used[length] += each * times
            counts[length] -= each * times
            offset += length * each
        sequence += times
    return np.array(sorted(rows), dtype=np.int64).reshape(-1, 5)


def pack(docs: DataFrame, tokenizer: str, window: int = WINDOW, end_id: int = END_ID, cached_words: int = CACHED_WORDS) -> DataFrame:
    """Packs all documents into sequences of at most ``window`` tokens.

    One row per piece: the columns of :func:`pieces` and sequence_id, offset
    (the piece's place in its sequence, without gaps). Other columns are
    ignored, repeated rows are packed as often as they occur, and an empty
    table gives no rows. Python workers keep the ids of ``cached_words`` words.
    """
    found = scratch_table(pieces(docs, tokenizer, window, end_id, cached_words), "pieces", SMALL_BATCH)
    counts = np.zeros(window + 1, dtype=np.int64)
    for length, n in found.groupBy("length").count().collect():  # at most one row per length
        counts[length] = n
    plan = docs.sparkSession.sparkContext.broadcast(plan_sequences(counts))
    piece = found.columns
    names = [*piece, "sequence_id", "offset"]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths, first, each, sequence, offset = plan.value.T
        keys = lengths << 48 | first
        for batch in batches:
            length, number = batch["length"].to_numpy(), batch["number"].to_numpy()
            row = np.searchsorted(keys, length << 48 | number, side="right") - 1
            turn, slot = np.divmod(number - first[row], each[row])
            columns = [batch[n] for n in piece]
            columns += [pa.array(sequence[row] + turn), pa.array(offset[row] + slot * length)]
            yield pa.RecordBatch.from_arrays(columns, names=names)

    numbered = total_before(found, ["length"], ["doc_id", "start", "ids_crc32"], F.lit(1), "number")
    return numbered.mapInArrow(place, ", ".join(f"{n} long" for n in names))


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's pieces and their places in sequences of 2,048 tokens."""
    return pack(read_source(spark, source_dir, "documents"), tokenizer_path())
