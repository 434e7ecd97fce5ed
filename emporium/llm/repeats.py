"""Passages that occur more than once, removed byte by byte.

A byte goes if it lies in any string of ``LENGTH`` bytes that also starts elsewhere, in the
same document or another one. Such strings are found with suffix arrays, each over a bounded share of the corpus:

1. A string is keyed by the smallest hash among its pieces of ``PIECE`` bytes, so equal strings
   have equal keys. Neighbouring strings mostly share their key; the stretch of text they cover is a segment.
   Segments whose key occurs once go, and equal segments are merged and counted.
2. The segments of a key are sorted in one task, by the two-stage method: only suffixes that are smaller
   than the one behind them are compared, the rest follow from a scan over the buckets of first
   bytes. Neighbours in that order with a common prefix of ``LENGTH`` bytes are repeats.
3. Keys with more text than a task should hold are split down to single strings, whose hashes are counted.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.sources.files import read_source, scratch_table

# Bytes of a repeated string, and of the pieces that key it.
LENGTH = 400
PIECE = 128
# Starts of strings in a segment at most, and in the part of a text that is hashed at a time.
STARTS = LENGTH - PIECE + 1
PART_STARTS = 1 << 20
# Bytes of text that are sorted at a time.
BLOCK = 1 << 19
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
BYTE_CODES = np.random.default_rng(3).integers(1, 1 << 63, 256, dtype=np.uint64)
RANGES = "array<struct<first: int, last: int>>"


def window_hashes(raw: np.ndarray, length: int) -> np.ndarray:
    """64-bit hash of the ``length`` bytes from each place on. Hashes of doubled length come from two shorter ones."""
    value, span = BYTE_CODES[raw], 1
    while span < length:
        step = min(span, length - span)
        value = value[:-step] * MULTIPLIER + value[step:]
        value ^= value >> np.uint64(29)
        span += step
    return value * MULTIPLIER


def window_minima(value: np.ndarray, length: int) -> np.ndarray:
    """Smallest of the ``length`` values from each place on."""
    span = 1
    while span < length:
        step = min(span, length - span)
        value, span = np.minimum(value[:-step], value[step:]), span + step
    return value


def _segments(raw: np.ndarray) -> Iterator[tuple[int, int, int, int, bool]]:
    """key, content (a hash of the segment's bytes), start, starts, again (its key's piece occurs twice in it)."""
    for begin in range(0, len(raw) - LENGTH + 1, PART_STARTS):
        part = raw[begin : begin + PART_STARTS + LENGTH - 1]
        pieces = window_hashes(part, PIECE)
        keys = window_minima(pieces, STARTS)
        edges = np.concatenate(([0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)])).tolist()
        signed, content = keys.view(np.int64), part.tobytes()
        for first, end in zip(edges, edges[1:]):
            for start in range(first, end, STARTS):
                stop = min(end, start + STARTS)
                digest = hashlib.blake2b(content[start : stop + LENGTH - 1], digest_size=8).digest()
                again = np.count_nonzero(pieces[start : stop + STARTS - 1] == keys[start]) > 1
                yield int(signed[start]), int.from_bytes(digest, "little", signed=True), begin + start, stop - start, again


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["doc_id", "version", "key", "content", "start", "starts", "again"]
    types = [pa.int64()] * 4 + [pa.int32()] * 2 + [pa.bool_()]
    for batch in batches:
        rows = [(doc_id, version, *found) for doc_id, version, text in zip(*(batch[c].to_pylist() for c in ("doc_id", "version", "text")))
                for found in _segments(np.frombuffer(text.encode(), dtype=np.uint8))]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)


def _slice(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of the wanted segments of each text."""
    for batch in batches:
        for text, wanted in zip(batch["text"], batch["wanted"]):
            raw, wanted = text.as_py().encode(), wanted.values.flatten()
            pieces = [raw[start : start + starts + LENGTH - 1] for start, starts in zip(wanted[2].to_pylist(), wanted[3].to_pylist())]
            yield pa.RecordBatch.from_arrays([wanted[0], wanted[1], wanted[4], pa.array(pieces, pa.binary())], names=["key", "content", "large", "bytes"])


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Starts of all suffixes in order, as far as their first ``LENGTH`` bytes tell it.

    Only suffixes smaller than their successor are compared. A larger one stands in its bucket in the order of
    its successor, which a scan over the buckets of first bytes meets before it.
    """
    turns = np.flatnonzero(text[1:] != text[:-1])
    smaller = np.repeat(text[turns] < text[turns + 1], np.diff(turns, prepend=-1))
    compared = np.flatnonzero(smaller)
    compared = compared[np.argsort(strings_at(text, compared), kind="stable")]
    ends = np.searchsorted(text[compared], np.arange(257))
    larger: list[list[np.ndarray]] = [[] for _ in range(256)]
    larger[text[-1]].append(np.array([len(text) - 1]))
    order = []
    for byte in range(256):
        bucket = [np.concatenate(larger[byte])] if larger[byte] else []
        while bucket and len(bucket[-1]):  # in a run of one byte the successor is in the same bucket
            before = bucket[-1][bucket[-1] > 0] - 1
            bucket.append(before[text[before] == byte])
        bucket.append(compared[ends[byte] : ends[byte + 1]])
        found = np.concatenate(bucket)
        order.append(found)
        before = found[found > 0] - 1
        before = before[text[before] > byte]
        before = before[np.argsort(text[before], kind="stable")]
        firsts = np.flatnonzero(np.diff(text[before], prepend=byte))
        for group in np.split(before, firsts[1:]) if len(before) else []:
            larger[text[group[0]]].append(group)
    return np.concatenate(order)


def strings_at(text: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The ``LENGTH`` bytes from each start on, zeros behind the end."""
    padded = np.concatenate((text, np.zeros(LENGTH, np.uint8)))
    return np.lib.stride_tricks.sliding_window_view(padded, LENGTH)[starts].view(f"S{LENGTH}").ravel()


def repeated_starts(segments: list[bytes]) -> list[list[dict[str, int]]]:
    """Ranges of starts in each segment at which a string of ``LENGTH`` bytes begins that also begins elsewhere in them."""
    sizes = np.array([len(s) for s in segments])
    text, offsets = np.frombuffer(b"".join(segments), dtype=np.uint8), np.cumsum(sizes) - sizes
    whole = np.arange(len(text)) <= np.repeat(offsets + sizes - LENGTH, sizes)
    order = suffix_order(text)
    order = order[whole[order]]
    same = np.empty(max(0, len(order) - 1), bool)
    for i in range(0, len(same), BLOCK // 8):
        found = strings_at(text, order[i : i + BLOCK // 8 + 1])
        same[i : i + BLOCK // 8] = found[1:] == found[:-1]
    repeated = np.zeros(len(text) + 1, np.int8)
    repeated[order[1:][same]] = repeated[order[:-1][same]] = 1
    edges = np.diff(repeated, prepend=0)  # a segment's last starts are never whole, so no range crosses segments
    firsts, lasts = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1) - 1
    owner = np.searchsorted(offsets, firsts, side="right") - 1
    ranges: list[list[dict[str, int]]] = [[] for _ in segments]
    for i, first, last in zip(owner.tolist(), (firsts - offsets[owner]).tolist(), (lasts - offsets[owner]).tolist()):
        ranges[i].append({"first": first, "last": last})
    return ranges


def _sort_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorts the segments of as many whole keys at a time as a block holds; rows come in the order of their keys."""
    block, group, held, size = [], [], 0, 0

    def found(rows: list[tuple]) -> pa.RecordBatch:
        keys, contents, segments = zip(*rows)
        ranges = pa.array(repeated_starts(segments), pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())])))
        return pa.RecordBatch.from_arrays([pa.array(keys), pa.array(contents), ranges], names=["key", "content", "ranges"])

    for batch in batches:
        for row in zip(*(batch[c].to_pylist() for c in ("key", "content", "bytes"))):
            if group and row[0] != group[0][0]:
                if block and held + size > BLOCK:
                    yield found(block)
                    block, held = [], 0
                block, held, group, size = block + group, held + size, [], 0
            group.append(row)
            size += len(row[2])
    if block and held + size > BLOCK:
        yield found(block)
        block = []
    if block or group:
        yield found(block + group)


def _single_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for key, content, segment in zip(*(batch[c].to_pylist() for c in ("key", "content", "bytes"))):
            strings = window_hashes(np.frombuffer(segment, dtype=np.uint8), LENGTH).view(np.int64)
            columns = [np.full(len(strings), key), np.full(len(strings), content), np.arange(len(strings), dtype=np.int32), strings]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["key", "content", "start", "string"])


def _ranges_of_large(segments: DataFrame) -> DataFrame:
    """key, content, ranges for keys with too much text to sort at once: every string counts by its hash."""
    strings = scratch_table(segments.mapInArrow(_single_strings, "key long, content long, start int, string long"), "strings")
    repeated = strings.groupBy("key", "string").count().where("count > 1").select("key", "string")
    own = F.collect_list(F.struct(F.col("start").alias("first"), F.col("start").alias("last")))
    return strings.join(repeated, ["key", "string"], "left_semi").groupBy("key", "content").agg(own.alias("ranges"))


def repeated_ranges(docs: DataFrame) -> DataFrame:
    """Where strings that also start elsewhere begin: doc_id, version, ranges (array of first and last start).

    ``docs`` has doc_id, version and text, none of them null; rows may repeat. Texts without such strings have no row.
    """
    document = ["doc_id", "version"]
    columns = "doc_id long, version long, key long, content long, start int, starts int, again boolean"
    every = scratch_table(docs.mapInArrow(_cut, columns), "segments")
    shared = every.groupBy("key").agg(F.count("*").alias("n"), F.max("again").alias("again")).where("n > 1 OR again").select("key")
    segments = scratch_table(every.join(shared, "key", "left_semi"), "shared-segments")

    home = F.min(F.struct(*document, "start")).alias("home")
    texts = scratch_table(segments.groupBy("key", "content").agg(
        F.count("*").alias("n"), F.max("starts").alias("starts"), F.max("again").alias("again"), home), "distinct-segments")
    amount = F.sum(F.col("starts") + LENGTH - 1)
    sorted_keys = texts.groupBy("key").agg((amount > BLOCK).alias("large"), F.count("*").alias("texts"), F.max("again").alias("again"))
    open_texts = texts.select("key", "content", "starts", "home").join(sorted_keys.where("texts > 1 OR again").select("key", "large"), "key")
    wanted = F.collect_list(F.struct("key", "content", "home.start", "starts", "large")).alias("wanted")
    asked = open_texts.groupBy("home.doc_id", "home.version").agg(wanted)
    one = docs.join(asked, document)
    bytes_of = scratch_table(one.select("text", "wanted").mapInArrow(_slice, "key long, content long, large boolean, bytes binary"), "bytes")

    small = bytes_of.where("NOT large").repartition("key").sortWithinPartitions("key")
    alone = small.select("key", "content", "bytes").mapInArrow(_sort_blocks, f"key long, content long, ranges {RANGES}")
    whole = F.array(F.struct(F.lit(0).alias("first"), (F.col("starts") - 1).alias("last")))
    copied = texts.where("n > 1").select("key", "content", whole.alias("ranges"))
    found = scratch_table(alone.union(_ranges_of_large(bytes_of.where("large"))).where("size(ranges) > 0").union(copied), "ranges")
    placed = segments.join(found, ["key", "content"]).select(*document, F.expr(
        "transform(ranges, r -> struct(start + r.first AS first, start + r.last AS last))").alias("ranges"))
    return placed.groupBy(*document).agg(F.flatten(F.collect_list("ranges")).alias("ranges"))


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"]
    for batch in batches:
        rows = []
        for text, ranges in zip(batch["text"], batch["ranges"]):
            raw, removed, spans = text.as_py().encode(), 0, 0
            size = len(raw)
            if ranges.is_valid:
                firsts, lasts = (column.to_numpy() for column in ranges.values.flatten())
                change = np.bincount(firsts, minlength=size + 1) - np.bincount(lasts + LENGTH, minlength=size + 1)
                covered = np.cumsum(change[:-1]) > 0
                removed, spans = int(covered.sum()), int(np.count_nonzero(np.diff(covered, prepend=False) & covered))
                raw = np.frombuffer(raw, dtype=np.uint8)[~covered].tobytes()
            rows.append((size, removed, spans, raw))
        columns = zip(*rows) if rows else [()] * 4
        types = [pa.int64()] * 3 + [pa.binary()]
        yield pa.RecordBatch.from_arrays([batch["doc_id"], *(pa.array(c, t) for c, t in zip(columns, types))], names=names)


def without_repeats(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_bytes, n_removed, n_spans (runs removed), kept (the bytes left).

    Every occurrence of a repeated string goes, the first one too, so texts with a copy of at least
    ``LENGTH`` bytes end up empty; a row that repeats another is such a copy. A cut may fall inside a
    character, which is why ``kept`` is binary. A null text counts as empty. Other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    missing = F.lit(-(1 << 63)).cast("long")
    rows = docs.select(F.coalesce(F.col("doc_id").cast("long"), missing).alias("doc_id"), F.xxhash64(text).alias("version"), text.alias("text"))
    found = rows.join(repeated_ranges(rows), ["doc_id", "version"], "left").select("doc_id", "text", "ranges")
    kept = found.mapInArrow(_remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
    return kept.withColumn("doc_id", F.when(F.col("doc_id") != missing, F.col("doc_id")))


def unrepeated_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of every document without the passages that occur more than once."""
    kept = without_repeats(read_source(spark, source_dir, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
