"""Exact duplicates, found through an extendible hash index.

Texts are indexed by a 64-bit hash. Entries with the same hash are chained,
and only texts whose bytes are equal count as copies. Copies are merged
inside every input partition before any shuffle, so a text repeated in a third of the
corpus is one entry per partition. A directory over the leading hash bits names
the bucket of each key: it doubles as long as some bucket holds too many entries
and splits only those. Buckets are contiguous key ranges; the index is stored in
that order, each range by one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.operators.dedupe import keep_first, nulls_last
from emporium.sources.files import read_source, scratch_table

# A bucket with more entries is split, down to 2 ** DIRECTORY_BITS buckets.
BUCKET_ENTRIES = 1_000_000
DIRECTORY_BITS = 12


def _slot() -> Column:
    """Place of a key in the fully doubled directory: its leading bits."""
    return F.shiftrightunsigned("key", 64 - DIRECTORY_BITS)


def bucket_directory(entries: DataFrame, bucket_entries: int = BUCKET_ENTRIES) -> DataFrame:
    """Bucket of every slot that has entries: slot, bucket (its first slot), depth (bits it shares).

    A bucket at depth d holds the keys with the same d leading bits. Each slot
    takes the shallowest bucket that is not overfull; at most 4,096 rows.
    """
    slots = entries.groupBy(_slot().alias("slot")).agg(F.count("*").alias("n"))
    depths = slots.withColumn("depth", F.explode(F.sequence(F.lit(0), F.lit(DIRECTORY_BITS)))).withColumn(
        "bucket", F.expr(f"shiftleft(shiftright(slot, {DIRECTORY_BITS} - depth), {DIRECTORY_BITS} - depth)")
    )
    sizes = depths.groupBy("depth", "bucket").agg(F.sum("n").alias("size"))
    fits = (F.col("size") <= bucket_entries) | (F.col("depth") == DIRECTORY_BITS)
    chosen = depths.join(sizes.where(fits), ["depth", "bucket"]).groupBy("slot")
    return chosen.agg(F.min_by("bucket", "depth").alias("bucket"), F.min("depth").alias("depth"))


def build_index(docs: DataFrame, bucket_entries: int = BUCKET_ENTRIES) -> DataFrame:
    """The stored index, one entry per distinct text: bucket, key, text_sha256, keep_id, copies.

    ``keep_id`` is the largest doc_id of the copies. Null texts count as empty.
    """
    text = F.coalesce("text", F.lit(""))
    # Grouping by key and text chains the texts of a key and compares their bytes.
    chained = docs.select("doc_id", text.alias("text")).groupBy(F.xxhash64("text").alias("key"), "text")
    entries = scratch_table(
        chained.agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("copies"))
        .select("key", F.sha2("text", 256).alias("text_sha256"), "keep_id", "copies"),
        "entries",
    )
    directory = F.broadcast(bucket_directory(entries, bucket_entries).select("slot", "bucket"))
    owned = entries.withColumn("slot", _slot()).join(directory, "slot").drop("slot")
    return scratch_table(owned.repartitionByRange("bucket", "key").sortWithinPartitions("bucket", "key"), "index")


def duplicate_report(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256.

    Of equal texts the row with the largest doc_id stays. Texts are compared as
    they are; a null one counts as empty. Rows without doc_id give way to any
    other copy. Rows that repeat a doc_id and its text are marked alike.
    Other columns are ignored.
    """
    copied = build_index(docs).where("copies > 1").select("key", "text_sha256", "keep_id", "copies")
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", F.xxhash64(text).alias("key"), F.sha2(text, 256).alias("text_sha256"))
    # Most rows of a hot text meet one entry; adaptive execution splits them over tasks.
    found = rows.join(copied, ["key", "text_sha256"], "left")
    keep = F.when(F.col("copies").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return found.select(
        "doc_id", keep.alias("keep_id"), F.coalesce("copies", F.lit(1)).alias("group_size"),
        F.col("doc_id").eqNullSafe(keep).alias("kept"), "text_sha256",
    )


def without_copies(docs: DataFrame, bucket_entries: int = BUCKET_ENTRIES) -> DataFrame:
    """The documents without exact copies, in their own columns.

    Keeps the rows that the index names, as :func:`duplicate_report` marks them,
    and one of rows that repeat a doc_id and its text.
    """
    # Joining on the document as well deals the copies of a hot text to many tasks.
    place, own = ["_id", "_key", "_sha256"], F.coalesce("text", F.lit(""))
    named = build_index(docs, bucket_entries).select(_id_or_least("keep_id").alias("_id"), F.col("key").alias("_key"), F.col("text_sha256").alias("_sha256"))
    rows = docs.withColumns({"_id": _id_or_least("doc_id"), "_key": F.xxhash64(own), "_sha256": F.sha2(own, 256)})
    kept = keep_first(rows.join(named, place, "left_semi"), place, nulls_last("doc_id"), order_is_unique=True)
    return kept.select(*docs.columns)


def _id_or_least(name: str) -> Column:
    """A document's id; a missing one gives way to any other."""
    return F.coalesce(F.col(name), F.lit(-(1 << 63)))


def exact_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which documents are exact copies, and which copy of each text stays."""
    return duplicate_report(read_source(spark, source_dir, "documents"))
