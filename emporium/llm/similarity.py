"""Documents that share most of their wording, found without comparing all pairs.

A document is the set of its five-word shingles; two are linked when the sets
have a Jaccard similarity of at least 0.8. Such sets must share tokens among the first few
under any order of the tokens. Several orders are used, and a document or pair has to
pass all of them before sets are compared:

1. By ascending and by descending hash. Most of a document's first tokens under these two
   orders must occur in other documents too, or it has no partner at all.
2. By frequency, rarest first, among the documents left. Only documents that
   share one of their rarest tokens are candidates.

In a large group of near copies almost every pair would be a candidate. So each
document is first compared with the most typical one that it shares a rare token with;
the documents of one typical one are a family. Links within a family are then
found in blocks, and pairs are only formed between documents that are neither connected nor of one family.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emporium.llm.components import connected_components
from emporium.sources.files import SMALL_BATCH, read_source, scratch_table

WORDS = 5
# Similarity of linked sets, as a percentage.
LEAST_PERCENT = 80
# Sets of a family that a task holds at a time on each side of a comparison, and the tokens in them.
FAMILY_BLOCK = 2048
FAMILY_BLOCK_TOKENS = 1 << 22
# Size of the table that tells which texts are worth moving: 8 MB.
FILTER_BITS = 1 << 26
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
SPACES = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
# A random number for each byte (none for white space) and for each place in a word.
BYTE_CODES = np.random.default_rng(1).integers(1, 1 << 63, 256, dtype=np.uint64) * ~SPACES
PLACE_CODES = np.random.default_rng(2).integers(1, 1 << 63, 4096, dtype=np.uint64) | np.uint64(1)


def _mixed(value: np.ndarray) -> np.ndarray:
    value = (value ^ (value >> np.uint64(32))) * MULTIPLIER
    return value ^ (value >> np.uint64(29))


def shingles(text: str | None) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct five-word shingles of a whole text.

    A-Z are lower-cased; words are separated by ASCII white space. With fewer words
    the whole sequence is one shingle; without words there is none.
    """
    raw = np.frombuffer((text or "").encode().lower(), dtype=np.uint8)
    inside = ~SPACES[raw]
    starts = np.flatnonzero(inside & np.concatenate(([True], ~inside[:-1]))) if len(raw) else raw
    if not len(starts):
        return np.empty(0, dtype=np.uint64)
    place = np.arange(starts[0], len(raw)) - np.repeat(starts, np.diff(starts, append=len(raw)))
    weight = PLACE_CODES[place & 4095] * (2 * (place >> 12) + 1).astype(np.uint64)
    words = _mixed(np.add.reduceat(BYTE_CODES[raw[starts[0] :]] * weight, starts - starts[0]))
    size = min(WORDS, len(words))
    value = np.full(len(words) - size + 1, size, dtype=np.uint64)
    for i in range(size):
        value = _mixed(value + words[i : len(words) - size + 1 + i])
    return np.unique(value)


def prefix_length(n: int) -> int:
    """How many tokens of a set of ``n`` must be looked at, under any order, to meet one of every partner."""
    return n - -(-LEAST_PERCENT * n // 100) + 1


def _first_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The first tokens of each document under both hash orders, each token once a batch.

    Rows of tokens: doc_id is the only document of the batch that has it, else null. A token
    that many documents have thus makes one row a batch. Rows of documents: n_shingles, shared
    (first tokens that another document of the batch has) and a hash in place of the token.
    """
    for batch in batches:
        sets = [shingles(text.as_py()) for text in batch["text"]]
        lengths = [prefix_length(len(s)) if len(s) else 0 for s in sets]
        firsts = [s if 2 * p >= len(s) else np.concatenate((s[:p], s[-p:])) for s, p in zip(sets, lengths)]
        own = np.repeat(np.arange(len(sets)), [len(f) for f in firsts])
        tokens, first, back, times = np.unique(
            np.concatenate(firsts), return_index=True, return_inverse=True, return_counts=True)
        shared = np.bincount(own, weights=times[back] > 1, minlength=len(sets)).astype(np.int64)
        ids = batch["doc_id"]
        holders = ids.take(pa.array(own[first]))
        alone = pa.compute.if_else(pa.array(times == 1), holders, pa.scalar(None, pa.int64()))
        none = pa.nulls(len(tokens), pa.int64())
        yield pa.RecordBatch.from_arrays([pa.array(tokens.view(np.int64)), alone, none, none], names=FIRST_NAMES)
        sizes = pa.array([len(s) for s in sets], pa.int64())
        spread = _mixed(ids.fill_null(0).to_numpy().astype(np.uint64)).view(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(spread), ids, sizes, pa.array(shared)], names=FIRST_NAMES)


FIRST_NAMES = ["token", "doc_id", "n_shingles", "shared"]


def profiles(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles, and whether a document can have a partner at all (``open``).

    Of the 2p first tokens under two opposite orders, a partner has at least
    0.8p among its own first ones, whichever of the two sets is larger.
    """
    first = docs.mapInArrow(_first_tokens, ", ".join(f"{n} long" for n in FIRST_NAMES))
    others = F.count("*").over(Window.partitionBy("token")) > 1
    counted = first.withColumn("shared", F.coalesce("shared", others.cast("long"))).where("doc_id IS NOT NULL")
    totals = counted.groupBy("doc_id").agg(F.max("n_shingles").alias("n_shingles"), F.sum("shared").alias("shared"))
    length = _prefix_column("n_shingles")
    enough = F.col("shared") >= F.greatest(F.lit(1), F.floor(length * LEAST_PERCENT / 100) - 2)
    return totals.select("doc_id", "n_shingles", enough.alias("open"))


def _prefix_column(n: str) -> Column:
    return F.col(n) - F.ceil(F.col(n) * LEAST_PERCENT / 100) + 1


def _whole_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [shingles(text.as_py()) for text in batch["text"]]
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))], names=["doc_id", "tokens"])


def rare_tokens(sets: DataFrame) -> DataFrame:
    """The rarest tokens of each set that others have too: token, doc_id, n, alone (tokens that no other set has).

    Sets with too many tokens of their own to have a partner are left out.
    """
    tokens = sets.select("doc_id", F.size("tokens").alias("n"), F.explode("tokens").alias("token"))
    common = tokens.groupBy("token").agg(F.count("*").alias("sets")).where("sets > 1")
    ordered = (
        tokens.join(common, "token").groupBy("doc_id", "n")
        .agg(F.array_sort(F.collect_list(F.struct("sets", "token"))).alias("shared"))
        .withColumn("alone", F.col("n") - F.size("shared"))
        .withColumn("wanted", (_prefix_column("n") - F.col("alone")).cast("int"))
        .where("wanted > 0")
    )
    return ordered.select(F.explode(F.slice("shared", F.lit(1), F.col("wanted"))["token"]).alias("token"), "doc_id", "n", "alone")


def _possible(a: str, b: str) -> Column:
    """Whether sizes and tokens of their own allow two sets to be linked."""
    total, alone = F.col(f"{a}.n") + F.col(f"{b}.n"), F.col(f"{a}.alone") + F.col(f"{b}.alone")
    sizes = F.least(f"{a}.n", f"{b}.n") * 100 >= F.greatest(f"{a}.n", f"{b}.n") * LEAST_PERCENT
    return sizes & (alone * (100 + LEAST_PERCENT) <= total * (100 - LEAST_PERCENT))


def linked(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether two sorted sets are similar enough; they must first meet under both hash orders."""
    p, q = prefix_length(len(a)), prefix_length(len(b))
    if not len(np.intersect1d(a[:p], b[:q], True)) or not len(np.intersect1d(a[-p:], b[-q:], True)):
        return False
    common = len(np.intersect1d(a, b, True))
    return 100 * common >= LEAST_PERCENT * (len(a) + len(b) - common)


def verified(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) of doc_ids whose sets are linked."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = [linked(a.values.to_numpy(), b.values.to_numpy()) for a, b in zip(batch["left"], batch["right"])]
            yield batch.select(["a", "b"]).filter(pa.array(kept, pa.bool_()))

    left = sets.select(F.col("doc_id").alias("a"), F.col("tokens").alias("left"))
    right = sets.select(F.col("doc_id").alias("b"), F.col("tokens").alias("right"))
    return pairs.join(left, "a").join(right, "b").select("a", "b", "left", "right").mapInArrow(check, "a long, b long")


def links_between(sets: DataFrame) -> DataFrame:
    """Links (a, b) that connect the same sets as all links do; ``sets`` are distinct."""
    rare = scratch_table(rare_tokens(sets), "rare")
    # The most typical set of a token has the fewest tokens of its own.
    typical = F.struct((F.col("alone") / F.col("n")).alias("share"), "doc_id", "n", "alone")
    hubs = rare.groupBy("token").agg(F.min(typical).alias("hub")).select("token", "hub.*")
    meets = rare.alias("x").join(hubs.alias("y"), "token").where((F.col("x.doc_id") != F.col("y.doc_id")) & _possible("x", "y"))
    offers = meets.groupBy(F.col("x.doc_id").alias("a"), F.col("y.doc_id").alias("b")).agg(F.min("share").alias("share"))
    nearest = scratch_table(offers.groupBy("a").agg(F.min_by("b", F.struct("share", "b")).alias("b")), "nearest")
    found = scratch_table(verified(nearest, sets), "found", SMALL_BATCH)

    groups = connected_components(found).withColumnRenamed("node", "doc_id")
    family = nearest.select(F.col("a").alias("doc_id"), F.col("b").alias("family"))
    placed = sets.join(family, "doc_id", "left").join(groups, "doc_id", "left").select(
        "doc_id", F.coalesce("family", "doc_id").alias("family"), F.coalesce("component", "doc_id").alias("component"), "tokens")
    placed = scratch_table(placed, "placed")
    return found.union(links_within_families(placed)).union(verified(pairs_across_families(rare, placed.drop("tokens")), sets))


def _main_component(rows: DataFrame, group: str) -> DataFrame:
    """The largest component of each group that has several: group, main."""
    sizes = rows.groupBy(group, "component").count()
    main = F.max_by("component", F.struct("count", "component")).alias("main")
    return sizes.groupBy(group).agg(main, F.count("*").alias("parts")).where("parts > 1").drop("parts")


def pairs_across_families(rare: DataFrame, placed: DataFrame) -> DataFrame:
    """Candidates (a, b): they share a rare token, but neither a family nor a component."""
    named = rare.join(placed, "doc_id")
    split = scratch_table(named.join(_main_component(named, "token"), "token"), "split")
    x, y = split.where("component <> main").alias("x"), split.alias("y")
    apart = (F.col("x.component") != F.col("y.component")) & (F.col("x.family") != F.col("y.family"))
    once = (F.col("y.component") == F.col("y.main")) | (F.col("x.doc_id") < F.col("y.doc_id"))
    pairs = x.join(y, (F.col("x.token") == F.col("y.token")) & apart & once & _possible("x", "y"))
    return pairs.select(F.col("x.doc_id").alias("a"), F.col("y.doc_id").alias("b")).distinct()


MEETING = ["family", "block", "asking_block"]


def family_meetings(placed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """All sets of the families with several components, and those outside the main component, which ask for links.

    Both are split into blocks of bounded size, and each block of one side has a
    copy for each block of the other: sets with equal ``MEETING`` columns meet, every pair once.
    """
    rows = placed.join(_main_component(placed, "family"), "family").withColumn("asks", F.col("component") != F.col("main"))

    def blocks(chosen: Column) -> Column:
        sets, tokens = F.count_if(chosen), F.sum(F.when(chosen, F.size("tokens")).otherwise(0))
        return F.ceil(F.greatest(sets / FAMILY_BLOCK, tokens / FAMILY_BLOCK_TOKENS)).cast("int")

    parts = rows.groupBy("family").agg(blocks(F.lit(True)).alias("blocks"), blocks(F.col("asks")).alias("asking_blocks"))
    rows = rows.join(parts, "family")

    def own(count: str) -> Column:
        return F.pmod(F.xxhash64("doc_id"), F.col(count)).cast("int")

    def each(count: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(count) - 1))

    columns = [*MEETING, "doc_id", "component", "tokens"]
    stored = rows.withColumn("block", own("blocks")).withColumn("asking_block", each("asking_blocks"))
    asking = rows.where("asks").withColumn("block", each("blocks")).withColumn("asking_block", own("asking_blocks"))
    return stored.select(*columns), asking.select(*[F.col(c).alias(c) for c in columns])  # new columns, apart from the stored ones


def links_within_families(placed: DataFrame) -> DataFrame:
    """Links (a, b) between the components of each family: sets compared with the same typical one.

    Whatever is not in the family's main component meets all its sets, block by
    block; only links leave a task.
    """
    stored, asking = family_meetings(placed)

    def compare(members: pd.DataFrame, askers: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(members):
            sizes = members["tokens"].map(len).to_numpy()
            tokens, owner = np.concatenate(members["tokens"].to_list()), np.repeat(np.arange(len(members)), sizes)
            order = np.argsort(tokens, kind="stable")
            tokens, owner = tokens[order], owner[order]
            ids, components = members["doc_id"].to_numpy(), members["component"].to_numpy()
            for doc_id, component, own in zip(askers["doc_id"], askers["component"], askers["tokens"]):
                begin, end = np.searchsorted(tokens, own), np.searchsorted(tokens, own, side="right")
                met = np.repeat(begin - np.concatenate(([0], np.cumsum(end - begin)[:-1])), end - begin) + np.arange((end - begin).sum())
                common = np.bincount(owner[met], minlength=len(members))
                near = (100 * common >= LEAST_PERCENT * (sizes + len(own) - common)) & (components != component)
                _, one = np.unique(components[near], return_index=True)  # one link to each component is enough
                found += [(doc_id, b) for b in ids[near][one]]
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    return stored.groupBy(*MEETING).cogroup(asking.groupBy(*MEETING)).applyInPandas(compare, "a long, b long")


def likely_among(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``docs`` without most of those whose doc_id is not in ``wanted``, so that fewer texts are shuffled to join it.

    A bit for each hash of a wanted doc_id is set in a table of at most ``FILTER_BITS`` bits, whatever the number of documents.
    """
    place = F.pmod(F.xxhash64("doc_id"), F.lit(FILTER_BITS)) + 1
    bucket, bit = F.bitmap_bucket_number(place), F.bitmap_bit_position(place)
    bits = wanted.groupBy(bucket.alias("_bucket")).agg(F.bitmap_construct_agg(bit).alias("_bits"))
    byte = F.conv(F.hex(F.substring("_bits", F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("long")
    met = docs.join(F.broadcast(bits), bucket == F.col("_bucket"))
    return met.where(F.floor(byte / F.pow(F.lit(2), bit % 8)) % 2 == 1).select(*docs.columns)


def similar_groups(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id (smallest doc_id that links lead to, its own included).

    A null text or one without words has no shingle and no link. Rows without
    doc_id are left out; rows that repeat a doc_id count as one document. Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    known = scratch_table(profiles(docs), "profiles", SMALL_BATCH)
    wanted = known.where("open").select("doc_id")
    # An inner join, as Spark would move a semi join to before the filter.
    whole = likely_among(docs, wanted).join(wanted, "doc_id").select("doc_id", "text").mapInArrow(_whole_sets, "doc_id long, tokens array<long>")
    sets = scratch_table(whole.withColumn("signature", F.sha2(F.to_json("tokens"), 256)), "sets", SMALL_BATCH)
    # Equal sets are one set from here on, named by its smallest doc_id.
    copies = sets.groupBy("signature").agg(F.min("doc_id").alias("first"))
    named = scratch_table(sets.select("doc_id", "signature").join(copies, "signature").select("doc_id", "first").distinct(), "named")
    distinct = sets.join(named.where("doc_id = first"), "doc_id", "left_semi").dropDuplicates(["doc_id"]).select("doc_id", "tokens")
    groups = connected_components(links_between(scratch_table(distinct, "distinct")))
    member = named.join(groups.withColumnRenamed("node", "first"), "first", "left").groupBy("doc_id").agg(
        F.min(F.coalesce("component", "first")).alias("component_id"))
    return known.join(member, "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """The documents without near copies: of each group the one with the smallest doc_id stays."""
    groups = similar_groups(docs)
    return docs.join(groups.where("component_id <> doc_id").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def similar_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their five-word shingles."""
    return similar_groups(read_source(spark, source_dir, "documents"))
