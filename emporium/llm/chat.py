"""Chat logs turned into training text.

A chat service logs a conversation again after every exchange, so most logged
conversations are the beginning of a longer one. A rolling hash over the turns names every
beginning of every conversation; a conversation whose whole hash is the
beginning of a longer one is dropped, and of equal ones the smallest conv_id stays.
Only what remains is rendered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emporium.sources.files import read_source, scratch_table

# Turns are hashed and rendered in segments, so that a very long conversation is spread over many tasks.
SEGMENT_TURNS = 1024


def _segment() -> Column:
    return F.floor(F.coalesce("turn", F.lit(-1)) / SEGMENT_TURNS)


def _said(turns: DataFrame) -> DataFrame:
    """The turns as they are rendered: a null role is "unknown", a null text empty; equal ones once."""
    role, text = F.coalesce("role", F.lit("unknown")), F.coalesce("text", F.lit(""))
    return turns.select("conv_id", "turn", role.alias("role"), text.alias("text")).distinct()


def turn_prefixes(turns: DataFrame) -> DataFrame:
    """Every beginning of every conversation: conv_id, n (its turns), one, two (its hashes)."""
    said = [F.coalesce("turn", F.lit(-1)), F.col("role"), F.col("text")]
    hashed = turns.select(
        "conv_id", "turn", _segment().alias("segment"), F.lit(1).alias("n"),
        F.xxhash64(F.lit(1), *said).alias("one"), F.xxhash64(F.lit(2), *said).alias("two"),
    ).distinct()
    inside = Window.partitionBy("conv_id", "segment").orderBy("turn").rangeBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy("conv_id").orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    rolled = hashed.select("conv_id", "segment", "turn", *[c.over(inside).alias(n) for c, n in _rolled()])
    earlier = hashed.groupBy("conv_id", "segment").agg(*[c.alias(n) for c, n in _rolled()])
    earlier = earlier.select(
        F.col("conv_id").alias("owner"), F.col("segment").alias("part"),
        *[F.coalesce(c.over(before), F.lit(0)).alias(f"{n}_before") for c, n in _rolled()])
    return rolled.join(earlier, F.col("conv_id").eqNullSafe(F.col("owner")) & (F.col("segment") == F.col("part"))).select(
        "conv_id", (F.col("n") + F.col("n_before")).alias("n"),
        F.col("one").bitwiseXOR(F.col("one_before")).alias("one"), F.col("two").bitwiseXOR(F.col("two_before")).alias("two"),
    ).distinct()


def _rolled() -> list[tuple[Column, str]]:
    """What is summed up over turns: their number, and two hashes that each turn's own hash goes into."""
    return [(F.sum("n"), "n"), (F.bit_xor("one"), "one"), (F.bit_xor("two"), "two")]


def longest_conversations(turns: DataFrame) -> DataFrame:
    """Conversations that are not the beginning of a longer one: conv_id, n (turns), copies (equal ones)."""
    prefixes = scratch_table(turn_prefixes(turns), "prefixes")
    lengths = prefixes.groupBy(F.col("conv_id").alias("owner")).agg(F.max("n").alias("length"))
    marked = prefixes.join(lengths, F.col("conv_id").eqNullSafe(F.col("owner"))).select(
        "conv_id", "n", "one", "two", (F.col("n") == F.col("length")).alias("whole"))
    whole = marked.where("whole").groupBy("n", "one", "two").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("copies"))
    beginnings = marked.where("NOT whole").select("n", "one", "two").distinct()
    return whole.join(beginnings, ["n", "one", "two"], "left_anti").select("conv_id", "n", "copies")


def render_turn(role: Column, text: Column) -> Column:
    """One turn between role and end marks; marks inside a text are broken up, so that it cannot pose as a turn."""
    plain = F.replace(text, F.lit("<|"), F.lit("< |"))
    return F.concat(F.lit("<|"), role, F.lit("|>\n"), plain, F.lit("<|end|>\n"))


def format_conversations(turns: DataFrame) -> DataFrame:
    """Renders the conversations that are no part of another: conv_id, n_turns, copies, text.

    Turns are ordered by number, then role and text; one logged twice counts
    once, and a null number comes first. Rows without conv_id form one conversation. A null
    text is empty, a null role "unknown"; other columns are ignored.
    """
    turns = _said(turns)
    kept = longest_conversations(turns).select(F.col("conv_id").alias("owner"), "copies")
    said = turns.select("conv_id", _segment().alias("segment"), F.struct("turn", "role", "text").alias("said"))
    rows = said.join(kept, F.col("conv_id").eqNullSafe(F.col("owner")))
    spoken = rows.groupBy("conv_id", "copies", "segment").agg(F.array_sort(F.collect_list("said")).alias("said"))
    text = F.array_join(F.transform("said", lambda turn: render_turn(turn["role"], turn["text"])), "")
    parts = spoken.select("conv_id", "copies", F.size("said").alias("n"), F.struct("segment", text.alias("text")).alias("part"))
    whole = F.array_join(F.array_sort(F.collect_list("part"))["text"], "").alias("text")
    return parts.groupBy("conv_id", "copies").agg(F.sum("n").alias("n_turns"), whole).select("conv_id", "n_turns", "copies", "text")


def formatted_conversations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Logged conversations as training text, without those that another one continues."""
    return format_conversations(read_source(spark, source_dir, "conversations"))
