"""Spelling variants: words that differ by one letter, grouped under the most common spelling.

Every word is marked with an end sign and turned to start at each of its letters. Two words
that differ in one letter have a turned form each that agree in all but the last letter, so
the edited letter is skipped by looking at the letters before it alone. A word that lacks the letter has a
turned form that is just those letters. Words are thus found by sorting their turned forms, never by comparing pairs.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.sources.files import scratch_table

# Latin letters of words; A-Z are lower-cased before.
WORD = re.compile("[a-zÀ-ÿ]+")
LEAST_LENGTH = 6
LEAST_COUNT = 5
# How many times more often the common spelling occurs.
TIMES = 5
END = "$"


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = Counter()
        for text in batch["text"]:
            counts.update(WORD.findall((text.as_py() or "").encode().lower().decode()))
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], names=["word", "n"])


def word_counts(docs: DataFrame, least_length: int = LEAST_LENGTH, least_count: int = LEAST_COUNT) -> DataFrame:
    """Words of whole texts and how often they occur: word, n. A null text has no words; other columns are ignored."""
    counts = docs.select("text").mapInArrow(_count, "word string, n long").where(F.char_length("word") >= least_length)
    return counts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def turned_forms(words: DataFrame) -> DataFrame:
    """``around`` (a turned form, or one without its last letter), word, n, cut, first.

    ``cut`` tells that the last letter is left out; ``first`` that it isn't the repeat of the
    letter before it, so that leaving out either of two equal letters counts once.
    """
    places = F.explode(F.sequence(F.lit(0), F.char_length("word")))
    turned = words.select("word", "n", places.alias("i")).withColumn(
        "turned", F.expr(f"concat(substring(word, i + 1), '{END}', substring(word, 1, i))"))
    whole = turned.select(F.col("turned").alias("around"), "word", "n", F.lit(False).alias("cut"), F.lit(False).alias("first"))
    cut = turned.where("i > 0").select(
        F.expr("substring(turned, 1, char_length(turned) - 1)").alias("around"), "word", "n", F.lit(True).alias("cut"),
        F.expr("i = 1 OR substring(word, i, 1) <> substring(word, i - 1, 1)").alias("first"))
    return whole.union(cut)


def near_words(words: DataFrame) -> DataFrame:
    """Words with others that differ by one inserted, deleted or replaced letter: word, n_near, near (the most common one), near_n.

    A group of words that agree around one place has at most one word per letter, and one without any.
    """
    member = F.struct((-F.col("n")).alias("rank"), "word", "cut", "first")
    groups = turned_forms(words).groupBy("around").agg(F.sort_array(F.collect_list(member)).alias("members"))
    found = groups.where("size(members) > 1").select("members", F.explode("members").alias("own")).select("own.word", F.expr(
        "filter(members, m -> m.word <> own.word AND (m.cut AND own.cut OR m.cut <> own.cut AND (m.first OR own.first)))").alias("near"))
    best = F.min(F.struct(F.col("near")[0]["rank"].alias("rank"), F.col("near")[0]["word"].alias("word"))).alias("best")
    counted = found.where("size(near) > 0").groupBy("word").agg(F.sum(F.size("near")).alias("n_near"), best)
    return counted.select("word", "n_near", F.col("best.word").alias("near"), (-F.col("best.rank")).alias("near_n"))


def with_roots(forms: DataFrame) -> DataFrame:
    """Adds root: where the forms of a word lead in the end, the word itself if it has none. ``forms`` has word and form.

    Every round doubles how far a root is looked for. Counts grow with every step, so there are few and no circles.
    """
    known = scratch_table(forms.where("form IS NOT NULL").select("word", F.col("form").alias("root")), "roots")
    while True:
        further = known.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = scratch_table(known.join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        known = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return forms.join(known, "word", "left").withColumn("root", F.coalesce("root", "word"))


def spelling_variants(docs: DataFrame) -> DataFrame:
    """The common spelling of every word of at least ``LEAST_LENGTH`` letters: word, form, root, n, n_near, form_n.

    ``form`` is the most common word one letter away (ties: the first in code-point order) if it
    occurs at least ``TIMES`` times as often, else null. ``root`` follows the forms to the last one.
    """
    words = scratch_table(word_counts(docs), "words")
    near = words.join(near_words(words), "word", "left")
    common = F.col("near_n") >= TIMES * F.col("n")
    forms = near.select("word", F.when(common, F.col("near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
                        F.when(common, F.col("near_n")).alias("form_n"))
    return with_roots(scratch_table(forms, "forms")).select("word", "form", "root", "n", "n_near", "form_n")
