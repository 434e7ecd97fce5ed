"""Language identification with character language models.

Each language gets an interpolated Kneser-Ney model of its letters, learned from
a bounded sample of labelled documents. A whole text is read once: its language is
the one whose model needs the fewest nats per character. A text that even the best model
finds much harder than the texts it was calibrated on is marked as rejected.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emporium.sources.files import read_source, scratch_table

UNKNOWN = "und"
ORDER = 4
DISCOUNT = 0.75
# Labelled documents per language that a model learns from; a fifth of them calibrates it.
SAMPLE_DOCUMENTS = 1000
# A text is rejected beyond this multiple of the cross-entropy that 99.9 % of the calibration texts stay under.
REJECT_SLACK = 1.5
SPACE = 32
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def letters_only(text: str | None) -> np.ndarray:
    """Code points of the lower-case letters, each run of anything else as one space; empty without letters."""
    codes = np.frombuffer((text or "").lower().encode("utf-32-le"), dtype="<u4")
    letter = _letters()[codes]
    if not letter.any():
        return codes[:0]
    codes = np.where(letter, codes, SPACE)
    codes = codes[letter | np.concatenate(([True], letter[:-1]))]
    return np.concatenate(([SPACE] * int(codes[0] != SPACE), codes)).astype(np.uint32)


def hashed(columns: list[np.ndarray]) -> np.ndarray:
    """64-bit hash of the characters that stand in the same row of all columns."""
    value = np.full(len(columns[0]), len(columns), dtype=np.uint64)
    for column in columns:
        value = (value + column) * MULTIPLIER
        value ^= value >> np.uint64(29)
    return value


@dataclass
class Grams:
    """One order of the model: sorted hashes, and a row of values per language for each."""

    keys: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, grams: pd.Index, values: np.ndarray) -> "Grams":
        codes = [np.array([ord(g[i]) for g in grams], dtype=np.uint64) for i in range(len(grams[0]))]
        keys = hashed(codes)
        order = np.argsort(keys)
        return cls(keys[order], values[order].astype(np.float32))

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row of each key, and whether it is there."""
        row = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return row, self.keys[row] == keys


@dataclass
class LanguageModel:
    languages: list[str]
    grams: dict[int, Grams]  # log probability of the last character after the others
    contexts: dict[int, Grams]  # log weight that a context leaves to the next shorter one
    sharpness: float = 1.0
    limits: np.ndarray | None = None

    def cross_entropy(self, text: str | None) -> np.ndarray | None:
        """Nats per character for each language; None for a text without letters."""
        codes = letters_only(text).astype(np.uint64)
        if not len(codes):
            return None
        codes = np.concatenate((np.full(ORDER - 1, SPACE, dtype=np.uint64), codes))
        n = len(codes) - ORDER + 1
        columns = [codes[i : i + n] for i in range(ORDER)]
        total, left = np.zeros(len(self.languages)), None
        for order in range(ORDER, 0, -1):
            keys = hashed(columns[ORDER - order :] if left is None else [c[left] for c in columns[ORDER - order :]])
            if left is None:
                keys, first, times = np.unique(keys, return_index=True, return_counts=True)
                left = first
            row, there = self.grams[order].find(keys)
            total += times[there] @ self.grams[order].values[row[there]]
            left, times = left[~there], times[~there]
            if not len(left):
                break
            if order > 1:  # what the context leaves to shorter grams
                row, there = self.contexts[order].find(hashed([c[left] for c in columns[ORDER - order : -1]]))
                total += times[there] @ self.contexts[order].values[row[there]]
            else:  # characters of no language
                total += times.sum() * np.log(1e-6)
        return -total / n

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """Language, its probability, and whether the text is unlike the learned languages."""
        entropy = self.cross_entropy(text) if self.languages else None
        if entropy is None:
            return UNKNOWN, 0.0, True
        best = int(np.argmin(entropy))
        score = 1.0 / np.exp(-self.sharpness * (entropy - entropy[best])).sum()
        return self.languages[best], float(score), bool(entropy[best] > self.limits[best])


def estimate(counts: pd.DataFrame) -> LanguageModel:
    """The model of the counted grams (lang, gram, n), every gram ``ORDER`` characters long.

    The longest grams are weighted by how often they occur, shorter ones by how many
    different characters precede them; each order leaves a discount to the next one.
    """
    languages = sorted(counts["lang"].unique())
    table = counts.pivot_table(index="gram", columns="lang", values="n", aggfunc="sum", fill_value=0)[languages]
    orders = {ORDER: table}
    for order in range(ORDER - 1, 0, -1):
        longer = orders[order + 1]
        orders[order] = (longer > 0).groupby(longer.index.str[1:]).sum()
    grams, contexts = {}, {}
    below = pd.DataFrame(1.0 / (len(orders[1]) + 1), index=[""], columns=languages)
    for order in range(1, ORDER + 1):
        table = orders[order]
        context = table.index.str[:-1]
        sums = table.groupby(context).sum()
        kinds = (table > 0).groupby(context).sum()
        left = (DISCOUNT * kinds / sums.where(sums > 0)).fillna(1.0)
        seen = (table - DISCOUNT).clip(lower=0) / sums.where(sums > 0, 1).loc[context].to_numpy()
        below = seen + left.loc[context].to_numpy() * below.loc[table.index.str[1:]].to_numpy()
        grams[order] = Grams.of(table.index, np.log(below.to_numpy()))
        if order > 1:
            contexts[order] = Grams.of(left.index, np.log(left.to_numpy()))
    return LanguageModel(languages, grams, contexts)


def _gram_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found: dict[str, Counter] = {}
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
            codes = letters_only(text.as_py())
            if len(codes):
                line = " " * (ORDER - 1) + codes.tobytes().decode("utf-32-le")
                found.setdefault(lang, Counter()).update(map("".join, zip(*(line[i:] for i in range(ORDER)))))
        rows = [(lang, gram, n) for lang, grams in found.items() for gram, n in grams.items()]
        langs, grams, counts = zip(*rows) if rows else ([], [], [])
        yield pa.RecordBatch.from_arrays(
            [pa.array(langs, pa.string()), pa.array(grams, pa.string()), pa.array(counts, pa.int64())],
            names=["lang", "gram", "n"],
        )


def learn_languages(labelled: DataFrame, sample_documents: int = SAMPLE_DOCUMENTS) -> LanguageModel:
    """Learns a model from (doc_id, text, lang) rows; rows without a language or text are left out.

    Takes ``sample_documents`` documents of each language, picked by a hash of
    their id; the sample bounds what reaches the driver. No usable row gives a
    model without languages, which rejects every text.
    """
    pick = F.xxhash64(F.lit("sample"), "doc_id")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(pick, "doc_id"))
    usable = labelled.where("lang IS NOT NULL AND text IS NOT NULL").select("doc_id", "lang")
    # Stored, so that its small size is known and the texts are not shuffled to meet it.
    chosen = scratch_table(usable.withColumn("rank", rank).where(F.col("rank") <= sample_documents), "sample")
    sample = labelled.select("doc_id", "text").join(chosen, "doc_id")
    counts = (
        sample.where("rank % 5 != 0").select("lang", "text").mapInArrow(_gram_counts, "lang string, gram string, n long")
        .groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas()
    )
    if counts.empty:
        return LanguageModel([], {}, {})
    model = estimate(counts)
    return calibrate(model, sample.where("rank % 5 = 0").select("lang", "text"))


def calibrate(model: LanguageModel, held_back: DataFrame) -> LanguageModel:
    """Sets how sure the model may be and from which cross-entropy on it rejects a text."""
    shared = held_back.sparkSession.sparkContext.broadcast(model)
    schema = "lang string, entropy array<double>"

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.cross_entropy(text.as_py()) for text in batch["text"]]
            yield pa.RecordBatch.from_arrays(
                [batch["lang"], pa.array([None if f is None else f.tolist() for f in found], pa.list_(pa.float64()))],
                names=["lang", "entropy"],
            )

    measured = held_back.mapInArrow(measure, schema).where("entropy IS NOT NULL").toPandas()
    model.limits = np.full(len(model.languages), np.inf)
    if measured.empty:
        return model
    entropy = np.array(measured["entropy"].tolist())
    truth = np.searchsorted(model.languages, measured["lang"].clip(upper=model.languages[-1]))
    gaps = entropy - entropy.min(axis=1, keepdims=True)
    row = np.arange(len(truth))

    def loss(sharpness: float) -> float:
        return float(np.mean(sharpness * gaps[row, truth] + np.log(np.exp(-sharpness * gaps).sum(axis=1))))

    model.sharpness = min((2.0**k for k in range(8)), key=loss)
    best = entropy.argmin(axis=1)
    for k in np.unique(best):
        model.limits[k] = REJECT_SLACK * np.quantile(entropy[best == k, k], 0.999)
    return model


def predictor(spark: SparkSession, model: LanguageModel) -> Callable[[str], Column]:
    """A column function: lang_pred, score (0 to 1) and rejected of a whole text.

    A null text or one without a letter is ``und`` with score 0 and rejected.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double, rejected boolean")
    def predict(texts: pd.Series) -> pd.DataFrame:
        found = [shared.value.predict(text) for text in texts]
        return pd.DataFrame(found, columns=["lang_pred", "score", "rejected"])

    return predict


def in_known_language(docs: DataFrame) -> DataFrame:
    """The documents in a language that the table's own labels teach; the others are rejected."""
    predict = predictor(docs.sparkSession, learn_languages(docs))
    return docs.where(~predict("text")["rejected"])


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language of every document; two thirds of the labels teach the model, the rest are held out."""
    docs = read_source(spark, source_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = learn_languages(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), predictor(spark, model)("text").alias("found"))
    return found.select("doc_id", "held_out", "found.*")
