"""Document quality from preference pairs.

A Bradley-Terry model ranks documents: each gets a strength, a weighted sum of
surface features of its whole text, such that a document labelled good beats one
labelled bad. The weights come from logistic loss on the feature differences of
such pairs. The cut between good and bad is the quantile of the strengths that
equals the share of bad documents among the labelled ones.
"""

from __future__ import annotations

import string
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from emporium.sources.files import read_source, scratch_table

# Labelled documents that the model learns from, and opponents for each good one.
SAMPLE_DOCUMENTS = 10_000
OPPONENTS = 8
# Score of a document exactly on the cut; at or above it a document counts as good.
GOOD_SCORE = 0.7
PENALTY = 1e-3
PUNCTUATION = np.frombuffer(string.punctuation.encode(), dtype=np.uint8)


def features(text: str | None) -> np.ndarray:
    """Surface features of a whole text; a null text counts as empty.

    Shares of bytes: each ASCII punctuation mark, digits, capitals, white
    space, line ends, bytes beyond ASCII. Then the logarithm of the length, words per byte,
    the share of distinct words and the share of distinct lines.
    """
    text = text or ""
    raw = text.encode()
    counts = np.bincount(np.frombuffer(raw, dtype=np.uint8), minlength=256) / max(1, len(raw))
    words, lines = raw.split(), raw.split(b"\n")
    return np.concatenate((
        np.sqrt(counts[PUNCTUATION]),
        [counts[48:58].sum(), counts[65:91].sum(), counts[32] + counts[9], counts[10], counts[128:].sum(),
         np.log1p(len(raw)), len(words) / max(1, len(raw)), len(set(words)) / max(1, len(words)),
         len(set(lines)) / len(lines)],
    ))


@dataclass
class QualityModel:
    center: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    cut: float = 0.0
    spread: float = 1.0

    def strength(self, found: np.ndarray) -> np.ndarray:
        return np.clip((found - self.center) / self.scale, -8, 8) @ self.weights


def fit_preferences(found: np.ndarray, good: np.ndarray, seed: int = 0) -> QualityModel:
    """Weights under which good rows beat bad ones, by Newton steps on the pairs' logistic loss.

    Without rows of both kinds there is nothing to compare, and every document scores ``GOOD_SCORE``.
    """
    width = found.shape[1]
    model = QualityModel(np.zeros(width), np.ones(width), np.zeros(width))
    if good.all() or not good.any():
        return model
    model.center, model.scale = found.mean(axis=0), found.std(axis=0) + 1e-6
    rows = np.clip((found - model.center) / model.scale, -8, 8)
    rng = np.random.default_rng(seed)
    winners = np.repeat(rows[good], OPPONENTS, axis=0)
    losers = rows[~good][rng.integers(0, (~good).sum(), len(winners))]
    gap = winners - losers
    for _ in range(25):
        upset = 1 / (1 + np.exp(np.clip(gap @ model.weights, -40, 40)))
        slope = PENALTY * model.weights - gap.T @ upset / len(gap)
        curve = PENALTY * np.eye(width) + (gap * (upset * (1 - upset))[:, None]).T @ gap / len(gap)
        step = np.linalg.solve(curve, slope)
        model.weights = model.weights - step
        if np.abs(step).max() < 1e-6:
            break
    return model


def learn_quality(docs: DataFrame, labels: DataFrame, sample_documents: int = SAMPLE_DOCUMENTS) -> QualityModel:
    """Weights learned from documents (doc_id, text) with labels (doc_id, quality 0 or 1); other labels are left out.

    ``sample_documents`` labels, picked by a hash of their id, bound what reaches the driver. They
    are chosen before any text is read. The cut is still open, see :func:`with_cut`. Without usable labels of both
    kinds every document scores ``GOOD_SCORE``.
    """
    picked = labels.where("quality IN (0, 1) AND doc_id IS NOT NULL").orderBy(F.xxhash64(F.lit("sample"), "doc_id"), "doc_id")
    # Stored, so that its small size is known and the texts are not shuffled to meet it.
    chosen = scratch_table(picked.limit(sample_documents).select("doc_id", "quality"), "sample")
    sample = docs.join(chosen, "doc_id").select("quality", _features("text").alias("found")).toPandas()
    found = np.array(sample["found"].tolist(), dtype=float).reshape(len(sample), len(features("")))
    return fit_preferences(found, sample["quality"].to_numpy() == 1)


def with_cut(model: QualityModel, strengths: DataFrame, labels: DataFrame) -> QualityModel:
    """The model with its cut among the strengths (doc_id, strength) of all labelled documents.

    As many of them lie below the cut as are labelled bad.
    """
    rated = strengths.join(labels.where("quality IN (0, 1)").select("doc_id", "quality"), "doc_id")
    good = F.col("quality") == 1
    bad, upper, lower = rated.agg(
        F.avg((~good).cast("int")), F.avg(F.when(good, F.col("strength"))), F.avg(F.when(~good, F.col("strength")))).first()
    if upper is None or lower is None:
        return model
    cut = rated.agg(F.percentile_approx("strength", bad, 100_000)).first()[0]
    return replace(model, cut=cut, spread=max(1e-6, (upper - lower) / 8))


@F.pandas_udf(T.ArrayType(T.DoubleType()))
def _features(texts: pd.Series) -> pd.Series:
    return texts.map(features)


def document_strengths(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Adds strength, the model's ranking of each whole text; a column of that name is replaced."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def strength(texts: pd.Series) -> pd.Series:
        if not len(texts):
            return pd.Series([], dtype=float)
        return pd.Series(shared.value.strength(np.stack([features(text) for text in texts])))

    return docs.withColumn("strength", strength("text"))


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Quality of every row of ``docs``: doc_id, score (0 to 1) and predicted (1 from ``GOOD_SCORE`` on).

    Learns from ``labels`` (doc_id, quality). A null text counts as empty, rows that repeat
    are scored alike, and other columns are ignored.
    """
    docs = docs.select("doc_id", "text")
    model = learn_quality(docs, labels)
    strengths = scratch_table(document_strengths(docs, model).drop("text"), "strengths")
    model = with_cut(model, strengths, labels)
    odds = (F.col("strength") - model.cut) / model.spread + float(np.log(GOOD_SCORE / (1 - GOOD_SCORE)))
    # Rounded, so that a document on the cut counts as good.
    score = F.round(1 / (1 + F.exp(-F.greatest(F.lit(-40.0), F.least(F.lit(40.0), odds)))), 12)
    return strengths.select("doc_id", score.alias("score"), (score >= GOOD_SCORE).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality of every document; three quarters of the labels teach the model, the rest are held out."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    labels = read_source(spark, source_dir, "labels").where(~held_out)
    found = score_documents(read_source(spark, source_dir, "documents"), labels)
    return found.select("doc_id", held_out.alias("held_out"), "score", "predicted")
