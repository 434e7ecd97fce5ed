"""Mixing sources to target weights.

The corpus is a tree: domains, their languages, the sources of each language.
A token budget flows from the root to the leaves by weight. Where a branch
cannot use its share, even by repeating its documents, its siblings take the rest first; only
what the whole family cannot use goes to the relatives of its ancestors. A leaf then
takes whole passes over its documents, and of one more pass, in a seeded order, the
documents before the first that does not fit.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.llm.ranks import total_before
from emporium.llm.tokens import CACHED_WORDS, token_counts, tokenizer_path
from emporium.sources.files import SMALL_BATCH, read_source, scratch_table

Path = tuple[str | None, ...]
LEVELS = ("domain", "lang", "source")
# A source with a larger part of all tokens is a domain of its own, so that it cannot crowd out the others.
DOMINANT_SHARE = 0.2
# How the domains share the budget; languages and sources share evenly.
WEIGHTS: dict[Path, float] = {("dominant",): 1.0, ("regular",): 3.0}


def share_budget(budget: float, supply: Mapping[Path, float], weights: Mapping[Path, float]) -> dict[Path, float]:
    """Tokens for each leaf; ``supply`` is the most that a leaf can give, a path without weight has weight 1.

    The shares add up to ``budget``, or to all supply where that is less.
    """
    if list(supply) == [()]:
        return {(): min(budget, supply[()])}
    children: dict[str | None, dict[Path, float]] = {}
    for path, tokens in supply.items():
        children.setdefault(path[0], {})[path[1:]] = tokens
    room = {name: sum(leaves.values()) for name, leaves in children.items()}
    weight = {name: weights.get((name,), 1.0) for name in children}
    given, open_ = {}, {name for name in children if weight[name] > 0}
    while open_:
        left = budget - sum(given.values())
        unit = left / sum(weight[name] for name in open_)
        short = {name for name in open_ if room[name] <= weight[name] * unit}
        given |= {name: room[name] if name in short else weight[name] * unit for name in (short or open_)}
        open_ = open_ - short if short else set()
    below = {name: {p[1:]: w for p, w in weights.items() if len(p) > 1 and p[0] == name} for name in children}
    return {
        (name, *path): tokens
        for name, leaves in children.items()
        for path, tokens in share_budget(given.get(name, 0.0), leaves, below[name]).items()
    }


def mix(docs: DataFrame, levels: Sequence[str], budget_share: float, weights: Mapping[Path, float] = WEIGHTS,
        epochs: int = 1, seed: int = 0) -> DataFrame:
    """How often each document enters the mixture: ``docs`` with a column ``copies`` (replaced if there is one), 0 for those left out.

    ``docs`` has doc_id, n_tokens and the columns of ``levels`` (null is a value
    of its own) and must give the same rows each time it is read. The budget is
    ``budget_share`` of all tokens; no document enters more than ``epochs`` times.
    Only the totals per leaf reach the driver, one row for each source.
    """
    leaves = docs.groupBy(*levels).agg(F.sum("n_tokens").alias("tokens")).collect()
    supply = {tuple(leaf[name] for name in levels): int(leaf["tokens"]) for leaf in leaves}
    shares = share_budget(budget_share * sum(supply.values()), {p: epochs * n for p, n in supply.items()}, weights)
    passes = [(*path, *(divmod(round(shares[path]), n) if n else (epochs, 0))) for path, n in supply.items()]
    types = ", ".join(f"_{name} {docs.schema[name].dataType.simpleString()}" for name in levels)
    plan = docs.sparkSession.createDataFrame(passes, f"{types}, _passes long, _rest long")
    same = F.lit(True)
    for name in levels:
        same = same & F.col(name).eqNullSafe(F.col(f"_{name}"))
    leaf = F.xxhash64(*[F.coalesce(F.col(name).cast("string"), F.lit("\0")) for name in levels])
    planned = docs.join(plan, same).withColumn("_leaf", leaf)
    placed = total_before(planned, ["_leaf"], ["doc_id"], F.col("n_tokens"), "_before", seed)
    extra = F.col("_before") + F.col("n_tokens") <= F.col("_rest")
    copies = F.least(F.col("_passes") + extra.cast("long"), F.lit(epochs))  # documents without tokens always fit
    return placed.select(*[c for c in docs.columns if c != "copies"], copies.alias("copies"))


def with_domains(docs: DataFrame) -> DataFrame:
    """Adds the column domain: "dominant" for a source with over a fifth of all tokens, else "regular"."""
    totals = docs.groupBy("source").agg(F.sum("n_tokens").alias("tokens")).collect()
    limit = DOMINANT_SHARE * sum(row["tokens"] for row in totals)
    large = [row["source"] for row in totals if row["source"] is not None and row["tokens"] > limit]
    domain = F.when(F.coalesce(F.col("source").isin(large), F.lit(False)), "dominant").otherwise("regular")
    return docs.withColumn("domain", domain)


def measured(docs: DataFrame, tokenizer: str, cached_words: int = CACHED_WORDS) -> DataFrame:
    """doc_id, lang, source, n_tokens and domain of each document, counted once and stored."""
    count = token_counts(docs.sparkSession, tokenizer, cached_words)
    counted = docs.select("doc_id", "lang", "source", count("text").alias("n_tokens"))
    return with_domains(scratch_table(counted, "measured", SMALL_BATCH))


def mixed_documents(docs: DataFrame, tokenizer: str, budget_share: float = 0.8, cached_words: int = CACHED_WORDS) -> DataFrame:
    """The documents that a mixture of ``budget_share`` of all tokens takes, each once, in their own columns."""
    chosen = mix(measured(docs, tokenizer, cached_words), LEVELS, budget_share).where("copies > 0").select("doc_id").distinct()
    same = F.col("doc_id").eqNullSafe(F.col("_chosen"))
    return docs.join(chosen.withColumnRenamed("doc_id", "_chosen"), same, "left_semi")


def source_mixture(spark: SparkSession, source_dir: str) -> DataFrame:
    """A mixture as large as three fifths of the corpus, in which a document may occur twice: copies of each document."""
    return mix(measured(read_source(spark, source_dir, "documents"), tokenizer_path()), LEVELS, 0.6, epochs=2)
