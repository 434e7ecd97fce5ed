"""Keeping one row per key, and selecting rows not yet loaded.

"First per key" is ``row_number() = 1`` over one shared ordering. Spark recognises
that filter and keeps only the first row of each key in every input partition
before the shuffle, so a key that holds a large share of all rows does not land
whole in one task, and columns that a query never reads are not shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def nulls_last(c) -> list[Column]:
    """Ordering terms that sort ``c`` ascending with NULLs after every value."""
    c = F.col(c) if isinstance(c, str) else c
    return [c.isNull(), c]


def _pick(df: DataFrame, keys: Sequence[str], order: Sequence, first: bool, order_is_unique: bool) -> DataFrame:
    terms = [F.col(c) if isinstance(c, str) else c for c in order]
    if not order_is_unique:
        # Ties are broken by the remaining columns in table order, NULLs after every value.
        terms += [term for c in df.columns if c not in keys for term in nulls_last(c)]
    ranked = Window.partitionBy(*keys).orderBy(*[t.asc() if first else t.desc() for t in terms])
    return df.withColumn("_rank", F.row_number().over(ranked)).where("_rank = 1").drop("_rank")


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence, order_is_unique: bool = False) -> DataFrame:
    """One row per key: the smallest by ``order``.

    Pass ``order_is_unique=True`` when rows of a key that tie on ``order``
    are identical copies (for example an arrival slot); otherwise the whole
    row breaks ties.
    """
    return _pick(df, keys, order, True, order_is_unique)


def keep_last(df: DataFrame, keys: Sequence[str], order: Sequence, order_is_unique: bool = False) -> DataFrame:
    """One row per key: the greatest by ``order`` (see :func:`keep_first`)."""
    return _pick(df, keys, order, False, order_is_unique)


def new_rows(candidates: DataFrame, target: DataFrame | None, key: str | Sequence[str],
             target_key: str | Sequence[str] | None = None) -> DataFrame:
    """Rows whose key is absent from ``target`` (anti join; NULL-safe unlike NOT IN)."""
    if target is None:
        return candidates
    keys = [key] if isinstance(key, str) else list(key)
    tkeys = keys if target_key is None else ([target_key] if isinstance(target_key, str) else list(target_key))
    stored = target.select(*[F.col(t).alias(k) for t, k in zip(tkeys, keys)])
    return candidates.join(stored, on=keys, how="left_anti")
