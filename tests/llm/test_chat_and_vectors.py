"""Chat logs and vector search against plain Python."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from emporium.llm import chat, vectors


def test_only_the_longest_conversations_are_rendered(spark):
    # Made-up chat turns.
    hello, answer, more = ("user", "hello"), ("assistant", "hi <|end|>"), ("user", None)
    logged = {1: [hello], 2: [hello, answer], 3: [hello, answer, more], 4: [hello, answer, more], 5: [answer], 6: [hello, more]}
    rows = [(c, t, *said, "x") for c, turns in logged.items() for t, said in enumerate(turns)]
    rows += [rows[1], (None, None, None, None, "x"), *[(7, t, "user", str(t), "x") for t in range(1500)]]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, copies string")
    found = {r.conv_id: r for r in chat.format_conversations(turns).collect()}
    assert set(found) == {3, 5, 6, 7, None}
    assert (found[3].copies, found[3].n_turns, found[7].n_turns) == (2, 3, 1500)
    assert found[7].text == "".join(f"<|user|>\n{i}<|end|>\n" for i in range(1500))
    assert found[3].text == "<|user|>\nhello<|end|>\n<|assistant|>\nhi < |end|><|end|>\n<|user|>\n<|end|>\n"
    assert chat.format_conversations(turns.limit(0)).count() == 0


def test_kept_conversations_match_plain_comparison(spark):
    # Made-up chat turns, many of them beginnings of others; a null role is not an empty one.
    rng = random.Random(2)
    logged = {c: [(rng.choice(["user", "", None]), rng.choice("ab")) for _ in range(rng.randint(1, 4))] for c in range(300)}
    turns = spark.createDataFrame([(c, t, *said) for c, said_in in logged.items() for t, said in enumerate(said_in)],
                                  "conv_id long, turn long, role string, text string")
    texts = {c: "".join(f"<|{'unknown' if role is None else role}|>\n{text}<|end|>\n" for role, text in said) for c, said in logged.items()}
    first = {text: c for c, text in reversed(texts.items())}
    kept = {c: text for text, c in first.items() if not any(other != text and other.startswith(text) for other in first)}
    assert {r.conv_id: r.text for r in chat.format_conversations(turns).collect()} == kept


def test_neighbours_match_brute_force(spark):
    rng = np.random.default_rng(4)
    points = np.round(rng.normal(size=(700, 4)), 1)  # rounded, so that distances tie
    points[100:400] = points[100]
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    odd = [(1000, None), (1001, [0.0] * 4), (1002, [1.0, float("nan"), 1.0, 1.0]), (1003, [1.0, None, 1.0, 1.0]), (1004, [1.0]), (None, [1.0] * 4)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = vectors.nearest_neighbours(table, F.col("vec_id") % 50 == 0).orderBy("query_id", "rank").collect()
    assert len(found) == 140
    for q in range(0, 700, 50):
        away = np.sqrt(((points - points[q]) ** 2).sum(axis=1))
        away[q] = np.inf
        want = np.lexsort((np.arange(700), away))[:10]
        got = [r for r in found if r.query_id == q]
        assert [r.vec_id for r in got] == want.tolist() and np.allclose([r.score for r in got], away[want])
    assert vectors.nearest_neighbours(table.limit(0), F.lit(True)).count() == 0


def test_all_shards_are_searched_when_they_lie_in_different_tasks(spark):
    rows = [(i, [float(i), 1.0]) for i in range(600)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = vectors.nearest_neighbours(table, F.col("vec_id") % 100 == 50, k=4, shard_vectors=50).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    got = {(r.query_id, r["rank"]): r.vec_id for r in found}
    assert got == {(q, n): q + step for q in range(50, 600, 100) for n, step in enumerate((-1, 1, -2, 2), 1)}
