"""Fill-in-the-middle, spelling variants and repeated passages against brute force."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from emporium.llm import infill, repeats, spelling


def test_suffixes_are_in_order():
    rng = random.Random(1)
    for _ in range(200):
        text = bytes(rng.choices(range(rng.choice([1, 2, 4, 256])), k=rng.randint(1, 300)))
        order = repeats.suffix_order(np.frombuffer(text, dtype=np.uint8)).tolist()
        assert order == sorted(range(len(text)), key=lambda i: text[i:])


def plain_removal(texts: list[bytes]) -> list[tuple[int, int, bytes]]:
    """Bytes removed, runs removed and bytes left of each text, by counting every string."""
    size = repeats.LENGTH
    seen = Counter(t[i : i + size] for t in texts for i in range(len(t) - size + 1))
    found = []
    for t in texts:
        gone = bytearray(len(t))
        for i in range(len(t) - size + 1):
            if seen[t[i : i + size]] > 1:
                gone[i : i + size] = b"\1" * size
        found.append((sum(gone), gone.count(b"\0\1") + (gone[:1] == b"\1"), bytes(b for b, g in zip(t, gone) if not g)))
    return found


@pytest.mark.parametrize("block", [repeats.BLOCK, 5000])
def test_repeated_passages_are_removed(spark, odd_documents, monkeypatch, block):
    # Random letters with shared passages of lengths around the limit; a small block splits large groups to single strings.
    monkeypatch.setattr(repeats, "BLOCK", block)
    rng = random.Random(3)
    letters = lambda n: "".join(rng.choices("abcdé ", k=n))
    shared = [letters(n) for n in (300, 340, 390, 900)]
    texts = [letters(rng.randrange(300)) + rng.choice(shared) + letters(rng.randrange(300)) for _ in range(60)]
    texts += ["ab" * 1000, letters(250) * 3, shared[3], shared[3], letters(150) * 4]
    rows = [(r.doc_id, r.text) for r in odd_documents.collect()] + [(100 + i, t) for i, t in enumerate(texts)] + [(None, texts[0])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    want = plain_removal([(text or "").encode() for _, text in rows])
    got = [(r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in repeats.without_repeats(docs).collect()]
    expected = [(i, len((text or "").encode()), *found) for (i, text), found in zip(rows, want)]
    assert sorted(got, key=str) == sorted(expected, key=str)
    assert repeats.without_repeats(docs.limit(0)).count() == 0


def test_texts_are_rearranged_and_restored(spark, odd_documents, monkeypatch):
    monkeypatch.setattr(infill, "PIECE_LENGTH", 7)
    extra = [(100 + i, f"{'<' * (i % 3)}P>some text {i}<S" + "é🙂" * i) for i in range(200)] + [(1, "a <M> b"), (None, "no id at all")]
    docs = odd_documents.select("doc_id", "text").union(spark.createDataFrame(extra, "doc_id long, text string"))
    texts = [(r.doc_id, r.form, r.text) for r in infill.infill_texts(docs).collect()]
    originals = Counter((r.doc_id, r.text or "") for r in docs.collect())
    restored = Counter()
    for doc_id, form, text in texts:
        if form == "spm":
            suffix, rest = text.removeprefix("<S>").split("<P>", 1)
            prefix, middle = rest.split("<M>", 1)
        elif form == "psm":
            prefix, rest = text.removeprefix("<P>").split("<S>", 1)
            suffix, middle = rest.split("<M>", 1)
        restored[doc_id, text if form == "plain" else prefix + middle + suffix] += 1
    assert restored == originals and {form for _, form, _ in texts} == {"plain", "psm", "spm"}

    def digest(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    rows = infill.infill_digests(docs).collect()
    assert Counter((r.doc_id, r.restored_sha256) for r in rows) == Counter({(i, digest(t)): n for (i, t), n in originals.items()})
    assert Counter((r.doc_id, r.form, r.output_sha256) for r in rows) == Counter((i, form, digest(t)) for i, form, t in texts)
    assert all((r.form == "plain") == (r.prefix_chars is None) for r in rows)
    assert infill.infill_digests(docs.limit(0)).count() == 0


def differ_by_one(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def test_spelling_variants_match_all_pairs(spark, odd_documents):
    rng = random.Random(6)
    words = {"aabbaa": 900, "aabba": 50, "ÀÉéabc": 7} | {"".join(rng.choices("abé", k=rng.choice([5, 6, 7]))): rng.choice([4, 5, 30, 151, 800]) for _ in range(400)}
    texts = [(None, " ".join([w.upper()] * (n // 2) + [w] * (n - n // 2))) for w, n in words.items()]
    docs = spark.createDataFrame(texts, "doc_id long, text string").union(odd_documents.select("doc_id", "text"))
    known = Counter()
    for (text,) in docs.select("text").collect():
        lowered = (text or "").encode().lower().decode()
        known.update("".join(c if c.isascii() and c.isalpha() or "À" <= c <= "ÿ" else " " for c in lowered).split())
    known = {w: n for w, n in known.items() if len(w) >= 6 and n >= 5}
    want = {}
    for w, n in known.items():
        near = [x for x in known if abs(len(x) - len(w)) < 2 and differ_by_one(w, x)]
        best = min(near, key=lambda x: (-known[x], x), default=None)
        form = best if near and known[best] >= 5 * n else None
        want[w] = (form, n, len(near), known.get(form))
    got = {r.word: r for r in spelling.spelling_variants(docs).collect()}
    assert {w: (r.form, r.n, r.n_near, r.form_n) for w, r in got.items()} == want
    for w, r in got.items():
        while want[w][0]:
            w = want[w][0]
        assert r.root == w
    assert spelling.spelling_variants(docs.limit(0)).count() == 0
