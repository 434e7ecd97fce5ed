"""Document operators against brute force, exact round trips and held-out labels."""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from emporium.llm import exact_dedup, language, mixing, packing, pii, quality, similarity, token_files, tokens
from emporium.sources.files import BATCH_BYTES, SMALL_BATCH, read_source, scratch_table


def encoded(path: str, text: str | None, end: int) -> bytes:
    ids = Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids
    return np.array([*ids, end], dtype="<u4").tobytes()


def test_exact_duplicates_keep_the_largest_id(odd_documents):
    rows = {r.doc_id: r for r in exact_dedup.duplicate_report(odd_documents).collect()}
    assert (rows[0].keep_id, rows[0].group_size, rows[0].kept, rows[1].kept) == (1, 2, False, True)
    assert (rows[7].keep_id, rows[7].group_size) == (8, 3)
    assert rows[3].text_sha256 == hashlib.sha256(b"One").hexdigest() and rows[3].kept
    kept = exact_dedup.without_copies(odd_documents)
    assert kept.columns == odd_documents.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 2, 3, 4, 5, 6, 8, 9, 10, 11]


def test_the_index_decides_which_copies_stay(spark, monkeypatch):
    docs = spark.createDataFrame([(1, "a", 1), (2, "a", 2), (2, "a", 3), (3, "b", 4), (None, None, 5), (None, "", 6)], "doc_id long, text string, n int")
    assert sorted((r.doc_id or 0, r.text or "") for r in exact_dedup.without_copies(docs).collect()) == [(0, ""), (2, "a"), (3, "b")]
    build = exact_dedup.build_index
    monkeypatch.setattr(exact_dedup, "build_index", lambda *given: build(*given).where("keep_id = 3"))
    assert [tuple(r) for r in exact_dedup.without_copies(docs).collect()] == [(3, "b", 4)]


def test_overfull_buckets_are_split(spark):
    entries = spark.range(5000).selectExpr("xxhash64(id) AS key")
    rows = exact_dedup.bucket_directory(entries, bucket_entries=700).collect()
    assert 8 <= len({r.bucket for r in rows}) <= 32 and max(r.depth for r in rows) < exact_dedup.DIRECTORY_BITS
    everything = exact_dedup.bucket_directory(entries, bucket_entries=5000).collect()
    assert {(r.bucket, r.depth) for r in everything} == {(0, 0)}


BASE_PATTERNS = {  # the kinds that are always reported, as plain patterns
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def plain_spans(text: str) -> list[str]:
    found = []
    for kind, pattern in BASE_PATTERNS.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m.group())
            fits = {"email": lambda: True, "ip": lambda: all(int(p) <= 255 for p in m.group().split(".")),
                    "card": lambda: 16 <= len(digits) <= 19 and luhn(digits), "phone": lambda: 8 <= len(digits) <= 15}
            if fits[kind]():
                found.append(f"{kind}:{m.start()}:{m.end()}")
    return found


def test_personal_data_matches_plain_search(spark):
    # Random pieces of made-up addresses and numbers, joined in every way.
    rng = random.Random(5)
    pieces = ["a.b@c.de", "@", ".", "x_y@", "10.0.0.1", "256.1.1.1", "0000.0.0.0", "4111 1111 1111 1111", "4111-1111-1111-1112",
              "+1 (555) 010-2030", "+", " ", "-", "7", "é", "🙂", "\n", "card ", "..", "mail@host"]
    texts = ["".join(rng.choices(pieces, k=rng.randint(0, 9))) for _ in range(3000)] + ["1" * 10_000, "a@b.c" * 2000, "a." * 3000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    for row in pii.find_personal_data(docs).collect():
        got = [f"{s.kind}:{s.start}:{s.end}" for s in row.spans if s.kind in BASE_PATTERNS]
        assert got == plain_spans(row.text), row.text[:200]


def test_added_kinds_need_their_checksum_and_context(spark):
    # Published example numbers, not real accounts.
    texts = [("IBAN DE89 3704 0044 0532 0130 00",), ("IBAN DE88 3704 0044 0532 0130 00",), ("amex card 378282246310005",), ("order 378282246310005",)]
    found = pii.find_personal_data(spark.createDataFrame(texts, "text string"))
    assert [[s.kind for s in r.spans if s.kind in ("iban", "short_card")] for r in found.collect()] == [["iban"], [], ["short_card"], []]
    clean = found.select(pii.redacted(found["text"], found["spans"]).alias("text")).collect()
    assert clean[0].text == "IBAN <iban>"


def test_added_kinds_end_where_their_number_ends(spark):
    # Published example numbers in made-up sentences, not real accounts.
    texts = {
        "Send it to DE89 3704 0044 0532 0130 00 Please": ["DE89 3704 0044 0532 0130 00"],
        "IBAN DE89 3704 0044 0532 0130 00 BIC COBADEFFXXX": ["DE89 3704 0044 0532 0130 00"],
        "invoice 7: GB29NWBK60161331926819 12 days": ["GB29NWBK60161331926819"],
        "AT12 ABCD GB29 NWBK 6016 1331 9268 19, NO9386011117947": ["GB29 NWBK 6016 1331 9268 19", "NO9386011117947"],
        "MT84MALT011000012345MTLCAST001S BE68 5390 0754 7034 7 A": ["MT84MALT011000012345MTLCAST001S", "BE68 5390 0754 7034"],
        "DE89 3704 0044 0532 0130 01 BIC": [],
        "amex 378282246310005 12/27": ["378282246310005"],
        "card 3782-822463-10005 1 and visa 4222222222222 99 1": ["3782-822463-10005", "4222222222222"],
        "order 41, card 30569309025904": ["30569309025904"],
        "card 378282246310006 12/27, card 37828224631000512": [],
    }
    rows = pii.find_personal_data(spark.createDataFrame([(t,) for t in texts], "text string")).collect()
    found = {r.text: [r.text[s.start : s.end] for s in r.spans if s.kind in ("iban", "short_card")] for r in rows}
    assert found == texts


def test_packed_pieces_cover_every_id_once(odd_documents, tokenizer):
    rows = packing.pack(odd_documents, tokenizer, window=64).collect()
    texts = {r.doc_id: encoded(tokenizer, r.text, packing.END_ID) for r in odd_documents.collect()}
    for r in rows:
        ids = texts[r.doc_id]
        assert r.doc_tokens == len(ids) // 4 and r.ids_crc32 == zlib.crc32(ids[4 * r.start : 4 * (r.start + r.length)])
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for parts in sequences.values():
        ends = [0, *np.cumsum([n for _, n in sorted(parts)])]
        assert [o for o, _ in sorted(parts)] == ends[:-1] and ends[-1] <= 64
    total = sum(r.length for r in rows)
    assert total == sum(len(texts[r.doc_id]) // 4 for r in odd_documents.collect())
    assert len(sequences) <= -(-total // 64) + 1


def test_fillings_are_as_close_as_any_choice():
    rng = np.random.default_rng(3)
    for _ in range(200):
        room = int(rng.integers(1, 30))
        counts = rng.integers(0, 3, 31) * (rng.random(31) < 0.2)
        sums = {0}
        for n, count in enumerate(counts):
            for _ in range(count if n else 0):
                sums |= {s + n for s in sums if s + n <= room}
        counts[0] = 0
        chosen = packing.closest_filling(counts, room)
        assert sum(n * k for n, k in chosen.items()) == max(sums) and all(k <= counts[n] for n, k in chosen.items())


def test_words_are_encoded_as_in_their_text(tokenizer):
    # Made-up texts with the mark between words, combining marks and words met before.
    texts = ["a ~ b~c ~~ d", "~", "x\u0303~ \u0338~ \u212a", "a~ new1 new2 don't 12,5% \u0327c é.", "new1 b~c d. new3"]
    with open(tokenizer, encoding="utf-8") as file:
        known = tokens.Encoder(file.read())
    assert [known.encode(t) for t in texts] == [encoded(tokenizer, t, 0)[:-4] for t in texts]


def test_encoder_keeps_few_words_and_those_that_return(tokenizer):
    # Made-up words: "often" and "late." are in every text, all others in one text only.
    texts = [f"often w{i}a w{i}b, late. x{i}" for i in range(200)]
    with open(tokenizer, encoding="utf-8") as file:
        small = tokens.Encoder(file.read(), cached_words=40)
    for text in texts:
        assert small.encode(text) == encoded(tokenizer, text, 0)[:-4]
        assert len(small.known) + len(small.once) <= 40
    assert {b"often", b"late."} <= small.known.keys()


def test_mixture_does_not_depend_on_the_words_kept(spark, odd_documents, tokenizer):
    few = mixing.mixed_documents(odd_documents, tokenizer, cached_words=5)
    assert sorted(few.collect(), key=str) == sorted(mixing.mixed_documents(odd_documents, tokenizer).collect(), key=str)


def test_token_table_round_trip(odd_documents, tokenizer):
    blocks = scratch_table(token_files.token_blocks(odd_documents, tokenizer), "tokens")
    rows = sorted(token_files.read_documents(blocks).collect(), key=lambda r: r.start)
    texts = {r.doc_id: encoded(tokenizer, r.text, token_files.END_ID) for r in odd_documents.collect()}
    assert [r.doc_id for r in rows] == sorted(r.doc_id for r in odd_documents.collect())
    assert all(bytes(r.ids) == texts[r.doc_id] for r in rows)
    assert [r.start for r in rows] == [0, *np.cumsum([r.n_tokens for r in rows])[:-1]]
    first = blocks.orderBy("shard").first().shard
    assert token_files.ids_at(blocks, first, 1, 2).tolist() == np.frombuffer(b"".join(bytes(r.ids) for r in rows), "<u4")[1:3].tolist()


@pytest.mark.parametrize("bits", [1, 7, 16, 17, 31])
def test_bit_packing_gives_any_range_back(bits):
    ids = np.random.default_rng(bits).integers(0, 1 << bits, 1000).astype("<u4")
    packed = token_files.pack_bits(ids, bits)
    assert (token_files.unpack_bits(packed, bits, 123, 500) == ids[123:623]).all()


def plain_groups(docs: dict[int, str | None]) -> dict[int, tuple[int, int]]:
    """Shingle counts and components by comparing all pairs that share a shingle."""
    sets, group = {}, {i: i for i in docs}
    for i, text in docs.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m.group().lower(), text or ""))
        sets[i] = {tuple(words[j : j + 5]) for j in range(max(1, len(words) - 4))} if words else set()
    holders = defaultdict(list)
    for i, s in sets.items():
        for token in s:
            holders[token].append(i)
    for i, s in sets.items():
        for j, common in Counter(j for token in s for j in holders[token]).items():
            if 100 * common >= 80 * (len(s) + len(sets[j]) - common):
                a, b = group[i], group[j]
                group = {k: min(a, b) if g in (a, b) else g for k, g in group.items()} if a != b else group
    return {i: (len(sets[i]), group[i]) for i in docs}


@pytest.mark.parametrize("limit, value", [("FAMILY_BLOCK", 50), ("FAMILY_BLOCK_TOKENS", 150)])
def test_large_families_meet_in_small_blocks(spark, monkeypatch, limit, value):
    # A family of 600 sets of three tokens, none of them linked yet.
    monkeypatch.setattr(similarity, limit, value)
    placed = spark.range(600).selectExpr("id AS doc_id", "0L AS family", "id AS component", "array(id, id + 1, id + 2) AS tokens")
    stored, asking = similarity.family_meetings(placed)
    for side in (stored, asking):
        assert max(r["count"] for r in side.groupBy(*similarity.MEETING).count().collect()) <= 100
    pairs = stored.withColumnRenamed("doc_id", "met").join(asking, similarity.MEETING).select("met", "doc_id")
    assert pairs.count() == pairs.distinct().count() == 600 * 599


def test_filter_keeps_all_wanted_and_few_others(spark):
    docs = spark.range(-3000, 3000).selectExpr("id AS doc_id", "'x' AS text")
    kept = {r.doc_id for r in similarity.likely_among(docs, docs.where("doc_id % 7 = 0")).collect()}
    assert {i for i in range(-3000, 3000) if i % 7 == 0} <= kept and len(kept) < 900


@pytest.mark.parametrize("block", [similarity.FAMILY_BLOCK, 9])
def test_similar_groups_match_all_pairs(spark, odd_documents, monkeypatch, block):
    monkeypatch.setattr(similarity, "FAMILY_BLOCK", block)
    # Random edits of a few made-up texts: many near copies, some just above or below the limit.
    rng = random.Random(9)
    docs = {r.doc_id: r.text for r in odd_documents.collect()}
    for family in range(6):
        words = [f"w{rng.randrange(400)}" for _ in range(rng.choice([6, 30, 90, 200]))]
        for _ in range(40):
            copy = list(words)
            for _ in range(rng.randrange(0, 1 + len(words) // 25)):
                copy[rng.randrange(len(copy))] = f"x{rng.randrange(3000)}"
            docs[1000 + len(docs)] = " ".join(copy[: len(copy) - rng.randrange(0, 1 + len(copy) // 8)])
    got = similarity.similar_groups(spark.createDataFrame(list(docs.items()), "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == plain_groups(docs)


def test_language_and_quality_on_held_out_documents(spark, small_dir):
    docs = {r.doc_id: r.lang for r in read_source(spark, small_dir, "documents").collect()}
    found = [r for r in language.document_languages(spark, small_dir).collect() if r.held_out]
    assert np.mean([r.lang_pred == docs[r.doc_id] for r in found]) > 0.97
    labels = {r.doc_id: r.quality for r in read_source(spark, small_dir, "labels").collect()}
    rated = [r for r in quality.document_quality(spark, small_dir).collect() if r.held_out and r.doc_id in labels]
    assert np.mean([r.predicted == labels[r.doc_id] for r in rated]) > 0.93


def test_models_take_odd_documents(spark, odd_documents):
    model = language.learn_languages(odd_documents)
    rows = odd_documents.select("doc_id", language.predictor(spark, model)("text").alias("f")).collect()
    assert all((r.f.lang_pred == "und") == (r.doc_id in (0, 1, 2)) for r in rows)
    assert language.learn_languages(odd_documents.limit(0)).predict("text") == ("und", 0.0, True)


@pytest.mark.parametrize("labels", [[], [(3, 1), (4, 1)], [(3, None), (None, 0), (5, 7)], [(3, 1), (4, 0), (5, 0)]])
def test_quality_scores_every_document_whatever_the_labels(spark, odd_documents, labels):
    scored = quality.score_documents(odd_documents, spark.createDataFrame(labels, "doc_id long, quality int")).collect()
    assert len(scored) == 13 and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for r in scored)
    if {q for _, q in labels} != {0, 1}:
        assert {r.score for r in scored} == {0.7}


def test_shortages_go_to_siblings_before_other_branches():
    supply = {("a", "x"): 10.0, ("a", "y"): 100.0, ("b", "z"): 100.0}
    assert mixing.share_budget(100, supply, {}) == pytest.approx({("a", "x"): 10, ("a", "y"): 40, ("b", "z"): 50})
    assert mixing.share_budget(300, supply, {}) == pytest.approx(supply)


def test_mixture_meets_its_budget(spark):
    docs = spark.range(3000).selectExpr("id AS doc_id", "if(id % 3 = 0, 'a', NULL) AS source", "10 AS n_tokens")
    rows = mixing.mix(docs, ["source"], 0.5, {}, epochs=2).collect()
    taken = Counter()
    for r in rows:
        taken[r.source] += r.copies * r.n_tokens
    assert taken == {"a": 7500, None: 7500} and len(rows) == 3000


def test_documents_without_tokens_keep_to_the_epochs(spark):
    docs = spark.range(40).selectExpr("id AS doc_id", "id % 2 AS source", "if(id < 8, 0, 5) AS n_tokens", "'x' AS copies")
    rows = mixing.mix(docs, ["source"], 5.0, {}, epochs=2).collect()
    assert len(rows) == 40 and {r.copies for r in rows} == {2}


def test_long_texts_are_counted_in_small_batches(spark, monkeypatch):
    batch_rows = F.pandas_udf(lambda texts: pd.Series([len(texts)] * len(texts)), "long")
    monkeypatch.setattr(mixing, "token_counts", lambda *_: batch_rows)
    docs = spark.range(0, 3000, 1, 1).selectExpr("id AS doc_id", "repeat('x', 10000) AS text", "'en' AS lang", "'a' AS source")
    before = spark.conf.get(BATCH_BYTES)
    largest = mixing.measured(docs, "").agg(F.max("n_tokens")).first()[0]
    assert largest * 10_000 < 1.1 * SMALL_BATCH
    assert spark.conf.get(BATCH_BYTES) == before


def test_a_source_with_much_of_all_tokens_is_a_domain(spark):
    docs = spark.createDataFrame([("a", 30), ("b", 20), ("c", 21), (None, 29)], "source string, n_tokens long")
    assert {r.source: r.domain for r in mixing.with_domains(docs).collect()} == {
        "a": "dominant", "b": "regular", "c": "dominant", None: "regular"}


def test_empty_tables(odd_documents, tokenizer):
    none = odd_documents.limit(0)
    for result in (exact_dedup.duplicate_report(none), exact_dedup.without_copies(none), packing.pack(none, tokenizer),
                   similarity.similar_groups(none), pii.find_personal_data(none), mixing.mixed_documents(none, tokenizer),
                   token_files.read_documents(token_files.token_blocks(none, tokenizer))):
        assert result.count() == 0
