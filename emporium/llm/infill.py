"""Fill-in-the-middle training texts: the middle of a text moves to its end.

Texts are rearranged as streams of short pieces. Every piece carries its document and
its position in the output; Spark brings a document's pieces to one task and sorts them,
and the task reads them one after the other. So a text of any length needs the memory of
a few pieces. Sorting the same pieces back by the order that the output's marks give restores the text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.sources.files import read_source

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
# Place of each marked part in the original text.
PARTS = {PREFIX: 0, MIDDLE: 1, SUFFIX: 2}
# Of 100 texts, those that stay as they are, and of the others those whose suffix comes first.
PLAIN_PERCENT, SUFFIX_FIRST_PERCENT = 10, 20
# Code points of a piece, and of the pieces that a task hands on at a time.
PIECE_LENGTH = 4096
BATCH_LENGTH = 1 << 22
FACTS = ["document", "doc_id", "form", "n", "prefix_chars", "middle_chars"]
PIECES = pa.schema([(name, pa.string() if name == "form" else pa.int64()) for name in FACTS] + [("place", pa.int64()), ("piece", pa.string())])
PIECE_COLUMNS = "document long, doc_id long, form string, n long, prefix_chars long, middle_chars long, place long, piece string"


def planned(docs: DataFrame, seed: int = 1) -> DataFrame:
    """Form and cuts of each text, drawn from its doc_id and ``seed``: the columns ``FACTS`` and text.

    Form is psm (prefix, suffix, middle), spm (suffix, prefix, middle) or plain. A text that is
    empty or holds one of the marks is plain. ``document`` numbers the rows, so rows that repeat
    a doc_id stay apart. A missing doc_id draws like an empty one.
    """
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    rows = docs.select(F.monotonically_increasing_id().alias("document"), F.col("doc_id").cast("long"),
                       F.coalesce("text", F.lit("")).alias("text"), F.sha2(name, 256).alias("_digest"))
    draws = [F.conv(F.substring("_digest", 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]
    marked = F.col("text").contains(PREFIX) | F.col("text").contains(SUFFIX) | F.col("text").contains(MIDDLE)
    plain = (F.col("text") == "") | marked | (draws[2] % 100 >= 100 - PLAIN_PERCENT)
    form = F.when(plain, "plain").when(draws[3] % 100 < SUFFIX_FIRST_PERCENT, "spm").otherwise("psm")
    rows = rows.withColumns({"n": F.char_length("text").cast("long"), "form": form})
    one, other = draws[0] % (F.col("n") + 1), draws[1] % (F.col("n") + 1)
    moved = F.col("form") != "plain"
    return rows.select("document", "doc_id", "form", "n", F.when(moved, F.least(one, other)).alias("prefix_chars"),
                       F.when(moved, F.abs(one - other)).alias("middle_chars"), "text")


def _rearranged(text: str, form: str, prefix: int | None, middle: int | None) -> list[str]:
    """The parts of the output in order, each behind its mark."""
    if form == "plain":
        return [text]
    first, last = PREFIX + text[:prefix], SUFFIX + text[prefix + middle :]
    return [*((last, first) if form == "spm" else (first, last)), MIDDLE + text[prefix : prefix + middle]]


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, length = [], 0
    for batch in batches:
        for i in range(batch.num_rows):
            *facts, text = (column[i].as_py() for column in batch.columns)
            place = 0
            for part in _rearranged(text, facts[2], *facts[4:]):
                for start in range(0, len(part) or 1, PIECE_LENGTH):
                    rows.append((*facts, place, part[start : start + PIECE_LENGTH]))
                    place += 1
            length += len(text)
            if length > BATCH_LENGTH:
                yield _batch(rows)
                rows, length = [], 0
    yield _batch(rows)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * len(PIECES)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, PIECES)], schema=PIECES)


def output_pieces(docs: DataFrame, seed: int = 1) -> DataFrame:
    """The rearranged texts in pieces, those of a document together and in output order; see ``PIECE_COLUMNS``.

    A null text counts as empty and has one empty piece. Other columns of ``docs`` are ignored.
    """
    pieces = planned(docs, seed).mapInArrow(_cut, PIECE_COLUMNS)
    return pieces.repartition("document").sortWithinPartitions("document", "place")


def _join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    document, facts, parts = None, (), []

    def rows(done: list[tuple]) -> pa.RecordBatch:
        types = [pa.int64(), pa.string(), pa.string()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done), types)], names=["doc_id", "form", "text"])

    for batch in batches:
        done = []
        for owner, doc_id, form, piece in zip(*(batch[c].to_pylist() for c in ("document", "doc_id", "form", "piece"))):
            if owner != document:
                if parts:
                    done.append((*facts, "".join(parts)))
                document, facts, parts = owner, (doc_id, form), []
            parts.append(piece)
        if done:
            yield rows(done)
    if parts:
        yield rows([(*facts, "".join(parts))])


def infill_texts(docs: DataFrame, seed: int = 1) -> DataFrame:
    """The training texts: doc_id, form, text. One row per row of ``docs``; see :func:`planned` for odd rows."""
    return output_pieces(docs, seed).mapInArrow(_join, "doc_id long, form string, text string")


def _seal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Gives every piece its place in the original text, as the marks tell it, and adds the output's digest at place -1."""
    facts, digest = None, None
    for batch in batches:
        rows = []
        for *row, _, piece in zip(*(column.to_pylist() for column in batch.columns)):
            if facts is None or row[0] != facts[0]:
                if facts:
                    rows.append((*facts, -1, digest.hexdigest()))
                facts, digest, part, count = row, hashlib.sha256(), 0, 0
            digest.update(piece.encode())
            if row[2] != "plain" and piece[:3] in PARTS:
                part, piece = PARTS[piece[:3]], piece[3:]
            rows.append((*row, (part << 48) + count, piece))
            count += 1
        yield _batch(rows)
    if facts:
        yield _batch([(*facts, -1, digest.hexdigest())])


def _restore(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [*FACTS[1:], "output_sha256", "restored_sha256"]
    facts, digest = None, None

    def rows(done: list[tuple]) -> pa.RecordBatch:
        types = [*(PIECES.field(name).type for name in FACTS[1:]), pa.string(), pa.string()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done), types)], names=names)

    for batch in batches:
        done = []
        for *row, place, piece in zip(*(column.to_pylist() for column in batch.columns)):
            if place < 0:
                if facts:
                    done.append((*facts, digest.hexdigest()))
                facts, digest = (*row[1:], piece), hashlib.sha256()
            else:
                digest.update(piece.encode())
        if done:
            yield rows(done)
    if facts:
        yield rows([(*facts, digest.hexdigest())])


def infill_digests(docs: DataFrame, seed: int = 1) -> DataFrame:
    """Digests of the outputs and of the texts restored from them, one row per row of ``docs``.

    Columns: doc_id, form, n, prefix_chars, middle_chars (null if plain), output_sha256,
    restored_sha256. Restoring sorts the pieces within the tasks that hold them already.
    """
    sealed = output_pieces(docs, seed).mapInArrow(_seal, PIECE_COLUMNS).sortWithinPartitions("document", "place")
    return sealed.mapInArrow(_restore, PIECE_COLUMNS.removeprefix("document long, ").replace(
        "place long, piece string", "output_sha256 string, restored_sha256 string"))


def infilled_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document as a fill-in-the-middle text, checked by restoring it."""
    found = infill_digests(read_source(spark, source_dir, "documents"))
    return found.select("doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256", "restored_sha256")
