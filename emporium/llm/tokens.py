"""Token ids of whole texts from a public tokenizer file.

The tokenizer splits at white space before anything else, so a text's ids are
the ids of its space-separated words in order. Words repeat far more often
than texts do: each Python worker keeps the ids of the words it has met and
asks the tokenizer only for new ones, which costs about a tenth of encoding
every text anew.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Callable
from functools import lru_cache

import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Words whose ids a worker keeps, in about 0.5 GB; beyond that it forgets those that only one text had.
CACHED_WORDS = 1_500_000
# For steps late in a longer job, whose executors have already grown: about 40 MB, for half as much time again.
FEW_WORDS = 200_000
# A word of one token, rare in texts.
MARK = "~"


def tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    """A file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def shipped_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """The tokenizer file's content (a few MB) for the executors, which may not see ``path``."""
    with open(path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def token_counts(spark: SparkSession, path: str, cached_words: int = CACHED_WORDS) -> Callable[[str], Column]:
    """A column function: number of tokens of a text, 0 for a null one."""
    definition = shipped_tokenizer(spark, path)

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        encode = encoder(definition.value, cached_words).encode
        return pd.Series([len(encode(text)) // 4 for text in texts], dtype="int64")

    return count


@lru_cache(maxsize=1)
def encoder(definition: str, cached_words: int = CACHED_WORDS) -> "Encoder":
    """This worker's encoder; a reused worker keeps the words it knows."""
    return Encoder(definition, cached_words)


class Encoder:
    """Encodes texts to little-endian unsigned 32-bit ids, as bytes."""

    def __init__(self, definition: str, cached_words: int = CACHED_WORDS):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.cached_words = cached_words
        self.known: dict[bytes, bytes] = {}
        self.once: dict[bytes, bytes] = {}  # of words that only one text had so far
        (self.mark,) = self._ids(MARK)

    def encode(self, text: str | None) -> bytes:
        """Ids of the whole text; a null or empty text has none."""
        if not text:
            return b""
        words = _folded(text).split()
        ids = list(map(self.known.get, words))
        if None in ids:
            rare = self._rare({word for word, found in zip(words, ids) if found is None})
            ids = [rare[word] if found is None else found for word, found in zip(words, ids)]
        return b"".join(ids)

    def _rare(self, words: set[bytes]) -> dict[bytes, bytes]:
        """Ids of words that no text or only one text had before."""
        again = {w: self.once.pop(w) for w in words if w in self.once}
        self.known.update(again)
        new = self._learn(words - again.keys())
        self.once.update(new)
        if len(self.known) + len(self.once) > self.cached_words:
            self.once = {}
            if len(self.known) > 0.75 * self.cached_words:
                self.known = {}
        return again | new

    def _learn(self, words: set[bytes]) -> dict[bytes, bytes]:
        # A full stop or comma after a letter is a token of its own.
        ended = {w for w in words if w[-1:] in (b".", b",") and w[-2:-1].isalpha()}
        parts = words - ended | {w[:-1] for w in ended} | {w[-1:] for w in ended}
        ids = {w: self.known.get(w, self.once.get(w)) for w in parts}
        new = self._ask([w for w, found in ids.items() if found is None])
        ids.update(new)
        return new | {w: ids[w[:-1]] + ids[w[-1:]] for w in ended}

    def _ask(self, new: list[bytes]) -> dict[bytes, bytes]:
        # One text with a mark after each word takes half the time of a text per word.
        ids = self._ids("".join(f"{w.decode()} {MARK} " for w in new))
        ends = [i for i, found in enumerate(ids) if found == self.mark]
        if len(ends) != len(new):  # some word holds the mark itself
            return {w: self._ids(w.decode()).tobytes() for w in new}
        begins = [0, *[end + 1 for end in ends]]
        return {word: ids[begin:end].tobytes() for word, begin, end in zip(new, begins, ends)}

    def _ids(self, text: str) -> array:
        return array("I", self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids)


def _folded(text: str) -> bytes:
    """UTF-8 text, A-Z lower-cased where the tokenizer does so anyway.

    Not where a text could hold combining marks (they may join a letter in one
    case only) or the name of a special token (which must match exactly).
    """
    raw = text.encode()
    if b"<|" in raw:
        return raw
    if len(raw) != len(text):
        try:
            text.encode("latin-1")
        except UnicodeEncodeError:
            return raw
    return raw.lower()
