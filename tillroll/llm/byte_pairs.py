"""Byte-pair encoding by dynamic programming over prefixes.

The encoding of a text's prefix is the start of the encoding of the text, so
every prefix has exactly one last token. Going through the tokens that end at a
position, the right one is the one that fits behind the last token of what is
left before it. Two neighbouring tokens fit if no merge across their border
would have come before the merges that built them. Following the last tokens
back from the end of a word gives its ids, in time that grows with its length.

The vocabulary is the JSON file of a byte-level BPE tokenizer (``vocab``,
``merges``, ``added_tokens``). Ids are exact; decoding gives the text back.
"""

from __future__ import annotations

import json
import os
import struct
from array import array
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.broadcasts import built_by_workers
from tillroll.llm.store import read_table

#: How the tokenizer cuts a text into words before merging bytes.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
KNOWN_WORDS = 100_000  # encoded words after which a worker forgets those not met since the last time
PIECE = 500  # texts whose results leave a worker together
NEVER = 1 << 30


def byte_letters() -> list[str]:
    """The letter that stands for each byte in the vocabulary.

    Printable Latin-1 characters stand for themselves, the other bytes for the
    characters from U+0100 on.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(others)) for b in range(256)]


class KnownWords(dict):
    """Packed ids by word, and the ``older`` words that are forgotten next."""

    def __init__(self, older: dict[str, bytes]):
        self.older = older


class ByteLevelVocabulary:
    """Tokens, merges and what follows from them; remembers the words it has encoded."""

    def __init__(self, definition: str):
        model = json.loads(definition)
        letters = byte_letters()
        self.ids: dict[str, int] = model["model"]["vocab"]
        self.letters = dict(enumerate(letters))
        self.special = {t["content"]: t["id"] for t in model["added_tokens"]}
        self.size = size = 1 + max([*self.ids.values(), *self.special.values()])
        self.merges: dict[tuple[int, int], int] = {}
        # For each token: the two that make it, if any, and the rank of their merge.
        self.first, self.second, self.made = (array("i", [nothing]) * size for nothing in (-1, -1, NEVER))
        self.unreachable: set[int] = set()
        for rank, pair in enumerate(model["model"]["merges"]):
            first, second = pair.split(" ") if isinstance(pair, str) else pair
            a, b, whole = self.ids[first], self.ids[second], self.ids[first + second]
            self.merges[a, b] = rank
            if self.first[whole] >= 0:
                raise ValueError(f"two merges make the token {first + second!r}")
            self.first[whole], self.second[whole], self.made[whole] = a, b, rank
            if {a, b} & self.unreachable or self._crossed(a, b, rank):
                self.unreachable.add(whole)
        to_byte = {letter: b for b, letter in enumerate(letters)}
        self.bytes = [b""] * size
        for token, i in self.ids.items():
            self.bytes[i] = bytes(map(to_byte.__getitem__, token))
        for token, i in self.special.items():
            self.bytes[i] = token.encode()
        self._ready = False

    def _crossed(self, a: int, b: int, before: int = NEVER) -> bool:
        """Whether a merge across the border of ``a`` and ``b`` comes first.

        Goes through the tokens at the right edge of ``a`` and the left edge of ``b``
        while they are built, each with the rank of the merge that ends it.
        """
        x, x_ends = a, NEVER
        while x >= 0:
            y, y_ends = b, NEVER
            while y >= 0:
                rank = self.merges.get((x, y), NEVER)
                if rank < min(x_ends, before) and rank <= y_ends:
                    return True
                y, y_ends = self.first[y], self.made[y]
            x, x_ends = self.second[x], self.made[x]
        return False

    def _prepare(self) -> None:
        import ahocorasick
        import regex

        self.words = regex.compile(WORDS)
        self.automaton = ahocorasick.Automaton()
        for token, i in self.ids.items():
            if i not in self.unreachable:
                self.automaton.add_word(token, (i, len(token)))
        self.automaton.make_automaton()
        self.fits: dict[int, bool] = {}  # by first id * size + second id
        self.known = KnownWords({})
        self._ready = True

    def encode_word(self, word: str) -> list[int]:
        """Ids of one word, without cutting it further."""
        if not self._ready:
            self._prepare()
        text = word.encode().decode("latin-1").translate(self.letters)
        last = [-1] * (len(text) + 1)
        fits = self.fits
        for end, (token, length) in self.automaton.iter(text):
            if last[end + 1] >= 0:
                continue
            start = end + 1 - length
            if start:
                pair = last[start] * self.size + token
                good = fits.get(pair)
                if good is None:
                    good = fits[pair] = not self._crossed(last[start], token)
                if not good:
                    continue
            last[end + 1] = token
        ids, at = [], len(text)
        while at:
            ids.append(last[at])
            at -= len(self.bytes[last[at]])
        return ids[::-1]

    def _learn(self, word: str) -> bytes:
        """Packed ids of a word that is not among the known ones; it is remembered unless it is long."""
        packed = self.known.older.get(word)
        if packed is None:
            ids = self.encode_word(word)
            packed = struct.pack(f"<{len(ids)}I", *ids)
        if len(word) < 100:
            self.known[word] = packed
        return packed

    def _packed(self, text: str) -> bytes:
        known = self.known
        packed = b"".join([known.get(word) or self._learn(word) for word in self.words.findall(text)])
        if len(known) > KNOWN_WORDS:
            known.older = {}
            self.known = KnownWords(known)
        if len(self.fits) > 2 * KNOWN_WORDS:
            self.fits.clear()
        return packed

    def encode(self, text: str) -> bytes:
        """Ids of a text as little-endian unsigned 32-bit integers."""
        if not self._ready:
            self._prepare()
        for token, i in self.special.items():
            if token in text:
                return struct.pack("<I", i).join(self.encode(part) for part in text.split(token))
        return self._packed(text)

    def decode(self, packed: bytes) -> str:
        ids = memoryview(packed).cast("I")
        return b"".join(map(self.bytes.__getitem__, ids)).decode("utf-8", "replace")


def load_vocabulary(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Read a tokenizer file on the driver and send it to the workers (a few MB).

    ``path`` defaults to ``byte_bpe_50k.json`` in the folder that the
    environment variable TOKENIZER_DIR names.
    """
    file = Path(path or Path(os.environ["TOKENIZER_DIR"]) / "byte_bpe_50k.json")
    return built_by_workers(spark, ByteLevelVocabulary, file.read_text(encoding="utf-8"))


def decode_ids(packed: Column, vocabulary: Broadcast) -> Column:
    """The text that packed ids stand for; null counts as no ids.

    The ``coalesce`` also keeps Spark from handing this function the encoder to call
    once more, as it does with functions that take another one's result directly.
    """

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        tokens = vocabulary.value
        return pa.array([tokens.decode(i.as_py()) for i in ids], pa.string())

    return decode(F.coalesce(packed, F.lit(b"")))


def round_trip(text: Column, vocabulary: Broadcast) -> Column:
    """A struct of each text's packed ``ids`` and the ``text`` decoded from them; null counts as empty.

    One worker does both, so the vocabulary is held once and ids do not travel back and forth.
    Results leave in pieces, so a worker holds little besides a batch of texts.
    """

    @F.arrow_udf("ids binary, text string")
    def both(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokens = vocabulary.value
        for texts in batches:
            for start in range(0, len(texts), PIECE):
                ids = [tokens.encode(t.as_py()) for t in texts[start : start + PIECE]]
                decoded = pa.array(map(tokens.decode, ids), pa.string())
                yield pa.StructArray.from_arrays([pa.array(ids, pa.binary()), decoded], ["ids", "text"])

    return both(F.coalesce(text, F.lit("")))


def encode_documents(docs: DataFrame, vocabulary: Broadcast) -> DataFrame:
    """``docs`` with ``n_tokens`` and the packed ``ids`` of each whole text, and whether it ``decodes`` from them.

    Columns of these names are replaced; all other columns and all rows stay.
    """
    tokens = round_trip(F.col("text"), vocabulary)
    return docs.withColumns(
        {
            "ids": tokens["ids"],
            "n_tokens": (F.octet_length(tokens["ids"]) / 4).cast("long"),
            "decodes": tokens["text"] == F.coalesce("text", F.lit("")),
        }
    )


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of each document, with digests of its ids and of the text decoded from them."""
    docs = read_table(spark, tables_dir, "documents")
    return docs.select("doc_id", round_trip(F.col("text"), load_vocabulary(spark)).alias("tokens")).select(
        "doc_id",
        (F.octet_length("tokens.ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("tokens.ids", 256).alias("ids_sha256"),
        F.sha2("tokens.text", 256).alias("decoded_sha256"),
    )
