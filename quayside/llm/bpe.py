"""Byte-pair encoding with forced boundaries, and its decoding.

Two neighbouring bytes that stand together inside no vocabulary token can never end up in one token, so
every such place is a certain cut. White space always is one. The fragments between cuts are encoded on
their own and their ids are joined; a fragment met before costs one dictionary lookup.
"""

from __future__ import annotations

import heapq
import json
import re
import unicodedata
from functools import lru_cache

import numpy as np
import regex
from pyspark.sql import DataFrame

from quayside.llm.text import with_text_columns

#: White space as Unicode defines it; the separators U+001C to U+001F are not part of it.
SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: Encoded chunks that a task keeps; the store starts afresh when it is full.
STORE = 400_000


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {byte: chr(byte) for byte in own}
    others = (byte for byte in range(256) if byte not in letters)
    letters.update({byte: chr(256 + rank) for rank, byte in enumerate(others)})
    return [letters[byte] for byte in range(256)]


class WordEndCodec:
    """Encoder and decoder of a lower-casing byte-level vocabulary whose tokens mark the ends of words."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model = spec["model"]
        self.end = model["end_of_word_suffix"]
        self.tokens = {number: token for token, number in model["vocab"].items()}
        self.special = {token["content"]: token["id"] for token in spec["added_tokens"]}
        self.tokens.update({number: token for token, number in self.special.items()})
        self.ids = {token: number.to_bytes(4, "little") for token, number in model["vocab"].items()}
        self.ranks = {tuple(pair): rank for rank, pair in enumerate(model["merges"])}
        self.inside = {token[at:at + 2] for whole in self.ids for token in [whole.removesuffix(self.end)]
                       for at in range(len(token) - 1)}
        self.letters = dict(enumerate(byte_letters()))
        split = next(x for x in spec["pre_tokenizer"]["pretokenizers"] if x["type"] == "Split")
        self.pieces = regex.compile(split["pattern"]["Regex"])
        self.chunks = re.compile(f"[^{SPACE}]+")
        self.specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.known: dict[str, bytes] = {}
        self.words: dict[str, bytes] = {}

    def fragments(self, piece: str) -> list[str]:
        """The letters of a piece, cut wherever no token holds the two bytes side by side."""
        letters = piece.encode().decode("latin-1").translate(self.letters)
        cuts = [at for at in range(1, len(letters)) if letters[at - 1:at + 1] not in self.inside]
        return [letters[a:b] for a, b in zip([0, *cuts], [*cuts, len(letters)])] if cuts else [letters]

    def merged(self, parts: list[str]) -> list[str]:
        """Join neighbours in the order of the merge list, the leftmost first among equals."""
        if len(parts) > 100:
            return self.merged_long(parts)
        rank_of, never = self.ranks.get, 1 << 30
        ranks = [rank_of(pair, never) for pair in zip(parts, parts[1:])]
        while ranks and (least := min(ranks)) < never:
            at = ranks.index(least)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
            del ranks[at]
            if at:
                ranks[at - 1] = rank_of((parts[at - 1], parts[at]), never)
            if at < len(ranks):
                ranks[at] = rank_of((parts[at], parts[at + 1]), never)
        return parts

    def merged_long(self, parts: list[str]) -> list[str]:
        """The same with a heap of pairs and links between neighbours, for fragments without spaces."""
        after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
        heap = [(rank, at, *pair) for at, pair in enumerate(zip(parts, parts[1:])) if (rank := self.ranks.get(pair)) is not None]
        heapq.heapify(heap)
        while heap:
            _, at, left, right = heapq.heappop(heap)
            follower = after[at]
            if parts[at] != left or follower >= len(parts) or parts[follower] != right:
                continue
            parts[at], parts[follower] = left + right, ""
            after[at] = after[follower]
            if after[at] < len(parts):
                before[after[at]] = at
            for a, b in ((before[at], at), (at, after[at])):
                if a >= 0 and b < len(parts) and (rank := self.ranks.get((parts[a], parts[b]))) is not None:
                    heapq.heappush(heap, (rank, a, parts[a], parts[b]))
        return [part for part in parts if part]

    def encode_piece(self, piece: str) -> bytes:
        """The packed ids of one word, number or run of signs."""
        *inner, last = self.fragments(piece)
        out = [token for fragment in inner for token in self.merged(list(fragment))]
        out += self.merged([*last[:-1], last[-1] + self.end])
        return b"".join(map(self.ids.__getitem__, out))

    def encode_chunk(self, chunk: str) -> bytes:
        """The packed ids of a run of characters without white space."""
        if not chunk.isascii():
            chunk = "".join(map(str.lower, unicodedata.normalize("NFC", chunk)))
        return b"".join(self.stored(self.words, piece, self.encode_piece) for piece in self.pieces.findall(chunk.lower()))

    @staticmethod
    def stored(store: dict[str, bytes], key: str, make) -> bytes:
        """What ``make`` gives for a key, kept for the next time unless the key is long."""
        ids = store.get(key)
        if ids is None:
            ids = make(key)
            if len(key) < 64:
                if len(store) >= STORE:
                    store.clear()
                store[key] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """The ids of a text as little-endian unsigned 32-bit integers; empty for an empty text."""
        if self.specials and "<" in text and self.specials.search(text):
            return b"".join(self.special[part].to_bytes(4, "little") if part in self.special else self.encode_plain(part)
                            for part in self.specials.split(text))
        return self.encode_plain(text)

    def encode_plain(self, text: str) -> bytes:
        known = self.known.get
        return b"".join([known(chunk) or self.stored(self.known, chunk, self.encode_chunk)
                         for chunk in self.chunks.findall(text)])

    def decode(self, ids: bytes) -> str:
        """The tokens of packed ids, joined by spaces, as vocabularies without a decoder spell them."""
        return " ".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=2)
def codec(definition: str) -> WordEndCodec:
    """One codec per worker and vocabulary; tasks that follow find its store filled."""
    return WordEndCodec(definition)


def encode_documents(docs: DataFrame, definition: str, text: str = "text") -> DataFrame:
    """Append ``n_tokens``, ``token_ids`` and ``decoded`` to documents.

    ``definition`` is the content of the vocabulary's JSON file. ``token_ids`` holds the ids of the whole
    text as little-endian unsigned 32-bit integers, ``decoded`` what they spell. A null or empty text has no
    tokens, empty bytes and an empty decoded text; repeated rows are encoded each; columns of these names are
    replaced. No row moves between tasks.
    """
    def start():
        own = codec(definition)

        def compute(texts: list[str]) -> list[list]:
            ids = [own.encode(value) for value in texts]
            return [[len(value) // 4 for value in ids], ids, [own.decode(value) for value in ids]]

        return compute

    return with_text_columns(docs, {"n_tokens": "long", "token_ids": "binary", "decoded": "string"}, start, text)
