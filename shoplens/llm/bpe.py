"""Exact byte-pair encoding in linear time, and decoding through an offset table.

The usual encoder repeats "merge the best-ranked pair" until none is left. This
one walks a piece from left to right instead:

1. An Aho-Corasick automaton over all tokens cuts the piece into longest matches.
2. A longest match is taken if it can stand beside the token before it. Two
   tokens are compatible if the merges, applied in rank order to their joined
   text, never cross the border between them. Verdicts are kept in a table.
3. Otherwise shorter tokens are tried at that position. If none fits, the walk takes
   back the last token and marks the position as a dead end. A position is marked once at most, so the
   work stays linear in the length of the piece.

A sequence in which all neighbours are compatible is the one that merging gives.
"""

from __future__ import annotations

import json
import math
import re
import struct
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.batches import held_in_worker, lists_of, slices

#: How a text is cut into pieces before merging; merges never cross pieces.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

#: Encoded pieces that a worker remembers, and as many words.
REMEMBERED_PIECES = 300_000


def byte_letters() -> list[str]:
    """The letter that stands for each byte in byte-level vocabularies.

    Printable Latin-1 bytes stand for themselves, the others for U+0100 onwards.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(others)) for b in range(256)]


class Merges:
    """Vocabulary and merge ranks, with the questions that the encoder asks.

    Tokens and pieces are spelled in Latin-1, one letter for each byte.
    """

    def __init__(self, ids: dict[str, int], merges: list[tuple[str, str]]):
        self.packed = {token: struct.pack("<i", i) for token, i in ids.items()}
        self.rank = {pair: i for i, pair in enumerate(merges)}
        self.parts = {a + b: (a, b) for a, b in merges}
        self.longest = max(map(len, ids))
        self.automaton = ahocorasick.Automaton()
        for token in ids:
            self.automaton.add_word(token, token)
        self.automaton.make_automaton()
        self._edges: dict[tuple[str, int], list] = {}
        self._compatible: dict[tuple[str, str], bool] = {}

    def _edge(self, token: str, side: int) -> list[tuple[str, float]]:
        """Symbols that stand at one end of a token while it is merged together,
        from the single byte up, each with the rank of the merge that absorbs it."""
        found = self._edges.get((token, side))
        if found is None:
            found, rank = [], math.inf
            symbol = token
            while True:
                found.append((symbol, rank))
                if symbol not in self.parts:
                    break
                rank = self.rank[self.parts[symbol]]
                symbol = self.parts[symbol][side]
            found.reverse()
            self._edges[token, side] = found
        return found

    def compatible(self, left: str, right: str) -> bool:
        """Whether merging the joined text keeps the border between the two tokens."""
        verdict = self._compatible.get((left, right))
        if verdict is None:
            verdict = self._compatible[left, right] = self._keeps_border(left, right)
        return verdict

    def _keeps_border(self, left: str, right: str) -> bool:
        ends, starts = self._edge(left, 1), self._edge(right, 0)
        i = j = 0
        while True:
            (a, absorbs_a), (b, absorbs_b) = ends[i], starts[j]
            across = self.rank.get((a, b), math.inf)
            # Equal ranks mean the same pair twice in a row: the left one goes first.
            if across < absorbs_a and across <= absorbs_b:
                return False
            if absorbs_a == absorbs_b == math.inf:
                return True
            if absorbs_a <= absorbs_b:
                i += 1
            else:
                j += 1

    def encode(self, piece: str) -> bytes:
        """Packed token ids of one piece."""
        tokens: list[str] = []
        before, verdicts = "", self._compatible
        for _, token in self.automaton.iter_long(piece):
            if before:
                fits = verdicts.get((before, token))
                if not (self.compatible(before, token) if fits is None else fits):
                    tokens = self._walk(piece, tokens)
                    break
            tokens.append(token)
            before = token
        return b"".join(map(self.packed.__getitem__, tokens))

    def _walk(self, piece: str, tokens: list[str]) -> list[str]:
        """Go on from tokens that fit, trying shorter ones and stepping back where none fits."""
        packed, compatible, dead = self.packed, self.compatible, set()
        at = sum(map(len, tokens))
        size = self._longest_at(piece, at)
        while at < len(piece):
            while size:
                token = piece[at:at + size]
                if token in packed and at + size not in dead and (not tokens or compatible(tokens[-1], token)):
                    break
                size -= 1
            if size:
                tokens.append(token)
                at += size
                size = self._longest_at(piece, at)
            else:
                dead.add(at)
                size = len(tokens.pop())
                at -= size
        return tokens

    def _longest_at(self, piece: str, at: int) -> int:
        """Length of the longest path of the automaton that the text at a position follows."""
        return self.automaton.longest_prefix(piece[at:at + self.longest])


class Remembered(dict):
    """Packed ids by text. Once half of the memory is full, the half before it, which holds
    what was not asked for since, makes room."""

    def __init__(self):
        super().__init__()
        self.older: dict[str, bytes] = {}

    def __missing__(self, text: str) -> bytes:
        packed = self.older.get(text)
        if packed is None:
            packed = self.encoded(text)
        if len(text) < 64:
            if len(self) >= REMEMBERED_PIECES // 2:
                self.older = dict(self)
                self.clear()
            self[text] = packed
        return packed


class Words(Remembered):
    """Packed ids of words that follow a space."""

    def __init__(self, pieces: Encoder):
        super().__init__()
        self.pieces = pieces

    def encoded(self, word: str) -> bytes:
        if word.isalpha():  # one piece
            return self.pieces.merges.encode((" " + word).encode().decode("latin-1"))
        return b"".join(map(self.pieces.__getitem__, self.pieces.pieces.findall(" " + word)))


class Encoder(Remembered):
    """Maps a piece of text to its ids, packed as little-endian 32-bit integers."""

    def __init__(self, spec: str):
        super().__init__()
        config = json.loads(spec)
        model = config["model"]
        to_latin = {ord(letter): b for b, letter in enumerate(byte_letters())}
        ids = {token.translate(to_latin): i for token, i in model["vocab"].items()}
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.merges = Merges(ids, [(a.translate(to_latin), b.translate(to_latin)) for a, b in pairs])
        self.pieces = regex.compile(PIECES)
        self.wide_space = re.compile(r" (?:\s|\Z)")
        self.words = Words(self)
        added = {t["content"]: t["id"] for t in config.get("added_tokens", [])}
        self.added = {text: np.int32(i).tobytes() for text, i in added.items()}
        names = sorted(added, key=len, reverse=True)
        self.split_added = regex.compile("(" + "|".join(map(regex.escape, names)) + ")") if names else None

        spelled = {i: token.encode("latin-1") for token, i in ids.items()}
        spelled |= {i: text.encode() for text, i in added.items()}
        size = max(spelled) + 1
        self.offsets = np.zeros(size + 1, dtype=np.int64)
        np.cumsum([len(spelled.get(i, b"")) for i in range(size)], out=self.offsets[1:])
        self.spelling = np.frombuffer(b"".join(spelled.get(i, b"") for i in range(size)), np.uint8)

    def encoded(self, piece: str) -> bytes:
        return self.merges.encode(piece.encode().decode("latin-1"))

    def encode(self, text: str) -> bytes:
        if self.split_added is None or not self.split_added.search(text):
            return self._plain(text)
        return b"".join(self.added[part] if part in self.added else self._plain(part)
                        for part in self.split_added.split(text))

    def _plain(self, text: str) -> bytes:
        """A space before a visible character always begins a piece, so a text whose
        spaces all stand there can be looked up word by word."""
        if not text or text[0] == " " or self.wide_space.search(text):
            return b"".join(map(self.__getitem__, self.pieces.findall(text)))
        first, *rest = text.split(" ")
        return b"".join(map(self.__getitem__, self.pieces.findall(first))) + b"".join(map(self.words.__getitem__, rest))

    def decode(self, ids: np.ndarray, block: int = 1 << 17) -> str:
        """Text of the ids: each id's bytes lie between two entries of the offset table."""
        found = []
        for at in range(0, len(ids), block):
            some = ids[at:at + block]
            starts = self.offsets[some]
            lengths = self.offsets[some + 1] - starts
            ends = np.cumsum(lengths)
            where = np.arange(ends[-1]) + np.repeat(starts - ends + lengths, lengths)
            found.append(self.spelling[where].tobytes())
        return b"".join(found).decode("utf-8", "replace")


class BpeCodec:
    """Encodes and decodes text columns with a byte-level BPE vocabulary.

    ``tokenizer_file`` is read once where the job is planned (a vocabulary file has a
    few MB at most) and broadcast, so executors need no copy of it. Null texts encode
    as empty lists and null lists decode as empty texts. The strings of the file's
    added tokens become those tokens' ids wherever they stand in a text. Results leave a
    task a few hundred rows at a time, so long texts do not add up in memory.
    """

    def __init__(self, spark: SparkSession, tokenizer_file: str):
        with open(tokenizer_file, encoding="utf-8") as f:
            self._spec = spark.sparkContext.broadcast(f.read())

    def encode(self, text: Column) -> Column:
        """Column of token ids (array of int)."""
        spec = self._spec

        def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            codec = held_in_worker(Encoder, spec.value)
            for texts in batches:
                for part in slices(texts):
                    yield _encoded(codec, part)

        return F.arrow_udf(ids, "array<int>")(text)

    def decode(self, ids: Column) -> Column:
        """Column of texts."""
        spec = self._spec

        def texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            codec = held_in_worker(Encoder, spec.value)
            for lists in batches:
                for part in slices(lists):
                    yield _decoded(codec, part)

        return F.arrow_udf(texts, "string")(ids)

    def round_trip(self, text: Column) -> Column:
        """Column of structs: the token ids ``ids``, and ``text``, which they decode to.

        ``decode`` of an encoded column gives the same, but the ids then travel to Python again.
        """
        spec = self._spec

        def both(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            codec = held_in_worker(Encoder, spec.value)
            for texts in batches:
                for part in slices(texts):
                    ids = _encoded(codec, part)
                    yield pa.StructArray.from_arrays([ids, _decoded(codec, ids)], ["ids", "text"])

        return F.arrow_udf(both, "ids array<int>, text string")(text)


def _encoded(codec: Encoder, texts: pa.Array) -> pa.Array:
    packed = [codec.encode(t or "") for t in texts.to_pylist()]
    return lists_of(np.frombuffer(b"".join(packed), "<i4"), [len(p) // 4 for p in packed])


def _decoded(codec: Encoder, lists: pa.Array) -> pa.Array:
    values, offsets = lists.values.to_numpy(zero_copy_only=False), lists.offsets.to_numpy()
    return pa.array([codec.decode(values[a:b]) for a, b in zip(offsets[:-1], offsets[1:], strict=True)], type=pa.string())
