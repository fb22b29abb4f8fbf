"""Tokenised corpora as Huffman-coded files.

Token ids are written with a canonical Huffman code built from their counts in the
whole corpus. Codes have at most 16 bits, so one lookup in a table of 65,536 entries
decodes a token. A file's ids are coded in blocks of a fixed number of tokens, and the
bit offset of each block is kept: blocks can be decoded on their own, and a reader
decodes all blocks of a file side by side.

File layout, little-endian: ``HUFTOK01``; six 64-bit integers (distinct token limit V,
documents D, tokens, tokens a block, blocks B, 64-bit words of code); V code lengths of
one byte; D document ids, D validity bytes and D token counts; B bit offsets; the code.
"""

from __future__ import annotations

import json
import os
import struct
import unicodedata
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.batches import held_in_worker, slices

MAGIC = b"HUFTOK01"
LONGEST = 16
BLOCK = 512
REMEMBERED_WORDS = 1_000_000
TRAILING = ".,;:!?*#$"
COUNTED_TOGETHER = 4096  # tokens whose counts are one row


def code_lengths(counts: np.ndarray, longest: int = LONGEST) -> np.ndarray:
    """Optimal code lengths of at most ``longest`` bits (package-merge); 0 for unused ids."""
    lengths = np.zeros(len(counts), dtype=np.uint8)
    used = np.flatnonzero(counts)
    used = used[np.argsort(counts[used], kind="stable")]
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    leaves = counts[used].astype(np.float64)
    row, is_leaf = leaves, [np.ones(len(leaves), dtype=bool)]
    for _ in range(longest - 1):
        even = len(row) // 2 * 2
        both = np.concatenate([leaves, row[0:even:2] + row[1:even:2]])
        order = np.argsort(both, kind="stable")
        row = both[order]
        is_leaf.append(order < len(leaves))
    taken = 2 * len(leaves) - 2
    for flags in reversed(is_leaf):
        n = int(flags[:taken].sum())
        lengths[used[:n]] += 1
        taken = 2 * (taken - n)
    return lengths


def canonical_codes(lengths: np.ndarray) -> np.ndarray:
    """Codes in order of length, then id; each length goes on where the shorter one ended."""
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    steps = 1 << (LONGEST - lengths[order].astype(np.int64))
    codes = np.zeros(len(lengths), dtype=np.int64)
    codes[order] = (np.cumsum(steps) - steps) >> (LONGEST - lengths[order].astype(np.int64))
    return codes


def decoding_table(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Id and code length for each possible run of 16 bits."""
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    repeats = 1 << (LONGEST - lengths[order].astype(np.int64))
    ids, sizes = np.zeros(1 << LONGEST, dtype=np.uint32), np.ones(1 << LONGEST, dtype=np.int64)
    ids[:repeats.sum()] = np.repeat(order, repeats)
    sizes[:repeats.sum()] = np.repeat(lengths[order], repeats)
    return ids, sizes


def pack(ids: np.ndarray, lengths: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ids' codes as 32-bit words, and the bit offset of every block."""
    size = lengths[ids].astype(np.int64)
    start = np.cumsum(size) - size
    word, bits = start >> 5, codes[ids] << (64 - (start & 31) - size)
    total = int(start[-1] + size[-1]) if len(ids) else 0
    n = (total >> 5) + 3
    # A code lies in two words at most. Codes share no bits, so sums put them together.
    out = np.bincount(word, ((bits >> 32) & 0xFFFFFFFF).astype(np.float64), n)
    out += np.bincount(word + 1, (bits & 0xFFFFFFFF).astype(np.float64), n)
    return out.astype(np.uint32), start[::BLOCK]


def unpack(words: np.ndarray, offsets: np.ndarray, lengths: np.ndarray, count: int) -> np.ndarray:
    """Decode all blocks side by side, one token of each at a time."""
    ids, sizes = decoding_table(lengths)
    pairs = (words[:-1].astype(np.uint64) << np.uint64(32)) | words[1:]
    out = np.zeros((BLOCK, len(offsets)), dtype=np.uint32)
    at, full = offsets.copy(), len(offsets) - (count % BLOCK > 0)
    for k in range(min(BLOCK, count)):
        if k == count % BLOCK:
            at = at[:full]  # the last block ends here
        run = (pairs[at >> 5] >> (48 - (at & 31)).astype(np.uint64)).astype(np.int64) & 0xFFFF
        out[k, :len(at)] = ids[run]
        at += sizes[run]
    return out.T.ravel()[:count]


class WordTokens(dict):
    """Packed ids by word, for tokenizers that drop white space before they look for tokens.

    The tokenizer must lower-case and split letters from punctuation. Words of letters are
    tokenised many at a time, as each ends with a token that is marked as the end of a word;
    punctuation after them is looked up apart.
    """

    def __init__(self, spec: str):
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(spec)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        vocabulary, suffix = self.tokenizer.get_vocab(), json.loads(spec)["model"]["end_of_word_suffix"]
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.ends_word[[i for token, i in vocabulary.items() if suffix and token.endswith(suffix)]] = True

    def encode(self, texts: list[str], end: int) -> list[bytes]:
        """Ids of each text and the end id, as little-endian 32-bit integers."""
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        last = np.array([end], dtype="<u4").tobytes()
        found: list[list[bytes | None]] = []
        unknown: list[tuple[list, int, str]] = []
        for text in texts:
            words = text.replace("\n", " ").split(" ")
            packed = [*map(self.get, words), last]
            found.append(packed)
            at = -1
            for _ in range(packed.count(None)):
                at = packed.index(None, at + 1)
                unknown.append((packed, at, words[at]))
        self._learn([*{word for _, _, word in unknown}])
        for packed, at, word in unknown:
            packed[at] = self[word]
        return [b"".join(packed) for packed in found]

    def _learn(self, new: list[str]) -> None:
        stems = [_plain_word(w.rstrip(TRAILING)) for w in new]
        plain = [s for s in set(stems) if s and s not in self]
        ids = np.array(self.tokenizer.encode_batch_fast([" ".join(plain)], add_special_tokens=False)[0].ids, dtype="<u4")
        ends = np.flatnonzero(self.ends_word[ids]) + 1
        if len(ends) == len(plain):
            packed, cuts = ids.tobytes(), [0, *(4 * ends).tolist()]
            self.update(zip(plain, map(packed.__getitem__, map(slice, cuts, cuts[1:])), strict=True))
        else:  # the tokenizer has other letters than Python
            self._learn_each(plain)
        tails = {w[len(s):] for w, s in zip(new, stems, strict=True)}
        self._learn_each([t for t in tails if t not in self])
        self.update((w, self[s] + self[w[len(s):]]) for w, s in zip(new, stems, strict=True) if s)

    def _learn_each(self, words: list[str]) -> None:
        for word, found in zip(words, self.tokenizer.encode_batch_fast(words, add_special_tokens=False), strict=True):
            self[word] = struct.pack(f"<{len(found)}I", *found.ids)


def _plain_word(word: str) -> str:
    """The word, in lower case if it is ASCII, if it has only letters also when normalised; else nothing."""
    if not word.isalpha():
        return ""
    if word.isascii():
        return word.lower()
    return word if unicodedata.normalize("NFC", word).lower().isalpha() else ""


def tokens_of(spec: str) -> WordTokens:
    """One memory of words for each Python worker."""
    return held_in_worker(WordTokens, spec)


@dataclass
class TokenFiles:
    """Written files in the order of their documents: path, documents and tokens of each."""

    files: list[tuple[str, int, int]]

    def read(self, spark: SparkSession) -> DataFrame:
        """One row per document: ``doc_id``, ``start`` (tokens of all documents before it) and ``ids``."""
        rows, before = [], 0
        for path, _, tokens in self.files:
            rows.append((path, before))
            before += tokens
        files = spark.createDataFrame(rows, "path string, before bigint").repartition(max(1, len(rows)), "path")
        return files.mapInArrow(_read, "doc_id bigint, start bigint, ids binary")


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            docs, counts, ids = read_file(row["path"])
            starts = np.cumsum(counts) - counts
            for at in range(0, len(docs), 256):
                some = slice(at, at + 256)
                yield pa.RecordBatch.from_arrays([
                    docs[some], pa.array(starts[some] + row["before"]),
                    pa.array([ids[s:s + n].tobytes() for s, n in zip(starts[some], counts[some], strict=True)],
                             type=pa.binary())], ["doc_id", "start", "ids"])


def read_file(path: str) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Document ids, their token counts, and all token ids of a file."""
    store, name = fs.FileSystem.from_uri(path)
    with store.open_input_stream(name) as f:
        data = f.read()
    if data[:8] != MAGIC:
        raise ValueError(f"{path} is no token file")
    v, d, tokens, _, blocks, words = np.frombuffer(data, "<i8", 6, 8)
    at = 56

    def take(kind: str, n: int) -> np.ndarray:
        nonlocal at
        found = np.frombuffer(data, kind, n, at)
        at += found.nbytes
        return found

    lengths, docs, valid, counts, offsets = take("u1", v), take("<i8", d), take("u1", d), take("<i8", d), take("<i8", blocks)
    ids = unpack(take("<u4", words), offsets, lengths, int(tokens)) if tokens else np.zeros(0, np.uint32)
    return pa.array(docs, mask=valid == 0), counts, ids


def write_file(path: str, docs: list[int | None], packed: list[bytes], lengths: np.ndarray | None = None) -> int:
    """Write documents to one file, by default with a code of its own; returns the number of tokens."""
    ids = np.frombuffer(b"".join(packed), "<u4")
    if lengths is None:
        lengths = code_lengths(np.bincount(ids))
    words, offsets = pack(ids, lengths, canonical_codes(lengths))
    store, name = fs.FileSystem.from_uri(path)
    with store.open_output_stream(name) as f:
        f.write(MAGIC)
        for part, kind in (([len(lengths), len(docs), len(ids), BLOCK, len(offsets), len(words)], "<i8"), (lengths, "u1"),
                           ([d or 0 for d in docs], "<i8"), ([d is not None for d in docs], "u1"),
                           ([len(p) // 4 for p in packed], "<i8"), (offsets, "<i8"), (words, "<u4")):
            f.write(np.asarray(part, dtype=kind).tobytes())
    return len(ids)


def write_tokens(docs: DataFrame, folder: str, tokenizer_file: str, end: int = 2, id_col: str = "doc_id",
                 text_col: str = "text", file_tokens: int = 4_000_000) -> TokenFiles:
    """Tokenise every document and write the ids to files in ``folder``, in ascending order of id.

    ``folder`` must be reachable from all executors. ``end`` follows each document. Null
    and empty texts have that id alone. Documents without an id come first; those that
    share one are ordered by text. A file is closed after ``file_tokens`` tokens. A task
    that runs again writes files of its own, and only finished tasks' files are listed.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as f:
        spec = spark.sparkContext.broadcast(f.read())
    rows = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition, seen, held = TaskContext.get().partitionId(), 0, 0
        ids: list[int | None] = []
        packed: list[bytes] = []

        def close() -> pa.RecordBatch:
            path = f"{folder}/{partition:06d}-{seen:06d}-{uuid.uuid4().hex}.tok"
            row = [path, partition, seen, len(ids), write_file(path, ids, packed)]
            return pa.RecordBatch.from_arrays([pa.array([x]) for x in row], ["path", "partition", "part", "docs", "tokens"])

        for batch in batches:
            for part in slices(batch):
                some = tokens_of(spec.value).encode([t or "" for t in part.column(1).to_pylist()], end)
                ids += part.column(0).to_pylist()
                packed += some
                held += sum(map(len, some)) // 4
                if held >= file_tokens:
                    yield close()
                    seen, held, ids, packed = seen + 1, 0, [], []
        if ids:
            yield close()

    store, name = fs.FileSystem.from_uri(folder)
    store.create_dir(name, recursive=True)
    order = F.col("doc_id").asc_nulls_first()
    written = (rows.repartitionByRange(order).sortWithinPartitions(order, "text")
               .mapInArrow(write, "path string, partition bigint, part bigint, docs bigint, tokens bigint").collect())
    written.sort(key=lambda r: (r.partition, r.part))
    if not written:
        return TokenFiles([])

    # The corpus-wide counts are known only now, so the files are coded again with one code.
    first = spark.createDataFrame([(i, r.path) for i, r in enumerate(written)], "i bigint, path string")
    first = first.repartition(len(written), "i")
    kind = "block bigint, counts array<bigint>"
    blocks = first.mapInArrow(_count, kind).groupBy("block").applyInArrow(_added, kind).collect()
    counts = np.zeros((max(r.block for r in blocks) + 1, COUNTED_TOGETHER), dtype=np.int64)
    for r in blocks:
        counts[r.block] = r.counts
    lengths = code_lengths(np.trim_zeros(counts.ravel(), "b"))

    def recode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                docs, sizes, ids = read_file(row["path"])
                path = f"{folder}/{row['i']:08d}-{uuid.uuid4().hex}.tok"
                starts = np.cumsum(sizes) - sizes
                write_file(path, docs.to_pylist(), [ids[a:a + n].tobytes() for a, n in zip(starts, sizes, strict=True)],
                           lengths)
                yield pa.RecordBatch.from_arrays([pa.array([row["i"]]), pa.array([path])], ["i", "path"])

    final = dict(first.mapInArrow(recode, "i bigint, path string").collect())
    for r in written:
        store.delete_file(fs.FileSystem.from_uri(r.path)[1])
    return TokenFiles([(final[i], r.docs, r.tokens) for i, r in enumerate(written)])


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each token is in the files of a task, in blocks of neighbouring ids."""
    for batch in batches:
        for row in batch.to_pylist():
            total = np.bincount(read_file(row["path"])[2])
            total = np.pad(total, (0, -len(total) % COUNTED_TOGETHER)).reshape(-1, COUNTED_TOGETHER)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array([*total], pa.list_(pa.int64()))],
                                             ["block", "counts"])


def _added(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sum of one block's counts over all files."""
    total = np.zeros(COUNTED_TOGETHER, dtype=np.int64)
    for batch in rows:
        block = batch.column(0)[:1]
        for counts in batch.column(1):
            total += counts.values.to_numpy()
    yield pa.RecordBatch.from_arrays([block, pa.array([total], pa.list_(pa.int64()))], ["block", "counts"])


def checksum(ids: bytes) -> int:
    """CRC-32 of ids as stored, little-endian 32-bit integers."""
    return zlib.crc32(ids)
