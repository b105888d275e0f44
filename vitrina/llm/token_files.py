"""Token ids of a corpus in compressed binary blocks that decode independently.

A static range asymmetric numeral system codes every id in about its
information content.  One frequency table, counted over the whole corpus, is
shared by all blocks.  Within a block the ids are dealt in turn to ``LANES``
interleaved coder states, so one step codes many ids at once.  Every
``STEPS`` steps a block keeps a checkpoint of its states, from which decoding
can start, and each block has a checksum of its ids.

A folder of token files holds two Parquet tables.

``frequencies``: token, frequency; the frequencies add up to ``2 ** BITS``.

``blocks``: start (ids before the block), n_tokens, keys and lengths of its
documents in order, words (32-bit code words), checkpoints (word offset and
coder states) and the ids' crc32.  Blocks in order of ``start`` give the
documents in ascending order of their keys.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Callable, Iterator
from itertools import accumulate
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.llm.bpe import byte_letters
from vitrina.llm.words import per_worker, slices
from vitrina.session import bound_batches

BITS = 20
LANES = 4096
STEPS = 256
#: A block ends with the document that brings it to this many ids.
BLOCK_TOKENS = 1 << 20
#: Words, and pieces of words, whose ids a Python worker remembers.
MOST_REMEMBERED = 450_000

_LOW = np.uint64(1 << 31)


class _Remembered(dict):
    """Results by key, worked out when first asked for; starts afresh when full."""

    def __init__(self, find: Callable[[Any], bytes]):
        super().__init__()
        self.find = find

    def __missing__(self, key: Any) -> bytes:
        if len(self) >= MOST_REMEMBERED:
            self.clear()
        found = self[key] = self.find(key)
        return found


class WordTokenizer:
    """Ids of whole texts from a tokenizer that drops white space.

    Such a tokenizer encodes each word by itself, so every distinct word goes
    through it once.  Most words are Latin letters, with punctuation at their
    end.  If the tokenizer lowers case, encodes letters and punctuation apart
    and works on bytes, its model gets these two pieces directly.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already use every core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model = self.tokenizer.model
        self.letters = {byte: letter for letter, byte in byte_letters().items()}
        self.plain = re.compile(r"([A-Za-z\u00C0-\u00D6\u00D8-\u00F6\u00F8-\u00FF]*)([!-&(-/:;=?-@\[-`{-~]*)")
        self.pieces = _Remembered(self._piece)
        self.words = _Remembered(self._word)
        tried = [w.encode() for w in ("the", "The,", "\u00C9t\u00E9...", "x|", "%%%", "Stra\u00DFe!!")]
        if any(self._word(w) != self._whole(w.decode()) for w in tried):
            self.words = _Remembered(lambda word: self._whole(word.decode()))

    def _whole(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _piece(self, piece: str) -> bytes:
        if not piece.isascii():
            piece = piece.encode().decode("latin-1").translate(self.letters)
        return array("I", [token.id for token in self.model.tokenize(piece)]).tobytes()

    def _word(self, word: bytes) -> bytes:
        text = word.decode()
        plain = self.plain.fullmatch(text)
        if not plain:
            return self._whole(text)
        letters, marks = plain.groups()
        found = self.pieces[letters.lower()] if letters else b""
        return found + self.pieces[marks] if marks else found

    def __call__(self, text: bytes) -> bytes:
        """The ids of a text, as 32-bit integers in a row."""
        return b"".join(map(self.words.__getitem__, text.split()))


class Coder:
    """Encodes and decodes blocks of ids with one table of frequencies."""

    def __init__(self, frequencies: np.ndarray):
        self.frequency = frequencies.astype(np.uint64)
        self.start = np.cumsum(self.frequency) - self.frequency
        self.symbol = np.repeat(np.arange(len(frequencies), dtype=np.uint32), frequencies)

    def encode(self, ids: np.ndarray) -> tuple[bytes, list[dict]]:
        states = np.full(min(LANES, len(ids)), _LOW)
        bits, chunks, saved = np.uint64(BITS), [], []
        for at in reversed(range(0, len(ids), LANES)):
            own = ids[at:at + LANES]
            frequency, x = self.frequency[own], states[:len(own)]
            over = x >= frequency << np.uint64(63 - BITS)
            chunks.append(x[over].astype(np.uint32))
            x[over] >>= np.uint64(32)
            whole = x // frequency
            x[:] = (whole << bits) + (x - whole * frequency) + self.start[own]
            if at // LANES % STEPS == 0:
                saved.append((len(chunks), states.tobytes()))
        chunks.reverse()
        ends = [0, *accumulate(map(len, chunks))]
        checkpoints = [{"word": ends[len(chunks) - count], "states": state} for count, state in reversed(saved)]
        return np.concatenate(chunks).tobytes() if chunks else b"", checkpoints

    def decode(self, words: bytes, checkpoint: dict, count: int) -> np.ndarray:
        """The ``count`` ids from a checkpoint on."""
        words, at = np.frombuffer(words, np.uint32), checkpoint["word"]
        states = np.frombuffer(checkpoint["states"], np.uint64).copy()
        out = np.empty(count, np.uint32)
        bits, mask = np.uint64(BITS), np.uint64((1 << BITS) - 1)
        for done in range(0, count, LANES):
            x = states[:min(LANES, count - done)]
            slot = x & mask
            own = self.symbol[slot]
            out[done:done + LANES] = own
            x[:] = self.frequency[own] * (x >> bits) + slot - self.start[own]
            low = np.flatnonzero(x < _LOW)
            x[low] = (x[low] << np.uint64(32)) | words[at:at + len(low)]
            at += len(low)
        return out


def scaled_frequencies(counts: np.ndarray) -> np.ndarray:
    """Counts scaled to add up to ``2 ** BITS``, with one at least for each token that occurs."""
    total, seen = int(counts.sum()), counts > 0
    if int(seen.sum()) > 1 << BITS:
        raise ValueError(f"more than {1 << BITS} distinct tokens")
    out = np.zeros(len(counts), np.int64)
    if total:
        out[seen] = np.maximum(1, counts[seen] * (1 << BITS) // total)
        while (spare := (1 << BITS) - int(out.sum())) > 0 or spare < 0:
            if spare > 0:
                out[out.argmax()] += spare
            else:  # take the excess from the largest, none below one
                order = np.argsort(-out)[:-spare]
                out[order[out[order] > 1]] -= 1
    return out


def _token_blocks(docs: DataFrame, key: str, text: str, definition: str, end: int) -> DataFrame:
    """Blocks of whole documents with plain ids, in key order within each range of keys."""

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, stop = per_worker(("words", hash(definition)), lambda: WordTokenizer(definition)), np.array([end], "<u4").tobytes()
        keys, rows, size, before, part = [], [], 0, 0, 0

        def block() -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([{
                "part": part, "before": before, "n_tokens": size, "keys": keys,
                "lengths": [len(row) // 4 for row in rows], "ids": b"".join(rows)}], schema)

        for batch in batches:
            for piece in slices(batch, "text"):
                part = piece.column("part")[0].as_py()
                for name, value in zip(piece.column("key").to_pylist(), piece.column("text").to_pylist()):
                    ids = tokenizer(value or b"")
                    keys.append(name)
                    rows.append(ids + stop)
                    size += len(ids) // 4 + 1
                    if size >= BLOCK_TOKENS:
                        yield block()
                        before += size
                        keys, rows, size = [], [], 0
        if keys:
            yield block()

    schema = pa.schema([("part", pa.int32()), ("before", pa.int64()), ("n_tokens", pa.int64()),
                        ("keys", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())), ("ids", pa.binary())])
    return docs.select(F.col(key).cast("long").alias("key"), F.col(text).cast("binary").alias("text")) \
        .repartitionByRange("key").sortWithinPartitions("key") \
        .select("key", "text", F.spark_partition_id().alias("part")) \
        .mapInArrow(blocks, "part int, before long, n_tokens long, keys array<long>, lengths array<long>, ids binary")


def write_token_files(docs: DataFrame, folder: str, definition: str, end: int, key: str = "doc_id",
                      text: str = "text") -> None:
    """Encode every text and write the token files of a corpus into a new folder.

    ``definition`` is the content of the tokenizer's JSON file; the id ``end``
    follows each document.  Null and empty texts have only that id.  Null keys
    come first; documents that share a key are all kept, side by side.
    """
    spark = docs.sparkSession
    bound_batches(spark)
    plain = f"{folder}/plain"
    _token_blocks(docs, key, text, definition, end).write.option("compression", "zstd").parquet(plain)
    tokens = spark.read.parquet(plain)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(0, np.int64)
        for batch in batches:
            for ids in batch.column("ids"):
                own = np.bincount(np.frombuffer(ids.as_buffer(), "<u4"), minlength=len(counts))
                own[:len(counts)] += counts
                counts = own
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(seen, pa.int32()), pa.array(counts[seen])], ["token", "n"])

    # One row for each entry of the vocabulary, and one for each range of keys.
    found = tokens.select("ids").mapInArrow(count, "token int, n long").groupBy("token").agg(F.sum("n")).collect()
    sizes = sorted(map(tuple, tokens.groupBy("part").agg(F.sum("n_tokens")).collect()))
    counts = np.zeros(max([token for token, _ in found], default=0) + 1, np.int64)
    for token, n in found:
        counts[token] = n
    frequencies = scaled_frequencies(counts)
    offsets = dict(zip([part for part, _ in sizes], accumulate([0, *[n for _, n in sizes]])))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = Coder(frequencies)
        for batch in batches:
            for row in range(batch.num_rows):
                block = batch.slice(row, 1)
                data = block.column("ids")[0].as_py()
                words, checkpoints = coder.encode(np.frombuffer(data, "<u4"))
                start = offsets[block.column("part")[0].as_py()] + block.column("before")[0].as_py()
                yield pa.RecordBatch.from_arrays([
                    pa.array([start], pa.int64()), block.column("n_tokens"), block.column("keys"),
                    block.column("lengths"), pa.array([words], pa.binary()),
                    pa.array([checkpoints], pa.list_(pa.struct([("word", pa.int64()), ("states", pa.binary())]))),
                    pa.array([zlib.crc32(data)], pa.int64())],
                    ["start", "n_tokens", "keys", "lengths", "words", "checkpoints", "crc32"])

    tokens.mapInArrow(encode, "start long, n_tokens long, keys array<long>, lengths array<long>, words binary, "
                              "checkpoints array<struct<word: long, states: binary>>, crc32 long") \
        .write.option("compression", "none").parquet(f"{folder}/blocks")
    spark.createDataFrame([(int(t), int(frequencies[t])) for t in np.flatnonzero(frequencies)],
                          "token int, frequency int").coalesce(1).write.parquet(f"{folder}/frequencies")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """(key, start, ids) of every document; ``ids`` holds 32-bit little-endian integers.

    A block whose ids don't have its checksum raises an error.
    """
    table = spark.read.parquet(f"{folder}/frequencies").collect()  # as long as the vocabulary
    frequencies = np.zeros(max([r["token"] for r in table], default=0) + 1, np.int64)
    for r in table:
        frequencies[r["token"]] = r["frequency"]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = Coder(frequencies)
        for batch in batches:
            for row in range(batch.num_rows):
                block = batch.slice(row, 1).to_pylist()[0]
                left, each = block["n_tokens"], LANES * STEPS
                ids = np.concatenate([coder.decode(block["words"], checkpoint, min(each, left - k * each))
                                      for k, checkpoint in enumerate(block["checkpoints"])]).astype("<u4").tobytes()
                if zlib.crc32(ids) != block["crc32"]:
                    raise ValueError(f"token block at {block['start']} is damaged")
                ends = [0, *accumulate(block["lengths"])]
                yield pa.RecordBatch.from_arrays([
                    pa.array(block["keys"], pa.int64()), pa.array([block["start"] + e for e in ends[:-1]], pa.int64()),
                    pa.array([ids[4 * a:4 * b] for a, b in zip(ends, ends[1:])], pa.binary())],
                    ["key", "start", "ids"])

    return spark.read.parquet(f"{folder}/blocks").mapInArrow(decode, "key long, start long, ids binary")
