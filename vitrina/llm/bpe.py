"""Exact byte-pair encoding by dynamic programming over prefixes, and decoding.

Byte-pair encoding has a property that makes its merges unnecessary: every
prefix of a piece of text has one last token, and a token may follow another
exactly if the two, written together, are encoded as just these two.  So the
last token of each prefix is found among the vocabulary's tokens that end
there (an automaton lists them), by testing it against the last token of the
prefix before it.  Following the last tokens back from the end gives the ids.

The tokenizer file gives the vocabulary, the merges and the special tokens.
"""

from __future__ import annotations

import json
from array import array
from collections.abc import Callable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrina.llm.words import per_worker, slices
from vitrina.session import bound_batches

#: How byte-level tokenizers cut a text before encoding its pieces.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Pieces that a Python worker remembers, up to twice as many; a piece takes some 200 bytes.
MOST_PIECES = 120_000

#: Places for remembered token pairs, 8 bytes each (a prime number); a new pair takes the place of another.
PAIR_PLACES = 2_097_143


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary.

    Visible Latin-1 characters stand for themselves, the others for the
    letters from U+0100 on, in order.
    """
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(visible)]
    return {chr(b): b for b in visible} | {chr(0x100 + k): b for k, b in enumerate(hidden)}


class Vocabulary:
    """What a byte-level BPE tokenizer file says, with tokens as bytes."""

    def __init__(self, definition: str):
        read = json.loads(definition)
        model, letters = read["model"], byte_letters()
        to_bytes = lambda token: bytes(letters[c] for c in token)
        self.ids = {to_bytes(token): i for token, i in model["vocab"].items()}
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.merges = {}
        for rank, (a, b) in enumerate(merges):
            self.merges.setdefault((to_bytes(a), to_bytes(b)), rank)
        self.special = {t["content"]: t["id"] for t in read.get("added_tokens") or []}
        self.tokens = {i: token for token, i in self.ids.items()} \
            | {i: text.encode() for text, i in self.special.items()}


class _Recent(dict):
    """What ``make`` gives for a key, remembered for the ``most`` keys used last or more, but never for twice as many."""

    def __init__(self, make: Callable[[str], bytes], most: int):
        super().__init__()
        self.make, self.most, self.older = make, most, {}

    def __missing__(self, key: str) -> bytes:
        found = self.older.get(key) or self.make(key)
        if len(self) >= self.most:
            self.older = dict(self)
            self.clear()
        self[key] = found
        return found


class Encoder:
    """Encodes texts as the tokenizer of ``vocabulary`` does, special tokens in a text included."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.pieces = regex.compile(PIECES)
        special = "|".join(regex.escape(t) for t in sorted(vocabulary.special, key=len, reverse=True))
        self.special = regex.compile(f"({special})") if special else None
        self.automaton = ahocorasick.Automaton()
        self.made_of = {token: self._last_merge(token) for token in vocabulary.ids}
        for token, i in vocabulary.ids.items():
            # A token that its own bytes aren't encoded as never comes out.
            if self.made_of[token] is not None:
                self.automaton.add_word(token.decode("latin-1"), i)
        self.automaton.make_automaton()
        self.lengths = {i: len(token) for token, i in vocabulary.ids.items()}
        # Twice the pair's number, and one more if the second token may follow the first.
        self.pairs = array("q", [-1]) * PAIR_PLACES
        self.forget()

    def forget(self) -> None:
        """Let go of all remembered pieces."""
        self.known = _Recent(self._encode_piece, MOST_PIECES)

    def _last_merge(self, token: bytes) -> tuple[bytes, ...] | None:
        """The two parts that a token is finally merged from; none for one byte, None if it never is."""
        parts, last = [token[k:k + 1] for k in range(len(token))], ()
        ranks = self.vocabulary.merges
        while len(parts) > 1:
            rank, at = min((ranks.get(pair, len(ranks)), at) for at, pair in enumerate(zip(parts, parts[1:])))
            if rank == len(ranks):
                return None
            last = parts[at], parts[at + 1]
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return last

    def _edge(self, token: bytes, side: int) -> list[tuple[bytes, float]]:
        """The parts at a token's left (0) or right (1) edge while it is put together.

        Each comes with the rank of the merge that takes it up.
        """
        edge, taken = [(token, float("inf"))], self.made_of[token]
        while taken:
            part = taken[side]
            edge.append((part, self.vocabulary.merges[taken]))
            taken = self.made_of[part]
        return edge

    def _compatible(self, first: int, second: int) -> bool:
        """Whether two tokens stay apart when written together.

        They don't if some part at the first one's right edge merges with a
        part at the second one's left edge before either is taken up by its
        own token.  At equal ranks the merge further left comes first.
        """
        ranks, tokens = self.vocabulary.merges, self.vocabulary.tokens
        fits = True
        starts = self._edge(tokens[second], 0)
        for left, left_taken in self._edge(tokens[first], 1):
            for right, right_taken in starts:
                rank = ranks.get((left, right))
                if rank is not None and rank < left_taken and rank <= right_taken:
                    fits = False
        return fits

    def _encode_piece(self, piece: str) -> bytes:
        data = piece.encode().decode("latin-1")
        lengths, pairs = self.lengths, self.pairs
        last = [-1] * (len(data) + 1)  # the last token of each prefix
        settled = 0
        for at, token in self.automaton.iter(data):
            if settled > at:
                continue
            start = at + 1 - lengths[token]
            if start:
                before = last[start]
                if before < 0:
                    continue
                pair = before << 32 | token
                kept = pairs[pair % PAIR_PLACES]
                if kept >> 1 != pair:
                    kept = pairs[pair % PAIR_PLACES] = pair << 1 | self._compatible(before, token)
                if not kept & 1:
                    continue
            settled = at + 1
            last[settled] = token
        ids, end = array("i"), len(data)
        while end:
            token = last[end]
            ids.append(token)
            end -= lengths[token]
        ids.reverse()
        return ids.tobytes()

    def __call__(self, text: str) -> bytes:
        """The ids of a text, as 32-bit integers in a row."""
        known = self.known
        out = []
        for part in self.special.split(text) if self.special else [text]:
            if part in self.vocabulary.special:
                out.append(np.int32(self.vocabulary.special[part]).tobytes())
            else:
                out += [known[piece] for piece in self.pieces.findall(part)]
        return b"".join(out)


def encode(docs: DataFrame, key: str, text: str, definition: str) -> DataFrame:
    """(key, ids) of every row; null and empty texts have no ids.

    ``definition`` is the content of a byte-level tokenizer's JSON file.
    """

    def ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = per_worker(("pieces", hash(definition)), lambda: Encoder(Vocabulary(definition)))
        for batch in batches:
            for part in slices(batch, "text"):
                rows = [encoder(t or "") for t in part.column("text").to_pylist()]
                offsets = np.zeros(len(rows) + 1, np.int32)
                np.cumsum([len(r) // 4 for r in rows], out=offsets[1:])
                found = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(rows), np.int32)))
                yield pa.RecordBatch.from_arrays([part.column("key"), found], ["key", "ids"])
            batch = part = None  # let go of this batch before the next one is read
        encoder.forget()  # other stages may need the worker's memory

    bound_batches(docs.sparkSession)
    return docs.select(F.col(key).alias("key"), F.col(text).alias("text")) \
        .mapInArrow(ids, f"key {docs.schema[key].dataType.simpleString()}, ids array<int>") \
        .withColumnRenamed("key", key)


def decode(ids: Column, definition: str) -> Column:
    """The text of an array of ids, special tokens included; null gives an empty text.

    Bytes that are not UTF-8, as in a cut-off array, become U+FFFD.
    """
    state = {}

    def table() -> tuple[np.ndarray, np.ndarray]:
        tokens = Vocabulary(definition).tokens
        parts = [tokens.get(i, b"") for i in range(max(tokens) + 1)]
        ends = np.zeros(len(parts) + 1, np.int64)
        np.cumsum([len(p) for p in parts], out=ends[1:])
        return np.frombuffer(b"".join(parts), np.uint8), ends

    @F.arrow_udf("string")
    def texts(arrays: pa.Array) -> pa.Array:
        data, ends = state.get("table") or state.setdefault("table", table())
        out = []
        for row in arrays:
            own = row.values.to_numpy(zero_copy_only=False) if row.is_valid else np.empty(0, np.int64)
            lengths = ends[own + 1] - ends[own]
            stops = np.cumsum(lengths)
            source = np.arange(stops[-1] if len(stops) else 0) + np.repeat(ends[own] - stops + lengths, lengths)
            out.append(data[source].tobytes().decode("utf-8", "replace"))
        return pa.array(out, pa.string())

    return texts(ids)
