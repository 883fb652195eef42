"""Byte-level BPE as a transducer that is built while it reads, and decoding as a stream.

Greedy merging by rank gives a text exactly one token sequence, and a sequence is that one when
each pair of neighbouring tokens encodes to itself. So the tokens of a longer text follow from the
last token of each of its beginnings, and a text can be read once, byte by byte. Only beginnings
from which a longer token may still end matter; as soon as all of them agree on the next tokens,
those are emitted. The lookahead is therefore at most the longest token.
"""

from __future__ import annotations

import base64
import hashlib
import os
import struct
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import regex
from pyspark import SparkFiles
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

# The split pattern published with the vocabulary: each match is encoded on its own.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

MAX_STATES = 250_000  # beyond these, states are dropped and built anew
MAX_PIECES = 400_000  # pieces whose ids are remembered: those that come first, so the frequent ones
LONGEST_REMEMBERED = 32  # characters of a piece that is worth remembering
DECODE_IDS = 65_536  # ids that are decoded at a time


def read_ranks(data: bytes) -> dict[bytes, int]:
    """Tokens and ranks of a file with a base64 token and its rank on each line."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, data.splitlines())}


class State:
    """The beginnings of the text from which a token may still end, as ``(bytes since, tokens not yet emitted, last token)``."""

    __slots__ = ("open", "moves", "ending")

    def __init__(self, opened: tuple):
        self.open = opened
        self.moves: dict[int, tuple[State, bytes]] = {}
        self.ending = _packed(opened[-1][1])


def _packed(ids: tuple[int, ...]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class Encoder:
    """Texts to token ids, packed as little-endian unsigned 32-bit integers."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.beginnings = {token[:i] for token in ranks for i in range(1, len(token))}
        self.split = regex.compile(PATTERN).findall
        self.neighbours: dict[tuple[int, int], bool] = {}
        self.pieces: dict[str, bytes] = {}
        self._forget_states()

    def _forget_states(self) -> None:
        self.start = State(((b"", (), -1),))
        self.states = {self.start.open: self.start}

    def _may_follow(self, left: int, right: int) -> bool:
        """Whether two tokens stay as they are when their joined bytes are merged by rank."""
        if left < 0:
            return True
        known = self.neighbours.get((left, right))
        if known is None:
            parts = [bytes([b]) for b in self.tokens[left] + self.tokens[right]]
            while len(parts) > 1:
                rank, at = min((self.ranks.get(parts[i] + parts[i + 1], 1 << 60), i) for i in range(len(parts) - 1))
                if rank == 1 << 60:
                    break
                parts[at : at + 2] = [parts[at] + parts[at + 1]]
            known = self.neighbours[left, right] = parts == [self.tokens[left], self.tokens[right]]
        return known

    def _move(self, state: State, byte: int) -> tuple[State, bytes]:
        """The transition for a byte, which is worked out at its first use."""
        going, ended = [], None
        for since, waiting, last in state.open:
            since += bytes([byte])
            token = self.ranks.get(since)
            if ended is None and token is not None and self._may_follow(last, token):
                ended = (b"", (*waiting, token), token)
            if since in self.beginnings:
                going.append((since, waiting, last))
        going.append(ended)
        agreed = os.path.commonprefix([waiting for _, waiting, _ in going])
        opened = tuple((since, waiting[len(agreed) :], last) for since, waiting, last in going)
        target = self.states.get(opened)
        if target is None:
            target = self.states[opened] = State(opened)
        move = state.moves[byte] = (target, _packed(agreed))
        return move

    def piece(self, piece: str) -> bytes:
        """Ids of one match of the split pattern."""
        if len(self.states) > MAX_STATES:
            self._forget_states()
        state, out = self.start, []
        for byte in piece.encode():
            state, emitted = state.moves.get(byte) or self._move(state, byte)
            if emitted:
                out.append(emitted)
        out.append(state.ending)
        ids = b"".join(out)
        if len(piece) <= LONGEST_REMEMBERED and len(self.pieces) < MAX_PIECES:
            self.pieces[piece] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """Ids of a whole text."""
        known = self.pieces.get
        return b"".join([known(p) or self.piece(p) for p in self.split(text)])


class Decoder:
    """Ids to UTF-8, given out as soon as characters are complete.

    The state is the number of bytes that the last character still lacks.
    """

    def __init__(self, tokens: dict[int, bytes]):
        self.tokens = tokens
        self.held = b""

    def push(self, ids: bytes) -> bytes:
        """The bytes of all characters completed by further ids."""
        data = self.held + b"".join(map(self.tokens.__getitem__, memoryview(ids).cast("I")))
        lacking, begun = 0, len(data)
        for at in range(max(0, len(data) - 3), len(data)):
            byte = data[at]
            if byte >= 0xC0:
                lacking, begun = (1 if byte < 0xE0 else 2 if byte < 0xF0 else 3), at
            elif byte >= 0x80 and lacking:
                lacking -= 1
            else:
                lacking = 0
        cut = begun if lacking else len(data)
        self.held = data[cut:]
        return data[:cut]

    def finish(self) -> bytes:
        """The bytes of a character that never got complete, if any."""
        rest, self.held = self.held, b""
        return rest


@lru_cache(maxsize=2)
def _encoder(name: str) -> Encoder:
    """One for each Python worker, which keeps what it has built over the tasks it runs."""
    with open(SparkFiles.get(name), "rb") as f:
        return Encoder(read_ranks(f.read()))


def token_column(spark: SparkSession, ranks_path: str):
    """Column function from a text to ``n_tokens, ids`` (packed), by the vocabulary file at ``ranks_path``."""
    spark.sparkContext.addFile(ranks_path)
    name = os.path.basename(ranks_path)

    @F.pandas_udf("n_tokens bigint, ids binary")
    def tokens(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder = _encoder(name)
        for batch in texts:
            ids = [encoder.encode(t or "") for t in batch]
            yield pd.DataFrame({"n_tokens": [len(i) // 4 for i in ids], "ids": ids})

    return tokens


def round_trip_column(spark: SparkSession, ranks_path: str):
    """Column function from a text to ``n_tokens, ids_sha256, decoded_sha256``: encoded, then decoded from the ids."""
    spark.sparkContext.addFile(ranks_path)
    name = os.path.basename(ranks_path)

    @F.pandas_udf("n_tokens bigint, ids_sha256 string, decoded_sha256 string")
    def digests(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder = _encoder(name)
        for batch in texts:
            rows = []
            for text in batch:
                ids = encoder.encode(text or "")
                decoder, decoded = Decoder(encoder.tokens), hashlib.sha256()
                for at in range(0, len(ids), 4 * DECODE_IDS):
                    decoded.update(decoder.push(ids[at : at + 4 * DECODE_IDS]))
                decoded.update(decoder.finish())
                rows.append((len(ids) // 4, hashlib.sha256(ids).hexdigest(), decoded.hexdigest()))
            yield pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return digests
