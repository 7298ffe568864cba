"""Byte-level BPE as a finite-state transducer, and streamed decoding.

A token sequence is the one that merging gives if that holds for each pair of
neighbours in it. So text can be read byte by byte: the machine's state is the
set of ways in which the last bytes can still become tokens. States and
their transitions are made when a text first needs them. Each transition tells
the last token of the text up to there. Tokens that all ways have behind them
are sure and are given out.
"""

from __future__ import annotations

import base64
import codecs
import functools
import os
import struct
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from viewlytics.llm.tables import columns, free_name

#: Contractions; letters, digits and symbols, each with the space before them; white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Code points that are split, and ids that are decoded, at a time.
SLICE = 1_000_000
#: Bytes of a match after which its sure tokens are given out.
LOOKAHEAD = 4096
#: States and matches that a worker remembers; and the longest such match.
STATES, MATCHES, LONGEST_MATCH = 200_000, 800_000, 64
#: Rows that are encoded at a time.
ROWS = 500
#: Stands for an id that the vocabulary lacks.
UNKNOWN = "�".encode()
#: Rank of pairs that are never merged.
NEVER = float("inf")
BYTES = [bytes([b]) for b in range(256)]


class Transducer:
    """Turns the bytes of one match into token ids."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.longer = {token[:i] for token in ranks for i in range(1, len(token))}
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.parts: dict[bytes, tuple[bytes, bytes, float]] = {}
        self.edges: tuple[dict[int, list], dict[int, list]] = {}, {}
        self.reset()

    def reset(self) -> None:
        """Forget all states but the first."""
        # A state holds the ways on: for each, the token before it and the bytes of the next token so far.
        self.states = [((None, b""),)]
        self.numbers = {self.states[0]: 0}
        # The number of a state times 256, plus a byte, leads to the last token up to there and the next state's number.
        self.moves: dict[int, tuple[int, int]] = {}
        self.pairs: dict[tuple[int | None, int], bool] = {}

    def merged(self, text: bytes, until: int = 1) -> list[bytes]:
        """Merge the lowest-ranked pair of parts, the first of equal ones, until no pair or ``until`` parts are left."""
        parts = [text[i:i + 1] for i in range(len(text))]
        while len(parts) > until:
            rank, i = min((self.ranks.get(a + b, NEVER), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == NEVER:
                break
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def made(self, token: bytes) -> tuple[bytes, bytes, float]:
        """The two parts that a token is merged from, and the highest rank merged on the way."""
        if token not in self.parts:
            if len(token) == 1:
                self.parts[token] = b"", b"", -1
            elif len(halves := self.merged(token, 2)) == 2:
                self.parts[token] = *halves, max(self.ranks[token], *(self.made(h)[2] for h in halves))
            else:
                self.parts[token] = b"", b"", NEVER
        return self.parts[token]

    def edge(self, token: int, side: int) -> list[tuple[bytes, float]]:
        """What stands at the first (0) or last (1) place of a token while it is merged, and from which rank on."""
        if token not in self.edges[side]:
            part, found = self.tokens[token], []
            while part:
                found.append((part, self.made(part)[2]))
                part = self.made(part)[side]
            self.edges[side][token] = [*found[::-1], (b"", NEVER)]
        return self.edges[side][token]

    def joined(self, left: int, right: int) -> bool | None:
        """Whether merging goes across the border of two tokens; none where equal ranks leave that open."""
        ends, begins = self.edge(left, 1), self.edge(right, 0)
        i = j = 0
        while True:
            (end, a), (begin, b) = ends[i], begins[j]
            next_end, next_begin = ends[i + 1][1], begins[j + 1][1]
            change = min(next_end, next_begin)
            across = max(self.ranks.get(end + begin, NEVER), a, b)
            if across < change:
                return True
            if change == NEVER:
                return False
            if across == change or next_end == next_begin:
                return None
            i, j = (i + 1, j) if next_end < next_begin else (i, j + 1)

    def follows(self, left: int | None, right: int) -> bool:
        """Whether merging the text of both tokens gives these two again."""
        pair = left, right
        known = self.pairs.get(pair)
        if known is None:
            joined = self.made(self.tokens[right])[2] == NEVER
            if not joined and left is not None:
                joined = self.joined(left, right)
                if joined is None:
                    both = [self.tokens[left], self.tokens[right]]
                    joined = self.merged(b"".join(both)) != both
            known = self.pairs[pair] = not joined
        return known

    def move(self, number: int, byte: int) -> tuple[int, int]:
        """The last token of the text up to ``byte``, and the number of the next state."""
        on, last, end = [], None, BYTES[byte]
        for left, pending in self.states[number]:
            grown = pending + end
            if grown in self.longer:
                on.append((left, grown))
            # Merging gives one result, so one way at most ends in a token here.
            if last is None and grown in self.ranks and self.follows(left, self.ranks[grown]):
                last = self.ranks[grown]
        state = *on, (last, b"")
        if state not in self.numbers:
            self.numbers[state] = len(self.states)
            self.states.append(state)
        return last, self.numbers[state]

    def back(self, lasts: list[int], at: int, until: int = 0) -> list[int]:
        """Tokens between ``until`` and ``at``, given the last token up to each place."""
        found = []
        while at > until:
            found.append(lasts[at - 1])
            at -= len(self.tokens[found[-1]])
        return found[::-1]

    def sure(self, lasts: list[int], state: int) -> int:
        """The last place that all ways on from a state go through."""
        places = {len(lasts) - len(pending) for _, pending in self.states[state]}
        while len(places) > 1:
            places.remove(at := max(places))
            places.add(at - len(self.tokens[lasts[at - 1]]))
        return places.pop()

    def encode(self, text: bytes) -> list[int]:
        """Token ids of ``text``; a text that is a token of its own is that token."""
        if text in self.ranks:
            return [self.ranks[text]]
        if len(self.states) > STATES:
            self.reset()
        ids, lasts, state = [], [], 0
        for byte in text:
            known = self.moves.get(state << 8 | byte)
            if known is None:
                known = self.moves[state << 8 | byte] = self.move(state, byte)
            last, state = known
            lasts.append(last)
            if len(lasts) % LOOKAHEAD == 0:
                given = self.sure(lasts, state)
                ids += self.back(lasts, given)
                lasts = lasts[given:]
        return ids + self.back(lasts, len(lasts))


class Matches(dict):
    """Ids of the matches seen so far, as little-endian 32-bit numbers."""

    def __init__(self, machine: Transducer):
        super().__init__()
        self.machine = machine

    def __missing__(self, match: str) -> bytes:
        found = self.machine.encode(match.encode())
        ids = struct.pack(f"<{len(found)}I", *found)
        if len(match) <= LONGEST_MATCH:
            self[match] = ids
        return ids


def slices(text: str) -> Iterator[str]:
    """Parts of ``text`` that can be split apart from each other: each begins at a lone space between two words."""
    begin = 0
    while len(text) - begin > SLICE:
        cut = text.find(" ", begin + SLICE)
        while cut != -1 and (text[cut - 1].isspace() or text[cut + 1:cut + 2].isspace()):
            cut = text.find(" ", cut + 1)
        if cut == -1:
            break
        yield text[begin:cut]
        begin = cut
    yield text[begin:]


def read_ranks(content: bytes) -> dict[bytes, int]:
    """Tokens and their ranks from a file with one base64 token and its rank a line."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines())}


class Encoder:
    """Encodes whole texts."""

    def __init__(self, content: bytes, pattern: str = PATTERN):
        self.split = regex.compile(pattern).findall
        self.machine = Transducer(read_ranks(content))
        self.matches = Matches(self.machine)

    def encode(self, text: str) -> bytes:
        """Ids of ``text`` as little-endian 32-bit numbers."""
        parts = []
        for part in slices(text):
            if len(self.matches) > MATCHES:
                self.matches.clear()
            parts.append(b"".join(map(self.matches.__getitem__, self.split(part))))
        return b"".join(parts)



def pieces(ids: bytes, tokens: dict[int, bytes]) -> Iterator[str]:
    """Text of ``ids``, part by part. Bytes of a character wait until it is complete."""
    decoder = codecs.getincrementaldecoder("utf-8")("replace")
    numbers = np.frombuffer(ids, dtype="<u4")
    for begin in range(0, len(numbers), SLICE):
        part = numbers[begin:begin + SLICE].tolist()
        yield decoder.decode(b"".join([tokens.get(i, UNKNOWN) for i in part]))
    yield decoder.decode(b"", final=True)


@functools.lru_cache(maxsize=2)
def encoder(content: bytes, pattern: str) -> Encoder:
    """The worker's encoder for a ranks file, made once."""
    return Encoder(content, pattern)


@functools.lru_cache(maxsize=2)
def tokens_by_id(content: bytes) -> dict[int, bytes]:
    """The worker's vocabulary for a ranks file, read once."""
    return {rank: token for token, rank in read_ranks(content).items()}


def _content(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def encode(df: DataFrame, ranks_path: str, text: str = "text", keep: tuple[str, ...] = ("doc_id",),
           pattern: str = PATTERN, decoded: bool = False) -> DataFrame:
    """Token ids of each text: the columns in ``keep``, then ``ids``.

    ``ids`` holds little-endian unsigned 32-bit numbers in one binary value, as
    ``numpy.frombuffer(ids, "<u4")`` reads them. With ``decoded`` a column of that
    name follows, the text that the ids give back. ``ranks_path`` names a file on
    the driver with one base64 token and its rank a line; its content goes to
    every executor. Each match of ``pattern`` is encoded by itself, without
    special tokens. A null text has the ids of an empty one, none. Repeated rows
    stay. None of ``keep`` may be called ``ids`` or ``decoded``.
    """
    source = free_name(df, "encoded_text")
    rows = df.select(*keep, F.col(text).alias(source))
    ranks = df.sparkSession.sparkContext.broadcast(_content(ranks_path))
    added = columns("ids binary, decoded string" if decoded else "ids binary")
    schema = T.StructType([*rows.select(*keep).schema, *added])

    def to_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(ranks.value, pattern)
        for whole in batches:
            for begin in range(0, whole.num_rows, ROWS):
                part = whole.slice(begin, ROWS)
                ids = [own.encode(t or "") for t in part.column(len(keep)).to_pylist()]
                new = [pa.array(ids, pa.binary())]
                if decoded:
                    new.append(pa.array(["".join(pieces(i, own.machine.tokens)) for i in ids], pa.string()))
                yield pa.RecordBatch.from_arrays([*part.columns[:len(keep)], *new], schema.names)

    return rows.mapInArrow(to_ids, schema)


def decode(df: DataFrame, ranks_path: str, ids: str = "ids", name: str = "decoded") -> DataFrame:
    """Add column ``name``: the text of ``ids``, as :func:`encode` writes them.

    Bytes that are no UTF-8, and ids that the vocabulary lacks, become U+FFFD.
    Null ids give an empty text. Rows and other columns stay; one called ``name``
    is replaced.
    """
    ranks = df.sparkSession.sparkContext.broadcast(_content(ranks_path))

    @F.pandas_udf("string")
    def to_text(values: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tokens = tokens_by_id(ranks.value)
        for batch in values:
            yield pd.Series(["".join(pieces(v or b"", tokens)) for v in batch], dtype=object)

    return df.withColumn(name, to_text(F.col(ids)))
