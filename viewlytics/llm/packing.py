"""Padding-free packing of token sequences by power-of-two decomposition.

A document of ``n`` tokens is cut into as many pieces of the longest length
as fit, and the rest into one piece for each binary digit of its length. Each
piece is a sequence of its own, so no sequence holds two documents, and since
pieces of equal length form a bucket, no batch needs padding.
"""

from __future__ import annotations

import os
import string
import struct
import unicodedata
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from viewlytics.llm.tables import free_name

SEQUENCE_LENGTH = 2048
END_ID = 1
NUMBERS = ("start", "length", "ids_crc32", "doc_tokens")
#: Words whose ids a worker keeps in memory.
CACHED_WORDS = 800_000
#: Letters whose lower case is longer or depends on their place in the word.
SPECIAL_CASE = frozenset("\u0130\u03a3")


class WordTokenizer:
    """Token ids of whole texts, encoding each distinct word once.

    For lower-casing byte-level tokenizers that drop white space and split
    letters from punctuation: a text's ids are then those of its words, and a
    word's ids those of its letters and of the punctuation behind them. Ids
    are little-endian 32-bit numbers.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.as_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.known: dict[str, bytes] = {}

    def _letters(self, word: str) -> bytes:
        """Ids of a lower-case word of letters only."""
        tokens = self.model.tokenize(word if word.isascii() else self.as_bytes(word)[0][0])
        return struct.pack(f"<{len(tokens)}I", *[t.id for t in tokens])

    def _any(self, word: str) -> bytes:
        return np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, dtype="<u4").tobytes()

    def _word(self, word: str) -> bytes:
        known = self.known
        stem = word.rstrip(string.punctuation)
        if not stem.isalpha() or not stem.isascii() and (
                SPECIAL_CASE & set(stem) or not unicodedata.is_normalized("NFC", stem)):
            return self._any(word)
        tail = word[len(stem):]
        if tail and tail not in known:
            known[tail] = self._any(tail)
        stem = stem.lower()
        if stem not in known:
            known[stem] = self._letters(stem)
        return known[stem] + known[tail] if tail else known[stem]

    def encode(self, text: str) -> bytes:
        words = text.replace("\n", " ").split(" ")
        known = self.known
        for word in set(words).difference(known):
            known[word] = self._word(word)
        ids = b"".join([known[w] for w in words])
        if len(known) > CACHED_WORDS:
            known.clear()
        return ids


_tokenizers: dict[str, WordTokenizer] = {}


def word_tokenizer(path: str) -> WordTokenizer:
    """The worker's tokenizer for ``path``, loaded once."""
    if path not in _tokenizers:
        _tokenizers[path] = WordTokenizer(path)
    return _tokenizers[path]


def piece_lengths(n: int, longest: int = SEQUENCE_LENGTH) -> list[int]:
    """Lengths of the pieces of ``n`` tokens: the longest first, then the binary digits of the rest."""
    rest = n % longest
    return [longest] * (n // longest) + [1 << b for b in range(rest.bit_length() - 1, -1, -1) if rest >> b & 1]


def pack(df: DataFrame, tokenizer_path: str, text: str = "text", keep: tuple[str, ...] = ("doc_id",),
         length: int = SEQUENCE_LENGTH, end_id: int = END_ID, with_tokens: bool = True) -> DataFrame:
    """One row per piece of each text's tokens, followed by ``end_id``.

    Columns: those in ``keep``, ``start``, ``length``, ``tokens`` (unless
    switched off), ``ids_crc32``, ``doc_tokens``, ``sequence_id`` and
    ``offset`` (always 0). A null or empty text is its end id alone. Repeated
    rows are packed each for itself. ``length`` must be a power of two.
    """
    if length & (length - 1):
        raise ValueError("length must be a power of two")
    source = free_name(df, "packed_text")
    rows = df.select(*keep, F.col(text).alias(source))
    end = np.array([end_id], dtype="<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = word_tokenizer(tokenizer_path).encode
        for whole in batches:
            for begin in range(0, whole.num_rows, 500):
                part = whole.slice(begin, 500)
                at, out, tokens = [], [], []
                for i, body in enumerate(part.column(len(keep)).to_pylist()):
                    ids = (encode(body) if body else b"") + end
                    total, start = len(ids) // 4, 0
                    for size in piece_lengths(total, length):
                        piece = ids[4 * start:4 * (start + size)]
                        at.append(i)
                        out.append((start, size, zlib.crc32(piece), total))
                        tokens.append(piece)
                        start += size
                columns = [part.column(k).take(pa.array(at)) for k in range(len(keep))]
                columns += [pa.array(c, pa.int64()) for c in zip(*out)]
                if with_tokens:
                    ends = np.cumsum([0, *(size for _, size, _, _ in out)], dtype=np.int32)
                    values = pa.array(np.frombuffer(b"".join(tokens), dtype="<i4"))
                    columns.append(pa.ListArray.from_arrays(pa.array(ends), values))
                yield pa.RecordBatch.from_arrays(columns, names)

    schema = T.StructType([*rows.select(*keep).schema, *(T.StructField(n, T.LongType()) for n in NUMBERS)])
    if with_tokens:
        schema = schema.add("tokens", T.ArrayType(T.IntegerType()))
    names = schema.names
    pieces = rows.mapInArrow(cut, schema)
    # The scan and the cuts are the same in every run, so a repeated task gives the same ids.
    return pieces.withColumns({"sequence_id": F.monotonically_increasing_id(), "offset": F.lit(0).cast("long")})
