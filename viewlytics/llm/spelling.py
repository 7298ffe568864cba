"""Spelling variants of frequent words, found through Bloom filters.

Two words are near if one letter inserted, deleted or replaced turns one into
the other. A pair is looked for from one side only: from the longer word by
deleting a letter, or from the word with the greater letter by replacing it. Every
such edit is first looked up in blocked Bloom filters of the vocabulary, one
for each word length. Only edits that may be words are joined with the
vocabulary, which tells for sure.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewlytics.llm.tables import batch_of, columns, stored
from viewlytics.llm.words import MULTIPLIER, mix, power_tables

WORD = r"[A-Za-zÀ-ÿ]+"
#: The letters of words, as code points; capitals without accents count as small ones.
ALPHABET = np.array([*range(ord("a"), ord("z") + 1), *range(0xC0, 0x100)], dtype=np.uint8)
MIN_LENGTH, MIN_COUNT, DOMINANCE = 6, 5, 5
#: Bits of the filters for each word, and bits set for each.
BITS_PER_WORD, HASHES = 24, 5
#: Most blocks of 64 bits that are sent to the executors at a time. A larger vocabulary takes several passes.
MOST_BLOCKS = 4_000_000
#: Words of this many letters and more share a filter.
LONGEST = 64
#: Edits made at a time.
CHUNK = 1_000_000
CANDIDATES = columns("word string, n long, near_key long")


def word_counts(df: DataFrame, text: str = "text", min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """``word`` and ``n``, how often it occurs, for all words that are long and frequent enough."""
    runs = df.select(F.explode(F.regexp_extract_all(text, F.lit(WORD), F.lit(0))).alias("run"))
    counted = runs.where(F.length("run") >= min_length).groupBy("run").count()
    small = F.translate("run", string.ascii_uppercase, string.ascii_lowercase)
    return counted.groupBy(small.alias("word")).agg(F.sum("count").alias("n")).where(F.col("n") >= min_count)


def letters_by_length(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of the words of each length, and their letters, one row for each word."""
    sizes = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
    for size in np.unique(sizes):
        at = np.flatnonzero(sizes == size)
        step = max(1, CHUNK // int(size))
        for begin in range(0, len(at), step):
            part = at[begin:begin + step]
            text = "".join([words[i] for i in part]).encode("latin-1")
            yield part, np.frombuffer(text, dtype=np.uint8).reshape(-1, size)


def sums(letters: np.ndarray) -> np.ndarray:
    """For each word and place the weighted sum of the letters before it; the last one is the word's own."""
    weights = power_tables(letters.shape[1] + 1)[0]
    total = np.zeros((len(letters), letters.shape[1] + 1), dtype=np.uint64)
    np.cumsum(letters * weights[:letters.shape[1]], axis=1, out=total[:, 1:])
    return total


def word_keys(words: list[str]) -> np.ndarray:
    """A 64-bit key for each word."""
    keys = np.zeros(len(words), dtype=np.uint64)
    for at, letters in letters_by_length(words):
        keys[at] = mix(sums(letters)[:, -1])
    return keys


def edits(letters: np.ndarray, deleted: bool, replaced: bool) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """Rows, keys and length of the words that one deleted, or one lesser, letter gives.

    Of equal letters side by side only the last is deleted, since all give the same word.
    """
    n, size = letters.shape
    weights = power_tables(size + 1)[0]
    total = sums(letters)
    if deleted:
        after = (total[:, -1:] - total[:, 1:]) * np.uint64(pow(MULTIPLIER, -1, 1 << 64))
        last = np.ones(letters.shape, dtype=bool)
        last[:, :-1] = letters[:, 1:] != letters[:, :-1]
        yield np.nonzero(last)[0], mix((total[:, :-1] + after)[last]), size - 1
    step = max(1, CHUNK // (n * len(ALPHABET)))
    for begin in range(0, size if replaced else 0, step):
        part = letters[:, begin:begin + step]
        row, place, letter = np.nonzero(ALPHABET < part[:, :, None])
        change = ALPHABET[letter].astype(np.uint64) - part[row, place].astype(np.uint64)
        yield row, mix(total[row, -1] + change * weights[begin + place]), size


def filter_place(key: Column, blocks: Column) -> tuple[Column, Column]:
    """Block of a key within its filter of ``blocks`` blocks, and the bits to set there."""
    bits = [F.expr(f"shiftleft(1L, cast(shiftrightunsigned(key, {6 * i}) & 63 as int))") for i in range(HASHES)]
    all_bits = bits[0]
    for bit in bits[1:]:
        all_bits = all_bits.bitwiseOR(bit)
    return F.shiftrightunsigned(F.shiftrightunsigned(key, 32) * blocks, 32), all_bits


def maybe_known(keys: np.ndarray, blocks: int, base: int, part: np.ndarray) -> np.ndarray:
    """Whether ``part``, blocks from ``base`` on of a filter of ``blocks`` blocks, may hold each key."""
    at = ((keys >> np.uint64(32)) * np.uint64(blocks) >> np.uint64(32)).astype(np.int64) - base
    inside = (at >= 0) & (at < len(part))
    held = part[np.where(inside, at, 0)]
    for i in range(HASHES):
        inside &= held >> (keys >> np.uint64(6 * i) & np.uint64(63)) & np.uint64(1) == 1
    return inside


def near_pairs(words: DataFrame) -> DataFrame:
    """``word, n, near, near_n`` for all pairs of near words among ``words`` (``word``, ``n``, ``key``), both ways round."""
    spark = words.sparkSession
    length = F.least(F.length("word"), F.lit(LONGEST))
    per_length = {r["length"]: r["count"] for r in words.groupBy(length.alias("length")).count().collect()}
    blocks = {size: -(-count * BITS_PER_WORD // 64) for size, count in sorted(per_length.items())}
    # One pass covers several whole filters, or a part of a large one.
    passes: list[list[tuple[int, int, int]]] = []
    room = 0
    for size, count in blocks.items():
        begin = 0
        while begin < count:
            if not room:
                passes.append([])
                room = MOST_BLOCKS
            end = min(count, begin + room)
            passes[-1].append((size, begin, end))
            room -= end - begin
            begin = end

    found = None
    for ranges in passes:
        sizes = spark.createDataFrame([(s, blocks[s], b, e) for s, b, e in ranges], "length int, blocks long, begin long, end long")
        block, bits = filter_place(F.col("key"), F.col("blocks"))
        placed = words.select(length.alias("length"), "key").join(F.broadcast(sizes), "length")
        filled = placed.select("length", "begin", "end", block.alias("block"), bits.alias("bits")).where(
            "block >= begin and block < end").groupBy("length", "block").agg(F.bit_or("bits").alias("bits")).toArrow()
        filters = {}
        which, at, held = (filled.column(c).to_numpy() for c in ("length", "block", "bits"))
        for size, begin, end in ranges:
            part = np.zeros(end - begin, dtype=np.uint64)
            part[at[which == size] - begin] = held[which == size].view(np.uint64)
            filters[size] = blocks[size], begin, part
        shared = spark.sparkContext.broadcast(filters)

        def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            filters = shared.value
            for batch in batches:
                words, counts = batch.column("word").to_pylist(), batch.column("n").to_pylist()
                for at, letters in letters_by_length(words):
                    size, out = letters.shape[1], []
                    wanted = [min(s, LONGEST) in filters for s in (size - 1, size)]
                    for row, keys, edited in edits(letters, *wanted):
                        held = np.flatnonzero(maybe_known(keys, *filters[min(edited, LONGEST)]))
                        out += [(words[at[i]], counts[at[i]], k) for i, k in zip(
                            row[held].tolist(), keys[held].view(np.int64).tolist())]
                    yield batch_of(out, CANDIDATES)

        reached = words.where(length.isin([s for s, _, _ in ranges] + [s + 1 for s, _, _ in ranges])).select("word", "n")
        some = reached.mapInArrow(look_up, CANDIDATES)
        if len(passes) > 1:
            some = stored(some, "spelling-candidates")
            shared.unpersist()
        found = some if found is None else found.unionByName(some)
    if found is None:
        return spark.createDataFrame([], "word string, n long, near string, near_n long")
    near = words.select(F.col("word").alias("near"), F.col("n").alias("near_n"), F.col("key").alias("near_key"))
    pairs = found.join(near, "near_key").where(F.levenshtein("word", "near", 1) == 1).drop("near_key")
    sides = [F.struct("word", "n", "near", "near_n"),
             F.struct(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n"))]
    return pairs.select(F.explode(F.array(*sides)).alias("pair")).select("pair.*")


def roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the end of its chain of forms, for all words of ``forms`` (``word``, ``form``).

    Each step doubles the part of the chain that is known, and counts rise along
    it by a factor, so few steps are needed.
    """
    known = stored(forms.select("word", F.col("form").alias("root"), F.lit(True).alias("open")), "spelling-roots")
    while not known.where("open").isEmpty():
        further = known.select(F.col("word").alias("root"), F.col("root").alias("next"))
        known = stored(known.join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("open")), "spelling-roots")
    return known.drop("open")


def spelling_variants(df: DataFrame, text: str = "text", min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT,
                      dominance: int = DOMINANCE) -> DataFrame:
    """Tie every word of the texts to the frequent word that it is probably a misspelling of.

    A word is a run of Latin letters up to U+00FF; A-Z count as small letters.
    Words shorter than ``min_length`` or rarer than ``min_count`` are left out.
    Columns: ``word``; ``form``, its most frequent near word (of equally frequent
    ones the first in code-point order) if that is at least ``dominance`` times as
    frequent, else null; ``root``, where following forms ends, or the word itself;
    ``n``; ``n_near``, how many near words it has; and ``form_n``.

    Null and empty texts have no words; repeated rows count each. Other columns play no part.
    """
    @F.pandas_udf("long")
    def key(words: pd.Series) -> pd.Series:
        return pd.Series(word_keys(words.tolist()).view(np.int64))

    words = stored(word_counts(df, text, min_length, min_count).withColumn("key", key("word")), "spelling-words", release=True)
    first = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    best = near_pairs(words).groupBy("word", "n").agg(F.count("*").alias("n_near"), first.alias("first"))
    frequent = -F.col("first.less") >= dominance * F.col("n")
    near = stored(best.select("word", "n_near", F.when(frequent, F.col("first.near")).alias("form"),
                              F.when(frequent, -F.col("first.less")).alias("form_n")), "spelling-forms")
    ends = roots(near.where("form is not null").select("word", "form"))
    return words.join(near, "word", "left").join(ends, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n",
        F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"), "form_n")
