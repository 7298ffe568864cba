"""Near-duplicate documents by SuperMinHash signatures, banding and exact verification.

Each shingle draws a random permutation of the signature's places, one place
at a time, and offers the number of the draw plus a random fraction there; a
place keeps the smallest offer. Ranks of one shingle are correlated, which
lowers the variance, and draws stop once no place can still improve.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewlytics.llm.links import similar_groups
from viewlytics.llm.tables import batch_of, columns, stored
from viewlytics.llm.words import MULTIPLIER, encode, mix, shingle_sets

#: 24 bands of 6 places: two texts alike by 0.85 share no band once in 80,000 times, by 0.8 seven times in 10,000.
BANDS, ROWS = 24, 6
PERCENT = 85
#: Shingles whose permutations are held in memory at once.
CHUNK = 100_000


def signatures(sets: list[np.ndarray], size: int = BANDS * ROWS) -> np.ndarray:
    """SuperMinHash signature of each set, one row each; an empty set has the largest value everywhere."""
    out = np.full((len(sets), size), 0xFFFFFFFF, dtype=np.uint32)
    begin = count = 0
    for i, s in enumerate([*sets, None]):
        if s is None or count and count + len(s) > CHUNK:
            _sign(sets[begin:i], out[begin:i])
            begin, count = i, 0
        count += 0 if s is None else len(s)
    return out


def _sign(sets: list[np.ndarray], out: np.ndarray) -> None:
    n, size = out.shape
    values = np.concatenate(sets) if sets else np.zeros(0, np.uint64)
    owner = np.repeat(np.arange(n), [len(s) for s in sets])
    places = np.tile(np.arange(size, dtype=np.uint8), (len(values), 1))
    flat, row = out.reshape(-1), np.arange(len(values))
    for draw in range(size):
        x = mix(values[row] + np.uint64((draw + 1) * MULTIPLIER & 0xFFFFFFFFFFFFFFFF))
        pick = draw + ((x & np.uint64(0xFFFFFFFF)) * np.uint64(size - draw) >> np.uint64(32)).astype(np.int64)
        place = places[row, pick]
        places[row, pick] = places[row, draw]
        offer = (np.uint32(draw) << np.uint32(24)) + (x >> np.uint64(40)).astype(np.uint32)
        np.minimum.at(flat, owner[row] * size + place, offer)
        open_ = out.max(axis=1) >= (draw + 1) << 24
        row = row[open_[owner[row]]]
        if not len(row):
            break


def band_keys(signature: np.ndarray, rows: int = ROWS) -> np.ndarray:
    """One 64-bit key for each band of each signature."""
    bands = signature.reshape(len(signature), -1, rows).astype(np.uint64)
    total = np.arange(bands.shape[1], dtype=np.uint64)[None, :] * np.uint64(MULTIPLIER)
    for r in range(rows):
        total = mix(total + bands[:, :, r])
    return total.view(np.int64)


SKETCH = columns("id long, items long, sum long, mixed long, keys longs")


def _sketches(texts: DataFrame) -> DataFrame:
    """Set size, two digests of the set, and band keys of each text."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = list(shingle_sets(encode(batch.column("text").to_pylist())))
            keys = band_keys(signatures(sets))
            with np.errstate(over="ignore"):
                digests = [(int(s.sum(dtype=np.uint64).view(np.int64)), int(mix(s ^ np.uint64(MULTIPLIER)).sum(
                    dtype=np.uint64).view(np.int64))) for s in sets]
            yield batch_of([(i, len(s), *d, k if len(s) else []) for i, s, d, k in zip(
                batch.column("id").to_pylist(), sets, digests, keys)], SKETCH)

    return texts.select("id", "text").mapInArrow(sketch, SKETCH)


def near_duplicate_groups(df: DataFrame, key: str = "doc_id", text: str = "text", percent: int = PERCENT) -> DataFrame:
    """Group documents whose sets of five-word shingles are alike.

    Returns per row of ``df``: the key, ``n_shingles``, ``component_id`` (the
    smallest key reachable by links) and ``kept`` (whether the row has that
    key). Links join documents whose intersection is at least ``percent``
    hundredths of the union. A text with fewer than five words has one
    shingle. A text without words, and a row without a key, is a group of its
    own and kept. Rows that share a key are kept or left out together.
    """
    texts = df.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    sketches = stored(_sketches(texts), "sketches")
    same = ["items", "sum", "mixed"]
    # Equal sets need no comparison: the smallest key stands for all of them.
    distinct = sketches.where("id is not null and items > 0").groupBy(*same).agg(
        F.min(F.struct("id", "keys")).alias("first")).select(*same, "first.*")
    distinct = stored(distinct, "distinct-sets", release=True)
    groups = similar_groups(distinct, texts.where("id is not null"), shingle_sets, percent)
    named = distinct.drop("keys").join(groups, "id", "left").select(
        *same, F.coalesce("component", "id").alias("component"))
    found = sketches.drop("keys").join(named, same, "left")
    component = F.when(F.col("id").isNull() | (F.col("items") == 0), F.col("id")).otherwise(F.col("component"))
    return found.select(F.col("id").alias(key), F.col("items").alias("n_shingles"), component.alias("component_id"),
                        F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"))
