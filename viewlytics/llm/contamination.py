"""Benchmark decontamination by spaced seeds.

A seed is the hash of some of the words in a short span; fixed masks say which
positions count, so a changed word spoils only the seeds that read it. Seeds of
the benchmark's items are looked up in every document, and around each hit the
two texts are laid side by side: an overlap counts when it is long enough and
at least four of five words agree.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from viewlytics.llm import words

#: Word positions that each seed reads. Items too short for them are looked up whole.
MASKS = ((0, 1, 2, 4, 5, 7), (0, 2, 3, 5, 6, 7), (0, 1, 3, 4, 6, 8))
#: Least words of an overlap; a shorter item has to be met whole.
MIN_WORDS = 13
#: Equal words that make up for a differing one: 4 lets one word in five differ.
MISMATCH = 4
#: Bytes of benchmark text that go to the workers at once; a larger benchmark is handled in parts.
PART_BYTES = 32_000_000
FILTER_BITS = 22
LEAK = T.StructType([
    T.StructField("item_id", T.LongType()), T.StructField("matched_words", T.IntegerType()),
    T.StructField("overlap_words", T.IntegerType()), T.StructField("start", T.IntegerType()),
    T.StructField("end", T.IntegerType()),
])


def _masks(size: int) -> tuple[tuple[int, ...], ...]:
    """The masks for an item of ``size`` words; one that reads every word if no other fits."""
    fitting = tuple(m for m in MASKS if m[-1] < size)
    return fitting or ((tuple(range(size)),) if size else ())


def _seeds(hashes: np.ndarray, mask: tuple[int, ...]) -> np.ndarray:
    n = len(hashes) - mask[-1]
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    total = np.full(n, len(mask) * 31 + sum(mask[1:2]), dtype=np.uint64)
    for k, j in enumerate(mask):
        total += hashes[j:j + n] * np.uint64(2 * k + 3) ** np.uint64(9)
    return words.mix(total)


class SeedIndex(NamedTuple):
    """Sorted seeds of the items with their item and position, and a coarse filter before the search."""

    ids: list
    hashes: list[np.ndarray]
    seeds: np.ndarray
    item: np.ndarray
    position: np.ndarray
    marked: np.ndarray
    masks: tuple[tuple[int, ...], ...] = MASKS

    @classmethod
    def build(cls, items: list[tuple]) -> SeedIndex:
        """Index ``(id, text)`` pairs. Items without words are never met."""
        ids, texts = [i for i, _ in items], words.encode(t for _, t in items)
        hashes = [words.split_words([t], words.NON_WORD).hashes for t in texts]
        found = [(_seeds(h, m), i) for i, h in enumerate(hashes) for m in _masks(len(h))]
        seeds = np.concatenate([s for s, _ in found] or [np.zeros(0, np.uint64)])
        item = np.concatenate([np.full(len(s), i) for s, i in found] or [np.zeros(0, int)])
        position = np.concatenate([np.arange(len(s)) for s, _ in found] or [np.zeros(0, int)])
        order = np.argsort(seeds, kind="stable")
        marked = np.zeros(1 << FILTER_BITS, dtype=bool)
        marked[seeds >> np.uint64(64 - FILTER_BITS)] = True
        masks = tuple(sorted({m for size in {len(h) for h in hashes} for m in _masks(size)}))
        return cls(ids, hashes, seeds[order], item[order], position[order], marked, masks)

    def hits(self, hashes: np.ndarray) -> set[tuple[int, int]]:
        """``(item, shift)`` of every alignment that shares a seed; the shift is where the item would begin."""
        out = set()
        for mask in self.masks:
            seeds = _seeds(hashes, mask)
            at = np.flatnonzero(self.marked[seeds >> np.uint64(64 - FILTER_BITS)])
            left = np.searchsorted(self.seeds, seeds[at], side="left")
            right = np.searchsorted(self.seeds, seeds[at], side="right")
            for place, a, b in zip(at[right > left], left[right > left], right[right > left]):
                out.update((int(i), int(place - p)) for i, p in zip(self.item[a:b], self.position[a:b]))
        return out

    def overlap(self, hashes: np.ndarray, item: int, shift: int) -> tuple[int, int, int] | None:
        """Words from, to, and agreeing, of the longest overlap at one alignment, if it is long enough.

        An overlap begins and ends with an agreeing word, unless it is the whole item.
        """
        own = self.hashes[item]
        begin, end = max(0, shift), min(len(hashes), shift + len(own))
        equal = hashes[begin:end] == own[begin - shift:end - shift]
        total = np.concatenate([[0], np.cumsum(np.where(equal, 1, -MISMATCH))])
        if len(equal) == len(own) and total[-1] >= 0:
            return begin, end, int(equal.sum())
        # Enough words agree between two places if the total is no lower at the second. The lowest total so far only
        # falls, so the first place that is low enough for an end is found by bisection.
        lowest = np.minimum.accumulate(np.where(equal, total[:-1], len(equal) + 1))
        stops = np.flatnonzero(equal) + 1
        if not len(stops):
            return None
        starts = np.searchsorted(-lowest, -total[stops])
        best = int(np.argmax(stops - starts))
        start, stop = int(starts[best]), int(stops[best])
        if stop - start < min(MIN_WORDS, len(own)):
            return None
        return begin + start, begin + stop, int(equal[start:stop].sum())


def find_leaks(df: DataFrame, benchmark: DataFrame, text: str = "text", name: str = "leaks",
               part_bytes: int = PART_BYTES) -> DataFrame:
    """Add column ``name``: the benchmark items that each text holds, one entry per place.

    An entry has ``item_id``, the agreeing and all words of the overlap, and
    its place in code points. Null and empty texts hold none. Items of fewer
    words than a seed spans are found where all their words stand in order.
    ``benchmark`` has ``item_id`` and ``text``. Rows and other columns of ``df``
    stay; a column already called ``name`` is replaced.
    """
    size = benchmark.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    parts = 1 + size // part_bytes
    found = []
    for part in range(parts):
        rows = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part)
        items = sorted(((r["item_id"], r["text"]) for r in rows.select("item_id", "text").distinct().collect()),
                       key=lambda r: (r[0] is None, r[0] or 0, r[1] or ""))
        found.append(_lookup(df, items)(F.coalesce(F.col(text), F.lit(""))))
    return df.withColumn(name, F.concat(*found))


def _lookup(df: DataFrame, items: list[tuple]):
    index = df.sparkSession.sparkContext.broadcast(SeedIndex.build(items))

    @F.arrow_udf(T.ArrayType(LEAK))
    def look(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        seen = index.value
        for batch in batches:
            texts, out = words.encode(batch.to_pylist()), []
            for begin, stop in words.slices(texts):
                part = texts[begin:stop]
                found = words.split_words(part, words.NON_WORD)
                bounds = np.searchsorted(found.text, np.arange(len(part) + 1))
                offset = 0
                leaks = [[] for _ in part]
                rough = set()
                for mask in seen.masks:
                    near = seen.marked[_seeds(found.hashes, mask) >> np.uint64(64 - FILTER_BITS)]
                    rough.update(np.unique(found.text[:len(near)][near]).tolist())
                for i, body in enumerate(part):
                    if i in rough:
                        a, b = bounds[i], bounds[i + 1]
                        hashes = found.hashes[a:b]
                        for item, shift in sorted(seen.hits(hashes)):
                            if best := seen.overlap(hashes, item, shift):
                                first, last, equal = best
                                places = (found.start[a + first] - offset, found.end[a + last - 1] - offset)
                                start, end = (len(body[:p].decode("utf-8", "surrogatepass")) for p in places)
                                leaks[i].append({"item_id": seen.ids[item], "matched_words": equal,
                                                 "overlap_words": last - first, "start": start, "end": end})
                    offset += len(body) + 1
                out += leaks
            yield pa.array(out, to_arrow_type(T.ArrayType(LEAK)))

    return look


def contaminated_documents(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document and place where it holds a benchmark item; clean documents have none."""
    found = find_leaks(documents.select("doc_id", "text"), benchmark)
    return found.select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*")
