"""Groups of similar texts, found exactly from candidate keys.

Texts that share a key may be similar. The texts that keys connect form loose
clusters, which hold every true group whole. Each cluster is then read once,
in blocks of bounded size, and its texts' full sets are compared until every
pair is either compared or known to be in the same group. No list of pairs is
ever made: a block gives one link per text at most.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewlytics.llm.tables import batch_of, columns, stored
from viewlytics.llm.words import encode

#: Set elements that one task holds of a cluster at a time; larger clusters are compared block by block.
BLOCK_ITEMS = 2_000_000
LINKS = columns("a long, b long")


def connected(edges: DataFrame) -> DataFrame:
    """``(id, component)`` of every id in ``edges`` (``a``, ``b``); the component is its smallest id.

    Each step ties the neighbours of an id to their smallest one, so chains
    shrink by a factor in each round. Every round is stored, so none is redone.
    """
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    edges, before = stored(edges, "links", release=True), None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            break
        before = now
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a").select(F.explode(F.array(
            F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("e"))
        edges = stored(small.select("e.*").where("a > b").distinct(), "links", release=True)
    roots = edges.select(F.col("b").alias("id")).distinct().withColumn("component", F.col("id"))
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(roots)


def tie(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the index of the first set it is connected to by links of ``percent`` likeness or more.

    One set after another is compared with all others. Pairs within a group
    need no comparison, so this ends when all sets not yet compared belong to
    one group.
    """
    n = len(sets)
    sizes = np.array([len(s) for s in sets])
    group, waiting = np.arange(n), sizes > 0
    values = np.concatenate(sets)
    order = np.argsort(values, kind="stable")
    values, owner = values[order], np.repeat(np.arange(n), sizes)[order]
    while waiting.any():
        left = np.flatnonzero(waiting)
        groups, first, count = np.unique(group[left], return_index=True, return_counts=True)
        if len(groups) == 1:
            break
        pivot = left[first[np.argmin(count)]]
        waiting[pivot] = False
        low = np.searchsorted(values, sets[pivot], side="left")
        size = np.searchsorted(values, sets[pivot], side="right") - low
        at = np.repeat(low - np.cumsum(size) + size, size) + np.arange(size.sum())
        common = np.bincount(owner[at], minlength=n)
        alike = 100 * common >= percent * (sizes + sizes[pivot] - common)
        alike &= sizes > 0
        joined = np.unique(group[alike])
        group[np.isin(group, joined)] = joined[0]
    return group


def similar_groups(units: DataFrame, texts: DataFrame, sets: Callable[[list[bytes]], Iterator[np.ndarray]],
                   percent: int) -> DataFrame:
    """``(id, component)`` of all texts linked to another one.

    ``units`` has one row per text: ``id``, ``keys`` (texts that share a key are
    compared) and ``items``, the size of its set. ``texts`` has ``id`` and
    ``text``; ``sets`` gives each text's set as sorted hashes. Texts are linked
    when the intersection is at least ``percent`` hundredths of the union.
    """
    keys = units.select("id", F.explode(F.array_distinct("keys")).alias("key"))
    shared = keys.groupBy("key").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high")
    edges = keys.join(shared.drop("high"), "key").where("id > low").select(F.col("id").alias("a"), F.col("low").alias("b"))
    loose = connected(edges)

    weights = loose.join(units.select("id", "items"), "id")
    blocks = weights.groupBy("component").agg((1 + F.floor(F.sum("items") / BLOCK_ITEMS)).cast("long").alias("blocks"))
    mine, other = F.pmod(F.xxhash64("id"), F.col("blocks")), F.col("other")
    placed = (weights.join(blocks, "component").withColumn("mine", mine)
              .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
              .where("blocks = 1 or mine <> other")
              .select("id", "component", F.least("mine", other).alias("i"), F.greatest("mine", other).alias("j")))
    members = texts.join(placed, "id").repartition("component", "i", "j").sortWithinPartitions("component", "i", "j", "id")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links(ids: list[int], held: list[str]) -> list[tuple[int, int]]:
            group = tie(list(sets(encode(held))), percent)
            return [(ids[i], ids[g]) for i, g in enumerate(group) if i != g]

        key, ids, held = None, [], []
        for batch in batches:
            out = []
            for *now, i, text in zip(*(batch.column(k).to_pylist() for k in ("component", "i", "j", "id", "text"))):
                if now != key:
                    out += links(ids, held) if len(ids) > 1 else []
                    key, ids, held = now, [], []
                ids.append(i)
                held.append(text)
            yield batch_of(out, LINKS)
        if len(ids) > 1:
            yield batch_of(links(ids, held), LINKS)

    return connected(members.select("component", "i", "j", "id", "text").mapInArrow(compare, LINKS))
