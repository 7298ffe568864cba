"""Removal of long byte strings that an earlier document holds, by suffix sorting.

Each 50-byte string is assigned an anchor, the smallest of the hashes inside
it, so equal strings have equal anchors wherever they stand. Anchors that only
one document holds are dropped. The others bring together the stretches of
text around them. Stretches that are equal as a whole are settled at once; the
rest are sorted by their suffixes with the difference-cover algorithm: sampled
triples are sorted and named, the names are sorted in turn, the remaining
suffixes follow from them, and neighbours in the merged order are compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewlytics.llm import words
from viewlytics.llm.ranges import LEAST, key_ranges
from viewlytics.llm.tables import batch_of, columns, stored

LENGTH = 50
GRAM = 20
RANGE_ROWS = 5_000
#: Bytes of text whose anchors are counted together.
PART_BYTES = 32_000_000
LOW = np.uint64(0xFFFFFFFF)

SEEN = columns("part int, range int, hashes binary")
STRETCH = columns("anchor long, doc long, mark int, first int, last int, digest long, body binary")
COVER = columns("doc long, mark int, first int, last int")
KEPT = columns("doc long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")
#: Bytes of text that are hashed at once.
SLICE_BYTES = 1_000_000


def suffix_array(s: np.ndarray) -> np.ndarray:
    """Positions of ``s`` (integers of 0 or more) in the order of the suffixes that begin there."""
    n = len(s)
    if n < 3:
        return np.array(sorted(range(n), key=lambda i: s[i:].tolist()), dtype=np.int64)
    text = np.concatenate([s.astype(np.int64) + 1, np.zeros(3, dtype=np.int64)])
    # One sampled position beyond the end keeps the two halves of the names apart.
    one, two = np.arange(1, n + (n % 3 == 1), 3), np.arange(2, n, 3)
    sampled = np.concatenate([one, two])
    order = np.lexsort((text[sampled + 2], text[sampled + 1], text[sampled]))
    rows = sampled[order]
    new = np.zeros(len(rows), dtype=np.int64)
    for k in range(3):
        new[1:] |= text[rows[1:] + k] != text[rows[:-1] + k]
    names = np.empty(len(rows), dtype=np.int64)
    names[order] = np.cumsum(new)
    if new.sum() + 1 < len(rows):
        rows = sampled[suffix_array(names)]
    rank = np.zeros(n + 4, dtype=np.int64)
    rank[rows] = np.arange(1, len(rows) + 1)
    rows = rows[rows < n]
    rest = np.arange(0, n, 3)
    rest = rest[np.lexsort((rank[rest + 1], text[rest]))]
    # Each remaining suffix against the sampled ones, by keys that both kinds have.
    wide = n + 4
    kind = rows % 3 == 1
    after = np.zeros(len(rest), dtype=np.int64)
    for held, key in ((rows[kind], lambda i: text[i] * wide + rank[i + 1]),
                      (rows[~kind], lambda i: _pairs(text, i) * wide + rank[i + 2])):
        after += np.searchsorted(key(held), key(rest))
    out = np.empty(n, dtype=np.int64)
    place = after + np.arange(len(rest))
    free = np.ones(n, dtype=bool)
    free[place] = False
    out[place], out[free] = rest, rows
    return out


def _pairs(text: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Two neighbouring values as one number that keeps their order."""
    wide = int(text.max()) + 1
    if wide * wide * (len(text) + 1) < 1 << 62:
        return text[at] * wide + text[at + 1]
    pairs = np.stack([text[:-1], text[1:]])
    order = np.lexsort((pairs[1], pairs[0]))
    ranks = np.empty(len(order), dtype=np.int64)
    ranks[order] = np.cumsum(np.concatenate([[0], np.any(np.diff(pairs[:, order], axis=1), axis=0)]))
    return ranks[at]


class Runs(NamedTuple):
    """Runs of string starts with one anchor: text, first and last start in it, anchor, place and digest of the bytes."""

    text: np.ndarray
    first: np.ndarray
    last: np.ndarray
    anchor: np.ndarray
    place: np.ndarray
    digest: np.ndarray


def anchors(texts: list[bytes]) -> Runs:
    """The runs of ``texts``; each of their 50-byte strings starts in exactly one."""
    sizes = np.array([len(t) for t in texts], dtype=np.int64)
    raw = np.frombuffer(b"".join(texts), dtype=np.uint8)
    n = len(raw) - LENGTH + 1
    if n < 1:
        none = np.zeros(0, dtype=np.int64)
        return Runs(none, none, none, none.view(np.uint64), none, none)
    up, down = words.power_tables(len(raw) + 1)
    total = np.zeros(len(raw) + 1, dtype=np.uint64)
    np.cumsum((raw + np.uint64(1)) * up[:len(raw)], out=total[1:])
    grams = words.mix((total[GRAM:] - total[:-GRAM]) * down[:len(total) - GRAM])
    # The place in the low bits makes the smallest value tell where it stands.
    low = (grams & ~LOW) | np.arange(len(grams), dtype=np.uint64)
    width = 1
    while 2 * width <= LENGTH - GRAM + 1:
        low = np.minimum(low[:-width], low[width:])
        width *= 2
    rest = LENGTH - GRAM + 1 - width
    low = np.minimum(low[:len(low) - rest], low[rest:])[:n]
    place = (low & LOW).astype(np.int64)
    ends = np.cumsum(sizes)
    owner = np.repeat(np.arange(len(texts)), sizes)[:n]
    start = np.arange(n)
    valid = start + LENGTH <= ends[owner]
    change = np.flatnonzero(valid[1:] & (~valid[:-1] | (place[1:] != place[:-1]) | (owner[1:] != owner[:-1]))) + 1
    first = np.concatenate([[0] if valid[0] else [], change]).astype(np.int64)
    if not len(first):
        return Runs(first, first, first, first.view(np.uint64), first, first)
    last = np.minimum(np.concatenate([first[1:], [n]]) - 1, ends[owner[first]] - LENGTH)
    begin = (ends - sizes)[owner[first]]
    digest = words.mix((total[last + LENGTH] - total[first]) * down[first] + (last - first).astype(np.uint64))
    return Runs(owner[first], first - begin, last - begin, grams[place[first]], first, digest.view(np.int64))


def _counted(rows: DataFrame, parts: int) -> DataFrame:
    """Anchors that several documents hold: ``(range, part, hashes)`` for the ranges that hold them."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ranges, texts = batch.column("range").to_numpy(), batch.column("body").to_pylist()
            for begin, stop in words.slices(texts, 8_000_000):
                held = []
                for a, b in words.slices(texts[begin:stop], SLICE_BYTES):
                    runs = anchors(texts[begin + a:begin + b])
                    held.append((runs.text + begin + a, runs.anchor))
                doc, anchor = (np.concatenate(c) for c in zip(*held))
                part, own = (anchor & LOW) % np.uint64(parts), ranges[doc]
                value = (anchor >> np.uint64(32)).astype("<u4")
                order = np.lexsort((doc, value, own, part))
                doc, part, own, value = doc[order], part[order], own[order], value[order]
                # Once for each document, but never more than twice.
                fresh = np.ones(len(doc), dtype=bool)
                fresh[1:] = (value[1:] != value[:-1]) | (doc[1:] != doc[:-1]) | (part[1:] != part[:-1])
                doc, part, own, value = doc[fresh], part[fresh], own[fresh], value[fresh]
                cuts = np.flatnonzero((np.diff(part.astype(np.int64)) != 0) | (np.diff(own) != 0)) + 1
                edges = [0, *cuts.tolist(), len(part)] if len(part) else []
                yield batch_of([(int(part[a]), int(own[a]), value[a:b].tobytes()) for a, b in zip(edges, edges[1:])], SEEN)

    def repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, held = None, []
        for part, own, hashes in _rows(batches):
            if part != now:
                yield _shared(now, held)
                now, held = part, []
            held.append((own, np.frombuffer(hashes, dtype="<u4")))
        yield _shared(now, held)

    seen = rows.select("range", "body").mapInArrow(count, SEEN)
    return seen.repartition("part").sortWithinPartitions("part").mapInArrow(repeated, SEEN)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(c.to_pylist() for c in batch.columns))


def _shared(part: int | None, held: list[tuple[int, np.ndarray]]) -> pa.RecordBatch:
    """Of the hashes of one part, those that stand more than once, for each range."""
    if not held:
        return batch_of([], SEEN)
    every = np.sort(np.concatenate([h for _, h in held]))
    twice = np.unique(every[1:][every[1:] == every[:-1]])
    out = []
    for own in sorted({r for r, _ in held}):
        mine = np.unique(np.concatenate([h for r, h in held if r == own]))
        if len(mine := mine[np.isin(mine, twice, assume_unique=True)]):
            out.append((part, own, mine.tobytes()))
    return batch_of(out, SEEN)


def _gather(raw: np.ndarray, start: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of many stretches one after another, and where each of them begins (and the last one ends)."""
    ends = np.concatenate([[0], np.cumsum(size)])
    return raw[np.repeat(start - ends[:-1], size) + np.arange(ends[-1])], ends


def _firsts(*keys: np.ndarray) -> np.ndarray:
    """For each row the first one, by the last key, that is equal in all other keys."""
    order = np.lexsort(keys[::-1])
    new = np.zeros(len(order), dtype=bool)
    new[:1] = True
    for key in keys[:-1]:
        new[1:] |= key[order][1:] != key[order][:-1]
    out = np.empty(len(order), dtype=np.int64)
    out[order] = order[np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
    return out


class _Stretches(NamedTuple):
    """Columns of :data:`STRETCH`, with the bodies in one buffer."""

    anchor: np.ndarray
    doc: np.ndarray
    mark: np.ndarray
    first: np.ndarray
    last: np.ndarray
    digest: np.ndarray

    def batch(self, raw: np.ndarray, ends: np.ndarray, settled: np.ndarray) -> pa.RecordBatch:
        body = pa.BinaryArray.from_buffers(pa.binary(), len(self.doc), [
            pa.array(~settled).buffers()[1], pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(raw)])
        return pa.RecordBatch.from_arrays([*(pa.array(c) for c in self[:2]), *(
            pa.array(c.astype(np.int32)) for c in self[2:5]), pa.array(self.digest), body], STRETCH.names)

    def take(self, rows: np.ndarray) -> _Stretches:
        return _Stretches(*(c[rows] for c in self))


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stretches of text around shared anchors, from rows sorted by range: first its shared anchors and copies, then its texts."""
    now, shared, copies, parts, ready = None, [], set(), 1, None
    for batch in batches:
        rows = []
        for own, kind, part, doc, mark, body in zip(*(c.to_pylist() for c in batch.columns)):
            if own != now:
                yield from _cut(rows, ready, parts)
                now, shared, copies, rows, ready = own, [], set(), [], None
            if kind == 0 and body is None:
                copies.add((doc, mark))
                continue
            if kind == 0:
                parts = doc
                shared.append(np.frombuffer(body, dtype="<u4").astype(np.uint64) << np.uint64(32) | np.uint64(part))
                continue
            if ready is None:
                ready, shared = np.sort(np.concatenate(shared or [np.zeros(0, np.uint64)])), []
            if (doc, mark) not in copies:
                rows.append((doc, mark, body))
        yield from _cut(rows, ready, parts)


def _cut(rows: list[tuple], shared: np.ndarray | None, parts: int) -> Iterator[pa.RecordBatch]:
    """Stretches of some texts. One that a smaller document among them holds too is settled and has no body."""
    if not rows or not len(shared):
        return
    doc, mark = (np.array(c, dtype=np.int64) for c in list(zip(*rows))[:2])
    bodies = [b for _, _, b in rows]
    for a, b in words.slices(bodies, SLICE_BYTES):
        runs = anchors(bodies[a:b])
        name = runs.anchor & ~LOW | (runs.anchor & LOW) % np.uint64(parts)
        hit = shared[np.minimum(np.searchsorted(shared, name), len(shared) - 1)] == name
        text, first, last, anchor, place, digest = (c[hit] for c in runs)
        found = _Stretches(anchor.view(np.int64), doc[a:b][text], mark[a:b][text], first, last, digest)
        if not len(text):
            continue
        settled = found.doc > found.doc[_firsts(found.anchor, digest, found.doc)]
        # Settled stretches meet no others, so they may go anywhere.
        found = found._replace(anchor=np.where(settled, found.digest ^ found.doc, found.anchor))
        raw, ends = _gather(np.frombuffer(b"".join(bodies[a:b]), dtype=np.uint8), place,
                            np.where(settled, 0, last - first + LENGTH))
        yield found.batch(raw, ends, settled)


def _settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Covered starts from stretches sorted by anchor; an anchor's stretches are handled together."""
    held, text = None, None
    for batch in batches:
        found = _Stretches(*(c.to_numpy().astype(np.int64) for c in batch.columns[:6]))
        body = batch.column(6)
        settled = body.is_null().to_numpy(zero_copy_only=False)
        _, offsets, data = body.buffers()
        offsets = np.frombuffer(offsets, dtype=np.int32)[body.offset:body.offset + len(body) + 1].astype(np.int64)
        raw = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, np.uint8)
        yield _covers(found, settled.nonzero()[0], found.first[settled], found.last[settled])
        rows = np.flatnonzero(~settled)
        new, (raw, ends) = found.take(rows), _gather(raw, offsets[rows], offsets[rows + 1] - offsets[rows])
        if held:
            new = _Stretches(*(np.concatenate(c) for c in zip(held, new)))
            raw, ends = np.concatenate([text[0], raw]), np.concatenate([text[1], ends[1:] + text[1][-1]])
        if len(rows):
            stop = int(np.searchsorted(new.anchor, new.anchor[-1]))
            yield _sorted(new.take(np.arange(stop)), raw, ends)
            held, text = new.take(np.arange(stop, len(new.doc))), (raw[ends[stop]:], ends[stop:] - ends[stop])
    if held:
        yield _sorted(held, *text)


def _covers(found: _Stretches, rows: np.ndarray, first: np.ndarray, last: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(found.doc[rows]), pa.array(found.mark[rows].astype(np.int32)), pa.array(
        first.astype(np.int32)), pa.array(last.astype(np.int32))], COVER.names)


def _sorted(found: _Stretches, raw: np.ndarray, ends: np.ndarray) -> pa.RecordBatch:
    """Runs of strings that a smaller document holds."""
    anchor, doc, _, first, last, digest = found
    # The stretch with the smallest document stands for all that are equal to it.
    stand = _firsts(anchor, digest, doc)
    whole = doc > doc[stand]
    heads = np.unique(stand)
    groups, count = np.unique(anchor[heads], return_counts=True)
    mixed = heads[np.isin(anchor[heads], groups[count > 1])]
    if not len(mixed):
        return _covers(found, np.flatnonzero(whole), first[whole], last[whole])
    # Each stretch is followed by a 0, which no text holds.
    sizes = ends[mixed + 1] - ends[mixed] + 1
    text, bounds = _gather(np.append(raw.astype(np.int64) + 1, 0), ends[mixed], sizes)
    text[bounds[1:] - 1] = 0
    owner = np.repeat(np.arange(len(mixed)), sizes)
    offset = np.arange(len(text)) - bounds[owner]
    ordered = suffix_array(text)
    ordered = ordered[offset[ordered] <= (last - first)[mixed][owner[ordered]]]
    equal = np.zeros(len(ordered), dtype=bool)
    view = np.lib.stride_tricks.sliding_window_view(text.astype(np.uint16), LENGTH)
    for a in range(1, len(ordered), 50_000):
        b = min(a + 50_000, len(ordered))
        equal[a:b] = (view[ordered[a:b]] == view[ordered[a - 1:b - 1]]).all(axis=1)
    head, docs = np.flatnonzero(~equal), doc[mixed][owner[ordered]]
    later = np.zeros(len(text), dtype=bool)
    later[ordered] = docs > np.repeat(np.minimum.reduceat(docs, head), np.diff(np.append(head, len(ordered))))
    edge = np.flatnonzero(np.diff(later, prepend=False, append=False))
    low, high = edge[::2], edge[1::2] - 1
    # Equal stretches of the same document fare alike.
    rows = np.flatnonzero(~whole & np.isin(stand, mixed))
    at = np.searchsorted(mixed, stand[rows])
    count = np.bincount(owner[low], minlength=len(mixed))
    run, _ = _gather(np.arange(len(low)), (np.cumsum(count) - count)[at], count[at])
    rows = np.repeat(rows, count[at])
    return _covers(found, np.concatenate([np.flatnonzero(whole), rows]),
                   np.concatenate([first[whole], first[rows] + offset[low[run]]]),
                   np.concatenate([last[whole], first[rows] + offset[high[run]]]))


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts without their covered bytes, from rows where a text follows its covered starts."""
    key, starts = None, []
    for batch in batches:
        out = []
        for doc, mark, first, last, body in zip(*(c.to_pylist() for c in batch.columns)):
            if (doc, mark) != key:
                key, starts = (doc, mark), []
            if body is None:
                starts.append((first, last + LENGTH))
                continue
            kept, at, spans, removed = [], 0, 0, 0
            begin = end = -1
            for a, b in [*sorted(starts), (len(body) + 1, len(body) + 1)]:
                if a <= end:
                    end = max(end, b)
                    continue
                if end > 0:
                    kept.append(body[at:begin])
                    at, spans, removed = end, spans + 1, removed + end - begin
                begin, end = a, b
            rest = b"".join([*kept, body[at:]])
            out.append((doc, len(body), removed, spans, hashlib.sha256(rest).hexdigest(), rest))
        yield batch_of(out, KEPT)


def remove_repeated_bytes(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Remove every byte inside a 50-byte string that also begins in a document with a smaller key.

    Texts are UTF-8, whole, and judged as they came in; a null text is empty.
    Returns per row: the key, ``n_bytes``, ``n_removed``, ``n_spans`` (runs of
    removed bytes), ``kept_sha256`` and ``kept``, the remaining bytes, which a
    cut may have split inside a character. A null key counts as the smallest;
    rows with one key take nothing from each other.
    """
    ranges = key_ranges(df, key, RANGE_ROWS)
    body = F.coalesce(F.col(text), F.lit("")).cast("binary")
    rows = df.select(F.col(key).cast("long").alias("doc"), body.alias("body")).select(
        ranges.number(F.col("doc")).alias("range"), F.coalesce("doc", F.lit(LEAST)).alias("doc"),
        F.hash("body").alias("mark"), "body")
    size = df.agg(F.coalesce(F.sum(F.octet_length(text)), F.lit(0))).first()[0]
    parts = int(1 + size // PART_BYTES)
    shared = stored(_counted(rows, parts), "shared-anchors", release=True)

    # A whole text that a smaller document has too needs no further look.
    texts = rows.select("range", "doc", "mark", F.length("body").alias("size"), F.sha2("body", 256).alias("digest"))
    firsts = texts.groupBy("digest").agg(F.min("doc").alias("low"), F.max("doc").alias("high")).where("low < high")
    copies = stored(texts.join(firsts, "digest").where(f"doc > low and size >= {LENGTH}").select(
        "range", "doc", "mark", F.lit(0).alias("first"), (F.col("size") - LENGTH).alias("last")), "copies")

    head = shared.select("range", F.lit(0).alias("kind"), "part", F.lit(parts).cast("long").alias("doc"),
                         F.lit(0).alias("mark"), F.col("hashes").alias("body"))
    both = rows.withColumn("kind", F.lit(1)).unionByName(
        copies.select("range", "doc", "mark").withColumn("kind", F.lit(0)), allowMissingColumns=True).unionByName(
        head, allowMissingColumns=True).select("range", "kind", "part", "doc", "mark", "body")
    stretches = (both.repartitionById(ranges.count, "range").sortWithinPartitions("range", "kind", "doc")
                 .mapInArrow(_stretches, STRETCH))
    covered = stored(stretches.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(_settle, COVER),
                     "covered", release=True)
    starts = covered.withColumn("range", ranges.number(F.col("doc"))).unionByName(copies)
    everything = starts.unionByName(rows, allowMissingColumns=True).repartitionById(ranges.count, "range")
    cut = everything.sortWithinPartitions("range", "doc", "mark", F.col("body").isNotNull()).select(
        "doc", "mark", "first", "last", "body").mapInArrow(_remove, KEPT)
    return cut.select(F.nullif("doc", F.lit(LEAST)).alias(key), *KEPT.names[1:])
