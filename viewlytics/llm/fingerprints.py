"""Document fingerprints from spot signatures.

Wherever a common word stands, the next content words are chained to it. The
set of these chains follows the running text more than menus and word lists,
which hold few common words. Two fingerprints are compared by the Jaccard
likeness of their sets; sets whose sizes differ too much are never compared.
"""

from __future__ import annotations

import base64
import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewlytics.llm import words
from viewlytics.llm.links import similar_groups
from viewlytics.llm.ranges import key_ranges
from viewlytics.llm.tables import batch_of, columns, stored

#: Common words of English, German, French and Spanish.
ANCHORS = (
    "a an and are as at be by for from in is it of on or that the this to was with "
    "als auf das dem den der die ein eine im ist mit nicht und von zu "
    "au aux ce dans des du elle en est et il la le les par pas pour que qui sur un une "
    "al con de del el es las lo los no para por se su una y"
)
#: One in so many other words, by its hash, is an anchor too, so that lists and menus have a fingerprint.
OTHER_ANCHORS = 8
#: Content words chained to each anchor.
CHAIN = 2
RANGE_ROWS = 5_000


def _anchor_hashes(anchors: str) -> np.ndarray:
    return np.unique(words.split_words([anchors.encode()], words.NON_WORD).hashes)


def spot_sets(texts: list[bytes], anchors: str = ANCHORS, chain: int = CHAIN) -> Iterator[np.ndarray]:
    """For each text the sorted hashes (32 bits) of its spot signatures.

    A text without signatures has one for all its words, and a text without
    words one for its bytes; an empty text has none.
    """
    common = _anchor_hashes(anchors)
    for begin, stop in words.slices(texts):
        part = texts[begin:stop]
        found = words.split_words(part, words.NON_WORD)
        place = np.minimum(np.searchsorted(common, found.hashes), len(common) - 1)
        is_common = common[place] == found.hashes
        content = np.flatnonzero(~is_common)
        at = np.flatnonzero(is_common | (found.hashes % np.uint64(OTHER_ANCHORS) == 0))
        follow = np.searchsorted(content, at, side="right")
        whole = follow + chain <= len(content)
        at, follow = at[whole], follow[whole]
        inside = found.text[content[follow + chain - 1]] == found.text[at] if len(at) else np.zeros(0, dtype=bool)
        at, follow = at[inside], follow[inside]
        total = found.hashes[at]
        for k in range(chain):
            total = words.mix(total + found.hashes[content[follow + k]] * np.uint64(2 * k + 3))
        signatures = total >> np.uint64(32)
        bounds = np.searchsorted(found.text[at], np.arange(len(part) + 1))
        for i, body in enumerate(part):
            own = signatures[bounds[i]:bounds[i + 1]]
            if not len(own) and body:
                held = found.hashes[found.text == i].tobytes() or body
                own = np.frombuffer(hashlib.sha256(held).digest()[:4], dtype="<u4")
            yield np.unique(own).astype(np.uint64)


def fingerprint(signatures: np.ndarray) -> str:
    """A signature set as text, the same for equal sets."""
    return base64.b64encode(signatures.astype("<u4").tobytes()).decode()


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Jaccard likeness of two signature sets; two empty sets are alike."""
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    common = len(np.intersect1d(a, b, assume_unique=True))
    return common / (len(a) + len(b) - common)


UNIT = columns("id long, items long, keys longs, print string")


def similar_documents(df: DataFrame, key: str = "doc_id", text: str = "text", percent: int = 80) -> DataFrame:
    """``(key, component_id)`` per row: documents whose spot signatures are alike by ``percent`` or more.

    Of two such sets, the smallest hashes (as many as may differ, and one more)
    share a value, so only these are looked up, and only within neighbouring
    size classes. Texts without signatures, and rows without a key, stand alone.
    """
    share = percent / 100
    texts = df.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            ids = batch.column("id").to_pylist()
            for i, own in zip(ids, spot_sets(words.encode(batch.column("text").to_pylist()))):
                n = len(own)
                size_class = int(math.log(n) / -math.log(share)) if n else 0
                rare = own[:n - math.ceil(share * n) + 1] if n else own
                keys = [words.mix(rare * np.uint64(words.MULTIPLIER) + np.uint64(c)) for c in (size_class, size_class + 1)]
                out.append((i, n, np.concatenate(keys).view(np.int64), fingerprint(own)))
            yield batch_of(out, UNIT)

    units = stored(texts.mapInArrow(read, UNIT), "signatures")
    distinct = stored(units.where("id is not null and items > 0").groupBy("print").agg(
        F.min(F.struct("id", "items", "keys")).alias("first")).select("print", "first.*"), "distinct-signatures")
    groups = similar_groups(distinct, texts.where("id is not null"), spot_sets, percent)
    named = distinct.join(groups, "id", "left").select("print", F.coalesce("component", "id").alias("component_id"))
    alone = F.col("id").isNull() | (F.col("items") == 0)
    return units.join(named, "print", "left").select(
        F.col("id").alias(key), F.when(alone, F.col("id")).otherwise(F.col("component_id")).alias("component_id"))


REPORT = columns("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
                 "near_edited double, near_next double")


def edit_report(documents: DataFrame, rows: int = RANGE_ROWS) -> DataFrame:
    """How the fingerprint of each document reacts to an edit of half its text.

    In the edited text the last half of the code points gives way to the
    beginning of the next document by id; the first follows the last. Documents
    are sorted in ranges, and the first of each range also goes to the end of
    the range before it. A null text is empty. Rows with one id follow each
    other in the order of their texts.
    """
    ranges = key_ranges(documents, "doc_id", rows)
    own = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn(
        "range", ranges.number(F.col("doc_id")))
    first = F.coalesce(F.col("doc_id"), F.lit(-(1 << 63))) == ranges.first
    bound = F.col("doc_id").isin(ranges.bounds.tolist()) if ranges.count > 1 else F.lit(False)
    before = F.when(first, F.lit(ranges.count - 1)).when(bound, F.col("range") - 1)
    here = F.struct(F.col("range"), F.lit(False).alias("guest"))
    both = F.when(before.isNull(), F.array(here)).otherwise(
        F.array(here, F.struct(before.alias("range"), F.lit(True).alias("guest"))))
    placed = own.withColumn("place", F.explode(both)).select("place.*", "doc_id", "text")
    ordered = placed.repartitionById(ranges.count, "range").sortWithinPartitions("range", "guest", "doc_id", "text")

    def describe(held: list[tuple]) -> pa.RecordBatch:
        """Rows of all but the last of ``held``, each edited with the one after it."""
        texts = [t for _, t in held]
        edited = [t[:len(t) - len(t) // 2] + after[:len(t) // 2] for t, after in zip(texts, texts[1:])]
        sets, changed = list(spot_sets(words.encode(texts))), words.encode(edited)
        return batch_of([(i, len(t), hashlib.sha256(c).hexdigest(), fingerprint(s), fingerprint(e), likeness(s, e),
                          likeness(s, after)) for (i, t), c, s, e, after in zip(
                              held, changed, sets, spot_sets(changed), sets[1:])], REPORT)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, held, ended = None, [], False
        for batch in batches:
            for number, guest, i, text in zip(*(c.to_pylist() for c in batch.columns)):
                if number != at:
                    at, held, ended = number, [], False
                if ended:
                    continue
                held.append((i, text))
                ended = guest
                if guest or len(held) > 500:
                    yield describe(held)
                    held = held[-1:]

    return ordered.select("range", "guest", "doc_id", "text").mapInArrow(read, REPORT)
