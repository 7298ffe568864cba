"""Repeated paragraphs across documents by MinHash banding and exact verification.

A paragraph is a line of at least five words, the length of one shingle. Equal
paragraphs are collapsed first. The rest meet where one of 16 bands of 4 MinHash values agrees, which
two paragraphs alike by 0.8 miss about twice in 10,000 times; likeness is then
checked on their whole sets of five-word shingles. Of each group that spans
several documents the first paragraph stays and the others may be removed.

A passage may also be copied into the middle of another text, where no line
break marks it. So 20 words are also read as a paragraph of their own from
each place where the text itself suggests a cut: where a word pair's hash is
the smallest among its neighbours. Copies are cut alike wherever they stand,
and of 50 copied words all but one in 1,000 hold such a paragraph whole. These
have to be equal. The words around an equal piece are then laid beside those
around its first copy, and the passage reaches as far as four of five agree, so
it is reported whole and a few changed words do not end it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewlytics.llm.links import similar_groups
from viewlytics.llm.near_duplicates import band_keys
from viewlytics.llm.tables import batch_of, columns, discard, free_name, stored
from viewlytics.llm.words import MULTIPLIER, encode, mix, power_tables, shingle_sets, slices, split_words

MIN_WORDS = 5
BANDS, ROWS = 16, 4
PERCENT = 80
PARAGRAPH = columns("doc_id long, paragraph int, start int, end int, words int, items long, sum long, mixed long, keys longs")

#: Words of a passage inside a line, and neighbours on either side that a cut is compared with.
PASSAGE_WORDS, REACH = 20, 6
PASSAGE = columns("doc_id long, body long, paragraph int, start int, end int, word int, digest long, check long")
#: Characters on either side of a shared piece that are compared. Longer passages hold several pieces, which are joined.
AROUND = 300
#: Equal words that make up for a changed one.
MISMATCH = 4
WORD = re.compile(r"[^ \t\n\v\f\r]+")
PLACE = columns("doc_id long, paragraph int, start int, end int, word int, last int, digest long, owner long")
SURROUNDED = columns("doc_id long, paragraph int, start int, end int, word int, last int, digest long, owner long, "
                     "copy boolean, before string, after string")


def minhash(sets: list[np.ndarray], size: int = BANDS * ROWS) -> np.ndarray:
    """Smallest value of ``size`` hash functions over each set; no set may be empty."""
    values = np.concatenate(sets)
    starts = np.cumsum([0, *(len(s) for s in sets[:-1])])
    seeds = mix(np.arange(1, size + 1, dtype=np.uint64) * np.uint64(MULTIPLIER))
    return np.stack([np.minimum.reduceat(mix(values ^ s), starts) for s in seeds], axis=1)


def _paragraphs(documents: DataFrame, min_words: int) -> DataFrame:
    """Place, set size, digests and band keys of every line of ``min_words`` or more."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for begin in range(0, whole.num_rows, 500):
                batch = whole.slice(begin, 500)
                places, lines = [], []
                for doc, text in zip(batch.column("id").to_pylist(), batch.column("text").to_pylist()):
                    at = 0
                    for k, line in enumerate((text or "").split("\n")):
                        if len(line) >= 2 * min_words - 1 and (n := len(line.split())) >= min_words:
                            places.append((doc, k, at, at + len(line), n))
                            lines.append(line)
                        at += len(line) + 1
                if not lines:
                    continue
                sets = list(shingle_sets(encode(lines)))
                keys = band_keys(minhash(sets), ROWS)
                yield batch_of([(*p, len(s), int(s.sum(dtype=np.uint64).view(np.int64)),
                                 int(mix(s ^ np.uint64(MULTIPLIER)).sum(dtype=np.uint64).view(np.int64)), k)
                                for p, s, k in zip(places, sets, keys)], PARAGRAPH)

    return documents.mapInArrow(read, PARAGRAPH)


def cuts(values: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Places whose value is the smallest within reach; of equal ones the first. Texts do not see each other."""
    place = np.arange(len(values)) + (text + 1) * REACH
    line = np.full(place[-1] + REACH + 1, np.iinfo(np.uint64).max, dtype=np.uint64)
    line[place] = values
    lowest = np.ones(len(values), dtype=bool)
    for away in range(1, REACH + 1):
        lowest &= (values < line[place - away]) & (values <= line[place + away])
    return np.flatnonzero(lowest)


def _passages(documents: DataFrame) -> DataFrame:
    """Place and digests of the words after every cut."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, bodies = batch.column("id").to_numpy(), batch.column("body").to_numpy()
            every = encode(batch.column("text").to_pylist())
            for begin, stop in slices(every):
                words = split_words(every[begin:stop])
                if (n := len(words.hashes)) < PASSAGE_WORDS:
                    continue
                at = cuts(mix(words.hashes + np.roll(words.hashes, -1) * np.uint64(MULTIPLIER)), words.text)
                at = at[at + PASSAGE_WORDS <= n]
                last = at + PASSAGE_WORDS - 1
                inside = words.text[at] == words.text[last]
                at, last = at[inside], last[inside]
                up, down = power_tables(n + 1)
                digests = []
                for values in (words.hashes, mix(words.hashes)):
                    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * up[:n])])
                    digests.append(mix((total[last + 1] - total[at]) * down[at]).view(np.int64))
                raw = np.frombuffer(b"\n".join(every[begin:stop]) + b"\n", dtype=np.uint8)
                text = words.text[at]
                base = np.cumsum([0, *(len(t) + 1 for t in every[begin:stop])])[text]
                letters = np.concatenate([[0], np.cumsum((raw & 0xC0) != 0x80)])
                breaks = np.concatenate([[0], np.cumsum(raw == 10)])
                first, end = words.start[at], words.end[last]
                yield pa.RecordBatch.from_arrays([pa.array(ids[begin:stop][text]), pa.array(bodies[begin:stop][text]), *(
                    pa.array(c.astype(np.int32)) for c in (breaks[first] - breaks[base], letters[first] - letters[base],
                                                           letters[end] - letters[base],
                                                           at - np.searchsorted(words.text, text))),
                    *map(pa.array, digests)], PASSAGE.names)

    return documents.withColumn("body", F.xxhash64("text")).mapInArrow(read, PASSAGE)


def _shared_pieces(documents: DataFrame) -> DataFrame:
    """Pieces of ``documents`` (``id``, ``text``) that stand in several of them, with the place of the first copy."""
    same = ["digest", "check"]
    found = stored(_passages(documents), "passages", release=True)
    shared = stored(found.groupBy(*same).agg(
        F.min(F.struct("doc_id", "start", "end", "body")).alias("first"), F.max("doc_id").alias("high")).where(
        "first.doc_id < high").select(*same, "first"), "shared-passages", release=True)
    return found.join(shared, same).drop("check").withColumn(
        "removed", F.struct("doc_id", "start") != F.struct("first.doc_id", "first.start"))


def agreeing(own: list[str], other: list[str]) -> int:
    """How many of the first words of ``own`` carry on a passage of ``other``.

    The last of them is equal, and of all of them at least four in five.
    """
    best = score = 0
    for k, (a, b) in enumerate(zip(own, other), 1):
        score += 1 if a == b else -MISMATCH
        if a == b and score >= 0:
            best = k
    return best


def _surrounded(pieces: DataFrame, documents: DataFrame) -> DataFrame:
    """The removed ``pieces`` and their first copies, each with the text before and after it."""
    copies = pieces.where("removed").select("doc_id", "body", F.struct(
        "paragraph", "start", "end", "word", "digest", F.col("first.doc_id").alias("owner"), F.lit(True).alias("copy")).alias("piece"))
    zero = F.lit(0)
    firsts = pieces.where("removed").select("first", "digest").distinct().select("first.doc_id", "first.body", F.struct(
        zero.alias("paragraph"), "first.start", "first.end", zero.alias("word"), "digest", F.col("first.doc_id").alias("owner"),
        F.lit(False).alias("copy")).alias("piece"))
    wanted = copies.unionByName(firsts).groupBy("doc_id", "body").agg(F.collect_set("piece").alias("pieces"))
    texts = documents.select(F.col("id").alias("doc_id"), F.xxhash64("text").alias("body"), "text")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for begin in range(0, whole.num_rows, 200):
                batch, out = whole.slice(begin, 200), []
                for doc, text, held in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "pieces"))):
                    for p in held:
                        start, end = p["start"], p["end"]
                        out.append((doc, p["paragraph"], start, end, p["word"], p["word"] + PASSAGE_WORDS, p["digest"],
                                    p["owner"], p["copy"], text[max(0, start - AROUND):start], text[end:end + AROUND]))
                yield batch_of(out, SURROUNDED)

    return texts.join(wanted, ["doc_id", "body"]).select("doc_id", "text", "pieces").mapInArrow(read, SURROUNDED)


def _drawn_out(pieces: DataFrame, documents: DataFrame) -> DataFrame:
    """Removed ``pieces`` with the words on both sides that agree with those around the first copy."""
    placed = stored(_surrounded(pieces, documents), "surrounded-passages", release=True)
    first = placed.where("not copy").dropDuplicates(["digest"]).select(
        "digest", F.col("before").alias("first_before"), F.col("after").alias("first_after"))

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                sides = []
                for side in ("before", "after"):
                    own, other = (list(WORD.finditer(row[c])) for c in (side, f"first_{side}"))
                    if side == "before":
                        own, other = own[::-1], other[::-1]
                    n = agreeing([m[0].lower() for m in own], [m[0].lower() for m in other])
                    sides.append((n, own[n - 1] if n else None))
                (left, head), (right, tail) = sides
                start = row["start"] - (len(row["before"]) - head.start() if head else 0)
                breaks = row["before"].count("\n", head.start()) if head else 0
                out.append((row["doc_id"], row["paragraph"] - breaks, start, row["end"] + (tail.end() if tail else 0),
                            row["word"] - left, row["last"] + right, row["digest"], row["owner"]))
            yield batch_of(out, PLACE)

    return placed.where("copy").drop("copy").join(first, "digest").mapInArrow(draw, PLACE)


def _passages_of(pieces: DataFrame, documents: DataFrame) -> DataFrame:
    """Whole passages from shared ``pieces``: drawn out, and joined where those with the same first document touch."""
    kept = pieces.where("not removed").select(
        "doc_id", "paragraph", "start", "end", "word", (F.col("word") + PASSAGE_WORDS).alias("last"), "digest",
        F.col("doc_id").alias("owner"))
    places = _drawn_out(pieces, documents).withColumn("removed", F.lit(True)).unionByName(
        kept.withColumn("removed", F.lit(False))).distinct()
    run = Window.partitionBy("doc_id", "owner", "removed").orderBy("word", "last", "start", "digest")
    before = F.max("last").over(run.rowsBetween(Window.unboundedPreceding, -1))
    joined = places.withColumn("new", F.coalesce(F.col("word") > before, F.lit(True)).cast("int")).withColumn(
        "run", F.sum("new").over(run.rowsBetween(Window.unboundedPreceding, 0)))
    return joined.groupBy("doc_id", "owner", "removed", "run").agg(
        F.min("paragraph").alias("paragraph"), F.min("start").alias("start"), F.max("end").alias("end"),
        (F.max("last") - F.min("word")).alias("words"), F.min("digest").alias("component_id")).drop("owner", "run")


def repeated_paragraphs(df: DataFrame, key: str = "doc_id", text: str = "text", min_words: int = MIN_WORDS,
                        percent: int = PERCENT) -> DataFrame:
    """Every paragraph that another document repeats, or nearly so.

    Columns: the key, ``paragraph`` (the line it begins in, from 0), ``start``
    and ``end`` in code points, ``words``, ``component_id`` (the same for all
    paragraphs of a group) and ``removed`` (false for the group's first
    paragraph by key and place). A passage inside a line is reported from its
    first to its last word that the group's first copy has too; of the first
    copy, the pieces that others share. Passages may overlap; those that say no
    more than their whole line are left out. Null and empty texts have
    no paragraphs; rows without a key take no part. Rows that share a key count
    as one document.
    """
    documents = df.where(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    same = ["items", "sum", "mixed"]
    identity = F.xxhash64("doc_id", "paragraph").alias("id")
    keyed = stored(_paragraphs(documents, min_words), "keyed-paragraphs")
    distinct = stored(keyed.groupBy(*same).agg(F.min(F.struct("doc_id", "paragraph", "keys")).alias("first"))
                      .select(*same, "first.*").select(*same, identity, "keys"), "distinct-paragraphs", release=True)
    # From here on only distinct paragraphs need their band keys, most of the table's size.
    found = stored(keyed.drop("keys"), "paragraphs")
    discard(keyed)
    lines = documents.select(F.col("id").alias("doc_id"), F.posexplode(F.split("text", "\n")).alias("paragraph", "text"))
    lines = lines.where(F.length("text") >= 2 * min_words - 1).select(identity, "text")
    groups = similar_groups(distinct, lines, shingle_sets, percent)
    named = distinct.drop("keys").join(groups, "id", "left").select(
        *same, F.coalesce("component", "id").alias("component_id"))
    placed = found.join(named, same)
    spread = placed.groupBy("component_id").agg(
        F.min("doc_id").alias("low"), F.max("doc_id").alias("high"),
        F.min(F.struct("doc_id", "paragraph")).alias("first")).where("low < high")
    whole = placed.join(spread, "component_id").select(
        "doc_id", "paragraph", "start", "end", "words", "component_id",
        (F.struct("doc_id", "paragraph") != F.col("first")).alias("removed"), F.lit(True).alias("whole"))
    line = F.max(F.when(F.col("whole"), F.struct("end", "removed"))).over(Window.partitionBy("doc_id", "paragraph"))
    pieces = _shared_pieces(documents).withColumn("whole", F.lit(False))
    both = whole.unionByName(pieces, allowMissingColumns=True).withColumn("line", line)
    told = ~F.col("whole") & (F.col("end") <= F.col("line.end")) & (F.col("line.removed") | ~F.col("removed"))
    both = stored(both.where(~F.coalesce(told, F.lit(False))).drop("line"), "repeated-places", release=True)
    result = ["paragraph", "start", "end", "words", "component_id", "removed"]
    passages = _passages_of(both.where("not whole"), documents)
    return both.where("whole").select("doc_id", *result).unionByName(passages.select("doc_id", *result)).withColumnRenamed(
        "doc_id", key)


def without(text: str, spans: list[tuple[int, int]]) -> str:
    """``text`` without ``spans``, which may overlap. A line that goes whole takes its line break along."""
    kept, at, whole = [], 0, False
    for start, end in sorted(spans):
        whole = start == 0 or text[start - 1] == "\n"
        kept.append(text[at:max(start, at)])
        at = max(at, end + (whole and text[end:end + 1] == "\n"))
    left = "".join([*kept, text[at:]])
    return left.removesuffix("\n") if whole and at == len(text) else left


def drop_repeated(df: DataFrame, repeated: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Take the removed paragraphs out of the texts; all rows and other columns stay.

    Keys must be unique among rows with paragraphs to remove.
    """
    @F.pandas_udf("string")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([t if s is None else without(t, [(x["start"], x["end"]) for x in s])
                          for t, s in zip(texts, spans)], dtype=object)

    spans = free_name(df, "removed_spans")
    gone = repeated.where("removed").groupBy(key).agg(F.collect_list(F.struct("start", "end")).alias(spans))
    return df.join(gone, key, "left").withColumn(text, cut(text, spans)).select(*df.columns)
