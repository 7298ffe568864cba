"""Secret scanning with DataFrame functions only.

Three known forms (assignments to a password-like name, access keys, long hex
runs) are found by pattern. Other secrets are found by how random they look:
a window slides over each candidate string, the counts of its characters are
updated one character at a time, and the Shannon entropy of the best window is
held against a limit for the candidate's character class. Strings on the allow
list are left alone.

A null or empty text has no spans. Texts are read whole. Spans count code
points; the end is exclusive.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewlytics.llm.tables import free_name

ASSIGN = (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
          r"""([A-Za-z0-9+/_.=-]+)""")
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
ASSIGN_MIN = 6
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
WINDOW = 20
#: Least entropy in bits of a window of 20 characters, by character class of the candidate.
ENTROPY_LIMITS = {"hex": 3.0, "alnum": 3.7, "base64": 3.7}
#: A part of a path that reads as a word: words run together, capitals or one letter, with a short number; or a number.
WORD = r"(?:(?:[A-Z]?[a-z]{2,}+)++[0-9]{0,4}|[A-Z]{2,}+[0-9]{0,4}|[A-Za-z][0-9]{0,4}|[0-9]{1,8})"
#: Strings that look random but are no secrets: UUIDs, paths and names made of words, one letter case without digits, digits alone.
#: Slashes alone make no path, as random base64 has them too.
ALLOWED = (
    r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$",
    rf"^(?=[^/]*/|[^0-9]*$)[/_=+-]*+(?:{WORD}(?:[/_=+-]++|$))++$",
    r"^https?",
    r"^(?:[^0-9A-Z]*|[^0-9a-z]*)$",
    r"^[0-9_=+/-]+$",
    r"(?i)example|placeholder|changeme",
)
KINDS = ("assign", "access", "hex", "entropy")
SPAN = "struct<start:int,rank:int,end:int,value:int>"


def _spans(text: Column, pattern: str, rank: int, value_group: int = 0, least: int = 0) -> Column:
    """Spans of all leftmost, non-overlapping matches of ``pattern``.

    The pieces between matches and the matches themselves give the positions.
    ``value`` is where the secret itself starts; it ends with the match.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(value_group))
    sizes = F.zip_with(
        F.zip_with(F.split(text, pattern, -1), found, lambda gap, m: F.struct(
            F.length(gap).alias("gap"), F.length(m).alias("size"))),
        values, lambda s, v: F.struct(s["gap"].alias("gap"), s["size"].alias("size"), F.length(v).alias("value")))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPAN}>").alias("spans"))

    def step(state: Column, s: Column) -> Column:
        begin = state["at"] + s["gap"]
        end = begin + F.coalesce(s["size"], F.lit(0))
        span = F.struct(begin.alias("start"), F.lit(rank).alias("rank"), end.alias("end"),
                        (end - s["value"]).alias("value"))
        keep = s["size"].isNotNull() & (s["value"] >= least)
        return F.struct(end.alias("at"), F.when(keep, F.concat(state["spans"], F.array(span)))
                        .otherwise(state["spans"]).alias("spans"))

    return F.when(text.rlike(pattern), F.aggregate(sizes, start, step, lambda s: s["spans"])).otherwise(
        F.array().cast(f"array<{SPAN}>"))


def window_entropy(text: Column, window: int = WINDOW) -> Column:
    """Largest Shannon entropy, in bits, of any ``window`` consecutive characters of ``text``.

    With counts ``c`` the entropy is ``log2(w) - sum(c * log2(c)) / w``; moving
    the window by one changes two counts and the sum by their difference.
    """
    def term(count: Column) -> Column:
        return F.when(count > 0, count * F.log2(count)).otherwise(F.lit(0.0))

    chars = F.split(text, "")
    zero = F.struct(F.map_from_arrays(F.array_distinct(chars), F.transform(F.array_distinct(chars), lambda _: F.lit(0)))
                    .alias("counts"), F.lit(0.0).alias("sum"), F.lit(0.0).alias("best"), F.lit(0).alias("at"))

    def count(state: Column, char: Column, by: int) -> tuple[Column, Column]:
        old = F.element_at(state["counts"], char)
        counts = F.transform_values(state["counts"], lambda k, v: F.when(k == char, v + by).otherwise(v))
        return counts, state["sum"] - term(old) + term(old + by)

    def enter(state: Column, char: Column) -> Column:
        counts, total = count(state, char, 1)
        return F.struct(counts.alias("counts"), total.alias("sum"), state["best"].alias("best"),
                        (state["at"] + 1).alias("at"))

    def leave(state: Column) -> Column:
        gone = F.element_at(chars, F.greatest(state["at"] - window, F.lit(1)))
        counts, total = count(state, gone, -1)
        full = state["at"] > window
        total = F.when(full, total).otherwise(state["sum"])
        entropy = F.when(state["at"] >= window, math.log2(window) - total / window).otherwise(F.lit(0.0))
        return F.struct(F.when(full, counts).otherwise(state["counts"]).alias("counts"), total.alias("sum"),
                        F.greatest(state["best"], entropy).alias("best"), state["at"].alias("at"))

    # Each step is bound by a one-element array, so that it is computed once.
    return F.aggregate(chars, zero, lambda s, c: F.element_at(F.transform(F.array(enter(s, c)), leave), 1),
                       lambda s: s["best"])


def looks_random(candidate: Column, limits: dict[str, float] | None = None,
                 allowed: tuple[str, ...] = ALLOWED) -> Column:
    """Whether a candidate string's best window reaches its class's entropy limit and no allow rule names it."""
    limits = {**ENTROPY_LIMITS, **(limits or {})}
    limit = (F.when(candidate.rlike("^([0-9a-f]+|[0-9A-F]+)$"), limits["hex"])
             .when(candidate.rlike("^[A-Za-z0-9]+$"), limits["alnum"]).otherwise(limits["base64"]))
    benign = F.lit(False)
    for rule in allowed:
        benign = benign | candidate.rlike(rule)
    return F.when(benign, F.lit(False)).otherwise(window_entropy(candidate) >= limit)


def find_secrets(df: DataFrame, text: str = "text", name: str = "secrets",
                 limits: dict[str, float] | None = None, allowed: tuple[str, ...] = ALLOWED) -> DataFrame:
    """Add column ``name``: spans ``(start, rank, end, value)`` ordered by start, then kind.

    ``rank`` is the position in :data:`KINDS`; ``value`` is where the secret
    itself starts. Entropy spans inside a pattern's span, or touching an assigned
    secret, are left out; one that goes beyond a pattern's span stays whole.
    An existing column ``name`` is replaced; other columns stay as they are.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    base = F.concat(_spans(body, ASSIGN, 0, 2, ASSIGN_MIN), _spans(body, ACCESS, 1), _spans(body, HEX, 2))
    found, tried = free_name(df, "_found"), free_name(df, "_tried")
    df = df.withColumn(found, base).withColumn(tried, _spans(body, CANDIDATE, 3))
    extra = F.filter(F.col(tried), lambda s: ~F.exists(
        F.col(found), lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"]) & (
            (b["rank"] == 0) | (b["start"] <= s["start"]) & (s["end"] <= b["end"])))
        & looks_random(F.substring(body, s["start"] + 1, s["end"] - s["start"]), limits, allowed))
    return df.withColumn(name, F.array_sort(F.concat(F.col(found), extra))).drop(found, tried)


def redact(df: DataFrame, text: str = "text", mark: str = "[secret]") -> DataFrame:
    """Replace every secret in ``text`` with ``mark``; rows, columns and clean texts stay as they are."""
    body, spans = F.col(text), free_name(df, "secrets")
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(state: Column, s: Column) -> Column:
        gap = F.substring(body, state["at"] + 1, s["value"] - state["at"])
        out = F.when(s["value"] < state["at"], state["out"]).otherwise(F.concat(state["out"], gap, F.lit(mark)))
        return F.struct(F.greatest(state["at"], s["end"]).alias("at"), out.alias("out"))

    clean = F.aggregate(F.col(spans), start, step, lambda s: F.concat(
        s["out"], F.substring(body, s["at"] + 1, F.length(body))))
    return find_secrets(df, text, spans).withColumn(text, F.when(F.size(spans) > 0, clean).otherwise(body)).drop(spans)


def span_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.element_at(kinds, s["rank"] + 1), s["start"].cast("string"), s["end"].cast("string"))), ",")


def secret_report(documents: DataFrame) -> DataFrame:
    """Per document: counts of the pattern kinds, a digest of their spans, and all spans as text."""
    found = find_secrets(documents.select("doc_id", "text"))
    base = F.filter("secrets", lambda s: s["rank"] < 3)

    def count(rank: int) -> Column:
        return F.size(F.filter("secrets", lambda s: s["rank"] == rank)).cast("long")

    return found.select("doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
                        F.sha2(span_text(base), 256).alias("base_sha256"), span_text(F.col("secrets")).alias("spans"))
