"""Toxic spans and document scores from a linear-chain conditional random field.

Tokens are white-space separated words. Labelled tokens come from labelled
documents: a word, or its first letters, that toxic documents hold far more
often than chance allows marks its tokens as toxic. The field has two states;
its weights for words, beginnings and transitions are learnt by gradient from
windows of labelled tokens. Forward-backward marginals give each token's
probability; their sum, calibrated on the training documents, is the score.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from viewlytics.llm import labels as _labels
from viewlytics.llm.words import encode, shingle_sets

#: Labelled texts drawn for training: clean ones, toxic ones.
SAMPLE = {0: 3000, 1: 1500}
PREFIXES = (4, 5)
WINDOW = 24
WINDOWS_PER_TEXT = 4
TOXIC_SCORE = 0.5
#: Distinct words whose weight a worker keeps in memory.
CACHED_WORDS = 500_000
EDGES = re.compile(r"^[\W_]+|[\W_]+$")


def features(token: str) -> tuple[str, ...]:
    """The word in lower case without outer punctuation, and its first letters."""
    word = EDGES.sub("", token.lower())
    return (word, *(f"{word[:n]}*" for n in PREFIXES if len(word) > n)) if word else ()


class ToxicityModel(NamedTuple):
    """Weights of features, background weight, transition weights, and the score's calibration."""

    weights: dict[str, float]
    bias: float
    transitions: tuple[float, float, float, float]
    scale: tuple[float, float]

    def weight(self, token: str) -> float:
        """What a token's features add to its toxic state; 0 for a token that tells nothing."""
        return sum(self.weights.get(f, 0.0) for f in features(token))

    def marginals(self, evidence: list[tuple[int, float]], n: int) -> list[float]:
        """Exact probability of the toxic state at each position of ``evidence``, in a text of ``n`` tokens.

        All other tokens have the same factors, so a run of them is a power
        of one 2 x 2 matrix, taken by its eigenvalues.
        """
        a, b, c, d = (math.exp(x) for x in self.transitions)
        u = math.exp(self.bias)
        b, d = b * u, d * u
        root = math.sqrt((a - d) ** 2 + 4 * b * c)
        big, ratio = (a + d + root) / 2, (a + d - root) / (a + d + root)
        p = ((a - big * ratio) / root, b / root, c / root, (d - big * ratio) / root)

        def power(k: int) -> tuple[float, float, float, float]:
            r = ratio ** k
            return p[0] + r * (1 - p[0]), p[1] * (1 - r), p[2] * (1 - r), p[3] + r * (1 - p[3])

        forward, at, state = [], 0, (1.0, 0.0)
        for position, weight in evidence:
            m, boost = power(position + 1 - at), math.exp(weight)
            x, y = state[0] * m[0] + state[1] * m[2], (state[0] * m[1] + state[1] * m[3]) * boost
            state, at = (x / (x + y), y / (x + y)), position + 1
            forward.append(state)
        out, at, state = [], n, (1.0, 1.0)
        for (position, weight), (x, y) in zip(reversed(evidence), reversed(forward)):
            m = power(at - position - 1)
            s, t = m[0] * state[0] + m[1] * state[1], m[2] * state[0] + m[3] * state[1]
            out.append(y * t / (x * s + y * t))
            boost, at = math.exp(weight), position
            # Entering this token from the one before it.
            state = a * s + b * boost * t, c * s + d * boost * t
            total = state[0] + state[1]
            state = state[0] / total, state[1] / total
        return out[::-1]

    def score(self, expected: float) -> float:
        """Document score from the expected number of toxic tokens."""
        x = self.scale[0] + self.scale[1] * math.log(expected + 0.01)
        return 1 / (1 + math.exp(-max(-50.0, min(50.0, x))))


def marked_features(texts: list[str], labels: list[int]) -> set[str]:
    """Features that toxic texts hold more often than chance allows.

    Near copies count once, by their smallest shingle. A beginning counts only
    if it tells more than the most frequent word that starts with it.
    """
    seen, best, copies = {0: Counter(), 1: Counter()}, {}, set()
    for text, label, shingles in zip(texts, labels, shingle_sets(encode(texts))):
        if len(shingles) and (label, shingles[0]) not in copies:
            copies.add((label, shingles[0]))
            seen[label].update({f for token in set(text.lower().split()) for f in features(token)})
            seen[label][""] += 1
    toxic, total = seen[1].pop("", 0), seen[0][""]
    if not toxic or not total:
        return set()
    share, limit = toxic / (toxic + total), math.log(len(seen[1]) + 1) + 4
    for feature, a in seen[1].items():
        if not feature.endswith("*"):
            for n in PREFIXES:
                best[f"{feature[:n]}*"] = max(a, best.get(f"{feature[:n]}*", 0))
    marked = set()
    for feature, a in seen[1].items():
        rate = a / (a + seen[0][feature])
        gain = a * math.log(rate / share) + (a / rate - a) * math.log(max(1 - rate, 1e-9) / (1 - share))
        if rate > max(share, 0.9) and gain > limit and (feature[-1] != "*" or a > 1.3 * best.get(feature, 0)):
            marked.add(feature)
    return marked


def train(texts: list[str], labels: list[int], steps: int = 80, rate: float = 0.3) -> ToxicityModel:
    """Fit the field to windows of labelled tokens, then the score's calibration to the labelled texts."""
    marked = marked_features(texts, labels)
    index = {f: i for i, f in enumerate(sorted(marked))}
    windows, known = [], {}
    for text in texts:
        tokens = text.split()
        ids = []
        for k, token in enumerate(tokens):
            if token not in known:
                known[token] = [index[f] for f in features(token) if f in index]
            if known[token]:
                ids.append(k)
        centres = ids[:WINDOWS_PER_TEXT] or ([len(tokens) // 2] if tokens else [])
        for k in centres:
            begin = max(0, min(k - WINDOW // 2, len(tokens) - WINDOW))
            part = [known[t] for t in tokens[begin:begin + WINDOW]]
            if len(part) == WINDOW:
                windows.append(part)
    # Parameters: a weight for each feature, the background weight and four transitions.
    theta = np.zeros(len(index) + 5)
    theta[-5] = -4.0
    if index and windows:
        cells = np.array([(i, t, f) for i, w in enumerate(windows) for t, fs in enumerate(w) for f in fs]).reshape(-1, 3)
        gold = np.zeros((len(windows), WINDOW))
        gold[cells[:, 0], cells[:, 1]] = 1
        moment, second = np.zeros_like(theta), np.zeros_like(theta)
        for step in range(1, steps + 1):
            grad = _gradient(theta, gold, cells) / len(windows) - 1e-5 * theta
            moment, second = 0.9 * moment + 0.1 * grad, 0.99 * second + 0.01 * grad ** 2
            theta += rate * (moment / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-8)
    model = ToxicityModel({f: float(theta[i]) for f, i in index.items()}, float(theta[-5]),
                          tuple(map(float, theta[-4:])), (0.0, 1.0))
    expected = np.array([math.log(_read(model, t, {})[1] + 0.01) for t in texts])
    return model._replace(scale=_calibrate(expected, np.array(labels, dtype=float)))


def _gradient(theta: np.ndarray, gold: np.ndarray, cells: np.ndarray) -> np.ndarray:
    """Gradient of the log-likelihood: what the labels hold less what the field expects."""
    n, length = gold.shape
    emit = np.full((n, length), theta[-5])
    np.add.at(emit, (cells[:, 0], cells[:, 1]), theta[cells[:, 2]])
    move = np.exp(theta[-4:]).reshape(2, 2)
    factor = np.stack([np.ones_like(emit), np.exp(np.clip(emit, -30, 30))], axis=2)
    ahead, back = np.zeros((length, n, 2)), np.ones((length, n, 2))
    ahead[0] = factor[:, 0] * move[0]
    for t in range(length):
        if t:
            ahead[t] = (ahead[t - 1] @ move) * factor[:, t]
        ahead[t] /= ahead[t].sum(axis=1, keepdims=True)
    for t in range(length - 2, -1, -1):
        back[t] = (back[t + 1] * factor[:, t + 1]) @ move.T
        back[t] /= back[t].sum(axis=1, keepdims=True)
    both = ahead * back
    marginal = (both[..., 1] / both.sum(axis=2)).T
    pairs = ahead[:-1, :, :, None] * move * (factor.transpose(1, 0, 2)[1:] * back[1:])[:, :, None, :]
    pairs /= pairs.sum(axis=(2, 3), keepdims=True)
    out = np.zeros_like(theta)
    gap = gold - marginal
    out[:-5] = np.bincount(cells[:, 2], gap[cells[:, 0], cells[:, 1]], minlength=len(theta) - 5)
    out[-5] = gap.sum()
    state = gold.astype(int)
    held = np.bincount((2 * state[:, :-1] + state[:, 1:]).ravel(), minlength=4)
    out[-4:] = held - pairs.sum(axis=(0, 1)).ravel()
    out[-4] += (1 - gold[:, 0]).sum() - (1 - marginal[:, 0]).sum()
    out[-3] += gap[:, 0].sum()
    return out


def _calibrate(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Logistic fit of ``y`` to ``x`` by Newton steps with a small ridge."""
    w = np.zeros(2)
    terms = np.stack([np.ones_like(x), x], axis=1)
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(terms @ w, -30, 30)))
        hessian = (terms * (p * (1 - p))[:, None]).T @ terms + 0.1 * np.eye(2)
        w += np.linalg.solve(hessian, terms.T @ (y - p) - 0.1 * w)
    return float(w[0]), float(w[1])


def _read(model: ToxicityModel, text: str, known: dict[str, float]) -> tuple[list[tuple[int, float]], float]:
    """Positions of telling tokens with their probability, and the sum of these."""
    tokens = text.split()
    for token in set(tokens).difference(known):
        known[token] = model.weight(token)
    evidence = [(i, w) for i, w in enumerate([known[t] for t in tokens]) if w]
    if len(known) > CACHED_WORDS:
        known.clear()
    if not evidence:
        return [], 0.0
    found = model.marginals(evidence, len(tokens))
    return [(i, p) for (i, _), p in zip(evidence, found)], sum(found)


def fit(documents: DataFrame, labels: DataFrame, sample: dict[int, int] = SAMPLE) -> ToxicityModel:
    """Learn from at most ``sample[c]`` labelled texts of each class."""
    rows = sorted(_labels.draw(documents, labels, "toxic", sample).collect(), key=lambda r: (r["label"], r["text"]))
    return train([r["text"] for r in rows], [r["label"] for r in rows])


def score_toxicity(df: DataFrame, model: ToxicityModel, text: str = "text", name: str = "toxicity") -> DataFrame:
    """Add column ``name``: the document's ``score`` and its toxic ``spans`` (start, end, in code points).

    A null text is scored as an empty one and has no spans. Rows and other
    columns stay as they are.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)
    span = T.ArrayType(T.StructType([T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())]))
    result = T.StructType([T.StructField("score", T.DoubleType()), T.StructField("spans", span)])

    @F.arrow_udf(result)
    def read(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        field, known = shared.value, {}
        kind = pa.struct([("score", pa.float64()), ("spans", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))])
        for batch in batches:
            out = []
            for body in batch.to_pylist():
                tokens, expected = _read(field, body, known)
                toxic = {i for i, p in tokens if p >= 0.5}
                spans = [{"start": m.start(), "end": m.end()} for i, m in enumerate(re.finditer(r"\S+", body))
                         if i in toxic] if toxic else []
                out.append({"score": field.score(expected), "spans": spans})
            yield pa.array(out, kind)

    return df.withColumn(name, read(F.coalesce(F.col(text), F.lit(""))))


def toxicity_scores(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every document with a field fitted to the labelled training rows; the spans follow as a column."""
    scored = score_toxicity(documents.select("doc_id", "text"), fit(documents, labels))
    score = F.col("toxicity.score")
    return scored.select("doc_id", _labels.held_out(F.col("doc_id")).alias("held_out"), score.alias("score"),
                         (score >= TOXIC_SCORE).cast("int").alias("predicted"), F.col("toxicity.spans").alias("spans"))
