"""Score document quality by attention over passages.

A document is a bag of passages and only the bag has a label. Every passage is
encoded, a gated attention net weighs the passages, and the weighted sum is
scored (Ilse, Tomczak and Welling, 2018). One bad passage can so decide a long
document, and all passages of a text take part in its score.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.llm.common import read

#: Bytes of a passage.
PASSAGE = 512
#: Documents of each label that the model is fitted on, at most.
SAMPLE = 2500
#: Passages that are encoded or fitted at once, which bounds memory for very long texts.
BLOCK = 4096

#: Byte classes: each string is one; letters, digits and bytes above 127 follow, then the rest.
SIGNS = (" ", "\n\t\r", ".", ",;:", "!?", "'\"()", "-_", "#$%&*@", "|<>[]{}\\/=+~^`")
CLASSES = len(SIGNS) + 5


def _class_table() -> np.ndarray:
    table = np.full(256, CLASSES - 1)
    for i, signs in enumerate(SIGNS):
        table[list(signs.encode())] = i
    for i, (low, high) in enumerate(((97, 123), (65, 91), (48, 58), (128, 256))):
        table[low:high] = len(SIGNS) + i
    return table


TABLE = _class_table()
WIDTH = CLASSES * CLASSES + 3


def encode(text: bytes | None) -> np.ndarray:
    """One row per passage: root frequencies of byte class pairs, the share of
    distinct four-byte strings, the fill of the passage, and 1.

    An empty text is one empty passage.
    """
    raw = np.frombuffer(text or b"", np.uint8)
    rows = max(1, -(-len(raw) // PASSAGE))
    out = np.zeros((rows, WIDTH), np.float32)
    for first in range(0, rows, BLOCK):
        part = raw[first * PASSAGE:(first + BLOCK) * PASSAGE]
        n = max(1, -(-len(part) // PASSAGE))
        at, kind = np.arange(len(part)) // PASSAGE, TABLE[part]
        pairs = at[:-1] * CLASSES ** 2 + kind[:-1] * CLASSES + kind[1:]
        size = np.bincount(at, minlength=n).astype(float)
        share = np.bincount(pairs, minlength=n * CLASSES ** 2).reshape(n, -1)
        block = out[first:first + n]
        block[:, :-3] = np.sqrt(share / np.maximum(size, 1)[:, None])
        grams = np.zeros(n * PASSAGE, np.uint32)
        if len(part) > 3:
            grams[:len(part) - 3] = np.ndarray(len(part) - 3, "<u4", part.tobytes(), strides=(1,))
        grams = np.sort(grams.reshape(n, PASSAGE), axis=1)
        block[:, -3] = ((np.diff(grams, axis=1) != 0).sum(1) + 1) / np.maximum(size, 1)
        block[:, -2] = size / PASSAGE
        block[:, -1] = 1
    return out


@dataclass
class Model:
    """Weights: passage encoder, attention (content and gate), attention score, document score."""

    encoder: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    weigh: np.ndarray
    score: np.ndarray
    bias: np.ndarray

    def parts(self) -> list[np.ndarray]:
        return [self.encoder, self.content, self.gate, self.weigh, self.score, self.bias]

    def forward(self, x: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, dict]:
        """Scores of documents whose passages are x, from row starts[i] on; and what fit needs."""
        sizes = np.diff(np.append(starts, len(x)))
        h = np.tanh(x @ self.encoder)
        t, g = np.tanh(h @ self.content), 1 / (1 + np.exp(-(h @ self.gate)))
        a = (t * g) @ self.weigh
        a = np.exp(a - np.repeat(np.maximum.reduceat(a, starts), sizes))
        a /= np.repeat(np.add.reduceat(a, starts), sizes)
        z = np.add.reduceat(a[:, None] * h, starts)
        p = 1 / (1 + np.exp(-np.clip(z @ self.score + self.bias, -30, 30)))
        return p, {"sizes": sizes, "h": h, "t": t, "g": g, "a": a, "z": z}

    def gradients(self, x: np.ndarray, starts: np.ndarray, y: np.ndarray,
                  w: np.ndarray) -> list[np.ndarray]:
        """Of the log loss, summed with weights w."""
        p, s = self.forward(x, starts)
        d = (p - y) * w
        dz = np.repeat(d[:, None] * self.score, s["sizes"], axis=0)
        da = (dz * s["h"]).sum(1)
        da = s["a"] * (da - np.repeat(np.add.reduceat(s["a"] * da, starts), s["sizes"]))
        dtg = da[:, None] * self.weigh
        dt, dg = dtg * s["g"] * (1 - s["t"] ** 2), dtg * s["t"] * s["g"] * (1 - s["g"])
        dh = (s["a"][:, None] * dz + dt @ self.content.T + dg @ self.gate.T) * (1 - s["h"] ** 2)
        return [x.T @ dh, s["h"].T @ dt, s["h"].T @ dg, (s["t"] * s["g"]).T @ da,
                s["z"].T @ d, np.array(d.sum())]


def _gradients(model: Model, bags: list[np.ndarray], y: np.ndarray,
               w: np.ndarray) -> list[np.ndarray]:
    """Of the weighted mean log loss, summed over groups of documents of about BLOCK passages."""
    ends = np.cumsum([len(b) for b in bags])
    cuts = np.flatnonzero(np.diff(ends // BLOCK)) + 1
    found = []
    for part in np.split(np.arange(len(bags)), cuts):
        x = np.concatenate([bags[i] for i in part]).astype(float)
        starts = np.cumsum([0] + [len(bags[i]) for i in part[:-1]])
        found.append(model.gradients(x, starts, y[part], w[part] / w.sum()))
    return [sum(g) for g in zip(*found)]


def fit(bags: list[np.ndarray], labels: np.ndarray, weights: np.ndarray, hidden: int = 32,
        updates: int = 2400, batch: int = 64, rate: float = 0.004, seed: int = 7) -> Model:
    """Fit by about so many updates of Adam in a fixed order, so the same sample
    gives the same model."""
    rng = np.random.default_rng(seed)
    model = Model(rng.normal(0, 0.3, (WIDTH, hidden)), rng.normal(0, 0.3, (hidden, 16)),
                  rng.normal(0, 0.3, (hidden, 16)), rng.normal(0, 0.3, 16),
                  rng.normal(0, 0.3, hidden), np.array(0.0))
    mean = [np.zeros_like(p) for p in model.parts()]
    square = [np.zeros_like(p) for p in model.parts()]
    step, batches = 0, max(1, len(bags) // batch)
    epochs = math.ceil(updates / batches)
    for epoch in range(epochs):
        order = rng.permutation(len(bags))
        for chosen in np.array_split(order, batches):
            step += 1
            found = _gradients(model, [bags[i] for i in chosen], labels[chosen], weights[chosen])
            for p, g, m, v in zip(model.parts(), found, mean, square):
                g = g + 1e-5 * p
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                p -= rate * (1 - epoch / epochs) * (m / (1 - 0.9 ** step)) / (
                    np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)
    return model


def train(docs: DataFrame, labels: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "quality", sample: int = SAMPLE) -> Model | float:
    """Fit on at most `sample` documents of each label, drawn by a hash of the id.

    All passages of these take part, and the driver holds them encoded, in about
    1.6 times the size of their texts. Very long texts need a smaller sample.
    Documents weigh as much as their label is frequent in labels. Rows with a
    null label or id, or a label other than 0 and 1, are not used. If fewer than
    two labels occur, returns the constant score: the label, or 0.5 without any.
    """
    known = labels.where(F.col(label_col).isin(0, 1)).where(F.col(id_col).isNotNull())
    counts = {r["y"]: r["n"] for r in known.groupBy(F.col(label_col).alias("y"))
              .agg(F.count("*").alias("n")).collect()}
    known = known.select(F.col(id_col).alias("_id"), F.col(label_col).alias("_y"))
    by_label = [known.where(F.col("_y") == y).orderBy(F.xxhash64("_id"), "_id").limit(sample)
                for y in (0, 1)]
    drawn = by_label[0].unionByName(by_label[1])  # at most 2 * sample rows
    texts = docs.select(F.col(id_col).alias("_id"), F.col(text_col).cast("binary").alias("text"))

    def encoded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for first in range(0, len(batch), 32):  # few at a time, as texts may be long
                rows = batch[first:first + 32]
                yield pd.DataFrame({"id": rows["_id"], "y": rows["_y"],
                                    "bag": [encode(t).tobytes() for t in rows["text"]]})

    rows = (texts.join(F.broadcast(drawn), "_id").select("_id", "_y", "text")
            .mapInPandas(encoded, "id long, y int, bag binary").toPandas()
            .sort_values(["id", "y"], kind="stable"))
    y = rows["y"].to_numpy(float)
    if len(set(y)) < 2:
        return float(y[0]) if len(y) else 0.5
    bags = [np.frombuffer(b, np.float32).reshape(-1, WIDTH) for b in rows["bag"]]
    share = {k: n / max(1, (y == k).sum()) for k, n in counts.items()}
    return fit(bags, y, np.array([share[k] for k in y]))


def quality_score(text: Column, model: Model | float) -> Column:
    """The probability of label 1 for each text, whole; null counts as empty."""
    if isinstance(model, float):
        return F.lit(model)

    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([float(model.forward(encode(t), np.array([0]))[0][0]) for t in texts],
                            dtype=float)
    return scored(text.cast("binary"))


def in_fold(id_: Column, folds: int = 5) -> Column:
    """Whether an id falls into the fold that is never learned from."""
    return F.crc32(id_.cast("string").cast("binary")) % folds == 0


def train_unheld(docs: DataFrame, labels: DataFrame) -> Model | float:
    """The quality model of a corpus, fitted outside the held-out fold."""
    return train(docs.select("doc_id", "text"), labels.where(~in_fold(F.col("doc_id"))))


#: Documents are accepted from this probability up.
ACCEPT = 0.3


def run_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document by a model fitted on the labels of four
    folds in five; held_out marks the documents of the fifth."""
    docs = read(spark, root, "documents").select("doc_id", "text")
    score = quality_score(F.col("text"), train_unheld(docs, read(spark, root, "labels")))
    return (docs.select("doc_id", in_fold(F.col("doc_id")).alias("held_out"), score.alias("score"))
            .withColumn("predicted", (F.col("score") >= ACCEPT).cast("int")))
