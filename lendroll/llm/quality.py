"""Document quality by attention-based multiple-instance learning.

A document is a bag of passages with one label for the whole.  Every passage
is encoded from its byte distribution and its word statistics; a gated
attention learned from the document labels weighs the encodings, and the
weighted sum is scored.  One passage of junk in a good document can thus
decide the score without ever being labelled itself.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendroll.llm.common import map_batches, read_table, release_memory, remainder, text_bytes

PASSAGE_BYTES = 1200
SAMPLE = 4000
TEXTS_AT_ONCE = 512
THRESHOLD = 0.3
HELD_OUT_FOLDS = 5
#: ASCII bytes one by one, and all others together.
BYTE_CLASSES = 129
FEATURES = BYTE_CLASSES + 5


def passages(text: bytes) -> list[bytes]:
    """The lines of a text, long ones cut every ``PASSAGE_BYTES``; an empty text is one empty passage."""
    return [
        line[at : at + PASSAGE_BYTES] for line in text.split(b"\n") for at in range(0, len(line), PASSAGE_BYTES)
    ] or [b""]


def describe(passage: bytes) -> list[float]:
    """Word statistics: log length, words per byte, share of different words, of repeated neighbours, of one-letter words."""
    found = passage.split()
    n = max(1, len(found))
    return [
        np.log1p(len(passage)) / 8, len(found) / max(1, len(passage)), len(set(found)) / n,
        sum(map(bytes.__eq__, found, found[1:])) / n, sum(len(w) == 1 for w in found) / n,
    ]


def encode(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Feature rows of all passages and the number of passages of each text."""
    bags = [passages(t) for t in texts]
    flat = [p for bag in bags for p in bag]
    out = np.zeros((len(flat), FEATURES), np.float32)
    for i, p in enumerate(flat):
        if p:
            counts = np.bincount(np.frombuffer(p, np.uint8), minlength=256)
            out[i, :128] = counts[:128]
            out[i, 128] = counts[128:].sum()
            out[i, :BYTE_CLASSES] = np.sqrt(out[i, :BYTE_CLASSES] / len(p))
            out[i, BYTE_CLASSES:] = describe(p)
    return out, np.array([len(bag) for bag in bags])


@dataclass
class AttentionModel:
    """Encoder, gated attention and scorer; ``weights`` maps their names to arrays."""

    weights: dict[str, np.ndarray]

    @classmethod
    def start(cls, hidden: int = 24, attention: int = 12, seed: int = 7) -> AttentionModel:
        rng = np.random.default_rng(seed)
        shape = {"E": (FEATURES, hidden), "V": (hidden, attention), "U": (hidden, attention), "w": (attention,), "s": (hidden,)}
        made = {k: rng.normal(0, 1 / np.sqrt(v[0]), v) for k, v in shape.items()}
        return cls(made | {"e": np.zeros(hidden), "b": np.zeros(1)})

    def forward(self, rows: np.ndarray, sizes: np.ndarray) -> dict[str, np.ndarray]:
        """Every intermediate value, with ``p`` the score of each bag."""
        p, starts = self.weights, np.cumsum(sizes) - sizes
        bag = np.repeat(np.arange(len(sizes)), sizes)
        h = np.tanh(rows @ p["E"] + p["e"])
        v, u = np.tanh(h @ p["V"]), 1 / (1 + np.exp(-(h @ p["U"])))
        a = (v * u) @ p["w"]
        a = np.exp(a - np.maximum.reduceat(a, starts)[bag])
        a /= np.add.reduceat(a, starts)[bag]
        z = np.add.reduceat(a[:, None] * h, starts)
        return {"h": h, "v": v, "u": u, "a": a, "z": z, "bag": bag, "p": 1 / (1 + np.exp(-(z @ p["s"] + p["b"])))}

    def score(self, rows: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        return self.forward(rows, sizes)["p"]

    def gradient(self, rows: np.ndarray, sizes: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradient of the mean logistic loss."""
        p, f = self.weights, self.forward(rows, sizes)
        miss = (f["p"] - labels) / len(labels)
        pull = (f["h"] @ p["s"]) * miss[f["bag"]]
        da = f["a"] * (pull - np.add.reduceat(f["a"] * pull, np.cumsum(sizes) - sizes)[f["bag"]])
        dv = da[:, None] * f["u"] * p["w"] * (1 - f["v"] ** 2)
        du = da[:, None] * f["v"] * p["w"] * f["u"] * (1 - f["u"])
        dh = (f["a"] * miss[f["bag"]])[:, None] * p["s"] + dv @ p["V"].T + du @ p["U"].T
        dh *= 1 - f["h"] ** 2
        return {
            "s": f["z"].T @ miss, "b": miss.sum(keepdims=True), "w": (f["v"] * f["u"]).T @ da,
            "V": f["h"].T @ dv, "U": f["h"].T @ du, "E": rows.T @ dh, "e": dh.sum(axis=0),
        }

    def fit(self, rows: np.ndarray, sizes: np.ndarray, labels: np.ndarray, epochs: int = 30, batch: int = 128, rate: float = 0.01, decay: float = 1e-4) -> AttentionModel:
        """Adam over batches of whole bags, in an order fixed by a seed."""
        rng, starts = np.random.default_rng(11), np.cumsum(sizes) - sizes
        first = {k: np.zeros_like(v) for k, v in self.weights.items()}
        second, step = {k: np.zeros_like(v) for k, v in self.weights.items()}, 0
        for _ in range(epochs):
            order = rng.permutation(len(sizes))
            for at in range(0, len(order), batch):
                chosen, step = order[at : at + batch], step + 1
                index = np.concatenate([np.arange(starts[i], starts[i] + sizes[i]) for i in chosen])
                for k, g in self.gradient(rows[index], sizes[chosen], labels[chosen]).items():
                    g = g + decay * self.weights[k]
                    first[k] = 0.9 * first[k] + 0.1 * g
                    second[k] = 0.999 * second[k] + 0.001 * g * g
                    self.weights[k] -= rate * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)
        return self


def train_quality(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE, key: str = "doc_id", text: str = "text", label: str = "quality") -> AttentionModel:
    """Model fitted on at most ``sample`` labelled documents, as many of each label as there are, up to half.

    The sample is drawn by a hash of the key and its size does not depend on
    the table.  Rows with a NULL label are left out.  With no labelled
    document, or only one label, the untrained parts keep every document.
    """
    known = labels.where(F.col(label).isin(0, 1)).select(F.col(key).alias("_key"), F.col(label).cast("int").alias("_label"))
    draw = F.xxhash64("_key", F.lit("quality sample"))
    picked = [known.where(F.col("_label") == v).orderBy(draw, "_key").limit(sample // 2) for v in (0, 1)]
    chosen = F.broadcast(picked[0].union(picked[1]).distinct())

    def run(batch: pa.RecordBatch) -> Iterator[dict[str, object]]:
        rows, sizes = encode(batch.column(1).to_pylist())
        ends = np.cumsum(sizes)
        yield {"label": batch.column(0), "rows": [rows[a:b].tobytes() for a, b in zip(ends - sizes, ends, strict=True)]}

    bags = docs.join(chosen, docs[key] == F.col("_key")).select("_label", text_bytes(docs[text]).alias("_text"), F.col("_key"))
    found = map_batches(bags.select("_label", "_text"), run, "label int, rows binary").collect()
    found.sort(key=lambda r: (r.label, bytes(r.rows)))
    labels_found = np.array([r.label for r in found], float)
    if len(set(labels_found)) < 2:
        model = AttentionModel.start()
        model.weights["s"][:], model.weights["b"][:] = 0, 1
        return model
    data = [np.frombuffer(r.rows, np.float32).reshape(-1, FEATURES) for r in found]
    return AttentionModel.start().fit(np.concatenate(data).astype(float), np.array([len(x) for x in data]), labels_found)


def quality_score(model: AttentionModel, text: str | Column = "text") -> Column:
    """How likely each whole text is a good one, from 0 to 1; NULL text is empty and scored as an empty passage."""
    light = AttentionModel({k: v.astype(np.float32) for k, v in model.weights.items()})

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        parts = (texts.slice(at, TEXTS_AT_ONCE).to_pylist() for at in range(0, len(texts), TEXTS_AT_ONCE))
        scores = pa.array([float(x) for part in parts for x in light.score(*encode(part))], pa.float64())
        release_memory()
        return scores

    return score(text_bytes(text))


def train_on_folds(docs: DataFrame, labels: DataFrame) -> AttentionModel:
    """Model learned from the labels outside the held-out fold."""
    return train_quality(docs, labels.where(remainder("doc_id", HELD_OUT_FOLDS) != 0))


def score_corpus_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score and decision for every document."""
    docs = read_table(spark, root, "documents")
    model = train_on_folds(docs, read_table(spark, root, "labels"))
    return docs.select("doc_id", quality_score(model).alias("score")).select(
        "doc_id", (remainder("doc_id", HELD_OUT_FOLDS) == 0).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )
