"""Text scoring with a log-bilinear model trained by noise-contrastive estimation.

Every word that occurs ``LEAST`` times has a vector as context and one as
target, so the vocabulary grows with the corpus.  Rarer words share units by
their last letters, so unseen words have one too; within such a unit, words
follow their smoothed counts.  The network predicts the next unit from the
two before it.

To be normalised over a large vocabulary, units lie in groups: the network
gives the probability of the group and that of the unit within it, so a
text's score is a true log-probability.

Every task trains on all of its text.  After each round, on another part
of the texts, the models of all tasks are averaged by how often they saw
each unit.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from copy import deepcopy
from dataclasses import dataclass
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendroll.llm.common import map_batches, read_table, remainder, text_bytes, words, written
from lendroll.session import ship_package

LEAST = 50
ENDINGS = 128
WIDTH = 32
NOISE = 80
ROUNDS = 2
MERGED = 4
BATCH = 768
RATE = 0.06
GROUPS = 128
TOKENS_AT_ONCE = 1 << 16
#: Scores held at once, and numbers of a model that travel in one row.
CELLS = 1 << 18
PIECE = 1 << 16
HEAD_WORDS = 100_000
COUNTER_WORDS = 500_000
TEXTS_AT_ONCE = 256
FOLDS, HELD_OUT = 7, 2


def ending(word: bytes) -> int:
    return zlib.crc32(word[-2:]) % ENDINGS


def ending_column(word: str) -> Column:
    """:func:`ending` as an expression."""
    return (F.crc32(F.expr(f"substring({word}, -2, 2)")) % ENDINGS).cast("int")


def count_words(texts: DataFrame) -> DataFrame:
    """``(word, n)`` over the column ``text`` of bytes, counted in each task before the shuffle."""
    ship_package(texts.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()
        for batch in chain(batches, [None]):
            for text in batch.column(0) if batch else ():
                counts.update(words(text.as_py()))
                if len(counts) > COUNTER_WORDS:
                    yield pa.RecordBatch.from_pydict({"word": list(counts), "n": list(counts.values())})
                    counts.clear()
        yield pa.RecordBatch.from_arrays([pa.array(counts, pa.binary()), pa.array(counts.values(), pa.int64())], ["word", "n"])

    return texts.select("text").mapInArrow(run, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def sigmoid(x: np.ndarray) -> np.ndarray:
    """The logistic function, in place."""
    np.negative(x, out=x)
    with np.errstate(over="ignore"):  # infinity gives the right zero
        np.exp(x, out=x)
    x += 1
    return np.reciprocal(x, out=x)


def log_sums(scores: np.ndarray) -> np.ndarray:
    """Logarithm of the summed exponentials of each row; may overwrite the scores."""
    ones = np.ones(scores.shape[1], np.float32)
    with np.errstate(over="ignore"):
        sums = np.exp(scores) @ ones
    if sums.min() > 1e-30 and sums.max() < 1e38:
        return np.log(sums)
    top = scores.max(axis=1)
    scores -= top[:, None]
    return top + np.log(np.exp(scores, out=scores) @ ones)


def run_sums(rows: np.ndarray, order: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sums of runs of ``rows`` taken in ``order``; a run starts at each place in ``first``.

    Most runs are single rows, which are only copied.  Numbers of the others
    are added in pairs, as complex ones, which halves numpy's steps.
    """
    sizes, width = np.diff(first, append=len(order)), rows.shape[1]
    out, several = rows.take(order[first], axis=0), np.flatnonzero(sizes > 1)
    if len(several):
        joined = order[np.repeat(sizes > 1, sizes)]
        part = np.zeros((len(joined), width + width % 2), np.float32)
        part[:, :width] = rows.take(joined, axis=0)
        sizes = sizes[several]
        out[several] = np.add.reduceat(part.view(np.complex64), np.cumsum(sizes) - sizes).view(np.float32)[:, :width]
    return out


class LogBilinear:
    """Context vectors, a matrix for each of the two context positions, and target vectors of units and of groups.

    The last column of the targets is their bias.  Group ``g`` holds the units
    from ``starts[g]`` to ``starts[g + 1]``; frequent units lie in small groups.
    """

    def __init__(self, unigram: np.ndarray, seed: int = 3):
        rng, n = np.random.default_rng(seed), len(unigram)
        mass = np.cumsum(np.sqrt(unigram))
        self.group = np.unique((mass / mass[-1] * (GROUPS - 1)).astype(np.int64), return_inverse=True)[1]
        self.starts = np.append(np.flatnonzero(np.diff(self.group, prepend=-1)), n)
        self.unigram, self.shares = unigram, np.add.reduceat(unigram, self.starts[:-1]).astype(np.float32)
        biased = lambda p: np.column_stack([np.zeros((len(p), WIDTH)), np.log(p)]).astype(np.float32)
        eye = np.eye(WIDTH, dtype=np.float32) * np.float32(0.7)
        self.values = {"words": rng.normal(0, 0.3, (n, WIDTH)).astype(np.float32), "targets": biased(unigram), "near": eye, "far": eye.copy(), "groups": biased(self.shares)}
        self.squares = {k: np.full(len(v), 1e-6, np.float32) for k, v in self.values.items()}

    def hidden(self, far: np.ndarray, near: np.ndarray) -> np.ndarray:
        """What the context vectors of two units predict, with a last column of ones for the bias."""
        out = np.ones((len(far), WIDTH + 1), np.float32)
        out[:, :WIDTH] = far @ self.values["far"] + near @ self.values["near"]
        return out

    def log_probability(self, far: np.ndarray, near: np.ndarray, units: np.ndarray) -> np.ndarray:
        """Normalised log10 probability of each unit after the two before it."""
        out, words, targets, groups = np.empty(len(units)), *(self.values[k] for k in ("words", "targets", "groups"))
        for at in range(0, len(units), TOKENS_AT_ONCE):
            part = slice(at, at + TOKENS_AT_ONCE)
            hidden, group = self.hidden(words.take(far[part], axis=0), words.take(near[part], axis=0)), self.group[units[part]]
            found = np.empty(len(hidden), np.float32)
            for a in range(0, len(found), CELLS // GROUPS):
                scores, own = hidden[a : a + CELLS // GROUPS] @ groups.T, group[a : a + CELLS // GROUPS]
                found[a : a + len(own)] = scores[np.arange(len(own)), own] - log_sums(scores)
            order = np.argsort(group, kind="stable")
            edges = np.searchsorted(group[order], np.arange(len(self.starts)))
            for g in np.flatnonzero((np.diff(edges) > 0) & (np.diff(self.starts) > 1)):
                first, last = self.starts[g], self.starts[g + 1]
                step = max(1, CELLS // (last - first))
                for a in range(edges[g], edges[g + 1], step):
                    rows = order[a : min(a + step, edges[g + 1])]
                    scores = hidden.take(rows, axis=0) @ targets[first:last].T
                    own = scores[np.arange(len(rows)), units[part][rows] - first]
                    found[rows] += own - log_sums(scores)
            out[part] = found
        return out / np.log(10)

    def update(self, name: str, gradient: np.ndarray, rows: np.ndarray | slice = slice(None)) -> None:
        """One step down the summed gradient of each row, shorter the more a row has moved; without ``rows``, there is one gradient a row."""
        if not isinstance(rows, slice):
            order = np.argsort(rows)
            rows = rows[order]
            first = np.append(0, np.flatnonzero(rows[1:] != rows[:-1]) + 1)
            rows, gradient = rows[first], run_sums(gradient, order, first)
        moved = self.squares[name][rows] + np.einsum("ij,ij->i", gradient, gradient) / np.float32(gradient.shape[1])
        self.squares[name][rows] = moved
        gradient *= (RATE / np.sqrt(moved))[:, None]
        self.values[name][rows] -= gradient

    def fit(self, far: np.ndarray, near: np.ndarray, units: np.ndarray, rng: np.random.Generator) -> None:
        """Noise-contrastive estimation on units in their contexts, with one noise sample for each batch."""
        v = self.values
        log_noise, noise_groups = np.log(NOISE * self.unigram).astype(np.float32), NOISE * self.shares
        log_groups = np.log(noise_groups)
        below = np.cumsum(self.unigram)
        for at in range(0, len(units), BATCH):
            f, n, u = (x[at : at + BATCH] for x in (far, near, units))
            noise = np.minimum(np.searchsorted(below, rng.random(NOISE)), len(below) - 1)
            before, last = v["words"].take(f, axis=0), v["words"].take(n, axis=0)
            hidden, real, other = self.hidden(before, last), v["targets"].take(u, axis=0), v["targets"].take(noise, axis=0)
            # How likely the real ones are taken for noise, and noise for real ones.
            lift = sigmoid(log_noise[u] - np.einsum("ij,ij->i", hidden, real))[:, None]
            sink = sigmoid(hidden @ other.T - log_noise[noise])
            miss, own = sigmoid(hidden @ v["groups"].T - log_groups), (np.arange(len(u)), self.group[u])
            missed = 1 - miss[own]
            miss *= noise_groups
            miss[own] -= missed
            pull = sink @ other[:, :WIDTH] - lift * real[:, :WIDTH] + miss @ v["groups"][:, :WIDTH]
            by_near, by_far = last.T @ pull, before.T @ pull
            contexts = np.concatenate((pull @ v["near"].T, pull @ v["far"].T))
            self.update("targets", np.concatenate((-lift * hidden, sink.T @ hidden)), np.concatenate((u, noise)))
            self.update("words", contexts, np.concatenate((n, f)))
            self.update("groups", miss.T @ hidden)
            self.update("near", by_near)
            self.update("far", by_far)

    def weighted(self, seen: np.ndarray) -> np.ndarray:
        """All numbers times their weight, then the weights: how often each unit was seen, and any."""
        weights = np.append(seen + 0.01, seen.sum()).astype(np.float32)
        parts = [x * (weights[:-1] if k in ("words", "targets") else weights[-1:]).reshape(-1, *[1] * (x.ndim - 1)) for d in (self.values, self.squares) for k, x in d.items()]
        return np.concatenate([*(p.ravel() for p in parts), weights])

    def take_mean(self, sums: np.ndarray) -> None:
        """Replaces all numbers by the mean of models, from the sum of what :meth:`weighted` gave for each."""
        weights, at = sums[-len(self.unigram) - 1 :], 0
        for d in (self.values, self.squares):
            for k, x in d.items():
                w = (weights[:-1] if k in ("words", "targets") else weights[-1:]).reshape(-1, *[1] * (x.ndim - 1))
                d[k] = (sums[at : at + x.size].reshape(x.shape) / w).astype(np.float32)
                at += x.size


@dataclass
class Vocabulary:
    """Totals of the training words, the most frequent of them, and the counts of every unit.

    Unit 0 is the end of a text; then come the ``trained`` words with a unit
    of their own, by falling frequency; then the endings.
    """

    total: int
    different: int
    head: dict[bytes, int]
    counts: np.ndarray
    trained: int
    unit_total: np.ndarray
    unit_different: np.ndarray

    @classmethod
    def build(cls, counts: DataFrame, texts: int) -> Vocabulary:
        """From all word counts and the number of training texts; reads at most ``HEAD_WORDS`` of the most frequent and one row an ending."""
        level = F.floor(F.log2("n") * 16).cast("int")
        lowest, room = 1 << 30, HEAD_WORDS
        for found_level, size in counts.groupBy(level.alias("l")).count().orderBy(F.desc("l")).collect():
            if size > room:
                break
            lowest, room = found_level, room - size
        head = sorted(counts.where(level >= lowest).collect(), key=lambda r: (-r.n, bytes(r.word)))
        per = counts.groupBy(ending_column("word").alias("c")).agg(F.sum("n").alias("n"), F.count("*").alias("v")).collect()
        found = [bytes(r.word) for r in head]
        n = np.array([r.n for r in head], np.int64)
        trained = int((n >= LEAST).sum())
        total, different = np.ones((2, 1 + trained + ENDINGS))
        total[0], different[0], total[1 : trained + 1] = texts, texts > 0, n[:trained]
        total[trained + 1 :] = different[trained + 1 :] = 0
        for r in per:
            total[trained + 1 + r.c], different[trained + 1 + r.c] = r.n, r.v
        left = trained + 1 + np.array([ending(w) for w in found[:trained]], np.int64)
        np.subtract.at(total, left, n[:trained])
        np.subtract.at(different, left, 1)
        return cls(int(total.sum()), int(different.sum()), {w: i for i, w in enumerate(found)}, n, trained, total, different)

    @property
    def unigram(self) -> np.ndarray:
        return (self.unit_total + 1) / (self.unit_total + 1).sum()

    @property
    def log_size(self) -> np.ndarray:
        """log10 of what a word's count plus one is divided by within its unit; one place is kept for unseen words."""
        return np.log10(self.unit_total + self.unit_different + 1)

    def classify(self, tokens: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Place in the head (-1: none) and unit of each word."""
        place = np.fromiter(map(self.head.get, tokens, repeat(-1)), np.int64, len(tokens))
        units = place + 1
        rest = np.flatnonzero((place < 0) | (place >= self.trained))
        units[rest] = [self.trained + 1 + ending(tokens[i]) for i in rest.tolist()]
        return place, units


def contexts(units: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The second last and the last unit before each position of texts that end at ``ends``; a text starts after two ends."""
    near = np.append(0, units[:-1])
    far = np.append(0, near[:-1])
    far[ends[:-1] + 1] = 0
    return far, near


def add_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of the rows ``(piece, v)`` of each piece, read one after the other."""
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for piece, v in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            sums[piece] = sums.get(piece, 0.0) + v.values.to_numpy().astype(float)
    for piece, v in sums.items():
        yield pa.RecordBatch.from_arrays([pa.array([piece], pa.int32()), pa.array([v], pa.list_(pa.float64()))], ["piece", "v"])


def train(texts: DataFrame, vocabulary: Vocabulary) -> LogBilinear:
    """The model after ``ROUNDS`` rounds, each on its share of ``texts``."""
    session, model = texts.sparkSession, LogBilinear(vocabulary.unigram)
    # A model is sent for several partitions of text at once, so models stay small beside the text.
    tasks = max(session.sparkContext.defaultParallelism, texts.rdd.getNumPartitions() // MERGED)
    for turn in range(ROUNDS):
        shared = session.sparkContext.broadcast((vocabulary, model))

        def run(batches: Iterator[pa.RecordBatch], shared=shared, turn=turn) -> Iterator[pa.RecordBatch]:
            (known, start), rng = shared.value, np.random.default_rng(turn)
            own, seen = deepcopy(start), np.zeros(len(start.unigram))
            for batch in batches:
                for at in range(0, len(batch), TEXTS_AT_ONCE):
                    _, _, units, ends = joined_units(known, batch.column(0).slice(at, TEXTS_AT_ONCE).to_pylist())
                    order = rng.permutation(len(units))
                    own.fit(*(x[order] for x in (*contexts(units, ends), units)), rng)
                    seen += np.bincount(units, minlength=len(seen))
            if seen.any():
                flat = own.weighted(seen)
                for piece, at in enumerate(range(0, len(flat), PIECE)):
                    yield pa.RecordBatch.from_arrays([pa.array([piece], pa.int32()), pa.array([flat[at : at + PIECE]], pa.list_(pa.float32()))], ["piece", "v"])

        chosen = texts.where(F.pmod(F.xxhash64("text"), F.lit(ROUNDS)) == turn).select("text").coalesce(tasks)
        models = chosen.mapInArrow(run, "piece int, v array<float>").repartition("piece")
        sums = models.mapInArrow(add_pieces, "piece int, v array<double>").toArrow().sort_by("piece")
        if len(sums):
            model.take_mean(sums.column("v").combine_chunks().flatten().to_numpy())
    return model


def joined_units(vocabulary: Vocabulary, texts: list[bytes]) -> tuple[list[bytes], np.ndarray, np.ndarray, np.ndarray]:
    """All words of some texts, each text followed by its end; head places (end: -2) and units of them; where the ends are."""
    split = [words(t) for t in texts]
    ends = np.cumsum([len(t) + 1 for t in split]) - 1
    tokens = list(chain.from_iterable((*t, b"") for t in split))
    place, units = vocabulary.classify(tokens)
    place[ends], units[ends] = -2, 0
    return tokens, place, units, ends


def score_texts(docs: DataFrame, learn: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Scores of every row's whole text by a model learned from the rows where ``learn`` holds.

    Returns ``doc_id``, ``n_tokens``, ``n_known``, ``train_tokens``,
    ``base_score`` (smoothed word frequencies alone) and ``score`` (the
    model), both log10 probabilities.  A text is its words, A-Z lower-cased,
    and one end.  NULL text is empty and has only its end; repeated rows are
    scored alike; an empty table gives no rows; with nothing to learn from,
    every word is unseen; other columns are ignored.
    """
    session = docs.sparkSession
    training = docs.where(learn).select(text_bytes(text).alias("text"))
    counts = written(count_words(training), "word-counts")
    vocabulary = Vocabulary.build(counts, training.count())
    model = train(training, vocabulary)
    shared = session.sparkContext.broadcast((vocabulary, model))

    def run(batch: pa.RecordBatch) -> Iterator[dict[str, object]]:
        known, model = shared.value
        log_count, log_size = np.log10(known.counts + 1), known.log_size
        log_end = np.log10(known.unit_total[0] + 1)
        for at in range(0, len(batch), TEXTS_AT_ONCE):
            row, keys, texts = (batch.column(i).slice(at, TEXTS_AT_ONCE).to_pylist() for i in range(3))
            tokens, place, units, ends = joined_units(known, texts)
            starts = np.append(0, ends[:-1] + 1)
            add = lambda x, starts=starts: np.add.reduceat(x, starts)
            predicted = model.log_probability(*contexts(units, ends), units)
            counted = np.where(place >= 0, log_count[place] if len(log_count) else 0.0, np.where(place == -2, log_end, 0.0))
            shares = units > known.trained
            base, inside = add(counted), add(predicted + shares * (counted - log_size[units]))
            seen = add(((place >= 0) | ((place == -2) & (known.unit_total[0] > 0))).astype(np.int64))
            # Words outside the head are looked up in the full counts; the sums of a text travel with its first one.
            rare = np.flatnonzero(place == -1)
            owner = np.searchsorted(ends, rare)
            found = Counter(zip(owner.tolist(), map(tokens.__getitem__, rare.tolist()), strict=True))
            have = {t for t, _ in found}
            found.update({(t, b" %d" % r): 0 for t, r in enumerate(row) if t not in have})  # no word has a space
            owner, first = np.array([t for t, _ in found]), np.zeros(len(found), bool)
            first[np.unique(owner, return_index=True)[1]] = True
            yield {
                "row": np.array(row)[owner], "doc_id": np.array(keys)[owner], "word": [w for _, w in found], "times": list(found.values()),
                "n_tokens": np.where(first, np.diff(ends, prepend=-1)[owner], 0), "n_known": np.where(first, seen[owner], 0),
                "base": np.where(first, base[owner], 0.0), "inside": np.where(first, inside[owner], 0.0),
            }

    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(key).cast("long").alias("doc_id"), text_bytes(text).alias("text"))
    parts = map_batches(rows, run, "row long, doc_id long, word binary, times long, n_tokens long, n_known long, base double, inside double")
    n = F.coalesce("n", F.lit(0))
    rare = F.sum(F.col("times") * F.log10(n + 1))
    size = float(np.log10(vocabulary.total + vocabulary.different + 1))
    return parts.join(counts, "word", "left").groupBy("row", "doc_id").agg(
        F.sum("n_tokens").alias("n_tokens"),
        (F.sum("n_known") + F.sum(F.when(n > 0, F.col("times")).otherwise(0))).alias("n_known"),
        F.lit(vocabulary.total).cast("long").alias("train_tokens"),
        (F.sum("base") + rare - F.sum("n_tokens") * size).alias("base_score"),
        (F.sum("inside") + rare).alias("score"),
    ).drop("row")


def score_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Log-probability of every document under a model that never saw the held-out fold."""
    fold = remainder("doc_id", FOLDS)
    scored = score_texts(read_table(spark, root, "documents"), fold != HELD_OUT)
    return scored.select("doc_id", (fold == HELD_OUT).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
