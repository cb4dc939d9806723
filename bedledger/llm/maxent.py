"""A hashed maximum-entropy language model.

The probability of a word is that of its class given the words before it, times
that of the word within its class. Classes are the commonest words, one each,
and groups of all other words by their last byte, so an unseen word has a class
too. The class follows a softmax over hashed features of the history: the last
word, the last two together, and the words two and three back on their own. The
word within its class follows from counts over the whole training corpus.

Each task runs gradient steps over its own texts, and the weighted mean of the
tasks' weights is the model. Counts of rare words never travel to the tasks:
their share of a text's score comes from a join.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bedledger.llm.common import materialize, mix64, slices, text_column

SINGLES, GROUPS = 16, 16
CLASSES = SINGLES + GROUPS
FEATURES = 1 << 15
#: Words whose counts go to the tasks; the join looks up the rest.
COMMON_WORDS = 200_000
STEP_TOKENS = 4096
RATE = 0.5
#: Distinct words a task counts before it hands the counts on.
FLUSH_WORDS = 300_000
END = b""
WEIGHTS = [f"w{c}" for c in range(CLASSES)]


def tokens(text: str | None) -> list[bytes]:
    """Words of the text, A-Z in lower case, and one end."""
    return [*(text or "").encode().lower().split(), END]


def _last(word: bytes) -> int:
    return word[-1] if word else 0


def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(word, last byte, count) of a task's texts; a word may come more than once."""
    counts: Counter[bytes] = Counter()

    def flushed() -> pa.RecordBatch:
        last = pa.array([_last(w) for w in counts], pa.int32())
        batch = pa.record_batch([pa.array(list(counts), pa.binary()), last, pa.array(list(counts.values()), pa.int64())], ["word", "last", "n"])
        counts.clear()
        return batch

    for batch in batches:
        for text in batch.column(0).to_pylist():
            counts.update(tokens(text))
            if len(counts) > FLUSH_WORDS:
                yield flushed()
    yield flushed()


@dataclass
class ClassModel:
    """What tasks need to score texts, of a size that does not grow with the corpus."""

    #: Per common word its number, class and log10(count + 0.5).
    common: dict[bytes, int]
    word_class: np.ndarray
    log_count: np.ndarray
    #: Group of each last byte, and log10 of the count mass of each class.
    group: np.ndarray
    log_mass: np.ndarray
    weights: np.ndarray = field(default_factory=lambda: np.zeros((FEATURES, CLASSES), np.float32))

    @property
    def prior(self) -> np.ndarray:
        return (self.log_mass * np.log(10)).astype(np.float32)

    def numbers(self, words: list[bytes]) -> np.ndarray:
        """A number per word: its own if common, else one that names its group."""
        n, group = len(self.common), self.group
        get = self.common.get
        return np.array([k if (k := get(w)) is not None else n + int(group[_last(w)]) for w in words], np.int64)

    def classes(self, numbers: np.ndarray) -> np.ndarray:
        n = len(self.common)
        return np.where(numbers < n, self.word_class[np.minimum(numbers, n - 1)], numbers - n)

    def features(self, numbers: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Hashed history features of every position; ``first`` marks the first word of each text."""
        age = np.arange(len(numbers)) - np.maximum.accumulate(np.where(first, np.arange(len(numbers)), 0))
        back = [np.where(age >= k, np.roll(numbers, k), -1).astype(np.uint64) + np.uint64(2) for k in (1, 2, 3)]
        pair = back[0] * np.uint64(0x9E3779B97F4A7C15) + back[1]
        kinds = [f * np.uint64(4) + np.uint64(k) for k, f in enumerate((back[0], pair, back[1], back[2]))]
        return np.stack([mix64(f) % np.uint64(FEATURES) for f in kinds], 1).astype(np.int64)


def _softmax(weights: np.ndarray, features: np.ndarray, prior: np.ndarray) -> np.ndarray:
    """Class probabilities: the classes' shares of all words, bent by the features."""
    z = weights.take(features[:, 0], 0)
    z += prior
    for k in range(1, features.shape[1]):
        z += weights.take(features[:, k], 0)
    z -= z.max(axis=1, keepdims=True)
    np.exp(z, out=z)
    z /= z.sum(axis=1, keepdims=True)
    return z


def _positions(model: ClassModel, texts: list[str | None]) -> tuple[list[list[bytes]], np.ndarray, np.ndarray, np.ndarray]:
    """Words, word numbers, features and start of each text, the texts laid end to end."""
    words = [tokens(t) for t in texts]
    starts = np.cumsum([0, *map(len, words)])[:-1]
    numbers = model.numbers([w for ws in words for w in ws])
    first = np.zeros(len(numbers), bool)
    first[starts] = True
    return words, numbers, model.features(numbers, first), starts


def _train_task(model: ClassModel, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Gradient steps over a task's texts; gives the touched rows of the weights."""
    weights, seen = model.weights.copy(), np.zeros(FEATURES, np.float32)
    for batch in batches:
        for part in slices(batch.column(0).to_pylist()):
            _, numbers, features, _ = _positions(model, part)
            target = model.classes(numbers)
            for a in range(0, len(target), STEP_TOKENS):
                own, right = features[a : a + STEP_TOKENS], target[a : a + STEP_TOKENS]
                slope = -_softmax(weights, own, model.prior)
                slope[np.arange(len(right)), right] += 1
                for column in own.T:
                    order = np.argsort(column)
                    ordered = column[order]
                    at = np.flatnonzero(np.diff(ordered, prepend=-1))
                    rows, n = ordered[at], np.diff(at, append=len(order))
                    seen[rows] += n
                    rate = (RATE / np.sqrt(n * seen[rows])).astype(np.float32)
                    weights[rows] += np.add.reduceat(slope.take(order, 0), at) * rate[:, None]
    rows = np.flatnonzero(seen)
    columns = [pa.array(rows), pa.array(seen[rows].astype(float))]
    yield pa.record_batch([*columns, *(pa.array((w * seen[rows]).astype(float)) for w in weights[rows].T)], ["row", "seen", *WEIGHTS])


def word_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """(word, last, n) over all texts, the end of each text counted as the empty word."""
    parts = docs.select(text).mapInArrow(count_words, "word binary, last int, n long")
    return parts.groupBy("word").agg(F.first("last").alias("last"), F.sum("n").alias("n"))


def _class_model(counts: DataFrame) -> ClassModel:
    """Classes and common words from the counts. The driver receives sums per
    last byte, a histogram and at most ``COMMON_WORDS`` words."""
    level = F.floor(F.log2("n") * 8)
    levels = sorted(((r[0], r[1]) for r in counts.groupBy(level).count().collect()), reverse=True)
    least, total = None, 0
    for value, n in levels:
        total += n
        if least is not None and total > COMMON_WORDS:
            break
        least = value
    common = sorted(((r.n, bytes(r.word)) for r in counts.where(level >= (least or 0)).collect()), key=lambda x: (-x[0], x[1]))
    common = common[: COMMON_WORDS + SINGLES]
    mass, kinds = np.zeros(256), np.zeros(256)
    for r in counts.groupBy("last").agg(F.sum("n").alias("n"), F.count("*").alias("words")).collect():
        mass[r["last"]], kinds[r["last"]] = r.n, r.words
    for n, word in common[:SINGLES]:
        mass[_last(word)] -= n
        kinds[_last(word)] -= 1
    group = np.full(256, CLASSES - 1)
    group[np.argsort(-mass, kind="stable")[: GROUPS - 1]] = np.arange(SINGLES, CLASSES - 1)
    n = np.array([x[0] for x in common] or [0], float)
    word_class = np.array([k if k < SINGLES else group[_last(w)] for k, (_, w) in enumerate(common)] or [0])
    masses = np.bincount(group, mass + 0.5 * kinds, CLASSES) + 0.5
    masses[: min(SINGLES, len(common))] = n[:SINGLES] + 0.5
    return ClassModel({w: k for k, (_, w) in enumerate(common)}, word_class, np.log10(n + 0.5), group, np.log10(masses))


@dataclass
class LanguageScorer:
    """A trained model with the counts of every training word."""

    model: ClassModel
    counts: DataFrame
    train_tokens: int
    train_words: int


def train(docs: DataFrame, text: str = "text") -> LanguageScorer:
    """Learn from all texts of ``docs``: one pass counts words, one runs the gradient steps."""
    counts = materialize(word_counts(docs, text))
    n, v = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    model = _class_model(counts)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    schema = "row long, seen double, " + ", ".join(f"{w} double" for w in WEIGHTS)
    steps = docs.select(text).mapInArrow(lambda batches: _train_task(shared.value, batches), schema)
    rows = steps.groupBy("row").agg(F.sum("seen").alias("seen"), *[F.sum(w).alias(w) for w in WEIGHTS]).toPandas()
    model.weights[rows["row"].to_numpy()] = rows[WEIGHTS].to_numpy() / rows[["seen"]].to_numpy()
    return LanguageScorer(model, counts, n, v)


SCORES = "struct<n_tokens:bigint,n_known:bigint,counts:double,classes:double,rare:array<struct<word:binary,n:bigint>>>"


def score_texts(model: ClassModel, texts: list[str | None]) -> list[dict]:
    """Per text: what the common words and the classes add to its scores, and its other words."""
    words, numbers, features, starts = _positions(model, texts)
    right, common = model.classes(numbers), numbers < len(model.common)
    log_class = np.concatenate(
        [
            np.log10(np.maximum(_softmax(model.weights, features[a : a + STEP_TOKENS], model.prior)[np.arange(len(c)), c], 1e-30))
            for a in range(0, len(right), STEP_TOKENS)
            for c in [right[a : a + STEP_TOKENS]]
        ]
    )
    log_count = np.where(common, model.log_count[np.minimum(numbers, len(model.log_count) - 1)], 0.0)
    known = np.add.reduceat(common.astype(np.int64), starts)
    counts = np.add.reduceat(log_count, starts)
    classes = np.add.reduceat(log_class - model.log_mass[right], starts)
    out = []
    for k, (ws, start) in enumerate(zip(words, starts)):
        rare = Counter(ws[i] for i in np.flatnonzero(~common[start : start + len(ws)]))
        rare_rows = [{"word": w, "n": n} for w, n in rare.items()]
        out.append({"n_tokens": len(ws), "n_known": int(known[k]), "counts": float(counts[k]), "classes": float(classes[k]), "rare": rare_rows})
    return out


def with_scores(docs: DataFrame, scorer: LanguageScorer, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(``key``, n_tokens, n_known, train_tokens, base_score, score) per row of ``docs``.

    ``score`` is the log10 probability of the whole text under the model,
    ``base_score`` that under word counts alone, smoothed by half a count. A
    NULL or empty text is its end alone. ``key`` may be NULL or repeat."""
    shared = docs.sparkSession.sparkContext.broadcast(scorer.model)
    column = text_column(lambda texts: score_texts(shared.value, texts), SCORES)
    parts = materialize(docs.select(key, column(text).alias("s")).select(key, "s.*", F.monotonically_increasing_id().alias("_row")))
    rare = parts.select("_row", F.explode("rare").alias("r")).select("_row", "r.word", F.col("r.n").alias("times"))
    found = (
        rare.join(scorer.counts.select("word", "n"), "word", "left")
        .groupBy("_row")
        .agg(
            F.sum(F.when(F.col("n").isNotNull(), F.col("times")).otherwise(0)).alias("more_known"),
            F.sum(F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("more"),
        )
    )
    all_counts = F.col("counts") + F.coalesce("more", F.lit(0.0))
    base = F.log10(F.lit(scorer.train_tokens + 0.5 * (scorer.train_words + 1)))
    return parts.drop("rare").join(found, "_row", "left").select(
        key,
        "n_tokens",
        (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(scorer.train_tokens).cast("long").alias("train_tokens"),
        (all_counts - F.col("n_tokens") * base).alias("base_score"),
        (all_counts + F.col("classes")).alias("score"),
    )
