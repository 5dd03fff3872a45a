"""Document quality on an ordered scale, learnt from graded examples.

The model is a cumulative-link regression: one weight per hashed text feature,
shared by all grades, gives a document a score, and ordered thresholds cut the
scores into grades. So a document gets the chance of each grade or better, and
an expected grade, from a single pass over its text.

Features are the document's distinct words without regard to case, and the
shares of its words that have a certain shape (``Aa``, ``A!``, ``a*``, ...) or
repeat the word before.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardlake.llm.tables import read_table
from cardlake.llm.text_arrays import NOT_SPACE, chunks, find_words, mix, word_hashes

FEATURE_BITS = 18
# Graded documents that the fit uses at most; more are sampled by a hash of their id.
TRAINING_ROWS = 20_000
STEPS = 300
RATE = 0.05
PENALTY = 2e-4
SHAPE_WEIGHT = 4.0
# A feature counts if the grades of texts that have it differ from all grades by more
# than so many standard deviations; others would only help to remember single texts.
LEAST_DEVIATIONS = 4.0

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_LETTER_OR_DIGIT = np.array([chr(b).isalnum() or b >= 128 for b in range(256)])
# Capitals, small letters and digits count as one character each in a shape.
_SHAPE = np.arange(256, dtype=np.uint8)
_SHAPE[ord("A") : ord("Z") + 1] = ord("A")
_SHAPE[ord("a") : ord("z") + 1] = ord("a")
_SHAPE[128:] = ord("a")
_SHAPE[ord("0") : ord("9") + 1] = ord("0")


def _per_text(text_of: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (text, feature) pairs and how often each occurs."""
    key = text_of.astype(np.uint64) << np.uint64(FEATURE_BITS) | (hashes >> np.uint64(64 - FEATURE_BITS))
    key, counts = np.unique(key, return_counts=True)
    return (key >> np.uint64(FEATURE_BITS)).astype(np.int64), (key & np.uint64(2**FEATURE_BITS - 1)).astype(np.int32), counts


def text_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, feature and value of every feature that isn't zero, in order of text."""
    texts = np.arange(len(offsets) - 1)
    starts, ends, first = find_words(data, offsets, _LETTER_OR_DIGIT)
    words = word_hashes(_LOWER[data], starts, ends)
    text, feature, _ = _per_text(np.repeat(texts, np.diff(first)), words)
    # Shapes: runs of one class count as one character.
    shape = _SHAPE[data]
    starts, ends, first = find_words(data, offsets, NOT_SPACE)
    new = np.ones(len(data), dtype=bool)
    new[1:] = shape[1:] != shape[:-1]
    new[starts] = True
    place = np.concatenate(([0], np.cumsum(new)))
    hashes = mix(word_hashes(shape[new], place[starts], place[ends]) + np.uint64(1))
    own = word_hashes(data, starts, ends)
    repeats = np.zeros(len(own), dtype=bool)
    repeats[1:] = own[1:] == own[:-1]
    repeats[first[:-1][first[:-1] < len(own)]] = False
    hashes[repeats] = np.uint64(2**63 + 12345)
    text_2, feature_2, counts = _per_text(np.repeat(texts, np.diff(first)), hashes)
    shares = SHAPE_WEIGHT * counts / np.maximum(np.diff(first), 1)[text_2]
    text, feature = np.concatenate((text, text_2)), np.concatenate((feature, feature_2))
    values = np.concatenate((np.ones(len(text) - len(text_2)), shares)).astype(np.float32)
    order = np.argsort(text, kind="stable")
    return text[order], feature[order], values[order]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass(frozen=True)
class OrdinalModel:
    """Weights of the hashed features, and the thresholds between grades 0, 1, 2, ..."""

    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, text: np.ndarray, feature: np.ndarray, values: np.ndarray, texts: int) -> np.ndarray:
        """Chance of grade 1 or more, 2 or more, ... for each text."""
        score = np.bincount(text, weights=self.weights[feature] * values, minlength=texts)
        return _sigmoid(score[:, None] - self.thresholds)


def fit_ordinal(
    text: np.ndarray, feature: np.ndarray, values: np.ndarray, grades: np.ndarray, n_grades: int = 2
) -> OrdinalModel:
    """Maximum likelihood with a quadratic penalty, by Adam steps over all rows.

    There are ``n_grades`` grades at least; one that no row has gets a small chance.
    Features that are rare or tell nothing about grades keep weight 0. Thresholds stay in order,
    being a first one plus positive gaps.
    """
    n_grades = max(n_grades, int(grades.max()) + 1)
    seen = np.bincount(feature, minlength=2**FEATURE_BITS)
    at_least = grades[:, None] >= np.arange(1, n_grades)
    telling = np.zeros(len(seen), dtype=bool)
    for reached in at_least.T:
        share = reached.mean()
        found = np.bincount(feature, weights=reached[text], minlength=len(seen))
        telling |= np.abs(found - seen * share) > LEAST_DEVIATIONS * np.sqrt(seen * share * (1 - share))
    kept = (telling & (seen >= 3))[feature]
    text, feature, values = text[kept], feature[kept], values[kept].astype(np.float64)
    used, column = np.unique(feature, return_inverse=True)
    share = at_least.mean(axis=0).clip(1e-3, 1 - 1e-3)
    limits = -np.log(share / (1 - share))
    gaps = np.log(np.maximum(np.diff(limits), 1e-2))
    state = np.concatenate((np.zeros(len(used)), limits[:1], gaps))
    mean, square = np.zeros_like(state), np.zeros_like(state)

    def thresholds(s: np.ndarray) -> np.ndarray:
        return s[len(used)] + np.concatenate(([0.0], np.cumsum(np.exp(s[len(used) + 1 :]))))

    rows = np.arange(len(grades))
    for step in range(1, STEPS + 1):
        weights = state[: len(used)]
        score = np.bincount(text, weights=weights[column] * values, minlength=len(grades))
        tail = _sigmoid(score[:, None] - thresholds(state))
        bounded = np.hstack((np.ones((len(grades), 1)), tail, np.zeros((len(grades), 1))))
        chance = np.maximum(bounded[rows, grades] - bounded[rows, grades + 1], 1e-9)
        slope = tail * (1 - tail)
        slopes = np.hstack((np.zeros((len(grades), 1)), slope, np.zeros((len(grades), 1))))
        by_score = -(slopes[rows, grades] - slopes[rows, grades + 1]) / chance / len(grades)
        by_limit = np.zeros((len(grades), n_grades + 1))
        by_limit[rows, grades] += slopes[rows, grades]
        by_limit[rows, grades + 1] -= slopes[rows, grades + 1]
        by_limit = (by_limit[:, 1:-1] / chance[:, None]).sum(axis=0) / len(grades)
        gradient = np.concatenate(
            (
                np.bincount(column, weights=by_score[text] * values, minlength=len(used)) + PENALTY * weights,
                [by_limit.sum()],
                np.exp(state[len(used) + 1 :]) * by_limit[::-1].cumsum()[::-1][1:],
            )
        )
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient**2
        state = state - RATE * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    weights = np.zeros(2**FEATURE_BITS, dtype=np.float32)
    weights[used] = state[: len(used)]
    return OrdinalModel(weights, thresholds(state))


def train(graded: DataFrame, docs: DataFrame, training_rows: int = TRAINING_ROWS, n_grades: int = 2) -> OrdinalModel:
    """Fits the model on at most ``training_rows`` rows of ``graded`` (``doc_id, grade``).

    Rows without a grade or document are left out, and of documents that share an id
    the smallest text counts. Without any, every document gets the top grade's chance
    of one half. ``n_grades``: see ``fit_ordinal``.
    """
    sample = (
        graded.where(F.col("grade").isNotNull() & F.col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(F.min("grade").cast("int").alias("grade"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(training_rows)
    )

    def featurise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, data, offsets in chunks(batch.column(1)):
                text, feature, values = text_features(data, offsets)
                at = np.searchsorted(text, np.arange(high - low + 1))
                raw = [[a[i:j].tobytes() for i, j in zip(at, at[1:], strict=False)] for a in (feature, values)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[low:high], *(pa.array(x, pa.binary()) for x in raw)], names=["grade", "feature", "value"]
                )

    # The sample has a fixed number of ids, so it is small beside any corpus.
    texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    texts = texts.groupBy("doc_id").agg(F.min("grade").alias("grade"), F.min("text").alias("text")).select("grade", "text")
    rows = texts.mapInArrow(featurise, "grade int, feature binary, value binary").toPandas()
    if rows.empty:
        return OrdinalModel(np.zeros(2**FEATURE_BITS, np.float32), np.zeros(1))
    feature = np.frombuffer(b"".join(rows["feature"]), np.int32)
    values = np.frombuffer(b"".join(rows["value"]), np.float32)
    text = np.repeat(np.arange(len(rows)), rows["feature"].map(len) // 4)
    return fit_ordinal(text, feature, values, rows["grade"].to_numpy(np.int64), n_grades)


def column_tails(column: pa.Array, model: OrdinalModel) -> np.ndarray:
    """Chances of grade 1 or more, 2 or more, ... for each text of an Arrow column."""
    parts = [np.zeros((0, len(model.thresholds)))]
    for low, high, data, offsets in chunks(column):
        parts.append(model.tails(*text_features(data, offsets), high - low))
    return np.vstack(parts)


def score_documents(docs: DataFrame, model: OrdinalModel, text_column: str = "text") -> DataFrame:
    """``docs`` without its text but with ``expected_grade`` and ``tail_chances``, the
    chances of grade 1 or more, 2 or more, and so on; columns so named are replaced.
    NULL counts as an empty text, which has no features."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    rest = [c for c in docs.columns if c not in (text_column, "expected_grade", "tail_chances")]
    new = [T.StructField("expected_grade", T.DoubleType()), T.StructField("tail_chances", T.ArrayType(T.DoubleType()))]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tails = column_tails(batch.column(text_column), shared.value)
            scored = [pa.array(tails.sum(axis=1)), pa.array(list(tails), pa.list_(pa.float64()))]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in rest), *scored], names=[*rest, "expected_grade", "tail_chances"]
            )

    return docs.mapInArrow(score, T.StructType([*docs.select(*rest).schema.fields, *new]))


def document_grade(quality: Column, toxic: Column) -> Column:
    """0 for toxic, 1 for poor and 2 for good documents; NULL if neither is known."""
    return F.when(toxic == 1, 0).when(quality == 0, 1).when(quality == 1, 2)


def keep_good(docs: DataFrame, labels: DataFrame, least_chance: float = 0.5) -> DataFrame:
    """The documents that are good, not poor or toxic, with ``least_chance`` or more."""
    model = train(labels.select("doc_id", document_grade(F.col("quality"), F.col("toxic")).alias("grade")), docs, n_grades=3)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(column_tails(batch.column("text"), shared.value)[:, -1] >= least_chance))

    return docs.mapInArrow(select, docs.schema)


def quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected grade of every document, the chances behind it, and whether it stays."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels")
    model = train(labels.select("doc_id", document_grade(F.col("quality"), F.col("toxic")).alias("grade")), docs, n_grades=3)
    return score_documents(docs, model).select(
        "doc_id",
        "expected_grade",
        F.col("tail_chances")[0].alias("chance_not_toxic"),
        F.element_at("tail_chances", -1).alias("chance_good"),
        (F.element_at("tail_chances", -1) >= 0.5).alias("kept"),
    )
