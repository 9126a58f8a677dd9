"""Score how likely a text is of good quality, with a regularised quadratic discriminant.

Each text is reduced to ``FEATURES``, logarithms of counts and shares of its whole
length. Either class of labelled texts is taken as a normal distribution over them;
its covariance is shrunk towards one common to both classes and towards a diagonal,
so rare classes and constant features stay invertible. A text's score comes from the
difference of its two log densities, whose squared distances are solved against
triangular factors computed once. A logistic curve, fitted to a histogram of the
labelled texts' differences, turns the difference into a probability.

The texts are read once: features are stored in the work folder, and learning and
scoring both use them. Learning adds up moments in Spark, so it takes every labelled
text and brings only sums to the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotlens.llm.inputs import corpus_table
from ballotlens.llm.words import SpanHasher, TextBlock, shingle_hashes, text_blocks
from ballotlens.session import scratch_path

GOOD_FROM = 0.3
# How far each covariance moves towards the common one, and then towards its diagonal.
TO_COMMON = 0.1
TO_DIAGONAL = 0.05
# The histogram of log-density differences, in nats, for the logistic curve.
CURVE_BINS = np.linspace(-60, 60, 481)

_BYTES = np.arange(256)
_UPPER = (_BYTES >= 0x41) & (_BYTES <= 0x5A)
_LETTER = _UPPER | ((_BYTES >= 0x61) & (_BYTES <= 0x7A)) | (_BYTES >= 0x80)
_DIGIT = (_BYTES >= 0x30) & (_BYTES <= 0x39)
_STOP = np.isin(_BYTES, list(b".,;:'\"-()"))
_MARK = (_BYTES > 0x20) & (_BYTES < 0x7F) & ~_LETTER & ~_DIGIT & ~_STOP

FEATURES = (
    "words", "word_length", "short_words", "capitals", "digits", "stops", "marks",
    "distinct_words", "doubled_words", "repeated_runs", "lines", "repeated_lines",
)


def _sums(values: np.ndarray, places: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(values, dtype=np.int64)])[places])


def _distinct(keys: np.ndarray, first: np.ndarray) -> np.ndarray:
    """How many different keys each row has; row i holds the keys from first[i] to first[i + 1]."""
    owner = np.repeat(np.arange(len(first) - 1, dtype=np.uint64), np.diff(first))
    ordered = np.sort(owner << np.uint64(40) | keys >> np.uint64(24))
    new = np.ones(len(ordered), dtype=bool)
    new[1:] = ordered[1:] != ordered[:-1]
    return np.bincount((ordered[new] >> np.uint64(40)).astype(np.int64), minlength=len(first) - 1)


def text_features(block: TextBlock) -> np.ndarray:
    """One row of FEATURES per text. Constants added to each count keep short texts near the middle."""
    starts, ends, first = block.words()
    n_words = np.diff(first)
    hasher = SpanHasher(block.data)
    hashes = hasher(starts, ends)
    count = lambda kind: _sums(kind[block.data], block.offsets)
    letters = count(_LETTER)

    runs, run_first = shingle_hashes(hashes, first, 5)
    breaks = np.flatnonzero(block.data == 0x0A)
    line_starts = np.unique(np.concatenate([block.offsets[:-1], breaks + 1]))
    line_starts = line_starts[line_starts < len(block.data)]
    line_ends = np.append(line_starts[1:], len(block.data))[: len(line_starts)]
    line_first = np.searchsorted(line_starts, block.offsets)
    lines = hasher(line_starts, line_ends - (block.data[line_ends - 1] == 0x0A)) if len(line_starts) else hashes[:0]
    doubled = np.zeros(len(hashes), dtype=bool)
    doubled[1:] = hashes[1:] == hashes[:-1]
    doubled[first[:-1][n_words > 0]] = False

    n_runs, n_lines = np.diff(run_first), np.diff(line_first)
    columns = [
        np.log(n_words + 1),
        np.log((_sums(ends - starts, first) + 12) / (n_words + 2)),
        np.log((_sums(ends - starts <= 3, first) + 2) / (n_words + 5)),
        np.log((count(_UPPER) + 1) / (letters + 30)),
        np.log((count(_DIGIT) + 1) / (letters + 200)),
        np.log((count(_STOP) + 1) / (n_words + 8)),
        np.log((count(_MARK) + 1) / (n_words + 20)),
        np.log(_distinct(hashes, first) + 1),
        np.log((_sums(doubled, first) + 1) / (n_words + 20)),
        np.log((n_runs - _distinct(runs, run_first) + 1) / (n_runs + 20)),
        np.log((n_lines + 1) / (n_words + 10)),
        np.log((n_lines - _distinct(lines, line_first) + 1) / (n_lines + 5)),
    ]
    return np.column_stack(columns)


@dataclass
class QualityModel:
    """Per class: mean, the triangular factor of the covariance, and its log determinant. Then the logistic curve."""

    means: np.ndarray
    factors: np.ndarray
    slope: float = 1.0
    offset: float = 0.0

    def differences(self, features: np.ndarray) -> np.ndarray:
        """Log density of each row among good texts less that among bad ones."""
        densities = []
        for mean, factor in zip(self.means, self.factors, strict=True):
            distances = np.linalg.solve(factor, (features - mean).T)
            densities.append(-0.5 * (distances**2).sum(axis=0) - np.log(np.diag(factor)).sum())
        return densities[1] - densities[0]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * self.differences(features) + self.offset, -30, 30)))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def store_features(documents: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """The id and the ``features`` of every document, stored in the work folder."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                found = text_features(block)
                places = np.arange(0, found.size + 1, len(FEATURES), dtype=np.int32)
                features = pa.ListArray.from_arrays(places, found.ravel())
                ids = batch.column(0).slice(block.first, block.last - block.first)
                yield pa.RecordBatch.from_arrays([ids, features], names=[id_column, "features"])

    spark = documents.sparkSession
    kind = documents.schema[id_column].dataType.simpleString()
    path = scratch_path(spark, "text-features")
    rows = documents.select(F.col(id_column), F.col(text_column))
    rows.mapInArrow(read, f"`{id_column}` {kind}, features array<double>").write.parquet(path)
    return spark.read.parquet(path)


def _class_moments(marked: DataFrame) -> dict[int, tuple[int, np.ndarray, np.ndarray]]:
    """Per class (0 bad, 1 good): texts, and the sums of their features and of all products of two."""
    size = len(FEATURES) + 1

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((2, size, size))
        for batch in batches:
            good = batch.column(0).to_numpy(zero_copy_only=False)
            rows = np.column_stack([np.ones(len(good)), _matrix(batch.column(1))])
            for k in (0, 1):
                sums[k] += rows[good == k].T @ rows[good == k]
        places = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(places), pa.array(sums.ravel()[places])], names=["place", "part"])

    parts = marked.mapInArrow(add, "place bigint, part double").groupBy("place").agg(F.sum("part").alias("total"))
    sums = np.zeros(2 * size * size)
    for row in parts.collect():
        sums[row.place] = row.total
    sums = sums.reshape(2, size, size)
    return {k: (int(round(sums[k, 0, 0])), sums[k, 0, 1:], sums[k, 1:, 1:]) for k in (0, 1)}


def _fit_curve(counts: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve through (class, bin) counts, by Newton's method with a weak pull to slope 1."""
    middles = np.append(CURVE_BINS[0], (np.append(CURVE_BINS[1:], CURVE_BINS[-1]) + CURVE_BINS) / 2)
    design = np.column_stack([middles, np.ones(len(middles))])
    curve, centre, pull = np.array([1.0, 0.0]), np.array([1.0, 0.0]), np.array([10.0, 0.1])
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(design @ curve, -30, 30)))
        slope = design.T @ (counts.sum(axis=0) * chance - counts[1]) + pull * (curve - centre)
        bend = (design.T * (counts.sum(axis=0) * chance * (1 - chance))) @ design + np.diag(pull)
        step = np.linalg.solve(bend, slope)
        curve = curve - step * min(1.0, 2.0 / max(np.abs(step).max(), 1e-12))
    return max(float(curve[0]), 0.01), float(curve[1])


def learn_quality(features: DataFrame, labels: DataFrame, id_column: str) -> QualityModel:
    """Fit the model to all rows of ``labels`` (id, 0 or 1) whose id has ``features``.

    Rows with a null id or label are left out, repeated ones count once. If a class
    has no text, both take the moments of all labelled texts, and every text
    scores alike.
    """
    known = labels.toDF("_id", "good").where("_id is not null and good in (0, 1)").distinct()
    marked = features.join(known, F.col(id_column) == F.col("_id")).select("good", "features")
    moments = _class_moments(marked)
    if not moments[0][0] or not moments[1][0]:
        same = np.zeros((2, len(FEATURES)))
        return QualityModel(same, np.stack([np.eye(len(FEATURES))] * 2))
    means = np.stack([total / n for n, total, _ in moments.values()])
    spreads = np.stack([
        products / n - np.outer(mean, mean) for (n, _, products), mean in zip(moments.values(), means, strict=True)
    ])
    sizes = np.array([n for n, _, _ in moments.values()])
    common = np.tensordot(sizes / sizes.sum(), spreads, 1)
    factors = []
    for spread in spreads:
        spread = (1 - TO_COMMON) * spread + TO_COMMON * common
        spread = (1 - TO_DIAGONAL) * spread + TO_DIAGONAL * np.diag(np.diag(spread))
        factors.append(np.linalg.cholesky(spread + 1e-4 * np.eye(len(spread))))
    model = QualityModel(means, np.stack(factors))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bins = np.searchsorted(CURVE_BINS, model.differences(_matrix(batch.column(1))))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bins)], names=["good", "bin"])

    counts = np.zeros((2, len(CURVE_BINS) + 1))
    for row in marked.mapInArrow(place, "good int, bin bigint").groupBy("good", "bin").count().collect():
        counts[row.good, row.bin] = row["count"]
    model.slope, model.offset = _fit_curve(counts)
    return model


def score_quality(features: DataFrame, model: QualityModel, id_column: str) -> DataFrame:
    """Per stored row its id, ``score`` (0 to 1) and ``predicted`` (1 from GOOD_FROM).

    Every row is scored on its own: repeated rows alike, null texts like empty ones.
    """
    kind = features.schema[id_column].dataType.simpleString()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = model.probabilities(_matrix(batch.column(1)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores)], names=[id_column, "score"])

    scored = features.select(F.col(id_column), "features").mapInArrow(score, f"`{id_column}` {kind}, score double")
    return scored.withColumn("predicted", (F.col("score") >= GOOD_FROM).cast("int"))


def document_quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document; a fifth of the documents is held out from learning."""
    features = store_features(corpus_table(spark, tables_dir, "documents"), "doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = corpus_table(spark, tables_dir, "labels").where(~held_out).select("doc_id", F.col("quality").cast("int"))
    scored = score_quality(features, learn_quality(features, labels, "doc_id"), "doc_id")
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")
