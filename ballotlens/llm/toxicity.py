"""Score texts for insults with a support vector machine on gapped letter sequences.

Two words are alike if they share sequences of three letters, in order but with up
to two others in between; each gap lowers the weight. So an insult is still found
with letters inserted, replaced or dropped, and so are words built on its stem.

Labelled sentences say only that a text holds an insult, not where. Words that occur
in many different surroundings, nearly all of them in toxic texts, are taken as
insults. A few hundred landmark words span the kernel's space (Nyström's method), a
linear machine is trained there, and the result collapses into one weight per letter
sequence. A text scores as its worst word, turned into a probability with the same
labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotlens.llm.inputs import corpus_table
from ballotlens.llm.words import IS_WORD_BYTE, TextBlock, text_blocks
from ballotlens.session import ensure_checkpoint_dir

# The machine is trained on at most this many labelled texts, chosen by a hash of their id.
MAX_TRAINING_TEXTS = 20_000
MAX_NEGATIVE_WORDS = 12_000
MAX_POSITIVE_WORDS = 2_000
LANDMARKS = 240
GAP_WEIGHT = 0.6
TOXIC_FROM = 0.7
NO_WORD = -2.0

# Second and third letter's distance from the first, and the sequence's weight.
SEQUENCES = [(a, b, GAP_WEIGHT ** (b - 2)) for b in (2, 3, 4) for a in range(1, b)]
_CODES = np.where(IS_WORD_BYTE, 37 + np.arange(256) % 27, 0)
_CODES[ord("a") : ord("z") + 1] = _CODES[ord("A") : ord("Z") + 1] = np.arange(1, 27)
_CODES[ord("0") : ord("9") + 1] = np.arange(27, 37)
TABLE_SIZE = 64**3


@dataclass
class Letters:
    """The words of a block, each with a space on either side, as letter codes."""

    codes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @classmethod
    def of(cls, block: TextBlock) -> Letters:
        data = np.append(np.insert(block.data, block.offsets[:-1], 0x20), np.uint8(0x20))
        offsets = block.offsets + np.arange(len(block.offsets))
        starts, ends, first = TextBlock(block.first, block.last, data, offsets).words()
        return cls(_CODES[data].astype(np.int32), starts - 1, ends, first)

    def sequences(self) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
        """Per shape of sequence: where it starts, its number and its weight."""
        codes, n = self.codes, len(self.codes)
        whole = np.ones(n, dtype=bool)
        for distance in (2, 3, 4):
            if n <= distance:
                return
            # All letters between the first and the last belong to a word.
            whole = whole[: n - distance] & (codes[distance - 1 : n - 1] > 0)
            at = np.flatnonzero(whole)
            for a, b, weight in SEQUENCES:
                if b == distance:
                    yield at, codes[at] * 4096 + codes[at + a] * 64 + codes[at + b], weight

    def sums(self, table: np.ndarray) -> np.ndarray:
        """Each word's weighted sum of table entries over its sequences, scaled by the word's length."""
        totals = np.zeros(len(self.codes) + 1)
        for at, numbers, weight in self.sequences():
            totals[at + 1] += weight * table[numbers]
        totals = np.cumsum(totals)
        lengths = self.ends - self.starts
        norms = sum(w * w * np.maximum(lengths + 1 - b, 0) for _, b, w in SEQUENCES)
        return (totals[self.ends] - totals[self.starts]) / np.sqrt(np.maximum(norms, 1))


def _letters(words: list[str]) -> Letters:
    return Letters.of(next(text_blocks(pa.array(words, pa.string()), 1 << 40)))


def train_machine(insults: list[str], harmless: list[str]) -> tuple[np.ndarray, float]:
    """The weight of every letter sequence, and the bias, from words of both classes."""
    step = max(1, len(insults) // (LANDMARKS // 2))
    landmarks = insults[::step][: LANDMARKS // 2]
    landmarks += harmless[:: max(1, len(harmless) // (LANDMARKS // 2))][: LANDMARKS // 2]
    words = _letters(insults + harmless)
    tables, kernel = [], np.empty((len(insults) + len(harmless), len(landmarks)))
    for k, landmark in enumerate(landmarks):
        letters, table = _letters([landmark]), np.zeros(TABLE_SIZE)
        for _, numbers, weight in letters.sequences():
            np.add.at(table, numbers, weight)
        lengths = letters.ends - letters.starts
        table /= np.sqrt(max(1, sum(w * w * max(int(lengths[0]) + 1 - b, 0) for _, b, w in SEQUENCES)))
        used = np.flatnonzero(table)
        tables.append((used, table[used]))
        kernel[:, k] = words.sums(table)
    between = np.vstack([_letters(landmarks).sums(_dense(t)) for t in tables])
    values, vectors = np.linalg.eigh((between + between.T) / 2 + 1e-6 * np.eye(len(landmarks)))
    projection = vectors / np.sqrt(np.maximum(values, 1e-3))
    labels = np.repeat([1.0, -1.0], [len(insults), len(harmless)])
    weights, bias = _fit_svm(kernel @ projection, labels)
    table = np.zeros(TABLE_SIZE)
    for (used, entries), weight in zip(tables, projection @ weights, strict=True):
        table[used] += weight * entries
    return table, bias


def _dense(entries: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    table = np.zeros(TABLE_SIZE)
    table[entries[0]] = entries[1]
    return table


def _fit_svm(points: np.ndarray, labels: np.ndarray, cost: float = 10.0) -> tuple[np.ndarray, float]:
    """A linear machine with squared hinge loss, both classes weighing the same, by Newton's method."""
    points = np.column_stack([points, np.ones(len(points))])
    costs = cost * np.where(labels > 0, 0.5 / (labels > 0).mean(), 0.5 / (labels < 0).mean())
    ridge = np.eye(points.shape[1])
    ridge[-1, -1] = 1e-6
    weights = np.zeros(points.shape[1])
    for _ in range(30):
        inside = labels * (points @ weights) < 1
        scaled = points[inside] * costs[inside, None]
        new = np.linalg.solve(ridge + scaled.T @ points[inside], scaled.T @ labels[inside])
        if np.allclose(new, weights, atol=1e-6):
            break
        weights = new
    return weights[:-1], float(weights[-1])


def _fit_probability(scores: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve through scored labels, with a rising slope."""
    points = np.column_stack([scores, np.ones(len(scores))])
    targets = np.where(labels > 0, (labels.sum() + 1) / (labels.sum() + 2), 1 / ((labels == 0).sum() + 2))
    curve = np.array([1.0, 0.0])
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(points @ curve, -30, 30)))
        spread = (chance * (1 - chance))[:, None] * points
        curve = curve - np.clip(np.linalg.solve(spread.T @ points + 1e-3 * np.eye(2), points.T @ (chance - targets)), -2, 2)
    return max(float(curve[0]), 0.1), float(curve[1])


@dataclass
class ToxicityModel:
    table: np.ndarray
    bias: float
    slope: float = 1.0
    offset: float = 0.0

    def worst_words(self, block: TextBlock) -> np.ndarray:
        letters = Letters.of(block)
        scores = letters.sums(self.table) + self.bias
        worst = np.full(len(letters.first) - 1, NO_WORD)
        filled = np.flatnonzero(np.diff(letters.first))
        if len(filled):
            worst[filled] = np.maximum.reduceat(scores, letters.first[filled])
        return worst

    def probabilities(self, block: TextBlock) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * self.worst_words(block) + self.offset, -30, 30)))


def _word_counts(marked: DataFrame) -> DataFrame:
    """Per lower-case word, in how many surroundings (up to 64) toxic and other texts have it."""
    words = F.filter(F.split(F.lower("text"), r"[\x20\x09-\x0D]+"), lambda w: w != "")
    pairs = F.transform(F.sequence(F.lit(1), F.size("w")), lambda i: F.struct(F.element_at("w", i).alias("word"), F.try_element_at("w", F.when(i > 1, i - 1).otherwise(-1)).alias("last")))
    rows = marked.select("toxic", words.alias("w")).where(F.size("w") > 0).select("toxic", F.explode(pairs).alias("p"))
    bit = F.expr("shiftleft(1L, cast(pmod(xxhash64(p.last), 64) as int))")
    counts = rows.groupBy(F.col("p.word").alias("word")).agg(
        F.bit_count(F.bit_or(F.when(F.col("toxic") == 1, bit).otherwise(F.lit(0)))).alias("n_toxic"),
        F.bit_count(F.bit_or(F.when(F.col("toxic") == 0, bit).otherwise(F.lit(0)))).alias("n_other"),
    )
    return counts.where(F.octet_length("word") <= 200)


def learn_toxicity(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train on ``labels`` (doc_id, toxic 0 or 1) and the texts of ``documents`` (doc_id, text).

    Only words, counts and scores come to the driver, all of bounded number.
    Without toxic or without other labels every text scores one half.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    chosen = labels.where("toxic in (0, 1)").select("doc_id", "toxic").dropna()
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_TRAINING_TEXTS)
    marked = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").where("text is not null").select("text", "toxic")
    shares = {r.toxic: r["count"] for r in marked.groupBy("toxic").count().collect()}
    if not shares.get(0) or not shares.get(1):
        return ToxicityModel(np.zeros(TABLE_SIZE), 0.0)
    share = shares[1] / (shares[0] + shares[1])
    counts = _word_counts(marked).checkpoint()
    tested = max(counts.where("n_toxic + n_other >= 3").count(), 1)
    # How much likelier the counts are with the word's own share of toxic texts than with the overall one.
    own = F.col("n_toxic") / (F.col("n_toxic") + F.col("n_other"))
    gain = F.col("n_toxic") * F.log(own / share) + F.when(own < 1, F.col("n_other") * F.log((1 - own) / (1 - share))).otherwise(0)
    insults = counts.where((own > 0.8) & (gain >= np.log(tested) + 2)).orderBy(F.desc(gain), "word").limit(MAX_POSITIVE_WORDS)
    insults = [r.word for r in insults.select("word").collect()]
    if not insults:
        return ToxicityModel(np.zeros(TABLE_SIZE), NO_WORD)
    harmless = counts.where("n_other > 0")
    common = harmless.orderBy(F.desc("n_other"), "word").limit(MAX_NEGATIVE_WORDS // 4)
    mixed = harmless.orderBy(F.xxhash64("word"), "word").limit(MAX_NEGATIVE_WORDS // 4)
    negatives = sorted({r.word for r in common.union(mixed).select("word").collect()} - set(insults))
    model = ToxicityModel(*train_machine(insults, negatives))
    # Harmless words that the first machine takes for insults are the ones to learn from next.
    hard = _scored(harmless.select("word"), "word", model, raw=True).orderBy(F.desc("score"), "word").limit(MAX_NEGATIVE_WORDS // 2)
    negatives = sorted(({r.word for r in hard.collect()} | set(negatives)) - set(insults))
    model = ToxicityModel(*train_machine(insults, negatives))
    scored = _scored(marked.select("toxic", "text"), "toxic", model, raw=True).toPandas()
    model.slope, model.offset = _fit_probability(scored["score"].to_numpy(), scored["toxic"].to_numpy())
    return model


def _scored(rows: DataFrame, key: str, model: ToxicityModel, raw: bool = False) -> DataFrame:
    """The first column of ``rows``, and the score of the last."""
    shared = rows.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(batch.num_columns - 1)):
                values = shared.value.worst_words(block) if raw else shared.value.probabilities(block)
                keys = batch.column(0).slice(block.first, block.last - block.first)
                yield pa.RecordBatch.from_arrays([keys, pa.array(values)], names=[key, "score"])

    return rows.mapInArrow(score, f"`{key}` {rows.schema[key].dataType.simpleString()}, score double")


def score_toxicity(documents: DataFrame, model: ToxicityModel, id_column: str, text_column: str) -> DataFrame:
    """Per document its id, ``score`` (0 to 1) and ``predicted``; texts without words, null ones included, score lowest."""
    scored = _scored(documents.select(F.col(id_column), F.col(text_column)), id_column, model)
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; a third of the documents is held out from training."""
    documents = corpus_table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = learn_toxicity(documents, corpus_table(spark, tables_dir, "labels").where(~held_out))
    scored = score_toxicity(documents, model, "doc_id", "text")
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")
