"""Keep documents that read like trusted text: fixed rules, then a likelihood ratio.

Words, punctuation runs and their pairs are hashed into buckets and counted twice:
over all documents, and over documents marked as trusted. A document's score is the
mean, over its n-grams, of the log ratio of both frequencies. Text made of n-grams
that trusted documents avoid scores well below zero, whatever its length; ordinary
text scores around zero. Documents below ``MIN_SCORE`` are rejected, and so are
those that fail the rules on length and repetition.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotlens.llm.inputs import corpus_table
from ballotlens.llm.words import IS_WORD_BYTE, SpanHasher, TextBlock, mix, text_blocks

BUCKETS = 1 << 16
# The trusted side is learned from at most this many trusted documents, chosen by a hash of their id.
MAX_TRUSTED = 50_000
# Mean log ratio per n-gram, in nats, from which a document is kept.
MIN_SCORE = -0.15
PRIOR_COUNT = 20
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20

_BYTES = np.arange(256)
_IS_SYMBOL = np.isin(_BYTES, list(b"#*$%&|<>"))
_STARTS_CHAR = (_BYTES & 0xC0) != 0x80
_KIND = np.where(IS_WORD_BYTE, 2, 0).astype(np.int8)  # 0 space, 1 letters and digits, 2 punctuation
_KIND[[*range(0x30, 0x3A), *range(0x41, 0x5B), 0x5F, *range(0x61, 0x7B), *range(0x80, 0x100)]] = 1

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _sums(values: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Sum of values in each stretch between places."""
    return np.diff(np.concatenate([[0], np.cumsum(values)])[places])


def _repeats(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per key: whether it occurs twice or more, and whether it repeats an earlier one."""
    order = np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    repeated, later = np.zeros(len(keys), dtype=bool), np.zeros(len(keys), dtype=bool)
    later[order[1:]] = same
    repeated[order[1:]] |= same
    repeated[order[:-1]] |= same
    return repeated, later


def measure(block: TextBlock) -> dict[str, np.ndarray]:
    """The MEASURES of each text of a block."""
    rows = np.arange(len(block.offsets) - 1)
    starts, ends, first = block.words()
    hasher = SpanHasher(block.data)
    inside = IS_WORD_BYTE[block.data]

    repeated_words = np.zeros(len(starts) + 1, dtype=np.int64)
    if len(starts) >= 5:
        words = hasher(starts, ends)
        owner = np.repeat(rows, np.diff(first))
        n = len(words) - 4
        whole = owner[:n] == owner[4:]
        keys = mix(owner[:n].astype(np.uint64))
        for j in range(5):
            keys = keys * np.uint64(0x9E3779B97F4A7C15) + words[j : j + n]
        at = np.flatnonzero(whole)
        at = at[_repeats(keys[at])[0]]
        np.add.at(repeated_words, at, 1)
        np.add.at(repeated_words, at + 5, -1)
    covered = np.cumsum(repeated_words)[:-1] > 0

    breaks = np.flatnonzero(block.data == 0x0A)
    line_starts = np.unique(np.concatenate([block.offsets[:-1], breaks + 1]))
    line_starts = line_starts[line_starts < len(block.data)]
    next_starts = np.append(line_starts[1:], len(block.data))
    line_ends = next_starts - (block.data[next_starts - 1] == 0x0A) if len(line_starts) else next_starts[:0]
    has_word = np.searchsorted(starts, next_starts[: len(line_starts)]) > np.searchsorted(starts, line_starts)
    line_starts, line_ends = line_starts[has_word], line_ends[has_word]
    line_owner = np.searchsorted(block.offsets, line_starts, side="right") - 1
    line_keys = hasher(line_starts, line_ends) * np.uint64(0x9E3779B97F4A7C15) + mix(line_owner.astype(np.uint64))
    return {
        "n_words": np.diff(first),
        "word_chars": _sums(inside & _STARTS_CHAR[block.data], block.offsets),
        "n_symbols": _sums(_IS_SYMBOL[block.data], block.offsets),
        "n_dup_lines": np.bincount(line_owner[_repeats(line_keys)[1]], minlength=len(rows)),
        "n_repeat_words": _sums(covered, first),
    }


def ngram_buckets(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all single tokens and token pairs, and the row of each."""
    kind = _KIND[block.data]
    change = np.concatenate([[True], kind[1:] != kind[:-1]]) if len(kind) else np.zeros(0, dtype=bool)
    change[block.offsets[block.offsets < len(kind)]] = True
    edges = np.flatnonzero(change)
    ends = np.append(edges[1:], len(kind))
    tokens = kind[edges] > 0
    edges, ends = edges[tokens], ends[: len(tokens)][tokens]
    hashes = SpanHasher(block.data)(edges, ends)
    owner = np.searchsorted(block.offsets, edges, side="right") - 1
    together = owner[1:] == owner[:-1]
    pairs = mix(hashes[:-1] * np.uint64(3) + hashes[1:])[together]
    return (np.concatenate([hashes, pairs]) % np.uint64(BUCKETS)).astype(np.int64), np.concatenate([owner, owner[1:][together]])


def learn_ratios(documents: DataFrame, trusted_ids: DataFrame, id_column: str, text_column: str) -> np.ndarray:
    """The log ratio of trusted to overall frequency for each bucket.

    Counts cover every document; ``trusted_ids`` (one column) marks the trusted
    ones, of which at most MAX_TRUSTED are used. PRIOR_COUNT further occurrences of
    each bucket count as evenly spread, so rare n-grams say little. Without any
    trusted document all ratios are zero.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, BUCKETS), dtype=np.int64)
        for batch in batches:
            trusted = np.array(batch.column(1).to_pylist(), dtype=bool)
            for block in text_blocks(batch.column(0)):
                buckets, owner = ngram_buckets(block)
                counts[0] += np.bincount(buckets, minlength=BUCKETS)
                counts[1] += np.bincount(buckets[trusted[block.first : block.last][owner]], minlength=BUCKETS)
        used = np.flatnonzero(counts[0])
        yield pa.RecordBatch.from_arrays(
            [pa.array(used), pa.array(counts[0][used]), pa.array(counts[1][used])], names=["bucket", "n_all", "n_trusted"]
        )

    ids = trusted_ids.toDF("_trusted_id").where("_trusted_id is not null").distinct()
    ids = ids.orderBy(F.xxhash64("_trusted_id"), "_trusted_id").limit(MAX_TRUSTED)
    rows = documents.select(F.col(id_column).alias("_id"), F.col(text_column).alias("_text"))
    marked = rows.join(F.broadcast(ids), F.col("_id") == F.col("_trusted_id"), "left")
    partial = marked.select("_text", F.col("_trusted_id").isNotNull().alias("_trusted")).mapInArrow(
        count, "bucket bigint, n_all bigint, n_trusted bigint"
    )
    totals = partial.groupBy("bucket").agg(F.sum("n_all").alias("n_all"), F.sum("n_trusted").alias("n_trusted")).toPandas()
    counts = np.zeros((2, BUCKETS))
    counts[:, totals["bucket"].to_numpy(dtype=np.int64)] = totals[["n_all", "n_trusted"]].to_numpy(dtype=float).T
    if not counts[1].any():
        return np.zeros(BUCKETS)
    share = counts[1].sum() / counts[0].sum()
    return np.log((counts[1] / share + PRIOR_COUNT) / (counts[0] + PRIOR_COUNT))


def judge(block: TextBlock, ratios: np.ndarray) -> dict[str, np.ndarray]:
    """Measures, score and verdict of each text. A text without tokens scores zero and fails the rules."""
    out = measure(block)
    buckets, owner = ngram_buckets(block)
    n = len(block.offsets) - 1
    out["score"] = np.bincount(owner, ratios[buckets], n) / np.maximum(np.bincount(owner, minlength=n), 1)
    failed = (out["n_words"] < MIN_WORDS) | (100 * out["n_repeat_words"] > MAX_REPEATED_PERCENT * out["n_words"])
    return out | {"base_failed": failed, "kept": ~failed & (out["score"] >= MIN_SCORE)}


def quality_report(documents: DataFrame, ratios: np.ndarray, id_column: str, text_column: str) -> DataFrame:
    """One row per document: its id, the measures, ``score``, ``base_failed`` and ``kept``.

    Null texts have no words. Repeated rows and null ids are judged like any others.
    """
    table = documents.sparkSession.sparkContext.broadcast(ratios)

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                found = judge(block, table.value)
                ids = batch.column(0).slice(block.first, block.last - block.first)
                yield pa.RecordBatch.from_arrays([ids, *map(pa.array, found.values())], names=[id_column, *found])

    kind = documents.schema[id_column].dataType.simpleString()
    columns = ", ".join(f"{name} bigint" for name in MEASURES)
    schema = f"`{id_column}` {kind}, {columns}, score double, base_failed boolean, kept boolean"
    return documents.select(F.col(id_column), F.col(text_column)).mapInArrow(report, schema)


def keep_good_documents(documents: DataFrame, ratios: np.ndarray, text_column: str) -> DataFrame:
    """The documents that are kept, with all their columns."""
    table = documents.sparkSession.sparkContext.broadcast(ratios)
    place = documents.columns.index(text_column)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(place)):
                kept = pa.array(judge(block, table.value)["kept"])
                yield batch.slice(block.first, block.last - block.first).filter(kept)

    return documents.mapInArrow(keep, documents.schema)


def trusted_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return corpus_table(spark, tables_dir, "labels").where("quality = 1").select("doc_id")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality verdict on every document, with labelled good documents as the trusted side."""
    documents = corpus_table(spark, tables_dir, "documents")
    ratios = learn_ratios(documents, trusted_documents(spark, tables_dir), "doc_id", "text")
    return quality_report(documents, ratios, "doc_id", "text")
