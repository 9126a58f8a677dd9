"""Rank all documents for many items at once by the rare words that they share.

Items often have words in common. ``SharingPlan`` finds sets of terms that several
items hold and turns them into nodes of a graph: each node adds up two others, the
leaves are single terms. For a block of documents every node is worked out once, as
one row of partial scores, and each item adds up the few nodes that are left of it.

Documents are read once. What they hold of the items' terms is stored in the work
folder; statistics and scores come from there. Many items are taken in batches of
``BATCH_BYTES`` of text, so the plan that goes to all executors is of bounded size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ballotlens.llm.inputs import corpus_table
from ballotlens.llm.words import LOWER_BYTE_CODES, SpanHasher, TextBlock, text_blocks
from ballotlens.session import scratch_path

TOP = 20
BATCH_BYTES = 4 << 20
# Partial scores held at once while documents are scored.
BLOCK_CELLS = 4 << 20
# The best documents of an item are merged in this many groups first.
MERGE_GROUPS = 64

_BYTES = np.arange(256)
LOWER = np.where((_BYTES >= 0x41) & (_BYTES <= 0x5A), _BYTES + 32, _BYTES).astype(np.uint8)
IS_TERM_BYTE = ((LOWER >= 0x61) & (LOWER <= 0x7A)) | ((_BYTES >= 0x30) & (_BYTES <= 0x39)) | (_BYTES >= 0x80)


class Vocabulary:
    """Different terms as bytes, found by hash and then compared in full."""

    def __init__(self, terms: list[bytes]):
        self.data = np.frombuffer(b"".join(terms), dtype=np.uint8)
        self.ends = np.cumsum([len(t) for t in terms], dtype=np.int64)
        self.starts = np.concatenate([[0], self.ends[:-1]]).astype(np.int64)
        hashes = SpanHasher(self.data, LOWER_BYTE_CODES)(self.starts, self.ends)
        self.order = np.argsort(hashes, kind="stable")
        self.hashes = hashes[self.order]

    def find(self, block: TextBlock, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The number of the term in each span of a block, or -1."""
        found = np.full(len(starts), -1)
        if not len(self.hashes) or not len(starts):
            return found
        hashes = SpanHasher(block.data, LOWER_BYTE_CODES)(starts, ends)
        places = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        at = np.flatnonzero(self.hashes[places] == hashes)
        terms = self.order[places[at]]
        sizes = ends[at] - starts[at]
        alike = sizes == self.ends[terms] - self.starts[terms]
        at, terms, sizes = at[alike], terms[alike], sizes[alike]
        if not len(at):
            return found
        edges = np.cumsum(sizes)
        steps = np.arange(edges[-1]) - np.repeat(edges - sizes, sizes)
        same = LOWER[block.data[np.repeat(starts[at], sizes) + steps]] == self.data[np.repeat(self.starts[terms], sizes) + steps]
        equal = np.logical_and.reduceat(same, edges - sizes)
        found[at[equal]] = terms[equal]
        return found


def text_terms(text: str | None) -> list[bytes]:
    """All terms of one text: runs of letters and digits, A to Z in lower case."""
    out = []
    for block in text_blocks(pa.array([text], pa.string())):
        data = LOWER[block.data].tobytes()
        starts, ends, _ = block.words(IS_TERM_BYTE)
        out += [data[a:b] for a, b in zip(starts, ends, strict=True)]
    return out


@dataclass
class SharingPlan:
    """How to add up terms so that what items share is added once.

    ``levels`` holds the pairs of nodes that each round adds; ``left`` lists the
    nodes that make up each item, which starts at its place in ``first``.
    """

    n_terms: int
    left: np.ndarray
    first: np.ndarray
    levels: list[tuple[np.ndarray, np.ndarray]] = field(default_factory=list)

    @classmethod
    def of(cls, items: list[list[int]], n_terms: int) -> SharingPlan:
        """Join neighbours that two or more items have, until none is left.

        Each item lists its terms by how many items hold them, so common sets stand together.
        """
        held = np.bincount([t for terms in items for t in set(terms)], minlength=n_terms) if items else np.zeros(n_terms)
        place = np.lexsort((np.arange(n_terms), -held)).argsort()
        nodes = np.array([t for terms in items for t in sorted(terms, key=place.__getitem__)], dtype=np.int64)
        owner = np.repeat(np.arange(len(items)), [len(terms) for terms in items])
        n_nodes, levels = n_terms, []
        while len(nodes) > 1:
            together = owner[1:] == owner[:-1]
            pairs, kinds, counts = np.unique(nodes[:-1] * n_nodes + nodes[1:], return_inverse=True, return_counts=True)
            counts = np.bincount(kinds[together], minlength=len(pairs))
            # Overlapping pairs: the more frequent one goes first, then the lower number, then the left one.
            rank = np.lexsort((np.arange(len(pairs)), -counts)).argsort()[kinds]
            rank[~together | (counts[kinds] < 2)] = len(pairs)
            around = np.concatenate([[len(pairs)], rank, [len(pairs)]])
            chosen = (rank < len(pairs)) & (rank < around[:-2]) & (rank <= around[2:])
            chosen &= (np.bincount(kinds[chosen], minlength=len(pairs)) >= 2)[kinds]
            at = np.flatnonzero(chosen)
            if not len(at):
                break
            new, numbers = np.unique(kinds[at], return_inverse=True)
            levels.append((pairs[new] // n_nodes, pairs[new] % n_nodes))
            nodes[at] = n_nodes + numbers
            n_nodes += len(new)
            nodes, owner = np.delete(nodes, at + 1), np.delete(owner, at + 1)
        return cls(n_terms, nodes, np.searchsorted(owner, np.arange(len(items) + 1)), levels)

    @property
    def n_nodes(self) -> int:
        return self.n_terms + sum(len(a) for a, _ in self.levels)

    def add_up(self, terms: np.ndarray) -> np.ndarray:
        """Scores of all items (rows) from the parts that single terms add (rows), for some documents (columns)."""
        nodes = np.empty((self.n_nodes, terms.shape[1]), dtype=np.int64)
        nodes[: self.n_terms] = terms
        n = self.n_terms
        for a, b in self.levels:
            np.add(nodes[a], nodes[b], out=nodes[n : n + len(a)])
            n += len(a)
        scores = np.zeros((len(self.first) - 1, terms.shape[1]), dtype=np.int64)
        filled = np.flatnonzero(np.diff(self.first))
        if len(filled):
            scores[filled] = np.add.reduceat(nodes[self.left], self.first[filled], axis=0)
        return scores


def store_matches(documents: DataFrame, vocabulary: Vocabulary, id_column: str, text_column: str) -> DataFrame:
    """Per document with terms, stored in the work folder: id, ``n_terms``, and which ``terms`` it has how often (``times``)."""
    spark = documents.sparkSession
    shared = spark.sparkContext.broadcast(vocabulary)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = max(len(shared.value.hashes), 1)
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                starts, ends, first = block.words(IS_TERM_BYTE)
                terms = shared.value.find(block, starts, ends)
                rows = np.repeat(np.arange(len(first) - 1), np.diff(first))
                keys, times = np.unique((rows * size + terms)[terms >= 0], return_counts=True)
                places = np.searchsorted(keys, np.arange(len(first)) * size).astype(np.int32)
                lists = [pa.ListArray.from_arrays(places, x.astype(np.int32)) for x in (keys % size, times)]
                ids = batch.column(0).slice(block.first, block.last - block.first)
                found = pa.RecordBatch.from_arrays([ids, pa.array(np.diff(first)), *lists], names=["id", "n_terms", "terms", "times"])
                yield found.filter(pa.array(np.diff(first) > 0))

    path = scratch_path(spark, "term-matches")
    rows = documents.where(F.col(id_column).isNotNull()).select(F.col(id_column).cast("long"), F.col(text_column))
    rows.mapInArrow(read, "id long, n_terms long, terms array<int>, times array<int>").write.parquet(path)
    return spark.read.parquet(path)


def _weights(n_documents: int, held_by: np.ndarray) -> np.ndarray:
    """How much a match of each term is worth, by the number of documents that hold it."""
    return np.array([math.floor(1000 * math.log((2 * n_documents + 2) / (2 * n + 1))) for n in held_by.tolist()], dtype=np.int64)


class BestDocuments:
    """The ``top`` best documents of each item so far; equal scores go by smaller id."""

    def __init__(self, n_items: int, top: int):
        self.top = top
        self.items = self.scores = self.ids = np.zeros(0, dtype=np.int64)
        self.needed = np.ones(n_items, dtype=np.int64)

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        items, documents = np.nonzero(scores >= self.needed[:, None])
        items = np.concatenate([self.items, items])
        found = np.concatenate([self.scores, scores[items[len(self.items) :], documents]])
        ids = np.concatenate([self.ids, ids[documents]])
        order = np.lexsort((ids, -found, items))
        items = items[order]
        rank = np.arange(len(items)) - np.searchsorted(items, items)
        order, last = order[rank < self.top], order[rank == self.top - 1]
        self.needed[items[rank == self.top - 1]] = found[last]
        self.items, self.scores, self.ids = items[rank < self.top], found[order], ids[order]


def _rank(found: DataFrame, keys: list[str], top: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)


def _search_batch(documents: DataFrame, items: list[tuple[int, str | None]], id_column: str, text_column: str, top: int) -> DataFrame:
    """The best documents for numbered items: item, doc_id, score, rank."""
    texts = [text_terms(text) for _, text in items]
    numbers = {term: k for k, term in enumerate(sorted({t for terms in texts for t in terms}))}
    plan = SharingPlan.of([[numbers[t] for t in terms] for terms in texts], len(numbers))
    matches = store_matches(documents, Vocabulary(list(numbers)), id_column, text_column)
    sizes = matches.agg(F.count("*").alias("n"), F.sum("n_terms").alias("n_terms")).first()
    n_documents, n_all_terms = sizes.n, sizes.n_terms or 1
    held_by = np.zeros(len(numbers), dtype=np.int64)
    for row in matches.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        held_by[row.term] = row["count"]
    shared = documents.sparkSession.sparkContext.broadcast((plan, _weights(n_documents, held_by), [k for k, _ in items]))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        plan, weights, keys = shared.value
        best = BestDocuments(len(keys), top)
        step = max(16, BLOCK_CELLS // (plan.n_nodes + len(plan.left) + 1))
        for batch in batches:
            for start in range(0, batch.num_rows, step):
                part = batch.slice(start, step)
                ids, n_terms = (part.column(k).to_numpy() for k in (0, 1))
                terms, times = (part.column(k).flatten().to_numpy().astype(np.int64) for k in (2, 3))
                columns = np.repeat(np.arange(len(ids)), part.column(2).value_lengths().to_numpy())
                # Longer documents than the average count a match less.
                length = 100 - 25 + 25 * n_terms * n_documents // n_all_terms
                parts = np.zeros((plan.n_terms, len(ids)), dtype=np.int64)
                parts[terms, columns] = weights[terms] * (1_000_000_000 * times // (1000 * times + 12 * length[columns]))
                best.add(plan.add_up(parts), ids)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.array(keys, dtype=np.int64)[best.items]), pa.array(best.ids), pa.array(best.scores)],
            names=["item", "doc_id", "score"],
        )

    found = matches.mapInArrow(score, "item long, doc_id long, score long")
    group = F.pmod(F.xxhash64("doc_id"), F.lit(MERGE_GROUPS))
    return _rank(_rank(found.withColumn("group", group), ["item", "group"], top), ["item"], top)


def search_documents(
    documents: DataFrame, items: DataFrame, item_column: str, id_column: str, text_column: str, top: int = TOP
) -> DataFrame:
    """The ``top`` documents for each item: the item's id, rank, doc_id, score.

    A document scores for each of the item's terms, repeats included: more for terms
    that few documents hold, for many occurrences, and in short documents. Only
    scores above 0 count; equal scores go by smaller document id.

    Rows of ``items`` with one id are one item with all their terms. Null texts have
    no terms. Documents with a null id are left out, repeated ones rank side by side.
    """
    spark = items.sparkSession
    path = scratch_path(spark, "search-items")
    texts = items.groupBy(F.col(item_column).alias("item_id")).agg(F.array_join(F.sort_array(F.collect_list(text_column)), " ").alias("text"))
    texts.withColumn("item", F.xxhash64("item_id")).write.parquet(path)
    stored = spark.read.parquet(path)
    n_batches = -(-(stored.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BATCH_BYTES)
    found = spark.createDataFrame([], "item long, doc_id long, score long, rank int")
    for k in range(n_batches):
        batch = stored.where(F.pmod("item", F.lit(n_batches)) == k).select("item", "text").orderBy("item").collect()
        found = found.union(_search_batch(documents, batch, id_column, text_column, top).select(found.columns))
    named = found.join(stored.select("item", F.col("item_id").alias(item_column)), "item")
    return named.select(item_column, "rank", "doc_id", "score")


def benchmark_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The best documents for every benchmark item."""
    documents, items = (corpus_table(spark, tables_dir, name) for name in ("documents", "benchmark"))
    return search_documents(documents, items.select("item_id", "text"), "item_id", "doc_id", "text")
