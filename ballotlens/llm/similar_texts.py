"""Exact similarity join of documents on their sets of five-word shingles.

Two documents are linked if their sets have a Jaccard similarity of at least 0.8.
Equal sets are joined first and go on as one. Similar sets must share one of their
rarest shingles, which gives blocks of candidates. Inside a block each set is a
point: its shingles are hashed into groups and counted. The sum over groups of the
smaller count bounds the overlap of two sets, and, with a tree node's largest counts,
of a set and all sets below the node. Larger sets have more groups, about one or two
for each of their shingles, so hardly any pair passes that is not similar. Those that do
are compared exactly.

Most links of a large group of near copies follow from others. So every set is first
compared with one set of each of its blocks, and then with the sets of one block, where
a link is only looked for between sets that are not connected yet. What is left of all
blocks after that is searched for pairs of different components, so no link between
them is missed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ballotlens.llm.components import connected_components
from ballotlens.llm.inputs import corpus_table
from ballotlens.llm.words import LOWER_BYTE_CODES, SpanHasher, mix, shingle_hashes, text_blocks
from ballotlens.session import bounded_broadcast, ensure_checkpoint_dir

SHINGLE_WORDS = 5
# Sums of powers tell short words apart, but not all regular patterns of a thousand letters.
LONG_WORD = 255
# The number of groups is a power of two in these limits; counts for fewer groups are sums of those for more.
MIN_GROUPS, MAX_GROUPS = 256, 4096
LEAF_SIZE = 32
COUNTERS = 1 << 20
# The largest group count; it stands for any number from there on.
MANY = 2**8 - 1
ANY_NUMBER = 2**30
# Sets that are linked among each other in one task; larger blocks are cut.
LINKED_SETS = 4096
# Numbers held by one tree. Very large blocks use fewer groups.
TREE_CELLS = 1 << 26


def shingle_sets(column: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """The number of each text and its sorted set of shingle hashes."""
    for block in text_blocks(column):
        starts, ends, first = block.words()
        words = SpanHasher(block.data, LOWER_BYTE_CODES)(starts, ends)
        for k in np.flatnonzero(ends - starts > LONG_WORD).tolist():
            text = block.data[starts[k] : ends[k]].tobytes().lower()
            words[k] = int.from_bytes(hashlib.blake2b(text, digest_size=8).digest())
        hashes, places = shingle_hashes(words, first, SHINGLE_WORDS)
        for row in range(block.last - block.first):
            yield block.first + row, np.unique(hashes[places[row] : places[row + 1]])


def _group_counts(shingles: np.ndarray) -> bytes:
    """The counts, each as that many set bits and a clear one: most are 0 or 1, and they are shuffled with each set."""
    groups = min(max(1 << len(shingles).bit_length(), MIN_GROUPS), MAX_GROUPS)
    counts = np.bincount((shingles >> np.uint64(40)).astype(np.int64) % groups, minlength=groups)
    ends = np.cumsum(np.minimum(counts, MANY) + 1)
    bits = np.ones(ends[-1], dtype=np.uint8)
    bits[ends - 1] = 0
    return np.packbits(bits).tobytes()


def _read_counts(packed: bytes) -> np.ndarray:
    """What ``_group_counts`` packed. The last byte may end in up to seven more clear bits."""
    clear = np.flatnonzero(np.unpackbits(np.frombuffer(packed, dtype=np.uint8)) == 0)
    return np.diff(clear[: 1 << (len(clear).bit_length() - 1)], prepend=-1) - 1


def _digest(shingles: np.ndarray) -> int:
    """A hash of the whole set."""
    return int(mix(shingles + np.uint64(len(shingles))).sum(dtype=np.uint64).astype(np.int64))


def common_shingles(texts: DataFrame) -> np.ndarray:
    """For each of COUNTERS hash values, how often shingles beyond the usual number have it.

    Counts cover all texts. Each task sends only counters that stand out from
    its own average, so what is shuffled and kept has a fixed size.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNTERS, dtype=np.int64)
        for batch in batches:
            held, size = [], 0
            for _, shingles in shingle_sets(batch.column(0)):
                held.append(shingles)
                size += len(shingles)
                if size > COUNTERS:
                    counts += np.bincount((np.concatenate(held) % np.uint64(COUNTERS)).astype(np.int64), minlength=COUNTERS)
                    held, size = [], 0
            if held:
                counts += np.bincount((np.concatenate(held) % np.uint64(COUNTERS)).astype(np.int64), minlength=COUNTERS)
        usual = counts.mean()
        high = np.flatnonzero(counts > usual + 5 * np.sqrt(usual) + 5)
        yield pa.RecordBatch.from_arrays([pa.array(high), pa.array(counts[high])], names=["counter", "n"])

    rows = texts.mapInArrow(count, "counter bigint, n bigint").groupBy("counter").agg(F.sum("n").alias("n")).toPandas()
    out = np.zeros(COUNTERS, dtype=np.uint32)
    out[rows["counter"].to_numpy(dtype=np.int64)] = np.minimum(rows["n"].to_numpy(dtype=np.int64), 2**32 - 1)
    return out


def _signatures(texts: DataFrame, common: np.ndarray) -> DataFrame:
    """Per text: a digest of its shingle set, its size, its group counts, and its rarest shingles, of which similar sets share one."""
    shared = texts.sparkSession.sparkContext.broadcast(common)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests, sizes, rare, counts = [], [], [], []
            for _, shingles in shingle_sets(batch.column(1)):
                n = len(shingles)
                order = np.lexsort((shingles, shared.value[(shingles % np.uint64(COUNTERS)).astype(np.int64)]))
                digests.append(_digest(shingles))
                counts.append(_group_counts(shingles))
                sizes.append(n)
                rare.append(shingles[order[: n - (4 * n + 4) // 5 + 1 if n else 0]].astype(np.int64))
            places = np.concatenate([[0], np.cumsum([len(r) for r in rare])]).astype(np.int32)
            lists = pa.ListArray.from_arrays(places, pa.array(np.concatenate(rare) if rare else np.zeros(0, dtype=np.int64)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(digests, pa.int64()), pa.array(sizes, pa.int64()), lists, pa.array(counts, pa.binary())],
                names=["id", "digest", "n_shingles", "rare", "counts"],
            )

    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(sign, f"id {kind}, digest bigint, n_shingles bigint, rare array<bigint>, counts binary")


def _full_sets(texts: DataFrame) -> DataFrame:
    """The shingles of each row (set_key, digest, text) whose text has a set with that digest."""

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(2), 1 << 20):
                keys, digests, texts = (c.slice(block.first, block.last - block.first) for c in batch.columns)
                found = zip(keys.to_pylist(), digests.to_pylist(), (s for _, s in shingle_sets(texts)), strict=True)
                rows = [(k, s.astype(np.int64)) for k, digest, s in found if _digest(s) == digest]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([k for k, _ in rows], pa.int64()), pa.array([s for _, s in rows], pa.list_(pa.int64()))],
                    names=["set_key", "shingles"],
                )

    return texts.mapInArrow(expand, "set_key bigint, shingles array<bigint>")


def _points(counts: list[bytes]) -> np.ndarray:
    """Group counts as rows, all for the number of groups that the smallest set has, or fewer."""
    counts = [_read_counts(row) for row in counts]
    groups = min(map(len, counts), default=MIN_GROUPS)
    while groups > MIN_GROUPS and groups * len(counts) > TREE_CELLS:
        groups //= 2
    points = np.empty((len(counts), groups), dtype=np.int32)
    for k, row in enumerate(counts):
        held = np.where(row == MANY, ANY_NUMBER, row).reshape(-1, groups).sum(axis=0)
        points[k] = np.minimum(held, ANY_NUMBER)
    return points


class CountTree:
    """An R-tree over group counts; nodes keep the largest counts and the smallest set below them."""

    def __init__(self, counts: np.ndarray, sizes: np.ndarray, owners: np.ndarray):
        self.counts, self.sizes, self.owners = counts, sizes, owners
        self.root = self._node(np.arange(len(counts)))

    def _node(self, members: np.ndarray) -> tuple:
        counts = self.counts[members]
        owner = self.owners[members[0]] if (self.owners[members] == self.owners[members[0]]).all() else None
        below = ()
        if len(members) > LEAF_SIZE:
            widest = int((counts.max(axis=0) - counts.min(axis=0)).argmax())
            order = members[np.argsort(counts[:, widest], kind="stable")]
            below = (self._node(order[: len(order) // 2]), self._node(order[len(order) // 2 :]))
        return counts.max(axis=0), int(self.sizes[members].min()), int(members.min()), owner, members, below

    def partners(self, k: int) -> np.ndarray:
        """Earlier points of other owners that may reach the similarity with point k."""
        found, open_nodes = [], [self.root]
        while open_nodes:
            most, least_size, first, owner, members, below = open_nodes.pop()
            if first >= k or owner == self.owners[k]:
                continue
            if 9 * np.minimum(most, self.counts[k]).sum(dtype=np.int64) < 4 * (least_size + self.sizes[k]):
                continue
            if below:
                open_nodes += below
                continue
            members = members[(members < k) & (self.owners[members] != self.owners[k])]
            overlap = np.minimum(self.counts[members], self.counts[k]).sum(axis=1, dtype=np.int64)
            found.append(members[9 * overlap >= 4 * (self.sizes[members] + self.sizes[k])])
        return np.concatenate(found) if found else np.zeros(0, dtype=np.int64)


def _joining(tree: CountTree, is_link: Callable[[int, int], bool]) -> Iterator[tuple[int, int]]:
    """Points of the tree that connect owners through links, one link for each connection."""
    above = {owner: owner for owner in tree.owners.tolist()}

    def top(k: int) -> int:
        owner = int(tree.owners[k])
        while above[owner] != owner:
            above[owner] = owner = above[above[owner]]
        return owner

    for k in range(len(tree.owners)):
        for i in tree.partners(k).tolist():
            if top(i) != top(k) and is_link(i, k):
                above[top(i)] = top(k)
                yield i, k


def _unconnected_pairs(blocks: DataFrame, all_pairs: bool = True) -> DataFrame:
    """Pairs of sets in one block and different components that pass the overlap bound.

    Without ``all_pairs``, only as many as connect all that such pairs would connect.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, held = None, []
        seen: set[tuple[int, int]] = set()

        def close() -> pa.RecordBatch:
            keys, owners, sizes, counts = zip(*held, strict=True)
            tree = CountTree(_points(counts), np.array(sizes), np.array(owners))
            if all_pairs:
                places = ((i, k) for k in range(len(keys)) for i in tree.partners(k).tolist())
            else:
                places = _joining(tree, lambda i, k: True)
            pairs = {(max(keys[i], keys[k]), min(keys[i], keys[k])) for i, k in places}
            new = list(pairs - seen)
            if len(seen) > 200_000:
                seen.clear()
            seen.update(new)
            return pa.RecordBatch.from_arrays([pa.array([p[j] for p in new], pa.int64()) for j in (0, 1)], names=["a", "b"])

        for batch in batches:
            for key, *row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if key != current and held:
                    yield close()
                    held = []
                current = key
                held.append(row)
        if held:
            yield close()

    ordered = blocks.select("key", "set_key", "component", "n_shingles", "counts").repartition("key").sortWithinPartitions("key")
    return ordered.mapInArrow(search, "a bigint, b bigint").distinct()


def _mixed_blocks(members: DataFrame, links: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(key, set_key, component, n) of blocks with several components, and the components (node, component)."""
    connected = connected_components(links)
    placed = members.join(connected, F.col("set_key") == F.col("node"), "left").select(
        "key", "set_key", F.coalesce("component", "set_key").alias("component")
    )
    block = Window.partitionBy("key")
    mixed = placed.select("*", F.min("component").over(block).alias("low"), F.max("component").over(block).alias("high"), F.count("*").over(block).alias("n"))
    return mixed.where("low < high").drop("low", "high").checkpoint(), connected


def _links_in_one_block(mixed: DataFrame, sets: DataFrame, texts: DataFrame) -> DataFrame:
    """Links (a, b) that connect sets of one block. Each set takes part in its largest block, so it moves once."""
    largest = mixed.groupBy("set_key", "component").agg(F.max(F.struct("n", "key")).alias("block"))
    part = F.pmod(F.xxhash64("set_key"), F.ceil(F.col("block.n") / LINKED_SETS))
    chosen = largest.select("set_key", "component", F.xxhash64("block.key", part).alias("key")).checkpoint()
    # Only sets that may have a link there are read again.
    pairs = _unconnected_pairs(chosen.join(sets, "set_key"), all_pairs=False).checkpoint()
    chosen = chosen.join(pairs.select(F.col("a").alias("set_key")).union(pairs.select("b")).distinct(), "set_key")
    wanted = bounded_broadcast(sets.select("set_key", "digest", F.col("first_id").alias("id")).join(chosen, "set_key").select("set_key", "digest", "id"))
    full = _full_sets(texts.join(wanted, "id").select("set_key", "digest", "text")).dropDuplicates(["set_key"])

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, held = None, []

        def close() -> pa.RecordBatch:
            keys, owners, shingles = zip(*held, strict=True)
            sizes = np.array([len(s) for s in shingles])
            tree = CountTree(_points([_group_counts(s) for s in shingles]), sizes, np.array(owners))
            enough = lambda i, k: 9 * len(np.intersect1d(shingles[i], shingles[k], True)) >= 4 * (sizes[i] + sizes[k])
            found = [(keys[k], keys[i]) for i, k in _joining(tree, enough)]
            return pa.RecordBatch.from_arrays([pa.array([f[j] for f in found], pa.int64()) for j in (0, 1)], names=["a", "b"])

        for batch in batches:
            rows = zip(*(batch.column(k).to_pylist() for k in range(3)), batch.column(3), strict=True)
            for key, set_key, component, shingles in rows:
                if key != current and held:
                    yield close()
                    held = []
                current = key
                held.append((set_key, component, shingles.values.to_numpy().view(np.uint64)))
        if held:
            yield close()

    rows = full.join(bounded_broadcast(chosen), "set_key").select("key", "set_key", "component", "shingles")
    return rows.repartition("key").sortWithinPartitions("key").mapInArrow(link, "a bigint, b bigint").checkpoint()


def _within_bound(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs whose group counts allow the similarity."""

    def test(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                both = zip(batch.column(3).to_pylist(), batch.column(4).to_pylist(), strict=True)
                overlap = np.array([np.minimum(*_points([a, b])).sum(dtype=np.int64) for a, b in both])
                yield batch.filter(pa.array(9 * overlap >= 4 * batch.column(2).to_numpy())).select(["a", "b"])

    side = lambda name: sets.select(F.col("set_key").alias(name), F.col("n_shingles").alias(f"n_{name}"), F.col("counts").alias(f"of_{name}"))
    joined = pairs.join(side("a"), "a").join(side("b"), "b")
    return joined.select("a", "b", (F.col("n_a") + F.col("n_b")).alias("n"), "of_a", "of_b").mapInArrow(test, "a bigint, b bigint")


def _similar(pairs: DataFrame, sets: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs whose sets reach the similarity. Only texts of sets in a pair are read into sets again."""
    pairs = pairs.checkpoint()
    keys = pairs.select(F.col("a").alias("set_key")).union(pairs.select("b")).distinct()
    wanted = bounded_broadcast(sets.select("set_key", "digest", F.col("first_id").alias("id")).join(keys, "set_key").checkpoint())
    full = _full_sets(texts.join(wanted, "id").select("set_key", "digest", "text")).checkpoint()
    side = lambda name: full.select(F.col("set_key").alias(name), F.col("shingles").alias(f"of_{name}"))
    both = F.size(F.array_intersect("of_a", "of_b"))
    near = pairs.join(side("a"), "a").join(side("b"), "b").where(9 * both >= 4 * (F.size("of_a") + F.size("of_b")))
    return near.select("a", "b").distinct().checkpoint()


def _blocks(sets: DataFrame) -> DataFrame:
    """(key, set_key, centre): sets that share a rare shingle and follow each other in size without a gap.

    Similar sets differ in size by a quarter at most, so a larger gap ends a block.
    The rarest shingle that two similar sets share is among the first ninth of the smaller
    set, so a set in which it comes later stays only if such a smaller one is there.
    """
    by_size = Window.partitionBy("shingle").orderBy("n_shingles", "set_key")
    rows = sets.select(F.posexplode("rare").alias("place", "shingle"), "set_key", "n_shingles")
    # Forty bits tell shingles apart well enough here, and there is one row for each.
    rows = rows.select(F.shiftright("shingle", 24).alias("shingle"), "set_key", "n_shingles", (9 * F.col("place") <= F.col("n_shingles")).alias("early"))
    gap = 5 * F.lag("n_shingles", 1, 0).over(by_size) < 4 * F.col("n_shingles")
    rows = rows.withColumn("gap", gap.cast("int")).withColumn("run", F.sum("gap").over(by_size))
    run = Window.partitionBy("shingle", "run")
    rows = rows.withColumn("least", F.min(F.when(F.col("early"), F.col("n_shingles"))).over(run)).where("n_shingles >= least")
    rows = rows.withColumn("centre", F.min("set_key").over(run)).withColumn("last", F.max("set_key").over(run))
    # Sets with a passage in common share many shingles. Blocks with the same members have the same key, and one is enough.
    digests = [F.bit_xor(F.xxhash64("set_key", F.lit(salt))).over(run) for salt in (0, 1)]
    rows = rows.withColumn("key", F.xxhash64(*digests))
    return rows.where("centre < last").select("key", "set_key", "centre").distinct()


def _row_key(id_column: str, text_column: str) -> Column:
    """A row's id and text hash, never null as a whole. Rows without an id rank last."""
    return F.struct(F.col(id_column).isNull().alias("no_id"), F.col(id_column).alias("id"), F.xxhash64(text_column).alias("text_key"))


def _one_of_each_set(signed: DataFrame) -> DataFrame:
    """One row of each set, with ``first_id``, the smallest id that has it. Only digests are shuffled, as most sets occur once.

    Its row number becomes the ``set_key``: numbers of rows that follow each other take
    little room in a shuffle, where digests can't be compressed.
    """
    copies = signed.groupBy("digest").agg(F.min("id").alias("first_id"), F.min("row").alias("first_row"), F.count("*").alias("n")).where("n > 1")
    marked = signed.join(bounded_broadcast(copies.drop("n").checkpoint()), "digest", "left").where("first_row is null or row = first_row")
    return marked.select(F.col("row").alias("set_key"), "digest", F.coalesce("first_id", "id").alias("first_id"), "n_shingles", "counts", "rare")


def _group_rows(texts: DataFrame) -> DataFrame:
    """Per row of ``texts`` (id, text), with ids from ``_row_key``: id, ``n_shingles`` and ``first``, the smallest id that its links reach."""
    ensure_checkpoint_dir(texts.sparkSession)
    signed = _signatures(texts, common_shingles(texts.select("text"))).withColumn("row", F.monotonically_increasing_id()).checkpoint()
    sets = _one_of_each_set(signed.where("n_shingles > 0"))
    members = _blocks(sets).checkpoint()
    sets = sets.drop("rare").checkpoint()

    tested = members.select(F.col("set_key").alias("a"), F.col("centre").alias("b")).where("a <> b").distinct()
    links = _similar(_within_bound(tested, sets), sets, texts)
    mixed, _ = _mixed_blocks(members, links)
    links = links.union(_links_in_one_block(mixed, sets, texts))
    mixed, connected = _mixed_blocks(members, links)
    more = _similar(_unconnected_pairs(mixed.join(sets, "set_key")), sets, texts)
    if not more.isEmpty():
        connected = connected_components(links.union(more))

    # Equal sets share their key; each component is named by its smallest document.
    firsts = sets.select("set_key", "first_id").join(connected, F.col("set_key") == F.col("node"))
    names = firsts.groupBy("component").agg(F.min("first_id").alias("first_of_all"))
    linked = firsts.join(names, "component").select("set_key", "first_of_all")
    named = sets.select("set_key", "digest", "first_id").join(linked, "set_key", "left").select("digest", F.coalesce("first_of_all", "first_id").alias("first_of_all"))
    out = signed.select("id", "digest", "n_shingles").join(named, "digest", "left")
    own = F.when(F.col("n_shingles") > 0, F.col("first_of_all")).otherwise(F.col("id"))
    return out.select("id", "n_shingles", own.alias("first"))


def group_similar(documents: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Per document: its id, ``n_shingles`` and ``component_id``, the smallest id that its links reach.

    Words are split at white space and A to Z are lower-cased. A text of fewer
    than five words is one shingle. Texts without words, null ones included, link
    with nothing. Repeated rows each get their row; null ids rank last.
    """
    grouped = _group_rows(documents.select(_row_key(id_column, text_column).alias("id"), F.col(text_column).alias("text")))
    return grouped.select(F.col("id.id").alias(id_column), "n_shingles", F.col("first.id").alias("component_id"))


def keep_one_of_each(documents: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """One document of each group of similar ones: that with the smallest id, with all its columns.

    Rows that repeat both id and text count as one document; different texts with
    one id are documents of their own. Rows without an id take part like any
    others, after those with one. Texts without words are nobody's copy, so those
    without an id all stay.
    """
    grouped = _group_rows(documents.select(_row_key(id_column, text_column).alias("id"), F.col(text_column).alias("text")))
    kept = grouped.where("id = first").groupBy("id").agg(F.count("*").alias("n"), F.max("n_shingles").alias("n_shingles"))
    repeated = (F.col("n") > 1) & ~(F.col("id.no_id") & (F.col("n_shingles") == 0))
    kept = kept.select(F.col("id.id").alias("_id"), F.col("id.text_key").alias("_key"), repeated.alias("_repeated")).checkpoint()
    same = F.col(id_column).eqNullSafe(F.col("_id")) & (F.xxhash64(text_column) == F.col("_key"))
    chosen = lambda rows: documents.join(bounded_broadcast(rows), same)
    if kept.where("_repeated").isEmpty():
        return chosen(kept).select(documents.columns)
    once = chosen(kept.where("_repeated")).dropDuplicates(["_id", "_key"])
    return chosen(kept.where("not _repeated")).union(once).select(documents.columns)


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near copies among all documents."""
    return group_similar(corpus_table(spark, tables_dir, "documents"), "doc_id", "text")
