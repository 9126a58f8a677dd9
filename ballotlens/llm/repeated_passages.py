"""Remove passages of 200 bytes or more that occur anywhere else in the corpus.

Every window of 200 bytes has an anchor: the 24 bytes in it with the smallest hash.
Equal windows have equal anchors, so each text is cut into stretches of windows with
one anchor, and only stretches with the same anchor need comparing. A window also holds at
least 88 bytes before or after its anchor, so stretches that share neither with another
are left out. Stretches that occur twice as a whole are repeated throughout. Of all
others one copy each goes to a block with its anchor's stretches, where repeated windows are found on the
Burrows-Wheeler transform: intervals of suffixes with a common prefix are extended
backwards by one byte, breadth first, so common prefixes come in order of length. The
search ends at 200. It starts from the prefixes that sorting has told apart; what is left are exactly the windows that occur more than once.

Where a passage that many documents share begins or ends, each document has its own
stretch with the same anchor. If an anchor has more than MAX_STRETCHES, the hashes of
their windows are counted instead, so that no group has to fit one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ballotlens.llm.inputs import corpus_table
from ballotlens.llm.key_filter import KeyFilter
from ballotlens.llm.words import SpanHasher, TextBlock, text_blocks
from ballotlens.session import bounded_broadcast, ensure_checkpoint_dir

PASSAGE_BYTES = 200
ANCHOR_BYTES = 24
SIDE_BYTES = (PASSAGE_BYTES - ANCHOR_BYTES) // 2
CHUNK_BYTES = 1 << 17  # the arrays of one search stay in the processor's cache
MAX_STRETCHES = 512  # about CHUNK_BYTES in one search
# Anchors that may have so many are looked for in one text of SAMPLE_STEP.
SAMPLE_STEP = 64

_PLACE_BITS = np.uint64(28)


def stretches(block: TextBlock) -> tuple[np.ndarray, ...]:
    """Row, first byte, end (both within the row's text), anchor hash, digest and side hashes of every stretch.

    The side hashes cover the anchor with 88 bytes before it, and with 88 bytes
    after it; they are 0 where the stretch does not reach that far.
    """
    hasher, n = SpanHasher(block.data), len(block.data)
    if n < PASSAGE_BYTES:
        return tuple(np.zeros(0, dtype=t) for t in (np.int64, np.int64, np.int64, *[np.uint64] * 4))
    starts = np.arange(n - ANCHOR_BYTES + 1)
    hashes = hasher(starts, starts + ANCHOR_BYTES)
    # Smallest hash of each window: minima from the left and the right edge of fixed cells meet in it.
    places = (hashes >> _PLACE_BITS << _PLACE_BITS) | starts.astype(np.uint64)
    width = PASSAGE_BYTES - ANCHOR_BYTES + 1
    padded = np.full(-(-len(places) // width) * width, np.iinfo(np.uint64).max, dtype=np.uint64)
    padded[: len(places)] = places
    cells = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(cells, axis=1).ravel()
    behind = np.minimum.accumulate(cells[:, ::-1], axis=1)[:, ::-1].ravel()
    windows = n - PASSAGE_BYTES + 1
    anchors = np.minimum(behind[:windows], ahead[width - 1 : width - 1 + windows]) & ((np.uint64(1) << _PLACE_BITS) - np.uint64(1))
    anchors = anchors.astype(np.int64)
    row = np.repeat(np.arange(len(block.offsets) - 1), np.diff(block.offsets))[:windows]
    at = np.flatnonzero(np.arange(windows) + PASSAGE_BYTES <= block.offsets[row + 1])
    if not len(at):
        return stretches(TextBlock(0, 0, block.data[:0], np.zeros(1, dtype=np.int64)))
    change = np.flatnonzero((np.diff(anchors[at]) != 0) | (np.diff(row[at]) != 0)) + 1
    first = at[np.concatenate([[0], change])]
    end = at[np.concatenate([change - 1, [len(at) - 1]])] + PASSAGE_BYTES
    base = block.offsets[row[first]]
    at = anchors[first]
    before = np.where(at - SIDE_BYTES >= first, hasher(np.maximum(at - SIDE_BYTES, 0), at + ANCHOR_BYTES), 0)
    reach = at + ANCHOR_BYTES + SIDE_BYTES
    after = np.where(reach <= end, hasher(at, np.minimum(reach, n)), 0)
    return row[first], first - base, end - base, hashes[at], hasher(first, end), before, after


def suffix_order(codes: np.ndarray, depth: int) -> tuple[np.ndarray, int, np.ndarray]:
    """All suffixes, sorted by at least their first ``depth`` + 1 codes (below 512), by prefix doubling.

    Also the longest prefix of at most ``depth`` codes by which they were sorted on
    the way (0 if none), and for each suffix the rank of that prefix.
    """
    known, known_ranks = 0, np.zeros(len(codes), dtype=np.int64)
    padded = np.concatenate([codes, np.zeros(7, dtype=np.int64)])
    keys = np.zeros(len(codes), dtype=np.int64)
    for j in range(7):
        keys = keys * 512 + padded[j : j + len(codes)]
    length = 7
    while True:
        order = np.argsort(keys)
        ranks = np.empty(len(codes), dtype=np.int64)
        ranks[order] = np.concatenate([[0], np.cumsum(np.diff(keys[order]) != 0)]) + 1
        if length <= depth:
            known, known_ranks = length, ranks
        if length > depth:
            return order, known, known_ranks
        later = np.zeros(len(codes), dtype=np.int64)
        later[: max(len(codes) - length, 0)] = ranks[length:]
        keys = ranks * (len(codes) + 1) + later
        length *= 2


def repeated_windows(texts: list[bytes], size: int = PASSAGE_BYTES) -> np.ndarray:
    """Where, in the texts joined with one byte after each, a window of ``size`` bytes starts that occurs elsewhere in them."""
    codes = np.frombuffer(b"\0".join([*texts, b""]), dtype=np.uint8).astype(np.int64) + 1
    ends = np.cumsum([len(t) + 1 for t in texts]) - 1
    codes[ends] = 0
    order, known, ranks = suffix_order(codes, size)
    last = codes[order - 1].astype(np.int16)  # the transform: each suffix's preceding byte
    back = np.empty(len(codes), dtype=np.int32)  # the rank of the suffix that is one byte longer
    back[np.argsort(last, kind="stable")] = np.arange(len(codes))
    runs = np.cumsum(np.concatenate([[0], np.diff(last) != 0]), dtype=np.int32)
    # Prefixes up to the known length need no search. Those that reach over a text's end are left out.
    bounds = np.concatenate([[0], np.flatnonzero(np.diff(ranks[order])) + 1, [len(codes)]])
    inside = ends[np.searchsorted(ends, order[bounds[:-1]])] - order[bounds[:-1]] >= known
    several = inside & (np.diff(bounds) > 1)
    low, high = bounds[:-1][several], bounds[1:][several]
    for _ in range(size - known):
        if not len(low):
            return np.zeros(0, dtype=np.int64)
        even = runs[low] == runs[high - 1]
        pure = even & (last[low] > 0)
        new_low, new_size = back[low[pure]], (high - low)[pure]
        low, high = low[~even], high[~even]
        if len(low):
            sizes = high - low
            members = np.arange(sizes.sum()) + np.repeat(low - np.concatenate([[0], np.cumsum(sizes)[:-1]]), sizes)
            owner = np.repeat(np.arange(len(low)), sizes)[last[members] > 0]
            members = members[last[members] > 0]
            longer = back[members]
            by_rank = np.argsort(longer)
            longer, owner, code = longer[by_rank], owner[by_rank], last[members[by_rank]]
            # Children of different intervals or bytes may touch.
            edges = (np.diff(longer) > 1) | (owner[1:] != owner[:-1]) | (code[1:] != code[:-1])
            begins = np.concatenate([[0], np.flatnonzero(edges) + 1]) if len(longer) else np.zeros(0, dtype=np.int64)
            counts = np.diff(np.append(begins, len(longer)))
            new_low, new_size = np.concatenate([new_low, longer[begins]]), np.concatenate([new_size, counts])
        several = new_size > 1
        low, high = new_low[several], (new_low + new_size)[several]
    sizes = high - low
    return np.sort(order[np.arange(sizes.sum()) + np.repeat(low - np.concatenate([[0], np.cumsum(sizes)[:-1]]), sizes)])


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The union of spans as maximal runs; spans that touch become one."""
    order = np.argsort(starts, kind="stable")
    starts, reach = starts[order], np.maximum.accumulate(ends[order])
    breaks = np.flatnonzero(starts[1:] > reach[:-1]) + 1
    return starts[np.concatenate([[0], breaks])], reach[np.concatenate([breaks - 1, [len(starts) - 1]])]


def _hashes(texts: DataFrame) -> DataFrame:
    """(anchor, digest) of every stretch of (text) rows."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(0)):
                columns = [pa.array(c.astype(np.int64)) for c in stretches(block)[3:5]]
                yield pa.RecordBatch.from_arrays(columns, names=["anchor", "digest"])

    return texts.mapInArrow(cut, "anchor bigint, digest bigint")


def _cut(texts: DataFrame, digests: KeyFilter) -> DataFrame:
    """Stretches of (id, text_key, text) rows whose digest may be among ``digests``."""

    names = ["first", "end", "anchor", "digest", "before", "after"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(2)):
                found = stretches(block)
                row, *columns = (c[digests.may_hold(found[4])] for c in found)
                ids = [batch.column(k).take(pa.array(block.first + row)) for k in (0, 1)]
                columns = [pa.array(c.astype(t)) for c, t in zip(columns, ("i4", "i4", *["i8"] * 4), strict=True)]
                yield pa.RecordBatch.from_arrays([*ids, *columns], names=["id", "text_key", *names])

    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(cut, f"id {kind}, text_key bigint, first int, end int, " + ", ".join(f"{name} bigint" for name in names[2:]))


def _compare(parts: DataFrame) -> DataFrame:
    """Repeated spans (anchor, digest, low, high) among stretches (anchor, digest, bytes) with the same anchor."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def close() -> pa.RecordBatch:
            texts = [t for _, _, t in held]
            begins = np.concatenate([[0], np.cumsum([len(t) + 1 for t in texts])])
            found = repeated_windows(texts)
            owner = np.searchsorted(begins, found, side="right") - 1
            out = []
            for k in np.unique(owner).tolist():
                at = found[np.searchsorted(owner, k) : np.searchsorted(owner, k + 1)] - begins[k]
                out += [(*held[k][:2], a, b) for a, b in zip(*map(np.ndarray.tolist, merge_spans(at, at + PASSAGE_BYTES)), strict=True)]
            columns = zip(*out, strict=True) if out else ([],) * 4
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["anchor", "digest", "low", "high"])

        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if size > CHUNK_BYTES and row[0] != held[-1][0]:
                    yield close()
                    held, size = [], 0
                held.append(row)
                size += len(row[2])
        if held:
            yield close()

    ordered = parts.repartition("anchor").sortWithinPartitions("anchor")
    return ordered.mapInArrow(compare, "anchor bigint, digest bigint, low bigint, high bigint")


def _window_hashes(parts: DataFrame) -> DataFrame:
    """(anchor, digest, at, window): the place and hash of every window of stretches (anchor, digest, bytes)."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, MAX_STRETCHES):
                anchors, digests, texts = batch.slice(at, MAX_STRETCHES).columns
                texts = texts.to_pylist()
                lengths = np.array([len(t) for t in texts])
                counts = lengths - PASSAGE_BYTES + 1
                row = np.repeat(np.arange(len(texts)), counts)
                places = np.arange(counts.sum()) - (np.cumsum(counts) - counts)[row]
                starts = places + (np.cumsum(lengths) - lengths)[row]
                hashes = SpanHasher(np.frombuffer(b"".join(texts), dtype=np.uint8))(starts, starts + PASSAGE_BYTES)
                columns = [anchors.take(pa.array(row)), digests.take(pa.array(row)), pa.array(places), pa.array(hashes.astype(np.int64))]
                yield pa.RecordBatch.from_arrays(columns, names=["anchor", "digest", "at", "window"])

    return parts.mapInArrow(cut, "anchor bigint, digest bigint, at bigint, window bigint")


def _count_windows(parts: DataFrame) -> DataFrame:
    """The same as ``_compare``, for anchors with any number of stretches.

    A stretch has no window twice, as each lies differently around the anchor.
    All its windows hold the anchor, so those that are repeated make one span.
    """
    windows = _window_hashes(parts.checkpoint())
    repeated = windows.groupBy("anchor", "window").count().where("count > 1").select("anchor", "window").checkpoint()
    found = windows.join(bounded_broadcast(repeated), ["anchor", "window"])
    return found.groupBy("anchor", "digest").agg(F.min("at").alias("low"), (F.max("at") + PASSAGE_BYTES).alias("high"))


def _compare_all(texts: DataFrame, single: DataFrame) -> DataFrame:
    """Repeated spans (anchor, digest, low, high) among one copy each of different stretches."""
    single = single.checkpoint()
    crowded = single.groupBy("anchor").count().where(F.col("count") > MAX_STRETCHES).select("anchor").checkpoint()
    parts = lambda how: _stretch_bytes(texts, single.join(bounded_broadcast(crowded), "anchor", how)).dropDuplicates(["anchor", "digest"])
    found = _compare(parts("left_anti"))
    return found if crowded.isEmpty() else found.union(_count_windows(parts("left_semi")))


def _with_other_kinds(kinds: DataFrame, texts: DataFrame) -> DataFrame:
    """Stretches that have copies or may share their anchor with others, and ``kinds``, how many do (2 for any larger number).

    Anchors that a sample shows to be frequent are not counted, as that would take one task.
    """
    sample = _hashes(texts.where(F.pmod("text_key", F.lit(SAMPLE_STEP)) == 0).select("text")).groupBy("anchor").agg(F.count_distinct("digest").alias("n"))
    frequent = sample.where(F.col("n") * SAMPLE_STEP >= MAX_STRETCHES).select("anchor", F.lit(True).alias("frequent")).checkpoint()
    marked = kinds.join(bounded_broadcast(frequent), "anchor", "left")
    spread = F.when(F.col("frequent"), F.col("digest")).otherwise(0)
    others = F.when(F.col("frequent"), 2).otherwise(F.least(F.count("*").over(Window.partitionBy("anchor", spread)), F.lit(2)))
    return marked.withColumn("kinds", others).drop("frequent").where("copies > 1 or kinds > 1")


def _stretch_bytes(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """The bytes of wanted stretches (id, text_key, first, end, anchor, digest)."""
    lists = wanted.groupBy(F.col("id").alias("_id"), F.col("text_key").alias("_key")).agg(
        F.collect_list(F.struct("anchor", "digest", "first", "end")).alias("parts")
    )
    same = F.col("id").eqNullSafe(F.col("_id")) & (F.col("text_key") == F.col("_key"))
    texts = texts.where(KeyFilter(wanted.select("text_key").distinct(), "text_key").column("text_key"))
    rows = texts.join(lists, same).select(F.col("text").cast("binary").alias("data"), F.explode("parts").alias("p"))
    return rows.select("p.anchor", "p.digest", F.substring("data", F.col("p.first") + 1, F.col("p.end") - F.col("p.first")).alias("bytes"))


def _with_shared_side(kinds: DataFrame) -> DataFrame:
    """Stretches of which another one has the same bytes before or after the anchor."""
    sides = kinds.select("anchor", "digest", F.posexplode(F.array("before", "after")).alias("place", "side")).where("side <> 0")
    shared = sides.groupBy("place", "side").agg(F.count("*").alias("n")).where("n > 1")
    wanted = sides.join(shared, ["place", "side"]).select("anchor", "digest").distinct()
    return kinds.join(wanted, ["anchor", "digest"])


def find_repeated_passages(documents: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Per document with repeated passages: id, text_key and the stretches ``spans`` (low, high) to remove, unmerged.

    Places count bytes of the UTF-8 text. A passage is repeated if its 200 bytes
    start anywhere else, in the same text or another. Repeated rows are copies.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    texts = documents.select(F.col(id_column).alias("id"), F.xxhash64(text_column).alias("text_key"), F.col(text_column).alias("text"))
    # Most stretches occur once and share their anchor with no other. Two hashes tell, and nothing else of them is shuffled.
    kinds = _hashes(texts.select("text")).groupBy("anchor", "digest").agg(F.count("*").alias("copies"))
    kinds = _with_other_kinds(kinds, texts).select("digest", (F.col("copies") > 1).alias("whole"), (F.col("kinds") > 1).alias("others")).checkpoint()
    cuts = _cut(texts, KeyFilter(kinds, "digest")).join(kinds, "digest").checkpoint()
    sides = [F.min(side).alias(side) for side in ("before", "after")]  # the same in all copies
    single = cuts.where("others").groupBy("anchor", "digest").agg(F.min(F.struct("id", "text_key", "first", "end")).alias("one"), *sides)
    partly = _compare_all(texts, _with_shared_side(single).select("one.*", "anchor", "digest"))
    place = lambda low, high: F.struct(low.cast("long").alias("low"), high.cast("long").alias("high")).alias("span")
    spans = cuts.where("whole").select("id", "text_key", place(F.col("first"), F.col("end")))
    rest = cuts.where("not whole").select("id", "text_key", "first", "anchor", "digest").join(partly, ["anchor", "digest"])
    spans = spans.union(rest.select("id", "text_key", place(F.col("first") + F.col("low"), F.col("first") + F.col("high"))))
    return spans.groupBy("id", "text_key").agg(F.collect_set("span").alias("spans"))


def passage_report(documents: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Per document: id, n_bytes, n_removed, n_spans, ``kept_sha256`` and ``kept`` (the bytes that stay).

    Null texts are empty. Texts of fewer than 200 bytes stay whole.
    """
    found = find_repeated_passages(documents, id_column, text_column).select(
        F.col("id").alias("_id"), F.col("text_key").alias("_key"), F.col("spans.low").alias("low"), F.col("spans.high").alias("high")
    ).checkpoint()
    rows = documents.select(F.col(id_column), F.xxhash64(text_column).alias("text_key"), F.col(text_column).cast("binary").alias("data"))
    same = F.col(id_column).eqNullSafe(F.col("_id")) & (F.col("text_key") == F.col("_key"))
    names = [id_column, "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"]

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for data, low, high in zip(*(batch.column(k).to_pylist() for k in (1, 2, 3)), strict=True):
                data, starts, ends = data or b"", [], []
                if low:
                    starts, ends = (a.tolist() for a in merge_spans(np.array(low), np.array(high)))
                kept = b"".join(data[a:b] for a, b in zip([0, *ends], [*starts, len(data)], strict=True))
                out.append((len(data), len(data) - len(kept), len(starts), hashlib.sha256(kept).hexdigest(), kept))
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary())
            columns = [pa.array(c, k) for c, k in zip(zip(*out, strict=True), kinds, strict=True)] if out else [pa.array([], k) for k in kinds]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=names)

    kind = documents.schema[id_column].dataType.simpleString()
    schema = f"`{id_column}` {kind}, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string, kept binary"
    # Only texts that may lose something are shuffled.
    touched = KeyFilter(found, "_key").column("text_key")
    columns = [id_column, "data", "low", "high"]
    whole = rows.where(~touched).select(id_column, "data", *(F.lit(None).cast("array<bigint>").alias(name) for name in columns[2:]))
    return rows.where(touched).join(found, same, "left").select(columns).union(whole).mapInArrow(remove, schema)


def document_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What stays of every document without repeated passages."""
    return passage_report(corpus_table(spark, tables_dir, "documents"), "doc_id", "text").drop("kept")
