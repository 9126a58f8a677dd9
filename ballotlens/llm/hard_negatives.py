"""Find hard negatives: rows of another label that score close to an anchor's positives.

Vectors are rounded to integers, so scores are exact and ties are real. Anchors and
rows are dealt into a grid of tiles of bounded size; each tile answers its anchors from
an index of its own, and the best rows of all tiles are merged by rank.

The index of a tile (``LengthBuckets``) sorts its vectors by length into buckets. For
an anchor and the score it needs, a bucket's greatest length bounds the cosine that a
partner must have. If that exceeds 1, the bucket and all shorter ones are skipped.
Else the anchor's largest coordinates limit the same coordinates of any partner to
ranges, found in sorted lists; only rows inside every range are multiplied out.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ballotlens.session import ensure_checkpoint_dir

SCALE = 256
N_POSITIVES = 5
N_NEGATIVES = 3
# A negative scores between these percentages of the positive.
LOWEST_PERCENT = 50
HIGHEST_PERCENT = 95

TILE_ROWS = 16_384
TILE_ANCHORS = 1_024
BUCKET_ROWS = 1_024
FOCUS_COORDINATES = 4
# Coordinates are limited to this size, so that sums of products stay exact in doubles.
MAX_COORDINATE = 1 << 22


class LengthBuckets:
    """Integer vectors, longest first, in buckets with sorted coordinate lists."""

    def __init__(self, vectors: np.ndarray):
        lengths = np.sqrt((vectors * vectors).sum(axis=1))
        self.order = np.argsort(-lengths, kind="stable")
        self.vectors, self.lengths = vectors[self.order], lengths[self.order]
        self.starts = range(0, len(vectors), BUCKET_ROWS)
        self.lists = []
        for start in self.starts:
            at = slice(start, start + BUCKET_ROWS)
            directions = self.vectors[at] / np.maximum(self.lengths[at], 1e-300)[:, None]
            places = np.argsort(directions, axis=0, kind="stable")
            self.lists.append((np.take_along_axis(directions, places, axis=0), places))

    def partners(self, anchor: np.ndarray, bucket: int, least: float) -> np.ndarray | None:
        """Rows of a bucket that may score ``least`` or more; None if neither it nor a later bucket has any."""
        start = self.starts[bucket]
        n = min(BUCKET_ROWS, len(self.vectors) - start)
        length = np.sqrt((anchor * anchor).sum())
        longest = self.lengths[start]
        if least <= 0:
            return np.arange(start, start + n)
        if least > length * longest * (1 + 1e-9):
            return None
        cosine = least / (length * longest) * (1 - 1e-9)
        direction = anchor / length
        values, places = self.lists[bucket]
        seen = np.zeros(n, dtype=np.int8)
        focus = np.argsort(-np.abs(direction), kind="stable")[:FOCUS_COORDINATES]
        for f in focus:
            # A unit vector within the cosine of the anchor has this coordinate near the anchor's own.
            middle = direction[f] * cosine
            width = np.sqrt(max(0.0, (1 - direction[f] ** 2) * (1 - cosine**2))) + 1e-9
            low = -1.0 if -direction[f] >= cosine else middle - width
            high = 1.0 if direction[f] >= cosine else middle + width
            first, last = np.searchsorted(values[:, f], [low - 1e-9, high + 1e-9])
            seen[places[first:last, f]] += 1
        return start + np.flatnonzero(seen == len(focus))


def _best(scores: np.ndarray, ids: np.ndarray, n: int) -> np.ndarray:
    """Places of the n highest scores, ties by smaller id."""
    return np.lexsort((ids, -scores))[:n]


def search(
    index: LengthBuckets, ids: np.ndarray, wanted: np.ndarray, anchor: np.ndarray,
    lows: np.ndarray, highs: np.ndarray, n: int,
) -> list[tuple[int, np.ndarray, np.ndarray]]:
    """For each range of scores, the n best rows of the index within it: (range, ids, scores).

    ``ids`` and ``wanted`` follow the index's order. A range stops asking for low
    scores once it holds n better ones.
    """
    found = [(np.zeros(0, dtype=ids.dtype), np.zeros(0)) for _ in lows]
    needed = lows.astype(float).copy()
    for bucket in range(len(index.starts)):
        rows = index.partners(anchor, bucket, needed.min())
        if rows is None:
            break
        rows = rows[wanted[rows]]
        scores = index.vectors[rows] @ anchor
        for k, (low, high) in enumerate(zip(lows, highs, strict=True)):
            inside = (scores >= max(low, needed[k])) & (scores <= high)
            if inside.any():
                all_ids = np.concatenate([found[k][0], ids[rows[inside]]])
                all_scores = np.concatenate([found[k][1], scores[inside]])
                best = _best(all_scores, all_ids, n)
                found[k] = all_ids[best], all_scores[best]
                if len(best) == n:
                    needed[k] = max(needed[k], found[k][1][-1])
    return [(k, *f) for k, f in enumerate(found) if len(f[0])]


def _integers(column: pa.Array) -> np.ndarray:
    """The vectors as rows of whole numbers; shorter ones end in zeros."""
    sizes = np.diff(column.offsets.to_numpy())
    values = np.floor(column.flatten().to_numpy(zero_copy_only=False).astype(float) * SCALE)
    out = np.zeros((len(column), max(sizes.max(initial=0), 1)))
    out[np.arange(out.shape[1]) < sizes[:, None]] = np.clip(values, -MAX_COORDINATE, MAX_COORDINATE)
    return out


def _best_of_all(rows: DataFrame, anchors: DataFrame, same_label: bool, n: int) -> DataFrame:
    """The n best rows per anchor and range: anchor_id, key, id, score, rank.

    ``rows`` and ``anchors`` have id, label and vector, ``anchors`` also ``ranges`` of
    (key, low, high). Partners have the anchor's label, or any other one.
    """
    n_parts = max(1, -(-rows.count() // TILE_ROWS))
    n_blocks = max(1, -(-anchors.count() // TILE_ANCHORS))
    deal = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    columns = ["block", "part", "id", "label", "vector", "ranges"]
    none = F.lit(None).cast(anchors.schema["ranges"].dataType)
    dealt = rows.select("*", deal(n_parts).alias("part"), each(n_blocks).alias("block"), none.alias("ranges"))
    asked = anchors.select("*", deal(n_blocks).alias("block"), each(n_parts).alias("part"))

    def answer(tile: pa.Table) -> pa.Table:
        tile = tile.combine_chunks()
        asks = tile["ranges"].is_valid()
        found, held, anchors = [], tile.filter(pc.invert(asks)), tile.filter(asks)
        if held.num_rows and anchors.num_rows:
            vectors = _integers(pa.concat_arrays([held["vector"].combine_chunks(), anchors["vector"].combine_chunks()]))
            index = LengthBuckets(vectors[: held.num_rows])
            ids, labels = (held[c].to_numpy()[index.order] for c in ("id", "label"))
            for k, (i, label, ranges) in enumerate(zip(*(anchors[c].to_pylist() for c in ("id", "label", "ranges")), strict=True)):
                wanted = (labels == label) == same_label
                wanted &= ids != i
                lows, highs = (np.array([r[side] for r in ranges]) for side in ("low", "high"))
                for r, partners, scores in search(index, ids, wanted, vectors[held.num_rows + k], lows, highs, n):
                    found.append((np.full(len(partners), i), np.full(len(partners), ranges[r]["key"]), partners, scores.astype(np.int64)))
        parts = [np.concatenate(x) for x in zip(*found, strict=True)] if found else [np.zeros(0, dtype=np.int64)] * 4
        return pa.table(dict(zip(("anchor_id", "key", "id", "score"), parts, strict=True)))

    tiles = dealt.select(columns).union(asked.select(columns)).groupBy("block", "part")
    found = tiles.applyInArrow(answer, "anchor_id long, key long, id long, score long")
    order = Window.partitionBy("anchor_id", "key").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column) -> DataFrame:
    """For the rows of ``vectors`` (vec_id, label, embedding) that ``is_anchor`` marks, their positives and negatives.

    An anchor's positives are its N_POSITIVES best-scoring other rows of the same
    label. Each gives up to N_NEGATIVES rows: those of other labels that score best
    within the allowed share of the positive's score. Ties go to the smaller id.

    Rows with a null id or label, a null vector, or a null or non-finite component
    are left out. Of rows with one id, the one with the smallest label and vector
    counts. Vectors of unequal length compare over their common coordinates, and
    scaled coordinates are limited to MAX_COORDINATE. Without partners there is no row.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    rows = vectors.select(
        F.col("vec_id").cast("long").alias("id"), F.col("label").cast("long").alias("label"),
        F.col("embedding").alias("vector"), is_anchor.alias("anchor"),
    ).where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull() & finite)
    rows = rows.groupBy("id").agg(F.min(F.struct("label", "vector", "anchor")).alias("row"))
    rows = rows.select("id", "row.*").checkpoint()
    anchors, rows = rows.where("anchor").drop("anchor"), rows.drop("anchor")

    everything = F.expr("array(struct(0L as key, double('-inf') as low, double('inf') as high))")
    positives = _best_of_all(rows, anchors.withColumn("ranges", everything), True, N_POSITIVES)
    positives = positives.select("anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("positive_score")).checkpoint()

    share = lambda percent: F.col("positive_score") * percent / 100
    bounds = F.struct(F.col("positive_id").alias("key"), F.ceil(share(LOWEST_PERCENT)).cast("double").alias("low"), F.floor(share(HIGHEST_PERCENT)).cast("double").alias("high"))
    ranges = positives.where("positive_score >= 0").groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(bounds).alias("ranges"))
    negatives = _best_of_all(rows, anchors.join(ranges, "id"), False, N_NEGATIVES)
    negatives = negatives.select("anchor_id", F.col("key").alias("positive_id"), "rank", F.col("id").alias("negative_id"), F.col("score").alias("negative_score"))
    return negatives.join(positives, ["anchor_id", "positive_id"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
