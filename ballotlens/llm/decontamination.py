"""Find benchmark items inside training documents, with DataFrame operations only.

A document is hit where WINDOW_WORDS consecutive words of an item, or all words of a
shorter item, occur in it. Such a window cannot occur without its rarest word. So only
those words, the anchors, are looked up in the documents. Each match gives the one
place where the item could lie; the words around it are compared at once, in the task
that reads the text, so texts never move. Anchors are broadcast in parts of at most
MAX_ANCHORS rows, however many items there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ballotlens.llm.inputs import corpus_table
from ballotlens.session import bounded_broadcast, ensure_checkpoint_dir

WINDOW_WORDS = 13
# A document is contaminated if at least one word in this many is hit.
CONTAMINATED_SHARE = 20

# Words an anchor and its place in the item are compared with on either side.
AROUND = WINDOW_WORDS - 1
MAX_ANCHORS = 50_000

_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def text_words(text: Column | str) -> Column:
    """Words with A to Z in lower case."""
    return F.array_remove(F.split(F.translate(text, _UPPER, _LOWER), _BETWEEN_WORDS), "")


def _broadcast_parts(table: DataFrame, key: str) -> Iterator[DataFrame]:
    """A stored table in parts of about MAX_ANCHORS rows, to broadcast one after the other."""
    n = max(1, -(-table.count() // MAX_ANCHORS))
    for k in range(n):
        yield F.broadcast(table.where(F.pmod(F.xxhash64(key), F.lit(n)) == k))


def _before(words: Column | str, at: Column | str) -> Column:
    """The words before place ``at``, nearest first."""
    n = F.least(F.col(at), F.lit(AROUND))
    return F.reverse(F.slice(words, F.col(at) - n + 1, n))


def _after(words: Column | str, at: Column | str) -> Column:
    return F.slice(words, F.col(at) + 2, AROUND)


def _anchors(items: DataFrame, documents: DataFrame) -> DataFrame:
    """The rarest word of every window of every item, by its count in the documents, with the words around it."""
    words = items.select("item_key", F.posexplode("words").alias("place", "word"))
    vocabulary = words.select("word").distinct().checkpoint()
    spoken = documents.select(F.explode("words").alias("word"))
    counts = reduce(DataFrame.union, [spoken.join(part, "word", "left_semi") for part in _broadcast_parts(vocabulary, "word")])
    ranked = words.join(counts.groupBy("word").count(), "word", "left").na.fill(0, ["count"])
    rank = F.struct("count", -F.length("word"), "word", "place")
    window = Window.partitionBy("item_key").orderBy("place").rowsBetween(0, AROUND)
    rarest = ranked.select("item_key", "place", F.min(rank).over(window).alias("anchor")).join(items, "item_key")
    rarest = rarest.where(F.col("place") <= F.greatest(F.size("words") - WINDOW_WORDS, F.lit(0)))
    chosen = rarest.select("item_id", "item_key", "words", "anchor.word", "anchor.place").dropDuplicates(["item_key", "place"])
    return chosen.select(
        "word",
        "item_id",
        F.least(F.size("words"), F.lit(WINDOW_WORDS)).alias("needed"),
        _before("words", "place").alias("item_before"),
        _after("words", "place").alias("item_after"),
    )


def _same_words(a: str, b: str) -> Column:
    """How many words two lists share from their start. Without a lambda, so it stays in generated code."""
    shared = F.least(F.size(a), F.size(b))
    same = [(F.lit(n) <= shared) & (F.slice(a, 1, n) == F.slice(b, 1, n)) for n in range(1, AROUND + 1)]
    return reduce(Column.__add__, [x.cast("int") for x in same])


def _hits(documents: DataFrame, anchors: DataFrame) -> DataFrame:
    """(_id, text_key, first, end, item_id): stretches of documents that windows of an item cover.

    Words that agree around an anchor form one stretch; it counts if a whole window fits in.
    """
    placed = documents.select("_id", "text_key", "words", F.posexplode("words").alias("at", "word")).join(anchors, "word")
    around = placed.select(
        "_id", "text_key", "at", "item_id", "needed", "item_before", "item_after",
        _before("words", "at").alias("before"), _after("words", "at").alias("after"),
    )
    sides = around.select(
        "_id", "text_key", "at", "item_id", "needed",
        _same_words("before", "item_before").alias("n_before"), _same_words("after", "item_after").alias("n_after"),
    )
    return sides.where(F.col("n_before") + F.col("n_after") + 1 >= F.col("needed")).select(
        "_id", "text_key", (F.col("at") - F.col("n_before")).alias("first"), (F.col("at") + F.col("n_after") + 1).alias("end"), "item_id"
    )


def _covered(spans: Column) -> Column:
    """How many places lie in any of the (first, end) spans."""
    start = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))
    add = lambda a, s: F.struct(
        (a["n"] + F.greatest(F.lit(0), s["end"] - F.greatest(a["end"], s["first"]))).alias("n"), F.greatest(a["end"], s["end"]).alias("end")
    )
    return F.aggregate(F.array_sort(spans), start, add, lambda a: a["n"])


def find_benchmark_text(
    documents: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Per document: its id, ``text_key`` (a hash of the text), n_words, n_hit, the ``items`` found and ``contaminated``.

    ``benchmark`` has item_id and text. Null and wordless texts have no words and hit nothing. Rows that repeat an item_id
    are further texts of that item; an item without an id is reported as an empty string. Repeated documents each get
    their row. Other columns are ignored.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    docs = documents.select(
        F.col(id_column).alias("_id"), F.xxhash64(text_column).alias("text_key"),
        text_words(F.coalesce(text_column, F.lit(""))).alias("words"),
    )
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), text_words("text").alias("words"))
    items = items.where(F.size("words") > 0).distinct().withColumn("item_key", F.xxhash64("item_id", "words"))

    anchors = _anchors(items, docs).checkpoint()
    found = reduce(DataFrame.union, [_hits(docs, part) for part in _broadcast_parts(anchors, "word")])
    hits = found.groupBy("_id", "text_key").agg(
        F.collect_set(F.struct("first", "end")).alias("spans"), F.collect_set("item_id").alias("items")
    )
    hits = hits.select(
        F.col("_id").alias("_of"), F.col("text_key").alias("_key"),
        _covered(F.col("spans")).alias("n_hit"), F.array_sort("items").alias("items"),
    )
    hits = bounded_broadcast(hits.checkpoint())
    same = F.col("_id").eqNullSafe(F.col("_of")) & (F.col("text_key") == F.col("_key"))
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    out = docs.select("_id", "text_key", F.size("words").cast("long").alias("n_words")).join(hits, same, "left")
    return out.select(
        F.col("_id").alias(id_column),
        "text_key",
        "n_words",
        n_hit.alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        ((n_hit > 0) & (CONTAMINATED_SHARE * n_hit >= F.col("n_words"))).alias("contaminated"),
    )


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents that are not contaminated, with all their columns."""
    found = find_benchmark_text(documents, benchmark, id_column, text_column).where("contaminated")
    found = found.select(F.col(id_column).alias("_of"), F.col("text_key").alias("_key")).distinct().checkpoint()
    same = F.col(id_column).eqNullSafe(F.col("_of")) & (F.xxhash64(text_column) == F.col("_key"))
    return documents.join(bounded_broadcast(found), same, "left_anti")


def document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark text in every document."""
    found = find_benchmark_text(corpus_table(spark, tables_dir, "documents"), corpus_table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )
