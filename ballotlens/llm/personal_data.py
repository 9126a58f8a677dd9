"""Find and remove personal data, including words and values that give a person away.

E-mail addresses, IP addresses, card and phone numbers are found by pattern. What else
tells who is meant is estimated from what occurs together in the corpus:

- A word near an entity, if a reader who meets the word can expect that entity: its texts
  with the entity, as a share of all its texts and one more. The one more keeps words of
  which there is hardly any evidence. The word is removed next to the entity.
- A key that is assigned to a name, as in ``token = "..."``, if the name comes with another
  key nearly wherever it is written. A key that is the same everywhere belongs to nobody.

Equal texts count as one piece of evidence for words, equal surroundings as one for keys.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotlens.llm.inputs import corpus_table
from ballotlens.llm.words import small_batches
from ballotlens.session import bounded_broadcast, ensure_checkpoint_dir

BASE_KINDS = ("email", "ip", "card", "phone")
SECRET, TERM = "secret", "term"
# Words on either side of an entity that can disclose it.
NEAR_WORDS = 5
MIN_TERM_CHARS = 3
# How surely a word must announce an entity: a chance of 0.6 leaves 0.74 bits open.
MIN_DISCLOSURE = 0.6
# Different keys of a name, as a share of its different surroundings.
MIN_KEY_VARIETY = 0.5

_LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# A match ends with its digits, so none starts inside a run of digits.
_IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_KEY = re.compile(r"[=:][\x20]{0,3}[\"']?((?:[A-Za-z]{2,6}[-_]){0,4}[A-Za-z0-9]{16,})")
_WORD = re.compile(r"[^\W\d_]+")
_DIGIT = re.compile(r"[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]")


def find_emails(text: str) -> list[tuple[int, int]]:
    """Leftmost addresses, in time linear in the text: each at sign is looked at once."""
    found, end, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL_PART:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            end = domain.end()
            found.append((start, end))
        at = text.find("@", max(at + 1, end))
    return found


def passes_luhn(digits: str) -> bool:
    values = [int(d) for d in reversed(digits)]
    return sum(v if i % 2 == 0 else (2 * v) // 10 + (2 * v) % 10 for i, v in enumerate(values)) % 10 == 0


def _fits_byte(digits: str) -> bool:
    value = digits.lstrip("0")
    return len(value) < 4 and int(value or 0) <= 255


def find_base_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of all pattern matches, by kind and then start; ends are exclusive."""
    spans = [("email", *s) for s in find_emails(text)] if "@" in text else []
    spans += [("ip", *m.span()) for m in _IP.finditer(text) if all(_fits_byte(p) for p in m[0].split("."))]
    for match in _CARD.finditer(text):
        if match.end() - match.start() >= 13:
            digits = _NOT_DIGIT.sub("", match[0])
            if 13 <= len(digits) <= 19 and passes_luhn(digits):
                spans.append(("card", *match.span()))
    if "+" in text:
        spans += [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= len(_NOT_DIGIT.sub("", m[0])) <= 15]
    return spans


def _words_around(text: str, start: int, end: int) -> tuple[list[re.Match], list[re.Match]]:
    """The nearest words before and after a place, on its line."""
    reach = 40 * NEAR_WORDS
    left, right = max(0, start - reach), min(len(text), end + reach)
    left, stop = max(left, text.rfind("\n", left, start) + 1), text.find("\n", end, right)
    right = right if stop < 0 else stop
    return [*_WORD.finditer(text, left, start)][-NEAR_WORDS:], [*_WORD.finditer(text, end, right)][:NEAR_WORDS]


def nearby_terms(text: str, spans: list[tuple[str, int, int]]) -> list[tuple[str, str, int, int]]:
    """(entity, word, start, end) for words near each entity on its line."""
    merged: list[list[int]] = []
    for _, start, end in sorted(spans, key=lambda s: s[1]):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])

    def is_free(word: re.Match) -> bool:
        before = bisect_left(merged, [word.end()]) - 1
        return before < 0 or merged[before][1] <= word.start()

    out = []
    for kind, start, end in spans:
        value = text[start:end].lower() if kind == "email" else _NOT_DIGIT.sub("", text[start:end])
        before, after = _words_around(text, start, end)
        words = [w for w in before + after if len(w[0]) >= MIN_TERM_CHARS and is_free(w)]
        out += [(f"{kind}:{value}", w[0].lower(), *w.span()) for w in words]
    return out


def assigned_keys(text: str) -> list[tuple[str, str, int, int, str]]:
    """(name, key, start, end, surroundings) of long strings of letters and digits that are assigned to a name."""
    out = []
    for match in _KEY.finditer(text):
        key = match[1]
        if _WORD.search(key) and _DIGIT.search(key):
            before, after = _words_around(text, match.start(), match.end())
            if before:
                out.append((before[-1][0].lower(), key, *match.span(1), " ".join(w[0].lower() for w in before + after)))
    return out


def _scan(documents: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Pattern matches of each document, the words near them, and assigned keys."""
    kind = documents.schema[id_column].dataType.simpleString()
    place = [("from", pa.int32()), ("to", pa.int32())]
    span = pa.list_(pa.struct([("kind", pa.string()), *place]))
    term = pa.list_(pa.struct([("entity", pa.string()), ("term", pa.string()), *place]))
    key = pa.list_(pa.struct([("name", pa.string()), ("key", pa.string()), *place, ("around", pa.string())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            spans, terms, keys = [], [], []
            for value in batch.column(2):
                text = value.as_py() or ""
                found = find_base_spans(text)
                spans.append([dict(zip(("kind", "from", "to"), s, strict=True)) for s in found])
                terms.append([dict(zip(("entity", "term", "from", "to"), t, strict=True)) for t in nearby_terms(text, found)])
                keys.append([dict(zip(("name", "key", "from", "to", "around"), k, strict=True)) for k in assigned_keys(text)])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(spans, span), pa.array(terms, term), pa.array(keys, key)],
                names=[id_column, "_text_key", "spans", "terms", "keys"],
            )

    rows = documents.select(F.col(id_column), F.xxhash64(text_column).alias("_text_key"), F.col(text_column))
    return rows.mapInArrow(
        scan,
        f"`{id_column}` {kind}, _text_key bigint, spans array<struct<kind:string,`from`:int,`to`:int>>, "
        "terms array<struct<entity:string,term:string,`from`:int,`to`:int>>, "
        "keys array<struct<name:string,key:string,`from`:int,`to`:int,around:string>>",
    )


def disclosing_terms(scanned: DataFrame, documents: DataFrame, text_column: str) -> DataFrame:
    """(entity, term) pairs in which the term gives the entity away. All counts are of different texts."""
    near = scanned.select("_text_key", F.explode("terms").alias("t")).select("_text_key", "t.entity", "t.term")
    pairs = near.groupBy("entity", "term").agg(F.count_distinct("_text_key").alias("n_both"))
    # A term is in at least as many texts as the pair, so other pairs can't reach the limit.
    pairs = pairs.where(F.col("n_both") >= MIN_DISCLOSURE * (F.col("n_both") + 1)).checkpoint()
    if pairs.isEmpty():
        return pairs.select("entity", "term")
    words = F.array_distinct(F.regexp_extract_all(F.lower(text_column), F.lit(r"[\p{L}]+"), 0))
    texts = documents.select(F.xxhash64(text_column).alias("_text_key"), F.explode(words).alias("term"))
    # Frequent words are told by an estimate, which moves little data; only the others are counted exactly.
    most = pairs.groupBy("term").agg(F.max("n_both").alias("most"))
    estimates = texts.join(bounded_broadcast(most), "term").groupBy("term", "most").agg(F.approx_count_distinct("_text_key").alias("about"))
    rare = estimates.where(F.col("about") <= 3 * F.col("most") + 10).select("term").checkpoint()
    counts = texts.join(bounded_broadcast(rare), "term").groupBy("term").agg(F.count_distinct("_text_key").alias("n_term"))
    return pairs.join(counts, "term").where(F.col("n_both") >= MIN_DISCLOSURE * (F.col("n_term") + 1)).select("entity", "term")


def names_of_secrets(scanned: DataFrame) -> DataFrame:
    """Names that are given another key nearly wherever they are written."""
    keys = scanned.select(F.explode("keys").alias("k")).select("k.name", "k.key", "k.around")
    counts = keys.groupBy("name").agg(F.count_distinct("key").alias("n_keys"), F.count_distinct("around").alias("n_around"))
    return counts.where(F.col("n_keys") >= MIN_KEY_VARIETY * F.col("n_around")).select("name")


def find_personal_data(documents: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Per document: its id, ``_text_key`` (a hash of the text) and all ``spans`` (kind, from, to).

    Spans are sorted by kind, as in BASE_KINDS and then SECRET and TERM, and start;
    places count characters. Null texts have none. Repeated rows each get their row,
    and rows with a null id are searched like any others.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    scanned = _scan(documents, id_column, text_column).checkpoint()
    rows = lambda column: scanned.select(F.col(id_column).alias("_id"), F.col("_text_key").alias("_key"), F.explode(column).alias("s")).select("_id", "_key", "s.*")
    place = lambda kind: F.struct(F.lit(kind).alias("kind"), "from", "to").alias("place")
    terms = rows("terms").join(disclosing_terms(scanned, documents, text_column), ["entity", "term"], "left_semi")
    secrets = rows("keys").join(names_of_secrets(scanned), "name", "left_semi")
    added = terms.select("_id", "_key", place(TERM)).union(secrets.select("_id", "_key", place(SECRET)))
    added = added.groupBy("_id", "_key").agg(F.array_sort(F.collect_set("place")).alias("_added"))
    same = F.col(id_column).eqNullSafe(F.col("_id")) & (F.col("_text_key") == F.col("_key"))
    spans = F.concat("spans", F.coalesce("_added", F.array().cast(scanned.schema["spans"].dataType)))
    return scanned.join(added, same, "left").select(id_column, "_text_key", spans.alias("spans"))


def redact(text: str, spans: list[tuple[str, int, int]]) -> str:
    """The text with every span replaced by its kind, like ``[EMAIL]``; overlapping spans become one."""
    out, end = [], 0
    for kind, start, stop in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= end:
            out += [text[end:start], f"[{kind.upper()}]"]
        end = max(end, stop)
    return "".join(out) + text[end:]


def remove_personal_data(documents: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """The documents, all columns kept, with personal data in ``text_column`` replaced by its kind.

    Texts without findings, null ones included, stay as they are.
    """
    found = find_personal_data(documents, id_column, text_column).where(F.size("spans") > 0)
    found = found.select(F.col(id_column).alias("_id"), F.col("_text_key").alias("_key"), F.col("spans").alias("_spans"))
    found = bounded_broadcast(found.distinct().checkpoint())
    same = F.col(id_column).eqNullSafe(F.col("_id")) & (F.xxhash64(text_column) == F.col("_key"))
    place = documents.columns.index(text_column)

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            texts = [
                text if not spans else redact(text, [(s["kind"], s["from"], s["to"]) for s in spans])
                for text, spans in zip(batch.column(place).to_pylist(), batch.column(batch.num_columns - 1).to_pylist(), strict=True)
            ]
            columns = batch.columns[:-1]
            columns[place] = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays(columns, names=batch.schema.names[:-1])

    return documents.join(found, same, "left").drop("_id", "_key").mapInArrow(clean, documents.schema)


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, places and a digest of the personal data in every document."""
    found = find_personal_data(corpus_table(spark, tables_dir, "documents"), "doc_id", "text")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["from"], s["to"])), ",")
    base = joined(F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS)))
    return found.select(
        "doc_id", *map(count, BASE_KINDS), F.sha2(base, 256).alias("base_sha256"), joined(F.col("spans")).alias("spans")
    )
