"""Allow and block lists for URLs, looked up in a sorted array of 64-bit digests.

A rule names a host and the start of a path, like ``example.com/de/``; it covers
the host and all its subdomains. The rules are compiled into a few
arrays: sorted xxhash64 digests, and the rule strings with their places. Each
executor receives the files once and maps them into memory, so workers on one
machine share the pages and a list of any length costs no Python objects.
URLs are looked up a batch at a time: every combination of host suffix and path
start that could be a rule is hashed, found by binary search, and confirmed
against the stored string, so equal digests of different strings do no harm.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotlens.llm.inputs import corpus_table

SITE_RULES = (
    ("block", "net/"),
    ("allow", "example.net/en/"),
    ("block", "example.com/de/"),
    ("allow", "org/fr/"),
)


ARRAYS = ("digests", "blocks", "places", "strings", "path_lengths")


def write_rules(rules: Iterable[tuple[str, str]], prefix: str) -> None:
    """Compile (verdict, rule) pairs to the arrays in files named ``prefix``.*.

    Rule hosts are lower-cased. Of repeated rules the first counts. A rule
    without a slash covers every path, empty ones too.
    """
    verdicts: dict[str, bool] = {}
    for verdict, rule in rules:
        if verdict not in ("allow", "block"):
            raise ValueError(f"unknown verdict {verdict!r}")
        host, slash, path = rule.partition("/")
        verdicts.setdefault(host.lower() + slash + path, verdict == "block")
    texts = [rule.encode("utf-8") for rule in verdicts]
    digests = np.array([xxhash.xxh64_intdigest(t) for t in texts], dtype=np.uint64)
    order = np.argsort(digests, kind="stable")
    np.save(f"{prefix}.digests.npy", digests[order])
    np.save(f"{prefix}.blocks.npy", np.fromiter(verdicts.values(), dtype=bool, count=len(texts))[order])
    np.save(f"{prefix}.places.npy", np.cumsum([0, *(len(texts[i]) for i in order)]))
    np.save(f"{prefix}.strings.npy", np.frombuffer(b"".join(texts[i] for i in order), dtype=np.uint8))
    lengths = sorted({len(r) - r.index("/") if "/" in r else 0 for r in verdicts})
    np.save(f"{prefix}.path_lengths.npy", np.array(lengths, dtype=np.int64))


class RuleIndex:
    """The compiled rules of a file prefix, mapped into memory."""

    def __init__(self, prefix: str):
        # An empty array cannot be mapped; such files are a header only.
        self.digests, self.blocks, self.places, self.strings, self.path_lengths = (
            np.load(f"{prefix}.{n}.npy", mmap_mode="r" if os.path.getsize(f"{prefix}.{n}.npy") > 128 else None)
            for n in ARRAYS
        )

    def string(self, k: int) -> str:
        return self.strings[self.places[k] : self.places[k + 1]].tobytes().decode("utf-8")

    def match(self, hosts: list[str], paths: list[str]) -> list[int | None]:
        """The place of the longest rule that fits each URL, or None. Of equally long ones, the longer host wins."""
        owners: list[int] = []
        candidates: list[str] = []
        for i, (host, path) in enumerate(zip(hosts, paths, strict=True)):
            starts = [path[:n] for n in self.path_lengths.tolist() if n <= len(path)]
            while host:
                candidates.extend(host + start for start in starts)
                owners.extend([i] * len(starts))
                host = host.partition(".")[2]
        found: list[int | None] = [None] * len(hosts)
        if not len(self.digests) or not candidates:
            return found
        keys = np.array([xxhash.xxh64_intdigest(c.encode("utf-8", "surrogatepass")) for c in candidates], dtype=np.uint64)
        at = np.searchsorted(self.digests, keys)
        best: dict[int, tuple[int, int]] = {}
        hits = np.flatnonzero(self.digests[np.minimum(at, len(self.digests) - 1)] == keys)
        for c in hits.tolist():
            k, text = int(at[c]), candidates[c]
            while k < len(self.digests) and self.digests[k] == keys[c]:
                if self.string(k) == text:
                    rank = (len(text), len(text.partition("/")[0]))
                    if rank > best.get(owners[c], (-1, -1)):
                        best[owners[c]], found[owners[c]] = rank, k
                k += 1
        return found


@lru_cache(maxsize=4)
def _index(prefix: str) -> RuleIndex:
    return RuleIndex(prefix)


def filter_urls(
    df: DataFrame, rules: Iterable[tuple[str, str]], id_column: str, url_column: str, default: str = "allow"
) -> DataFrame:
    """One row per input row: its id, ``host``, ``path``, the ``rule`` that decides and the ``verdict``.

    A URL without a rule gets ``default`` and a null rule. Null URLs and strings
    without ``://`` have an empty host and path, which no rule fits. Rows with a
    null or repeated id are judged like any other. Other columns are ignored.
    """
    name = f"rules-{uuid.uuid4().hex}"
    prefix = os.path.join(tempfile.mkdtemp(), name)
    write_rules(rules, prefix)
    for array in ARRAYS:
        df.sparkSession.sparkContext.addFile(f"{prefix}.{array}.npy")

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = _index(SparkFiles.get(name))
        for batch in batches:
            hosts, paths = batch.column(1).to_pylist(), batch.column(2).to_pylist()
            found = index.match(hosts, paths)
            texts = [None if k is None else index.string(k) for k in found]
            verdicts = [default if k is None else "block" if index.blocks[k] else "allow" for k in found]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(texts, pa.string()), pa.array(verdicts, pa.string())],
                names=[id_column, "host", "path", "rule", "verdict"],
            )

    url = F.col(url_column)
    rest = F.when(F.instr(url, "://") > 0, F.substring_index(F.expr(f"substr(`{url_column}`, instr(`{url_column}`, '://') + 3)"), "#", 1))
    rest = F.coalesce(F.substring_index(rest, "?", 1), F.lit(""))
    slash = F.instr(rest, "/")
    host = F.substring_index(rest, "/", 1)
    lowered = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    path = F.when(slash > 0, rest.substr(slash, F.length(rest))).otherwise(F.lit(""))
    parts = df.select(F.col(id_column), lowered.alias("host"), path.alias("path"))
    kind = df.schema[id_column].dataType.simpleString()
    return parts.mapInArrow(judge, f"`{id_column}` {kind}, host string, path string, rule string, verdict string")


def page_url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's URL judged by the site rules."""
    return filter_urls(corpus_table(spark, tables_dir, "pages"), SITE_RULES, "page_id", "url")
