"""Memory of the text helpers. All texts are made up for the test."""

import tracemalloc

import pyarrow as pa

from ballotlens.llm.similar_texts import shingle_sets
from ballotlens.llm.words import small_batches


def test_memory_does_not_follow_the_batch():
    column = pa.array([" ".join(f"w{i * k % 1009}" for i in range(400)) for k in range(1, 2500)])
    sum(len(s) for _, s in shingle_sets(column.slice(0, 10)))
    tracemalloc.start()
    found = sum(1 for _ in shingle_sets(column))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found == len(column) and peak < 12e6


def test_small_batches_keep_all_rows():
    rows = [(i, "x" * (i % 7 * 1000)) for i in range(300)]
    batch = pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)], names=["id", "text"])
    found = list(small_batches(iter([batch, batch.slice(0, 0), batch.slice(5, 1)]), 50_000))
    assert [tuple(r.values()) for b in found for r in b.to_pylist()] == [*rows, rows[5]]
    assert max(b.nbytes for b in found) < 100_000
