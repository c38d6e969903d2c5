"""Splitting a block of texts takes little memory beside the texts."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pyarrow as pa
import pyspark

from rentlens.llm.pitman_yor import _split
from rentlens.llm.words import hash_spans, hash_table


def test_a_block_takes_few_times_its_text(monkeypatch):
    monkeypatch.setattr(pyspark.TaskContext, "get", lambda: type("Task", (), {"partitionId": lambda self: 0})())
    rng = np.random.default_rng(5)
    texts = [" ".join(f"w{n}" for n in rng.zipf(1.3, 400) % 50_000) for _ in range(4000)]
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(len(texts))), "text": texts, "learn": [True] * len(texts)})
    tracemalloc.start()
    try:
        rows = sum(out.num_rows for out in _split("text", "doc_id", "learn")([batch]))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert rows > 500 and peak < 20 * sum(map(len, texts))


def test_words_hash_alike_wherever_they_stand(monkeypatch):
    words = [b"a", b"bc" * 400, b"def", b"a", b"def", b"bc" * 400]
    starts = np.cumsum([0, *map(len, words)])[:-1]
    data = np.frombuffer(b"".join(words), np.uint8)
    whole = hash_spans(data, starts, hash_table())
    monkeypatch.setattr("rentlens.llm.words.SPAN_BYTES", 5)
    assert (hash_spans(data, starts, hash_table()) == whole).all()
    assert whole[0] == whole[3] and whole[1] == whole[5] and whole[2] == whole[4] and len(set(whole.tolist())) == 3
