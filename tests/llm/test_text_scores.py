"""The byte model against a plain computation of the same predictions.  All texts are
made up for the tests."""

from __future__ import annotations

import math
import random
import tracemalloc
from collections import defaultdict
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from salescope.llm import ppm, text_scores

END = 0xFF


class PlainModel:
    """Prediction by partial matching, from counts of what followed each context."""

    def __init__(self, texts, order):
        self.order = order
        self.after = defaultdict(lambda: defaultdict(int))
        for text in texts:
            for context, byte in self.steps(text):
                for k in range(order + 1):
                    self.after[context[order - k:]][byte] += 1

    def steps(self, text):
        data = (text or "").encode()
        data = bytes(b + 32 if 65 <= b <= 90 else b for b in data) + bytes([END])
        padded = bytes([END]) * self.order + data
        for i, byte in enumerate(data):
            yield padded[i:i + self.order], byte

    def chance(self, context, byte):
        seen = self.after[context]
        return (seen[byte] - ppm.DISCOUNT) / sum(seen.values())

    def log(self, context, byte):
        """Log10 probability of ``byte`` after ``context``."""
        seen = self.after.get(context)
        if seen and byte in seen:
            return math.log10(self.chance(context, byte))
        escape = 0.0
        if seen:
            left = 1 - sum(self.chance(context, b) for b in seen)
            below = sum(self.chance(context[1:], b) if context else 1 / 256 for b in seen)
            escape = math.log10(left / max(1 - below, 1e-9))
        return escape + (self.log(context[1:], byte) if context else -math.log10(256))

    def score(self, text):
        return sum(self.log(context, byte) for context, byte in self.steps(text))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(11)
    return ["".join(rng.choices(["the ", "cat ", "Sat", "é", "\n", "x"], k=rng.randint(0, 40)))
            for _ in range(90)] + [None, "", "never seen: 漢字 q", "zzz"]


@pytest.mark.parametrize("order, contexts", [(5, 1_000_000), (5, 40), (5, 0), (2, 10), (0, 1000)])
def test_scores_do_not_depend_on_what_is_sent_to_the_tasks(spark, texts, order, contexts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    found = text_scores.score_texts(docs, F.col("doc_id") % 4 == 0, order, contexts).collect()
    model = PlainModel([t for i, t in enumerate(texts) if i % 4], order)
    assert len(found) == len(texts)
    for row in found:
        assert row.score == pytest.approx(model.score(texts[row.doc_id]), rel=1e-5)


def test_predictions_of_a_context_add_up(texts):
    model = PlainModel(texts, 3)
    for context in (b"the", b"cat", b"qqq", bytes([END] * 3), b" sa"):
        assert 0.85 <= sum(10 ** model.log(context, byte) for byte in range(256)) <= 1.001


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "ab"), (2, None)], "doc_id long, text string")
    found = {r.doc_id: r for r in text_scores.score_texts(docs, F.lit(True)).collect()}
    assert found[1].score == pytest.approx(-3 * math.log10(256), rel=1e-5)
    assert (found[2].n_tokens, found[2].n_known, found[2].train_tokens) == (1, 0, 0)


def test_scoring_takes_little_memory_for_large_batches(monkeypatch):
    """Texts made up for the test: 4 MB that arrive in one batch."""
    monkeypatch.setattr(text_scores, "TaskContext", SimpleNamespace(
        get=lambda: SimpleNamespace(partitionId=lambda: 0)))
    known = ppm.Table(np.arange(10, dtype=np.uint64), np.zeros(10))
    texts = pa.RecordBatch.from_pydict({
        "doc_id": list(range(400)), "text": ["some words to be scored " * 420] * 400, "held_out": [False] * 400})
    tracemalloc.start()
    try:
        rows = sum(found.num_rows for found in text_scores._score(
            SimpleNamespace(value=(known, known)), ppm.ORDER)(iter([texts])))
        most = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert rows == 400
    assert most < 120e6
