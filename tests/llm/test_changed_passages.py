"""How many lightly changed passages are found.  All texts are made up for the test."""

from __future__ import annotations

import random

import pytest

from salescope.llm import passages


@pytest.mark.parametrize("length, every, least", [(60, 1000, 0.99), (60, 20, 0.9), (100, 20, 0.95), (100, 12, 0.9), (60, 12, 0.5)])
def test_recall_of_changed_passages(spark, length, every, least):
    rng = random.Random(length + every)
    words = [f"{a}{b}{c}" for a in "bdfgklmn" for b in "aeiou" for c in "prstvwxz"] * 4
    words = [f"{w}{i}" for i, w in enumerate(words)]
    rows, n = [], 150
    for i in range(n):
        passage = rng.choices(words, k=length)
        rows.append((i, " ".join(rng.choices(words, k=80) + passage + rng.choices(words, k=80))))
        offset = rng.randrange(every)
        changed = [rng.choice(words) if (j + offset) % every == every - 1 else w for j, w in enumerate(passage)]
        rows.append((i + n, " ".join(rng.choices(words, k=50) + changed + rng.choices(words, k=50))))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = passages.repeated_passages(docs).collect()
    right = [r for r in found if r.source_id == r.doc_id - n]
    assert len(right) == len(found)
    assert all(r.first_word >= 46 and r.first_word + r.n_words <= 54 + length for r in right)
    share = len({r.doc_id for r in right}) / n
    assert share >= least
