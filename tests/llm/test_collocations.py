"""Phrases of frequent words against a plain count over whole texts.  All texts are
made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from salescope.llm import collocations


def plain_collocations(rows, least, most):
    """The same report from (lang, text) rows, by counting every phrase."""
    counts, words_of = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split("[.,;:!?\x0a-\x0d]", re.sub(
                "[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^\x20\x09]+", piece)
            words_of[lang] += len(words)
            for size in range(1, 5):
                for i in range(len(words) - size + 1):
                    counts[lang][tuple(words[i:i + size])] += 1
    report = []
    for lang, f in counts.items():
        found = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        kept = []
        for p, a in found.items():
            if any(100 * b >= 80 * a and len(q) > len(p) and
                   any(q[i:i + len(p)] == p for i in range(len(q))) for q, b in found.items()):
                continue
            score, _, l, r = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]])
                                 for k in range(1, len(p)))
            kept.append((-score, -a, " ".join(p).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(kept)[:most], 1):
            report.append((lang, rank, phrase.decode(), -a, l, r, words_of[lang], -score))
    return sorted(report)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(12)
    vocabulary = ["New", "york", "the", "of", "tab\x0bbed", "é", "漢字", "x" * 40, "it's", "a"]
    passage = " ".join(rng.choices(vocabulary, k=70))
    rows = [(rng.choice(["en", "de", None]), "".join(
        rng.choice(vocabulary) + rng.choice([" ", " ", " ", "  ", "\t", ", ", ".\n", "!?"])
        for _ in range(rng.randint(0, 120)))) for _ in range(120)]
    rows += [("en", passage + ". " + passage)] * 40 + [("en", None), ("en", ""), (None, " ., \n")]
    return rows + [("fr", "again " * 9000), ("fr", "once \x00 only\xa0here")]


@pytest.mark.parametrize("chunk, least, most", [(32, 5, 2000), (2, 12, 7), (3, 1, 2000)])
def test_phrases_equal_a_plain_count(spark, texts, chunk, least, most):
    docs = spark.createDataFrame(texts, "lang string, text string").withColumns(
        {"n": F.lit("old"), "phrase": F.lit(1), "rank": F.lit(None)}).repartition(4)
    found = collocations.collocations(docs, least, most, chunk).collect()
    assert sorted(map(tuple, found)) == plain_collocations(texts, least, most)


def test_chunks_share_passages_and_count_overlaps_once():
    passage = " ".join(f"w{i}" for i in range(400))
    chunks = Counter()
    for before in ("", "other words first ", "x, y. "):
        for batch in collocations._parse(16)(iter([pa.record_batch(
                {"lang": ["en"], "text": [before + passage]})])):
            chunks.update(batch.column("text").to_pylist())
    assert sum(n == 3 for n in chunks.values()) > len(chunks) / 2
    own = [w for chunk, n in chunks.items() for w in chunk.split("\t")[0].split() * n]
    assert all(own.count(f"w{i}") == 3 for i in range(400))


def test_empty_table(spark):
    docs = spark.createDataFrame([], "lang string, text string")
    assert collocations.collocations(docs).count() == 0
