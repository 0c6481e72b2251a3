"""Each stage of the corpus pipeline on rows made up for the test: what it keeps, and that
columns with the names that operators use come back unchanged."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

EXTRA = ["score", "n_words", "_host", "_id", "_cut", "kept", "component_id", "lang_pred", "row", "a.b"]


def _text(rng, words, n):
    return " ".join(rng.choice(words) for _ in range(n)) + "."


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    english = ["".join(rng.choices("thewas ing".replace(" ", ""), k=5)) for _ in range(400)]
    german = ["".join(rng.choices("schüzßer", k=6)) for _ in range(400)]
    rows = {i: (_text(rng, english if i % 2 else german, 120), "en" if i % 2 else "de") for i in range(40)}
    rows[50] = (rows[1][0], "en")  # a copy
    rows[51] = (_text(rng, english, 90) + " " + " ".join(rows[3][0].split()[10:80]) + " "
                + _text(rng, english, 90), "en")  # holds a passage of 70 words
    return rows | {60: (None, None), 61: ("", "en"), 62: ("bad " * 200, "en"), 63: ("123 ... !!", None)}


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, text, lang, "host", len(text or ""), *[f"{i} {name}" for name in EXTRA])
            for i, (text, lang) in texts.items()]
    schema = "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(
        f"`{name}` string" for name in EXTRA)
    return spark.createDataFrame(rows, schema).cache()


GONE = {"quality rules": {60, 61, 62, 63}, "language": {60, 61, 63}, "near duplicates": {50},
        "repeated passages": {50}}


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:-1])
def test_stage_keeps_good_rows_and_all_columns(spark, docs, texts, name, stage):
    found = stage(spark, docs, "")
    assert found.columns == docs.columns
    rows = found.collect()
    assert texts.keys() - {r.doc_id for r in rows} - {62} == GONE[name] - {62}
    for row in rows:
        assert [row[c] for c in EXTRA] == [f"{row.doc_id} {c}" for c in EXTRA]
        if row.doc_id == 51 and name == "repeated passages":
            assert 175 <= len(row.text.split()) <= 183 and row.n_chars == len(row.text)
        else:
            assert row.text == texts[row.doc_id][0]


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_takes_an_empty_table(spark, docs, name, stage):
    assert stage(spark, docs.limit(0), "").count() == 0
