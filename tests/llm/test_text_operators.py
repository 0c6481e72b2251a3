"""Corpus operators that read texts, against brute force, exact round trips and
held-out accuracy.  All texts are made up for the tests."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from salescope.llm import (host_rules, language, merge_replay, near_duplicates, packing, passages,
                           sharding, text_scores, token_counts)

ODD_TEXTS = [None, "", "  \n\t", "!!! 12 ###", "x", "a b c d e f a b c d e", "word " * 3000,
             "ünïcödé Σς İ 漢字\x85 ſ", "it's <|endoftext|> here", "line\nline\nother\nline", "x"]


def sample_words(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choice("bdfgklmnprst") + rng.choice("aeiou") for _ in range(3))
            for _ in range(n)]


def frame(spark, texts, **extra):
    """Documents with ids from 0, and columns whose names operators use too."""
    rows = [(i, text, "src", "mine") for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, kept string")
    return docs.withColumns({name: F.lit(value) for name, value in extra.items()})


def split_words(text):
    return re.findall("[^\x20\x09-\x0D]+", text or "")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def tokenizers():
    return os.environ["TOKENIZER_DIR"]


OPERATORS = {
    "packing": packing.pack,
    "passages": passages.repeated_passages,
    "near_duplicates": near_duplicates.near_duplicates,
    "host_rules": host_rules.judge,
    "sharding": sharding.shard_documents,
    "text_scores": lambda docs: text_scores.score_texts(docs, F.col("doc_id") % 2 == 0),
    "language": lambda docs: language.identify(
        docs, language.learn(docs.withColumn("lang", F.lit("en")))),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_table_and_odd_rows(spark, name):
    docs = frame(spark, ODD_TEXTS, score="old", n_tokens=None, shard=3)
    assert OPERATORS[name](docs.limit(0)).count() == 0
    found = OPERATORS[name](docs.union(docs.withColumn("doc_id", F.lit(None).cast("long")))).collect()
    if name == "packing":
        assert len({r.doc_id for r in found}) == len(ODD_TEXTS) + 1
    elif name != "passages":
        assert len(found) == 2 * len(ODD_TEXTS)


def test_token_counts_equal_the_library(spark, tokenizers):
    path = f"{tokenizers}/word_bpe_49k.json"
    library = Tokenizer.from_file(path)
    rng = random.Random(5)
    texts = ODD_TEXTS + ["".join(rng.choices("abcTh'sre \n12é́<|>!Σ", k=40)) for _ in range(300)]
    for row in token_counts.token_counts(frame(spark, texts), path, limit=100).collect():
        text = texts[row.doc_id] or ""
        n = len(library.encode(text, add_special_tokens=False).ids)
        assert (row.n_tokens, row.n_bytes, row.over_limit) == (n, len(text.encode()), n > 100)


def test_merge_replay_equals_the_library(spark, tokenizers):
    path = f"{tokenizers}/byte_bpe_50k.tiktoken"
    with open(path, "rb") as file:
        encoder = merge_replay.MergeReplay(file.read())
    library = tiktoken.Encoding("test", pat_str=merge_replay.SPLIT_PATTERN,
                                mergeable_ranks=encoder.ranks, special_tokens={})
    rng = random.Random(9)
    texts = ODD_TEXTS + ["".join(rng.choices("abcabth'sre \n12é漢", k=50)) for _ in range(300)]
    for row in merge_replay.encode_documents(frame(spark, texts), path, keep_ids=True).collect():
        assert row.token_ids == library.encode_ordinary(texts[row.doc_id] or "")
        assert row.n_tokens == len(row.token_ids)
        assert encoder.decode(" ".join(map(str, row.token_ids))).decode() == (texts[row.doc_id] or "")


def test_near_duplicates_equal_all_pairs(spark):
    rng = random.Random(6)
    texts = list(ODD_TEXTS)
    for group in range(30):
        base = sample_words(group, rng.choice([3, 8, 40, 300]))
        texts.append(" ".join(base))
        for _ in range(rng.choice([0, 1, 5])):
            copy = list(base)
            for _ in range(rng.randint(0, 3)):
                copy[rng.randrange(len(copy))] = rng.choice(["new", "Words", "here"])
            texts.append(" ".join(copy))
    sets = []
    for text in texts:
        words = split_words(lower(text))
        sets.append({tuple(words[i:i + 3]) for i in range(max(1, len(words) - 2))} if words else set())
    parent = list(range(len(texts)))
    for _ in texts:
        for i, one in enumerate(sets):
            for j in range(i):
                both = len(one & sets[j])
                if one and 100 * both >= 85 * (len(one) + len(sets[j]) - both):
                    parent[i] = parent[j] = min(parent[i], parent[j])
    found = near_duplicates.near_duplicates(frame(spark, texts), width=3, percent=85).collect()
    for row in found:
        assert row.n_shingles == len(sets[row.doc_id])
        assert row.component_id == parent[row.doc_id]
        assert row.kept == (row.component_id == row.doc_id)


def test_copies_that_are_near_their_original_only_are_grouped(spark):
    rng = random.Random(8)
    original = sample_words(8, 250)
    texts = []
    for i in range(1000):
        copy = list(original)
        for place in rng.sample(range(2, 248, 3), 5):
            copy[place] = f"changed{i}at{place}"
        texts.append(" ".join(copy))
    texts.insert(600, " ".join(original))
    texts.append(" ".join(sample_words(9, 250)))
    found = near_duplicates.near_duplicates(frame(spark, texts), width=3, percent=85).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: 0 for i in range(1001)} | {1001: 1001}


def test_planted_passages_are_found_and_cut(spark):
    shared = sample_words(100, 60)
    texts, places = [], {}
    for i in range(40):
        words = sample_words(i, 150)
        if i % 4 == 1:
            places[i] = 11 * (i % 7)
            words[places[i]:places[i]] = shared
        texts.append(" ".join(words))
    docs = frame(spark, texts)
    found = {r.doc_id: r for r in passages.repeated_passages(docs).collect()}
    first = min(places)
    assert set(found) == set(places) - {first}
    for i, row in found.items():
        assert row.source_id == first
        assert abs(row.first_word - places[i]) <= 2 and abs(row.n_words - 60) <= 4
    cut = passages.remove_passages(docs, passages.repeated_passages(docs)).collect()
    assert len(cut) == len(texts)
    for row in cut:
        if row.doc_id in found:
            assert abs(len(row.text.split()) - 150) <= 4
        else:
            assert row.text == texts[row.doc_id]


def test_changed_passages_are_found(spark):
    shared = sample_words(200, 100)
    changed = list(shared)
    changed[30], changed[60] = "other", "two words"
    texts = [" ".join(sample_words(i, 50) + part + sample_words(i + 50, 50))
             for i, part in enumerate([shared, changed, []])]
    row, = passages.repeated_passages(frame(spark, texts)).collect()
    assert (row.doc_id, row.source_id) == (1, 0)
    assert abs(row.first_word - 50) <= 2 and 97 <= row.n_words <= 104


def test_chain_picks_the_collinear_fragments():
    import numpy as np
    fragments = np.array([[0, 10, 0, 10, 10], [12, 30, 500, 518, 18], [14, 40, 13, 39, 26]])
    assert [0, 2] in passages.chain(fragments)


def test_languages_of_held_out_texts(spark):
    rng = random.Random(3)
    sounds = {"aa": "bdgaou", "bb": "ktpeiu", "cc": "szfaey", "dd": "lmnrio"}
    rows = [(i, " ".join("".join(rng.choices(sounds[lang], k=5)) for _ in range(20)), lang)
            for i, lang in enumerate(rng.choices(list(sounds), k=400))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.learn(docs.where("doc_id < 300"))
    found = language.identify(docs.where("doc_id >= 300"), model)
    assert found.where("lang = lang_pred and score > 0.5").count() >= 98
    letters = language.identify(frame(spark, [None, "", "12 !?"]), model).collect()
    assert {(r.lang_pred, r.score, r.ambiguous) for r in letters} == {("und", 0.0, True)}


@pytest.mark.parametrize("languages", [2, 4, 5, 12, 40])
def test_codewords_differ(languages):
    code = language.codewords(languages)
    assert len({tuple(word) for word in code}) == languages


def test_base_scores_equal_brute_force(spark):
    texts = ODD_TEXTS + [" ".join(sample_words(i % 9, 30)) for i in range(60)]
    tokens = [[*split_words(lower(text)), None] for text in texts]
    counts = Counter(t for i, own in enumerate(tokens) if i % 3 for t in own)
    total, kinds = sum(counts.values()), len(counts)
    # With room for five words only, most are looked up by the join.
    found = text_scores.score_texts(frame(spark, texts), F.col("doc_id") % 3 == 0, frequent=5)
    for row in found.collect():
        own = tokens[row.doc_id]
        base = sum(math.log10((counts[t] + 0.1) / (total + 0.1 * (kinds + 1))) for t in own)
        assert row.base_score == pytest.approx(base)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (
            len(own), sum(t in counts for t in own), total)
        assert row.score < 0


def test_measures_equal_brute_force(spark):
    rng = random.Random(7)
    texts = ODD_TEXTS + ["".join(rng.choices(["a ", "b ", "c\n", "# ", "dd "], k=60))
                         for _ in range(80)]
    for row in host_rules.judge(frame(spark, texts)).collect():
        text = texts[row.doc_id] or ""
        words = split_words(text)
        windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        times = Counter(windows)
        covered = {j for i, w in enumerate(windows) if times[w] > 1 for j in range(i, i + 5)}
        lines = [line for line in text.split("\n") if split_words(line)]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(covered))
        assert row.base_failed == (len(words) < 10 or 100 * len(covered) > 20 * len(words))


def test_bad_hosts_lose_documents_with_signs_only(spark):
    clean = [" ".join(sample_words(i, 30)) for i in range(100)]
    rows = [(i, text if i % 10 else text + " #########", "good") for i, text in enumerate(clean)]
    rows += [(100 + i, text + " #########" if i % 4 else text, "bad") for i, text in enumerate(clean)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    dropped = {r.doc_id for r in host_rules.judge(docs).where("not kept").collect()}
    assert dropped == {100 + i for i in range(100) if i % 4}


def test_buckets_have_the_least_padding():
    from itertools import combinations
    histogram = {3: 5, 4: 1, 7: 9, 9: 2, 15: 4, 16: 1}

    def padded(bounds):
        return sum(n * min(b for b in bounds if b >= length) for length, n in histogram.items())

    for buckets in (1, 2, 3, 6, 9):
        best = min(padded([*c, 16]) for k in range(min(buckets, 6))
                   for c in combinations([3, 4, 7, 9, 15], k))
        found = packing.bucket_lengths(histogram, buckets)
        assert len(found) <= buckets and padded(found) == best


def test_batches_hold_every_token_once(spark):
    texts = ODD_TEXTS + [" ".join(["w"] * n) for n in range(0, 400, 3)]
    rows = packing.pack(frame(spark, texts), longest=100, buckets=4, batch_tokens=500).toPandas()
    totals = rows.groupby("doc_id")["n_tokens"].sum()
    assert all(totals[i] == len(split_words(text)) + 1 for i, text in enumerate(texts))
    batches = rows.groupby(["bucket_length", "batch_id"])
    assert (batches["bucket_length"].sum() <= 500).all()
    assert (batches["slot"].max() + 1 == batches.size()).all()


def test_shards_are_even_and_keep_equal_texts_together(spark):
    rng = random.Random(8)
    texts = ["hot"] * 150 + [f"t{rng.randrange(60)}" for _ in range(150)] + [
        f"single {i}" for i in range(203)]
    rows = sharding.shard_documents(frame(spark, texts), shards=8).toPandas()
    sizes = rows.groupby("shard").size()
    assert len(sizes) == 8 and sizes.max() - sizes.min() <= 1
    assert all(sorted(part.slot) == list(range(len(part))) for _, part in rows.groupby("shard"))
    rows["text"] = [texts[i] for i in rows.doc_id]
    spread = rows.groupby("text")["shard"].nunique()
    assert spread["hot"] <= 4
    assert (spread.drop("hot") > 1).sum() <= 6  # of 60 groups


def test_documents_of_one_template_are_parted(spark):
    """Made-up letters that share most words, a few of them changed copies of others."""
    rng = random.Random(12)
    template = sample_words(12, 100)
    texts = [" ".join(template + sample_words(1000 + i, 60)) for i in range(600)]
    for i in range(0, 600, 50):
        words = texts[i].split()
        words[rng.randrange(110, 150)] = "changed"
        texts.append(" ".join(words))
    found = near_duplicates.near_duplicates(frame(spark, texts), width=5, percent=80).collect()
    copies = {600 + i // 50: i for i in range(0, 600, 50)}
    assert {r.doc_id: r.component_id for r in found} == {i: copies.get(i, i) for i in range(len(texts))}
