"""Links between the tokens of two tokenizers, against a plain count over all
token pairs.  All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from salescope.llm import alignment

TEXTS = [None, "", " ", "a", "a", "  two  blanks ", "end blank ", "tab\t x\n y\x0b z\x1c q",
         "the rest of the text, then; more", "the rest", "x▁y", "▁", "\x00 null", "ünï 漢字 　 𝒳 é",
         "<|endoftext|> <s> </s> [INST]", "don't  we'll 1234567 $$$ ###", "long" * 5000,
         "word " * 3000, " nbsp   x", "a\r\n b\n\nc"]


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    return f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model"


def plain_groups(texts, files):
    """Every text's groups of (A ids, B ids), from one encoding of the whole text."""
    a = Tokenizer.from_file(files[0])
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=files[1])
    byte_of = alignment._byte_characters()

    def b_bytes(i):
        piece = b.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if b.is_byte(i) else piece.replace("▁", " ").encode()

    for text in texts:
        groups = []
        if text:
            ids_a = a.encode(" " + text, add_special_tokens=False).ids
            ids_b = b.encode(text)
            left = [bytes(byte_of[c] for c in a.id_to_token(i)) for i in ids_a]
            right = [b_bytes(i) for i in ids_b]
            if b"".join(left) == b"".join(right) == (" " + text).encode():
                i = j = 0
                while i < len(left):
                    begin, n, m = (i, j), len(left[i]), len(right[j])
                    i, j = i + 1, j + 1
                    while n != m:
                        if n < m:
                            n, i = n + len(left[i]), i + 1
                        else:
                            m, j = m + len(right[j]), j + 1
                    groups.append((ids_a[begin[0]:i], ids_b[begin[1]:j]))
        yield groups


def plain_rows(texts, files):
    found = list(plain_groups(texts, files))
    links = [Counter((a, b) for left, right in groups for a in left for b in right)
             for groups in found]
    held = Counter(link for each in links for link in each)
    highest = defaultdict(int)
    for (a, _), n in held.items():
        highest[a] = max(highest[a], n)
    for groups, each in zip(found, links):
        text = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        yield (sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups),
               sum(each.values()), sum(n for k, n in each.items() if held[k] == highest[k[0]]),
               sum(n * held[k] for k, n in each.items()),
               hashlib.sha256(text.encode()).hexdigest() if text else "")


@pytest.mark.parametrize("frequent", [alignment.FREQUENT_LINKS, 3])
def test_links_equal_a_plain_count(spark, files, frequent):
    rng = random.Random(4)
    texts = TEXTS + ["".join(rng.choices(["the", "re", "in", " ", " ", "\n", ".", "é", "9"], k=60))
                     for _ in range(150)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumns(
        {"row": F.lit("old"), "n": F.lit(1), "link": F.lit(2)}).repartition(5)
    found = {r.doc_id: tuple(r)[1:] for r in
             alignment.link_scores(docs, *files, frequent=frequent).collect()}
    assert [found[i] for i in range(len(texts))] == list(plain_rows(texts, files))


def test_empty_table_repeated_and_unnamed_rows(spark, files):
    docs = spark.createDataFrame([(None, "a b"), (None, "a b"), (1, None)],
                                 "doc_id long, text string")
    assert alignment.link_scores(docs.limit(0), *files).count() == 0
    rows = alignment.link_scores(docs, *files).orderBy("n_a").collect()
    assert [(r.doc_id, r.n_a, r.count_sum) for r in rows] == [(1, 0, 0), (None, 2, 4), (None, 2, 4)]


def test_forgetting_segments_changes_nothing(files, monkeypatch):
    texts = [t or "" for t in TEXTS]
    with open(files[0], encoding="utf-8") as a, open(files[1], "rb") as b:
        aligner = alignment.Aligner(a.read(), b.read())
    monkeypatch.setattr(alignment, "TABLE_SEGMENTS", 2)
    monkeypatch.setattr(alignment, "TALLY_SEGMENTS", 7)
    expected = list(plain_rows(texts, files))
    for text, (n_a, _, _, n_links, *_) in zip(texts, expected):
        found, _ = aligner.segments([text])
        if n_a:
            assert aligner.sizes[found, 0].sum() == n_a
            assert aligner.tally(np.zeros(len(found), np.int64), found)[2].sum() == n_links


def test_pieces_of_the_merge_path_hold_equal_work():
    rng = random.Random(9)
    for _ in range(200):
        a, b = (np.array(sorted(rng.sample(range(80), rng.randint(0, 60))), np.int64) for _ in "ab")
        whole = alignment.merge_ends(a, b, 1000)
        for work in (1, 3, 10):
            cuts_a, cuts_b = alignment.path_cuts(a, b, work)
            sizes = np.diff(cuts_a) + np.diff(cuts_b)
            assert sizes.sum() == len(a) + len(b) and sizes.max(initial=0) <= work + 1
            for ours, theirs in zip(alignment.merge_ends(a, b, work), whole):
                assert ours.tolist() == theirs.tolist()
