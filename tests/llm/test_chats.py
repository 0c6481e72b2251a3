"""Chat formatting: exact round trips through the template, and logs folded into
final messages.  All chat turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from salescope.llm import chats

LOG = "conv_id long, turn long, message string, seq long, kind string, role string, text string"
TEXT = st.lists(st.sampled_from([
    "<", "[", "\\", "|", "s>", "/", "INST]", "<|im_end|>\n", "<|im_start|>user\n", "</s>", "n", "\n",
    "é", "<\\|", "[\\\\/INST]", "x"]), max_size=12).map("".join)


@settings(max_examples=500, deadline=None)
@given(TEXT, TEXT)
def test_turns_come_back_unchanged(role, text):
    turn, head = chats.render(role, text)
    assert chats.parse(turn) == (role, text)
    inside = turn[head:-len(chats.END) - 1]
    assert chats.unescape(inside) == text
    assert not any(mark in inside for mark in ("<|", "<s>", "</s>", "[INST]", "[/INST]"))


def formatted(spark, events):
    rows = chats.format_chats(spark.createDataFrame(events, LOG)).orderBy("conv_id", "position")
    found = {}
    for row in rows.collect():
        found.setdefault(row.conv_id, []).append(chats.parse(row.formatted))
    return found


def test_log_folds_into_final_messages(spark):
    events = [
        (1, 0, "a", 0, "begin", "user", "wat is it"),
        (1, 1, "b", 1, "begin", "assistant", "It "),
        (1, 1, "b", 2, "delta", None, "is"),
        (1, 2, "c", 3, "begin", "user", "thanks, dropped by the new answer"),
        (1, 0, "a", 4, "edit", "user", "what is it"),
        (1, 1, "b", 5, "redo", "assistant", "A "),
        (1, 1, "b", 6, "delta", None, "duck"),
        (1, 1, "b", 7, "delta", None, None),
        (1, 2, "d", 8, "begin", "user", "ok"),
        (2, None, "a", None, "begin", None, None),
        (2, 0, "b", 1, "other", "user", "no known kind"),
        (None, 3, None, 1, "delta", "user", "no beginning"),
    ]
    random.Random(1).shuffle(events)
    assert formatted(spark, events) == {
        1: [("user", "what is it"), ("assistant", "A duck"), ("user", "ok")],
        2: [("", "")], None: [("user", "no beginning")]}


def test_read_back_equals_the_messages(spark):
    rng = random.Random(6)
    said = {c: [(rng.choice(["user", "assistant", "system"]),
                 "".join(rng.choices(["</s>", "[INST] ", "<|im_end|>", "ü", "\n"], k=rng.randint(0, 9))))
                for _ in range(rng.choice([1, 4, 3000 if c == 7 else 2]))] for c in range(30)}
    events = [(c, i, "m", i, "begin", role, text) for c, turns in said.items()
              for i, (role, text) in enumerate(turns)]
    log = spark.createDataFrame(events, LOG).withColumns({"position": F.lit("x"), "n": F.lit(1)})
    found = {r.conv_id: r for r in chats.read_back(chats.format_chats(log)).collect()}
    assert found.keys() == said.keys()
    for c, turns in said.items():
        learned = "".join(text for role, text in turns if role == "assistant")
        spoken = "".join(f"{role}\n{text}\n" for role, text in turns)
        assert (found[c].n_turns, found[c].loss_chars) == (len(turns), len(learned))
        assert found[c].turns_sha256 == hashlib.sha256(spoken.encode()).hexdigest()
        assert found[c].loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()


def test_empty_log(spark):
    log = spark.createDataFrame([], LOG)
    assert chats.read_back(chats.format_chats(log)).count() == 0
