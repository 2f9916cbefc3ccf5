"""Chat formatting: exact round trips, loss flags and the order of turns.  All conversations are made up for the test."""

from __future__ import annotations

import hashlib

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from flightdeck.llm import chat_format
from flightdeck.llm.chat_format import Template

PIECES = st.lists(st.sampled_from(["\\", "<", "<|turn|>", "<|text|>", "<|end|>\n", "<|end|>", "\n", "é", "</turn>", "a b"])).map("".join)


@given(st.lists(st.tuples(PIECES, PIECES)))
def test_formatted_turns_read_back(turns):
    template = Template()
    formatted = "".join(text for role, said in turns for text, _ in template.segments(role, said))
    assert list(template.turns(formatted)) == turns
    assert all(template.unescaped(template.escaped(said)) == said for _, said in turns)


def test_text_without_marks_stays_as_it_is():
    assert Template().escaped(r"\frac{a}{b} \\ <b>") == r"\frac{a}{b} \\ <b>"
    with pytest.raises(ValueError):
        Template(turn="<<")


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_conversations_are_digested_from_their_formatted_text(spark):
    rows = [
        (1, 2, "assistant", "<|end|>\n\\"), (1, 0, "system", "be brief"), (1, 1, "user", "hi"), (1, 3, "user", None),
        (2, 0, "assistant", "first"), (3, 0, "user", "a"), (3, 0, "user", "b"), (None, 5, None, "x"), (4, None, "user", ""),
    ]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("segments", F.lit(1))
    got = {r.conv_id: r for r in chat_format.conversation_digests(turns).collect()}
    assert {i: (r.n_turns, r.in_order) for i, r in got.items()} == {1: (4, True), 2: (1, False), 3: (2, False), None: (1, False), 4: (1, True)}
    assert got[1].turns_sha256 == sha("system\nbe brief\nuser\nhi\nassistant\n<|end|>\n\\\nuser\n\n")
    assert (got[1].loss_chars, got[1].loss_sha256) == (9, sha("<|end|>\n\\")) and got[3].loss_sha256 == sha("")
    assert chat_format.conversation_digests(turns.limit(0)).count() == chat_format.formatted_turns(turns.limit(0)).count() == 0


def test_segments_carry_loss_flags(spark):
    turns = spark.createDataFrame([(1, 0, "user", "hi"), (1, 1, "assistant", "ho"), (1, 2, "system", "no")], "conv_id long, turn long, role string, text string")
    rows = chat_format.formatted_turns(turns).orderBy("turn").collect()
    assert ["".join(s.text for s in r.segments if s.loss) for r in rows] == ["", "ho", ""]
    assert "".join(s.text for r in rows for s in r.segments) == "<|turn|>user<|text|>hi<|end|>\n<|turn|>assistant<|text|>ho<|end|>\n<|turn|>system<|text|>no<|end|>\n"
    assert [r.in_order for r in rows] == [True, True, False]
