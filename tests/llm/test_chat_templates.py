"""Chat templates: the language, escaping, and conversations read back from formatted text."""

from __future__ import annotations

import hashlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from supplylens.llm.chat_templates import CONTROLS, TURNS, Escape, TemplateError, compile_template, digest_conversations, format_conversations, in_parts, read_turns

#: Made up for the test: text that holds, or nearly holds, control strings.
TRICKY = st.lists(st.sampled_from(["<", "[", "\\", "/", "s>", "INST]", "|im_end|>", "x", "é", "\n", "</s>", "[INST]", "<|im_sep|>"]), max_size=9).map("".join)


def rendered(template: str, messages: list[dict]) -> str:
    return "".join(text for text, _ in compile_template(template)(messages))


@pytest.mark.parametrize("template, expected", [
    ("{% for m in messages %}{{ loop.index }}{{ upper(m.text) }}{{ '' if loop.last else ', ' }}{% endfor %}", "1HI, 2 YO "),
    ("{% for m in messages %}{% if m.role == 'user' %}U{% elif loop.first %}F{% else %}{{ trim(m['text']) + '!' }}{% endif %}{% endfor %}", "Uyo!"),
    ("{% if 1 < 2 and not 'a' in 'b' %}{{ 'a' + 'b' }}{% else %}no{% endif %} {{ '}}' }}", "ab }}"),
    ("{% for m in messages %}{{ m.missing }}{{ m.role or 'none' }}{% endfor %}", "userassistant"),
    ("", ""),
])
def test_template_language(template, expected):
    assert rendered(template, [{"role": "user", "text": "hi"}, {"role": "assistant", "text": " yo "}]) == expected


@pytest.mark.parametrize("template", [
    "{{ unknown }}", "{{ messages }}", "{{ 'a'.upper() }}", "{{ ().__class__ }}", "{{ 'a' + 1 }}", "{{ 1.5 }}", "{{ 'a' * 9 }}", "{{ }}",
    "{% if 1 %}", "{% if %}{% endif %}", "{% endfor %}", "{% for x in y %}{% endfor %}", "{% import os %}", "{% generation %}",
])
def test_templates_outside_the_language_are_refused(template):
    with pytest.raises(TemplateError):
        compile_template(template)


def test_constant_parts_are_folded_to_one_piece():
    pieces = compile_template("a{% if 2 > 1 %}b{{ upper('c') }}{% endif %}{% if not 1 %}{{ 'never' }}{% endif %}d")([])
    assert list(pieces) == [("abCd", False)]


@given(TRICKY)
def test_escaping_hides_controls_and_is_undone(text):
    escape = Escape(CONTROLS)
    assert not any(c in escape(text) for c in CONTROLS)
    assert escape.undo(escape(text)) == text


def test_ambiguous_controls_are_refused():
    with pytest.raises(ValueError):
        Escape(["<a>", "b<c"])


@settings(max_examples=50)
@given(st.lists(st.fixed_dictionaries({"role": st.one_of(st.just("assistant"), TRICKY), "text": TRICKY})), st.sampled_from([1, 7, 40, 10**6]))
def test_turns_and_generated_text_come_back_from_parts_of_any_size(messages, size):
    parts = list(in_parts(compile_template(TURNS)(messages), size))
    assert list(read_turns(text for text, _ in parts)) == [(m["role"], m["text"]) for m in messages]
    learnt = "".join(Escape(CONTROLS).undo(text[s["start"] : s["end"]]) for text, loss in parts for s in loss)
    assert learnt == "".join(m["text"] for m in messages if m["role"] == "assistant")


def test_conversations_keep_every_turn(spark):
    long = "word </s> " * 150_000
    # Made-up turns: null and empty fields, equal and missing turn numbers, a repeated row and a very long text.
    rows = [
        (1, 0, "user", "b"), (1, 0, "user", "a"), (1, 1, "assistant", None), (1, 2, None, "c"), (1, 2, None, "c"), (1, None, "system", ""),
        (2, 0, "assistant", long), (2, 1, "assistant", "end"), (None, 0, "user", "lost"),
    ]
    table = spark.createDataFrame([(*r, "x", 9) for r in rows], "conv_id long, turn int, role string, text string, part string, loss int").repartition(3)
    formatted = format_conversations(table)
    # One part before the very long text, one with it and one after it.
    assert formatted.where("conv_id = 2").count() == 3
    found = {r.conv_id: r for r in digest_conversations(formatted).collect()}
    turns = {1: [("system", ""), ("user", "a"), ("user", "b"), ("assistant", ""), ("", "c"), ("", "c")], 2: [("assistant", long), ("assistant", "end")], None: [("user", "lost")]}
    assert found.keys() == turns.keys()
    for key, own in turns.items():
        learnt = "".join(text for role, text in own if role == "assistant")
        assert found[key].n_turns == len(own)
        assert found[key].turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in own).encode()).hexdigest()
        assert (found[key].loss_chars, found[key].loss_sha256) == (len(learnt), hashlib.sha256(learnt.encode()).hexdigest())


def test_no_conversations(spark):
    assert digest_conversations(format_conversations(spark.createDataFrame([], "conv_id string, turn int, role string, text string"))).count() == 0
