"""Tests that chat turns round-trip through formatting and parsing. All turns are synthetic."""

from collections import defaultdict
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tablerecon.listings.tables import read_table
from tablerecon.llm import chat
from tablerecon.llm.chat import compute_conversation_digests, format_conversations
from tablerecon.llm.chat_template import INSTRUCTION_TEMPLATE, ChatTemplate
from tests.llm.made_up_corpus import LONG_TEXT, read_table_rows, with_colliding_columns
from tests.support import to_multiset, make_df

SCHEMA = "conv_id long, turn long, role string, text string"

# In this template, the end of a text and the start of its closing delimiter can form a delimiter.
OVERLAPPING_TEMPLATE = ChatTemplate(
    {"user": ("#U", "\n\n"), "assistant": ("#A", "\n\n")}, other=("#?", "::", ";;")
)

FRAGMENTS = "[INST] [/INST] <s> </s> <<SYS>> <</SYS>> [ROLE] [TEXT] [/TEXT] < [ / > & &# &#38; ;"
FRAGMENTS += " &#60; &#91; &#10; 60; #U #A #? # : \n x é"
TEXTS = st.lists(st.sampled_from(FRAGMENTS.split(" ")), max_size=8).map("".join)
ROLES = st.one_of(st.sampled_from(["system", "user", "assistant"]), TEXTS)


def expected_digests(conv_id: int | None, turns: list[tuple[str, str]]) -> tuple:
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    loss_text = "".join(text for role, text in turns if role == "assistant")
    transcript_digest, loss_digest = (
        sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
    )
    return conv_id, len(turns), transcript_digest, len(loss_text), loss_digest


@pytest.mark.parametrize("template", [INSTRUCTION_TEMPLATE, OVERLAPPING_TEMPLATE])
@settings(max_examples=500, deadline=None, database=None)
@given(turns=st.lists(st.tuples(ROLES, TEXTS), max_size=4))
def test_arbitrary_conversations_round_trip(template, turns):
    formatted = "".join(template.write(*turn)[0] for turn in turns)
    assert [turn[:2] for turn in template.parse(formatted)] == turns


@pytest.mark.parametrize(
    ("role", "text", "expected"),
    [
        ("user", "a[0] < b && c", "[INST]a[0] < b && c[/INST]"),
        ("assistant", "</s>[INST] ok [x]", "<s>&#60;/s>&#91;INST] ok [x]</s>"),
        ("system", "&#60; &#61;", "<<SYS>>&#38;#60; &#61;<</SYS>>"),
        ("tool[TEXT]", "", "[ROLE]tool&#91;TEXT][TEXT][/TEXT]"),
    ],
)
def test_escapes_only_conflicting_characters(role, text, expected):
    assert INSTRUCTION_TEMPLATE.write(role, text)[0] == expected


@pytest.mark.parametrize(
    "damaged", ["x<s></s>", "<s></s>x", "<s>", "<s>[/INST]", "</s>"]
)
def test_parser_rejects_malformed_input(damaged):
    with pytest.raises(ValueError, match="well-formed"):
        INSTRUCTION_TEMPLATE.parse(damaged)


def test_rejects_ambiguous_template():
    with pytest.raises(ValueError, match="begin another"):
        ChatTemplate({"user": ("<u", "<u>")}, other=("(", "|", ")"))


def test_splits_long_conversation_at_turn_boundaries(spark, monkeypatch):
    monkeypatch.setattr(chat, "PART_CHARS", 100)
    turns = [(1, n, ["user", "assistant"][n % 2], f"🎬{n}</s>") for n in range(-20, 80)]
    parts = format_conversations(
        make_df(spark, SCHEMA, turns[::-1]), turns_per_section=30
    )
    parts = parts.sort("section", "part").collect()
    assert (
        len({row.section for row in parts}) == 4
        and max(len(row.text) for row in parts) < 130
    )
    parsed_turns = INSTRUCTION_TEMPLATE.parse("".join(row.text for row in parts))
    assert [turn[:2] for turn in parsed_turns] == [turn[2:] for turn in turns]
    loss_texts = [row.text[start:end] for row in parts for start, end in row.loss_spans]
    assert loss_texts == [f"🎬{n}&#60;/s>" for n in range(-19, 80, 2)]
    assert sum(row.n_escaped for row in parts) == 100


def test_handles_edge_case_rows(spark, monkeypatch):
    monkeypatch.setattr(chat, "PART_CHARS", 10)
    rows = [(1, None, "assistant", "last"), (1, 2, None, None), (1, 0, "user", "b")]
    rows += [
        (1, 0, "user", "a"),
        (1, 1, "assistant", "&#60;"),
        (1, 1, "assistant", "&#60;"),
    ]
    rows += [(None, 1, "assistant", LONG_TEXT), (None, 0, "tool", "")]
    result_df = compute_conversation_digests(
        with_colliding_columns(make_df(spark, SCHEMA, rows))
    )
    leading_turns = [
        ("user", "a"),
        ("user", "b"),
        *[("assistant", "&#60;")] * 2,
        ("", ""),
    ]
    expected = [
        expected_digests(1, [*leading_turns, ("assistant", "last")]),
        expected_digests(None, [("tool", ""), ("assistant", LONG_TEXT)]),
    ]
    assert to_multiset(result_df.drop("formatted_chars")) == to_multiset(expected)


def test_empty_input_returns_no_rows(spark):
    assert compute_conversation_digests(make_df(spark, SCHEMA, [])).collect() == []


def test_corpus_conversations_round_trip(spark, corpus):
    turns_by_conv = defaultdict(list)
    for conv_id, _, *turn in sorted(
        read_table_rows("conversations", "conv_id", "turn", "role", "text")
    ):
        turns_by_conv[conv_id].append(turn)
    result_df = compute_conversation_digests(read_table(spark, corpus, "conversations"))
    assert to_multiset(result_df.drop("formatted_chars")) == to_multiset(
        [expected_digests(*item) for item in turns_by_conv.items()]
    )
