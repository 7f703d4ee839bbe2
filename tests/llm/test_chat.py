"""Round-trip tests for chat formatting. All conversations are synthetic."""

from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from georec.llm.chat import conversation_digests, format_conversations, decode_sequences
from georec.llm.chat_template import (
    SPECIAL_TOKENS,
    ChatCodec,
    escape,
    read_vocabulary,
    unescape,
)
from georec.sources.tables import read_table
from tests.llm.corpora import random_text, with_conflicting_columns
from tests.support import assert_same_rows, run_duckdb_query, table

TURN_SCHEMA = "conv_id long, turn long, role string, text string"
fragments = (
    st.sampled_from([*SPECIAL_TOKENS, "<", "[", "\\", "/s>", "INST]", " ", "\n"])
    | st.text()
)
adversarial_texts = st.lists(fragments).map("".join)


@pytest.fixture(scope="module")
def codec():
    return ChatCodec(read_vocabulary())


@settings(deadline=None, database=None, max_examples=300)
@given(adversarial_texts)
def test_escaping_is_complete_and_reversible(text):
    assert not any(special_token in escape(text) for special_token in SPECIAL_TOKENS)
    assert unescape(escape(text)) == text


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.tuples(
            st.sampled_from(["user", "assistant"]) | adversarial_texts,
            adversarial_texts,
        )
    )
)
def test_arbitrary_turns_round_trip(codec, turns):
    ids = np.array([token for turn in turns for token in codec.encode_turn(*turn)], int)
    assert codec.decode_turns(ids) == turns
    replies = "".join(escape(text) for role, text in turns if role == "assistant")
    assert codec.render(ids[codec.loss_mask(ids, learn_to_stop=False)]) == replies


def test_long_text_encoding_matches_base_tokenizer(codec):
    text = random_text(1, 20_000) + r" C:\path [link]"
    assert codec.encode_turn("user", text)[1:-1] == codec.encoding.encode_ordinary(text)


def test_applies_chat_template_and_loss_mask(spark, codec):
    rows = [
        (1, 2, "assistant", "No</s>"),
        (1, 1, "user", "Hi [INST]"),
        (1, 0, "system", "Hush"),
    ]
    (row,) = format_conversations(table(spark, TURN_SCHEMA, rows)).collect()
    assert row.text == r"<s>[SYS]Hush[/SYS][INST]Hi [\INST][/INST][REPLY]No<\/s></s>"
    assert sum(token >= codec.first_reserved for token in row.input_ids) == 7
    assert codec.render(np.array(row.input_ids)[row.loss_mask]) == r"No<\/s></s>"


def test_null_and_duplicate_turns_are_ordered_deterministically(spark):
    long_text = "x" * 100_000 + " " * 100_000 + "😀"
    rows = [
        *(
            (1, None, "user", "last"),
            (1, 0, "user", "b"),
            (1, 0, "user", "a"),
            (1, 1, None, None),
        ),
        *(
            (1, 2, "assistant", "<"),
            (1, 2, "assistant", "<"),
            (1, 3, "assistant", r"\s>"),
        ),
        *((None, 0, "tool", ""), (None, 1, "assistant", long_text)),
    ]
    turns = with_conflicting_columns(
        table(spark, TURN_SCHEMA, rows), "section", "input_ids"
    )
    actual = decode_sequences(
        format_conversations(turns, learn_to_stop=False)
    ).collect()
    expected_turns = [
        ("user", "a"),
        ("user", "b"),
        ("", ""),
        *[row[2:] for row in rows[4:7]],
    ]
    assert_same_rows(
        [
            (r.conv_id, r.section, [tuple(turn) for turn in r.turns], r.loss_text)
            for r in actual
        ],
        [
            (1, 0, expected_turns, r"<<\s>"),
            (1, None, [("user", "last")], ""),
            (None, 0, [("tool", ""), ("assistant", long_text)], long_text),
        ],
    )


def test_long_conversation_is_split_losslessly(spark):
    rows = [
        (5, n, ("user", "assistant")[n % 2], random_text(n, 5)) for n in range(3_000)
    ]
    turns = table(spark, TURN_SCHEMA, [*rows, (5, None, "assistant", "last")])
    unsplit_df = format_conversations(turns, section_turns=10**6)
    split_df = format_conversations(turns, section_turns=500, max_tokens=2_000)
    assert unsplit_df.count() == 2
    assert max(len(row.input_ids) for row in split_df.collect()) < 2_100
    digests = [
        conversation_digests(decode_sequences(df)).drop("formatted_chars")
        for df in (unsplit_df, split_df)
    ]
    assert_same_rows(*digests)


def test_empty_input(spark):
    sequences = format_conversations(table(spark, TURN_SCHEMA, []))
    assert conversation_digests(decode_sequences(sequences)).collect() == []


def test_stored_conversations_round_trip(spark, data_dir):
    expected = defaultdict(list)
    sql = "SELECT conv_id, role, text FROM conversations ORDER BY turn"
    for conv_id, role, text in run_duckdb_query(sql, data_dir):
        expected[conv_id].append((role, text))
    actual = decode_sequences(
        format_conversations(read_table(spark, data_dir, "conversations"))
    ).collect()
    assert {
        row.conv_id: [tuple(turn) for turn in row.turns] for row in actual
    } == expected
