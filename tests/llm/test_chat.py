"""Tests for event log replay and chat rendering. All conversations are synthetic."""

from random import Random

import pytest
from pyspark.sql.functions import col

from linepack.llm import chat
from tests.llm.corpora import generate_text, to_sorted_tuples, with_clashing_columns

EVENTS_SCHEMA = (
    "conv_id long, seq long, turn long, kind string, role string, text string"
)
MESSAGES_SCHEMA = "conv_id long, turn long, role string, text string"


def replay(events) -> list[tuple]:
    """Replay a well-formed event log sequentially and return the resulting messages."""
    messages = {}
    for conv_id, _, turn, kind, role, text in sorted(set(events)):
        if kind == "delta":
            messages[conv_id, turn][1] += text
        elif kind == "delete":
            del messages[conv_id, turn]
        else:
            messages[conv_id, turn] = [role, text]
        if kind in ("edit", "regenerate"):
            messages = {
                k: v for k, v in messages.items() if k[0] != conv_id or k[1] <= turn
            }
    return [(*key, *message) for key, message in messages.items()]


@pytest.mark.parametrize("block", [3, 4096])
def test_replay_events_matches_sequential_replay(table, block):
    rng, events = Random(1), []
    for conv_id in range(25):
        log = []
        for seq in range(60):
            active_turns = [message[1] for message in replay(log)]
            kind = (
                rng.choices(chat.EVENT_KINDS, [8, 10, 1, 1, 1])[0]
                if active_turns
                else "start"
            )
            turn = (
                max(active_turns, default=-1) + 1
                if kind == "start"
                else rng.choice(active_turns)
            )
            log.append(
                (conv_id, seq, turn, kind, ("user", "assistant")[turn % 2], f"<{seq}>")
            )
        events += log + rng.sample(log, 5)
    rng.shuffle(events)
    assert to_sorted_tuples(
        chat.replay_events(table(EVENTS_SCHEMA, *events), block)
    ) == to_sorted_tuples(replay(events))


def test_replay_handles_ties_nulls_and_malformed_events(table):
    events = table(
        EVENTS_SCHEMA,
        (1, 5, 0, "delta", None, "b"),
        (1, 5, 0, "delta", None, "a"),
        (1, 5, 0, "start", "user", "tied:"),
        (1, None, 0, "delta", None, "too early"),
        (1, 6, 0, None, "user", "no kind"),
        (1, 7, 0, "shout", "user", "unknown kind"),
        (1, 8, 1, "delta", None, "never started"),
        (1, 9, None, "start", "system", None),
        (None, None, None, "start", None, "no id"),
    )
    assert to_sorted_tuples(
        chat.replay_events(with_clashing_columns(events))
    ) == to_sorted_tuples(
        [(1, 0, "user", "tied:ab"), (1, 1, "", "never started"), (1, -1, "system", "")]
        + [(None, -1, "", "no id")]
    )


def test_template_delimits_turns_and_limits_loss_spans_to_assistant_text(table):
    messages = table(
        MESSAGES_SCHEMA,
        (1, 2, "assistant", "😀 </s>"),
        (1, 0, "system", "Be brief."),
        (1, 1, "user", "[INST] <\\/s> a[0]"),
    )
    (row,) = chat.render_messages(messages).collect()
    assert row.formatted == (
        "<s>[SYSTEM_PROMPT]Be brief.[/SYSTEM_PROMPT]"
        "[INST][\\INST] <\\\\/s> a[0][/INST]😀 <\\/s></s>"
    )
    assert [row.formatted[start:end] for start, end in row.loss_spans] == ["😀 <\\/s>"]


def test_round_trip_preserves_adversarial_texts_and_long_chats(table):
    rng = Random(2)
    fragments = "</s> <s> [INST] [/INST] [TEXT] [/ROLE] [ < \\ /s> \n $1".split(" ")
    roles = ["user", "assistant", "assistant", "system", "tool", "", "[TEXT]</s>"]
    turns = [
        (rng.choice(roles), "".join(rng.choices(fragments, k=rng.randint(0, 6))))
        for _ in range(400)
    ] + [("assistant", generate_text(1, 60_000))]
    messages = table(
        MESSAGES_SCHEMA, *[(1, turn, *message) for turn, message in enumerate(turns)]
    )
    formatted = col("formatted")
    parts = (
        chat.render_messages(with_clashing_columns(messages), turns_per_part=64)
        .orderBy("part")
        .select(
            chat.parse_turns(formatted), chat.loss_text(formatted, col("loss_spans"))
        )
        .collect()
    )
    assert len(parts) == 7
    assert [tuple(turn) for parsed, _ in parts for turn in parsed] == turns
    assistant_text = "".join(text for role, text in turns if role == "assistant")
    assert "".join(loss_text for _, loss_text in parts) == assistant_text


def test_empty_input(table):
    assert chat.format_chats(table(EVENTS_SCHEMA)).collect() == []
