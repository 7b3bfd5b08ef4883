"""Rebuilds conversations from event logs and renders them for training. Uses only built-ins.

An event has ``conv_id``, ``seq`` (its order in the conversation), ``turn`` (the message it is
about), ``kind``, ``role`` and ``text``. The kinds are:

- ``start``: the message begins, with this text.
- ``delta``: streamed text is appended.
- ``edit`` and ``regenerate``: the message begins anew with this text, and the later turns that
  existed by then are abandoned, since they answered the old one.
- ``delete``: the message is withdrawn.

No step collects a whole conversation: events are folded in blocks, and a very long conversation
is rendered in parts.
"""

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    floor,
    length,
    lit,
    pmod,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
)

from linepack.llm.frames import text_or_empty

EVENT_KINDS = ("start", "delta", "edit", "regenerate", "delete")
EVENTS_PER_BLOCK = 4096
TURNS_PER_PART = 1024
_MIN_SEQ = -(2**62)


@dataclass(frozen=True)
class ChatTemplate:
    """The control strings of a chat format.

    ``turns`` has the opening and closing marker of each known role; closers differ by role. Any
    other role is named between the first two of ``other``. Inside a text, a control string gets a
    backslash after its first character, and so does one that already has backslashes there.
    """

    begin: str = "<s>"
    turns: dict[str, tuple[str, str]] = field(
        default_factory=lambda: {
            "system": ("[SYSTEM_PROMPT]", "[/SYSTEM_PROMPT]"),
            "user": ("[INST]", "[/INST]"),
            "assistant": ("", "</s>"),
        }
    )
    other: tuple[str, str, str] = ("[ROLE]", "[TEXT]", "[/ROLE]")
    trained_role: str = "assistant"

    def escape(self, text: Column) -> Column:
        """``text`` without any control string."""
        return regexp_replace(text, self._control_start(""), r"$1\\")

    def unescape(self, text: Column) -> Column:
        """The inverse of ``escape``."""
        return regexp_replace(text, self._control_start(r"\\"), "$1")

    def _control_start(self, then: str) -> str:
        markers = {
            self.begin,
            *self.other,
            *(m for pair in self.turns.values() for m in pair),
        }
        markers = sorted(filter(None, markers))
        firsts = "".join(sorted({re.escape(marker[0]) for marker in markers}))
        rests = "|".join(
            rf"(?<={re.escape(m[0])})(?=\\*+{re.escape(m[1:])})" for m in markers
        )
        return f"([{firsts}])(?:{rests}){then}"


def format_chats(
    events: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """``render`` applied to ``fold_events``."""
    return render_messages(replay_events(events), template, turns_per_part)


def replay_events(events: DataFrame, block: int = EVENTS_PER_BLOCK) -> DataFrame:
    """``conv_id, turn, role, text`` of the messages that stand at the end of the log.

    An event that was delivered twice counts once. Of events with equal ``seq``, deltas come last,
    and otherwise kind and text decide the order. A null ``seq`` is the earliest, a null ``turn`` is
    -1, and null ids form one conversation. Events of a null or unknown kind are ignored. A message
    has the first role that its events name, or the empty one, and needs no ``start``. A null text
    is empty, other columns are ignored, and no events give no messages.
    """
    kind = col("kind")
    seq = coalesce(col("seq").cast("long"), lit(_MIN_SEQ)).alias("seq")
    text = text_or_empty().alias("text")
    states = events.filter(kind.isin(*EVENT_KINDS)).select(
        "conv_id",
        coalesce(col("turn").cast("long"), lit(-1)).alias("turn"),
        _block_start(seq, block).alias("block"),
        when(kind != "delta", struct(seq, kind, text)).alias("reset"),
        when(kind == "delta", struct(seq, text)).alias("appended"),
        when(col("role").isNotNull(), struct(seq, "role")).alias("speaker"),
        when(kind.isin("edit", "regenerate"), seq).alias("rewound_at"),
    )
    folded = _reduce_states(
        _reduce_states(states, "conv_id", "turn", "block"), "conv_id", "turn"
    )
    messages = folded.select(
        "conv_id",
        "turn",
        text_or_empty("speaker.role").alias("role"),
        concat_ws("", "reset.text", "appended.text").alias("text"),
        coalesce("reset.seq", "appended.seq").alias("begun_at"),
        col("reset.kind").eqNullSafe("delete").alias("deleted"),
        "rewound_at",
    )
    standing = _drop_abandoned_messages(messages, states, block).filter(~col("deleted"))
    return standing.select("conv_id", "turn", "role", "text")


def render_messages(
    messages: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """``conv_id, part, formatted, loss_spans`` for each ``turns_per_part`` turn numbers.

    The spans (``start``, ``end``; code points, end exclusive) hold the escaped texts of the trained
    role. A null role or text is empty, and a null turn is -1. Messages of one turn, repeated ones
    included, follow each other by role and text. No text is ever shortened.
    """
    turn = coalesce(col("turn").cast("long"), lit(-1))
    role = text_or_empty("role")
    before, between, after = map(lit, template.other)
    opener = concat(before, template.escape(role), between)
    closer = after
    for name, markers in template.turns.items():
        opener = when(role == name, markers[0]).otherwise(opener)
        closer = when(role == name, markers[1]).otherwise(closer)
    turns = messages.select(
        "conv_id",
        floor(turn / turns_per_part).alias("part"),
        turn.alias("turn"),
        role.alias("role"),
        opener.alias("opener"),
        template.escape(text_or_empty()).alias("body"),
        closer.alias("closer"),
    ).withColumn("rendered", concat("opener", "body", "closer"))
    so_far = Window.partitionBy("conv_id", "part").orderBy("turn", "role", "body")
    reached = F.sum(length("rendered")).over(
        so_far.rowsBetween(Window.unboundedPreceding, 0)
    )
    end = len(template.begin) + col("reached") - length("closer")
    span = struct((end - length("body")).alias("start"), end.alias("end"))
    in_order = sort_array(collect_list(struct("reached", "rendered")))["rendered"]
    trained = collect_list(when(col("role") == template.trained_role, span))
    return (
        turns.withColumn("reached", reached)
        .groupBy("conv_id", "part")
        .agg(
            concat_ws("", lit(template.begin), in_order).alias("formatted"),
            sort_array(trained).alias("loss_spans"),
        )
    )


def parse_turns(formatted: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """The ``role`` and ``text`` of each turn of a rendered conversation."""
    before, between, after = template.other
    closers = "|".join(
        map(re.escape, [after, *(closer for _, closer in template.turns.values())])
    )

    def inside(piece: Column, opener: str, closer: str) -> Column:
        return substring(
            piece, len(opener) + 1, length(piece) - len(opener) - len(closer)
        )

    def turn(role: Column, body: Column) -> Column:
        return struct(role.alias("role"), template.unescape(body).alias("text"))

    def parse(piece: Column) -> Column:
        named = split(inside(piece, before, after), re.escape(between))
        parsed = turn(template.unescape(named[0]), named[1])
        for name, (opener, closer) in template.turns.items():
            known = turn(lit(name), inside(piece, opener, closer))
            parsed = when(piece.endswith(closer), known).otherwise(parsed)
        return parsed

    content = inside(formatted, template.begin, "")
    return transform(
        regexp_extract_all(content, lit(f"(?s).*?(?:{closers})"), 0), parse
    )


def loss_text(
    formatted: Column, spans: Column, template: ChatTemplate = ChatTemplate()
) -> Column:
    """All text under the loss mask, unescaped and joined."""

    def covered(span: Column) -> Column:
        start = span["start"].cast("int")
        end = span["end"].cast("int")
        return template.unescape(substring(formatted, start + 1, end - start))

    return concat_ws("", transform(spans, covered))


def _reduce_states(states: DataFrame, *keys: str) -> DataFrame:
    """Reduce successive states of a message to one: its last reset, and the text added since."""
    merged = states.groupBy(*keys).agg(
        F.max("reset").alias("reset"),
        sort_array(collect_set("appended")).alias("appended"),
        F.min("speaker").alias("speaker"),
        F.max("rewound_at").alias("rewound_at"),
    )
    since = coalesce("reset.seq", lit(_MIN_SEQ))
    added = concat_ws(
        "", F.filter("appended", lambda delta: delta["seq"] >= since)["text"]
    )
    tail = struct(array_max("appended.seq").alias("seq"), added.alias("text"))
    return merged.withColumn("appended", when(size("appended") > 0, tail))


def _drop_abandoned_messages(
    messages: DataFrame, states: DataFrame, block: int
) -> DataFrame:
    """Drop messages begun before an earlier turn was rewound: a running maximum, block by block.

    Each block of turns is led by a marker row with the maximum of all blocks before it.
    """
    turn_block = _block_start(col("turn"), block).alias("block")

    def earlier(order: str, *keys: str) -> Column:
        rows = (
            Window.partitionBy(*keys)
            .orderBy(order)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.max("rewound_at").over(rows)

    markers = (
        states.groupBy("conv_id", turn_block)
        .agg(F.max("rewound_at").alias("rewound_at"))
        .withColumn("rewound_at", earlier("block", "conv_id"))
        .dropna(subset="rewound_at")
    )
    return (
        messages.select("*", turn_block)
        .unionByName(markers, allowMissingColumns=True)
        .withColumn("abandoned", col("begun_at") < earlier("turn", "conv_id", "block"))
        .filter(col("turn").isNotNull() & ~col("abandoned").eqNullSafe(True))
    )


def _block_start(number: Column, block: int) -> Column:
    return number - pmod(number, lit(block))
