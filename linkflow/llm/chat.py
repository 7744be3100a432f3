"""Reconstruct conversations from event logs and render them with a loss mask.

An event has a ``conv_id``, a ``message_id``, a ``seq`` of any sortable type, a ``kind``, a
``role`` and a ``text``. A message's events are applied in ``seq`` order:

- ``message``, ``edit`` and ``regenerate`` set its text, and ``delta`` appends to it;
- ``delete`` removes it until a later ``message``, ``edit`` or ``regenerate`` restores it.

Messages are ordered by their first event and take the latest non-null role from any event.

Events are aggregated per message, and long conversations are numbered by ranges and rendered in
parts, so no task collects more than one message's deltas or one part's turns.

A null text or role becomes an empty string. Duplicate events are applied once. Ties in ``seq`` are
broken by kind (deltas last) and then by text, and ties between messages by id. A null ``seq`` sorts
first, and a null id is treated as a regular key. Unknown event kinds and extra columns are ignored,
and a conversation without messages produces no rows.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkflow.llm.corpus import text_or_empty
from linkflow.operators.ranking import with_row_number
from linkflow.runtime import materialise

EVENT_KINDS = ("message", "edit", "regenerate", "delete", "delta")
TURNS_PER_PART = 256


@dataclass(frozen=True)
class ChatTemplate:
    r"""A template that renders a turn as ``start``, the role, ``body``, the text and ``end``.

    Within a role or text, these control tokens and the ``reserved`` ones are escaped by inserting a
    backslash after the first character. Already escaped tokens are escaped again: ``</s>`` becomes
    ``<\/s>``, which becomes ``<\\/s>``. All other text is unchanged. A control token must have at
    least two characters, and its first must not appear at any later position in any control token.
    """

    start: str = "<|start|>"
    body: str = "<|message|>"
    end: str = "<|end|>"
    reserved: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]", "<|endoftext|>")

    def __post_init__(self) -> None:
        forbidden_chars = {token[:1] for token in self.controls} | {"\\"}
        if any(
            len(token) < 2 or forbidden_chars & set(token[1:])
            for token in self.controls
        ):
            raise ValueError(
                f"these control strings cannot be escaped: {self.controls}"
            )

    @property
    def controls(self) -> tuple[str, ...]:
        return (self.start, self.body, self.end, *self.reserved)

    def _openings(self, backslash_pattern: str) -> str:
        return "|".join(
            f"{re.escape(token[0])}(?={backslash_pattern}{re.escape(token[1:])})"
            for token in self.controls
        )

    def escape(self, text: Column) -> Column:
        return F.regexp_replace(text, self._openings(r"\\*+"), r"$0\\")

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, "(" + self._openings(r"\\++") + r")\\", "$1")

    def turns(self, rendered: Column) -> Column:
        """Parse rendered text into an array of ``role`` and ``text`` structs."""

        def parse_turn(turn: Column) -> Column:
            content = F.substring_index(turn, self.end, 1)
            role, text = (
                F.substring_index(content, self.body, side) for side in (1, -1)
            )
            return F.struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        segments = F.split(rendered, re.escape(self.start))
        return F.transform(F.filter(segments, lambda _, index: index > 0), parse_turn)

    def trained_texts(self, rendered: Column, loss_spans: Column) -> Column:
        """Return an array of the unescaped texts covered by the loss spans."""
        return F.transform(
            loss_spans,
            lambda span: self.unescape(
                F.substr(rendered, span.start + 1, span.end - span.start)
            ),
        )


def replay_events(events: DataFrame) -> DataFrame:
    """Replay events into final messages: ``conv_id``, 0-based ``turn``, ``role`` and ``text``."""
    message_keys = ["conv_id", "message_id"]
    kind = text_or_empty("kind")
    text = text_or_empty("text")
    sort_key = F.struct(
        "seq", F.array_position(F.lit(list(EVENT_KINDS)), kind), text.alias("text")
    )
    event_log = events.where(kind.isin(*EVENT_KINDS)).select(
        *message_keys,
        sort_key.alias("order"),
        kind.alias("kind"),
        F.col("role").cast("string"),
    )
    message_window = Window.partitionBy(*message_keys)
    last_reset = F.max(
        F.when(F.col("kind") != "delta", F.struct("order", "kind"))
    ).over(message_window)
    event_log = (
        event_log.repartition(*message_keys).distinct().withColumn("reset", last_reset)
    )

    is_current = F.col("reset").isNull() | (F.col("order") >= F.col("reset.order"))
    fragments = F.array_sort(F.collect_set(F.when(is_current, F.col("order"))))
    last_role = F.max(F.when(F.col("role").isNotNull(), F.struct("order", "role")))
    messages = (
        event_log.where(~F.col("reset.kind").eqNullSafe("delete"))
        .groupBy(*message_keys)
        .agg(
            F.min("order").seq.alias("first_seq"),
            text_or_empty(last_role.role).alias("role"),
            F.array_join(fragments.text, "").alias("text"),
        )
    )
    numbered = with_row_number(
        materialise(messages), ["conv_id"], ["first_seq", "message_id"]
    )
    return numbered.select(
        "conv_id", (F.col("position") - 1).alias("turn"), "role", "text"
    )


def format_conversations(
    events: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    target_role: str = "assistant",
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render conversations as ``conv_id``, 0-based ``part``, ``text`` and ``loss_spans``.

    Concatenating the parts in order gives the full conversation; most have a single part. Each span
    covers one ``target_role`` message, with ``start`` and ``end`` as code point offsets in the part.
    """
    header = F.concat(
        F.lit(template.start), template.escape(F.col("role")), F.lit(template.body)
    )
    turns = replay_events(events).select(
        "conv_id",
        "turn",
        F.floor(F.col("turn") / turns_per_part).alias("part"),
        (F.col("role") == target_role).alias("trained"),
        header.alias("head"),
        template.escape(F.col("text")).alias("body"),
    )
    rendered = F.concat("head", "body", F.lit(template.end))
    running_window = Window.partitionBy("conv_id", "part").orderBy("turn")
    turns = turns.withColumn(
        "end", F.sum(F.length(rendered)).over(running_window) - len(template.end)
    )
    span = F.struct((F.col("end") - F.length("body")).alias("start"), "end")
    sorted_turns = F.array_sort(
        F.collect_list(F.struct("turn", rendered.alias("text")))
    )
    return turns.groupBy("conv_id", "part").agg(
        F.array_join(sorted_turns.text, "").alias("text"),
        F.array_sort(F.collect_list(F.when(F.col("trained"), span))).alias(
            "loss_spans"
        ),
    )
