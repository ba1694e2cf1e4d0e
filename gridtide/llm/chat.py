"""Rebuilds conversations from an event log and renders them for training, with built-in functions only."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_remove,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    expr,
    length,
    lit,
    regexp_replace,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
    zip_with,
)

from gridtide.llm.columns import prefix_scan, text_or_empty
from gridtide.operators.groups import GroupSpec, with_group_aggregates

# A delta appends to its message. Each of the other events discards what the message held before.
MESSAGE = "message"
DELTA = "delta"
EDIT = "edit"
REGENERATE = "regenerate"
DELETE = "delete"


def _quote_regex(text: str) -> str:
    return rf"\Q{text}\E"


@dataclass(frozen=True)
class ChatTemplate:
    """A turn is written as ``turn_start``, role, ``text_start``, text, ``turn_end``.

    Inside roles and texts, these and the ``reserved`` control strings get a backslash after their first character.
    One that has backslashes there already gets one more, so escaping can be undone and touches nothing else.
    """

    turn_start: str = "<s>"
    text_start: str = "<|text|>"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = ("<unk>", "[INST]", "[/INST]")

    def __post_init__(self) -> None:
        openers = {control[:1] for control in self.controls}
        for control in self.controls:
            if len(control) < 2 or "\\" in control or openers.intersection(control[1:]):
                raise ValueError(
                    f"{control!r} is too short, has a backslash or could overlap a control string"
                )

    @property
    def controls(self) -> tuple[str, ...]:
        """Every string that must not appear inside a role or a text."""
        return (self.turn_start, self.text_start, self.turn_end, *self.reserved)

    def _opener(self) -> str:
        return "|".join(
            rf"{_quote_regex(each[0])}(?=\\*+{_quote_regex(each[1:])})"
            for each in self.controls
        )

    def escape(self, text: Column) -> Column:
        """The text with its control strings made harmless."""
        return regexp_replace(text, f"({self._opener()})", r"$1\\")

    def unescape(self, text: Column) -> Column:
        """The inverse of :meth:`escape`."""
        return regexp_replace(text, rf"({self._opener()})\\", "$1")

    def parse(self, formatted: Column) -> Column:
        """The role and text of each turn of a rendered conversation."""

        def turn(written: Column) -> Column:
            parts = split(
                substr(written, lit(len(self.turn_start) + 1)),
                _quote_regex(self.text_start),
            )
            return struct(
                self.unescape(parts[0]).alias("role"),
                self.unescape(parts[1]).alias("text"),
            )

        return transform(
            array_remove(split(formatted, _quote_regex(self.turn_end)), ""), turn
        )

    def masked_text(self, formatted: Column, loss_mask: Column) -> Column:
        """All text under a loss mask, unescaped and run together."""

        def text(span: Column) -> Column:
            return self.unescape(
                formatted.substr(
                    (span.start + 1).cast("int"), (span.end - span.start).cast("int")
                )
            )

        return concat_ws("", transform(loss_mask, text))


DEFAULT_TEMPLATE = ChatTemplate()


def reconstruct_messages(
    events: DataFrame, message_key: Sequence[str] = ("turn",)
) -> DataFrame:
    """The final ``role`` and ``text`` of each message in a log of ``(conv_id, *message_key, seq, kind, role, text)``.

    A message is the text of its last ``message``, ``edit`` or ``regenerate`` event by ``seq``, followed by the deltas
    from then on; after a ``delete`` it is gone. Its role is the first that an event names. Superseded events are
    dropped before any are gathered. While every conversation fits a task, one shuffle by conversation serves both
    this and :func:`render`. Otherwise the log is spread by message, and a hot message shrinks in a partial aggregate.

    Repeated events count once. With equal ``seq``, a restart precedes a delta, and kind and then text decide the rest.
    A null ``seq`` comes first, a null kind is ``message``, a null role or text is empty, and a null conversation or
    turn is a key like any other. Unknown kinds and all other columns are ignored. No events give no messages.
    """
    log = events.select(
        "conv_id",
        struct("conv_id", *message_key).alias("message"),
        coalesce(col("seq").cast("long"), lit(-(2**63))).alias("seq"),
        coalesce("kind", lit(MESSAGE)).alias("kind"),
        col("role").cast("string"),
        text_or_empty("text").alias("text"),
    ).filter(col("kind").isin(MESSAGE, DELTA, EDIT, REGENERATE, DELETE))
    if GroupSpec.measure(log, ["conv_id"]).oversized:
        messages = GroupSpec(("message",), oversized=True)
    else:
        log = log.repartition("conv_id")
        messages = GroupSpec(("conv_id", "message"), oversized=False)
    restart = f"max(IF(kind = '{DELTA}', NULL, seq))"
    speaker = "min(IF(role IS NULL, NULL, struct(seq, role)))"
    live = with_group_aggregates(
        log, messages, restart=restart, speaker=speaker
    ).filter("restart IS NULL OR seq >= restart")

    is_delta = col("kind") == DELTA
    folded = live.groupBy("conv_id", "message", "speaker").agg(
        F.max(when(~is_delta, struct("kind", "text"))).alias("base"),
        sort_array(collect_set(when(is_delta, struct("seq", "text")))).alias("deltas"),
    )
    return folded.filter(~col("base.kind").eqNullSafe(DELETE)).select(
        "conv_id",
        *(col("message")[name].alias(name) for name in message_key),
        coalesce("speaker.role", lit("")).alias("role"),
        concat_ws("", "base.text", "deltas.text").alias("text"),
    )


def render_conversations(
    messages: DataFrame,
    template: ChatTemplate = DEFAULT_TEMPLATE,
    trained_role: str = "assistant",
    turns_per_part: int = 256,
) -> DataFrame:
    """``(conv_id, part, formatted, loss_mask)`` from ``(conv_id, turn, role, text)``, in the order of the turns.

    ``loss_mask`` has the start and end in ``formatted`` of each text of the trained role. A part covers
    ``turns_per_part`` turn numbers, so most conversations are one row, while an endless one is spread over many
    tasks; its parts, joined in order, are the whole rendering.

    A null role or text is empty, a null turn comes last, and a null conversation is one like any other. Rows that
    share a turn are all written, by role and then text. Texts are never cut, and other columns are ignored.
    """
    turn = coalesce(col("turn").cast("long"), lit(2**63 - 1))
    role = text_or_empty("role")
    text = text_or_empty("text")
    head = concat(
        lit(template.turn_start), template.escape(role), lit(template.text_start)
    )
    written = struct(
        turn.alias("turn"),
        role.alias("role"),
        template.escape(text).alias("body"),
        head.alias("head"),
    )
    parts = (
        messages.select("conv_id", written.alias("written"))
        .groupBy("conv_id", expr(f"written.turn div {turns_per_part}").alias("part"))
        .agg(sort_array(collect_list("written")).alias("turns"))
    )

    def whole(each: Column) -> Column:
        return concat(each.head, each.body, lit(template.turn_end))

    def trained_span(each: Column, after_turn: Column) -> Column:
        end = after_turn - len(template.turn_end)
        return when(
            each.role == trained_role,
            struct((end - length(each.body)).alias("start"), end.alias("end")),
        )

    turn_ends = prefix_scan(transform("turns", lambda each: length(whole(each))))
    return parts.select(
        "conv_id",
        "part",
        concat_ws("", transform("turns", whole)).alias("formatted"),
        array_compact(zip_with("turns", turn_ends, trained_span)).alias("loss_mask"),
    )
