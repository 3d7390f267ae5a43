"""Reconstruct conversations from a chat event log and render them as training text with a loss mask."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame

from logloom.functions.sql import literal, literals
from logloom.operators.frames import evaluate_once, summarize, with_columns

# Events that overwrite a message's text. A ``delta`` appends to the text, and ``delete`` removes it.
RESET_EVENTS = ("create", "edit", "regenerate")

TURNS_PER_PART = 256


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as ``opening``, role, ``divider``, text, ``closing``.

    Delimiters and ``reserved`` strings inside a role or text are escaped by inserting a backslash after their
    first character. Occurrences that already have backslashes there get one more, so escaping is lossless.
    All other text is left unchanged.
    """

    opening: str = "<|role|>"
    divider: str = "<|text|>"
    closing: str = "<|end|>"
    # Control strings of common tokenizers and chat formats.
    reserved: tuple[str, ...] = (
        "<s>",
        "</s>",
        "[INST]",
        "[/INST]",
        "<|endoftext|>",
        "<|im_start|>",
        "<|im_end|>",
    )
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        controls = self._controls()
        first_chars = {control[:1] for control in controls}
        suffixes = "".join(control[1:] for control in controls)
        if (
            min(map(len, controls)) < 2
            or first_chars & set(suffixes)
            or "\\" in "".join(controls)
        ):
            raise ValueError(
                "control strings need a first character that none has later on, and no backslash"
            )

    def _controls(self) -> tuple[str, ...]:
        return self.opening, self.divider, self.closing, *self.reserved

    def _heads(self, backslashes: str) -> str:
        return "|".join(
            f"{re.escape(control[0])}(?={backslashes}{re.escape(control[1:])})"
            for control in self._controls()
        )

    def escape(self, text: str) -> str:
        """SQL for ``text`` with its control strings broken up."""
        return f"regexp_replace({text}, {literal(self._heads(r'\\*+'))}, {literal(r'$0\\')})"

    def unescape(self, text: str) -> str:
        """Return a SQL expression that reverses ``escape``."""
        return (
            f"regexp_replace({text}, {literal(rf'({self._heads(r'\\++')})\\')}, '$1')"
        )

    def parse(self, formatted: str) -> str:
        """Return a SQL expression that parses a rendered conversation into an array of ``(role, text)``."""
        opening, divider, closing = map(
            re.escape, (self.opening, self.divider, self.closing)
        )
        turn_pattern = literal(f"(?s){opening}(.*?){divider}(.*?){closing}")
        return f"""zip_with(regexp_extract_all({formatted}, {turn_pattern}, 1), regexp_extract_all({formatted}, {turn_pattern}, 2),
            (role, text) -> struct({self.unescape("role")} AS role, {self.unescape("text")} AS text))"""

    def trained_text(self, formatted: str, loss_spans: str) -> str:
        """Return a SQL expression that unescapes and concatenates the text covered by the loss mask."""
        span_text = self.unescape(
            f"substring({formatted}, span.start + 1, span.end - span.start)"
        )
        return f"array_join(transform({loss_spans}, span -> {span_text}), '')"


def format_conversations(
    events: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Return ``n_turns``, the ``formatted`` text and its ``loss_spans`` for each ``conv_id`` and ``part``.

    Events are resolved by ``resolve_final_messages``. Each part covers ``turns_per_part`` consecutive turn numbers,
    which spreads very long conversations across rows and tasks. Concatenating the parts in order gives the full text.
    Messages within a turn are ordered by role and text. Those with a null turn form a final part with a null ``part``.

    Loss spans are ``[start, end)`` code point offsets and cover only the text of the trained roles. Long texts are
    not truncated. Conversations with no messages are omitted, and empty input returns no rows.
    """
    messages = with_columns(
        resolve_final_messages(events, turns_per_part),
        head=f"concat({literal(template.opening)}, {template.escape('role')}, {literal(template.divider)})",
        body=template.escape("text"),
    )
    running_window = (
        "PARTITION BY conv_id, part ORDER BY turn, role, text ROWS UNBOUNDED PRECEDING"
    )
    closing_len = len(template.closing)
    with_offsets = with_columns(
        messages,
        end=f"int(sum(length(head) + length(body) + {closing_len}) OVER ({running_window})) - {closing_len}",
    )
    turns = f"sort_array(collect_list(struct(end, concat(head, body, {literal(template.closing)}) AS rendered)))"
    is_trained = f"array_contains(array({literals(template.trained_roles)}), role)"
    return summarize(
        with_offsets,
        ["conv_id", "part"],
        n_turns="count(*)",
        formatted=f"array_join({turns}.rendered, '')",
        loss_spans=f"sort_array(collect_list(struct(end - length(body) AS start, end)) FILTER (WHERE {is_trained}))",
    )


def audit_conversations(
    parts: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute checksums per ``conv_id`` from ``format_conversations`` output to verify that rendering is lossless.

    ``turns_sha256`` hashes the role and text of all ``n_turns`` turns, each field followed by a newline.
    ``loss_sha256`` hashes the ``loss_chars`` unescaped code points covered by the loss mask. Parts of any length are
    parsed before the shuffle. SHA-256 has no partial aggregation, so the text is then collected per conversation.
    Null ``conv_id`` values form one conversation, extra columns are ignored, and empty input returns no rows.
    """
    turn_texts = rf"transform({template.parse('formatted')}, turn -> concat(turn.role, '\n', turn.text, '\n'))"
    parsed = evaluate_once(
        parts.select("conv_id", "part", "formatted", "loss_spans"), "said", turn_texts
    )
    text_fields = f"array_join(said, '') AS said, {template.trained_text('formatted', 'loss_spans')} AS trained"
    conversations = summarize(
        with_columns(parsed, texts=f"struct(part IS NULL, part, {text_fields})"),
        ["conv_id"],
        n_turns="sum(size(said))",
        formatted_chars="sum(length(formatted))",
        texts="sort_array(collect_list(texts))",
    )
    return conversations.selectExpr(
        "conv_id",
        "n_turns",
        "sha2(array_join(texts.said, ''), 256) AS turns_sha256",
        "bigint(length(array_join(texts.trained, ''))) AS loss_chars",
        "sha2(array_join(texts.trained, ''), 256) AS loss_sha256",
        "formatted_chars",
    )


def resolve_final_messages(
    events: DataFrame, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Return each message's final state: ``conv_id``, ``part``, ``turn``, ``message_id``, ``role`` and ``text``.

    Messages are identified by the null-safe key ``conv_id``, ``turn``, ``message_id``. Events also have ``seq``,
    ``kind``, ``role`` and ``text``, and may arrive out of order. The final text is that of the latest reset event
    followed by any later deltas, and the role is the latest non-null role across all of the message's events.
    A message is dropped if a ``delete`` follows its latest reset.

    Redelivered events are deduplicated. Ties on ``seq`` put resets before deltas and are then broken by kind and
    text; a null ``seq`` sorts first. Null roles and texts become empty strings. Events with an unknown or null
    kind are ignored, as are extra columns.
    """
    message_key = ["conv_id", "part", "turn", "message_id"]
    event_log = events.filter(
        f"kind IN ({literals([*RESET_EVENTS, 'delta', 'delete'])})"
    ).selectExpr(
        "conv_id",
        f"floor(turn / {turns_per_part}) AS part",
        "turn",
        "message_id",
        "seq",
        "kind",
        "role",
        "text",
    )
    event_log = with_columns(
        event_log.repartition("conv_id", "part"),
        event="struct(seq, kind = 'delta' AS adds, kind, text)",
    )
    later_events_window = f"PARTITION BY {', '.join(message_key)} ORDER BY event DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    # Collect only the events from the latest reset onward, since a message's history can be arbitrarily long.
    flagged = with_columns(
        event_log, live=f"count_if(kind != 'delta') OVER ({later_events_window}) = 0"
    )
    messages = summarize(
        flagged,
        message_key,
        role="max(struct(seq, role)) FILTER (WHERE role IS NOT NULL)",
        events="sort_array(collect_set(event) FILTER (WHERE live))",
    )
    return messages.filter("events[0].kind != 'delete'").selectExpr(
        *message_key,
        "coalesce(role.role, '') AS role",
        "array_join(events.text, '') AS text",
    )
