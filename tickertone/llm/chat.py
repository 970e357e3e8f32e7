"""Format conversations for supervised fine-tuning using a declarative chat template."""

import re
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from functools import cached_property
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertone.llm.arrays import rows_to_batches, batches_to_rows
from tickertone.llm.documents import sanitize_text

START_STATE = "start"

# State machine for role order, as state -> role -> next state: an optional system turn, then alternating user and
# assistant turns, with tool results allowed after an assistant turn.
_ROLE_TRANSITIONS = {
    START_STATE: {"system": "instructed", "user": "asked"},
    "instructed": {"user": "asked"},
    "asked": {"assistant": "answered"},
    "answered": {"user": "asked", "tool": "consulted"},
    "consulted": {"tool": "consulted", "assistant": "answered"},
}

_ESCAPE_PREFIX = "&#"
_ESCAPE_PATTERN = re.compile(r"&#([0-9]+);")

_PARTS_SCHEMA = "conv_id bigint, part bigint, segments array<struct<text: string, loss: boolean>>, problem string"
_PART_FIELDS = {
    "conv_id": pa.int64(),
    "part": pa.int64(),
    "segments": pa.list_(pa.struct({"text": pa.string(), "loss": pa.bool_()})),
    "problem": pa.string(),
}

Segment = tuple[str, bool]


@dataclass(frozen=True)
class ChatTemplate:
    """Defines the turn format, the loss mask and the allowed role order.

    A turn consists of `turn_start`, the role, `role_end`, the text, `turn_end` and `separator`. Inside roles and
    texts, the first character of each marker, `reserved` string or `&#` is escaped as a numeric character reference,
    such as `&#60;`. This prevents turn injection and leaves all other text unchanged. `unescape` restores the original.
    """

    turn_start: str = "<|im_start|>"
    role_end: str = "\n"
    turn_end: str = "<|im_end|>"
    separator: str = "\n"
    reserved: tuple[str, ...] = ("<|endoftext|>",)
    loss_roles: frozenset[str] = frozenset({"assistant"})
    loss_on_turn_end: bool = False
    transitions: Mapping[str, Mapping[str, str]] = field(
        default_factory=lambda: _ROLE_TRANSITIONS
    )
    final_states: frozenset[str] = frozenset({"answered"})

    def __post_init__(self):
        for control in (self.turn_start, self.role_end, self.turn_end, *self.reserved):
            if re.search(r"[&;]|\A#?[0-9]*\Z", control):
                raise ValueError(
                    f"the control string {control!r} is empty or could be part of an escape"
                )

    def render(self, role: str, text: str) -> list[Segment]:
        """Render one turn as a list of (text, loss flag) segments."""
        is_loss_role = role in self.loss_roles
        return [
            (
                self.turn_start
                + _escape(role, self._role_controls, self.role_end)
                + self.role_end,
                False,
            ),
            (_escape(text, self._text_controls, self.turn_end), is_loss_role),
            (self.turn_end, is_loss_role and self.loss_on_turn_end),
            (self.separator, False),
        ]

    def parse(self, formatted: str) -> list[tuple[str, str]]:
        """Parse a formatted conversation into (role, text) turns."""
        start, role_end, end = map(
            re.escape, (self.turn_start, self.role_end, self.turn_end + self.separator)
        )
        turns = list(
            re.finditer(f"{start}(.*?){role_end}(.*?){end}", formatted, re.DOTALL)
        )
        if sum(len(turn[0]) for turn in turns) != len(formatted):
            raise ValueError("the text was not formatted with this template")
        return [(unescape(turn[1]), unescape(turn[2])) for turn in turns]

    @cached_property
    def _text_controls(self) -> re.Pattern:
        return _compile_lookahead_pattern(
            _ESCAPE_PREFIX, self.turn_start, self.turn_end, *self.reserved
        )

    @cached_property
    def _role_controls(self) -> re.Pattern:
        return _compile_lookahead_pattern(
            _ESCAPE_PREFIX,
            self.turn_start,
            self.role_end,
            self.turn_end,
            *self.reserved,
        )


def unescape(text: str) -> str:
    """Reverse the escaping that a template applied to a role or text."""
    return _ESCAPE_PATTERN.sub(lambda match: chr(int(match[1])), text)


def format_conversations(
    turns: DataFrame, template: ChatTemplate = ChatTemplate(), part_chars: int = 1 << 20
) -> DataFrame:
    """Validate and format the conversations in a DataFrame of `conv_id`, `turn`, `role` and `text`.

    Returns `conv_id`, `part`, `segments` (`text` and `loss`), their concatenation `text`, and `problem`, which
    describes the first role order violation so far, or is null. Invalid conversations are still formatted.

    Turns are streamed rather than collected in memory: once a part reaches `part_chars`, the conversation continues in
    a new row, and its last row has the validation result for the whole conversation. A conversation's rows are
    contiguous and ordered within one partition. A turn is never split.

    Null texts and roles are treated as empty. Null turn numbers sort last, ties are broken by role and text, and
    duplicate rows are separate turns. Rows with a null id form one conversation. Other columns are ignored, and empty
    input gives an empty result.
    """
    sanitized_df = turns.select(
        F.col("conv_id").cast("bigint"),
        "turn",
        sanitize_text("role").alias("role"),
        sanitize_text().alias("text"),
    )
    sorted_df = sanitized_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", F.asc_nulls_last("turn"), "role", "text"
    )

    def format_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (
            (conv_id, part_index, *part)
            for conv_id, conversation in groupby(
                batches_to_rows(batches), itemgetter(0)
            )
            for part_index, part in enumerate(
                _format_parts(map(itemgetter(2, 3), conversation), template, part_chars)
            )
        )
        return rows_to_batches(
            parts, _PART_FIELDS, lambda part: sum(len(text) for text, _ in part[2])
        )

    return sorted_df.mapInArrow(format_partition, _PARTS_SCHEMA).withColumn(
        "text", F.array_join("segments.text", "")
    )


def _format_parts(
    turns: Iterable[tuple[str, str]], template: ChatTemplate, part_chars: int
) -> Iterator[tuple[list[Segment], str | None]]:
    """Run the state machine over one conversation, yielding each part's segments and the first error so far."""
    state = START_STATE
    error = None
    segments = []
    n_chars = 0
    for turn_index, (role, text) in enumerate(turns):
        if segments and n_chars >= part_chars:
            yield segments, error
            segments, n_chars = [], 0
        next_states = template.transitions.get(state, {})
        if role in next_states:
            state = next_states[role]
        elif error is None:
            error = f"turn {turn_index}: role {role!r} may not speak in state {state!r}"
        rendered = [segment for segment in template.render(role, text) if segment[0]]
        segments += rendered
        n_chars += sum(len(text) for text, _ in rendered)
    if error is None and state not in template.final_states:
        error = f"ends in state {state!r}"
    yield segments, error


def _compile_lookahead_pattern(*controls: str) -> re.Pattern:
    """Compile a pattern that matches the first character of each control string, including overlapping ones."""
    return re.compile(
        "|".join(
            f"{re.escape(control[0])}(?={re.escape(control[1:])})"
            for control in controls
        )
    )


def _escape(text: str, pattern: re.Pattern, next_marker: str) -> str:
    """Escape the control strings that start in `text`, including those that extend into `next_marker`."""
    escaped = pattern.sub(
        lambda match: f"&#{ord(match[0])};" if match.start() < len(text) else match[0],
        text + next_marker,
    )
    return escaped.removesuffix(next_marker)
