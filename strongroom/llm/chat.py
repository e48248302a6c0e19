"""Chat formatting: a finite-state machine over roles validates turn order and emits text segments.

The state is the previous turn's role. Each transition therefore depends only on the preceding turn, so a
conversation of any length can be validated in slices without collecting it into a single partition.
"""

import re
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strongroom.llm.columns import text_or_empty
from strongroom.operators.ordering import (
    SkewAwareWindow,
    following,
    previous_value,
    running_sum,
)

MAX_PART_CHARACTERS = 1 << 20


class Role(NamedTuple):
    """A role's turn markers, the roles allowed to follow it, and whether its text counts toward the training loss."""

    opening: str
    closing: str
    followed_by: tuple[str, ...]
    loss: bool = False


_ROLES = {
    "system": Role("[SYS]", "[/SYS]", followed_by=("user",)),
    "user": Role("[INST]", "[/INST]", followed_by=("assistant",)),
    "assistant": Role("[ANSWER]", "</s>", followed_by=("user", "tool"), loss=True),
    "tool": Role("[TOOL]", "[/TOOL]", followed_by=("assistant", "tool")),
}


@dataclass(frozen=True)
class ChatTemplate:
    """Markers and role ordering rules for formatting a conversation.

    A conversation starts with `begin` and one of `first_roles`, and ends with one of `last_roles`.
    For an undeclared role, the three `other_marks` delimit the role name and then the text.
    `loss_on_closing` includes the closing marker of the model's own turns in the training loss.
    """

    roles: Mapping[str, Role] = field(default_factory=_ROLES.copy)
    begin: str = "<s>"
    first_roles: tuple[str, ...] = ("system", "user")
    last_roles: tuple[str, ...] = ("assistant",)
    other_marks: tuple[str, str, str] = ("[ROLE]", "[TEXT]", "[/ROLE]")
    loss_on_closing: bool = False

    def __post_init__(self) -> None:
        """Validate that no marker can form across a text/marker boundary or inside another marker."""
        markers = self.marks
        openings = [
            self.other_marks[0],
            *(role.opening for role in self.roles.values()),
        ]
        if any(len(marker) < 2 or "\\" in marker for marker in markers):
            raise ValueError("A mark has two or more characters and no backslash")
        if any(
            marker[0] in other[1:] or marker != other and other.startswith(marker)
            for marker in markers
            for other in markers
        ):
            raise ValueError("No mark may begin inside another")
        if len(set(openings)) < len(openings):
            raise ValueError("Each role needs an opening mark of its own")

    @property
    def marks(self) -> list[str]:
        role_markers = (
            marker
            for role in self.roles.values()
            for marker in (role.opening, role.closing)
        )
        return sorted({self.begin, *self.other_marks, *role_markers})


def escape(text: Column, template: ChatTemplate) -> Column:
    """Double each backslash, and escape each marker by inserting a backslash after its first character."""
    return F.regexp_replace(
        text,
        rf"[\\{_marker_initials(template)}](?:(?<=\\)|{_escape_position_pattern(template)})",
        r"$0\\",
    )


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def format_turns(
    turns: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Format each turn (`conv_id`, `turn`, `role`, `text`) as one row with its `segments` (`text`, `loss`).

    `position` is the turn's zero-based index in its conversation, and `start` is its output offset in code points.
    `violation` is null for a valid transition, otherwise `unknown_role`, `bad_start`, `bad_order` or `bad_end`.
    Invalid turns are still emitted and validation continues from their role, so the caller decides what to drop.

    Turns are ordered by `turn` (nulls last), then role and text; duplicate rows count as separate turns. A null role
    or text is treated as empty, and rows with a null `conv_id` form one conversation. Other columns are ignored.
    Empty input yields empty output.
    """
    normalized_df = turns.select(
        "conv_id",
        F.col("turn").isNull().alias("unnumbered"),
        "turn",
        *(text_or_empty(name).alias(name) for name in ("role", "text")),
    )
    window = SkewAwareWindow.of(
        normalized_df, ["conv_id"], ["unnumbered", "turn", "role", "text"]
    )
    segments = _build_turn_segments(template)
    transitions_df = window.scan(
        normalized_df.withColumn(
            "size", F.length(F.array_join(segments["text"], "")).cast("long")
        ),
        state=previous_value("role"),
        next_role=following("role"),
        count=running_sum(F.lit(1)),
        end=running_sum("size"),
    )
    is_first = F.col("count") == 1
    return transitions_df.select(
        "conv_id",
        (F.col("count") - 1).alias("position"),
        F.when(is_first, 0)
        .otherwise(F.col("end") - F.col("size") + len(template.begin))
        .alias("start"),
        "role",
        _check_role_transition(template).alias("violation"),
        F.when(is_first, F.array_prepend(segments, _make_segment(template.begin)))
        .otherwise(segments)
        .alias("segments"),
    )


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    part_characters: int = MAX_PART_CHARACTERS,
) -> DataFrame:
    """Aggregate `format_turns` output into `formatted` text, `segments`, `n_turns` and the first `violation`.

    To bound row size, a conversation has one row per `part`: the complete turns that start within the same
    range of `part_characters` code points. Most conversations have only part 0.
    """
    part = F.floor(F.col("start") / part_characters).alias("part")
    sorted_turns = F.sort_array(
        F.collect_list(F.struct("position", "violation", "segments"))
    ).alias("turns")
    parts_df = format_turns(turns, template).groupBy("conv_id", part).agg(sorted_turns)
    segments = F.flatten("turns.segments")
    return parts_df.select(
        "conv_id",
        "part",
        F.size("turns").cast("long").alias("n_turns"),
        F.get(F.array_compact("turns.violation"), 0).alias("violation"),
        F.array_join(segments["text"], "").alias("formatted"),
        segments.alias("segments"),
    )


def parse_turns(
    formatted: Column | str, template: ChatTemplate = ChatTemplate()
) -> Column:
    """Parse formatted text back into its turns (`role`, `text`)."""
    role_marker, text_marker, _ = template.other_marks
    initials = _marker_initials(template)
    content_pattern = (
        f"(?:[^{initials}]++|[{initials}](?!{_escape_position_pattern(template)}))*+"
    )
    opening_pattern = "|".join(
        re.escape(role.opening) for role in template.roles.values()
    )
    pattern = f"({opening_pattern}|{re.escape(role_marker)}{content_pattern}{re.escape(text_marker)})({content_pattern})."
    role_by_opening = F.create_map(
        *(
            F.lit(value)
            for name, role in template.roles.items()
            for value in (role.opening, name)
        )
    )

    def parse_turn(opening: Column, text: Column) -> Column:
        escaped_role = F.substring(
            opening,
            len(role_marker) + 1,
            F.length(opening) - len(role_marker + text_marker),
        )
        role = F.coalesce(
            F.try_element_at(role_by_opening, opening), unescape(escaped_role)
        )
        return F.struct(role.alias("role"), unescape(text).alias("text"))

    return F.zip_with(
        *(F.regexp_extract_all(formatted, F.lit(pattern), group) for group in (1, 2)),
        parse_turn,
    )


def extract_loss_text(segments: Column | str) -> Column:
    """Concatenate and unescape the text of all segments that count toward the training loss."""
    return unescape(
        F.array_join(F.filter(segments, lambda segment: segment["loss"])["text"], "")
    )


def _marker_initials(template: ChatTemplate) -> str:
    """Return the markers' first characters. Matching on these first is much faster than trying every marker."""
    return re.escape("".join(sorted({marker[0] for marker in template.marks})))


def _escape_position_pattern(template: ChatTemplate) -> str:
    """Build a regex that matches the position just after a marker's first character."""
    return "|".join(
        f"(?<={re.escape(marker[0])})(?={re.escape(marker[1:])})"
        for marker in template.marks
    )


def _make_segment(text: Column | str, loss: bool = False) -> Column:
    return F.struct(F.lit(text).alias("text"), F.lit(loss).alias("loss"))


def _build_turn_segments(template: ChatTemplate) -> Column:
    text = escape(F.col("text"), template)
    role_cases = [
        F.when(
            F.col("role") == name,
            F.array(
                _make_segment(role.opening),
                _make_segment(text, role.loss),
                _make_segment(role.closing, role.loss and template.loss_on_closing),
            ),
        )
        for name, role in template.roles.items()
    ]
    role_marker, text_marker, closing = template.other_marks
    opening = F.concat(
        F.lit(role_marker), escape(F.col("role"), template), F.lit(text_marker)
    )
    return F.coalesce(
        *role_cases,
        F.array(_make_segment(opening), _make_segment(text), _make_segment(closing)),
    )


def _check_role_transition(template: ChatTemplate) -> Column:
    """Return the violation, if any, for the `state` to `role` transition. Any known role may follow an unknown one."""
    prev_role, role = F.col("state"), F.col("role")
    is_allowed = F.coalesce(
        *(
            F.when(prev_role == name, role.isin(*spec.followed_by))
            for name, spec in template.roles.items()
        ),
        F.lit(True),
    )
    return (
        F.when(~role.isin(*template.roles), "unknown_role")
        .when(prev_role.isNull() & ~role.isin(*template.first_roles), "bad_start")
        .when(~is_allowed, "bad_order")
        .when(F.col("next_role").isNull() & ~role.isin(*template.last_roles), "bad_end")
    )
