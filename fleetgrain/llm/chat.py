"""Format conversations for training, with turn markers and a loss mask.

A chat template defines a finite-state machine whose state is the previous turn's role. Each turn is one
transition, which validates the turn order and emits the turn's segments. Because the state depends only on the
previous turn, conversations of any length can be formatted in chunks using Spark expressions.
"""

import hashlib
import re
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import groupby, permutations
from operator import itemgetter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    lit,
    regexp_replace,
    replace,
    struct,
    when,
)

from fleetgrain.llm.frames import MAX_BIGINT, empty_if_null
from fleetgrain.llm.tasks import map_stream
from fleetgrain.operators.ordered import SplitPoints

_ESCAPE_PATTERN = re.compile(r"\\(.)", re.DOTALL)


class Role(NamedTuple):
    """A role's markers, allowed next roles (``then``), loss mask flag, and whether it can end a conversation."""

    opening: str
    closing: str
    then: tuple[str, ...]
    loss: bool = False
    final: bool = False


@dataclass(frozen=True)
class Template:
    """A chat template. Markers are built from ``controls``, the reserved strings that must be escaped in text."""

    beginning: str
    first: tuple[str, ...]
    roles: Mapping[str, Role]
    # Markers for unknown roles: before the role name, between the name and the text, and after the text.
    other_role: tuple[str, str, str]
    controls: tuple[str, ...]

    def __post_init__(self) -> None:
        openings = [self.other_role[0], *(role.opening for role in self.roles.values())]
        closings = [
            *self.other_role[1:],
            *(role.closing for role in self.roles.values()),
        ]
        if any(len(control) < 2 or "\\" in control for control in self.controls):
            raise ValueError(
                "a control string has at least two characters and no backslash"
            )
        if any(
            opening.startswith(prefix) for opening, prefix in permutations(openings, 2)
        ):
            raise ValueError("no opening may start with another")
        if not all(
            any(control in closing for control in self.controls) for closing in closings
        ):
            raise ValueError("every closing must hold a control string")

    def escape(self, text: Column) -> Column:
        """Escape text by doubling backslashes and inserting one after the first character of each control string."""
        pattern = "|".join(rf"\Q{control}\E" for control in self.controls)
        return regexp_replace(
            replace(text, lit("\\"), lit("\\\\")), f"(?s)(?={pattern}).", r"$0\\"
        )

    @staticmethod
    def unescape(text: str) -> str:
        """Remove the escaping added by :meth:`escape`."""
        return _ESCAPE_PATTERN.sub(r"\1", text)

    def parse(self, chunks: Iterable[str]) -> Iterator[tuple[str, str]]:
        """Yield ``(role, text)`` for each turn of one formatted conversation, which may be chunked arbitrarily."""
        buffer, prefix = "", self.beginning
        for chunk in chunks:
            buffer += chunk
            while buffer.startswith(prefix) and (
                turn := self._turn.match(buffer, len(prefix))
            ):
                is_known = turn.lastindex <= len(self.roles)
                role = (
                    list(self.roles)[turn.lastindex - 1]
                    if is_known
                    else self.unescape(turn[turn.lastindex - 1])
                )
                yield role, self.unescape(turn[turn.lastindex])
                buffer, prefix = buffer[turn.end() :], ""
        if buffer:
            raise ValueError(f"not a formatted turn: {buffer[:80]!r}")

    @cached_property
    def _turn(self) -> re.Pattern:
        role_markers = [
            *((role.opening, role.closing) for role in self.roles.values()),
            self.other_role,
        ]
        return re.compile(
            "|".join("(.*?)".join(map(re.escape, markers)) for markers in role_markers),
            re.DOTALL,
        )


INSTRUCT = Template(
    beginning="<s>",
    first=("system", "user"),
    roles={
        "system": Role("<<SYS>>\n", "\n<</SYS>>\n", then=("user",)),
        "user": Role("[INST] ", " [/INST]", then=("assistant",)),
        "assistant": Role(" ", "</s>", then=("user", "tool"), loss=True, final=True),
        "tool": Role("[TOOL] ", " [/TOOL]", then=("assistant", "tool")),
    },
    other_role=("[ROLE]", "[TURN]", "[/TURN]"),
    controls=(
        *("<s>", "</s>", "<<SYS>>", "<</SYS>>", "[INST]", "[/INST]"),
        *("[TOOL]", "[/TOOL]", "[ROLE]", "[TURN]", "[/TURN]"),
    ),
)


def format_turns(turns: DataFrame, template: Template = INSTRUCT) -> DataFrame:
    """Apply a chat template to rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Returns one row per turn with ``conv_id``, a 1-based ``position``, ``role``, ``in_order`` (whether the role
    transition is valid) and ``segments`` (structs of ``text`` and ``loss``). Concatenating the segments in order
    gives the conversation. Out-of-order turns are flagged but still formatted, and their role becomes the new state.

    Null texts and roles are treated as empty strings, and text is never truncated. Null turn numbers sort last.
    Ties are broken by role and text, and duplicate rows are kept as separate turns. Rows with a null ``conv_id``
    form one conversation. Other columns are ignored. Empty input returns an empty DataFrame.
    """
    turn = coalesce(col("turn").cast("bigint"), lit(MAX_BIGINT))
    rows = turns.select(
        "conv_id",
        turn.alias("turn"),
        empty_if_null("role").alias("role"),
        empty_if_null("text").alias("text"),
    )
    order_by = ["turn", "role", "text"]
    chunks = SplitPoints.sample(rows, ["conv_id"], ["turn"]).pieces(rows)
    numbered = chunks.previous(order_by, ["role"]).numbered(order_by, "position").rows

    role, state = col("role"), col("prev_role")

    def map_role(role_col: Column, values: Iterable, default: Column) -> Column:
        return coalesce(
            *(
                when(role_col == name, value)
                for name, value in zip(template.roles, values)
            ),
            default,
        )

    def build_segment(text: Column, loss: Column) -> Column:
        return struct(text.alias("text"), loss.alias("loss"))

    openings, closings, transitions, loss_flags, _ = zip(*template.roles.values())
    before_name, after_name, other_closing = map(lit, template.other_role)
    in_order = map_role(
        state,
        [role.isin(*allowed) for allowed in transitions],
        state.isNull() & role.isin(*template.first),
    )
    prefix = when(state.isNull(), template.beginning).otherwise("")
    opening = map_role(
        role, openings, concat(before_name, template.escape(role), after_name)
    )
    segments = array(
        build_segment(concat(prefix, opening), lit(False)),
        build_segment(
            template.escape(col("text")), map_role(role, loss_flags, lit(False))
        ),
        build_segment(map_role(role, closings, other_closing), lit(False)),
    )
    return numbered.select(
        "conv_id",
        "position",
        "role",
        in_order.alias("in_order"),
        segments.alias("segments"),
    )


def audit_conversations(
    formatted: DataFrame, template: Template = INSTRUCT
) -> DataFrame:
    """Parse the output of :func:`format_turns` and compute audit metrics for each conversation.

    Returns ``n_turns``; ``turns_sha256`` over each turn's role and text, each followed by a newline;
    ``loss_chars`` and ``loss_sha256`` over the unescaped text included in the loss; ``formatted_chars``; whether
    all turns are ``in_order``; and whether the last turn can end a conversation (``complete``).

    A digest can't be computed in parallel, so a single task reads each conversation. The task streams from a
    sort that can spill to disk and holds one turn in memory at a time.
    """
    ordered = formatted.repartition("conv_id").sortWithinPartitions(
        "conv_id", "position"
    )
    schema = (
        f"conv_id {formatted.schema['conv_id'].dataType.simpleString()}, n_turns bigint, turns_sha256 string, "
        "loss_chars bigint, loss_sha256 string, formatted_chars bigint, in_order boolean, complete boolean"
    )
    rows = ordered.select("conv_id", "in_order", "segments.text", "segments.loss")
    return map_stream(rows, partial(_iter_audit_rows, template=template), schema)


class _SegmentStats:
    """Accumulates a conversation's segment statistics while streaming its text to the parser."""

    def __init__(self) -> None:
        self.loss = hashlib.sha256()
        self.loss_chars = 0
        self.chars = 0
        self.in_order = True

    def passing(self, rows: Iterable[tuple]) -> Iterator[str]:
        for _, in_order, texts, loss_flags in rows:
            loss_text = "".join(
                Template.unescape(text) for text, loss in zip(texts, loss_flags) if loss
            )
            self.loss.update(loss_text.encode())
            self.loss_chars += len(loss_text)
            self.chars += sum(map(len, texts))
            self.in_order &= in_order
            yield "".join(texts)


def _iter_audit_rows(rows: Iterator[tuple], template: Template) -> Iterator[tuple]:
    for conv_id, conv_rows in groupby(rows, itemgetter(0)):
        stats = _SegmentStats()
        turns_hash = hashlib.sha256()
        n_turns = 0
        complete = False
        for role, text in template.parse(stats.passing(conv_rows)):
            turns_hash.update(f"{role}\n{text}\n".encode())
            n_turns = n_turns + 1
            complete = role in template.roles and template.roles[role].final
        loss_metrics = stats.loss_chars, stats.loss.hexdigest()
        yield conv_id, n_turns, turns_hash.hexdigest(), *loss_metrics, stats.chars, stats.in_order, complete
