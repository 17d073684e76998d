r"""A reversible chat template, implemented as column expressions over arrays of ``role, text`` turns.

    <s>[SYS]Be brief.[/SYS][INST]Hello[/INST][REPLY]Hi</s>[ROLE]tool[TEXT]42[/ROLE]

Control tokens in a turn's text or role are escaped with a backslash after their first character, and backslashes are
doubled: ``</s>`` becomes ``<\/s>``. This prevents text from closing its turn or injecting another one. Removing the
escape backslashes restores the original text.
"""

import re
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_compact,
    array_join,
    coalesce,
    concat,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    struct,
    substr,
    transform,
    when,
    zip_with,
)

from stocktake.functions.columns import typed_literal
from stocktake.llm.expressions import running_sum


class RoleDelimiters(NamedTuple):
    role: str
    opening: str
    closing: str


@dataclass(frozen=True)
class ChatTemplate:
    start: str = "<s>"
    roles: tuple[RoleDelimiters, ...] = (
        RoleDelimiters("system", "[SYS]", "[/SYS]"),
        RoleDelimiters("user", "[INST]", "[/INST]"),
        RoleDelimiters("assistant", "[REPLY]", "</s>"),
    )
    other_role: tuple[str, str, str] = ("[ROLE]", "[TEXT]", "[/ROLE]")
    """Fallback delimiters for roles not in ``roles``: before the role name, before the text and after the text."""
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self):
        if not all(
            re.fullmatch(r"[<\[][^<>\[\]\\]+[>\]]", token) for token in self.controls
        ):
            raise ValueError(
                "A control string is a name in brackets, so that no two of them can overlap"
            )

    @property
    def controls(self) -> tuple[str, ...]:
        return (
            self.start,
            *(token for delimiters in self.roles for token in delimiters[1:]),
            *self.other_role,
        )

    def escape(self, text: Column) -> Column:
        control_pattern = "|".join(map(re.escape, self.controls))
        return regexp_replace(text, rf"\\|(?=[<\[])(?={control_pattern}).", r"$0\\")

    def unescape(self, text: Column) -> Column:
        return regexp_replace(text, r"(?s)\\(.)", "$1")

    def render(self, turns: Column) -> Column:
        """Render the conversation as a single string."""
        return concat(
            lit(self.start),
            array_join(transform(turns, lambda turn: self._marked(turn)), ""),
        )

    def loss_spans(self, turns: Column) -> Column:
        """Return zero-based ``[start, end)`` code point offsets of the trained roles' text in the ``render`` output."""

        def build_span(turn: Column, turn_end: Column) -> Column:
            end = len(self.start) + turn_end - length(self._closing(turn["role"]))
            start = end - length(self.escape(turn["text"]))
            return when(
                turn["role"].isin(*self.trained_roles),
                struct(start.alias("start"), end.alias("end")),
            )

        turn_ends = running_sum(
            transform(turns, lambda turn: length(self._marked(turn)))
        )
        return array_compact(zip_with(turns, turn_ends, build_span))

    def parse(self, rendered: Column) -> Column:
        """Parse a rendered conversation back into an array of turns."""
        role_prefix, text_prefix, text_suffix = map(re.escape, self.other_role)
        opening_pattern = "|".join(
            re.escape(delimiters.opening) for delimiters in self.roles
        )
        closing_pattern = "|".join(
            re.escape(delimiters.closing) for delimiters in self.roles
        )
        turn_pattern = lit(
            f"(?s)(?:({opening_pattern})|{role_prefix}(.*?){text_prefix})(.*?)(?:{closing_pattern}|{text_suffix})"
        )
        role_by_opening = typed_literal(
            {delimiters.opening: delimiters.role for delimiters in self.roles},
            "map<string, string>",
        )
        openings, fallback_roles, texts = (
            regexp_extract_all(rendered, turn_pattern, group) for group in (1, 2, 3)
        )
        roles = zip_with(
            openings,
            fallback_roles,
            lambda opening, name: coalesce(
                role_by_opening[opening], self.unescape(name)
            ),
        )
        return zip_with(
            roles,
            texts,
            lambda role, body: struct(
                role.alias("role"), self.unescape(body).alias("text")
            ),
        )

    def trained_text(self, rendered: Column, loss_spans: Column) -> Column:
        """Concatenate and unescape the text covered by ``loss_spans``."""
        segments = transform(
            loss_spans,
            lambda span: substr(
                rendered,
                (span["start"] + 1).cast("int"),
                (span["end"] - span["start"]).cast("int"),
            ),
        )
        return self.unescape(array_join(segments, ""))

    def _marked(self, turn: Column) -> Column:
        role_prefix, text_prefix, _ = self.other_role
        opening_by_role = typed_literal(
            {delimiters.role: delimiters.opening for delimiters in self.roles},
            "map<string, string>",
        )
        fallback_opening = concat(
            lit(role_prefix), self.escape(turn["role"]), lit(text_prefix)
        )
        return concat(
            coalesce(opening_by_role[turn["role"]], fallback_opening),
            self.escape(turn["text"]),
            self._closing(turn["role"]),
        )

    def _closing(self, role: Column) -> Column:
        closing_by_role = typed_literal(
            {delimiters.role: delimiters.closing for delimiters in self.roles},
            "map<string, string>",
        )
        return coalesce(closing_by_role[role], lit(self.other_role[2]))
