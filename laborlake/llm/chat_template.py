"""Chat templates: markers that delimit conversation turns, and escaping for text that contains them.

A formatted conversation is a sequence of *segments*. Each has one marker (the control string in ``mark``) and
the ``text`` up to the next marker. All transformations are Spark expressions.
"""

from __future__ import annotations

import dataclasses
import re
from collections.abc import Mapping, Sequence
from itertools import permutations

from pyspark.sql import Column
from pyspark.sql import functions as F

_ROLE_MARKS = {
    "system": ("[SYSTEM]", "[/SYSTEM]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[REPLY]", "</s>"),
}


def _segment(
    marker: str, text: Column | str = "", is_trained: Column | bool = False
) -> Column:
    return F.struct(
        F.lit(marker).alias("mark"),
        F.lit(text).alias("text"),
        F.lit(is_trained).alias("trained"),
    )


@dataclasses.dataclass(frozen=True)
class ChatTemplate:
    """A conversation's start marker, and the opening and closing markers for each of the ``roles``.

    For any other role, the role name goes between the first two markers of ``other_role`` and the text goes
    before the third. The loss covers the text of ``trained_roles``. With ``train_closing_mark`` it also covers
    their closing markers, which teaches the model when to stop.
    """

    begin: str = "<s>"
    roles: Mapping[str, tuple[str, str]] = dataclasses.field(
        default_factory=_ROLE_MARKS.copy
    )
    other_role: tuple[str, str, str] = ("[ROLE]", "[TEXT]", "[/TEXT]")
    trained_roles: Sequence[str] = ("assistant",)
    train_closing_mark: bool = False

    def __post_init__(self) -> None:
        markers = self.marks
        openers = [*(opener for opener, _ in self.roles.values()), self.other_role[1]]
        forbidden_chars = {"\\", *(marker[:1] for marker in markers)}
        if any(
            len(marker) < 2 or marker[0] == "\\" or forbidden_chars & set(marker[1:])
            for marker in markers
        ):
            raise ValueError(
                "a mark needs two characters, no backslash, and no mark's first character further in"
            )
        if any(marker.startswith(other) for marker, other in permutations(markers, 2)):
            raise ValueError("no mark may begin with another")
        if any(self._all_marks().count(opener) > 1 for opener in openers):
            raise ValueError("the mark before a turn's text must have no other use")

    def _all_marks(self) -> list[str]:
        return [
            self.begin,
            *(marker for pair in self.roles.values() for marker in pair),
            *self.other_role,
        ]

    @property
    def marks(self) -> list[str]:
        """The distinct markers, ordered by reserved token id."""
        return list(dict.fromkeys(self._all_marks()))

    def _lookalikes(self) -> str:
        """Build a regex matching the first character of a marker, allowing backslashes before the rest of it."""
        return "|".join(
            rf"{re.escape(marker[0])}(?=\\*+{re.escape(marker[1:])})"
            for marker in self.marks
        )

    def escape(self, text: Column) -> Column:
        r"""Escape markers in ``text``: ``</s>`` becomes ``<\/s>``, and ``<\/s>`` becomes ``<\\/s>``.

        Nothing else changes, so backslashes in code and formulas are preserved.
        """
        return F.regexp_replace(text, self._lookalikes(), r"$0\\")

    def unescape(self, text: Column) -> Column:
        """Restore the original text. Inverse of :meth:`escape`."""
        return F.regexp_replace(text, rf"({self._lookalikes()})\\", "$1")

    def segments(self, turns: Column, is_first_part: Column) -> Column:
        """Convert an array of turns (``role``, ``text``) to segments, with ``trained`` set on text used in the loss."""

        def format_turn(turn: Column) -> Column:
            role = turn["role"]
            text = self.escape(turn["text"])

            def build_body(opener: str, closer: str) -> list[Column]:
                return [
                    _segment(opener, text, role.isin(*self.trained_roles)),
                    _segment(closer),
                ]

            turn_segments = F.array(
                _segment(self.other_role[0], self.escape(role)),
                *build_body(*self.other_role[1:]),
            )
            for name, markers in self.roles.items():
                turn_segments = F.when(
                    role == name, F.array(*build_body(*markers))
                ).otherwise(turn_segments)
            return turn_segments

        prefix = F.array_repeat(_segment(self.begin), is_first_part.cast("int"))
        return F.concat(prefix, F.flatten(F.transform(turns, format_turn)))

    def turns(self, segments: Column) -> Column:
        """Parse segments back into turns. Inverse of :meth:`segments`."""

        def parse_turn(segment: Column, index: Column) -> Column:
            role = F.when(
                segment["mark"] == self.other_role[1],
                self.unescape(F.get(segments, index - 1)["text"]),
            )
            for name, (opener, _) in self.roles.items():
                role = role.when(segment["mark"] == opener, name)
            return F.struct(
                role.alias("role"), self.unescape(segment["text"]).alias("text")
            )

        return F.filter(
            F.transform(segments, parse_turn), lambda turn: turn["role"].isNotNull()
        )
