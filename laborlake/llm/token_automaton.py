"""Compile template markup into a token-level finite automaton.

``<<beginOptional>>`` and ``<<endOptional>>`` enclose optional text and can be nested.
``<<var;name="…";match="…">>`` is a replaceable region, whose ``match`` is either ``.{m,n}`` for any m to n
words, or alternatives separated by ``|``. All other words are mandatory. ASCII case and punctuation are ignored.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence

_TAG = re.compile(r"<<(.*?)>>", re.DOTALL)
_MATCH = re.compile(r'var;.*?match="(.*)"', re.DOTALL)
_ANY_WORDS = re.compile(r"\.\{(\d+),(\d+)\}")
_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
).lower()
# Tokens are never empty, so this sentinel cannot collide with one.
_WILDCARD = b""
_START_STATE = 0


def tokenize(text: str) -> list[bytes]:
    """Split text into runs of ASCII letters, digits and non-ASCII characters, lowercasing A-Z."""
    return text.encode().translate(_NORMALIZATION_TABLE).split()


class TokenAutomaton:
    """A position automaton (Glushkov, 1961) with one state per template token and no epsilon transitions."""

    def __init__(self, markup: str) -> None:
        self.mandatory_words: set[bytes] = set()
        self._moves: list[dict[bytes, list[int]]] = [{}]
        end_states, optional_stack = {_START_STATE}, []
        for position, part in enumerate(_TAG.split(markup)):
            if position % 2 == 0:
                end_states = self._extend(end_states, tokenize(part))
                self.mandatory_words.update(() if optional_stack else tokenize(part))
            elif part == "beginOptional":
                optional_stack.append(end_states)
            elif part == "endOptional" and optional_stack:
                end_states = end_states | optional_stack.pop()
            elif var_match := _MATCH.fullmatch(part):
                end_states = self._replaceable(end_states, var_match[1])
            else:
                raise ValueError(f"unexpected <<{part}>> in a template")
        if optional_stack or _START_STATE in end_states:
            raise ValueError(
                "a template must close its optional regions and have mandatory wording"
            )
        self._accepting = end_states

    def _extend(self, end_states: set[int], tokens: Iterable[bytes]) -> set[int]:
        for token in tokens:
            for state in end_states:
                self._moves[state].setdefault(token, []).append(len(self._moves))
            end_states = {len(self._moves)}
            self._moves.append({})
        return end_states

    def _replaceable(self, end_states: set[int], pattern: str) -> set[int]:
        if quantifier := _ANY_WORDS.fullmatch(pattern):
            min_tokens, max_tokens = map(int, quantifier.groups())
            last_states = end_states = self._extend(
                end_states, [_WILDCARD] * min_tokens
            )
            for _ in range(max_tokens - min_tokens):
                last_states = self._extend(last_states, [_WILDCARD])
                end_states = end_states | last_states
            return end_states
        if re.search(r"[*+?{\[(\\]", pattern):
            raise ValueError(
                f"a replaceable region matches .{{m,n}} or wordings separated by |, not {pattern}"
            )
        return {
            state
            for alternative in pattern.split("|")
            for state in self._extend(end_states, tokenize(alternative))
        }

    @property
    def first_words(self) -> set[bytes] | None:
        """The tokens that can start a match, or None if any token can."""
        return (
            None
            if _WILDCARD in self._moves[_START_STATE]
            else set(self._moves[_START_STATE])
        )

    def find(self, tokens: Sequence[bytes]) -> list[tuple[int, int]]:
        """Return the (start, end) span of the longest match at each start position, in a single pass.

        Matches may overlap. If two candidates reach the same state on the same token, the earlier one is kept.
        """
        end_by_start: dict[int, int] = {}
        start_by_state: dict[int, int] = {}
        first_words = self.first_words
        for position, token in enumerate(tokens):
            if not start_by_state and first_words and token not in first_words:
                continue
            active_states = {**start_by_state, _START_STATE: position}
            start_by_state = {}
            for state, start in active_states.items():
                for next_state in (
                    *self._moves[state].get(token, ()),
                    *self._moves[state].get(_WILDCARD, ()),
                ):
                    start_by_state.setdefault(next_state, start)
            for state in start_by_state.keys() & self._accepting:
                end_by_start[start_by_state[state]] = position + 1
        return sorted(end_by_start.items())
