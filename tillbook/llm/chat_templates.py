"""An instruction-style chat template whose output round-trips for any turn content."""

import re
from collections.abc import Callable, Sequence
from typing import NamedTuple


class Turn(NamedTuple):
    role: str
    text: str


Template = Callable[[Sequence[Turn]], str]

CONTROL_STRINGS = ("<s>", "</s>", "[INST]", "[/INST]", "[ROLE]", "[TEXT]", "[/ROLE]")

# Matches the first character of a control string when the rest follows after zero or more backslashes.
_CONTROL_START_PATTERN = "|".join(
    rf"{re.escape(control[0])}(?=\\*{re.escape(control[1:])})"
    for control in CONTROL_STRINGS
)
_TO_ESCAPE = re.compile(_CONTROL_START_PATTERN)
_ESCAPED = re.compile(rf"({_CONTROL_START_PATTERN})\\")
_TURN_PATTERN = re.compile(
    r"\[INST] (?P<user>.*?) \[/INST]| (?P<assistant>.*?)</s>|\[ROLE] (?P<role>.*?) \[TEXT] (?P<other>.*?) \[/ROLE]",
    re.DOTALL,
)


def with_lookback(n_turns: int) -> Callable[[Template], Template]:
    """Declare that a template never rewrites history, and adds for a turn what it and the `n_turns` before it decide.

    That does not hold for one that numbers the turns, or that repeats an opening system turn later on.
    """

    def decorator(template: Template) -> Template:
        template.look_back_turns = n_turns
        return template

    return decorator


def escape(text: str) -> str:
    """Insert a backslash after the first character of each control string, including already escaped ones."""
    return _TO_ESCAPE.sub(r"\g<0>\\", text) if "<" in text or "[" in text else text


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text) if "\\" in text else text


@with_lookback(0)
def render_instructions(turns: Sequence[Turn]) -> str:
    """Render turns as `<s>[INST] question [/INST] answer</s>`, wrapping any other role in `[ROLE]` markers."""
    return "<s>" + "".join(map(_render_turn, turns))


def parse_instructions(formatted: str) -> list[Turn]:
    """Parse the output of `render_instructions` back into turns."""
    return [
        Turn(
            unescape(match["role"]) if match.lastgroup == "other" else match.lastgroup,
            unescape(match[match.lastgroup]),
        )
        for match in _TURN_PATTERN.finditer(formatted)
    ]


def _render_turn(turn: Turn) -> str:
    if turn.role == "user":
        return f"[INST] {escape(turn.text)} [/INST]"
    if turn.role == "assistant":
        return f" {escape(turn.text)}</s>"
    return f"[ROLE] {escape(turn.role)} [TEXT] {escape(turn.text)} [/ROLE]"
