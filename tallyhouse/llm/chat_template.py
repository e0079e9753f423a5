"""Render and parse conversation turns, escaping their text so that it cannot be mistaken for a control marker."""

import re
from urllib.parse import quote, unquote

START, END = "<|im_start|>", "<|im_end|>\n"

# Every control marker starts with "<|". Escaping inserts one extra backslash between those two characters.
_ESCAPABLE_PATTERN = re.compile(r"<(\\*+)\|")
_ESCAPED_PATTERN = re.compile(r"<\\(\\*+)\|")


def escape(text: str) -> str:
    return _ESCAPABLE_PATTERN.sub(r"<\\\1|", text)


def unescape(text: str) -> str:
    return _ESCAPED_PATTERN.sub(r"<\1|", text)


def opening(role: str) -> str:
    """Return the prefix of a turn. The role is percent-encoded, so it cannot contain a marker or a line break."""
    return f"{START}{quote(role)}\n"


def render_turn(role: str, text: str) -> str:
    return f"{opening(role)}{escape(text)}{END}"


def parse_turns(formatted_text: str) -> list[tuple[str, str]]:
    """Return the role and unescaped text of each turn."""
    turns = (
        turn.removeprefix(START).partition("\n")
        for turn in formatted_text.split(END)[:-1]
    )
    return [(unquote(role), unescape(text)) for role, _, text in turns]
