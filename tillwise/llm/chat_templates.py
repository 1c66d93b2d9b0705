"""Chat templates, and helpers that locate each turn in the rendered output without inspecting the template."""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple
from urllib.parse import quote, unquote


class Turn(NamedTuple):
    role: str
    text: str


Render = Callable[[Sequence[Turn]], str]


@dataclass(frozen=True)
class ChatTemplate:
    """A chat format: ``render`` converts turns to text, and ``escape`` sanitizes each turn beforehand.

    ``divisible`` declares that each turn only appends to the output, and that the appended text depends on at most
    the two preceding turns. This is required to render a long conversation in parts.
    """

    render: Render
    escape: Callable[[Turn], Turn] = lambda turn: turn
    divisible: bool = False


class Rendering(NamedTuple):
    """A template's rendered output, with the code point span of each turn's text."""

    text: str
    spans: list[tuple[int, int]]
    rewrites_history: bool


def render_incrementally(
    render: Render, turns: Sequence[Turn], history: Sequence[Turn] = ()
) -> Rendering:
    """Render ``turns`` after ``history`` and return the added text with each turn's span.

    Successively longer prefixes of the conversation are rendered, and the appended text is attributed to the
    new turn. If an output does not start with the previous one, the template rewrites history, e.g. by dropping
    earlier reasoning or moving an end token. This invalidates the spans found so far, so all spans are
    recomputed from the final output.
    """
    all_turns = [*history, *turns]
    output = history_text = render(history) if history else ""
    spans, rewrites_history = [], False
    for index in range(len(history), len(all_turns)):
        previous_output, output = output, render(all_turns[: index + 1])
        rewrites_history |= not output.startswith(previous_output)
        if not rewrites_history:
            spans.append(
                _find_text_span(
                    render, all_turns[: index + 1], index, output, len(previous_output)
                )
            )
    if rewrites_history:
        spans = [
            _find_text_span(render, all_turns, index, output, 0)
            for index in range(len(history), len(all_turns))
        ]
    offset = _common_prefix_length(history_text, output)
    return Rendering(
        output[offset:],
        [(max(start - offset, 0), max(end - offset, 0)) for start, end in spans],
        rewrites_history,
    )


def _find_text_span(
    render: Render, turns: list[Turn], index: int, output: str, offset: int
) -> tuple[int, int]:
    """Find the span of ``output`` that changes when a turn's text is replaced, assuming no change before ``offset``."""
    role = turns[index].role
    output_x, output_y = (
        render([*turns[:index], Turn(role, probe), *turns[index + 1 :]])[offset:]
        for probe in "xy"
    )
    start = min(offset + _common_prefix_length(output_x, output_y), len(output))
    return start, max(
        len(output) - _common_prefix_length(output_x[::-1], output_y[::-1]), start
    )


def _common_prefix_length(left: str, right: str) -> int:
    low, high = 0, min(len(left), len(right))
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (
            (middle, high)
            if left[low:middle] == right[low:middle]
            else (low, middle - 1)
        )
    return low


def render_chatml(turns: Sequence[Turn]) -> str:
    return "".join([f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns])


def escape_chatml(turn: Turn) -> Turn:
    """Insert an extra backslash between each ``<`` and a following ``|``, and percent-encode the role.

    The escaping is reversible and ensures that no text contains a special token of the form ``<|name|>``.
    """
    return Turn(quote(turn.role), re.sub(r"<(\\*\|)", r"<\\\1", turn.text))


def unescape_chatml(text: str) -> str:
    return re.sub(r"<\\(\\*\|)", r"<\1", text)


def parse_chatml(formatted: str) -> list[Turn]:
    """Parse text rendered with :data:`CHATML` back into its original turns."""
    turns = re.findall(
        r"<\|im_start\|>(.*?)\n(.*?)<\|im_end\|>\n", formatted, re.DOTALL
    )
    return [Turn(unquote(role), unescape_chatml(text)) for role, text in turns]


CHATML = ChatTemplate(render_chatml, escape_chatml, divisible=True)
