"""Text replacement by character span."""

from collections.abc import Iterable


def replace_spans(text: str, edits: Iterable[tuple[int, int, str]]) -> str:
    """Apply ``(start, end, replacement)`` edits to ``text``, where ``end`` is exclusive.

    Overlapping spans are merged and use the earliest span's replacement, or the longest's on a tie.
    """
    parts, cursor = [], 0
    for start, end, replacement in sorted(edits, key=lambda edit: (edit[0], -edit[1])):
        if start >= cursor:
            parts += [text[cursor:start], replacement]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
