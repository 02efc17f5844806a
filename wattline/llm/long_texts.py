"""Cutting long texts where word-based tokenizers always cut."""

from __future__ import annotations

import re
from collections.abc import Iterator

# A space between two characters that are not white space starts a new word.
_BORDER = re.compile(r"(?<=\S) (?=\S)")


def slices(text: str, size: int = 1_000_000) -> Iterator[str]:
    """``text`` in parts of about ``size`` characters; all but the first start with the space before a word."""
    start = 0
    while len(text) - start > size:
        border = _BORDER.search(text, start + size)
        if border is None:
            break
        yield text[start:border.start()]
        start = border.start()
    yield text[start:] if start else text
