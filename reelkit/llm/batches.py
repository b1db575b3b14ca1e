"""Even portions of work for functions that run in Python workers."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd


def portions(texts: pd.Series, characters: int = 2_000_000) -> Iterator[list[str]]:
    """The texts of a batch in order, in lists of about so many characters; null counts as empty.

    A longer text has a list of its own, whole.
    """
    part, size = [], 0
    for text in texts:
        text = text or ""
        if part and size + len(text) > characters:
            yield part
            part, size = [], 0
        part.append(text)
        size += len(text)
    if part:
        yield part
