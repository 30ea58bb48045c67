"""Working through batches of texts inside a task."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd

CHARACTERS = 1 << 20


def text_slices(texts: pd.Series, characters: int = CHARACTERS) -> Iterator[slice]:
    """Slices of a batch that hold about so many characters, or one longer text."""
    start, size = 0, 0
    for i, text in enumerate(texts):
        size += len(text or "")
        if size >= characters:
            yield slice(start, i + 1)
            start, size = i + 1, 0
    if start < len(texts):
        yield slice(start, len(texts))
