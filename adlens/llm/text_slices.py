"""Small helpers for tasks that work on many texts at a time."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Characters handled together; bounds what a task holds split into words.
SLICE_CHARS = 500_000


def strings(column: pa.Array, rows: int = 256) -> Iterator[str | None]:
    """The values of an Arrow column, of which only some rows at a time are Python strings."""
    for at in range(0, len(column), rows):
        yield from column.slice(at, rows).to_pylist()
    pa.default_memory_pool().release_unused()  # a reused worker would keep it for good


def slices(texts: Iterable[str | None], most: int = SLICE_CHARS) -> Iterator[list[str]]:
    """Consecutive runs of texts of about ``most`` characters, null as the empty text."""
    run, chars = [], 0
    for text in texts:
        run.append(text or "")
        chars += len(run[-1])
        if chars >= most:
            yield run
            run, chars = [], 0
    if run:
        yield run


def parts_of(batch: pa.RecordBatch, text_column: int, most: int = SLICE_CHARS) -> Iterator[pa.RecordBatch]:
    """Consecutive parts of a batch with about ``most`` bytes of text each.

    Yielding a result for each part bounds what a task holds when its results are as large as the texts.
    """
    sizes = pc.fill_null(pc.binary_length(batch.column(text_column)), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes, dtype=np.int64) // most
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(batch)]
    for start, end in zip(cuts, cuts[1:]):
        if start < end:
            yield batch.slice(start, end - start)


class WordTable(dict):
    """What a function says of each distinct word, asked once for many new words.

    ``ask`` maps a list of words to the list of their values.  The table is emptied when it
    holds ``most`` words, which bounds a worker's memory; a word met again is asked again.
    """

    def __init__(self, ask, most: int = 150_000):
        super().__init__()
        self.ask, self.most = ask, most

    def learn(self, word_lists: list[list[str]]) -> None:
        """Make sure that every word of the lists has its value."""
        words = set().union(*word_lists)
        new = [w for w in words if w not in self]
        if len(self) + len(new) > self.most:
            self.clear()
            new = list(words)
        self.update(zip(new, self.ask(new)))
