"""Vectorized word tokenization for batches of UTF-8 texts."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SPACE = ord(" ")
WHITESPACE = b" \t\n\v\f\r"
ASCII_NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())


@dataclass(frozen=True)
class TokenizedTexts:
    """The words of a batch of texts in one buffer, ASCII-lowercased and space-terminated.

    Word ``w`` starts at byte offset ``starts[w]`` of ``data``, and text ``t`` at word index
    ``first[t]``. Both arrays have an extra trailing element that marks the end.
    """

    data: bytes
    starts: np.ndarray
    first: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array, separators: bytes = WHITESPACE) -> TokenizedTexts:
        """Tokenize binary texts on runs of separator bytes. Texts must not be null."""
        values = texts.to_pylist()
        translation_table = bytes.maketrans(separators, b" " * len(separators)).lower()
        normalized = np.frombuffer(
            b" ".join([*values, b""]).translate(translation_table), np.uint8
        )
        in_word = normalized != SPACE
        prev_in_word = np.append(False, in_word[:-1])
        data = normalized[in_word | prev_in_word]
        text_offsets = np.cumsum([0, *(len(value) + 1 for value in values)])
        return cls(
            data=data.tobytes(),
            starts=np.append(0, np.flatnonzero(data == SPACE) + 1),
            first=np.searchsorted(
                np.flatnonzero(prev_in_word & ~in_word), text_offsets
            ),
        )

    def counts(self) -> np.ndarray:
        """Return the word count of each text."""
        return np.diff(self.first)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts())

    def phrases(self, starts: np.ndarray, stops: np.ndarray) -> list[bytes]:
        """Return the space-joined words of each word range ``[start, stop)``."""
        byte_starts = self.starts[starts]
        byte_ends = np.maximum(self.starts[stops] - 1, byte_starts)
        data = self.data
        return [
            data[start:end]
            for start, end in zip(byte_starts.tolist(), byte_ends.tolist(), strict=True)
        ]

    def as_arrow(self) -> pa.Array:
        """Return the words, with trailing spaces, as a binary array without copying ``data``."""
        buffers = [
            None,
            pa.py_buffer(self.starts.astype(np.int32)),
            pa.py_buffer(self.data),
        ]
        return pa.Array.from_buffers(pa.binary(), len(self.starts) - 1, buffers)
