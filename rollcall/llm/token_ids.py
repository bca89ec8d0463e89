"""Encode texts as packed arrays of token ids with any tokenizer from the ``tokenizers`` library."""

from __future__ import annotations

import os
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import AddedToken, Tokenizer

_CACHE_BYTES = 10 << 20
_WORDS_PER_CALL = 256


@dataclass(frozen=True)
class Encoding:
    """A serialized ``tokenizers`` definition and its end-of-document token id.

    ``by_word`` requires that no token spans or encodes whitespace. Each distinct word is then
    encoded once and cached, which is several times faster.
    """

    definition: str
    end_id: int
    id_bytes: int
    by_word: bool

    @classmethod
    def load(
        cls,
        filename: str,
        end_id: int,
        by_word: bool = False,
        folder: str | None = None,
    ) -> Encoding:
        """Load a tokenizer file from ``folder``, which defaults to ``$TOKENIZER_DIR``."""
        definition = Path(folder or os.environ["TOKENIZER_DIR"], filename).read_text(
            encoding="utf-8"
        )
        max_id = max(end_id, *Tokenizer.from_str(definition).get_vocab().values())
        return cls(definition, end_id, 2 if max_id < 2**16 else 4, by_word)


class TokenPacker:
    """Encodes batches of UTF-8 texts as little-endian ids. Each task creates its own instance."""

    def __init__(self, encoding: Encoding):
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._by_word = encoding.by_word
        self._id_type = f"<u{encoding.id_bytes}"
        self._end = encoding.end_id.to_bytes(encoding.id_bytes, "little")
        self._tokenizer = Tokenizer.from_str(encoding.definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        if encoding.by_word:
            # Add a space token as a delimiter so that one call can encode many separate words.
            self._tokenizer.add_tokens([AddedToken(" ", normalized=False)])
        self._known_words = self._known_ids = pa.array([], pa.binary())

    def __call__(self, texts: pa.Array) -> list[bytes]:
        """Encode each text without truncation and append the end-of-document id."""
        if self._by_word:
            packed = self._pack_by_word(texts).to_pylist()
        else:
            packed = [
                self._ids(text).astype(self._id_type).tobytes()
                for text in texts.to_pylist()
            ]
        return [ids + self._end for ids in packed]

    def _pack_by_word(self, texts: pa.Array) -> pa.Array:
        words = pc.ascii_split_whitespace(texts.view(pa.string()))
        n_cached = len(self._known_words)
        # Indices follow first occurrence, so cached words keep theirs and new words come after.
        encoded = pa.concat_arrays([self._known_words, words.values.view(pa.binary())])
        encoded = encoded.dictionary_encode()
        starts = range(n_cached, len(encoded.dictionary), _WORDS_PER_CALL)
        new_words = (
            encoded.dictionary.slice(i, _WORDS_PER_CALL).to_pylist() for i in starts
        )
        ids = pa.concat_arrays([self._known_ids, *map(self._pack_each, new_words)])
        if encoded.dictionary.nbytes <= _CACHE_BYTES:
            self._known_words, self._known_ids = encoded.dictionary, ids
        ids_by_text = pa.ListArray.from_arrays(
            words.offsets, ids.take(encoded.indices[n_cached:])
        )
        return pc.binary_join(ids_by_text, b"")

    def _pack_each(self, words: list[bytes]) -> pa.Array:
        ids = self._ids(b" ".join([*words, b""]))
        is_space = ids == self._tokenizer.token_to_id(" ")
        if is_space.sum() != len(words):
            raise ValueError(
                "this tokenizer's tokens depend on white space; turn by_word off"
            )
        packed = ids[~is_space].astype(self._id_type)
        offsets = np.append(0, np.cumsum(~is_space)[is_space] * packed.itemsize).astype(
            np.int32
        )
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(packed)]
        return pa.Array.from_buffers(pa.binary(), len(words), buffers)

    def _ids(self, text: bytes) -> np.ndarray:
        texts = [text.decode(errors="replace")]
        (encoded,) = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return np.array(encoded.ids, np.uint32)
