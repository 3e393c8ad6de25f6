"""Encode texts as token ids using a vocabulary file from the ``tokenizers`` library."""

from __future__ import annotations

import os
import string
from dataclasses import dataclass
from functools import cached_property
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tallyloom.llm.words import RaggedArray, WordSpans, concat_ranges

TOKEN_TYPE = np.dtype("<u4")

_WORDS_PER_TEXT, _MARKER = 256, " ^ "
_WHITE_SPACE_TABLE = bytes.maketrans(
    string.whitespace.encode(), b" " * len(string.whitespace)
)
_IS_LETTER, _IS_STOP = (
    np.isin(np.arange(256), list(chars.encode()))
    for chars in (string.ascii_letters, ".,")
)
# To support word-by-word encoding, a tokenizer must produce the same ids for this text and its word list.
_PROBE_TEXT = " It's the,  end.\tc\nd\r\n1 , é\x0b\x0cx "
_PROBE_WORDS = ["It's", "the", ",", "end", ".", "c", "d", "1", ",", "é", "x"]


@dataclass(frozen=True)
class Vocabulary:
    """A serialized tokenizer and its end-of-document token id.

    Use ``by_word`` for tokenizers that drop whitespace, never merge across it, and never merge letters with
    punctuation. Words are then looked up in a :class:`WordCache`, which gives the same ids several times faster.
    """

    definition: str
    end_id: int
    by_word: bool = False

    @classmethod
    def from_file(
        cls, name: str, end_id: int, by_word: bool = False, folder: str | None = None
    ) -> Vocabulary:
        """Load ``name`` from ``folder``, which defaults to ``$TOKENIZER_DIR``. Executors do not need the file."""
        path = Path(
            os.environ.get("TOKENIZER_DIR", "") if folder is None else folder, name
        )
        definition = path.read_text(encoding="utf-8")
        if by_word:
            tokenizer = Tokenizer.from_str(definition)
            text_tokens = _encode(tokenizer, [_PROBE_TEXT])
            word_tokens = _encode(tokenizer, _PROBE_WORDS)
            if (
                not np.array_equal(text_tokens.values, word_tokens.values)
                or len(_encode(tokenizer, [_MARKER]).values) != 1
            ):
                raise ValueError(f"{name} cannot be applied word by word.")
        return cls(definition, end_id, by_word)

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Encode non-null texts as token ids, appending ``end_id`` to each."""
        ids = (
            self._words.encode(texts)
            if self.by_word
            else _encode(self._tokenizer, texts.to_pylist())
        )
        return RaggedArray.of_sizes(
            np.insert(ids.values, ids.bounds[1:], self.end_id), ids.sizes + 1
        )

    def __reduce__(self) -> tuple:
        """Pickle only the fields, so each process builds its own tokenizer and cache."""
        return type(self), (self.definition, self.end_id, self.by_word)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable tokenizer parallelism by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _words(self) -> WordCache:
        return WordCache(self._tokenizer)


class WordCache:
    """A fixed-size, direct-mapped cache of recent words' token ids, indexed by 64-bit word hash modulo ``slots``."""

    def __init__(
        self, tokenizer: Tokenizer, slots: int = 1 << 21, capacity: int = 1 << 23
    ) -> None:
        self._tokenizer = tokenizer
        self._capacity = capacity
        self._entries = np.zeros(
            slots, [("hash", np.uint64), ("start", np.int32), ("size", np.int32)]
        )
        self._ids = np.empty(capacity, TOKEN_TYPE)
        self._used = 0

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Encode non-null texts as token ids, passing only cache misses to the tokenizer."""
        if self._used > 0.9 * self._capacity:
            self._entries["hash"], self._used = 0, 0
        words = _split_trailing_punctuation(WordSpans.of(texts, _WHITE_SPACE_TABLE))
        hashes = words.hashes().values
        entries = self._entries.take((hashes % len(self._entries)).view(np.int64))
        misses = np.flatnonzero(entries["hash"] != hashes)
        new_hashes, first_indices, inverse = np.unique(
            hashes[misses], return_index=True, return_inverse=True
        )
        entries[misses] = self._add(new_hashes, words.spelled(misses[first_indices]))[
            inverse
        ]
        sizes = entries["size"].astype(np.int64)
        word_tokens = RaggedArray.of_sizes(
            self._ids[concat_ranges(entries["start"], sizes)], sizes
        )
        return RaggedArray(word_tokens.values, word_tokens.bounds[words.bounds])

    def _add(self, hashes: np.ndarray, words: list[bytes]) -> np.ndarray:
        ids = self._encode_together(words)
        end = self._used + len(ids.values)
        if end > len(self._ids):
            self._ids = np.resize(self._ids, end)
        self._ids[self._used : end] = ids.values
        new_entries = np.rec.fromarrays(
            [hashes, self._used + ids.bounds[:-1], ids.sizes], self._entries.dtype
        )
        self._entries[hashes % len(self._entries)], self._used = new_entries, end
        return new_entries

    def _encode_together(self, words: list[bytes]) -> RaggedArray:
        """Encode words in marker-delimited batches, at a third of the cost of encoding them individually."""
        marker = _encode(self._tokenizer, [_MARKER]).values
        values = [np.zeros(0, TOKEN_TYPE)]
        sizes = [np.zeros(0, np.int64)]
        for batch in batched(map(bytes.decode, words), _WORDS_PER_TEXT):
            ids = _encode(self._tokenizer, [_MARKER.join([*batch, ""])]).values
            is_marker = ids == marker
            if np.count_nonzero(is_marker) == len(batch):
                encoded = RaggedArray(ids, np.r_[0, np.flatnonzero(is_marker)]).where(
                    ~is_marker
                )
            else:
                encoded = _encode(self._tokenizer, list(batch))
            values.append(encoded.values)
            sizes.append(encoded.sizes)
        return RaggedArray.of_sizes(np.concatenate(values), np.concatenate(sizes))


def _split_trailing_punctuation(words: WordSpans) -> WordSpans:
    """Split off a trailing full stop or comma that follows a letter, so the base word is cached only once."""
    data = np.frombuffer(words.joined, np.uint8)
    split_indices = np.flatnonzero(
        _IS_STOP[data[words.ends - 1]] & _IS_LETTER[data[words.ends - 2]]
    )
    offsets = words.ends[split_indices] - 1
    starts = np.insert(words.starts, split_indices + 1, offsets)
    ends = np.insert(words.ends, split_indices, offsets)
    return WordSpans(
        words.joined,
        starts,
        ends,
        words.bounds + np.searchsorted(split_indices, words.bounds),
    )


def _encode(tokenizer: Tokenizer, texts: list[str]) -> RaggedArray:
    ids = [
        encoding.ids
        for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    ]
    return RaggedArray(
        np.fromiter(chain.from_iterable(ids), TOKEN_TYPE),
        np.cumsum([0, *map(len, ids)]),
    )
