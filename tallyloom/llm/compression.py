"""Compare how well two zstandard dictionaries compress each sliding window of a text.

Texts are normalized before compression: lowercased, with everything between words replaced by two spaces.
The two-space separator favours matches that reach word boundaries over those that end mid-word. Windows are
short and slide one word at a time, so matches in the surrounding text do not dilute a short toxic phrase.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

from tallyloom.llm.words import (
    GOLDEN_GAMMA,
    RaggedArray,
    WordSpans,
    make_normalization_table,
    concat_ranges,
)

WORD_SEPARATOR = "  "
WINDOW_WORDS = 2
MIN_MATCH_BYTES = 6

_PUNCTUATION_TABLE = make_normalization_table(
    string.whitespace + string.punctuation + "".join(map(chr, [*range(32), 127]))
)
_NON_ASCII_PUNCTUATION = r"[^\x00-\x7F\p{L}\p{M}\p{N}]"
# The compressor skips matches at buffer boundaries and leaves a block uncompressed unless it saves several bytes.
# Padding keeps text away from the boundaries, and its run of zeros guarantees that minimum saving.
_LEAD = bytes(1)
_TRAIL = bytes(24)
_DICTIONARY_EDGE = bytes(range(1, 17))
_SLOT_BITS = 22


@dataclass(frozen=True)
class DictionaryPair:
    """The contents of two raw zstandard dictionaries: segments of toxic text, and segments of non-toxic text."""

    toxic: bytes
    ordinary: bytes

    def margins(self, texts: pa.Array) -> RaggedArray:
        """Return the bytes the toxic dictionary saves over the non-toxic one, per window of each non-null text."""
        words = extract_normalized_words(texts)
        word_counts = np.diff(words.bounds)
        window_counts = np.maximum(
            word_counts - WINDOW_WORDS + 1, np.minimum(word_counts, 1)
        )
        first_word = concat_ranges(words.bounds[:-1], window_counts)
        last_word = first_word + np.repeat(
            np.minimum(word_counts, WINDOW_WORDS) - 1, window_counts
        )
        starts = words.starts[first_word] - len(WORD_SEPARATOR)
        ends = words.ends[last_word] + len(WORD_SEPARATOR)

        # Skip windows that match neither dictionary, since they compress to the same length under both.
        match_offsets = np.flatnonzero(
            find_candidate_matches(words.joined, self.toxic + self.ordinary)
        )
        is_candidate = np.searchsorted(
            match_offsets, ends - MIN_MATCH_BYTES, "right"
        ) > np.searchsorted(match_offsets, starts)
        windows = [
            words.joined[start:end]
            for start, end in zip(
                starts[is_candidate].tolist(), ends[is_candidate].tolist()
            )
        ]
        margins = np.zeros(len(starts), np.int64)
        margins[is_candidate] = compressed_lengths(
            windows, self.ordinary
        ) - compressed_lengths(windows, self.toxic)
        return RaggedArray.of_sizes(margins, window_counts)


def extract_normalized_words(texts: pa.Array) -> WordSpans:
    """Tokenize non-null texts into lowercase alphanumeric words, each surrounded by :data:`WORD_SEPARATOR`."""
    spans = WordSpans.of(
        pc.replace_substring_regex(pc.utf8_lower(texts), _NON_ASCII_PUNCTUATION, " "),
        _PUNCTUATION_TABLE,
    )
    data = np.frombuffer(spans.joined, np.uint8)
    lengths = spans.ends - spans.starts
    repeats = (data != ord(" ")).view(np.uint8)
    repeats[0] = repeats[spans.ends] = len(WORD_SEPARATOR)
    ends = np.cumsum(lengths + len(WORD_SEPARATOR))
    return WordSpans(
        np.repeat(data, repeats).tobytes(), ends - lengths, ends, spans.bounds
    )


def find_candidate_matches(data: bytes, dict_content: bytes) -> np.ndarray:
    """Flag each offset in ``data`` where a match with ``dict_content`` starts. False positives are possible."""
    occupied_slots = np.zeros(1 << _SLOT_BITS, bool)
    occupied_slots[_hash_byte_ngrams(dict_content)] = True
    return occupied_slots[_hash_byte_ngrams(data)]


def compressed_lengths(windows: list[bytes], dict_content: bytes) -> np.ndarray:
    """Return the length of each window when compressed independently with ``dict_content`` as the dictionary."""
    parameters = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_LAZY,
        min_match=MIN_MATCH_BYTES,
        search_log=6,
        **dict.fromkeys(
            ("hash_log", "chain_log", "window_log"),
            max(len(dict_content).bit_length() + 1, 18),
        ),
    )
    padded = _DICTIONARY_EDGE + dict_content + _DICTIONARY_EDGE
    dictionary = zstandard.ZstdCompressionDict(
        padded, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=parameters)
    compress = zstandard.ZstdCompressor(
        dict_data=dictionary, compression_params=parameters
    ).compress
    return np.array(
        [len(compress(_LEAD + window + _TRAIL)) for window in windows], np.int64
    )


def _hash_byte_ngrams(data: bytes) -> np.ndarray:
    """Return a short hash of the :data:`MIN_MATCH_BYTES` bytes starting at each offset."""
    packed_bytes = np.ndarray(
        max(len(data) - MIN_MATCH_BYTES + 1, 0), "<u8", data + bytes(8), strides=(1,)
    )
    hashes = (packed_bytes << 8 * (8 - MIN_MATCH_BYTES)) * np.uint64(GOLDEN_GAMMA)
    return (hashes >> 64 - _SLOT_BITS).view(np.int64)
