"""Pre-tokenization: splitting texts into the pretokens within which a byte-level tokenizer applies merges.

A pretoken is an English contraction; a run of letters, digits or other symbols, with an optional leading space;
or a run of whitespace, excluding its last character if more text follows. Splitting is vectorized over whole
batches by comparing the classes of adjacent characters.
"""

from __future__ import annotations

import sys

import numpy as np
from tokenizers import Regex, normalizers

_SIGN, _LETTER, _DIGIT, _BLANK = range(4)
_CLASS_PATTERNS = {_LETTER: r"\p{L}", _DIGIT: r"\p{N}", _BLANK: r"\s"}
# Suffixes (after the apostrophe) of the contractions that form their own pretokens.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
_SURROGATES = slice(0xD800, 0xE000)


def character_classes() -> np.ndarray:
    """Return the class of every code point. Uses ``tokenizers`` because its Unicode version differs from Python's."""
    alphabet = (
        np.delete(np.arange(sys.maxunicode + 1, dtype="<u4"), _SURROGATES)
        .tobytes()
        .decode("utf-32-le")
    )
    classes = np.full(sys.maxunicode + 1, _SIGN, np.uint8)
    for class_id, pattern in _CLASS_PATTERNS.items():
        classes[
            _code_points(
                normalizers.Replace(Regex(f"[^{pattern}]+"), "").normalize_str(alphabet)
            )
        ] = class_id
    return classes


def mark_pretoken_starts(
    data: bytes, breaks: np.ndarray, classes: np.ndarray
) -> np.ndarray:
    """Return a mask of the byte offsets in UTF-8 ``data`` where a pretoken starts, plus the end offset.

    No pretoken crosses an offset in ``breaks``.
    """
    code_points = _code_points(data.decode())
    starts = np.zeros(len(data) + 1, bool)
    starts[breaks] = starts[-1] = True
    is_lead_byte = np.append((np.frombuffer(data, np.uint8) & 0xC0) != 0x80, True)
    is_break = starts[is_lead_byte]
    is_boundary = _mark_run_starts(code_points, classes[code_points], is_break)
    _split_contractions(code_points, is_boundary, is_break)
    starts[is_lead_byte] = is_boundary
    return starts


def _mark_run_starts(
    code_points: np.ndarray, class_ids: np.ndarray, is_break: np.ndarray
) -> np.ndarray:
    is_boundary = np.zeros(len(is_break), bool)
    is_boundary[1:-1] = (class_ids[1:] != class_ids[:-1]) & (
        code_points[:-1] != ord(" ")
    )
    is_boundary[:-2] |= (
        (class_ids[:-1] == _BLANK) & (class_ids[1:] != _BLANK) & ~is_break[1:-1]
    )
    return is_boundary | is_break


def _split_contractions(
    code_points: np.ndarray, is_boundary: np.ndarray, is_break: np.ndarray
) -> None:
    """Move the boundary after a pretoken's leading apostrophe to the end of its contraction, in place."""
    apostrophes = np.flatnonzero((code_points == ord("'")) & is_boundary[:-1])
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, start=1):
            matches = matches[~is_break[matches + offset]]
            matches = matches[code_points[matches + offset] == ord(letter)]
        is_boundary[matches + 1], is_boundary[matches + 1 + len(suffix)] = False, True


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")
