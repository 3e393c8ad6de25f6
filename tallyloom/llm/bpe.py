"""Byte-level BPE encoding and decoding of full documents, without a shuffle.

Each task splits a few megabytes of text at a time into pre-tokens (:mod:`~tallyloom.llm.pretokens`), applies the
merges once per distinct pre-token (:mod:`~tallyloom.llm.merge_tree`) and concatenates the results. Token ids match
those produced by the ``tokenizers`` library for the same vocabulary file.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from tallyloom.frames import column, repartition_if_small
from tallyloom.llm.documents import select_id_and_valid_text, split_text_batches
from tallyloom.llm.merge_tree import MergeTable
from tallyloom.llm.pretokens import character_classes, mark_pretoken_starts
from tallyloom.llm.words import RaggedArray

# Bytes that map to their own code point in a vocabulary file. The rest map, in order, to U+0100 onwards.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CHUNK_BYTES = 4 << 20


@dataclass(frozen=True)
class ByteBpe:
    """A byte-level BPE tokeniser: id-to-bytes and byte-to-id mappings, merge rules and special tokens."""

    spellings: pa.Array
    byte_ids: np.ndarray
    merges: MergeTable
    special_ids: dict[bytes, int]
    classes: np.ndarray

    @classmethod
    def from_file(
        cls, filename: str, folder: str | None = None, match_special: bool = True
    ) -> ByteBpe:
        """Load a ``tokenizers`` file from ``folder`` (default: ``$TOKENIZER_DIR``). Executors do not need the file.

        If ``match_special`` is false, special tokens in the input are encoded as ordinary text.
        """
        path = Path(
            os.environ.get("TOKENIZER_DIR", "") if folder is None else folder, filename
        )
        config = json.loads(path.read_text(encoding="utf-8"))
        if unsupported := _find_unsupported_settings(config):
            raise ValueError(
                f"{filename} is no plain byte-level BPE vocabulary; see its settings {unsupported}."
            )

        unprintable = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
        char_to_byte = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
            chr(256 + i): byte for i, byte in enumerate(unprintable)
        }
        vocab = config["model"]["vocab"]
        special_ids = {
            token["content"].encode(): token["id"] for token in config["added_tokens"]
        }
        id_to_bytes = {token_id: token for token, token_id in special_ids.items()}
        id_to_bytes |= {
            token_id: bytes(map(char_to_byte.get, token))
            for token, token_id in vocab.items()
            if token_id not in id_to_bytes
        }
        merge_pairs = (
            rule.split(" ") if isinstance(rule, str) else rule
            for rule in config["model"]["merges"]
        )
        return cls(
            spellings=pa.array(
                [
                    id_to_bytes.get(token_id, b"")
                    for token_id in range(max(id_to_bytes) + 1)
                ],
                pa.large_binary(),
            ),
            byte_ids=np.array(
                [vocab[char] for char in sorted(char_to_byte, key=char_to_byte.get)],
                np.int32,
            ),
            merges=MergeTable.of(
                [
                    (vocab[left], vocab[right], vocab[left + right])
                    for left, right in merge_pairs
                ]
            ),
            special_ids=special_ids if match_special else {},
            classes=character_classes(),
        )

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Encode texts as token ids. Texts must not be null."""
        text_bytes = RaggedArray.of_bytes(texts)
        offsets = np.flatnonzero(self._piece_starts(text_bytes))
        pretokens = (
            RaggedArray(text_bytes.values, offsets).as_bytes().dictionary_encode()
        )
        token_ids = self._encode_pieces(pretokens.dictionary).take(
            pretokens.indices.to_numpy()
        )
        return RaggedArray(
            token_ids.values,
            token_ids.bounds[np.searchsorted(offsets, text_bytes.bounds)],
        )

    def decode(self, ids: RaggedArray) -> pa.Array:
        """Decode each list of token ids to text. Unknown ids are skipped, and invalid UTF-8 becomes U+FFFD."""
        valid_ids = ids.where((ids.values >= 0) & (ids.values < len(self.spellings)))
        token_bytes = RaggedArray.of_bytes(self.spellings.take(valid_ids.values))
        texts = RaggedArray(
            token_bytes.values, token_bytes.bounds[valid_ids.bounds]
        ).as_bytes()
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array(
                [text.decode(errors="replace") for text in texts.to_pylist()],
                pa.string(),
            )

    def _piece_starts(self, texts: RaggedArray) -> np.ndarray:
        """Mark pre-token starts. A special token is one pre-token, and the text on each side is split independently."""
        data, spans = texts.values.tobytes(), []
        if any(token in data for token in self.special_ids):
            pattern = re.compile(
                b"|".join(
                    map(re.escape, sorted(self.special_ids, key=len, reverse=True))
                )
            )
            spans = [
                match.span()
                for bounds in pairwise(texts.bounds)
                for match in pattern.finditer(data, *bounds)
            ]
        is_start = mark_pretoken_starts(
            data, np.append(texts.bounds, np.array(spans, np.int64)), self.classes
        )
        for start, end in spans:
            is_start[start + 1 : end] = False
        return is_start

    def _encode_pieces(self, pretokens: pa.Array) -> RaggedArray:
        pretoken_bytes = RaggedArray.of_bytes(pretokens)
        symbols = self.byte_ids[pretoken_bytes.values]
        keep_mask = np.ones(len(pretoken_bytes.values), bool)
        for token, token_id in self.special_ids.items():
            if (index := pretokens.index(token).as_py()) >= 0:
                start, end = pretoken_bytes.bounds[index : index + 2]
                symbols[start], keep_mask[start + 1 : end] = token_id, False
        return self.merges.apply(
            RaggedArray(symbols, pretoken_bytes.bounds).where(keep_mask)
        )


def encode_documents(
    docs: DataFrame, bpe: ByteBpe, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Tokenise each row's text without truncation, returning the document id and its token ``ids``.

    When two pairs have the same rank, the leftmost merges first. Null or empty text yields no tokens, and invalid
    UTF-8 is treated as U+FFFD. Duplicate rows and rows with a null id are encoded normally.
    Empty input yields no rows, and other columns are dropped.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_text_batches(batches, _CHUNK_BYTES):
            yield pa.record_batch(
                {"id": chunk["id"], "ids": bpe.encode(chunk["text"]).as_lists()}
            )

    text_df = repartition_if_small(
        select_id_and_valid_text(docs, id_column, text_column)
    )
    return text_df.mapInArrow(encode, "id bigint, ids array<int>").toDF(
        id_column, "ids"
    )


def decode_documents(
    df: DataFrame, bpe: ByteBpe, ids_column: str = "ids", text_column: str = "text"
) -> DataFrame:
    """Add or replace ``text_column`` with the text decoded from each row's token ids, including special tokens.

    A null or empty list yields an empty string. Null and unknown ids are skipped, and an incomplete UTF-8
    sequence becomes U+FFFD. All rows and other columns are preserved.
    """

    @arrow_udf("string")
    def decode(id_lists: pa.Array) -> pa.Array:
        ids = pc.list_flatten(id_lists).fill_null(-1)
        sizes = pc.list_value_length(id_lists).fill_null(0)
        return bpe.decode(RaggedArray.of_sizes(ids.to_numpy(), sizes.to_numpy()))

    return df.withColumn(text_column, decode(column(ids_column)))


def _find_unsupported_settings(config: dict) -> list[str]:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "byte_fallback",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    is_plain_byte_level = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer["use_regex"]
        and not pre_tokenizer["add_prefix_space"]
    )
    checks = {
        "model": model.get("type") != "BPE" or any(map(model.get, model_options)),
        "normalizer": config.get("normalizer"),
        "pre_tokenizer": not is_plain_byte_level,
        "added_tokens": any(
            token[option]
            for token in config["added_tokens"]
            for option in token_options
        ),
    }
    return [name for name, is_unsupported in checks.items() if is_unsupported]
