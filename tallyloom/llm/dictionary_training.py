"""Train one compression dictionary on toxic text and another on non-toxic text.

The default zstandard trainer selects frequent segments, which are the same in both classes, so these dictionaries
are trained discriminatively. The toxic dictionary holds the segments of toxic text, up to one window long, that
best separate the classes. A lot of non-toxic text partially matches them and would also compress well. To offset
those savings, the non-toxic dictionary holds every segment of non-toxic text that the toxic one can match.

Neither dictionary has a fixed size limit: their sizes depend on the labelled examples.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    log,
    octet_length,
    posexplode,
    struct,
    try_divide,
    when,
)

from tallyloom.llm.compression import (
    WORD_SEPARATOR,
    MIN_MATCH_BYTES,
    WINDOW_WORDS,
    DictionaryPair,
    extract_normalized_words,
    find_candidate_matches,
)
from tallyloom.llm.documents import split_text_batches
from tallyloom.llm.words import RaggedArray, concat_ranges
from tallyloom.operators.joins import lookup_join
from tallyloom.storage import checkpoint

SEGMENT_SEPARATOR = b"\n"

# Per-word likelihood-ratio thresholds for selecting toxic segments, from strict to lenient.
_STRICTNESS_LEVELS = (24.0, 17.0, 12.0)
_MIN_ODDS_RATIO = 20
_MIN_DOC_FREQUENCY = 3


def train_dictionaries(
    examples_df: DataFrame, num_folds: int
) -> list[tuple[DictionaryPair, ...]]:
    """Train dictionaries at several strictness levels on a bounded sample of ``text``, ``label`` and ``fold``.

    Each level produces one dictionary pair per held-out fold, followed by one trained on all examples.
    """
    toxic_rows = _find_discriminative_segments(examples_df, num_folds).collect()
    all_toxic_content = _join_segments(row.segment for row in toxic_rows)
    hard_negatives = (
        _find_hard_negatives(
            examples_df.where("label = 0"), all_toxic_content, num_folds
        ).collect()
        if toxic_rows
        else []
    )

    def build_pair(threshold: float, holdout_fold: int) -> DictionaryPair:
        toxic_segments = _drop_redundant_extensions(
            {
                row.segment
                for row in toxic_rows
                if row.left_out == holdout_fold and row.lean > threshold
            }
        )
        negative_content = _join_segments(
            row.segment for row in hard_negatives if row.fold != holdout_fold
        )
        matches = _find_matching_segments(
            negative_content.replace(SEGMENT_SEPARATOR, bytes(1)),
            _join_segments(toxic_segments),
        )
        return DictionaryPair(
            _join_segments(toxic_segments),
            _join_maximal_segments(
                segment
                for segment in matches
                if not toxic_segments & _extract_word_windows(segment)
            ),
        )

    return list(
        dict.fromkeys(
            tuple(
                build_pair(threshold, holdout_fold)
                for holdout_fold in range(num_folds + 1)
            )
            for threshold in _STRICTNESS_LEVELS
        )
    )


def _find_discriminative_segments(examples_df: DataFrame, num_folds: int) -> DataFrame:
    """Find segments strongly associated with the toxic class, for each held-out fold and for the full sample.

    ``left_out`` is the held-out fold, and ``lean`` is the G-statistic per word.
    """
    schema = "segment binary, words int, label int, fold int, n bigint"
    toxic_counts_df = checkpoint(
        examples_df.where("label = 1").mapInArrow(_count_doc_frequencies, schema)
    )
    frequent_df = (
        toxic_counts_df.groupBy("segment")
        .agg(F.sum("n").alias("n"))
        .where(col("n") >= _MIN_DOC_FREQUENCY)
    )
    counts_df = toxic_counts_df.union(
        examples_df.where("label = 0").mapInArrow(_count_doc_frequencies, schema)
    )
    counts_df = lookup_join(
        counts_df, frequent_df.select("segment"), ["segment"], struct("n", "fold")
    )

    # Longer texts contain more segments, so weight the class prior by text length.
    text_bytes = octet_length("text").cast("bigint")
    toxic_prior = (
        examples_df.agg(
            try_divide(F.sum(text_bytes * col("label")), F.sum(text_bytes))
        ).first()[0]
        or 0.0
    )

    def count_docs(label: int, holdout_fold: int) -> Column:
        return F.sum(
            when(
                (col("label") == label) & (col("fold") != holdout_fold), col("n")
            ).otherwise(0)
        )

    fold_counts = (
        struct(
            count_docs(1, fold).alias("toxic"), count_docs(0, fold).alias("ordinary")
        )
        for fold in range(num_folds + 1)
    )
    totals_df = counts_df.groupBy("segment", "words").agg(
        array(*fold_counts).alias("models")
    )
    toxic_count = col("n.toxic")
    non_toxic_count = col("n.ordinary")
    return (
        totals_df.select(
            "segment", "words", posexplode("models").alias("left_out", "n")
        )
        .where(
            toxic_count * (1 - toxic_prior)
            > _MIN_ODDS_RATIO * non_toxic_count * toxic_prior
        )
        .select(
            "segment",
            "left_out",
            (
                _g_statistic(toxic_count, non_toxic_count, toxic_prior) / col("words")
            ).alias("lean"),
        )
        .where(col("lean") > min(_STRICTNESS_LEVELS))
    )


def _count_doc_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count the document frequency of each word n-gram per fold. All texts must have the same label."""
    for chunk in split_text_batches(batches):
        words = extract_normalized_words(chunk["text"])
        folds = chunk["fold"].to_numpy()
        for ngram_size in range(1, WINDOW_WORDS + 1):
            ngram_counts = np.maximum(np.diff(words.bounds) - ngram_size + 1, 0)
            first_word = concat_ranges(words.bounds[:-1], ngram_counts)
            starts = words.starts[first_word] - len(WORD_SEPARATOR)
            sizes = (
                words.ends[first_word + ngram_size - 1] + len(WORD_SEPARATOR) - starts
            )
            segment_bytes = RaggedArray.of_sizes(
                np.frombuffer(words.joined, np.uint8)[concat_ranges(starts, sizes)],
                sizes,
            )
            segments = segment_bytes.as_bytes().dictionary_encode()
            doc_segments = RaggedArray.of_sizes(
                segments.indices.to_numpy(), ngram_counts
            ).as_sets()
            keys, doc_counts = np.unique(
                folds[doc_segments.owners].astype(np.int64) << 32 | doc_segments.values,
                return_counts=True,
            )
            constants = (
                np.full(len(doc_counts), value, np.int32)
                for value in (ngram_size, chunk["label"][0].as_py())
            )
            columns = [
                segments.dictionary.take(keys % 2**32).cast(pa.binary()),
                *constants,
                np.int32(keys >> 32),
                doc_counts,
            ]
            yield pa.record_batch(columns, ["segment", "words", "label", "fold", "n"])


def _find_hard_negatives(
    non_toxic_df: DataFrame, dict_content: bytes, num_folds: int
) -> DataFrame:
    """Return the distinct segments of each fold's texts that match ``dict_content``."""

    def find_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_text_batches(batches):
            for fold in range(num_folds):
                text = extract_normalized_words(
                    chunk["text"].filter(pc.equal(chunk["fold"], fold))
                ).joined
                matches = pa.array(
                    _find_matching_segments(text, dict_content), pa.binary()
                )
                yield pa.record_batch(
                    {"segment": matches, "fold": np.full(len(matches), fold)}
                )

    return non_toxic_df.mapInArrow(
        find_matches, "segment binary, fold bigint"
    ).distinct()


def _find_matching_segments(data: bytes, dict_content: bytes) -> set[bytes]:
    """Return the maximal spans of ``data`` whose ``MIN_MATCH_BYTES``-byte n-grams all occur in ``dict_content``."""
    dict_ngrams = {
        dict_content[offset : offset + MIN_MATCH_BYTES]
        for offset in range(len(dict_content))
    }
    is_match = find_candidate_matches(data, dict_content)
    is_match[is_match] = [
        data[offset : offset + MIN_MATCH_BYTES] in dict_ngrams
        for offset in np.flatnonzero(is_match).tolist()
    ]
    runs = np.flatnonzero(np.diff(is_match, prepend=False, append=False)).reshape(-1, 2)
    return {data[start : end + MIN_MATCH_BYTES - 1] for start, end in runs.tolist()}


def _extract_word_windows(segment: bytes) -> set[bytes]:
    """Return the whole-word n-grams in a segment, up to one window long."""
    separator = WORD_SEPARATOR.encode()
    words = segment.split(separator)[1:-1]
    ngrams = (
        words[start : start + size]
        for start in range(len(words))
        for size in range(1, WINDOW_WORDS + 1)
    )
    return {separator + separator.join(ngram) + separator for ngram in ngrams}


def _drop_redundant_extensions(segments: set[bytes]) -> set[bytes]:
    """Drop segments that are redundant because they contain a shorter toxic segment."""
    return {
        segment
        for segment in segments
        if segments & _extract_word_windows(segment) == {segment}
    }


def _join_segments(segments: Iterable[bytes]) -> bytes:
    return SEGMENT_SEPARATOR.join(sorted(set(segments)))


def _join_maximal_segments(segments: Iterable[bytes]) -> bytes:
    """Concatenate the segments that are not substrings of a longer segment."""
    content = bytearray()
    for segment in sorted(segments, key=lambda segment: (-len(segment), segment)):
        if segment not in content:
            content += segment + SEGMENT_SEPARATOR
    return bytes(content)


def _g_statistic(
    toxic_count: Column, non_toxic_count: Column, toxic_prior: float
) -> Column:
    """Compute the likelihood-ratio (G-test) statistic of a segment's document counts against ``toxic_prior``."""
    total = toxic_count + non_toxic_count

    def compute_term(observed: Column, expected: Column) -> Column:
        return when(
            observed > 0, 2 * observed * log(try_divide(observed, expected))
        ).otherwise(0.0)

    return compute_term(toxic_count, total * toxic_prior) + compute_term(
        non_toxic_count, total * (1 - toxic_prior)
    )
