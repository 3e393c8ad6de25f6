"""Group spelling variants by mapping rare words to a much more frequent word at edit distance 1.

Neighbours are found by composing the vocabulary's minimal acceptor with a single-edit transducer and then with
itself (:mod:`~tallyloom.llm.acceptor`), which avoids pairwise comparisons. The composition is partitioned by initial
state. A *partition* starts with the words of one length and those one letter shorter. If it is too large for a
task, it is split by edit position: words edited in the second half share a prefix, and words edited in the first
half share a suffix. Each shared half becomes an initial state, from which only the other half is read. Every edit
belongs to one partition, and skew, such as an affix shared by a third of all words, is handled by splitting again.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    char_length,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    floor,
    inline,
    lit,
    make_valid_utf8,
    pmod,
    regexp_extract_all,
    sha2,
    struct,
    substr,
    translate,
    unhex,
    xxhash64,
)

from tallyloom.frames import column, repartition_if_small
from tallyloom.llm.acceptor import NO_LETTER, Acceptor, CompositionPaths
from tallyloom.llm.documents import select_id_and_valid_text
from tallyloom.llm.words import RaggedArray
from tallyloom.operators.joins import GROUP_ROWS, lookup_join, with_group_aggregates
from tallyloom.operators.running import with_row_number
from tallyloom.session import get_shuffle_partitions
from tallyloom.sources.sinks import write_table
from tallyloom.storage import checkpoint, resolve_output_folder

# Body of a regex character class matching ASCII letters and the upper quarter of Latin-1.
LATIN_LETTERS = r"A-Za-zÀ-ÿ"

# Partitions with longer substrings are split like those with too many rows, to limit acceptor depth.
_MAX_ACCEPTOR_DEPTH = 64
# Checkpoints preserve the plan's size estimate, which each split's join squares. Writing a table resets it.
_SPLITS_PER_TABLE = 4


def extract_words(
    docs: DataFrame,
    shortest: int = 1,
    letters: str = LATIN_LETTERS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the id and ``word`` for every maximal run of at least ``shortest`` letters, with A-Z lower-cased.

    Texts are never truncated. Null or empty texts yield no words. Duplicate rows and rows with a null id are
    processed normally. Empty input returns no rows, and other columns are ignored.
    """
    lowercased = translate("text", string.ascii_uppercase, string.ascii_lowercase)
    words = regexp_extract_all(
        lowercased, lit(f"[{letters}]{{{max(shortest, 1)},}}"), 0
    )
    return (
        repartition_if_small(select_id_and_valid_text(docs, id_column, text_column))
        .select("id", explode(words))
        .toDF(id_column, "word")
    )


def group_variants(
    occurrences: DataFrame,
    word_column: str = "word",
    shortest: int = 5,
    fewest: int = 3,
    ratio: float = 2.0,
    task_words: int = 100_000,
) -> DataFrame:
    """Return one row per ``word`` with at least ``shortest`` code points and a count ``n`` of at least ``fewest``.

    ``n_near`` counts its neighbours: words that differ by one inserted, deleted or substituted code point. ``form``
    is the most frequent neighbour, with ties broken in code point order, provided its count ``form_n`` is at least
    ``ratio`` times ``n``; otherwise both are null. ``root`` is the end of the ``form`` chain, or the word itself if it
    has no form. Each input row is one occurrence, including duplicates. Null words and other columns are ignored,
    word length is unlimited, and empty input returns no rows. Each task processes about ``task_words`` words.
    """
    if ratio <= 1:
        raise ValueError(
            "The ratio must exceed 1, or two words could be each other's form."
        )
    words = occurrences.select(make_valid_utf8(column(word_column)).alias("word"))
    counts = words.groupBy("word").agg(count("*").alias("n"))
    counts = checkpoint(
        counts.where((char_length("word") >= shortest) & (col("n") >= fewest))
    )
    # Assign ids by descending frequency, so the best candidate has the smallest id.
    vocabulary = checkpoint(with_row_number(counts, [-col("n"), "word"], name="id"))

    edges = find_single_edit_pairs(vocabulary, task_words).selectExpr(
        "stack(2, left, right, right, left) AS (id, other)"
    )
    neighbour_stats = edges.groupBy("id").agg(
        count("*").alias("n_near"), F.min("other").alias("best")
    )
    candidates = checkpoint(vocabulary.join(neighbour_stats, "id"))
    forms = vocabulary.select(
        col("id").alias("best"), col("word").alias("form"), col("n").alias("form_n")
    )
    variants = checkpoint(
        lookup_join(candidates, forms, ["best"], "id").where(
            col("form_n") >= ratio * col("n")
        )
    )
    return (
        vocabulary.join(candidates.select("id", "n_near"), "id", "left")
        .join(_with_roots(variants), "id", "left")
        .select(
            "word",
            "form",
            coalesce("root", "word").alias("root"),
            "n",
            "n_near",
            "form_n",
        )
        .fillna({"n_near": 0})
    )


def find_single_edit_pairs(
    vocabulary: DataFrame, task_words: int = 100_000
) -> DataFrame:
    """Return the ``left`` and ``right`` ids of all word pairs at edit distance 1, with one row per pair.

    ``vocabulary`` must be materialized, with unique, non-null values in both ``id`` (bigint) and ``word``.
    """
    both_sides = vocabulary.select(
        "id", "word", explode(lit([True, False])).alias("is_long")
    )
    width = char_length("word") + (~col("is_long")).cast("int")
    entries = both_sides.where(width > 0).select(
        "id", "is_long", unhex(F.hex(width)), "word", lit(NO_LETTER)
    )
    entries = entries.toDF("id", "is_long", "part", "open", "before")
    is_oversized = (_width() > 1) & (col(GROUP_ROWS) > task_words) | (
        _width() > _MAX_ACCEPTOR_DEPTH
    )
    finalized, total_entries = [], 0
    while True:
        can_pair = col("has_long") & (col(GROUP_ROWS) > 1)
        with_counts = checkpoint(
            with_group_aggregates(
                entries, ["part"], "id", can_pair, has_long=bool_or("is_long")
            )
        )
        num_finalized, num_oversized = with_counts.agg(
            count_if(~is_oversized), count_if(is_oversized)
        ).first()
        finalized = [
            *finalized,
            with_counts.where(~is_oversized).select(entries.columns),
        ]
        total_entries = total_entries + num_finalized
        if not num_oversized:
            break
        entries = with_counts.where(is_oversized).select(
            "id", "is_long", inline(_split_entry())
        )
        if len(finalized) % _SPLITS_PER_TABLE == 0:
            entries = write_table(
                entries,
                resolve_output_folder(
                    vocabulary.sparkSession, None, "spelling_partitions"
                ),
            )

    num_tasks = max(
        math.ceil(total_entries / task_words),
        get_shuffle_partitions(vocabulary.sparkSession),
    )
    assigned = reduce(DataFrame.union, finalized).withColumn(
        "task", pmod(xxhash64("part"), lit(num_tasks)).cast("int")
    )
    return (
        assigned.repartitionById(num_tasks, "task")
        .groupBy("task")
        .applyInArrow(_compose, "left bigint, right bigint")
    )


def _width() -> Column:
    """Return the length of the editable (``open``) substring of a partition's long words; short words have one less."""
    return char_length("open") + (~col("is_long")).cast("int")


def _split_entry() -> Column:
    """Split an entry in two. Each new partition key is the SHA-256 of the parent key and the shared affix."""
    midpoint = floor(_width() / 2).cast("int")
    letters = col("open")

    def build_entry(
        side: str, shared_affix: Column, remaining: Column, previous_letter: Column
    ) -> Column:
        partition_key = unhex(sha2(concat_ws(side, F.hex("part"), shared_affix), 256))
        return struct(
            partition_key.alias("part"),
            remaining.alias("open"),
            previous_letter.alias("before"),
        )

    prefix = F.left(letters, midpoint)
    suffix_offset = midpoint - (~col("is_long")).cast("int")
    return array(
        build_entry(
            ">", prefix, substr(letters, midpoint + 1), F.ascii(F.right(prefix, lit(1)))
        ),
        build_entry(
            "<",
            substr(letters, suffix_offset + 1),
            F.left(letters, suffix_offset),
            col("before"),
        ),
    )


def _compose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Build one acceptor for a task's partitions and yield the single-edit pairs from their initial states."""
    sort_keys = [
        ("part", "ascending"),
        ("is_long", "descending"),
        ("open", "ascending"),
    ]
    entries = pa.Table.from_batches(batches).sort_by(sort_keys)
    ids, is_long, previous_letters = (
        entries[name].to_numpy() for name in ("id", "is_long", "before")
    )
    partition_ids = (
        entries["part"].combine_chunks().dictionary_encode().indices.to_numpy()
    )
    _, set_offsets, set_ids = np.unique(
        2 * partition_ids + ~is_long, return_index=True, return_inverse=True
    )
    code_points = np.frombuffer(
        "".join(entries["open"].to_pylist()).encode("utf-32-le"), "<u4"
    )
    acceptor, initial_states = Acceptor.minimal(
        RaggedArray.of_sizes(code_points, pc.utf8_length(entries["open"]).to_numpy()),
        set_ids,
    )

    # For each output set, the transducer's input is the partition's long words: the same set or the preceding one.
    input_sets = np.arange(len(initial_states)) - ~is_long[set_offsets]
    initial_paths = CompositionPaths(
        initial_states[input_sets],
        set_offsets[input_sets],
        initial_states,
        set_offsets,
        previous_letters[set_offsets],
    )
    for left, right in acceptor.one_edit_pairs(initial_paths):
        if len(left):
            yield pa.record_batch({"left": ids[left], "right": ids[right]})


def _with_roots(variants: DataFrame) -> DataFrame:
    """Resolve each variant's root by pointer jumping, which halves the remaining chain length on each iteration."""
    pointers = variants.select(
        "id", "form", "form_n", col("best").alias("at"), col("form").alias("root")
    )
    while True:
        next_hops = pointers.select("id", "at", "root").toDF(
            "at", "next_at", "next_root"
        )
        joined = checkpoint(lookup_join(pointers, next_hops, ["at"], "id", "left"))
        if joined.where(col("next_at").isNotNull()).isEmpty():
            return pointers.drop("at")
        updates = {name: coalesce(f"next_{name}", name) for name in ("at", "root")}
        pointers = joined.withColumns(updates).select(pointers.columns)
