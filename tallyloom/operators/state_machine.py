"""Run a finite state machine over ordered groups of any size.

Large groups are split into slices whose start states are not known up front, so each task computes
every row's state for *all* possible start states. Composing the per-slice transitions then gives
each slice's actual start state, which is used to look up the state of each row.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    get,
    lag,
    lead,
    lit,
    transform,
)
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from tallyloom.functions.arrays import from_matrix
from tallyloom.operators.running import (
    SLICE_KEY,
    SORT_KEY,
    IS_SPLIT,
    Slices,
    split_into_slices,
)
from tallyloom.storage import checkpoint


def with_state(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    symbol_col: str,
    transitions: Sequence[Sequence[int]],
) -> DataFrame:
    """Add ``state``: the state before each row's symbol is consumed. Every group starts in state 0.

    ``symbol_col`` holds small integers, and ``transitions[symbol][state]`` gives the next state.
    """
    table = np.array(transitions, dtype=np.int32)
    slices = split_into_slices(df, group, order)
    slice_window = Window.partitionBy(SLICE_KEY).orderBy(SORT_KEY)
    # Add the previous row's symbol; the sentinel -1 marks the first row of a slice.
    sorted_df = slices.rows.withColumns(
        {
            "_previous": lag(symbol_col, default=-1).over(slice_window),
            "_closes": lead(symbol_col).over(slice_window).isNull(),
        }
    ).sortWithinPartitions(SLICE_KEY, SORT_KEY)
    schema = StructType(
        [*sorted_df.schema, StructField("_states", ArrayType(IntegerType()))]
    )
    states_df = sorted_df.mapInArrow(partial(_scan_states, table=table), schema)

    start_state = lit(0)
    if slices.any_split:
        states_df = checkpoint(states_df)
        states_df = states_df.join(
            _slice_start_states(states_df, symbol_col, table), SLICE_KEY, "left"
        )
        start_state = coalesce("_start", start_state)
    return states_df.select(*df.columns, get("_states", start_state).alias("state"))


def _slice_start_states(
    states_df: DataFrame, symbol_col: str, table: np.ndarray
) -> DataFrame:
    next_states = get(lit(table.tolist()), symbol_col)
    slice_transition = transform("_states", lambda state: get(next_states, state))
    preceding_window = Slices.across().rowsBetween(Window.unboundedPreceding, -1)
    preceding_transitions = states_df.where(col(IS_SPLIT) & col("_closes")).select(
        SLICE_KEY,
        collect_list(slice_transition).over(preceding_window).alias("effects"),
    )
    start_state = aggregate(
        "effects", lit(0), lambda state, end_states: get(end_states, state)
    )
    return preceding_transitions.select(SLICE_KEY, start_state.alias("_start"))


def _scan_states(
    batches: Iterator[pa.RecordBatch], table: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Add each row's state for every possible slice start state, using a prefix-doubling scan."""
    identity = np.arange(table.shape[1], dtype=np.int32)
    transitions = np.vstack([table, identity])
    last_states = identity
    for batch in batches:
        previous_symbols = batch["_previous"].to_numpy()
        states = np.vstack([last_states, transitions[previous_symbols]])
        position = np.arange(len(states))
        slice_start = np.maximum.accumulate(
            np.where(np.append(True, previous_symbols < 0), position, 0)
        )
        stride = 1
        while len(pending_rows := np.flatnonzero(position - slice_start >= stride)):
            states[pending_rows] = np.take_along_axis(
                states[pending_rows], states[pending_rows - stride], 1
            )
            stride *= 2
        last_states = states[-1]
        yield batch.append_column("_states", from_matrix(states[1:]))
