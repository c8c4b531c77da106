"""Folds over array columns, for sequential calculations where each step depends on the previous state."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_size,
    coalesce,
    element_at,
    flatten,
    least,
    lit,
    sequence,
    size,
    transform,
    zip_with,
)

from bankspark.functions.columns import ColumnOrName, to_column

StateTransition = Callable[[Column, Column], Column]

_FOLD_CHUNK_SIZE = 16


def running_fold(
    steps: ColumnOrName, initial_state: Column, transition: StateTransition
) -> Column:
    """Return an array of ``initial_state`` followed by the state after each step. ``steps`` must be non-empty.

    Spark copies the accumulator at every step, so collecting all states in it would take quadratic time.
    Instead, one fold computes the starting state of each small chunk, and each chunk then collects its own states.
    """

    def scan_chunk(chunk: Column, start_state: Column) -> Column:
        return coalesce(
            F.slice(
                _accumulate_states(chunk, start_state, transition), 1, array_size(chunk)
            ),
            array(start_state),
        )

    def collect_states(chunks: Column) -> Column:
        start_states = _accumulate_states(
            chunks,
            initial_state,
            lambda state, chunk: aggregate(chunk, state, transition),
        )
        return flatten(zip_with(chunks, start_states, scan_chunk))

    return _bind_once(_bind_once(to_column(steps), _split_into_chunks), collect_states)


def _accumulate_states(
    steps: Column, initial_state: Column, transition: StateTransition
) -> Column:
    def append_next_state(states: Column, step: Column) -> Column:
        return array_append(states, transition(element_at(states, -1), step))

    return aggregate(steps, array(initial_state), append_next_state)


def _split_into_chunks(steps: Column) -> Column:
    def get_chunk(start: Column) -> Column:
        return transform(
            sequence(start, least(start + _FOLD_CHUNK_SIZE, size(steps)) - 1),
            lambda i: steps[i],
        )

    return transform(
        sequence(lit(0), size(steps) - 1, lit(_FOLD_CHUNK_SIZE)), get_chunk
    )


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once no matter how often ``func`` references it."""
    return transform(array(value), func)[0]
