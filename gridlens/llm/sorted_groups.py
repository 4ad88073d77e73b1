"""Groups of sorted rows that arrive in Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Runs of complete groups of rows sorted by ``key``, with the bounds of the groups."""
    rest: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy()
        cut = int(np.searchsorted(keys, keys[-1], "left"))
        if rest and (cut or rest[-1].column(key)[-1].as_py() != keys[0]):
            table = pa.Table.from_batches([*rest, batch.slice(0, cut)]).combine_chunks()
            yield table, _bounds(table.column(key).to_numpy())
            rest = []
        elif cut:
            table = pa.Table.from_batches([batch.slice(0, cut)])
            yield table, _bounds(table.column(key).to_numpy())
        rest.append(batch.slice(cut))
    if rest:
        table = pa.Table.from_batches(rest).combine_chunks()
        yield table, _bounds(table.column(key).to_numpy())


def _bounds(keys: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]])
