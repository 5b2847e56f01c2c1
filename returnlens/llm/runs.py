"""Regrouping of sorted Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa


def runs(batches: Iterator[pa.RecordBatch], *keys: str) -> Iterator[pa.Table]:
    """One table for every run of rows with equal numeric keys, over batch borders. Only the rows of
    the current run are held."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        changed = np.zeros(len(batch) - 1, bool)
        for key in keys:
            values = batch[key].to_numpy()
            changed |= values[1:] != values[:-1]
        cuts = [0, *(np.flatnonzero(changed) + 1).tolist(), len(batch)]
        if waiting and any(waiting[-1][key][-1] != batch[key][0] for key in keys):
            yield pa.Table.from_batches(waiting)
            waiting = []
        for start, end in pairwise(cuts):
            waiting.append(batch.slice(start, end - start))
            if end < len(batch):
                yield pa.Table.from_batches(waiting)
                waiting = []
    if waiting:
        yield pa.Table.from_batches(waiting)
