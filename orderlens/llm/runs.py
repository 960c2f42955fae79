"""Groups of consecutive rows in a stream of Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def runs(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.Table]:
    """One table per run of rows with the same integer in ``column``, also where a run spans batches."""
    rest = None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        if rest is not None:
            rows = pa.concat_tables([rest, rows])
        value = rows.column(column).to_numpy()
        cuts = [0, *(np.flatnonzero(value[1:] != value[:-1]) + 1).tolist()]
        for a, b in zip(cuts, cuts[1:]):
            yield rows.slice(a, b - a)
        rest = rows.slice(cuts[-1])
    if rest is not None and rest.num_rows:
        yield rest
