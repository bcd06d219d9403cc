"""Walking through a partition that is sorted by some columns, one group at a time."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def sorted_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Yield the rows of each group of equal ``keys``; only one group is held at a time.

    ``keys`` are numeric columns without nulls.
    """
    held: list[pa.Table] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        values = [table[k].to_numpy() for k in keys]
        ends = np.flatnonzero(np.logical_or.reduce([v[1:] != v[:-1] for v in values])) + 1
        start = 0
        for end in [*ends.tolist(), table.num_rows]:
            key = tuple(v[start] for v in values)
            if held and key != last:
                yield pa.concat_tables(held)
                held = []
            held.append(table.slice(start, end - start))
            last, start = key, end
    if held:
        yield pa.concat_tables(held)
