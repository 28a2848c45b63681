"""Coalesce a task's Arrow batches into bounded chunks large enough to aggregate or sort efficiently."""

from collections.abc import Iterable, Iterator

import pyarrow as pa


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], min_rows: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate batches so that every output batch except the last has at least ``min_rows`` rows."""
    buffer, n_buffered = [], 0
    for batch in batches:
        buffer.append(batch)
        n_buffered += len(batch)
        if n_buffered >= min_rows:
            chunk = pa.concat_batches(buffer)
            buffer = []
            n_buffered = 0
            yield chunk
    if n_buffered:
        yield pa.concat_batches(buffer)
