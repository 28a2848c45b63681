"""Helpers for passing rows to the operators' Python UDFs in Arrow batches of bounded size."""

import re
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit

# Process text in blocks of about this many bytes to bound temporary memory usage.
BLOCK_BYTES = 2**20

WHITE_SPACE = re.compile(rb"\s")


def encode_utf8(text: Column | str) -> Column:
    """Convert a text column to UTF-8 bytes, treating null as empty."""
    return coalesce(text, lit("")).cast("binary")


def map_texts(
    text: Column | str, func: Callable[[list[bytes]], pa.Array], return_type: str
) -> Column:
    """Apply ``func`` as an Arrow UDF. It receives blocks of complete UTF-8 texts and returns one value per text."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[rows].to_pylist()) for rows in iter_row_blocks(texts)]
        )

    return arrow_udf(apply, return_type)(encode_utf8(text))


def iter_row_blocks(texts: pa.Array) -> Iterator[slice]:
    """Iterate over consecutive row slices, each with about ``BLOCK_BYTES`` of text or one oversized text."""
    return map(
        slice,
        *find_group_bounds(
            np.cumsum(pc.binary_length(texts).to_numpy()) // BLOCK_BYTES
        ),
    )


def iter_text_blocks(text: bytes) -> Iterator[bytes]:
    """Yield consecutive blocks of a text, splitting before whitespace to keep words intact."""
    start = 0
    while boundary := WHITE_SPACE.search(text, start + BLOCK_BYTES):
        yield text[start : boundary.start()]
        start = boundary.start()
    yield text[start:]


def find_group_bounds(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each run of rows with equal keys."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.any([key[1:] != key[:-1] for key in keys], axis=0)
    boundaries = np.flatnonzero(is_boundary)
    return boundaries[:-1], boundaries[1:]


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted rows so that equal numeric keys share a batch. The caller must bound the group sizes."""
    pending = []
    for batch in filter(len, batches):
        combined = pa.concat_batches([*pending, batch])
        last_group_start = find_group_bounds(
            *(combined[key].to_numpy() for key in keys)
        )[0][-1]
        if last_group_start:
            yield combined[:last_group_start]
        pending = [combined[last_group_start:]]
    yield from pending


def cache_per_worker[T](
    spark: SparkSession, build: Callable[..., T], *arguments
) -> Callable[[], T]:
    """Return a getter that calls ``build(*arguments)`` once per Python worker and caches the result across tasks.

    The arguments are broadcast, so they must be plain values of bounded size, such as a vocabulary.
    """
    broadcast = spark.sparkContext.broadcast({"arguments": arguments})

    def get_or_build() -> T:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = build(*cache["arguments"])
        return cache["built"]

    return get_or_build


class BoundedCache(dict):
    """A size-limited cache that memoizes a function for short string keys.

    When full, it evicts the newest quarter of its entries, since keys first seen late tend to be rare.
    """

    MAX_KEY_LENGTH = 64

    def __init__(self, func: Callable, max_entries: int = 2**17):
        self._function = func
        self._max_entries = max_entries

    def __missing__(self, key):
        value = self._function(key)
        if len(key) <= self.MAX_KEY_LENGTH:
            if len(self) >= self._max_entries:
                for _ in range(self._max_entries // 4):
                    self.popitem()
            self[key] = value
        return value
