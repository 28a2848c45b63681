"""Byte-level BPE encoding and decoding as a tree reduction.

Encodings form a monoid: ``join(encode(a), encode(b)) == encode(a + b)``. A string is split in two,
each half is encoded recursively, and the join re-encodes a window around the boundary.

A token sequence is a valid encoding if and only if every adjacent pair is the encoding of its own
text, because the first merge across a boundary would also occur for that pair in isolation. The
window is therefore wide enough once re-encoding leaves its first and last tokens unchanged: every
adjacent pair then belongs to a valid encoding, and no token outside the window can change.
"""

import base64
import struct
import sys
from collections.abc import Iterator, Mapping, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col

from gatecast.llm.batches import (
    BoundedCache,
    map_texts,
    cache_per_worker,
    iter_row_blocks,
    encode_utf8,
)
from gatecast.llm.merges import merge_pairs

# Pre-tokenization pattern of the 50k byte-level vocabularies. No token spans two matches.
SPLIT_PATTERN = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# A pre-token always ends where whitespace begins, so splitting there requires no re-encoding.
SAFE_BOUNDARY_PATTERN = regex.compile(r"(?<=\S)\s")

# Leaf sizes for the tree reductions: characters to pre-tokenize, bytes to merge and ids to look up.
LEAF_CHARS = 4096
LEAF_BYTES = 8
LEAF_IDS = 1024

ID_BYTES = 4

# Not a letter, digit, whitespace or apostrophe, so it is pre-tokenized like an unassigned character.
REPLACEMENT_CHAR = "\ufffd"

ASCII = bytes(range(128))


class ByteBpe:
    """A tiktoken-compatible tokenizer without special tokens.

    Rows are processed independently, with no shuffle. Null text is encoded as an empty string, and
    invalid UTF-8 as U+FFFD. Null ids decode to empty bytes, and an out-of-vocabulary id raises an
    error.

    Ids are an ``array<int>`` or, with ``packed``, binary in the token file format: little-endian
    unsigned 32-bit integers.
    """

    def __init__(self, spark: SparkSession, ranks: Mapping[bytes, int]):
        self._coder = cache_per_worker(
            spark, TreeCodec, dict(ranks), find_unsupported_characters()
        )

    @classmethod
    def from_file(cls, spark: SparkSession, path: str) -> "ByteBpe":
        """Load a ``.tiktoken`` file, which only needs to be accessible from the driver."""
        return cls(spark, read_ranks(path))

    def encode(self, text: Column | str, packed: bool = False) -> Column:
        """Encode a text column as token ids."""
        get_codec = self._coder

        def encode_block(texts: list[bytes]) -> pa.Array:
            encoded = [
                get_codec().encode(text.decode(errors="replace")) for text in texts
            ]
            if packed:
                return pa.array(encoded, pa.binary())
            return pa.array(
                [np.frombuffer(ids, "<i4") for ids in encoded], pa.list_(pa.int32())
            )

        return map_texts(text, encode_block, "binary" if packed else "array<int>")

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids, in either packed or array form, to bytes."""
        get_codec = self._coder

        def decode_row(row: bytes | list[int] | None) -> bytes:
            return get_codec().decode(
                unpack_ids(row) if isinstance(row, bytes) else row or []
            )

        def decode_batch(rows: pa.Array) -> pa.Array:
            return pa.array(
                (decode_row(row.as_py()) for row in rows), pa.binary(), size=len(rows)
            )

        return arrow_udf(decode_batch, "binary")(ids)

    def round_trip(
        self, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
    ) -> DataFrame:
        """Encode and decode each row for verification, returning ``id_column, ids, decoded`` with packed ids.

        The output is several times larger than the input, so Python yields it one block at a time.
        """
        get_codec = self._coder
        df = docs.select(
            col(id_column).alias("id"), encode_utf8(text_column).alias("text")
        )

        def round_trip_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in (
                batch[rows]
                for batch in batches
                for rows in iter_row_blocks(batch["text"])
            ):
                encoded = [
                    get_codec().encode(text.decode(errors="replace"))
                    for text in block["text"].to_pylist()
                ]
                decoded = [get_codec().decode(unpack_ids(ids)) for ids in encoded]
                yield pa.record_batch(
                    {"id": block["id"], "ids": encoded, "decoded": decoded}
                )

        schema = df.selectExpr("id", "text AS ids", "text AS decoded").schema
        return df.mapInArrow(round_trip_batches, schema).withColumnRenamed(
            "id", id_column
        )


def read_ranks(path: str) -> dict[bytes, int]:
    """Read the token-to-rank mapping from a ``.tiktoken`` file. Ranks are also the token ids."""
    lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def find_unsupported_characters() -> str:
    """Return the letters and digits that ``regex`` recognizes but that are newer than tiktoken's Unicode tables."""
    pattern = r"[\p{L}\p{N}]"
    regex_chars = regex.findall(pattern, "".join(map(chr, range(sys.maxunicode + 1))))
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    encoding = tiktoken.Encoding(
        "letters", pat_str=pattern, mergeable_ranks=byte_ranks, special_tokens={}
    )
    return "".join(
        sorted(
            set(regex_chars).difference(
                encoding.decode(encoding.encode_ordinary("".join(regex_chars)))
            )
        )
    )


class TreeCodec:
    """Encodes text and decodes ids by tree reduction. Small subtrees repeat, so their results are cached.

    Encodings are stored as packed ids, which use much less memory than tuples. Pre-tokenization
    treats ``unassigned_chars`` as neither letters nor digits.
    """

    def __init__(self, ranks: Mapping[bytes, int], unassigned_chars: str = ""):
        self._unassigned = frozenset(unassigned_chars)
        self._tokens = {rank: token for token, rank in ranks.items()}
        self._packed = {
            token: rank.to_bytes(ID_BYTES, "little") for token, rank in ranks.items()
        }
        self._merged = BoundedCache(
            lambda piece: b"".join(
                map(self._packed.__getitem__, merge_pairs(piece, ranks))
            )
        )
        self._repaired = BoundedCache(
            lambda window: self._merged[self.decode(unpack_ids(window))]
        )
        self._reduced = BoundedCache(self.reduce)
        self._matches = BoundedCache(self._encode_match, max_entries=2**19)

    def encode(self, text: str) -> bytes:
        """Encode text as packed token ids."""
        if len(text) > LEAF_CHARS and (
            boundary := SAFE_BOUNDARY_PATTERN.search(text, len(text) // 2)
        ):
            return self.encode(text[: boundary.start()]) + self.encode(
                text[boundary.start() :]
            )
        return b"".join(map(self._matches.__getitem__, self._split(text)))

    def decode(self, ids: Sequence[int]) -> bytes:
        """Decode token ids to bytes, recursively splitting long sequences."""
        if len(ids) <= LEAF_IDS:
            return b"".join(map(self._tokens.__getitem__, ids))
        middle = len(ids) // 2
        return self.decode(ids[:middle]) + self.decode(ids[middle:])

    def reduce(self, piece: bytes) -> bytes:
        """Encode all or part of one pre-token as packed token ids."""
        if len(piece) <= LEAF_BYTES:
            return self._merged[piece]
        # Split at a power of two so that both halves of a long run of one character stay aligned.
        middle = 1 << (len(piece) - 1).bit_length() - 1
        return self.join(self._reduced[piece[:middle]], self._reduced[piece[middle:]])

    def join(self, left: bytes, right: bytes) -> bytes:
        """Merge two encodings by re-encoding a boundary window, doubling it on each side whose outer token changes."""
        left_width = right_width = ID_BYTES
        while left and right:
            window = left[-left_width:] + right[:right_width]
            reencoded = self._repaired[window]
            left_stable = (
                left_width >= len(left) or reencoded[:ID_BYTES] == window[:ID_BYTES]
            )
            right_stable = (
                right_width >= len(right) or reencoded[-ID_BYTES:] == window[-ID_BYTES:]
            )
            if left_stable and right_stable:
                return left[:-left_width] + reencoded + right[right_width:]
            left_width *= 1 if left_stable else 2
            right_width *= 1 if right_stable else 2
        return left + right

    def _split(self, text: str) -> list[str]:
        if text.isascii() or self._unassigned.isdisjoint(
            text.encode().translate(None, ASCII).decode()
        ):
            return SPLIT_PATTERN.findall(text, concurrent=False)
        masked = "".join(
            REPLACEMENT_CHAR if char in self._unassigned else char for char in text
        )
        return [
            text[match.start() : match.end()]
            for match in SPLIT_PATTERN.finditer(masked)
        ]

    def _encode_match(self, pretoken: str) -> bytes:
        piece = pretoken.encode()
        return self._packed.get(piece) or self.reduce(piece)


def unpack_ids(ids: bytes) -> tuple[int, ...]:
    """Unpack little-endian 32-bit token ids into integers."""
    return struct.unpack(f"<{len(ids) // ID_BYTES}I", ids)
