"""Arrow batch utilities for Spark tasks: text chunking, tokenization and ragged arrays."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import SparkSession
from pyspark.sql.functions import arrow_udf

CHUNK_BYTES = 1 << 20

WHITE_SPACE = b" \t\n\v\f\r"
DIGITS = b"0123456789"
LETTERS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
NON_ASCII = bytes(range(128, 256))


def text_udf(
    func: Callable[..., pa.Array], return_type: str, size: int = CHUNK_BYTES
) -> Callable:
    """Create an Arrow UDF of SQL type ``return_type`` that applies ``func`` to each chunk.

    The first argument is the text column. Any other columns are split at the same row boundaries.
    """

    def apply(texts: pa.Array, *others: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(*chunk) for chunk in chunks(texts, *others, size=size)]
        )

    apply.__name__ = getattr(func, "__name__", "compute")
    return arrow_udf(apply, return_type)


def chunks(
    texts: pa.Array, *others: pa.Array, size: int = CHUNK_BYTES
) -> Iterator[tuple[pa.Array, ...]]:
    """Yield chunks of whole rows, each containing about ``size`` bytes of text.

    Texts are cast to UTF-8 bytes, and null texts become empty byte strings.
    """
    texts = texts.cast(pa.binary()).fill_null(b"")
    split_indices = np.flatnonzero(np.diff(_offsets(texts)[:-1] // size)) + 1
    for start, end in zip([0, *split_indices], [*split_indices, len(texts)]):
        yield tuple(column[start:end] for column in (texts, *others))


def broadcast_factory[Built](
    spark: SparkSession, factory: Callable[..., Built], *args: Any
) -> Callable[[], Built]:
    """Broadcast ``args`` and return a getter that calls ``factory`` once per Python worker.

    The arguments must be plain data of bounded size. Each worker caches the resulting object for
    as long as its tasks use the broadcast variable.
    """
    broadcast = spark.sparkContext.broadcast({"arguments": args})

    def get_or_create() -> Built:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = factory(*cache["arguments"])
        return cache["built"]

    return get_or_create


def byte_classes(*groups: bytes, others: int = 0) -> bytes:
    """Build a lookup table mapping each byte to its zero-based group index, or else ``others``."""
    class_by_byte = {
        byte: class_id for class_id, group in enumerate(groups) for byte in group
    }
    return bytes(class_by_byte.get(byte, others) for byte in range(256))


WHITE_SPACE_CLASSES = byte_classes(WHITE_SPACE, others=1)
ALPHANUMERIC_CLASSES = byte_classes(b"", DIGITS + LETTERS + NON_ASCII)


@dataclass(frozen=True)
class Words:
    """The tokens of a chunk, in order. Text ``i`` spans tokens ``bounds[i]:bounds[i + 1]``.

    ``starts`` holds each token's byte offset within the chunk.
    """

    values: pa.Array
    bounds: np.ndarray
    starts: np.ndarray

    def distinct(self) -> tuple[list[bytes], np.ndarray]:
        """Return the vocabulary of distinct tokens and each token's index into it."""
        encoded = self.values.dictionary_encode()
        return encoded.dictionary.to_numpy(False).tolist(), encoded.indices.to_numpy()

    def hashed(self) -> tuple[np.ndarray, np.ndarray]:
        """Like :meth:`distinct`, but replace each vocabulary entry with its 64-bit hash."""
        vocabulary, indices = self.distinct()
        return (
            np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64),
            indices,
        )


def split_words(
    texts: pa.Array,
    class_table: bytes,
    lower: bool = False,
    apart: Callable = np.not_equal,
) -> Words:
    """Tokenize texts by byte class, dropping segments that start with a class 0 byte.

    Texts are split wherever ``apart`` is true for the classes of two adjacent bytes.
    ``lower`` lowercases ASCII letters only.
    """
    data, offsets = flatten_binary_array(texts)
    class_ids = np.frombuffer(data.translate(class_table), np.uint8)
    is_boundary = np.ones(len(class_ids) + 1, bool)
    is_boundary[1:-1] = apart(class_ids[:-1], class_ids[1:])
    is_boundary[offsets] = True
    bounds = np.flatnonzero(is_boundary)
    is_token = class_ids[bounds[:-1]] != 0
    buffers = [
        None,
        *map(pa.py_buffer, (bounds.astype(np.int32), data.lower() if lower else data)),
    ]
    segments = pa.Array.from_buffers(pa.binary(), len(is_token), buffers)
    starts = bounds[:-1][is_token]
    return Words(segments.filter(is_token), np.searchsorted(starts, offsets), starts)


def flatten_binary_array(values: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes of a binary array and its zero-based value offsets."""
    offsets = _offsets(values)
    data = memoryview(values.buffers()[2] or b"")[offsets[0] : offsets[-1]]
    return bytes(data), offsets - offsets[0]


def _offsets(values: pa.Array) -> np.ndarray:
    return np.frombuffer(
        values.buffers()[1], np.int32, len(values) + 1, 4 * values.offset
    )


def flatten_list_array(list_array: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a list array's flattened values and row offsets, treating null lists as empty."""
    sizes = list_array.value_lengths().fill_null(0).to_numpy()
    return list_array.flatten().to_numpy(zero_copy_only=False), sizes_to_offsets(sizes)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges defined by ``starts`` and ``sizes``."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build a list array from flat values and row offsets."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to a list array with one list per row."""
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def list_array_to_matrix(array: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert a list array to a matrix. This is the inverse of :func:`matrix_to_list_array`."""
    array = array.combine_chunks() if isinstance(array, pa.ChunkedArray) else array
    return array.flatten().to_numpy().reshape(len(array), width)


def records(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Build a struct array from named columns."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
