"""Batches of texts stored as flat byte or word arrays for vectorised processing."""

import string
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from factorsieve.llm.arrays import (
    lengths_to_offsets,
    expand_ranges,
    run_start_mask,
    mix64,
)

# Target size of the text blocks passed to kernels. Texts are never split, so a long text produces a larger block.
BLOCK_BYTES = 2 << 20

# Word separators: ASCII whitespace, or all non-alphanumeric ASCII characters.
WHITE_SPACE = string.whitespace.encode()
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def iter_block_slices(
    texts: pa.Array, block_bytes: int = BLOCK_BYTES
) -> Iterator[slice]:
    """Split the rows into contiguous slices of about ``block_bytes`` of text each."""
    offsets = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[:-1]
    boundaries = [
        *np.flatnonzero(run_start_mask(offsets // block_bytes)).tolist(),
        len(texts),
    ]
    return map(slice, boundaries, boundaries[1:])


def blockwise_udf(
    kernel: Callable[..., dict[str, np.ndarray | pa.Array]],
    fields: str,
    block_bytes: int = BLOCK_BYTES,
) -> Callable[..., Column]:
    """Wrap ``kernel`` in a blockwise Arrow UDF returning a struct of ``fields``. The first column must be the text."""

    def apply(*columns: pa.Array) -> pa.Array:
        results = (
            kernel(*(column[rows] for column in columns))
            for rows in iter_block_slices(columns[0], block_bytes)
        )
        return pa.concat_arrays(
            [pa.record_batch(result).to_struct_array() for result in results]
        )

    return arrow_udf(apply, f"struct<{fields}>")


class ByteBatch:
    """The concatenated bytes of a batch of texts. Text ``i`` spans bytes ``bounds[i]:bounds[i + 1]``."""

    def __init__(self, texts: pa.Array):
        self.data = b"".join(texts.to_numpy(zero_copy_only=False))
        self.bounds = lengths_to_offsets(pc.binary_length(texts).to_numpy())

    def symbols(self) -> np.ndarray:
        return np.frombuffer(self.data, np.uint8)

    def cut(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        return _slice_bytes(self.data, starts, ends)


class WordBatch:
    """The concatenated words of a batch of texts. Text ``i`` spans words ``bounds[i]:bounds[i + 1]``."""

    def __init__(
        self, texts: pa.Array, separators: bytes = WHITE_SPACE, lower_case: bool = False
    ):
        byte_batch = ByteBatch(texts)
        self.data = byte_batch.data.lower() if lower_case else byte_batch.data
        is_word_byte = np.frombuffer(
            self.data.translate(bytes(code not in separators for code in range(256))),
            bool,
        )
        continues_word = np.zeros(len(is_word_byte) + 1, bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[byte_batch.bounds] = False
        self.first_bytes = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        self.end_bytes = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        self.byte_bounds = byte_batch.bounds
        self.bounds = np.searchsorted(self.first_bytes, byte_batch.bounds)

    def __len__(self) -> int:
        return len(self.first_bytes)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def spellings(self) -> pa.Array:
        # View the buffer as a binary array of alternating separator runs and words.
        offsets = np.zeros(2 * len(self) + 1, np.int32)
        offsets[1::2], offsets[2::2] = self.first_bytes, self.end_bytes
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.binary(), 2 * len(self), buffers).take(
            np.arange(1, 2 * len(self), 2)
        )

    def encoded(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words and return their indices and the batch-local vocabulary."""
        encoded = self.spellings().dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary

    def symbols(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is consistent across batches."""
        uint64_view = np.ndarray(len(self.data), "<u8", self.data + bytes(8), strides=1)

        def hash_chunks(starts: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            """Hash up to eight bytes from each start, together with the number of bytes remaining in the word."""
            chunks = uint64_view[starts] & _LOW_BYTE_MASKS.take(remaining, mode="clip")
            return mix64(mix64(chunks) + remaining.view(np.uint64))

        lengths = self.end_bytes - self.first_bytes
        hashes = hash_chunks(self.first_bytes, lengths)
        long_words = np.flatnonzero(lengths > 8)
        rows, chunk_indices = expand_ranges(
            np.ones_like(long_words), (lengths[long_words] - 1) >> 3
        )
        rows = long_words[rows]
        np.add.at(
            hashes,
            rows,
            hash_chunks(
                self.first_bytes[rows] + 8 * chunk_indices,
                lengths[rows] - 8 * chunk_indices,
            ),
        )
        return hashes

    def cut(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        return _slice_bytes(
            self.data, self.first_bytes[starts], self.end_bytes[ends - 1]
        )


def _slice_bytes(data: bytes, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    return pa.array(
        [data[start:end] for start, end in zip(starts.tolist(), ends.tolist())],
        pa.binary(),
    )
