"""Byte-level substring deduplication across documents, using a suffix array per shard."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from factorsieve.llm.anchors import WindowConfig
from factorsieve.llm.arrays import (
    SPANS_TYPE,
    to_span_lists,
    lengths_to_offsets,
    span_coverage_mask,
    expand_ranges,
    merge_spans,
    run_start_mask,
    run_start_indices,
)
from factorsieve.llm.frames import unpack
from factorsieve.llm.repeats import RepeatSearch, TaskSizes, find_repeats
from factorsieve.llm.suffix_sort import sort_suffixes
from factorsieve.llm.text import ByteBatch, blockwise_udf


def remove_repeated_bytes(
    documents: DataFrame,
    window: int = 50,
    id_col: str = "doc_id",
    text_col: str = "text",
    sizes: TaskSizes = TaskSizes(),
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive UTF-8 bytes that also occurs in a document with a smaller id.

    Matches never cross document boundaries, repeats within one document are kept, and windows are matched
    against the original input. Adds ``n_bytes``, ``n_removed``, ``removed_spans`` (maximal half-open byte
    ranges) and ``kept_bytes``, which is binary because a span may end inside a character.

    A null text is treated as empty, and a text shorter than a window is unchanged. Ids are integers, and nulls
    sort last. Rows with the same id are not deduplicated against each other, so duplicate rows get the same result.
    """
    search = RepeatSearch(
        WindowConfig(
            ByteBatch, window, anchor=(window + 1) // 2, within_document=False
        ),
        kernel=lambda shard: find_repeated_windows(shard, window),
        sizes=sizes,
    )

    def remove_spans(texts: pa.Array, spans: pa.Array) -> dict:
        batch = ByteBatch(texts)
        rows, starts, ends = search.merged_spans(spans, batch.bounds)
        remove_mask = span_coverage_mask(
            len(batch.data), batch.bounds[rows] + starts, batch.bounds[rows] + ends
        )
        n_removed = np.bincount(rows, ends - starts, len(texts)).astype(np.int64)
        offsets = (batch.bounds - lengths_to_offsets(n_removed)).astype(np.int32)
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(batch.symbols()[~remove_mask]),
        ]
        return {
            "n_bytes": np.diff(batch.bounds),
            "n_removed": n_removed,
            "spans": to_span_lists(len(texts), rows, starts, ends),
            "kept": pa.Array.from_buffers(pa.binary(), len(texts), buffers),
        }

    remove_spans_udf = blockwise_udf(
        remove_spans, f"n_bytes long, n_removed long, spans {SPANS_TYPE}, kept binary"
    )
    return unpack(
        find_repeats(documents, search, id_col, text_col).withColumn(
            "cut", remove_spans_udf("text", "spans")
        ),
        n_bytes=col("cut.n_bytes"),
        n_removed=col("cut.n_removed"),
        removed_spans=col("cut.spans"),
        kept_bytes=col("cut.kept"),
    )


def find_repeated_windows(shard: pa.RecordBatch, window: int) -> tuple[np.ndarray, ...]:
    """Return (rows, starts, ends) for the passage spans covered by windows that also occur under a smaller id.

    Equal strings are adjacent in a suffix array, and the stable sort puts the smallest id first in each
    run. A first pass sorts only the suffixes at passage starts to find whole-passage duplicates, so only
    the remaining passages need a suffix at every byte.
    """
    all_rows = np.arange(shard.num_rows)
    lengths = pc.binary_length(shard["text"]).to_numpy().astype(np.int64)
    full_matches = _matches_smaller_id(
        shard, all_rows, np.zeros_like(all_rows), lengths
    )

    candidates = np.delete(all_rows, full_matches)
    ids = shard["id"].to_numpy()[candidates]
    group_starts = run_start_indices(
        run_start_mask(shard["route"].to_numpy()[candidates])
    )
    candidates = candidates[
        np.isin(group_starts, group_starts[ids > ids[group_starts]])
    ]
    rows, starts = expand_ranges(
        np.zeros_like(candidates), lengths[candidates] - window + 1
    )
    window_matches = _matches_smaller_id(
        shard.take(candidates), rows, starts, np.full(len(rows), window)
    )
    return merge_spans(
        np.append(full_matches, candidates[rows[window_matches]]),
        np.append(np.zeros_like(full_matches), starts[window_matches]),
        np.append(lengths[full_matches], starts[window_matches] + window),
    )


def _matches_smaller_id(
    shard: pa.RecordBatch, rows: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return the indices of the given substrings that duplicate one with a smaller id."""
    passages = ByteBatch(shard["text"])
    starts = passages.bounds[rows] + starts
    order, lcp = sort_suffixes(
        passages.symbols(), starts, starts + lengths, shard["route"].to_numpy()[rows]
    )
    ids = shard["id"].to_numpy()[rows[order]]
    return order[ids > ids[run_start_indices(lcp < lengths[order])]]
