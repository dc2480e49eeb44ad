"""Word-level substring deduplication, using matching statistics over a compressed FM-index per shard."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from factorsieve.llm.anchors import WindowConfig
from factorsieve.llm.arrays import (
    SPANS_TYPE,
    to_list_array,
    to_span_lists,
    lengths_to_offsets,
    span_coverage_mask,
    expand_ranges,
    first_occurrence_indices,
    merge_spans,
)
from factorsieve.llm.fm_index import FMIndex, append_terminators, build_suffix_array
from factorsieve.llm.frames import unpack
from factorsieve.llm.repeats import RepeatSearch, TaskSizes, find_repeats
from factorsieve.llm.text import WordBatch, blockwise_udf
from factorsieve.llm.wavelet import WaveletTree


def remove_repeated_words(
    documents: DataFrame,
    window: int = 20,
    id_col: str = "doc_id",
    text_col: str = "text",
    sizes: TaskSizes = TaskSizes(),
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that also starts earlier in the corpus.

    Earlier means in a document with a smaller integer id, or at a lower offset in the same one. Words are
    split on ASCII whitespace and compared exactly, and windows are matched against the original input. Adds
    ``n_words``, ``n_removed``, ``removed_spans`` (maximal half-open word ranges) and ``kept_text``
    (the remaining words, joined by single spaces).

    A null or empty text has no words, and no words are removed from a text shorter than a window. Null ids
    sort last. Rows with the same id and text count as one document and get the same result. Different texts
    with the same id are ordered by a hash of the text.
    """
    search = RepeatSearch(
        WindowConfig(
            WordBatch, window, anchor=(2 * window + 4) // 5, within_document=True
        ),
        kernel=lambda shard: _find_matches_in_shard(shard["text"], window),
        sizes=sizes,
    )

    def remove_spans(texts: pa.Array, spans: pa.Array) -> dict:
        words = WordBatch(texts)
        rows, starts, ends = search.merged_spans(spans, words.bounds)
        keep_mask = ~span_coverage_mask(
            len(words), words.bounds[rows] + starts, words.bounds[rows] + ends
        )
        return {
            "n_words": np.diff(words.bounds),
            "n_removed": np.bincount(rows, ends - starts, len(texts)).astype(np.int64),
            "spans": to_span_lists(len(texts), rows, starts, ends),
            "text": pc.binary_join(
                to_list_array(
                    len(texts),
                    words.owners()[keep_mask],
                    words.spellings().filter(keep_mask),
                ),
                b" ",
            ),
        }

    remove_spans_udf = blockwise_udf(
        remove_spans, f"n_words long, n_removed long, spans {SPANS_TYPE}, text binary"
    )
    return unpack(
        find_repeats(documents, search, id_col, text_col).withColumn(
            "cut", remove_spans_udf("text", "spans")
        ),
        n_words=col("cut.n_words"),
        n_removed=col("cut.n_removed"),
        removed_spans=col("cut.spans"),
        kept_text=col("cut.text").cast("string"),
    )


def _find_matches_in_shard(
    passages: pa.Array, min_length: int
) -> tuple[np.ndarray, ...]:
    """Run ``find_long_matches``, reusing the result for a passage's second copy for all later copies."""
    first_indices = first_occurrence_indices(passages)
    is_duplicate = first_indices < np.arange(len(first_indices))
    search_rows, inverse = np.unique(
        first_occurrence_indices(pa.array(2 * first_indices + is_duplicate)),
        return_inverse=True,
    )
    match_rows, starts, ends = merge_spans(
        *find_long_matches(WordBatch(passages.take(search_rows)), min_length)
    )
    counts = np.bincount(match_rows, minlength=len(search_rows))
    rows, span_indices = expand_ranges(
        lengths_to_offsets(counts)[inverse], counts[inverse]
    )
    return rows, starts[span_indices], ends[span_indices]


def find_long_matches(passages: WordBatch, min_length: int) -> tuple[np.ndarray, ...]:
    """Return (rows, starts, ends) for spans of at least ``min_length`` words that occur in an earlier passage.

    Runs a backward search over all passages at once. The matching statistic at a position is the length
    of the longest phrase that ends there and occurs earlier. A long match covers every window inside it,
    so the search skips to the first window that extends beyond the match.
    """
    token_ids, vocabulary = passages.encoded()
    sequence, bounds = append_terminators(token_ids + 1, passages.bounds)
    index = _FirstOccurrenceIndex(sequence, bounds, len(vocabulary) + 1)

    matches = [np.zeros((3, 0), np.int64)]
    rows = np.flatnonzero(np.diff(passages.bounds) >= min_length)
    starts = ends = np.diff(passages.bounds)[rows]
    ranges = index.empty_phrases(len(rows))
    while len(rows):
        occurrences = ranges[1] - ranges[0]
        ranges = index.prepend(sequence[bounds[rows] + starts - 1], ranges)
        can_extend = (starts > 0) & (ranges[1] - ranges[0] > 1)
        # If a phrase's occurrence count is unchanged, it still has its earlier match and needs no recheck.
        to_check = np.flatnonzero(can_extend & (ranges[1] - ranges[0] < occurrences))
        can_extend[to_check] = (
            index.earliest_passage(ranges.take(to_check, axis=1)) < rows[to_check]
        )
        matches.append(
            np.stack((rows, starts, ends)).compress(
                ~can_extend & (ends - starts >= min_length), axis=1
            )
        )

        ends = np.where(can_extend, ends, np.minimum(ends, starts + min_length) - 1)
        starts = np.where(can_extend, starts - 1, ends)
        ranges = np.where(can_extend, ranges, index.empty_phrases(1))
        is_active = ends >= min_length
        rows, starts, ends, ranges = (
            values.compress(is_active, axis=-1)
            for values in (rows, starts, ends, ranges)
        )
    return tuple(np.concatenate(matches, axis=1))


class _FirstOccurrenceIndex(FMIndex):
    """An FM-index with a second wavelet tree over the passage index of each sorted suffix."""

    def __init__(self, sequence: np.ndarray, bounds: np.ndarray, alphabet_size: int):
        suffix_array = build_suffix_array(sequence)
        super().__init__(sequence, suffix_array, alphabet_size)
        n_passages = len(bounds) - 1
        self._passages = WaveletTree(
            np.repeat(np.arange(n_passages), np.diff(bounds))[suffix_array], n_passages
        )

    def earliest_passage(self, ranges: np.ndarray) -> np.ndarray:
        return self._passages.smallest(ranges)
