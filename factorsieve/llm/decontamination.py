"""Benchmark decontamination with an FM-index per training shard.

Each task indexes its documents one shard at a time, runs a backward search for the benchmark's
phrases, locates the matches and merges them into spans. The corpus is never shuffled.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_union,
    col,
    floor,
    length,
    lit,
    pmod,
    sort_array,
    when,
    xxhash64,
    zeroifnull,
)

from factorsieve.llm.arrays import (
    SPANS_TYPE,
    to_list_array,
    to_span_lists,
    span_coverage_mask,
    expand_ranges,
    flatten_span_lists,
    merge_spans,
    run_start_mask,
    find_segment_ids,
)
from factorsieve.llm.fm_index import LocatingIndex, append_terminators
from factorsieve.llm.frames import pack, staged_step, unpack, utf8_bytes
from factorsieve.llm.text import BLOCK_BYTES, NOT_ALPHANUMERIC, WordBatch, blockwise_udf

# All words outside the benchmark vocabulary share one symbol, which keeps the wavelet tree shallow.
_OTHER_WORD, _FIRST_WORD = 1, 2
_ITEM_BUCKETS = 1 << 16


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    text_col: str = "text",
    shard_bytes: int = BLOCK_BYTES,
    broadcast_bytes: int = 8 << 20,
) -> DataFrame:
    """Find the spans of each document that match an item of ``benchmark`` (``item_id``, ``text``).

    Words are runs of letters, digits and non-ASCII characters, with A-Z lower-cased. A phrase is any
    ``window`` consecutive words of an item, or the whole item if it is shorter. Adds ``n_words``;
    ``hit_spans``, the maximal half-open word ranges covered by phrase matches; ``n_hit``, the number of
    words in those spans; and ``item_ids``, the distinct ids of the matched items, as sorted strings.

    Null or empty text has no words in either input. An item with a null id still matches but is omitted
    from ``item_ids``. Rows are processed independently, so duplicates get identical results and document
    ids are ignored. A benchmark larger than ``broadcast_bytes`` is broadcast in chunks of about that
    size, with one pass over the documents per chunk.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    matches_df = pack(
        documents, spans=array().cast(SPANS_TYPE), items=array().cast("array<string>")
    )
    phrases = None
    for items in _iter_benchmark_chunks(benchmark, broadcast_bytes):
        if phrases is not None:
            matches_df = staged_step(matches_df)
            phrases.destroy()
        phrases = documents.sparkSession.sparkContext.broadcast(
            _build_phrases(items, window)
        )
        matches_df = _run_search_pass(
            matches_df, f"row.{text_col}", phrases, shard_bytes
        )
    n_hit = aggregate(
        "spans",
        lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return unpack(
        matches_df,
        n_words=col("n_words"),
        n_hit=n_hit,
        hit_spans=col("spans"),
        item_ids=col("items"),
    )


def remove_contaminated_spans(df: DataFrame, text_col: str = "text") -> DataFrame:
    """Remove the ``hit_spans`` of ``find_contamination`` from each text, preserving all other text and nulls."""
    cleaned_text = blockwise_udf(_remove_spans, "text binary")(
        utf8_bytes(text_col), "hit_spans"
    )["text"].cast("string")
    return df.withColumn(text_col, when(col(text_col).isNotNull(), cleaned_text))


def _iter_benchmark_chunks(
    benchmark: DataFrame, chunk_bytes: int
) -> Iterator[pa.Table]:
    """Yield the distinct benchmark items as one or more Arrow tables of about ``chunk_bytes`` each."""
    items = benchmark.select(
        col("item_id").cast("string"), utf8_bytes("text").alias("text")
    ).distinct()
    items = items.withColumn(
        "bucket", pmod(xxhash64("item_id", "text"), lit(_ITEM_BUCKETS))
    )
    sizes = items.groupBy("bucket").agg(
        F.sum(length("text") + zeroifnull(length("item_id"))).alias("bytes")
    )
    chunk_id = floor(
        (F.sum("bytes").over(Window.orderBy("bucket")) - col("bytes")) / chunk_bytes
    )
    chunks = (
        sizes.withColumn("part", chunk_id)
        .groupBy("part")
        .agg(F.min("bucket"), F.max("bucket"))
        .collect()
    )
    for _, min_bucket, max_bucket in sorted(chunks) or [(0, 0, 0)]:
        yield items.filter(col("bucket").between(min_bucket, max_bucket)).toArrow()


def _tokenise(texts: pa.Array) -> WordBatch:
    return WordBatch(texts, NOT_ALPHANUMERIC, lower_case=True)


def _build_phrases(items: pa.Table, window: int) -> dict:
    """Encode the items' words as symbols and record each phrase's start, end and item index."""
    words = _tokenise(items["text"].combine_chunks())
    codes, vocabulary = words.encoded()
    lengths = np.diff(words.bounds)
    widths = np.minimum(lengths, window)
    item_idx, starts = expand_ranges(
        words.bounds[:-1], lengths - widths + (lengths > 0)
    )
    return {
        "vocabulary": vocabulary,
        "symbols": codes + _FIRST_WORD,
        "starts": starts,
        "ends": starts + widths[item_idx],
        "items": item_idx,
        "item_ids": items["item_id"].combine_chunks(),
    }


def _run_search_pass(
    matches_df: DataFrame, text_col: str, phrases: Broadcast, shard_bytes: int
) -> DataFrame:
    search_udf = blockwise_udf(
        lambda texts, spans: _search_shard(texts, spans, phrases.value),
        f"n_words long, spans {SPANS_TYPE}, items array<string>",
        shard_bytes,
    )
    return matches_df.withColumn(
        "new", search_udf(utf8_bytes(text_col), "spans")
    ).select(
        "row",
        "new.n_words",
        "new.spans",
        sort_array(array_compact(array_union("items", "new.items"))).alias("items"),
    )


def _search_shard(texts: pa.Array, existing_spans: pa.Array, phrases: dict) -> dict:
    words = _tokenise(texts)
    codes = pc.index_in(words.spellings(), phrases["vocabulary"]).fill_null(
        _OTHER_WORD - _FIRST_WORD
    )
    sequence, offsets = append_terminators(codes.to_numpy() + _FIRST_WORD, words.bounds)
    index = LocatingIndex(sequence, len(phrases["vocabulary"]) + _FIRST_WORD)

    low, high = index.search(phrases["symbols"], phrases["starts"], phrases["ends"])
    matches = np.stack(
        (low, high, phrases["ends"] - phrases["starts"], phrases["items"])
    )
    low, high, lengths, item_idx = np.unique(matches[:, low < high], axis=1)
    # Deduplicate phrases so that one shared by many items is located only once.
    distinct_idx = np.flatnonzero(run_start_mask(low, lengths))
    phrase_idx, rows = expand_ranges(low[distinct_idx], (high - low)[distinct_idx])
    positions = index.locate(rows)
    doc_idx = find_segment_ids(positions, offsets)
    starts = positions - offsets[doc_idx]
    hits = (doc_idx, starts, starts + lengths[distinct_idx][phrase_idx])
    spans = merge_spans(
        *map(np.concatenate, zip(hits, flatten_span_lists(existing_spans)))
    )

    doc_idx, phrase_idx = _distinct_pairs(doc_idx, phrase_idx)
    pair_idx, match_idx = expand_ranges(
        distinct_idx[phrase_idx], np.diff(distinct_idx, append=len(low))[phrase_idx]
    )
    doc_idx, item_idx = _distinct_pairs(doc_idx[pair_idx], item_idx[match_idx])
    return {
        "n_words": np.diff(words.bounds),
        "spans": to_span_lists(len(texts), *spans),
        "items": to_list_array(len(texts), doc_idx, phrases["item_ids"].take(item_idx)),
    }


def _distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(np.unique(left << 32 | right), 1 << 32)


def _remove_spans(texts: pa.Array, spans: pa.Array) -> dict:
    words = WordBatch(texts, NOT_ALPHANUMERIC)
    doc_idx, starts, ends = flatten_span_lists(spans)
    first_word = words.bounds[doc_idx] + starts
    last_word = words.bounds[doc_idx] + ends - 1
    keep_mask = ~span_coverage_mask(
        len(words.data), words.first_bytes[first_word], words.end_bytes[last_word]
    )
    data = np.frombuffer(words.data, np.uint8)
    doc_slices = map(slice, words.byte_bounds, words.byte_bounds[1:])
    return {
        "text": pa.array(
            [
                data[doc_slice][keep_mask[doc_slice]].tobytes()
                for doc_slice in doc_slices
            ],
            pa.binary(),
        )
    }
