"""Find repeated windows by sharding a corpus so that identical windows are co-located.

A per-shard index normally either misses cross-shard repeats or must be queried with the whole corpus.
Here a shard is a range of anchor hashes instead of a set of documents (see ``anchors``). Every window
is indexed and searched in one shard only, so the work is linear and the result is still exact:

1. Exact duplicate texts are excluded, and anchors are counted over the rest.
2. Passages that share an anchor are sorted by anchor and split into shards of bounded size.
3. The caller's kernel finds the repeats within each shard.
4. The resulting spans are grouped by document.

To handle skew, the passages of a hot anchor are split into single windows, each partitioned by its own
hash, and identical windows are combined before the shuffle. No phrase, however common, can overload a task.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    length,
    lit,
    sha2,
    unhex,
    xxhash64,
)

from factorsieve.llm.anchors import (
    Passages,
    WindowConfig,
    compute_anchor_keys,
    count_anchors,
    get_shared_passages,
)
from factorsieve.llm.arrays import (
    SPANS_TYPE,
    RangeHasher,
    to_span_lists,
    expand_ranges,
    first_occurrence_indices,
    flatten_list_array,
    flatten_span_lists,
    merge_spans,
    run_start_mask,
    mix64,
)
from factorsieve.llm.frames import (
    pack,
    materialise_with_cleanup,
    staged_step,
    utf8_bytes,
)
from factorsieve.llm.packed_records import PackedRecords
from factorsieve.llm.text import BLOCK_BYTES, iter_block_slices
from factorsieve.session import get_shuffle_partitions

_DOCUMENT_KEY = ["id", "fingerprint"]
_MAX_ID = (1 << 63) - 1
_PASSAGE_BATCH_SIZE = 1 << 16
_SPAN_RECORDS = PackedRecords(
    ids="<i8", fingerprints="<i8", starts="<i4", lengths="<i4"
)

# A kernel takes a shard's passages (``route``, ``id``, ``text``), sorted by route and then by corpus position.
# Identical windows have the same route. It returns spans: the passage's row index, and start and end offsets in it.
Kernel = Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class TaskSizes:
    """Per-task size limits. These affect memory use and load balancing, but never the result."""

    shard_bytes: int = BLOCK_BYTES
    anchors_per_bucket: int = 1_000_000
    hot_above: int = 4000
    # The most frequent hot anchors are broadcast, at eight bytes each. Passages of the rest are shuffled unsplit.
    max_hot_anchors: int = 1_000_000


@dataclass(frozen=True)
class RepeatSearch:
    """A search for windows that also occur in a document with a smaller id, or earlier in the same document."""

    windowing: WindowConfig
    kernel: Kernel
    sizes: TaskSizes

    def merged_spans(
        self, spans: pa.Array, offsets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return a block's maximal repeated spans. Null marks an exact duplicate text, where every window repeats."""
        lengths = np.diff(offsets)
        duplicates = np.flatnonzero(
            spans.is_null().to_numpy(zero_copy_only=False)
            & (lengths >= self.windowing.length)
        )
        full_spans = (duplicates, np.zeros_like(duplicates), lengths[duplicates])
        return merge_spans(
            *map(np.concatenate, zip(flatten_span_lists(spans), full_spans))
        )

    def route(
        self, batches: Iterator[pa.RecordBatch], hot_keys: np.ndarray, num_buckets: int
    ) -> Iterator[pa.RecordBatch]:
        """Extract the marked passages for the shuffle. Known repeats are emitted with null text."""
        for block in (
            batch[rows]
            for batch in batches
            for rows in iter_block_slices(batch["text"])
        ):
            router = _BlockRouter(block, self.windowing)
            marked = router.marked_passages()
            for offset in range(0, len(marked.starts), _PASSAGE_BATCH_SIZE):
                passages = marked.take(slice(offset, offset + _PASSAGE_BATCH_SIZE))
                keys = compute_anchor_keys(passages.hashes, num_buckets)
                is_hot = np.searchsorted(hot_keys, keys, "right") > np.searchsorted(
                    hot_keys, keys
                )
                yield router.with_text(passages.take(~is_hot))
                if is_hot.any():
                    yield from router.as_single_windows(passages.take(is_hot))

    def search_partition(
        self, batches: Iterator[pa.RecordBatch], num_buckets: int
    ) -> Iterator[pa.RecordBatch]:
        """Run the kernel on a sorted partition, one shard at a time."""
        carryover = []
        for batch in _rebatch(batches, self.sizes.shard_bytes):
            known_repeats = batch.filter(batch["text"].is_null())
            yield _pack_spans(
                known_repeats,
                known_repeats["start"].to_numpy(),
                known_repeats["end"].to_numpy(),
                num_buckets,
            )
            shard = _drop_consecutive_duplicates(
                pa.concat_batches([*carryover, batch.drop_null()]),
                *_DOCUMENT_KEY,
                "start",
            )
            if shard.num_rows:
                rows, starts, ends = self.kernel(shard)
                passage_starts, passage_ends = (
                    shard[name].to_numpy()[rows] for name in ("start", "end")
                )
                is_merged = (
                    passage_ends - passage_starts
                    > pc.binary_length(shard["text"]).to_numpy()[rows]
                )
                ends = np.where(is_merged, passage_ends, passage_starts + ends)
                yield _pack_spans(
                    shard.select(_DOCUMENT_KEY).take(rows),
                    passage_starts + starts,
                    ends,
                    num_buckets,
                )
                # The last route may continue in the next shard, so carry over the first occurrence of each of its texts.
                last_route = shard.filter(pc.equal(shard["route"], shard["route"][-1]))
                carryover = [
                    last_route.take(
                        np.unique(first_occurrence_indices(last_route["text"]))
                    )
                ]


def find_repeats(
    documents: DataFrame, search: RepeatSearch, id_col: str, text_col: str
) -> DataFrame:
    """Return each packed row with its ``text`` as bytes and its ``spans``, to be read with ``search.merged_spans``."""
    packed = pack(
        documents,
        id=coalesce(col(id_col).cast("long"), lit(_MAX_ID)),
        fingerprint=xxhash64(utf8_bytes(text_col)),
    )
    text = utf8_bytes(f"row.{text_col}").alias("text")
    spans = materialise_with_cleanup(
        lambda: _find_spans_in_originals(packed.select(*_DOCUMENT_KEY, text), search)
    )
    return packed.join(spans, _DOCUMENT_KEY, "left").select("row", text, "spans")


def _find_spans_in_originals(texts: DataFrame, search: RepeatSearch) -> DataFrame:
    spark = texts.sparkSession
    originals = staged_step(
        texts.groupBy("fingerprint", unhex(sha2("text", 256)).alias("digest"))
        .agg(F.min("id").alias("id"), F.sum(length("text")).alias("bytes"))
        .drop("digest")
    )
    max_anchors = search.windowing.most_passages(
        originals.agg(F.sum("bytes")).first()[0] or 0
    )
    num_buckets = max(
        max_anchors // search.sizes.anchors_per_bucket + 1,
        get_shuffle_partitions(spark),
    )
    anchor_counts = staged_step(
        count_anchors(
            texts.drop("id"), search.windowing, num_buckets, search.sizes.hot_above
        )
    )
    ranked_hot_keys = (
        anchor_counts.filter("hot_key IS NOT NULL")
        .orderBy(desc("count"), "hot_key")
        .select("hot_key")
    )
    hot_keys = spark.sparkContext.broadcast(
        np.sort(
            ranked_hot_keys.limit(search.sizes.max_hot_anchors)
            .toArrow()["hot_key"]
            .to_numpy()
        )
    )

    shared_passages = get_shared_passages(anchor_counts).join(
        originals.drop("bytes"), "fingerprint"
    )
    passage_schema = (
        "route long, id long, fingerprint long, start int, end int, text binary"
    )
    repeated_spans = (
        texts.join(shared_passages, _DOCUMENT_KEY)
        .mapInArrow(
            lambda batches: search.route(batches, hot_keys.value, num_buckets),
            passage_schema,
        )
        .repartition("route")
        .sortWithinPartitions("route", *_DOCUMENT_KEY, "start")
        .mapInArrow(
            lambda batches: search.search_partition(batches, num_buckets),
            _SPAN_RECORDS.schema,
        )
        .groupBy("bucket")
        .applyInArrow(
            _group_spans_by_document, f"id long, fingerprint long, spans {SPANS_TYPE}"
        )
    )
    return originals.join(repeated_spans, _DOCUMENT_KEY, "left").select(
        *_DOCUMENT_KEY, coalesce("spans", array()).alias("spans")
    )


class _BlockRouter:
    """Builds the rows used to shuffle one block's passages to their shards."""

    def __init__(self, block: pa.RecordBatch, windowing: WindowConfig):
        self._block = _drop_consecutive_duplicates(
            block.sort_by([(name, "ascending") for name in _DOCUMENT_KEY]),
            *_DOCUMENT_KEY,
        )
        self._windowing = windowing
        self._units = windowing.units(self._block["text"])
        self._symbols = self._units.symbols()
        self._ids, self._fingerprints = (
            self._block[name].to_numpy() for name in _DOCUMENT_KEY
        )

    def marked_passages(self) -> Passages:
        passages = self._windowing.passages(self._symbols, self._units.bounds)
        doc_indices, starts = flatten_list_array(self._block["starts"])
        return passages.take(
            np.isin(
                passages.starts,
                self._units.bounds[doc_indices] + starts.to_numpy(),
                kind="table",
            )
        )

    def with_text(self, passages: Passages) -> pa.RecordBatch:
        return self._rows(passages, self._units.cut(passages.starts, passages.ends))

    def as_single_windows(self, passages: Passages) -> Iterator[pa.RecordBatch]:
        passages, repeats = self._combine(passages)
        yield repeats
        window_length = self._windowing.length
        passage_lengths = passages.ends - passages.starts
        rows, positions = expand_ranges(passages.starts, passage_lengths)
        window_offsets = np.flatnonzero(
            positions + window_length <= passages.ends[rows]
        )
        hashes = mix64(
            RangeHasher(self._symbols[positions]).between(
                window_offsets, window_offsets + window_length
            )
        )
        starts = positions[window_offsets]
        windows, repeats = self._combine(
            Passages(
                passages.owners[rows[window_offsets]],
                starts,
                starts + window_length,
                hashes,
            )
        )
        yield repeats

        # Identical windows that overlap in one document get the same result, so merge them into one row.
        first_indices = first_occurrence_indices(
            self._units.cut(windows.starts, windows.ends)
        )
        representatives, starts, ends = merge_spans(
            first_occurrence_indices(pa.array(first_indices << 32 | windows.owners)),
            *windows[1:3],
        )
        merged = windows.take(representatives)._replace(starts=starts, ends=ends)
        yield self._rows(merged, self._units.cut(starts, starts + window_length))

    def _combine(self, passages: Passages) -> tuple[Passages, pa.RecordBatch]:
        """Deduplicate passages locally, returning the non-repeated passages and null-text rows for the repeats."""
        first_indices = first_occurrence_indices(
            self._units.cut(passages.starts, passages.ends)
        )
        sort_keys = (
            passages.starts
            if self._windowing.within_document
            else self._ids[passages.owners]
        )
        is_repeat = sort_keys > sort_keys[first_indices]
        doc_indices, starts, ends = merge_spans(*passages.take(is_repeat)[:3])
        arbitrary_routes = (self._fingerprints[doc_indices] ^ starts).view(np.uint64)
        repeats = self._rows(
            Passages(doc_indices, starts, ends, arbitrary_routes),
            pa.nulls(len(doc_indices), pa.binary()),
        )
        return passages.take(~is_repeat), repeats

    def _rows(self, passages: Passages, texts: pa.Array) -> pa.RecordBatch:
        offsets = self._units.bounds[passages.owners]
        return pa.record_batch(
            {
                "route": passages.hashes.view(np.int64),
                "id": self._ids[passages.owners],
                "fingerprint": self._fingerprints[passages.owners],
                "start": (passages.starts - offsets).astype(np.int32),
                "end": (passages.ends - offsets).astype(np.int32),
                "text": texts,
            }
        )


def _drop_consecutive_duplicates(
    batch: pa.RecordBatch, *key_cols: str
) -> pa.RecordBatch:
    return batch.filter(run_start_mask(*(batch[name].to_numpy() for name in key_cols)))


def _rebatch(
    batches: Iterator[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches of approximately ``target_bytes`` bytes."""
    pending, pending_bytes = [], 0
    for chunk in (
        batch[rows]
        for batch in batches
        for rows in iter_block_slices(batch["text"], target_bytes)
    ):
        pending.append(chunk)
        pending_bytes += chunk.nbytes
        if pending_bytes >= target_bytes:
            yield pa.concat_batches(pending)
            pending, pending_bytes = [], 0
    if pending:
        yield pa.concat_batches(pending)


def _pack_spans(
    documents: pa.RecordBatch, starts: np.ndarray, ends: np.ndarray, num_buckets: int
) -> pa.RecordBatch:
    ids, fingerprints = (documents[name].to_numpy() for name in _DOCUMENT_KEY)
    return _SPAN_RECORDS.pack(
        fingerprints % num_buckets, ids, fingerprints, starts, ends - starts
    )


def _group_spans_by_document(found: pa.Table) -> pa.Table:
    ids, fingerprints, starts, lengths = _SPAN_RECORDS.unpack(found)
    ends = starts + lengths
    order = np.lexsort((fingerprints, ids))
    is_doc_start = run_start_mask(ids[order], fingerprints[order])
    spans = to_span_lists(
        np.count_nonzero(is_doc_start),
        *merge_spans(np.cumsum(is_doc_start) - 1, starts[order], ends[order]),
    )
    return pa.table(
        {
            "id": ids[order[is_doc_start]],
            "fingerprint": fingerprints[order[is_doc_start]],
            "spans": spans,
        }
    )
