"""Near-duplicate clustering using MinHash LSH buckets and star-shaped candidate edges.

Documents with identical shingle sets are deduplicated first. In every LSH bucket, each member is then
compared with the bucket's centre (its smallest id), so a bucket of n costs n - 1 comparisons. This alone
would miss an edge between two members when one is not similar to the centre, so each member still
outside the centre's cluster becomes the centre of another star. These comparisons run in tiles of
bounded size, which emit only the edges that merge two clusters rather than a row per pair.
Every join on a shingle set, bucket or centre is salted, because these keys can be heavily skewed.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    expr,
    first,
    greatest,
    least,
    min_by,
    size,
    to_json,
    xxhash64,
    zeroifnull,
)

from factorsieve.llm.arrays import to_list_array, lengths_to_offsets, expand_ranges
from factorsieve.llm.frames import (
    pack,
    materialise_with_cleanup,
    staged_step,
    unpack,
    utf8_bytes,
)
from factorsieve.llm.minhash import MinHasher
from factorsieve.llm.text import blockwise_udf
from factorsieve.operators.components import connected_components
from factorsieve.operators.skew import join_salted


def find_near_duplicates(
    documents: DataFrame,
    hasher: MinHasher = MinHasher(),
    similarity: float = 0.8,
    id_col: str = "doc_id",
    text_col: str = "text",
    block_shingles: int = 250_000,
) -> DataFrame:
    """Cluster documents into connected components, linking pairs with Jaccard similarity >= ``similarity``.

    Text is split on ASCII whitespace with A-Z lower-cased, and a text shorter than a shingle counts as one
    shingle. Every edge is verified on the full shingle sets. Adds ``n_shingles``, ``component_id`` (the
    smallest integer id in the component) and ``kept`` (whether that is the row's own id).

    Null texts and texts without words never match. Neither do rows with a null id, which are kept with a
    null component. Rows that share an id are treated as one document and can match on any of their texts.
    """
    packed, clusters = _pack_and_cluster(
        documents, hasher, similarity, id_col, text_col, block_shingles
    )
    join_condition = packed["id"].eqNullSafe(clusters["node"]) & (
        packed["fingerprint"] == clusters["fingerprint"]
    )
    return unpack(
        packed.join(clusters, join_condition),
        n_shingles=col("size"),
        component_id=coalesce("root", "id"),
        kept=col("root").isNull(),
    )


def remove_near_duplicates(
    documents: DataFrame,
    hasher: MinHasher = MinHasher(),
    similarity: float = 0.8,
    id_col: str = "doc_id",
    text_col: str = "text",
    block_shingles: int = 250_000,
) -> DataFrame:
    """Return the rows that ``find_near_duplicates`` marks as kept, with the input columns unchanged.

    Rows with the same id and text (including nulls) are deduplicated, using the other columns as a tie-breaker.
    """
    packed, clusters = _pack_and_cluster(
        documents, hasher, similarity, id_col, text_col, block_shingles
    )
    join_keys = ["id", "fingerprint"]
    duplicates = clusters.filter("root IS NOT NULL").withColumnRenamed("node", "id")
    # Partial aggregation deduplicates within each task before the shuffle, and the join reuses that shuffle.
    deduplicated = packed.groupBy(join_keys).agg(
        min_by("row", xxhash64(to_json("row"))).alias("row")
    )
    return unpack(deduplicated.join(duplicates, join_keys, "left_anti"))


def _pack_and_cluster(
    documents: DataFrame,
    hasher: MinHasher,
    similarity: float,
    id_col: str,
    text_col: str,
    block_shingles: int,
) -> tuple[DataFrame, DataFrame]:
    threshold = Fraction(str(similarity))
    if not 0 < threshold <= 1:
        raise ValueError("the similarity must be above 0 and at most 1")
    packed = pack(
        documents,
        id=col(id_col).cast("long"),
        fingerprint=xxhash64(utf8_bytes(text_col)),
    )
    texts = packed.select(
        "id", "fingerprint", utf8_bytes(f"row.{text_col}").alias("text")
    )
    return packed, materialise_with_cleanup(
        lambda: _cluster_texts(texts, hasher, threshold, block_shingles)
    )


def _cluster_texts(
    texts: DataFrame, hasher: MinHasher, threshold: Fraction, block_shingles: int
) -> DataFrame:
    """Return each distinct row's shingle count (``size``) and cluster ``root``, which is null for the root itself."""
    signature_udf = blockwise_udf(
        lambda block: _compute_signatures(block, hasher),
        "size long, digest binary, bands array<long>",
    )
    signatures = staged_step(
        texts.withColumn("signed", signature_udf("text")).select(
            "id", "fingerprint", "signed.*"
        )
    )
    eligible = signatures.filter("id IS NOT NULL AND size > 0")
    distinct_signatures = staged_step(
        eligible.groupBy("digest", "size").agg(
            F.min("id").alias("id"),
            first("bands").alias("bands"),
            count("*").alias("count"),
        )
    )
    originals = staged_step(
        distinct_signatures.filter("count > 1").selectExpr(
            "digest", "id AS original", "count"
        )
    )
    duplicate_edges = join_salted(
        eligible, originals, "digest", spread="id", counts=originals
    ).select("id", "original")

    banded = distinct_signatures.select("id", "size", explode("bands").alias("band"))
    buckets = staged_step(
        banded.groupBy("band")
        .agg(F.min("id").alias("centre"), count("*").alias("count"))
        .filter("count > 1")
    )
    members = staged_step(
        join_salted(banded, buckets, "band", spread="id", counts=buckets)
    )

    shingle_udf = blockwise_udf(
        lambda block: _compute_shingles(block, hasher), "shingles array<long>"
    )
    candidates = texts.join(
        members.select("id").distinct(), "id", "left_semi"
    ).dropDuplicates(["id", "fingerprint"])
    shingle_sets = staged_step(
        candidates.select("id", shingle_udf("text")["shingles"].alias("shingles"))
    )

    clusters = connected_components(
        _verify_centre_edges(members, shingle_sets, threshold)
    )
    merged_members = _merge_overlapping_buckets(
        members.filter("count > 2 AND id != centre")
    )
    cross_edges = _find_cross_cluster_edges(
        merged_members, clusters, shingle_sets, threshold, block_shingles
    )
    clusters = connected_components(clusters.union(cross_edges).union(duplicate_edges))
    return (
        signatures.selectExpr("id AS node", "fingerprint", "size")
        .distinct()
        .join(clusters, "node", "left")
    )


def _compute_signatures(texts: pa.Array, hasher: MinHasher) -> dict:
    doc_indices, hashes = hasher.shingle_sets(texts)
    sizes = np.bincount(doc_indices, minlength=len(texts))
    bands = hasher.band_keys(sizes[sizes > 0], hashes)
    return {
        "size": sizes,
        "digest": pa.array(
            [
                xxhash.xxh3_128_digest(doc_hashes)
                for doc_hashes in np.split(hashes, lengths_to_offsets(sizes)[1:-1])
            ]
        ),
        "bands": to_list_array(
            len(texts), np.repeat(np.flatnonzero(sizes), hasher.bands), bands.ravel()
        ),
    }


def _compute_shingles(texts: pa.Array, hasher: MinHasher) -> dict:
    doc_indices, hashes = hasher.shingle_sets(texts)
    return {"shingles": to_list_array(len(texts), doc_indices, hashes.view(np.int64))}


def _meets_jaccard_threshold(
    overlap: Column | np.ndarray, size_sum: Column | np.ndarray, threshold: Fraction
) -> Column | np.ndarray:
    return overlap * threshold.denominator >= (size_sum - overlap) * threshold.numerator


def _verify_centre_edges(
    members: DataFrame, shingle_sets: DataFrame, threshold: Fraction
) -> DataFrame:
    candidate_edges = staged_step(
        members.filter("id != centre").select("id", "centre").distinct()
    )
    edge_counts = candidate_edges.groupBy("centre").count()
    centre_sets = shingle_sets.toDF("centre", "others").join(
        edge_counts, "centre", "left_semi"
    )
    pairs = join_salted(
        candidate_edges.join(shingle_sets, "id"),
        centre_sets,
        "centre",
        spread="id",
        counts=edge_counts,
    )
    overlap = size(array_intersect("shingles", "others")).cast("long")
    size_sum = size("shingles").cast("long") + size("others")
    return pairs.filter(_meets_jaccard_threshold(overlap, size_sum, threshold)).select(
        "id", "centre"
    )


def _merge_overlapping_buckets(members: DataFrame) -> DataFrame:
    """Merge buckets that share a centre, unless doing so increases the number of candidate pairs.

    Similar documents collide in many bands, so their shingle sets would otherwise be shuffled to a tile per band.
    """
    mergeable_centres = (
        members.groupBy("centre")
        .agg(
            (F.pow(count_distinct("id"), 2) <= F.sum(col("count") - 1.0)).alias(
                "merges"
            )
        )
        .filter("merges")
    )
    flagged = join_salted(
        members, staged_step(mergeable_centres), "centre", "left", spread="id"
    )
    return flagged.selectExpr(
        "if(merges, xxhash64(centre), band) AS band", "id", "size", "centre"
    ).distinct()


def _find_cross_cluster_edges(
    members: DataFrame,
    clusters: DataFrame,
    shingle_sets: DataFrame,
    threshold: Fraction,
    block_shingles: int,
) -> DataFrame:
    """Find edges between clusters from each bucket's unmatched members (those outside the centre's cluster)."""
    members = staged_step(
        join_salted(
            members, clusters.toDF("centre", "central"), "centre", "left", spread="id"
        )
        .join(clusters.toDF("id", "own"), "id", "left")
        .selectExpr(
            "band",
            "id",
            "size",
            "coalesce(own, id) AS root",
            "root != coalesce(central, centre) AS is_stray",
        )
    )
    block_counts = members.groupBy("band").agg(
        ceil(expr("sum(size) FILTER (WHERE is_stray)") / block_shingles).alias(
            "stray_blocks"
        ),
        zeroifnull(
            ceil(expr("sum(size) FILTER (WHERE NOT is_stray)") / block_shingles)
        ).alias("other_blocks"),
        count("*").alias("count"),
        (F.min("root") < F.max("root")).alias("is_mixed"),
    )
    block_counts = staged_step(block_counts.filter("is_mixed"))
    # Unmatched members go in a bucket's first blocks, each of which is paired with itself and every later block.
    tiles = (
        join_salted(members, block_counts, "band", spread="id", counts=block_counts)
        .selectExpr(
            "band",
            "id",
            "root",
            "if(is_stray, pmod(xxhash64(id), stray_blocks), stray_blocks + pmod(xxhash64(id), other_blocks)) AS block",
            "explode(sequence(0L, stray_blocks + if(is_stray, other_blocks, 0) - 1)) AS partner",
        )
        .join(shingle_sets, "id")
        .withColumns(
            {"low": least("block", "partner"), "high": greatest("block", "partner")}
        )
    )
    return tiles.groupBy("band", "low", "high").applyInArrow(
        lambda tile: _find_tile_edges(tile, threshold), "a long, b long"
    )


def _find_tile_edges(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Find cluster-merging edges by comparing each low-block member with high-block members of other clusters."""
    shingle_sets = tile["shingles"].combine_chunks()
    sizes = shingle_sets.value_lengths().to_numpy().astype(np.int64)
    offsets = lengths_to_offsets(sizes)
    encoded = shingle_sets.flatten().dictionary_encode()
    shingles = encoded.indices.to_numpy()
    in_centre = np.zeros(len(encoded.dictionary), bool)
    # A shingle unique to one member cannot contribute to any intersection.
    max_overlap = np.add.reduceat(
        np.bincount(shingles)[shingles] > 1, offsets[:-1], dtype=np.int64
    )

    blocks = tile["block"].to_numpy()
    initial_roots = tile["root"].to_numpy()
    roots = initial_roots.copy()
    is_candidate = blocks == tile["high"][0].as_py()
    for centre in np.flatnonzero(blocks == tile["low"][0].as_py()):
        is_candidate[centre] = False
        may_match = _meets_jaccard_threshold(
            np.minimum(max_overlap, max_overlap[centre]),
            sizes + sizes[centre],
            threshold,
        )
        candidates = np.flatnonzero(is_candidate & may_match & (roots != roots[centre]))
        if len(candidates):
            centre_shingles = shingles[offsets[centre] : offsets[centre + 1]]
            in_centre[centre_shingles] = True
            candidate_indices, positions = expand_ranges(
                offsets[candidates], sizes[candidates]
            )
            overlap = np.bincount(
                candidate_indices[in_centre[shingles[positions]]],
                minlength=len(candidates),
            )
            in_centre[centre_shingles] = False
            matches = candidates[
                _meets_jaccard_threshold(
                    overlap, sizes[candidates] + sizes[centre], threshold
                )
            ]
            roots[np.isin(roots, roots[matches])] = roots[centre]
    return pa.table(
        {"a": initial_roots[initial_roots != roots], "b": roots[initial_roots != roots]}
    )
