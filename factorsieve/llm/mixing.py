"""Mix sources to target weights by Sainte-Lague apportionment, using only DataFrame operations.

Each source's documents are concatenated in a seeded order and split into blocks of equal word count.
The output blocks are the seats, allocated to sources by highest quotient. Consecutive seat ranges map
to consecutive shards, which gives every shard an integer quota per source. A source fills its seats
with consecutive blocks from a seeded offset, wrapping around for each new epoch. As a result, no block
is repeated until all have been used, and at most two documents per source are partially sampled.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    desc,
    explode,
    explode_outer,
    expr,
    flatten,
    floor,
    get,
    greatest,
    least,
    lit,
    map_from_arrays,
    pmod,
    regexp_count,
    row_number,
    sequence,
    shiftright,
    sort_array,
    struct,
    transform,
    try_divide,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)

from factorsieve.folders import materialise
from factorsieve.llm.frames import pack, unpack
from factorsieve.session import get_shuffle_partitions

_MIN_BLOCKS_PER_SOURCE = 500


@dataclass(frozen=True)
class MixConfig:
    """Configuration for mixing sources.

    ``weights`` maps sources to weights; unlisted sources get zero. If it is a sequence, the weights are
    assigned round-robin to the sources in code point order, nulls last. A total of ``budget`` times the
    corpus word count is divided among the sources by weight. Each target is capped at ``max_epochs``
    times the source's size, and the excess is redistributed. Blocks contain ``block_words`` words, or
    fewer if the average source would get under 500 blocks.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget: float = 1.0
    max_epochs: int = 1
    shards: int = 16
    block_words: int = 1024
    seed: int = 0

    def __post_init__(self):
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if (
            not weights
            or min(*weights, self.budget) < 0
            or min(self.max_epochs, self.shards, self.block_words) < 1
        ):
            raise ValueError(
                "a recipe needs weights and a budget that are not negative, and counts of at least 1"
            )


def word_count(text_col: str = "text") -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return zeroifnull(
        regexp_count(col(text_col).cast("string"), lit(r"[^\x20\x09-\x0D]+"))
    ).cast("long")


def mix_sources(
    documents: DataFrame,
    config: MixConfig,
    source_col: str = "source",
    size: Column | None = None,
    identity: Sequence[str] = ("doc_id", "text"),
) -> DataFrame:
    """Select the word ranges to sample from each document, ordering documents by a seeded hash of ``identity``.

    Adds ``size`` (``word_count`` by default), ``source_size``, ``target`` (per source), ``taken`` (sampled
    words, including repeats) and ``pieces``: the ``shard``, ``epoch`` and half-open word range of each
    sampled piece. A source's sampled word count is within about two blocks of its target.

    Null is treated as a separate source. Null or empty text has no words, so it is never sampled.
    Duplicate rows are counted separately, and ids only affect ordering, so they may be null. The result
    is independent of partitioning. Only the per-source table is processed in a single task.
    """
    # Sum each source in slices of its sort key range, so that a large source is spread across all tasks.
    slice_bits = (4 * get_shuffle_partitions(documents.sparkSession)).bit_length()
    packed_df = pack(
        documents,
        source=_source_sort_key(col(source_col)),
        size=word_count() if size is None else zeroifnull(size).cast("long"),
        # Hash twice to decorrelate this order from that of shards shuffled with the same seed.
        order=xxhash64(lit(config.seed), xxhash64(*identity)),
    ).withColumn("slice", shiftright("order", 64 - slice_bits))

    slices_df = materialise(
        packed_df.groupBy("source", "slice").agg(F.sum("size").alias("size"))
    )
    quotas_df = _with_quotas(
        _with_targets(
            slices_df.groupBy("source").agg(F.sum("size").alias("source_size")), config
        ),
        config,
    )
    slices_df = slices_df.select(
        "source",
        "slice",
        _exclusive_cumsum("size", ["source"], ["slice"]).alias("slice_offset"),
    )
    assigned_df = (
        packed_df.join(
            materialise(slices_df.join(quotas_df, "source")), ["source", "slice"]
        )
        .withColumn(
            "offset",
            col("slice_offset")
            + _exclusive_cumsum("size", ["source", "slice"], ["order"]),
        )
        .withColumn("pieces", _pieces(config.max_epochs))
    )
    return unpack(
        assigned_df,
        size=col("size"),
        source_size=col("source_size"),
        target=col("target"),
        taken=aggregate(
            "pieces",
            lit(0).cast("long"),
            lambda acc, piece: acc + piece["end"] - piece["start"],
        ),
        pieces=col("pieces"),
    )


def rounded_copy_count() -> Column:
    """Return each document's copy count, rounded to the nearest integer, for mixes that cannot split documents."""
    return zeroifnull(F.round(try_divide("taken", "size"))).cast("int")


def apportion_sainte_lague(
    parties_df: DataFrame, group_col: str, party_col: str
) -> DataFrame:
    """Allocate each group's total seats (``house``) to the highest quotients ``votes / (2 * seats + 1)``.

    Returns each party's ``seats``, capped at its ``capacity``: either its share of the largest ``house``
    rounded up, or the whole ``house``. Ties go to the party that sorts first. Guaranteed seats are not
    exploded into rows, so the cost scales with the number of parties rather than the number of seats.
    """
    group_window = Window.partitionBy(group_col)
    share = zeroifnull(try_divide("votes", F.sum("votes").over(group_window)))
    rounding_margin = count("*").over(group_window) / 2
    bounds_df = parties_df.select(
        group_col,
        party_col,
        "votes",
        "house",
        least(
            "capacity", floor(share * greatest(col("house") - rounding_margin, lit(0)))
        ).alias("sure"),
        least("capacity", floor(share * (col("house") + rounding_margin)) + 1).alias(
            "most"
        ),
    ).withColumn("open", col("house") - F.sum("sure").over(group_window))
    candidates_df = bounds_df.withColumn(
        "held", explode_outer(expr("if(most > sure, sequence(sure, most - 1), NULL)"))
    )
    rank = row_number().over(
        group_window.orderBy(desc(col("votes") / (2 * col("held") + 1)), party_col)
    )
    candidates_df = candidates_df.withColumn(
        "won", col("held").isNotNull() & (rank <= col("open"))
    )
    return candidates_df.groupBy(group_col, party_col).agg(
        (F.max("sure") + count_if("won")).alias("seats")
    )


def _source_sort_key(source: Column) -> Column:
    """Return a non-null key that sorts sources by code point, nulls last."""
    return coalesce(concat(lit("0"), source.cast("string")), lit("1"))


def _exclusive_cumsum(
    value_col: str, partition_cols: list[str], order_cols: list[str | Column]
) -> Column:
    preceding_rows = (
        Window.partitionBy(*partition_cols)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return zeroifnull(F.sum(value_col).over(preceding_rows))


def _round_robin_weight(
    weights: Mapping[str | None, float] | Sequence[float],
) -> Column:
    if isinstance(weights, Mapping):
        keys = array(*(_source_sort_key(lit(source)) for source in weights))
        weight_map = map_from_arrays(
            keys, lit([float(weight) for weight in weights.values()])
        )
        return zeroifnull(try_element_at(weight_map, col("source")))
    weight_idx = (row_number().over(Window.orderBy("source")) - 1) % len(weights)
    return get(lit([float(weight) for weight in weights]), weight_idx)


def _with_targets(sources_df: DataFrame, config: MixConfig) -> DataFrame:
    """Add each source's ``target`` word count by water-filling.

    Sources saturate in order of ``limit / weight``. Words per unit of weight peak at the first unsaturated source.
    """
    global_window = Window.partitionBy()
    weighted_df = sources_df.withColumn(
        "weight", _round_robin_weight(config.weights)
    ).withColumn(
        "limit",
        when(col("weight") > 0, col("source_size") * config.max_epochs).otherwise(0),
    )
    cap_level = try_divide("limit", "weight")
    words_left = config.budget * F.sum("source_size").over(
        global_window
    ) - _exclusive_cumsum("limit", [], [cap_level, "source"])
    weight_left = col("weight") + _exclusive_cumsum(
        "weight", [], [cap_level.desc(), desc("source")]
    )
    levels_df = weighted_df.withColumn("level", try_divide(words_left, weight_left))
    target = least("limit", F.max("level").over(global_window) * col("weight"))
    return levels_df.select("source", "source_size", target.alias("target"))


def _with_quotas(sources_df: DataFrame, config: MixConfig) -> DataFrame:
    """Add each source's block count, seeded first block and cumulative quota per shard (``seats``)."""
    global_window = Window.partitionBy()
    max_block_words = floor(avg("target").over(global_window) / _MIN_BLOCKS_PER_SOURCE)
    sources_df = materialise(
        sources_df.withColumn(
            "block_words",
            least(lit(config.block_words), greatest(max_block_words, lit(1))),
        )
        .withColumn(
            "blocks",
            expr("greatest((source_size + block_words - 1) div block_words, 1)"),
        )
        .withColumn("first_block", pmod(xxhash64(lit(config.seed), "source"), "blocks"))
        .withColumn(
            "votes", zeroifnull(try_divide("target", "source_size")) * col("blocks")
        )
        .withColumn(
            "all_seats", F.round(F.sum("votes").over(global_window)).cast("long")
        )
    )
    # Adding seats never reduces a source's allocation, so a shard's quota is the increase in the cumulative allocation.
    source_shards_df = sources_df.withColumn(
        "shard", explode(sequence(lit(1), lit(config.shards)))
    ).withColumns(
        {
            "house": expr(f"all_seats * shard div {config.shards}"),
            "capacity": ceil("votes"),
        }
    )
    seats_df = (
        apportion_sainte_lague(source_shards_df, "shard", "source")
        .groupBy("source")
        .agg(collect_list("seats").alias("seats"))
    )
    return (
        sources_df.drop("votes", "all_seats")
        .join(seats_df, "source")
        .withColumn("seats", sort_array("seats"))
    )


def _pieces(max_epochs: int) -> Column:
    """Intersect a document's word range with the blocks sampled from its source."""
    offset = col("offset")
    block_words = col("block_words")
    n_blocks = col("blocks")

    def build_piece(block: Column, epoch: Column) -> Column:
        seat = pmod(block - col("first_block"), n_blocks) + epoch * n_blocks
        return struct(
            F.size(
                F.filter("seats", lambda cumulative_seats: cumulative_seats <= seat)
            ).alias("shard"),
            epoch.alias("epoch"),
            greatest(block * block_words - offset, lit(0)).alias("start"),
            least((block + 1) * block_words - offset, col("size")).alias("end"),
        )

    doc_blocks = expr(
        "sequence(offset div block_words, (offset + size) div block_words)"
    )
    epochs = sequence(lit(0), lit(max_epochs - 1))
    candidates = flatten(
        transform(
            epochs,
            lambda epoch: transform(
                doc_blocks, lambda block: build_piece(block, epoch)
            ),
        )
    )
    return F.filter(
        candidates,
        lambda piece: (piece["shard"] < F.size("seats"))
        & (piece["start"] < piece["end"]),
    )
