"""Site style trees (Yi, Liu and Li, 2003) for detecting boilerplate shared by a host's pages.

The outlines of a host's pages are merged node by node. A node whose children have the same layout on
every page has a low *presentation* importance, and one whose text is the same on every page has a low
*content* importance. Both are entropy measures, normalised to [0, 1]. The tree is built and scored with
aggregations and salted joins, so it scales to any number of pages and nodes per host.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count_if,
    explode,
    greatest,
    lit,
    log,
    sha2,
    struct,
    try_divide,
    unhex,
    when,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from factorsieve.llm.frames import materialise_with_cleanup, staged_step
from factorsieve.llm.page_outline import PageOutline
from factorsieve.llm.text import iter_block_slices, blockwise_udf
from factorsieve.operators.skew import join_salted

# Raised to a node's layout count, this gives the fraction of its importance that comes from its children.
_ATTENUATION = 0.9
# Up to this many noisy branches, attaching the host's full list to each page is cheaper than a per-page lookup.
_MAX_BRANCHES_PER_HOST_LIST = 1000

_OBSERVATION_SCHEMA = "host binary, node long, parent long, is_layout boolean, variant long, pages long, chars long"


def build_style_tree(pages: DataFrame) -> DataFrame:
    """Return the nodes shared by at least two of a host's ``pages`` (binary ``host`` and ``html`` columns).

    Each row has the ``node`` and its ``parent``; its ``pages`` and ``layouts`` counts; the character counts of
    its subtree (``chars``) and its direct text (``own_chars``); and its ``presentation`` and ``content`` importance.
    """
    schema = to_arrow_schema(StructType.fromDDL(_OBSERVATION_SCHEMA))
    variants = (
        pages.mapInArrow(
            lambda batches: _count_node_variants(batches, schema), _OBSERVATION_SCHEMA
        )
        .groupBy("host", "node", "parent", "is_layout", "variant")
        .agg(F.sum("pages").alias("pages"), F.sum("chars").alias("chars"))
    )

    def sum_variants(value: Column, is_layout: bool) -> Column:
        return F.sum(when(col("is_layout") == is_layout, value).otherwise(0))

    pages, chars = col("pages"), col("chars")
    nodes = variants.groupBy("host", "node", "parent").agg(
        sum_variants(pages, is_layout=True).alias("pages"),
        count_if("is_layout").alias("layouts"),
        sum_variants(chars, is_layout=True).alias("chars"),
        sum_variants(chars, is_layout=False).alias("own_chars"),
        sum_variants(pages * log(pages), is_layout=True).alias("presentation"),
        sum_variants(chars * log(pages), is_layout=False).alias("content"),
    )
    # Over m pages, layouts seen n times each have entropy 1 - sum(n log n) / (m log m). A text that appears on
    # n of the pages has entropy log n / log m, and content importance is 1 minus its character-weighted mean.
    return nodes.where(pages > 1).withColumns(
        {
            "presentation": 1 - try_divide("presentation", pages * log(pages)),
            "content": 1
            - zeroifnull(try_divide("content", col("own_chars") * log(pages))),
        }
    )


def find_noisy_branches(tree: DataFrame, threshold: float) -> DataFrame:
    """Return the ``host`` and root ``node`` of every branch whose nodes all have importance below ``threshold``.

    Every shared node is scored, regardless of how few of its host's pages contain it. Text in a node
    that is unique to one page has maximum importance.
    """
    nodes = staged_step(
        tree.where(col("parent").isNotNull() & (col("chars") > 0))
        .withColumns({"place": _node_key("node"), "above": _node_key("parent")})
        .drop("host", "node", "parent", "pages")
    )
    chars = col("chars")
    own_chars = col("own_chars")
    child_totals = nodes.groupBy(col("above").alias("place")).agg(
        F.sum(chars).alias("shared_chars")
    )
    unshared_chars = chars - own_chars - zeroifnull("shared_chars")
    child_weight = when(
        chars > own_chars, F.pow(lit(_ATTENUATION), "layouts")
    ).otherwise(1)
    # A node's importance * chars is this base score plus ``child_weight`` times the same product for each child.
    base_score = (1 - child_weight) * chars * col("presentation") + child_weight * (
        unshared_chars + own_chars * col("content")
    )
    text_importance = greatest(
        when(own_chars > 0, col("content")), (unshared_chars > 0).cast("double")
    )
    scored_nodes = _aggregate_bottom_up(
        nodes.join(child_totals, "place", "left").select(
            "place",
            "above",
            "chars",
            text_importance.alias("of_text"),
            base_score.alias("total"),
            child_weight.alias("share"),
        )
    )

    is_important = greatest(col("total") / chars, "of_text") >= threshold
    flags = scored_nodes.select(
        "place", is_important.cast("double").alias("total"), lit(1.0).alias("share")
    )
    important_counts = _aggregate_bottom_up(
        nodes.select("place", "above", col("above").alias("parent")).join(
            flags, "place"
        )
    )
    noisy_nodes = important_counts.where(col("total") == 0)
    roots = join_salted(
        noisy_nodes,
        noisy_nodes.select(col("place").alias("parent")),
        "parent",
        "left_anti",
        spread="place",
    )
    return roots.select("place.*")


def with_noisy_nodes(
    pages: DataFrame, html: Column, branches: DataFrame, spread: str
) -> DataFrame:
    """Add a ``noisy`` array to each page that includes all of its ``host``'s ``branches`` found in its ``html``.

    Hosts with few branches use one list for all their pages, which avoids shuffling the pages if the lists can
    be broadcast. On other hosts each page gets a list of its own nodes. The ``spread`` column salts the joins.
    """
    large_hosts = staged_step(
        branches.groupBy("host")
        .count()
        .where(col("count") > _MAX_BRANCHES_PER_HOST_LIST)
        .select("host")
    )
    small_host_branches = join_salted(
        branches, large_hosts, "host", "left_anti", spread="node"
    )
    noisy_by_host = staged_step(
        small_host_branches.groupBy("host").agg(collect_set("node").alias("noisy"))
    )
    if large_hosts.isEmpty():
        return join_salted(pages, noisy_by_host, "host", "left", spread=spread)

    small_host_pages, large_host_pages = (
        join_salted(pages, large_hosts, "host", how, spread=spread)
        for how in ("left_anti", "left_semi")
    )
    large_host_pages = large_host_pages.withColumn(
        "page", struct("host", unhex(sha2(html, 256)).alias("digest"))
    )
    noisy_by_page = materialise_with_cleanup(
        lambda: _join_branches_by_page(
            large_host_pages.select("page", "host", html.alias("html")), branches
        )
    )
    return join_salted(
        small_host_pages, noisy_by_host, "host", "left", spread=spread
    ).unionByName(
        join_salted(
            large_host_pages, noisy_by_page, "page", "left", spread=spread
        ).drop("page")
    )


def _join_branches_by_page(pages: DataFrame, branches: DataFrame) -> DataFrame:
    """Join the nodes of each ``page`` to ``branches`` and collect the matches into ``noisy``."""

    def extract_nodes(htmls: pa.Array) -> dict:
        outlines = (
            PageOutline(html.decode(errors="replace")) for html in htmls.to_pylist()
        )
        distinct_nodes = [
            sorted({element.node for element in outline.elements})
            for outline in outlines
        ]
        return {"nodes": pa.array(distinct_nodes, pa.list_(pa.int64()))}

    nodes = blockwise_udf(extract_nodes, "nodes array<long>")("html")["nodes"]
    parsed_pages = staged_step(
        pages.select("page", "host", nodes.alias("nodes")).distinct()
    )
    join_key = _node_key("node").alias("place")
    page_nodes = parsed_pages.withColumn("node", explode("nodes")).select(
        "page", join_key
    )
    matches = join_salted(
        page_nodes, branches.select(join_key), "place", "left_semi", spread="page"
    )
    return matches.groupBy("page").agg(collect_set("place.node").alias("noisy"))


def _node_key(node_col: str) -> Column:
    return struct("host", col(node_col).alias("node"))


def _aggregate_bottom_up(nodes: DataFrame) -> DataFrame:
    """Add ``share`` times the children's totals to the ``total`` of each node (``place``), from the leaves up.

    Uses pointer jumping: ``above`` starts as the parent, and each iteration doubles both its distance and
    the levels that a total covers. The number of iterations is logarithmic in the maximum tree depth.
    """

    def join_ancestor(df: DataFrame, **aliases: str) -> DataFrame:
        lookup = df.select(
            col("place").alias("above"),
            *(col(source).alias(alias) for alias, source in aliases.items()),
        )
        return join_salted(df, lookup, "above", "left", spread="place")

    # A node's factor is the fraction of its total that propagates to its ``above`` ancestor, or null if there is none.
    nodes = staged_step(join_ancestor(staged_step(nodes), factor="share").drop("share"))
    factor, total = col("factor"), col("total")
    while not (active_nodes := nodes.where(factor.isNotNull())).isEmpty():
        sums = active_nodes.groupBy(col("above").alias("place")).agg(
            F.sum(factor * total).alias("from_below")
        )
        joined = join_ancestor(nodes, next_above="above", next_factor="factor").join(
            sums, "place", "left"
        )
        updates = {
            "total": total + zeroifnull("from_below"),
            "above": col("next_above"),
            "factor": factor * col("next_factor"),
        }
        nodes = staged_step(joined.withColumns(updates).select(nodes.columns))
    return nodes.drop("above", "factor")


def _count_node_variants(
    batches: Iterator[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Count the layout and text variants of every node, one block of pages at a time."""
    for block in (
        batch[rows] for batch in batches for rows in iter_block_slices(batch["html"])
    ):
        page_counts, char_counts = Counter(), Counter()
        for host, html in zip(block["host"].to_pylist(), block["html"].to_pylist()):
            for variant, n_chars in _extract_variants(
                PageOutline(html.decode(errors="replace"))
            ).items():
                page_counts[host, variant] += 1
                char_counts[host, variant] += n_chars
        rows = (
            (host, *variant, count, char_counts[host, variant])
            for (host, variant), count in page_counts.items()
        )
        yield pa.record_batch(list(map(list, zip(*rows))), schema=schema)


def _extract_variants(outline: PageOutline) -> dict[tuple, int]:
    """Map each node's layout and distinct texts on one page to the number of characters they cover."""
    variants = defaultdict(int)
    subtree_chars = defaultdict(int)
    layouts = defaultdict(list)
    parents = {
        element.node: element.parent and element.parent.node
        for element in outline.elements
    }
    for block in outline.blocks:
        node = block.element.node
        variants[node, parents[node], False, _hash(block.text)] += len(block.text)
        subtree_chars[node] += len(block.text)
    for element in outline.elements:
        layouts[element.node] += element.child_labels
    for node, parent in reversed(parents.items()):
        subtree_chars[parent] += subtree_chars[node]
        variants[node, parent, True, _hash(" ".join(layouts[node]))] = subtree_chars[
            node
        ]
    return variants


def _hash(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text) >> 1
