"""URL allow and block rules, applied with a Bloom filter cascade instead of a join.

Each URL expands to a few candidate keys, one for every rule that could match it. The cascade is built over
the keys of the whole corpus, so it identifies rule keys with no false positives, using a few bytes per rule.
"""

import math

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    explode,
    from_json,
    left,
    length,
    lit,
    pmod,
    regexp_extract,
    size,
    split,
    struct,
    to_json,
    transform,
    xxhash64,
)

from factorsieve.folders import materialise
from factorsieve.llm.arrays import to_list_array, flatten_list_array
from factorsieve.llm.bloom_cascade import build_cascade, cascade_contains
from factorsieve.llm.frames import ascii_lower, pack, unpack

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


def url_host(url: Column) -> Column:
    """Extract the host, from the first ``://`` to ``/``, ``?``, ``#`` or the end, lower-casing A-Z. Empty if absent."""
    return ascii_lower(
        regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH_PATTERN, 1)
    )


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host to ``?``, ``#`` or the end. Empty if absent."""
    return regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH_PATTERN, 2)


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    url_col: str = "url",
    default: str = ALLOW,
    rules_per_cascade: int = 10_000_000,
) -> DataFrame:
    """Classify each URL by its longest match in ``rules`` (``host``, ``path``, ``verdict``).

    A rule matches URLs on its host or any subdomain whose path starts with the rule's path. Ties go to
    the longer host, and then to ``block``. Adds ``host``, ``path``, ``rule`` (the selected rule's host and
    path, or null) and ``verdict`` (the selected rule's verdict, or ``default``).

    A URL that is null or lacks ``://`` has an empty host and path, and matches no rule. Duplicate rows and
    rules do not affect verdicts. A null rule path is treated as empty, and a rule with no host or a verdict
    other than ``allow`` or ``block`` is ignored. A cascade uses at most about eight bytes per rule, and a
    rule set larger than ``rules_per_cascade`` is broadcast in shards, one per pass.
    """
    rules = rules.select(
        ascii_lower(col("host")).alias("host"),
        coalesce("path", lit("")).alias("path"),
        "verdict",
    ).filter((col("host") != "") & col("verdict").isin(ALLOW, BLOCK))
    shape = struct(
        size(_host_labels(col("host"))).alias("labels"),
        length("path").alias("length"),
        "verdict",
    )
    n_rules, shapes_json = rules.agg(count("*"), to_json(collect_set(shape))).first()
    rule_keys = rules.select(
        _rule_key(col("host"), col("path"), col("verdict")).alias("key")
    )
    candidate_keys = _candidate_rule_keys(
        from_json(
            lit(shapes_json), "array<struct<labels: int, length: int, verdict: string>>"
        )
    )

    url = col(url_col).cast("string")
    result = pack(
        pages,
        host=url_host(url),
        path=url_path(url),
        fitting=array().cast("array<binary>"),
    )
    corpus_keys = result.select(explode(candidate_keys).alias("key"))
    n_shards = math.ceil(n_rules / rules_per_cascade)
    for shard in range(n_shards):
        shard_keys = rule_keys.filter(pmod(xxhash64("key"), lit(n_shards)) == shard)
        cascade = pages.sparkSession.sparkContext.broadcast(
            build_cascade(shard_keys, corpus_keys)
        )
        result = result.withColumn(
            "fitting",
            concat("fitting", _filter_keys_by_cascade(candidate_keys, cascade)),
        )
        if shard < n_shards - 1:
            result = materialise(result)
            cascade.destroy()

    return unpack(
        result.withColumn("winner", array_max(transform("fitting", _rule_precedence))),
        host=col("host"),
        path=col("path"),
        rule=col("winner.rule"),
        verdict=coalesce("winner.verdict", lit(default)),
    )


def _host_labels(host: Column) -> Column:
    return split(host, r"\.")


def _rule_key(host: Column, path: Column, verdict: Column) -> Column:
    # "?" is a safe delimiter because neither a host nor a path can contain it.
    return concat_ws("?", host, path, verdict).cast("binary")


def _rule_precedence(key: Column) -> Column:
    host, path, verdict = (
        split(key.cast("string"), r"\?")[field] for field in range(3)
    )
    rule = concat(host, path)
    return struct(
        length(rule), length(host), verdict.alias("verdict"), rule.alias("rule")
    )


def _candidate_rule_keys(shapes: Column) -> Column:
    """Build a URL's candidate keys, one per applicable rule shape (host label count, path length, verdict)."""
    labels = _host_labels(col("host"))
    path = col("path")

    def build_key(shape: Column) -> Column:
        host = array_join(F.slice(labels, -shape["labels"], shape["labels"]), ".")
        return _rule_key(host, left(path, shape["length"]), shape["verdict"])

    applicable_shapes = F.filter(
        shapes,
        lambda shape: (shape["labels"] <= size(labels))
        & (shape["length"] <= length(path)),
    )
    return transform(applicable_shapes, build_key)


def _filter_keys_by_cascade(keys: Column, cascade: Broadcast) -> Column:
    def filter_keys(key_lists: pa.Array) -> pa.Array:
        rows, flat_keys = flatten_list_array(key_lists)
        is_rule = cascade_contains(flat_keys, cascade.value)
        return to_list_array(len(key_lists), rows[is_rule], flat_keys.filter(is_rule))

    return arrow_udf(filter_keys, "array<binary>")(keys)
