"""Publish the screens for a date."""

from collections.abc import Callable, Sequence
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, isnull, lit

from factorsieve.conventions import AS_OF
from factorsieve.folders import new_scratch_path
from factorsieve.operators.reshape import union_all
from factorsieve.screens.attribution import sector_attribution
from factorsieve.screens.composite import composite_score
from factorsieve.screens.earnings import earnings_surprise
from factorsieve.screens.momentum import momentum_screen
from factorsieve.screens.value import value_screen
from factorsieve.screens.volatility import rolling_volatility
from factorsieve.session import map_concurrently
from factorsieve.sources.table import Table

MANIFEST = "manifest"


class _ScreenSpec(NamedTuple):
    run: Callable[[SparkSession, str], DataFrame]
    headline: str
    subject: str = "ticker"


def _build_screen_specs(as_of: date) -> dict[str, _ScreenSpec]:
    return {
        "rolling_volatility": _ScreenSpec(rolling_volatility, "annualised_vol_pct"),
        "momentum_screen": _ScreenSpec(momentum_screen, "momentum_pct"),
        "value_screen": _ScreenSpec(value_screen, "pe_ratio"),
        "earnings_surprise": _ScreenSpec(earnings_surprise, "surprise_pct"),
        "sector_attribution": _ScreenSpec(
            partial(sector_attribution, as_of=as_of), "active_return_pct", "sector_name"
        ),
        "composite_score": _ScreenSpec(composite_score, "composite_score"),
    }


def get_published_table(
    spark: SparkSession, output_dir: str, name: str, as_of: date
) -> Table:
    """Return the output table of a screen, or of the manifest, for a date."""
    return Table(spark, f"{output_dir}/{name}/{as_of}")


def publish_screens(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    screens: Sequence[str] | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Run the named screens (all six by default), publish each to its own folder and return the manifest.

    Output files preserve the screen's sort order. A rerun writes only the results that changed, and
    leaves other dates and the manifest rows of other screens untouched.
    """
    specs = _build_screen_specs(as_of)
    names = list(dict.fromkeys(screens or specs))
    if unknown := sorted(set(names) - set(specs)):
        raise ValueError(f"unknown screens {unknown}; choose from {list(specs)}")
    output_dir = output_dir or new_scratch_path(spark, "published")

    def publish_screen(name: str) -> DataFrame:
        spec = specs[name]
        published_df = get_published_table(
            spark, output_dir, name, as_of
        ).replace_if_changed(spec.run(spark, data_dir))
        return published_df.agg(
            lit(name).alias("screen"),
            lit(as_of).alias("as_of"),
            count("*").alias("row_count"),
            count_distinct(spec.subject).alias("subject_count"),
            count_if(isnull(spec.headline)).alias("null_count"),
            F.min(spec.headline).cast("double").alias("min_value"),
            F.max(spec.headline).cast("double").alias("max_value"),
        )

    manifest_entries = map_concurrently(spark, publish_screen, names)
    manifest = get_published_table(spark, output_dir, MANIFEST, as_of)
    if manifest.exists():
        manifest_entries.append(manifest.read().filter(~col("screen").isin(names)))
    return manifest.replace_if_changed(union_all(manifest_entries))
