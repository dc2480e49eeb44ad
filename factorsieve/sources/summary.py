"""A materialised summary of a large table, updated incrementally from appended rows."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from factorsieve.sources.table import Table


@dataclass(frozen=True)
class MaterialisedSummary:
    """The result of applying ``summarise`` to ``source``, stored in ``saved`` and labelled with the source version.

    ``summarise`` must accept its own output and be unaffected by duplicate rows, like a max aggregation.
    Reads are never stale, whichever job wrote to the source: a new snapshot triggers a full recompute.
    """

    source: Table
    saved: Table
    summarise: Callable[[DataFrame], DataFrame]

    def read(self) -> DataFrame:
        summarised_version = self.saved.newest_label()
        appended_df = (
            None
            if summarised_version is None
            else self.source.appended_since(int(summarised_version))
        )
        if appended_df is None:
            return self.summarise(self.source.read())
        return self.summarise(
            self.saved.read().unionByName(self.summarise(appended_df))
        )

    def refresh(self) -> DataFrame:
        """Save and return the current summary, so that later reads can start from it."""
        return self.saved.replace(self.read(), str(self.source.version()))
