"""As-of join: match each row to the latest fact record effective on its date."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import isnull, last, struct


def join_as_of(
    df: DataFrame, facts_df: DataFrame, *, key: str, at: Column, known_from: Column
) -> DataFrame:
    """Left join each row to the latest fact for its key with ``known_from <= at``.

    Facts must be unique by key and ``known_from``. Both inputs are unioned into one timeline per
    key and the facts are forward-filled, which takes one shuffle and avoids a many-to-many join.
    """
    fact_columns = [column for column in facts_df.columns if column != key]
    timeline_df = df.withColumn("_time", at).unionByName(
        facts_df.select(
            key, known_from.alias("_time"), struct(*fact_columns).alias("_fact")
        ),
        allowMissingColumns=True,
    )
    fill_window = (
        Window.partitionBy(key)
        .orderBy("_time", "_is_row")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        timeline_df.withColumn("_is_row", isnull("_fact"))
        .withColumn("_fact", last("_fact", ignorenulls=True).over(fill_window))
        .filter("_is_row")
        .select(*df.columns, "_fact.*")
    )
