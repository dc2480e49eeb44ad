"""Run ad hoc Spark SQL queries against the five market tables."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from factorsieve.conventions import AS_OF
from factorsieve.sources.market import MarketData
from factorsieve.sources.schemas import STORED_TABLES

# Security counts per sector: total, large-cap, priced, profitable and covered by analysts.
SECTOR_COVERAGE_SQL = """
WITH priced AS (
    SELECT security_id FROM daily_prices WHERE date = :as_of AND adj_close IS NOT NULL
), profitable AS (
    SELECT security_id FROM fundamentals
    WHERE eps IS NOT NULL AND fiscal_quarter <= :as_of
    GROUP BY security_id HAVING max_by(eps, fiscal_quarter) > 0
), covered AS (
    SELECT DISTINCT security_id FROM analyst_estimates WHERE eps_estimate IS NOT NULL
), counts AS (
    SELECT sector_id,
           count(*) AS security_count,
           count_if(market_cap_tier = 'large') AS large_count,
           count(priced.security_id) AS priced_count,
           count(profitable.security_id) AS profitable_count,
           count(covered.security_id) AS covered_count
    FROM securities
    LEFT JOIN priced USING (security_id)
    LEFT JOIN profitable USING (security_id)
    LEFT JOIN covered USING (security_id)
    GROUP BY sector_id
)
SELECT sector_name,
       zeroifnull(security_count) AS security_count,
       zeroifnull(large_count) AS large_count,
       zeroifnull(priced_count) AS priced_count,
       zeroifnull(profitable_count) AS profitable_count,
       zeroifnull(covered_count) AS covered_count
FROM sectors LEFT JOIN counts USING (sector_id)
"""


def register_views(market_data: MarketData) -> None:
    """Create or replace a temporary view for each market table, named after the table."""
    for spec in STORED_TABLES:
        market_data.read(spec).createOrReplaceTempView(spec.name)


def run_sql_over_store(
    spark: SparkSession,
    data_dir: str,
    sql: str | None = None,
    sql_file: str | None = None,
    as_of: date = AS_OF,
    parameters: Mapping[str, object] | None = None,
) -> DataFrame:
    """Run a SQL string or file against the market tables, defaulting to the sector coverage query.

    ``:as_of`` and any other ``:name`` markers are bound as query parameters, never interpolated.
    """
    if sql is not None and sql_file is not None:
        raise ValueError("give either sql or sql_file, not both")
    if sql_file is not None:
        sql = spark.read.text(sql_file, wholetext=True).first().value
    register_views(MarketData(spark, data_dir))
    return spark.sql(
        SECTOR_COVERAGE_SQL if sql is None else sql,
        args={"as_of": as_of, **(parameters or {})},
    )
