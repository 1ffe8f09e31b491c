"""Named queries over redirected web addresses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scriptorium.operators.redirects import resolve_redirects
from scriptorium.session import load_table


def redirects(spark: SparkSession, base: str) -> DataFrame:
    """Where each redirected address finally ends."""
    return resolve_redirects(spark, load_table(spark, base, "redirects"))


# ---------------------------------------------------------------- reference SQL
# DuckDB statement over the raw redirects that states what the query returns.

REDIRECTS_SQL = """
WITH RECURSIVE step AS (SELECT source, arg_max(target, redirect_id) AS target FROM redirects GROUP BY source),
way AS (SELECT source, target AS address FROM step
        UNION SELECT way.source, step.target FROM way JOIN step ON way.address = step.source),
ends AS (SELECT source, address FROM way WHERE address NOT IN (SELECT source FROM step))
SELECT source, any_value(ends.address) AS final_url, CASE WHEN count(ends.address) > 0 THEN count(*) END AS hops,
       CASE WHEN count(ends.address) > 0 THEN 'ok' ELSE 'loop' END AS status
FROM way LEFT JOIN ends USING (source) GROUP BY source"""
