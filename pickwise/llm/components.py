"""Connected components of a links table, without gathering links anywhere.

Alternates two steps until every member of a component points at its smallest
id: each id's larger neighbours move to the id's smallest neighbour, then each
id's smaller neighbours do.  The number of rounds grows with the logarithm of
the longest chain.  A round is a few grouped minimums and joins, which Spark
combines before the shuffle and splits where an id has very many links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pickwise.llm.tables import written


def components(links: DataFrame) -> DataFrame:
    """``id, component_id`` for each id in ``links (a, b)``; the component's id is its smallest.

    Links may come in either direction, repeated, or from an id to itself;
    those with a null end count for nothing.  Ids without a link are left out.
    """
    links = links.select(F.greatest("a", "b").alias("id"), F.least("a", "b").alias("to"))
    links = links.where("id != to").distinct()
    links, state = _write(links)
    while state[0]:
        both = links.unionByName(links.select(F.col("to").alias("id"), F.col("id").alias("to")))
        lowest = both.groupBy("id").agg(F.min("to").alias("low"))
        lowest = lowest.select("id", F.least("id", "low").alias("low"))
        upper = both.where("to > id").join(lowest, "id").select(F.col("to").alias("id"), F.col("low").alias("to"))
        upper = upper.distinct()
        lowest = upper.groupBy("id").agg(F.min("to").alias("low"))
        lower = upper.join(lowest, "id").where("to != low").select(F.col("to").alias("id"), F.col("low").alias("to"))
        links, before = lowest.withColumnRenamed("low", "to").unionByName(lower).distinct(), state
        links, state = _write(links)
        if state == before:
            break
    roots = links.select(F.col("to").alias("id"), F.col("to").alias("component_id")).distinct()
    return links.withColumnRenamed("to", "component_id").unionByName(roots)


def _write(links: DataFrame) -> tuple[DataFrame, tuple]:
    """The links as a work table, with figures that tell whether a round has changed them."""
    links = written(links, "links")
    return links, tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("id", "to"))).first())
