"""Entity resolution for hotel ids that refer to the same property."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightaudit.functions.text import blank_to_null
from nightaudit.operators.components import find_component_roots
from nightaudit.operators.joins import lookup_join


def cluster_hotels(raw_hotels: DataFrame) -> DataFrame:
    """Return each hotel id with its cluster id (the smallest id in the cluster) and cluster size.

    Clusters are connected components: ids are linked when any of their rows share a name and city, ignoring case, so
    a takeover or renaming can link many ids transitively. Each id is linked only to the smallest id with that name
    and city, which avoids generating all pairs for common names.
    """
    normalised = raw_hotels.select(
        blank_to_null("hotel_id").alias("hotel_id"),
        F.lower(blank_to_null("hotel_name")).alias("name"),
        F.lower(blank_to_null("city")).alias("city"),
    )
    aliases = normalised.dropna().distinct()
    min_ids = aliases.groupBy("name", "city").agg(
        F.min("hotel_id").alias("first_holder")
    )
    edges = lookup_join(aliases, min_ids, "name", "city").select(
        "hotel_id", "first_holder"
    )
    roots = find_component_roots(edges).toDF("hotel_id", "cluster_id")

    hotel_ids = normalised.select("hotel_id").dropna().distinct()
    clustered = lookup_join(hotel_ids, roots, "hotel_id").withColumn(
        "cluster_id", F.coalesce("cluster_id", "hotel_id")
    )
    with_counts = lookup_join(
        clustered,
        roots.groupBy("cluster_id").agg(F.count("*").alias("others")),
        "cluster_id",
    )
    return with_counts.selectExpr(
        "hotel_id", "cluster_id", "zeroifnull(others) + 1 AS cluster_size"
    )
