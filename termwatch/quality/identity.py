"""Data quality checks for the pass-to-student mapping."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termwatch.operators.components import connected_components
from termwatch.operators.joins import join_lookup
from termwatch.session import materialize


def audit_passes(swipes: DataFrame, identity_map: DataFrame) -> DataFrame:
    """Count swipes and identity map rows per pass, and flag passes whose swipes the join would drop or duplicate."""
    swipe_counts = swipes.groupBy("guid").agg(F.count("*").alias("swipe_rows"))
    mapping_counts = identity_map.groupBy("guid").agg(
        F.count("student_id").alias("map_rows"),
        F.count_distinct("student_id").alias("students"),
    )
    status = (
        F.when(F.col("map_rows") == 0, "unmapped")
        .when(F.col("students") > 1, "shared")
        .when(F.col("map_rows") > 1, "repeated")
        .when(F.col("swipe_rows") == 0, "unused")
        .otherwise("ok")
    )
    passes = (
        swipe_counts.join(mapping_counts, "guid", "full")
        .filter(F.col("guid").isNotNull())
        .fillna(0)
    )
    return passes.withColumns(
        {"resolved_rows": F.col("swipe_rows") * F.col("map_rows"), "status": status}
    )


def find_heavy_hitter_passes(swipes: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Return the passes that account for at least ``min_share`` of all swipes.

    Partial aggregation before the shuffle makes exact counts as cheap as a sketch.
    """
    passes = swipes.select("guid").dropna()
    total = passes.agg(F.count("*")).scalar()
    counts = (
        passes.groupBy("guid")
        .agg(F.count("*").alias("estimated_swipes"))
        .withColumn("total_swipes", total)
    )
    return counts.filter(
        F.col("estimated_swipes")
        >= F.col("total_swipes") * F.lit(Decimal(str(min_share)))
    )


def cluster_students(identity_map: DataFrame) -> DataFrame:
    """Assign each mapped student to a connected component of students linked by shared passes.

    Each holder is linked only to the pass's minimum student ID rather than to every other holder,
    so even a pass shared by all students produces just one edge per student.
    """
    holders = identity_map.select("guid", "student_id").dropna().distinct()
    min_holders = holders.groupBy("guid").agg(
        F.min("student_id").alias("lowest_holder")
    )
    holders = materialize(join_lookup(holders, min_holders, ["guid"]).drop("guid"))
    components = connected_components(holders).withColumnRenamed("node", "student_id")

    # Attribute each pass to its minimum student ID to avoid double counting within a cluster.
    pass_count = F.count_if(F.col("student_id") == F.col("lowest_holder"))
    students = holders.groupBy("student_id").agg(pass_count.alias("passes"))
    cluster_id = F.coalesce("component", "student_id")
    members = students.join(components, "student_id", "left").withColumn(
        "cluster_id", cluster_id
    )
    cluster_sizes = members.groupBy("cluster_id").agg(
        F.count("*").alias("cluster_students"), F.sum("passes").alias("cluster_passes")
    )
    return join_lookup(
        members.select("student_id", "cluster_id"), cluster_sizes, ["cluster_id"]
    )
