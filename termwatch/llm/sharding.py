"""Assign documents to shards by traversing a weighted tree of regions, racks and shards.

At each level, every child is scored by hashing the row's key with the child's path, scaled so that the child is
selected in proportion to its weight (the straw buckets of Weil et al., "CRUSH", 2006). Each score is independent of
the other children. When weights change, rows therefore move only into or out of the subtrees whose weight changed,
never between two unchanged ones.

The tree is a literal in the query plan and the traversal is a SQL expression, so placement needs no shuffle and no
Python UDF.
"""

from __future__ import annotations

import json
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termwatch.llm.corpus import nested_literal, unique_column_name

MAX_SHARDS = 1 << 16
_LEVEL_SCHEMA = "array<struct<name string, path string, weight double, below {}>>"
_TREE_SCHEMA = _LEVEL_SCHEMA.format(_LEVEL_SCHEMA.format(_LEVEL_SCHEMA.format("int")))


@dataclass(frozen=True)
class Shard:
    """A leaf node of the topology. Setting its weight to zero drains it."""

    number: int
    region: str
    rack: str
    weight: float = 1.0


@dataclass(frozen=True)
class Topology:
    """A hierarchy of regions, racks and shards.

    The weight of a region or rack is the sum of its children's weights, unless ``pinned`` overrides it under the key
    ``(region,)`` or ``(region, rack)``. Changes below a pinned node never move rows into or out of its subtree.
    """

    shards: tuple[Shard, ...]
    pinned: Mapping[tuple[str, ...], float] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if (
            not len({shard.number for shard in self.shards})
            == len(self.shards)
            <= MAX_SHARDS
        ):
            raise ValueError(
                f"a topology has at most {MAX_SHARDS} shards, each with its own number"
            )
        weights = [*(shard.weight for shard in self.shards), *self.pinned.values()]
        if not all(0 <= weight < math.inf for weight in weights) or not self.tree():
            raise ValueError(
                "weights must be finite and not negative, and some shard must be able to take rows"
            )

    @classmethod
    def even(
        cls, num_shards: int, shards_per_rack: int = 4, racks_per_region: int = 2
    ) -> Topology:
        """Build a topology of equally weighted shards, numbered from 0, filling racks and regions in order."""
        locations = (
            divmod(shard_id // shards_per_rack, racks_per_region)
            for shard_id in range(num_shards)
        )
        return cls(
            tuple(
                Shard(n, f"region-{region}", f"rack-{rack}")
                for n, (region, rack) in enumerate(locations)
            )
        )

    def grown(self, weight: float = 1.0) -> Topology:
        """Return a copy with an extra shard in a new region. Only that shard's proportional share of rows moves."""
        shard_id = max(shard.number for shard in self.shards) + 1
        return replace(
            self,
            shards=(
                *self.shards,
                Shard(shard_id, f"region-of-shard-{shard_id}", "rack-0", weight),
            ),
        )

    def tree(self) -> list[dict]:
        """Return the regions, racks and shards that can receive rows, with children nested under ``below``."""
        hierarchy: dict = {}
        for shard in self.shards:
            hierarchy.setdefault(shard.region, {}).setdefault(shard.rack, {})[
                str(shard.number)
            ] = shard
        return self._nodes((), hierarchy)

    def _nodes(self, parent_path: tuple[str, ...], children: Mapping) -> list[dict]:
        nodes = []
        for name, child in sorted(children.items()):
            path = (*parent_path, name)
            if isinstance(child, Shard):
                subtree, weight = child.number, child.weight
            else:
                subtree = self._nodes(path, child)
                weight = (
                    self.pinned.get(path, sum(node["weight"] for node in subtree))
                    if subtree
                    else 0
                )
            if weight:
                nodes.append(
                    {
                        "name": name,
                        "path": json.dumps(path),
                        "weight": float(weight),
                        "below": subtree,
                    }
                )
        return nodes


def _straw2_select(children: Column, key: Column) -> Column:
    def score_child(child: Column, index: Column) -> Column:
        uniform = (
            F.shiftrightunsigned(F.xxhash64(child["path"], key), 12) + 0.5
        ) / float(1 << 52)
        return F.struct(
            (F.log(uniform) / child["weight"]).alias("length"), index.alias("place")
        )

    return F.get(children, F.array_max(F.transform(children, score_child))["place"])


def with_placement(
    docs: DataFrame, topology: Topology, key: str = "doc_id", output: str = "place"
) -> DataFrame:
    """Add a struct of each row's ``region``, ``rack`` and ``shard``, determined only by ``key`` and the topology.

    Rows with equal keys go to the same shard, as do all rows with a null key.
    """
    region_col = unique_column_name()
    rack_col = unique_column_name()
    shard_col = unique_column_name()
    key_str = F.col(key).cast("string")
    assigned_df = (
        docs.withColumn(
            region_col,
            _straw2_select(nested_literal(topology.tree(), _TREE_SCHEMA), key_str),
        )
        .withColumn(rack_col, _straw2_select(F.col(region_col)["below"], key_str))
        .withColumn(shard_col, _straw2_select(F.col(rack_col)["below"], key_str))
    )
    placement = F.struct(
        F.col(region_col)["name"].alias("region"),
        F.col(rack_col)["name"].alias("rack"),
        F.col(shard_col)["below"].alias("shard"),
    )
    return assigned_df.withColumn(output, placement).drop(
        region_col, rack_col, shard_col
    )


def with_shard_positions(
    docs: DataFrame,
    topology: Topology,
    key: str = "doc_id",
    output: str = "place",
    identity: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Add the ``with_placement`` struct plus a ``slot`` field that numbers each shard's rows consecutively from 0.

    The order is pseudorandom but deterministic in the ``identity`` columns; rows with equal values, including nulls,
    get adjacent slots. If ids can be null or duplicated, add a tie-breaker column. To avoid sorting a whole shard in
    one task, each shard is bucketed by a hash of the identity columns, and a bucket's slots are offset by the row
    count of the preceding buckets. There are at most ``MAX_SHARDS`` buckets in total, which bounds the size of the
    broadcast offsets table.
    """
    placement_col = unique_column_name()
    shard_col = unique_column_name()
    bucket_col = unique_column_name()
    offset_col = unique_column_name()
    identity_hash = F.xxhash64(F.lit("slot"), *identity)
    bucketed_df = with_placement(docs, topology, key, placement_col).withColumns(
        {
            shard_col: F.col(placement_col)["shard"],
            bucket_col: F.pmod(
                identity_hash, F.lit(MAX_SHARDS // len(topology.shards))
            ),
        }
    )
    bucket_sizes_df = bucketed_df.groupBy(shard_col, bucket_col).count()
    preceding_rows = F.sum("count").over(
        Window.partitionBy(shard_col).orderBy(bucket_col)
    ) - F.col("count")
    offsets_df = bucket_sizes_df.select(
        shard_col, bucket_col, preceding_rows.alias(offset_col)
    )

    index_in_bucket = (
        F.row_number().over(
            Window.partitionBy(shard_col, bucket_col).orderBy(identity_hash, *identity)
        )
        - 1
    )
    result_df = bucketed_df.join(
        F.broadcast(offsets_df), [shard_col, bucket_col], "left"
    )
    result_df = result_df.withColumn(
        output,
        F.col(placement_col).withField("slot", F.col(offset_col) + index_in_bucket),
    )
    return result_df.drop(placement_col, shard_col, bucket_col, offset_col)
