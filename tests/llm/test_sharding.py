import json
import math
import re
import zlib
from collections import Counter, defaultdict
from dataclasses import replace

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from termwatch.llm import jobs
from termwatch.llm.__main__ import main
from termwatch.llm.sharding import Shard, Topology, with_placement, with_shard_positions
from tests.llm.support import (
    assert_only_column_added,
    index_by_id,
    documents,
    make_edge_case_rows,
    get_physical_plan,
    read_table_rows,
    with_clashing_columns,
)
from tests.support import rows_of

NUM_ROWS = 40_000
EVEN_TOPOLOGY = Topology.even(16)


def get_placements(spark, topology):
    placement_df = with_placement(
        spark.range(0, NUM_ROWS, 1, 2).toDF("doc_id"), topology
    )
    return [
        (row["region"], row["rack"], row["shard"])
        for row in rows_of(placement_df.select("place.*"))
    ]


def get_moved_placements(spark, old_topology, new_topology):
    return [
        (old, new)
        for old, new in zip(
            get_placements(spark, old_topology), get_placements(spark, new_topology)
        )
        if old != new
    ]


def with_shard_weights(topology, weights):
    shards = tuple(
        replace(shard, weight=weights.get(shard.number, shard.weight))
        for shard in topology.shards
    )
    return replace(topology, shards=shards)


def test_placements_match_recursive_reference(spark):
    topology = replace(
        with_shard_weights(Topology.even(14), {0: 4, 5: 0.5, 9: 0}),
        pinned={("region-1", "rack-0"): 7},
    )
    leaf_weights = {
        (shard.region, shard.rack, str(shard.number)): shard.weight
        for shard in topology.shards
        if shard.weight
    }

    def get_children(node):
        return {
            leaf[: len(node) + 1] for leaf in leaf_weights if leaf[: len(node)] == node
        }

    def get_weight(node):
        return (
            topology.pinned.get(node)
            or leaf_weights.get(node)
            or sum(map(get_weight, get_children(node)))
        )

    def place_key(key, node=()):
        def rendezvous_score(child):
            key_hash = xxh64_intdigest(
                str(key).encode(), xxh64_intdigest(json.dumps(child).encode(), 42)
            )
            return math.log(key_hash / 2**64) / get_weight(child)

        return (
            (*node[:2], int(node[2]))
            if node in leaf_weights
            else place_key(key, max(get_children(node), key=rendezvous_score))
        )

    assert get_placements(spark, topology)[:5_000] == [
        place_key(key) for key in range(5_000)
    ]


def test_shard_sizes_are_proportional_to_weights(spark):
    topology = with_shard_weights(Topology.even(10), {0: 4, 5: 2, 8: 0, 9: 0})
    sizes = Counter(shard for *_, shard in get_placements(spark, topology))
    expected = [NUM_ROWS * shard.weight / 12 for shard in topology.shards]
    assert [sizes[shard.number] for shard in topology.shards] == pytest.approx(
        expected, rel=0.06
    )


@pytest.mark.parametrize("shards", [1, 6, 16])
def test_adding_shard_moves_proportional_share_to_new_shard_only(spark, shards):
    moved = get_moved_placements(
        spark, Topology.even(shards), Topology.even(shards).grown()
    )
    assert {new[2] for _, new in moved} == {shards}
    assert len(moved) == pytest.approx(NUM_ROWS / (shards + 1), rel=0.08)


def test_rows_move_only_into_subtrees_with_increased_weight(spark):
    reweighted_path = ("region-0", "rack-1", 5)
    for old, new in set(
        get_moved_placements(
            spark, EVEN_TOPOLOGY, with_shard_weights(EVEN_TOPOLOGY, {5: 3})
        )
    ):
        level = next(level for level in range(3) if old[level] != new[level])
        assert new[: level + 1] == reweighted_path[: level + 1]


def test_adding_shard_to_pinned_rack_rebalances_only_that_rack(spark):
    pinned = replace(EVEN_TOPOLOGY, pinned={("region-1", "rack-0"): 4})
    extended = replace(pinned, shards=(*pinned.shards, Shard(16, "region-1", "rack-0")))
    assert {
        (old[2], new[2]) for old, new in get_moved_placements(spark, pinned, extended)
    } == {(old, 16) for old in range(8, 12)}


def assert_contiguous_slots(placements):
    slots_by_shard = defaultdict(list)
    for placement in placements:
        slots_by_shard[placement["shard"]].append(placement["slot"])
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_edge_case_rows_get_contiguous_slots(spark):
    docs = with_clashing_columns(
        documents(spark, make_edge_case_rows() + [(None, None)] * 3)
    )
    rows = assert_only_column_added(
        docs, with_shard_positions(docs, Topology.even(3)), "place"
    )
    assert_contiguous_slots(row["place"] for row in rows)
    assert len({(row["doc_id"], row["place"]["shard"]) for row in rows}) == len(
        {row["doc_id"] for row in rows}
    )
    assert rows_of(with_shard_positions(docs.limit(0), EVEN_TOPOLOGY)) == []


def test_hot_key_slots_are_contiguous_and_independent_of_partitioning(spark):
    docs = spark.range(6_000).select(
        F.col("id").alias("doc_id"), (F.col("id") % 3 > 0).alias("source")
    )
    first, second = (
        index_by_id(
            with_shard_positions(
                docs.repartition(n_partitions), EVEN_TOPOLOGY, key="source"
            )
        )
        for n_partitions in (1, 5)
    )
    assert first == second
    assert_contiguous_slots(row["place"] for row in first.values())


def test_null_id_rows_are_spread_deterministically_within_shard(spark):
    docs = spark.range(3_000).select(
        F.when(F.col("id") % 3 > 0, F.col("id")).alias("doc_id"), "id"
    )
    placement_dfs = (
        with_shard_positions(
            docs.repartition(n_partitions), Topology.even(1), identity=docs.columns
        )
        for n_partitions in (1, 5)
    )
    first, second = (
        {row["id"]: row["place"]["slot"] for row in rows_of(df)} for df in placement_dfs
    )
    assert first == second and sorted(first.values()) == list(range(3_000))
    assert {slot // 300 for row_id, slot in first.items() if row_id % 3 == 0} == set(
        range(10)
    )


def test_rejects_invalid_topologies():
    for shards in (
        [],
        [Shard(0, "a", "b", 0)],
        [Shard(0, "a", "b", -1)],
        [Shard(0, "a", "b"), Shard(0, "a", "c")],
    ):
        with pytest.raises(ValueError):
            Topology(tuple(shards))


def test_job_places_every_document_without_python_udfs(spark, small_dir):
    result_df = jobs.shard_placement(spark, small_dir)
    rows = index_by_id(result_df)
    texts = {
        row["doc_id"]: row["text"].encode()
        for row in read_table_rows(small_dir, "documents")
    }
    assert {
        doc_id: (row["size"], row["text_crc32"]) for doc_id, row in rows.items()
    } == {doc_id: (len(text) + 1, zlib.crc32(text)) for doc_id, text in texts.items()}
    assert all(
        0 <= row["shard"] < 16 and row["grown_shard"] in (row["shard"], 16)
        for row in rows.values()
    )
    assert_contiguous_slots(rows.values())
    assert not re.search(
        "Python|Arrow|SinglePartition|from_json", get_physical_plan(result_df)
    )


def test_cli_writes_job_output(spark, small_dir, tmp_path):
    main(["shard_placement", small_dir, f"{tmp_path}/shards.parquet"])
    assert (
        index_by_id(read_table_rows(tmp_path, "shards")).keys()
        == index_by_id(read_table_rows(small_dir, "documents")).keys()
    )
