import random

from courtcast.llm.components import LINK_SCHEMA, connected_components
from courtcast.sources.scratch import WorkingTables
from tests.llm import made_up


def test_labels_chains_stars_and_cycles_with_min_node_id(spark):
    rng = random.Random(0)
    shuffled_ids = rng.sample(range(-100, 300), 400)
    edges = [
        *zip(shuffled_ids, shuffled_ids[1:]),
        *((node, node + 1) for node in range(1000, 1200)),
        *((2999, node) for node in range(2000, 2300)),
        *((rng.randrange(4000, 4400), rng.randrange(4000, 4400)) for _ in range(250)),
        (9000, 9000),
    ]
    labels = made_up.brute_force_components(
        {node for edge in edges for node in edge}, edges
    )
    with WorkingTables(spark) as scratch:
        actual = connected_components(
            made_up.table(spark, edges, LINK_SCHEMA), scratch
        ).collect()
    assert sorted(map(tuple, actual)) == sorted(
        item for item in labels.items() if len({*item}) > 1
    )


def test_deduplicates_edges_across_partitions(spark):
    edges = spark.range(6, numPartitions=3).selectExpr(
        "id % 2 + 1 AS node", "0L AS parent"
    )
    with WorkingTables(spark) as scratch:
        assert sorted(map(tuple, connected_components(edges, scratch).collect())) == [
            (1, 0),
            (2, 0),
        ]
