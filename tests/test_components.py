import itertools
import random

from pyspark.sql.functions import collect_list

from tillbook.operators.components import connected_components


def test_finds_components_in_chain_star_and_ring_graphs(spark):
    nodes = random.Random(1).sample(range(-(10**12), 10**12), 700)
    star = nodes[:600]
    ring = nodes[600:698]
    pair = nodes[698:]
    chain = list(range(400))
    edges = [
        *itertools.pairwise(chain),
        *((star[0], leaf) for leaf in star[1:]),
        *itertools.pairwise([*ring, ring[0]]),
        *[tuple(pair), tuple(reversed(pair))] * 2,
    ]

    components_df = connected_components(spark.createDataFrame(edges, "a long, b long"))

    groups = components_df.groupBy("component").agg(collect_list("node")).collect()
    actual = sorted(sorted(members) for _, members in groups)
    assert actual == sorted(map(sorted, (chain, star, ring, pair)))
