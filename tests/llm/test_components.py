import random

from plaudit.llm.components import EDGE_SCHEMA, find_component_roots
from tests.helpers import assert_rows
from tests.llm.helpers import find_connected_components, make_df_with_extra_columns


def test_long_path_and_star_graph_converge_across_partitions(spark, many_slices):
    path = random.Random(0).sample(range(200), 200)
    edges = [
        *zip(path, path[1:]),
        *((399, leaf) for leaf in range(200, 390)),
        (395, 395),
        (391, 392),
        (392, 391),
    ]
    edges_df = make_df_with_extra_columns(
        spark, edges, EDGE_SCHEMA, partitions=5
    ).select("child", "parent")
    expected = [
        (node, min(component))
        for node, component in enumerate(find_connected_components(400, edges))
        if node != min(component)
    ]
    assert_rows(find_component_roots(edges_df), expected)
