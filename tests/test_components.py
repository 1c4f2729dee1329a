import pytest

from vicinage.operators.components import connected_components, merge_components

EDGE_SCHEMA = "node long, parent long"


@pytest.mark.parametrize(
    ("further", "expected"),
    [
        ([], {2: 1, 3: 1, 5: 4, 7: 6, 9: 8}),
        (
            [(4, 6), (6, 0), (8, 8), (1, 10)],
            {2: 1, 3: 1, 10: 1, 4: 0, 5: 0, 6: 0, 7: 0, 9: 8},
        ),
    ],
)
def test_merging_components_relabels_all_members(either_spark, further, expected):
    edges_df = either_spark.createDataFrame(
        [(1, 2), (3, 1), (4, 5), (7, 6), (8, 9)], EDGE_SCHEMA
    )
    new_edges_df = either_spark.createDataFrame(further, EDGE_SCHEMA)
    merged_df = merge_components(connected_components(edges_df), new_edges_df)
    assert sorted(merged_df.collect()) == sorted(expected.items())
