"""Connected components whatever the order and the names of the columns."""

import pytest

from tickertext.llm.components import connected_components


@pytest.mark.parametrize("names", ["a long, b long", "node long, other long", "component long, node long"])
def test_links_in_both_directions_join_components(spark, names):
    links = [(5, 1), (2, 5), (3, 5), (9, 7), (7, 9), (4, 4), (None, 3), (8, None)] + [(i, i + 1) for i in range(20, 40)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(links, names)).collect()))
    assert got == {5: 1, 2: 1, 3: 1, 9: 7} | {i: 20 for i in range(21, 41)}
