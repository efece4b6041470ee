"""Connected components against a union-find."""

import random

import pytest

from ordersight.llm.components import connected

CHAIN = [(i, i + 1) for i in range(60)]
RANDOM = [(random.Random(i).randrange(90), random.Random(-i - 1).randrange(90)) for i in range(70)]


@pytest.mark.parametrize("links", [CHAIN, RANDOM, [(4, 4)], []], ids=["chain", "random", "loop", "none"])
def test_every_id_finds_the_smallest_it_can_reach(spark, links):
    above = {}

    def top(x):
        while x in above:
            x = above[x]
        return x

    for a, b in links:
        a, b = sorted((top(a), top(b)))
        if a != b:
            above[b] = a
    wanted = sorted((x, top(x)) for x in {x for a, b in links if a != b for x in (a, b)})
    found = connected(spark.createDataFrame(links, "a long, b long"))
    assert sorted(map(tuple, found.collect())) == wanted
