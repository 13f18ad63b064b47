import random

from hexlore.operators.components import connected_components


def _expected(links):
    parent = {n: n for link in links for n in link}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x
    for a, b in links:
        a, b = find(a), find(b)
        parent[max(a, b)] = min(a, b)
    return {n: find(n) for n in parent}


def test_components_match_union_find(spark):
    chance = random.Random(3)
    links = [(chance.randrange(60), chance.randrange(60)) for _ in range(35)]
    links = [link for link in links if link[0] != link[1]]
    links += links[:3] + [(100 + i, 101 + i) for i in range(70)]  # repeats and one long chain
    rows = spark.createDataFrame([*links, (7, 7), (None, 5)], "src long, dst long")
    assert {r.node: r.component for r in connected_components(rows).collect()} == _expected(links)


def test_no_links(spark):
    assert connected_components(spark.createDataFrame([], "src string, dst string")).count() == 0
