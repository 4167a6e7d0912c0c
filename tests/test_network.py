from collections import defaultdict, deque

import duckdb
import numpy as np
import pytest

from contrail.operators import graph
from contrail.plans import network


def _flights(base):
    return duckdb.execute(f"SELECT Origin, Dest, UniqueCarrier, FlightNum FROM '{base}/ontime.parquet'").fetchall()


@pytest.fixture(scope="module", params=["small_dir", "odd_dir"])
def base(request):
    return request.getfixturevalue(request.param)


def test_hops_match_breadth_first_search(spark, base):
    rows = _flights(base)
    counts = defaultdict(int)
    adj = defaultdict(set)
    for o, d, _, _ in rows:
        counts[o] += 1
        adj[o].add(d)
    start = sorted(counts, key=lambda c: (-counts[c], c))[0]
    want = {start: 0}
    queue = deque([start])
    while queue:
        u = queue.popleft()
        for v in adj[u]:
            if v not in want:
                want[v] = want[u] + 1
                queue.append(v)
    got = {r.code: r.hops for r in network.hops_from_airport(spark, base).collect()}
    assert got == want


def _cut_off(adj, closed):
    """Sizes of the parts that the neighbours of ``closed`` fall into, without the largest, by search."""
    seen, parts = {closed}, []
    for start in adj[closed]:
        if start in seen:
            continue
        seen.add(start)
        part = [start]
        for u in part:
            fresh = adj[u] - seen
            seen |= fresh
            part += fresh
        parts.append(len(part))
    return sum(parts) - max(parts, default=0)


def test_closures_match_a_search_without_each_airport(spark, base):
    adj, flights = defaultdict(set), defaultdict(int)
    for o, d, _, _ in _flights(base):
        for a, b in {(o, d), (d, o)}:
            adj[a] |= {b} - {a}
            flights[a] += 1
    want = {a: (_cut_off(adj, a), flights[a]) for a in list(adj)}
    got = network.airport_closure_impact(spark, base).collect()
    assert {r.code: (r.n_cut_off, r.nb_flights) for r in got} == want and len(got) == len(want)
    assert any(n for n, _ in want.values())


def test_removal_impact_of_random_graphs(spark):
    rng = np.random.default_rng(4)
    adj, edges = defaultdict(set), []
    for part in range(60):
        size = int(rng.integers(1, 12))
        for a, b in rng.integers(0, size, (int(rng.integers(1, 2 * size + 1)), 2)):
            a, b = f"{part}-{a}", f"{part}-{b}"
            edges.append((a, b))
            adj[a] |= {b} - {a}
            adj[b] |= {a} - {b}
    links = spark.createDataFrame(edges, "src string, dst string")
    nodes = spark.createDataFrame([(a,) for a in adj], "node string")
    got = {r.node: r.cut_off for r in graph.removal_impact(nodes, links).collect()}
    assert got == {a: _cut_off(adj, a) for a in adj}
    assert graph.removal_impact(nodes.limit(0), links.limit(0)).count() == 0


def test_components_match_union_find(spark, base):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for o, d, _, _ in _flights(base):
        a, b = find(o), find(d)
        if a != b:
            parent[max(a, b)] = min(a, b)
    members = defaultdict(list)
    for x in list(parent):
        members[find(x)].append(x)
    want = {x: min(group) for group in members.values() for x in group}
    got = {r.code: r.component for r in network.airport_components(spark, base).collect()}
    assert got == want


def test_rank_matches_power_iteration(spark, base):
    rows = _flights(base)
    nodes = sorted({o for o, *_ in rows} | {d for _, d, *_ in rows})
    index = {c: i for i, c in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for o, d, _, _ in rows:
        if o != d:
            w[index[o], index[d]] += 1
    out = w.sum(axis=1)
    r = np.full(n, 1.0 / n)
    for _ in range(2000):
        dangling = r[out == 0].sum()
        flow = (r[out > 0] / out[out > 0]) @ w[out > 0]
        nxt = 0.15 / n + 0.85 * (flow + dangling / n)
        if np.abs(nxt - r).sum() < 1e-15:
            r = nxt
            break
        r = nxt
    got = {x.code: x.rank for x in network.airport_rank(spark, base).collect()}
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for c, i in index.items():
        assert abs(got[c] - r[i]) <= 1e-6 * r[i]


def _chain(legs):
    outs, ins = defaultdict(list), defaultdict(list)
    for o, d in legs:
        outs[o].append(d)
        ins[d].append(o)
    nodes = set(outs) | set(ins)
    if any(len(v) > 1 for v in outs.values()) or any(len(v) > 1 for v in ins.values()):
        return None
    starts = [x for x in nodes if outs[x] and not ins[x]]
    if len(starts) != 1:
        return None
    stops = [starts[0]]
    while outs[stops[-1]] and len(stops) <= len(legs):
        stops.append(outs[stops[-1]][0])
    return stops if len(stops) == len(legs) + 1 else None


def test_chains_match_brute_force(spark, base):
    legs = defaultdict(set)
    for o, d, c, f in _flights(base):
        legs[(c, f)].add((o, d))
    got = {(r.UniqueCarrier, r.FlightNum): r for r in network.route_chains(spark, base).collect()}
    assert set(got) == set(legs)
    for key, pairs in legs.items():
        want = _chain(pairs)
        row = got[key]
        assert row.n_legs == len(pairs)
        assert row.is_path == (want is not None)
        assert (list(row.stops) if row.stops is not None else None) == want


def test_chain_shapes(spark):
    # Made-up legs: a chain, a cycle, a fork and a chain plus a separate loop.
    rows = [("A", 1, "X", "Y"), ("A", 1, "Y", "Z"), ("A", 1, "W", "X"),
            ("A", 2, "X", "Y"), ("A", 2, "Y", "X"),
            ("A", 3, "X", "Y"), ("A", 3, "X", "Z"),
            ("A", 4, "P", "Q"), ("A", 4, "R", "S"), ("A", 4, "S", "R")]
    df = spark.createDataFrame(rows, "UniqueCarrier string, FlightNum int, Origin string, Dest string")
    got = {r.FlightNum: (r.n_legs, r.is_path, r.stops) for r in network.leg_chains(df).collect()}
    assert got[1] == (3, True, ["W", "X", "Y", "Z"])
    assert got[2] == (2, False, None)
    assert got[3] == (2, False, None)
    assert got[4] == (3, False, None)


@pytest.mark.parametrize("query,sql", [(network.hops_from_airport, network.HOPS_FROM_AIRPORT_SQL),
                                       (network.airport_components, network.AIRPORT_COMPONENTS_SQL)])
def test_graph_matches_recursive_sql(spark, base, query, sql):
    from tests.compare import assert_same_rows
    from tests.conftest import duck_over
    assert_same_rows(query(spark, base), duck_over(base).execute(sql).fetchall())
