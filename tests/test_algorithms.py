"""Graph algorithms and evaluation measures against brute-force answers on small graphs and
score tables built by the tests."""

import itertools
import random

import pytest
from pyspark.sql import functions as F

from returnlens.functions.joins import join_in_blocks


def brute_auc(rows):
    pos = [s for y, s in rows if y == 1 and s is not None]
    neg = [s for y, s in rows if y != 1 and s is not None]
    if not pos or not neg:
        return None
    good = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return good / (len(pos) * len(neg))


def brute_pagerank(nodes, edges, iterations=20, d=0.85):
    out = {}
    for s, t, w in edges:
        out[s] = out.get(s, 0.0) + w
    pr = {n: 1 - d for n in nodes}
    for _ in range(iterations):
        new = {n: 1 - d for n in nodes}
        for s, t, w in edges:
            new[t] += d * pr[s] * w / out[s]
        pr = new
    return pr


def brute_modularity(edges, community):
    two_m = 2 * sum(w for _, _, w in edges)
    deg, inner = {}, 0.0
    for s, t, w in edges:
        deg[s] = deg.get(s, 0.0) + w
        deg[t] = deg.get(t, 0.0) + w
        if community[s] == community[t]:
            inner += 2 * w
    tot = {}
    for n, k in deg.items():
        tot[community[n]] = tot.get(community[n], 0.0) + k
    return inner / two_m - sum((v / two_m) ** 2 for v in tot.values())


def two_cliques():
    left = ["a", "b", "c", "d"]
    right = ["w", "x", "y", "z"]
    edges = [(s, t, 1.0) for s, t in itertools.combinations(left, 2)]
    edges += [(s, t, 1.0) for s, t in itertools.combinations(right, 2)]
    edges.append(("d", "w", 1.0))
    return left + right, edges


def test_join_in_blocks_equals_a_plain_join(spark):
    left = spark.range(200).selectExpr("if(id < 150, 0, id % 7) as k", "id as a")
    right = spark.range(90).selectExpr("if(id < 60, 0, id % 9) as k", "id as b")
    found = join_in_blocks(left, right, "k", block_rows=11)
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, left.join(right, "k").collect()))
