"""Graph jobs against plain-Python versions of the same definitions."""

import ipaddress
import os

import numpy as np
import pyarrow.parquet as pq
import pytest

from sensorlake.plans import analytics

EST = {"SF", "S1", "S2", "S3", "RSTO", "RSTR"}


def _rows(folder, name):
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


def _local(folder):
    nets = set()
    for r in _rows(folder, "site_lists"):
        if r["list_name"] == "local_net":
            try:
                nets.add(ipaddress.ip_network(r["item"].strip(), strict=False))
            except ValueError:
                pass

    def check(a):
        try:
            ip = ipaddress.ip_address(a)
        except ValueError:
            return False
        return any(ip.version == n.version and ip in n for n in nets)
    return check


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def test_components(spark, folder):
    local = _local(folder)
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for r in _rows(folder, "conn_log"):
        a, b = r["id_orig_h"], r["id_resp_h"]
        if a != b and local(a) and local(b):
            ra, rb = find(a), find(b)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for v in parent:
        groups.setdefault(find(v), []).append(v)
    want = {v: (min(g), len(g)) for g in groups.values() for v in g}
    got = {r["host"]: (r["component"], r["size"])
           for r in analytics.internal_host_components(spark, folder).collect()}
    assert got == want


def test_pagerank(spark, folder):
    conn = _rows(folder, "conn_log")
    verts = sorted({r["id_orig_h"] for r in conn} | {r["id_resp_h"] for r in conn})
    idx = {v: i for i, v in enumerate(verts)}
    edges = {(r["id_orig_h"], r["id_resp_h"]) for r in conn if r["id_orig_h"] != r["id_resp_h"]}
    n = len(verts)
    out = np.zeros(n)
    for a, _ in edges:
        out[idx[a]] += 1
    r = np.full(n, 1.0 / n)
    for _ in range(1000):
        nxt = np.full(n, (1 - 0.85) / n + 0.85 * r[out == 0].sum() / n)
        for a, b in edges:
            nxt[idx[b]] += 0.85 * r[idx[a]] / out[idx[a]]
        if np.abs(nxt - r).max() < 1e-15:
            break
        r = nxt
    got = {row["host"]: row["rank"] for row in analytics.host_pagerank(spark, folder).collect()}
    assert set(got) == set(verts)
    for v in verts:
        assert abs(got[v] - r[idx[v]]) <= 1e-3 * r[idx[v]]


def test_lateral_reach(spark, folder):
    local = _local(folder)
    reach = {}
    for s in _rows(folder, "ssh_log"):
        if s["auth_success"] is True and local(s["id_resp_h"]) and not local(s["id_orig_h"]):
            h = s["id_resp_h"]
            if h not in reach or s["ts"] < reach[h]:
                reach[h] = s["ts"]
    entry = dict(reach)
    steps = [(c["id_orig_h"], c["id_resp_h"], c["ts"]) for c in _rows(folder, "conn_log")
             if c["conn_state"] in EST and c["id_orig_h"] != c["id_resp_h"]
             and local(c["id_orig_h"]) and local(c["id_resp_h"])]
    changed = True
    while changed:
        changed = False
        for a, b, t in steps:
            if a in reach and reach[a] <= t and (b not in reach or t < reach[b]):
                reach[b] = t
                changed = True
    want = {h: (t, entry.get(h) == t) for h, t in reach.items()}
    got = {r["host"]: (r["reached_at"], r["entry"]) for r in analytics.lateral_reach(spark, folder).collect()}
    assert {h: v[1] for h, v in got.items()} == {h: v[1] for h, v in want.items()}
    assert {h: v[0].timestamp() for h, v in got.items()} == {h: v[0].timestamp() for h, v in want.items()}
