"""Near-duplicate embeddings against a comparison of every pair."""

from __future__ import annotations

import numpy as np
import pytest

from rechargeflow.llm.embeddings import decode_e8, near_duplicate_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, kept string"


def brute_force(rows, least=0.98):
    """n_links and component by comparing all pairs in double precision."""
    links = {r[0]: set() for r in rows}
    good = []
    for i, v, label, _ in rows:
        if label is not None and v and all(c is not None and np.isfinite(c) for c in v) and any(v):
            x = np.asarray(v, np.float32).astype(float)
            good.append((i, x / np.linalg.norm(x), label))
    for n, (i, x, a) in enumerate(good):
        for j, y, b in good[:n]:
            if a == b and len(x) == len(y) and x @ y >= least:
                links[i].add(j)
                links[j].add(i)
    out = {}
    for i in links:
        seen, todo = {i}, [i]
        while todo:
            for j in links[todo.pop()] - seen:
                seen.add(j)
                todo.append(j)
        out[i] = (len(links[i]), min(seen), min(seen) == i)
    return out


def rows_with_copies(rng, groups=40, size=6, dims=64):
    rows, n = [], 0
    for g in range(groups):
        centre = rng.normal(size=dims)
        for k in range(size):
            noise = rng.uniform(0, 0.2) * np.linalg.norm(centre) / np.sqrt(dims)
            v = centre if k == 1 else centre + noise * rng.normal(size=dims)
            rows.append((n, [float(np.float32(c)) for c in v], g % 3, "x"))
            n += 1
    return rows


def test_links_match_brute_force(spark):
    rng = np.random.default_rng(1)
    rows = rows_with_copies(rng)
    big = rng.normal(size=64)
    rows += [(1000 + k, [float(np.float32(c)) for c in big + 0.08 * rng.normal(size=64)], 1, "x") for k in range(300)]
    v = rows[0][1]
    rows += [(5000, v, 0, None), (5001, v, None, None), (5002, None, 0, None), (5003, [0.0] * 64, 0, None),
             (5004, [float("nan")] + v[1:], 0, None), (5005, [None] + v[1:], 0, None), (5006, [], 0, None),
             (5007, v[:8], 0, None), (5008, [2 * c for c in v], 0, None), (5009, [float("inf")] * 64, 0, None)]
    got = {r[0]: tuple(r[1:]) for r in near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA)).collect()}
    want = brute_force(rows)
    assert len(got) == len(rows)
    found, all_links = sum(x[0] for x in got.values()), sum(x[0] for x in want.values())
    assert found <= all_links and found >= 0.999 * all_links
    assert sum(got[i] == want[i] for i in want) >= 0.99 * len(want)
    for i in range(5001, 5008):
        assert got[i] == (0, i, True)


def test_empty_table(spark):
    out = near_duplicate_vectors(spark.createDataFrame([], SCHEMA))
    assert out.columns == ["vec_id", "n_links", "component_id", "kept"] and out.count() == 0


def test_lattice_point_is_nearest():
    rng = np.random.default_rng(3)
    x = rng.normal(size=(500, 8)) * 2
    points = decode_e8(x)
    doubled = 2 * points
    assert np.allclose(doubled, np.rint(doubled)) and np.allclose(points.sum(axis=1) % 2, 0)
    distance = ((x - points) ** 2).sum(axis=1)
    from rechargeflow.llm.embeddings import NEIGHBOURS
    for step in NEIGHBOURS:
        assert (distance <= ((x - points - step) ** 2).sum(axis=1) + 1e-9).all()
    assert distance.max() <= 1 + 1e-9


@pytest.mark.parametrize("table", ["sf0.01", "odd"])
def test_every_link_of_a_stored_table_is_found(spark, data_root, table):
    df = spark.read.parquet(f"{data_root}/{table}/embeddings.parquet")
    rows = [(r.vec_id, r.embedding, r.label, None) for r in df.collect()]
    got = {r[0]: tuple(r[1:]) for r in near_duplicate_vectors(df).collect()}
    assert got == brute_force(rows)
