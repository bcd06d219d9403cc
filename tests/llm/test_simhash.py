"""SimHash near duplicates against brute force."""

from __future__ import annotations

import random
import re

import xxhash
from pyspark.sql import functions as F

from rechargeflow.llm.buckets import block_pairs
from rechargeflow.llm.simhash import BITS, covering_masks, fingerprint, near_duplicates


def plain_fingerprint(text, k=4):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    shingles = [" ".join(words[i : i + k]) for i in range(max(1, len(words) - k + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(BITS) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_force(rows, k=4, radius=4):
    prints = {i: plain_fingerprint(t, k) for i, t in rows}
    out = {}
    for i in prints:
        seen, todo = {i}, [i]
        while todo:
            at = prints[todo.pop()]
            near = {j for j, p in prints.items() if j not in seen and (p ^ at).bit_count() <= radius}
            seen |= near
            todo += near
        out[i] = (prints[i], min(seen))
    return out


def test_masks_cover_every_choice_of_positions():
    rng = random.Random(5)
    for radius in (0, 1, 2, 4, 6):
        masks = covering_masks(radius)
        for _ in range(3000):
            flipped = sum(1 << b for b in rng.sample(range(BITS), radius))
            assert any(m & flipped == 0 for m in masks)


def test_components_match_brute_force(spark):
    rng = random.Random(2)
    words = [f"w{n}" for n in range(400)]
    rows = []
    for g in range(60):
        base = rng.choices(words, k=rng.choice([1, 3, 5, 200, 400]))
        for _ in range(6):
            text = list(base)
            for _ in range(rng.randint(0, 3)):
                text[rng.randrange(len(text))] = rng.choice(words)
            rows.append((len(rows) + 10, " ".join(text)))
    rows += [(1, None), (2, ""), (3, " \t\n"), (4, "One"), (5, "one"), (6, "a b\x0bc\xa0d É é"), (7, "x " * 90_000)]
    df = spark.createDataFrame([(i, t, i, i) for i, t in rows], "doc_id long, text string, fingerprint long, node long")
    got = {r[0]: (r[1] % (1 << BITS), r[2]) for r in near_duplicates(df).collect()}
    assert got == brute_force(rows)


def test_large_bucket_is_split(spark, monkeypatch):
    import rechargeflow.llm.buckets as buckets

    monkeypatch.setattr(buckets.block_pairs, "__defaults__", (16,))
    rng = random.Random(9)
    base = rng.choices([f"w{n}" for n in range(300)], k=300)
    rows = [(n, " ".join(base[:n] + ["new"] + base[n + 1 :])) for n in range(200)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r[0]: (r[1] % (1 << BITS), r[2]) for r in near_duplicates(df).collect()} == brute_force(rows)


def test_buckets_of_a_small_file_are_not_broadcast(spark, scratch):
    spark.range(100).select(F.col("id").alias("fingerprint")).write.parquet(f"{scratch}/prints")
    prints = spark.read.parquet(f"{scratch}/prints")
    rows = prints.select("fingerprint", F.explode(F.sequence(F.lit(0), F.lit(30))).alias("bucket"))
    pairs = block_pairs(rows, "fingerprint")
    assert pairs.count() == 3100
    plan = pairs._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_repeated_and_missing_ids(spark):
    rows = [(1, "a b c d e"), (1, "a b c d e"), (None, "a b c d e"), (None, "z z y"), (2, "q r s t u")]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(got) == 5
    assert sorted((r[0] or 0, r[2] or 0) for r in got) == [(0, 0), (0, 1), (1, 1), (1, 1), (2, 2)]


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_fingerprint_of_short_texts():
    assert fingerprint(b"", 4) == fingerprint(None, 4) == 0
    assert fingerprint(b"A b", 4) == xxhash.xxh64_intdigest(b"a b", 42)
