"""Periodic runs, curve shards and importance resampling against plain-Python versions of their rules.

All texts are invented for these tests.
"""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from hashlib import sha256
from itertools import product
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from sensorlake.llm.curve_shards import curve_index, curve_shards, write_shards
from sensorlake.llm.importance import importance_ranks, resampled
from sensorlake.llm.periodic_runs import collapse_runs, run_report

#: Names that the operators use inside; none of them may disturb or get lost.
EXTRA = "source string, position long, part string, shard string, before int, score string, words string"


def with_extras(spark, rows, schema="doc_id long, text string"):
    extra = ("a", 7, "p", "s", 1, "x", "w")
    return spark.createDataFrame([(*row, *extra) for row in rows], f"{schema}, {EXTRA}").repartition(3)


def plain_runs(words: list[str]) -> list[tuple[int, int, int]]:
    """Every stretch with smallest period q and at least max(6, 4 q) words that no word beside it prolongs."""
    found = {}
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j > i and j - i + q >= max(6, 4 * q):
                found.setdefault((i, j - i + q), q)  # the smallest period comes first
            i = j + 1 if j == i else j
    return sorted([(a, n, q) for (a, n), q in found.items()], key=lambda r: (r[0], r[2]))


@pytest.fixture(scope="module")
def repetitive():
    rng = random.Random(5)
    texts = [None, "", " \t\n", "a", "a " * 5, "a " * 6, "a b " * 4, "A a " * 4, "x " + "b c d " * 4 + "b c", "  " * 7]
    for _ in range(150):
        n = rng.randint(1, 60)
        words = rng.choices("ab" if rng.random() < 0.5 else "abcdefgh", k=n)
        for _ in range(rng.randint(0, 3)):
            at, q = rng.randrange(n), rng.randint(1, 6)
            words[at:at] = (words[at : at + q] * 6)[: rng.randint(1, 30)]
        texts.append("  ".join(words))
    period = [f"w{i}" for i in range(5000)]
    texts.append(" ".join(["the", *period * 4, *period[:17], "end"]))  # one very long period
    texts.append(" ".join(["no"] * 30_000))
    rows = [(i, text) for i, text in enumerate(texts)]
    return [*rows, rows[8], (None, "z " * 9)]


def test_periodic_runs(spark, repetitive):
    found = Counter((r.doc_id, tuple(tuple(run) for run in r.runs), r.text) for r in collapse_runs(with_extras(spark, repetitive)).collect())
    want = Counter()
    for doc_id, text in repetitive:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = plain_runs(words) if len(words) < 20_000 else [(1, 20_017, 5000)] if words[0] == "the" else [(0, 30_000, 1)]
        again = {i for start, length, period in runs for i in range(start + period, start + length)}
        want[doc_id, tuple(runs), " ".join(w for i, w in enumerate(words) if i not in again)] += 1
    assert found == want
    assert sum(len(runs) > 1 for _, runs, _ in want) > 10


def test_run_report(spark):
    rows = [(1, "a b a b a b a b x c c c c c c"), (2, "a b c d"), (3, None)]
    one, two, three = sorted(run_report(spark.createDataFrame(rows, "doc_id long, text string")).collect())
    assert one[:6] == (1, 2, 9, 6, 1, 6000)
    assert one.runs_sha256 == sha256(b"0,8,2\n9,6,1\n").hexdigest()
    assert one.collapsed_sha256 == sha256(b"a b x c").hexdigest()
    assert two[:7] == (2, 0, None, None, None, None, sha256(b"").hexdigest())
    assert two.collapsed_sha256 == sha256(b"a b c d").hexdigest() and three.collapsed_sha256 == sha256(b"").hexdigest()
    assert run_report(spark.createDataFrame([], "doc_id long, text string")).count() == 0


@pytest.mark.parametrize("dimensions", [2, 3, 4])
def test_curve_visits_every_cell_by_single_steps(spark, dimensions):
    names = [f"x{i}" for i in range(dimensions)]
    cells = spark.createDataFrame(list(product(range(4), repeat=dimensions)), ", ".join(f"{n} int" for n in names))
    placed = cells.select(curve_index([F.col(n) for n in names], bits=2).alias("at"), *names).orderBy("at").collect()
    assert [r["at"] for r in placed] == list(range(4**dimensions))
    assert all(sum(abs(a - b) for a, b in zip(x[1:], y[1:])) == 1 for x, y in zip(placed, placed[1:]))


@pytest.fixture(scope="module")
def sized(spark):
    rng = random.Random(2)
    rows = [(i, rng.choice(["web-a", "web-b", "web-c", None]), rng.randint(0, 999)) for i in range(2000)]
    rows += [(i, "web-a", 5) for i in range(2000, 3001)] + [rows[0], (None, None, None)]  # a third in one cell
    return spark.createDataFrame(rows, "doc_id long, site string, size int").withColumns({"position": F.lit(3), "part": F.lit("p"), "tie0": F.lit(1)})


def test_curve_shards(spark, sized, tmp_path):
    placed = curve_shards(sized, ["site", "size"], 16, ties=["doc_id"])
    write_shards(placed, f"{tmp_path}/shards")
    stored = spark.read.parquet(f"{tmp_path}/shards")
    assert Counter(stored.select(*sized.columns).collect()) == Counter(sized.collect())
    shards = {}
    for r in stored.collect():
        shards.setdefault(r["shard"], []).append(r)
    sizes = {len(rows) for rows in shards.values()}
    assert len(shards) == 16 and max(sizes) - min(sizes) <= 1
    assert all(sorted(r["slot"] for r in rows) == list(range(len(rows))) for rows in shards.values())
    # a reader that wants one site's large rows skips most shards by their least and greatest values
    spans = [({r["site"] or "" for r in rows}, max(r["size"] or 0 for r in rows)) for rows in shards.values()]
    assert sum(min(site) <= "web-b" <= max(site) and top >= 900 for site, top in spans) <= 5


def test_few_rows_or_none_are_sharded(spark, sized):
    few = curve_shards(sized.where("doc_id < 3").distinct(), ["site", "size"], 16, ties=["doc_id"]).collect()
    assert len({r["shard"] for r in few}) == 3 and {r["slot"] for r in few} == {0}
    assert curve_shards(sized.where("false"), ["site", "size"], 16, ties=["doc_id"]).count() == 0


def ngram_keys(text: str | None, longest: int) -> list[int]:
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode())
    return [crc32(" ".join(words[i : i + n]).encode()) % 50 for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


@pytest.mark.parametrize("longest", [1, 2])
def test_importance_ranks(spark, longest):
    rng = random.Random(4)
    texts = [" ".join(rng.choices(["Red", "green", "blue;", "sky-9", "Été", "x"], k=rng.randint(0, 12))) for _ in range(60)]
    rows = list(enumerate([*texts, None, "", "!? " * 9, "red " * 9000]))
    rows += [rows[3], (3, "another text of the same id")]
    target = [("blue sky",), (None,), ("sky 9 x",)]
    counts = [Counter(k for t in texts for k in ngram_keys(t, longest)) for texts in ([t for _, t in rows], [t for (t,) in target])]
    s, t = (sum(c.values()) for c in counts)
    gain = [math.floor(1000 * math.log((counts[1][b] + 1) * (s + 50) / ((counts[0][b] + 1) * (t + 50)))) for b in range(50)]
    want = []
    for doc_id, text in rows:
        keys = ngram_keys(text, longest)
        u = (int(sha256(f"7:{doc_id}".encode()).hexdigest()[:8], 16) + 0.5) / 2**32
        weight = sum(gain[k] for k in keys)
        want.append((doc_id, len(ngram_keys(text, 1)), len(keys), weight, weight + math.floor(-1000 * math.log(-math.log(u)))))
    taking_part = sorted((r for r in want if r[1] >= 4), key=lambda r: (-r[4], r[0]))
    drawn = len(taking_part) * 30 // 100
    want = Counter([(*r, i + 1 if i < drawn else None) for i, r in enumerate(taking_part)] + [(*r, None) for r in want if r[1] < 4])
    docs = with_extras(spark, rows)
    got = importance_ranks(docs, spark.createDataFrame(target, "text string"), 30, seed=7, longest=longest, buckets=50, least_words=4)
    assert Counter(tuple(r)[:-1] for r in got.collect()) == want and drawn > 5


def test_resampled_documents_resemble_the_target(spark):
    rng = random.Random(6)
    topics = {"law": ["court", "judge", "plea"], "sea": ["wave", "ship", "tide"]}
    rows = [(i, " ".join(rng.choices(topics["law" if i % 2 else "sea"], k=40))) for i in range(400)]
    docs = with_extras(spark, rows)
    drawn = resampled(docs, spark.createDataFrame([("the ship rides a wave",)], "text string"))
    assert drawn.columns == docs.columns
    drawn = drawn.collect()
    assert len(drawn) == 40 and sum(r["doc_id"] % 2 == 0 for r in drawn) == 40
    assert resampled(docs.where("false"), docs.where("false")).count() == 0
