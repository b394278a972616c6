"""The corpus jobs and the pipeline over a small folder, column by column. All texts are invented for these tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from hashlib import sha256
from zlib import crc32

import pytest

import corpus_pipeline
from sensorlake.llm import jobs

GOOD = "the river carried small boats past quiet villages while people repaired nets and told stories about winter".split()
BAD = "BUY!!! now $$$ click CLICK free FREE win!!! prize zzz xxx qqq 777 @@@ deal!!! cheap CHEAP offer%%% hot".split()
DOCS = "doc_id long, text string, lang string, source string, n_chars long, rank string, position int, key string"


def lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(8)
    good = [" ".join(rng.choices(GOOD, k=rng.randint(30, 90))) for _ in range(120)]
    bad = [" ".join(rng.choices(BAD, k=rng.randint(30, 90))) for _ in range(60)]
    item = " ".join(rng.sample(GOOD, 14))
    passage = " ".join(f"{w}{i}" for i, w in enumerate(rng.choices(GOOD, k=50)))
    long = rng.choices(GOOD, k=400)
    near = [*long[:5], "changed", *long[6:]]
    return {
        **dict(enumerate(good)), **{200 + i: t for i, t in enumerate(bad)},
        300: good[0].upper(), 301: good[0], 302: " ".join(near), 303: f"{good[1]} {item} {good[2]}",
        304: f"{passage} {good[4]}", 305: f"{good[5]} {passage}", 306: None, 307: "", 308: None, 309: "Mail jane@example.com or 10.0.0.1",
        310: " ".join(["same"] * 20_000), 311: " ".join(long),
    }, item


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory):
    texts, item = texts
    path = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, t, None if i % 7 == 0 else "en", [None, "a", "b"][i % 3], None, "r", 1, "k") for i, t in texts.items()]
    spark.createDataFrame(rows, DOCS).repartition(3).write.parquet(f"{path}/documents.parquet")
    labels = [(i, int(i < 200), 0) for i in texts if i < 300] + [(9999, 1, None), (5, None, None)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([("q1", item.upper()), ("q2", None), ("q3", ""), ("q4", "never seen words")], "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


@pytest.fixture(scope="module")
def empty_folder(spark, folder, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("nothing"))
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{folder}/{name}.parquet").where("false").write.parquet(f"{path}/{name}.parquet")
    return path


def test_exact_copies(spark, folder, texts):
    groups = defaultdict(list)
    for i, text in texts[0].items():
        groups[lower(text)].append(i)
    want = {i: (max(ids), len(ids), i == max(ids), digest(text)) for text, ids in groups.items() for i in ids}
    rows = jobs.exact_copies(spark, folder).select("doc_id", "keep_id", "group_size", "kept", "text_sha256").collect()
    assert {r[0]: tuple(r)[1:] for r in rows} == want and len(rows) == len(want)


def test_benchmark_overlap(spark, folder, texts):
    texts, item = texts
    word = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    phrases = {"q1": re.findall(word, lower(item)), "q4": ["never", "seen", "words"]}
    for r in jobs.benchmark_overlap(spark, folder).collect():
        words, hit, items = re.findall(word, lower(texts[r["doc_id"]])), set(), set()
        for name, phrase in phrases.items():
            size = min(10, len(phrase))
            known = {tuple(phrase[i : i + size]) for i in range(len(phrase) - size + 1)}
            for i in range(len(words) - size + 1):
                if tuple(words[i : i + size]) in known:
                    hit |= set(range(i, i + size))
                    items.add(name)
        assert tuple(r)[1:] == (len(words), len(hit), len(items), digest(",".join(sorted(items))), bool(hit))


def test_without_repeated_passages(spark, folder, texts):
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in texts[0].items()}
    first = {}
    for i in sorted(words):
        for at in range(len(words[i]) - 12):
            first.setdefault(tuple(words[i][at : at + 13]), i)
    want = {}
    for i, own in words.items():
        gone = {k for at in range(len(own) - 12) if first[tuple(own[at : at + 13])] < i for k in range(at, at + 13)}
        want[i] = (len(own), len(gone), digest(" ".join(w for k, w in enumerate(own) if k not in gone)))
    got = {r["doc_id"]: tuple(r)[1:] for r in jobs.without_repeated_passages(spark, folder).collect()}
    assert got == want and want[305][1] >= 50


def test_source_mixture(spark, folder, texts):
    """Targets share out all words by weight 1, 2, 3, at most three times a source's own; what is taken meets them."""
    size = {i: len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in texts[0].items()}
    sources = {source: sum(n for i, n in size.items() if i % 3 == k) for source, k in (("a", 1), ("b", 2), (None, 0))}
    weight, target, left = {"a": 1, "b": 2, None: 3}, {}, float(sum(size.values()))
    while over := [s for s in weight if s not in target and left * weight[s] / sum(w for x, w in weight.items() if x not in target) > 3 * sources[s]]:
        for s in over:
            target[s] = 3.0 * sources[s]
        left = sum(size.values()) - sum(target.values())
    free = sum(w for s, w in weight.items() if s not in target)
    target |= {s: left * w / free for s, w in weight.items() if s not in target}
    taken = Counter()
    for r in jobs.source_mixture(spark, folder).collect():
        assert (r["size"], r["source_size"]) == (size[r["doc_id"]], sources[r["source"]])
        assert r["target"] == pytest.approx(target[r["source"]]) and r["taken"] <= 3 * r["size"]
        taken[r["source"]] += r["taken"]
    assert all(abs(taken[s] - target[s]) <= 1 for s in target)


def test_classifiers_hold_out_by_id(spark, folder, texts):
    quality = {r["doc_id"]: r for r in jobs.text_quality(spark, folder).collect()}
    assert all(r["held_out"] == (crc32(str(i).encode()) % 5 == 0) and r["predicted"] == (r["score"] >= 0.3) for i, r in quality.items())
    known = [r for i, r in quality.items() if i < 300 and r["held_out"]]
    assert set(quality) == set(texts[0]) and sum(r["predicted"] == (r["doc_id"] < 200) for r in known) >= 0.95 * len(known) > 10
    language = {r["doc_id"]: r for r in jobs.text_language(spark, folder).collect()}
    assert all(r["held_out"] == (crc32(str(i).encode()) % 4 == 2) and 0 <= r["score"] <= 1 for i, r in language.items())
    assert [language[i]["lang_pred"] for i in (1, 306, 307)] == ["en", "und", "und"]


def test_personal_data(spark, folder):
    found = {r["doc_id"]: r for r in jobs.personal_data(spark, folder).collect()}
    assert (found[309]["n_email"], found[309]["n_ip"], found[309]["base_sha256"]) == (1, 1, digest("email:5:21,ip:25:33"))
    assert found[306]["base_sha256"] == digest("") and found[306]["spans"] == ""


def test_shards_and_drawn_documents(spark, folder, texts):
    shards = jobs.document_shards(spark, folder).collect()
    assert {(r["doc_id"], r["size"], r["text_crc32"]) for r in shards} == {
        (i, len((t or "").encode()) + 16, crc32((t or "").encode())) for i, t in texts[0].items()}
    sizes = Counter(r["shard"] for r in shards)
    assert set(sizes) == set(range(40)) and max(sizes.values()) - min(sizes.values()) <= 1
    drawn = sorted((r for r in jobs.benchmark_like(spark, folder).collect() if r["rank"]), key=lambda r: r["rank"])
    assert [r["rank"] for r in drawn] == list(range(1, 19)) and [r["score"] for r in drawn] == sorted((r["score"] for r in drawn), reverse=True)


def test_pipeline(spark, folder, texts):
    """Each stage's decisions show in what the next one gets."""
    docs, kept = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).checkpoint()
        assert docs.columns == [c.split()[0] for c in DOCS.split(", ")]
        kept[name] = {r["doc_id"] for r in docs.select("doc_id").collect()}
    good, distinct, dissimilar, clean = kept.values()
    assert not good & set(range(200, 260)) and good >= set(range(120))
    assert good - distinct == {0, 300, 306, 307} & good and 301 in distinct
    assert len({311, 302} & dissimilar) == 1 and distinct - dissimilar <= {311, 302}
    assert dissimilar - clean == {303}
    mix = corpus_pipeline.run(spark, folder)
    assert {r["doc_id"] for r in mix.select("doc_id").distinct().collect()} <= clean and mix.count() > 50


@pytest.mark.parametrize("job", [
    jobs.exact_copies, jobs.near_copies, jobs.source_mixture, jobs.without_repeated_passages, jobs.benchmark_overlap, jobs.text_quality,
    jobs.text_language, jobs.personal_data, jobs.document_shards, jobs.benchmark_like, corpus_pipeline.run,
], ids=lambda job: f"{job.__module__}.{job.__name__}")
def test_empty_tables_give_empty_results(spark, empty_folder, job):
    assert job(spark, empty_folder).count() == 0
