"""Corpus operators against plain-Python statements of their rules, on small made-up texts.

The texts, addresses and numbers below are invented for these tests.
"""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from sensorlake.llm import benchmark_overlap, exact_copies, language, mixture, near_copies, personal_data, preferences, quality
from sensorlake.llm import repeated_passages, token_counts
from sensorlake.llm.words import text_bytes

SPACE_WORD = r"[^\x20\x09-\x0D]+"
SCHEMA = "doc_id long, text string, lang string, source string, kept string, key string, size string"


def words(rng: random.Random, n: int, alphabet: str = "abcdefg") -> str:
    return " ".join("".join(rng.choices(alphabet, k=rng.randint(2, 5))) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Texts with copies, near copies, shared passages, ties, nulls and repeated rows."""
    rng = random.Random(3)
    base = [words(rng, n) for n in (3, 12, 13, 14, 40, 80, 80, 120, 400)]
    passage = words(rng, 60)
    texts = [*base, base[5].upper(), base[5], f"{passage} {base[4]}", f"{base[6]} {passage}", None, None, "", " \n\t ", "é É ß", "x" * 5000]
    texts += [re.sub(r"\w+", "zz", base[8], count=i) for i in range(1, 9)]  # near copies
    texts += ["same " * 200, "same " * 300]
    out = [(i * 3 % 97, t, "en", "ab"[i % 2] if i % 5 else None, "x", "y", "z") for i, t in enumerate(texts)]
    return [*out, out[5], (None, base[5], None, None, None, None, None), (None, "only here", None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def test_exact_copies(docs, rows, empty):
    ids: dict[str, list] = {}
    for i, text, *_ in rows:
        ids.setdefault(ascii_lower(text), []).append(i)
    most = {t: max((i for i in v if i is not None), default=None) for t, v in ids.items()}
    want = Counter((i, most[t := ascii_lower(text)], len(ids[t]), hashlib.sha256(t.encode()).hexdigest()) for i, text, *_ in rows)
    got = exact_copies.exact_copies(docs).collect()
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got) == want
    assert all(r.kept == (r.doc_id == r.keep_id) for r in got)
    left = exact_copies.without_copies(docs)
    assert left.columns == docs.columns
    assert Counter((ascii_lower(r.text), r.doc_id) for r in left.collect()) == Counter(most.items())
    assert exact_copies.exact_copies(empty).count() == 0


def test_repeated_passages(docs, rows, empty):
    split = [(i, re.findall(SPACE_WORD, t or "")) for i, t, *_ in rows]
    first: dict[tuple, int] = {}
    for i, w in split:
        for at in range(len(w) - 12 if i is not None else 0):
            first[tuple(w[at : at + 13])] = min(first.get(tuple(w[at : at + 13]), i), i)
    want = Counter()
    for i, w in split:
        gone = {at + k for at in range(len(w) - 12) for k in range(13) if i is not None and first[tuple(w[at : at + 13])] < i}
        want[i, len(w), len(gone), " ".join(x for at, x in enumerate(w) if at not in gone)] += 1
    got = repeated_passages.remove_repeats(docs)
    assert Counter((r.doc_id, r.n_words, r.n_removed, r.text) for r in got.collect()) == want
    assert Counter(tuple(r) for r in repeated_passages.remove_repeats(docs, most_bits=20).collect()) == want  # a full sketch loses nothing
    assert repeated_passages.remove_repeats(empty).count() == 0


@pytest.mark.parametrize("shingle", [2, 5])
def test_near_copies(docs, rows, empty, shingle):
    sets = []
    for _, text, *_ in rows:
        w = re.findall(SPACE_WORD, ascii_lower(text))
        sets.append({tuple(w[k : k + shingle]) for k in range(max(len(w) - shingle, 0) + 1)} if w else set())
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                group = [group[b] if g == group[a] else g for g in group]
    least = {g: min((r[0] for r, h in zip(rows, group, strict=True) if h == g and r[0] is not None), default=None) for g in group}
    got = near_copies.near_copies(docs, shingle).collect()
    want = Counter((r[0], len(s), least[g]) for r, s, g in zip(rows, sets, group, strict=True))
    assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in got) == want
    assert near_copies.near_copies(empty).count() == 0


def test_large_group_of_near_copies(spark):
    """More near copies than a node or a block holds end up in one group, and nothing else does."""
    rng = random.Random(5)
    text = words(rng, 300).split()
    near = [" ".join([*text[:at], f"changed{i}", *text[at + 1 :]]) for i in range(400) for at in [rng.randrange(300)]]
    docs = spark.createDataFrame(list(enumerate([*near, *(words(rng, 300) for _ in range(50))])), "doc_id long, text string")
    sizes = near_copies.near_copies(docs).groupBy("component_id").count().collect()
    assert sorted(r["count"] for r in sizes) == [1] * 50 + [400]


def test_texts_linked_only_with_a_large_group(spark):
    """Texts of similarity 0.80 to 0.85 with one member of a large group of near copies belong to it."""
    rng = random.Random(6)
    text = words(rng, 300).split()

    def changed(name: str, n: int) -> str:
        """`text` with `n` words changed, so far apart that each changes five runs."""
        at = {a * (290 // n) + rng.randrange(5, 290 // n) for a in range(n)}
        return " ".join(f"{name}{i}" if i in at else w for i, w in enumerate(text))

    texts = [" ".join(text), *(changed(f"near{i}x", 1) for i in range(600)), *(changed(f"far{i}x", 5 + i % 2) for i in range(150))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [r["count"] for r in near_copies.near_copies(docs).groupBy("component_id").count().collect()] == [751]


def test_benchmark_overlap(spark, docs, rows):
    texts = [r[1] for r in rows]
    items = [(1, " ".join(texts[7].split()[20:45]).upper()), (2, "É ß"), (3, None), (4, "..."), (5, texts[0]), (10, " ".join(texts[7].split()[30:40]))]
    table = spark.createDataFrame(items, "item_id long, text string")
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(t))
    want = Counter()
    for i, text, *_ in rows:
        w, hit, found = split(text), set(), set()
        for item, passage in items:
            p = split(passage)
            for k in range(max(len(p) - 10, 0) + 1 if p else 0):
                run = p[k : k + 10]
                for at in range(len(w) - len(run) + 1):
                    if w[at : at + len(run)] == run:
                        hit.update(range(at, at + len(run)))
                        found.add(str(item))
        want[i, len(w), len(hit), tuple(sorted(found))] += 1
    for block_bytes in (benchmark_overlap.BLOCK_BYTES, 60):  # all items at once, or a few at a time
        got = benchmark_overlap.find_items(docs, table.union(table), block_bytes=block_bytes).select("doc.doc_id", "found.*")
        assert Counter((r.doc_id, r.n_words, r.n_hit, tuple(r["items"])) for r in got.collect()) == want
    assert benchmark_overlap.find_items(docs, table.limit(0)).agg(F.max("found.n_hit")).first()[0] == 0
    assert benchmark_overlap.find_items(docs.limit(0), table).count() == 0


def test_mixture(spark, docs, empty):
    sized = mixture.sized_documents(docs)
    pieces, targets = mixture.mix_sources(sized, F.col("source_number") % 3 + 1)
    targets = {r.source: r for r in targets.collect()}
    total = sum(t.source_size for t in targets.values())
    assert abs(sum(t.target for t in targets.values()) - total) < 1e-6 * total
    taken, by_row = Counter(), Counter()
    for r in pieces.collect():
        taken[r.source] += r.words
        by_row[r.row, r["size"]] += r.words
    assert all(abs(taken[s] - t.target) <= 0.01 * t.target + 3 and t.target <= 3 * t.source_size for s, t in targets.items())
    assert all(n <= 3 * size for (_, size), n in by_row.items())
    assert mixture.mix_sources(mixture.sized_documents(empty), F.lit(1))[0].count() == 0


def test_small_sources_meet_their_targets(spark):
    """Sources far smaller than a slot, and those that end within one, are taken to the word."""
    sizes = {"a": 40_000, "b": 7, "c": 150, "d": 1300, "e": 20_000}
    docs = [(i, "w " * min(90, n - at), s) for s, n in sizes.items() for i, at in enumerate(range(0, n, 90))]
    sized = mixture.sized_documents(spark.createDataFrame(docs, "doc_id long, text string, source string"))
    pieces, targets = mixture.mix_sources(sized, F.col("source_number") % 3 + 1, slot_words=1000)
    taken = {r.source: r.taken for r in pieces.groupBy("source").agg(F.sum("words").alias("taken")).collect()}
    assert all(abs(taken[t.source] - t.target) <= 0.5 for t in targets.collect())
    by_row = pieces.groupBy("row", "size").agg(F.sum("words").alias("taken"), F.min("words").alias("least"))
    assert by_row.where("taken > 3 * size or least < 1").count() == 0
    slots = [r.slot for r in pieces.select("slot", "source").distinct().collect()]
    assert len(slots) == len(set(slots)) <= sum(sizes.values()) / 1000 + len(sizes)


def test_slots_ranked_in_stretches(spark, monkeypatch):
    """Each source's blocks take its slots in order, also where these fill many stretches."""
    monkeypatch.setattr(mixture, "STRETCH_BITS", 3)
    lines = spark.createDataFrame([("a", 50), (None, 30), ("b", 1)], "source string, blocks long")
    found: dict[str | None, list] = {}
    for r in sorted(mixture._slots(lines, 7).collect()):
        found.setdefault(r.slot_source, []).append(r.slot_block)
    assert found == {"a": [*range(50)], "b": [0], None: [*range(30)]}


def test_mixed_texts_keep_every_character(spark):
    docs = spark.createDataFrame([(1, "a b\n\nc  d", "s"), (2, "e f ", "s")], "doc_id long, text string, source string")
    pieces, _ = mixture.mix_sources(mixture.sized_documents(docs), F.lit(1))
    texts: dict[int, str] = {}
    for r in mixture.mixed_texts(docs, pieces.orderBy("first_word")).orderBy("doc_id", "slot").collect():
        texts[r.doc_id] = texts.get(r.doc_id, "") + r.text
    assert {i: sorted(t) for i, t in texts.items()} == {1: sorted("a b\n\nc  d"), 2: sorted("e f ")}


def test_token_counts_equal_the_tokenizer(spark, docs, rows):
    from tokenizers import Tokenizer, models, pre_tokenizers

    pieces = [("▁", -3.0), ("a", -4.0), ("b", -4.0), ("c", -4.5), ("ab", -8.0), ("▁a", -7.0), ("abc", -12.5), ("bc", -8.5), ("cc", -9.0), ("same", -6.0)]
    tokenizer = Tokenizer(models.Unigram([("<unk>", -5.0), *pieces], 0))
    tokenizer.pre_tokenizer = pre_tokenizers.Metaspace(prepend_scheme="always", split=True)
    vocabulary = token_counts.Vocabulary([p for p, _ in pieces], np.array([s for _, s in pieces]))
    got = docs.select("text", token_counts.token_count(docs, "text", vocabulary).alias("n")).collect()
    assert len(got) == len(rows)
    assert [r.n for r in got] == [len(tokenizer.encode(r.text or "").ids) for r in got]


def test_language_and_quality_on_held_out_texts(spark, empty):
    rng = random.Random(9)
    make = lambda kind: words(rng, 60, {"aa": "abcdefgh", "bb": "mnopqrst"}[kind])
    rows = [(i, make(k), k, int(i % 4 > 0)) for i in range(400) for k in [("aa", "bb")[i % 2]]]
    rows = [(i, t if good else t.upper().replace(" ", "!! "), k, good) for i, t, k, good in rows]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, quality int")
    known, new = docs.where("doc_id < 300"), docs.where("doc_id >= 300")
    found = new.select("lang", language.language_of(new, "text", language.learn_languages(known)).alias("f")).collect()
    assert sum(r.lang == r.f.lang for r in found) >= 98
    model = quality.learn_quality(known, known.select("doc_id", "quality"))
    scored = new.select("quality", quality.quality_score(new, "text", model).alias("s")).collect()
    assert sum((r.s >= 0.5) == bool(r["quality"]) for r in scored) >= 95
    odd = spark.createDataFrame([(None,), ("",), ("12 !",)], "text string")
    assert [r.f.lang for r in odd.select(language.language_of(odd, "text", language.learn_languages(known)).alias("f")).collect()] == ["und"] * 3
    assert all(0 <= r.s <= 1 for r in odd.select(quality.quality_score(odd, "text", model).alias("s")).collect())
    assert language.learn_languages(empty).names == []


def test_language_ngrams_end_with_their_text():
    """A short text has the same n-grams whatever text follows it."""
    for text in ("a", "ab", "abc", "abcde"):
        alone = language._ngrams(*text_bytes(pa.array([text])))
        beside = language._ngrams(*text_bytes(pa.array(["xyz", text, "", "next"])))
        assert beside[3 : 3 + len(text)].tolist() == alone.tolist()


def test_personal_data_rules():
    text = "x a.b@c-d.example.org, 10.0.0.256 10.1.2.3 +1 (017) 555-0113; 4111 1111 1111 1111; 4111111111111112 é@ @e.fr"
    spans = [(personal_data.KINDS[k], text[a:b]) for k, a, b in personal_data.rule_spans(text)]
    assert spans == [("email", "a.b@c-d.example.org"), ("ip", "10.1.2.3"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (017) 555-0113")]
    assert personal_data.rule_spans("a" * 100_000 + "@") == []
    assert personal_data.passes_luhn("4111111111111111") and not personal_data.passes_luhn("4111111111111112")


def test_personal_data_keeps_what_rules_find(spark, empty):
    texts = [f"call +49 30 5550{i:04d} or write to n{i}@mail.example.com about 2{i:03d} things" for i in range(60)] + [None, "", "nothing 1234567 here"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in personal_data.personal_data(docs).collect():
        want = [(k, a, b) for k, a, b in personal_data.rule_spans(texts[r.doc_id] or "")]
        assert [tuple(s) for s in r.rule_spans] == want
        assert set(want) <= {tuple(s) for s in r.spans}
    assert personal_data.personal_data(empty).count() == 0


def test_personal_data_in_other_forms(spark):
    """Forms that no rule covers are found, also where they are frequent; dates and amounts aren't. All are made up."""
    rng = random.Random(8)
    number = lambda: f"{rng.randint(20, 99)} {rng.randint(200, 999)}{rng.randint(1000, 9999)}"
    name = lambda: "".join(rng.choices("abcdefgh", k=6))
    known = [f"{words(rng, 8)} +49 {number()} or {name()}@{name()}.example.com {words(rng, 8)}" for _ in range(200)]
    other = [(3, number()) for _ in range(200)] + [(0, f"{name()} at {name()}.com") for _ in range(100)]
    other += [(0, f"{name()} [at] {name()}.example.com") for _ in range(100)]
    none = [f"{rng.randint(1950, 2030)}-0{rng.randint(1, 9)}-{rng.randint(10, 28)}" for _ in range(100)] + [f"{i}.{i}.000" for i in range(100, 200)]
    planted = [(kind, f"{words(rng, 8)}, ", form) for kind, form in [*other, *((None, n) for n in none)]]
    texts = [*known, *(before + form + f", {words(rng, 8)}" for _, before, form in planted)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    spans = {r.doc_id: [tuple(s) for s in r.spans] for r in personal_data.personal_data(docs).collect()}
    found = Counter()
    for i, (kind, before, form) in enumerate(planted, len(known)):
        found[kind] += (kind, len(before), len(before) + len(form)) in spans[i] if kind is not None else bool(spans[i])
    print("found of 200 each:", dict(found))
    assert found[0] >= 180 and found[3] >= 180 and found[None] == 0


def test_personal_data_learns_from_every_example(spark):
    """However often forms repeat, none is left out when the model and the thresholds are set."""
    form = F.col("id") % 150
    forms = spark.range(1_000_000).select(
        F.lit(3).alias("kind"), F.when(form % 30 < 15, personal_data.REWRITTEN).otherwise(personal_data.NONE).alias("role"),
        F.array((form % 30).cast("double"), F.floor(form / 30).cast("double")).alias("features"),
    )
    model, thresholds = personal_data.learn(forms)
    scored = personal_data._with_score(forms.distinct(), model).collect()
    assert len(scored) == 150 and {r.role == personal_data.REWRITTEN for r in scored} == {True, False}
    assert all((r.score >= thresholds[3]) == (r.role == personal_data.REWRITTEN) for r in scored)


def test_personal_data_counts_repeated_examples(spark):
    """The precision behind a threshold is that of all examples held back, however often each form occurs."""
    def threshold(wrong: int) -> float | None:
        # the second value doesn't separate, so one score stands for both labels
        rows = [(0, role, [0.0, float(i)], n) for i in range(40) for role, n in ((personal_data.REWRITTEN, 1000), (personal_data.NONE, wrong))]
        examples = spark.createDataFrame(rows, "kind int, role int, features array<double>, n int")
        learnt = personal_data.learn(examples.select("kind", "role", "features", F.explode(F.sequence(F.lit(1), "n"))))
        return learnt[1].get(0)

    assert threshold(10) is not None and threshold(30) is None


def test_preferences(spark):
    a, b, c = ("user", "hi"), ("assistant", "hello"), ("assistant", None)
    pairs = [(1, [a, b, a, b], [a, b, a, c]), (2, [a], [a]), (3, None, [a, b]), (4, [b], [a]), (5, [a, c], [a, c, b])]
    schema = f"pair_id long, chosen {preferences.TURN}, rejected {preferences.TURN}"
    got = {r.pair_id: r for r in preferences.format_preferences(spark.createDataFrame(pairs, schema)).collect()}
    assert {i: r.common_turns for i, r in got.items()} == {1: 3, 2: 1, 3: 0, 4: 0, 5: 2}
    render = lambda turns: "".join(f"<|{role}|>\n{text or ''}<|end|>\n" for role, text in turns or [])
    for i, chosen, rejected in pairs:
        assert got[i].prompt + got[i].chosen == render(chosen)
        assert got[i].prompt + got[i].rejected == render(rejected)
    assert [got[1].chosen[m["first"] : m["last"]] for m in got[1].chosen_mask] == ["hello<|end|>"]
    assert got[2].chosen == "" and got[2].chosen_mask == []
