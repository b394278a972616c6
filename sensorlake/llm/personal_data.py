"""Find personal data: fixed rules, and more spans that a gradient-boosted model selects.

Mail addresses, IPv4 addresses, card numbers and phone numbers in their usual
form are found by rule and always reported. Beside them, generous patterns
propose anything that might be one in another form, such as a phone number
without its plus sign or a spelled-out mail address. Boosted trees score each
proposal by its format and its surroundings, and those above a threshold,
calibrated to a precision for each kind, are reported as well.

The model is learnt from every example in the texts themselves. Positive ones are what the
rules find, as it stands and rewritten in forms that people also use. Negative
ones are surely no personal data: numbers that fail their check, dates, amounts
and times, found in the texts or written with the same surroundings. Other proposals
have no label; they are what the model decides on.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from math import isqrt

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
#: The precision at which thresholds are set.
PRECISION = 0.98
PROPOSED, RULE, REWRITTEN, NONE = 0, 1, 2, 3

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
#: Texts without any of these hold nothing for the rules and patterns.
_TRACES = r"[0-9@]|[\[(]at[\])]| at [\w-]{1,63}(\.| ?[\[(]dot[\])] ?| dot )[\w-]"
_NUMBER = re.compile(r"(?<![0-9A-Za-z])[(+]?[0-9][0-9().\x20/-]{5,40}[0-9](?![0-9A-Za-z])")
_SPELLED = re.compile(r"(?<![\w.+-])[\w.+-]{1,64}(?:@| ?[\[(]at[\])] ?| at )[\w-]{1,63}(?:(?:\.| ?[\[(]dot[\])] ?| dot )[\w-]{1,63}){1,5}", re.ASCII)
_DATE = re.compile(r"(?:[12][0-9]{3}([-/.])[01]?[0-9]\1[0-3]?[0-9]|[0-3]?[0-9]([-/.])[0-3]?[0-9]\2[12][0-9]{3})(?: [0-9]{1,2})?")
_AMOUNT = re.compile(r"[1-9][0-9]{0,2}(?:\.[0-9]{3}){2,}|[0-9]+\.[0-9]{1,2}")

Span = tuple[int, int, int]


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of those before it."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def _is_ip(text: str) -> bool:
    parts = [p.lstrip("0") for p in text.split(".")]
    return len(parts) == 4 and all(len(p) <= 3 and int(p or 0) <= 255 for p in parts)


def rule_spans(text: str) -> list[Span]:
    """`(kind, start, end)` in characters by the fixed rules, by kind and start.

    In each kind the matches are the leftmost that don't overlap; one that fails
    the check of its digits is dropped and not tried in another way.
    """
    found = []
    done = before = 0
    while (at := text.find("@", before)) >= 0:
        name = text[max(done, before) : at]
        name = len(name) - len(name.rstrip(_LOCAL))
        if name and (domain := _DOMAIN.match(text, at + 1)):
            found.append((0, at - name, domain.end()))
            done = domain.end()
        before = at + 1
    found += [(1, *m.span()) for m in _IP.finditer(text) if _is_ip(m[0])]
    found += [(2, *m.span()) for m in _CARD.finditer(text) if 16 <= len(d := _digits(m[0])) <= 19 and passes_luhn(d)]
    found += [(3, *m.span()) for m in _PHONE.finditer(text) if 8 <= len(_digits(m[0])) <= 15]
    return found


def proposed_spans(text: str) -> list[Span]:
    """Spans that might be personal data in a form that the rules don't cover; they may overlap."""
    found = [(0, *m.span()) for m in _SPELLED.finditer(text)]
    for m in _NUMBER.finditer(text):
        n = len(_digits(m[0]))
        if 7 <= n <= 15:
            found.append((3, *m.span()))
        if 13 <= n <= 19:
            found.append((2, *m.span()))
        if m[0].count(".") == 3:
            found.append((1, *m.span()))
    return found


def surely_none(kind: int, text: str) -> bool:
    """Whether a proposed span can't be personal data of its kind."""
    if kind == 0:
        return not re.search(r"[A-Za-z]{2}[\w-]*$", text) or text[-1].isdigit()
    if kind == 1:
        return not _is_ip(text)
    if kind == 2:
        return not passes_luhn(_digits(text))
    return bool(_DATE.fullmatch(text) or _AMOUNT.fullmatch(text))


def counterexamples(kind: int, text: str) -> list[str]:
    """What is surely none, made of what a rule found."""
    digits = _digits(text)
    if kind == 0:
        return [f"{text.partition('@')[0]} at {len(text) % 24}.30"]
    if kind == 2:
        return [text[:-1] + str((int(text[-1]) + 1) % 10)]
    if kind == 3:
        year, month, day = 1950 + int(digits[-2:]), int(digits[-4:-2]) % 12 + 1, int(digits[-6:-4]) % 28 + 1
        amount = f"{10**6 + int(digits[-7:]):,}".replace(",", ".")
        return [f"{year}-{month:02}-{day:02}", f"{day:02}.{month:02}.{year}", amount, f"{int(digits[-7:])}.{digits[:2]}"]
    return []


def rewritten(kind: int, text: str) -> list[str]:
    """Other forms in which people write what a rule found."""
    if kind == 0:
        name, _, host = text.partition("@")
        return [f"{name} [at] {host}", f"{name} at {host}", f"{name} at {host.replace('.', ' dot ')}"]
    if kind == 3:
        local = re.sub(r"^\+[0-9]{1,3}[ .-]?", "", text)
        return [local, re.sub(r"[ .()-]+", ".", local).strip(".")]
    digits = _digits(text)
    return ["/".join(digits[i : i + 4] for i in range(0, len(digits), 4))] if kind == 2 else []


def features(kind: int, text: str, start: int, end: int) -> list[float]:
    """The kind, the format of `text[start:end]` and that of what stands around it."""
    span, before, after = text[start:end], text[max(0, start - 24) : start], text[end : end + 24]
    groups = re.findall(r"[0-9]+", span)
    digits = "".join(groups)
    around = before + after
    return [
        float(x) for x in (
            *(kind == k for k in range(len(KINDS))), len(span), len(digits), sum(c.isalpha() for c in span), len(groups), max(map(len, groups), default=0),
            min(map(len, groups), default=0), len(set(re.findall(r"[^0-9A-Za-z]", span))), span[:1] == "+", "(" in span, "@" in span,
            len(digits) > 1 and passes_luhn(digits), span.count("."), before[-1:].isalnum(), after[:1].isalnum(),
            before[-1:] in {'"', "'", "=", "#", "/", "-", "."}, sum(c.isdigit() for c in around), sum(c.isupper() for c in around),
        )
    ]


def _candidates(text: str) -> Iterator[dict]:
    rules = rule_spans(text)
    for kind, start, end in rules:
        yield {"kind": kind, "first": start, "last": end, "role": RULE, "features": features(kind, text, start, end)}
        forms = [(REWRITTEN, form) for form in rewritten(kind, text[start:end])]
        for role, form in [*forms, *((NONE, form) for form in counterexamples(kind, text[start:end]))]:
            changed = text[max(0, start - 24) : start] + form + text[end : end + 24]
            at = min(start, 24)
            yield {"kind": kind, "first": start, "last": end, "role": role, "features": features(kind, changed, at, at + len(form))}
    for kind, start, end in proposed_spans(text):
        if not any(a < end and start < b for _, a, b in rules):
            role = NONE if surely_none(kind, text[start:end]) else PROPOSED
            yield {"kind": kind, "first": start, "last": end, "role": role, "features": features(kind, text, start, end)}


def candidates(docs: DataFrame, text: str = "text"):
    """A column: what rules and patterns find in each text, `array<struct<kind, first, last, role, features>>`."""

    @F.arrow_udf("array<struct<kind: int, first: int, last: int, role: int, features: array<double>>>")
    def find(text: pa.Array) -> pa.Array:
        some = pc.match_substring_regex(text, _TRACES).fill_null(False)
        rows = [list(_candidates(t.as_py())) if s else [] for t, s in zip(text, some.to_pylist(), strict=True)]
        one = [("kind", pa.int32()), ("first", pa.int32()), ("last", pa.int32()), ("role", pa.int32()), ("features", pa.list_(pa.float64()))]
        return pa.array(rows, pa.list_(pa.struct(one)))

    return find(F.col(text))


def _with_score(spans: DataFrame, model: GBTClassificationModel) -> DataFrame:
    scored = model.transform(spans.withColumn("vector", array_to_vector("features")))
    # equal sums of trees may differ in their last bits, which must not decide at a threshold;
    # six decimals also bound how many scores there are to choose a threshold from
    return scored.withColumn("score", F.round(vector_to_array("probability")[1], 6))


def learn(spans: DataFrame, precision: float = PRECISION) -> tuple[GBTClassificationModel, dict[int, float]] | None:
    """The model, and for each kind the least score at which rewritten examples held back reach `precision`.

    `spans` holds candidates, one a row. Every example counts: equal ones are fitted once, with their number
    as weight. None if the examples don't include both positive and negative ones.
    """
    examples = spans.where(F.col("role") != PROPOSED).groupBy("kind", "role", "features").agg(F.count("*").alias("n"))
    examples = examples.withColumn("label", (F.col("role") != NONE).cast("double")).withColumn("held", F.pmod(F.xxhash64("features", F.lit(1)), F.lit(10)) < 3)
    examples = examples.sortWithinPartitions("label", "kind", "role", "features").checkpoint()
    fitting = examples.where("not held").withColumn("vector", array_to_vector("features"))
    different, labels = fitting.agg(F.count("*"), F.countDistinct("label")).first()
    if labels < 2:
        return None
    # Spark looks for places to split in at most maxBins ** 2 rows, so this many bins let it see them all
    bins = max(32, isqrt(different) + 1)
    trees = GBTClassifier(featuresCol="vector", labelCol="label", weightCol="n", maxBins=bins, maxIter=15, maxDepth=3, seed=1)
    model = trees.fit(fitting)
    held = _with_score(examples.where("held").where(F.col("role") != RULE), model)
    scores = held.groupBy("kind", "score").agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.col("label")).alias("right"))
    down = Window.partitionBy("kind").orderBy(F.desc("score"))
    reached = scores.withColumn("precision", F.sum("right").over(down) / F.sum("n").over(down)).where(F.col("precision") >= precision)
    return model, {r.kind: max(0.5, r.least) for r in reached.groupBy("kind").agg(F.min("score").alias("least")).collect()}


def personal_data(docs: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """`id, rule_spans, spans` for every row of `docs`: arrays of `kind, first, last` by kind and start.

    Places are in characters, `last` is exclusive and `kind` numbers KINDS. `spans` has the rules' spans
    and those that the model adds. Null and empty texts have none. Other columns are not read.
    """
    found = docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), candidates(docs, text).alias("found")
    ).checkpoint()
    span = lambda x: F.struct(x["kind"].alias("kind"), x["first"].alias("first"), x["last"].alias("last"))
    by_rule = F.transform(F.filter("found", lambda x: x["role"] == RULE), span)
    rows = found.select("row", "id", F.array_sort(by_rule).alias("rule_spans"))
    spans = found.select("row", F.inline("found"))
    learnt = learn(spans)
    if learnt is None:
        return rows.select(F.col("id").alias(id_col), "rule_spans", F.col("rule_spans").alias("spans"))
    model, thresholds = learnt
    least = F.lit(2.0)
    for kind, score in thresholds.items():
        least = F.when(F.col("kind") == kind, F.lit(score)).otherwise(least)
    chosen = _with_score(spans.where(F.col("role") == PROPOSED), model).where(F.col("score") >= least)
    added = chosen.groupBy("row").agg(F.collect_set(F.struct("kind", "first", "last")).alias("added"))
    every = F.array_sort(F.concat("rule_spans", F.coalesce("added", F.array().cast("array<struct<kind: int, first: int, last: int>>"))))
    return rows.join(added, "row", "left").select(F.col("id").alias(id_col), "rule_spans", every.alias("spans"))
