"""Quality classifier: naive Bayes log-count ratios and a linear support vector machine.

A text is the set of its words and of its n-grams, one or two neighbouring words.
In n-grams words count by their last three bytes, their letter case and whether they repeat the word
before, so that words never seen in training count too. Each of these features is scaled
by the log ratio of its counts in good and bad texts; on these features a
linear hinge-loss model is fitted by dual coordinate descent. The model is
learnt from a bounded sample of labelled texts and applied to all texts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from sensorlake.llm.words import Words, blocks, find_words, mix, text_bytes

FEATURES = 1 << 18
#: Labelled texts from which a model is learnt, about; fewer when there are fewer.
SAMPLE_TEXTS = 12_000
_REPEATS, _NO_WORD, _WHOLE = np.uint64(1), np.uint64(2), np.uint64(3)


def ngrams(data: np.ndarray, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Distinct words and n-grams of each text of a block: text numbers in order, and features."""
    padded = np.r_[np.zeros(3, np.uint8), data]
    length = words.end - words.start
    word = np.zeros(len(words.key), np.uint64)
    for i in range(3):  # padded[end + i] is the byte 3 - i before the word's end
        word = word << np.uint64(8) | np.where(length >= 3 - i, padded[words.end + i], 0).astype(np.uint64)
    first, second = padded[words.start + 3], padded[np.minimum(words.start + 1, words.end - 1) + 3]
    upper = lambda byte: ((byte >= 0x41) & (byte <= 0x5A)).astype(np.uint64)
    word = (word << np.uint64(2) | upper(first) << np.uint64(1) | upper(second)) + np.uint64(8)
    text = words.text_of_word()
    begins = np.zeros(len(word) + 1, bool)
    begins[words.first] = True
    begins = begins[:-1]
    word[1:][(words.key[1:] == words.key[:-1]) & ~begins[1:]] = _REPEATS
    before = np.r_[_NO_WORD, word[:-1]]
    before[begins] = _NO_WORD
    one, two = mix(word), mix(word * np.uint64(0x9E3779B97F4A7C15) + before)
    feature = np.concatenate([one, two, mix(words.key + _WHOLE)]) % np.uint64(FEATURES)
    found = np.unique(np.concatenate([text, text, text]).astype(np.uint64) * np.uint64(FEATURES) + feature)
    return (found // np.uint64(FEATURES)).astype(np.int64), (found % np.uint64(FEATURES)).astype(np.int64)


@F.arrow_udf(ArrayType(IntegerType()))
def _ngram_lists(text: pa.Array) -> pa.Array:
    parts = []
    for batch in blocks(iter([pa.RecordBatch.from_arrays([text], ["text"])])):
        data, offsets = text_bytes(batch.column("text"))
        row, feature = ngrams(data, find_words(data, offsets))
        ends = np.searchsorted(row, np.arange(batch.num_rows + 1))
        parts.append(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(feature, pa.int32())))
    return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int32()))


@dataclass
class QualityModel:
    """Log-count ratios times the linear weights, the ratios, and the line that makes scores of margins."""

    ratio: np.ndarray
    weight: np.ndarray
    bias: float
    slope: float
    shift: float

    def margins(self, row: np.ndarray, feature: np.ndarray, n: int) -> np.ndarray:
        norm = np.sqrt(np.bincount(row, self.ratio[feature] ** 2, n))
        return np.bincount(row, self.weight[feature], n) / np.maximum(norm, 1e-9) + self.bias

    def scores(self, row: np.ndarray, feature: np.ndarray, n: int) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * self.margins(row, feature, n) + self.shift, -30, 30)))


def hinge_fit(feature: np.ndarray, value: np.ndarray, first: np.ndarray, sign: np.ndarray, size: int, cost: np.ndarray, epochs: int = 12) -> tuple[np.ndarray, float]:
    """Weights and bias of a linear hinge-loss model by dual coordinate descent over sparse rows of length one.

    Row i has the features and values from `first[i]` to `first[i + 1]`; rows that cost nothing are left out.
    """
    weight, bias, alpha = np.zeros(size), 0.0, np.zeros(len(sign))
    order = np.random.default_rng(7)
    rows = np.flatnonzero(cost)
    for _ in range(epochs):
        for i in order.permutation(rows).tolist():
            at, own = feature[first[i] : first[i + 1]], value[first[i] : first[i + 1]]
            gradient = sign[i] * (weight[at] @ own + bias) - 1
            new = min(max(alpha[i] - gradient / 2, 0.0), cost[i])  # values and bias make a length of two
            if new != alpha[i]:
                step = (new - alpha[i]) * sign[i]
                weight[at] += step * own
                bias += step
                alpha[i] = new
    return weight, bias


def _line(margin: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the logistic curve that fits labels to margins, by Newton's method."""
    x = np.stack([margin, np.ones(len(margin))], 1)
    line = np.array([1.0, 0.0])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ line, -30, 30)))
        slope = (x * (p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(2)
        line = line - np.linalg.solve(slope, x.T @ (p - good) + 1e-2 * line)
    return float(max(line[0], 1e-3)), float(line[1])


def fit(feature: np.ndarray, first: np.ndarray, good: np.ndarray) -> QualityModel:
    """A model from labelled texts; text i has the features from `first[i]` to `first[i + 1]`.

    With labels of one kind or none, all scores are that kind's share.
    """
    n = len(good)
    share = float(good.mean()) if n else 0.5
    if len(set(good.tolist())) < 2:
        share = min(max(share, 0.01), 0.99)
        return QualityModel(np.zeros(FEATURES), np.zeros(FEATURES), 0.0, 1.0, float(np.log(share / (1 - share))))
    # text by text, as columns over all n-grams would take several times the sample's memory
    texts = [slice(a, b) for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True)]
    counts = np.ones((2, FEATURES))
    for text, kind in zip(texts, good.tolist(), strict=True):
        counts[kind, feature[text]] += 1
    ratio = np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())
    ratio[(counts == 1).all(0)] = 0  # never seen
    value = ratio.astype(np.float32)[feature]
    for text in texts:
        value[text] /= max(np.linalg.norm(value[text]), 1e-9)
    held = np.arange(n) % 5 == 0  # for the curve only
    if len(set(good[held])) < 2 or len(set(good[~held])) < 2:
        held[:] = False
    cost = np.where(held, 0, np.where(good == 1, 0.5 / share, 0.5 / (1 - share)))
    weight, bias = hinge_fit(feature, value, first, np.where(good == 1, 1.0, -1.0), FEATURES, cost)
    margin = np.array([weight[feature[text]] @ value[text] for text in texts]) + bias
    check = held if held.any() else ~held
    return QualityModel(ratio, ratio * weight, bias, *_line(margin[check], good[check]))


def learn_quality(docs: DataFrame, labels: DataFrame, sample_texts: int = SAMPLE_TEXTS) -> QualityModel:
    """Fit a model to `labels` (`doc_id, quality`: 1 good, 0 bad) of `docs` (`doc_id, text`).

    A hash of the id picks about `sample_texts` labelled texts. Rows with a
    null id or label are left out, labels of missing texts too; repeated rows count each time.
    """
    labels = labels.where("doc_id is not null and quality is not null").select("doc_id", "quality")
    share = min(1.0, sample_texts / max(labels.count(), 1))
    chosen = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    table = sample.select("doc_id", "quality", _ngram_lists("text").alias("ngrams")).toArrow()
    chunks = [chunk for chunk in table.column("ngrams").chunks if len(chunk)]
    texts = [text for chunk in chunks for text in np.split(chunk.flatten().to_numpy(), np.cumsum(chunk.value_lengths())[:-1])]
    good = table.column("quality").to_numpy()
    order = np.lexsort([[len(text) for text in texts], table.column("doc_id").to_numpy()])  # the same model on each run
    feature = np.concatenate([np.empty(0, np.int32), *(texts[i] for i in order)])
    return fit(feature, np.r_[0, np.cumsum([len(texts[i]) for i in order], dtype=np.int64)], good[order])


def quality_score(docs: DataFrame, text: str, model: QualityModel) -> Column:
    """A column: the score of the text from 0 to 1, higher when it's likelier good. Null counts as empty."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(text: pa.Array) -> pa.Array:
        scores = [np.empty(0)]
        for batch in blocks(iter([pa.RecordBatch.from_arrays([text], ["text"])])):
            data, offsets = text_bytes(batch.column("text"))
            scores.append(sent.value.scores(*ngrams(data, find_words(data, offsets)), batch.num_rows))
        return pa.array(np.concatenate(scores))

    return score(F.col(text))
