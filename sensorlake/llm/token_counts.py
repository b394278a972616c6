"""Count the tokens of a unigram tokenizer without making them.

A text is cut before each space, as the tokenizer does, and each distinct word is
segmented once. An Aho-Corasick automaton lists the vocabulary pieces in the
words; the Viterbi search then keeps two numbers for each character, the best
score of a segmentation that ends there and its number of pieces. It runs
over all new words of a block at once, one character further in each step.
Equal scores are settled as the tokenizer does: the longest last piece wins.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.words import blocks, find_words, text_bytes

SPACE = "▁"  # stands for a space in vocabularies
#: What an unknown character costs beyond the least likely piece.
UNKNOWN_COST = 10.0
_NOT_SPACE = bytes(b != 0x20 for b in range(256))
_MOST_KNOWN = 2_000_000


@dataclass
class Vocabulary:
    """Pieces with their log probabilities. With `bytes_known`, an unknown character becomes its bytes, else runs of them one token."""

    pieces: list[str]
    scores: np.ndarray
    bytes_known: bool = False
    known: tuple[np.ndarray, np.ndarray] = field(default_factory=lambda: (np.empty(0, np.uint64), np.empty(0, np.int64)))
    _automaton: ahocorasick.Automaton | None = None

    def __getstate__(self) -> dict:
        return {"pieces": self.pieces, "scores": self.scores, "bytes_known": self.bytes_known,
                "known": (np.empty(0, np.uint64), np.empty(0, np.int64)), "_automaton": None}

    def _matches(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Last character and number of each piece in `text`."""
        if self._automaton is None:
            self._automaton = ahocorasick.Automaton()
            for i, piece in enumerate(self.pieces):
                if SPACE not in piece[1:]:  # words have one, at their start
                    self._automaton.add_word(piece, i)
            self._automaton.make_automaton()
        found = np.fromiter(self._automaton.iter(text), np.dtype([("end", np.int64), ("piece", np.int64)]))
        return found["end"], found["piece"]

    def count(self, words: list[str]) -> np.ndarray:
        """Tokens of each word; words begin with SPACE."""
        text = "".join(words)
        size = np.array([len(w) for w in words])
        begin = np.repeat(np.cumsum(size) - size, size)
        end, piece = self._matches(text)
        length = np.array([len(p) for p in self.pieces])[piece]
        alone = np.zeros(len(text), bool)
        alone[end[length == 1]] = True
        unknown = np.flatnonzero(~alone)
        start = np.r_[end - length + 1, unknown]
        end = np.r_[end, unknown]
        score = np.r_[self.scores[piece], np.full(len(unknown), self.scores.min() - UNKNOWN_COST)]
        tokens = np.ones(len(end), np.int64)
        if self.bytes_known:
            tokens[len(piece) :] = [len(text[i].encode()) for i in unknown.tolist()]
        is_unknown = np.arange(len(end)) >= len(piece)
        step = end - begin[end]
        order = np.lexsort([start, end, step])
        start, end, score, tokens, is_unknown, step = (x[order] for x in (start, end, score, tokens, is_unknown, step))
        # State after each character; the one before a word's first is the last, always zero.
        best, count, last_unknown = np.zeros(len(text) + 1), np.zeros(len(text) + 1, np.int64), np.zeros(len(text) + 1, bool)
        before = np.where(start == begin[start], len(text), start - 1)
        cuts = np.searchsorted(step, np.arange(size.max(initial=0) + 1))
        for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True):
            if a == b:
                continue
            total = best[before[a:b]] + score[a:b]
            first = np.flatnonzero(np.r_[True, end[a + 1 : b] != end[a : b - 1]])
            group = np.repeat(np.arange(len(first)), np.diff(np.r_[first, b - a]))
            top = np.flatnonzero(total == np.maximum.reduceat(total, first)[group])
            top = top[np.r_[True, group[top][1:] != group[top][:-1]]]
            at, of = end[a:b][top], before[a:b][top]
            again = is_unknown[a:b][top] & last_unknown[of] & (not self.bytes_known)
            best[at], last_unknown[at] = total[top], is_unknown[a:b][top]
            count[at] = count[of] + np.where(again, 0, tokens[a:b][top])
        return count[np.cumsum(size) - 1]

    def count_texts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Tokens of each text of a block."""
        words = find_words(data, offsets, _NOT_SPACE)
        key, first, place = np.unique(words.key, return_index=True, return_inverse=True)
        keys, counts = self.known
        at = np.minimum(np.searchsorted(keys, key), max(len(keys) - 1, 0))
        new = np.flatnonzero(keys[at] != key) if len(keys) else np.arange(len(key))
        tokens = counts[at] if len(keys) else np.zeros(len(key), np.int64)
        if len(new):
            raw = data.tobytes()
            spans = zip(words.start[first[new]].tolist(), words.end[first[new]].tolist(), strict=True)
            tokens[new] = self.count([SPACE + raw[a:b].decode() for a, b in spans])
            if len(keys) + len(new) > _MOST_KNOWN:
                keys, counts = np.empty(0, np.uint64), np.empty(0, np.int64)
            keys, counts = np.r_[keys, key[new]], np.r_[counts, tokens[new]]
            order = np.argsort(keys)
            self.known = keys[order], counts[order]
        total = np.r_[0, np.cumsum(tokens[place])]
        spaces = np.r_[0, np.cumsum(data == 0x20)][offsets]
        size = np.diff(offsets)
        leads = np.zeros(len(size), bool)
        leads[size > 0] = data[offsets[:-1][size > 0]] == 0x20
        cuts = np.where(size > 0, np.diff(spaces) + ~leads, 0)
        return np.diff(total[words.first]) + (cuts - np.diff(words.first)) * self.count([SPACE])[0]


def read_vocabulary(path: str | None = None) -> Vocabulary:
    """The vocabulary of a SentencePiece model file; `piece_bpe_32k.model` in TOKENIZER_DIR if no path is given.

    A file made for pair merging ranks its pieces instead of giving
    probabilities; a piece then gets that of its rank in Zipf's law.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    usual = [i for i in range(len(model)) if not (model.is_unknown(i) or model.is_control(i) or model.is_unused(i) or model.is_byte(i))]
    scores = np.array([model.get_score(i) for i in usual], float)
    if (scores == np.round(scores)).all():
        rank = np.argsort(np.argsort(-scores, kind="stable")) + 1
        scores = -np.log(rank * np.log(len(rank) + 1))
    return Vocabulary([model.id_to_piece(i) for i in usual], scores, any(model.is_byte(i) for i in range(len(model))))


def token_count(docs: DataFrame, text: str, vocabulary: Vocabulary) -> Column:
    """A column: the tokens of each text. Null and empty texts have none."""
    sent = docs.sparkSession.sparkContext.broadcast(vocabulary)

    @F.arrow_udf("long")
    def count(text: pa.Array) -> pa.Array:
        text = pc.replace_substring(text, SPACE, " ")
        parts = [sent.value.count_texts(*text_bytes(b.column(0))) for b in blocks(iter([pa.RecordBatch.from_arrays([text], ["text"])]))]
        return pa.array(np.concatenate([np.empty(0, np.int64), *parts]))

    return count(F.col(text))
