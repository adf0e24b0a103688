"""Language identification with a bidirectional recurrent network over bytes.

The network reads a word's UTF-8 bytes once in each direction with gated recurrent units and
gives every byte position a probability for each language. A document's probabilities are
the mean over all its positions. The state starts afresh at every word (what lies between
white space, cut after ``MAX_BYTES`` bytes), so equal words have equal labels wherever they
stand: each worker runs the network once a word and looks up the rest, and the whole text
counts at any length.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.columns import kept_by_worker, let_workers_import, text_batches

UNDETERMINED = "und"
MAX_BYTES = 24
#: Words whose labels a Python worker remembers.
REMEMBERED = 700_000


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (np.tanh(0.5 * x) + 1)


class ByteTagger:
    """Gated recurrent units over bytes in both directions and a softmax at every position."""

    def __init__(self, languages: list[str], hidden: int = 16, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.languages, self.hidden = list(languages), hidden
        draw = lambda *shape: (rng.standard_normal(shape) / np.sqrt(hidden)).astype(np.float32)
        self.weights = {"out": draw(2 * hidden, len(languages)), "bias": np.zeros(len(languages), np.float32)}
        for way in ("fore", "back"):
            self.weights[way + "_in"] = draw(256, 3 * hidden)
            self.weights[way + "_state"] = draw(hidden, 3 * hidden)

    def _read(self, way: str, codes: np.ndarray) -> tuple[np.ndarray, list]:
        """States of one direction, and what the backward pass needs, for words of equal length."""
        n, length = codes.shape
        h, size = np.zeros((n, self.hidden), np.float32), self.hidden
        states, kept = np.empty((length, n, size), np.float32), []
        enter, carry = self.weights[way + "_in"], self.weights[way + "_state"]
        for t in range(length) if way == "fore" else range(length - 1, -1, -1):
            x, u = enter[codes[:, t]], h @ carry
            gates = _sigmoid(x[:, : 2 * size] + u[:, : 2 * size])
            update, reset = gates[:, :size], gates[:, size:]
            new = np.tanh(x[:, 2 * size :] + reset * u[:, 2 * size :])
            kept.append((t, h, update, reset, new, u[:, 2 * size :]))
            h = new + update * (h - new)
            states[t] = h
        return states, kept

    def position_probabilities(self, codes: np.ndarray) -> np.ndarray:
        """Probabilities with shape (position, word, language) for byte codes (word, position)."""
        both = np.concatenate([self._read("fore", codes)[0], self._read("back", codes)[0]], axis=2)
        scores = both @ self.weights["out"] + self.weights["bias"]
        scores = np.exp(scores - scores.max(axis=2, keepdims=True))
        return scores / scores.sum(axis=2, keepdims=True)

    def loss_and_gradients(self, codes: np.ndarray, language: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean cross-entropy over positions and its gradients by backpropagation through time."""
        n, length = codes.shape
        size, w = self.hidden, self.weights
        runs = {way: self._read(way, codes) for way in ("fore", "back")}
        both = np.concatenate([runs["fore"][0], runs["back"][0]], axis=2)
        scores = both @ w["out"] + w["bias"]
        scores = np.exp(scores - scores.max(axis=2, keepdims=True))
        wrong = scores / scores.sum(axis=2, keepdims=True)
        loss = float(-np.log(wrong[:, np.arange(n), language] + 1e-9).mean())
        wrong[:, np.arange(n), language] -= 1
        wrong /= n * length
        grads = {k: np.zeros_like(v) for k, v in w.items()}
        grads["out"] = np.tensordot(both, wrong, ((0, 1), (0, 1)))
        grads["bias"] = wrong.sum(axis=(0, 1))
        to_states = wrong @ w["out"].T
        for way, part in (("fore", slice(0, size)), ("back", slice(size, 2 * size))):
            later = np.zeros((n, size), np.float32)
            for t, h, update, reset, new, u_new in reversed(runs[way][1]):
                d = later + to_states[t][:, part]
                d_new = d * (1 - update) * (1 - new * new)
                d_update = d * (h - new) * update * (1 - update)
                d_reset = d_new * u_new * reset * (1 - reset)
                np.add.at(grads[way + "_in"], codes[:, t], np.concatenate([d_update, d_reset, d_new], axis=1))
                d_state = np.concatenate([d_update, d_reset, d_new * reset], axis=1)
                grads[way + "_state"] += h.T @ d_state
                later = d * update + d_state @ w[way + "_state"].T
        return loss, grads


def word_parts(word: bytes) -> list[bytes]:
    """The word, cut after every ``MAX_BYTES`` bytes."""
    return [word[i : i + MAX_BYTES] for i in range(0, len(word), MAX_BYTES)]


def train(words: pd.DataFrame, steps: int = 800, batch: int = 384, rate: float = 0.01, seed: int = 7) -> ByteTagger | None:
    """A network fitted to ``words`` (columns word, lang, n); None if there are none.

    Languages are drawn equally often and words as often as they occur in the language.
    """
    if words.empty:
        return None
    languages = sorted(words.lang.unique())
    tagger = ByteTagger(languages, seed=seed)
    parts = [
        (len(part), languages.index(lang), n, np.frombuffer(part, np.uint8))
        for word, lang, n in words.sort_values(["lang", "word"])[["word", "lang", "n"]].itertuples(index=False)
        for part in word_parts(word.encode("utf-8"))
    ]
    weight = np.array([x[2] for x in parts], float)
    language = np.array([x[1] for x in parts])
    weight /= np.bincount(language, weight, len(languages))[language]
    length = np.array([x[0] for x in parts])
    groups = {k: np.flatnonzero(length == k) for k in np.unique(length)}
    lengths = np.array(list(groups))
    share = np.array([(weight[groups[k]] * k).sum() for k in lengths])
    codes = {k: np.stack([parts[i][3] for i in groups[k]]) for k in lengths}
    chance = {k: weight[groups[k]] / weight[groups[k]].sum() for k in lengths}
    rng = np.random.default_rng(seed)
    mean = {k: np.zeros_like(v) for k, v in tagger.weights.items()}
    square = {k: np.zeros_like(v) for k, v in tagger.weights.items()}
    for step in range(1, steps + 1):
        k = rng.choice(lengths, p=share / share.sum())
        drawn = rng.choice(len(groups[k]), size=batch, p=chance[k])
        _, grads = tagger.loss_and_gradients(codes[k][drawn], language[groups[k][drawn]])
        now = rate * min(1, 2 * (1 - step / (steps + 1)))
        for name, g in grads.items():  # Adam
            mean[name] += 0.1 * (g - mean[name])
            square[name] += 0.01 * (g * g - square[name])
            step_size = now * np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
            tagger.weights[name] -= (step_size * mean[name] / (np.sqrt(square[name]) + 1e-8)).astype(np.float32)
    return tagger


def learn(labelled: DataFrame, text: str = "text", lang: str = "lang", max_documents: int = 3000, max_words: int = 60_000) -> ByteTagger | None:
    """Fit a network to labelled documents.

    A sample is enough: ``max_documents`` documents spread by a hash of their text, and of
    their words ``max_words`` pairs of word and language, also by hash. Rows without text or
    language are left out.
    """
    sample = (
        labelled.where(F.col(lang).isNotNull() & (F.length(text) > 0))
        .select(F.col(text).alias("text"), F.col(lang).alias("lang"))
        .orderBy(F.xxhash64("text"), "lang")
        .limit(max_documents)
    )
    words = (
        sample.select("lang", F.explode(F.split("text", r"\s+")).alias("word"))
        .where(F.length("word").between(1, 200))
        .groupBy("word", "lang")
        .agg(F.count("*").alias("n"))
        .orderBy(F.xxhash64("word"), "word", "lang")
        .limit(max_words)
    )
    return train(words.toPandas())


class Labeller:
    """Pools a network's position labels over documents and remembers words."""

    def __init__(self, tagger: ByteTagger):
        self.tagger = tagger
        self.known: dict[str, int] = {}
        #: By word: summed probabilities of its positions, and their number.
        self.sums = np.zeros((1024, len(tagger.languages) + 1), np.float32)

    def _label(self, words: list[str]) -> None:
        """Add the words to those known."""
        start = len(self.known)
        while start + len(words) > len(self.sums):
            self.sums = np.concatenate([self.sums, np.zeros_like(self.sums)])
        self.sums[start : start + len(words)] = 0
        by_length: dict[int, tuple[list[int], list[bytes]]] = {}
        for i, word in enumerate(words, start):
            self.known[word] = i
            for part in word_parts(word.encode("utf-8")):
                rows, parts = by_length.setdefault(len(part), ([], []))
                rows.append(i)
                parts.append(part)
        for length, (rows, parts) in by_length.items():
            for at in range(0, len(rows), 8192):
                codes = np.frombuffer(b"".join(parts[at : at + 8192]), np.uint8).reshape(-1, length)
                found = self.tagger.position_probabilities(codes).sum(axis=0)
                np.add.at(self.sums, rows[at : at + 8192], np.column_stack([found, np.full(len(codes), length, np.float32)]))

    def probabilities(self, texts: list[str]) -> np.ndarray:
        """A row for each text with the mean probability of each language; zeros without words."""
        split = [text.split() for text in texts]
        if len(self.known) > REMEMBERED:
            self.known.clear()
        fresh = list(dict.fromkeys(w for words in split for w in words if w not in self.known))
        if fresh:
            self._label(fresh)
        out = np.zeros((len(texts), self.sums.shape[1]))
        for i, words in enumerate(split):
            if words:
                out[i] = self.sums[np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))].sum(axis=0, dtype=float)
        return out[:, :-1] / np.maximum(out[:, -1:], 1)


def identify(spark: SparkSession, text: Column, tagger: ByteTagger | None) -> Column:
    """Struct column (lang, score): the likeliest language of a text and its probability.

    A text that is missing or has no letters is ``und`` with score 0, and so is every text
    if there is no network. Ties go to the language first in the alphabet.
    """
    text = F.coalesce(text, F.lit(""))
    nothing = F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"))
    if tagger is None:
        return nothing
    let_workers_import(spark)
    model, key = spark.sparkContext.broadcast(tagger), uuid.uuid4().hex

    @F.pandas_udf("lang string, score double")
    def label(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        labeller = kept_by_worker(key, lambda: Labeller(model.value))
        names = np.array(labeller.tagger.languages, object)
        for texts in batches:
            found = np.concatenate([labeller.probabilities(x) for x in text_batches(texts)] or [np.zeros((0, len(names)))])
            yield pd.DataFrame({"lang": names[found.argmax(axis=1)], "score": np.minimum(found.max(axis=1), 1)})

    return F.when(text.rlike(r"\p{L}"), label(text)).otherwise(nothing)
