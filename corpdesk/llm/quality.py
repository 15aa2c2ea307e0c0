"""Document quality by attention over passages.

Labels say only whether a whole document is good, though often a few passages decide it.
Each passage of 64 words is encoded by what it looks like: its letter cases, symbols,
word lengths and repetitions.  A small network learns from document labels alone how much
attention each passage deserves (gated attention) and scores the attention-weighted mean of
the passages' hidden representations.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpdesk.llm.common import codepoints, training_texts, text_slices

PASSAGE_WORDS = 64
HIDDEN, ATTENTION = 16, 8
COUNTED = "!?.,;:|#$%&*@=<>{}/_-\"'"  # a share of characters each


def _classes() -> np.ndarray:
    """Kinds of code points below 0x250: 0 other, 1 white space, 2 lower case, 3 upper case, 4 digit, then COUNTED."""
    kinds = np.zeros(0x250, np.int64)
    for c in range(len(kinds)):
        char = chr(c)
        kinds[c] = 1 if char.isspace() or c == 0 else 3 if char.isupper() else 2 if char.isalpha() else 4 if char.isdigit() else 0
    for i, char in enumerate(COUNTED):
        kinds[ord(char)] = 5 + i
    return kinds


KINDS = _classes()
N_KINDS = 5 + len(COUNTED)
FEATURES = N_KINDS + 8


def encode_passages(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """A row of features per passage, and the passages per text; a text without words has one passage of zeros."""
    codes, starts = codepoints(texts)
    kinds = np.where(codes < len(KINDS), KINDS[np.minimum(codes, len(KINDS) - 1)], 2)
    solid = kinds != 1
    first = np.flatnonzero(solid & ~np.r_[False, solid[:-1]])
    last = np.flatnonzero(solid & ~np.r_[solid[1:], False]) + 1
    text = np.searchsorted(starts, first, "right") - 1
    word_start = np.searchsorted(first, starts)
    words = np.diff(np.r_[word_start, len(first)])
    passages = np.maximum(-(-words // PASSAGE_WORDS), 1)
    offset = np.cumsum(passages) - passages
    total = int(passages.sum())
    of_word = offset[text] + (np.arange(len(first)) - word_start[text]) // PASSAGE_WORDS
    out = np.zeros((total, FEATURES))
    if not len(first):
        return out, passages
    length = last - first
    count = np.bincount(of_word, minlength=total)
    n = np.maximum(count, 1)
    chars = np.maximum(np.bincount(of_word, length, total), 1)
    inside = np.repeat(of_word, length)
    out[:, :N_KINDS] = np.bincount(inside * N_KINDS + kinds[solid], minlength=total * N_KINDS).reshape(total, N_KINDS) / chars[:, None]
    # A word's hash is the sum of its characters, each mixed with its place in the word.
    place = np.arange(len(inside)) - np.repeat(np.cumsum(length) - length, length)
    mixed = (codes[solid].astype(np.uint64) + np.uint64(1)) * (place.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(0xD1B54A32D192ED03))
    hashes = np.add.reduceat(mixed ^ (mixed >> np.uint64(29)), np.cumsum(length) - length)
    same = np.r_[False, (hashes[1:] == hashes[:-1]) & (of_word[1:] == of_word[:-1])]
    order = np.lexsort((hashes, of_word))
    new = np.r_[True, (hashes[order][1:] != hashes[order][:-1]) | (of_word[order][1:] != of_word[order][:-1])]
    end = kinds[last - 1]
    extra = (
        np.bincount(of_word, same, total) / n,  # repeats of the word before
        np.bincount(of_word[order], new, total) / n,  # distinct words
        chars / n / 10,
        np.sqrt(np.maximum(np.bincount(of_word, length.astype(float) ** 2, total) / n - (chars / n) ** 2, 0)) / 10,
        np.bincount(of_word, length == 1, total) / n,
        np.bincount(of_word, (end == 0) | (end > 4), total) / n,  # words that end in a symbol
        np.bincount(of_word, kinds[first] == 3, total) / n,
        count / PASSAGE_WORDS,
    )
    out[:, N_KINDS:] = np.stack(extra, axis=1)
    return out, passages


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class AttentionModel:
    """Gated-attention pooling over the passages of a document, then a logistic output."""

    def __init__(self, seed: int = 3):
        rng = np.random.default_rng(seed)
        self.mean, self.scale = np.zeros(FEATURES), np.ones(FEATURES)
        self.p = {
            "W": rng.normal(0, FEATURES**-0.5, (FEATURES, HIDDEN)), "b": np.zeros(HIDDEN),
            "V": rng.normal(0, HIDDEN**-0.5, (HIDDEN, ATTENTION)), "U": rng.normal(0, HIDDEN**-0.5, (HIDDEN, ATTENTION)),
            "w": rng.normal(0, ATTENTION**-0.5, ATTENTION), "c": rng.normal(0, HIDDEN**-0.5, HIDDEN), "d": np.zeros(1),
        }

    def forward(self, x: np.ndarray, sizes: np.ndarray) -> dict[str, np.ndarray]:
        p, at = self.p, np.cumsum(sizes) - sizes
        x = np.clip((x - self.mean) / self.scale, -8, 8)
        h = np.tanh(x @ p["W"] + p["b"])
        t, g = np.tanh(h @ p["V"]), _sigmoid(h @ p["U"])
        e = (t * g) @ p["w"]
        e = np.exp(e - np.repeat(np.maximum.reduceat(e, at), sizes))
        a = e / np.repeat(np.add.reduceat(e, at), sizes)
        z = np.add.reduceat(a[:, None] * h, at)
        return {"x": x, "h": h, "t": t, "g": g, "a": a, "z": z, "y": _sigmoid(z @ p["c"] + p["d"])}

    def gradients(self, f: dict[str, np.ndarray], sizes: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean cross-entropy, by the chain rule through output, pooling, attention and encoder."""
        p, at = self.p, np.cumsum(sizes) - sizes
        error = (f["y"] - labels) / len(labels)
        dz = np.repeat(error[:, None] * p["c"], sizes, axis=0)
        da = (dz * f["h"]).sum(1)
        de = f["a"] * (da - np.repeat(np.add.reduceat(f["a"] * da, at), sizes))
        gate = de[:, None] * p["w"]
        dt, dg = gate * f["g"] * (1 - f["t"] ** 2), gate * f["t"] * f["g"] * (1 - f["g"])
        dh = (f["a"][:, None] * dz + dt @ p["V"].T + dg @ p["U"].T) * (1 - f["h"] ** 2)
        return {"W": f["x"].T @ dh, "b": dh.sum(0), "V": f["h"].T @ dt, "U": f["h"].T @ dg,
                "w": (f["t"] * f["g"]).T @ de, "c": f["z"].T @ error, "d": error.sum(keepdims=True)}

    def fit(self, bags: list[np.ndarray], labels: np.ndarray, epochs: int = 40, batch: int = 128, rate: float = 0.01) -> "AttentionModel":
        """Trains with Adam on shuffled batches of documents; each bag holds one document's passages."""
        everything = np.concatenate(bags)
        self.mean, self.scale = everything.mean(0), everything.std(0) + 1e-3
        first, second, step = {k: 0.0 for k in self.p}, {k: 0.0 for k in self.p}, 0
        rng = np.random.default_rng(11)
        for epoch in range(epochs):
            order = rng.permutation(len(bags))
            for start in range(0, len(order), batch):
                picked = order[start:start + batch]
                sizes = np.array([len(bags[i]) for i in picked])
                f = self.forward(np.concatenate([bags[i] for i in picked]), sizes)
                step += 1
                for k, g in self.gradients(f, sizes, labels[picked]).items():
                    g = g + 1e-4 * self.p[k]
                    first[k], second[k] = 0.9 * first[k] + 0.1 * g, 0.999 * second[k] + 0.001 * g * g
                    self.p[k] = self.p[k] - rate * (1 - epoch / epochs) * (first[k] / (1 - 0.9**step)) / (
                        np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8
                    )
        return self


def score_quality(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality",
                  training_rows: int = 6_000, out: str = "quality_score") -> DataFrame:
    """All columns of ``docs`` and the score ``out`` (0 to 1, higher: label 1 likelier).

    Learns from at most ``training_rows`` labelled texts of up to 100,000 bytes, one per key and chosen by its
    hash; whole texts are read in training and scoring.  A null text scores like an empty one,
    repeated rows get equal scores, and without labels of both kinds every text scores the
    share of label 1 (0.5 where there is no label at all).
    """
    chosen = training_texts(docs, labels, key, text, label, training_rows)

    def extract(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            texts = frame["text"].tolist()
            for start, end in text_slices(texts):
                rows, sizes = encode_passages(texts[start:end])
                bags = [x.astype(np.float32).ravel() for x in np.split(rows, np.cumsum(sizes)[:-1])]
                yield pd.DataFrame({"label": frame["label"].iloc[start:end].to_numpy(), "passages": bags})

    learned = chosen.select("text", F.col("label").cast("int")).mapInPandas(
        extract, "label int, passages array<float>"
    ).toArrow().to_pandas()
    y = learned["label"].to_numpy(np.float64)
    model = None
    if len(set(y)) > 1:
        model = AttentionModel().fit([np.reshape(x, (-1, FEATURES)) for x in learned["passages"]], y)
    share = float(y.mean()) if len(y) else 0.5

    @F.pandas_udf("double")
    def score(series: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in series:
            values, scores = [t or "" for t in texts], [np.zeros(0)]
            for start, end in text_slices(values):
                scores.append(model.forward(*encode_passages(values[start:end]))["y"] if model else np.full(end - start, share))
            yield pd.Series(np.concatenate(scores))

    return docs.withColumn(out, score(F.col(text)))
