"""Language identification by averaged subword embeddings.

A text is the mean of the embeddings of its hashed character n-grams, and a linear softmax
over that mean gives the languages' probabilities.  Embeddings and softmax are trained together by
stochastic gradient descent.  Since both are linear, scoring folds them into one table of
a value per n-gram bucket and language, so a text costs one look-up per character.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpdesk.llm.common import codepoints, training_texts, text_slices

BUCKETS = 1 << 14
ORDERS = (2, 3)
UNKNOWN = "und"


def _letter_table() -> np.ndarray:
    """The lower-case letter of each code point of the basic plane, or 0 for anything else."""
    lower = (chr(c).lower() if chr(c).isalpha() else "\0" for c in range(1 << 16))
    return np.fromiter((ord(x) if len(x) == 1 else ord(x[0]) for x in lower), np.uint32, 1 << 16)


LETTERS = _letter_table()


def ngram_buckets(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bucket of the n-grams that end at each character, one column per order, their text, and letters per text.

    Case is folded and everything but letters counts as one kind of gap.  Only n-grams that
    end in a letter count.  Letters beyond the basic plane count as letters of one kind.
    """
    codes, starts = codepoints(texts)
    letters = LETTERS[np.minimum(codes, len(LETTERS) - 1)]
    beyond = np.flatnonzero(codes >= len(LETTERS))
    if len(beyond):
        distinct, which = np.unique(codes[beyond], return_inverse=True)
        letters[beyond] = np.array([chr(c).isalpha() for c in distinct.tolist()], np.uint32)[which]
    at = np.flatnonzero(letters)
    text = np.repeat(np.arange(len(texts)), np.diff(np.r_[starts, len(codes)]))[at]
    padded = np.r_[np.zeros(max(ORDERS), np.uint32), letters]
    columns, mixed, inside = [], np.zeros(len(at), np.uint32), np.ones(len(at), np.uint32)
    for back in range(max(ORDERS)):
        letter = padded[at + max(ORDERS) - back] * inside  # what lies before a gap belongs to another word
        inside = (letter > 0).astype(np.uint32)
        mixed = (mixed ^ letter) * np.uint32(0x9E3779B1)
        if back + 1 in ORDERS:
            columns.append(((mixed ^ (mixed >> np.uint32(15))) * np.uint32(0x85EBCA6B) + np.uint32(back)) >> np.uint32(18))
    return np.stack(columns), text, np.bincount(text, minlength=len(texts))


@dataclass
class LanguageModel:
    languages: list[str]
    table: np.ndarray  # of each bucket and language
    bias: np.ndarray
    temperature: float
    threshold: float

    def probabilities(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """A row of calibrated probabilities per text, and its number of letters."""
        rows, counts = [np.zeros((0, len(self.languages)))], [np.zeros(0, np.int64)]
        for start, end in text_slices(texts):
            buckets, text, letters = ngram_buckets(texts[start:end])
            sums = np.stack([
                np.bincount(text, sum(column[b] for b in buckets), end - start) for column in self.table.T
            ], axis=1)
            logits = (sums / np.maximum(letters * len(ORDERS), 1)[:, None] + self.bias) / self.temperature
            rows.append(softmax(logits))
            counts.append(letters)
        return np.concatenate(rows), np.concatenate(counts)


def softmax(logits: np.ndarray) -> np.ndarray:
    e = np.exp(logits - logits.max(1, keepdims=True))
    return e / e.sum(1, keepdims=True)


def train(histograms: list[tuple[np.ndarray, np.ndarray]], labels: list[str], dimensions: int = 16, epochs: int = 8,
          rate: float = 0.5, keep: float = 0.99) -> LanguageModel:
    """Fits embeddings and softmax by gradient steps on single texts, each a (buckets, shares) pair.

    A fifth of the texts is kept aside: it sets the temperature that makes the
    probabilities honest, and the rejection threshold above which ``keep`` of its rightly told texts lie.
    """
    languages = sorted(set(labels))
    y = np.array([languages.index(x) for x in labels])
    rng = np.random.default_rng(7)
    embeddings = rng.normal(0, 0.1, (BUCKETS, dimensions))
    weights, bias = rng.normal(0, 0.1, (dimensions, len(languages))), np.zeros(len(languages))
    order = rng.permutation(len(y))
    aside, used = order[: len(y) // 5], order[len(y) // 5:]
    scale = 20.0  # means over many n-grams are short vectors
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for i in rng.permutation(used):
            ids, share = histograms[i]
            mean = scale * (share @ embeddings[ids])
            error = softmax((mean @ weights + bias)[None])[0]
            error[y[i]] -= 1
            embeddings[ids] -= step * scale * share[:, None] * (weights @ error)[None]
            weights -= 0.1 * step * np.outer(mean, error)
            bias -= 0.01 * step * error
    model = LanguageModel(languages, scale * embeddings @ weights, bias, 1.0, 0.0)
    if len(aside):
        logits = np.stack([s @ model.table[i] for i, s in (histograms[k] for k in aside)]) + bias
        temperatures = np.geomspace(0.1, 10, 41)
        loss = [-np.log(softmax(logits / t)[np.arange(len(aside)), y[aside]] + 1e-12).mean() for t in temperatures]
        model.temperature = float(temperatures[int(np.argmin(loss))])
        chances = softmax(logits / model.temperature)
        right = chances.max(1)[chances.argmax(1) == y[aside]]
        model.threshold = float(np.quantile(right, 1 - keep)) if len(right) else 0.0
    return model


def identify_language(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "lang",
                      training_rows: int = 4_000) -> DataFrame:
    """All columns of ``docs`` and ``language``, ``language_score`` and ``language_accepted``.

    The model learns from at most ``training_rows`` texts of up to 100,000 bytes that ``labels`` (key and
    language) covers, one per key and chosen by its hash.  ``language`` is the likeliest learned language, or ``und``
    with score 0 where the text is null or has no letter, or nothing could be learned.
    ``language_accepted`` is false for ``und`` and where the score lies below the calibrated rejection threshold.
    """
    chosen = training_texts(docs, labels, key, text, label, training_rows)

    def extract(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = []
            for text in frame["text"]:
                buckets, _, letters = ngram_buckets([text])
                ids, counts = np.unique(buckets, return_counts=True)
                found.append((ids.astype(np.int32), (counts / max(counts.sum(), 1)).astype(np.float32)))
            yield pd.DataFrame({"label": frame["label"], "ids": [x[0] for x in found], "shares": [x[1] for x in found]})

    learned = chosen.mapInPandas(
        extract, "label string, ids array<int>, shares array<float>"
    ).toArrow().to_pandas()
    learned = learned[learned["ids"].map(len) > 0]
    model = train(list(zip(learned["ids"], learned["shares"])), learned["label"].tolist()) if len(learned) else None

    @F.pandas_udf("language string, score double, accepted boolean")
    def predict(series: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in series:
            names, scores = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
            if model is not None and len(texts):
                chances, letters = model.probabilities([t or "" for t in texts])
                known = letters > 0
                names[known] = np.array(model.languages, object)[chances.argmax(1)[known]]
                scores[known] = chances.max(1)[known]
            accepted = (names != UNKNOWN) & (scores >= (model.threshold if model else 0))
            yield pd.DataFrame({"language": names, "score": scores, "accepted": accepted})

    told = docs.withColumn("_told", predict(F.col(text)))
    return told.select(*[F.col(f"`{c}`") for c in docs.columns], F.col("_told.language").alias("language"),
                       F.col("_told.score").alias("language_score"), F.col("_told.accepted").alias("language_accepted"))
