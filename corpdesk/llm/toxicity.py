"""Toxicity scores that see through disguised spelling.

Words written with look-alike symbols ("1d10t"), drawn-out letters ("stuuupid") or
letters set apart ("m o r o n") are treated as the output of a noisy channel.  Every such
spelling spans a lattice: each character may stand for one of a few letters, repeat the
letter before it, or stand for nothing, and a blank may also part two words, which known words help to tell.  A Viterbi search picks the path that a character
trigram model, counted over the whole corpus, finds likeliest.  A logistic model over the
words, and the beginnings of words, of the restored text gives the score.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpdesk.llm.common import Memo, codepoints, text_slices
from corpdesk.session import work_dir

SYMBOLS = 27  # the gap between words, then a to z
MIN_RUN = 3  # a letter written this often in a row is drawn out
PREFIXES = (4, 5, 6)
SPACE = 1 << 22  # hashed features
#: Letters that a symbol is written for; "" is a symbol that stands for nothing, and " " the gap between words.
LOOKALIKES = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "il", "|": "il", "+": "t", "(": "c", "*": ("", *"aeiou"), "#": ("", "h"),
    ".": ("",), "-": ("",), "_": ("",), "~": ("",), "^": ("",), "'": ("",), " ": ("", " "),
}
#: Natural-log costs of a symbol standing for a letter, and of a letter repeated or left out.
SUBSTITUTED, REPEATED = 1.0, 0.5
#: What a blank between single letters costs more as the gap between words than as nothing.
PARTED = 1.0
#: What an unknown word costs more than its letters, and the length beyond which no word is looked up.
UNKNOWN, LONGEST = 2.3, 24
#: A word that fewer than one in this many texts hold is unknown: among many texts, misspellings repeat as well.
RARE = 2_500
#: Accented letters count as their base letters in the character model.
ACCENTS = {"a": "àáâãäå", "c": "ç", "e": "èéêë", "i": "ìíîï", "n": "ñ", "o": "òóôõö", "u": "ùúûü", "y": "ýÿ"}

WORD = re.compile(r"[^\W\d_]+")
_SPELLED = rf"(?:[^\W\d_]|[{re.escape(''.join(c for c, letters in LOOKALIKES.items() if ''.join(letters).strip()))}])"
#: Single letters, or symbols for them, set apart by blanks.
APART = re.compile(rf"(?<!\S){_SPELLED}(?: {_SPELLED}){{2,}}(?!\w)")
DRAWN_OUT = re.compile(rf"([^\W\d_])\1{{{MIN_RUN - 1}}}")
#: Punctuation and rows of one symbol around a word are decoration, not letters.
DECORATION = re.compile(r"""^(?:(\W)\1+|[.,;:?!"'()\[\]{}<>*#_~-])+|(?:([^\w\s])\2+|[.,;:?!"'()\[\]{}<>*#_~-])+$""")


def _letter_codes() -> np.ndarray:
    codes = np.zeros(0x250, np.int64)
    for i in range(26):
        codes[[ord("a") + i, ord("A") + i]] = i + 1
    for base, accented in ACCENTS.items():
        for letter in accented:
            codes[[ord(letter), ord(letter.upper()) if len(letter.upper()) == 1 and ord(letter.upper()) < 0x250 else ord(letter)]] = ord(base) - 96
    return codes


LETTER_CODES = _letter_codes()


def trigram_counts(docs: DataFrame, text: str = "text") -> np.ndarray:
    """Counts of character trigrams over all texts: accents and case folded, other characters as one gap.

    Each partition sends one row of counts for each first letter, so what is shuffled
    grows with the partitions and the result with nothing.
    """

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(SYMBOLS**3, np.int64)
        for frame in frames:
            texts = frame["text"].tolist()
            for start, end in text_slices(texts):
                codes, _ = codepoints(texts[start:end])
                folded = LETTER_CODES[np.where(codes < len(LETTER_CODES), codes, 0)]
                total += np.bincount(folded[:-2] * SYMBOLS**2 + folded[1:-1] * SYMBOLS + folded[2:], minlength=SYMBOLS**3)
        yield pd.DataFrame({"first": range(SYMBOLS), "counts": list(total.reshape(SYMBOLS, -1))})

    parts = docs.select(F.col(text).alias("text")).where("text is not null").mapInPandas(count, "first int, counts array<long>")
    sums = parts.select("first", F.posexplode("counts")).groupBy("first", "pos").agg(F.sum("col").alias("n"))
    total = np.zeros((SYMBOLS, SYMBOLS**2), np.int64)
    for first, pos, n in sums.where("n > 0").collect():  # at most 27 x 27 x 27 numbers
        total[first, pos] = n
    return total.reshape(SYMBOLS, SYMBOLS, SYMBOLS)


def letter_model(counts: np.ndarray) -> np.ndarray:
    """Log probability of a letter after two others, smoothed by the shorter contexts."""
    one = (counts.sum((0, 1)) + 1) / (counts.sum() + SYMBOLS)
    two = counts.sum(0)
    two = (two + 5 * one) / (two.sum(1, keepdims=True) + 5)
    three = (counts + 5 * two[None]) / (counts.sum(2, keepdims=True) + 5)
    return np.log(three)


def word_gain(word: str, model: np.ndarray, known: dict[int, float]) -> float:
    """What the log probability of a word gains over that of its letters by being known; negative if it is not."""
    share = known.get(zlib.crc32(word.encode("utf-8", "replace")) % SPACE) if len(word) <= LONGEST else None
    if share is None:
        return -UNKNOWN
    codes = [0, 0, *(int(LETTER_CODES[ord(x)]) if ord(x) < len(LETTER_CODES) else 0 for x in word), 0]
    return max(-UNKNOWN, share - sum(float(model[x]) for x in zip(codes, codes[1:], codes[2:])))


def restore(word: str, model: np.ndarray, known: dict[int, float] | None = None) -> str:
    """The likeliest plain spelling of ``word``: lower case, accents kept where the writer set them.

    States are the last two letters; a path may keep a letter, replace a symbol, drop a
    letter of a drawn-out run, or skip a separator.  Letters set apart may come out as
    several words with a blank between them; with ``known`` words, states also hold the length of
    the open word, and paths through known words win.  The empty word restores to itself.
    """
    spelled = word.lower()
    known = known if " " in spelled else None
    gains = Memo(lambda x: word_gain(x, model, known) if known else 0.0)
    beam: dict[tuple[int, int, str, int], tuple[float, tuple | str, str]] = {(0, 0, "", 0): (0.0, "", "")}
    drawn_out = {i for m in re.finditer(rf"(.)\1{{{MIN_RUN - 1},}}", spelled) for i in range(m.start() + 1, m.end())}
    for i, char in enumerate(spelled):
        if char.isalpha():
            options = [(char, 0.0), ("", REPEATED)] if i in drawn_out else [(char, 0.0)]
        else:
            options = [(letter, SUBSTITUTED + PARTED * (letter == " ")) for letter in LOOKALIKES.get(char, ("",))]
        best: dict[tuple[int, int, str, int], tuple[float, tuple | str, str]] = {}
        for (a, b, last, length), (score, path, opened) in beam.items():
            for letter, cost in options:
                if letter:
                    code = int(LETTER_CODES[ord(letter)]) if ord(letter) < len(LETTER_CODES) else 0
                    value = score + model[a, b, code] - cost
                    if letter == " ":
                        value, now = value + gains[opened], ""
                    else:
                        now = (opened + letter)[:LONGEST + 1] if known else ""
                    state, step = (b, code, letter, len(now)), (value, (path, letter), now)
                else:
                    state, step = (a, b, last, length), (score - cost, path, opened)
                if state not in best or step[0] > best[state][0]:
                    best[state] = step
        beam = best
    ends = ((score + model[a, b, 0] + gains[opened], path) for (a, b, _, _), (score, path, opened) in beam.items())
    path = max(ends, key=lambda x: x[0])[1]
    letters = []
    while path:
        path, letter = path
        letters.append(letter)
    return "".join(reversed(letters))


def disguised(token: str) -> str:
    """The part of a token to restore: letters mixed with look-alikes or drawn out; "" where it is plain."""
    core = DECORATION.sub("", token).strip()
    mixed = WORD.search(core) and any(char in LOOKALIKES for char in core)
    return core if mixed or DRAWN_OUT.search(core) else ""


def restored_text(text: str, model: np.ndarray, known: dict[int, float] | None = None) -> str:
    """The text with every disguised spelling replaced by its likeliest plain one; the rest stays as it is."""

    def plain(match: re.Match) -> str:
        core = disguised(match[0])
        return match[0].replace(core, restore(core, model, known)) if core else match[0]

    return re.sub(r"\S+", plain, APART.sub(plain, text))


def word_features(word: str) -> list[int]:
    """Hashed features of a word: itself, and its first bytes where it is longer."""
    spelled = word.encode("utf-8", "replace")
    found = [zlib.crc32(spelled) % SPACE]
    for n in PREFIXES:
        if len(spelled) <= n:
            break
        found.append(zlib.crc32(spelled[:n], n) % SPACE)
    return found


class FeatureReader:
    """Feature sets of texts, as written and as restored; each distinct token is decoded once."""

    def __init__(self, model: np.ndarray, keep: dict[int, float] | None = None, known: dict[int, float] | None = None):
        self.model, self.keep, self.known = model, keep, known
        self.tokens = Memo(self._token)

    def _token(self, token: str) -> tuple[int, ...]:
        if token.isalpha() and not DRAWN_OUT.search(token):
            found = word_features(token)
        else:
            words = WORD.findall(token)
            core = disguised(token)
            if core:
                words += restore(core, self.model, self.known).split()
            found = [x for word in words for x in word_features(word)]
        return tuple(found if self.keep is None else [x for x in found if x in self.keep])

    def features(self, text: str) -> set[int]:
        lowered = text.lower()
        tokens = set(lowered.split())
        tokens.update(m[0] for m in APART.finditer(lowered))
        return set().union(*map(self.tokens.__getitem__, tokens))


def labelled_texts(docs: DataFrame, labels: DataFrame, key: str, text: str, label: str) -> DataFrame:
    """(label, text) of every labelled document, the label 0 or 1.

    A key that several documents share gives one of them, the smallest text.  A null text is empty.
    """
    told = labels.select(F.col(key).alias("_key"), (F.col(label).cast("int") != 0).cast("int").alias("label")).dropna()
    texts = docs.select(F.col(key).alias("_key"), F.coalesce(text, F.lit("")).alias("text"))
    one = texts.join(told.groupBy("_key").agg(F.max("label").alias("label")), "_key").groupBy("_key", "label").agg(F.min("text").alias("text"))
    return one.select("label", "text")


def feature_counts(texts: DataFrame, model: np.ndarray) -> DataFrame:
    """(feature, zeros, ones): how many texts of either label hold each hashed feature."""

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        reader, held = FeatureReader(model), np.zeros((2, SPACE), np.int32)
        for frame in frames:
            for label, text in zip(frame["label"].tolist(), frame["text"]):
                held[label, list(reader.features(text))] += 1
        found = np.flatnonzero(held.any(0))
        for part in np.array_split(found, len(found) // 100_000 + 1):
            yield pd.DataFrame({"feature": part, "zeros": held[0, part], "ones": held[1, part]})

    parts = texts.mapInPandas(count, "feature int, zeros long, ones long")
    return parts.groupBy("feature").agg(F.sum("zeros").alias("zeros"), F.sum("ones").alias("ones"))


def known_words(counts: DataFrame, texts: int) -> dict[int, float]:
    """Log share of each hashed feature that at least three texts hold, and one in ``RARE``; whole words among them."""
    often = counts.select("feature", (F.col("zeros") + F.col("ones")).alias("n"))
    total = often.agg(F.sum("n")).first()[0]
    return {x: math.log(n / total) for x, n in often.where(F.col("n") >= max(3, texts / RARE)).collect()}


def telling_features(counts: DataFrame, negative: int, positive: int, features: int) -> list[int]:
    """The ``features`` hashed features that tell the labels apart best, in order.

    A feature is kept if at least three texts of label 1 hold it and it is over four times as frequent there.
    """
    gain = F.log((F.col("ones") + 0.5) / (positive + 1)) - F.log((F.col("zeros") + 0.5) / (negative + 1))
    best = counts.where("ones >= 3").where(gain > math.log(4)).orderBy((gain * F.col("ones")).desc(), "feature").limit(features)
    return sorted(x.feature for x in best.select("feature").collect())


def training_rows(texts: DataFrame, kept: list[int], model: np.ndarray, known: dict[int, float]) -> DataFrame:
    """(label, places, weight): which of the ``kept`` features texts hold, by their places, and how many texts are alike in that."""
    places = {x: i for i, x in enumerate(kept)}

    def extract(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        reader = FeatureReader(model, places, known)
        for frame in frames:
            found = [sorted(places[x] for x in reader.features(t)) for t in frame["text"]]
            yield pd.DataFrame({"label": frame["label"].astype("float64"), "places": found})

    return texts.mapInPandas(extract, "label double, places array<int>").groupBy("label", "places").agg(F.count("*").cast("double").alias("weight"))


def fit(rows: DataFrame, features: int, texts: int) -> tuple[np.ndarray, float]:
    """Logistic weights of the features over all training rows, and the bias."""
    vector = F.udf(lambda at: Vectors.sparse(features, at, [1.0] * len(at)), VectorUDT())
    penalty = 0.1 / texts  # the same in all for any number of texts
    learner = LogisticRegression(featuresCol="held", labelCol="label", weightCol="weight", regParam=penalty, standardization=False, tol=1e-8)
    learned = learner.fit(rows.select("label", "weight", vector("places").alias("held")))
    return learned.coefficients.toArray(), float(learned.intercept)


def score_toxicity(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic",
                   features: int = 4_096, out: str = "toxicity") -> DataFrame:
    """All columns of ``docs`` and the score ``out`` (0 to 1, higher: label 1 likelier).

    The character model counts every text, and the word model learns from every labelled text, one
    per key; labels without a text, without a key or null are ignored.  A null text scores like an empty one.  Repeated rows get
    equal scores, an empty table gives none, and with one label only every text gets that label's share.
    """
    spark, folder = docs.sparkSession, work_dir(docs.sparkSession, "toxicity")

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    model = letter_model(trigram_counts(docs, text))
    texts = written(labelled_texts(docs, labels, key, text, label), "texts")
    negative, positive = texts.agg(F.count_if(F.col("label") == 0), F.count_if(F.col("label") == 1)).first()
    weights, bias, known = {}, math.log((positive + 0.5) / (negative + 0.5)), {}
    if negative and positive:
        counts = written(feature_counts(texts, model), "counts")
        known, kept = known_words(counts, negative + positive), telling_features(counts, negative, positive, features)
        if kept:
            found, bias = fit(written(training_rows(texts, kept, model, known), "rows"), len(kept), negative + positive)
            weights = dict(zip(kept, found.tolist()))

    @F.pandas_udf("double")
    def score(series: Iterator[pd.Series]) -> Iterator[pd.Series]:
        reader = FeatureReader(model, weights, known)
        for texts in series:
            sums = [bias + math.fsum(weights[x] for x in reader.features(t or "")) for t in texts]
            yield pd.Series(1 / (1 + np.exp(-np.clip(np.array(sums, np.float64), -30, 30))))

    return docs.withColumn(out, score(F.col(text)))
