"""Token counts of texts of any length, as the tokenizer gives them for the whole text.

A huge text is counted in overlapping windows, each word by word.  Splitting into words reads
left to right and keeps no memory, so from a word start that two neighbouring windows share,
the later window's tokens are those of the whole text.  The windows are spliced there; where
they share none, the later one is counted again from further back.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, processors

from corpdesk.llm.byte_pairs import read_file, words_apart
from corpdesk.llm.common import Memo, text_slices

WINDOW, OVERLAP = 32_768, 256
#: Characters before a window's end where a longer match might have begun, besides a special token's.
LOOKAHEAD = 4


class TokenCounter:
    """Counts tokens by a byte-level tokenizer definition, without added special tokens.

    Special strings inside a text count as the library's default has it: as one token each.
    """

    def __init__(self, definition: str, window: int = WINDOW, overlap: int = OVERLAP):
        described = json.loads(definition)
        splitter = described.get("pre_tokenizer") or {}
        if described.get("normalizer") or splitter.get("type") != "ByteLevel" or splitter.get("add_prefix_space") or not splitter.get("use_regex", True):
            raise ValueError("only byte-level tokenizers without a normalizer split text without memory")
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.tokenizer.post_processor = processors.ByteLevel(trim_offsets=False)  # offsets then include a word's blank
        self.unstable = LOOKAHEAD + max([len(x["content"]) for x in described.get("added_tokens", [])], default=0)
        self.window, self.overlap = window, max(overlap, 2 * self.unstable)
        self.counts = Memo(lambda word: len(self.tokenizer.encode(f" {word}", add_special_tokens=False)), 800_000)

    def _learn(self, words: Iterable[str]) -> None:
        """Counts the tokens of words that are not known yet, all in one call."""
        new = [w for w in words if w not in self.counts]
        for word, encoding in zip(new, self.tokenizer.encode_batch_fast([f" {w}" for w in new], add_special_tokens=False)):
            self.counts.put(word, len(encoding))

    def _words(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Where the words of a window start, and the tokens before each; both end with the totals.

        Words start at blanks, and frequent ones are counted once.  Where blanks are rare, windows would
        share no word start, so the tokenizer's own, shorter words are taken.
        """
        first, words = words_apart(text)
        if not first and words:  # The window starts with a blank, which may belong to white space before it.
            first = f" {words.pop(0)}"
        lengths = [len(first), *(len(word) + 1 for word in words)]
        if max(lengths) > 4 * self.overlap:
            return self._tokenizer_words(text)
        self._learn({*words})
        tokens = [len(self.tokenizer.encode(first, add_special_tokens=False)), *map(self.counts.__getitem__, words)]
        return np.cumsum([0, *lengths]), np.cumsum([0, *tokens])

    def _tokenizer_words(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """As ``_words``, with the words into which the tokenizer splits the text."""
        encoding = self.tokenizer.encode(text, add_special_tokens=False)
        words = np.array([-1 if x is None else x for x in encoding.word_ids], np.int64)
        first = np.flatnonzero(np.r_[True, words[1:] != words[:-1]]) if len(words) else np.zeros(0, np.int64)
        starts = np.array([start for start, _ in encoding.offsets], np.int64)[first]
        return np.r_[starts, len(text)], np.r_[first, len(words)]

    def spliced(self, text: str) -> int:
        """Tokens of a text longer than a window.

        ``proven`` is a word start of the whole text, and ``total`` the tokens before it.  A
        window that begins at the proven start needs no overlap, which ends the widening.
        """
        total = proven = begin = 0
        end = min(self.window, len(text))
        starts, before = self._words(text[:end])
        while end < len(text):
            further, back = min(end + self.window - self.overlap, len(text)), self.overlap
            while True:
                later = max(end - back, proven)
                next_starts, next_before = self._words(text[later:further])
                # A window's first word may lack its beginning, and its last words may lack their end.
                sure = next_starts[1:-1] + later
                here = starts[:-1] + begin
                common = np.intersect1d(here[(here >= proven) & (here <= end - self.unstable)], sure) if later > proven else np.array([proven])
                if len(common):
                    break
                back *= 2
            splice = int(common[0])
            total += int(before[np.searchsorted(starts, splice - begin)] - before[np.searchsorted(starts, proven - begin)])
            starts, before, begin, end, proven = next_starts, next_before, later, further, splice
        return total + int(before[-1] - before[np.searchsorted(starts, proven - begin)])

    def count_all(self, texts: list[str]) -> Iterator[int]:
        """Token counts in order; texts beyond a window are spliced, others summed over their words."""
        for start, end in text_slices(texts):
            parts = [words_apart(text) if len(text) <= self.window else None for text in texts[start:end]]
            self._learn(set().union(*(p[1] for p in parts if p)))
            leading = self.tokenizer.encode_batch_fast([p[0] for p in parts if p], add_special_tokens=False)
            heads = iter(map(len, leading))
            for text, part in zip(texts[start:end], parts):
                yield next(heads) + sum(map(self.counts.__getitem__, part[1])) if part else self.spliced(text)


@lru_cache(maxsize=2)
def counter_for(definition: bytes, window: int) -> TokenCounter:
    """One counter per tokenizer and Python worker, so later tasks find frequent words counted."""
    return TokenCounter(definition.decode(), window)


def count_tokens(docs: DataFrame, tokenizer: str, text: str = "text", out: str = "n_tokens", window: int = WINDOW) -> DataFrame:
    """All columns of ``docs`` and the token count of each whole text by the tokenizer file; a null text has none.

    Texts beyond ``window`` characters are encoded in overlapping windows; counts are equal for any window.
    """
    data = docs.sparkSession.sparkContext.broadcast(read_file(tokenizer))

    @F.pandas_udf("long")
    def count(series: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = counter_for(data.value, window)
        for texts in series:
            yield pd.Series(list(counter.count_all([t or "" for t in texts])), dtype="int64")

    return docs.withColumn(out, count(F.col(text)))
