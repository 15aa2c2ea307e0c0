"""Byte-level BPE encoding and decoding by dynamic programming over prefixes.

Every prefix of a piece of text has one BPE encoding, and that encoding has one last token.
Storing only that token for each prefix gives the encoding of the whole piece by walking
back, lets text be appended without encoding anything again, and limits the work after
an edit to the prefixes that it changes.  A token may follow another exactly if the two
stay apart when their joined bytes are encoded, which is looked up once per pair.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpdesk.llm.common import Memo, text_slices

#: How the ranks' vocabulary splits text into pieces that are encoded on their own.
SPLIT = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
#: White space before a blank: elsewhere, a blank always starts a new piece.
BLANK_RUN = re.compile(r"\s ")
BLANK_AFTER_TEXT = re.compile(r"(?<=\S)(?= )")


def words_apart(text: str) -> tuple[str, list[str]]:
    """The text cut before each blank that follows anything but white space.

    The first part keeps its blanks; the others come without the blank that they start with.
    No piece of the split pattern reaches over such a cut, so the parts may be encoded one by one.
    """
    if BLANK_RUN.search(text):
        first, *rest = BLANK_AFTER_TEXT.split(text)
        return first, [part[1:] for part in rest]
    first, *rest = text.split(" ")
    return first, rest


class PrefixEncoder:
    """Encodes by the ranks of a vocabulary; keeps the results of frequent words within a bound."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.bytes_of = {rank: token for token, rank in ranks.items()}
        self.longest = max(map(len, ranks), default=1)
        self.apart = Memo(self._apart, 600_000)
        self.inner = Memo(self._inner, 500_000)
        self.leading = Memo(self._packed, 50_000)

    def _apart(self, pair: int) -> bool:
        """Whether two tokens, or a first token alone, keep their bounds when their joined bytes are encoded."""
        left, right = (pair >> 32) - 1, pair & 0xFFFFFFFF
        tokens = [self.bytes_of[right]] if left < 0 else [self.bytes_of[left], self.bytes_of[right]]
        return self.merged(b"".join(tokens)) == tokens

    def merged(self, piece: bytes) -> list[bytes]:
        """Plain BPE of a short piece: the pair of lowest rank merges first, the leftmost of equals."""
        parts = [piece[i:i + 1] for i in range(len(piece))]
        while len(parts) > 1:
            ranked = [self.ranks.get(a + b, 1 << 62) for a, b in zip(parts, parts[1:])]
            low = min(ranked)
            if low == 1 << 62:
                break
            at = ranked.index(low)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def last_tokens(self, piece: bytes, known: list[int] | None = None) -> list[int]:
        """For each prefix of ``piece``, the id of its last token; entry 0 stands for the empty prefix and is -1.

        ``known`` holds the entries of a prefix encoded before, which stay valid.
        """
        last = [-1] if known is None else known
        find, apart = self.ranks.get, self.apart
        for end in range(len(last), len(piece) + 1):
            for start in range(end - 1, max(0, end - self.longest) - 1, -1):
                token = find(piece[start:end])
                if token is not None and apart[(last[start] + 1) << 32 | token]:
                    last.append(token)
                    break
            else:
                raise ValueError(f"no token for byte {piece[end - 1]}")
        return last

    def walk_back(self, piece: bytes, last: list[int]) -> list[int]:
        """The ids of a piece from the last tokens of its prefixes; a piece that is a token is that token."""
        if piece in self.ranks:
            return [self.ranks[piece]]
        end, ids = len(piece), []
        while end:
            ids.append(last[end])
            end -= len(self.bytes_of[last[end]])
        return ids[::-1]

    def encode_piece(self, piece: bytes) -> list[int]:
        return [self.ranks[piece]] if piece in self.ranks else self.walk_back(piece, self.last_tokens(piece))

    def _packed(self, text: str) -> bytes:
        return array("I", [x for piece in SPLIT.findall(text) for x in self.encode_piece(piece.encode("utf-8", "replace"))]).tobytes()

    def _inner(self, word: str) -> bytes:
        if word.isalpha():  # one piece
            return array("I", self.encode_piece(f" {word}".encode())).tobytes()
        if word[-1:] in (".", ",") and word[:-1].isalpha():  # two pieces
            return self.inner[word[:-1]] + self.leading[word[-1]]
        return self._packed(" " + word)

    def learn(self, words: set[str]) -> None:
        """Encodes new words in sorted order, so that each goes on from the prefix it shares with the one before."""
        stems = {word[:-1] if word[-1:] in (".", ",") else word for word in words if word not in self.inner}
        before, last = b"", [-1]
        for word in sorted(word for word in stems if word.isalpha() and word not in self.inner):
            piece, same = f" {word}".encode(), 0
            for a, b in zip(before, piece):
                if a != b:
                    break
                same += 1
            del last[same + 1:]
            self.inner.put(word, array("I", self.walk_back(piece, self.last_tokens(piece, last))).tobytes())
            before = piece

    def encode_all(self, texts: list[str]) -> Iterator[array]:
        """Token ids of each whole text, in order."""
        for start, end in text_slices(texts):
            parts = [words_apart(text) for text in texts[start:end]]
            self.learn(set().union(*(rest for _, rest in parts)))
            for first, rest in parts:
                yield array("I", self.leading[first] + b"".join(map(self.inner.__getitem__, rest)))

    def encode(self, text: str) -> array:
        return next(self.encode_all([text]))

    def decode(self, ids) -> bytes:
        return b"".join(map(self.bytes_of.__getitem__, ids))


class EditableEncoding:
    """The encoding of one text that grows or changes: only pieces near the change are encoded again."""

    def __init__(self, encoder: PrefixEncoder, text: str = ""):
        self.encoder = encoder
        self.pieces: list[str] = []
        self.tables: list[list[int]] = []
        self.replace(0, 0, text)

    @property
    def text(self) -> str:
        return "".join(self.pieces)

    def append(self, text: str) -> None:
        end = sum(map(len, self.pieces))
        self.replace(end, end, text)

    def replace(self, start: int, end: int, text: str) -> None:
        """Puts ``text`` in place of the characters from ``start`` to ``end``.

        Splitting starts two pieces before the change, since a piece depends on at most the
        character after it, and stops at the first old piece boundary that it meets again.
        Prefix tables are kept whole for unchanged pieces and up to the change in others.
        """
        at = [0]
        for piece in self.pieces:
            at.append(at[-1] + len(piece))
        first = max(0, sum(x <= start for x in at[1:]) - 2)
        old = self.text
        new = old[at[first]:start] + text + old[end:]
        changed = start - at[first] + len(text)
        shift = {x - end + changed: i for i, x in enumerate(at) if x > end}
        pieces, resumed = [], len(self.pieces)
        for match in SPLIT.finditer(new):
            if match.start() in shift and match.start() > changed:
                resumed = shift[match.start()]
                break
            pieces.append(match[0])
        tables = []
        for i, piece in enumerate(pieces):
            encoded = piece.encode("utf-8", "replace")
            before = self.pieces[first + i].encode("utf-8", "replace") if first + i < len(self.pieces) else b""
            same = len(os.path.commonprefix([encoded, before]))
            kept = self.tables[first + i][:same + 1] if same else None
            tables.append(self.encoder.last_tokens(encoded, kept))
        self.pieces[first:resumed], self.tables[first:resumed] = pieces, tables

    def ids(self) -> list[int]:
        tables = zip(self.pieces, self.tables)
        return [x for piece, last in tables for x in self.encoder.walk_back(piece.encode("utf-8", "replace"), last)]


def parse_ranks(data: bytes) -> dict[bytes, int]:
    """Ranks from lines of a base64 token and its rank."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, data.splitlines()) if token}


@lru_cache(maxsize=2)
def encoder_for(data: bytes) -> PrefixEncoder:
    """One encoder per vocabulary and Python worker, so later tasks find frequent words encoded."""
    return PrefixEncoder(parse_ranks(data))


def read_file(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def encode_texts(docs: DataFrame, ranks: str, text: str = "text") -> DataFrame:
    """All columns of ``docs`` and ``token_ids``, the BPE ids of the whole text by the rank file at ``ranks``.

    The file is read by the session's own process and sent to the workers.  A null text counts as empty and has no tokens.
    """
    data = docs.sparkSession.sparkContext.broadcast(read_file(ranks))

    @F.pandas_udf("array<int>")
    def encode(series: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = encoder_for(data.value)
        for texts in series:
            yield pd.Series(list(encoder.encode_all([t or "" for t in texts])), dtype=object)

    return docs.withColumn("token_ids", encode(F.col(text)))


def round_trips(docs: DataFrame, ranks: str, text: str = "text") -> DataFrame:
    """All columns of ``docs`` with ``n_tokens``, ``ids_sha256`` and ``decoded_sha256`` of each text's encoding.

    The ids are hashed as little-endian unsigned 32-bit integers, and then decoded again.
    """
    data = docs.sparkSession.sparkContext.broadcast(read_file(ranks))

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digest(series: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder = encoder_for(data.value)
        for texts in series:
            rows = []
            for ids in encoder.encode_all([t or "" for t in texts]):
                rows.append((len(ids), hashlib.sha256(little_endian(ids)).hexdigest(), hashlib.sha256(encoder.decode(ids)).hexdigest()))
            yield pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    told = docs.withColumn("_digest", digest(F.col(text)))
    return told.select(*[F.col(f"`{c}`") for c in docs.columns], "_digest.*")


def little_endian(ids: array) -> bytes:
    if array("H", [1]).tobytes() == b"\0\1":
        ids = array("I", ids)
        ids.byteswap()
    return ids.tobytes()


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, which defaults to the environment variable TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
