"""Byte-level BPE encoding and decoding with a local rank file.

Texts are encoded whole, without special tokens, exactly as the tokenizer
library encodes them. Its pattern matcher keeps a stack that very long runs of
one kind of character exhaust, so long texts are cut first, at places where no
match of the split pattern can reach across: between a character that is not
white space and the space or line break after it. A run that offers no such
place is split with the pattern here and its pieces are encoded one by one.

Token ids are kept as little-endian unsigned 32-bit integers in one binary
value per text. A null or empty text has no tokens. Decoding returns raw
bytes, so ids that end within a character decode as they are.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
import tiktoken
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

#: How the rank files of this kind split a text before merging bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters that are handed to the library at once.
PART = 200_000


@lru_cache(maxsize=4)
def _encodings(rank_file: str) -> tuple[tiktoken.Encoding, tiktoken.Encoding]:
    """The encoding, and one that takes each string it is given as a single piece."""
    with open(rank_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tuple(
        tiktoken.Encoding(name, pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
        for name, pattern in (("text", PATTERN), ("piece", r"[\s\S]+"))
    )


@lru_cache(maxsize=1)
def _splitter() -> regex.Pattern:
    # The library's \s is Unicode white space; here \s would also take separators like U+001C.
    return regex.compile(PATTERN.replace(r"[^\s", r"[^\p{White_Space}").replace(r"\s", r"\p{White_Space}").replace(r"\S", r"\P{White_Space}"))


_SAFE = regex.compile(r"(?<=[\p{L}\p{N}\p{P}])(?=[ \n])")


def parts(text: str, size: int = PART) -> Iterator[str]:
    """Consecutive parts of a text, cut at the first safe place after every ``size`` characters."""
    start = 0
    while len(text) - start > size:
        cut = _SAFE.search(text, start + size)
        if cut is None:
            break
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:]


def encode_text(text: str | None, rank_file: str, size: int = PART) -> np.ndarray:
    """The token ids of one text."""
    whole, piece = _encodings(rank_file)
    ids: list[np.ndarray] = []
    for part in parts(text or "", size):
        if len(part) <= 2 * size:
            ids.append(np.array(whole.encode_ordinary(part), dtype="<u4"))
        else:
            ids += [np.array(piece.encode_ordinary(m.group()), dtype="<u4") for m in _splitter().finditer(part)]
    return np.concatenate(ids)


def encode(text: Column, rank_file: str) -> Column:
    """Token ids of a text column; ``rank_file`` must be readable on every worker."""

    @F.pandas_udf(BinaryType())
    def to_ids(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: encode_text(t, rank_file).tobytes())

    return to_ids(text)


def decode(ids: Column, rank_file: str) -> Column:
    """The bytes that token ids stand for; null ids give null."""

    @F.pandas_udf(BinaryType())
    def to_bytes(column: pd.Series) -> pd.Series:
        whole = _encodings(rank_file)[0]
        return column.map(lambda b: None if b is None else whole.decode_bytes(np.frombuffer(b, "<u4").tolist()))

    return to_bytes(ids)
