"""Token counts of whole texts.

A library tokenizer encodes batches of near equal size in characters and only
the lengths leave the task. A long text is cut where the tokenizer cuts anyway,
so its parts' counts add up to the count of the whole.
"""

from __future__ import annotations

import os
from functools import cache

import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bedledger.llm.common import text_column

#: Characters encoded at once, and the length from which a text is cut.
BATCH_CHARS, PART_CHARS = 500_000, 50_000
#: Before one space between a letter or digit and a letter: byte-level
#: splitting always starts a new word at such a space.
SAFE = regex.compile(r"(?<=[\p{L}\p{N}]) (?=\p{L})")


@cache
def _tokenizer(path: str):
    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Tokenizer.from_file(path)


def parts(text: str, size: int = PART_CHARS) -> list[str]:
    """``text`` in parts of about ``size`` characters, cut at safe spaces only."""
    out, start = [], 0
    while len(text) - start > size and (cut := SAFE.search(text, start + size)):
        out.append(text[start : cut.start()])
        start = cut.start()
    return [*out, text[start:]]


def count_tokens(texts: list[str | None], path: str) -> list[int]:
    """Tokens of each text under the tokenizer file, without added begin or end tokens."""
    cut = [parts(t or "") for t in texts]
    encoded = _tokenizer(path).encode_batch_fast([p for ps in cut for p in ps], add_special_tokens=False)
    lengths = iter([len(e) for e in encoded])
    return [sum(next(lengths) for _ in ps) for ps in cut]


def token_count(text: Column | str, path: str) -> Column:
    """Number of tokens of a text column; 0 for NULL and empty texts. ``path``
    names a byte-level tokenizer file that every executor can read."""
    return text_column(lambda texts: count_tokens(texts, path), "bigint", BATCH_CHARS)(text)


def with_token_counts(docs: DataFrame, path: str, limit: int, text: str = "text") -> DataFrame:
    """``docs`` with ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit``."""
    size = F.coalesce(F.octet_length(text), F.lit(0)).cast("long")
    return docs.withColumns({"n_bytes": size, "n_tokens": token_count(text, path)}).withColumn("over_limit", F.col("n_tokens") > limit)
