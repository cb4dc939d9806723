"""Languages of a text as a mixture.

A text is seen as letters drawn from several languages at once. Each language
has a distribution over hashed letter trigrams, counted from labelled texts.
For a new text, expectation-maximisation estimates the share of each language;
languages are then taken out of the mixture for as long as the penalised
likelihood grows. The largest remaining share names the language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bedledger.llm.common import text_column

BUCKETS = 1 << 15
UNDETERMINED = "und"
#: Log-likelihood that a further language must add, per log of the text's
#: trigrams; trigrams overlap, so a third of their likelihood counts.
PENALTY = 2.0
LETTER = regex.compile(r"\p{L}")
#: ASCII characters that are no letters all become a space.
SPACED = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))


def trigrams(text: str) -> np.ndarray:
    """Hashed byte trigrams of the lower-cased text, digits and punctuation as spaces, blanks skipped."""
    raw = b" ".join(text.lower().encode().translate(SPACED).split())
    b = np.frombuffer(b" " + raw + b" ", np.uint8).astype(np.uint32)
    return ((b[:-2] * 0x9E3779B1 + b[1:-1] * 0x85EBCA77 + b[2:] * 0xC2B2AE3D) >> np.uint32(17)).astype(np.int64)


@dataclass
class LanguageModel:
    """``likelihood[g, l]``: probability of trigram bucket ``g`` in language ``languages[l]``."""

    languages: list[str]
    likelihood: np.ndarray


def count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Trigram counts per language of a task's texts."""
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        langs = batch.column("lang").to_pylist()
        for lang, text in zip(langs, batch.column("text").to_pylist()):
            total = counts.setdefault(lang, np.zeros(BUCKETS, np.int64))
            total += np.bincount(trigrams(text), minlength=BUCKETS)
    for lang, total in counts.items():
        bucket = np.flatnonzero(total)
        yield pa.record_batch([pa.array([lang] * len(bucket), pa.string()), pa.array(bucket), pa.array(total[bucket])], ["lang", "bucket", "n"])


def train(docs: DataFrame, text: str = "text", lang: str = "lang") -> LanguageModel:
    """Count trigrams over all labelled texts. The driver receives one number
    per language and bucket, whatever the number of texts."""
    rows = (
        docs.select(F.col(lang).alias("lang"), F.col(text).alias("text"))
        .where("lang IS NOT NULL AND text IS NOT NULL")
        .mapInArrow(count_trigrams, "lang string, bucket long, n long")
        .groupBy("lang", "bucket")
        .agg(F.sum("n").alias("n"))
        .toPandas()
    )
    languages = sorted(rows["lang"].unique())
    counts = np.full((BUCKETS, len(languages)), 0.1)
    for k, name in enumerate(languages):
        own = rows[rows["lang"] == name]
        counts[own["bucket"].to_numpy(), k] += own["n"].to_numpy()
    return LanguageModel(languages, counts / counts.sum(axis=0))


def mixture(p: np.ndarray, weights: np.ndarray, rounds: int = 15) -> tuple[np.ndarray, float]:
    """Shares of the columns of ``p`` that best explain the weighted rows, and their log-likelihood."""
    shares = np.full(p.shape[1], 1 / p.shape[1])
    for _ in range(rounds if p.shape[1] > 1 else 0):
        before = shares
        joint = p * shares
        shares = (weights / joint.sum(axis=1)) @ joint / weights.sum()
        if np.abs(shares - before).max() < 1e-3:
            break
    return shares, float(weights @ np.log(p @ shares))


def identify(text: str | None, model: LanguageModel) -> dict:
    """The language with the largest share, that share, and every language of the selected set."""
    if text is None or not model.languages or not LETTER.search(text):
        return {"lang_pred": UNDETERMINED, "score": 0.0, "languages": []}
    bucket, n = np.unique(trigrams(text), return_counts=True)
    p, weights = model.likelihood[bucket], n / 3
    price = PENALTY * np.log(n.sum() + 1)
    chosen = np.arange(len(model.languages))
    shares, fit = mixture(p, weights)
    while len(chosen) > 1:
        rest = np.delete(np.arange(len(chosen)), shares.argmin())
        fewer, worse = mixture(p[:, chosen[rest]], weights)
        if fit - worse > price:
            break
        chosen, shares, fit = chosen[rest], fewer, worse
    order = np.argsort(-shares, kind="stable")
    names = [model.languages[chosen[k]] for k in order]
    return {"lang_pred": names[0], "score": float(min(1.0, shares[order[0]])), "languages": names}


def with_language(docs: DataFrame, model: LanguageModel, text: str = "text", to: str = "language") -> DataFrame:
    """``docs`` with a struct column ``to``: ``lang_pred``, ``score`` (the share
    of that language in the text) and ``languages``, the selected set by share.

    A NULL text, a text without a letter and any text under a model that saw no
    labelled text are ``und`` with score 0. The model's size depends on the
    number of languages only, so it travels with the tasks."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    column = text_column(
        lambda texts: [identify(t, shared.value) for t in texts],
        "struct<lang_pred:string,score:double,languages:array<string>>",
    )
    return docs.withColumn(to, column(text))
