"""Byte-level BPE: texts to token ids and back.

A word (a match of the split pattern) starts as single bytes; the adjacent pair
whose joined bytes have the lowest rank merges, again and again, until no pair
has a rank. Spark's higher-order functions fold these merges over the words
that make up most of a corpus, against a literal map of the ranks. What they
give is a table of bounded size that goes to the tasks, which encode texts by
looking their words up; a word outside the table is merged where it is met.
Decoding concatenates the bytes of the ids.
"""

from __future__ import annotations

import base64
import json
import zlib
from array import array
from collections.abc import Callable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bedledger.llm.common import text_column

#: The split pattern that the vocabulary was made with: contractions, letters,
#: numbers and other signs, each with one space before it where there is one,
#: and white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Words merged ahead of the texts and the texts sampled to choose them. They
#: decide how much work the tasks find done, never the result.
TABLE_WORDS, SAMPLED_TEXTS = 10_000, 2_000
#: A word of more bytes is merged in the tasks, where long words cost less.
FOLD_BYTES = 64
#: Bytes of words and ids that a task remembers beside the table. Python adds
#: about 150 bytes to each word, counted with it.
REMEMBERED_BYTES, WORD_BYTES = 32_000_000, 150
#: Characters of text encoded and decoded at once.
ROUND_TRIP_CHARS = 500_000
_BUCKETS = 1 << 13


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ranks of a file with one base64 token and its rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def merged(word: Column, ranks: dict[bytes, int]) -> Column:
    """The tokens of a short string, by folding ranked merges over its bytes.

    Pieces, and the tokens they end as, are hexadecimal strings; the ranks are an array of small maps, found
    by the crc32 of the piece, because a lookup in one large map reads it all."""
    buckets: list[dict[str, int]] = [{} for _ in range(_BUCKETS)]
    for token, rank in ranks.items():
        name = token.hex().upper()
        buckets[zlib.crc32(name.encode()) % _BUCKETS][name] = rank
    table = F.from_json(F.lit(json.dumps(buckets)), "array<map<string,int>>")

    def rank(piece: Column) -> Column:
        return F.get(table, (F.crc32(piece) % _BUCKETS).cast("int"))[piece]

    def merge(state: Column, _: Column) -> Column:
        p = state["pieces"]
        n = F.size(p)
        joined = F.zip_with(F.slice(p, 1, n - 1), F.slice(p, 2, n - 1), lambda a, b: rank(F.concat(a, b)))

        def at(k: Column) -> Column:
            pair = F.array(F.concat(F.get(p, k - 1), F.get(p, k)))
            more = F.concat(F.slice(p, 1, k - 1), pair, F.slice(p, k + 2, n))
            return F.when(k.isNull(), F.struct(p.alias("pieces"), F.lit(True).alias("done"))).otherwise(
                F.struct(more.alias("pieces"), (n < 3).alias("done"))
            )

        return F.when(state["done"], state).otherwise(
            _let(joined, lambda r: _let(F.array_position(r, F.array_min(r)).cast("int"), at))
        )

    single = F.regexp_extract_all(F.hex(F.encode(word, "UTF-8")), F.lit(".."), F.lit(0))
    size = F.octet_length(word)
    start = F.struct(single.alias("pieces"), (size < 2).alias("done"))
    return F.aggregate(F.sequence(F.lit(1), F.greatest(size - 1, F.lit(1))), start, merge)["pieces"]


def merge_bytes(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one word. Pairs of equal rank merge from the left."""
    if word in ranks:
        return [ranks[word]]
    p = [word[i : i + 1] for i in range(len(word))]
    none = len(ranks)
    r = [ranks.get(a + b, none) for a, b in zip(p, p[1:])]
    while r and (low := min(r)) < none:
        k = r.index(low)
        p[k : k + 2] = [p[k] + p[k + 1]]
        del r[k]
        if k < len(r):
            r[k] = ranks.get(p[k] + p[k + 1], none)
        if k:
            r[k - 1] = ranks.get(p[k - 1] + p[k], none)
    return [ranks[piece] for piece in p]


class Encoder:
    """Texts to arrays of token ids with a table of merged words."""

    def __init__(self, ranks: dict[bytes, int], table: dict[str, bytes]):
        self.ranks, self.table = ranks, table
        self.met: dict[str, bytes] = {}
        self.met_bytes = 0
        self.words = regex.compile(SPLIT).findall

    def ids(self, word: str) -> bytes:
        """The word's ids as packed 32-bit integers."""
        found = self.table.get(word) or self.met.get(word)
        if found is None:
            found = array("i", merge_bytes(word.encode(), self.ranks)).tobytes()
            size = WORD_BYTES + 4 * len(word) + len(found)
            if self.met_bytes + size > REMEMBERED_BYTES:
                self.met.clear()
                self.met_bytes = 0
            if size <= REMEMBERED_BYTES:
                self.met[word] = found
                self.met_bytes += size
        return found

    def encode(self, texts: list[str | None]) -> pa.Array:
        known, ids = self.table.get, self.ids
        packed = [b"".join([known(w) or ids(w) for w in self.words(t or "")]) for t in texts]
        ends = list(accumulate((len(p) // 4 for p in packed), initial=0))
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(packed), np.int32)))


def frequent_words(docs: DataFrame, ranks: dict[bytes, int], text: str = "text") -> DataFrame:
    """(word, tokens): the commonest words of a sample of the texts with their tokens as hexadecimal strings."""
    rows = docs.select(F.col(text).alias("text"))
    sample = rows.sample(min(1.0, SAMPLED_TEXTS / max(1, docs.count())), seed=1)
    words = sample.select(F.explode(F.regexp_extract_all("text", F.lit("(?U)" + SPLIT), F.lit(0))).alias("word"))
    common = (
        words.where(F.octet_length("word").between(1, FOLD_BYTES))
        .groupBy("word").count().orderBy(F.desc("count"), "word").limit(TABLE_WORDS)
    )
    return common.repartition(8).select("word", merged(F.col("word"), ranks).alias("tokens"))


def _encoder(docs: DataFrame, ranks: dict[bytes, int], text: str) -> Encoder:
    """An encoder whose table holds the commonest words of ``docs``."""
    return Encoder(
        ranks,
        {
            r.word: array("i", [ranks[bytes.fromhex(t)] for t in r.tokens]).tobytes()
            for r in frequent_words(docs, ranks, text).collect()
        },
    )


def token_bytes(ranks: dict[bytes, int]) -> pa.Array:
    """The bytes of every token, at the place of its rank."""
    pieces: list[bytes | None] = [None] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        pieces[rank] = token
    return pa.array(pieces, pa.binary())


def decoded(ids: pa.ListArray, pieces: pa.Array) -> pa.Array:
    """The bytes that each list of ids stands for; none for a NULL or empty list."""
    ends = np.cumsum([0, *pc.fill_null(pc.list_value_length(ids), 0).to_numpy()], dtype=np.int32)
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(ends), pieces.take(ids.flatten())), b"")


def with_token_ids(docs: DataFrame, ranks: dict[bytes, int], text: str = "text", to: str = "token_ids") -> DataFrame:
    """``docs`` with the token ids of each whole text as an array column ``to``.

    Ranks hold every single byte. NULL and empty texts have no ids; special
    tokens are ordinary text."""
    encoder = docs.sparkSession.sparkContext.broadcast(_encoder(docs, ranks, text))
    return docs.withColumn(to, text_column(lambda texts: encoder.value.encode(texts), "array<int>")(text))


def with_decoded(docs: DataFrame, ranks: dict[bytes, int], ids: str = "token_ids", to: str = "decoded") -> DataFrame:
    """``docs`` with the bytes that the ids in column ``ids`` stand for; none for NULL or no ids."""
    pieces = docs.sparkSession.sparkContext.broadcast(token_bytes(ranks))

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield decoded(batch, pieces.value)

    return docs.withColumn(to, F.arrow_udf(run, "binary")(ids))


def with_round_trip(docs: DataFrame, ranks: dict[bytes, int], text: str = "text", to: str = "coded") -> DataFrame:
    """``docs`` with a struct ``to`` of each text's ``token_ids`` and the bytes
    ``decoded`` from them, as ``with_token_ids`` and ``with_decoded`` give them.

    Both steps share one Python worker a task, which takes half the memory of
    two columns that follow one another."""
    encoder = docs.sparkSession.sparkContext.broadcast(_encoder(docs, ranks, text))
    pieces = docs.sparkSession.sparkContext.broadcast(token_bytes(ranks))

    def run(texts: list[str | None]) -> pa.Array:
        ids = encoder.value.encode(texts)
        return pa.StructArray.from_arrays([ids, decoded(ids, pieces.value)], ["token_ids", "decoded"])

    return docs.withColumn(to, text_column(run, "struct<token_ids:array<int>,decoded:binary>", ROUND_TRIP_CHARS)(text))
