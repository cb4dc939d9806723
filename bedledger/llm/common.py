"""Shared pieces of the text operators: Arrow-batched columns over a text
column, 64-bit hashing in numpy and lineage cuts into the shared folder."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

#: Characters handed to a text function at once; one longer text goes alone.
SLICE_CHARS = 2_000_000


def slices(texts: Sequence[str | None], max_chars: int = SLICE_CHARS) -> Iterator[list[str | None]]:
    """Consecutive runs of ``texts`` of at most ``max_chars`` characters each,
    so that memory follows bytes rather than rows."""
    part: list[str | None] = []
    size = 0
    for text in texts:
        n = len(text or "")
        if part and size + n > max_chars:
            yield part
            part, size = [], 0
        part.append(text)
        size += n
    if part:
        yield part


def text_column(
    fn: Callable[[list[str | None]], Sequence | pa.Array], returns: str, max_chars: int = SLICE_CHARS
) -> Callable[[Column | str], Column]:
    """A column function that applies ``fn`` to lists of whole texts (None for
    NULL) and gives one value of type ``returns`` per text.

    It is marked non-deterministic so that Spark never runs it a second time
    to evaluate a filter on its result."""
    arrow_type = to_arrow_type(T._parse_datatype_string(returns))

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for part in slices(batch.to_pylist(), max_chars):
                out = fn(part)
                yield out if isinstance(out, pa.Array) else pa.array(out, arrow_type)

    return F.arrow_udf(run, returns).asNondeterministic()


def mix64(x: np.ndarray) -> np.ndarray:
    """The splitmix64 finaliser: spreads 64-bit integers over all their bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shared_folder(spark: SparkSession) -> str:
    """The session's ``spark.checkpoint.dir``, which all executors share. Only
    a session without that setting gets a temporary folder."""
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(spark.conf.get("spark.checkpoint.dir", None) or tempfile.mkdtemp(prefix="checkpoints-"))
    return context.getCheckpointDir()


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared folder, so that a lost executor
    costs nothing that lies upstream."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def in_fold(key: str, modulus: int, remainder: int) -> Column:
    """Whether crc32 of ``key`` written as text leaves ``remainder``; a NULL key is in no fold."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % modulus == remainder, F.lit(False))
