"""Keyed upserts of many feed files at once, without replaying them one by one.

Files are applied in arrival order. Within one file, a key that is already
stored takes the values of its last valid line, and a new key is inserted from
its first valid line (later valid lines of that new key are duplicates and are
set aside). Once every file has been applied, a key holds the winning line of
the last file that had a valid line for it, or its stored row if no file did.

That fold is expressed as aggregations and small per-key windows, over the lines
and the stored rows together (a stored row is a line of no file, older than all):

1. per (key, file): first and last valid line (``min_by``/``max_by`` over the
   line number);
2. per key, over its files in arrival order (one row per file, so the window
   is bounded by the number of files, not lines): whether the key was new in
   that file, the winning values and the values they replace;
3. per key: the winner of its newest file, which step 2 marks.

Step 2 also classifies every (key, file) as insert, update or unchanged, which
gives the per-file load counts and change sets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FILE_ORDER = "_file"
LINE = "line_no"


def file_order() -> Column:
    """Arrival order of files: time of arrival, then file name."""
    return F.struct(F.col("received_at"), F.col("source_file"))


def values_struct(cols: Sequence[str], prefix: str = "") -> Column:
    return F.struct(*[F.col(f"{prefix}{c}").alias(c) for c in cols])


def rows_equal(a: str, b: str, cols: Sequence[str]) -> Column:
    """Null-safe equality of two structs field by field (NULL equals NULL)."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(f"{a}.{c}").eqNullSafe(F.col(f"{b}.{c}"))
    return cond


def with_stored(valid: DataFrame, stored: DataFrame, keys: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Valid lines (``keys``, ``_file``, ``line_no`` and ``cols``) and the stored
    rows, which have a NULL ``_file`` and so come before every file."""
    no_file = F.lit(None).cast(valid.schema[FILE_ORDER].dataType).alias(FILE_ORDER)
    rows = stored.select(*keys, no_file, F.lit(0).cast("bigint").alias(LINE), *cols)
    return valid.select(*keys, FILE_ORDER, LINE, *cols).unionByName(rows)


def per_file_winners(valid: DataFrame, keys: Sequence[str], cols: Sequence[str], extra_group: Sequence[str] = ()) -> DataFrame:
    """First and last valid line of each key in each file.

    ``valid`` holds valid lines with ``keys``, ``_file``, ``line_no`` and ``cols``.
    Returns one row per (key, file) with ``_first`` and ``_last`` (structs of
    ``cols``; ``_last`` is NULL if there is one line), ``_first_line`` and ``_n_valid``.
    """
    payload = values_struct(cols)
    groups = valid.groupBy(*keys, FILE_ORDER, *extra_group).agg(
        F.min_by(payload, F.col(LINE)).alias("_first"),
        F.max_by(payload, F.col(LINE)).alias("_last"),
        F.min(LINE).alias("_first_line"),
        F.count(F.lit(1)).alias("_n_valid"),
    )
    return groups.withColumn("_last", F.when(F.col("_n_valid") > 1, F.col("_last")))


def with_winner(per_file: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Adds whether the key was new in the file (``_new``), whether no later file
    has it (``_newest``) and the winning values (``_winner``)."""
    w = Window.partitionBy(*keys).orderBy(FILE_ORDER)
    marked = per_file.withColumn("_new", F.col(FILE_ORDER).isNotNull() & (F.row_number().over(w) == 1))
    marked = marked.withColumn("_newest", F.lead(FILE_ORDER).over(w).isNull())
    first_wins = F.col("_new") | (F.col("_n_valid") == 1)
    return marked.withColumn("_winner", F.when(first_wins, F.col("_first")).otherwise(F.col("_last"))).drop("_first", "_last")


def classify_files(per_file: DataFrame, keys: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Per (key, file): the columns of :func:`with_winner`, the values before the
    file (``_before``) and ``action`` (``insert``, ``update`` or ``unchanged``).
    Stored rows stay among them, without a file and an action."""
    classified = with_winner(per_file, keys)
    w = Window.partitionBy(*keys).orderBy(FILE_ORDER)
    classified = classified.withColumn("_before", F.lag("_winner").over(w))
    action = (
        F.when(F.col(FILE_ORDER).isNull(), F.lit(None))
        .when(F.col("_new"), F.lit("insert"))
        .when(rows_equal("_winner", "_before", cols), F.lit("unchanged"))
        .otherwise(F.lit("update"))
    )
    return classified.withColumn("action", action)


def changes_of(classified: DataFrame) -> DataFrame:
    """The rows of files, without the stored ones."""
    return classified.where(F.col(FILE_ORDER).isNotNull())


def final_state(classified: DataFrame, keys: Sequence[str], values: str = "_winner") -> DataFrame:
    """The table after every file: each key takes the values of its newest file,
    or its stored ones."""
    return classified.where("_newest").select(*keys, f"{values}.*")


def first_seen(classified: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key: the file that brought it (``_first_file``), NULL if it was stored."""
    first = F.col("_new") | F.col(FILE_ORDER).isNull()
    return classified.where(first).select(*keys, F.col(FILE_ORDER).alias("_first_file"), F.lit(True).alias("_seen"))


def repeated_new_keys(classified: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys that were new in a file with several valid lines of them."""
    return classified.where("_new AND _n_valid > 1").select(*keys, FILE_ORDER, "_first_line")


def duplicate_lines(valid: DataFrame, repeated: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Valid lines of a key that was new in their file but are not its first
    valid line there: they are set aside as duplicates."""
    return valid.join(repeated, [*keys, FILE_ORDER]).where(F.col(LINE) != F.col("_first_line")).drop("_first_line")


def superseded_counts(classified: DataFrame) -> Column:
    """Valid lines of an already stored key that lose to a later line of it."""
    return F.when(~F.col("_new"), F.col("_n_valid") - 1).otherwise(F.lit(0))
