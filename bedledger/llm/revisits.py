"""Not-modified captures of a web archive, completed from earlier responses.

A crawler that asks for a page it has may be told that nothing changed. Such a
revisit has no body; it stands for the latest full response of the same URL
before it. The join "latest before" runs over stretches of time: within a
stretch by a window, and across stretches by the last response of each, so a
URL that makes up much of an archive is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Headers that a not-modified answer may renew in the stored response.
RENEWED = ("cache-control", "content-location", "date", "etag", "expires", "last-modified", "vary")
STRETCH_SECONDS = 3600


def canonical_url(url: Column) -> Column:
    """One spelling per page: no scheme, ``www.``, default port, fragment,
    tracking parameters or closing slash; the host in lower case."""
    bare = F.regexp_replace(F.trim(url), r"^(?i:https?)://(?i:www\.)?|#.*$", "")
    bare = F.regexp_replace(bare, r"(?<=[?&])(utm_[^=&]*|ref|fbclid|gclid)=[^&]*(&|$)", "")
    host = F.lower(F.regexp_extract(bare, r"^[^/?]*", 0))
    rest = F.regexp_replace(F.regexp_extract(bare, r"^[^/?]*(.*)$", 1), r"/?[?&]*$", "")
    return F.concat(F.regexp_replace(host, r":(80|443)$", ""), rest)


def resolve_revisits(captures: DataFrame, stretch_seconds: int = STRETCH_SECONDS) -> DataFrame:
    """One row per revisit: record_id, url_key, captured_at, response_id, status, headers.

    ``captures`` has record_id, url, captured_at, kind ('response' or
    'revisit'), http_status and headers (a map with lower-case names).
    ``response_id`` is the latest response with status 200 captured before the
    revisit, of equal times the one with the largest record_id. ``status`` is

    * ``resolved``: the validators agree: equal etags, or, where either has
      none, equal last-modified; a revisit that carries neither agrees;
    * ``changed``: they do not, so the page must have changed unseen;
    * ``orphan``: there is no earlier response.

    ``headers`` of a resolved revisit are the response's, renewed by those that
    a not-modified answer may change; otherwise its own. Rows without URL or
    time are orphans. A revisit that is there several times gives as many rows, a
    repeated response none more. Bodies are not moved: ``response_id`` leads to them."""
    rows = captures.select("record_id", "captured_at", "kind", "http_status", "headers", canonical_url(F.col("url")).alias("url_key"))
    rows = rows.withColumn("_stretch", F.floor(F.unix_timestamp("captured_at") / stretch_seconds))
    full = (F.col("kind") == "response") & (F.col("http_status") == 200) & F.col("captured_at").isNotNull() & F.col("url_key").isNotNull()
    placeless = F.col("url_key").isNull() | F.col("captured_at").isNull()
    # Rows without a place in time have no response and stay out of the joins, where they would all meet.
    lost = rows.where(placeless & (F.col("kind") == "revisit"))
    rows = rows.where(~placeless)

    order = F.struct("captured_at", "record_id")
    ends = rows.where(full).groupBy("url_key", "_stretch").agg(F.max_by(F.struct("captured_at", "record_id", "headers"), order).alias("_end"))
    stretches = rows.select("url_key", "_stretch").distinct().join(ends, ["url_key", "_stretch"], "left")
    earlier = Window.partitionBy("url_key").orderBy("_stretch").rowsBetween(Window.unboundedPreceding, -1)
    carried = stretches.select("url_key", "_stretch", F.last("_end", ignorenulls=True).over(earlier).alias("_carried"))

    # Equal times do not count as before: the frame ends short of the row's own second fraction.
    within = Window.partitionBy("url_key", "_stretch").orderBy(F.unix_micros("captured_at")).rangeBetween(Window.unboundedPreceding, -1)
    latest = F.max(F.when(full, F.struct("captured_at", "record_id"))).over(within)
    found = rows.withColumn("_near", latest).where("kind = 'revisit'")
    # A response that was stored several times counts once.
    near = rows.where(full).groupBy("url_key", F.struct("captured_at", "record_id").alias("_near")).agg(
        F.max_by("headers", F.to_json("headers")).alias("_near_headers")
    )
    found = found.join(near, ["url_key", "_near"], "left").join(carried, ["url_key", "_stretch"], "left")
    source = F.coalesce(F.col("_near.record_id"), F.col("_carried.record_id"))
    stored = F.when(F.col("_near").isNotNull(), F.col("_near_headers")).otherwise(F.col("_carried.headers"))
    found = found.withColumns({"response_id": source, "_stored": F.coalesce(stored, F.create_map().cast("map<string,string>"))})

    found = found.unionByName(lost, allowMissingColumns=True)

    own, old = F.coalesce("headers", F.create_map().cast("map<string,string>")), F.col("_stored")
    same_tag, same_time = own["etag"] == old["etag"], own["last-modified"] == old["last-modified"]
    bare = own["etag"].isNull() & own["last-modified"].isNull()
    agrees = F.coalesce(same_tag, same_time, bare)
    status = F.when(F.col("response_id").isNull(), "orphan").when(agrees, "resolved").otherwise("changed")
    renewed = F.map_filter(own, lambda name, _: name.isin(*RENEWED))
    kept = F.map_filter(old, lambda name, _: ~F.array_contains(F.map_keys(renewed), name))
    return found.withColumn("status", status).select(
        "record_id", "url_key", "captured_at", "response_id", "status",
        F.when(F.col("status") == "resolved", F.map_concat(kept, renewed)).otherwise(own).alias("headers"),
    )
