"""Resolving not-modified revisit records of web archives.

A crawler that fetched a page before may be told that it has not changed. Such
a revisit record has no content. This finds the content: the latest earlier
full response for the same canonical address, if its validators agree, with
its headers updated as a cache would update them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deedlink.sinks.intermediate import stored
from deedlink.operators.ordered import previous_in_group

# Headers that describe the stored content or one connection; a not-modified
# answer never changes them in the stored response.
KEPT_HEADERS = ("connection", "content-encoding", "content-length", "content-range", "content-type", "keep-alive",
                "proxy-authenticate", "proxy-authorization", "te", "trailer", "transfer-encoding", "upgrade")
# Query parameters that only say where a visitor came from.
TRACKING = r"(?:utm_[^=&]*|fbclid|gclid)"


def canonical_url(url: Column) -> Column:
    """One address for all spellings of a page's URL.

    Scheme, "www." and default ports, fragments, tracking parameters and a
    slash at the end are dropped; the host is in lower case and the remaining
    parameters are sorted. Null stays null.
    """
    bare = F.regexp_replace(F.regexp_replace(F.trim(url), r"#.*$", ""), r"^(?i:https?)://", "")
    host = F.lower(F.regexp_extract(bare, r"^([^/?]*)", 1))
    host = F.regexp_replace(F.regexp_replace(host, r":(?:80|443)$", ""), r"^www\.", "")
    path = F.regexp_replace(F.regexp_extract(bare, r"^[^/?]*([^?]*)", 1), r"/+$", "")
    query = F.array_sort(F.filter(F.split(F.regexp_extract(bare, r"\?(.*)$", 1), "&"),
                                  lambda p: (p != "") & ~p.rlike(rf"^{TRACKING}(?:=|$)")))
    return F.concat(host, path, F.when(F.size(query) > 0, F.concat(F.lit("?"), F.array_join(query, "&")))
                    .otherwise(F.lit("")))


def lower_names(headers: Column) -> Column:
    """A header map with its names in lower case; of names that differ in case, the last counts. Null is empty."""
    entries = F.map_entries(F.coalesce(headers, F.create_map().cast("map<string,string>")))
    names = F.array_distinct(F.transform(entries, lambda e: F.lower(e["key"])))
    return F.map_from_arrays(names, F.transform(
        names, lambda n: F.element_at(F.filter(entries, lambda e: F.lower(e["key"]) == n), -1)["value"]))


def validators_agree(revisit: Column, stored_headers: Column) -> Column:
    """Whether a revisit may stand for a stored response, by their header maps.

    Entity tags decide where both have one, compared without their weakness
    mark; otherwise the modification dates do, where both have one. A revisit
    that states neither agrees with any response, one that states what the
    response lacks with none.
    """
    def tag(h: Column) -> Column:
        return F.regexp_replace(F.trim(h["etag"]), r"^W/", "")

    def date(h: Column) -> Column:
        return F.trim(h["last-modified"])

    return (F.when(tag(revisit).isNotNull() & tag(stored_headers).isNotNull(), tag(revisit) == tag(stored_headers))
            .when(date(revisit).isNotNull() & date(stored_headers).isNotNull(), date(revisit) == date(stored_headers))
            .otherwise(tag(revisit).isNull() & date(revisit).isNull()))


def merged_headers(revisit: Column, stored_headers: Column) -> Column:
    """The stored response's headers, with those that a not-modified answer may update replaced or added."""
    news = F.map_filter(revisit, lambda name, _: ~name.isin(*KEPT_HEADERS))
    return F.map_concat(F.map_filter(stored_headers, lambda name, _: ~F.map_contains_key(news, name)), news)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """One row for each revisit in ``records``, with the response it stands for.

    ``records`` has record_id, url, fetched_at (timestamp), status and headers
    (a map); status 200 is a full response, 304 a revisit, others are ignored.
    Returns record_id, url, fetched_at, ``outcome``, ``response_id`` and the
    merged ``headers``. The outcome is "resolved", "validators differ" (the latest
    earlier response is another version; response_id names it) or "no earlier
    response". Headers are null unless resolved, and their names in lower case.

    Earlier means an earlier time, and at the same time a smaller record_id.
    Revisits without a url or time stay unresolved; repeated rows are resolved
    alike, other columns ignored. No rows in, no rows out.
    """
    rows = records.filter("status IN (200, 304)").select(
        "record_id", "url", "fetched_at", "status", canonical_url(F.col("url")).alias("page"))
    dated = rows.filter("page IS NOT NULL AND fetched_at IS NOT NULL AND record_id IS NOT NULL").distinct()
    # Narrow rows, ordered within each page and day, so that a page fetched all the time is still divided.
    dated = stored(dated.select("record_id", "page", "fetched_at", "status", F.to_date("fetched_at").alias("day"),
                                F.when(F.col("status") == 200, F.col("record_id")).alias("full")), "page-fetches")
    earlier = previous_in_group(dated, ["page"], ["fetched_at", "record_id"], "day", "full", "response_id")
    earlier = stored(earlier.filter("status = 304 AND response_id IS NOT NULL")
                     .select("record_id", "response_id"), "earlier-responses")

    headers = records.select("record_id", "status", lower_names(F.col("headers")).alias("headers"))
    responses = headers.filter("status = 200").select(F.col("record_id").alias("response_id"),
                                                      F.col("headers").alias("old")).dropDuplicates(["response_id"])
    revisits = records.filter("status = 304").select(
        "record_id", "url", "fetched_at", lower_names(F.col("headers")).alias("new"))
    pairs = revisits.join(earlier, "record_id", "left").join(responses, "response_id", "left")
    agree = validators_agree(F.col("new"), F.col("old"))
    outcome = (F.when(F.col("response_id").isNull(), "no earlier response")
               .when(agree, "resolved").otherwise("validators differ"))
    return pairs.select("record_id", "url", "fetched_at", outcome.alias("outcome"), "response_id",
                        F.when(outcome == "resolved", merged_headers(F.col("new"), F.col("old"))).alias("headers"))
