"""Landed API response pages: deduplication, items and page-token chains.

A page is one ``(harvest_id, resource, request_key, page_no)``.  Pages may land
twice, late, truncated or failed; :func:`landed_pages` keeps one row per page.
The body is parsed once with a declared envelope schema: its ``items`` stay
JSON text so every resource can parse its own item shape, and a body that is
not a complete JSON object is caught by the corrupt-record column.

Chains are resolved without a window over a whole chain: a popular video's
comment thread can hold a large share of all pages, and a window would put all
of it in one task.  Each page is instead joined with its neighbours on the full
page key, the chain's stopping point is a partial aggregation, and the result
is joined back, which adaptive execution splits when a chain is skewed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tubelake.schemas import CHAIN_KEY, PAGE_BODY_DDL, PAGE_KEY, PAGED_RESOURCES


def envelope(body: Column) -> Column:
    """The page body as the first element of a JSON array, before an element that marks the end.

    Only a body that is one JSON object leaves exactly these two: text after the
    object breaks the array, a second object adds an element, and a bracket that
    closes the array early hides the mark.
    """
    return F.from_json(F.concat(F.lit("["), body, F.lit(',{"endOfPage":1}]')), PAGE_BODY_DDL)


def page_is_good(error: Column, envelope: Column) -> Column:
    """No error and a body that parses as a JSON object."""
    return (error.isNull() & (F.size(envelope) == 2) & F.get(envelope, F.lit(0)).isNotNull()
            & (F.get(envelope, F.lit(1)).getField("endOfPage") == 1))


def parse_envelopes(pages: DataFrame) -> DataFrame:
    """Add ``good``, ``next_page_token`` and ``items`` (JSON texts) to landed rows.

    A good page whose ``items`` are no array has none.
    """
    page = F.get("_env", F.lit(0))
    return (pages.withColumn("_env", envelope(F.col("body")))
            .withColumn("good", F.coalesce(page_is_good(F.col("error"), F.col("_env")),
                                           F.lit(False)))
            .withColumn("next_page_token", F.when(F.col("good"), page.getField("nextPageToken")))
            .withColumn("items", F.when(F.col("good"), F.from_json(page.getField("items"),
                                                                   "array<string>")))
            .drop("_env"))


def landed_pages(pages: DataFrame, with_body: bool = True) -> DataFrame:
    """One row per page: the kept copy, how many copies landed and whether it is good.

    The kept copy is a good one (no error, parseable body), earliest landing
    first; if no copy is good, the earliest copy.  Copies that landed at the same
    moment are ordered by body, smallest first, nulls before all.  Bodies travel
    through the shuffle as they landed, and the items of kept copies are read after it.
    """
    judged = parse_envelopes(pages).drop("next_page_token", "items")
    by_page = Window.partitionBy(*PAGE_KEY)
    order = [F.desc("good"), F.asc("fetched_at"), F.asc_nulls_first("body"), F.asc_nulls_first("error")]
    kept = (judged.withColumn("copies", F.count(F.lit(1)).over(by_page))
            .withColumn("_rn", F.row_number().over(by_page.orderBy(*order)))
            .where(F.col("_rn") == 1).drop("_rn", "good"))
    out = parse_envelopes(kept)
    return out if with_body else out.drop("body")


def dedup_landed_pages(pages: DataFrame) -> DataFrame:
    """Deduplicated pages in the landed shape, plus ``copies`` and ``good``."""
    return landed_pages(pages).select(*PAGE_KEY, "fetched_at", "error", "body",
                                      "copies", "good")


def landed_page_items(landed: DataFrame) -> DataFrame:
    """One row per item of every good page, with its place and the page's token."""
    return (landed.where(F.col("good"))
            .select(*PAGE_KEY, "next_page_token",
                    F.posexplode("items").alias("pos", "item"))
            .select(*PAGE_KEY, F.col("pos").cast("int").alias("pos"),
                    "next_page_token", "item"))


def harvest_request_cost(landed: DataFrame) -> DataFrame:
    """Requests, failures, re-deliveries and items per harvest and resource."""
    return (landed.groupBy("harvest_id", "resource")
            .agg(F.sum("copies").cast("bigint").alias("landed_rows"),
                 F.count(F.lit(1)).alias("pages"),
                 F.count(F.when(~F.col("good"), 1)).alias("failed_pages"),
                 F.sum(F.when(F.col("good"), F.coalesce(F.size("items"), F.lit(0)))
                       .otherwise(0)).cast("bigint").alias("items"))
            .withColumn("repeated_rows", F.col("landed_rows") - F.col("pages")))


def _stop(pos: Column, rank: int, kind: str) -> Column:
    return F.struct(pos.alias("pos"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"))


def chain_status(landed: DataFrame) -> DataFrame:
    """Every landed page of a paged list with whether a token follower reads it.

    Page 0 is read if good; page k+1 is read if page k was read, has a
    ``nextPageToken``, and page k+1 landed and is good.  Each page proposes
    where its chain stops; the chain stops at the smallest proposal:

    * a page that is not linked to a read predecessor stops the chain at itself
      (so nothing is read when page 0 is missing or failed);
    * a linked page without a token ends it as ``complete``;
    * a linked page with a token ends it as ``missing`` when the next page
      never landed, or ``failed`` when it failed.

    Returns the page key, ``good``, ``read``, ``last_in_chain``, ``ended_by``
    and the chain's ``stop_page_no`` (the first page not read).
    """
    meta = (landed.where(F.col("resource").isin(PAGED_RESOURCES) & (F.col("page_no") >= 0))
            .select(*PAGE_KEY, "good", "next_page_token"))
    prev = meta.select(*CHAIN_KEY, (F.col("page_no") + 1).alias("page_no"),
                       F.col("good").alias("_prev_good"),
                       F.col("next_page_token").alias("_prev_token"))
    nxt = meta.select(*CHAIN_KEY, (F.col("page_no") - 1).alias("page_no"),
                      F.col("good").alias("_next_good"))
    j = meta.join(prev, PAGE_KEY, "left").join(nxt, PAGE_KEY, "left")
    page = F.col("page_no")
    linked = F.col("good") & ((page == 0) | (F.coalesce(F.col("_prev_good"), F.lit(False))
                                             & F.col("_prev_token").isNotNull()))
    proposal = (F.when(~linked, _stop(page, 1, "no_first_page"))
                .when(F.col("next_page_token").isNull(), _stop(page + 1, 0, "complete"))
                .when(F.col("_next_good").isNull(), _stop(page + 1, 0, "missing"))
                .when(~F.col("_next_good"), _stop(page + 1, 0, "failed")))
    chains = (j.groupBy(*CHAIN_KEY)
              .agg(F.min(proposal).alias("_stop"),
                   F.count(F.lit(1)).alias("landed_pages"),
                   F.max("page_no").alias("max_page_no")))
    return (meta.select(*PAGE_KEY, "good").join(chains, CHAIN_KEY)
            .select(*PAGE_KEY, "good",
                    (F.col("page_no") < F.col("_stop.pos")).alias("read"),
                    (F.col("page_no") == F.col("_stop.pos") - 1).alias("last_in_chain"),
                    F.col("_stop.kind").alias("ended_by"),
                    F.col("_stop.pos").alias("stop_page_no"),
                    "landed_pages", "max_page_no"))


def valid_page_chains(landed: DataFrame) -> DataFrame:
    """The pages a token-following harvester reads, with how each chain ended."""
    return (chain_status(landed).where(F.col("read"))
            .select(*PAGE_KEY, "last_in_chain", "ended_by"))


def page_chain_gaps(landed: DataFrame) -> DataFrame:
    """Per paged list: pages landed versus read, and why the chain ended."""
    st = chain_status(landed)
    return (st.groupBy(*CHAIN_KEY)
            .agg(F.count(F.lit(1)).alias("landed_pages"),
                 F.count(F.when(F.col("read"), 1)).alias("read_pages"),
                 F.max("page_no").alias("max_page_no"),
                 F.first("ended_by").alias("_ended"))
            .select(*CHAIN_KEY, "landed_pages", "read_pages",
                    (F.col("landed_pages") - F.col("read_pages")).alias("unread_pages"),
                    "max_page_no",
                    F.when(F.col("read_pages") == 0, F.lit("no_first_page"))
                    .otherwise(F.col("_ended")).alias("ended_by")))


def failed_chain_pages(status: DataFrame) -> DataFrame:
    """The failed page that ended each chain, which a harvester did request.

    That is the page after the last read page when the chain ended as
    ``failed``, or a failed page 0.
    """
    return status.where(~F.col("good") & (F.col("page_no") == F.col("stop_page_no"))
                        & ((F.col("ended_by") == "failed") | (F.col("page_no") == 0)))


def read_pages(landed: DataFrame, status: DataFrame, resource: str) -> DataFrame:
    """Landed rows (with items) of the pages of ``resource`` that a harvester reads.

    The join is on the full page key, the key the deduplication already
    partitioned by, so the large side is not shuffled again.
    """
    keys = status.where(F.col("read") & (F.col("resource") == resource)).select(*PAGE_KEY)
    return landed.where(F.col("resource") == resource).join(keys, PAGE_KEY, "left_semi")


def page_offsets(counts: DataFrame, keys: list[str], block: int = 512) -> DataFrame:
    """Items before each page of a chain (an exclusive running sum of ``n``).

    Computed in two levels, within blocks of ``block`` pages and then over
    block totals, so no window ever holds more than ``block`` pages or one row
    per block, however long a chain is.
    """
    c = counts.withColumn("_blk", F.floor(F.col("page_no") / block))
    before = Window.partitionBy(*keys, "_blk").orderBy("page_no").rowsBetween(
        Window.unboundedPreceding, -1)
    inner = c.withColumn("_in", F.coalesce(F.sum("n").over(before), F.lit(0)))
    totals = c.groupBy(*keys, "_blk").agg(F.sum("n").alias("_tot"))
    prior = Window.partitionBy(*keys).orderBy("_blk").rowsBetween(
        Window.unboundedPreceding, -1)
    blocks = totals.withColumn("_off", F.coalesce(F.sum("_tot").over(prior), F.lit(0)))
    return (inner.join(blocks.select(*keys, "_blk", "_off"), [*keys, "_blk"])
            .select(*keys, "page_no", (F.col("_off") + F.col("_in")).cast("int").alias("offset")))
