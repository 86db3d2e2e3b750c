"""Which landed bodies count as good pages, and what a load leaves in storage."""

import tempfile

from pyspark.sql import functions as F

from small_harvest import pages_df
from tubelake.operators.pages import dedup_landed_pages, landed_pages, parse_envelopes


def test_only_one_whole_object_is_a_good_page(spark):
    bodies = {  # deliberately damaged bodies, made up for the test
        '{"items":[]}': (True, 0), '{}': (True, None), '{"items":[{"id":"a"},2],"nextPageToken":"t"}': (True, 2),
        '{"items":5}': (True, None), '{"items":[]} xx': (False, None), '{"items":[]}{"items":[]}': (False, None),
        '{"items":[]},{"items":[]}': (False, None), '{"items":[]}] junk': (False, None), '{"items":[]}]': (False, None),
        '[{"items":[]}]': (False, None), '"text"': (False, None), '5': (False, None), ' {"items":[]}\n': (True, 0), '{"items":[{"id":': (False, None), '[]': (False, None),
        'null': (False, None), '': (False, None), 'oops': (False, None)}
    pages = pages_df(spark, [("channels", body, 0, None, body) for body in bodies])
    got = {r.request_key: (r.good, None if r["items"] is None else len(r["items"])) for r in parse_envelopes(pages).collect()}
    assert got == bodies


def test_copies_of_the_same_moment_are_kept_by_one_rule(spark):
    rows = []
    for page in range(12):  # bodies made up for the test
        rows += [("videos", "A", page, None, f'{{"items":[{{"id":"{draw}"}}]}}') for draw in (page * 7 % 5, page * 3 % 5)]
        rows += [("videos", "B", page, None, '{"items":['), ("videos", "B", page, "quota exceeded", None)]
    pages = pages_df(spark, rows).withColumn("fetched_at", F.lit("2026-11-02 10:00:00").cast("timestamp"))
    whole = {(r.request_key, r.page_no): (r.error, r.body) for r in dedup_landed_pages(pages).collect()}
    items = {(r.request_key, r.page_no): (r.error, r["items"]) for r in landed_pages(pages, with_body=False).collect()}
    for page in range(12):
        least = min(page * 7 % 5, page * 3 % 5)
        assert whole["A", page] == (None, f'{{"items":[{{"id":"{least}"}}]}}') and items["A", page] == (None, [f'{{"id":"{least}"}}'])
        assert whole["B", page] == ("quota exceeded", None) and items["B", page] == ("quota exceeded", None)
