"""Physical plans keep the properties the jobs rely on at scale."""

import re

import pytest

from tubelake.jobs import harvest as J
from tubelake.jobs import reports as R
from tubelake.operators import extract as X
from tubelake.operators import pages as P
from tubelake.sources.tables import read_table


def plan(df) -> str:
    """The formatted physical plan, as ``df.explain("formatted")`` prints it."""
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_top_viewed_is_a_top_k(spark, sf01):
    assert "TakeOrderedAndProject" in plan(R.top_viewed_videos(spark, sf01))


def test_channel_filter_reaches_the_scan(spark, sf01):
    p = plan(R.channel_videos(spark, sf01))
    assert "PushedFilters: [IsNotNull(channel_id), EqualTo(channel_id," in p


def test_year_is_a_pushed_date_range(spark, sf01):
    p = plan(R.channels_publishing_in_year(spark, sf01))
    assert "GreaterThanOrEqual(published_date,2023-01-01)" in p
    assert "LessThan(published_date,2024-01-01)" in p


def test_scans_read_only_needed_columns(spark, sf01):
    p = plan(R.channel_total_views(spark, sf01))
    assert "ReadSchema: struct<channel_id:string,view_count:bigint>" in p


def test_per_channel_top_k_limits_before_the_shuffle(spark, sf01):
    assert "WindowGroupLimit" in plan(R.top_videos_per_channel(spark, sf01))


def test_page_dedup_shuffles_once(spark, sf01):
    pages = read_table(spark, sf01, "harvest_pages")
    assert len(re.findall(r"Exchange \(\d+\)", plan(P.landed_pages(pages, with_body=False)))) == 1


@pytest.mark.parametrize("name", [n for n in dir(R) if not n.startswith("_") and n not in (
    "annotations", "DataFrame", "SparkSession", "integrity", "reports", "requests", "views",
    "read_stored", "read_table")])
def test_no_python_in_report_plans(spark, sf01, name):
    p = plan(getattr(R, name)(spark, sf01))
    assert "PythonUDF" not in p and "ArrowEvalPython" not in p and "BatchEvalPython" not in p


def window_partitions(text: str):
    """(input line, partition columns) of every Window node in a formatted plan."""
    lines = text.splitlines()
    out = []
    for n, line in enumerate(lines):
        if not re.match(r"^\(\d+\) Window$", line):
            continue
        args = next(x for x in lines[n:n + 4] if x.startswith("Arguments: "))
        groups, depth, start = [], 0, None
        for k, ch in enumerate(args):
            if ch == "[":
                depth += 1
                if depth == 1:
                    start = k + 1
            elif ch == "]":
                depth -= 1
                if depth == 0:
                    groups.append(args[start:k])
        out.append((lines[n + 1], groups[1]))
    return out


def test_page_windows_never_span_a_whole_chain(spark, sf01):
    """Windows over pages are partitioned by the full page key or a block of pages;
    the only window over a whole chain runs on one row per block."""
    pages = read_table(spark, sf01, "harvest_pages")
    landed = P.landed_pages(pages, with_body=False)
    status = P.chain_status(landed)
    found = window_partitions(plan(X.upload_items(landed, status)))
    assert found
    for input_line, parts in found:
        assert "page_no" in parts or "_blk" in parts or "_tot" in input_line, (input_line, parts)


@pytest.mark.parametrize(("job", "resources"), [("channels", ["channels"]), ("playlists", ["playlists"]),
                                                ("upload_ids", ["channels", "playlistItems"])])
def test_extraction_reads_only_pages_it_needs(spark, sf01, job, resources):
    pages = J.extraction(spark, sf01, resources)
    scan = next(x for x in plan(P.landed_pages(pages.pages, with_body=False)).splitlines() if "PushedFilters" in x)
    assert all(x in scan for x in ["resource", *resources])
    whole = J.extraction(spark, sf01)
    assert getattr(pages, job).exceptAll(getattr(whole, job)).isEmpty()
    assert getattr(whole, job).exceptAll(getattr(pages, job)).isEmpty()


def test_extraction_without_pages_is_empty(spark, sf01):
    assert J.extraction(spark, sf01, []).channels.isEmpty()
