"""Properties of a whole load over the landed pages."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tubelake.plans.harvest import HarvestExtraction
from tubelake.sources.tables import read_table


@settings(max_examples=3, deadline=None)
@given(st.integers(min_value=1, max_value=17), st.booleans())
def test_extraction_survives_repartitioning(spark, sf01, parts, by_key):
    pages = read_table(spark, sf01, "harvest_pages")
    base = HarvestExtraction(pages)
    shuffled = pages.repartition(parts, "request_key") if by_key else pages.repartition(parts)
    other = HarvestExtraction(shuffled.orderBy(F.rand(parts)))
    for name in ["channels", "upload_ids", "playlists", "comments"]:
        a = {tuple(r) for r in getattr(base, name).collect()}
        b = {tuple(r) for r in getattr(other, name).collect()}
        assert a == b, name
