"""Queries that replace a payload column or an earlier output, over whole tables."""

from collections import Counter

import pytest
from unfurl.plans import packing
from unfurl.sources.tables import read_table


def test_overwrite_leaves_only_the_second_write(spark, sf001):
    entries = read_table(spark, sf001, "registry_entries").select("entry_id", "nm").collect()
    got = packing.sink_overwrite(spark, sf001)
    assert got.columns == ["entry_id", "nm"]
    assert Counter(map(tuple, got.collect())) == Counter((r.entry_id, r.nm) for r in entries if r.entry_id % 2 == 0)
