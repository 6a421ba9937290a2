"""Tests for aggregating page visits by referrer and URL."""

import pytest

from batchyard.plans.database import referrers
from batchyard.runtime.small_tables import create_local_df
from tests.support import to_multiset


def test_followed_links_counts_visits_and_excludes_null_referrers(spark):
    visits = [
        ("/a", "/"),
        ("/a", "/"),
        ("/b", "/"),
        ("/", "/a"),
        ("/b", ""),
        ("/b", None),
    ]
    links_df = referrers.followed_links(
        create_local_df(spark, visits, "url string, referrer string")
    )
    assert to_multiset(links_df) == to_multiset(
        [("/", "/a", 2), ("/", "/b", 1), ("/a", "/", 1), ("", "/b", 1)]
    )
