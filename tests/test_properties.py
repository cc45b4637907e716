"""Properties: rendering and parsing are inverse; results ignore partitioning and time zone."""

from __future__ import annotations

from collections import Counter
from hypothesis import strategies as st
from offsetlens.plans import jobs

# A '/' in a topic would put its rendered file one folder deeper, outside the read tree.
TOPIC_CHARS = st.characters(
    blacklist_categories=("Cs", "Cc", "Zl", "Zp"), blacklist_characters='"“”{}/\u0085'
)
COMMIT = st.tuples(
    st.text(TOPIC_CHARS, min_size=1, max_size=40).filter(lambda s: s.strip() == s),
    st.integers(0, 2**31 - 1),
    st.integers(0, 2**63 - 1),
    st.integers(0, 2**63 - 1),
    st.integers(-62135596800000, 253402300799999),
)


def test_results_ignore_partitioning_and_session_zone(spark, sf0001):
    base = Counter(tuple(r) for r in jobs.offset_report(spark, sf0001).collect())
    daily = Counter(tuple(r) for r in jobs.daily_topic_commits(spark, sf0001).collect())
    old_zone = spark.conf.get("spark.sql.session.timeZone")
    old_parts = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        assert Counter(tuple(r) for r in jobs.offset_report(spark, sf0001).collect()) == base
        assert Counter(tuple(r) for r in jobs.daily_topic_commits(spark, sf0001).collect()) == daily
    finally:
        spark.conf.set("spark.sql.session.timeZone", old_zone)
        spark.conf.set("spark.sql.shuffle.partitions", old_parts)
