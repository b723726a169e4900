"""Sorted results come back in their promised order."""

from __future__ import annotations

import pytest

from threadlens.plans import jobs


def _nulls_first(value):
    return (value is not None, value)


ORDERS = {
    "good_questions": lambda r: r.question_id,
    "daily_user_score": lambda r: (r.day, _nulls_first(r.owner_user_id)),
    "daily_score_preview": lambda r: (r.day, _nulls_first(r.owner_user_id)),
    "tracked_user_daily_score": lambda r: (r.day, r.owner_user_id),
    "user_score_in_range": lambda r: _nulls_first(r.owner_user_id),
    "prolific_answerers": lambda r: _nulls_first(r.user_id),
    "active_users": lambda r: r.user_id,
    "active_users_distinct": lambda r: r.user_id,
    "linked_hosts": lambda r: (-r.links, r.host.encode("utf-8")),
    "top_linked_hosts": lambda r: (-r.links, r.host.encode("utf-8")),
    "tracked_host_links": lambda r: (-r.links, r.host.encode("utf-8")),
    "top_users_by_score": lambda r: (-r.total_score, r.owner_user_id),
}


@pytest.mark.parametrize("name", sorted(ORDERS))
def test_sorted_output(spark, sf001, name):
    rows = getattr(jobs, name)(spark, sf001).collect()
    assert rows, "an empty result proves nothing"
    assert rows == sorted(rows, key=ORDERS[name])


def test_distinct_active_users_have_no_repeats(spark, sf001):
    users = [r.user_id for r in jobs.active_users_distinct(spark, sf001).collect()]
    assert len(users) == len(set(users))
