"""Tests for isolated sessions, temporary config overrides and concurrent actions."""

import time

import pytest

from tradeloom.session import (
    create_isolated_session,
    run_concurrently,
    session_settings,
)

TIME_ZONE_KEY = "spark.sql.session.timeZone"
CASE = "spark.sql.caseSensitive"


def test_isolated_session_inherits_settings_without_modifying_parent(spark):
    with session_settings(spark, {TIME_ZONE_KEY: "Asia/Tokyo"}):
        session = create_isolated_session(spark, {CASE: "true"})
    assert (session.conf.get(TIME_ZONE_KEY), session.conf.get(CASE)) == (
        "Asia/Tokyo",
        "true",
    )
    assert (spark.conf.get(TIME_ZONE_KEY), spark.conf.get(CASE)) == ("UTC", "false")


def test_settings_are_restored_after_exception(spark):
    with pytest.raises(KeyError), session_settings(spark, {CASE: "true"}):
        raise KeyError
    assert spark.conf.get(CASE, None) is None


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    completed = []

    def slow_action():
        time.sleep(0.3)
        completed.append(True)

    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [lambda: 1 / 0, slow_action])
    assert completed


def test_concurrent_actions_inherit_scheduler_pool(spark):
    sc = spark.sparkContext
    pool_key = "spark.scheduler.pool"
    sc.setLocalProperty(pool_key, "nightly")
    try:
        assert (
            run_concurrently(spark, [lambda: sc.getLocalProperty(pool_key)] * 2)
            == ["nightly"] * 2
        )
    finally:
        sc.setLocalProperty(pool_key, None)
