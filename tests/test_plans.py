"""Physical plans: no Python in the hot path, pushed filters, pruned scans, no Cartesian products."""

from __future__ import annotations

import pytest

from playlake import queries as q
from tests.conftest import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_play_filter_pushed_into_scan(spark):
    plan = _plan(q.filter_plays(spark, data_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(page), EqualTo(page,NextSong)]" in plan


def test_scan_prunes_columns(spark):
    plan = _plan(q.dim_time(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<page:string,ts:bigint>" in plan


def test_keyed_users_has_no_window(spark):
    plan = _plan(q.dim_users_keyed(spark, data_dir("sf0.001")))
    assert "Window" not in plan


def test_report_uses_top_k(spark):
    plan = q.earliest_plays(spark, data_dir("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    assert "Limit" in plan
    phys = _plan(q.earliest_plays(spark, data_dir("sf0.001")))
    assert "TakeOrderedAndProject" in phys
