"""Tests for running steps concurrently."""

import posixpath
import time

import pytest

from wakeline.concurrency import run_concurrently
from wakeline.sources.scratch import scratch_path, scratch_scope


def test_steps_inherit_scratch_scope_and_local_properties(spark):
    def get_thread_context():
        return posixpath.dirname(
            scratch_path(spark, "work")
        ), spark.sparkContext.getLocalProperty("owner")

    spark.sparkContext.setLocalProperty("owner", "this test")
    with scratch_scope(spark):
        assert (
            run_concurrently(spark, get_thread_context, get_thread_context)
            == [get_thread_context()] * 2
        )


def test_waits_for_all_steps_before_raising(spark):
    finished = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1 / 0, lambda: finished.append(time.sleep(0.2)))
    assert finished
