"""Test how `materialize_and_clean_up` sets and restores the session config."""

import threading

import pytest

from claimsieve.llm.corpus import materialize_and_clean_up
from claimsieve.sources.workspace import run_concurrently
from tests.support.session import settings

SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@pytest.mark.parametrize(
    ("chosen", "during"), [({}, "true"), ({SHUFFLE_CLEANUP_KEY: "false"}, "false")]
)
def test_step_enables_shuffle_cleanup_unless_disabled_in_session(spark, chosen, during):
    def step():
        assert spark.conf.get(SHUFFLE_CLEANUP_KEY) == during
        return spark.range(3)

    with settings(spark, chosen):
        assert (
            materialize_and_clean_up(
                spark, lambda: materialize_and_clean_up(spark, step).union(step())
            ).count()
            == 6
        )
        assert spark.conf.get(SHUFFLE_CLEANUP_KEY, None) == chosen.get(
            SHUFFLE_CLEANUP_KEY
        )


def test_concurrent_steps_do_not_leak_session_config(spark):
    first_started, second_started, first_finished = (
        threading.Event() for _ in range(3)
    )

    def step(started, wait_for):
        started.set()
        assert wait_for.wait(60)
        return spark.range(1)

    def run_first():
        materialize_and_clean_up(spark, lambda: step(first_started, second_started))
        first_finished.set()

    def run_second():
        assert first_started.wait(60)
        materialize_and_clean_up(spark, lambda: step(second_started, first_finished))

    run_concurrently(spark, run_first, run_second)
    assert spark.conf.get(SHUFFLE_CLEANUP_KEY, None) is None
