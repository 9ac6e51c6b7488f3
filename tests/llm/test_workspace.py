"""Tests for the session config changes made while writing intermediate tables."""

from contextlib import ExitStack

from fleetwake.llm.workspace import SHUFFLE_CLEANUP_SETTING, freeing_shuffles
from tests.support import setting


def test_restores_shuffle_cleanup_setting_after_last_overlapping_write(spark):
    with setting(spark, SHUFFLE_CLEANUP_SETTING, "false"):
        with ExitStack() as exit_stack:
            with freeing_shuffles(spark):
                exit_stack.enter_context(freeing_shuffles(spark))
            assert spark.conf.get(SHUFFLE_CLEANUP_SETTING) == "true"
        assert spark.conf.get(SHUFFLE_CLEANUP_SETTING) == "false"
