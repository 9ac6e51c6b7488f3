"""End-to-end pipeline, from landing files to current positions."""

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame

from fleetwake.plans.migrations import migrate
from fleetwake.plans.roster import merge_roster
from fleetwake.session import run_concurrently
from fleetwake.sources.environment import Environment
from fleetwake.sources.streams import BatchCap
from fleetwake.streaming.bronze import run_bronze, start_bronze
from fleetwake.streaming.gold import run_gold, start_gold
from fleetwake.streaming.runner import running
from fleetwake.streaming.silver import run_silver, start_silver


def run_job(
    env: Environment, roster: DataFrame | None = None, cap: BatchCap | None = None
) -> None:
    """Process all new data in an environment, then stop.

    Tables are migrated first. The roster merge runs concurrently with Bronze and Silver, and Gold
    waits for both branches. A failed stage blocks its downstream stages. Runs must not overlap.
    If `cap` is set, each layer processes its backlog in micro-batches of bounded size.
    """

    def ingest_and_clean_pings() -> None:
        run_bronze(env, cap)
        run_silver(env, cap=cap)

    def update_trucks() -> None:
        if roster is not None:
            merge_roster(env, roster)

    migrate(env)
    run_concurrently(env.spark, ingest_and_clean_pings, update_trucks)
    run_gold(env, cap=cap)


@contextmanager
def run_continuously(
    env: Environment, every: str, cap: BatchCap | None = None
) -> Iterator[None]:
    """Run all three streams on a processing-time trigger while the context is active.

    On exit, the streams are drained and stopped in order from Bronze to Gold, so no data is left
    unprocessed between layers.
    """
    migrate(env)
    with ExitStack() as stack:
        for start in (start_gold, start_silver, start_bronze):
            stack.enter_context(running(start(env, every=every, cap=cap)))
        yield
