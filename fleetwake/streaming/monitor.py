"""Base class for streaming queries that incrementally maintain a result table."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from fleetwake.schemas import SILVER, TableSpec
from fleetwake.sources.environment import Environment
from fleetwake.streaming.runner import Batch, has_started, start_stream


class Monitor:
    """A restartable streaming query with its own result table and checkpoint.

    Subclasses declare the source table (`follows`), the result table (`spec`) and, if they keep
    additional state between batches, a state table (`state_spec`).
    """

    follows: TableSpec = SILVER
    spec: TableSpec
    state_spec: TableSpec | None = None
    output_mode = "append"

    def __init__(self, env: Environment):
        self.source = env.table(self.follows)
        self.table = env.table(self.spec).create()
        self.state = env.table(self.state_spec).create() if self.state_spec else None
        self.progress = env.progress_of(self.spec.name, self.source)
        self.listeners = env.listeners

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before `foreachBatch`."""
        return stream

    def update(self, batch_df: DataFrame, batch: Batch) -> None:
        """Process one prepared micro-batch idempotently."""
        if self.table.append_once(batch_df, batch.name) is None:
            # Spark commits the state of a retried batch only if all its rows are recomputed.
            batch_df.write.format("noop").mode("append").save()

    def read(self) -> DataFrame:
        """Return the current result."""
        return self.table.read()

    def start(
        self, stream: DataFrame | None = None, every: str | None = None
    ) -> StreamingQuery:
        """Process all available data and stop, or keep running at the trigger interval `every`.

        If given, `stream` overrides the monitor's source table.
        """
        if self.table.has_files() and not has_started(self.progress):
            raise RuntimeError(
                f"{self.spec.name} has rows but no progress record for the present "
                f"{self.follows.name}, and would count its input twice. Move its table and state "
                "aside to rebuild it."
            )
        prepared = self.prepare(
            self.source.stream(self.progress) if stream is None else stream
        )
        return start_stream(
            prepared,
            self.update,
            self.progress,
            every,
            self.output_mode,
            self.listeners,
        )
