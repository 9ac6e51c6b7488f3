"""Truck position feeds on Apache Spark: ingest, cleaning, current positions and fleet analytics."""

from fleetwake.session import build_session, configure
from fleetwake.sources.environment import Environment

__all__ = ["Environment", "build_session", "configure"]
