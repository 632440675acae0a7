"""Temporary views that are refreshed when their source tables change.

Spark binds a view to the files its tables had at creation time. Each view is therefore registered with
a builder function and recreated whenever this process writes to one of its tables.
"""

from collections.abc import Callable, Collection, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from threading import RLock

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.session import run_concurrently


@dataclass
class _View:
    name: str
    table_paths: Collection[str]
    build: Callable[[], DataFrame]
    is_stale: bool = True

    def publish(self) -> None:
        self.build().createOrReplaceTempView(self.name)
        self.is_stale = False


_views: dict[tuple[SparkSession, str], _View] = {}
_pending_sessions: list[SparkSession] = []
_lock = RLock()


def publish_view(df: DataFrame, name: str) -> None:
    """Register ``df`` as a temporary view for ``spark.sql``. The view is a snapshot and is not refreshed."""
    with _lock:
        _views.pop((df.sparkSession, name), None)
        df.createOrReplaceTempView(name)


def publish_live_view(
    spark: SparkSession,
    name: str,
    table_paths: Collection[str],
    build: Callable[[], DataFrame],
) -> None:
    """Register the result of ``build`` as a temporary view, refreshed after each write to any of ``table_paths``."""
    with _lock:
        _views[spark, name] = _View(name, table_paths, build)
        _refresh_stale_views(spark)


def refresh_dependent_views(spark: SparkSession, path: str) -> None:
    """Refresh the views that depend on the table at ``path``, in every session of this application."""
    with _lock:
        for view in _views.values():
            view.is_stale |= path in view.table_paths
        _refresh_stale_views(spark)


@contextmanager
def views_renewed_once(spark: SparkSession) -> Iterator[None]:
    """Defer the session's view refreshes until the block exits, even on failure. Intended for multi-table jobs."""
    with _lock:
        _pending_sessions.append(spark)
    try:
        yield
    finally:
        with _lock:
            _pending_sessions.remove(spark)
            _refresh_stale_views(spark)


def _refresh_stale_views(spark: SparkSession) -> None:
    refresh_tasks = [
        view.publish
        for (session, _), view in _views.items()
        if view.is_stale
        and session.sparkContext is spark.sparkContext
        and session not in _pending_sessions
    ]
    if refresh_tasks:
        run_concurrently(spark, refresh_tasks)
