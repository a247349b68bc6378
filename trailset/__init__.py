"""Build point-in-time action histories and recommender training sets from e-commerce logs with PySpark."""

from trailset.plans.feed_refresh import refresh_training_set
from trailset.plans.monitored_run import run_in_stages
from trailset.plans.single_cutoff import run_single_cutoff
from trailset.plans.text_feeds import build_training_set_from_feeds
from trailset.plans.training_set import (
    JobResult,
    VolumeError,
    backfill,
    build_training_set,
    read_training_set,
    run_day,
)
from trailset.session import build_session
from trailset.settings import HistorySpec
from trailset.sources.logs import ActionLogs
from trailset.sources.schemas import SchemaError

__all__ = [
    "ActionLogs",
    "HistorySpec",
    "JobResult",
    "SchemaError",
    "VolumeError",
    "backfill",
    "build_session",
    "build_training_set",
    "build_training_set_from_feeds",
    "read_training_set",
    "refresh_training_set",
    "run_day",
    "run_in_stages",
    "run_single_cutoff",
]
