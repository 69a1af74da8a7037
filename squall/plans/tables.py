"""Shared inputs of the stage jobs.

Every stage starts from the processed event table. Within one session it is
built once per source folder and stored, so a report that runs many queries
parses the landed rows once. Each query then reads only the columns it needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from squall.operators.patterns import numbered_episode_events as number
from squall.session import scratch_path
from squall.sources.ingest import TierCuts, process_events, read_processed, write_processed
from squall.sources.landed import newest_revision_rows

_PROCESSED: dict[tuple[str, str], tuple[DataFrame, TierCuts]] = {}
_RAW: dict[tuple[str, str], DataFrame] = {}
_STORED: dict[tuple[str, str], str] = {}
_NUMBERED: dict[tuple[str, str], DataFrame] = {}


def _key(spark: SparkSession, root: str) -> tuple[str, str]:
    return spark.sparkContext.applicationId, root.rstrip("/")


def processed_with_cuts(spark: SparkSession, root: str) -> tuple[DataFrame, TierCuts]:
    """The processed table, written once per run (partitioned by YEAR) and read back.

    Later stages plan over a plain Parquet scan with partition pruning on
    YEAR instead of re-deriving every parsed column, and a lost executor
    re-reads stored files instead of re-parsing the landed rows.
    """
    key = _key(spark, root)
    if key not in _PROCESSED:
        df, cuts = process_events(kept_raw_rows(spark, root))
        path = scratch_path(spark, "processed-events")
        write_processed(df, cuts, path)
        _STORED[key] = path
        _PROCESSED[key] = read_processed(spark, path)
    return _PROCESSED[key]


def stored_processed_path(spark: SparkSession, root: str) -> str:
    """Where this run stored the processed table built from ``root``."""
    processed_with_cuts(spark, root)
    return _STORED[_key(spark, root)]


def processed_events(spark: SparkSession, root: str) -> DataFrame:
    """The processed event table built from the landed tables under ``root``."""
    return processed_with_cuts(spark, root)[0]


def kept_raw_rows(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows of the newest readable revisions, one per event."""
    key = _key(spark, root)
    if key not in _RAW:
        _RAW[key] = newest_revision_rows(spark, root)
    return _RAW[key]


def numbered_episode_events(spark: SparkSession, root: str) -> DataFrame:
    """Episode events numbered in (episode, time, id) order, checkpointed once."""
    key = _key(spark, root)
    if key not in _NUMBERED:
        _NUMBERED[key] = number(processed_events(spark, root))
    return _NUMBERED[key]


def release(spark: SparkSession) -> None:
    """Forget every shared input of this session."""
    app = spark.sparkContext.applicationId
    _NUMBERED.clear()
    for store in (_PROCESSED, _RAW):
        for key in [k for k in store if k[0] == app]:
            del store[key]
