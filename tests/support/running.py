"""Helpers for running small jobs concurrently and simulating streaming query crashes."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path
from typing import TypeVar

from pyspark.sql import SparkSession

Case = TypeVar("Case")

_MAX_WORKERS = 6


def run_concurrently(
    spark: SparkSession,
    run_case: Callable[[SparkSession, Case], object],
    cases: Iterable[Case],
) -> dict[Case, Future]:
    """Run each distinct case in its own Spark session and wait for all of them to finish.

    On tiny inputs, single-threaded query planning dominates, so several jobs can run in parallel.
    Exceptions are stored in each case's future and raised in the test that reads its result.
    """
    with ThreadPoolExecutor(_MAX_WORKERS) as pool:
        return {
            case: pool.submit(run_case, spark.newSession(), case)
            for case in dict.fromkeys(cases)
        }


def delete_last_commits(test_dir: Path) -> None:
    """Delete the latest commit of each checkpoint to simulate a crash just before that commit."""
    commit_dirs = list(test_dir.rglob("commits"))
    assert commit_dirs, f"There is no checkpoint in {test_dir}"
    for commit_dir in commit_dirs:
        last_batch_id = max(
            int(entry.name) for entry in commit_dir.iterdir() if entry.name.isdigit()
        )
        (commit_dir / str(last_batch_id)).unlink()
        (commit_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)
