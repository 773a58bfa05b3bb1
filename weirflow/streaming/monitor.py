"""Base class for stateful streaming monitors."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from weirflow.sources.log import TopicLog
from weirflow.storage import new_run_folder


class Monitor(ABC):
    """A streaming query that incrementally maintains a result, which can be read while it runs.

    The checkpoint and tables are stored under one folder. Reusing a folder resumes the previous
    run; omitting it starts a new run with empty state.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None) -> None:
        self.folder = folder or new_run_folder(spark, type(self).__name__)
        self.checkpoint = f"{self.folder}/checkpoint"

    @abstractmethod
    def start(self, log: TopicLog, interval: str | None = None) -> StreamingQuery:
        """Start streaming from the earliest offset, or resume from the checkpoint if one exists."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result as of the latest batch."""

    def catch_up(self, log: TopicLog) -> DataFrame:
        """Process all records currently available in the log and return the result."""
        self.start(log).awaitTermination()
        return self.read()
