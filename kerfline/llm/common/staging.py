"""Jobs of many staged steps, run so that they hold no more disk than their current step needs."""

import math
from collections.abc import Callable
from contextlib import AbstractContextManager
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from kerfline.workspace import save, session_setting, stage_folder, temporary_stages

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Shards are dealt to tasks by hash, which is even only if there are several for each task.
_SHARDS_PER_TASK = 4


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Have Spark free the shuffle files of each action as soon as that ends."""
    return session_setting(spark, _SHUFFLE_CLEANUP, "true")


def staged_job(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Make ``job(rows, ...)`` stage its result and then free all that it wrote on the way."""

    @wraps(job)
    def run(rows: DataFrame, *args, **kwargs) -> DataFrame:
        spark = rows.sparkSession
        folder = stage_folder(spark, job.__name__.strip("_"))
        with temporary_stages(spark), eager_shuffle_cleanup(spark):
            return save(job(rows, *args, **kwargs), folder)

    return run


def shard_count(spark: SparkSession, items: int, per_shard: int) -> int:
    """How many shards keep every task busy and hold at most about ``per_shard`` items each."""
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(_SHARDS_PER_TASK * tasks, math.ceil(items / per_shard))
