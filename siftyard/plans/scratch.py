"""Materialize intermediate tables in the cluster's shared checkpoint directory.

These tables survive executor loss, so a job never has to recompute them from the source.
"""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import from_json, lit, struct, to_json

from siftyard.plans.evaluation import evaluate_constants
from siftyard.sources.files import TemporaryFolder
from siftyard.sources.tables import write_table

_SCOPE: ContextVar[ExitStack | None] = ContextVar("scratch scope", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="siftyard-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession) -> str:
    """Create an empty shared directory, deleted when the application or ``scratch_scope`` exits."""
    temp_dir = TemporaryFolder(spark, get_checkpoint_dir(spark))
    if scope := _SCOPE.get():
        scope.callback(temp_dir.remove)
    return temp_dir.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch directories created inside the block when it exits.

    Long-running applications should wrap each unit of work in this scope, and write or collect
    the results before leaving it.
    """
    with ExitStack() as scope:
        scope.callback(_SCOPE.reset, _SCOPE.set(scope))
        yield


def materialize(rows: DataFrame, *, large_rows: bool = False) -> DataFrame:
    """Write the DataFrame to a scratch directory and read it back.

    This truncates the lineage and, unlike ``checkpoint()``, gives downstream steps size statistics
    and column pruning. Set ``large_rows`` if individual rows can reach megabytes.
    """
    path = scratch_folder(rows.sparkSession)
    return write_table(rows, path, mode="append", large_rows=large_rows)


def materialize_with_metrics(
    rows: DataFrame, transform: Callable[[DataFrame], DataFrame], *metrics: Column
) -> tuple[DataFrame, list]:
    """Materialize ``transform(rows)``, computing ``metrics`` on the full input in the same pass."""
    observation = Observation()
    metrics_struct = struct(*metrics)
    stored_df = materialize(
        transform(rows.observe(observation, to_json(metrics_struct).alias("totals")))
    )
    # The optimizer skips the observation when it can prove that the output is empty.
    if not observation._jo.getRow().length():
        return stored_df, list(rows.agg(*metrics).first())
    parsed_metrics = from_json(
        lit(observation.get["totals"]), rows.agg(metrics_struct).schema[0].dataType
    )
    return stored_df, list(evaluate_constants(rows.sparkSession, parsed_metrics)[0])
