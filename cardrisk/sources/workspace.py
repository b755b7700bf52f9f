"""Working space in the folder that the cluster shares, named by ``spark.checkpoint.dir``.

Intermediate results are written there rather than kept on executors, so losing an executor
never loses them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from cardrisk.sources.folders import Folder, TemporaryFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> Folder:
    """Return the checkpoint folder, or the warehouse if unset. Executors need access to it."""
    path = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    return Folder(spark, path or spark.conf.get("spark.sql.warehouse.dir"))


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if given, otherwise a new scratch folder."""
    return output_dir or create_scratch_folder(spark, "output")


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a folder for intermediate data that lasts until the Spark application ends."""
    return _create_temp_folder(spark, label).path


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write a DataFrame to Parquet and read it back. The files last until the application ends.

    This truncates the lineage and, unlike a checkpoint, gives downstream steps column pruning and
    accurate size statistics for join planning.
    """
    return _materialize(df, _create_temp_folder(df.sparkSession, label))


class ScratchSpace:
    """Context manager that materializes DataFrames temporarily and deletes their files on exit."""

    def __init__(self) -> None:
        self._folders: dict[DataFrame, TemporaryFolder] = {}

    def __enter__(self) -> ScratchSpace:
        return self

    def __exit__(self, *exc_info) -> None:
        self.release(*self._folders)

    def materialize(self, df: DataFrame, label: str) -> DataFrame:
        """Like :func:`materialize`, but no job result may depend on the files after exit."""
        folder = _create_temp_folder(df.sparkSession, label)
        materialized_df = _materialize(df, folder)
        self._folders[materialized_df] = folder
        return materialized_df

    def materialize_counted(self, df: DataFrame, label: str) -> tuple[DataFrame, int]:
        """Return the materialized DataFrame and its row count, read from the Parquet footers."""
        materialized_df = self.materialize(df, label)
        return materialized_df, materialized_df.count()

    def release(self, *dfs: DataFrame) -> None:
        """Delete the files of DataFrames materialized by this instance without waiting for exit."""
        for df in dfs:
            self._folders.pop(df).remove()


def _create_temp_folder(spark: SparkSession, label: str) -> TemporaryFolder:
    return get_shared_folder(spark).create_temporary_child(
        f"cardrisk-{label}-{uuid.uuid4().hex}"
    )


def _materialize(df: DataFrame, folder: Folder) -> DataFrame:
    df.write.parquet(folder.path, mode="append")
    return df.sparkSession.read.schema(df.schema).parquet(folder.path)
