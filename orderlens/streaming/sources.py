"""Streams over stored tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ..sources.schemas import SCHEMAS
from ..sources.tables import table_path


#: Files that one micro-batch takes at most, so that a large backlog is worked off in parts.
FILES_PER_TRIGGER = 1000


def table_stream(spark: SparkSession, data_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """The table ``<data_dir>/<name>.parquet`` read as a stream with its declared schema.

    A table stored as a folder is watched as that folder; a table stored as one
    file is watched in its parent folder, filtered to that file name.
    """
    reader = spark.readStream.schema(SCHEMAS[name]).option("maxFilesPerTrigger", max_files_per_trigger or FILES_PER_TRIGGER)
    path = table_path(data_dir, name)
    if "://" not in path and os.path.isfile(path):
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
    return reader.parquet(path)
