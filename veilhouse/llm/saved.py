"""Save and load a fitted model's settings and arrays, so that later jobs need not refit it.

They are stored as a small Parquet table on any file system that Spark supports. The table holds
only numbers and JSON, so loading a model executes no code. It is written last and acts as a commit
marker: a folder without it is incomplete.
"""

import io
import json
from dataclasses import asdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from veilhouse.sources import files

_PARAMETERS = "parameters"


def save_model(
    spark: SparkSession, folder: str, settings, arrays: dict, **tables: DataFrame
) -> None:
    """Write a dataclass of ``settings``, named ``arrays`` and large ``tables`` to a new folder."""
    if files.list_names(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    for name, table in tables.items():
        table.write.parquet(f"{folder}/{name}")
    contents = {type(settings).__name__: json.dumps(asdict(settings)).encode()}
    for name, array in arrays.items():
        np.save(buffer := io.BytesIO(), array, allow_pickle=False)
        contents[name] = buffer.getvalue()
    parameters = pa.table({"name": [*contents], "content": [*contents.values()]})
    spark.createDataFrame(parameters).coalesce(1).write.parquet(
        f"{folder}/{_PARAMETERS}"
    )


def load_model[T](
    spark: SparkSession, folder: str, settings_type: type[T]
) -> tuple[T, dict[str, np.ndarray]]:
    """Load the settings and arrays written by `save_model`.

    Raises ``ValueError`` if the folder holds a different type of model.
    """
    contents = dict(spark.read.parquet(f"{folder}/{_PARAMETERS}").collect())
    if settings_type.__name__ not in contents:
        raise ValueError(f"{folder} holds another kind of model")
    settings = settings_type(**json.loads(contents.pop(settings_type.__name__)))
    return settings, {
        name: np.load(io.BytesIO(content)) for name, content in contents.items()
    }
