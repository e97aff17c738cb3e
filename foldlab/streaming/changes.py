"""Stream results kept as appended changes.

Each micro-batch adds a folder ``batch=<id>`` with the rows that it changed, and nothing
else is rewritten. The newest row of a key is its current state. A micro-batch that is
repeated after a stop writes its own folder again, so nothing counts twice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def appended(stream: DataFrame, workdir: str, name: str, mode: str = "append") -> DataFrame:
    """Run ``stream`` over all input that has arrived, and return its rows of all runs so far.

    A rerun with the same ``workdir`` reads only new input. ``batch`` tells the micro-batch
    of a row; with ``mode`` "update", a key has one row for each micro-batch that changed it.
    """
    spark, root = stream.sparkSession, f"{workdir}/{name}"
    spark.createDataFrame([], stream.schema).write.mode("overwrite").parquet(f"{root}/batch=-1")
    query = (
        stream.writeStream.outputMode(mode)
        .option("checkpointLocation", f"{workdir}/checkpoints/{name}")
        .foreachBatch(lambda rows, batch: rows.write.mode("overwrite").parquet(f"{root}/batch={batch}"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.schema(stream.schema.add("batch", "long")).parquet(root)


def newest(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The current row of each key among the changes returned by :func:`appended`."""
    others = [c for c in rows.columns if c not in (*keys, "batch")]
    return rows.groupBy(*keys).agg(F.max_by(F.struct(*others), "batch").alias("_newest")).select(*keys, "_newest.*")
