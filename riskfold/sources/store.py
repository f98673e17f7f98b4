"""Atomic table writes and restartable, fingerprinted stage outputs.

A table is written to a private staging folder and renamed into place only
after Spark's job commit has finished, so a reader sees it complete or not at
all.  ``stored_or_compute`` keys a stage's output by a fingerprint of its
input files and parameters: a complete stored result for the same key is
reused, anything else is recomputed and stored under a new key, never
over a stale one.
"""

from __future__ import annotations

import hashlib
import json
import re
import uuid
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from riskfold.session import fresh_dir, list_files, path_exists, rename_path

SUCCESS = "_SUCCESS"


def is_complete(spark: SparkSession, path: str) -> bool:
    return path_exists(spark, f"{path}/{SUCCESS}")


def write_atomic(df: DataFrame, path: str, fmt: str = "parquet", options: Mapping[str, str] | None = None,
                 partition_by: Sequence[str] = ()) -> str:
    """Write ``df`` to ``path`` so that it appears complete or not at all.

    Fails if ``path`` already holds a complete table.
    """
    spark = df.sparkSession
    if is_complete(spark, path):
        raise FileExistsError(f"a complete table already exists at {path}")
    staging = f"{path}.staging-{uuid.uuid4().hex}"
    w = df.write.mode("errorifexists").format(fmt)
    for k, v in (options or {}).items():
        w = w.option(k, v)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.save(staging)
    if not rename_path(spark, staging, path):
        raise OSError(f"could not move {staging} to {path}")
    return path


def read_stored(spark: SparkSession, path: str, fmt: str = "parquet", schema=None,
                options: Mapping[str, str] | None = None) -> DataFrame:
    if not is_complete(spark, path):
        raise FileNotFoundError(f"no complete table at {path}")
    r = spark.read.format(fmt)
    if schema is not None:
        r = r.schema(schema)
    for k, v in (options or {}).items():
        r = r.option(k, v)
    return r.load(path)


def write_version(df: DataFrame, root: str) -> str:
    """Write ``df`` as the next version of the table below ``root``; readers see the version before until it is complete."""
    before = _versions(df.sparkSession, root)
    return write_atomic(df, f"{root}/version-{(before[-1] if before else 0) + 1:09d}")


def read_latest(spark: SparkSession, root: str) -> DataFrame:
    """The newest complete version of a table written by :func:`write_version`."""
    if not (found := _versions(spark, root)):
        raise FileNotFoundError(f"no complete version below {root}")
    return read_stored(spark, f"{root}/version-{found[-1]:09d}")


def _versions(spark: SparkSession, root: str) -> list[int]:
    """Numbers of the complete versions, oldest first."""
    return sorted({int(m[1]) for path, _, _ in list_files(spark, root) if (m := re.search(rf"/version-(\d+)/{SUCCESS}$", path))})


def fixed_table(df: DataFrame) -> DataFrame:
    """``df`` written to a new folder of the shared work folder and read back.

    It is computed once however many steps read it, and a lost executor does
    not lose it.  Unlike a cached table it is never handed to a later job that
    reads the same, since changed, input files.
    """
    return read_stored(df.sparkSession, write_atomic(df, fresh_dir(df.sparkSession, "fixed")))


def input_fingerprint(spark: SparkSession, paths: Sequence[str]) -> list:
    """Names, sizes and modification times of every file of the inputs."""
    return [[p, list_files(spark, p)] for p in paths]


def fingerprint(spark: SparkSession, inputs: Sequence[str], params: Mapping) -> str:
    payload = json.dumps({"inputs": input_fingerprint(spark, inputs), "params": params},
                         sort_keys=True, default=str)
    return hashlib.sha256(payload.encode("utf-8")).hexdigest()[:32]


def stored_or_compute(spark: SparkSession, store_root: str, name: str, inputs: Sequence[str],
                      params: Mapping, compute: Callable[[], DataFrame]) -> tuple[DataFrame, bool]:
    """Reuse the stored output of stage ``name`` for these inputs and parameters, else build it.

    Returns the table (always read back from storage) and whether it was reused.
    """
    key = fingerprint(spark, inputs, params)
    path = f"{store_root.rstrip('/')}/{name}/{key}"
    if is_complete(spark, path):
        return read_stored(spark, path), True
    try:
        write_atomic(compute(), path)
    except (FileExistsError, OSError):
        if not is_complete(spark, path):
            raise
        return read_stored(spark, path), True  # another run finished the same stage first
    return read_stored(spark, path), False
