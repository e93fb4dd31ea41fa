"""Stage outputs that are committed once and reused.

A stage writes into a fresh attempt folder under its stage folder and, only
after every file is written, commits by writing a small marker table that
names the attempt and the attempts of the stages it was built from:

    <root>/<stage>/attempt-<id>/...          data of one attempt
    <root>/<stage>/commit-<time>-<id>/       marker: attempt id + inputs

A stage is finished when a marker exists whose recorded inputs equal the
current inputs. A stopped run leaves an attempt without a marker, which is
ignored and rebuilt; when an upstream stage is rebuilt, every stage built
from it sees different inputs and is rebuilt too. Nothing is deleted or
overwritten, so a committed result never changes under a reader, (only
``empty_own`` clears a replaced table of the same run, on request), and all
paths work on any Hadoop-compatible file system.
"""

from __future__ import annotations

import json
import os
import time
import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MARKER_PREFIX = "commit-"
ATTEMPT_PREFIX = "attempt-"

# Attempt folders that this process made, the only ones it may empty.
_made: set[str] = set()


@dataclass(frozen=True)
class Commit:
    """A finished stage: where its data is and what it was built from."""

    stage_dir: str
    attempt: str
    inputs: Mapping[str, str]

    @property
    def path(self) -> str:
        return os.path.join(self.stage_dir, self.attempt)

    @property
    def token(self) -> str:
        """Identifies this exact result, for the stages that read it."""
        return self.attempt


def _read_markers(spark: SparkSession, stage_dir: str) -> list[dict]:
    try:
        rows = spark.read.text(os.path.join(stage_dir, MARKER_PREFIX + "*")).collect()
    except AnalysisException:
        return []
    markers = []
    for r in rows:
        try:
            markers.append(json.loads(r.value))
        except ValueError:
            continue
    return markers


def latest_commit(
    spark: SparkSession, stage_dir: str, inputs: Mapping[str, str] | None = None
) -> Commit | None:
    """The newest commit of a stage, optionally only one built from ``inputs``."""
    markers = _read_markers(spark, stage_dir)
    if inputs is not None:
        want = dict(inputs)
        markers = [m for m in markers if m.get("inputs") == want]
    if not markers:
        return None
    best = max(markers, key=lambda m: (m["committed_at"], m["attempt"]))
    return Commit(stage_dir, best["attempt"], best.get("inputs", {}))


def commit(
    spark: SparkSession, stage_dir: str, attempt: str, inputs: Mapping[str, str]
) -> Commit:
    """Write the marker of a finished attempt. The marker is one small text
    table; Spark's commit protocol makes it appear whole or not at all."""
    now = int(time.time() * 1000)
    body = json.dumps({"attempt": attempt, "inputs": dict(inputs), "committed_at": now,
                       "stage_dir": stage_dir})
    marker = os.path.join(stage_dir, f"{MARKER_PREFIX}{now:015d}-{uuid.uuid4().hex[:8]}")
    spark.createDataFrame([(body,)], "value string").coalesce(1).write.mode(
        "errorifexists"
    ).text(marker)
    return Commit(stage_dir, attempt, dict(inputs))


def committed_paths(spark: SparkSession, stage_glob: str) -> list[str]:
    """Data folders of the newest commit of every stage matching a glob,
    e.g. one stage per stream batch."""
    markers = _read_markers(spark, stage_glob)
    newest: dict[str, dict] = {}
    for m in markers:
        d = m.get("stage_dir")
        if d is None:
            continue
        if d not in newest or (m["committed_at"], m["attempt"]) > (
            newest[d]["committed_at"], newest[d]["attempt"]
        ):
            newest[d] = m
    return sorted(os.path.join(d, m["attempt"]) for d, m in newest.items())


def new_attempt() -> str:
    return f"{ATTEMPT_PREFIX}{uuid.uuid4().hex}"


def materialize_once(
    spark: SparkSession,
    stage_dir: str,
    build: Callable[[str], None],
    inputs: Mapping[str, str] | None = None,
    on_built: Callable[[Commit], None] | None = None,
) -> tuple[Commit, bool]:
    """Run ``build(path)`` only when no finished output built from the same
    ``inputs`` exists; returns the commit to read and whether it was built.

    ``build`` must write everything under the folder it is given.
    """
    inputs = dict(inputs or {})
    found = latest_commit(spark, stage_dir, inputs)
    if found is not None:
        return found, False
    attempt = new_attempt()
    _made.add(os.path.join(stage_dir, attempt))
    build(os.path.join(stage_dir, attempt))
    done = commit(spark, stage_dir, attempt, inputs)
    if on_built is not None:
        on_built(done)
    return done, True


def superseded(spark: SparkSession, stage_dir: str) -> list[str]:
    """Folders of a stage's finished attempts that a newer one has replaced. They
    stay readable until their owner removes them."""
    newest = latest_commit(spark, stage_dir)
    found = {m["attempt"] for m in _read_markers(spark, stage_dir)} - {newest and newest.attempt}
    return sorted(os.path.join(stage_dir, attempt) for attempt in found)


def empty_own(spark: SparkSession, table: Commit) -> bool:
    """Replaces a table that this run wrote by one without rows, so that its old
    content can't be found any more. Tables of other runs are left as they are."""
    own = any(table.path == made or table.path.startswith(made + os.sep) for made in _made)
    if own:
        schema = spark.read.parquet(table.path).schema
        spark.createDataFrame([], schema).write.mode("overwrite").parquet(table.path)
    return own


def work_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and job outputs.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint
    folder); the library never invents a machine-local folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError(
            "no shared folder: set spark.checkpoint.dir or SparkContext.setCheckpointDir"
        )
    return root


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder for one run below the shared work root."""
    return os.path.join(work_root(spark), "forumtone-runs", f"{name}-{uuid.uuid4().hex}")



def job_dir(spark: SparkSession, name: str, out_dir: str | None = None) -> str:
    """The folder of a job's stages: ``out_dir``, where a rerun finds what an
    earlier run finished, or a new one."""
    return out_dir or fresh_dir(spark, name)


def stage(df: DataFrame, name: str, *parts: str) -> DataFrame:
    """Writes an intermediate table to a new folder under the shared work root
    and reads it back, which cuts its lineage: a lost executor costs no rebuild
    of what came before. Rows that differ in the columns ``parts`` lie apart, so
    that a part can be read without the others."""
    path = fresh_dir(df.sparkSession, name)
    df.write.mode("errorifexists").partitionBy(*parts).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fingerprint(spark: SparkSession, path: str) -> str:
    """Identifies the content of a file or folder by the names, sizes and times
    of its files, without reading them."""
    listed = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    each = F.xxhash64("path", "length", "modificationTime")
    found = listed.agg(F.count(F.lit(1)), F.bit_xor(each), F.sum(F.col("length"))).first()
    return "-".join(str(value) for value in found)
