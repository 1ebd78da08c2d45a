"""Where the nightly jobs keep their outputs, and how a run is marked complete.

Layout under ``root`` (a folder on the cluster's shared file system)::

    <stage>/run_date=<d>/_attempts/<attempt>/env=<e>/window_days=<w>/part-...
    <stage>/run_date=<d>/_done/env=<e>/window_days=<w>      (marker: attempt id)

A stage writes all the runs it computes into one new attempt folder with a
single Spark write, then writes one small marker per run naming that attempt.
Stages whose output depends on parameters have a folder for each choice of them
(``<stage>/<parameters>/run_date=...``), so a run never takes what was made with others.
A run is complete exactly when its marker exists, so a job that stops half
way leaves an attempt nobody reads, and its rerun writes a fresh attempt and
then points the marker at it; data files are never overwritten or deleted.  Markers are written through the Hadoop
file system API, so the same code works on HDFS, object stores or a local
folder.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Keys = tuple[tuple[str, object], ...]


def _keys_path(keys: Keys) -> str:
    return "/".join(f"{k}={quote(str(v), safe='')}" for k, v in keys)


class RunStore:
    """Stage outputs with per-run completion markers."""

    def __init__(self, spark: SparkSession, root: str, parameters: dict[str, str] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.parameters = parameters or {}  # of each stage that has any, as text
        self._jvm = spark._jvm
        self._conf = spark._jsc.hadoopConfiguration()

    # ------------------------------------------------------------ file system
    def _path(self, path: str):
        return self._jvm.org.apache.hadoop.fs.Path(path)

    def _fs(self, path: str):
        return self._path(path).getFileSystem(self._conf)

    def exists(self, path: str) -> bool:
        """Whether a file or folder exists."""
        return bool(self._fs(path).exists(self._path(path)))

    def write_text(self, path: str, text: str, replace: bool = True) -> None:
        """Write a small text file (a marker), replacing any earlier one or failing if there is one."""
        out = self._fs(path).create(self._path(path), replace)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()

    def read_text(self, path: str) -> str | None:
        """Content of a small text file, or None when it does not exist."""
        if not self.exists(path):
            return None
        stream = self._fs(path).open(self._path(path))
        try:
            return str(self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def glob(self, pattern: str) -> list[str]:
        """Paths matching a glob pattern."""
        statuses = self._fs(pattern).globStatus(self._path(pattern))
        return [] if statuses is None else [str(s.getPath().toString()) for s in statuses]

    def changed(self, pattern: str) -> list[tuple[str, float]]:
        """Paths matching a glob pattern, each with the time of its last change in seconds."""
        statuses = self._fs(pattern).globStatus(self._path(pattern))
        return [] if statuses is None else [(str(s.getPath().toString()), s.getModificationTime() / 1000) for s in statuses]

    def remove_own(self, folder: str) -> None:
        """Remove a folder that the calling run has just made under a new name of its own."""
        self._fs(folder).delete(self._path(folder), True)

    # ------------------------------------------------------------ runs
    def stage_dir(self, stage: str, run_date=None) -> str:
        """Folder of one stage and run date (``None``: a stage kept across dates)."""
        base = "/".join(filter(None, [self.root, stage, self.parameters.get(stage)]))
        return base if run_date is None else f"{base}/run_date={run_date}"

    def committed_runs(self, stage: str, run_date, key_names: list[str]) -> list[dict[str, str]]:
        """Keys of every run of a stage that has a completion marker."""
        base = f"{self.stage_dir(stage, run_date)}/_done/"
        pattern = base + "/".join(f"{k}=*" for k in key_names)
        out = []
        for path in self.glob(pattern):
            rel = path.split("/_done/", 1)[1]
            out.append({k: unquote(v) for k, v in (part.split("=", 1) for part in rel.split("/"))})
        return out

    def marker(self, stage: str, run_date, keys: Keys) -> str:
        """Path of the completion marker of one run."""
        return f"{self.stage_dir(stage, run_date)}/_done/{_keys_path(keys)}"

    def attempt_of(self, stage: str, run_date, keys: Keys) -> str | None:
        """Committed attempt folder of one run, or None when incomplete."""
        attempt = self.read_text(self.marker(stage, run_date, keys))
        return None if attempt is None else f"{self.stage_dir(stage, run_date)}/_attempts/{attempt.strip()}"

    def is_complete(self, stage: str, run_date, keys: Keys) -> bool:
        """Whether the run has a completion marker."""
        return self.exists(self.marker(stage, run_date, keys))

    def commit(self, stage: str, run_date, runs: Iterable[Keys],
               write: Callable[[str], None]) -> str:
        """Write one attempt with ``write(folder)``, then mark each run complete."""
        attempt = uuid.uuid4().hex
        folder = f"{self.stage_dir(stage, run_date)}/_attempts/{attempt}"
        write(folder)
        for keys in runs:
            self.write_text(self.marker(stage, run_date, keys), attempt)
        return folder

    def read(self, stage: str, run_date, runs: Iterable[Keys],
             reader: Callable[[str], DataFrame], empty: Callable[[], DataFrame]) -> DataFrame:
        """Union of the committed output of ``runs``; incomplete runs give nothing.

        Runs sharing an attempt are read with one scan, filtered (and pruned)
        on their partition keys.
        """
        by_attempt: dict[str, list[Keys]] = {}
        for keys in runs:
            folder = self.attempt_of(stage, run_date, keys)
            if folder is not None:
                by_attempt.setdefault(folder, []).append(keys)
        frames = []
        for folder, keys_list in by_attempt.items():
            if not self.glob(f"{folder}/*"):
                continue
            cond = None
            for keys in keys_list:
                one = None
                for k, v in keys:
                    c = F.col(k) == F.lit(v)
                    one = c if one is None else one & c
                cond = one if cond is None else cond | one
            df = reader(folder)
            frames.append(df.where(cond) if cond is not None else df)
        if not frames:
            return empty()
        out = frames[0]
        for f in frames[1:]:
            out = out.unionByName(f)
        return out
