"""The accumulated Parquet table: create, append, rewrite, snapshot and restore.

Plain Parquet has no multi-file transaction, so a table keeps a small log beside its data::

    artists/part-*.parquet        rows of a plain Parquet table that a first load found here
    artists/_data/<id>/           the rows of one load, or the whole contents after a replace
    artists/_log/load-<id>        written when a load is complete; until then nobody reads it
    artists/_log/version-<n>      names the contents of version n and the loads these replace

* A load writes a folder of its own, so loads may run at the same time, none rewrites
  stored rows, and a failed one leaves the table as it was.
* Replacing the contents writes a new folder and then the next version's log entry.  A stop
  at any step leaves the old version or the new one, and nothing is ever moved or put back.
  ``rewrite`` keeps the loads that end while it works.  One replace may run at a time.
* A load of several parts leaves a mark until its last part is in, so a load that failed
  between parts is found and undone from the snapshot.
* A batch whose columns differ from the table's is rejected before anything is written;
  an ``int`` batch column fits a ``bigint`` column of the table.

Read such a table with ``read_table``, or hand the folders from ``current_folders`` to
another tool.  A plain read of the table's own folder misses the loads.  Folders that no
version needs any more are listed by ``replaced_folders`` and can be removed at any time,
as can the files directly in the table's folder once the table has a version entry.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMPRESSION = "snappy"
DATA, LOG = "_data", "_log"
LOAD, VERSION, LOADING = "load-", "version-", "loading-"

#: Folders this process wrote, which it may therefore remove once they are replaced.
_WRITTEN: set[str] = set()


class SchemaMismatch(ValueError):
    """A batch does not have the table's columns."""


class ConcurrentReplace(RuntimeError):
    """Another replace of the same table ended first; this one changed nothing."""


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return jpath.getFileSystem(conf), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def _names(spark: SparkSession, folder: str) -> list[str]:
    fs, jpath = _fs(spark, folder)
    return sorted(s.getPath().getName() for s in fs.listStatus(jpath)) if fs.exists(jpath) else []


@dataclass(frozen=True)
class TableState:
    """What a table consists of at one moment."""

    number: int
    folders: tuple[str, ...]
    replaced: tuple[str, ...]
    entries: tuple[str, ...]
    half_loaded: bool


def table_state(spark: SparkSession, path: str) -> TableState:
    """Read the log of the table at ``path``: two listings and one small file."""
    path = path.rstrip("/")
    log = _names(spark, f"{path}/{LOG}")
    versions = [n for n in log if n.startswith(VERSION)]
    entries = [n for n in log if n.startswith((LOAD, LOADING))]
    plain = [path] if any(not n.startswith(("_", ".")) for n in _names(spark, path)) else []
    contents, done, old = plain, set(), []
    if versions:
        fs, jpath = _fs(spark, f"{path}/{LOG}/{versions[-1]}")
        stream = fs.open(jpath)
        try:
            newest = json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()
        contents, done = [f"{path}/{DATA}/{newest['contents']}"], set(newest["replaces"])
        old = [*newest["earlier"], *(n.removeprefix(LOAD) for n in done if n.startswith(LOAD))]
    loads = [n.removeprefix(LOAD) for n in entries if n.startswith(LOAD) and n not in done]
    kept = set(_names(spark, f"{path}/{DATA}")) if old else set()
    return TableState(
        number=int(versions[-1].removeprefix(VERSION)) if versions else 0,
        folders=(*contents, *(f"{path}/{DATA}/{n}" for n in loads)),
        replaced=tuple(f"{path}/{DATA}/{n}" for n in old if n in kept),
        entries=tuple(entries),
        half_loaded=any(n.startswith(LOADING) and n not in done for n in entries),
    )


def current_folders(spark: SparkSession, path: str) -> list[str]:
    """The Parquet folders that make up the table now, for readers outside this library."""
    return list(table_state(spark, path).folders)


def replaced_folders(spark: SparkSession, path: str) -> list[str]:
    """Folders of earlier versions, which nothing but a running reader can still need."""
    return list(table_state(spark, path).replaced)


def _read(spark: SparkSession, folders: tuple[str, ...] | list[str]) -> DataFrame | None:
    if not folders:
        return None
    try:
        df = spark.read.parquet(*folders)
        df.schema
        return df
    except AnalysisException as e:
        cond = getattr(e, "getCondition", lambda: None)() or ""
        if cond in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA") or "Path does not exist" in str(e):
            return None
        raise


def read_table(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path``, or None when the path is missing or holds no data."""
    return _read(spark, table_state(spark, path).folders)


def _existing(spark: SparkSession, path: str) -> DataFrame:
    table = read_table(spark, path)
    if table is None:
        raise FileNotFoundError(f"no table at {path}")
    return table


def _check_columns(batch: DataFrame, table: DataFrame) -> DataFrame:
    """The batch with the table's columns in the table's order."""
    have = {f.name: f.dataType.simpleString() for f in table.schema.fields}
    got = {f.name: f.dataType.simpleString() for f in batch.schema.fields}
    fits = have.keys() == got.keys() and len(batch.columns) == len(got)
    if not fits or any(got[n] != t and (got[n], t) != ("int", "bigint") for n, t in have.items()):
        raise SchemaMismatch(f"batch columns {sorted(got.items())} differ from table {sorted(have.items())}")
    return batch.select(*[F.col(f"`{n}`").cast(t).alias(n) if got[n] != t else F.col(f"`{n}`") for n, t in have.items()])


def write_new(df: DataFrame, path: str) -> None:
    df.write.mode("errorifexists").parquet(path, compression=COMPRESSION)


def _write_data(df: DataFrame, path: str) -> str:
    """Write rows to a new data folder of the table; no reader sees it before its log entry."""
    name = uuid.uuid4().hex
    folder = f"{path.rstrip('/')}/{DATA}/{name}"
    try:
        write_new(df, folder)
    except Exception:
        fs, jfolder = _fs(df.sparkSession, folder)
        fs.delete(jfolder, True)
        raise
    _WRITTEN.add(folder)
    return name


def _log_entry(spark: SparkSession, path: str, name: str, text: str = "") -> None:
    """Create a log entry in one step: write it aside, then rename it."""
    fs, target = _fs(spark, f"{path.rstrip('/')}/{LOG}/{name}")
    _, aside = _fs(spark, f"{path.rstrip('/')}/{LOG}/_{uuid.uuid4().hex}")
    stream = fs.create(aside, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    if fs.exists(target) or not fs.rename(aside, target):
        fs.delete(aside, False)
        raise ConcurrentReplace(f"{name} of {path} exists already")


def append_or_create(batch: DataFrame, path: str, snapshot_path: str | None = None) -> DataFrame:
    """Add ``batch`` to the table at ``path``; create the table on the first load.

    Only a missing or empty path is a first load.  With ``snapshot_path`` the table
    as it was before this load is copied there first.  Returns the table.
    """
    spark = batch.sparkSession
    table = read_table(spark, path)
    if table is not None:
        batch = _check_columns(batch, table)
        if snapshot_path is not None:
            table_snapshot(spark, path, snapshot_path)
    _log_entry(spark, path, LOAD + _write_data(batch, path))
    return _existing(spark, path)


def table_snapshot(spark: SparkSession, path: str, snapshot_path: str) -> DataFrame:
    """Copy the table to ``snapshot_path`` (one generation, replaced each time).

    The copy is a separate set of files, so later writes to the table leave it as is.
    """
    if _same_path(spark, path, snapshot_path):
        raise ValueError("a snapshot must not be the table itself")
    return replace_contents(_existing(spark, path), snapshot_path)


def _same_path(spark: SparkSession, a: str, b: str) -> bool:
    fa, pa = _fs(spark, a)
    fb, pb = _fs(spark, b)
    return str(fa.makeQualified(pa)) == str(fb.makeQualified(pb))


def reads_from(df: DataFrame, path: str) -> bool:
    """True when ``df`` reads any file under ``path``."""
    spark = df.sparkSession
    fs, jpath = _fs(spark, path)
    root = str(fs.makeQualified(jpath)).rstrip("/") + "/"
    for f in df.inputFiles():
        ff, fp = _fs(spark, f)
        if str(ff.makeQualified(fp)).startswith(root):
            return True
    return False


def _replace(df: DataFrame, path: str, state: TableState) -> DataFrame:
    """Make ``df`` the contents in place of what ``state`` holds."""
    spark = df.sparkSession
    base = f"{path.rstrip('/')}/{DATA}/"
    contents = _write_data(df, path)
    before = [f.removeprefix(base) for f in (*state.folders, *state.replaced) if f.startswith(base)]
    entry = {"contents": contents, "replaces": list(state.entries), "earlier": before}
    _log_entry(spark, path, f"{VERSION}{state.number + 1:012d}", json.dumps(entry))
    # The version before this one stays for readers under way; older ones of this run go.
    for folder in _WRITTEN.intersection(state.replaced):
        fs, jfolder = _fs(spark, folder)
        fs.delete(jfolder, True)
        _WRITTEN.discard(folder)
    return _existing(spark, path)


def replace_contents(df: DataFrame, path: str) -> DataFrame:
    """Replace the table's contents with ``df``, never leaving it empty on failure.

    ``df`` must not read from ``path``: rows of loads that ended since it was read would be
    lost unseen.  Read from a snapshot, or use ``rewrite``.
    """
    spark = df.sparkSession
    state = table_state(spark, path)
    if state.folders and reads_from(df, path):
        raise ValueError("the result reads the table it replaces; read from a snapshot or use rewrite")
    return _replace(df, path, state)


def rewrite(spark: SparkSession, path: str, change: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Replace the table's rows with ``change(rows)``; loads that end meanwhile stay as they are."""
    state = table_state(spark, path)
    table = _read(spark, state.folders)
    if table is None:
        raise FileNotFoundError(f"no table at {path}")
    return _replace(change(table), path, state)


def parquet_overwrite(df: DataFrame, path: str) -> DataFrame:
    """Replace the table at ``path`` with ``df`` (Snappy Parquet) and read it back."""
    return replace_contents(df, path)


def restore_from_snapshot(spark: SparkSession, path: str, snapshot_path: str) -> DataFrame:
    """Rewrite the table from its snapshot (never from itself) and read it back."""
    return replace_contents(_existing(spark, snapshot_path), path)


def load_parts(parts: list[DataFrame], path: str) -> DataFrame:
    """Append several batches as one load; a failure leaves the table marked as half loaded."""
    spark = parts[0].sparkSession
    mark = LOADING + uuid.uuid4().hex
    _log_entry(spark, path, mark)
    for part in parts:
        append_or_create(part, path)
    fs, jmark = _fs(spark, f"{path.rstrip('/')}/{LOG}/{mark}")
    fs.delete(jmark, False)
    return _existing(spark, path)


def restore_if_interrupted(spark: SparkSession, path: str, snapshot_path: str) -> DataFrame:
    """The table, restored from its snapshot if a load of several parts didn't finish."""
    if table_state(spark, path).half_loaded:
        return restore_from_snapshot(spark, path, snapshot_path)
    return _existing(spark, path)


def _row_bytes(rows: DataFrame) -> int:
    """What all rows take in memory: eight bytes a column and the text of those without a fixed width."""
    wide = [f.name for f in rows.schema.fields if not isinstance(f.dataType, (T.NumericType, T.BooleanType, T.DatetimeType))]
    texts = [F.coalesce(F.octet_length(F.col(f"`{n}`").cast("string")), F.lit(0)) for n in wide]
    return rows.agg(F.sum(sum(texts, F.lit(8 * len(rows.columns)).cast("long")))).first()[0] or 0


def compact(spark: SparkSession, path: str, by: list[str], file_bytes: int = 256 << 20) -> DataFrame:
    """Rewrite the table as few files, none much over ``file_bytes``, arranged by the columns ``by``.

    One task sorts the rows of a file, so these too take about ``file_bytes`` at most in memory.
    Repetitive rows compress well and make smaller files.

    Rows are dealt to the files by ranges of ``by`` and sorted in them, so each file holds
    a narrow range and a filter on the first column skips the others by their statistics.
    Add columns after it that split its most frequent value.  No value is put into a path.
    """

    def arranged(rows: DataFrame) -> DataFrame:
        # The size of the files a plain scan reads, as Spark listed them.
        stored = int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        size = max(stored, _row_bytes(rows))
        return rows.repartitionByRange(max(1, -(-size // file_bytes)), *by).sortWithinPartitions(*by)

    return rewrite(spark, path, arranged)
