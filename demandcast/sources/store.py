"""Where jobs keep the tables they write.

Jobs write to the folder named by the session setting ``demandcast.store.dir``
or, when that is unset, to ``<spark.checkpoint.dir>/demandcast``. Both must
name a folder every executor can reach. Only a local-mode session with
neither setting gets a fresh temporary folder, which is then recorded in the
session so every later job of the session uses the same one.
"""

from __future__ import annotations

import hashlib
import tempfile
import time
import uuid

from pyspark.sql import SparkSession

STORE_SETTING = "demandcast.store.dir"


def _conf(spark: SparkSession, key: str) -> str | None:
    try:
        value = spark.conf.get(key, None)
    except Exception:
        value = None
    return value or None


def store_root(spark: SparkSession) -> str:
    """Root folder for written tables."""
    root = _conf(spark, STORE_SETTING)
    if root:
        return root.rstrip("/")
    ckpt = _conf(spark, "spark.checkpoint.dir") or spark.sparkContext.getCheckpointDir()
    if ckpt:
        root = ckpt.rstrip("/") + "/demandcast"
    elif spark.sparkContext.master.startswith("local"):
        root = tempfile.mkdtemp(prefix="demandcast-")
    else:
        raise RuntimeError(
            "Set spark.checkpoint.dir (or demandcast.store.dir) to a folder shared by the cluster"
        )
    spark.conf.set(STORE_SETTING, root)
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Checkpoint folder of the session, set under the store only when unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    path = store_root(spark) + "/_checkpoints"
    sc.setCheckpointDir(path)
    return path


def scope_of(data_dir: str) -> str:
    """Short stable name for an input folder, so outputs of different inputs stay apart."""
    return hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]


def table_path(spark: SparkSession, name: str, data_dir: str | None = None) -> str:
    """Folder of a written table, per input folder when one is given."""
    root = store_root(spark)
    if data_dir is None:
        return f"{root}/{name}"
    return f"{root}/{scope_of(data_dir)}/{name}"


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def committed(spark: SparkSession, path: str) -> bool:
    """True when a table write to ``path`` finished (its ``_SUCCESS`` marker exists)."""
    return path_exists(spark, path.rstrip("/") + "/_SUCCESS")


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of a folder; empty when it does not exist."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(str(st.getPath().getName()) for st in fs.listStatus(hpath))


def input_fingerprint(spark: SparkSession, data_dir: str, tables, extra: str = "") -> str:
    """Hash of the input files' names, sizes and modification times, plus ``extra``.

    Used to reuse a fitted model only while its inputs are unchanged.
    """
    digest = hashlib.sha1(extra.encode())
    for name in sorted(tables):
        fs, hpath = _fs_and_path(spark, f"{data_dir.rstrip('/')}/{name}.parquet")
        if not fs.exists(hpath):
            digest.update(f"{name}:missing".encode())
            continue
        files = fs.listFiles(hpath, True)
        entries = []
        while files.hasNext():
            st = files.next()
            entries.append(f"{st.getPath().getName()}:{st.getLen()}:{st.getModificationTime()}")
        digest.update(f"{name}|{'|'.join(sorted(entries))}".encode())
    return digest.hexdigest()[:16]


def reuse_or_build(spark: SparkSession, name: str, data_dir: str, fingerprint: str, build):
    """Read ``name`` stored under this fingerprint, or build, write and read it back.

    ``build()`` returns a DataFrame. The write is Spark's committed Parquet
    write, so a stopped job leaves no table that looks finished.
    """
    path = table_path(spark, f"{name}/fp={fingerprint}", data_dir)
    if not committed(spark, path):
        df = build()
        df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def newest_version(spark: SparkSession, name: str, data_dir: str) -> str | None:
    """Folder of the last completely written version of a stored table, None before the first."""
    root = table_path(spark, name, data_dir)
    done = (f"{root}/{run}" for run in reversed(list_children(spark, root)) if run.startswith("run="))
    return next((path for path in done if committed(spark, path)), None)


def new_version(spark: SparkSession, name: str, data_dir: str) -> str:
    """A folder for one more version of a stored table; names sort by time.

    Earlier versions stay, so a DataFrame that reads one keeps working.
    """
    return f"{table_path(spark, name, data_dir)}/run={int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"
