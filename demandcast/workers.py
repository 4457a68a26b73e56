"""Make the package importable on Python workers.

Operators that run Python on executors (grouped maps, pandas UDFs) pickle
functions by reference to this package. When the package is not installed on
the executors, it is zipped once per SparkContext and registered with
``addPyFile``, Spark's own way of shipping Python code to workers.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import zipfile

from pyspark.sql import SparkSession

_PACKAGE_DIR = os.path.dirname(os.path.abspath(__file__))


def _package_files():
    for folder, _, files in os.walk(_PACKAGE_DIR):
        for name in sorted(files):
            if name.endswith((".py", ".sql")):
                yield os.path.join(folder, name)


MODEL_CODE = ("functions", "operators", "plans", "sources")


def package_digest() -> str:
    """Hash of the source files behind panels and models, so stored results follow changes of their code."""
    digest = hashlib.sha1()
    for path in sorted(_package_files()):
        name = os.path.relpath(path, _PACKAGE_DIR)
        if name.split(os.sep)[0] not in MODEL_CODE:
            continue
        with open(path, "rb") as fh:
            digest.update(name.encode())
            digest.update(fh.read())
    return digest.hexdigest()[:12]


def ship_package(spark: SparkSession) -> None:
    """Register a zip of this package with the session's SparkContext, once."""
    sc = spark.sparkContext
    if getattr(sc, "_demandcast_shipped", False):
        return
    files = sorted(_package_files())
    digest = hashlib.sha1()
    for path in files:
        with open(path, "rb") as fh:
            digest.update(path.encode())
            digest.update(fh.read())
    parent = os.path.dirname(_PACKAGE_DIR)
    target = os.path.join(tempfile.mkdtemp(prefix="demandcast-code-"), f"demandcast-{digest.hexdigest()[:12]}.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
        for path in files:
            zf.write(path, os.path.relpath(path, parent))
    sc.addPyFile(target)
    sc._demandcast_shipped = True
