"""Defaults that decide which rows are compared, and session helpers.

Every default can be overridden by passing another value to the function that uses it.
"""

from __future__ import annotations

import tempfile
import uuid
from dataclasses import dataclass, field

from pyspark.sql import SparkSession

# Book-stock sheet headers and the names they take in book_stock.
BOOK_HEADER_MAP = {"Codice articolo": "sku", "Giac.att.1": "qty", "Dep": "depot"}

# Reviewed workbook headers and the names they take in corrections.
REVIEW_HEADER_MAP = {
    "sku": "sku",
    "luogo": "location",
    "sez": "section",
    "sede": "site",
    "operatore": "counted_by",
}

# Column a reviewer sets to 1 on report lines that are resolved.
FLAG_COLUMN = "Corretto"

# Sites compared with a depot of their own; every other site is compared with DEFAULT_DEPOT.
SITE_DEPOTS = {"Rende": "00"}
DEFAULT_DEPOT = "FE"

# Landing folders and the ledger kind recorded for files loaded from each.
BOOK_FOLDER = "db_files"
REVIEW_FOLDER = "corrected_files"
BOOK_KIND = "ts_by_date"
REVIEW_KIND = "corrected"
FOLDER_KINDS = {BOOK_FOLDER: BOOK_KIND, REVIEW_FOLDER: REVIEW_KIND}

WORKBOOK_SUFFIX = ".xlsx"
LOCK_FILE_PREFIX = "~$"

# Description length shown in previews before it is cut and '...' appended.
PREVIEW_CHARS = 50


@dataclass(frozen=True)
class ReconcileRules:
    """The knobs of the reconciliation, with the defaults above."""

    site_depots: dict = field(default_factory=lambda: dict(SITE_DEPOTS))
    default_depot: str = DEFAULT_DEPOT
    book_headers: dict = field(default_factory=lambda: dict(BOOK_HEADER_MAP))
    review_headers: dict = field(default_factory=lambda: dict(REVIEW_HEADER_MAP))
    flag_column: str = FLAG_COLUMN


DEFAULT_RULES = ReconcileRules()


def scratch_root(spark: SparkSession) -> str:
    """Shared folder for written intermediate tables and stream checkpoints.

    Uses the session's ``spark.checkpoint.dir`` (on a cluster this must be a shared file
    system every executor can reach).  Only a local session without that setting gets a
    fresh temporary folder of its own.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for this job")
        root = tempfile.mkdtemp(prefix="stockrecon-")
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder under the scratch root for one run's tables."""
    return f"{scratch_root(spark)}/stockrecon/{purpose}-{uuid.uuid4().hex[:12]}"


_SHIPPED: set = set()


def ship_package(spark: SparkSession, module) -> None:
    """Make a Python package importable in executor Python workers (once per session).

    Jobs that run Python on executors (workbook decoding and writing) need the package
    there.  When it is not installed on the executors, a zip of it is built in memory,
    written through Spark's file system layer to the shared scratch folder and added with
    ``addPyFile``, which works for local, HDFS and object-store paths alike.
    """
    import importlib
    import io
    import os
    import zipfile

    sc = spark.sparkContext
    name = module.__name__.split(".")[0]
    key = (sc.applicationId, name)
    if key in _SHIPPED:
        return
    package_dir = os.path.dirname(importlib.import_module(name).__file__)
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        for folder, dirs, files in os.walk(package_dir):
            dirs[:] = [d for d in dirs if d != "__pycache__"]
            for f in files:
                if f.endswith((".py", ".sql")):
                    full = os.path.join(folder, f)
                    z.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    target = f"{new_work_dir(spark, 'pyfiles')}/{name}.zip"
    jvm = sc._jvm
    path = jvm.org.apache.hadoop.fs.Path(target)
    out = path.getFileSystem(sc._jsc.hadoopConfiguration()).create(path, False)
    try:
        out.write(bytearray(buf.getvalue()))
    finally:
        out.close()
    sc.addPyFile(target)
    _SHIPPED.add(key)
