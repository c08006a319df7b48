"""A log of numbered commits: what a table consists of, decided by one writer at a time.

Each commit is a small JSON file, named by its number.  It is written under
another name first and then renamed, which fails where the number is taken.  So
of two writers that start from the same state one gets through, and the
other reads the new state and tries again.  Readers see whole commits only.  On an
object store, use a file system whose rename does not replace files.
"""

from __future__ import annotations

import json
import uuid
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

ATTEMPTS = 20


class CommitConflict(RuntimeError):
    """Other writers kept committing first."""


class CommitLog:
    """Commits of one table, in the folder ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._folder = self._hadoop.Path(path)
        self._files = self._folder.getFileSystem(spark._jsc.hadoopConfiguration())

    def newest(self) -> tuple[int, Any]:
        """Number and content of the last commit; 0 and None before the first."""
        if not self._files.exists(self._folder):
            return 0, None
        names = [f.getPath().getName() for f in self._files.listStatus(self._folder)]
        numbers = [int(n[:-5]) for n in names if n.endswith(".json")]
        if not numbers:
            return 0, None
        number = max(numbers)
        text = self.spark.read.text(f"{self.path}/{number:012d}.json", wholetext=True).first()[0]
        return number, json.loads(text)

    def commit(self, number: int, content: Any) -> bool:
        """Write commit ``number``; False if another writer was first."""
        draft = self._hadoop.Path(self._folder, f"_{uuid.uuid4().hex}")
        out = self._files.create(draft, False)
        out.write(bytearray(json.dumps(content).encode()))
        out.close()
        context = self._hadoop.FileContext.getFileContext(self._files.getUri(), self.spark._jsc.hadoopConfiguration())
        kind = getattr(self._hadoop, "Options$Rename")
        plain = self.spark._sc._gateway.new_array(kind, 1)
        plain[0] = kind.NONE  # never replaces a file
        try:
            context.rename(self._files.makeQualified(draft),
                           self._files.makeQualified(self._hadoop.Path(self._folder, f"{number:012d}.json")), plain)
        except Py4JJavaError as error:
            self._files.delete(draft, False)
            if "FileAlreadyExists" in error.java_exception.getClass().getName():
                return False
            raise
        return True
