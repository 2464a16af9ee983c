"""Published versions of a stored table: data first, then a small manifest that names it.

Writers put their rows into a new folder.  What readers see changes only when the next manifest
appears, which happens at once.  So a run that stops half-way leaves the table as it was.
Folders that no manifest names any more stay until they are cleaned up from outside.
"""

from __future__ import annotations

import json

from pyspark.sql import SparkSession

from starloom.sources.fs import names_in, publish_text, read_text


def newest(spark: SparkSession, path: str) -> tuple[int, dict]:
    """The number of the newest manifest (0: none) and its content."""
    last = max((int(n.removesuffix(".json")) for n in names_in(spark, f"{path}/manifests")
                if n.endswith(".json")), default=0)
    return last, json.loads(read_text(spark, f"{path}/manifests/{last}.json")) if last else {}


def publish(spark: SparkSession, path: str, number: int, content: dict) -> None:
    """Publishes a manifest; fails if another writer has published one of this number."""
    publish_text(spark, f"{path}/manifests/{number}.json", json.dumps(content))
