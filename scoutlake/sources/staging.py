"""Staged directory replacement: write new data once, swap it in when complete, and archive the previous version."""

from __future__ import annotations

import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from scoutlake.sources import files

_FOLDER_MANIFEST = "_folders"
_commit_lock = threading.Lock()


@contextmanager
def staged(spark: SparkSession, root: str) -> Iterator[tuple[str, list[str]]]:
    """Yield a hidden staging directory for ``root`` and a list to fill with the relative folder paths to replace.

    If the block raises, the staging directory is deleted and nothing else changes. On success, a single rename
    commits it, and its folders are then moved into place.
    """
    commit_id = f"{datetime.now(UTC):%Y%m%d_%H%M%S_%f}_{uuid.uuid4().hex[:8]}"
    folders = []
    with files.working_folder(spark, f"{root}/staging") as staging_dir:
        yield staging_dir, folders
        files.write_text(spark, f"{staging_dir}/{_FOLDER_MANIFEST}", "\n".join(folders))
        files.move(spark, staging_dir, f"{root}/staging/{commit_id}")
    finish_pending_commits(spark, root)


def finish_pending_commits(spark: SparkSession, root: str) -> None:
    """Apply all pending commits, including any left partially applied by a failed job.

    The previous version of each folder is archived in ``<root>/replaced/<time>`` so that it can be restored.
    """
    with _commit_lock:
        for commit_id in files.list_names(spark, f"{root}/staging"):
            staging_dir = f"{root}/staging/{commit_id}"
            for folder in files.read_text(
                spark, f"{staging_dir}/{_FOLDER_MANIFEST}"
            ).splitlines():
                if files.exists(spark, f"{staging_dir}/{folder}"):
                    if files.exists(spark, f"{root}/{folder}"):
                        files.move(
                            spark,
                            f"{root}/{folder}",
                            f"{staging_dir}/{folder.replace('/', '.')}",
                        )
                    files.move(spark, f"{staging_dir}/{folder}", f"{root}/{folder}")
            files.move(spark, staging_dir, f"{root}/replaced/{commit_id}")
