"""Rename-based commit protocol for publishing staged output."""

import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from peerlens.storage.files import SharedPath, unique_name

ALL_PATHS = (".",)


class PublishedFolder:
    """A folder that contains only the current committed output. Supports one writer at a time.

    Spark's overwrite mode deletes before it writes, so a job that fails midway loses data. Instead, output is
    staged in the hidden sibling folder ``.<name>.writes`` and renamed into place only once it is complete.
    Replaced output is archived there in a ``done-<timestamp>-<id>`` folder. Nothing is deleted.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._folder = SharedPath(spark, path)
        self._writes = self._folder.parent() / f".{self._folder.name()}.writes"
        self._pending = self._writes / "pending"

    @contextmanager
    def draft(self, replacing: Iterable[str] = ALL_PATHS) -> Iterator[str]:
        """Yield a staging path. On success, commit its contents in place of the entries named in ``replacing``."""
        self.recover()
        staging_folder = self._writes / f"draft-{uuid.uuid4().hex}"
        yield str(staging_folder / "new")
        (staging_folder / "replaces.json").write_json(
            [name for name in replacing if (self._folder / name).exists()]
        )
        staging_folder.move_to(self._pending)
        self.recover()

    def recover(self) -> None:
        """Finish the remaining renames of a pending commit. Idempotent, so it is safe to rerun after a crash."""
        if not self._pending.exists():
            return
        for name in (self._pending / "replaces.json").read_json():
            if not (archive_path := self._pending / "old" / name).exists():
                (self._folder / name).move_to(archive_path)
        if (staged_output := self._pending / "new").exists():
            _move_into(staged_output, self._folder)
        self._pending.move_to(self._writes / unique_name("done"))


def _move_into(source: SharedPath, target: SharedPath) -> None:
    """Recursively move ``source`` into ``target``, skipping files that already exist.

    Spark's data files have unique names, so only ``_SUCCESS`` markers can collide.
    """
    if not target.exists():
        source.move_to(target)
    elif not source.is_file():
        for name in source.names():
            _move_into(source / name, target / name)
