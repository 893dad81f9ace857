"""Track a job's progress in reading a stored table incrementally."""

import hashlib

from tillbook.storage.folder import Folder
from tillbook.storage.table import StoredTable


class Bookmark:
    """The last version of ``source`` loaded into ``target``, stored in the target's directory.

    The bookmark is advanced after processing, so the processing must be idempotent.
    """

    def __init__(self, source: StoredTable, target: StoredTable):
        self._source = source
        self._newest = source.version
        source_hash = hashlib.sha256(source.path.encode()).hexdigest()[:16]
        self._marks = Folder(source.spark, f"{target.path}/_bookmarks/{source_hash}")

    @property
    def version(self) -> int | None:
        """The last processed source version, or None if nothing has been processed yet."""
        marker_name = self._marks.last_name("[0-9]*")
        return marker_name and int(marker_name)

    def advance(self) -> None:
        """Mark the source as processed up to the version it had when this object was created."""
        if (marker_name := f"{self._newest:08d}") not in self._marks:
            self._marks.write_text(marker_name, self._source.path)
