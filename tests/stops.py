"""Fault injection helpers that simulate a node failure partway through a job."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import TypeVar

import pytest

from tillbook.storage.folder import Folder

Result = TypeVar("Result")
INJECTED_FAILURE_MESSAGE = "stopped for the test"


@contextmanager
def inject_commit_failures(should_stop: Callable[[str, int], bool]) -> Iterator[None]:
    """Raise just before a commit whenever ``should_stop(table_path, version)`` returns True."""
    original_move = Folder.move

    def move_or_fail(folder: Folder, name: str, path: str) -> None:
        if name.startswith("_staging") and "/_staging" not in path:
            for version in (
                [name] if "version=" in name else folder.names(f"{name}/version=*")
            ):
                if should_stop(
                    path.partition("/version=")[0], int(version.partition("=")[2])
                ):
                    raise RuntimeError(INJECTED_FAILURE_MESSAGE)
        original_move(folder, name, path)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Folder, "move", move_or_fail)
        yield


def run_with_restarts(
    job: Callable[[], Result], versions: tuple[int, ...] = (1, 2)
) -> Result:
    """Retry the job until it succeeds, failing each table's commit of each given version once."""
    failed_commits = set()

    def should_fail(path: str, version: int) -> bool:
        is_first_attempt = version in versions and (path, version) not in failed_commits
        if is_first_attempt:
            failed_commits.add((path, version))
        return is_first_attempt

    with inject_commit_failures(should_fail):
        while True:
            try:
                result = job()
            except Exception as error:
                if INJECTED_FAILURE_MESSAGE not in str(error):
                    raise
            else:
                assert failed_commits, "the job was never stopped"
                return result
