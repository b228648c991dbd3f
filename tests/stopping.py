"""Inject a job failure after a table's files are written but before they are committed."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from changewarden.storage.folders import Location

_STOP_MESSAGE = "stopped by the test"
_original_create = Location.create
_commits_left: dict[str, int] = {}


def create_or_stop(location: Location, text: str = "") -> None:
    """Wrap ``Location.create`` with fault injection. Patched in for the whole test suite."""
    table_path = location.path.partition("/_commits/")[0]
    if table_path in _commits_left:
        if not _commits_left[table_path]:
            raise RuntimeError(_STOP_MESSAGE)
        _commits_left[table_path] -= 1
    _original_create(location, text)


@contextmanager
def stopped_while_writing(
    output: str, table: str, after_commits: int = 0
) -> Iterator[None]:
    """Allow ``after_commits`` commits to ``table``, fail the next, and assert the job raises."""
    _commits_left[f"{output}/{table}"] = after_commits
    try:
        with pytest.raises(Exception, match=_STOP_MESSAGE):
            yield
    finally:
        del _commits_left[f"{output}/{table}"]
