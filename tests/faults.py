"""Fault injection: fail a job between writing and committing its tables, or corrupt files."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path
from urllib.parse import urlparse

import pytest

from ledgerwatch.sources.files import Location


@contextmanager
def stopped_before_commit(number: int) -> Iterator[None]:
    """Inject a failure just before output commit `number`, and assert that the block raises it."""
    original_create = Location.create

    def create_or_fail(location: Location, text: str) -> None:
        if str(location).endswith(f"_commits/{number:08d}.json"):
            raise OSError("stopped for the test")
        original_create(location, text)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Location, "create", create_or_fail)
        with pytest.raises(Exception, match="stopped for the test"):
            yield


@contextmanager
def unreadable(files: Iterable[str]) -> Iterator[None]:
    """Temporarily overwrite files with zeros, so that any job reading them fails."""
    original_contents = {
        path: path.read_bytes() for path in (Path(urlparse(uri).path) for uri in files)
    }
    try:
        for path, content in original_contents.items():
            path.write_bytes(bytes(len(content)))
        yield
    finally:
        for path, content in original_contents.items():
            path.write_bytes(content)
