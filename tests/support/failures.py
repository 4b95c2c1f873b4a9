"""Fault injection for simulating a node failure at a chosen point in a job."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

import pytest

from holdfast.sources.files import Folder


@contextmanager
def stopped_at_publish(name: str, skip: int = 0, after: bool = False) -> Iterator[None]:
    """Inject a failure just before (or ``after``) a table version is published and expect the block to raise.

    ``name`` is the last segment of the table's path. Its first ``skip`` versions are published normally.
    """
    original_create_text = Folder.create_text
    attempts = count()

    def create_text_or_fail(folder: Folder, file_name: str, text: str) -> None:
        is_target = folder.location.endswith(f"/{name}") and file_name.startswith(
            "_version"
        )
        should_fail = is_target and next(attempts) == skip
        if after or not should_fail:
            original_create_text(folder, file_name, text)
        if should_fail:
            raise OSError("simulated stop")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="simulated stop"
    ):
        patch.setattr(Folder, "create_text", create_text_or_fail)
        yield
