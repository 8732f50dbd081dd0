"""Fault injection helpers for file writes and commits."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from itertools import count
from unittest.mock import patch

import pytest

from footfall.sinks import store
from footfall.sinks.archive import INDEX_FILE
from footfall.sinks.files import Location

_WRITE_OPERATIONS = [
    (Location, "create"),
    (Location, "create_at_once"),
    (Location, "replace_at_once"),
    (store, "_save"),
]


@contextmanager
def stopped_at_commit(number: int = 1, just_after: bool = False) -> Iterator[None]:
    """Inject a failure just before (or just after) the ``number``-th commit and assert that the block raises."""

    def is_commit(target: object) -> bool:
        return isinstance(target, Location) and target.path.endswith(
            ("/_SUCCESS", f"/{INDEX_FILE}")
        )

    with failing_file_change(number, just_after, is_commit), pytest.raises(
        Exception, match="stopped by the test"
    ):
        yield


@contextmanager
def failing_file_change(
    number: int,
    just_after: bool,
    counts: Callable[[object], bool] = lambda target: True,
) -> Iterator[None]:
    """Inject a failure at the block's ``number``-th write whose target satisfies ``counts``, if there is one."""
    write_counter = count(1)

    def inject_failure(operation: Callable) -> Callable:
        def wrapper(target: object, *args: object) -> None:
            should_fail = counts(target) and next(write_counter) == number
            if just_after or not should_fail:
                operation(target, *args)
            if should_fail:
                raise OSError("stopped by the test")

        return wrapper

    with ExitStack() as patches:
        for owner, name in _WRITE_OPERATIONS:
            patches.enter_context(
                patch.object(owner, name, inject_failure(getattr(owner, name)))
            )
        yield
