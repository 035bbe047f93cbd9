"""Fault injection helpers that simulate a job being killed at a chosen step."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

import pytest

from doorstep.runtime import files


class SimulatedCrash(BaseException):
    """Injected failure that extends ``BaseException`` to bypass the library's exception handlers."""


@contextmanager
def killed_before(owner: object, method: str, call: int = 1) -> Iterator[None]:
    """Patch a method to crash instead of running from the given call (1-based) onward, and assert the block crashes."""
    original = getattr(owner, method)
    call_counter = count(1)

    def call_or_crash(*args, **kwargs):
        if next(call_counter) >= call:
            raise SimulatedCrash
        return original(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(owner, method, call_or_crash)
        yield


def simulate_restart() -> None:
    """Clear the record of folders created by this process, as a restart would."""
    files._created_folders.clear()
