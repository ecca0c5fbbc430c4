"""Fault injection helpers for simulating a crash at a chosen point in a job."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path

import pytest


@contextmanager
def crash_at(
    owner: type,
    method: str,
    when: Callable[..., bool] = lambda *_: True,
    after: bool = False,
) -> Iterator[None]:
    """Patch a method to raise on calls matching ``when``, and assert that the block fails with that error.

    The error is raised before the original method runs, or after it returns if ``after`` is true.
    """
    original_method = getattr(owner, method)

    def inject_fault(*args):
        if not when(*args):
            return original_method(*args)
        if after:
            original_method(*args)
        raise RuntimeError("simulated crash")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="simulated crash"
    ):
        patch.setattr(owner, method, inject_fault)
        yield


def list_data_files(directory: Path) -> set[Path]:
    """List data files recursively. Spark never reuses file names, so equal sets mean nothing was rewritten."""
    return {path for path in directory.rglob("part-*") if path.is_file()}
