"""Atomic publishing of multi-table output through versioned directories (generations)."""

from collections.abc import Iterator
from contextlib import contextmanager

from skyledger.sources.folders import Folder, unique_name

_COMPLETE_MARKER = "_COMPLETE"


@contextmanager
def new_generation(folder: Folder) -> Iterator[Folder]:
    """Yield a new output directory and commit it as the current generation only if the block succeeds."""
    generation = folder / unique_name()
    yield generation
    generation.mark(_COMPLETE_MARKER)


def current_generation(folder: Folder) -> Folder:
    """Return the latest committed generation."""
    for name in reversed(folder.names()):
        if (folder / name).has(_COMPLETE_MARKER):
            return folder / name
    raise LookupError(f"nothing has been published in {folder} yet")
