"""Bin packing of a bounded pool of documents, given their token lengths, into context windows of several sizes."""

from bisect import bisect_left, bisect_right, insort
from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import Generic, NamedTuple, TypeVar

Item = TypeVar("Item")


class Piece(NamedTuple):
    """A span of ``length`` tokens at offset ``start`` in the document with pool index ``document``."""

    document: int
    start: int
    length: int


class _SizeIndex(Generic[Item]):
    """Items indexed by size, with logarithmic-time lookup of the nearest size above or below."""

    def __init__(self) -> None:
        self._sizes: list[int] = []
        self._items: dict[int, list[Item]] = defaultdict(list)

    def __bool__(self) -> bool:
        return bool(self._sizes)

    def largest(self) -> int:
        return self._sizes[-1] if self._sizes else 0

    def put(self, size: int, item: Item) -> None:
        if not self._items[size]:
            insort(self._sizes, size)
        self._items[size].append(item)

    def take_at_least(self, size: int) -> tuple[int, Item] | None:
        return self._take(bisect_left(self._sizes, size))

    def take_at_most(self, size: int) -> tuple[int, Item] | None:
        return self._take(bisect_right(self._sizes, size) - 1)

    def _take(self, index: int) -> tuple[int, Item] | None:
        if not 0 <= index < len(self._sizes):
            return None
        size = self._sizes[index]
        if len(self._items[size]) == 1:
            del self._sizes[index]
        return size, self._items[size].pop()


def fill_windows(
    lengths: Sequence[int], tiers: Sequence[int]
) -> Iterator[tuple[int, list[Piece]]]:
    """Yield ``(tier, pieces)`` windows that cover every token exactly once. At most one window is not full.

    Each document is split into windows of the largest tier, and the remainder is routed to the smallest tier that
    fits it. From the largest down, each tier is packed by best fit decreasing, and its gaps are filled from the
    smaller tiers: first with whole pieces that fit, then with the prefix of a split piece.
    """
    sizes = sorted(set(tiers), reverse=True)
    pending: _SizeIndex[Piece] = _SizeIndex()
    for doc_index, length in enumerate(lengths):
        for start in range(0, length, sizes[0]):
            piece = Piece(doc_index, start, min(sizes[0], length - start))
            pending.put(piece.length, piece)
    for tier, next_tier in zip(sizes, [*sizes[1:], 0]):
        while pending.largest() > next_tier:
            for window in _fill_gaps(
                _pack_best_fit(pending, tier, next_tier), pending, tier
            ):
                yield tier, window


def _pack_best_fit(
    pending: _SizeIndex[Piece], tier: int, next_tier: int
) -> _SizeIndex[list[Piece]]:
    """Pack the pending pieces that are too long for the next tier into windows, indexed by free space."""
    windows: _SizeIndex[list[Piece]] = _SizeIndex()
    while pending.largest() > next_tier:
        length, piece = pending.take_at_most(tier)
        free_space, window = windows.take_at_least(length) or (tier, [])
        window.append(piece)
        windows.put(free_space - length, window)
    return windows


def _fill_gaps(
    windows: _SizeIndex[list[Piece]], pending: _SizeIndex[Piece], tier: int
) -> Iterator[list[Piece]]:
    """Fill the windows, fullest first. If no pieces are pending, redistribute those of the emptiest window."""
    while windows:
        free_space, window = windows.take_at_least(0)
        while free_space and (pending or windows):
            if not pending:
                for piece in windows.take_at_most(tier)[1]:
                    pending.put(piece.length, piece)
            length, piece = pending.take_at_most(free_space) or pending.take_at_least(
                free_space
            )
            if length > free_space:
                pending.put(
                    length - free_space,
                    Piece(
                        piece.document, piece.start + free_space, length - free_space
                    ),
                )
                piece = piece._replace(length=free_space)
            window.append(piece)
            free_space -= piece.length
        yield window
