"""Caching of constant column expressions, since building each expression node requires a JVM call."""

from collections.abc import Callable, Hashable
from functools import lru_cache, wraps
from typing import TypeVar

from pyspark import SparkContext

Built = TypeVar("Built")


def built_once(build: Callable[..., Built]) -> Callable[..., Built]:
    """Memoize ``build`` per SparkContext, because its results must not be reused across contexts."""

    @lru_cache
    def cached_build(context: SparkContext, *args: Hashable) -> Built:
        return build(*args)

    @wraps(build)
    def wrapper(*args: Hashable) -> Built:
        return cached_build(SparkContext.getOrCreate(), *args)

    return wrapper
