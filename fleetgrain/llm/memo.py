"""Memory-bounded memoization for long-lived workers."""

from collections.abc import Callable
from functools import lru_cache, wraps

_MAX_CACHE_ENTRIES = 2**11
_MAX_KEY_LENGTH = 256


def remembered_if_short(func: Callable) -> Callable:
    """Memoize a function of strings or tuples, bypassing the cache for long arguments to keep entries small."""
    cached_func = lru_cache(_MAX_CACHE_ENTRIES)(func)

    @wraps(func)
    def wrapper(*args):
        return (cached_func if sum(map(len, args)) <= _MAX_KEY_LENGTH else func)(*args)

    return wrapper
