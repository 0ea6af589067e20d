"""Helpers for running user-supplied models and decoders in Python workers."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Hashable
from typing import TypeVar

Model = TypeVar("Model")


def cache_per_worker(
    load: Callable[[], Model], identity: Hashable | None = None
) -> Callable[[], Model]:
    """Wrap a model factory so that it runs once per Python worker rather than once per task or batch.

    ``identity`` is the cache key. Factories with the same key share one model, so long sessions do not accumulate copies.
    """
    identity = identity or uuid.uuid4()

    def get_or_load_model() -> Model:
        from pyspark.ml.model_cache import ModelCache

        if ModelCache.get(identity) is None:
            ModelCache.add(identity, load())
        return ModelCache.get(identity)

    return get_or_load_model


def replace_lone_surrogates(text: str) -> str:
    """Replace lone surrogates with ``?``, since a single one would fail the entire batch."""
    return text.encode("utf-8", "replace").decode()


def format_error(error: Exception) -> str:
    """Format an exception as a non-empty string for an ``error`` column."""
    return replace_lone_surrogates(f"{type(error).__name__}: {error}")
