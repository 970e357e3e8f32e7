"""Fault injection for simulating a job crash after a given write."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

import pytest

from tickertone.sources.store import Store


@contextmanager
def stopped_after_write(store_name: str, nth: int = 1) -> Iterator[None]:
    """Inject a failure after the `nth` append to the named store completes, and assert that the block raises it."""
    original_append = Store.append
    write_counter = count(1)

    def append_then_fail(store: Store, *args):
        commit = original_append(store, *args)
        if store.path.endswith(f"/{store_name}") and next(write_counter) == nth:
            raise RuntimeError("stopped by the test")
        return commit

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(Store, "append", append_then_fail)
        yield
