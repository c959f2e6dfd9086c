"""Fault injection helpers that simulate a job crashing at a specific point."""

from contextlib import contextmanager

import pytest

from roamledger.sources.store import Store, Transaction

_INJECTED_FAILURE_MESSAGE = "stopped by the test"


@contextmanager
def stop_before_writing(table: str):
    """Inject a failure before ``table`` is written and assert that the job raises it. Earlier writes complete."""
    original_write = Transaction._write

    def write_or_fail(transaction, table_name, *args):
        if table_name == table:
            raise RuntimeError(_INJECTED_FAILURE_MESSAGE)
        return original_write(transaction, table_name, *args)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match=_INJECTED_FAILURE_MESSAGE
    ):
        patch.setattr(Transaction, "_write", write_or_fail)
        yield


@contextmanager
def stop_after_next_commit():
    """Inject a failure after the next commit, before a stream can checkpoint the batch, and assert it is raised."""
    original_commit = Store._commit

    def commit_and_fail(store, *args):
        original_commit(store, *args)
        raise RuntimeError(_INJECTED_FAILURE_MESSAGE)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match=_INJECTED_FAILURE_MESSAGE
    ):
        patch.setattr(Store, "_commit", commit_and_fail)
        yield
