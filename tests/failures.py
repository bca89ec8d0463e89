"""Fault injection that simulates a job crashing between commits."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from unittest.mock import patch

import pytest

from rollcall.sources.folder import Folder
from rollcall.sources.table import Table


@contextmanager
def dying_before_commit_to(table_name: str, after_moves: int = 0) -> Iterator[None]:
    """Inject a failure before or during a commit to the table and assert that the block raises."""
    original_move = Folder.move
    original_append = Table.append
    move_counter = count()

    def move_or_fail(folder: Folder, name: str, new_name: str) -> None:
        if folder.path.endswith(f"/{table_name}") and next(move_counter) >= after_moves:
            raise RuntimeError("the job died")
        original_move(folder, name, new_name)

    def append_or_fail(table: Table, rows, batch=None, **options) -> list[str]:
        if table.path.endswith(f"/{table_name}") and batch is None:
            raise RuntimeError("the job died")
        return original_append(table, rows, batch, **options)

    with (
        patch.object(Folder, "move", move_or_fail),
        patch.object(Table, "append", append_or_fail),
        pytest.raises(Exception, match="the job died"),
    ):
        yield
