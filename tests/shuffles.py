"""Helpers for inspecting which columns a job shuffles."""

import io
import re
import threading
from collections.abc import Iterator
from contextlib import contextmanager, redirect_stdout

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

_EXPLAIN_LOCK = threading.Lock()


def get_shuffle_columns(df: DataFrame) -> list[set[str]]:
    """Return the input column names of each shuffle in the DataFrame's physical plan."""
    with _EXPLAIN_LOCK, redirect_stdout(io.StringIO()) as plan:
        df.explain("formatted")
    exchange_inputs = re.findall(
        r"^\(\d+\) Exchange\nInput (.*)", plan.getvalue(), re.MULTILINE
    )
    return [set(re.findall(r"(\w+)#", columns)) for columns in exchange_inputs]


@contextmanager
def watch_shuffles() -> Iterator[list[set[str]]]:
    """Collect ``get_shuffle_columns`` results for every DataFrame saved inside the ``with`` block."""
    shuffle_columns = []
    original_save = DataFrameWriter.save

    def record_and_save(writer: DataFrameWriter, path: str) -> None:
        shuffle_columns.extend(get_shuffle_columns(writer._df))
        original_save(writer, path)

    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setattr(DataFrameWriter, "save", record_and_save)
        yield shuffle_columns
