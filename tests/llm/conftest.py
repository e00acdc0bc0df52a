import pytest

from linkloom.llm import tables
from tests.llm.samples import plan_uses_python


@pytest.fixture
def without_python(monkeypatch):
    """Fail the test if computing any intermediate table runs Python on the executors."""
    original_materialize = tables.materialize

    def checked_materialize(df, **metrics):
        assert not plan_uses_python(df)
        return original_materialize(df, **metrics)

    monkeypatch.setattr(tables, "materialize", checked_materialize)
