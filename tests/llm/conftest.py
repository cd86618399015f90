import re

import pytest
from pyspark.cloudpickle import Pickler


@pytest.fixture(scope="session")
def corpus(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(autouse=True)
def tasks_are_self_contained(monkeypatch) -> None:
    """Fail if pickled task code references a library module that executors would have to import."""
    original_reducer = Pickler.reducer_override

    def checked_reducer(pickler, value):
        module = str(getattr(value, "__module__", ""))
        assert not re.match(r"perilbook\.(?!llm\b)", module), f"a task needs {value!r}"
        return original_reducer(pickler, value)

    monkeypatch.setattr(Pickler, "reducer_override", checked_reducer)
