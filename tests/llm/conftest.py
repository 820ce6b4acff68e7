"""Serialization check applied automatically to every corpus operator test."""

import pytest
from pyspark import cloudpickle


@pytest.fixture(autouse=True)
def tasks_need_no_installed_package(monkeypatch):
    """Fail if a task closure references exosift code that is not shipped to the executors."""
    original_reducer = cloudpickle.Pickler.reducer_override

    def check_and_reduce(pickler, value):
        module = getattr(value, "__module__", None) or ""
        assert module.startswith("exosift.llm") or not module.startswith(
            "exosift"
        ), value
        return original_reducer(pickler, value)

    monkeypatch.setattr(cloudpickle.Pickler, "reducer_override", check_and_reduce)
