"""What Python workers keep between tasks."""

from __future__ import annotations

import pyarrow as pa

from donorscope.llm.tables import column_values, kept_between_tasks


def test_workers_keep_one_object_until_a_task_does_without_it():
    built = []

    @kept_between_tasks
    def model(name: str) -> list[str]:
        built.append(name)
        return [name]

    def task(name: str | None) -> None:
        for _ in column_values([pa.record_batch({"x": [1]})], "x", keep=name is not None):
            if name:
                assert model(name) == [name]

    task("a"), task("a")
    assert built == ["a"]
    task(None), task("a")
    assert built == ["a", "a"]
    task("b"), task("a")
    assert built == ["a", "a", "b", "a"]
