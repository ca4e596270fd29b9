"""Tests that a worker caches a model only while its tasks keep using it."""

from payscope.llm.worker_memory import kept_while_used, with_memory_release


def test_model_is_evicted_only_after_non_empty_task_that_does_not_use_it():
    load_model = kept_while_used(lambda name: object())

    def run_task(*model_names: str) -> list:
        return list(with_memory_release(map(load_model, model_names)))

    first_result = run_task("model")
    assert (
        run_task("model") == first_result
        and run_task() == []
        and run_task("model") == first_result
    )
    assert list(with_memory_release(["other work"])) == ["other work"]
    assert run_task("model") != first_result
