from dataclasses import replace

import pytest

from tests.builders import trip, collect_sorted_tuples, write_tables
from tripcarbon.domain import Limits, Years
from tripcarbon.plans import stages

SETTINGS = stages.RunSettings("somewhere")


def stop(warehouse, settings):
    raise KeyboardInterrupt


@pytest.fixture
def idle_stages(monkeypatch):
    for name in stages.STAGES:
        monkeypatch.setitem(stages.STAGES, name, lambda warehouse, settings: None)


def test_run_resumes_from_interrupted_stage(warehouse, tmp_path, monkeypatch):
    trips = [trip(), trip(), trip(miles=0), trip(None), trip(miles=3)]
    settings = stages.RunSettings(
        write_tables(tmp_path / "tables", trips), years=Years(2024, 2024)
    )
    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setitem(stages.STAGES, "enrich", stop)
        stages.run_all(warehouse, settings)

    assert stages.run_all(warehouse, settings) == ["enrich", "report"]
    assert stages.run_all(warehouse, settings) == []
    assert collect_sorted_tuples(stages.reconcile(warehouse)) == [
        ("green_taxi", 0, 0, 0, 0, 0.0),
        ("yellow_taxi", 5, 3, 3, 2, 2.0),
    ]


def test_interrupted_rerun_blocks_downstream_stages(
    warehouse, idle_stages, monkeypatch
):
    stages.run_all(warehouse, SETTINGS)
    monkeypatch.setitem(stages.STAGES, "clean", stop)
    with pytest.raises(KeyboardInterrupt):
        stages.run_stage(warehouse, SETTINGS, "clean")
    assert stages.get_finished_stages(warehouse, SETTINGS) == ["load"]
    with pytest.raises(RuntimeError, match="must finish"):
        stages.run_stage(warehouse, SETTINGS, "enrich")


def test_settings_change_reruns_affected_stages(warehouse, idle_stages):
    stages.run_all(warehouse, SETTINGS)
    assert stages.run_all(
        warehouse, replace(SETTINGS, limits=Limits(max_miles=50))
    ) == ["clean", "enrich", "report"]
    assert stages.run_all(warehouse, replace(SETTINGS, source="elsewhere")) == list(
        stages.STAGES
    )
