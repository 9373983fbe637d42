"""Tests for the CLI and its settings, from landing files to data marts."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from tests.rows import at
from tidelake.cli import main
from tidelake.settings import Settings, SettingsError
from tidelake.sources.schemas import USERS
from tidelake.warehouse import tables

EXAMPLE_SETTINGS = Path(__file__).parents[1] / "tidelake.example.toml"
LOCATIONS = 'warehouse = "w"\nlanding = "l"\n'


@pytest.fixture
def tidelake(spark, tmp_path, capsys):
    """Run a command with the example settings, check its exit status, and return its output."""
    example_toml = EXAMPLE_SETTINGS.read_text().partition(
        "# Passed to the Spark session"
    )[0]
    settings_path = tmp_path / "tidelake.toml"
    settings_path.write_text(
        example_toml.replace("${DATA_ROOT}", str(tmp_path)).replace(
            "retries = 2", "retries = 0"
        )
    )

    def run(*args, status=0):
        assert main(["--config", str(settings_path), *args]) == status
        return capsys.readouterr().out

    return run


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        (["ingest", "PIPE"], "there is no pipe PIPE"),
        (["status"], "setup makes the raw tables"),
    ],
)
def test_usage_errors_exit_with_message(tidelake, capsys, arguments, complaint):
    with pytest.raises(SystemExit, match="2"):
        tidelake(*arguments)
    assert complaint in capsys.readouterr().err


def test_settings_expand_environment_variables(monkeypatch):
    monkeypatch.setenv("DATA_ROOT", "hdfs://lake")
    settings = Settings.read(EXAMPLE_SETTINGS)
    assert settings.warehouse == "hdfs://lake/warehouse"
    assert settings.spark == {"spark.checkpoint.dir": "hdfs://lake/checkpoints"}
    assert settings.pipe("USERS_PIPE").source is USERS


@pytest.mark.parametrize(
    ("text", "complaint"),
    [
        ('warehouse = "w"', "landing"),
        ('warehouse = "${NO_SUCH_VARIABLE}"', "NO_SUCH_VARIABLE"),
        (LOCATIONS + "retry = 1", "retry"),
        (
            LOCATIONS + 'pipes = [{name = "P", prefix = "p", source = "x"}]',
            "cannot load x",
        ),
    ],
)
def test_invalid_settings_raise_descriptive_error(tmp_path, text, complaint):
    (tmp_path / "settings.toml").write_text(text)
    with pytest.raises(SettingsError, match=complaint):
        Settings.read(tmp_path / "settings.toml")
