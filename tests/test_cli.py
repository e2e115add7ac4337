import json
import re
from pathlib import Path

import pytest

from wardline import cli


def test_every_job_has_a_command_with_help(capsys):
    parser = cli.build_parser()
    assert {
        "raw_to_model",
        "train_from_csv",
        "stream_feature_table",
    } <= cli.find_jobs().keys()
    for name in cli.find_jobs():
        assert name in parser.format_help()
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([name, "--help"])
        assert re.search("data_dir|data_path|database", capsys.readouterr().out)


def test_options_are_passed_to_job(spark, sample_dir, output_dir, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    options = (
        "--epochs 1 --hidden-units 8 4 --fit-on-training-rows --output-dir".split()
    )
    cli.main(["fit_network_weights", sample_dir, *options, output_dir])
    assert "n_weights" in capsys.readouterr().out
    saved_settings = json.loads(Path(output_dir, "settings.json").read_text())
    assert (saved_settings["epochs"], saved_settings["hidden_units"]) == (1, [8, 4])
    assert saved_settings["fit_on_training_rows"]
