import pytest
from pyspark.errors import AnalysisException

from tests.llm.corpus import stored
from wardline.llm import cli


def test_help_lists_all_report_commands(capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main(["--help"])
    assert capsys.readouterr().out.count("_report") == 10


def test_writes_output_and_fails_if_path_exists(
    spark, sample_dir, output_dir, monkeypatch
):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    argv = ["fingerprint_report", sample_dir, output_dir]
    cli.main(argv)
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        cli.main(argv)

    digests = dict(spark.read.parquet(output_dir).collect())
    texts = dict(stored(sample_dir, "documents", "doc_id", "text"))
    assert digests.keys() == texts.keys()
    assert len({(texts[doc_id], digests[doc_id]) for doc_id in texts}) == len(
        set(texts.values())
    )
