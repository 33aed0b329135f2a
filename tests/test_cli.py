import pytest

from linkcast import cli


def test_every_job_prints_help(capsys):
    for argv in (["--help"], *([job, "--help"] for job in cli.discover_jobs())):
        with pytest.raises(SystemExit, match="0"):
            cli.main(argv)
    assert "Tell which links will cross their capacity" in capsys.readouterr().out


def test_settings_are_parsed_from_json(spark, odd, tmp_path):
    settings = [
        "--window",
        '{"trim": [0, 0], "keep": 30}',
        "--network",
        '{"look_back": 3}',
    ]
    cli.main(["lstm_replay_job", odd.dir, *settings, "--save", f"{tmp_path}/result"])
    replay_df = spark.read.parquet(f"{tmp_path}/result")
    assert replay_df.selectExpr("max(step)", "max(size(weights))").first() == (26, 66)
    assert replay_df.filter("folder = 'no slashes'").count() == 11


def test_result_is_printed_when_not_saved(spark, odd, capsys):
    cli.main(["series_gaps", odd.dir, "--show", "1"])
    assert "missing_days" in capsys.readouterr().out
