from __future__ import annotations

import json

import pytest

from candlemill import cli
from candlemill.operators.blocks import BlockSplits


def parse_job_args(job, **options):
    serialized = {
        name: value if isinstance(value, str) else json.dumps(value)
        for name, value in options.items()
    }
    return cli.build_parser().parse_args(
        [job, *(f"--{name}={value}" for name, value in serialized.items())]
    )


def test_omitted_fields_use_job_defaults():
    args = parse_job_args(
        "train-filter", trades="a", signals="b", out="c", splits={"n_test": 2}
    )
    assert args.splits == BlockSplits(n_test=2, max_splits=30)


def test_unknown_config_key_is_usage_error(capsys):
    with pytest.raises(SystemExit):
        parse_job_args(
            "build-strength", lake="a", out="b", period={"begin": "2024-01-01"}
        )
    assert "begin" in capsys.readouterr().err


@pytest.mark.parametrize("job", cli.JOBS)
def test_job_help_includes_docstring_summary(job, capsys):
    with pytest.raises(SystemExit):
        cli.main([job.__name__.replace("_", "-"), "--help"])
    assert job.__doc__.split("\n")[0] in capsys.readouterr().out


def test_failed_check_returns_exit_code_one(sample, out, capsys):
    def run_job(job, table):
        return cli.main(
            [
                job,
                "--baseline",
                out,
                "--tables",
                json.dumps({"results": sample.path(table)}),
            ]
        )

    assert (
        run_job("pin-baseline", "signals"),
        run_job("check-baseline", "signals"),
    ) == (0, 0)
    assert run_job("check-baseline", "trades") == 1
    assert "differs from the baseline: results" in capsys.readouterr().err
