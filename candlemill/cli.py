"""Command-line interface: one subcommand per job, with the job's parameters as options.

    python -m candlemill scan-short --lake bars --symbols symbols.txt --out scans --period '{"start": "2024-01-01"}'

Pass strings as is and all other values as JSON. Settings objects only need the fields that override the defaults.
"""

from __future__ import annotations

import argparse
import inspect
import json
import sys
from collections.abc import Callable, Sequence
from dataclasses import is_dataclass, replace
from functools import partial
from typing import Any, get_args, get_type_hints

from candlemill.plans import (
    backfills,
    backtests,
    deployment,
    ingest,
    market_tables,
    policies,
    reports,
    scans,
    studies,
    sweeps,
    trade_research,
    training,
    upkeep,
)
from candlemill.queries.catalogue import run_query
from candlemill.session import build_session
from candlemill.streaming import averages, bars, live, signals, tables

JOBS = (
    ingest.convert_csv_bars,
    ingest.quarantine_csv_lines,
    ingest.pages_to_bars,
    ingest.start_store,
    ingest.update_store,
    upkeep.slice_lake,
    upkeep.pin_baseline,
    upkeep.check_baseline,
    upkeep.repair_signal_store,
    market_tables.build_strength,
    market_tables.build_sentiment,
    market_tables.build_regimes,
    market_tables.attach_regimes,
    scans.scan_short,
    scans.scan_long,
    scans.scan_families,
    scans.preflight,
    scans.attach_predictions,
    backtests.trade_signals,
    backtests.run_study,
    sweeps.sweep_short,
    sweeps.sweep_long,
    sweeps.sweep_exits,
    policies.sweep_policies,
    backfills.enrich_funding,
    backfills.backfill_context,
    backfills.fill_entry_quality,
    trade_research.audit_trades,
    trade_research.make_targets,
    trade_research.make_regimes,
    trade_research.screen_features,
    trade_research.check_stability,
    trade_research.diagnose_exits,
    training.profile_features,
    training.cross_validate,
    training.train_filter,
    training.fit_filter,
    training.measure_importance,
    training.prune_features,
    deployment.calibrate_scores,
    deployment.export_deployment,
    deployment.score_signals,
    deployment.assemble_features,
    deployment.write_manifest,
    deployment.check_manifest,
    deployment.export_golden_rows,
    studies.scan_to_scores,
    studies.screen_to_deployment,
    studies.pin_studies,
    studies.check_studies,
    reports.summarise_runs,
    reports.break_down_trades,
    reports.report_performance,
    reports.report_robustness,
    reports.report_overview,
    bars.upsert_bars,
    bars.audit_late_bars,
    bars.hourly_bars,
    bars.sliding_volume,
    live.final_bars,
    averages.running_averages,
    signals.cool_down,
    signals.score_arrivals,
    tables.compact_tables,
    run_query,
)


def _deserialize_settings(hint: Any, default: Any, value: Any) -> Any:
    """Recursively deserialize JSON objects into the settings dataclasses specified by the type hint."""
    settings_class = next(
        (candidate for candidate in (hint, *get_args(hint)) if is_dataclass(candidate)),
        None,
    )
    if isinstance(value, list):
        return tuple(
            _deserialize_settings(settings_class, None, item) for item in value
        )
    if settings_class is None or value is None:
        return value
    hints = get_type_hints(settings_class)
    fields = {
        name: _deserialize_settings(hints.get(name), getattr(default, name, None), item)
        for name, item in value.items()
    }
    return (
        replace(default, **fields)
        if isinstance(default, settings_class)
        else settings_class(**fields)
    )


def _parse_option(hint: Any, default: Any, text: str) -> Any:
    try:
        return (
            text
            if hint is str
            else _deserialize_settings(hint, default, json.loads(text))
        )
    except (AttributeError, TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(f"cannot use {text!r}: {error}") from error


def _add_options(parser: argparse.ArgumentParser, job: Callable) -> None:
    hints = get_type_hints(job)
    _, *parameters = inspect.signature(job).parameters.values()
    for parameter in parameters:
        is_required = parameter.default is parameter.empty
        parser.add_argument(
            f"--{parameter.name.replace('_', '-')}",
            type=partial(_parse_option, hints[parameter.name], parameter.default),
            required=is_required,
            default=argparse.SUPPRESS,
            help=None if is_required else f"default: {parameter.default!r:.200}",
        )


def build_parser() -> argparse.ArgumentParser:
    """Build the CLI parser. The parsed namespace contains ``job``, ``master`` and the job's arguments."""
    formatter_kwargs = {"formatter_class": argparse.RawDescriptionHelpFormatter}
    parser = argparse.ArgumentParser(
        prog="candlemill", description=__doc__, **formatter_kwargs
    )
    parser.add_argument(
        "--master",
        help="a Spark master such as local[8]; by default that of spark-submit",
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for job in JOBS:
        name = job.__name__.replace("_", "-")
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=description.split("\n")[0],
            description=description,
            **formatter_kwargs,
        )
        subparser.set_defaults(job=job)
        _add_options(subparser, job)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a job and show the first rows of its result. Return exit code 1 on invalid input or a failed check."""
    arguments = vars(build_parser().parse_args(argv))
    job = arguments.pop("job")
    spark = build_session(arguments.pop("master"))
    try:
        result = job(spark, **arguments)
    except (FileNotFoundError, ValueError, upkeep.BaselineMismatch) as error:
        print(f"candlemill: {error}", file=sys.stderr)
        return 1
    if result is not None:
        result.show(truncate=False)
    return 0
