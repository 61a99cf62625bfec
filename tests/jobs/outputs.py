"""Helpers for reading job outputs."""

from __future__ import annotations

import json
from pathlib import Path

import pandas as pd


def list_runs(output_dir: str) -> list[Path]:
    return sorted(
        marker.parent for marker in Path(output_dir).glob("run=*/_FINISHED.json")
    )


def latest_run(output_dir: str) -> Path:
    return list_runs(output_dir)[-1]


def list_visible_names(folder: Path) -> set[str]:
    return {entry.name for entry in folder.iterdir() if entry.name[0] not in "._"}


def document(output_dir: str, name: str = "_FINISHED.json"):
    return json.loads((latest_run(output_dir) / name).read_text())


def read_csv_output(output_dir: str, name: str) -> pd.DataFrame:
    return pd.concat(
        map(pd.read_csv, sorted((latest_run(output_dir) / name).rglob("part-*"))),
        ignore_index=True,
    )


def read_parquet_output(output_dir: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(latest_run(output_dir) / name)
