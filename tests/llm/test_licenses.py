"""Tests for licence detection. The copyright holders and the Club-1.0 licence are fictional."""

from __future__ import annotations

import textwrap
from collections import Counter
from pathlib import Path

import pytest

from candlemill.llm.known_licenses import BSD_CONDITIONS, BSD_DISCLAIMER, MIT
from candlemill.llm.licenses import read_catalogue, scan_licenses
from tests.llm.corpora import make_documents_df

SYSTEM_LICENSES_DIR = Path("/usr/share/common-licenses")
ALL_RIGHTS_RESERVED_ID = "LicenseRef-All-Rights-Reserved"
MIT_SPELLING_VARIANT = (
    MIT.replace("sublicense", "sub-licence")
    .replace("HOLDERS", "owners")
    .replace(" and ", " & ")
)
BULLETED_BSD = BSD_CONDITIONS.format(" -", " -") + BSD_DISCLAIMER
CASES = [
    (MIT, "MIT", ["MIT"]),
    (
        "MIT License\r\n\r\nCopyright (c) 2020 Nobody Inc.\r\n" + MIT.upper(),
        "MIT",
        ["MIT"],
    ),
    (
        textwrap.indent("© Nobody\n" + textwrap.fill(MIT_SPELLING_VARIANT, 31), "// "),
        "MIT",
        ["MIT"],
    ),
    (
        "Copyright 1999 Nobody\nAll rights reserved." + BULLETED_BSD,
        "BSD-2-Clause",
        ["BSD-2-Clause", ALL_RIGHTS_RESERVED_ID],
    ),
    (MIT.replace("free of charge", "for a fee"), None, []),
    (MIT + "The Software shall be used for good.", None, []),
    ("Some words.\n" * 50_000 + "Licenced under CC BY-NC 4.0!", None, ["CC-BY-NC-4.0"]),
    (
        f"Intro\n{MIT}\n# SPDX-License-Identifier: Apache-2.0\nimport os",
        None,
        ["Apache-2.0", "MIT"],
    ),
    ("This is not released under the MIT License.", None, []),
    ("All rights reserved.", ALL_RIGHTS_RESERVED_ID, [ALL_RIGHTS_RESERVED_ID]),
    ("Copyright 2001 Nobody", None, []),
    ("", None, []),
    (None, None, []),
]


def count_license_results(scan_df):
    return Counter(
        (row.doc_id, row.license, tuple(row.licenses)) for row in scan_df.collect()
    )


def test_license_matching_ignores_formatting_and_spelling_but_rejects_modified_terms(
    spark,
):
    rows = [(doc_id, text) for doc_id, (text, _, _) in enumerate(CASES)]
    scan_df = scan_licenses(
        make_documents_df(
            spark, [*rows, rows[0], (None, MIT)], "license", "digest", "lines"
        )
    )
    expected = [
        (doc_id, full_match, tuple(matches))
        for doc_id, (_, full_match, matches) in enumerate(CASES)
    ]
    assert count_license_results(scan_df) == Counter(
        [*expected, (None, "MIT", ("MIT",))]
    )


@pytest.mark.skipif(
    not SYSTEM_LICENSES_DIR.is_dir(), reason="this system ships no licence texts"
)
def test_long_licenses_are_matched_by_digest(spark):
    spdx_ids = {
        "Apache-2.0": "Apache-2.0",
        "GPL-2": "GPL-2.0-only",
        "GPL-3": "GPL-3.0-only",
        "MPL-2.0": "MPL-2.0",
    }
    texts = [
        textwrap.indent(
            (SYSTEM_LICENSES_DIR / name).read_text().replace("icense", "icence"), "# "
        )
        for name in spdx_ids
    ]
    scan_df = scan_licenses(make_documents_df(spark, list(enumerate(texts))))
    assert [row.license for row in scan_df.orderBy("doc_id").collect()] == list(
        spdx_ids.values()
    )


def test_scan_uses_catalogue_loaded_from_directory(spark, tmp_path):
    (tmp_path / "Club-1.0.txt").write_text(
        "Members of the organisation may copy this.\n"
    )
    (tmp_path / "Blank.txt").write_text("...\n")
    docs_df = make_documents_df(
        spark, [(1, "MEMBERS of the\norganization may copy this"), (2, "")]
    )
    expected = [(1, "Club-1.0", ("Club-1.0",)), (2, None, ())]
    assert count_license_results(
        scan_licenses(docs_df, read_catalogue(spark, str(tmp_path)))
    ) == Counter(expected)


def test_scan_of_empty_input_uses_broadcast_join_and_no_python_udfs(spark, capsys):
    scan_df = scan_licenses(
        spark.range(1).filter("id < 0").selectExpr("id AS doc_id", "string(id) AS text")
    )
    scan_df.explain()
    plan = capsys.readouterr().out
    assert (
        scan_df.isEmpty()
        and "BroadcastHashJoin" in plan
        and not any(word in plan for word in ("Python", "Arrow"))
    )
