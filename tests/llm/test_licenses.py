"""Test which text variations the licence scan matches after normalisation and which it rejects."""

import textwrap
from collections import Counter

from tests.llm.corpora import row_multiset, create_documents_df, edge_case_rows
from tidegauge.llm import licenses
from tidegauge.llm.license_texts import TEXTS
from tidegauge.llm.licenses import read_catalogue, scan_licenses

# The copyright holders are fictitious.
MATCHING_TEXTS = [
    ("MIT", f"MIT License\n\nCopyright (c) 2019 Example Ltd\n{TEXTS['MIT']}"),
    ("MIT", f"The MIT License (MIT)\r\n© 2020-2024 Someone\r\n{TEXTS['MIT'].upper()}"),
    ("MIT", TEXTS["MIT"].replace("sublicense", "sub-licence").replace('"', "”")),
    ("ISC", textwrap.indent(textwrap.fill(TEXTS["ISC"], 41), " * ")),
    (
        "BSD-3-Clause",
        "Copyright 1999 Example Ltd.\nAll rights reserved.\n"
        + TEXTS["BSD-3-Clause"].replace("holder", "owner").replace("\n2. ", "\n* "),
    ),
]
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("CC-BY-NC-4.0", "LICENCED!! UNDER!! CC!! BY-NC!! 4.0"),
    (
        "GPL-3.0-only",
        "This work is licensed under the GNU General Public License, version 3.",
    ),
    ("MIT", "// SPDX-License-Identifier: MIT"),
    (
        "MPL-2.0",
        f"#{textwrap.indent(TEXTS['MPL-2.0'], '# ').replace('https', 'http')}\n#",
    ),
    ("LicenseRef-All-Rights-Reserved", "All rights reserved."),
]
NON_MATCHING_TEXTS = [
    TEXTS["MIT"].replace("hereby granted", "hereby refused"),
    TEXTS["MIT"] + " The Software shall not be used for profit.",
    "This is not released under the MIT License.",
    "Copyright 2020 Example Ltd",
]


def test_license_texts_and_notices_require_full_match(spark):
    cases = [(text, name, (name,)) for name, text in [*MATCHING_TEXTS, *TEXTS.items()]]
    cases += [
        (f"Some prose.\n{text}\nMore prose.", None, (name,)) for name, text in NOTICES
    ]
    cases += [(text, None, ()) for text in NON_MATCHING_TEXTS]
    rows = [(n, case[0]) for n, case in enumerate(cases)]
    result = scan_licenses(create_documents_df(spark, rows + edge_case_rows()))
    assert row_multiset(result, "doc_id", "text_license", "licenses") == Counter(
        [(n, *case[1:]) for n, case in enumerate(cases)]
        + [(n, None, ()) for n, _ in edge_case_rows()]
    )


def test_scans_with_file_catalogue_above_broadcast_limit(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(licenses, "MAX_BROADCAST_DIGESTS", 0)
    (tmp_path / "Own-1.0.txt").write_text("Use this programme\nas you like.")
    (tmp_path / "Blank.txt").write_text("...")
    docs = create_documents_df(
        spark, [(1, "USE THIS PROGRAM AS YOU LIKE"), (2, TEXTS["MIT"]), (3, "")]
    )
    result = scan_licenses(docs, read_catalogue(spark, str(tmp_path)))
    assert set(row_multiset(result, "doc_id", "text_license")) == {
        (1, "Own-1.0"),
        (2, None),
        (3, None),
    }
