"""Tests for license detection, using original and modified notices embedded in synthetic prose."""

import textwrap

import pyarrow as pa
import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.license_templates import TEMPLATES, LicenseTemplate
from tallyhouse.llm.licenses import LicenseScanner, scan_licenses
from tests.llm.corpora import (
    make_documents_df,
    make_prose,
    sample_table,
    with_edge_case_rows,
)
from tests.support import assert_rows, sample_dir

MIT = max(
    (template.wording for template in TEMPLATES if template.license == "MIT"), key=len
)
SCANNER = LicenseScanner(TEMPLATES)


def scan_notices(text):
    return SCANNER.scan(pa.array([text]))[0]


def confirmed_licenses(text):
    return [notice["license"] for notice in scan_notices(text) if notice["confirmed"]]


def test_identifies_each_template_regardless_of_formatting():
    for template in TEMPLATES:
        comment = textwrap.indent(textwrap.fill(template.wording.upper(), 40), " * ")
        (notice,) = scan_notices(f"{make_prose(1, 20)}\n{comment}\n{make_prose(2, 20)}")
        assert (notice["license"], notice["start"]) == (template.license, 20)
        assert notice["confirmed"] and not notice["differences"]


def test_license_text_compresses_best_with_matching_template():
    license_texts = {
        "MIT": " ".join(MIT.lower().replace(",", "").split()),
        "LGPL-3.0": "licensed under the gnu lesser general public license version 3",
        "Apache-2.0": "licensed under the apache license version 2 0",
    }
    for license_id, text in license_texts.items():
        savings = SCANNER.savings(text.encode())
        assert TEMPLATES[savings.argmax()].license == license_id and savings.max() > 10


def test_reports_differences_and_confirms_only_minor_edits():
    (minor_edit,) = scan_notices(MIT.replace("furnished", "supplied"))
    assert minor_edit["confirmed"] and minor_edit["differences"] == [
        "-furnished",
        "+supplied",
    ]
    (substantive_edit,) = scan_notices(MIT.replace("and/or sell", "and/or not sell"))
    assert not substantive_edit["confirmed"] and substantive_edit["differences"] == [
        "+not"
    ]


@pytest.mark.parametrize(
    "text",
    [
        "This is not licensed under the MIT License.",
        "Licensed under the GNU General Public License, version 7.",
        "Licensed under CC BY-NC 9.0.",
        "She studied at MIT and lost her license under the terms of the ruling.",
    ],
)
def test_near_misses_are_not_confirmed(text):
    assert confirmed_licenses(text) == []


def test_detects_each_consecutive_notice_once():
    notice_pair = "Released under the MIT License. All rights reserved. "
    assert confirmed_licenses(notice_pair * 200) == ["MIT", "All-Rights-Reserved"] * 200


def test_breaks_ties_with_first_template():
    duplicate_templates = [
        LicenseTemplate(name, "restricted", "for house use only")
        for name in ("first", "second")
    ]
    assert (
        LicenseScanner(duplicate_templates).scan(pa.array(["For house use only!"]))[0][
            0
        ]["license"]
        == "first"
    )


def test_handles_edge_case_rows_and_empty_input(session):
    multi_license_text = "Under the “MIT License”; pictures under CC BY‑NC 4.0"
    rows = with_edge_case_rows(
        [
            multi_license_text,
            *(make_prose(seed, 30) for seed in range(3)),
            multi_license_text,
        ]
    )
    expected = [
        (
            (doc_id, ["CC-BY-NC-4.0", "MIT"], "restricted")
            if multi_license_text in str(text)
            else (doc_id, [], None)
        )
        for doc_id, text in rows
    ]
    assert_rows(
        scan_licenses(make_documents_df(session, rows)).drop("notices"), expected
    )
    assert scan_licenses(make_documents_df(session, [])).isEmpty()


def test_sample_matches_substring_search_for_known_notices(spark):
    known_notices = {
        "All-Rights-Reserved": "All rights reserved.",
        "Apache-2.0": "under the Apache License, Version 2.0.",
        "CC-BY-NC-4.0": "under CC BY-NC 4.0.",
        "GPL-3.0": "under the GNU General Public License, version 3.",
        "MIT": "under the MIT License.",
    }
    expected = [
        (
            row["doc_id"],
            [
                license_id
                for license_id, notice in known_notices.items()
                if notice in row["text"]
            ],
        )
        for row in sample_table("documents")
    ]
    licenses_df = queries.document_licenses(spark, sample_dir("0.01"))
    assert_rows(licenses_df.select("doc_id", "licenses"), expected)
