"""Tests for license detection. All repositories, files and copyright holders are fictional."""

import math
import re
import textwrap
from collections import Counter
from itertools import pairwise

import pytest

from starcast.llm.license_templates import TEMPLATES
from starcast.llm.licenses import UNRECOGNIZED, scan_licenses
from tests.llm.samples import random_text, with_clashing_columns
from tests.support import assert_same_rows, collect_rows

MIT = TEMPLATES["MIT"][-1]
GPL = TEMPLATES["GPL-3.0"][1]


def files_frame(spark, rows):
    return with_clashing_columns(
        spark.createDataFrame(rows, "repo string, path string, text string").coalesce(2)
    )


def source_with_header(license_text):
    lines = [
        "Copyright (c) 2019 Example Widgets Ltd",
        "",
        *textwrap.wrap(license_text, 76),
    ]
    return "".join(f"# {line}\n" for line in lines) + "\nimport os\n" + "x = 1\n" * 200


def test_identifies_every_template_in_a_file_header(spark):
    rows = [
        (name, "a.py", source_with_header(variant))
        for name, variants in TEMPLATES.items()
        for variant in variants
    ]
    rows += [
        (name, "b.c", f"// SPDX-License-Identifier: {name}\nint x;")
        for name in TEMPLATES
    ]
    assert [
        row[:2]
        for row in scan_licenses(files_frame(spark, rows)).collect()
        if row.repo != row.license
    ] == []


def test_files_inherit_from_nearest_license_file(spark, as_if_large):
    cases = [
        ("r", "LICENSE", MIT, "MIT", "LICENSE"),
        ("r", "src/deep/er/a.py", "x = 1", "MIT", "LICENSE"),
        ("r", "src/deep/er/a.py", "x = 1", "MIT", "LICENSE"),
        ("r", "src/license.py", "def check_license(): pass", "MIT", "LICENSE"),
        ("r", "vendor/COPYING.txt", GPL, "GPL-3.0", "vendor/COPYING.txt"),
        ("r", "./vendor//lib/b.c", None, "GPL-3.0", "vendor/COPYING.txt"),
        ("r", "vendor2/c.c", "", "MIT", "LICENSE"),
        (
            "r",
            "vendor/own.txt",
            random_text(0, 50_000) + "\nLicensed under CC BY-NC 4.0.",
            "CC-BY-NC-4.0",
            "vendor/own.txt",
        ),
        ("r", "secret/LICENSE.md", "Ask us first.", UNRECOGNIZED, "secret/LICENSE.md"),
        ("r", "secret/d.py", "x", UNRECOGNIZED, "secret/LICENSE.md"),
        ("r", None, "x", "MIT", "LICENSE"),
        ("r", "", "x", "MIT", "LICENSE"),
        (
            "other",
            "src/a.py",
            "Her driving license had expired, so she asked permission to stay.",
            None,
            None,
        ),
        (None, "LICENSE-MIT", MIT, "MIT", "LICENSE-MIT"),
        (None, "LICENSE-GPL", GPL, "GPL-3.0", "LICENSE-GPL"),
        (None, "tied.py", "x", "GPL-3.0", "LICENSE-GPL"),
        ("long", "notices.txt", "copyright\n" * 20_000, None, None),
    ]
    scanned_df = scan_licenses(
        files_frame(spark, [case[:3] for case in cases]).selectExpr("*", "0 AS license")
    )
    actual = collect_rows(
        scanned_df.select("repo", "path", "license", "evidence", "row")
    )
    assert_same_rows(actual, [(*case[:2], *case[3:], "kept") for case in cases])


def test_similarity_matches_tf_idf_cosine(spark):
    templates = {
        "A": ["you may copy this license and copy it again"],
        "B": ["no license to copy"],
    }
    text = "you may copy this odd license, you may"

    def count_terms(document):
        words = re.findall(r"\w+", document.lower())
        return Counter([*words, *pairwise(words)])

    template_counts = [
        count_terms(variant)
        for name in "AB"
        for variant in (*templates[name], f"SPDX-License-Identifier: {name}")
    ]

    def vectorize(document):
        idf = {
            term: 1
            + math.log(5 / (1 + sum(term in counts for counts in template_counts)))
            for term in count_terms(document)
        }
        vector = {
            term: (1 + math.log(count)) * idf[term]
            for term, count in count_terms(document).items()
        }
        return Counter(
            {
                term: value / math.hypot(*vector.values())
                for term, value in vector.items()
            }
        )

    cosine = sum(
        value * vectorize(templates["A"][0])[term]
        for term, value in vectorize(text).items()
    )
    (row,) = scan_licenses(
        files_frame(spark, [("r", "a.txt", text)]), templates, min_similarity=0.01
    ).collect()
    assert (row.license, row.similarity, row.stated) == (
        "A",
        pytest.approx(cosine),
        ["A"],
    )


def test_uses_first_notice_and_lists_bundled_licenses(spark):
    text = source_with_header(MIT) + "Licensed under the Apache License, Version 2.0."
    (row,) = scan_licenses(files_frame(spark, [("r", "LICENSE", text)])).collect()
    assert (row.license, row.stated) == ("MIT", ["Apache-2.0", "MIT"])


def test_detects_version_below_title_and_ignores_copyright_holder_address(spark):
    body = "\n\n  ---\n\n1. Definitions.\n\n" + random_text(0, 40)
    version_cases = [
        (f"MPL-{version}", f"MOZILLA PUBLIC LICENSE\n   Version {version}{body}")
        for version in ("1.1", "2.0")
    ]
    address = "Inc.\n 12 Example Lane, Ninth Floor, Sampletown, XY  01234-5678  USA\n"
    address_cases = [
        (name, TEMPLATES[name][-1].replace("Inc.", address))
        for name in ("GFDL-1.2", "GPL-1.0", "LGPL-2.0")
    ]
    actual = scan_licenses(
        files_frame(
            spark,
            [(name, "LICENSE", text) for name, text in version_cases + address_cases],
        )
    ).collect()
    assert [(row.license, row.similarity) for row in actual] == [
        (row.repo, pytest.approx(1)) for row in actual
    ]


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(files_frame(spark, [])).isEmpty()
