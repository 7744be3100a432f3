"""Tests for matching license notices to templates and inheriting from the nearest license file."""

import random
import re
import textwrap

import pytest

from linkflow.llm.license_templates import TEMPLATES
from linkflow.llm.licenses import (
    UNKNOWN_LICENSE,
    default_templates,
    match_notices,
    scan_licenses,
)
from tests.compare import collect_sorted_rows
from tests.llm.made_up import (
    get_executed_plan,
    generate_prose,
    create_df,
    with_colliding_columns,
    words,
)

FILE_SCHEMA = "doc_id long, path string, text string"
LICENSE_TEXTS = dict(TEMPLATES)
CODE = "def add(a, b):\n    return a + b\n"


def make_source_with_header(license_id: str) -> str:
    """Return a synthetic source file that starts with the license's standard header."""
    lines = textwrap.wrap(
        "Copyright 2031 Nobody. " + " ".join(LICENSE_TEXTS[license_id].split()), 76
    )
    return "".join(f"# {line}\n" for line in lines) + CODE


# Each case is (path, text, expected license, expected origin, expected conflict flag).
CASES = [
    (
        "app/LICENSE",
        "Copyright (c) 2031 Nobody\n\n" + LICENSE_TEXTS["MIT"],
        "MIT",
        "license file",
        False,
    ),
    ("app/main.py", CODE, "MIT", "inherited", False),
    ("./app//a/b/c/deep.py", None, "MIT", "inherited", False),
    (
        "app/util.py",
        make_source_with_header("Apache-2.0"),
        "Apache-2.0",
        "header",
        True,
    ),
    ("app/old.c", make_source_with_header("GPL-2.0"), "GPL-2.0", "header", True),
    (
        "app/net.c",
        make_source_with_header("BSD-3-Clause"),
        "BSD-3-Clause",
        "header",
        True,
    ),
    ("app/tag.py", "# SPDX-License-Identifier: MIT\n" + CODE, "MIT", "header", False),
    (
        "app/both.ts",
        "// All rights reserved. Under the MIT License.",
        "MIT",
        "header",
        False,
    ),
    (
        "app/vendor/COPYING.txt",
        LICENSE_TEXTS["GPL-3.0"],
        "GPL-3.0",
        "license file",
        False,
    ),
    ("app/vendor/lib/x.c", "", "GPL-3.0", "inherited", False),
    (
        "app/closed/LICENCE.md",
        "Ask us before you do anything.",
        UNKNOWN_LICENSE,
        "license file",
        False,
    ),
    ("app/closed/y.py", CODE, UNKNOWN_LICENSE, "inherited", False),
    (
        "application/z.py",
        "She lost her driving licence in the park.",
        None,
        "none",
        False,
    ),
    ("dual/LICENSE-MIT", LICENSE_TEXTS["MIT"], "MIT", "license file", True),
    (
        "dual/LICENSE-APACHE",
        LICENSE_TEXTS["Apache-2.0"],
        "Apache-2.0",
        "license file",
        False,
    ),
    ("dual/lib.rs", CODE, "Apache-2.0", "inherited", False),
    (None, CODE, None, "none", False),
    (
        "essay.txt",
        generate_prose(random.Random(1), 20_000) + " Licensed under CC BY-NC 4.0.",
        "CC-BY-NC-4.0",
        "header",
        False,
    ),
]


def test_files_use_own_license_or_inherit_nearest(spark):
    indexed_cases = [*enumerate(CASES), (1, CASES[1]), (None, CASES[3])]
    files = with_colliding_columns(
        create_df(spark, [(n, *case[:2]) for n, case in indexed_cases], FILE_SCHEMA)
    )
    scanned = scan_licenses(files, default_templates(spark))
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop", get_executed_plan(scanned)
    )
    actual = collect_sorted_rows(scanned, "doc_id", "license", "origin", "conflict")
    assert sorted(actual, key=repr) == sorted(
        ((n, *case[2:]) for n, case in indexed_cases), key=repr
    )


def test_distinguishes_similar_licenses_by_header(spark):
    files = create_df(
        spark,
        [(0, name, make_source_with_header(name)) for name in LICENSE_TEXTS],
        FILE_SCHEMA,
    )
    scanned = scan_licenses(files, default_templates(spark))
    assert dict(collect_sorted_rows(scanned, "path", "license")) == {
        name: name for name in LICENSE_TEXTS
    }


def test_detects_notice_among_unrelated_sentences_with_cue_words(spark):
    rng = random.Random(2)
    notice = "Released under the MIT License."
    # Synthetic sentences that mention software but are not license notices.
    distractors = [f"The software {' '.join(words(rng, 18))}." for _ in range(43)]
    adjacent = " ".join(distractors)
    scattered = f" {generate_prose(rng, 1)} ".join(distractors)
    cases = [
        (f"{context} {notice} {context}", "MIT")
        for context in ("", adjacent, scattered)
    ]
    cases += [
        (f"{adjacent}\n{make_source_with_header(name)}{scattered}", name)
        for name in LICENSE_TEXTS
    ]
    cases += [(adjacent, None), (scattered, None)]
    files = create_df(
        spark, [(n, "a.txt", text) for n, (text, _) in enumerate(cases)], FILE_SCHEMA
    )
    scanned = scan_licenses(files, default_templates(spark))
    _, licenses, similarities = zip(
        *collect_sorted_rows(scanned, "doc_id", "license", "similarity")
    )
    assert list(licenses) == [name for _, name in cases]
    assert similarities[:3] == (1, 1, 1)


def test_similarity_is_tf_idf_cosine(spark):
    templates = create_df(
        spark, [("A", "red fox"), ("B", "red hen")], "license string, text string"
    )
    notices = create_df(spark, [(1, "Red, red fox!")], "notice long, text string")
    rare_idf, repeated_tf = 1.405465, 1.693147
    # The notice has "red" twice, "fox" and "red fox" once, and "red red", which no template has.
    cosine = (repeated_tf + 2 * rare_idf**2) / (
        (repeated_tf**2 + 2 * rare_idf**2 + 1) * (1 + 2 * rare_idf**2)
    ) ** 0.5
    matches = match_notices(notices, templates, 0.1)
    assert collect_sorted_rows(matches) == [(1, "A", pytest.approx(cosine, 1e-5))]


def test_empty_tables(spark):
    templates = default_templates(spark)
    files = create_df(spark, [(1, *CASES[0][:2])], FILE_SCHEMA)
    assert scan_licenses(files.limit(0), templates).isEmpty()
    assert collect_sorted_rows(scan_licenses(files, templates.limit(0)), "license") == [
        (UNKNOWN_LICENSE,)
    ]
