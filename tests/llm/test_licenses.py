"""The test notices quote public licences; the copyright holders and program names are fictional."""

import re
from re import _parser

import pandas as pd

from rarefit.llm import queries
from rarefit.llm.license_rules import LEGAL_WORDING, RULES, SENTENCES, TERMS
from rarefit.llm.licenses import scan_licenses
from tests.llm.support import (
    collect_by_id,
    documents,
    get_query_plan,
    generate_text,
    with_conflicting_columns,
)

BSD_LICENSE_PARTS = [
    "Copyright (c) 2020 Nobody Inc.\nAll rights reserved.\n",
    "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that:",
    "1. Redistributions of source code must retain the above copyright notice.",
    "2. Redistributions in binary form must reproduce the above copyright\n   notice in the documentation.",
    "3. Neither the name of Nobody nor others may be used to endorse or promote products derived from this software.",
    'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY WARRANTIES ARE DISCLAIMED.',
    "IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DAMAGES.",
]
MIT = """/* Permission is hereby granted, free of charge, to any person
 * obtaining a copy of this software, to deal in the Software without restriction:
 *
 * The above copyright notice and this permission notice shall be included in all copies.
 * THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND. */"""
GNU_LICENSE_TEMPLATE = """# Frob is free software; you can redistribute it and/or modify it under the terms of the GNU {}General
# Public License as published by the Free Software Foundation; either version {} of the License, or
# (at your option) any later version."""
APACHE_LICENSE = """Copyright 2020 Nobody. All Rights Reserved.
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance
with the License. You may obtain a copy of the License at https://example.org/LICENSE-2.0"""

LICENSE_CASES = {
    "\n".join(BSD_LICENSE_PARTS): (["BSD-3-Clause"], "permissive"),
    "\n".join(BSD_LICENSE_PARTS[:4] + BSD_LICENSE_PARTS[5:]): (
        ["BSD-2-Clause"],
        "permissive",
    ),
    "\n".join(
        [
            *BSD_LICENSE_PARTS[1:4],
            "The licensee must pay a fee.",
            *BSD_LICENSE_PARTS[5:],
        ]
    ): ([], "unrecognised"),
    "\n".join(
        [
            BSD_LICENSE_PARTS[1],
            BSD_LICENSE_PARTS[3],
            BSD_LICENSE_PARTS[2],
            *BSD_LICENSE_PARTS[5:],
        ]
    ): ([], "unrecognised"),
    MIT: (["MIT"], "permissive"),
    GNU_LICENSE_TEMPLATE.format("", 2): (["GPL-2.0-or-later"], "copyleft"),
    GNU_LICENSE_TEMPLATE.format("Lesser ", 3): (["LGPL-3.0-or-later"], "copyleft"),
    APACHE_LICENSE: (["Apache-2.0"], "permissive"),
    "// SPDX-License-Identifier: AGPL-3.0+": (["AGPL-3.0-or-later"], "copyleft"),
    "// SPDX-License-Identifier: MIT\nint main() {}": (["MIT"], "permissive"),
    "This form is subject to the terms of the Mozilla Public License, v. 2.0.": (
        ["MPL-2.0"],
        "copyleft",
    ),
    "RELEASED UNDER THE  MIT LICENCE. Released under the MIT License.": (
        ["MIT"],
        "permissive",
    ),
    "Text: CC BY 4.0. Photos: Creative Commons Attribution-NonCommercial-ShareAlike 3.0.": (
        ["CC-BY-4.0", "CC-BY-NC-SA-3.0"],
        "non_commercial",
    ),
    "This file is not licensed under the MIT License.": ([], "unrecognised"),
    "She studied at MIT, and has a driving licence. That is all right.": ([], "none"),
    f"{generate_text(0, 200_000)}\nAll rights reserved": (
        ["All-Rights-Reserved"],
        "proprietary",
    ),
    "": ([], "none"),
    None: ([], "none"),
}


def test_detects_notices_only_when_sentences_are_in_order(spark):
    actual = collect_by_id(scan_licenses(documents(spark, LICENSE_CASES)))
    assert [
        (actual[n].licenses, actual[n].terms) for n in range(len(LICENSE_CASES))
    ] == list(LICENSE_CASES.values())
    assert actual[2].sentence_ids == [
        "BSD_GRANT",
        "BSD_SOURCE",
        "BSD_BINARY",
        "UNKNOWN",
        "AS_IS",
        "NO_LIABILITY",
    ]
    assert (actual[0].n_unmatched, actual[2].n_unmatched) == (0, 6)


def test_detects_short_notices_and_ignores_version_numbers_in_prose(spark):
    cases = {
        "Released under Apache 2.0.": (["Apache-2.0"], "permissive"),
        "Distributed under BSD-3-Clause.": (["BSD-3-Clause"], "permissive"),
        "Available under MPL-2.0.": (["MPL-2.0"], "copyleft"),
        "Released under MIT.": (["MIT"], "permissive"),
        "Released under ISC.": (["ISC"], "permissive"),
        "Photos: CC\nBY-NC 4.0": (["CC-BY-NC-4.0"], "non_commercial"),
        "This software needs Python 3 or later. The limit rose by 3.0 points. Admits ages 18+.": (
            [],
            "none",
        ),
    }
    actual = collect_by_id(scan_licenses(documents(spark, cases)))
    assert [(actual[n].licenses, actual[n].terms) for n in range(len(cases))] == list(
        cases.values()
    )


def generate_pattern_examples(pattern) -> list[str]:
    """Return strings that together cover every alternative and optional part of a parsed regex."""
    examples = [""]
    for opcode, value in pattern:
        match opcode.name:
            case "LITERAL":
                parts = [chr(value)]
            case "IN":
                parts = [
                    chr(code) if member.name == "LITERAL" else "7"
                    for member, code in value
                ]
            case "BRANCH":
                parts = [
                    text
                    for branch in value[1]
                    for text in generate_pattern_examples(branch)
                ]
            case "MAX_REPEAT":
                parts = generate_pattern_examples(value[2]) + [""] * (value[0] == 0)
            case "ASSERT":
                parts = generate_pattern_examples(value[1])
            case _:
                parts = [""]
        examples = [text + parts[0] for text in examples] + [
            examples[0] + part for part in parts[1:]
        ]
    return examples


def test_keyword_prefilter_covers_every_pattern_alternative(spark):
    version_pattern = "(?:license|copyright|rights|permit|redistribute|warranty|commons|gpl) (?:2 or later|by 3 0|by 4 0)"
    patterns = [*SENTENCES.values(), LEGAL_WORDING, version_pattern]
    phrases = [
        phrase
        for pattern in patterns
        for phrase in generate_pattern_examples(_parser.parse(pattern))
    ]
    df = documents(
        spark,
        [
            phrase.upper().replace(" ", sep)
            for phrase in phrases
            for sep in (" ", "_", "\n * ")
        ],
    )
    unfiltered = collect_by_id(scan_licenses(df, cues=[""]))
    assert {name for row in unfiltered.values() for name in row.sentence_ids} >= set(
        SENTENCES
    )
    assert [
        row.text
        for n, row in collect_by_id(scan_licenses(df)).items()
        if row != unfiltered[n]
    ] == []


def test_sample_scan_matches_substring_search_without_python_udfs_or_shuffle(
    spark, medium_dir
):
    phrases = {
        "CC-BY-NC-4.0": "cc by nc 4 0",
        "GPL-3.0-only": "general public license version 3",
        "Apache-2.0": "apache license version 2 0",
        "MIT": "under the mit license",
        "All-Rights-Reserved": "all rights reserved",
    }
    licenses_df = queries.document_licenses(spark, medium_dir)
    assert not re.search("Python|Pandas|Arrow|Exchange", get_query_plan(licenses_df))
    actual = collect_by_id(licenses_df)
    docs_pdf = pd.read_parquet(f"{medium_dir}/documents.parquet")
    for doc_id, text in zip(
        docs_pdf.doc_id, docs_pdf.text.str.lower().str.replace(r"\W+", " ", regex=True)
    ):
        assert set(actual[doc_id].licenses) == {
            name for name, phrase in phrases.items() if phrase in text
        }
    assert {name for row in actual.values() for name in row.licenses} == set(phrases)


def test_handles_duplicate_rows_conflicting_columns_and_empty_input(spark):
    df = with_conflicting_columns(
        documents(spark, ["All rights reserved."]), "terms", "licenses"
    )
    actual = scan_licenses(df.union(df)).collect()
    assert [(row.terms, row.row, row["dotted.name"]) for row in actual] == [
        ("proprietary", "clutter", "clutter")
    ] * 2
    assert scan_licenses(documents(spark, [])).collect() == []


def test_rules_reference_exactly_the_defined_sentences_and_terms():
    assert {
        name.rstrip("?") for rule in RULES for name in rule.sentences.split()
    } == set(SENTENCES)
    assert {rule.terms for rule in RULES} == set(TERMS) - {"unrecognised"}
