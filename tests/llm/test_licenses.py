"""Tests for license detection from notices and inheritance from the nearest license file.

The test files and their copyright holders are fictional.
"""

import math

import pytest
from pyspark.sql.functions import col

from gatecast.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from gatecast.llm.licenses import UNRECOGNIZED, scan_licenses
from gatecast.sources.tables import create_local_dataframe, read_table
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_DOCUMENTS
from tests.support import assert_same_rows

SCHEMA = "doc_id long, path string, text string"

GPL_HEADER = """/* Frobnicator, Copyright (C) 2001 A. Nobody. All rights reserved.
 *
 * This program is free software; you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation; either version 2 of the License, or
 * (at your option) any later version.
 *
 * This program is distributed in the hope that it will be useful,
 * but WITHOUT ANY WARRANTY; without even the implied warranty of
 * MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
 * GNU General Public License for more details.
 */
int main() { return 0; }"""

MIT_FILE = f"""Copyright (c) 2020 A. Nobody

{TEMPLATES["MIT"][-1]}

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER
LIABILITY."""

BSD_HEADER = """Copyright (c) The Regents of Nowhere.
All rights reserved.

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions
are met:
1. Redistributions of source code must retain the above copyright
   notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright
   notice, this list of conditions and the following disclaimer in the
   documentation and/or other materials provided with the distribution.
"""

THIRD_CLAUSE = """3. Neither the name of the University nor the names of its contributors
   may be used to endorse or promote products derived from this software
   without specific prior written permission."""


def run_license_scan(spark, files, **options):
    df = create_local_dataframe(
        spark, [(doc_id, *file) for doc_id, file in enumerate(files)], SCHEMA
    )
    return sorted(scan_licenses(df, **options).collect())


def test_detects_notices_anywhere_in_text(spark):
    cases = {
        GPL_HEADER: "GPL-2.0",
        MIT_FILE: "MIT",
        BSD_HEADER: "BSD-2-Clause",
        BSD_HEADER + THIRD_CLAUSE: "BSD-3-Clause",
        "GNU GENERAL PUBLIC LICENSE\nVersion 3, 29 June 2007\n\nSee the GNU Affero General Public License.": "GPL-3.0",
        f"{LONG_TEXT}\nReleased under the MIT License.": "MIT",
        f"{LONG_TEXT} This photo is licensed under CC BY-SA 4.0. It shows a mill.": "CC-BY-SA-4.0",
        "Copyright 2020 Nobody. All rights reserved.": ALL_RIGHTS_RESERVED,
        "She lost her driving licence and needs permission to use the tractor.": None,
        "The pub is licensed under the local bylaws.": None,
        **{
            template: name
            for name, templates in TEMPLATES.items()
            for template in templates
        },
    }
    assert [
        row.license
        for row in run_license_scan(spark, [("file", text) for text in cases])
    ] == list(cases.values())


def test_similarity_matches_tf_idf_cosine(spark):
    templates = {"A": ["licence alpha"], "B": ["licence beta"]}
    [row] = run_license_scan(
        spark, [("file", "Licence alpha gamma")], templates=templates
    )
    shared_idf_sq = math.log(2) ** 2
    rare_idf_sq = math.log(3) ** 2
    assert (row.license, row.similarity) == (
        "A",
        pytest.approx(
            math.sqrt(
                (shared_idf_sq + 2 * rare_idf_sq) / (shared_idf_sq + 4 * rare_idf_sq)
            )
        ),
    )


def test_inherits_from_nearest_license_file(spark, either_plan):
    cases = {
        ("LICENSE", "Mozilla Public License Version 2.0"): (
            "MPL-2.0",
            "license_file",
            "LICENSE",
        ),
        ("app/LICENSE.md", MIT_FILE): ("MIT", "license_file", "app/LICENSE.md"),
        ("app/src/deep/main.c", "code"): ("MIT", "inherited", "app/LICENSE.md"),
        ("app/src/license.py", "code"): ("MIT", "inherited", "app/LICENSE.md"),
        ("app/src/other.c", GPL_HEADER): ("GPL-2.0", "header", "app/src/other.c"),
        ("app/vendor/COPYING", "Ask us first."): (
            UNRECOGNIZED,
            "license_file",
            "app/vendor/COPYING",
        ),
        ("app/vendor/lib.c", None): (UNRECOGNIZED, "inherited", "app/vendor/COPYING"),
        ("apple/pie.txt", ""): ("MPL-2.0", "inherited", "LICENSE"),
        (None, "code"): (None, "none", None),
    }
    assert [
        (row.license, row.origin, row.license_path)
        for row in run_license_scan(spark, cases)
    ] == list(cases.values())


def test_handles_edge_case_rows_and_empty_input(odd_docs):
    actual = scan_licenses(odd_docs).select("doc_id", "origin").collect()
    assert_same_rows(actual, [(doc_id, "none") for doc_id, _ in EDGE_CASE_DOCUMENTS])
    assert scan_licenses(odd_docs.limit(0)).collect() == []


def test_detects_notices_in_documents_table(spark, medium_data):
    license_by_phrase = {
        "MIT License": "MIT",
        "Apache License": "Apache-2.0",
        "General Public License": "GPL-3.0",
        "CC BY-NC": "CC-BY-NC-4.0",
        "All rights reserved": ALL_RIGHTS_RESERVED,
    }
    docs = read_table(spark, medium_data, "documents")
    rows = (
        scan_licenses(docs.withColumn("path", col("source")))
        .join(docs, "doc_id")
        .collect()
    )
    expected = [
        next(
            (name for phrase, name in license_by_phrase.items() if phrase in row.text),
            None,
        )
        for row in rows
    ]
    assert set(expected) == {None, *license_by_phrase.values()}
    # Near-duplicates can contain a corrupted notice that exact phrase matching misses.
    assert (
        sum(row.license != name for row, name in zip(rows, expected, strict=True))
        <= len(rows) // 500
    )
