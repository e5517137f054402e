"""Test license detection from sentence patterns and their order. Copyright holder names are fictional."""

import re

import pytest

from gaugefold.llm.license_catalog import RULES, SENTENCE_PATTERNS
from gaugefold.llm.licenses import scan_licenses
from gaugefold.llm.queries import document_licenses
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    collect_row_counts,
    create_documents_from_texts,
)

BSD_HEADER = """Copyright (c) 2020 Example Inc. All rights reserved.

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:
"""
BSD_SOURCE_CLAUSE = "1. Redistributions of source code must retain the above copyright notice,\n   this list of conditions.\n"
BSD_BINARY_CLAUSE = (
    "2. Redistributions in binary form must reproduce the above copyright notice.\n"
)
BSD_ADVERTISING_CLAUSE = "3. All advertising materials mentioning features or use of this software must display a credit.\n"
BSD_ENDORSEMENT_CLAUSE = """4. Neither the name of Example Inc. nor the names of its contributors may be used to endorse or
promote products derived from this software without specific prior written permission."""
MIT_GRANT = " * Permission is hereby granted, free of charge, to any person\n * obtaining a copy of this work:\n *\n"
MIT_NOTICE = " * The above copyright notice and this permission notice shall be included in\n * all copies.\n *\n"
WARRANTY_DISCLAIMER = (
    ' * THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND.'
)
GNU_NOTICE = """# This program is free software; you can redistribute it and/or modify it under the terms of
# the GNU {}General Public License as published by the Free Software Foundation; either version {}."""
COPYRIGHT_NOTICE = "Copyright 2019 The Example Authors. All rights reserved.\n"
GNU_TEXT = """GNU {}GENERAL PUBLIC LICENSE\n  Version {}\n\n Copyright (C) 2007 Free Software Foundation, Inc.
 Everyone is permitted to copy and distribute verbatim copies\n of this license document."""
APACHE_TITLE = "Apache License\n  Version 2.0, January 2004\n\n"
ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose
with or without fee is hereby granted{}.\n"""
ZLIB = """This software is provided 'as-is', without any express or implied warranty. Nobody is liable.
Permission is granted to anyone to use this software for any purpose, including commercial applications."""

CASES = [
    (
        BSD_HEADER + BSD_SOURCE_CLAUSE + BSD_BINARY_CLAUSE,
        ["BSD-2-Clause"],
        "permissive",
    ),
    (
        BSD_HEADER + BSD_SOURCE_CLAUSE + BSD_BINARY_CLAUSE + BSD_ENDORSEMENT_CLAUSE,
        ["BSD-3-Clause"],
        "permissive",
    ),
    (
        BSD_HEADER
        + BSD_SOURCE_CLAUSE
        + BSD_BINARY_CLAUSE
        + BSD_ADVERTISING_CLAUSE
        + BSD_ENDORSEMENT_CLAUSE,
        ["BSD-4-Clause"],
        "permissive",
    ),
    (
        BSD_HEADER + BSD_BINARY_CLAUSE + BSD_SOURCE_CLAUSE,
        ["all-rights-reserved"],
        "proprietary",
    ),
    (MIT_GRANT + MIT_NOTICE + WARRANTY_DISCLAIMER, ["MIT"], "permissive"),
    (MIT_GRANT + WARRANTY_DISCLAIMER, ["MIT-0"], "permissive"),
    (MIT_GRANT + "It rained. We left. Nobody came. " + MIT_NOTICE, [], "none"),
    (GNU_NOTICE.format("", "2 of the License"), ["GPL-2.0"], "copyleft"),
    (GNU_NOTICE.format("Lesser ", "2.1"), ["LGPL-2.1"], "weak_copyleft"),
    (GNU_NOTICE.format("Affero ", "3"), ["AGPL-3.0"], "copyleft"),
    ("Use is governed by the EPL 2.0.", ["EPL-2.0"], "weak_copyleft"),
    ("This text is placed in the public\ndomain.", ["public-domain"], "public_domain"),
    ("Distributed under the GPLv3", ["GPL-3.0"], "copyleft"),
    ("Released under the GNU General Public Licence.", ["GPL"], "copyleft"),
    (
        "This file is subject to the terms of the Mozilla Public License, v. 2.0.",
        ["MPL-2.0"],
        "weak_copyleft",
    ),
    (
        "// SPDX-License-Identifier: Apache-2.0 OR MIT",
        ["MIT", "Apache-2.0"],
        "permissive",
    ),
    (
        "Text is available under the Creative Commons Attribution-ShareAlike License.",
        ["CC-BY-SA"],
        "copyleft",
    ),
    (
        "Licensed under CC BY 4.0. Photos licensed under CC BY-NC-ND.",
        ["CC-BY-4.0", "CC-BY-NC-ND"],
        "restricted",
    ),
    (
        "This is free and unencumbered software released into the public domain.",
        ["Unlicense"],
        "public_domain",
    ),
    (f"{LONG_TEXT} released under the MIT License", ["MIT"], "permissive"),
    (
        COPYRIGHT_NOTICE
        + "\nCopyright 2021 Others.\n\n"
        + BSD_HEADER
        + BSD_SOURCE_CLAUSE
        + BSD_BINARY_CLAUSE,
        ["BSD-2-Clause"],
        "permissive",
    ),
    (
        COPYRIGHT_NOTICE
        + "Use of this source code is governed by a BSD-style license.",
        ["BSD"],
        "permissive",
    ),
    (COPYRIGHT_NOTICE + "Licensed under the MIT License.", ["MIT"], "permissive"),
    (
        COPYRIGHT_NOTICE + "It rained. We left. Licensed under the MIT License.",
        ["all-rights-reserved", "MIT"],
        "proprietary",
    ),
    (
        COPYRIGHT_NOTICE + "The photo is licensed under CC BY 4.0.",
        ["all-rights-reserved", "CC-BY-4.0"],
        "proprietary",
    ),
    (
        COPYRIGHT_NOTICE * 20_000 + "It rained. We left. Released under the GPL.",
        ["all-rights-reserved", "GPL"],
        "proprietary",
    ),
    (COPYRIGHT_NOTICE + ZLIB, ["Zlib"], "permissive"),
    (
        APACHE_TITLE + "TERMS AND CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION",
        ["Apache-2.0"],
        "permissive",
    ),
    (APACHE_TITLE + "That was the subject of our talk.", [], "none"),
    (GNU_TEXT.format("", "2, June 1991"), ["GPL-2.0"], "copyleft"),
    (GNU_TEXT.format("LIBRARY ", "2, June 1991"), ["LGPL-2.0"], "weak_copyleft"),
    (GNU_TEXT.format("LESSER ", "3, 29 June 2007"), ["LGPL-3.0"], "weak_copyleft"),
    (GNU_TEXT.format("AFFERO ", "3, 19 November 2007"), ["AGPL-3.0"], "copyleft"),
    (GNU_NOTICE.format("Library ", "2 of the License"), ["LGPL-2.0"], "weak_copyleft"),
    (
        ISC_GRANT.format(", provided that this notice appears in all copies")
        + WARRANTY_DISCLAIMER,
        ["ISC"],
        "permissive",
    ),
    (ISC_GRANT.format("") + WARRANTY_DISCLAIMER, ["0BSD"], "permissive"),
    (
        "Distributed under the Boost Software License, Version 1.0.",
        ["BSL-1.0"],
        "permissive",
    ),
    (
        "The contents are subject to the Mozilla Public License Version 1.1.",
        ["MPL-1.1"],
        "weak_copyleft",
    ),
    (
        "You may modify this document under the GNU Free Documentation License.",
        ["GFDL"],
        "copyleft",
    ),
    ("This work is not licensed under the MIT License.", [], "none"),
    ("Licensed under the Example Community Terms.", [], "unknown"),
    ("Er kam mit dem Hund, under the bridge.", [], "none"),
]


@pytest.fixture(scope="module")
def scanned(spark):
    return {
        row.doc_id: row
        for row in scan_licenses(
            create_documents_from_texts(spark, (case[0] for case in CASES))
        ).collect()
    }


@pytest.mark.parametrize("case", range(len(CASES)))
def test_detects_license_notices(scanned, case):
    assert (scanned[case].licenses, scanned[case].category) == CASES[case][1:]


def test_sentence_ids_list_matched_sentences_in_order(scanned):
    assert scanned[0].sentence_ids == [
        "copyright",
        "rights_reserved",
        "bsd_grant",
        "bsd_source",
        "bsd_binary",
    ]


def test_rules_reference_only_defined_sentence_patterns():
    assert {
        name for rule in RULES for name in re.findall(r"[^ |?*]+", rule.sentences)
    } <= SENTENCE_PATTERNS.keys()


def test_detects_all_corpus_licenses_without_false_positives(spark, plant_dir, corpus):
    license_by_notice = {
        "licensed under cc by-nc 4.0": "CC-BY-NC-4.0",
        "licensed under the gnu general public license, version 3": "GPL-3.0",
        "licensed under the apache license, version 2.0": "Apache-2.0",
        "released under the mit license": "MIT",
        "all rights reserved": "all-rights-reserved",
    }
    detected_licenses = {
        row.doc_id: set(row.licenses)
        for row in document_licenses(spark, plant_dir).collect()
    }
    for row in corpus:
        text = row["text"].lower()
        assert detected_licenses[row["doc_id"]] >= {
            name for notice, name in license_by_notice.items() if notice in text
        }
        assert (
            "licen" in text or "rights" in text or not detected_licenses[row["doc_id"]]
        )
    assert set().union(*detected_licenses.values()) >= set(license_by_notice.values())


def test_edge_case_documents_have_no_license(odd_docs, no_docs):
    actual = collect_row_counts(
        scan_licenses(odd_docs),
        "licenses",
        "category",
        "sentence_ids",
        "unknown_sentences",
    )
    assert actual == {((), "none", (), 0): len(EDGE_CASE_ROWS)}
    assert scan_licenses(no_docs).isEmpty()
