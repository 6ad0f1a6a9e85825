"""Licence notices: every wording is found, changed names are not."""

from __future__ import annotations

import re

import pytest
from llm.cases import documents, no_documents, texts

from deedlink.llm.license_texts import WORDINGS
from deedlink.llm.licenses import CUE, best_notice, license_notices, notices

PAIRS = tuple((name, text) for name, found in WORDINGS.items() for text in found)


@pytest.mark.parametrize("name,text", PAIRS)
def test_each_wording_is_its_own_best(name, text):
    assert re.search(CUE, text.split("\n")[0])
    found = best_notice(text + " More text follows that has nothing to do with it.", PAIRS)
    assert found[0] == name and found[2] == []


@pytest.mark.parametrize("text", [
    "Licensed under CC BY-XY 4.0.", "Licensed under the Apache License, Version 7.0.",
    "This work is licensed under the GNU General Public License, version 5.",
    "You need a fishing license to fish here.", "Permission to land was refused.", "licence"])
def test_other_licences_are_not_taken_for_known_ones(text):
    assert best_notice(text, PAIRS) is None


@pytest.mark.parametrize("text,expected", [
    ("Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that "
     "the following conditions\nare met:", [(0, "BSD-3-Clause")]),
    ("Copyright (c) 2024 Jane Doe. Licensed under the MIT License.", [(29, "MIT")]),
    ("This file is licensed under the MIT License. Its pictures are licensed under CC BY 4.0.",
     [(13, "MIT"), (62, "CC-BY-4.0")]),
    (" * To the extent possible under\n * law, the author has waived all copyright and related or\n"
     " * neighboring rights to this work.", [(3, "CC0-1.0")]),
    ("This file is not licensed under the MIT License.", []),
])
def test_notices_may_be_wrapped_or_start_within_a_line(text, expected):
    assert [(at, name) for at, name, *_ in notices(text, PAIRS)] == expected


BSD = ("Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the "
       "following conditions are met:\n\n1. Redistributions of source code must retain the above copyright notice, this\n   list of "
       "conditions and the following disclaimer.\n\n2. Redistributions in binary form must reproduce the above copyright notice,\n"
       "   this list of conditions and the following disclaimer in the documentation\n   and/or other materials provided with the "
       "distribution.\n\n{}THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\"")
CLAUSE = ("{}Neither the name of the copyright holder nor the names of its\n   contributors may be used to endorse or promote "
          "products derived from\n   this software without specific prior written permission.\n\n")


@pytest.mark.parametrize("text,expected", [
    (BSD.format(""), "BSD-2-Clause"), (BSD.format(CLAUSE.format("3. ")), "BSD-3-Clause"),
    (BSD.replace("1. ", "* ").replace("2. ", "* ").format(CLAUSE.format("* ")), "BSD-3-Clause"),
    ("# This program is free software: you can redistribute it and/or modify\n# it under the terms of the GNU Affero General Public "
     "License as\n# published by the Free Software Foundation, either version 3 of the\n# License, or (at your option) any later "
     "version.", "AGPL-3.0"),
    ("This library is free software; you can redistribute it and/or\nmodify it under the terms of the GNU Lesser General Public\n"
     "License as published by the Free Software Foundation; either\nversion 2.1 of the License, or (at your option) any later "
     "version.", "LGPL-2.1"),
    ("// SPDX-License-Identifier: MIT\nint main;", "MIT"), ("/* SPDX-License-Identifier: GPL-2.0-or-later */", "GPL-2.0"),
    ("SPDX-License-Identifier: Own-1.0", None)])
def test_licences_that_share_most_of_their_words(text, expected):
    assert [name for _, name, *_ in notices(text, PAIRS)] == ([expected] if expected else [])


def test_notices_in_documents(spark):
    apache = WORDINGS["Apache-2.0"][1]
    wrapped = "// " + apache.replace("except in", "except\n// in").replace("obtain a copy", "get a copy")
    rows = texts(groups=1) + [f"Intro.\n{WORDINGS['MIT'][0]}\nText.\n{WORDINGS['CC-BY-4.0'][0]}", wrapped]
    docs = documents(spark, rows)
    found = sorted(tuple(r)[:3] for r in license_notices(docs).collect())
    last = len(rows) - 1
    assert found == [(last - 1, 1, "MIT"), (last - 1, 3, "CC-BY-4.0"), (last, 0, "Apache-2.0")]
    changed = license_notices(docs).filter(f"doc_id = {last}").first()
    assert "obtain -> get" in changed["differences"] and 0.3 < changed["saved"] < 1
    assert license_notices(no_documents(spark)).count() == 0
