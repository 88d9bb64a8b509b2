"""Licence recognition from known sentences and ordered rules."""

from __future__ import annotations

import pytest
from tripwise.llm import licences

MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files, to deal in it without restriction.

The above copyright notice and this permission notice shall be included in all copies.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND."""

BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted.
{}This software is provided by the authors "as is" and any warranties are disclaimed."""


BSD_2_CLAUSE = """Copyright (c) 2020, The Authors

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
{}
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS"
AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE
FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER
CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY,
OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE
OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""
BSD_3_CLAUSE = BSD_2_CLAUSE.format("""
3. Neither the name of the copyright holder nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission.
""")
GPL_3 = """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version.

This program is distributed in the hope that it will be useful,
but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
GNU General Public License for more details.
"""
LGPL_2_1 = """This library is free software; you can redistribute it and/or
modify it under the terms of the GNU Lesser General Public
License as published by the Free Software Foundation; either
version 2.1 of the License, or (at your option) any later version.
"""


@pytest.mark.parametrize(
    "text,named",
    [
        (BSD_2_CLAUSE.format(""), ["BSD-2-Clause"]),
        (BSD_3_CLAUSE, ["BSD-3-Clause"]),
        (BSD_3_CLAUSE.replace('CONTRIBUTORS "AS IS"\n', '\nCONTRIBUTORS "AS IS" '), ["BSD-3-Clause"]),
        (GPL_3, ["GPL-3"]),
        (GPL_3.replace("GNU General", "GNU Lesser General"), ["LGPL-3"]),
        (LGPL_2_1, ["LGPL-2.1"]),
    ],
)
def test_complete_standard_texts(text, named):
    assert licences.licences(text) == named
    assert licences.licences("/*\n" + "".join(f" * {line}\n" for line in text.splitlines()) + " */") == named


@pytest.mark.parametrize(
    "text,named",
    [
        (None, []),
        ("", []),
        ("You need a driving license and permission to drive.", []),
        (MIT, ["MIT"]),
        ("/*\n * Licensed under the Apache License, Version 2.0 (the \"License\");\n * you may not use this file "
         "except in compliance with the License.\n */\nint main;", ["Apache-2.0"]),
        ("This work is licensed under CC BY-SA 4.0. Enjoy it.", ["CC-BY-SA-4.0"]),
        ("# SPDX-License-Identifier: MPL-2.0\n\nimport os", ["MPL-2.0"]),
        (BSD.format(""), ["BSD-2-Clause"]),
        (BSD.format("The name may not be used, nor may be used to endorse or promote products derived from this software.\n"),
         ["BSD-3-Clause"]),
        (f"Released under the MIT License.\n\n{MIT}", ["MIT"]),
        ("Released under the MIT license. Parts are licensed under CC BY 4.0.", ["MIT", "CC-BY-4.0"]),
    ],
)
def test_licences_of_a_text(text, named):
    assert licences.licences(text) == named


@pytest.mark.parametrize(
    "text,named",
    [
        ("This project is licensed under the MIT License - see the LICENSE file for details.", ["MIT"]),
        ("Licensed under the Apache License 2.0", ["Apache-2.0"]),
        ("The code is available under the Apache-2.0 license.", ["Apache-2.0"]),
        ("                Apache License\n           Version 2.0, January 2004\n        http://www.apache.org/licenses/\n\n   TERMS AND "
         "CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION", ["Apache-2.0"]),
        (GPL_3.replace("GNU General", "GNU Affero General"), ["AGPL-3"]),
        ("Distributed under the GNU GPLv3.", ["GPL-3"]),
        ("Released under the BSD 3-Clause License.", ["BSD-3-Clause"]),
        ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
         "provided that the above copyright notice and this permission notice appear in all copies.\n\nTHE SOFTWARE IS PROVIDED "
         "\"AS IS\" AND THE AUTHOR DISCLAIMS ALL WARRANTIES.", ["ISC"]),
        ("This is free and unencumbered software released into the public domain.", ["Unlicense"]),
        ("To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.", ["CC0"]),
        ("CC0 1.0 Universal", ["CC0-1.0"]),
        ("This work is licensed under a Creative Commons Attribution 4.0 International License.", ["CC-BY-4.0"]),
        ("Text is licensed under CC BY-NC-SA 4.0.", ["CC-BY-NC-SA-4.0"]),
        ("Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International", ["CC-BY-NC-SA-4.0"]),
        ("Licensed under either of MIT or Apache-2.0 at your option.", ["Apache-2.0 OR MIT"]),
        ("Dual-licensed under Apache 2.0 and MIT.", ["Apache-2.0 OR MIT"]),
        ("This project is not licensed under the MIT License.", []),
        ("The data isn't available under CC BY 4.0.", []),
        ("They were distributed under the apache tree, and mitigated under the bridge.", []),
        ("He was released under a general amnesty. The creative commons of the village lay in the public domain.", []),
    ],
)
def test_common_notices(text, named):
    assert licences.licences(text) == named


def test_sentences_too_far_apart_make_no_rule():
    far = BSD.format("Another sentence stands here. " * 20)
    assert licences.licences(far) == []
    assert [s.name for s in licences.known_sentences(far)] == ["bsd-grant", "asis"]


def test_odd_rows(documents, odd_rows):
    rows = [*odd_rows, (8, MIT, "en", "web"), (8, MIT, "en", "web")]
    docs = documents(rows).selectExpr("*", "1 as licences", "2 as sentences")
    found = licences.scan_licences(docs).collect()
    assert len(found) == len(rows)
    assert [r.licences for r in found if r.doc_id == 8] == [["MIT"]] * 2
    assert not any(r.licences for r in found if r.doc_id != 8)
    assert licences.scan_licences(documents([])).count() == 0
