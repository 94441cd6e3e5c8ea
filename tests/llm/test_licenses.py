"""License scans on hand-worked texts."""

from __future__ import annotations

import random
import time

import pytest

from shopstar.llm.licenses import detect, scan_licenses, signature_rules
from shopstar.llm.text import ALNUM
from tests.llm.support import docs, prose, rows

GNU = """# This program is free software; you can redistribute it and/or modify
# it under the terms of the GNU {} as published by the Free Software Foundation; {}
# This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without
# even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {}
# for more details. You should have received a copy of the GNU {} along with this program."""
GPL, LGPL, AGPL = (k + "General Public License" for k in ("", "Lesser ", "Affero "))

BSD_2 = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and
   the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions
   and the following disclaimer in the documentation and/or other materials provided with the
   distribution.
"""
BSD_3 = """3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse
   or promote products derived from this software without specific prior written permission.
"""
BSD_4 = """3. All advertising materials mentioning features or use of this software must display the following
   acknowledgement: This product includes software developed by the organization.
4.""" + BSD_3[2:]
AS_IS = 'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS"'
ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without
fee is hereby granted"""

NOTICES = [
    ("gpl-3", GNU.format(GPL, "either version 3 of the License, or any later version.", GPL, GPL)),
    ("gpl-2", GNU.format(GPL, "version 2.", GPL, GPL)),
    ("gpl", GNU.format(GPL, "", GPL, GPL)),
    ("gpl-2", "modify it under the terms of the GNU General Public License version 2 as published by the"
              " Free Software Foundation."),
    ("lgpl-2", GNU.format(LGPL, "either version 2.1 of the License, or later.", LGPL, LGPL)),
    ("agpl-3", GNU.format(AGPL, "either version 3 of the License.", AGPL, AGPL)),
    ("mit", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software
and associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense,
and/or sell copies of the Software, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software."""),
    ("bsd-2", BSD_2 + AS_IS), ("bsd-3", BSD_2 + BSD_3 + AS_IS), ("bsd-4", BSD_2 + BSD_4 + AS_IS),
    ("bsd", BSD_2[:60]),
    ("isc", ISC + ", provided that the above copyright notice and this permission notice appear in all"
                  " copies."), ("0bsd", ISC + ". THE SOFTWARE IS PROVIDED"),
    ("apache-2", """Licensed to the Apache Software Foundation (ASF) under one or more contributor license
agreements. The ASF licenses this file to You under the Apache License, Version 2.0 (the "License"); you
may not use this file except in compliance with the License. You may obtain a copy of the License at
http://www.apache.org/licenses/LICENSE-2.0"""),
    ("mpl-2", """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy
of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""),
    ("epl", """This program and the accompanying materials are made available under the terms of the Eclipse
Public License v1.0 which accompanies this distribution"""),
    ("zlib", """Permission is granted to anyone to use this software for any purpose, including commercial
applications, and to alter it and redistribute it freely, subject to the following restrictions: 1. The
origin of this software must not be misrepresented;"""),
    ("cc-by-sa", """This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International
License. http://creativecommons.org/licenses/by-sa/4.0/"""),
    ("cc0", """To the extent possible under law, the author has waived all copyright and related or
neighboring rights to this work. https://creativecommons.org/publicdomain/zero/1.0/"""),
    ("unlicense", "This is free and unencumbered software released into the public domain."),
]


@pytest.mark.parametrize("label, notice", NOTICES)
def test_usual_notices(label, notice):
    text = b" %s " % b" ".join(notice.encode().translate(ALNUM).split())
    assert {r.label for _, _, r in detect(text, signature_rules())} == {label}


def test_ordinary_uses_of_licence_words_are_no_notices():
    text = (b" permission to use the hall is hereby granted free of charge and the above copyright notice"
            b" was published by the free software foundation under the terms of the lease ")
    assert detect(text, signature_rules()) == []


def test_phrases_labels_and_places(spark):
    texts = ["Released under the MIT License. More. UNDER the-MIT license",
             "Licensed under CC BY-NC-SA 4.0.", "Apache License, Version 2.0", "cc by nc cc by nc",
             "licensed under the GNU General Public License, version 3.", "summit license", None, "",
             f"{prose(1, 5000)} Under the MIT license"]
    found = rows(scan_licenses(docs(spark, texts)), "doc.doc_id", "n_words", "phrases", "phrase_labels",
                 "labels")
    assert found == [
        (0, 10, [1, 6], ["mit"], ["mit"]), (1, 8, [2], ["cc-by-nc"], ["cc-by-nc", "cc-by-nc-sa"]),
        (2, 5, [0], ["apache-2"], ["apache-2"]), (3, 6, [0, 3], ["cc-by-nc"], ["cc-by-nc"]),
        (4, 9, [], [], ["gpl-3"]), (5, 2, [], [], []), (6, 0, [], [], []), (7, 0, [], [], []),
        (8, 5004, [5000], ["mit"], ["mit"])]


def test_contained_detections_of_later_rules_are_dropped():
    rules = signature_rules()
    text = b" spdx license identifier gpl v3 and released under the bsd 3 clause terms "
    assert [r.label for _, _, r in detect(text, rules)] == ["gpl-3", "bsd-3"]
    assert len(rules) > 200


def test_scores_and_columns(spark):
    source = docs(spark, ["under the MIT license", "my mit license", prose(1), None])
    found = scan_licenses(source)
    scores = [s for _, s in rows(found, "doc.doc_id", found["score"])]
    assert 1 >= scores[0] > scores[1] > scores[2] == scores[3] == 0
    assert rows(found, "doc.*") == rows(source, "*")
    assert scan_licenses(source.where("doc_id > 9")).count() == 0


def test_detections_equal_a_plain_comparison_of_all():
    chance, rules = random.Random(1), signature_rules()
    parts = ["licensed under the", "apache license", "version 2 0", "mit license", "gnu general public license",
             "version 3", "released under", "see the license", "word"]
    for _ in range(30):
        text = b" %s " % " ".join(chance.choice(parts) for _ in range(60)).encode()
        plain = []
        for rule in rules:
            for m in rule.pattern.finditer(text) if any(k in text for k in rule.keywords) else ():
                if not any(a <= m.start() and m.end() <= b for a, b, _ in plain):
                    plain.append((m.start(), m.end(), rule))
        assert detect(text, rules) == plain


def test_repeated_mentions_cost_their_number():
    def seconds(n):
        text = b" %s " % (b"licensed under the mit license word " * n).strip()
        start = time.perf_counter()
        assert len(detect(text, signature_rules())) >= n
        return time.perf_counter() - start

    seconds(10)
    assert seconds(8000) < 5
