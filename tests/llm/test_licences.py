"""Licence sentences and rules on short notices and full texts."""

from __future__ import annotations

import pytest

from mailscope.llm.licences import match_rules, recognise, scan_licences

MIT = """Copyright (c) 2020 Someone

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction.

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED."""


GPL = """#!/bin/sh
# This program is free software; you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation; either version 2 of the License, or
# (at your option) any later version.
#
# This program is distributed in the hope that it will be useful,
# but WITHOUT ANY WARRANTY; without even the implied warranty of
# MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE."""

APACHE = """-- Licensed under the Apache License, Version 2.0 (the "License");
-- you may not use this file except in compliance with the License.
-- You may obtain a copy of the License at
--
-- Unless required by applicable law or agreed to in writing, software
-- distributed under the License is distributed on an "AS IS" BASIS,
-- WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND."""

BSD = """Copyright (c) 2020, Someone
All rights reserved.

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice.
2. Redistributions in binary form must reproduce the above copyright notice.
3. Neither the name of the copyright holder nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission."""


@pytest.mark.parametrize(
    ("text", "licences"),
    [
        ("Some prose.\nLicensed under the Apache License, Version 2.0.", ["Apache-2.0"]),
        ("Released under the MIT License.\nMore prose", ["MIT"]),
        ("Licensed under CC BY-NC 4.0.", ["CC-BY-NC-4.0"]),
        ("This work is licensed under the GNU General Public License, version 3.", ["GPL-3.0-only"]),
        ("It is released under the GNU Lesser General Public License.", ["LGPL"]),
        ("Released under the 3-clause BSD licence. Licensed under the Apache License, Version 2.0", ["BSD-3-Clause", "Apache-2.0"]),
        ("The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.", ["unknown"]),
        ("This project is licensed under the Apache License, Version 2.0.", ["Apache-2.0"]),
        ("This project is licensed under the MIT License - see the LICENSE file for details", ["MIT"]),
        ("// SPDX-License-Identifier: MIT\nint x;", ["MIT"]),
        ("# SPDX-License-Identifier: Apache-2.0 OR GPL-2.0-or-later\n# All rights reserved", ["Apache-2.0 OR GPL-2.0-or-later", "proprietary"]),
        ("A title\n\nReleased under the GPLv3 or later. Published under the Mozilla Public License 2.0", ["GPL-3.0-or-later", "MPL-2.0"]),
        ("It is available under a\nCreative Commons Attribution-ShareAlike 4.0 International License", ["CC-BY-SA-4.0"]),
        (GPL, ["GPL-2.0-or-later"]),
        (APACHE, ["Apache-2.0"]),
        ("/*\n * " + MIT.replace("\n", "\n * ") + "\n */\nint main();", ["MIT"]),
        ("<!--\n" + BSD + "\n-->", ["BSD-3-Clause"]),
        ("He lost his driving licence. Permission to leave was granted.", []),
        ("", []),
    ],
)
def test_notices(text, licences):
    assert [x[0] for x in match_rules(recognise(text))] == licences


def test_full_text_is_one_licence(spark):
    texts = [MIT, None, "", "Prose. " * 50_000 + "Released under the MIT License."]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, licence string")
    found = {r.doc_id: r for r in scan_licences(docs).collect()}
    assert found.keys() == {0, 3}
    assert (found[0].licence, found[0].sentences) == ("MIT", 3)
    assert texts[3][found[3].start : found[3].end].strip() == "Released under the MIT License"
