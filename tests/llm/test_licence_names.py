"""Licences that texts only name, and sentences with a holder's own name. The
texts are made up for the test."""

import textwrap

import pytest

from tabclass.llm.licenses import known_sentences, match_rules

BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:
Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.
Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.
{} be used to endorse or promote products derived from this software without specific prior written permission."""

TEXTS = [
    (BSD.format("Neither the name of the University nor the names of its contributors may"), ["BSD-3-Clause"]),
    (BSD.format("Neither the name of Example Works Inc. nor the names of its contributors may"), ["BSD-3-Clause"]),
    (BSD.format("The name of the author may not"), ["BSD-3-Clause"]),
    ("This project is licensed under the MIT License - see the file LICENSE for details.", ["MIT"]),
    ("Our little tool for long evenings is distributed under the terms of the Apache License, Version 2.0, as are its parts.", ["Apache-2.0"]),
    ("The code is released under the terms of the GNU General Public License, version 3 or (at your option) any later version.", ["GPL-3.0-or-later"]),
    ("Some parts are available under the GPL v2.0 and nothing else.", ["GPL-2.0-only"]),
    ("All photographs on these pages are published under CC BY-SA 4.0 by their owners.", ["CC-BY-SA-4.0"]),
]

LINES = [
    ("SPDX-License-Identifier: MIT", ["MIT"]),
    ("SPDX-License-Identifier: (Apache-2.0 OR MPL-2.0)", ["Apache-2.0", "MPL-2.0"]),
    ("SPDX-License-Identifier: GPL-2.0+ WITH Classpath-exception-2.0", ["GPL-2.0-or-later"]),
    ("MIT License", ["MIT"]),
    ("The MIT License (MIT)", ["MIT"]),
    ("          Apache License\n     Version 2.0, January 2004", ["Apache-2.0"]),
    ("GNU GENERAL PUBLIC LICENSE\nVersion 3, 29 June 2007", ["GPL-3.0-only"]),
    ("License: BSD-3-Clause", ["BSD-3-Clause"]),
]

OTHERS = [
    "", "A license to print money.", "The MIT library was released under pressure.", "Released under the name of Miller.",
    "licensed under the Apache License, Version 2.1", "In the name of the law, all licences end here.", "cc0" * 3,
]


def licences(text):
    return [name for _, name in match_rules([s for _, s in known_sentences(text)])]


@pytest.mark.parametrize("text, expected", TEXTS)
@pytest.mark.parametrize("sign", ["", " * ", "// ", "# "])
@pytest.mark.parametrize("width", [45, 70, 1000])
def test_sentences_wrapped_and_commented(text, expected, sign, width):
    lines = [line for part in text.split("\n") for line in textwrap.wrap(part, width)]
    assert licences("\n".join(sign + line for line in ["First words.", *lines, "", "Last words."])) == expected


@pytest.mark.parametrize("text, expected", LINES)
@pytest.mark.parametrize("sign", ["", " * ", "// ", "# "])
def test_titles_and_identifiers(text, expected, sign):
    assert licences("\n".join(sign + line for line in ["First words.", *text.split("\n"), "", "Last words."])) == expected


@pytest.mark.parametrize("text", OTHERS)
def test_other_texts_name_no_licence(text):
    assert licences(text) == []


def test_a_gap_holds_a_name_only():
    far = "some very long talk " * 20
    assert licences(BSD.format(f"Neither the name of {far} nor the names of its contributors may")) == ["BSD-2-Clause"]
