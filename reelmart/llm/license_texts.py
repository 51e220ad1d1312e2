"""Reference texts and notices for common licences, identified by SPDX id."""

from __future__ import annotations

from typing import NamedTuple


class Template(NamedTuple):
    """A reference text for a ``license``, along with its reuse ``terms``.

    Short notices are mostly generic boilerplate, so a match must contain the ``required`` words.
    """

    license: str
    terms: str
    text: str
    required: str = ""


MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES
OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN
CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted, provided that the above copyright notice and this permission notice
appear in all copies. THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH
REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT
SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY
DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""

BSD = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the
distribution.
{third_clause}
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER
IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF
THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors
may be used to endorse or promote products derived from this software without specific prior written
permission."""

APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
this file except in compliance with the License. You may obtain a copy of the License at
http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is
distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or
implied. See the License for the specific language governing permissions and limitations under the
License."""

MOZILLA_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License,
v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at
https://mozilla.org/MPL/2.0/."""

GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the
terms of the {name} as published by the Free Software Foundation, either version {version} of the
License, or (at your option) any later version. This program is distributed in the hope that it will
be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS
FOR A PARTICULAR PURPOSE. See the {name} for more details. You should have received a copy of the
{name} along with this program."""

GNU_LICENSES = (
    ("GPL-2.0", "GNU General Public License", "2"),
    ("GPL-3.0", "GNU General Public License", "3"),
    ("LGPL-2.1", "GNU Lesser General Public License", "2.1"),
    ("LGPL-3.0", "GNU Lesser General Public License", "3"),
    ("AGPL-3.0", "GNU Affero General Public License", "3"),
)

CREATIVE_COMMONS = (
    ("BY", "Attribution", "permissive"),
    ("BY-SA", "Attribution-ShareAlike", "copyleft"),
    ("BY-ND", "Attribution-NoDerivatives", "restricted"),
    ("BY-NC", "Attribution-NonCommercial", "restricted"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike", "restricted"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives", "restricted"),
)

# Phrases that precede the licence name in a one-sentence notice.
NOTICE_OPENINGS = ("Licensed under", "Released under", "This work is licensed under")


def _build_license_templates(
    spdx_id: str, terms: str, names: list[str], *texts: str
) -> list[Template]:
    notices = [
        Template(spdx_id, terms, f"{opening} {name}.", " ".join(name.split()[:2]))
        for name in names
        for opening in NOTICE_OPENINGS
    ]
    tag = Template(
        spdx_id, terms, f"SPDX-License-Identifier: {spdx_id}", f"Identifier: {spdx_id}"
    )
    return [*notices, tag, *(Template(spdx_id, terms, text) for text in texts)]


def common_templates() -> list[Template]:
    """Return the notices, SPDX tags, headers and short full texts of about twenty licences."""
    two_clauses, three_clauses = (
        BSD.format(third_clause=x) for x in ("", BSD_THIRD_CLAUSE)
    )
    unlicense = (
        "This is free and unencumbered software released into the public domain."
    )
    templates = [
        *_build_license_templates("MIT", "permissive", ["the MIT License"], MIT),
        *_build_license_templates("ISC", "permissive", ["the ISC License"], ISC),
        *_build_license_templates(
            "BSD-2-Clause", "permissive", ["the BSD 2-Clause License"], two_clauses
        ),
        *_build_license_templates(
            "BSD-3-Clause", "permissive", ["the BSD 3-Clause License"], three_clauses
        ),
        *_build_license_templates(
            "Apache-2.0",
            "permissive",
            ["the Apache License, Version 2.0"],
            APACHE_HEADER,
        ),
        *_build_license_templates(
            "MPL-2.0", "copyleft", ["the Mozilla Public License 2.0"], MOZILLA_HEADER
        ),
        *_build_license_templates(
            "Unlicense", "public domain", ["the Unlicense"], unlicense
        ),
        *_build_license_templates("CC0-1.0", "public domain", ["CC0 1.0 Universal"]),
        *_build_license_templates(
            "LicenseRef-All-Rights-Reserved", "restricted", [], "All rights reserved."
        ),
    ]
    for spdx_id, name, version in GNU_LICENSES:
        header = GNU_HEADER.format(name=name, version=version)
        templates += _build_license_templates(
            spdx_id, "copyleft", [f"the {name}, version {version}"], header
        )
    for code, name, terms in CREATIVE_COMMONS:
        names = [
            f"CC {code} 4.0",
            f"a Creative Commons {name} 4.0 International License",
        ]
        templates += _build_license_templates(f"CC-{code}-4.0", terms, names)
    return templates
