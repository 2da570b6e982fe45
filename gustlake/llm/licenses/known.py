"""Texts of common short licenses and standard notices, keyed by SPDX identifier.

Long licenses, such as the full GPL, are read from files by ``scan.catalog_from_files``.
"""

from __future__ import annotations

from collections.abc import Iterator

ALL_RIGHTS_RESERVED_ID = "LicenseRef-All-Rights-Reserved"

MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute,
sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or
substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM,
DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT
OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""

ISC_GRANT = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee
is hereby granted"""
ISC_CONDITION = """, provided that the above copyright notice and this permission notice appear in
all copies"""
ISC_DISCLAIMER = """.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE.
"""

BSD_CONDITIONS = """
Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions
   and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of
   conditions and the following disclaimer in the documentation and/or other materials provided
   with the distribution.
"""
BSD_NO_ENDORSEMENT = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to
   endorse or promote products derived from this software without specific prior written
   permission.
"""
BSD_DISCLAIMER = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER
IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""

APACHE_HEADER = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at

http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License
is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or
implied. See the License for the specific language governing permissions and limitations under the
License.
"""

MPL_HEADER = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.
"""

GNU_HEADER = """
This program is free software: you can redistribute it and/or modify it under the terms of the
{name} as published by the Free Software Foundation, either version {version} of the License, or
(at your option) any later version.
"""

# Full license texts and their optional titles.
LICENSE_TEXTS = {
    "MIT": (MIT, ("MIT License", "The MIT License", "The MIT License (MIT)")),
    "ISC": (ISC_GRANT + ISC_CONDITION + ISC_DISCLAIMER, ("ISC License",)),
    "0BSD": (ISC_GRANT + ISC_DISCLAIMER, ("BSD Zero Clause License",)),
    "BSD-2-Clause": (BSD_CONDITIONS + BSD_DISCLAIMER, ("BSD 2-Clause License",)),
    "BSD-3-Clause": (
        BSD_CONDITIONS + BSD_NO_ENDORSEMENT + BSD_DISCLAIMER,
        ("BSD 3-Clause License",),
    ),
    "Apache-2.0": (APACHE_HEADER, ()),
    "MPL-2.0": (MPL_HEADER, ()),
    ALL_RIGHTS_RESERVED_ID: ("All rights reserved.", ()),
}

# Templates for one-line notices, and the names they use for each license besides its identifier.
NOTICE_TEMPLATES = (
    "Distributed under {}",
    "Licensed under {}",
    "Released under {}",
    "This project is licensed under {}",
    "This work is licensed under {}",
)
LICENSE_NAMES = {
    "MIT": ("the MIT License",),
    "ISC": ("the ISC License",),
    "BSD-2-Clause": ("the BSD 2-Clause License",),
    "BSD-3-Clause": ("the BSD 3-Clause License",),
    "Apache-2.0": ("the Apache License, Version 2.0", "the Apache License 2.0"),
    "MPL-2.0": (
        "the Mozilla Public License, Version 2.0",
        "the Mozilla Public License 2.0",
    ),
    "CC0-1.0": ("CC0 1.0 Universal",),
    "Unlicense": ("the Unlicense",),
}
GNU_LICENSES = {
    "GPL-2.0": ("GNU General Public License", "2"),
    "GPL-3.0": ("GNU General Public License", "3"),
    "LGPL-2.1": ("GNU Lesser General Public License", "2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License", "3"),
    "AGPL-3.0": ("GNU Affero General Public License", "3"),
}
CREATIVE_COMMONS = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
CREATIVE_COMMONS_TERMS = {
    "BY": "Attribution",
    "SA": "ShareAlike",
    "ND": "NoDerivatives",
    "NC": "NonCommercial",
}


def _iter_license_names() -> Iterator[tuple[str, tuple[str, ...]]]:
    yield from LICENSE_NAMES.items()
    for family, (name, version) in GNU_LICENSES.items():
        aliases = f"the {name}, version {version}", f"the {name} v{version}", family
        yield f"{family}-only", aliases
        yield f"{family}-or-later", tuple(f"{alias} or later" for alias in aliases)
    for terms in CREATIVE_COMMONS:
        aliases = "-".join(map(CREATIVE_COMMONS_TERMS.get, terms.split("-")))
        yield f"CC-{terms}-4.0", (
            f"a Creative Commons {aliases} 4.0 International License",
        )


def iter_license_texts() -> Iterator[tuple[str, str]]:
    """Yield ``(identifier, text)`` for every built-in license text and notice variant."""
    for identifier, (text, titles) in LICENSE_TEXTS.items():
        for title in ("", *titles):
            yield identifier, f"{title}\n{text}"
    for family, (name, version) in GNU_LICENSES.items():
        yield f"{family}-or-later", GNU_HEADER.format(name=name, version=version)
    for identifier, names in _iter_license_names():
        yield identifier, f"SPDX-License-Identifier: {identifier}"
        for name in (identifier, *names):
            for template in NOTICE_TEMPLATES:
                yield identifier, template.format(name)
