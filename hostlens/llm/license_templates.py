"""Default license templates for the license scanner, labeled with their SPDX identifiers."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """Reference text for a ``license``. A match must contain ``required``, which distinguishes similar licenses."""

    license: str
    text: str
    required: str = ""


# Sections of the short licenses and standard notices for the long ones, as published by their stewards.
_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software."""

_MIT_DISCLAIMER = """THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT
LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL
THE {parties} BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE,
ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies."""

_ISC_DISCLAIMER = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY
SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR
PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE
USE OR PERFORMANCE OF THIS SOFTWARE."""

_BSD_TWO_CLAUSES = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: 1. Redistributions of source code must retain the above copyright
notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above
copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials
provided with the distribution."""

_BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""

_BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A
PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT,
INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF
SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY
OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

_APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless
required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS"
BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License."""

_GNU = """This program is free software: you can redistribute it and/or modify it under the terms of the {name} as
published by the Free Software Foundation, either version {version} of the License, or (at your option) any later
version."""

_MOZILLA = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""

_UNLICENSE = """This is free and unencumbered software released into the public domain. Anyone is free to copy, modify,
publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any
purpose, commercial or non-commercial, and by any means."""

_UNLICENSE_DEDICATION = """In jurisdictions that recognize copyright laws, the author or authors of this software
dedicate any and all copyright interest in the software to the public domain. We make this dedication for the benefit of
the public at large and to the detriment of our heirs and successors. We intend this dedication to be an overt act of
relinquishment in perpetuity of all present and future rights to this software under copyright law."""

_UNLICENSE_LINK = "For more information, please refer to https://unlicense.org/"

# The name and version of each GNU license.
_GNU_LICENSES = {
    "GPL-2.0": ("GNU General Public License", "2"),
    "GPL-3.0": ("GNU General Public License", "3"),
    "LGPL-2.1": ("GNU Lesser General Public License", "2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License", "3"),
    "AGPL-3.0": ("GNU Affero General Public License", "3"),
}

# License names as they appear in one-line notices such as "Licensed under ...".
_LICENSE_NAMES = {
    "MIT": "the MIT License",
    "ISC": "the ISC License",
    "BSD-2-Clause": "the BSD 2-Clause License",
    "BSD-3-Clause": "the BSD 3-Clause License",
    "Apache-2.0": "the Apache License, Version 2.0",
    "MPL-2.0": "the Mozilla Public License, version 2.0",
    "CC0-1.0": "CC0 1.0",
    **{
        spdx: f"the {name}, version {version}"
        for spdx, (name, version) in _GNU_LICENSES.items()
    },
    **{
        f"CC-BY{terms}-4.0": f"CC BY{terms} 4.0"
        for terms in ("", "-SA", "-ND", "-NC", "-NC-SA", "-NC-ND")
    },
}

STANDARD_TEMPLATES = (
    # Opening sections get their own identifiers so that a partial text is not reported as the full license.
    LicenseTemplate("LicenseRef-MIT-Opening", _MIT),
    LicenseTemplate("LicenseRef-ISC-Opening", _ISC),
    LicenseTemplate("LicenseRef-BSD-2-Clause-Opening", _BSD_TWO_CLAUSES),
    LicenseTemplate(
        "LicenseRef-BSD-3-Clause-Opening",
        f"{_BSD_TWO_CLAUSES} {_BSD_THIRD_CLAUSE}",
        "endorse or promote",
    ),
    LicenseTemplate("LicenseRef-Unlicense-Opening", _UNLICENSE),
    LicenseTemplate(
        "MIT",
        f"{_MIT} {_MIT_DISCLAIMER.format(parties='AUTHORS OR COPYRIGHT HOLDERS')}",
    ),
    # These disclaimers make up most of the text and also appear in other licenses, so require a phrase from the terms.
    LicenseTemplate("ISC", f"{_ISC} {_ISC_DISCLAIMER}", "granted"),
    LicenseTemplate(
        "BSD-2-Clause", f"{_BSD_TWO_CLAUSES} {_BSD_DISCLAIMER}", "reproduce"
    ),
    LicenseTemplate(
        "BSD-3-Clause",
        f"{_BSD_TWO_CLAUSES} {_BSD_THIRD_CLAUSE} {_BSD_DISCLAIMER}",
        "endorse or promote",
    ),
    LicenseTemplate("Apache-2.0", _APACHE, "Apache"),
    LicenseTemplate("MPL-2.0", _MOZILLA, "Mozilla"),
    LicenseTemplate(
        "Unlicense",
        f"{_UNLICENSE} {_UNLICENSE_DEDICATION} {_MIT_DISCLAIMER.format(parties='AUTHORS')} {_UNLICENSE_LINK}",
    ),
    LicenseTemplate(
        "LicenseRef-All-Rights-Reserved", "All rights reserved", "All rights reserved"
    ),
    *(
        LicenseTemplate(
            spdx, _GNU.format(name=name, version=version), f"version {version}"
        )
        for spdx, (name, version) in _GNU_LICENSES.items()
    ),
    *(
        LicenseTemplate(spdx, f"{verb} under {name}", name.removeprefix("the "))
        for spdx, name in _LICENSE_NAMES.items()
        for verb in ("Licensed", "Released")
    ),
)
