"""Default templates for licence scanning."""

from __future__ import annotations

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A text template for a licence, which is named by its SPDX identifier.

    Two optional phrases disambiguate similar templates. ``mark`` is a required phrase that must
    appear word for word. ``unless`` is an exclusion clause that indicates a different licence. If
    it is set, ``mark`` is only used to count occurrences of the template, and a text is rejected
    if it contains the exclusion clause for every occurrence.
    """

    license: str
    name: str
    text: str
    mark: str = ""
    unless: str = ""


# Licences to detect by SPDX tag.
_SPDX_IDS = (
    "AGPL-3.0",
    "Apache-2.0",
    "BSD-2-Clause",
    "BSD-3-Clause",
    "CC-BY-4.0",
    "CC-BY-NC-4.0",
    "CC-BY-SA-4.0",
    "CC0-1.0",
    "EPL-2.0",
    "GPL-2.0",
    "GPL-3.0",
    "ISC",
    "LGPL-2.1",
    "LGPL-3.0",
    "MIT",
    "MPL-2.0",
    "Unlicense",
)

_BSD_OPENING = "Redistribution and use"
_BSD_THIRD_CLAUSE = "to endorse or promote products"

# Common one-line licence statements and the opening sentences of the standard notices.
_TEMPLATE_SPECS = (
    ("AGPL-3.0", "statement", "GNU Affero General Public License"),
    ("Apache-2.0", "statement", "Apache License, Version 2.0"),
    (
        "Apache-2.0",
        "notice",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file '
        "except in compliance with the License. You may obtain a copy of the License at",
    ),
    (
        "BSD-2-Clause",
        "notice",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
        _BSD_OPENING,
        _BSD_THIRD_CLAUSE,
    ),
    (
        "BSD-3-Clause",
        "notice",
        "nor the names of its contributors may be used to endorse or promote products derived from "
        "this software without specific prior written permission",
    ),
    ("CC-BY-4.0", "statement", "Creative Commons Attribution 4.0"),
    ("CC-BY-4.0", "abbreviation", "CC BY 4.0"),
    ("CC-BY-NC-4.0", "statement", "Creative Commons Attribution-NonCommercial 4.0"),
    ("CC-BY-NC-4.0", "abbreviation", "CC BY-NC 4.0"),
    ("CC-BY-SA-4.0", "statement", "Creative Commons Attribution-ShareAlike 4.0"),
    ("CC-BY-SA-4.0", "abbreviation", "CC BY-SA 4.0"),
    ("CC0-1.0", "statement", "CC0 1.0 Universal"),
    ("EPL-2.0", "statement", "Eclipse Public License 2.0"),
    ("EPL-2.0", "title", "Eclipse Public License - v 2.0"),
    ("EPL-2.0", "abbreviation", "Eclipse Public License v2.0"),
    ("GPL-2.0", "statement", "GNU General Public License, version 2"),
    ("GPL-3.0", "statement", "GNU General Public License, version 3"),
    (
        "ISC",
        "notice",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
    ),
    ("LicenseRef-All-Rights-Reserved", "statement", "All rights reserved"),
    (
        "LicenseRef-GNU",
        "notice",
        "is free software: you can redistribute it and/or modify it under the terms of the GNU "
        "General Public License as published by the Free Software Foundation",
    ),
    ("LicenseRef-LGPL", "statement", "GNU Lesser General Public License"),
    ("MIT", "statement", "under the MIT License"),
    (
        "MIT",
        "notice",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software",
    ),
    (
        "MPL-2.0",
        "notice",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    (
        "Unlicense",
        "notice",
        "This is free and unencumbered software released into the public domain.",
    ),
)

# Full standard notices, excluding variable parts such as names and postal addresses.
_APACHE = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at
http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in
writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT
WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License.
"""
_MPL = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.
"""
_BSD = """
Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: 1. Redistributions of source code must retain the
above copyright notice, this list of conditions and the following disclaimer. 2. Redistributions in
binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution. {} THIS
SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED
WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR
A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE
LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES
(INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR
PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN
CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF
THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""
_NO_ENDORSEMENT = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse
or promote products derived from this software without specific prior written permission.
"""
_CC0 = """
To the extent possible under law, the author(s) have dedicated all copyright and related and
neighboring rights to this software to the public domain worldwide. This software is distributed
without any warranty. You should have received a copy of the CC0 Public Domain Dedication along with
this software. If not, see <http://creativecommons.org/publicdomain/zero/1.0/>.
"""
_CREATIVE_COMMONS = """
This work is licensed under the Creative Commons {terms} 4.0 International License. To view a copy
of this license, visit http://creativecommons.org/licenses/{code}/4.0/
"""
_EPL = """
This program and the accompanying materials are made available under the terms of the Eclipse Public
License 2.0 which is available at https://www.eclipse.org/legal/epl-2.0/
"""
_GNU = """
This {work} is free software: you can redistribute it and/or modify it under the terms of the
{grant}. This {work} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY;
without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the
{title} for more details. You should have received a copy of the {title} along with this {work}
"""
_ISC = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee
is hereby granted, provided that the above copyright notice and this permission notice appear in all
copies. THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE
OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS
SOFTWARE.
"""
_MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute,
sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions: The above copyright notice and this
permission notice shall be included in all copies or substantial portions of the Software. THE
SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT
LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT.
IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER
LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN
CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""
_UNLICENSE = """
This is free and unencumbered software released into the public domain. Anyone is free to copy,
modify, publish, use, compile, sell, or distribute this software, either in source code form or as a
compiled binary, for any purpose, commercial or non-commercial, and by any means. In jurisdictions
that recognize copyright laws, the author or authors of this software dedicate any and all copyright
interest in the software to the public domain. We make this dedication for the benefit of the public
at large and to the detriment of our heirs and successors. We intend this dedication to be an overt
act of relinquishment in perpetuity of all present and future rights to this software under
copyright law. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED,
INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY,
WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE
SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""


def _build_gnu_templates(
    license_id: str, family: str, version: str, work_type: str = "program"
) -> list[LicenseTemplate]:
    """Build templates for the full GNU header and its grant sentence, which often appears alone."""
    title = f"GNU {family} Public License"
    marker = f"{title} as published by the Free Software Foundation, either version {version} of"
    grant = f"{marker} the License, or (at your option) any later version"
    full_text = _GNU.format(work=work_type, grant=grant, title=title)
    return [
        LicenseTemplate(license_id, "whole", full_text, marker),
        LicenseTemplate(license_id, "grant", grant, marker),
    ]


def _build_cc_template(code: str, terms: str) -> LicenseTemplate:
    full_text = _CREATIVE_COMMONS.format(terms=terms, code=code.lower())
    return LicenseTemplate(f"CC-{code}-4.0", "whole", full_text, f"Commons {terms} 4.0")


TEMPLATES = (
    *(LicenseTemplate(*spec) for spec in _TEMPLATE_SPECS),
    *(
        LicenseTemplate(spdx_id, "tag", f"SPDX-License-Identifier: {spdx_id}")
        for spdx_id in _SPDX_IDS
    ),
    LicenseTemplate("Apache-2.0", "whole", _APACHE, "Apache License"),
    LicenseTemplate(
        "BSD-2-Clause", "whole", _BSD.format(""), _BSD_OPENING, _BSD_THIRD_CLAUSE
    ),
    LicenseTemplate(
        "BSD-3-Clause", "whole", _BSD.format(_NO_ENDORSEMENT), _BSD_THIRD_CLAUSE
    ),
    LicenseTemplate("CC0-1.0", "whole", _CC0),
    LicenseTemplate("EPL-2.0", "whole", _EPL, "EPL-2.0"),
    LicenseTemplate("ISC", "whole", _ISC, "appear in all copies"),
    LicenseTemplate("MIT", "whole", _MIT, "shall be included"),
    LicenseTemplate("MPL-2.0", "whole", _MPL),
    LicenseTemplate("Unlicense", "whole", _UNLICENSE),
    _build_cc_template("BY", "Attribution"),
    _build_cc_template("BY-NC", "Attribution-NonCommercial"),
    _build_cc_template("BY-SA", "Attribution-ShareAlike"),
    *_build_gnu_templates("AGPL-3.0", "Affero General", "3"),
    *_build_gnu_templates("GPL-2.0", "General", "2"),
    *_build_gnu_templates("GPL-3.0", "General", "3"),
    *_build_gnu_templates("LGPL-2.1", "Lesser General", "2.1", "library"),
    *_build_gnu_templates("LGPL-3.0", "Lesser General", "3"),
)
