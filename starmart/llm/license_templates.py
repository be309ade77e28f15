"""Templates for detecting common licenses from their full texts, headers and notices."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseTemplate:
    """One text variant of a license. A match must include every word in `key_words`.

    Use keywords only where they alone distinguish a template from a similar one, such as a name or
    version. Most longer texts need none, so a single edit cannot prevent them from matching.

    `grant` is an excerpt of `text` that is often quoted on its own. It is sufficient for a match,
    but coverage is still computed as a fraction of the full text.
    """

    license: str
    key_words: str
    text: str
    grant: str = ""


_MIT_PERMISSION = """
    Permission is hereby granted, free of charge, to any person obtaining a copy of this software
    and associated documentation files (the "Software"), to deal in the Software without
    restriction, including without limitation the rights to use, copy, modify, merge, publish,
    distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
    Software is furnished to do so,"""

_MIT_CONDITION = """
    subject to the following conditions: The above copyright notice and this permission notice shall
    be included in all copies or substantial portions of the Software."""

_MIT_DISCLAIMER = """
    THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING
    BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
    NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM,
    DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
    OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_ISC_PERMISSION = """
    Permission to use, copy, modify, and/or distribute this software for any purpose with or without
    fee is hereby granted,"""

_ISC_CONDITION = """
    provided that the above copyright notice and this permission notice appear in all copies."""

_ISC_DISCLAIMER = """
    THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
    SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
    AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
    WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
    NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE
    OF THIS SOFTWARE."""

_BSD_1 = """
    Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met: Redistributions of source code must retain the
    above copyright notice, this list of conditions and the following disclaimer."""

_BSD_SECOND_CLAUSE = """
    Redistributions in binary form must reproduce the above copyright notice, this list of
    conditions and the following disclaimer in the documentation and/or other materials provided
    with the distribution."""

_BSD_THIRD_CLAUSE = """
    Neither the name of the copyright holder nor the names of its contributors may be used to
    endorse or promote products derived from this software without specific prior written
    permission."""

_BSD_DISCLAIMER = """
    THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
    IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
    FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
    CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR
    CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
    SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY
    THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR
    OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE
    POSSIBILITY OF SUCH DAMAGE."""

_APACHE = """
    Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except
    in compliance with the License. You may obtain a copy of the License at"""

_GNU = """
    is free software: you can redistribute it and/or modify it under the terms of the GNU {kind}
    General Public License as published by the Free Software Foundation, either version {version} of
    the License"""

_MOZILLA = """
    This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy
    of the MPL was not distributed with this file, You can obtain one at"""

_ZLIB_DISCLAIMER = """
    This software is provided 'as-is', without any express or implied warranty. In no event will the
    authors be held liable for any damages arising from the use of this software."""

_ZLIB = """
    Permission is granted to anyone to use this software for any purpose, including commercial
    applications, and to alter it and redistribute it freely, subject to the following restrictions:
    The origin of this software must not be misrepresented; you must not claim that you wrote the
    original software."""

_ZLIB_REMAINDER = """
    If you use this software in a product, an acknowledgment in the product documentation would be
    appreciated but is not required. Altered source versions must be plainly marked as such, and
    must not be misrepresented as being the original software. This notice may not be removed or
    altered from any source distribution."""

_BOOST = """
    Permission is hereby granted, free of charge, to any person or organization obtaining a copy of
    the software and accompanying documentation covered by this license (the "Software") to use,
    reproduce, display, distribute, execute, and transmit the Software, and to prepare derivative
    works of the Software"""

_BOOST_REMAINDER = """
    and to permit third-parties to whom the Software is furnished to do so, all subject to the
    following: The copyright notices in the Software and this entire statement, including the above
    license grant, this restriction and the following disclaimer, must be included in all copies of
    the Software, in whole or in part, and all derivative works of the Software, unless such copies
    or derivative works are solely in the form of machine-executable object code generated by a
    source language processor. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND,
    EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR
    A PARTICULAR PURPOSE, TITLE AND NON-INFRINGEMENT. IN NO EVENT SHALL THE COPYRIGHT HOLDERS OR
    ANYONE DISTRIBUTING THE SOFTWARE BE LIABLE FOR ANY DAMAGES OR OTHER LIABILITY, WHETHER IN
    CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE
    OR OTHER DEALINGS IN THE SOFTWARE."""

_CC0 = "has waived all copyright and related or neighboring rights to"

_UNLICENSE = "This is free and unencumbered software released into the public domain."

_UNLICENSE_REMAINDER = """
    Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either
    in source code form or as a compiled binary, for any purpose, commercial or non-commercial, and
    by any means. In jurisdictions that recognize copyright laws, the author or authors of this
    software dedicate any and all copyright interest in the software to the public domain. We make
    this dedication for the benefit of the public at large and to the detriment of our heirs and
    successors. We intend this dedication to be an overt act of relinquishment in perpetuity of all
    present and future rights to this software under copyright law. THE SOFTWARE IS PROVIDED "AS
    IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
    WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT
    SHALL THE AUTHORS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF
    CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE
    OR OTHER DEALINGS IN THE SOFTWARE. For more information, please refer to http://unlicense.org"""

_MIT = _MIT_PERMISSION + _MIT_CONDITION
_ISC = _ISC_PERMISSION + _ISC_CONDITION
_BSD_2 = _BSD_1 + _BSD_SECOND_CLAUSE
_BSD_3 = _BSD_2 + _BSD_THIRD_CLAUSE

# SPDX identifier without its suffix, the word before "General Public License", and the version.
_GNU_LICENSES = (
    ("GPL-2.0", "", "2"),
    ("GPL-3.0", "", "3"),
    ("LGPL-2.1", "Lesser", "2.1"),
    ("LGPL-3.0", "Lesser", "3"),
    ("AGPL-3.0", "Affero", "3"),
)

# Maps each Creative Commons license abbreviation to its full name.
_CREATIVE_COMMONS_LICENSES = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
_CREATIVE_COMMONS_VERSIONS = ("2.0", "2.5", "3.0", "4.0")

_GRANT_TEMPLATES = (
    LicenseTemplate("MIT", "", _MIT + _MIT_DISCLAIMER, _MIT),
    LicenseTemplate("ISC", "", _ISC + _ISC_DISCLAIMER, _ISC),
    LicenseTemplate("BSD-2-Clause", "", _BSD_2 + _BSD_DISCLAIMER, _BSD_2),
    LicenseTemplate("BSD-3-Clause", "", _BSD_3 + _BSD_DISCLAIMER, _BSD_3),
    # These three each omit one clause of a license above, and would otherwise be misclassified.
    LicenseTemplate("MIT-0", "", _MIT_PERMISSION + _MIT_DISCLAIMER),
    LicenseTemplate("0BSD", "", _ISC_PERMISSION + _ISC_DISCLAIMER),
    LicenseTemplate("BSD-1-Clause", "", _BSD_1 + _BSD_DISCLAIMER),
    LicenseTemplate("Apache-2.0", "Apache 2.0", _APACHE),
    LicenseTemplate("MPL-2.0", "2.0", _MOZILLA),
    LicenseTemplate("Zlib", "", _ZLIB_DISCLAIMER + _ZLIB + _ZLIB_REMAINDER, _ZLIB),
    LicenseTemplate("BSL-1.0", "", f"{_BOOST},{_BOOST_REMAINDER}", _BOOST),
    LicenseTemplate("CC0-1.0", "waived", _CC0),
    LicenseTemplate("Unlicense", "", _UNLICENSE + _UNLICENSE_REMAINDER, _UNLICENSE),
    *(
        LicenseTemplate(
            spdx_id, f"{kind} {version}", _GNU.format(kind=kind, version=version)
        )
        for spdx_id, kind, version in _GNU_LICENSES
    ),
)

# License names as they appear in one-line notices.
_NAME_TEMPLATES = (
    LicenseTemplate("MIT", "MIT License", "the MIT License"),
    LicenseTemplate("ISC", "ISC License", "the ISC License"),
    LicenseTemplate("BSD-2-Clause", "BSD 2", "the BSD 2-Clause License"),
    LicenseTemplate("BSD-3-Clause", "BSD 3", "the BSD 3-Clause License"),
    LicenseTemplate("Apache-2.0", "Apache 2.0", "the Apache License, Version 2.0"),
    LicenseTemplate(
        "MPL-2.0", "Mozilla 2.0", "the Mozilla Public License, Version 2.0"
    ),
    LicenseTemplate("EPL-1.0", "Eclipse 1.0", "the Eclipse Public License 1.0"),
    LicenseTemplate("EPL-2.0", "Eclipse 2.0", "the Eclipse Public License 2.0"),
    LicenseTemplate("BSL-1.0", "Boost 1.0", "the Boost Software License, Version 1.0"),
    LicenseTemplate("Zlib", "zlib License", "the zlib License"),
    LicenseTemplate(
        "GFDL-1.3", "GNU Documentation 1.3", "the GNU Free Documentation License 1.3"
    ),
    LicenseTemplate("CC0-1.0", "CC0 1.0", "CC0 1.0"),
    *(
        LicenseTemplate(spdx_id, spdx_id, spdx_id)
        for spdx_id in ("Apache-2.0", "MPL-2.0", "EPL-1.0", "EPL-2.0")
    ),
    *(LicenseTemplate(spdx_id, spdx_id, spdx_id) for spdx_id, _, _ in _GNU_LICENSES),
    *(
        LicenseTemplate(
            spdx_id,
            f"{kind} {version}",
            f"the GNU {kind} General Public License, version {version}",
        )
        for spdx_id, kind, version in _GNU_LICENSES
    ),
    *(
        LicenseTemplate(f"CC-{short_name}-{version}", text, text)
        for short_name, full_name in _CREATIVE_COMMONS_LICENSES.items()
        for version in _CREATIVE_COMMONS_VERSIONS
        for text in (
            f"CC {short_name} {version}",
            f"Creative Commons {full_name} {version}",
        )
    ),
)

TEMPLATES = (
    *_GRANT_TEMPLATES,
    *(
        LicenseTemplate(
            template.license, template.key_words, f"{verb} under {template.text}"
        )
        for template in _NAME_TEMPLATES
        for verb in ("Licensed", "Released")
    ),
    *(
        LicenseTemplate(
            spdx_id, f"SPDX {spdx_id}", f"SPDX-License-Identifier: {spdx_id}"
        )
        for spdx_id in dict.fromkeys(
            template.license for template in (*_GRANT_TEMPLATES, *_NAME_TEMPLATES)
        )
    ),
    LicenseTemplate("all-rights-reserved", "reserved", "All rights reserved"),
)
