"""Templates for detecting common licenses: full texts, standard headers, names, SPDX tags and URLs.

The long texts are stored verbatim in the `licenses` directory, each named after its SPDX identifier.
"""

from collections.abc import Iterator
from importlib.resources import files
from importlib.resources.abc import Traversable
from itertools import product
from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A reference text and the SPDX identifier of the license it indicates.

    Related licenses can differ by only a word or two, which is well within the tolerance of fuzzy matching. A match
    must therefore also contain every `deciding` phrase word for word.
    """

    license: str
    text: str
    deciding: tuple[str, ...] = ()


# Clauses of the short permissive licenses.
_MIT_GRANT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    'documentation files (the "Software"), to deal in the Software without restriction, including without '
    "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of "
    "the Software, and to permit persons to whom the Software is furnished to do so"
)
_MIT_CONDITION = (
    ", subject to the following conditions: The above copyright notice and this permission notice shall be included "
    "in all copies or substantial portions of the Software"
)
_MIT_DISCLAIMER = (
    'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO '
    "THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE "
    "AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF "
    "CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER "
    "DEALINGS IN THE SOFTWARE."
)
_BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
    "the following conditions are met: Redistributions of source code must retain the above copyright notice, this "
    "list of conditions and the following disclaimer. Redistributions in binary form must reproduce the above "
    "copyright notice, this list of conditions and the following disclaimer in the documentation and/or other "
    "materials provided with the distribution."
)
_BSD_ADVERTISING = (
    "All advertising materials mentioning features or use of this software must display the following "
    "acknowledgement: This product includes software developed by the copyright holder."
)
_BSD_ENDORSEMENT = (
    "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
    "products derived from this software without specific prior written permission."
)
_BSD_DISCLAIMER = (
    'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED '
    "WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR "
    "PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, "
    "INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF "
    "SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY "
    "THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING "
    "IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."
)
_ISC_GRANT = (
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
    "granted"
)
_ISC_CONDITION = ", provided that the above copyright notice and this permission notice appear in all copies"
_ISC_DISCLAIMER = (
    'THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING '
    "ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, "
    "DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, "
    "WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE "
    "USE OR PERFORMANCE OF THIS SOFTWARE."
)
_ZLIB_TEXT = (
    "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held "
    "liable for any damages arising from the use of this software. Permission is granted to anyone to use this "
    "software for any purpose, including commercial applications, and to alter it and redistribute it freely, subject "
    "to the following restrictions: 1. The origin of this software must not be misrepresented; you must not claim "
    "that you wrote the original software. If you use this software in a product, an acknowledgment in the product "
    "documentation would be appreciated but is not required. 2. Altered source versions must be plainly marked as "
    "such, and must not be misrepresented as being the original software. 3. This notice may not be removed or "
    "altered from any source distribution."
)
_UNLICENSE_OPENING = (
    "This is free and unencumbered software released into the public domain."
)

# Standard source file headers.
_APACHE_OPENING = (
    'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance '
    "with the License. You may obtain a copy of the License at"
)
_APACHE_HEADER = (
    f"{_APACHE_OPENING} http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in "
    'writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR '
    "CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing "
    "permissions and limitations under the License."
)
_MPL_HEADER = (
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
    "distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."
)
_GNU_HEADER = (
    "is free software; you can redistribute it and/or modify it under the terms of the {name} as published by the "
    "Free Software Foundation; either version {version} of the License, or (at your option) any later version."
)

# Names and versions of the GNU licenses, keyed by abbreviation.
_GNU_LICENSES = {
    "GPL": (("GNU General Public License",), ("1.0", "2.0", "3.0")),
    "LGPL": (
        tuple(
            f"{variant} General Public License"
            for variant in ("GNU Lesser", "GNU Library", "Lesser GNU")
        ),
        ("2.0", "2.1", "3.0"),
    ),
    "AGPL": (
        ("GNU Affero General Public License", "Affero GNU General Public License"),
        ("3.0",),
    ),
    "GFDL": (("GNU Free Documentation License",), ("1.2", "1.3")),
}
# Other licenses identified by name and version.
_VERSIONED_LICENSES = {
    "Apache": ("Apache License", ("2.0",)),
    "BSL": ("Boost Software License", ("1.0",)),
    "EPL": ("Eclipse Public License", ("1.0", "2.0")),
    "MPL": ("Mozilla Public License", ("1.1", "2.0")),
}
_CREATIVE_COMMONS_LICENSES = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
_CREATIVE_COMMONS_VERSIONS = ("2.0", "2.5", "3.0", "4.0")
_OTHER_MENTIONS = {
    "Apache-2.0": ("Apache 2.0 License", "apache.org/licenses/LICENSE-2.0"),
    "BSD-2-Clause": ("BSD 2-Clause License", "2-Clause BSD License"),
    "BSD-3-Clause": ("BSD 3-Clause License", "3-Clause BSD License"),
    "CC0-1.0": ("CC0 1.0 Universal", "creativecommons.org/publicdomain/zero/1.0"),
    "MIT": (
        "under the MIT License",
        "under the terms of the MIT License",
        "opensource.org/licenses/MIT",
    ),
}
# AGPL-3.0 contains nearly all of the GPL-3.0 text, but not the heading of its section 13.
_FULL_TEXT_DISTINGUISHING_PHRASES = {
    "GPL-3.0": ("Use with the GNU Affero General Public License",)
}


def load_license_templates(directory: Traversable) -> list[LicenseTemplate]:
    """Load a template from each `<identifier>.txt` file in a local directory, such as the SPDX license list."""
    texts = {
        path.name[:-4]: path.read_text("utf-8")
        for path in directory.iterdir()
        if path.name.endswith(".txt")
    }
    return [
        LicenseTemplate(name, text, _FULL_TEXT_DISTINGUISHING_PHRASES.get(name, ()))
        for name, text in sorted(texts.items())
    ]


def _iter_permissive_templates() -> Iterator[LicenseTemplate]:
    endorsement = "endorse or promote"
    advertising = "All advertising materials"
    bsd_templates = (
        LicenseTemplate("BSD-2-Clause", _BSD_CONDITIONS),
        LicenseTemplate(
            "BSD-3-Clause", f"{_BSD_CONDITIONS} {_BSD_ENDORSEMENT}", (endorsement,)
        ),
        LicenseTemplate(
            "BSD-4-Clause",
            f"{_BSD_CONDITIONS} {_BSD_ADVERTISING} {_BSD_ENDORSEMENT}",
            (advertising,),
        ),
    )
    yield from bsd_templates
    yield from (
        template._replace(text=f"{template.text} {_BSD_DISCLAIMER}")
        for template in bsd_templates
    )
    yield LicenseTemplate("MIT", _MIT_GRANT)
    yield LicenseTemplate(
        "MIT",
        f"{_MIT_GRANT}{_MIT_CONDITION}. {_MIT_DISCLAIMER}",
        ("shall be included",),
    )
    yield LicenseTemplate(
        "MIT-0", f"{_MIT_GRANT}. {_MIT_DISCLAIMER}", ("to do so. THE SOFTWARE",)
    )
    yield LicenseTemplate("ISC", f"{_ISC_GRANT}{_ISC_CONDITION}")
    yield LicenseTemplate(
        "ISC",
        f"{_ISC_GRANT}{_ISC_CONDITION}. {_ISC_DISCLAIMER}",
        ("appear in all copies",),
    )
    yield LicenseTemplate(
        "0BSD", f"{_ISC_GRANT}. {_ISC_DISCLAIMER}", ("hereby granted. THE SOFTWARE",)
    )
    yield LicenseTemplate("Zlib", _ZLIB_TEXT)
    yield LicenseTemplate("Unlicense", _UNLICENSE_OPENING)


def _iter_header_templates() -> Iterator[LicenseTemplate]:
    yield LicenseTemplate(
        "Apache-2.0", _APACHE_OPENING, ("Apache License, Version 2.0",)
    )
    yield LicenseTemplate(
        "Apache-2.0", _APACHE_HEADER, ("Apache License, Version 2.0",)
    )
    yield LicenseTemplate("MPL-2.0", _MPL_HEADER, ("Mozilla Public License", "v. 2.0"))
    for abbreviation, (names, versions) in _GNU_LICENSES.items():
        for name, full_version in product(names, versions):
            license = f"{abbreviation}-{full_version}"
            version = full_version.removesuffix(".0")
            name_phrase = f"{name} as published"
            yield LicenseTemplate(
                license,
                _GNU_HEADER.format(name=name, version=version),
                (name_phrase, f"version {version} of"),
            )
            for suffix in (
                f"Foundation; either version {version}",
                f"Foundation, version {version}",
            ):
                yield LicenseTemplate(
                    license,
                    f"{name_phrase} by the Free Software {suffix}",
                    (name_phrase, suffix),
                )


def _iter_license_mentions() -> Iterator[tuple[str, str]]:
    for abbreviation, (names, versions) in _GNU_LICENSES.items():
        for full_version in versions:
            license, version = (
                f"{abbreviation}-{full_version}",
                full_version.removesuffix(".0"),
            )
            suffixes = (f"version {version}", f"v{version}", full_version)
            yield from (
                (license, f"{name} {suffix}")
                for name, suffix in product([*names, f"GNU {abbreviation}"], suffixes)
            )
            yield from (
                (license, f"{prefix} {abbreviation}v{version}")
                for prefix in ("under the", "licensed under")
            )
            yield license, f"gnu.org/licenses/{license}"
    for abbreviation, (name, versions) in _VERSIONED_LICENSES.items():
        for version, prefix in product(versions, ("", "v", "v. ", "Version ")):
            yield f"{abbreviation}-{version}", f"{name} {prefix}{version}"
    for (terms, name), version in product(
        _CREATIVE_COMMONS_LICENSES.items(), _CREATIVE_COMMONS_VERSIONS
    ):
        legacy_name = name.replace("ShareAlike", "Share Alike").replace(
            "NoDerivatives", "NoDerivs"
        )
        titles = (
            f"Creative Commons {spelling}"
            for spelling in dict.fromkeys([name, legacy_name])
        )
        for prefix in (f"CC {terms}", f"creativecommons.org/licenses/{terms}", *titles):
            yield f"CC-{terms}-{version}", f"{prefix} {version}"
    yield from (
        (license, text) for license, texts in _OTHER_MENTIONS.items() for text in texts
    )


def _iter_builtin_templates() -> Iterator[LicenseTemplate]:
    passages = [
        *load_license_templates(files(__package__) / "licenses"),
        *_iter_permissive_templates(),
        *_iter_header_templates(),
    ]
    phrases = list(_iter_license_mentions())
    licenses = sorted({license for license, *_ in passages + phrases})
    phrases += [
        (license, f"SPDX-License-Identifier: {license}") for license in licenses
    ]
    phrases.append(("LicenseRef-All-Rights-Reserved", "All rights reserved"))
    yield from passages
    yield from (LicenseTemplate(license, text, (text,)) for license, text in phrases)


TEMPLATES = tuple(_iter_builtin_templates())
