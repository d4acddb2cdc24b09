"""Built-in catalogue of full licence texts, standard file headers and one-line notices.

Licences are keyed by SPDX identifier. Long texts are stored in ``license_texts``, and additional
licences can be loaded from a directory of licence files.
"""

import re
from collections.abc import Iterator
from importlib import resources
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.sources.tables import local_table

ALL_RIGHTS_RESERVED_ID = "LicenseRef-All-Rights-Reserved"

# Licence categories, ordered from most to least permissive.
CATEGORIES = ["public-domain", "permissive", "copyleft", "restricted", "proprietary"]

_APPENDIX_PATTERN = "(?s)(?<=END OF TERMS AND CONDITIONS).*"

_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or
substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM,
DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT
OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_ISC_TEMPLATE = """Permission to use, copy, modify, and/or distribute this software for any purpose
with or without fee is hereby granted{condition}.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""

_ISC_CONDITION = """, provided that the above copyright notice and this permission notice appear
in all copies"""

_BSD_TEMPLATE = """Redistribution and use in source and binary forms, with or without modification,
are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of
conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution.

{third_clause}

THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER
IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

_BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its
contributors may be used to endorse or promote products derived from this software without specific
prior written permission."""

_ZLIB = """This software is provided 'as-is', without any express or implied warranty. In no event
will the authors be held liable for any damages arising from the use of this software.

Permission is granted to anyone to use this software for any purpose, including commercial
applications, and to alter it and redistribute it freely, subject to the following restrictions:

1. The origin of this software must not be misrepresented; you must not claim that you wrote the
original software. If you use this software in a product, an acknowledgment in the product
documentation would be appreciated but is not required.

2. Altered source versions must be plainly marked as such, and must not be misrepresented as being
the original software.

3. This notice may not be removed or altered from any source distribution."""

_APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
this file except in compliance with the License. You may obtain a copy of the License at

http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License
is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or
implied. See the License for the specific language governing permissions and limitations under the
License."""

_GPL_HEADER = """This program is free software: you can redistribute it and/or modify it under the
terms of the GNU General Public License as published by the Free Software Foundation, either
version 3 of the License, or (at your option) any later version.

This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without
even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU
General Public License for more details.

You should have received a copy of the GNU General Public License along with this program. If not,
see <https://www.gnu.org/licenses/>."""

_MPL_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License,
v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at
https://mozilla.org/MPL/2.0/."""

LICENSE_TEXTS = {
    "MIT": _MIT,
    "ISC": _ISC_TEMPLATE.format(condition=_ISC_CONDITION),
    "0BSD": _ISC_TEMPLATE.format(condition=""),
    "BSD-2-Clause": _BSD_TEMPLATE.format(third_clause=""),
    "BSD-3-Clause": _BSD_TEMPLATE.format(third_clause=_BSD_THIRD_CLAUSE),
    "Zlib": _ZLIB,
    "Apache-2.0": _APACHE_HEADER,
    "GPL-3.0": _GPL_HEADER,
    "MPL-2.0": _MPL_HEADER,
}

# Creative Commons conditions, keyed by abbreviation.
_CC_CONDITIONS = dict(
    BY="Attribution", SA="ShareAlike", NC="NonCommercial", ND="NoDerivatives"
)

# Fragments combined to form the text before the licence name in a one-line notice.
_SUBJECTS = "", "This work is", "This project is", "This software is", "Content is"
_VERBS = "licensed under", "released under", "distributed under", "available under"
_ARTICLES = "", "the", "a", "the terms of the"


def _versioned_names(name: str, version: str) -> list[str]:
    numbers = dict.fromkeys([version, version.removesuffix(".0")])
    return [
        f"{name} {prefix}{number}"
        for prefix in ("", "v", "version ")
        for number in numbers
    ]


def _iter_licenses() -> Iterator[tuple[str, str, list[str]]]:
    """Yield each licence's identifier, category and common names."""
    yield "MIT", "permissive", ["MIT", "MIT License", "MIT License (MIT)"]
    yield "ISC", "permissive", ["ISC License"]
    yield "0BSD", "permissive", ["BSD Zero Clause License", "Zero-Clause BSD"]
    yield "BSD-2-Clause", "permissive", [
        "BSD 2-Clause License",
        "Simplified BSD License",
    ]
    yield "BSD-3-Clause", "permissive", ["BSD 3-Clause License", "New BSD License"]
    yield "Zlib", "permissive", ["zlib License"]
    yield "Apache-2.0", "permissive", [
        "Apache 2.0",
        *_versioned_names("Apache License", "2.0"),
    ]
    yield "MPL-2.0", "copyleft", [
        "MPL 2.0",
        *_versioned_names("Mozilla Public License", "2.0"),
    ]
    for acronym, variant, version in [
        ("GPL", "", "2.0"),
        ("GPL", "", "3.0"),
        ("LGPL", "Lesser", "2.1"),
        ("LGPL", "Lesser", "3.0"),
        ("AGPL", "Affero", "3.0"),
    ]:
        full_names = _versioned_names(f"GNU {variant} General Public License", version)
        yield f"{acronym}-{version}", "copyleft", full_names + _versioned_names(
            acronym, version
        )
    for code in "BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND":
        full_names = (
            f"Creative Commons {'-'.join(map(_CC_CONDITIONS.get, code.split('-')))} 4.0"
        )
        category = {"BY": "permissive", "BY-SA": "copyleft"}.get(code, "restricted")
        names = [
            f"CC {code} 4.0",
            f"{full_names} License",
            f"{full_names} International License",
        ]
        yield f"CC-{code}-4.0", category, names
    yield "CC0-1.0", "public-domain", ["CC0", "CC0 1.0", "CC0 1.0 Universal"]
    yield "Unlicense", "public-domain", ["Unlicense"]


def _iter_catalogue_entries() -> Iterator[tuple[str, str, str]]:
    yield ALL_RIGHTS_RESERVED_ID, "proprietary", "All rights reserved."
    for license_id, category, names in _iter_licenses():
        for parts in product(_SUBJECTS, _VERBS, _ARTICLES, names):
            yield license_id, category, " ".join(filter(None, parts))
        if license_id in LICENSE_TEXTS:
            for title in ("", *names, *(f"The {name}" for name in names)):
                yield license_id, category, f"{title}\n\n{LICENSE_TEXTS[license_id]}"
        if (
            file := resources.files(__package__) / "license_texts" / f"{license_id}.txt"
        ).is_file():
            text = file.read_text(encoding="utf-8")
            for variant in dict.fromkeys([text, re.sub(_APPENDIX_PATTERN, "", text)]):
                yield license_id, category, variant


def known_licenses(spark: SparkSession) -> DataFrame:
    """Return the built-in catalogue as a DataFrame of ``(license_id, category, text)``."""
    return local_table(
        spark, _iter_catalogue_entries(), "license_id", "category", "text"
    )


def read_licenses(spark: SparkSession, directory: str) -> DataFrame:
    """Read a catalogue from a directory with one text file per licence, named by SPDX identifier.

    The category comes from the built-in licence with the same identifier, or is null if there is
    none. A licence with an appendix after its terms is listed both with and without the appendix.
    """
    license_id = F.regexp_replace(F.col("_metadata.file_name"), r"\.txt$", "")
    category_by_id = F.create_map(
        *(F.lit(part) for entry in _iter_licenses() for part in entry[:2])
    )
    category = F.try_element_at(
        category_by_id, F.regexp_replace(license_id, "-(only|or-later)$", "")
    )
    terms = F.regexp_replace("value", _APPENDIX_PATTERN, "")
    variants = F.explode(F.array_distinct(F.array("value", terms)))
    texts = spark.read.text(directory, wholetext=True).select(
        license_id, category, variants
    )
    return texts.toDF("license_id", "category", "text")
