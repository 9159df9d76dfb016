"""Text templates for common public licenses and their notices, labelled with SPDX identifiers."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A license text. ``required`` lists the words a match must contain to distinguish it from similar licenses."""

    license: str
    category: str
    text: str
    required: str = ""


_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies."""

_BSD_TWO_CLAUSES = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: Redistributions of source code must retain the above copyright notice,
this list of conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright
notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution."""

_BSD_THIRD_CLAUSE = """Neither the name of the copyright holder nor the names of its contributors may be used to endorse
or promote products derived from this software without specific prior written permission."""

_APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at. Unless required by applicable law or agreed to in
writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF
ANY KIND, either express or implied."""

_GNU = """This program is free software: you can redistribute it and/or modify it under the terms of the {name} as
published by the Free Software Foundation, either version {version} of the License, or (at your option) any later
version."""

_MOZILLA = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
was not distributed with this file, You can obtain one at"""

_UNLICENSE = "This is free and unencumbered software released into the public domain."

# (SPDX identifier, variant, version)
_GNU_LICENSES = (
    ("GPL-2.0", "", "2"),
    ("GPL-3.0", "", "3"),
    ("LGPL-2.1", "Lesser", "2.1"),
    ("LGPL-3.0", "Lesser", "3"),
    ("AGPL-3.0", "Affero", "3"),
)

# (abbreviation, full name, category)
_CREATIVE_COMMONS_LICENSES = (
    ("BY", "Attribution", "permissive"),
    ("BY-SA", "Attribution-ShareAlike", "copyleft"),
    ("BY-ND", "Attribution-NoDerivatives", "restricted"),
    ("BY-NC", "Attribution-NonCommercial", "restricted"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike", "restricted"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives", "restricted"),
)


def _notice_template(
    spdx_id: str, category: str, title: str, required: str
) -> LicenseTemplate:
    return LicenseTemplate(spdx_id, category, f"Licensed under {title}", required)


def _gnu_templates(spdx_id: str, variant: str, version: str) -> list[LicenseTemplate]:
    title = f"GNU {variant} General Public License"
    required = f"GNU {variant} {version}"
    return [
        LicenseTemplate(
            spdx_id, "copyleft", _GNU.format(name=title, version=version), required
        ),
        _notice_template(
            spdx_id, "copyleft", f"the {title}, version {version}", required
        ),
    ]


def _creative_commons_templates(
    abbreviation: str, full_name: str, category: str
) -> list[LicenseTemplate]:
    return [
        _notice_template(f"CC-{abbreviation}-{version}", category, title, title)
        for version in ("3.0", "4.0")
        for title in (
            f"CC {abbreviation} {version}",
            f"Creative Commons {full_name} {version}",
        )
    ]


TEMPLATES = (
    LicenseTemplate("MIT", "permissive", _MIT),
    _notice_template("MIT", "permissive", "the MIT License", "MIT"),
    LicenseTemplate("ISC", "permissive", _ISC),
    LicenseTemplate("BSD-2-Clause", "permissive", _BSD_TWO_CLAUSES),
    _notice_template("BSD-2-Clause", "permissive", "the BSD 2-Clause License", "BSD 2"),
    LicenseTemplate(
        "BSD-3-Clause",
        "permissive",
        f"{_BSD_TWO_CLAUSES} {_BSD_THIRD_CLAUSE}",
        "endorse",
    ),
    _notice_template("BSD-3-Clause", "permissive", "the BSD 3-Clause License", "BSD 3"),
    LicenseTemplate("Apache-2.0", "permissive", _APACHE, "Apache"),
    _notice_template(
        "Apache-2.0", "permissive", "the Apache License, Version 2.0", "Apache 2"
    ),
    LicenseTemplate("MPL-2.0", "copyleft", _MOZILLA, "Mozilla 2"),
    _notice_template(
        "MPL-2.0", "copyleft", "the Mozilla Public License 2.0", "Mozilla 2"
    ),
    *(template for entry in _GNU_LICENSES for template in _gnu_templates(*entry)),
    *(
        template
        for entry in _CREATIVE_COMMONS_LICENSES
        for template in _creative_commons_templates(*entry)
    ),
    LicenseTemplate("Unlicense", "public-domain", _UNLICENSE, "unencumbered"),
    _notice_template("CC0-1.0", "public-domain", "CC0 1.0", "CC0"),
    LicenseTemplate(
        "LicenseRef-All-Rights-Reserved",
        "restricted",
        "All rights reserved.",
        "All rights reserved",
    ),
)

# Maps equivalent words in license notices to their canonical form.
SYNONYMS = {
    "available": "licensed",
    "distributed": "licensed",
    "licence": "license",
    "licenced": "licensed",
    "released": "licensed",
    "v": "version",
}
