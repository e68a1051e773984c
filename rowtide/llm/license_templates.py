"""Templates for license detection: standard notices, SPDX tags, and the terms of short licenses."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """One text variant of a license.

    ``marks`` holds its most distinctive keywords. The first should be rare, and must occur exactly once in ``text``.
    ``needs_marks`` requires every keyword to align. Use it when only the keywords, such as a name and version,
    distinguish the template from another license's. License terms match on coverage alone, whichever words differ.
    """

    license: str
    category: str
    marks: str
    text: str
    needs_marks: bool = True


# Ordered from least to most restrictive.
CATEGORIES = (
    "public_domain",
    "permissive",
    "copyleft",
    "non_commercial",
    "proprietary",
)

_BSD_CONDITIONS = """
    Redistribution and use in source and binary forms, with or without modification, are permitted provided that
    the following conditions are met: Redistributions of source code must retain the above copyright notice, this
    list of conditions and the following disclaimer. Redistributions in binary form must reproduce the above
    copyright notice, this list of conditions and the following disclaimer in the documentation and/or other
    materials provided with the distribution.
"""
_BSD_ENDORSEMENT = """
    Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
    products derived from this software without specific prior written permission.
"""
_MIT_TERMS = """
    Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
    documentation files (the "Software"), to deal in the Software without restriction, including without limitation
    the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and
    to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above
    copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.
"""
_ISC_TERMS = """
    Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
    granted, provided that the above copyright notice and this permission notice appear in all copies.
"""
_APACHE_HEADER = """
    Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance
    with the License. You may obtain a copy of the License at
"""
_MOZILLA_HEADER = "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."
_UNLICENSE = "This is free and unencumbered software released into the public domain."

# GNU licenses as (SPDX identifier, name qualifier, version).
_GNU_LICENSES = (
    ("GPL-2.0", "", "2"),
    ("GPL-3.0", "", "3"),
    ("LGPL-2.1", "Lesser", "2.1"),
    ("LGPL-3.0", "Lesser", "3"),
    ("AGPL-3.0", "Affero", "3"),
)
# Creative Commons licenses as (code, name, category).
_CREATIVE_COMMONS_LICENSES = (
    ("BY", "Attribution", "permissive"),
    ("BY-SA", "Attribution-ShareAlike", "copyleft"),
    ("BY-ND", "Attribution-NoDerivatives", "proprietary"),
    ("BY-NC", "Attribution-NonCommercial", "non_commercial"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike", "non_commercial"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives", "proprietary"),
)


def _build_gnu_templates(
    spdx_id: str, qualifier: str, version: str
) -> list[LicenseTemplate]:
    name = f"GNU {qualifier} General Public License"
    header = f"under the terms of the {name} as published by the Free Software Foundation, either version {version}"
    return [
        LicenseTemplate(
            spdx_id,
            "copyleft",
            f"GNU {qualifier} {version}",
            f"licensed under the {name}, version {version}",
        ),
        LicenseTemplate(spdx_id, "copyleft", f"{qualifier} {version}", header),
    ]


def _build_creative_commons_templates(
    code: str, name: str, category: str, version: str
) -> list[LicenseTemplate]:
    spdx_id = f"CC-{code}-{version}"
    return [
        LicenseTemplate(
            spdx_id,
            category,
            f"CC {code} {version}",
            f"licensed under CC {code} {version}",
        ),
        LicenseTemplate(
            spdx_id,
            category,
            f"Commons {name} {version}",
            f"under a Creative Commons {name} {version}",
        ),
    ]


_TEXT_TEMPLATES = (
    LicenseTemplate(
        "Apache-2.0",
        "permissive",
        "Apache 2.0",
        "licensed under the Apache License, Version 2.0",
    ),
    LicenseTemplate("Apache-2.0", "permissive", "Apache 2.0", _APACHE_HEADER),
    LicenseTemplate(
        "BSD-2-Clause", "permissive", "BSD 2 Clause", "under the BSD 2-Clause License"
    ),
    LicenseTemplate(
        "BSD-2-Clause",
        "permissive",
        "retain reproduce",
        _BSD_CONDITIONS,
        needs_marks=False,
    ),
    LicenseTemplate(
        "BSD-3-Clause", "permissive", "BSD 3 Clause", "under the BSD 3-Clause License"
    ),
    LicenseTemplate(
        "BSD-3-Clause",
        "permissive",
        "endorse retain reproduce",
        _BSD_CONDITIONS + _BSD_ENDORSEMENT,
        needs_marks=False,
    ),
    LicenseTemplate("CC0-1.0", "public_domain", "CC0", "under CC0 1.0 Universal"),
    LicenseTemplate(
        "ISC", "permissive", "hereby fee appear", _ISC_TERMS, needs_marks=False
    ),
    LicenseTemplate(
        "MIT", "permissive", "MIT License", "released under the MIT License"
    ),
    LicenseTemplate(
        "MIT", "permissive", "MIT Licence", "released under the MIT Licence"
    ),
    LicenseTemplate("MIT", "permissive", "sublicense", _MIT_TERMS, needs_marks=False),
    LicenseTemplate("MPL-2.0", "copyleft", "Mozilla 2.0", _MOZILLA_HEADER),
    LicenseTemplate("Unlicense", "public_domain", "unencumbered", _UNLICENSE),
    LicenseTemplate(
        "LicenseRef-All-Rights-Reserved",
        "proprietary",
        "reserved all rights",
        "All rights reserved.",
    ),
    *(template for entry in _GNU_LICENSES for template in _build_gnu_templates(*entry)),
    *(
        template
        for entry in _CREATIVE_COMMONS_LICENSES
        for version in ("3.0", "4.0")
        for template in _build_creative_commons_templates(*entry, version)
    ),
)
_SPDX_TEMPLATES = {
    name: LicenseTemplate(name, category, name, f"SPDX-License-Identifier: {name}")
    for name, category, *_ in _TEXT_TEMPLATES
}
TEMPLATES = (*_TEXT_TEMPLATES, *_SPDX_TEMPLATES.values())
