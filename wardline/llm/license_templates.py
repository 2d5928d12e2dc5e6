"""Text templates for common licenses and license notices, with their SPDX identifiers."""

from typing import NamedTuple

# License categories, from least to most restrictive.
CATEGORIES = (
    "public-domain",
    "permissive",
    "weak-copyleft",
    "copyleft",
    "restricted",
    "proprietary",
)


class LicenseTemplate(NamedTuple):
    """A license text or notice. A match must include all ``key_words``, which distinguish it from similar templates."""

    license_id: str
    category: str
    key_words: str
    text: str


# The grants and conditions of the short permissive licenses, and standard file headers.
MIT_TERMS = """
    Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
    documentation files (the "Software"), to deal in the Software without restriction, including without limitation
    the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and
    to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above
    copyright notice and this permission notice shall be included in all copies or substantial portions of the
    Software.
"""
ISC_TERMS = """
    Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
    granted, provided that the above copyright notice and this permission notice appear in all copies.
"""
BSD_TERMS = """
    Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
    following conditions are met: Redistributions of source code must retain the above copyright notice, this list of
    conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright
    notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided
    with the distribution.
"""
BSD_THIRD_CLAUSE = """
    Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
    products derived from this software without specific prior written permission.
"""
APACHE_HEADER = """
    Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance
    with the License. You may obtain a copy of the License at
"""
UNLICENSE_TERMS = (
    "This is free and unencumbered software released into the public domain."
)
GNU_HEADER = "under the terms of the GNU {name} as published by the Free Software Foundation, either version {version}"

# The GNU licenses: short name, category, distinguishing word and versions.
GNU_LICENSES = (
    ("GPL", "copyleft", "", ("2.0", "3.0")),
    ("LGPL", "weak-copyleft", "Lesser", ("2.1", "3.0")),
    ("AGPL", "copyleft", "Affero", ("3.0",)),
)
# The Creative Commons licenses: code, category and name.
CREATIVE_COMMONS_LICENSES = (
    ("BY", "permissive", "Attribution"),
    ("BY-SA", "copyleft", "Attribution-ShareAlike"),
    ("BY-ND", "restricted", "Attribution-NoDerivatives"),
    ("BY-NC", "restricted", "Attribution-NonCommercial"),
    ("BY-NC-SA", "restricted", "Attribution-NonCommercial-ShareAlike"),
    ("BY-NC-ND", "restricted", "Attribution-NonCommercial-NoDerivatives"),
)
CREATIVE_COMMONS_VERSIONS = ("2.0", "3.0", "4.0")


def _build_gnu_templates() -> list[LicenseTemplate]:
    templates = []
    for short_name, category, qualifier, versions in GNU_LICENSES:
        name = f"{qualifier} General Public License"
        for version in versions:
            variants = (
                (f"GNU {qualifier} {version}", f"GNU {name}, version {version}"),
                (
                    f"GNU {qualifier} {version}",
                    GNU_HEADER.format(name=name, version=version),
                ),
                (f"under {short_name} {version}", f"under the {short_name} {version}"),
            )
            templates += [
                LicenseTemplate(f"{short_name}-{version}", category, *variant)
                for variant in variants
            ]
    return templates


def _build_creative_commons_templates() -> list[LicenseTemplate]:
    return [
        LicenseTemplate(f"CC-{code}-{version}", category, text, text)
        for code, category, name in CREATIVE_COMMONS_LICENSES
        for version in CREATIVE_COMMONS_VERSIONS
        for text in (f"CC {code} {version}", f"Creative Commons {name} {version}")
    ]


TEMPLATES = (
    LicenseTemplate("CC0-1.0", "public-domain", "CC0", "CC0 1.0"),
    LicenseTemplate("Unlicense", "public-domain", "unencumbered", UNLICENSE_TERMS),
    LicenseTemplate("MIT", "permissive", "MIT license", "under the MIT License"),
    LicenseTemplate("MIT", "permissive", "sublicense", MIT_TERMS),
    LicenseTemplate("ISC", "permissive", "fee appear", ISC_TERMS),
    LicenseTemplate("BSD-2-Clause", "permissive", "BSD 2", "BSD 2-Clause License"),
    LicenseTemplate("BSD-2-Clause", "permissive", "retain reproduce", BSD_TERMS),
    LicenseTemplate("BSD-3-Clause", "permissive", "BSD 3", "BSD 3-Clause License"),
    LicenseTemplate(
        "BSD-3-Clause",
        "permissive",
        "retain reproduce endorse",
        BSD_TERMS + BSD_THIRD_CLAUSE,
    ),
    LicenseTemplate(
        "Apache-2.0", "permissive", "Apache 2.0", "Apache License, Version 2.0"
    ),
    LicenseTemplate(
        "Apache-2.0", "permissive", "Apache 2.0", "under the Apache License 2.0"
    ),
    LicenseTemplate("Apache-2.0", "permissive", "Apache 2.0", APACHE_HEADER),
    LicenseTemplate(
        "MPL-2.0", "weak-copyleft", "Mozilla 2.0", "Mozilla Public License, v. 2.0"
    ),
    *_build_gnu_templates(),
    *_build_creative_commons_templates(),
    LicenseTemplate(
        "LicenseRef-All-Rights-Reserved",
        "proprietary",
        "reserved",
        "All rights reserved",
    ),
    LicenseTemplate(
        "LicenseRef-All-Rights-Reserved",
        "proprietary",
        "vorbehalten",
        "Alle Rechte vorbehalten",
    ),
    LicenseTemplate(
        "LicenseRef-All-Rights-Reserved",
        "proprietary",
        "réservés",
        "Tous droits réservés",
    ),
    LicenseTemplate(
        "LicenseRef-All-Rights-Reserved",
        "proprietary",
        "reservados",
        "Todos los derechos reservados",
    ),
)
