"""Text templates for public license notices, labeled with their SPDX identifiers."""

from collections.abc import Iterator
from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """One variant of a license notice. ``category`` classifies the license's reuse terms."""

    license: str
    category: str
    wording: str


# SPDX identifier, category, and the license names used in short notices.
_LICENSE_NAMES = (
    ("MIT", "permissive", ["MIT License"]),
    ("ISC", "permissive", ["ISC License"]),
    ("Apache-2.0", "permissive", ["Apache License, Version 2.0", "Apache License 2.0"]),
    ("BSD-2-Clause", "permissive", ["BSD 2-Clause License", "2-Clause BSD License"]),
    ("BSD-3-Clause", "permissive", ["BSD 3-Clause License", "3-Clause BSD License"]),
    ("BSL-1.0", "permissive", ["Boost Software License, Version 1.0"]),
    (
        "MPL-2.0",
        "copyleft",
        ["Mozilla Public License, v. 2.0", "Mozilla Public License 2.0"],
    ),
    ("EPL-2.0", "copyleft", ["Eclipse Public License 2.0"]),
    ("GPL-2.0", "copyleft", ["GNU General Public License, version 2", "GNU GPL v2"]),
    ("GPL-3.0", "copyleft", ["GNU General Public License, version 3", "GNU GPL v3"]),
    ("LGPL-2.1", "copyleft", ["GNU Lesser General Public License, version 2.1"]),
    ("LGPL-3.0", "copyleft", ["GNU Lesser General Public License, version 3"]),
    ("AGPL-3.0", "copyleft", ["GNU Affero General Public License, version 3"]),
    ("GFDL-1.3", "copyleft", ["GNU Free Documentation License, Version 1.3"]),
    ("CC0-1.0", "public_domain", ["CC0 1.0 Universal", "CC0 1.0"]),
)

# Creative Commons licenses: abbreviation, full name, and category.
_CREATIVE_COMMONS = (
    ("BY", "Attribution", "permissive"),
    ("BY-SA", "Attribution-ShareAlike", "copyleft"),
    ("BY-ND", "Attribution-NoDerivatives", "restricted"),
    ("BY-NC", "Attribution-NonCommercial", "restricted"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike", "restricted"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives", "restricted"),
)

# Grant clauses of licenses that are usually quoted rather than referenced by name.
_MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software."""

_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose
with or without fee is hereby granted, provided that the above copyright notice and this permission
notice appear in all copies."""

_BSD_GRANT = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met: 1. Redistributions of source code must
retain the above copyright notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the
distribution. {} THIS SOFTWARE IS PROVIDED"""

_BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors
may be used to endorse or promote products derived from this software without specific prior written
permission."""

_GNU_GRANT = """is free software: you can redistribute it and/or modify it under the terms of the
GNU {} General Public License as published by the Free Software Foundation, either version {} of the
License, or (at your option) any later version."""

_PUBLIC_DOMAIN_DEDICATION = (
    "This is free and unencumbered software released into the public domain."
)

_LICENSE_EXCERPTS = (
    ("MIT", "permissive", _MIT_GRANT),
    ("ISC", "permissive", _ISC_GRANT),
    ("BSD-2-Clause", "permissive", _BSD_GRANT.format("")),
    ("BSD-3-Clause", "permissive", _BSD_GRANT.format(_BSD_THIRD_CLAUSE)),
    ("GPL-2.0", "copyleft", _GNU_GRANT.format("", "2")),
    ("GPL-3.0", "copyleft", _GNU_GRANT.format("", "3")),
    ("LGPL-2.1", "copyleft", _GNU_GRANT.format("Lesser", "2.1")),
    ("LGPL-3.0", "copyleft", _GNU_GRANT.format("Lesser", "3")),
    ("AGPL-3.0", "copyleft", _GNU_GRANT.format("Affero", "3")),
    ("Unlicense", "public_domain", _PUBLIC_DOMAIN_DEDICATION),
    ("All-Rights-Reserved", "restricted", "All rights reserved"),
)


def _templates() -> Iterator[LicenseTemplate]:
    cc_licenses = [
        (
            f"CC-{abbrev}-{v}",
            category,
            [f"CC {abbrev} {v}", f"Creative Commons {full_name} {v}"],
        )
        for abbrev, full_name, category in _CREATIVE_COMMONS
        for v in ("3.0", "4.0")
    ]
    for spdx_id, category, names in (*_LICENSE_NAMES, *cc_licenses):
        yield LicenseTemplate(spdx_id, category, f"SPDX-License-Identifier: {spdx_id}")
        for name in names:
            for prefix in ("under", "under the", "under a", "under the terms of the"):
                yield LicenseTemplate(spdx_id, category, f"{prefix} {name}")
    yield from map(LicenseTemplate._make, _LICENSE_EXCERPTS)


TEMPLATES = tuple(_templates())
