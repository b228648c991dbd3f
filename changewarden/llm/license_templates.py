"""Notice templates used for license detection."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A license identifier, its category (``terms``) and the notice text (``wording``) to match."""

    license: str
    terms: str
    wording: str


# Keyed by SPDX identifier: the license category, then short declarations and standard notices.
_LICENSE_TEXTS = {
    "AGPL-3.0": (
        "copyleft",
        "GNU Affero General Public License, version 3",
        "under the terms of the GNU Affero General Public License as published by the Free "
        "Software Foundation, either version 3 of the License",
    ),
    "Apache-2.0": (
        "permissive",
        "the Apache License, Version 2.0",
        "under the Apache 2.0 License",
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ),
    "BSD-2-Clause": (
        "permissive",
        "BSD 2-Clause License",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    "BSD-3-Clause": (
        "permissive",
        "BSD 3-Clause License",
        "nor the names of its contributors may be used to endorse or promote products derived "
        "from this software without specific prior written permission",
    ),
    "CC0-1.0": ("public-domain", "CC0 1.0 Universal", "under CC0 1.0"),
    "GPL-2.0": (
        "copyleft",
        "GNU General Public License, version 2",
        "under the terms of the GNU General Public License as published by the Free Software "
        "Foundation; either version 2 of the License",
    ),
    "GPL-3.0": (
        "copyleft",
        "GNU General Public License, version 3",
        "under the terms of the GNU General Public License as published by the Free Software "
        "Foundation, either version 3 of the License",
    ),
    "ISC": (
        "permissive",
        "under the ISC License",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
    ),
    "LGPL-2.1": (
        "copyleft",
        "Lesser General Public License, version 2.1",
        "under the terms of the GNU Lesser General Public License as published by the Free "
        "Software Foundation; either version 2.1 of the License",
    ),
    "LGPL-3.0": (
        "copyleft",
        "Lesser General Public License, version 3",
        "under the terms of the GNU Lesser General Public License as published by the Free "
        "Software Foundation, either version 3 of the License",
    ),
    "LicenseRef-All-Rights-Reserved": ("reserved", "All rights reserved"),
    "MIT": (
        "permissive",
        "under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction",
    ),
    "MPL-2.0": (
        "copyleft",
        "Mozilla Public License, version 2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    "Unlicense": (
        "public-domain",
        "This is free and unencumbered software released into the public domain",
    ),
}

# Creative Commons licenses: abbreviation, full name and license category.
_CREATIVE_COMMONS = (
    ("BY", "Attribution", "permissive"),
    ("BY-SA", "Attribution-ShareAlike", "copyleft"),
    ("BY-ND", "Attribution-NoDerivatives", "no-derivatives"),
    ("BY-NC", "Attribution-NonCommercial", "non-commercial"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike", "non-commercial"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives", "non-commercial"),
)
_LICENSE_TEXTS |= {
    f"CC-{abbrev}-{version}": (
        terms,
        f"CC {abbrev} {version}",
        f"Commons {full_name} {version}",
    )
    for abbrev, full_name, terms in _CREATIVE_COMMONS
    for version in ("3.0", "4.0")
}

TEMPLATES = tuple(
    LicenseTemplate(spdx_id, terms, wording)
    for spdx_id, (terms, *wordings) in _LICENSE_TEXTS.items()
    for wording in (*wordings, f"License-Identifier: {spdx_id}")
)
