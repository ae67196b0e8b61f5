"""Templates for common licence notices, labelled by SPDX identifier."""

from __future__ import annotations

# Creative Commons clause names, keyed by abbreviation.
_CLAUSES = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "SA": "ShareAlike",
    "ND": "NoDerivatives",
}
_CREATIVE_COMMONS = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")

# GNU licences as (identifier, name, version).
_GNU = (
    ("GPL-2.0", "GNU General Public License", "2"),
    ("GPL-3.0", "GNU General Public License", "3"),
    ("LGPL-2.1", "GNU Lesser General Public License", "2.1"),
    ("LGPL-3.0", "GNU Lesser General Public License", "3"),
    ("AGPL-3.0", "GNU Affero General Public License", "3"),
)

# Names and opening or distinctive sentences of other licences.
_OTHER_NOTICES = (
    ("Apache-2.0", "Apache License, Version 2.0"),
    ("Apache-2.0", "Apache License 2.0"),
    (
        "BSD-2-Clause",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    (
        "BSD-3-Clause",
        "nor the names of its contributors may be used to endorse or promote products derived from "
        "this software without specific prior written permission",
    ),
    ("BSL-1.0", "Boost Software License, Version 1.0"),
    ("CC0-1.0", "CC0 1.0 Universal"),
    ("EPL-2.0", "Eclipse Public License 2.0"),
    ("GFDL-1.3", "GNU Free Documentation License, Version 1.3"),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
    ),
    ("MIT", "under the MIT License"),
    ("MIT", "terms of the MIT License"),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction",
    ),
    ("MPL-2.0", "Mozilla Public License, v. 2.0"),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
    (
        "Unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
)


def common_notices() -> list[tuple[str, str]]:
    """Return (SPDX identifier, notice text) pairs for common licences."""
    notices = list(_OTHER_NOTICES)
    for code in _CREATIVE_COMMONS:
        name = "-".join(_CLAUSES[clause] for clause in code.split("-"))
        for version in ("3.0", "4.0"):
            identifier = f"CC-{code}-{version}"
            notices += [
                (identifier, identifier),
                (identifier, f"Commons {name} {version}"),
            ]
    for identifier, name, version in _GNU:
        long_notice = f"{name} as published by the Free Software Foundation, either version {version}"
        short_notice = " ".join(
            f"{name}, version {version}".replace(".", " ").split()[-6:]
        )
        notices += [(identifier, short_notice), (identifier, long_notice)]
    spdx_ids = sorted({identifier for identifier, *_ in (*_OTHER_NOTICES, *_GNU)})
    notices += [
        (identifier, f"SPDX-License-Identifier: {identifier}")
        for identifier in spdx_ids
    ]
    return [*notices, ("LicenseRef-all-rights-reserved", "All rights reserved")]
