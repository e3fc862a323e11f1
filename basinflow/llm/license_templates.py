"""Default text templates for license detection."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product
from typing import NamedTuple

# Template kind for machine-readable identifiers. The other kinds are `notice` and `grant`.
TAG = "tag"


class LicenseTemplate(NamedTuple):
    """A text template for a license. `license` is the SPDX identifier, where one exists.

    Related licenses share most of their text, so a match must also contain every phrase in `deciding`. These phrases
    identify the license name, variant and version.
    """

    license: str
    kind: str
    text: str
    deciding: tuple[str, ...] = ()


# Creative Commons license conditions, with their published combinations and versions.
_CC_CONDITIONS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "SA": "ShareAlike",
    "ND": "NoDerivatives",
}
_CC_TERMS = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
_CC_VERSIONS = ("3.0", "4.0")

# GNU license names and versions, as written in their notices.
_GNU_LICENSES = {
    "GPL-1.0": ("GNU General Public License", "1"),
    "GPL-2.0": ("GNU General Public License", "2"),
    "GPL-3.0": ("GNU General Public License", "3"),
    "LGPL-2.0": ("GNU Library General Public License", "2"),
    "LGPL-2.1": ("GNU Lesser General Public License", "2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License", "3"),
    "AGPL-3.0": ("GNU Affero General Public License", "3"),
}

# Common license names as used in one-line notices. Family entries cover unlisted versions.
_TITLES = {
    "Apache-2.0": "the Apache License, Version 2.0",
    "MIT": "the MIT License",
    "ISC": "the ISC License",
    "BSD-2-Clause": "the BSD 2-Clause License",
    "BSD-3-Clause": "the BSD 3-Clause License",
    "MPL-2.0": "the Mozilla Public License, version 2.0",
    **{
        license_id: f"the {name}, version {version}"
        for license_id, (name, version) in _GNU_LICENSES.items()
    },
    "CC0-1.0": "CC0 1.0",
    **{
        f"CC-{terms}-{version}": f"CC {terms} {version}"
        for terms in _CC_TERMS
        for version in _CC_VERSIONS
    },
    "LicenseRef-Apache-Family": "the Apache License",
    "LicenseRef-GPL-Family": "the GNU General Public License",
    "LicenseRef-LGPL-Family": "the GNU Lesser General Public License",
    "LicenseRef-AGPL-Family": "the GNU Affero General Public License",
}

# Grant clauses from common licenses and their standard file headers.
_GRANTS = {
    "Apache-2.0": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at"
    ),
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without '
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of "
        "the Software"
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies."
    ),
    "LicenseRef-BSD-Family": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met"
    ),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
        "was not distributed with this file, You can obtain one at"
    ),
    "Unlicense": "This is free and unencumbered software released into the public domain.",
}
_REQUIRED_GRANT_PHRASES = {
    "Apache-2.0": ("Apache License, Version 2.0",),
    "MPL-2.0": ("Mozilla Public License, v. 2.0",),
}
_GNU_GRANT = (
    "you can redistribute it and/or modify it under the terms of the {} as published by the Free Software Foundation, "
    "either version {} of the License, or (at your option) any later version."
)


def _cc_full_name(terms: str, version: str) -> str:
    """Return the full name of a Creative Commons license. Versions before 4.0 use "NoDerivs" for "NoDerivatives"."""
    name = f"Creative Commons {'-'.join(map(_CC_CONDITIONS.get, terms.split('-')))} {version}"
    return name if version == "4.0" else name.replace("NoDerivatives", "NoDerivs")


def _build_templates() -> Iterator[LicenseTemplate]:
    yield LicenseTemplate(
        "LicenseRef-All-Rights-Reserved", "notice", "All rights reserved."
    )
    for license_id, title in _TITLES.items():
        yield LicenseTemplate(license_id, "notice", f"under {title}", (title,))
        if title.startswith("the "):
            yield LicenseTemplate(license_id, "notice", f"terms of {title}", (title,))
        if not license_id.startswith("LicenseRef"):
            yield LicenseTemplate(
                license_id,
                TAG,
                f"SPDX-License-Identifier: {license_id}",
                (f"Identifier: {license_id}",),
            )
    for terms, version in product(_CC_TERMS, _CC_VERSIONS):
        yield LicenseTemplate(
            f"CC-{terms}-{version}",
            "notice",
            _cc_full_name(terms, version),
            (_cc_full_name(terms, version),),
        )
    for license_id, text in _GRANTS.items():
        yield LicenseTemplate(
            license_id, "grant", text, _REQUIRED_GRANT_PHRASES.get(license_id, ())
        )
    for license_id, (name, version) in _GNU_LICENSES.items():
        yield LicenseTemplate(
            license_id,
            "grant",
            _GNU_GRANT.format(name, version),
            (name, f"version {version}"),
        )


TEMPLATES = tuple(_build_templates())
