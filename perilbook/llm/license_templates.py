"""Templates for the notices and grants of common licenses, using the publishers' wording."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """One notice template for a ``license``. Licenses in a ``family`` have similar wording.

    Braces in ``text`` mark the phrases that identify the license or its version. These must match
    exactly, while the rest of the text may match approximately.
    """

    license: str
    family: str
    text: str


_BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are"
    " permitted provided that the following conditions are met: Redistributions of source code"
    " must retain the above copyright notice, this list of conditions and the following"
    " disclaimer. Redistributions in binary form must reproduce the above copyright notice, this"
    " list of conditions and the following disclaimer in the documentation and/or other materials"
    " provided with the distribution."
)
_BSD_ENDORSEMENT = (
    " Neither the name of the copyright holder nor the names of its contributors may be used to"
    " {endorse or promote} products derived from this software without specific prior written"
    " permission."
)

# Notices and grants keyed by SPDX identifier. The prefix before the first hyphen is the family.
_NOTICES_BY_LICENSE = {
    "Apache-2.0": (
        "{Apache License, Version 2.0}",
        "under the {Apache 2.0} License",
    ),
    "BSD-2-Clause": ("{BSD 2-Clause} License", _BSD_CONDITIONS),
    "BSD-3-Clause": ("{BSD 3-Clause} License", _BSD_CONDITIONS + _BSD_ENDORSEMENT),
    "CC0-1.0": ("{CC0 1.0} Universal",),
    "ISC": (
        "under the {ISC License}",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
        " without fee is hereby granted, provided that the above copyright notice and this"
        " permission notice appear in all copies.",
    ),
    "LicenseRef-All-Rights-Reserved": ("All rights reserved.",),
    "MIT": (
        "under the {MIT License}",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        ' software and associated documentation files (the "Software"), to deal in the Software'
        " without restriction, including without limitation the rights to use, copy, modify,"
        " merge, publish, distribute, sublicense, and/or sell copies of the Software",
    ),
    "MPL-2.0": (
        "{Mozilla Public License, v. 2.0}",
        "{Mozilla Public License Version 2.0}",
    ),
    "Unlicense": (
        "This is free and unencumbered software released into the public domain.",
    ),
}

# GNU licenses as (identifier, name, version).
_GNU_LICENSES = (
    ("AGPL-3.0", "GNU Affero General Public License", "3"),
    ("GPL-1.0", "GNU General Public License", "1"),
    ("GPL-2.0", "GNU General Public License", "2"),
    ("GPL-3.0", "GNU General Public License", "3"),
    ("LGPL-2.0", "GNU Library General Public License", "2"),
    ("LGPL-2.0", "GNU Lesser General Public License", "2"),
    ("LGPL-2.1", "GNU Lesser General Public License", "2.1"),
    ("LGPL-3.0", "GNU Lesser General Public License", "3"),
)
_GNU_GRANT = "under the terms of the {%(name)s} as published by the Free Software"
_GNU_NOTICE_FORMATS = (
    "{%(name)s, version %(version)s}",
    _GNU_GRANT + " {Foundation, either version %(version)s}",
    _GNU_GRANT + " {Foundation, version %(version)s}",
)

# Creative Commons license names keyed by abbreviation.
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-SA": "Attribution-ShareAlike",
}
# Spelling of the no-derivatives (ND) term in each version.
_CREATIVE_COMMONS_VERSIONS = {"3.0": "NoDerivs", "4.0": "NoDerivatives"}

TEMPLATES = (
    *(
        LicenseTemplate(license_id, license_id.split("-")[0], text)
        for license_id, texts in _NOTICES_BY_LICENSE.items()
        for text in texts
    ),
    *(
        LicenseTemplate(
            license_id, "GNU", notice_format % {"name": name, "version": version}
        )
        for license_id, name, version in _GNU_LICENSES
        for notice_format in _GNU_NOTICE_FORMATS
    ),
    *(
        LicenseTemplate(
            f"CC-{abbreviation}-{version}", "CC", "{%s %s}" % (name_variant, version)
        )
        for abbreviation, name in _CREATIVE_COMMONS.items()
        for version, nd_term in _CREATIVE_COMMONS_VERSIONS.items()
        for name_variant in (
            f"CC {abbreviation}",
            f"Creative Commons {name}".replace("NoDerivatives", nd_term),
        )
    ),
)
