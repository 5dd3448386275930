"""Default notice and paragraph templates for license detection."""

from typing import NamedTuple

# Ordered from least to most restrictive.
LICENSE_CATEGORIES = (
    "public-domain",
    "permissive",
    "copyleft",
    "no-derivatives",
    "non-commercial",
    "reserved",
)


class LicenseTemplate(NamedTuple):
    """A license text variant, with its identifier and a category from `LICENSE_CATEGORIES`."""

    license: str
    terms: str
    text: str


# Phrases that precede the license name in a one-line notice.
_NOTICE_PREFIXES = (
    "Licensed under",
    "Released under",
    "Distributed under",
    "This work is licensed under",
)

# License identifier -> (category, names used in notices).
_LICENSES = {
    "MIT": ("permissive", ["the MIT License"]),
    "ISC": ("permissive", ["the ISC License"]),
    "BSD": ("permissive", ["the BSD 2-Clause License", "the BSD 3-Clause License"]),
    "Apache-2.0": (
        "permissive",
        ["the Apache License, Version 2.0", "the Apache License 2.0"],
    ),
    "MPL-2.0": ("copyleft", ["the Mozilla Public License, version 2.0"]),
    "GPL-2.0": ("copyleft", ["the GNU General Public License, version 2"]),
    "GPL-3.0": ("copyleft", ["the GNU General Public License, version 3"]),
    "LGPL-3.0": ("copyleft", ["the GNU Lesser General Public License, version 3"]),
    "AGPL-3.0": ("copyleft", ["the GNU Affero General Public License, version 3"]),
    "CC0-1.0": ("public-domain", ["CC0 1.0"]),
    "Unlicense": ("public-domain", ["the Unlicense"]),
    "CC-BY-4.0": ("permissive", ["CC BY 4.0"]),
    "CC-BY-SA-4.0": ("copyleft", ["CC BY-SA 4.0"]),
    "CC-BY-ND-4.0": ("no-derivatives", ["CC BY-ND 4.0"]),
    "CC-BY-NC-4.0": ("non-commercial", ["CC BY-NC 4.0"]),
    "CC-BY-NC-SA-4.0": ("non-commercial", ["CC BY-NC-SA 4.0"]),
    "All-Rights-Reserved": ("reserved", []),
}

_GNU_HEADER = (
    "This program is free software: you can redistribute it and/or modify it under the terms of "
    "the GNU {} Public License as published by the Free Software Foundation, either version {} of "
    "the License, or (at your option) any later version."
)
_CREATIVE_COMMONS_NOTICE = (
    "This work is licensed under a Creative Commons {} 4.0 International License."
)

# Identifying paragraphs from each license's text or standard header.
_LICENSE_PARAGRAPHS = {
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction, including without limitation the rights to use, copy, modify, merge, "
        "publish, distribute, sublicense, and/or sell copies of the Software, and to permit "
        "persons to whom the Software is furnished to do so, subject to the following conditions:"
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies."
    ),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met:"
    ),
    "Apache-2.0": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this '
        "file except in compliance with the License."
    ),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If "
        "a copy of the MPL was not distributed with this file, You can obtain one at"
    ),
    "GPL-2.0": _GNU_HEADER.format("General", 2),
    "GPL-3.0": _GNU_HEADER.format("General", 3),
    "LGPL-3.0": _GNU_HEADER.format("Lesser General", 3),
    "AGPL-3.0": _GNU_HEADER.format("Affero General", 3),
    "Unlicense": "This is free and unencumbered software released into the public domain.",
    "CC-BY-4.0": _CREATIVE_COMMONS_NOTICE.format("Attribution"),
    "CC-BY-SA-4.0": _CREATIVE_COMMONS_NOTICE.format("Attribution-ShareAlike"),
    "CC-BY-ND-4.0": _CREATIVE_COMMONS_NOTICE.format("Attribution-NoDerivatives"),
    "CC-BY-NC-4.0": _CREATIVE_COMMONS_NOTICE.format("Attribution-NonCommercial"),
    "CC-BY-NC-SA-4.0": _CREATIVE_COMMONS_NOTICE.format(
        "Attribution-NonCommercial-ShareAlike"
    ),
    "All-Rights-Reserved": "All rights reserved.",
}

TEMPLATES = (
    *(
        LicenseTemplate(license_id, category, f"{prefix} {name}.")
        for license_id, (category, names) in _LICENSES.items()
        for name in names
        for prefix in _NOTICE_PREFIXES
    ),
    *(
        LicenseTemplate(license_id, _LICENSES[license_id][0], text)
        for license_id, text in _LICENSE_PARAGRAPHS.items()
    ),
)
