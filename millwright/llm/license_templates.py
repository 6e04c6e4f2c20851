"""License names and standard notice templates used by the license scanner."""

from collections.abc import Iterator

# Maps license names to labels. A name matches wherever its words appear consecutively.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# The text below comes from the licenses' own notices. Double braces mark the license name: related licenses
# share nearly all their other words, so a match counts only if the full name is present.
_GNU_NOTICE = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the NAME as "
    "published by the Free Software Foundation, either version 3 of the License, or (at your option) any "
    "later version."
)
_GNU_DISCLAIMER = (
    "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even "
    "the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the NAME for more "
    "details."
)
_GNU_NAMES = {
    "gpl": "{{GNU General Public License}}",
    "lgpl": "{{GNU Lesser General Public License}}",
    "agpl": "{{GNU Affero General Public License}}",
}

# The elements that Creative Commons licenses add to attribution, and the versions in use.
_CC_ELEMENTS = {"nc": "NonCommercial", "nd": "NoDerivatives", "sa": "ShareAlike"}
_CC_VARIANTS = (("nc",), ("nd",), ("sa",), ("nc", "nd"), ("nc", "sa"))
_CC_VERSIONS = ("2.0", "2.5", "3.0", "4.0")

# Maps labels to SPDX identifier prefixes. Creative Commons identifiers are the same as their short names.
_SPDX_IDENTIFIERS = {
    "agpl": "AGPL",
    "apache": "Apache",
    "bsd": "BSD",
    "cc0": "CC0",
    "epl": "EPL",
    "gpl": "GPL",
    "isc": "ISC",
    "lgpl": "LGPL",
    "mit": "MIT",
    "mpl": "MPL",
    "unlicense": "Unlicense",
}

_NOTICES = (
    ("all-rights-reserved", "All rights reserved."),
    (
        "apache",
        'Licensed under the {{Apache License}}, Version 2.0 (the "License"); you may not use this file '
        "except in compliance with the License. You may obtain a copy of the License at",
    ),
    (
        "apache",
        "Unless required by applicable law or agreed to in writing, software distributed under the License "
        'is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or '
        "implied. See the License for the specific language governing permissions and limitations under the "
        "License.",
    ),
    (
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted "
        "provided that the following conditions are met:",
    ),
    (
        "bsd",
        "Redistributions of source code must retain the above copyright notice, this list of conditions and "
        "the following disclaimer. Redistributions in binary form must reproduce the above copyright notice, "
        "this list of conditions and the following disclaimer in the documentation and/or other materials "
        "provided with the distribution.",
    ),
    ("cc0", "CC0 1.0 Universal"),
    (
        "epl",
        "This program and the accompanying materials are made available under the terms of the {{Eclipse "
        "Public License}}",
    ),
    (
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without "
        "fee is hereby granted, provided that the above copyright notice and this permission notice appear "
        "in all copies.",
    ),
    ("mit", "The MIT License"),
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction, '
        "including without limitation the rights to use, copy, modify, merge, publish, distribute, "
        "sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is "
        "furnished to do so, subject to the following conditions:",
    ),
    (
        "mpl",
        "This Source Code Form is subject to the terms of the {{Mozilla Public License}}, v. 2.0. If a copy "
        "of the MPL was not distributed with this file, You can obtain one at",
    ),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain. Anyone is free to copy, "
        "modify, publish, use, compile, sell, or distribute this software, either in source code form or as "
        "a compiled binary, for any purpose, commercial or non-commercial, and by any means.",
    ),
)


def _generate_templates() -> Iterator[tuple[str, str]]:
    yield from _NOTICES
    for label, name in _GNU_NAMES.items():
        yield from (
            (label, text.replace("NAME", name))
            for text in ("NAME", _GNU_NOTICE, _GNU_DISCLAIMER)
        )
    for version in _CC_VERSIONS:
        yield "cc-by", f"CC BY {version}"
        yield "cc-by", "Creative Commons {{Attribution " + version + "}}"
    for elements in _CC_VARIANTS:
        label, long_name = "-".join(("cc-by", *elements)), "-".join(
            map(_CC_ELEMENTS.get, elements)
        )
        yield label, "{{CC " + label[3:].upper() + "}}"
        for spelling in sorted(
            {long_name, long_name.replace("NoDerivatives", "NoDerivs")}
        ):
            yield label, "{{Creative Commons Attribution-" + spelling + "}}"
    for label, identifier in _SPDX_IDENTIFIERS.items():
        yield label, "SPDX-License-{{Identifier: " + identifier + "}}"


# (label, text) pairs.
TEMPLATES = tuple(_generate_templates())
