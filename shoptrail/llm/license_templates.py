"""Reference phrases for licence detection and templates for generating classifier training data."""

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseFamily:
    """A licence family, with the ``titles`` used in notices and standard ``clauses`` from the licence text."""

    name: str
    titles: tuple[str, ...]
    clauses: tuple[str, ...]


# Titles, abbreviations and well-known phrases of public licences.
LICENSE_FAMILIES = (
    LicenseFamily(
        "MIT",
        ("MIT License", "Expat License"),
        (
            "SPDX-License-Identifier: MIT",
            "Permission is hereby granted, free of charge, to any person obtaining a copy",
            "this permission notice shall be included in all copies or substantial portions of the Software",
        ),
    ),
    LicenseFamily(
        "Apache",
        (
            "Apache License",
            "Apache License, Version 2.0",
            "Apache Software License",
            "Apache-2.0",
        ),
        (
            "You may obtain a copy of the License at www.apache.org/licenses/LICENSE-2.0",
        ),
    ),
    LicenseFamily(
        "BSD",
        ("BSD License", "BSD-2-Clause", "BSD-3-Clause", "BSD-style license"),
        (
            "Redistribution and use in source and binary forms, with or without modification, are permitted",
            "Redistributions in binary form must reproduce the above copyright notice",
        ),
    ),
    LicenseFamily(
        "ISC",
        ("ISC License",),
        (
            "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee",
        ),
    ),
    LicenseFamily(
        "GPL",
        (
            "GNU General Public License",
            "GNU GPL",
            "GPL-2.0",
            "GPL-3.0",
            "GPLv2 license",
            "GPLv3 license",
        ),
        (
            "You should have received a copy of the GNU General Public License along with this program",
        ),
    ),
    LicenseFamily(
        "LGPL",
        (
            "GNU Lesser General Public License",
            "GNU Library General Public License",
            "GNU LGPL",
            "LGPL-2.1",
            "LGPL-3.0",
        ),
        (
            "You should have received a copy of the GNU Lesser General Public License along with this library",
        ),
    ),
    LicenseFamily(
        "AGPL",
        ("GNU Affero General Public License", "GNU AGPL", "AGPL-3.0"),
        (
            "You should have received a copy of the GNU Affero General Public License along with this program",
        ),
    ),
    LicenseFamily(
        "MPL",
        ("Mozilla Public License", "MPL-2.0"),
        (
            "If a copy of the MPL was not distributed with this file, You can obtain one",
        ),
    ),
    LicenseFamily("CC-BY", ("CC BY", "Creative Commons Attribution"), ()),
    LicenseFamily(
        "CC-BY-SA", ("CC BY-SA", "Creative Commons Attribution-ShareAlike"), ()
    ),
    LicenseFamily(
        "CC-BY-ND", ("CC BY-ND", "Creative Commons Attribution-NoDerivatives"), ()
    ),
    LicenseFamily(
        "CC-BY-NC",
        (
            "CC BY-NC",
            "CC BY-NC-SA",
            "CC BY-NC-ND",
            "Creative Commons Attribution-NonCommercial",
        ),
        ("You may not use the material for commercial purposes",),
    ),
    LicenseFamily(
        "Public-Domain",
        ("CC0 1.0", "CC0 license", "Public Domain Dedication"),
        (
            "This is free and unencumbered software released into the public domain",
            "dedicated to the public domain",
            "This work is in the public domain",
        ),
    ),
    LicenseFamily(
        "Proprietary",
        (),
        (
            "All rights reserved",
            "No part of this publication may be reproduced",
            "Unauthorized copying of this file is strictly prohibited",
        ),
    ),
)

# Licence notice templates, and version suffixes that may follow the licence title.
NOTICE_TEMPLATES = (
    "Licensed under {}",
    "Licensed under the {}",
    "Released under the {}",
    "Distributed under the terms of the {}",
    "This work is licensed under the {}",
    "This work is licensed under a {} International License",
    "Text is available under the {}; additional terms may apply",
    "You can redistribute it and/or modify it under the terms of the {}",
    "Use of this source code is governed by a {} that can be found in the LICENSE file",
    "This Source Code Form is subject to the terms of the {}",
    "SPDX-License-Identifier: {}",
    "License: {}",
)
VERSIONS = (
    "",
    "",
    "",
    ", version 2",
    ", version 3",
    ", Version 2.0",
    " v1.1",
    " 3.0",
    " 4.0",
    " or any later version",
)

# Generic licence titles, prefixed with an arbitrary word to generate training examples for the unknown class.
OTHER_TITLES = (
    "License",
    "Public License",
    "Software License",
    "Community License",
    "Open License Agreement",
)

# Synthetic negative examples that share vocabulary with licence notices.
HARD_NEGATIVES = (
    "She studied physics at MIT and later taught there",
    "The Apache web server was upgraded to version 2.0",
    "You need a fishing license for the general public lake",
    "The pub is licensed to sell drinks under the old bridge",
    "All seats are reserved and all rights of way stay open",
    "The film was released under a different title",
    "A gnu was released into the wild",
    "Please cc me by Friday on this work",
    "The commons was a creative place for the public",
    "Permission was granted to copy the file to the new domain",
    "The software is available in version 3 and version 4.0",
    "BSD and GNU tools differ in the terms they use",
    "The taxi lost its license under the terms of the ruling",
)
