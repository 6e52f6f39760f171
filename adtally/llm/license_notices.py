"""Training data for the license classifier: common license notices and hard negatives."""

# Common names for each license family.
LICENSE_NAMES = {
    "Apache": (
        "the Apache License, Version 2.0",
        "the Apache 2.0 license",
        "the Apache License",
        "Apache-2.0",
    ),
    "BSD": (
        "the BSD 3-Clause License",
        "the BSD 2-Clause License",
        "a BSD-style license",
        "the BSD License",
    ),
    "MIT": ("the MIT License", "the MIT (Expat) license", "an MIT-style license"),
    "MPL": (
        "the Mozilla Public License, v. 2.0",
        "the Mozilla Public License",
        "MPL-2.0",
    ),
    "GPL": (
        "the GNU General Public License, version 2",
        "the GNU General Public License, version 3",
        "the GNU General Public License",
        "the GNU GPL",
        "the GPLv3",
        "GPL-3.0-or-later",
    ),
    "LGPL": (
        "the GNU Lesser General Public License",
        "the GNU Library General Public License",
        "the LGPL",
        "LGPL-2.1",
    ),
    "AGPL": ("the GNU Affero General Public License", "the GNU AGPL", "AGPL-3.0"),
    "CC-BY": (
        "CC BY 4.0",
        "CC BY 3.0",
        "a Creative Commons Attribution 4.0 International License",
    ),
    "CC-BY-SA": (
        "CC BY-SA 4.0",
        "CC BY-SA 3.0",
        "a Creative Commons Attribution-ShareAlike 4.0 International License",
    ),
    "CC-BY-ND": (
        "CC BY-ND 4.0",
        "CC BY-ND 3.0",
        "a Creative Commons Attribution-NoDerivatives 4.0 International License",
    ),
    "CC-BY-NC": (
        "CC BY-NC 4.0",
        "CC BY-NC 3.0",
        "CC BY-NC-SA 4.0",
        "CC BY-NC-ND 4.0",
        "a Creative Commons Attribution-NonCommercial 4.0 International License",
    ),
    "public-domain": (
        "CC0 1.0 Universal",
        "the CC0 Public Domain Dedication",
        "the Unlicense",
    ),
}

# Common license statements, with a placeholder for the license name.
STATEMENT_TEMPLATES = (
    "Licensed under {}.",
    "Released under {}.",
    "Distributed under the terms of {}.",
    "This work is licensed under {}.",
    "This project is published under {}; see the LICENSE file for details.",
    "Content is available under {} unless otherwise noted.",
    "Use of this source code is governed by {}.",
    "License: {}",
)

# Excerpts from license texts and standard headers, plus common "all rights reserved" statements.
LICENSE_BOILERPLATE = {
    "Apache": (
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at",
        "http://www.apache.org/licenses/LICENSE-2.0",
        "SPDX-License-Identifier: Apache-2.0",
    ),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
        "Redistributions of source code must retain the above copyright notice, this list of conditions",
        "SPDX-License-Identifier: BSD-3-Clause",
    ),
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
        "The above copyright notice and this permission notice shall be included in all copies",
        "SPDX-License-Identifier: MIT",
    ),
    "MPL": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "SPDX-License-Identifier: MPL-2.0",
    ),
    "GPL": (
        "it under the terms of the GNU General Public License as published by the Free Software Foundation",
        "You should have received a copy of the GNU General Public License along with this program.",
        "SPDX-License-Identifier: GPL-2.0-only",
    ),
    "LGPL": (
        "You should have received a copy of the GNU Lesser General Public License along with this library.",
    ),
    "AGPL": (
        "You should have received a copy of the GNU Affero General Public License along with this program.",
    ),
    "public-domain": (
        "This is free and unencumbered software released into the public domain.",
        "This work has been dedicated to the public domain.",
        "This work is in the public domain.",
    ),
    "proprietary": (
        "All rights reserved.",
        "Copyright. All rights reserved.",
        "Copyright (c) the publisher. All rights reserved.",
        "All rights reserved worldwide.",
        "All rights reserved by the author.",
        "All rights reserved. Reproduction without permission is prohibited.",
        "No part of this publication may be reproduced without prior written permission.",
        "Unauthorized copying of this file is strictly prohibited. Proprietary and confidential.",
    ),
}

# Synthetic sentences that share vocabulary with license notices but do not grant or reserve any rights.
HARD_NEGATIVES = (
    "You need a valid driver's license to rent a car.",
    "The restaurant is licensed to serve wine.",
    "Only a licensed electrician may do this work.",
    "Taxis are licensed under the city's transport rules.",
    "The prisoner was released under supervision.",
    "The album was released under a different name.",
    "The novel was published under a pen name.",
    "Funds are distributed under the terms of the will.",
    "More content is available under the settings menu.",
    "Researchers at MIT published a new study.",
    "The Apache helicopter landed at noon.",
    "Restart the Apache web server after the upgrade to version 2.4.",
    "The museum is open to the general public.",
    "The GNU compiler runs on BSD and on Linux.",
    "Mozilla released version 3.0 of its browser.",
    "All seats are reserved for members.",
    "Human rights belong to all people.",
    "The House of Commons praised the creative industries.",
    "Register a domain for your public website.",
    "Entry is free of charge to any person under twelve.",
    "See the attached file for details of this project.",
    "The source code of this program is hard to read.",
)


def build_standard_notices() -> dict[str, list[str]]:
    """Build each family's example notices: every name in every statement template, plus the family's boilerplate."""
    return {
        family: [
            template.format(name)
            for name in LICENSE_NAMES.get(family, ())
            for template in STATEMENT_TEMPLATES
        ]
        + list(LICENSE_BOILERPLATE.get(family, ()))
        for family in LICENSE_NAMES | LICENSE_BOILERPLATE
    }
