"""License notice templates by family, and hard negatives for the license classifier."""

# Names and aliases used for each license family in notices.
LICENSE_NAMES = {
    "AGPL": (
        "the GNU Affero General Public License",
        "the GNU Affero General Public License, version 3",
        "AGPL-3.0",
    ),
    "Apache": (
        "the Apache License",
        "the Apache License, Version 2.0",
        "the Apache 2.0 license",
        "Apache-2.0",
    ),
    "BSD": (
        "the BSD License",
        "the 3-Clause BSD License",
        "a BSD-style license",
        "BSD-2-Clause",
        "BSD-3-Clause",
    ),
    "CC-BY": (
        "a Creative Commons Attribution 4.0 International License",
        "CC BY 3.0",
        "CC BY 4.0",
    ),
    "CC-BY-NC": (
        "a Creative Commons Attribution-NonCommercial 4.0 International License",
        "a Creative Commons Attribution-NonCommercial-ShareAlike License",
        "CC BY-NC 3.0",
        "CC BY-NC 4.0",
        "CC BY-NC-ND 4.0",
        "CC BY-NC-SA 4.0",
    ),
    "CC-BY-ND": (
        "a Creative Commons Attribution-NoDerivatives 4.0 International License",
        "CC BY-ND 4.0",
    ),
    "CC-BY-SA": (
        "a Creative Commons Attribution-ShareAlike 4.0 International License",
        "CC BY-SA 3.0",
        "CC BY-SA 4.0",
    ),
    "GPL": (
        "the GNU General Public License",
        "the GNU General Public License, version 2",
        "the GNU General Public License, version 3",
        "the GNU GPL",
        "GPL-2.0",
        "GPL-3.0",
    ),
    "ISC": ("the ISC License", "ISC"),
    "LGPL": (
        "the GNU Lesser General Public License",
        "the GNU LGPL",
        "LGPL-2.1",
        "LGPL-3.0",
    ),
    "MIT": ("the MIT License", "an MIT-style license", "MIT"),
    "MPL": (
        "the Mozilla Public License",
        "the Mozilla Public License, version 2.0",
        "MPL-2.0",
    ),
    "public-domain": (
        "the Unlicense",
        "CC0 1.0",
        "the CC0 1.0 Universal Public Domain Dedication",
    ),
}

# License grant statements, each with a placeholder for the license name.
GRANT_TEMPLATES = (
    "Available under {}.",
    "Distributed under the terms of {}.",
    "Licensed under {}.",
    "Released under {}.",
    "SPDX-License-Identifier: {}",
    "This work is licensed under {}.",
)

# Excerpts from the license texts and their standard headers.
LICENSE_CLAUSES = {
    "AGPL": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero "
        "General Public License as published by the Free Software Foundation.",
    ),
    "Apache": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License.",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is "
        'distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.',
    ),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met:",
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the "
        "following disclaimer.",
    ),
    "GPL": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation.",
        "You should have received a copy of the GNU General Public License along with this program.",
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    "LGPL": (
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser "
        "General Public License as published by the Free Software Foundation.",
    ),
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction.',
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions "
        "of the Software.",
    ),
    "MPL": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
        "not distributed with this file, You can obtain one.",
    ),
    "proprietary": (
        "All rights reserved.",
        "No part of this publication may be reproduced or transmitted in any form without prior written permission.",
        "Unauthorized copying of this file, via any medium, is strictly prohibited. Proprietary and confidential.",
    ),
    "public-domain": (
        "This is free and unencumbered software released into the public domain.",
        "This work is dedicated to the public domain.",
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to "
        "this work.",
    ),
}

# Training data for the unknown class: licenses outside the families above, and unrelated text with similar wording.
OTHER_LICENSE_NAMES = (
    "the Artistic License 2.0",
    "the Boost Software License, Version 1.0",
    "the Eclipse Public License, version 2.0",
    "the Open Government Licence",
    "the SIL Open Font License",
    "a commercial license",
    "state law",
    "the supervision of a doctor",
)
HARD_NEGATIVES = (
    "A driving license is required for all vehicles.",
    "All seats are reserved, and passengers have rights.",
    "Cc the office by 4.",
    "Creative people met on the commons.",
    "Permission was granted to use the hall free of charge.",
    "The Apache helicopter was released for service.",
    "The domain is open to the general public.",
    "The gnu is a lesser known antelope.",
    "They studied at MIT and have a license to teach.",
    "Version 2.0 of this software runs on BSD and in Mozilla browsers.",
)


def templates() -> dict[str, list[str]]:
    """Return the notices for each family: its clauses, plus every combination of grant template and license name."""
    return {
        family: [
            *LICENSE_CLAUSES.get(family, ()),
            *(
                grant.format(name)
                for name in LICENSE_NAMES.get(family, ())
                for grant in GRANT_TEMPLATES
            ),
        ]
        for family in sorted(LICENSE_NAMES | LICENSE_CLAUSES)
    }


def get_hard_negatives() -> list[str]:
    """Return sentences that resemble license notices but must not match any family."""
    return [
        *HARD_NEGATIVES,
        *(
            grant.format(name)
            for name in OTHER_LICENSE_NAMES
            for grant in GRANT_TEMPLATES
        ),
    ]
