"""Names, SPDX identifiers and standard text excerpts for common licence families."""

# Sentence templates for notices that refer to a licence by name.
NOTICES = (
    "Licensed under {}.",
    "Released under {}.",
    "This work is licensed under {}.",
    "Distributed under the terms of {}.",
    "Text is available under {}.",
)

# Maps each family to (names used in prose, SPDX identifiers, excerpts from the licence or its standard header).
FAMILIES = {
    "MIT": (
        ["the MIT License", "the MIT Licence"],
        ["MIT"],
        [
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            'associated documentation files (the "Software"), to deal in the Software without restriction, including '
            "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
            "copies of the Software"
        ],
    ),
    "Apache": (
        [
            "the Apache License, Version 2.0",
            "the Apache License 2.0",
            "the Apache 2.0 license",
        ],
        ["Apache-2.0"],
        [
            'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
            "compliance with the License.",
            "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        ],
    ),
    "BSD": (
        [
            "the BSD License",
            "the BSD 3-Clause License",
            "the BSD 2-Clause License",
            "a BSD-style license",
        ],
        ["BSD-2-Clause", "BSD-3-Clause"],
        [
            "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met"
        ],
    ),
    "ISC": (
        ["the ISC License"],
        ["ISC"],
        [
            "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted, provided that the above copyright notice and this permission notice appear in all copies."
        ],
    ),
    "MPL": (
        [
            "the Mozilla Public License 2.0",
            "the Mozilla Public License, version 2.0",
            "the MPL",
        ],
        ["MPL-2.0"],
        [
            "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."
        ],
    ),
    "GPL": (
        [
            "the GNU General Public License, version 3",
            "the GNU General Public License v2",
            "the GNU GPL",
            "the GPLv3",
        ],
        ["GPL-2.0-only", "GPL-3.0-or-later"],
        [
            "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
            "General Public License as published by the Free Software Foundation"
        ],
    ),
    "LGPL": (
        [
            "the GNU Lesser General Public License, version 3",
            "the GNU Lesser General Public License",
            "the GNU LGPL",
        ],
        ["LGPL-2.1-only", "LGPL-3.0-or-later"],
        [
            "This library is free software; you can redistribute it and/or modify it under the terms of the GNU "
            "Lesser General Public License as published by the Free Software Foundation"
        ],
    ),
    "AGPL": (
        [
            "the GNU Affero General Public License, version 3",
            "the GNU Affero General Public License",
            "the GNU AGPL",
        ],
        ["AGPL-3.0-only", "AGPL-3.0-or-later"],
        [
            "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
            "Affero General Public License as published by the Free Software Foundation"
        ],
    ),
    "CC-BY": (
        [
            "CC BY 4.0",
            "CC BY 3.0",
            "a Creative Commons Attribution 4.0 International License",
        ],
        ["CC-BY-4.0"],
        [],
    ),
    "CC-BY-SA": (
        [
            "CC BY-SA 4.0",
            "CC BY-SA 3.0",
            "a Creative Commons Attribution-ShareAlike 4.0 International License",
        ],
        ["CC-BY-SA-4.0"],
        [],
    ),
    "CC-BY-ND": (
        [
            "CC BY-ND 4.0",
            "CC BY-ND 3.0",
            "a Creative Commons Attribution-NoDerivatives 4.0 International License",
        ],
        ["CC-BY-ND-4.0"],
        [],
    ),
    "CC-BY-NC": (
        [
            "CC BY-NC 4.0",
            "CC BY-NC-SA 4.0",
            "CC BY-NC-ND 3.0",
            "a Creative Commons Attribution-NonCommercial 4.0 International License",
        ],
        ["CC-BY-NC-4.0"],
        [],
    ),
    "public-domain": (
        ["CC0 1.0 Universal", "the Unlicense"],
        ["CC0-1.0", "Unlicense"],
        [
            "This is free and unencumbered software released into the public domain.",
            "This work is dedicated to the public domain.",
        ],
    ),
    "proprietary": (
        [],
        [],
        [
            "All rights reserved.",
            "Unauthorized copying of this file, via any medium, is strictly prohibited.",
            "No part of this publication may be reproduced or transmitted in any form or by any means without the "
            "prior written permission of the publisher.",
        ],
    ),
}

# Synthetic sentences that use licence vocabulary but do not apply any of the licences above.
HARD_NEGATIVES = (
    "She studied at MIT and later worked on the Apache web server.",
    "The pilot is licensed under the rules of the aviation authority.",
    "The album was released under the name of the band in version 2.0.",
    "The general public is free to use the library without a fee.",
    "He lost his license, and all rights to the house were reserved for his sons.",
    "This work is the result of a creative international program.",
    "Permission to land was granted, provided that the conditions are met.",
    "The software runs on BSD and GNU systems and is available under the Tools menu.",
    "This file is licensed under the terms of a separate agreement.",
    "Send a copy by mail, and cc the foundation by 4.",
)


def templates(family: str) -> list[str]:
    """Return all templates for a licence family: named notices, SPDX tags and excerpts."""
    names, spdx_ids, excerpts = FAMILIES[family]
    named_notices = [notice.format(name) for notice in NOTICES for name in names]
    return [
        *named_notices,
        *(f"SPDX-License-Identifier: {spdx_id}" for spdx_id in spdx_ids),
        *excerpts,
    ]
