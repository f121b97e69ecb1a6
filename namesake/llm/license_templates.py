"""Templates for common license notices, used to train the license classifier."""

from __future__ import annotations

UNKNOWN = "unknown"
PROSE = "none"

# Names and aliases for each public license family.
LICENSE_NAMES = {
    "MIT": ("MIT License", "MIT", "Expat License"),
    "Apache": ("Apache License, Version 2.0", "Apache-2.0", "Apache Software License"),
    "BSD": ("BSD License", "BSD-3-Clause", "BSD 2-Clause License"),
    "ISC": ("ISC License", "ISC"),
    "GPL": (
        "GNU General Public License, version 3",
        "GNU GPL",
        "GPL-2.0",
        "GPL-3.0",
        "GPLv3",
    ),
    "LGPL": ("GNU Lesser General Public License", "GNU LGPL", "LGPL-2.1", "LGPL-3.0"),
    "AGPL": ("GNU Affero General Public License", "GNU AGPL", "AGPL-3.0"),
    "MPL": ("Mozilla Public License", "MPL-2.0"),
    "EPL": ("Eclipse Public License", "EPL-2.0"),
    "CC-BY": ("CC BY 4.0", "Creative Commons Attribution License"),
    "CC-BY-SA": ("CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike License"),
    "CC-BY-ND": ("CC BY-ND 4.0", "Creative Commons Attribution-NoDerivatives License"),
    "CC-BY-NC": (
        "CC BY-NC 4.0",
        "CC BY-NC-SA 4.0",
        "CC BY-NC-ND 4.0",
        "Creative Commons Attribution-NonCommercial License",
        "Creative Commons Attribution-NonCommercial-ShareAlike License",
    ),
    "public-domain": ("CC0 1.0", "Unlicense", "Creative Commons Zero"),
    UNKNOWN: (
        "",
        "License",
        "Public License",
        "Software License Agreement",
        "Community License",
    ),
}

# Notice format strings, each with a placeholder for the license name.
NOTICE_FORMATS = (
    "Licensed under {}.",
    "Licensed under the {}.",
    "Released under the {}.",
    "This work is licensed under a {}.",
    "Distributed under the terms of the {}.",
    "Text is available under the {}.",
    "SPDX-License-Identifier: {}",
)

_FREE_SOFTWARE_NOTICE = (
    "This program is free software: you can redistribute it and/or modify it under the terms of"
    " the {} as published by the Free Software Foundation."
)

# Opening sentences from license texts and standard headers.
LICENSE_EXCERPTS = {
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        " software and associated documentation files, to deal in the Software without"
        " restriction.",
    ),
    "Apache": (
        "Licensed under the Apache License, Version 2.0; you may not use this file except in"
        " compliance with the License.",
    ),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are"
        " permitted provided that the following conditions are met.",
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
        " without fee is hereby granted.",
    ),
    "GPL": (_FREE_SOFTWARE_NOTICE.format("GNU General Public License"),),
    "LGPL": (_FREE_SOFTWARE_NOTICE.format("GNU Lesser General Public License"),),
    "AGPL": (_FREE_SOFTWARE_NOTICE.format("GNU Affero General Public License"),),
    "MPL": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    "EPL": (
        "This program and the accompanying materials are made available under the terms of the"
        " Eclipse Public License.",
    ),
    "public-domain": (
        "This is free and unencumbered software released into the public domain.",
        "This work is dedicated to the public domain.",
    ),
    "proprietary": (
        "All rights reserved.",
        "Proprietary and confidential. Unauthorized copying of this file is strictly prohibited.",
        "No part of this publication may be reproduced without prior written permission.",
    ),
}

# Boilerplate that can accompany a notice without changing its license family.
NOTICE_SUFFIXES = (
    "",
    "",
    "Copyright (c) the authors.",
    "Version 2.0",
    "version 3",
    "4.0 International",
)
RIGHTS_RESERVED_NOTICE = "Copyright. All rights reserved."

# Synthetic sentences that use license vocabulary without granting or reserving any rights.
HARD_NEGATIVES = (
    "She renewed her license to drive, and he is a licensed plumber.",
    "Researchers at MIT released a new version of the program.",
    "The Apache lived there long before the Apache web server was written.",
    "A gnu grazed under the trees during the eclipse.",
    "The general public has rights, and all of them matter.",
    "Seats are reserved for members of the House of Commons.",
    "Creative work is free to take any form, with or without attribution.",
    "The prisoner was released under the terms of the agreement.",
    "The software is available in source and binary forms, version 2.0 or 3.",
    "Send a copy by mail and cc the community; the file is in the public folder.",
    "Mozilla published the documentation of its code for BSD systems.",
    "Permission to publish this text was granted on the following conditions.",
)


def build_standard_templates() -> list[tuple[str, str]]:
    """Return (family, notice) pairs. `UNKNOWN` notices mention a license of no known family."""
    formatted_notices = [
        (family, notice_format.format(name))
        for family, names in LICENSE_NAMES.items()
        for name in names
        for notice_format in NOTICE_FORMATS
    ]
    return formatted_notices + [
        (family, text) for family, texts in LICENSE_EXCERPTS.items() for text in texts
    ]
