"""Seed training examples for the license classifier, and the templates used to validate its predictions."""

NO_LICENSE = "none"
UNKNOWN = "unknown"

# Common license names by family. Tokenization drops version numbers, so the ones used here are arbitrary. The UNKNOWN
# entries are training examples of licenses outside the supported families.
NAMES = {
    "Apache": ("Apache License", "Apache Software License", "Apache-2.0"),
    "MIT": ("MIT License", "Expat license", "MIT-style license", "MIT"),
    "BSD": (
        "BSD License",
        "BSD 3-Clause License",
        "3-clause BSD license",
        "BSD-style license",
        "BSD-3-Clause",
        "BSD",
    ),
    "GPL": (
        "GNU General Public License",
        "GNU GPL",
        "GPL license",
        "GPLv2",
        "GPL-2.0",
        "GPL-2.0-or-later",
    ),
    "LGPL": (
        "GNU Lesser General Public License",
        "GNU Library General Public License",
        "GNU LGPL",
        "LGPLv3",
        "LGPL",
    ),
    "AGPL": (
        "GNU Affero General Public License",
        "Affero GPL",
        "GNU AGPL",
        "AGPLv3",
        "AGPL",
    ),
    "MPL": ("Mozilla Public License", "MPL license", "MPL-2.0"),
    "CC-BY": (
        "CC BY 4.0",
        "Creative Commons Attribution",
        "Creative Commons Attribution 4.0 International License",
    ),
    "CC-BY-SA": (
        "CC BY-SA 4.0",
        "Creative Commons Attribution-ShareAlike",
        "Creative Commons Attribution-Share Alike",
        "Creative Commons Attribution-ShareAlike 4.0 International License",
    ),
    "CC-BY-NC": (
        "CC BY-NC 4.0",
        "CC BY-NC-SA 4.0",
        "CC BY-NC-ND 4.0",
        "Creative Commons Attribution-NonCommercial",
        "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License",
        "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License",
    ),
    "CC-BY-ND": (
        "CC BY-ND 4.0",
        "Creative Commons Attribution-NoDerivatives",
        "Creative Commons Attribution-NoDerivs",
    ),
    "public-domain": (
        "CC0",
        "CC0 1.0 Universal",
        "CC0 public domain dedication",
        "Creative Commons Zero",
        "Unlicense",
    ),
    UNKNOWN: (
        "Eclipse Public License",
        "Boost Software License",
        "Artistic License",
        "European Union Public Licence",
        "Open Database License",
        "SIL Open Font License",
        "GNU Free Documentation License",
        "commercial license",
    ),
}

# License grant sentences with a placeholder for the name. A multi-word name used as a heading also counts as a grant.
NOTICE_TEMPLATES = (
    "Licensed under the {}.",
    "This work is licensed under a {}.",
    "Released under the {}.",
    "This software is distributed under the terms of the {}.",
    "The text is available under the {}.",
    "Published under the {} by its authors.",
    "Use of this source code is governed by a {}.",
    "License: {}",
    "SPDX-License-Identifier: {}",
    "You may copy and share this file under the conditions of the {}.",
    "The contents are subject to the {}.",
    "All files are covered by the {}.",
    "This project is {} licensed.",
)
# A license name counts as a grant if it follows one of these words, optionally with "the" in between.
GRANTING_WORDS = ("under", "of", "by", "to", "license", "identifier")

# Synthetic sentences that mention a license without granting it.
MENTIONS = (
    "Critics find the {} hard to read.",
    "The talk compared the {} with older ones and explained its history.",
    "It is compatible with the {} and with several others.",
    "Unlike the {}, ours was written by a lawyer.",
    "Why do so many projects prefer the {} nowadays?",
)

# Boilerplate prescribed by the licenses themselves, plus common proprietary notices.
STANDARD_NOTICES = {
    "Apache": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License.",
        "Licensed to the Apache Software Foundation (ASF) under one or more contributor license agreements.",
    ),
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction',
    ),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met",
    ),
    **{
        family: (
            "This program is free software: you can redistribute it and/or modify it under the terms of the "
            f"GNU {variant}General Public License as published by the Free Software Foundation",
        )
        for family, variant in {"GPL": "", "LGPL": "Lesser ", "AGPL": "Affero "}.items()
    },
    "MPL": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    "public-domain": (
        "This is free and unencumbered software released into the public domain.",
        "This work has been dedicated to the public domain.",
    ),
    "proprietary": (
        "All rights reserved.",
        "No part of this publication may be reproduced without the prior written permission of the publisher.",
        "Proprietary and confidential; unauthorized copying of this file is strictly prohibited.",
    ),
}

# Synthetic sentences that share vocabulary with license notices but are not notices.
HARD_NEGATIVES = (
    "Her driving license was suspended under the new law.",
    "Only a licensed electrician may carry out this work.",
    "The general public was not told that version 3 had been released.",
    "She studied at MIT and later wrote software for the Apache web server.",
    "The prisoner was released under the terms of the agreement.",
    "All seats are reserved, and the rights to the film were sold.",
    "Mozilla released version 2.0 of its browser for GNU and BSD systems.",
    "The House of Commons debated creative ways to inform the public.",
    "Permission to park is granted free of charge to any person with a ticket.",
    "The source code and documentation files are available in this domain.",
    "You need a license to fish in this lake.",
    "The bar was closed to the public until its licence was renewed.",
    "The license fee pays for public television.",
    "A copy of the marriage license is available on request.",
    "The gardens are open to the public, and the library is free to use.",
    "Der Zug kommt mit zehn Minuten Verspätung.",
)


def build_seed_examples() -> list[tuple[str, str, int | None, str]]:
    """Return a (category, family, template index, text) tuple for each seed example.

    Headings and standard notices have no index. Their wording is fixed, so they are never held out.
    """
    pairs = [(family, name) for family, names in NAMES.items() for name in names]
    return [
        *(
            (family, family, i, template.format(name))
            for family, name in pairs
            for i, template in enumerate(NOTICE_TEMPLATES)
        ),
        *((family, family, None, name) for family, name in pairs if " " in name),
        *(
            (family, family, None, notice)
            for family, notices in STANDARD_NOTICES.items()
            for notice in notices
        ),
        *(
            ("mention", NO_LICENSE, i, template.format(name))
            for _, name in pairs
            for i, template in enumerate(MENTIONS)
        ),
        *(
            ("lookalike", NO_LICENSE, i, sentence)
            for i, sentence in enumerate(("", *HARD_NEGATIVES))
        ),
    ]


def sentence_templates() -> list[tuple[str, str]]:
    """Return (family, sentence) pairs that validate a prediction without a license name match.

    Unknown licenses use the notice templates with the name left blank.
    """
    standard = [
        (family, notice)
        for family, notices in STANDARD_NOTICES.items()
        for notice in notices
    ]
    return standard + [(UNKNOWN, template.format("")) for template in NOTICE_TEMPLATES]
