"""Public licence notice templates and a rule-based generator of labelled training paragraphs."""

import random

UNKNOWN, PROPRIETARY = "unknown", "proprietary"

# Phrases that reference a licence by name.
NOTICE_TEMPLATES = [
    "licensed under {}",
    "released under {}",
    "available under {}",
    "published under {}",
    "distributed under {}",
    "under the terms of {}",
]

# Common names and aliases for each licence family.
LICENCE_NAMES = {
    "AGPL": [
        "the GNU Affero General Public License",
        "the GNU AGPL",
        "the AGPL",
        "AGPLv3",
    ],
    "Apache": ["the Apache License", "the Apache Software License", "Apache 2.0"],
    "BSD": [
        "the BSD License",
        "the BSD 2-Clause License",
        "the BSD 3-Clause License",
        "a BSD-style license",
    ],
    "CC-BY": [
        "CC BY 3.0",
        "CC BY 4.0",
        "a Creative Commons Attribution License",
        "a Creative Commons Attribution 4.0",
    ],
    "CC-BY-NC": [
        "CC BY-NC",
        "CC BY-NC-ND",
        "CC BY-NC-SA",
        "a Creative Commons Attribution-NonCommercial",
    ],
    "CC-BY-ND": ["CC BY-ND", "a Creative Commons Attribution-NoDerivatives"],
    "CC-BY-SA": ["CC BY-SA", "a Creative Commons Attribution-ShareAlike"],
    "GPL": [
        "the GNU General Public License",
        "the GNU GPL",
        "the GPL",
        "GPLv2",
        "GPLv3",
    ],
    "ISC": ["the ISC License"],
    "LGPL": [
        "the GNU Lesser General Public License",
        "the GNU Library General Public License",
        "the LGPL",
    ],
    "MIT": ["the MIT License", "the Expat License", "MIT"],
    "MPL": ["the Mozilla Public License", "the MPL"],
    "public-domain": ["CC0", "the Unlicense"],
}

# SPDX identifier for each family, generally without a version.
IDENTIFIERS = {family: family for family in LICENCE_NAMES} | {
    "CC-BY": "CC-BY-4.0",
    "public-domain": "CC0",
}

# URLs of the published licence texts.
LICENCE_URLS = {
    "Apache": "apache.org/licenses/LICENSE-2.0",
    "CC-BY": "creativecommons.org/licenses/by/4.0",
    "CC-BY-NC": "creativecommons.org/licenses/by-nc",
    "CC-BY-ND": "creativecommons.org/licenses/by-nd",
    "CC-BY-SA": "creativecommons.org/licenses/by-sa",
    "MIT": "opensource.org/licenses/MIT",
    "public-domain": "creativecommons.org/publicdomain/zero",
}

# Excerpts from standard licence texts and file headers.
CLAUSES = {
    "Apache": [
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is "
        'distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.',
    ],
    "BSD": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the "
        "following disclaimer.",
    ],
    "GPL": [
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation",
    ],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ],
    "LGPL": [
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser "
        "General Public License as published by the Free Software Foundation",
    ],
    "AGPL": [
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero "
        "General Public License as published by the Free Software Foundation",
    ],
    "MIT": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction',
    ],
    "MPL": [
        "This Source Code Form is subject to the terms of the Mozilla Public License"
    ],
    PROPRIETARY: [
        "All rights reserved.",
        "Alle Rechte vorbehalten.",
        "Todos los derechos reservados.",
        "Tous droits réservés.",
        "No part of this publication may be reproduced without the prior written permission of the publisher.",
    ],
    "public-domain": [
        "This is free and unencumbered software released into the public domain.",
        "dedicated to the public domain",
        "released into the public domain",
    ],
}

# Sentences that share vocabulary with licence notices but do not grant a licence.
HARD_NEGATIVES = [
    "They studied physics at MIT and now teach.",
    "The Apache web server was released in 1995.",
    "A driving license is required to rent a car.",
    "The restaurant is licensed to sell wine.",
    "Tickets are available to the general public.",
    "The prisoner was released under strict conditions.",
    "The gnu is an antelope of the African plains.",
    "All seats are reserved for members.",
    "Human rights are protected by law.",
    "Mozilla published a new version of its browser.",
    "The domain name was bought by a public library.",
    "Version 2.0 of the software is available for free.",
    "Creative work is done in the commons room.",
    "You may copy the file to another folder.",
    "The goods are distributed under the terms of the contract.",
    "Which is better for a small project, BSD or GPL?",
]
OTHER_LICENCES = [
    "the Artistic License",
    "the Eclipse Public License",
    "a commercial license",
    "our own license",
]
SUBJECTS = [
    "",
    "",
    "This work is",
    "This software is",
    "This file is",
    "The text is",
    "Copyright 2020 the authors.",
]
VERSIONS = [
    "",
    "",
    "",
    "2.0",
    "3.0",
    "4.0",
    "version 2",
    "version 3",
    "Version 2.0",
    "4.0 International License",
]


def templates() -> list[tuple[str, str]]:
    """Return a (family, text) pair for every known licence notice."""
    name_notices = [
        (family, phrase.format(name))
        for family, names in LICENCE_NAMES.items()
        for name in names
        for phrase in NOTICE_TEMPLATES
    ]
    spdx_notices = [
        (family, f"SPDX-License-Identifier: {identifier}")
        for family, identifier in IDENTIFIERS.items()
    ]
    clause_notices = [
        (family, clause) for family, clauses in CLAUSES.items() for clause in clauses
    ]
    return [*name_notices, *spdx_notices, *LICENCE_URLS.items(), *clause_notices]


def generate_training_paragraphs(
    samples_per_family: int = 200, seed: int = 42
) -> list[tuple[str, str]]:
    """Generate synthetic (family, text) training examples.

    Each family gets `samples_per_family` notices, augmented with random context and word dropout.
    Another `4 * samples_per_family` negative examples are labelled UNKNOWN.
    """
    rng = random.Random(seed)
    all_templates = templates()
    notices_by_family = {
        family: [text for label, text in all_templates if label == family]
        for family in sorted({*LICENCE_NAMES, *CLAUSES})
    }
    template_words = [word for _, text in all_templates for word in text.split()]

    def augment_text(text: str) -> str:
        words = text.split()
        retained_words = [
            word for word in words if len(words) < 20 or rng.random() > 0.03
        ]
        sentences = [
            f"{rng.choice(SUBJECTS)} {' '.join(retained_words)} {rng.choice(VERSIONS)}."
        ]
        sentences += rng.sample(HARD_NEGATIVES, rng.choice([0, 0, 1, 2]))
        return " ".join(rng.sample(sentences, len(sentences)))

    def generate_negative_example() -> str:
        unsupported_notice = rng.choice(NOTICE_TEMPLATES).format(
            rng.choice(OTHER_LICENCES)
        )
        noise_text = " ... x ".join(rng.sample(template_words, rng.randint(1, 6)))
        return rng.choice(
            [
                augment_text(unsupported_notice),
                augment_text(rng.choice(HARD_NEGATIVES)),
                noise_text,
            ]
        )

    positive_examples = [
        (family, augment_text(rng.choice(texts + 3 * CLAUSES.get(family, []))))
        for family, texts in notices_by_family.items()
        for _ in range(samples_per_family)
    ]
    return positive_examples + [
        (UNKNOWN, generate_negative_example()) for _ in range(4 * samples_per_family)
    ]
