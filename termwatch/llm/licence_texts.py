"""Training texts for the licence classifier: public licence notices and hard negatives that resemble them."""

from __future__ import annotations

# Licence names as they appear in prose, by family.
_LICENCE_NAMES = {
    "AGPL": ("the GNU Affero General Public License", "the AGPL", "the AGPLv3"),
    "Apache": (
        "the Apache License, Version 2.0",
        "the Apache License",
        "the Apache 2.0 license",
    ),
    "BSD": (
        "the BSD License",
        "the BSD 3-Clause License",
        "the 2-clause BSD license",
        "a BSD-style license",
    ),
    "CC-BY": (
        "CC BY 4.0",
        "CC BY 3.0",
        "a Creative Commons Attribution 4.0 International License",
    ),
    "CC-BY-NC": (
        "CC BY-NC 4.0",
        "CC BY-NC-SA 3.0",
        "CC BY-NC-ND 4.0",
        "a Creative Commons Attribution-NonCommercial 4.0 International License",
        "a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License",
        "a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License",
    ),
    "CC-BY-ND": (
        "CC BY-ND 4.0",
        "a Creative Commons Attribution-NoDerivatives 4.0 International License",
    ),
    "CC-BY-SA": (
        "CC BY-SA 4.0",
        "CC BY-SA 3.0",
        "a Creative Commons Attribution-ShareAlike 4.0 International License",
    ),
    "GPL": (
        "the GNU General Public License",
        "the GNU General Public License, version 2",
        "the GNU General Public License, version 3",
        "the GNU GPL",
        "the GPLv3",
    ),
    "LGPL": (
        "the GNU Lesser General Public License",
        "the GNU Library General Public License",
        "the LGPL",
    ),
    "MIT": ("the MIT License", "an MIT-style license", "the Expat License"),
    "MPL": ("the Mozilla Public License 2.0", "the MPL 2.0"),
    "public-domain": ("CC0 1.0 Universal", "the Unlicense"),
}
# Licences outside the supported families, which must not be classified as one of them.
_OTHER_LICENCE_NAMES = (
    "the Artistic License 2.0",
    "the Boost Software License, Version 1.0",
    "the Eclipse Public License, version 2",
    "the GNU Free Documentation License",
    "the Open Government Licence 3.0",
    "the following license",
    "the same license",
)
# Format strings that turn a licence name into a notice.
_NOTICE_FORMATS = (
    "Licensed under {}.",
    "Released under {}.",
    "This work is licensed under {}.",
    "Distributed under the terms of {}.",
    "Content is available under {}.",
)
_SPDX_IDENTIFIERS = {
    "AGPL": ("AGPL-3.0",),
    "Apache": ("Apache-2.0",),
    "BSD": ("BSD-2-Clause", "BSD-3-Clause"),
    "CC-BY": ("CC-BY-4.0",),
    "CC-BY-NC": ("CC-BY-NC-4.0", "CC-BY-NC-SA-4.0", "CC-BY-NC-ND-4.0"),
    "CC-BY-ND": ("CC-BY-ND-4.0",),
    "CC-BY-SA": ("CC-BY-SA-4.0",),
    "GPL": ("GPL-2.0", "GPL-3.0"),
    "LGPL": ("LGPL-2.1", "LGPL-3.0"),
    "MIT": ("MIT",),
    "MPL": ("MPL-2.0",),
    "public-domain": ("CC0-1.0", "Unlicense"),
}
_GNU_GRANT = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} as "
    "published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."
)
# Grant clauses from the licence texts and their standard headers.
_GRANTS = {
    "AGPL": (_GNU_GRANT.format("Affero General Public License"),),
    "Apache": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License.",
        "Licensed to the Apache Software Foundation (ASF) under one or more contributor license agreements.",
    ),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met:",
        "Redistribution and use in source and binary forms are permitted",
    ),
    "GPL": (_GNU_GRANT.format("General Public License"),),
    "LGPL": (_GNU_GRANT.format("Lesser General Public License"),),
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction',
    ),
    "MPL": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    "proprietary": (
        "All rights reserved.",
        "Copyright by the author. All rights reserved.",
        "Alle Rechte vorbehalten.",
        "Tous droits réservés.",
        "Todos los derechos reservados.",
        "No part of this publication may be reproduced without the prior written permission of the publisher.",
        "Unauthorized copying of this file, via any medium, is strictly prohibited.",
    ),
    "public-domain": (
        "This is free and unencumbered software released into the public domain.",
        "This work has been dedicated to the public domain.",
    ),
}

# (family, notice text) pairs.
TEMPLATES = (
    *(
        (family, fmt.format(name))
        for family, names in _LICENCE_NAMES.items()
        for name in names
        for fmt in _NOTICE_FORMATS
    ),
    *(
        (family, f"SPDX-License-Identifier: {name}")
        for family, names in _SPDX_IDENTIFIERS.items()
        for name in names
    ),
    *((family, grant) for family, grants in _GRANTS.items() for grant in grants),
)

# Bigrams that distinguish each Creative Commons variant, in their common spellings.
_CC_VARIANT_BIGRAMS = {
    "CC-BY": (),
    "CC-BY-NC": ("by nc", "attribution noncommercial", "attribution non"),
    "CC-BY-ND": (
        "by nd",
        "attribution noderivatives",
        "attribution noderivs",
        "attribution no",
    ),
    "CC-BY-SA": ("by sa", "attribution sharealike", "attribution share"),
}
# For each Creative Commons family, the bigrams that indicate a different variant.
CONFLICTING_BIGRAMS = {
    family: [
        bigram
        for other, bigrams in _CC_VARIANT_BIGRAMS.items()
        if other != family
        for bigram in bigrams
    ]
    for family in _CC_VARIANT_BIGRAMS
}

# Sentences that share vocabulary with licence notices but do not grant a supported licence.
HARD_NEGATIVES = (
    *(fmt.format(name) for name in _OTHER_LICENCE_NAMES for fmt in _NOTICE_FORMATS),
    "You need a valid license to drive, and the general public may apply for one.",
    "The restaurant is licensed to sell wine under the terms of the act.",
    "She studied at MIT and later released her work as a book.",
    "Wir fahren mit dem Zug, und alle Rechte der Fahrgäste gelten.",
    "The Apache helicopter was released from service in its second version.",
    "Apache Spark version 2.0 is software for data processing.",
    "The gnu is an antelope, and the lesser kudu is another.",
    "All tables are reserved, and all guests have the same rights.",
    "Human rights are the subject of an international agreement.",
    "The House of Commons praised the creative industries.",
    "Mozilla released version 3.0 of its browser to the public.",
    "The engine has 400 cc and is made by a firm in SA.",
    "Copy this file to the source folder and modify the following code.",
    "Permission was granted to use the library free of charge.",
    "The domain name is available to the public.",
    "Copyright law protects the author of a work.",
    "Tous les droits de l'homme; todos los derechos humanos.",
    "See sections 1, 2, 3 and 4, or version 4.0 of the documentation.",
)
