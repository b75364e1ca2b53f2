"""License text and sentence templates used to generate the license classifier's training data.

Each license name maps to a family, and each sentence template has a placeholder for a name.
Examples are the cross product of the two, so the training set is much larger than these lists.
"""

# Standard text that grants or withholds a license: short notices and licenses' opening sentences.
TEMPLATES = {
    "AGPL": [
        "Licensed under the GNU Affero General Public License, version 3.",
        "SPDX-License-Identifier: AGPL-3.0",
        "You can redistribute it and/or modify it under the terms of the GNU Affero General Public "
        "License as published by the Free Software Foundation.",
    ],
    "Apache": [
        "Licensed under the Apache License, Version 2.0.",
        "SPDX-License-Identifier: Apache-2.0",
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ],
    "BSD": [
        "Licensed under the BSD 3-Clause License.",
        "Licensed under the BSD 2-Clause License.",
        "Released under the BSD License.",
        "SPDX-License-Identifier: BSD-3-Clause",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met.",
    ],
    "CC-BY": [
        "Licensed under CC BY 4.0.",
        "Licensed under a Creative Commons Attribution 4.0 International License.",
    ],
    "CC-BY-NC": [
        "Licensed under CC BY-NC 4.0.",
        "Licensed under CC BY-NC-ND 4.0.",
        "Licensed under CC BY-NC-SA 4.0.",
        "Licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
        "Licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives License.",
        "Licensed under a Creative Commons Attribution-NonCommercial-ShareAlike License.",
    ],
    "CC-BY-ND": [
        "Licensed under CC BY-ND 4.0.",
        "Licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.",
    ],
    "CC-BY-SA": [
        "Licensed under CC BY-SA 4.0.",
        "Licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
        "Text is available under the Creative Commons Attribution-ShareAlike License.",
    ],
    "GPL": [
        "Licensed under the GNU General Public License, version 2.",
        "Licensed under the GNU General Public License, version 3.",
        "SPDX-License-Identifier: GPL-3.0",
        "You can redistribute it and/or modify it under the terms of the GNU General Public "
        "License as published by the Free Software Foundation.",
    ],
    "LGPL": [
        "Licensed under the GNU Lesser General Public License, version 3.",
        "SPDX-License-Identifier: LGPL-2.1",
        "You can redistribute it and/or modify it under the terms of the GNU Lesser General Public "
        "License as published by the Free Software Foundation.",
    ],
    "MIT": [
        "Licensed under the MIT License.",
        "Released under the terms of the MIT License.",
        "SPDX-License-Identifier: MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files, to deal in the Software without restriction.",
    ],
    "MPL": [
        "Licensed under the Mozilla Public License, Version 2.0.",
        "SPDX-License-Identifier: MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ],
    "proprietary": [
        "All rights reserved.",
        "No part of this publication may be reproduced without prior written permission.",
        "Unauthorized copying of this file, via any medium, is strictly prohibited.",
    ],
    "public-domain": [
        "Dedicated to the public domain under CC0 1.0.",
        "SPDX-License-Identifier: CC0-1.0",
        "This is free and unencumbered software released into the public domain.",
    ],
}

# Common aliases for each license family, including full names and SPDX identifiers.
NAMES = {
    "AGPL": [
        "the GNU Affero General Public License",
        "the Affero GPL",
        "the GNU AGPL",
        "AGPLv3",
        "AGPL-3.0",
    ],
    "Apache": ["the Apache License", "the Apache Software License", "Apache 2.0"],
    "BSD": [
        "the BSD License",
        "the New BSD License",
        "BSD-2-Clause",
        "BSD-3-Clause",
        "BSD",
    ],
    "CC-BY": ["CC BY", "CC-BY-4.0", "the Creative Commons Attribution License"],
    "CC-BY-NC": [
        "CC BY-NC",
        "CC BY-NC-ND",
        "CC BY-NC-SA",
        "the Creative Commons Attribution-NonCommercial License",
        "the Creative Commons Attribution-NonCommercial-NoDerivatives License",
        "the Creative Commons Attribution-NonCommercial-ShareAlike License",
    ],
    "CC-BY-ND": ["CC BY-ND", "the Creative Commons Attribution-NoDerivatives License"],
    "CC-BY-SA": ["CC BY-SA", "the Creative Commons Attribution-ShareAlike License"],
    "GPL": [
        "the GNU General Public License",
        "the GNU GPL",
        "GPL",
        "GPLv2",
        "GPLv3",
        "GPL-2.0",
    ],
    "LGPL": [
        "the GNU Lesser General Public License",
        "the GNU Library General Public License",
        "the GNU LGPL",
        "LGPLv3",
        "LGPL-2.1",
    ],
    "MIT": ["the MIT License", "the MIT licence", "the Expat License", "MIT"],
    "MPL": ["the Mozilla Public License", "the MPL", "MPL-2.0"],
    "public-domain": ["CC0", "CC0-1.0", "the Unlicense", "Creative Commons Zero"],
}

# Licenses outside the families above, used as training data for the unknown class.
UNLISTED_NAMES = [
    "the Artistic License",
    "the Boost Software License",
    "the Common Development and Distribution License",
    "the Eclipse Public License",
    "the European Union Public Licence",
    "the GNU Free Documentation License",
    "the ISC License",
    "the Microsoft Public License",
    "the Open Government Licence",
    "the SIL Open Font License",
    "EPL-2.0",
    "Zlib",
]

# Optional version suffixes for license names.
VERSIONS = [
    ", version 2",
    ", Version 2.0",
    " version 3 or later",
    " v3",
    " 3.0",
    " 4.0 International",
]

# Sentence templates that grant the named license.
GRANTS = [
    "Licensed under {}.",
    "Licenced under {}.",
    "Released under {}.",
    "Distributed under {}.",
    "Published under {}.",
    "Available under {}.",
    "License: {}",
    "Licence: {}",
    "@license {}",
    "SPDX-License-Identifier: {}",
    "This file is licensed under {}.",
    "This work is licensed under {}.",
    "This work is under {}.",
    "This project is licensed under the terms of {}.",
    "This software is released under {}, see the LICENSE file.",
    "This program is free software, distributed under the terms of {}.",
    "This library is made available under {}.",
    "This is an open access article distributed under the terms of {}.",
    "The source code is provided under {}.",
    "The data set is shared under {}.",
    "The package comes under {}.",
    "Our content is offered under {}.",
    "Except where otherwise noted, content on this site is licensed under {}.",
    "Use of this source code is governed by {} that can be found in the LICENSE file.",
    "The contents of this file are subject to the terms of {}.",
    "This code is covered by {}.",
    "You may use, copy and modify it under the terms of {}.",
    "Licensed under {}; you may not use this file except in compliance with the License.",
    "Copyright the authors, licensed to you under {}.",
    "We release this code under {}.",
    "We are making the model available under {}.",
    "I hereby publish it under {}.",
    "The text may be reused under {}.",
    "The program can be redistributed and modified under {}.",
    "License of the data: {}",
    "License(s): {}",
]

# Sentence templates that mention a license without granting it.
MENTIONS = [
    "Not licensed under {}.",
    "This file is not licensed under {}.",
    "This software is not released under {}.",
    "The data is not available under {}.",
    "The images are not distributed under the terms of {}.",
    "This code is not covered by {}.",
    "The logo isn't licensed under {}.",
    "The program is no longer released under {}.",
    "The project is no longer licensed under {}.",
    "It was never published under {}.",
    "It has never been licensed under {}.",
    "The manual was never made available under {}.",
    "We never offered the code under {}.",
    "This library is no longer available under {}.",
    "The text is no longer published under the terms of {}.",
    "It is no longer provided under {}.",
    "This work cannot be distributed under {}.",
    "Nothing here is licensed under {}.",
    "{} does not apply to this work.",
    "What does {} allow?",
    "Why is it licensed under {}?",
    "Should I release my code under {}?",
    "If it were licensed under {}, we could use it.",
    "The court discussed {} at length.",
    "Many people prefer {} to other licenses.",
    "This article explains the terms of {}.",
    "Read more about {} here.",
    "{} is a popular license.",
    "They had worked with {} for years.",
    "A report on {} and its license terms was discussed.",
    "The machines at {} were operated under supervision.",
    "{}",
]

# Unrelated sentences that resemble license notices.
HARD_NEGATIVES = [
    "The bar is licensed under the terms of the liquor act.",
    "A driving license may be obtained by any person of the general public.",
    "The MIT students were released under the supervision of the court.",
    "The prisoner was released under the terms of the amnesty.",
    "The novel was published under a pen name.",
    "The medicine is available under several brand names.",
    "The engines are made under license abroad.",
    "The doctor's license was suspended.",
    "The Apache server, version 2.0, is free of charge.",
    "All seats are reserved, and all rights of way stay open.",
    "The file was published by the Foundation without prior modification.",
    "The damage is covered by the insurance, subject to the terms of the policy.",
]

# English stop words, added around examples as noise so they do not become predictive of any label.
COMMON_WORDS = (
    "a an and are as at be by for from has in is it of on that the this to was we with"
)
