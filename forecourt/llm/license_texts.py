"""Reference texts for training and validating the license classifier."""

# Standard notices and the most distinctive clauses for each license family.
# Brackets mark the license name that is required for a notice to match.
TEMPLATES = {
    "MIT": [
        "Licensed under the [MIT] License",
        "Released under the [MIT] License",
        "Distributed under the terms of the [MIT] License",
        "SPDX-License-Identifier: [MIT]",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and"
        " associated documentation files (the Software), to deal in the Software without restriction",
        "The above copyright notice and this permission notice shall be included in all copies or substantial"
        " portions of the Software",
    ],
    "Apache": [
        "Licensed under the [Apache] License, Version 2.0",
        "Released under the [Apache] 2.0 License",
        "SPDX-License-Identifier: [Apache]-2.0",
        "www.[apache].org/licenses/LICENSE-2.0",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is"
        " distributed on an AS IS BASIS",
    ],
    "BSD": [
        "Licensed under the [BSD] 3-Clause License",
        "Licensed under the [BSD] 2-Clause License",
        "Released under the [BSD] License",
        "Use of this source code is governed by a [BSD]-style license",
        "SPDX-License-Identifier: [BSD]",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided"
        " that the following conditions are met",
    ],
    "ISC": [
        "Licensed under the [ISC] License",
        "SPDX-License-Identifier: [ISC]",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is"
        " hereby granted",
    ],
    "MPL": [
        "Licensed under the [Mozilla Public] License",
        "SPDX-License-Identifier: [MPL]",
        "This Source Code Form is subject to the terms of the [Mozilla Public] License, v. 2.0",
    ],
    "GPL": [
        "Licensed under the [GNU General Public] License",
        "Released under the GNU [GPL]",
        "SPDX-License-Identifier: [GPL]",
        "under the terms of the [GNU General Public] License as published by",
    ],
    "LGPL": [
        "Licensed under the [GNU Lesser General Public] License",
        "Released under the GNU [LGPL]",
        "SPDX-License-Identifier: [LGPL]",
        "under the terms of the [GNU Lesser General Public] License as published by",
    ],
    "AGPL": [
        "Licensed under the [GNU Affero General Public] License",
        "Released under the GNU [AGPL]",
        "SPDX-License-Identifier: [AGPL]",
        "under the terms of the [GNU Affero General Public] License as published by",
    ],
    "CC-BY": [
        "Licensed under [CC BY] 4.0",
        "Licensed under a Creative Commons [Attribution] 4.0 International License",
        "creativecommons.org/[licenses/by]/4.0",
    ],
    "CC-BY-SA": [
        "Licensed under [CC BY-SA]",
        "Available under the Creative Commons [Attribution-ShareAlike] License",
        "creativecommons.org/[licenses/by-sa]",
    ],
    "CC-BY-NC": [
        "Licensed under [CC BY-NC]",
        "Licensed under a Creative Commons [Attribution-NonCommercial] License",
        "creativecommons.org/[licenses/by-nc]",
    ],
    "CC-BY-ND": [
        "Licensed under [CC BY-ND]",
        "Licensed under a Creative Commons [Attribution-NoDerivatives] License",
        "creativecommons.org/[licenses/by-nd]",
    ],
    "CC-BY-NC-SA": [
        "Licensed under [CC BY-NC-SA]",
        "Licensed under a Creative Commons [Attribution-NonCommercial-ShareAlike] License",
        "creativecommons.org/[licenses/by-nc-sa]",
    ],
    "CC-BY-NC-ND": [
        "Licensed under [CC BY-NC-ND]",
        "Licensed under a Creative Commons [Attribution-NonCommercial-NoDerivatives] License",
        "creativecommons.org/[licenses/by-nc-nd]",
    ],
    "public-domain": [
        "This is free and unencumbered software released into the public domain",
        "This work is dedicated to the public domain",
        "[CC0] 1.0 Universal",
    ],
    "proprietary": [
        "All rights reserved",
        "Unauthorized copying of this file, via any medium, is strictly prohibited",
        "No part of this publication may be reproduced, stored in a retrieval system or transmitted in any form"
        " without the prior written permission of the publisher",
    ],
}

# Boilerplate that can surround a notice from any family, so it must not influence the predicted family.
NOTICE_PREFIXES = [
    "This work is",
    "This software is",
    "This file is",
    "The content is",
    "Copyright (c) 2020 the authors",
    "This program is free software; you can redistribute it and/or modify it",
]
NOTICE_SUFFIXES = [
    "version 2",
    "version 3 or later",
    "2.0",
    "3.0",
    "4.0",
    "4.0 International",
    "see the LICENSE file",
    "the Free Software Foundation",
]

# Sentences that use licensing vocabulary but do not declare a license.
HARD_NEGATIVES = [
    "You need a valid driving license to rent a car",
    "The restaurant is licensed under the state liquor laws",
    "The prisoner was released under the terms of the agreement",
    "They studied computer science at MIT",
    "The Apache web server was restarted",
    "BSD and GNU tools take different options",
    "The general public was not admitted",
    "All seats are reserved, and human rights matter to all",
    "Permission was granted to build on the commons",
    "The new version is available free of charge",
    "The film was distributed by a creative studio in Raleigh, NC",
    "A public domain name points to the source of the software",
]

# Notices and clauses from licenses outside the supported families. These must be classified as unknown.
UNLISTED_LICENSE_TEMPLATES = [
    "Licensed under the [Eclipse Public] License",
    "Licensed under the [Microsoft Public] License",
    "Licensed under the [SIL Open Font] License, Version 1.1",
    "Released under the [Artistic] License 2.0",
    "Released under the [PostgreSQL] License",
    "Distributed under the [Boost Software] License",
    "Distributed under the terms of the [LaTeX Project Public] License",
    "Available under the [Open Database] License",
    "under the terms of the [GNU Free Documentation] License as published by",
    "This file is subject to the terms of the [Common Development and Distribution] License",
    "SPDX-License-Identifier: [EPL]-2.0",
    "SPDX-License-Identifier: [BSL]-1.0",
    "Permission is granted to copy, distribute and/or modify this document",
    "Everyone is permitted to use this software for any purpose, and to copy and distribute it without restriction",
    "This software is provided as is, without warranty of any kind, express or implied",
    "Use of the software is subject to the following conditions",
]
