"""Training data and reference templates for the licence classifier."""

# Standard notices and distinctive sentences from the licence text, keyed by licence family.
TEMPLATES = {
    "AGPL": (
        "Licensed under the GNU Affero General Public License.",
        "You can redistribute it and/or modify it under the terms of the GNU Affero General Public License as "
        "published by the Free Software Foundation.",
        "SPDX-License-Identifier: AGPL-3.0",
    ),
    "Apache": (
        "Licensed under the Apache License, Version 2.0.",
        "Distributed under the Apache 2.0 license.",
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        "SPDX-License-Identifier: Apache-2.0",
    ),
    "BSD": (
        "Licensed under the BSD License.",
        "Released under the BSD 3-Clause License.",
        "Released under the BSD 2-Clause License.",
        "Use of this source code is governed by a BSD-style license.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met.",
        "SPDX-License-Identifier: BSD-3-Clause",
    ),
    "CC-BY": (
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ),
    "CC-BY-NC": (
        "Licensed under CC BY-NC 4.0.",
        "Licensed under CC BY-NC-SA 4.0.",
        "Licensed under CC BY-NC-ND 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ),
    "CC-BY-ND": (
        "Licensed under CC BY-ND 4.0.",
        "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.",
    ),
    "CC-BY-SA": (
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ),
    "GPL": (
        "Licensed under the GNU General Public License.",
        "Released under the GNU GPL.",
        "You can redistribute it and/or modify it under the terms of the GNU General Public License as published by "
        "the Free Software Foundation.",
        "SPDX-License-Identifier: GPL-3.0",
    ),
    "ISC": (
        "Licensed under the ISC License.",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted.",
        "SPDX-License-Identifier: ISC",
    ),
    "LGPL": (
        "Licensed under the GNU Lesser General Public License.",
        "You can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as "
        "published by the Free Software Foundation.",
        "SPDX-License-Identifier: LGPL-2.1",
    ),
    "MIT": (
        "Licensed under the MIT License.",
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files.",
        "SPDX-License-Identifier: MIT",
    ),
    "MPL": (
        "Licensed under the Mozilla Public License.",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "SPDX-License-Identifier: MPL-2.0",
    ),
    "Proprietary": (
        "All rights reserved.",
        "Unauthorized copying of this file, via any medium, is strictly prohibited.",
        "No part of this publication may be reproduced without prior written permission.",
    ),
    "Public-Domain": (
        "This is free and unencumbered software released into the public domain.",
        "This work is dedicated to the public domain.",
        "Released under CC0 1.0 Universal.",
    ),
}

# Synthetic sentences that use licence vocabulary but do not grant a licence.
HARD_NEGATIVES = (
    "The court suspended the driving license for a year.",
    "The bar is licensed under the local alcohol act.",
    "The prisoner was released under the terms of an amnesty.",
    "The researchers at MIT published a new version of the study.",
    "The Apache web server was upgraded to version 2.4.",
    "The museum is open to the general public free of charge.",
    "All seats are reserved, and all human rights are universal.",
    "The House of Commons debated creative industries and international trade.",
    "The gnu is a lesser known antelope.",
    "Mozilla released a public version of its browser.",
    "You may obtain a copy of the form without prior permission.",
    "The foundation distributed free software and documentation files to schools.",
    "This work is subject to the following conditions.",
    "The domain is registered to a public body.",
    "A license is required for any commercial use of the source code.",
)

# English stop words. N-grams containing only stop words and numbers are excluded from the features.
STOP_WORDS = "a all and any are as at be by for in into is it may no of or that the this to v with you".split()
