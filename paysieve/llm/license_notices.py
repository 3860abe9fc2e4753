"""Default training data for the license classifier."""

UNKNOWN = "unknown"

# Common license notices by family. The UNKNOWN entries are hard negatives: they mention licenses, rights or the same
# names without declaring a license.
NOTICES = {
    "MIT": (
        "Released under the MIT License.",
        "This project is licensed under the terms of the MIT license.",
        "Distributed under the MIT software license, see the accompanying file.",
        "SPDX-License-Identifier: MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files, to deal in the Software without restriction.",
    ),
    "Apache": (
        "Licensed under the Apache License, Version 2.0.",
        "This software is released under the Apache 2.0 license.",
        "SPDX-License-Identifier: Apache-2.0",
        "Licensed to the Apache Software Foundation (ASF) under one or more contributor license agreements.",
    ),
    "BSD": (
        "Released under the BSD License.",
        "This project is licensed under the BSD 3-Clause License.",
        "Use of this source code is governed by a BSD-style license.",
        "SPDX-License-Identifier: BSD-2-Clause",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met.",
    ),
    "GPL": (
        "This work is licensed under the GNU General Public License.",
        "Released under the GNU GPL, version 2 or later.",
        "Licensed under the GPLv3.",
        "SPDX-License-Identifier: GPL-3.0-or-later",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation, either version 3 of the License.",
    ),
    "LGPL": (
        "This work is licensed under the GNU Lesser General Public License.",
        "Released under the GNU LGPL, version 2.1 or later.",
        "SPDX-License-Identifier: LGPL-3.0-or-later",
        "This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser "
        "General Public License as published by the Free Software Foundation, either version 3 of the License.",
    ),
    "AGPL": (
        "This work is licensed under the GNU Affero General Public License.",
        "Released under the GNU AGPL, version 3 or later.",
        "SPDX-License-Identifier: AGPL-3.0-or-later",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero "
        "General Public License as published by the Free Software Foundation, either version 3 of the License.",
    ),
    "MPL": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Licensed under the Mozilla Public License, Version 2.0.",
        "SPDX-License-Identifier: MPL-2.0",
    ),
    "CC-BY": (
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "Text is available under the Creative Commons Attribution License.",
    ),
    "CC-BY-SA": (
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
        "Text is available under the Creative Commons Attribution-ShareAlike License.",
    ),
    "CC-BY-NC": (
        "Licensed under CC BY-NC 4.0.",
        "Licensed under CC BY-NC-SA 4.0.",
        "Licensed under CC BY-NC-ND 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
        "Text is available under the Creative Commons Attribution-NonCommercial-ShareAlike License.",
    ),
    "CC-BY-ND": (
        "Licensed under CC BY-ND 4.0.",
        "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.",
    ),
    "public-domain": (
        "This work has been dedicated to the public domain.",
        "Released under CC0 1.0 Universal.",
        "This is free and unencumbered software released into the public domain.",
    ),
    "proprietary": (
        "All rights reserved.",
        "Copyright (c) the publisher. All rights reserved.",
        "Proprietary and confidential. Unauthorized copying of this file is strictly prohibited.",
        "No part of this publication may be reproduced without the prior written permission of the publisher.",
    ),
    UNKNOWN: (
        "They studied at MIT before the software was released.",
        "The Apache server is listening, and version 2.0 is installed.",
        "You need a valid license to drive on public roads.",
        "The restaurant is licensed under state law to serve the general public.",
        "All seats are reserved, and all passengers have rights.",
        "The GNU compiler builds this program from source code on BSD.",
        "Mozilla released version 3 of the browser, free of charge.",
        "The House of Commons debated the attribution of creative work.",
        "Register a domain and make the project public.",
        "The prisoner was released under the terms of an international agreement.",
        "Which license should I choose for this project?",
        "Send a copy of the file with written permission, and cc the publisher.",
    ),
}

# Common words that carry no signal for license classification.
STOP_WORDS = "a an and are as at be by for from in is it of on or that the this to was with".split()
