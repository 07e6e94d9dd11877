"""Training texts for the license classifier."""

# Standard notices and opening sentences of public licenses, by license family.
NOTICES = {
    "AGPL": (
        "Licensed under the GNU Affero General Public License, version 3.",
        "You can redistribute it and/or modify it under the terms of the GNU Affero General "
        "Public License as published by the Free Software Foundation.",
        "SPDX-License-Identifier: AGPL-3.0",
    ),
    "Apache": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this '
        "file except in compliance with the License.",
        "Licensed under the Apache License, Version 2.0.",
        "Distributed under the Apache Software License 2.0.",
        "SPDX-License-Identifier: Apache-2.0",
    ),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met.",
        "Licensed under the BSD 3-Clause License.",
        "Use of this source code is governed by a BSD-style license.",
        "SPDX-License-Identifier: BSD-2-Clause",
    ),
    "CC-BY": (
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "Licensed under CC BY 4.0.",
    ),
    "CC-BY-NC": (
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 "
        "International License.",
        "Licensed under CC BY-NC 4.0.",
        "Licensed under CC BY-NC-SA 4.0.",
        "Licensed under CC BY-NC-ND 4.0.",
    ),
    "CC-BY-ND": (
        "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 "
        "International License.",
        "Licensed under CC BY-ND 4.0.",
    ),
    "CC-BY-SA": (
        "Text is available under the Creative Commons Attribution-ShareAlike License.",
        "Licensed under CC BY-SA 4.0.",
    ),
    "GPL": (
        "Licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU General Public License as published by the Free Software Foundation.",
        "Released under the GNU GPL v2 or later.",
        "SPDX-License-Identifier: GPL-2.0",
    ),
    "LGPL": (
        "Licensed under the GNU Lesser General Public License, version 2.1.",
        "This library is free software; you can redistribute it and/or modify it under the terms "
        "of the GNU Lesser General Public License as published by the Free Software Foundation.",
        "SPDX-License-Identifier: LGPL-3.0",
    ),
    "MIT": (
        "Licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files, to deal in the Software without restriction.",
        "SPDX-License-Identifier: MIT",
    ),
    "MPL": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "SPDX-License-Identifier: MPL-2.0",
    ),
    "proprietary": (
        "All rights reserved.",
        "No part of this publication may be reproduced without prior written permission.",
        "Unauthorized copying of this file is strictly prohibited.",
    ),
    "public-domain": (
        "This is free and unencumbered software released into the public domain.",
        "This work is dedicated to the public domain under CC0 1.0 Universal.",
        "SPDX-License-Identifier: CC0-1.0",
    ),
}

# Generic notice prefixes that do not identify a license family.
NOTICE_PREFIXES = (
    "Licensed under",
    "Released under",
    "Distributed under",
    "Available under",
    "This work is licensed under",
    "This project is released under",
    "The content is published under the terms of",
)

# Prefixes stating that a license does not apply.
NEGATED_PREFIXES = (
    "Not licensed under",
    "Not available under",
    "No longer licensed under",
    "This work is not licensed under",
    "This project is not released under",
    "It was never distributed under",
    "The content is not published under the terms of",
)

# License text that matches none of the families above. {} is a placeholder for any name.
UNKNOWN_LICENSE_TEMPLATES = (
    "Licensed under the {} License.",
    "Licensed under the {} Public License, version 1.",
    "Licensed under the {} Software License, Version 2.0.",
    "Licensed under a {} license agreement.",
    "SPDX-License-Identifier: {}",
    "See the LICENSE file for the terms of use.",
    "Use of this software is governed by the {} end user license agreement.",
)

# Hard negatives: non-license sentences that share vocabulary with license notices.
NON_LICENSE_TEXTS = (
    "The driver had no license and was fined under the new law.",
    "Researchers at MIT released a study of the general public.",
    "The Apache lived in the south west of the country.",
    "We reserved a table for all of you, and it is free of charge.",
    "Human rights are the foundation of a free society.",
    "This work is the second version of a program that was published in the spring.",
    "You can use the software to modify a file or a copy of it.",
    "The gnu is an antelope, and the lesser kudu is another.",
    "They met under the bridge, with or without permission.",
    "The source of the river is in the public park.",
)
