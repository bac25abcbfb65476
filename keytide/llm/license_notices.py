"""Default training examples for licence classifiers, also used to verify their predictions."""

# Standard notices and opening sentences of the licence texts, keyed by licence family.
NOTICES = {
    "mit": (
        "Licensed under the MIT License.",
        "This project is released under the MIT License.",
        "Distributed under the terms of the MIT license.",
        "SPDX-License-Identifier: MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction.',
    ),
    "apache": (
        "Licensed under the Apache License, Version 2.0.",
        "This project is released under the Apache 2.0 license.",
        "Distributed under the terms of the Apache License 2.0.",
        "SPDX-License-Identifier: Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License.",
    ),
    "bsd": (
        "Licensed under the BSD 3-Clause License.",
        "This project is released under the BSD 2-Clause License.",
        "Use of this source code is governed by a BSD-style license.",
        "SPDX-License-Identifier: BSD-3-Clause",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met.",
    ),
    "mpl": (
        "Licensed under the Mozilla Public License, version 2.0.",
        "This project is released under the MPL 2.0.",
        "SPDX-License-Identifier: MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    "gpl": (
        "Licensed under the GNU General Public License, version 3.",
        "Distributed under the terms of the GNU General Public License, version 2.",
        "This project is released under the GNU GPL.",
        "SPDX-License-Identifier: GPL-3.0-or-later",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation.",
    ),
    "lgpl": (
        "Licensed under the GNU Lesser General Public License, version 3.",
        "Distributed under the terms of the GNU Lesser General Public License, version 2.1.",
        "This project is released under the GNU LGPL.",
        "SPDX-License-Identifier: LGPL-3.0-or-later",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser "
        "General Public License as published by the Free Software Foundation.",
    ),
    "agpl": (
        "Licensed under the GNU Affero General Public License, version 3.",
        "Distributed under the terms of the GNU Affero General Public License.",
        "This project is released under the GNU AGPL.",
        "SPDX-License-Identifier: AGPL-3.0-or-later",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero "
        "General Public License as published by the Free Software Foundation.",
    ),
    "cc-by": (
        "Licensed under CC BY 4.0.",
        "Text is available under the Creative Commons Attribution 3.0 License.",
        "SPDX-License-Identifier: CC-BY-4.0",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ),
    "cc-by-sa": (
        "Licensed under CC BY-SA 4.0.",
        "Text is available under the Creative Commons Attribution-ShareAlike 3.0 License.",
        "SPDX-License-Identifier: CC-BY-SA-4.0",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ),
    "cc-by-nc": (
        "Licensed under CC BY-NC 4.0.",
        "Licensed under CC BY-NC-SA 4.0.",
        "Text is available under the Creative Commons Attribution-NonCommercial 3.0 License.",
        "SPDX-License-Identifier: CC-BY-NC-4.0",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ),
    "cc-by-nd": (
        "Licensed under CC BY-ND 4.0.",
        "Text is available under the Creative Commons Attribution-NoDerivs 3.0 License.",
        "SPDX-License-Identifier: CC-BY-ND-4.0",
        "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.",
    ),
    "public-domain": (
        "This work is dedicated to the public domain.",
        "This work is marked with CC0 1.0 Universal.",
        "SPDX-License-Identifier: CC0-1.0",
        "This is free and unencumbered software released into the public domain.",
    ),
    "proprietary": (
        "All rights reserved.",
        "Copyright (c) the publisher, all rights reserved.",
        "Unauthorized copying of this file, via any medium, is strictly prohibited.",
        "All rights reserved: no part of this publication may be reproduced without prior written permission.",
    ),
}

# Hard negatives: sentences that share vocabulary with licence notices but are not notices.
NEGATIVE_EXAMPLES = (
    "You need a license to drive on a public road.",
    "The general public is invited to the opening.",
    "She studied at MIT and works on a software project.",
    "The Apache web server is running version 2.4.",
    "All seats are reserved for members.",
    "All people have the same rights under the law.",
    "The prisoner was released under the terms of the treaty.",
    "A licensed electrician must do this work.",
    "This program is free of charge for any person under twelve.",
    "The gnu is a large antelope.",
    "The domain of this function is the interval from 0 to 1.",
    "Version 3.0 of this library is available in source and binary form.",
    "The House of Commons met to discuss creative industries and international trade.",
    "You may not use this file until the following conditions are checked.",
    "Mozilla published the documentation of its browser.",
    "The publisher gave no permission for the interview.",
)
