"""Default license names and standard notices for license scanning."""

# Maps each license name phrase to its label.
NAMES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# GNU license names, and the FSF notice template that they share.
GNU_LICENSES = {
    "gpl": "GNU General Public License",
    "lgpl": "GNU Lesser General Public License",
    "agpl": "GNU Affero General Public License",
}
GNU_GRANT = (
    "This program is free software: you can redistribute it and/or modify it under the terms of "
    "the {0} as published by the Free Software Foundation"
)
GNU_NOTICE = (
    f"{GNU_GRANT}, either version 3 of the License, or (at your option) any later version. This "
    "program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without "
    "even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {0} "
    "for more details. You should have received a copy of the {0} along with this program."
)

# Creative Commons licenses. Each label is also the license's short name.
CREATIVE_COMMONS = {
    "cc-by": "Attribution",
    "cc-by-nc": "Attribution-NonCommercial",
    "cc-by-nc-nd": "Attribution-NonCommercial-NoDerivatives",
    "cc-by-nc-sa": "Attribution-NonCommercial-ShareAlike",
    "cc-by-nd": "Attribution-NoDerivatives",
    "cc-by-sa": "Attribution-ShareAlike",
}

# Labels that are also the first word of an SPDX identifier.
SPDX_FAMILIES = "agpl apache bsd cc0 gpl isc lgpl mit mpl unlicense".split()

# Each notice is split into its opening, which is often quoted alone, and its remaining terms.
PERMISSIVE_NOTICES = {
    "apache": (
        "Licensed under the Apache License, Version 2.0",
        '(the "License"); you may not use this file except in compliance with the License. You may '
        "obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless "
        "required by applicable law or agreed to in writing, software distributed under the "
        'License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, '
        "either express or implied. See the License for the specific language governing "
        "permissions and limitations under the License.",
    ),
    "bsd": (
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met:",
        "1. Redistributions of source code must retain the above copyright notice, this list of "
        "conditions and the following disclaimer. 2. Redistributions in binary form must reproduce "
        "the above copyright notice, this list of conditions and the following disclaimer in the "
        "documentation and/or other materials provided with the distribution.",
    ),
    "mit": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction,",
        "including without limitation the rights to use, copy, modify, merge, publish, distribute, "
        "sublicense, and/or sell copies of the Software, and to permit persons to whom the "
        "Software is furnished to do so, subject to the following conditions: The above copyright "
        "notice and this permission notice shall be included in all copies or substantial "
        "portions of the Software.",
    ),
    "mpl": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "If a copy of the MPL was not distributed with this file, You can obtain one at "
        "https://mozilla.org/MPL/2.0/.",
    ),
    "unlicense": (
        "This is free and unencumbered software released into the public domain.",
        "Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, "
        "either in source code form or as a compiled binary, for any purpose, commercial or "
        "non-commercial, and by any means.",
    ),
}

# Additional phrases that identify a license.
OTHER_NOTICES = (
    (
        "apache",
        "Unless required by applicable law or agreed to in writing, software distributed under "
        'the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY '
        "KIND, either express or implied.",
    ),
    ("cc0", "CC0 1.0 Universal"),
    (
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies.",
    ),
    ("lgpl", "GNU Library General Public License"),
    ("mit", "Released under the MIT License"),
    ("mpl", "Mozilla Public License"),
    ("rights-reserved", "All rights reserved"),
)

NOTICES = (
    *[
        (label, template.format(name))
        for label, name in GNU_LICENSES.items()
        for template in ("{0}", GNU_GRANT, GNU_NOTICE)
    ],
    *[(label, label) for label in CREATIVE_COMMONS],
    *[(label, f"Creative Commons {name}") for label, name in CREATIVE_COMMONS.items()],
    *[(label, f"SPDX-License-Identifier: {label}") for label in SPDX_FAMILIES],
    *[(label, opening) for label, (opening, _) in PERMISSIVE_NOTICES.items()],
    *[(label, " ".join(parts)) for label, parts in PERMISSIVE_NOTICES.items()],
    *OTHER_NOTICES,
)
