"""Templates for license detection: license names and excerpts from the published license texts."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A license passage. Matching requires enough coverage and all `key_phrases`, or the full text if none are set."""

    label: str
    text: str
    key_phrases: tuple[str, ...] = ()


COMMON_NAME_TEMPLATES = (
    LicenseTemplate("mit", "MIT License"),
    LicenseTemplate("apache", "Apache License"),
    LicenseTemplate("gpl", "General Public License"),
)

OTHER_NAME_TEMPLATES = (
    LicenseTemplate("agpl", "Affero General Public License"),
    LicenseTemplate("apache-2.0", "Apache License, Version 2.0"),
    LicenseTemplate("apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    LicenseTemplate("bsd-2-clause", "BSD-2-Clause"),
    LicenseTemplate("bsd-3-clause", "BSD-3-Clause"),
    LicenseTemplate("cc-by", "CC BY 4.0"),
    LicenseTemplate("cc-by", "Creative Commons Attribution 4.0"),
    LicenseTemplate("cc-by-nc", "CC BY-NC"),
    LicenseTemplate("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    LicenseTemplate("cc-by-nd", "CC BY-ND"),
    LicenseTemplate("cc-by-sa", "CC BY-SA"),
    LicenseTemplate("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    LicenseTemplate("cc0", "CC0 1.0"),
    LicenseTemplate("epl", "Eclipse Public License"),
    LicenseTemplate("gpl-2.0", "GNU General Public License, version 2"),
    LicenseTemplate("gpl-2.0", "SPDX-License-Identifier: GPL-2.0"),
    LicenseTemplate("gpl-3.0", "GNU General Public License, version 3"),
    LicenseTemplate("gpl-3.0", "SPDX-License-Identifier: GPL-3.0"),
    LicenseTemplate("lgpl", "Lesser General Public License"),
    LicenseTemplate("mit", "SPDX-License-Identifier: MIT"),
    LicenseTemplate("mpl", "Mozilla Public License"),
    LicenseTemplate("rights-reserved", "All rights reserved"),
)

GRANT_TEMPLATES = (
    LicenseTemplate(
        "apache-2.0",
        """Unless required by applicable law or agreed to in writing, software distributed under the License is
        distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.""",
        ("distributed under the License", "without warranties or conditions"),
    ),
    LicenseTemplate(
        "bsd",
        """Redistribution and use in source and binary forms, with or without modification, are permitted provided
        that the following conditions are met""",
        ("source and binary forms", "are permitted"),
    ),
    LicenseTemplate(
        "bsd-3-clause",
        """nor the names of its contributors may be used to endorse or promote products derived from this software
        without specific prior written permission""",
        ("endorse or promote", "prior written permission"),
    ),
    LicenseTemplate(
        "gpl",
        """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
        General Public License as published by the Free Software Foundation""",
        ("you can redistribute it", "GNU General Public"),
    ),
    LicenseTemplate(
        "isc",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
        ("with or without fee is hereby granted", "appear in all copies"),
    ),
    LicenseTemplate(
        "mit",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction""",
        ("is hereby granted, free of charge", "without restriction"),
    ),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
        ("unencumbered software", "public domain"),
    ),
    LicenseTemplate(
        "zlib",
        """The origin of this software must not be misrepresented; you must not claim that you wrote the original
        software.""",
        ("must not be misrepresented",),
    ),
)

TEMPLATES = (*COMMON_NAME_TEMPLATES, *OTHER_NAME_TEMPLATES, *GRANT_TEMPLATES)
