"""Templates for common license notices, labeled with their SPDX identifiers where available."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """One wording of a license notice.

    `keywords` distinguish the template from similar ones. A match must align all of them, with no words inserted
    between keywords that are adjacent in the template. If `is_identifier` is set, the match must not be followed by
    a hyphenated suffix other than `-only` or `-or-later`.
    """

    license: str
    keywords: str
    text: str
    is_identifier: bool = False


# Words that indicate a different license when inserted anywhere in a notice.
QUALIFIERS = frozenset(
    "lesser affero nc nd sa noncommercial noderivatives noderivs sharealike".split()
)

# (identifier, name, version, date) for the GNU public licenses, and (version, date) for the GFDL.
_GNU_LICENSES = [
    ("GPL-1.0", "General", "1", "February 1989"),
    ("GPL-2.0", "General", "2", "June 1991"),
    ("GPL-3.0", "General", "3", "29 June 2007"),
    ("LGPL-2.0", "Library General", "2", "June 1991"),
    ("LGPL-2.1", "Lesser General", "2.1", "February 1999"),
    ("LGPL-3.0", "Lesser General", "3", "29 June 2007"),
    ("AGPL-3.0", "Affero General", "3", "19 November 2007"),
]
_GFDL_VERSIONS = [
    ("1.1", "March 2000"),
    ("1.2", "November 2002"),
    ("1.3", "3 November 2008"),
]

_CREATIVE_COMMONS_VERSIONS = {
    "2.0": "Generic",
    "2.5": "Generic",
    "3.0": "Unported",
    "4.0": "International",
}
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}


def _creative_commons_full_name(short_name: str, version: str) -> str:
    full_name = _CREATIVE_COMMONS[short_name]
    return (
        full_name
        if version == "4.0"
        else full_name.replace("NoDerivatives", "NoDerivs")
    )


_NOTICE_TEMPLATES = (
    LicenseTemplate("MIT", "MIT license", "Released under the MIT License."),
    LicenseTemplate(
        "MIT",
        "permission sublicense",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation
        the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and
        to permit persons to whom the Software is furnished to do so, subject to the following conditions:""",
    ),
    LicenseTemplate(
        "Apache-2.0", "Apache 2", "Licensed under the Apache License, Version 2.0."
    ),
    LicenseTemplate(
        "Apache-2.0", "Apache 2", "Apache License, Version 2.0, January 2004"
    ),
    LicenseTemplate(
        "BSD",
        "redistribution binary",
        """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
        the following conditions are met:""",
    ),
    LicenseTemplate(
        "ISC",
        "permission fee",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    ),
    LicenseTemplate(
        "MPL-2.0",
        "Mozilla 2",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    LicenseTemplate(
        "MPL-1.1",
        "Mozilla 1.1",
        "The contents of this file are subject to the Mozilla Public License Version 1.1",
    ),
    LicenseTemplate(
        "Unlicense",
        "unencumbered",
        "This is free and unencumbered software released into the public domain.",
    ),
    LicenseTemplate("CC0-1.0", "CC0", "This work is marked with CC0 1.0 Universal."),
    LicenseTemplate("CC0-1.0", "CC0", "Creative Commons Legal Code: CC0 1.0 Universal"),
    LicenseTemplate("All-Rights-Reserved", "rights reserved", "All rights reserved."),
    # The date distinguishes a license's own title from a reference to it in another license.
    *(
        LicenseTemplate(
            identifier,
            f"GNU {name} {version} {date}",
            f"GNU {name} Public License, Version {version}, {date}",
        )
        for identifier, name, version, date in _GNU_LICENSES
    ),
    *(
        LicenseTemplate(identifier, f"GNU {name} Public {version}", wording)
        for identifier, name, version, _ in _GNU_LICENSES
        for wording in (
            f"This work is licensed under the GNU {name} Public License, version {version}.",
            f"""This program is free software: you can redistribute it and/or modify it under the terms of the GNU
            {name} Public License as published by the Free Software Foundation, either version {version} of the
            License, or (at your option) any later version.""",
        )
    ),
    *(
        LicenseTemplate(f"GFDL-{version}", f"GNU Documentation {version}", wording)
        for version, date in _GFDL_VERSIONS
        for wording in (
            f"GNU Free Documentation License, Version {version}, {date}",
            f"""Permission is granted to copy, distribute and/or modify this document under the terms of the GNU Free
            Documentation License, Version {version} or any later version published by the Free Software Foundation""",
        )
    ),
    *(
        LicenseTemplate(
            f"CC-{short_name}-{version}",
            f"{name} {version}",
            wording.format(f"{name} {version}", scope),
        )
        for short_name in _CREATIVE_COMMONS
        for version, scope in _CREATIVE_COMMONS_VERSIONS.items()
        for name, wording in (
            (f"CC {short_name}", "Licensed under {}."),
            (
                f"Commons {_creative_commons_full_name(short_name, version)}",
                "This work is licensed under a Creative {} {} License.",
            ),
        )
    ),
)

# Exclude labels that are not SPDX identifiers, then add identifiers that have no notice template.
_SPDX_IDENTIFIERS = {template.license for template in _NOTICE_TEMPLATES} - {
    "BSD",
    "All-Rights-Reserved",
}
_SPDX_IDENTIFIERS |= {
    "0BSD",
    "Artistic-2.0",
    "BSD-2-Clause",
    "BSD-3-Clause",
    "BSL-1.0",
    "EPL-2.0",
    "MIT-0",
    "Zlib",
}

TEMPLATES = _NOTICE_TEMPLATES + tuple(
    LicenseTemplate(
        name,
        f"SPDX Identifier {name}",
        f"SPDX-License-Identifier: {name}",
        is_identifier=True,
    )
    for name in sorted(_SPDX_IDENTIFIERS)
)
