"""Public notice templates for licence detection, keyed by SPDX identifier.

Each licence has its SPDX tag, its common one-line notices and, where there is one, its standard header or grant.
To extend the templates, pass ``scan_licenses`` a mapping with full licence texts or additional licences.
"""

# Only states that no licence is granted, so any other match in the same file takes precedence.
ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

_BSD_GRANT = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that"
    " the following conditions are met: Redistributions of source code must retain the above copyright notice, this"
    " list of conditions and the following disclaimer. Redistributions in binary form must reproduce the above"
    " copyright notice, this list of conditions and the following disclaimer in the documentation and/or other"
    " materials provided with the distribution."
)


def _build_gnu_notices(
    name: str, short_name: str, version: str, date: str
) -> tuple[str, ...]:
    return (
        f"GNU {name} Version {version}, {date}",
        f"Licensed under the GNU {name}, version {version}.",
        f"Licensed under the {short_name} v{version}.",
        f"This program is free software: you can redistribute it and/or modify it under the terms of the GNU {name}"
        f" as published by the Free Software Foundation, either version {version} of the License, or (at your"
        " option) any later version.",
    )


def _build_gfdl_notices(version: str, date: str) -> tuple[str, ...]:
    return (
        f"GNU Free Documentation License Version {version}, {date}",
        "Permission is granted to copy, distribute and/or modify this document under the terms of the GNU Free"
        f" Documentation License, Version {version} or any later version published by the Free Software Foundation.",
    )


def _build_creative_commons_notices(code: str, name: str) -> tuple[str, ...]:
    return (
        f"Licensed under CC {code} 4.0.",
        f"Licensed under a Creative Commons {name} 4.0 International License.",
    )


_LICENSE_NOTICES = {
    "AGPL-3.0": _build_gnu_notices(
        "Affero General Public License", "AGPL", "3", "19 November 2007"
    ),
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0.",
        "Apache License Version 2.0, January 2004",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in'
        " compliance with the License. You may obtain a copy of the License at. Unless required by applicable law or"
        ' agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT'
        " WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language"
        " governing permissions and limitations under the License.",
    ),
    "Artistic-1.0-Perl": ('The "Artistic License"',),
    "Artistic-2.0": ("The Artistic License 2.0",),
    "BSD-2-Clause": ("Licensed under the BSD 2-Clause License.", _BSD_GRANT),
    "BSD-3-Clause": (
        "Licensed under the BSD 3-Clause License.",
        f"{_BSD_GRANT} Neither the name of the copyright holder nor the names of its contributors may be used to"
        " endorse or promote products derived from this software without specific prior written permission.",
    ),
    "BSL-1.0": (
        "Boost Software License - Version 1.0 - August 17th, 2003",
        "Distributed under the Boost Software License, Version 1.0.",
    ),
    "CC-BY-4.0": _build_creative_commons_notices("BY", "Attribution"),
    "CC-BY-NC-4.0": _build_creative_commons_notices(
        "BY-NC", "Attribution-NonCommercial"
    ),
    "CC-BY-NC-ND-4.0": _build_creative_commons_notices(
        "BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"
    ),
    "CC-BY-NC-SA-4.0": _build_creative_commons_notices(
        "BY-NC-SA", "Attribution-NonCommercial-ShareAlike"
    ),
    "CC-BY-ND-4.0": _build_creative_commons_notices(
        "BY-ND", "Attribution-NoDerivatives"
    ),
    "CC-BY-SA-4.0": _build_creative_commons_notices("BY-SA", "Attribution-ShareAlike"),
    "CC0-1.0": (
        "CC0 1.0 Universal",
        "CC0 1.0 Universal Public Domain Dedication",
        "Licensed under CC0 1.0.",
    ),
    "EPL-2.0": (
        "Eclipse Public License - v 2.0",
        "This program and the accompanying materials are made available under the terms of the Eclipse Public"
        " License 2.0 which is available at",
    ),
    "GFDL-1.2": _build_gfdl_notices("1.2", "November 2002"),
    "GFDL-1.3": _build_gfdl_notices("1.3", "3 November 2008"),
    "GPL-1.0": _build_gnu_notices(
        "General Public License", "GPL", "1", "February 1989"
    ),
    "GPL-2.0": _build_gnu_notices("General Public License", "GPL", "2", "June 1991"),
    "GPL-3.0": _build_gnu_notices("General Public License", "GPL", "3", "29 June 2007"),
    "ISC": (
        "Licensed under the ISC License.",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is"
        " hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    "LGPL-2.0": _build_gnu_notices(
        "Library General Public License", "LGPL", "2", "June 1991"
    ),
    "LGPL-2.1": _build_gnu_notices(
        "Lesser General Public License", "LGPL", "2.1", "February 1999"
    ),
    "LGPL-3.0": _build_gnu_notices(
        "Lesser General Public License", "LGPL", "3", "29 June 2007"
    ),
    "MIT": (
        "MIT License",
        "Licensed under the MIT License.",
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
        ' documentation files (the "Software"), to deal in the Software without restriction, including without'
        " limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of"
        " the Software, and to permit persons to whom the Software is furnished to do so, subject to the following"
        " conditions: The above copyright notice and this permission notice shall be included in all copies or"
        " substantial portions of the Software.",
    ),
    "MPL-1.1": (
        "Mozilla Public License Version 1.1",
        'The contents of this file are subject to the Mozilla Public License Version 1.1 (the "License"); you may not'
        " use this file except in compliance with the License. You may obtain a copy of the License at. Software"
        ' distributed under the License is distributed on an "AS IS" basis, WITHOUT WARRANTY OF ANY KIND, either'
        " express or implied. See the License for the specific language governing rights and limitations under the"
        " License.",
    ),
    "MPL-2.0": (
        "Mozilla Public License Version 2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL"
        " was not distributed with this file, You can obtain one at",
    ),
    "Unlicense": (
        "This is free and unencumbered software released into the public domain.",
    ),
    "Zlib": (
        "Licensed under the zlib License.",
        "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be"
        " held liable for any damages arising from the use of this software. Permission is granted to anyone to use"
        " this software for any purpose, including commercial applications, and to alter it and redistribute it"
        " freely, subject to the following restrictions:",
    ),
    ALL_RIGHTS_RESERVED: ("All rights reserved.",),
}

TEMPLATES = {
    name: (f"SPDX-License-Identifier: {name}", *notices)
    for name, notices in _LICENSE_NOTICES.items()
}
