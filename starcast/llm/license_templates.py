"""Text templates for detecting common licenses, keyed by SPDX identifier.

Each entry lists the license's usual one-line notices and its standard header or opening text. To
detect more licenses, pass a larger table, such as the SPDX License List, to ``scan_licenses``.
"""

_GNU_HEADER = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the {name} as "
    "published by the Free Software Foundation, either version {version} of the License, or (at your option) any "
    "later version. This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without "
    "even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {name} for more "
    "details. You should have received a copy of the {name} along with this program."
)
_GNU_OPENING = (
    "{name} Version {version}, {date}. Copyright (C) Free Software Foundation, Inc. Everyone is permitted to copy "
    "and distribute verbatim copies of this license document, but changing it is not allowed."
)
_BSD_TERMS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
    "the following conditions are met: Redistributions of source code must retain the above copyright notice, this "
    "list of conditions and the following disclaimer. Redistributions in binary form must reproduce the above "
    "copyright notice, this list of conditions and the following disclaimer in the documentation and/or other "
    "materials provided with the distribution. {endorsement} THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND "
    'CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED '
    "WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED."
)
_BSD_ENDORSEMENT = (
    "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
    "products derived from this software without specific prior written permission."
)


def _gnu_templates(name: str, version: str, date: str) -> tuple[str, ...]:
    fields = {"name": name, "version": version, "date": date}
    return (
        f"Licensed under the {name}, version {version}.",
        _GNU_HEADER.format(**fields),
        _GNU_OPENING.format(**fields),
    )


def _gnu_documentation_templates(version: str, date: str) -> tuple[str, ...]:
    name = "GNU Free Documentation License"
    return (
        f"Permission is granted to copy, distribute and/or modify this document under the terms of the {name}, "
        f"Version {version} or any later version published by the Free Software Foundation.",
        _GNU_OPENING.format(name=name, version=version, date=date),
    )


def _creative_commons_templates(abbreviation: str, name: str) -> tuple[str, ...]:
    return (
        f"Licensed under CC {abbreviation} 4.0.",
        f"This work is licensed under a Creative Commons {name} 4.0 International License.",
    )


TEMPLATES = {
    "MIT": (
        "Licensed under the MIT License.",
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without '
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
        "Software, and to permit persons to whom the Software is furnished to do so, subject to the following "
        "conditions: The above copyright notice and this permission notice shall be included in all copies or "
        'substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND.',
    ),
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0.",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, "
        'software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS '
        "OF ANY KIND, either express or implied. See the License for the specific language governing permissions and "
        "limitations under the License.",
        "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/ "
        "TERMS AND CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION",
    ),
    "BSD-2-Clause": (
        "Licensed under the BSD 2-Clause License.",
        _BSD_TERMS.format(endorsement=""),
    ),
    "BSD-3-Clause": (
        "Licensed under the BSD 3-Clause License.",
        _BSD_TERMS.format(endorsement=_BSD_ENDORSEMENT),
    ),
    "ISC": (
        "Licensed under the ISC License.",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    "Zlib": (
        "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be "
        "held liable for any damages arising from the use of this software. Permission is granted to anyone to use "
        "this software for any purpose, including commercial applications, and to alter it and redistribute it freely.",
    ),
    "BSL-1.0": (
        "Distributed under the Boost Software License, Version 1.0.",
        "Boost Software License - Version 1.0 - August 17th, 2003",
    ),
    "Artistic-1.0-Perl": (
        'The "Artistic License" Preamble The intent of this document is to state the conditions under which a Package '
        "may be copied, such that the Copyright Holder maintains some semblance of artistic control over the "
        "development of the package.",
    ),
    "EPL-2.0": (
        "Eclipse Public License - v 2.0",
        "This program and the accompanying materials are made available under the terms of the Eclipse Public "
        "License 2.0 which is available at http://www.eclipse.org/legal/epl-2.0.",
    ),
    "MPL-1.1": (
        "Mozilla Public License Version 1.1",
        'The contents of this file are subject to the Mozilla Public License Version 1.1 (the "License"); you may not '
        "use this file except in compliance with the License. You may obtain a copy of the License at "
        'http://www.mozilla.org/MPL/ Software distributed under the License is distributed on an "AS IS" basis, '
        "WITHOUT WARRANTY OF ANY KIND, either express or implied. See the License for the specific language "
        "governing rights and limitations under the License.",
    ),
    "MPL-2.0": (
        "Mozilla Public License Version 2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
        "was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
    ),
    "GPL-1.0": _gnu_templates("GNU General Public License", "1", "February 1989"),
    "GPL-2.0": _gnu_templates("GNU General Public License", "2", "June 1991"),
    "GPL-3.0": _gnu_templates("GNU General Public License", "3", "29 June 2007"),
    "LGPL-2.0": _gnu_templates("GNU Library General Public License", "2", "June 1991"),
    "LGPL-2.1": _gnu_templates(
        "GNU Lesser General Public License", "2.1", "February 1999"
    ),
    "LGPL-3.0": _gnu_templates(
        "GNU Lesser General Public License", "3", "29 June 2007"
    ),
    "AGPL-3.0": _gnu_templates(
        "GNU Affero General Public License", "3", "19 November 2007"
    ),
    "GFDL-1.2": _gnu_documentation_templates("1.2", "November 2002"),
    "GFDL-1.3": _gnu_documentation_templates("1.3", "3 November 2008"),
    "CC-BY-4.0": _creative_commons_templates("BY", "Attribution"),
    "CC-BY-SA-4.0": _creative_commons_templates("BY-SA", "Attribution-ShareAlike"),
    "CC-BY-NC-4.0": _creative_commons_templates("BY-NC", "Attribution-NonCommercial"),
    "CC-BY-ND-4.0": _creative_commons_templates("BY-ND", "Attribution-NoDerivatives"),
    "CC-BY-NC-SA-4.0": _creative_commons_templates(
        "BY-NC-SA", "Attribution-NonCommercial-ShareAlike"
    ),
    "CC-BY-NC-ND-4.0": _creative_commons_templates(
        "BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"
    ),
    "CC0-1.0": (
        "Dedicated to the public domain under CC0 1.0.",
        "Creative Commons Legal Code CC0 1.0 Universal",
    ),
    "Unlicense": (
        "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, "
        "publish, use, compile, sell, or distribute this software.",
    ),
    "LicenseRef-Proprietary": (
        "All rights reserved.",
        "Proprietary and confidential. All rights reserved.",
    ),
}
