"""Wordings of common licenses and license notices, by name."""

import re

from hazcast.llm.license_full_texts import FULL_TEXTS

_GNU_HEADER = """
    This program is free software: you can redistribute it and/or modify it under the terms of the GNU {}General
    Public License as published by the Free Software Foundation, either version 3 of the License, or (at your
    option) any later version."""
_BSD = """
    Redistribution and use in source and binary forms, with or without modification, are permitted provided that
    the following conditions are met: Redistributions of source code must retain the above copyright notice, this
    list of conditions and the following disclaimer. Redistributions in binary form must reproduce the above
    copyright notice, this list of conditions and the following disclaimer in the documentation and/or other
    materials provided with the distribution."""
_CREATIVE_COMMONS = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
_VERSIONS = {"2.0": "Generic", "2.5": "Generic", "3.0": "Unported", "4.0": "International"}
_GNU = {"GPL-2.0": ("", "2"), "GPL-3.0": ("", "3"), "LGPL-2.1": ("Lesser ", "2.1"), "LGPL-3.0": ("Lesser ", "3"),
        "AGPL-3.0": ("Affero ", "3")}

# The Affero license is the GPL with another name and another section 13.
_AFFERO_SECTION = """13. Remote Network Interaction; Use with the GNU General Public License.
    Notwithstanding any other provision of this License, if you modify the Program, your modified version must
    prominently offer all users interacting with it remotely through a computer network (if your version supports such
    interaction) an opportunity to receive the Corresponding Source of your version by providing access to the
    Corresponding Source from a network server at no charge, through some standard or customary means of facilitating
    copying of software. """
_AFFERO = re.sub(r"13\. Use with the GNU Affero.*?(?=14\. Revised Versions)", lambda _: _AFFERO_SECTION,
                 FULL_TEXTS["GPL-3.0 full text"].replace("GNU GENERAL", "GNU AFFERO GENERAL", 1), flags=re.DOTALL)

NOTICES = {
    **{f"{name} notice": f"This work is licensed under the GNU {kind}General Public License, version {version}."
       for name, (kind, version) in _GNU.items()},
    **{f"CC-{kind}-{version} notice": f"Licensed under CC {kind} {version}."
       for kind in _CREATIVE_COMMONS for version in _VERSIONS},
    **{f"CC-{kind}-{version}": f"licensed under a Creative Commons {name} {version} {scope} License"
       for kind, name in _CREATIVE_COMMONS.items() for version, scope in _VERSIONS.items()},
    **{f"{name} notice": f"Released under the {name} License." for name in ("BSD", "ISC", "Apache")},
    "Apache-2.0 notice": "Licensed under the Apache License, Version 2.0.",
    "MIT notice": "Released under the MIT License.",
    "CC0-1.0 notice": "Licensed under CC0 1.0.",
    "MPL-2.0 notice": "Licensed under the Mozilla Public License, Version 2.0.",
    "MIT": """
        Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without
        limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
        Software, and to permit persons to whom the Software is furnished to do so, subject to the following
        conditions: The above copyright notice and this permission notice shall be included in all copies or
        substantial portions of the Software.""",
    "ISC": """
        Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
        granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    "BSD-2-Clause": _BSD,
    "BSD-3-Clause": _BSD + """
        Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
        products derived from this software without specific prior written permission.""",
    "Apache-2.0": """
        Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance
        with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless
        required by applicable law or agreed to in writing, software distributed under the License is distributed on
        an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.""",
    "GPL": _GNU_HEADER.format(""),
    "LGPL": _GNU_HEADER.format("Lesser "),
    "AGPL": _GNU_HEADER.format("Affero "),
    "MPL-2.0": """
        This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was
        not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.""",
    "Unlicense": """
        This is free and unencumbered software released into the public domain. Anyone is free to copy, modify,
        publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary,
        for any purpose, commercial or non-commercial, and by any means.""",
    **FULL_TEXTS,
    "AGPL-3.0 full text": _AFFERO,
}
