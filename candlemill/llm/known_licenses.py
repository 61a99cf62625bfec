"""Texts of common licences and standard notices, keyed by SPDX identifier. Long licences are stored as digests."""

from __future__ import annotations

MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""

ISC_GRANT = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted
"""
ISC_CONDITION = "provided that the above copyright notice and this permission notice appear in all copies."
ISC_DISCLAIMER = """
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE.
"""

BSD_CONDITIONS = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:
{} Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.
{} Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
"""
BSD_ENDORSEMENT = """
{} Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission.
"""
BSD_DISCLAIMER = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF
THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""

# The clauses may be numbered or bulleted.
BSD_LIST_MARKERS = (("1.", "2.", "3."), ("*", "*", "*"))

APACHE_GRANT = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with
the License. You may obtain a copy of the License at
"""
APACHE_DISCLAIMER = """
http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
specific language governing permissions and limitations under the License.
"""

GNU_NOTICE = """
This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} Public License
as published by the Free Software Foundation, either version {} of the License, or (at your option) any later version.
"""

MOZILLA_NOTICE = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.
"""

TEXTS = {
    "MIT": [MIT, "MIT License" + MIT, "The MIT License (MIT)" + MIT],
    "ISC": [
        title + ISC_GRANT + ISC_CONDITION + ISC_DISCLAIMER
        for title in ("", "ISC License")
    ],
    "0BSD": [ISC_GRANT + ISC_DISCLAIMER],
    "BSD-2-Clause": [
        title + BSD_CONDITIONS.format(*markers) + BSD_DISCLAIMER
        for title in ("", "BSD 2-Clause License")
        for markers in BSD_LIST_MARKERS
    ],
    "BSD-3-Clause": [
        title + (BSD_CONDITIONS + BSD_ENDORSEMENT).format(*markers) + BSD_DISCLAIMER
        for title in ("", "BSD 3-Clause License")
        for markers in BSD_LIST_MARKERS
    ],
    "Apache-2.0": [APACHE_GRANT, APACHE_GRANT + APACHE_DISCLAIMER],
    "GPL-2.0-or-later": [GNU_NOTICE.format("General", 2)],
    "GPL-3.0-or-later": [GNU_NOTICE.format("General", 3)],
    "LGPL-3.0-or-later": [GNU_NOTICE.format("Lesser General", 3)],
    "AGPL-3.0-or-later": [GNU_NOTICE.format("Affero General", 3)],
    "MPL-2.0": [MOZILLA_NOTICE],
    "LicenseRef-All-Rights-Reserved": ["All rights reserved."],
}

# ``build_catalogue`` digests of the published texts of long licences and of the University of California's BSD text.
DIGESTS = {
    "Apache-2.0": "6143bef1d1029e4b1164eb0883da072914e5829c61c7fe5315220d8aab1a5ee6",
    "Artistic-1.0-Perl": "0b2d9a8f02e70510bb78040ef79d0182a1ce0aeaffaab13a274e46e7ec26faa2",
    "BSD-3-Clause": "fad79cba3e77e83e69641bd7d3dd8ee15938439023e379b5bbcc829d32bb49d3",
    "CC0-1.0": "a1c5451395262a9c57097cf8ed1be6259bce24f74691c20b350916c920658336",
    "GFDL-1.2-only": "e74fc7b564a6a060b01406d178bf8047d1948e418c0afecc4a4f628b5e4110de",
    "GFDL-1.3-only": "af030cf9d06dc0fc02ed9b70a4be6da4b274e2fe946a622cc398a964015b5723",
    "GPL-1.0-only": "7322acc694eca8d3f7afe8d8217075356a4a367594faa308e0173f8548438a49",
    "GPL-2.0-only": "d7d70a5bb547336d490619ac3c6e599c9833a73adf9df81d04b5aeb2e780a43f",
    "GPL-3.0-only": "2fe58acda8859c9d9cf46f53ea713acce089c9fab234ea62bec59dbef9594004",
    "LGPL-2.0-only": "f62dd3f57d2677b01d5d16a02285206a89d25a40d1f8b41f48f3a27ff355ba62",
    "LGPL-2.1-only": "ceb95aaf1adefb337fe6c3450256bdb78f977c63191e58fd106b5090a34528fb",
    "LGPL-3.0-only": "9da940a5cdd0ef8c6da67bf24cbe851115f32bfcb87aa56b7dec93a85f943e6d",
    "MPL-1.1": "a7dad95978f506c642d3935585e0a33d63e1b2284ee8a87044178d7029154dc4",
    "MPL-2.0": "38012e6a06af79770946c2e6f2ab20888eaeaa97943326ae9bf6a7a7bacc9a61",
}

# Aliases used for each licence in one-line statements, in addition to its SPDX identifier.
NAMES = {
    "MIT": ["MIT License"],
    "ISC": ["ISC License"],
    "BSD-2-Clause": ["BSD 2-Clause License"],
    "BSD-3-Clause": ["BSD 3-Clause License"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0"],
    "MPL-2.0": ["Mozilla Public License, Version 2.0", "Mozilla Public License 2.0"],
    "GPL-2.0-only": ["GNU General Public License, version 2", "GPL-2.0", "GPLv2"],
    "GPL-3.0-only": ["GNU General Public License, version 3", "GPL-3.0", "GPLv3"],
    "LGPL-3.0-only": ["GNU Lesser General Public License, version 3", "LGPLv3"],
    "AGPL-3.0-only": ["GNU Affero General Public License, version 3", "AGPLv3"],
    "Unlicense": [],
    "CC0-1.0": ["CC0", "CC0 1.0 Universal"],
    "CC-BY-4.0": ["Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA-4.0": [
        "Creative Commons Attribution-ShareAlike 4.0 International License"
    ],
    "CC-BY-ND-4.0": [
        "Creative Commons Attribution-NoDerivatives 4.0 International License"
    ],
    "CC-BY-NC-4.0": [
        "Creative Commons Attribution-NonCommercial 4.0 International License"
    ],
    "CC-BY-NC-SA-4.0": [
        "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License"
    ],
    "CC-BY-NC-ND-4.0": [
        "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License"
    ],
}

# Phrases that precede the licence name in a one-line statement.
SUBJECTS = ("", "This work is", "This project is", "This software is", "This file is")
VERBS = ("licensed under", "released under", "distributed under")
ARTICLES = ("", "the", "a", "the terms of the")
