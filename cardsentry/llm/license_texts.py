"""The usual wording of common licences: short references, and whole texts or file headers with their key phrases.

A reference counts only where all its words stand side by side. A text may differ a little from the wording here, for
instance by names and years, but each of its key phrases has to be there word for word. Case and punctuation don't count.
"""

#: Phrases that count wherever their words stand side by side, with their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Short references by label.
REFERENCES = {
    "agpl-3.0": ["gnu affero general public license version 3", "gnu affero general public license v3"],
    "apache-2.0": ["apache license version 2.0", "apache license 2.0", "apache.org/licenses/license-2.0"],
    "bsd": ["bsd license", "2-clause bsd", "3-clause bsd", "bsd 2-clause", "bsd 3-clause"],
    "bsl-1.0": ["boost software license"],
    "cc-by-4.0": ["cc by 4.0", "creative commons attribution 4.0"],
    "cc-by-nc": ["cc by-nc", "creative commons attribution-noncommercial"],
    "cc-by-sa": ["cc by-sa", "creative commons attribution-sharealike"],
    "cc0-1.0": ["cc0 1.0", "creativecommons.org/publicdomain/zero/1.0"],
    "epl-2.0": ["eclipse public license 2.0", "eclipse public license v2.0", "eclipse public license v 2.0", "eclipse public license version 2.0"],
    "gpl-2.0": ["gnu general public license version 2", "gnu general public license v2"],
    "gpl-3.0": ["gnu general public license version 3", "gnu general public license v3"],
    "isc": ["isc license"],
    "lgpl": ["gnu lesser general public license", "gnu library general public license"],
    "mit": ["mit license"],
    "mpl-2.0": ["mozilla public license v. 2.0", "mozilla public license version 2.0", "mozilla public license 2.0"],
    "unlicense": ["unlicense.org"],
    "zlib": ["zlib license"],
}

#: Identifiers that follow "SPDX-License-Identifier:", by label.
IDENTIFIERS = {
    "agpl-3.0": ["AGPL-3.0"], "apache-2.0": ["Apache-2.0"], "bsd": ["BSD-2-Clause", "BSD-3-Clause"], "bsl-1.0": ["BSL-1.0"],
    "cc-by-4.0": ["CC-BY-4.0"], "cc-by-nc": ["CC-BY-NC"], "cc-by-sa": ["CC-BY-SA"], "cc0-1.0": ["CC0-1.0"],
    "epl-2.0": ["EPL-2.0"], "gpl-2.0": ["GPL-2.0"], "gpl-3.0": ["GPL-3.0"], "isc": ["ISC"], "lgpl": ["LGPL"], "mit": ["MIT"],
    "mpl-2.0": ["MPL-2.0"], "unlicense": ["Unlicense"], "zlib": ["Zlib"],
}

_GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU {name} as
published by the Free Software Foundation, either version {version} of the License, or (at your option) any later version. This
program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE."""

#: Whole texts and file headers: label, wording, key phrases.
TEXTS = [
    ("agpl-3.0", _GNU_HEADER.format(name="Affero General Public License", version=3),
     ["gnu affero general public license as published by", "version 3 of the license"]),
    ("apache-2.0", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance
with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by
applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT
WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.""",
     ["you may not use this file except in compliance with the license", "apache license"]),
    ("bsd", """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this
list of conditions and the following disclaimer in the documentation and/or other materials provided with the
distribution.""",
     ["redistribution and use in source and binary forms", "redistributions in binary form must reproduce"]),
    ("bsl-1.0", """Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and
accompanying documentation covered by this license (the "Software") to use, reproduce, display, distribute, execute, and
transmit the Software""",
     ["any person or organization obtaining a copy"]),
    ("cc0-1.0", """To the extent possible under law, the author has dedicated all copyright and related and neighboring rights to this
software to the public domain worldwide. This software is distributed without any warranty.""",
     ["to the extent possible under law", "copyright and related and neighboring rights"]),
    ("epl-2.0", """This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0
which is available at https://www.eclipse.org/legal/epl-2.0""",
     ["this program and the accompanying materials", "epl 2.0"]),
    ("gpl-2.0", _GNU_HEADER.format(name="General Public License", version=2),
     ["gnu general public license as published by", "version 2 of the license"]),
    ("gpl-3.0", _GNU_HEADER.format(name="General Public License", version=3),
     ["gnu general public license as published by", "version 3 of the license"]),
    ("isc", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,
provided that the above copyright notice and this permission notice appear in all copies.""",
     ["distribute this software for any purpose with or without fee"]),
    ("mit", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to
use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom
the Software is furnished to do so, subject to the following conditions: The above copyright notice and this permission notice
shall be included in all copies or substantial portions of the Software.""",
     ["hereby granted free of charge to any person obtaining a copy", "deal in the software without restriction"]),
    ("mpl-2.0", """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.""",
     ["this source code form is subject to the terms of the mozilla public license"]),
    ("unlicense", """This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish,
use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any purpose,
commercial or non-commercial, and by any means.""",
     ["free and unencumbered software released into the public domain"]),
    ("zlib", """This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable
for any damages arising from the use of this software. Permission is granted to anyone to use this software for any purpose,
including commercial applications, and to alter it and redistribute it freely""",
     ["permission is granted to anyone to use this software for any purpose", "alter it and redistribute it freely"]),
]
