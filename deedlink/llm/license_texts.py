"""Wordings of common licence notices, by SPDX identifier.

The statements and standard headers are those the licences' publishers give
for use in a work. Years, holders and program names are left out.
"""

_GNU = ("This {work} is free software{mark} you can redistribute it and/or modify it under the terms of the GNU {kind} "
        "Public License as published by the Free Software Foundation{pause} either version {version} of the License, or "
        "(at your option) any later version.")
_BSD = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met: {0}Redistributions of source code must retain the above copyright notice, this list "
        "of conditions and the following disclaimer. {1}Redistributions in binary form must reproduce the above copyright "
        "notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided "
        "with the distribution.")
_BSD_NAMES = (" {2}Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
              "promote products derived from this software without specific prior written permission.")
_NUMBERED, _PLAIN = ("1. ", "2. ", "3. "), ("", "", "")

# The same header with the marks that each version of the licences uses.
_V2, _V3 = {"mark": ";", "pause": ";"}, {"mark": ":", "pause": ","}

WORDINGS: dict[str, tuple[str, ...]] = {
    "MIT": (
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files (the \"Software\"), to deal in the Software without restriction, including "
        "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
        "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
        "following conditions:",
    ),
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
        "compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0",
    ),
    "GPL-2.0": (
        "This work is licensed under the GNU General Public License, version 2.",
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation; either version 2 of the License, or (at your "
        "option) any later version.",
    ),
    "GPL-3.0": (
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
        "option) any later version.",
    ),
    "AGPL-3.0": (
        "This work is licensed under the GNU Affero General Public License, version 3.",
        _GNU.format(work="program", kind="Affero General", version="3", **_V3),
    ),
    "LGPL-2.1": (
        "This work is licensed under the GNU Lesser General Public License, version 2.1.",
        _GNU.format(work="library", kind="Lesser General", version="2.1", **_V2),
    ),
    "LGPL-3.0": (
        _GNU.format(work="program", kind="Lesser General", version="3", **_V3),
        "This work is licensed under the GNU Lesser General Public License, version 3.",
    ),
    "BSD-2-Clause": (
        "Licensed under the BSD 2-Clause License.",
        _BSD.format(*_NUMBERED), _BSD.format(*_PLAIN),
    ),
    "BSD-3-Clause": (
        (_BSD + _BSD_NAMES).format(*_NUMBERED), (_BSD + _BSD_NAMES).format(*_PLAIN),
        "Licensed under the BSD 3-Clause License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met:",
    ),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    "EPL-2.0": (
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License "
        "2.0 which is available at https://www.eclipse.org/legal/epl-2.0/",
    ),
    "BSL-1.0": (
        "Distributed under the Boost Software License, Version 1.0.",
    ),
    "Zlib": (
        "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to "
        "alter it and redistribute it freely, subject to the following restrictions:",
    ),
    "Unlicense": (
        "This is free and unencumbered software released into the public domain.",
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    "CC0-1.0": (
        "Released under CC0 1.0.",
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to "
        "this work.",
    ),
    "CC-BY-4.0": (
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ),
    "CC-BY-SA-4.0": (
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ),
    "CC-BY-NC-4.0": (
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ),
    "CC-BY-ND-4.0": (
        "Licensed under CC BY-ND 4.0.",
        "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.",
    ),
}

# Tags that name a licence by its identifier, with the endings that identifiers of GNU licences may have.
for _name in WORDINGS:
    _ids = [_name, *([f"{_name}-only", f"{_name}-or-later"] if "GPL" in _name else [])]
    WORDINGS[_name] += tuple(f"SPDX-License-Identifier: {i}" for i in _ids)
