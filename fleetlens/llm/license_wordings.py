"""Wordings of common licenses: the notices that refer to them, and full texts."""

from __future__ import annotations

from importlib import resources

_GNU = "{} as published by the Free Software Foundation; either version {} of the License, or (at your option) any later version"
_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to
use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom
the Software is furnished to do so, subject to the following conditions: The above copyright notice and this permission notice
shall be included in all copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF
ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE
AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY,
WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR
OTHER DEALINGS IN THE SOFTWARE."""
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-NC": "Attribution-NonCommercial",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}


def notices() -> dict[str, list[str]]:
    """Short wordings by license."""
    found = {
        "Apache-2.0": [
            "Licensed under the Apache License, Version 2.0",
            'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License',
        ],
        "MIT": ["Released under the MIT License"],
        "MIT-text": ["Permission is hereby granted, free of charge, to any person obtaining a copy of this software"],
        "BSD": [
            "Redistribution and use in source and binary forms, with or without modification, are permitted",
            "Released under the BSD License",
        ],
        "MPL-2.0": [
            "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
            "Licensed under the Mozilla Public License, version 2.0",
        ],
    }
    gnu = {"GPL": ("General", ["2", "3"]), "LGPL": ("Lesser General", ["2.1", "3"]), "AGPL": ("Affero General", ["3"])}
    for short, (kind, versions) in gnu.items():
        for v in versions:
            name = f"GNU {kind} Public License"
            found[f"{short}-{v if '.' in v else v + '.0'}"] = [
                f"licensed under the {name}, version {v}",
                f"under the terms of the {name}, version {v}",
                "under the terms of the " + _GNU.format(name, v),
                f"licensed under the {short}v{v}",
            ]
    for code, name in _CREATIVE_COMMONS.items():
        for v in ("2.0", "2.5", "3.0", "4.0"):
            found[f"CC-{code}-{v}"] = [
                f"Licensed under CC {code} {v}",
                f"Licensed under a Creative Commons {name} {v} License",
                f"Licensed under a Creative Commons {name} {v} International License",
                f"Creative Commons {name} {v} International Public License",
            ]
    return found


def full_texts() -> dict[str, list[str]]:
    """Whole license texts by license."""
    folder = resources.files(__package__).joinpath("licenses")
    found = {p.name[: -len(".txt")]: [p.read_text(encoding="utf-8")] for p in folder.iterdir() if p.name.endswith(".txt")}
    found["MIT-text"] = [_MIT]
    # Without the clause on names of contributors.
    before, _, after = found["BSD-3-Clause"][0].partition("3. Neither")
    found["BSD-2-Clause"] = [before + after[after.index("THIS SOFTWARE") :]]
    # The Affero text is that of the GPL under its own name, but for a few sections.
    gpl = found["GPL-3.0"][0]
    found["AGPL-3.0"] = [gpl.replace("GNU General", "GNU Affero General").replace("GNU GENERAL", "GNU AFFERO GENERAL")]
    return found
