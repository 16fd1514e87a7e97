"""The notices by which works name their license, and the full texts of common licenses.

What stands in braces tells a license from others, so it must be there.
"""

from __future__ import annotations

from pathlib import Path

#: Licenses by the names that notices give them.
NAMES = [
    ("Apache-2.0", "{Apache} License, Version {2}.0"),
    ("MIT", "{MIT} License"), ("ISC", "{ISC} License"), ("BSD", "{BSD} License"),
    ("BSD-2-Clause", "{BSD 2}-Clause License"), ("BSD-3-Clause", "{BSD 3}-Clause License"),
    ("MPL-1.1", "{Mozilla Public} License, Version {1.1}"), ("MPL-2.0", "{Mozilla Public} License, Version {2.0}"),
    ("GFDL-1.2", "{GNU Free Documentation} License, Version {1.2}"), ("GFDL-1.3", "{GNU Free Documentation} License, Version {1.3}"),
    ("GPL", "{GNU General Public} License"),
    ("GPL-2.0", "{GNU General Public} License, version {2}"), ("GPL-3.0", "{GNU General Public} License, version {3}"),
    ("LGPL", "{GNU Lesser General Public} License"),
    ("LGPL-2.1", "{GNU Lesser General Public} License, version {2.1}"), ("LGPL-3.0", "{GNU Lesser General Public} License, version {3}"),
    ("AGPL-3.0", "{GNU Affero General Public} License, version {3}"),
]
CREATIVE_COMMONS = [
    ("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-ND", "Attribution-NoDerivatives"), ("BY-NC", "Attribution-NonCommercial"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"), ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
]
_GNU = ("{start} is free software: you can redistribute it and/or modify it under the terms of the {{{name}}} License as published by "
        "the Free Software Foundation, either version {{{version}}} of the License, or (at your option) any later version.")
_GNU_NAMES = [("GPL", "GNU General Public", ("2", "3")), ("LGPL", "GNU Lesser General Public", ("2.1", "3")), ("AGPL", "GNU Affero General Public", ("3",))]
HEADERS = [
    ("Apache-2.0", "Licensed under the {Apache} License, Version {2}.0 (the \"License\"); you may not use this file except in compliance with "
                   "the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the {Mozilla Public} License, v. {2.0}. If a copy of the MPL was not "
                "distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction"),
    *[(f"{short}-{version if '.' in version else version + '.0'}", _GNU.format(start="This program", name=name, version=version))
      for short, name, versions in _GNU_NAMES for version in versions],
]
#: Words that a full text shares with no other license, where one that is not among the texts is nearly the same.
_TOLD_BY = {"GPL-3.0": "refers to version 3 of the GNU General Public License"}


def _full_texts() -> list[tuple[str, str]]:
    texts = [(path.stem, path.read_text().replace("{", "(").replace("}", ")")) for path in sorted((Path(__file__).parent / "license_texts").glob("*.txt"))]
    return [(name, text.replace(_TOLD_BY[name], "{%s}" % _TOLD_BY[name]) if name in _TOLD_BY else text) for name, text in texts]


def notices() -> list[tuple[str, str]]:
    """Name and text of every notice, header and full license text."""
    creative = [notice for short, name in CREATIVE_COMMONS for version, kind in (("3.0", "Unported"), ("4.0", "International")) for notice in (
        (f"CC-{short}-{version}", f"This work is licensed under a {{Creative Commons {name}}} {{{version}}} {kind} License."),
        (f"CC-{short}-{version}", f"Licensed under {{CC {short}}} {{{version}}}."))]
    named = [(license, f"{start} the {name}.") for license, name in NAMES
             for start in ("Licensed under", "Released under", "This work is licensed under")]
    return named + creative + HEADERS + _full_texts()
