"""Default templates for the license scanner."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product
from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """An SPDX license identifier and a text that indicates that license."""

    license: str
    text: str


# Opening excerpts from the license texts and their standard headers.
_LICENSE_EXCERPTS = {
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including
        without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
        copies of the Software""",
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except
        in compliance with the License. You may obtain a copy of the License at""",
    "BSD-2-Clause": """Redistribution and use in source and binary forms, with or without modification, are permitted
        provided that the following conditions are met: Redistributions of source code must retain the above
        copyright notice, this list of conditions and the following disclaimer. Redistributions in binary form must
        reproduce the above copyright notice, this list of conditions and the following disclaimer in the
        documentation and/or other materials provided with the distribution.""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
        the MPL was not distributed with this file, You can obtain one at""",
    "Unlicense": "This is free and unencumbered software released into the public domain.",
    "LicenseRef-All-Rights-Reserved": "All rights reserved.",
}
_BSD_THIRD_CLAUSE = """Neither the name of the copyright holder nor the names of its contributors may be used to endorse
    or promote products derived from this software without specific prior written permission."""

# License names as they appear in notices such as "released under ...".
_LICENSE_NAMES = {
    "MIT": ("MIT License", "MIT Licence"),
    "ISC": ("ISC License",),
    "Apache-2.0": ("Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0"),
    "BSD-2-Clause": ("BSD 2-Clause", "2-Clause BSD", "Simplified BSD License"),
    "BSD-3-Clause": ("BSD 3-Clause", "3-Clause BSD", "New BSD License"),
    "MPL-2.0": (
        "Mozilla Public License 2.0",
        "Mozilla Public License, Version 2.0",
        "MPL 2.0",
    ),
    "CC0-1.0": ("CC0 1.0", "Creative Commons Zero"),
}
_GNU_FAMILIES = {
    "GPL": ("GNU General Public License", ("2", "3")),
    "LGPL": ("GNU Lesser General Public License", ("2.1", "3")),
    "AGPL": ("GNU Affero General Public License", ("3",)),
}
_GNU_HEADER = """you can redistribute it and/or modify it under the terms of the {name} as published by the Free
    Software Foundation, either version {version} of the License, or (at your option) any later version."""
_CC_TERMS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "SA": "ShareAlike",
    "ND": "NoDerivatives",
}
_CC_VARIANTS = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
_CC_VERSIONS = ("2.0", "3.0", "4.0")


def _templates() -> Iterator[LicenseTemplate]:
    yield from map(LicenseTemplate._make, _LICENSE_EXCERPTS.items())
    yield LicenseTemplate(
        "BSD-3-Clause", f"{_LICENSE_EXCERPTS['BSD-2-Clause']} {_BSD_THIRD_CLAUSE}"
    )
    aliases_by_id = dict(_LICENSE_NAMES)
    for family, (name, versions) in _GNU_FAMILIES.items():
        for version in versions:
            spdx_id = f"{family}-{float(version)}"
            aliases_by_id[spdx_id] = (
                f"{name}, version {version}",
                f"{name} v{version}",
                f"GNU {family} v{version}",
            )
            yield LicenseTemplate(
                spdx_id, _GNU_HEADER.format(name=name, version=version)
            )
    for variant, version in product(_CC_VARIANTS, _CC_VERSIONS):
        full_name = "-".join(_CC_TERMS[term] for term in variant.split("-"))
        aliases_by_id[f"CC-{variant}-{version}"] = (f"CC {variant} {version}",)
        yield LicenseTemplate(
            f"CC-{variant}-{version}", f"Creative Commons {full_name} {version}"
        )
    for spdx_id, aliases in aliases_by_id.items():
        yield LicenseTemplate(spdx_id, f"SPDX-License-Identifier: {spdx_id}")
        for prefix, name in product(("under", "under the"), aliases):
            yield LicenseTemplate(spdx_id, f"{prefix} {name}")


BUILT_IN_TEMPLATES = tuple(_templates())
