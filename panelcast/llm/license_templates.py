"""Text templates for common licences, keyed by SPDX identifier.

Each licence lists its full text, if available in ``license_texts``, then its one-line notice, and
finally the standard header or operative text published by its steward. The AGPL is identified by
the terms it shares with the GPL, and the CC BY family by its titles. Pass a larger set of templates
to the scanner to distinguish more licences.
"""

from importlib.resources import files

RESERVED = "LicenseRef-Reserved"

_GNU_HEADER = (
    "This program is free software: you can redistribute it and/or modify it under the terms of"
    " the {name} as published by the Free Software Foundation, either version {version} of the"
    " License, or (at your option) any later version. This program is distributed in the hope that"
    " it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of"
    " MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {name} for more details."
)
_BSD_GRANT = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted"
    " provided that the following conditions are met: Redistributions of source code must retain"
    " the above copyright notice, this list of conditions and the following disclaimer."
    " Redistributions in binary form must reproduce the above copyright notice, this list of"
    " conditions and the following disclaimer in the documentation and/or other materials provided"
    " with the distribution."
)
_BSD_ENDORSEMENT = (
    " Neither the name of the copyright holder nor the names of its contributors may be used to"
    " endorse or promote products derived from this software without specific prior written"
    " permission."
)
_BSD_DISCLAIMER = (
    ' THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS'
    " OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF"
    " MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED."
)


def _read_license_text(spdx_id: str) -> tuple[str, ...]:
    file = files("panelcast.llm") / "license_texts" / f"{spdx_id}.txt"
    return (file.read_text(encoding="utf-8"),) if file.is_file() else ()


def _build_agpl_text() -> str:
    """Derive an AGPL template from the near-identical GPL, so AGPL files are not matched as GPL."""
    [gpl_text] = _read_license_text("GPL-3.0")
    agpl_text = " ".join(gpl_text.split()).replace("GNU General", "GNU Affero General")
    return agpl_text.replace("13. Use with", "13. Remote Network Interaction; Use with")


def _gnu_notices(name: str, short_name: str, version: str) -> tuple[str, ...]:
    return (
        f"Licensed under the {name}, version {version}.",
        f"Licensed under the {short_name} {version}.",
        _GNU_HEADER.format(name=name, version=version),
    )


def _creative_commons_notices(code: str, terms: str) -> tuple[str, ...]:
    return (
        f"{terms} 4.0 International Public License",
        f"Creative Commons {terms} 4.0 International Public License",
        f"Licensed under CC {code} 4.0.",
        f"This work is licensed under the Creative Commons {terms} 4.0 International License.",
    )


_NOTICE_VARIANTS = {
    "AGPL-3.0": (
        _build_agpl_text(),
        *_gnu_notices("GNU Affero General Public License", "AGPL", "3"),
    ),
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0.",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file'
        " except in compliance with the License. You may obtain a copy of the License at"
        " http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to"
        ' in writing, software distributed under the License is distributed on an "AS IS" BASIS,'
        " WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License"
        " for the specific language governing permissions and limitations under the License.",
    ),
    "BSD-2-Clause": (
        "Licensed under the BSD 2-Clause License.",
        _BSD_GRANT + _BSD_DISCLAIMER,
    ),
    "BSD-3-Clause": (
        "Licensed under the BSD 3-Clause License.",
        _BSD_GRANT + _BSD_ENDORSEMENT + _BSD_DISCLAIMER,
    ),
    "CC-BY-4.0": _creative_commons_notices("BY", "Attribution"),
    "CC-BY-NC-4.0": _creative_commons_notices("BY-NC", "Attribution-NonCommercial"),
    "CC-BY-NC-ND-4.0": _creative_commons_notices(
        "BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"
    ),
    "CC-BY-NC-SA-4.0": _creative_commons_notices(
        "BY-NC-SA", "Attribution-NonCommercial-ShareAlike"
    ),
    "CC-BY-ND-4.0": _creative_commons_notices("BY-ND", "Attribution-NoDerivatives"),
    "CC-BY-SA-4.0": _creative_commons_notices("BY-SA", "Attribution-ShareAlike"),
    "CC0-1.0": (
        "Dedicated to the public domain under CC0 1.0 Universal.",
        "To the extent possible under law, the author has waived all copyright and related or"
        " neighboring rights to this work.",
    ),
    "GPL-2.0": _gnu_notices("GNU General Public License", "GPL", "2"),
    "GPL-3.0": _gnu_notices("GNU General Public License", "GPL", "3"),
    "ISC": (
        "Licensed under the ISC License.",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
        " without fee is hereby granted, provided that the above copyright notice and this"
        ' permission notice appear in all copies. THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR'
        " DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF"
        " MERCHANTABILITY AND FITNESS.",
    ),
    "LGPL-2.1": _gnu_notices("GNU Lesser General Public License", "LGPL", "2.1"),
    "LGPL-3.0": _gnu_notices("GNU Lesser General Public License", "LGPL", "3"),
    RESERVED: ("All rights reserved.",),
    "MIT": (
        "Licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        ' software and associated documentation files (the "Software"), to deal in the Software'
        " without restriction, including without limitation the rights to use, copy, modify, merge,"
        " publish, distribute, sublicense, and/or sell copies of the Software, and to permit"
        " persons to whom the Software is furnished to do so, subject to the following conditions:"
        " The above copyright notice and this permission notice shall be included in all copies or"
        " substantial portions of the Software."
        ' THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND,'
        " EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,"
        " FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT.",
    ),
    "MPL-2.0": (
        "Licensed under the Mozilla Public License (MPL), version 2.0.",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a"
        " copy of the MPL was not distributed with this file, You can obtain one at"
        " https://mozilla.org/MPL/2.0/.",
    ),
    "Unlicense": (
        "Licensed under the Unlicense.",
        "This is free and unencumbered software released into the public domain. Anyone is free to"
        " copy, modify, publish, use, compile, sell, or distribute this software, either in source"
        " code form or as a compiled binary, for any purpose, commercial or non-commercial, and by"
        " any means.",
    ),
}

TEMPLATES = {
    name: (*_read_license_text(name), *variants)
    for name, variants in _NOTICE_VARIANTS.items()
}
