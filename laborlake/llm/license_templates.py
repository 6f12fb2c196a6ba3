"""Built-in license templates: public license texts and standard notices in SPDX-style markup."""

from __future__ import annotations

from typing import NamedTuple


class Template(NamedTuple):
    """One wording of a license. Multiple templates can share a label."""

    name: str
    label: str
    markup: str


def _optional(markup: str) -> str:
    return f"<<beginOptional>>{markup}<<endOptional>>"


def _replaceable(name: str, pattern: str) -> str:
    return f'<<var;name="{name}";match="{pattern}">>'


_LICENSE = _replaceable("license", "license|licence")
_GRANTED = _replaceable(
    "granted", "licensed|licenced|released|distributed|published|available"
)
_UNDER = f"{_GRANTED} under {_optional('the terms of')} {_optional(_replaceable('article', 'the|a|an'))}"
_HOLDER = _replaceable("holder", ".{1,12}")
_BULLET = _replaceable("bullet", ".{0,1}")
# The tokenizer treats typographic quotation marks as part of a word.
_AS_IS = _replaceable("as-is", "as is|“as is”|‘‘as is’’")
_EXPRESS = _replaceable("express", "express|expressed")
_NONINFRINGEMENT = _replaceable("noninfringement", "noninfringement|non-infringement")

_NO_WARRANTY = f"""
    THE SOFTWARE IS PROVIDED {_AS_IS}, WITHOUT WARRANTY OF ANY KIND, {_EXPRESS} OR IMPLIED, INCLUDING BUT NOT
    LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND {_NONINFRINGEMENT}. IN NO EVENT
    SHALL {_HOLDER} BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
    OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""
_MIT = f"""
    Permission is hereby granted, free of charge, to any person obtaining a copy of
    {_replaceable("files", ".{1,10}")} (the "Software"), to deal in the Software without restriction, including
    {_optional("without limitation")} the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or
    sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the
    following conditions: The above copyright notice and this permission notice
    {_optional("(including the next paragraph)")} shall be included in all copies or substantial portions of the
    Software. {_NO_WARRANTY}
"""
_ISC = f"""
    Permission to use, copy, modify, and{_optional("/or")} distribute this software for any purpose with or without
    fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.
    THE SOFTWARE IS PROVIDED {_AS_IS} AND {_HOLDER} {_replaceable("disclaims", "disclaims|disclaim")} ALL WARRANTIES
    WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL
    {_HOLDER} BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER
    RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS
    ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE.
"""
_BSD_CONDITIONS = f"""
    Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
    following conditions are met: {_BULLET} Redistributions of source code must retain the above copyright notice,
    this list of conditions and the following disclaimer. {_BULLET} Redistributions in binary form must reproduce the
    above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other
    materials provided with the distribution.
"""
_BSD_NO_ENDORSEMENT = f"""
    {_BULLET} Neither the name of {_HOLDER} nor the names of its contributors may be used to endorse or promote
    products derived from this software without specific prior written permission.
"""
_BSD_DISCLAIMER = f"""
    THIS SOFTWARE IS PROVIDED {_optional(f"BY {_HOLDER}")} {_AS_IS} AND ANY {_EXPRESS} OR IMPLIED WARRANTIES,
    INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
    DISCLAIMED. IN NO EVENT SHALL {_HOLDER} BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR
    CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
    DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT,
    STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE,
    EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""
_UNLICENSE = f"""
    This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish,
    use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any
    purpose, commercial or non-commercial, and by any means. In jurisdictions that recognize copyright laws, the
    author or authors of this software dedicate any and all copyright interest in the software to the public domain.
    We make this dedication for the benefit of the public at large and to the detriment of our heirs and successors.
    We intend this dedication to be an overt act of relinquishment in perpetuity of all present and future rights to
    this software under copyright law. {_NO_WARRANTY}
    {_optional(f"For more information, please refer to {_replaceable('scheme', 'http|https')}://unlicense.org")}
"""
_APACHE = f"""
    {_UNDER} Apache {_optional("Software")} {_optional(_LICENSE)},
    {_replaceable("version", "Version 2|v2|2")}{_optional(".0")}
    {_optional('(the "License"); you may not use this file except in compliance with the License.')}
"""
_CC0 = f"""
    {_replaceable("name", "CC0|CC Zero|Creative Commons Zero")}
    {_replaceable("version", "1.0|v1.0|license|licence|public domain")}
"""
_CC0_WAIVER = f"""
    To the extent possible under law, {_HOLDER} {_replaceable("has", "has|have")}
    {_replaceable("waived", "waived|dedicated")} all copyright and related {_replaceable("or", "or|and")}
    {_replaceable("neighboring", "neighboring|neighbouring")} rights to
"""
# Maps SPDX short identifiers to labels.
_SPDX_LABELS = {
    "MIT": "mit",
    "ISC": "isc",
    "BSD-2-Clause": "bsd-2-clause",
    "BSD-3-Clause": "bsd-3-clause",
    "Apache-2.0": "apache-2",
    "GPL-2.0": "gpl-2",
    "GPL-3.0": "gpl-3",
    "LGPL-2.1": "lgpl-2.1",
    "LGPL-3.0": "lgpl-3",
    "AGPL-3.0": "agpl-3",
    "MPL-2.0": "mpl-2",
    "CC0-1.0": "cc0",
    "Unlicense": "unlicense",
}


def _spdx_tag(identifier: str, label: str) -> Template:
    """Build an SPDX tag template matching a license or a variant (e.g. MIT-0), preceded by up to two others."""
    other_license = _replaceable("other", "|".join(_SPDX_LABELS))
    version_suffix = _replaceable("versions", "only|or-later")
    operator = _replaceable("operator", "OR|AND")
    preceding = _optional(f"{other_license} {_optional(version_suffix)} {operator}")
    return Template(
        f"{label}-tag",
        label,
        f"SPDX-License-Identifier: {preceding} {preceding} {identifier}",
    )


def _gnu(name: str, version: str) -> str:
    return f"""
        under {_optional("the terms of")} the GNU {name} Public {_LICENSE}
        {_optional("as published by the Free Software Foundation")}, {_optional("either")}
        {_replaceable("version", f"version {version}|v{version}")} {_optional("of the License")}
    """


def _creative_commons(short_code: str, terms: str) -> Template:
    # The word after the terms is mandatory so that "CC BY" doesn't match inside "CC BY-NC".
    name = _replaceable("name", f"CC {short_code}|Creative Commons {terms}")
    label = f"cc-{short_code.lower()}"
    return Template(
        f"{label}-notice",
        label,
        f"{name} {_replaceable('version', '4.0|3.0|2.5|2.0|license|licence')}",
    )


# Phrases that identify a license regardless of context.
MENTIONS = (
    Template("mit-mention", "mit", "under the MIT License"),
    Template("apache-2-mention", "apache-2", "Apache License, Version 2"),
    Template("cc-by-nc-mention", "cc-by-nc", "CC BY-NC"),
)
TEMPLATES = (
    *MENTIONS,
    Template("mit-notice", "mit", f"{_UNDER} MIT {_LICENSE}"),
    Template("mit-text", "mit", _MIT),
    Template("isc-text", "isc", _ISC),
    Template("bsd-2-text", "bsd-2-clause", _BSD_CONDITIONS + _BSD_DISCLAIMER),
    Template(
        "bsd-3-text",
        "bsd-3-clause",
        _BSD_CONDITIONS + _BSD_NO_ENDORSEMENT + _BSD_DISCLAIMER,
    ),
    Template("apache-2-notice", "apache-2", _APACHE),
    Template("gpl-2-notice", "gpl-2", _gnu("General", "2")),
    Template("gpl-3-notice", "gpl-3", _gnu("General", "3")),
    Template("lgpl-2.1-notice", "lgpl-2.1", _gnu("Lesser General", "2.1")),
    Template("lgpl-3-notice", "lgpl-3", _gnu("Lesser General", "3")),
    Template("agpl-3-notice", "agpl-3", _gnu("Affero General", "3")),
    Template(
        "mpl-2-notice",
        "mpl-2",
        f"Mozilla Public {_LICENSE}, {_optional(_replaceable('v', 'v.|version'))} 2.0",
    ),
    _creative_commons("BY", "Attribution"),
    _creative_commons("BY-SA", "Attribution-ShareAlike"),
    _creative_commons("BY-ND", "Attribution-NoDerivatives"),
    _creative_commons("BY-NC", "Attribution-NonCommercial"),
    _creative_commons("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    _creative_commons("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
    Template("cc0-notice", "cc0", _CC0),
    Template("cc0-waiver", "cc0", _CC0_WAIVER),
    Template("unlicense-text", "unlicense", _UNLICENSE),
    Template("rights-reserved-notice", "all-rights-reserved", "All rights reserved."),
    *(_spdx_tag(identifier, label) for identifier, label in _SPDX_LABELS.items()),
)
