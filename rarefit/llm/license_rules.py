"""Sentence patterns for public licences and notices, and rules defining each licence's sentence sequence.

Patterns apply to normalised sentences: lower-case letters and digits with single spaces between words.
"""

from __future__ import annotations

from typing import NamedTuple

# Ordered from least to most restrictive.
TERMS = (
    "public_domain",
    "permissive",
    "copyleft",
    "unrecognised",
    "no_derivatives",
    "non_commercial",
    "proprietary",
)

UNKNOWN = "UNKNOWN"

# Prefilter: every relevant sentence contains one of these once lower-cased. All other sentences are skipped.
# Matching runs before normalisation, when any punctuation may separate words, so a keyword cannot span words.
CUE_KEYWORDS = (
    "licen",
    "right",
    "permi",
    "distribut",
    "liable",
    "endorse",
    "advertis",
    "domain",
    "commons",
    "gpl",
    "cc",
    "apache",
    "bsd",
    "mpl",
    "mit",
    "isc",
    "applicable",
    "software",
    "hereby",
    "warrant",
)

# These also occur in ordinary prose ("Python 3 or later", "up by 3.0"), so they only count if the sentence
# also matches another known pattern or QUALIFIER_CONTEXT.
QUALIFIERS = ("OR_LATER", "CC_VERSION_3", "CC_VERSION_4")
QUALIFIER_CONTEXT = "licens|copyright|rights|permi|redistribut|warrant|commons|gpl"

# Detects legal wording in sentences that match no known pattern.
LEGAL_WORDING = "licensed|licensee|licensor|this license|license agreement|redistribut\\w+|hereby|license identifier"

_UNDER = "(?:under|governed by|subject to|license)(?: the terms(?: and conditions)? of)?(?: the| an?)?"
_VERSION = "(?: as published by the free software foundation)?(?: either)?(?: version | v ?|v| )"
_COMMONS = "(?:cc by|creative commons attribution)"
_NC = "(?:nc|non ?commercial)"
_ND = "(?:nd|no ?deriv(?:ative)?s)"
_SA = "(?:sa|share ?alike)"
_GPL = "(?:(?<!lesser |library |affero )general public license|gpl)"
_LGPL = "(?:(?:lesser|library) general public license|lgpl)"

SENTENCES = {
    "RIGHTS_RESERVED": "all rights reserved",
    "MIT_GRANT": "permission is hereby granted free of charge to any person obtaining a copy of this software",
    "MIT_KEEP_NOTICE": "the above copyright notice and this permission notice(?: \\w+){0,5} shall be included in all",
    "MIT_NAME": f"{_UNDER} mit(?= license| or| and|$)|mit licensed?|license identifier mit",
    "ISC_GRANT": "permission to use copy modify and(?: or)? distribute this software for any purpose with or without",
    "ISC_NAME": f"{_UNDER} isc(?= license|$)|license identifier isc",
    "BSD_GRANT": "redistribution and use in source and binary forms with or without modification are permitted",
    "BSD_SOURCE": "redistributions of source code must retain the above copyright notice",
    "BSD_BINARY": "redistributions in binary form must reproduce the above copyright notice",
    "BSD_ADVERTISING": "all advertising materials mentioning features or use of this software must display",
    "BSD_ENDORSEMENT": "be used to endorse or promote products derived from this software",
    "BSD2_NAME": "bsd 2 clause|2 clause bsd|simplified bsd license",
    "BSD3_NAME": "bsd 3 clause|3 clause bsd|new bsd license",
    "ZLIB_GRANT": "permission is granted to anyone to use this software for any purpose including commercial",
    "APACHE2_NAME": f"apache(?: software)?(?: license)?{_VERSION}2(?: 0)?",
    "APACHE_COMPLIANCE": "you may not use this file except in compliance with the license",
    "APACHE_COPY": "you may obtain a copy of the license at",
    "APACHE_AS_IS": "unless required by applicable law or agreed to in writing",
    "APACHE_SEE": "see the license for the specific language governing permissions",
    "MPL2_NAME": f"(?:mozilla public license|mpl){_VERSION}2(?: 0)?",
    "GNU_GRANT": "you can redistribute it and or modify it",
    "AGPL3_NAME": f"(?:affero general public license|agpl){_VERSION}3(?: 0)?",
    "LGPL3_NAME": f"{_LGPL}{_VERSION}3(?: 0)?",
    "LGPL21_NAME": f"{_LGPL}{_VERSION}2 1",
    "GPL3_NAME": f"{_GPL}{_VERSION}3(?: 0)?",
    "GPL2_NAME": f"{_GPL}{_VERSION}2(?: 0)?",
    "OR_LATER": "or(?: at your option)? any later version|(?<=\\d )or later",
    "GNU_NO_WARRANTY": "is distributed in the hope that it will be useful",
    "CC_BY_NC_ND": f"{_COMMONS} {_NC} {_ND}",
    "CC_BY_NC_SA": f"{_COMMONS} {_NC} {_SA}",
    "CC_BY_NC": f"{_COMMONS} {_NC}(?! {_ND}\\b| {_SA}\\b)",
    "CC_BY_ND": f"{_COMMONS} {_ND}",
    "CC_BY_SA": f"{_COMMONS} {_SA}",
    "CC_BY": f"{_COMMONS}(?! {_NC}\\b| {_ND}\\b| {_SA}\\b)",
    "CC_VERSION_3": "(?<=(?:by|nc|nd|sa|attribution|commercial|derivs|derivatives|alike) )3 0",
    "CC_VERSION_4": "(?<=(?:by|nc|nd|sa|attribution|commercial|derivs|derivatives|alike) )4 0",
    "CC0_NAME": "cc0|creative commons zero",
    "UNLICENSE_GRANT": "this is free and unencumbered software released into the public domain",
    "PUBLIC_DOMAIN": "(?:work|file|text|code|document) (?:is|has been)(?: \\w+)? (?:in|into|to) the public domain",
    "AS_IS": "software is provided(?: \\w+){0,8} as is",
    "NO_LIABILITY": "in no event (?:shall|will)(?: \\w+){1,12} liable",
}


class Rule(NamedTuple):
    """A licence, its terms and its ordered sentence IDs. A trailing "?" marks a sentence as optional."""

    license: str
    terms: str
    sentences: str


_GNU = {
    "AGPL-3.0": "AGPL3",
    "LGPL-3.0": "LGPL3",
    "LGPL-2.1": "LGPL21",
    "GPL-3.0": "GPL3",
    "GPL-2.0": "GPL2",
}
_COMMONS_TERMS = {
    "CC-BY-NC-ND": "non_commercial",
    "CC-BY-NC-SA": "non_commercial",
    "CC-BY-NC": "non_commercial",
    "CC-BY-ND": "no_derivatives",
    "CC-BY-SA": "copyleft",
    "CC-BY": "permissive",
}
_BSD_START = "RIGHTS_RESERVED? BSD_GRANT BSD_SOURCE BSD_BINARY"
_DISCLAIMER = "AS_IS NO_LIABILITY?"

# Rules are applied in order and consume the sentences they match. Names are SPDX identifiers where available.
RULES = (
    Rule(
        "BSD-4-Clause",
        "permissive",
        f"{_BSD_START} BSD_ADVERTISING BSD_ENDORSEMENT {_DISCLAIMER}",
    ),
    Rule("BSD-3-Clause", "permissive", f"{_BSD_START} BSD_ENDORSEMENT {_DISCLAIMER}"),
    Rule("BSD-2-Clause", "permissive", f"{_BSD_START} {_DISCLAIMER}"),
    Rule("BSD-3-Clause", "permissive", "BSD3_NAME"),
    Rule("BSD-2-Clause", "permissive", "BSD2_NAME"),
    Rule(
        "MIT", "permissive", f"RIGHTS_RESERVED? MIT_GRANT MIT_KEEP_NOTICE {_DISCLAIMER}"
    ),
    Rule("MIT", "permissive", "MIT_NAME"),
    Rule("ISC", "permissive", f"RIGHTS_RESERVED? ISC_GRANT {_DISCLAIMER}"),
    Rule("ISC", "permissive", "ISC_NAME"),
    Rule("Zlib", "permissive", f"{_DISCLAIMER} ZLIB_GRANT"),
    Rule(
        "Apache-2.0",
        "permissive",
        "RIGHTS_RESERVED? APACHE2_NAME APACHE_COMPLIANCE APACHE_COPY? APACHE_AS_IS? APACHE_SEE?",
    ),
    Rule("Apache-2.0", "permissive", "APACHE2_NAME"),
    Rule("MPL-2.0", "copyleft", "MPL2_NAME"),
    *(
        Rule(
            f"{name}-{scope}",
            "copyleft",
            f"GNU_GRANT? {id_prefix}_NAME {qualifier} GNU_NO_WARRANTY?",
        )
        for name, id_prefix in _GNU.items()
        for scope, qualifier in (("or-later", "OR_LATER"), ("only", ""))
    ),
    *(
        Rule(name + suffix, terms, f"{name.replace('-', '_')} {version}")
        for name, terms in _COMMONS_TERMS.items()
        for suffix, version in (
            ("-4.0", "CC_VERSION_4"),
            ("-3.0", "CC_VERSION_3"),
            ("", ""),
        )
    ),
    Rule("CC0-1.0", "public_domain", "CC0_NAME"),
    Rule("Unlicense", "public_domain", "UNLICENSE_GRANT AS_IS? NO_LIABILITY?"),
    Rule("Public-Domain", "public_domain", "PUBLIC_DOMAIN"),
    Rule("All-Rights-Reserved", "proprietary", "RIGHTS_RESERVED"),
)
