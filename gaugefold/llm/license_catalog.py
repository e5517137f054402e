"""Catalog of licence sentence patterns and the rules that identify licences from sentence sequences.

Patterns are matched against normalised sentences: lower case, only letters and digits separated by single spaces,
"licence" spelled "license", and no "version" or "v" before a number. Their wording comes from the licence texts.
"""

from typing import NamedTuple

# Ordered from least to most restrictive.
CATEGORIES = (
    "public_domain",
    "permissive",
    "weak_copyleft",
    "copyleft",
    "restricted",
    "proprietary",
)

# Prefilter: a sentence is matched against the catalog only if its lower-case text contains one of these.
LEGAL_KEYWORDS = (
    "licen",
    "copyright",
    "rights",
    "redistribut",
    "permission",
    "warrant",
    "domain",
    "advertising",
    "under",
    "terms",
    "governed",
)
# Keywords that flag a sentence for manual review when it matches no catalog pattern.
LICENSE_HINT_PATTERN = r"\b(?:license[ds]?|redistribut\w+)\b"

_GRANT_PATTERN = (
    r"\b(?:(?:licensed|released|distributed|published|available|provided|offered|shared|modify (?:it|this document)) under"
    r"|subject to the terms|governed by|spdx license identifier|^license)\b.{0,120}\b"
)
_CC_GRANT_PATTERN = _GRANT_PATTERN + r"(?:cc by|creative commons attribution)"
_GPL_GRANT_PATTERN = _GRANT_PATTERN + r"(?:gnu general public license|gpl)"
_FSF_CLAUSE_PATTERN = r"(?: as published by the free software foundation)?(?: either)?"
_NON_COMMERCIAL = "(?:nc|non ?commercial)"
_SHARE_ALIKE = "(?:sa|share ?alike)"
_NO_DERIVATIVES = r"(?:nd|no ?deriv\w+)"

# A sentence that negates a grant is labelled as a denial, overriding any other match.
NEGATION_PATTERN = r"\b(?:not|never|no longer|isn t) (?:be |been )?(?:licensed|released|distributed|published|available) under\b"

# Titles of the full GNU licence texts.
_GNU_TITLES = {
    "title_gpl_2": "general public license 2 june 1991",
    "title_gpl_3": "general public license 3 29 june 2007",
    "title_library_gpl": "library general public license 2 june 1991",
    "title_lgpl_2": "lesser general public license 2 1 february 1999",
    "title_lgpl_3": "lesser general public license 3 29 june 2007",
    "title_agpl_3": "affero general public license 3 19 november 2007",
}

SENTENCE_PATTERNS = {
    **{name: rf"\bgnu {title}\b" for name, title in _GNU_TITLES.items()},
    "copyright": r"\bcopyright (?:c )?[0-9]{4}\b",
    "rights_reserved": r"\ball rights reserved\b",
    "mit_grant": r"\bpermission is hereby granted free of charge to any person obtaining a copy\b",
    "mit_notice": r"\babove copyright notice and this permission notice .{0,40}shall be included in all copies\b",
    "isc_grant": r"\bpermission to use copy modify and (?:or )?distribute this software for any purpose\b",
    "isc_unconditional": r"\bfor any purpose with or without fee is hereby granted$",
    "bsd_grant": r"\bredistribution and use in source and binary forms with or without modification are permitted\b",
    "bsd_source": r"\bredistributions of source code must retain the above copyright notice\b",
    "bsd_binary": r"\bredistributions in binary form must reproduce the above copyright notice\b",
    "bsd_advertising": r"\ball advertising materials mentioning features or use of this software must display\b",
    "bsd_endorsement": r"\bto endorse or promote products derived from this software without .{0,30}permission\b",
    "as_is": r"\b(?:is provided .{0,80}as is|on an as is basis)\b.{0,60}\bwarrant",
    "zlib_grant": r"\bpermission is granted to anyone to use this software for any purpose including commercial\b",
    "boost_grant": r"\bpermission is hereby granted free of charge to any person or organization obtaining a copy\b",
    "psf_grant": r"\bpsf hereby grants licensee a nonexclusive royalty free world wide license\b",
    "apache_title": r"\bapache license 2 0 january 2004\b",
    "apache_heading": r"\bterms and conditions for use reproduction and distribution\b",
    "apache_compliance": r"\byou may not use this file except in compliance with the license\b",
    "apache_copy": r"\byou may obtain a copy of the license at\b",
    "apache_link": r"\bapache org licenses license 2 0\b",
    "apache_terms": r"\bsee the license for the specific language governing permissions\b",
    "gnu_verbatim": r"\beveryone is permitted to copy and distribute verbatim copies of this license document\b",
    "gnu_no_warranty": r"\bdistributed in the hope that it will be useful but without any warranty\b",
    "gnu_details": r"\bsee the gnu (?:\w+ )?general public license for more details\b",
    "gnu_copy": r"\byou should have received a copy of the gnu (?:\w+ )?general public license\b",
    "unlicense_grant": r"\bfree and unencumbered software released into the public domain\b",
    "dedication": r"\b(?:is|are|hereby|been) (?:dedicated to|placed in|released into) the public domain\b",
    "names_mit": _GRANT_PATTERN
    + r"(?:mit (?:style )?license|(?<=under |identifier |license |or )mit)\b",
    "names_isc": _GRANT_PATTERN + r"isc\b",
    "names_apache_2": _GRANT_PATTERN + r"apache (?:software )?(?:license )?2\b",
    "names_bsd_2": _GRANT_PATTERN + r"(?:bsd 2 clause|2 clause bsd|simplified bsd)\b",
    "names_bsd_3": _GRANT_PATTERN + r"(?:bsd 3 clause|3 clause bsd|new bsd)\b",
    "names_bsd": _GRANT_PATTERN + r"(?<= a | the )bsd (?:style )?license\b",
    "names_boost": _GRANT_PATTERN + r"(?:boost software license|bsl 1 0)\b",
    "names_mpl_1": rf"(?:{_GRANT_PATTERN}|\bsubject to the )(?:mozilla public license|mpl) 1 1\b",
    "names_mpl_2": _GRANT_PATTERN + r"(?:mozilla public license|mpl) 2\b",
    "names_epl_2": _GRANT_PATTERN + r"(?:eclipse public license|epl) 2\b",
    "names_library_gpl": _GRANT_PATTERN
    + rf"(?:library general public license{_FSF_CLAUSE_PATTERN} 2|lgpl 2 0)\b",
    "names_lgpl_2": _GRANT_PATTERN
    + rf"(?:lesser general public license|lgpl){_FSF_CLAUSE_PATTERN} 2 1\b",
    "names_lgpl_3": _GRANT_PATTERN
    + rf"(?:lesser general public license|lgpl){_FSF_CLAUSE_PATTERN} 3\b",
    "names_agpl_3": _GRANT_PATTERN
    + rf"(?:affero general public license|agpl){_FSF_CLAUSE_PATTERN} 3\b",
    "names_gpl_2": rf"{_GPL_GRANT_PATTERN}{_FSF_CLAUSE_PATTERN} 2\b",
    "names_gpl_3": rf"{_GPL_GRANT_PATTERN}{_FSF_CLAUSE_PATTERN} 3\b",
    "names_gpl": rf"{_GPL_GRANT_PATTERN}\b(?!(?: gpl)?{_FSF_CLAUSE_PATTERN} [23]\b)",
    "names_gfdl": _GRANT_PATTERN + r"(?:gnu free documentation license|gfdl)\b",
    "names_cc0": _GRANT_PATTERN + r"(?:cc0|creative commons zero)\b",
    "names_cc_by": rf"{_CC_GRANT_PATTERN}\b(?! (?:{_NON_COMMERCIAL}|{_SHARE_ALIKE}|{_NO_DERIVATIVES})\b)",
    "names_cc_by_sa": rf"{_CC_GRANT_PATTERN} {_SHARE_ALIKE}\b",
    "names_cc_by_nd": rf"{_CC_GRANT_PATTERN} {_NO_DERIVATIVES}\b",
    "names_cc_by_nc": rf"{_CC_GRANT_PATTERN} {_NON_COMMERCIAL}\b(?! (?:{_SHARE_ALIKE}|{_NO_DERIVATIVES})\b)",
    "names_cc_by_nc_sa": rf"{_CC_GRANT_PATTERN} {_NON_COMMERCIAL} {_SHARE_ALIKE}\b",
    "names_cc_by_nc_nd": rf"{_CC_GRANT_PATTERN} {_NON_COMMERCIAL} {_NO_DERIVATIVES}\b",
    "cc_version_4": rf"{_CC_GRANT_PATTERN}\b.{{0,40}} 4 0\b",
}


class LicenseRule(NamedTuple):
    """A rule that identifies a licence by a sequence of sentence IDs.

    ``a|b`` matches either sentence. A ``?`` suffix makes a step optional, and ``*`` also allows it to repeat.
    """

    license: str
    category: str
    sentences: str


# Directly before a software licence grant, "All rights reserved" is part of the notice and does not mean proprietary.
_COPYRIGHT_NOTICES = "copyright|rights_reserved*"
_BSD_START = f"{_COPYRIGHT_NOTICES} bsd_grant bsd_source bsd_binary"
_GNU_OPENING = "copyright? gnu_verbatim"

# Each rule consumes the sentences it matches, so longer notices must precede the shorter ones they contain.
RULES = (
    LicenseRule(
        "BSD-4-Clause", "permissive", f"{_BSD_START} bsd_advertising bsd_endorsement"
    ),
    LicenseRule("BSD-3-Clause", "permissive", f"{_BSD_START} bsd_endorsement"),
    LicenseRule("BSD-2-Clause", "permissive", _BSD_START),
    LicenseRule(
        "MIT", "permissive", f"{_COPYRIGHT_NOTICES} mit_grant mit_notice as_is?"
    ),
    LicenseRule("MIT-0", "permissive", f"{_COPYRIGHT_NOTICES} mit_grant as_is"),
    LicenseRule(
        "0BSD", "permissive", f"{_COPYRIGHT_NOTICES} isc_grant isc_unconditional as_is"
    ),
    LicenseRule("ISC", "permissive", f"{_COPYRIGHT_NOTICES} isc_grant as_is"),
    LicenseRule("Zlib", "permissive", f"{_COPYRIGHT_NOTICES} as_is zlib_grant"),
    LicenseRule(
        "BSL-1.0", "permissive", f"{_COPYRIGHT_NOTICES} boost_grant|names_boost"
    ),
    LicenseRule("PSF-2.0", "permissive", f"{_COPYRIGHT_NOTICES} psf_grant"),
    LicenseRule(
        "Apache-2.0", "permissive", f"{_COPYRIGHT_NOTICES} apache_title apache_heading"
    ),
    LicenseRule(
        "Apache-2.0",
        "permissive",
        f"{_COPYRIGHT_NOTICES} apache_compliance names_apache_2 apache_copy",
    ),
    LicenseRule("LGPL-2.0", "weak_copyleft", f"title_library_gpl {_GNU_OPENING}"),
    LicenseRule("LGPL-2.1", "weak_copyleft", f"title_lgpl_2 {_GNU_OPENING}"),
    LicenseRule("LGPL-3.0", "weak_copyleft", f"title_lgpl_3 {_GNU_OPENING}"),
    LicenseRule("AGPL-3.0", "copyleft", f"title_agpl_3 {_GNU_OPENING}"),
    LicenseRule("GPL-2.0", "copyleft", f"title_gpl_2 {_GNU_OPENING}"),
    LicenseRule("GPL-3.0", "copyleft", f"title_gpl_3 {_GNU_OPENING}"),
    LicenseRule("Unlicense", "public_domain", "unlicense_grant"),
    LicenseRule("public-domain", "public_domain", "dedication"),
    LicenseRule("CC0-1.0", "public_domain", "names_cc0"),
    LicenseRule("MIT", "permissive", f"{_COPYRIGHT_NOTICES} names_mit"),
    LicenseRule("ISC", "permissive", f"{_COPYRIGHT_NOTICES} names_isc"),
    LicenseRule("Apache-2.0", "permissive", f"{_COPYRIGHT_NOTICES} names_apache_2"),
    LicenseRule("BSD-2-Clause", "permissive", f"{_COPYRIGHT_NOTICES} names_bsd_2"),
    LicenseRule("BSD-3-Clause", "permissive", f"{_COPYRIGHT_NOTICES} names_bsd_3"),
    LicenseRule("BSD", "permissive", f"{_COPYRIGHT_NOTICES} names_bsd"),
    LicenseRule("MPL-1.1", "weak_copyleft", f"{_COPYRIGHT_NOTICES} names_mpl_1"),
    LicenseRule("MPL-2.0", "weak_copyleft", f"{_COPYRIGHT_NOTICES} names_mpl_2"),
    LicenseRule("EPL-2.0", "weak_copyleft", f"{_COPYRIGHT_NOTICES} names_epl_2"),
    LicenseRule("LGPL-2.0", "weak_copyleft", f"{_COPYRIGHT_NOTICES} names_library_gpl"),
    LicenseRule("LGPL-2.1", "weak_copyleft", f"{_COPYRIGHT_NOTICES} names_lgpl_2"),
    LicenseRule("LGPL-3.0", "weak_copyleft", f"{_COPYRIGHT_NOTICES} names_lgpl_3"),
    LicenseRule("AGPL-3.0", "copyleft", f"{_COPYRIGHT_NOTICES} names_agpl_3"),
    LicenseRule("GPL-2.0", "copyleft", f"{_COPYRIGHT_NOTICES} names_gpl_2"),
    LicenseRule("GPL-3.0", "copyleft", f"{_COPYRIGHT_NOTICES} names_gpl_3"),
    LicenseRule("GPL", "copyleft", f"{_COPYRIGHT_NOTICES} names_gpl"),
    LicenseRule("GFDL", "copyleft", "names_gfdl"),
    *(
        LicenseRule(
            f"CC-{terms}{suffix}",
            category,
            f"names_cc_{terms.lower().replace('-', '_')}{version}",
        )
        for suffix, version in (("-4.0", " cc_version_4"), ("", ""))
        for terms, category in (
            ("BY", "permissive"),
            ("BY-SA", "copyleft"),
            ("BY-ND", "restricted"),
            ("BY-NC", "restricted"),
            ("BY-NC-SA", "restricted"),
            ("BY-NC-ND", "restricted"),
        )
    ),
    LicenseRule("all-rights-reserved", "proprietary", "rights_reserved"),
)
