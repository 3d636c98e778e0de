"""License detection patterns, written for normalised text.

Normalised text is lower-case words separated by single spaces, so ``Apache-2.0`` becomes
``apache 2 0``. Patterns match whole words. ``...`` is a wildcard for up to eight words.
Each pattern has a prefilter keyword that every match contains, and runs only on texts that have it.
"""

from enum import IntEnum
from typing import NamedTuple


class Priority(IntEnum):
    """Confidence of each rule type, in percent. Used to resolve overlapping matches."""

    MENTION = 40
    RESERVATION = 50
    FAMILY = 60
    NAME = 80
    WORDING = 90
    LINK = 95
    IDENTIFIER = 100


class Rule(NamedTuple):
    """A regular expression that detects a license, with its prefilter keyword."""

    label: str
    keyword: str
    pattern: str
    priority: Priority


# Machine-readable tags, as ``label: pattern for its SPDX identifiers``.
SPDX_TAG = "spdx license identifier"
SPDX_IDENTIFIERS = {
    "0bsd": "0bsd",
    "agpl-3": "agpl 3 0(?: only| or later)?",
    "apache-2": "apache 2 0",
    "artistic-2": "artistic 2 0",
    "boost": "bsl 1 0",
    "bsd-2": "bsd 2 clause",
    "bsd-3": "bsd 3 clause",
    "bsd-4": "bsd 4 clause",
    "busl": "busl 1 1",
    "cc0": "cc0 1 0",
    "cddl": "cddl 1 [01]",
    "epl-1": "epl 1 0",
    "epl-2": "epl 2 0",
    "eupl": "eupl 1 [012]",
    "gpl-2": "gpl 2 0(?: only| or later)?",
    "gpl-3": "gpl 3 0(?: only| or later)?",
    "isc": "isc",
    "lgpl-2": "lgpl 2 [01](?: only| or later)?",
    "lgpl-3": "lgpl 3 0(?: only| or later)?",
    "mit": "mit",
    "mit-0": "mit 0",
    "mpl-2": "mpl 2 0",
    "unlicense": "unlicense",
    "zlib": "zlib",
}

# URLs where licenses are published.
LICENSE_URLS = [
    ("agpl-3", "gnu org", "gnu org licenses agpl(?: 3 0)?"),
    ("apache-1", "apache org", "apache org licenses license 1 [01]"),
    ("apache-2", "apache org", "apache org licenses license 2 0"),
    ("apache-2", "opensource org", "opensource org licenses? apache ?2 0"),
    ("boost", "boost org", "boost org license 1 0"),
    ("bsd-2", "opensource org", "opensource org licenses? bsd 2 clause"),
    ("bsd-3", "opensource org", "opensource org licenses? bsd 3 clause"),
    ("cc-by", "creativecommons", r"creativecommons org licenses by \d"),
    ("cc-by-nc", "creativecommons", r"creativecommons org licenses by nc \d"),
    (
        "cc-by-nc-nd",
        "creativecommons",
        "creativecommons org licenses by (?:nc nd|nd nc)",
    ),
    ("cc-by-nc-sa", "creativecommons", "creativecommons org licenses by nc sa"),
    ("cc-by-nd", "creativecommons", r"creativecommons org licenses by nd \d"),
    ("cc-by-sa", "creativecommons", "creativecommons org licenses by sa"),
    ("cc0", "creativecommons", "creativecommons org publicdomain zero"),
    ("epl-1", "eclipse org", "eclipse org legal epl v10"),
    ("epl-2", "eclipse org", "eclipse org legal epl (?:v20|2 0)"),
    ("gfdl", "gnu org", "gnu org (?:licenses|copyleft) fdl"),
    ("gpl-2", "gnu org", "gnu org licenses (?:old licenses )?gpl 2 0"),
    ("gpl-3", "gnu org", "gnu org licenses gpl 3 0"),
    ("isc", "opensource org", "opensource org licenses? isc"),
    ("lgpl-2", "gnu org", "gnu org licenses (?:old licenses )?lgpl 2 [01]"),
    ("lgpl-3", "gnu org", "gnu org licenses lgpl 3 0"),
    ("mit", "opensource org", "opensource org licenses? mit"),
    ("mit", "mit license", "mit license org"),
    ("mpl-1", "mozilla org", "mozilla org (?:en us )?mpl (?:mpl )?1 [01]"),
    ("mpl-2", "mozilla org", "mozilla org (?:en us )?mpl 2 0"),
    ("odbl", "opendatacommons", "opendatacommons org licenses odbl"),
    ("odc-by", "opendatacommons", "opendatacommons org licenses by"),
    ("ofl", "sil org", "scripts sil org ofl"),
    ("pddl", "opendatacommons", "opendatacommons org licenses pddl"),
    ("public-domain", "creativecommons", "creativecommons org publicdomain mark"),
    ("unlicense", "unlicense", "unlicense org"),
    ("wtfpl", "wtfpl", "wtfpl net"),
]

# Excerpts from license texts and their standard headers.
FSF_NOTICE_PATTERN = (
    "licen[cs]e as published by the free software foundation (?:either )?version"
)
LICENSE_TEXTS = [
    (
        "0bsd",
        "without fee",
        "with or without fee is hereby granted the software is provided",
    ),
    ("agpl-3", "affero", f"gnu affero general public {FSF_NOTICE_PATTERN} 3"),
    (
        "agpl-3",
        "network server",
        "cooperation with the community in the case of network server",
    ),
    (
        "apache-1",
        "apache",
        "includes software developed by the apache (?:group|software)",
    ),
    (
        "apache-2",
        "apache",
        "licensed to the apache software foundation (?:asf )?under one or more",
    ),
    (
        "apache-2",
        "reproduction",
        "terms and conditions for use reproduction and distribution",
    ),
    ("artistic-1", "artistic", "maintains some semblance of artistic control"),
    ("beerware", "a beer", "you can buy me a beer in return"),
    (
        "boost",
        "organization",
        "to any person or organization obtaining a copy of the software",
    ),
    ("bsd", "binary forms", "redistribution and use in source and binary forms"),
    (
        "bsd-3",
        "endorse",
        "neither the names? of ... nor the names of ... be used to endorse",
    ),
    (
        "bsd-4",
        "advertising",
        "all advertising materials mentioning features or use of this",
    ),
    ("busl", "change date", "effective on the change date or the fourth anniversary"),
    ("cc0", "waived", "has waived all copyright and related or neighbou?ring rights"),
    (
        "commons-clause",
        "right to sell",
        "does not grant to you the right to sell the software",
    ),
    ("gfdl", "invariant", "with (?:no|the) invariant sections ... front cover texts"),
    ("gpl-1", "general public", f"gnu general public {FSF_NOTICE_PATTERN} 1"),
    ("gpl-2", "general public", f"gnu general public {FSF_NOTICE_PATTERN} 2"),
    ("gpl-3", "general public", f"gnu general public {FSF_NOTICE_PATTERN} 3"),
    (
        "isc",
        "without fee",
        "with or without fee is hereby granted provided that the above",
    ),
    ("json", "not evil", "the software shall be used for good not evil"),
    (
        "lgpl-2",
        "general public",
        f"gnu (?:lesser|library) general public {FSF_NOTICE_PATTERN} 2",
    ),
    ("lgpl-3", "lesser", f"gnu lesser general public {FSF_NOTICE_PATTERN} 3"),
    (
        "mit",
        "granted",
        "hereby granted free of charge to any person obtaining a copy of this",
    ),
    (
        "mit",
        "substantial portions",
        "included in all copies or substantial portions of the",
    ),
    (
        "mpl-2",
        "source code form",
        "this source code form is subject to the terms of the mozilla",
    ),
    (
        "ms-pl",
        "contributor",
        "if you bring a patent claim against any contributor over patents",
    ),
    ("ncsa", "deal with", "to deal with the software without restriction"),
    ("ofl", "font software", "obtaining a copy of the font software to use study copy"),
    ("openssl", "openssl", "includes software developed by the openssl project"),
    ("perl", "perl", "under the same terms as (?:the )?perl(?: 5)?(?: ... itself)?"),
    ("php", "php", "this product includes php(?: software)? freely available from"),
    (
        "postgresql",
        "written agreement",
        "without fee and without a written agreement is hereby",
    ),
    ("sqlite-blessing", "blessing", "in place of a legal notice here is a blessing"),
    (
        "unlicense",
        "unencumbered",
        "free and unencumbered software released into the public domain",
    ),
    (
        "x11",
        "x consortium",
        "the name of the x consortium shall not be used in advertising",
    ),
    (
        "zlib",
        "misrepresented",
        "the origin of this software must not be misrepresented",
    ),
]

# Names that identify a specific license.
VERSION_PATTERN = "(?:version |ver |v ?)?"
CC_ATTRIBUTION_PATTERN = "(?:creative commons|cc) attribution"
CC_ATTRIBUTION_DE_PATTERN = "(?:creative commons |cc )?namensnennung"
NO_DERIVATIVES_PATTERN = "no ?deriv(?:s|atives?)(?: works)?"
LICENSE_NAMES = [
    ("0bsd", "bsd", "(?:zero clause bsd|bsd zero clause)(?: licen[cs]e)?"),
    ("afl", "academic free", "academic free licen[cs]e"),
    (
        "agpl-3",
        "affero",
        f"(?:gnu )?affero (?:general public licen[cs]e|gpl) {VERSION_PATTERN}3",
    ),
    ("agpl-3", "agpl", f"(?:gnu )?agpl {VERSION_PATTERN}3"),
    ("agpl-3", "agplv3", "(?:gnu )?agplv3"),
    ("apache-1", "apache", f"apache (?:software )?licen[cs]e {VERSION_PATTERN}1 [01]"),
    (
        "apache-2",
        "apache",
        f"apache (?:software |public )?licen[cs]e {VERSION_PATTERN}2",
    ),
    ("apache-2", "apache", f"apache {VERSION_PATTERN}2(?: 0)? licen[cs]ed?"),
    (
        "apache-2",
        "apache",
        f"(?:licence|licencia|lizenz|under(?: the)?) apache {VERSION_PATTERN}2",
    ),
    ("apsl", "apple public", "apple public source licen[cs]e"),
    ("artistic-1", "artistic", f"artistic licen[cs]e {VERSION_PATTERN}1"),
    ("artistic-2", "artistic", f"artistic licen[cs]e {VERSION_PATTERN}2"),
    ("beerware", "beer ware", "beer ware licen[cs]e"),
    ("blue-oak", "blue oak", "blue oak model licen[cs]e"),
    ("boost", "boost", "boost software licen[cs]e"),
    ("bsd-2", "bsd", "(?:bsd (?:2|two) clause|(?:2|two) clause bsd)(?: licen[cs]e)?"),
    ("bsd-2", "simplified bsd", "simplified bsd licen[cs]e"),
    ("bsd-2", "freebsd", "freebsd licen[cs]e"),
    (
        "bsd-3",
        "bsd",
        "(?:bsd (?:3|three) clause|(?:3|three) clause bsd)(?: licen[cs]e)?",
    ),
    ("bsd-3", "bsd", "(?:new|modified|revised) bsd licen[cs]e"),
    ("bsd-4", "bsd", "(?:bsd (?:4|four) clause|(?:4|four) clause bsd)(?: licen[cs]e)?"),
    ("bsd-4", "bsd", "(?:original|old) bsd licen[cs]e"),
    ("busl", "business source", "business source licen[cs]e"),
    ("cc-by", "cc by", r"cc by (?:[1-4] \d|licen[cs]ed?)"),
    ("cc-by", "attribution", CC_ATTRIBUTION_PATTERN),
    ("cc-by", "namensnennung", "(?:creative commons|cc) namensnennung"),
    (
        "cc-by",
        "creative commons",
        "creative commons (?:atribución|reconocimiento|paternité)",
    ),
    ("cc-by-nc", "cc by nc", "cc by nc"),
    ("cc-by-nc", "attribution", f"{CC_ATTRIBUTION_PATTERN} non ?commercial"),
    (
        "cc-by-nc",
        "attribution",
        f"{CC_ATTRIBUTION_PATTERN} pas d(?: |’)utilisation commerciale",
    ),
    ("cc-by-nc", "namensnennung", f"{CC_ATTRIBUTION_DE_PATTERN} nicht ?kommerziell"),
    (
        "cc-by-nc",
        "commons",
        "creative commons (?:atribución|reconocimiento) no ?comercial",
    ),
    ("cc-by-nc-nd", "cc by", "cc by (?:nc nd|nd nc)"),
    (
        "cc-by-nc-nd",
        "attribution",
        f"{CC_ATTRIBUTION_PATTERN} non ?commercial {NO_DERIVATIVES_PATTERN}",
    ),
    ("cc-by-nc-sa", "cc by nc", "cc by nc sa"),
    (
        "cc-by-nc-sa",
        "attribution",
        f"{CC_ATTRIBUTION_PATTERN} non ?commercial share ?alike",
    ),
    ("cc-by-nd", "cc by nd", "cc by nd"),
    ("cc-by-nd", "attribution", f"{CC_ATTRIBUTION_PATTERN} {NO_DERIVATIVES_PATTERN}"),
    (
        "cc-by-nd",
        "namensnennung",
        f"{CC_ATTRIBUTION_DE_PATTERN} keine bearbeitung(?:en)?",
    ),
    ("cc-by-sa", "cc by sa", "cc by sa"),
    ("cc-by-sa", "attribution", f"{CC_ATTRIBUTION_PATTERN} share ?alike"),
    (
        "cc-by-sa",
        "attribution",
        f"{CC_ATTRIBUTION_PATTERN} partage dans les mêmes conditions",
    ),
    ("cc-by-sa", "namensnennung", f"{CC_ATTRIBUTION_DE_PATTERN} weitergabe unter"),
    ("cc0", "cc0", "cc0(?: 1 0)?(?: universal)?(?: public domain dedication)?"),
    ("cc0", "zero", "(?:creative commons|cc) zero"),
    ("cddl", "common development", "common development and distribution licen[cs]e"),
    ("cdla", "community data", "community data licen[cs]e agreement"),
    ("cecill", "cecill", "licen[cs]e cecill|cecill (?:[bc] )?licen[cs]e"),
    ("commons-clause", "commons clause", "commons clause (?:licen[cs]e|restriction)"),
    ("cpal", "common public", "common public attribution licen[cs]e"),
    ("cpl", "common public", "common public licen[cs]e"),
    ("dl-de", "datenlizenz", "datenlizenz deutschland"),
    ("ecl", "educational community", "educational community licen[cs]e"),
    (
        "elastic",
        "elastic",
        f"elastic licen[cs]e {VERSION_PATTERN}2|under the elastic licen[cs]e",
    ),
    ("epl-1", "eclipse public", f"eclipse public licen[cs]e {VERSION_PATTERN}1"),
    ("epl-2", "eclipse public", f"eclipse public licen[cs]e {VERSION_PATTERN}2"),
    (
        "etalab",
        "licence ouverte",
        "licence ouverte (?:open licence|etalab|version|v?2 0)",
    ),
    ("eupl", "european union", "european union public licen[cs]e"),
    ("eupl", "eupl", f"eupl {VERSION_PATTERN}1 [012]"),
    ("free-art", "art", "free art licen[cs]e|licence art libre"),
    ("gfdl", "free documentation", "gnu free documentation licen[cs]e"),
    ("gfdl", "gfdl", f"gfdl {VERSION_PATTERN}1 [123]|under (?:the )?gfdl"),
    (
        "gpl-1",
        "general public",
        f"(?:gnu )?general public licen[cs]e (?:gpl )?{VERSION_PATTERN}1",
    ),
    (
        "gpl-2",
        "general public",
        f"(?:gnu )?general public licen[cs]e (?:gpl )?{VERSION_PATTERN}2",
    ),
    ("gpl-2", "gpl", f"(?:gnu )?gpl {VERSION_PATTERN}2"),
    ("gpl-2", "gplv2", "(?:gnu )?gplv2"),
    (
        "gpl-3",
        "general public",
        f"(?:gnu )?general public licen[cs]e (?:gpl )?{VERSION_PATTERN}3",
    ),
    ("gpl-3", "gpl", f"(?:gnu )?gpl {VERSION_PATTERN}3"),
    ("gpl-3", "gplv3", "(?:gnu )?gplv3"),
    ("hippocratic", "hippocratic", "hippocratic licen[cs]e"),
    ("ipl", "ibm public", "ibm public licen[cs]e"),
    ("isc", "isc", "isc licen[cs]ed?"),
    (
        "lgpl-2",
        "general",
        f"(?:gnu )?(?:lesser|library) general public licen[cs]e {VERSION_PATTERN}2",
    ),
    ("lgpl-2", "lgpl", f"(?:gnu )?lgpl {VERSION_PATTERN}2"),
    ("lgpl-2", "lgplv2", "(?:gnu )?lgplv2"),
    (
        "lgpl-3",
        "lesser",
        f"(?:gnu )?lesser (?:general public licen[cs]e|gpl) {VERSION_PATTERN}3",
    ),
    ("lgpl-3", "lgpl", f"(?:gnu )?lgpl {VERSION_PATTERN}3"),
    ("lgpl-3", "lgplv3", "(?:gnu )?lgplv3"),
    ("lppl", "latex project", "latex project public licen[cs]e"),
    ("mit", "mit", "mit (?:x11 |style |open source )?licen[cs]ed?"),
    ("mit", "mit", "(?:licen[cs]ed|released|distributed) under (?:the )?mit"),
    ("mit", "mit", "(?:licen[cs]e|licencia) mit|unter der mit lizenz"),
    ("mit", "expat", "expat licen[cs]e"),
    ("mit-0", "mit no attribution", "mit no attribution(?: licen[cs]e)?"),
    ("mpl-1", "mozilla public", f"mozilla public licen[cs]e {VERSION_PATTERN}1"),
    ("mpl-2", "mozilla public", f"mozilla public licen[cs]e {VERSION_PATTERN}2"),
    ("mpl-2", "mpl", f"mpl {VERSION_PATTERN}2 0"),
    ("ms-pl", "microsoft public", "microsoft public licen[cs]e"),
    ("ms-rl", "microsoft reciprocal", "microsoft reciprocal licen[cs]e"),
    ("mulan", "mulan", "mulan (?:psl|permissive software licen[cs]e)"),
    ("ncsa", "ncsa", "ncsa open source licen[cs]e"),
    ("odbl", "open database", "open database licen[cs]e"),
    ("odbl", "odbl", f"odbl {VERSION_PATTERN}1 0|under (?:the )?odbl"),
    ("odc-by", "open data commons", "open data commons attribution licen[cs]e"),
    ("ofl", "open font", "(?:sil )?open font licen[cs]e"),
    ("ogl", "open government", "open government licen[cs]e"),
    ("openrail", "openrail", "openrail (?:m|licen[cs]e)"),
    ("openssl", "openssl", "openssl licen[cs]e"),
    ("opl", "open publication", "open publication licen[cs]e"),
    ("osl", "open software", "open software licen[cs]e"),
    ("pddl", "public domain", "public domain dedication and licen[cs]e"),
    ("php", "php", f"php licen[cs]e {VERSION_PATTERN}3|of the php licen[cs]e"),
    (
        "polyform",
        "polyform",
        "polyform (?:noncommercial|shield|strict|small business|perimeter)",
    ),
    ("postgresql", "postgresql", "postgresql licen[cs]e"),
    ("psf", "python software", "python software foundation licen[cs]e"),
    ("qpl", "q public", "q public licen[cs]e"),
    ("ruby", "ruby", "under (?:the )?ruby (?:s )?licen[cs]e"),
    ("sleepycat", "sleepycat", "sleepycat (?:public )?licen[cs]e"),
    ("sspl", "server side", "server side public licen[cs]e"),
    ("unicode", "unicode", "unicode (?:inc )?licen[cs]e (?:agreement|v3)"),
    ("unlicense", "unlicense", "(?:the|under) unlicense"),
    ("upl", "universal permissive", "universal permissive licen[cs]e"),
    ("vim", "vim", "vim licen[cs]e"),
    (
        "w3c",
        "w3c",
        "w3c (?:software|document) (?:and document )?(?:notice and )?licen[cs]e",
    ),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("zlib", "zlib", "zlib (?:libpng )?licen[cs]e"),
    ("zpl", "zope", "zope public licen[cs]e"),
]

# License family names with no specific version or variant.
LICENSE_FAMILIES = [
    ("agpl", "affero", "(?:gnu )?affero (?:general public licen[cs]e|gpl)"),
    ("agpl", "agpl", "gnu agpl|agpl licen[cs]ed?"),
    ("apache", "apache", "apache (?:software )?licen[cs]ed?"),
    ("artistic", "artistic", "(?:perl|clarified) artistic licen[cs]e"),
    ("bsd", "bsd", "bsd (?:style |like )?licen[cs]ed?"),
    ("cc", "creative commons", "creative commons"),
    ("epl", "eclipse public", "eclipse public licen[cs]e"),
    ("gpl", "general public", "(?:gnu )?general public licen[cs]e"),
    ("gpl", "gpl", "gnu gpl|gpl licen[cs]ed?"),
    (
        "gpl",
        "gnu",
        "(?:licence publique générale|licencia pública general(?: de)?) gnu",
    ),
    ("lgpl", "general public", "(?:gnu )?(?:lesser|library) general public licen[cs]e"),
    ("lgpl", "lgpl", "gnu lgpl|lgpl licen[cs]ed?"),
    ("mpl", "mozilla public", "mozilla public licen[cs]e"),
]

# Notices that reserve rights or restrict use.
RIGHTS_RESERVED_NOTICES = [
    ("all-rights-reserved", "rights", "all rights (?:are )?reserved"),
    (
        "all-rights-reserved",
        "vorbehalten",
        "alle rechte (?:sind |bleiben )?vorbehalten",
    ),
    ("all-rights-reserved", "tous droits", "tous droits (?:réservés|reserves)"),
    ("all-rights-reserved", "derechos", "todos los derechos (?:están )?reservados"),
    ("all-rights-reserved", "diritti", "tutti i diritti (?:sono )?riservati"),
    ("all-rights-reserved", "direitos", "todos os direitos reservados"),
    ("all-rights-reserved", "voorbehouden", "alle rechten voorbehouden"),
    (
        "no-ai-training",
        "data mining",
        "including (?:those |rights )?for text and data mining",
    ),
    (
        "no-ai-training",
        "not be used",
        "not be used (?:to train|for training) ... (?:ai|models?)",
    ),
    (
        "no-redistribution",
        "not be",
        "(?:may|must) not be (?:published|reproduced|redistributed)",
    ),
    ("no-redistribution", "no part", "no part of this ... may be reproduced"),
    (
        "non-commercial",
        "commercial",
        "for (?:personal (?:and )?)?non commercial (?:use|purposes)",
    ),
    (
        "non-commercial",
        "commercial",
        "commercial use is (?:strictly )?(?:prohibited|forbidden)",
    ),
    (
        "proprietary",
        "proprietary",
        "proprietary and confidential|confidential and proprietary",
    ),
    ("proprietary", "copying", "unauthori[sz]ed copying ... (?:prohibited|forbidden)"),
    ("proprietary", "end user", "end user licen[cs]e agreement"),
]

# Low-confidence signals.
MENTIONS = [
    ("copyright", "copyright", r"copyright (?:c |© ?)?(?:19|20)\d\d"),
    ("copyright", "©", r"© (?:19|20)\d\d"),
    (
        "public-domain",
        "public domain",
        "(?:released|placed|is) in(?:to)? the public domain",
    ),
    ("public-domain", "public domain", "dedicated to the public domain"),
    ("public-domain", "gemeinfrei", "(?:ist|sind) gemeinfrei"),
    ("public-domain", "domaine public", "dans le domaine public"),
    ("some-rights-reserved", "rights", "some rights reserved"),
]

RULES = (
    *(
        Rule(label, SPDX_TAG, f"{SPDX_TAG} {identifier}", Priority.IDENTIFIER)
        for label, identifier in SPDX_IDENTIFIERS.items()
    ),
    *(Rule(*signature, Priority.LINK) for signature in LICENSE_URLS),
    *(Rule(*signature, Priority.WORDING) for signature in LICENSE_TEXTS),
    *(Rule(*signature, Priority.NAME) for signature in LICENSE_NAMES),
    *(Rule(*signature, Priority.FAMILY) for signature in LICENSE_FAMILIES),
    *(Rule(*signature, Priority.RESERVATION) for signature in RIGHTS_RESERVED_NOTICES),
    *(Rule(*signature, Priority.MENTION) for signature in MENTIONS),
)
