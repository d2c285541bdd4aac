"""Signature rules for license detection.

Patterns match whole words in normalised text (lowercased, punctuation collapsed to one space), so
"CC BY-NC 4.0" becomes ``cc by nc 4 0``. A rule's keyword must occur in every text its pattern matches.
"""

from __future__ import annotations

from typing import NamedTuple


class Rule(NamedTuple):
    """A license detection rule. ``priority`` is the confidence in a match, from 0 to 100."""

    label: str
    priority: int
    keyword: str
    pattern: str


# Priorities by match type: license text, URL, versioned name, unversioned name, weak hint.
WORDING = 100
ADDRESS = 90
VERSION = 80
NAME = 60
HINT = 40

# Unversioned names of the four most common license families.
FAMILY_RULES = (
    Rule("gpl", NAME, "general public", "gnu general public license"),
    Rule("apache", NAME, "apache", "apache license"),
    Rule("cc-by", NAME, " cc by", "cc by"),
    Rule("mit", NAME, "mit licen", "mit license"),
)

_LICENSE = "licen[cs]e"
_GPL = f"general public {_LICENSE}"
_VERSION_PREFIX = "(?:version |ver |v ?)?"
_FSF = "(?:as published by the free software foundation (?:either )?)?"
_LICENSED_UNDER = "(?:licen[cs]ed|released|distributed|published|available|provided) under (?:the terms of )?(?:the |an? )?"
_CC = "creative commons attribution"
_CC_URL = "creativecommons org licenses by"
_CC_VERSION = "(?: [1-4] [05])?"
_NC = "non ?commercial"
_ND = "no ?deriv(?:s|atives|ative works)"
_SA = "share ?alike"

# Names, URLs and distinctive phrases of public licenses, keyed by label.
_SIGNATURES = {
    "agpl": [
        (NAME, "affero", f"(?:gnu )?affero (?:{_GPL}|gpl)"),
        (HINT, " agpl", "(?:gnu )?agpl"),
        (
            WORDING,
            "network server",
            "cooperation with the community in the case of network server software",
        ),
    ],
    "agpl-3.0": [
        (VERSION, "affero", f"(?:gnu )?affero {_GPL} {_FSF}{_VERSION_PREFIX}3(?: 0)?"),
        (VERSION, " agpl", f"(?:gnu )?agpl ?{_VERSION_PREFIX}3(?: 0)?"),
        (ADDRESS, "gnu org", "gnu org licenses agpl(?: 3 0)?"),
    ],
    "lgpl": [
        (NAME, "general public", f"(?:gnu )?(?:lesser|library) {_GPL}"),
        (NAME, "lesser gpl", "(?:gnu )?lesser gpl"),
        (HINT, " lgpl", "(?:gnu )?lgpl"),
    ],
    "lgpl-2.0": [
        (
            VERSION,
            "general public",
            f"(?:gnu )?library {_GPL} {_FSF}{_VERSION_PREFIX}2(?: 0)?",
        ),
        (VERSION, " lgpl", f"(?:gnu )?lgpl ?{_VERSION_PREFIX}2(?: 0)?"),
    ],
    "lgpl-2.1": [
        (
            VERSION,
            "general public",
            f"(?:gnu )?lesser {_GPL} {_FSF}{_VERSION_PREFIX}2 1",
        ),
        (VERSION, " lgpl", f"(?:gnu )?lgpl ?{_VERSION_PREFIX}2 1"),
        (ADDRESS, "gnu org", "gnu org licenses (?:old licenses )?lgpl 2 1"),
    ],
    "lgpl-3.0": [
        (
            VERSION,
            "general public",
            f"(?:gnu )?lesser {_GPL} {_FSF}{_VERSION_PREFIX}3(?: 0)?",
        ),
        (VERSION, " lgpl", f"(?:gnu )?lgpl ?{_VERSION_PREFIX}3(?: 0)?"),
        (ADDRESS, "gnu org", "gnu org licenses lgpl 3 0"),
    ],
    "gpl": [
        (NAME, "general public", "gnu general public licence"),
        (NAME, "gnu gpl", "gnu gpl"),
        (NAME, " gpl", f"gpl {_LICENSE}d?"),
        (HINT, " gpl", f"{_LICENSED_UNDER}gpl"),
        (ADDRESS, "gnu org", "gnu org (?:licenses|copyleft) gpl"),
        (NAME, "publique", "licence publique générale gnu"),
        (NAME, "pública general", "licencia pública general (?:de )?gnu"),
    ],
    "gpl-1.0": [
        (VERSION, "general public", f"gnu {_GPL} {_FSF}(?:version |v ?)1(?: 0)?")
    ],
    "gpl-2.0": [
        (VERSION, "general public", f"gnu {_GPL} {_FSF}{_VERSION_PREFIX}2(?: 0)?"),
        (VERSION, " gpl", f"(?:gnu )?gpl ?{_VERSION_PREFIX}2(?: 0)?"),
        (ADDRESS, "gnu org", "gnu org licenses (?:old licenses )?gpl 2 0"),
    ],
    "gpl-3.0": [
        (VERSION, "general public", f"gnu {_GPL} {_FSF}{_VERSION_PREFIX}3(?: 0)?"),
        (VERSION, " gpl", f"(?:gnu )?gpl ?{_VERSION_PREFIX}3(?: 0)?"),
        (ADDRESS, "gnu org", "gnu org licenses gpl 3 0"),
        (
            WORDING,
            "copyleft",
            f"gnu {_GPL} is a free copyleft license for software and other kinds of works",
        ),
    ],
    "gfdl": [
        (
            NAME,
            "free documentation",
            f"(?:gnu )?free documentation {_LICENSE}(?: {_VERSION_PREFIX}1 [1-3])?",
        ),
        (HINT, "fdl", "gfdl|gnu fdl"),
        (ADDRESS, "gnu org", "gnu org (?:licenses|copyleft) fdl"),
        (
            WORDING,
            "invariant sections",
            "with no invariant sections (?:with )?no front cover texts",
        ),
    ],
    "classpath-exception": [
        (NAME, "classpath", "classpath exception"),
        (
            WORDING,
            "independent modules",
            "permission to link this library with independent modules",
        ),
    ],
    "gcc-exception": [(NAME, "gcc runtime", "gcc runtime library exception")],
    "llvm-exception": [(NAME, "llvm", "llvm exceptions?")],
    "apache": [
        (NAME, "apache", f"apache (?:licence|software {_LICENSE})"),
        (
            WORDING,
            "apache",
            "licensed to the apache software foundation (?:asf )?under one or more contributor",
        ),
    ],
    "apache-1.1": [
        (VERSION, "apache", f"apache (?:software )?{_LICENSE} {_VERSION_PREFIX}1 1"),
        (ADDRESS, "apache", "apache org licenses license 1 1"),
    ],
    "apache-2.0": [
        (
            VERSION,
            "apache",
            f"apache (?:software )?{_LICENSE} {_VERSION_PREFIX}2(?: 0)?",
        ),
        (VERSION, "apache", f"apache {_VERSION_PREFIX}2(?: 0)? {_LICENSE}"),
        (
            VERSION,
            "apache",
            f"(?:{_LICENSED_UNDER}|license (?:identifier )?)apache {_VERSION_PREFIX}2(?: 0)?",
        ),
        (ADDRESS, "apache", "apache org licenses license 2 0"),
        (
            WORDING,
            "reproduction and",
            "terms and conditions for use reproduction and distribution",
        ),
    ],
    "mit": [
        (NAME, "mit licen", "mit licen(?:ced?|sed)"),
        (NAME, "mit style", f"mit style {_LICENSE}"),
        (NAME, "expat", f"(?:mit )?expat {_LICENSE}"),
        (VERSION, "spdx", "spdx license identifier mit"),
        (HINT, "under mit", "(?:licen[cs]ed|released|distributed) under mit"),
        (ADDRESS, "opensource org", "opensource org licenses? mit"),
        (
            WORDING,
            "hereby granted",
            "permission is hereby granted free of charge to any person obtaining a copy",
        ),
        (
            WORDING,
            "substantial portions",
            "shall be included in all copies or substantial portions of the software",
        ),
    ],
    "mit-0": [
        (NAME, "mit no attribution", "mit no attribution"),
        (VERSION, "spdx", "spdx license identifier mit 0"),
    ],
    "x11": [
        (NAME, "x11", f"(?:mit )?x11 {_LICENSE}"),
        (
            WORDING,
            "x consortium",
            "the name of the x consortium shall not be used in advertising",
        ),
    ],
    "bsd": [
        (NAME, " bsd", f"bsd (?:style |like )?{_LICENSE}d?"),
        (
            WORDING,
            "redistribution",
            "redistribution and use in source and binary forms with or without modification",
        ),
        (
            WORDING,
            "redistributions",
            "redistributions of source code must retain the above copyright notice",
        ),
    ],
    "0bsd": [
        (VERSION, "bsd", f"(?:0bsd|zero clause bsd|bsd zero clause)(?: {_LICENSE})?")
    ],
    "bsd-2-clause": [
        (
            VERSION,
            " bsd",
            f"(?:bsd (?:2|two) clause|(?:2|two) clause bsd)(?: {_LICENSE})?",
        ),
        (VERSION, "bsd", f"(?:simplified bsd|freebsd) {_LICENSE}"),
        (ADDRESS, "opensource org", "opensource org licenses? bsd 2 clause"),
    ],
    "bsd-3-clause": [
        (
            VERSION,
            " bsd",
            f"(?:bsd (?:3|three) clause|(?:3|three) clause bsd)(?: {_LICENSE})?",
        ),
        (VERSION, " bsd", f"(?:new|modified|revised) bsd {_LICENSE}"),
        (ADDRESS, "opensource org", "opensource org licenses? bsd 3 clause"),
        (
            WORDING,
            "endorse or promote",
            r"neither the name of (?:\S+ ){1,16}may be used to endorse or promote",
        ),
    ],
    "bsd-4-clause": [
        (
            VERSION,
            " bsd",
            f"(?:bsd (?:4|four) clause|(?:4|four) clause bsd|original bsd)(?: {_LICENSE})?",
        ),
        (
            WORDING,
            "advertising materials",
            "all advertising materials mentioning features or use of this software",
        ),
    ],
    "isc": [
        (NAME, " isc ", f"isc {_LICENSE}|license identifier isc"),
        (
            WORDING,
            "without fee",
            "distribute this software for any purpose with or without fee is hereby granted",
        ),
    ],
    "zlib": [
        (NAME, "zlib", f"zlib (?:libpng )?{_LICENSE}"),
        (
            WORDING,
            "misrepresented",
            "the origin of this software must not be misrepresented",
        ),
    ],
    "bsl-1.0": [
        (
            NAME,
            "boost software",
            f"boost software {_LICENSE}(?: {_VERSION_PREFIX}1 0)?",
        ),
        (ADDRESS, "boost org", "boost org license 1 0"),
        (
            WORDING,
            "or organization",
            "to any person or organization obtaining a copy of the software",
        ),
    ],
    "mpl": [
        (NAME, "mozilla", f"mozilla public {_LICENSE}"),
        (HINT, " mpl", f"{_LICENSED_UNDER}mpl"),
    ],
    "mpl-1.1": [
        (VERSION, "mozilla", f"mozilla public {_LICENSE} {_VERSION_PREFIX}1 1"),
        (VERSION, " mpl", f"mpl ?{_VERSION_PREFIX}1 1"),
    ],
    "mpl-2.0": [
        (VERSION, "mozilla", f"mozilla public {_LICENSE} {_VERSION_PREFIX}2(?: 0)?"),
        (VERSION, " mpl", f"mpl ?{_VERSION_PREFIX}2(?: 0)?"),
        (ADDRESS, "mozilla", "mozilla org mpl 2 0"),
        (WORDING, " mpl", "if a copy of the mpl was not distributed with this file"),
    ],
    "epl": [(NAME, "eclipse", f"eclipse public {_LICENSE}")],
    "epl-1.0": [
        (VERSION, "eclipse", f"eclipse public {_LICENSE} {_VERSION_PREFIX}1 0"),
        (VERSION, " epl", f"epl ?{_VERSION_PREFIX}1 0"),
        (ADDRESS, "eclipse", "eclipse org legal epl v10"),
    ],
    "epl-2.0": [
        (VERSION, "eclipse", f"eclipse public {_LICENSE} {_VERSION_PREFIX}2 0"),
        (VERSION, " epl", f"epl ?{_VERSION_PREFIX}2 0"),
        (ADDRESS, "eclipse", "eclipse org legal epl (?:2 0|v20)"),
    ],
    "edl-1.0": [(NAME, "eclipse", f"eclipse distribution {_LICENSE}")],
    "cddl": [
        (NAME, "common development", f"common development and distribution {_LICENSE}"),
        (VERSION, "cddl", f"cddl ?{_VERSION_PREFIX}1 [01]"),
    ],
    "cpl-1.0": [(NAME, "common public", f"common public {_LICENSE}")],
    "cpal-1.0": [(NAME, "common public", f"common public attribution {_LICENSE}")],
    "eupl": [
        (NAME, "european union", f"european union public {_LICENSE}"),
        (VERSION, " eupl", f"eupl ?{_VERSION_PREFIX}1 [0-2]"),
        (HINT, " eupl", f"{_LICENSED_UNDER}eupl"),
    ],
    "cecill": [
        (NAME, "cecill", f"cecill(?: [bc])? {_LICENSE}|licence cecill(?: [bc])?"),
        (ADDRESS, "cecill", "www cecill info"),
    ],
    "artistic": [
        (
            NAME,
            "artistic",
            f"(?:perl |clarified )artistic {_LICENSE}|{_LICENSED_UNDER}artistic {_LICENSE}",
        ),
        (WORDING, "perl itself", "under the same terms as perl itself"),
    ],
    "artistic-2.0": [
        (VERSION, "artistic", f"artistic (?:{_LICENSE} )?{_VERSION_PREFIX}2 0")
    ],
    "afl": [(NAME, "academic free", f"academic free {_LICENSE}")],
    "osl": [(NAME, "open software", f"open software {_LICENSE}")],
    "ecl": [(NAME, "educational community", f"educational community {_LICENSE}")],
    "ms-pl": [
        (NAME, "microsoft", f"microsoft public {_LICENSE}"),
        (HINT, " ms pl", f"{_LICENSED_UNDER}ms pl"),
    ],
    "ms-rl": [(NAME, "microsoft", f"microsoft reciprocal {_LICENSE}")],
    "apsl": [(NAME, "apple public", f"apple public source {_LICENSE}")],
    "ipl-1.0": [(NAME, "ibm public", f"ibm public {_LICENSE}")],
    "npl": [(NAME, "netscape", f"netscape public {_LICENSE}")],
    "qpl-1.0": [(NAME, "q public", f"q public {_LICENSE}")],
    "upl-1.0": [(NAME, "universal permissive", f"universal permissive {_LICENSE}")],
    "ncsa": [
        (NAME, "ncsa", f"(?:university of illinois )?ncsa open source {_LICENSE}")
    ],
    "psf": [
        (NAME, "python software", f"python software foundation {_LICENSE}"),
        (NAME, "psf licen", f"psf {_LICENSE}(?: agreement)?"),
    ],
    "php": [
        (NAME, "php licen", f"php {_LICENSE}"),
        (ADDRESS, "php net", "php net license"),
    ],
    "ruby": [(NAME, "ruby", f"ruby (?:s )?{_LICENSE}|under the same terms as ruby")],
    "postgresql": [
        (NAME, "postgresql", f"postgresql {_LICENSE}"),
        (
            WORDING,
            "written agreement",
            "for any purpose without fee and without a written agreement is hereby granted",
        ),
    ],
    "openssl": [
        (NAME, "openssl", f"openssl {_LICENSE}"),
        (
            WORDING,
            "openssl",
            "this product includes software developed by the openssl project",
        ),
    ],
    "openldap": [(NAME, "openldap", f"openldap public {_LICENSE}")],
    "zpl": [(NAME, "zope", f"zope public {_LICENSE}")],
    "lppl": [
        (NAME, "latex project", f"latex project public {_LICENSE}"),
        (ADDRESS, "latex project", "latex project org lppl"),
    ],
    "ofl": [
        (NAME, "open font", f"(?:sil )?open font {_LICENSE}"),
        (ADDRESS, "sil org", "scripts sil org ofl"),
        (WORDING, "reserved font", "with reserved font names?"),
    ],
    "w3c": [
        (
            NAME,
            "w3c",
            f"w3c (?:software|document) (?:and document )?(?:notice and )?{_LICENSE}",
        )
    ],
    "unicode": [(NAME, "unicode", f"unicode (?:inc )?{_LICENSE}(?: agreement)?")],
    "mulanpsl": [(NAME, "mulan", f"mulan (?:psl|permissive software {_LICENSE})")],
    "blueoak-1.0.0": [(NAME, "blue oak", f"blue oak model {_LICENSE}")],
    "sleepycat": [(NAME, "sleepycat", f"sleepycat (?:public )?{_LICENSE}")],
    "json": [(WORDING, "not evil", "the software shall be used for good not evil")],
    "beerware": [
        (NAME, "ware licen", f"beer ?ware {_LICENSE}"),
        (WORDING, "a beer", "you can buy me a beer in return"),
    ],
    "wtfpl": [
        (NAME, "wtfpl", "wtfpl"),
        (NAME, "want to public", rf"do what the \S+ you want to public {_LICENSE}"),
    ],
    "unlicense": [
        (NAME, "unlicense", "(?:the|identifier) unlicense"),
        (ADDRESS, "unlicense", "unlicense org"),
        (
            WORDING,
            "unencumbered",
            "this is free and unencumbered software released into the public domain",
        ),
    ],
    "sspl-1.0": [(NAME, "server side", f"server side public {_LICENSE}")],
    "busl-1.1": [(NAME, "business source", f"business source {_LICENSE}")],
    "elastic": [
        (NAME, "elastic licen", f"elastic {_LICENSE}(?: {_VERSION_PREFIX}2(?: 0)?)?")
    ],
    "polyform": [
        (
            NAME,
            "polyform",
            "polyform (?:noncommercial|small business|shield|strict|perimeter|free trial)",
        )
    ],
    "commons-clause": [(NAME, "commons clause", "commons clause")],
    "openrail": [
        (NAME, "openrail", "openrail(?: m)?"),
        (NAME, "responsible ai", f"responsible ai {_LICENSE}"),
    ],
    "creative-commons": [
        (HINT, "creative commons", "creative commons"),
        (HINT, "some rights", "some rights reserved"),
    ],
    "cc0-1.0": [
        (NAME, " cc0", "(?:creative commons )?cc0(?: 1 0)?(?: universal)?"),
        (NAME, " zero", "(?:creative commons|cc) zero"),
        (ADDRESS, "creativecommons", "creativecommons org publicdomain zero"),
        (
            WORDING,
            "waived all",
            "waived all copyright and related (?:or|and) neighbou?ring rights",
        ),
    ],
    "cc-by": [
        (VERSION, " cc by", "cc by [1-4] [05]"),
        (NAME, "creative commons", f"{_CC}{_CC_VERSION}"),
        (ADDRESS, "creativecommons", f"{_CC_URL}{_CC_VERSION}"),
        (
            NAME,
            "creative commons",
            "creative commons (?:namensnennung|paternité|reconocimiento|atribución)",
        ),
    ],
    "cc-by-sa": [
        (VERSION, " cc by", f"cc by sa{_CC_VERSION}"),
        (
            VERSION,
            "attribution",
            f"(?:creative commons )?attribution {_SA}{_CC_VERSION}",
        ),
        (ADDRESS, "creativecommons", f"{_CC_URL} sa{_CC_VERSION}"),
        (
            VERSION,
            "namensnennung",
            "(?:creative commons )?namensnennung weitergabe unter gleichen bedingungen",
        ),
        (
            VERSION,
            "partage dans",
            "(?:creative commons )?attribution partage dans les mêmes conditions",
        ),
        (
            VERSION,
            "compartir",
            "(?:creative commons )?(?:reconocimiento|atribución) compartir ?igual",
        ),
    ],
    "cc-by-nd": [
        (VERSION, " cc by", f"cc by nd{_CC_VERSION}"),
        (
            VERSION,
            "attribution",
            f"(?:creative commons )?attribution {_ND}{_CC_VERSION}",
        ),
        (ADDRESS, "creativecommons", f"{_CC_URL} nd{_CC_VERSION}"),
    ],
    "cc-by-nc": [
        (VERSION, " cc by", f"cc by nc{_CC_VERSION}"),
        (
            VERSION,
            "attribution",
            f"(?:creative commons )?attribution {_NC}{_CC_VERSION}",
        ),
        (ADDRESS, "creativecommons", f"{_CC_URL} nc{_CC_VERSION}"),
        (
            VERSION,
            "namensnennung",
            "(?:creative commons )?namensnennung nicht ?kommerziell",
        ),
        (
            VERSION,
            "commerciale",
            "(?:creative commons )?attribution pas d utilisation commerciale",
        ),
        (
            VERSION,
            "comercial",
            "(?:creative commons )?(?:reconocimiento|atribución) no ?comercial",
        ),
    ],
    "cc-by-nc-sa": [
        (VERSION, " cc by", f"cc by nc sa{_CC_VERSION}"),
        (
            VERSION,
            "attribution",
            f"(?:creative commons )?attribution {_NC} {_SA}{_CC_VERSION}",
        ),
        (ADDRESS, "creativecommons", f"{_CC_URL} nc sa{_CC_VERSION}"),
    ],
    "cc-by-nc-nd": [
        (VERSION, " cc by", f"cc by nc nd{_CC_VERSION}"),
        (
            VERSION,
            "attribution",
            f"(?:creative commons )?attribution {_NC} {_ND}{_CC_VERSION}",
        ),
        (ADDRESS, "creativecommons", f"{_CC_URL} nc nd{_CC_VERSION}"),
    ],
    "odbl": [
        (NAME, "open database", f"open database {_LICENSE}"),
        (HINT, " odbl", "odbl"),
        (ADDRESS, "opendatacommons", "opendatacommons org licenses odbl"),
    ],
    "odc-by": [
        (NAME, "open data commons", f"open data commons attribution {_LICENSE}"),
        (HINT, "odc by", "odc by"),
    ],
    "pddl": [
        (NAME, "domain dedication", f"public domain dedication (?:and )?{_LICENSE}")
    ],
    "cdla": [
        (NAME, "community data", f"community data {_LICENSE} agreement"),
        (VERSION, "cdla", "cdla (?:permissive|sharing)"),
    ],
    "ogl": [
        (NAME, "open government", f"open government {_LICENSE}"),
        (WORDING, "public sector", "contains public sector information licensed under"),
    ],
    "etalab": [(NAME, "ouverte", "licence ouverte(?: etalab)?")],
    "dl-de": [(NAME, "datenlizenz", "datenlizenz deutschland")],
    "free-art": [(NAME, " art li", f"free art {_LICENSE}|licence art libre")],
    "open-publication": [(NAME, "open publication", f"open publication {_LICENSE}")],
    "public-domain": [
        (
            NAME,
            "public domain",
            "(?:released|placed|dedicated|put) (?:in|into|to) the public domain",
        ),
        (
            HINT,
            "public domain",
            "(?:work|file|code|text|image|software) is in the public domain",
        ),
        (NAME, "public domain", "public domain mark"),
        (ADDRESS, "creativecommons", "creativecommons org publicdomain mark"),
        (HINT, "known copyright", "no known copyright restrictions"),
        (WORDING, "disclaims", "the author disclaims copyright to this source code"),
        (HINT, "gemeinfrei", "ist gemeinfrei"),
    ],
    "all-rights-reserved": [
        (NAME, "rights reserved", "all rights reserved"),
        (NAME, "vorbehalten", "alle rechte vorbehalten"),
        (NAME, "tous droits", "tous droits r[ée]serv[ée]s"),
        (
            NAME,
            "derechos",
            "todos los derechos reservados|reservados todos los derechos",
        ),
        (NAME, "diritti", "tutti i diritti (?:sono )?riservati"),
        (NAME, "direitos", "todos os direitos reservados"),
        (NAME, "voorbehouden", "alle rechten voorbehouden"),
    ],
    "proprietary": [
        (
            NAME,
            "proprietary",
            "proprietary and confidential|confidential and proprietary",
        ),
        (NAME, "end user", f"end user {_LICENSE} agreement"),
        (
            WORDING,
            "strictly prohibited",
            r"unauthori[sz]ed (?:copying|reproduction) (?:\S+ ){0,10}strictly prohibited",
        ),
        (WORDING, "be reproduced", r"no part of this \S+ may be reproduced"),
        (
            WORDING,
            "rewritten",
            "may not be published broadcast rewritten or redistributed",
        ),
        (
            HINT,
            " written",
            "without (?:the )?(?:prior|express) written (?:permission|consent) (?:of|from)",
        ),
    ],
    "non-commercial": [
        (
            HINT,
            "commercial",
            f"for (?:personal (?:and |or )?)?{_NC} (?:use|purposes) only",
        ),
        (
            HINT,
            "commercial",
            "not for commercial use|commercial use is (?:not permitted|prohibited)",
        ),
    ],
    "no-training": [
        (
            NAME,
            "to train",
            "(?:may|must) not be used to train (?:ai|machine learning|language) (?:models|systems)",
        ),
        (
            NAME,
            "data mining",
            "(?:rights reserved including (?:those|rights) for|reserved for) text and data mining",
        ),
    ],
    "copyright": [
        (HINT, "copyright", r"copyright (?:c |© ?)?(?:19|20)\d\d"),
        (HINT, "©", r"© ?(?:19|20)\d\d"),
    ],
}

RULES = (
    *FAMILY_RULES,
    *(
        Rule(label, *sig)
        for label, signatures in _SIGNATURES.items()
        for sig in signatures
    ),
)
