"""Detection rules for well-known licenses.

Patterns match whole words in normalized text (lowercase words separated by single spaces), so
``GPL-2.0`` becomes ``gpl 2 0``. Every match of a pattern contains the rule's keyword as a whole word.
"""

from enum import IntEnum
from typing import NamedTuple


class Evidence(IntEnum):
    """How strongly a match indicates that the license applies to the text. Used as the rule priority."""

    ABBREVIATION = 1
    NAME = 2
    LINK = 3
    WORDING = 4
    TAG = 5


class LicenseRule(NamedTuple):
    label: str
    keyword: str
    pattern: str
    priority: Evidence


LICENSE = "licen[cs]e"
VERSION_PREFIX = "(?:version |ver |v ?)?"
OR_LATER_SUFFIX = f"(?: of the {LICENSE})? or (?:at your option )?(?:any )?(?:later|newer)(?: version)?"
PUBLISHED_BY_FSF = "(?:as published by the free software foundation )?(?:either )?"
GPL = f"general public {LICENSE}"
CC = "creative commons attribution"
NC = "non ?commercial"
ND = "no ?deriv(?:s|atives|ative works)"
SA = "share ?alike"
LICENSED_UNDER_PREFIX = "(?:licensed|released|distributed|available|published) under (?:the terms of )?(?:the |an? )?"

# Unversioned names of the three most common license families. They come first in RULES.
FAMILY_NAMES = (
    ("mit", "mit", "mit license"),
    ("apache", "apache", "apache license"),
    ("gpl", "general", "general public license"),
)

# Full names as they appear in license notices.
LICENSE_NAMES = (
    ("0bsd", "bsd", f"(?:zero clause bsd|bsd zero clause)(?: {LICENSE})?"),
    ("afl", "academic", f"academic free {LICENSE}"),
    ("afl-3.0", "academic", f"academic free {LICENSE} (?:afl )?{VERSION_PREFIX}3 0"),
    ("agpl", "affero", f"affero (?:gnu )?(?:{GPL}|gpl)"),
    ("agpl-3.0", "affero", f"affero {GPL} {PUBLISHED_BY_FSF}{VERSION_PREFIX}3(?: 0)?"),
    (
        "agpl-3.0-or-later",
        "affero",
        f"affero {GPL} {PUBLISHED_BY_FSF}{VERSION_PREFIX}3(?: 0)?{OR_LATER_SUFFIX}",
    ),
    ("all-rights-reserved", "reserved", "all rights reserved"),
    ("all-rights-reserved", "vorbehalten", "alle rechte vorbehalten"),
    ("all-rights-reserved", "droits", "tous droits r[eéÉ]serv[eéÉ]s"),
    (
        "all-rights-reserved",
        "reservados",
        "todos (?:los derechos|os direitos) reservados",
    ),
    ("all-rights-reserved", "riservati", "tutti i diritti (?:sono )?riservati"),
    ("all-rights-reserved", "voorbehouden", "alle rechten voorbehouden"),
    ("apache", "apache", f"apache (?:licence|software {LICENSE})"),
    ("apache-1.1", "apache", f"apache (?:software )?{LICENSE} {VERSION_PREFIX}1 1"),
    (
        "apache-2.0",
        "apache",
        f"apache (?:software )?{LICENSE} {VERSION_PREFIX}2(?: 0)?",
    ),
    ("apache-2.0", "apache", f"apache {VERSION_PREFIX}2(?: 0)? {LICENSE}d?"),
    ("apsl", "apple", f"apple public source {LICENSE}"),
    ("artistic", "artistic", f"(?:perl|clarified|under the) artistic {LICENSE}"),
    (
        "artistic-2.0",
        "artistic",
        f"(?:perl |under the )?artistic {LICENSE} {VERSION_PREFIX}2(?: 0)?",
    ),
    ("beerware", "beer", f"beer ware {LICENSE}"),
    ("blueoak-1.0.0", "oak", f"blue oak model {LICENSE}"),
    ("bsd", "bsd", f"bsd (?:style |like )?{LICENSE}d?"),
    ("bsd-2-clause", "bsd", f"(?:simplified|(?:2|two) clause) bsd(?: {LICENSE})?"),
    ("bsd-2-clause", "freebsd", f"freebsd {LICENSE}"),
    (
        "bsd-3-clause",
        "bsd",
        f"(?:new|revised|modified|(?:3|three) clause) bsd(?: {LICENSE})?",
    ),
    ("bsd-3-clause-clear", "bsd", f"clear bsd {LICENSE}"),
    ("bsd-4-clause", "bsd", f"(?:original|old|(?:4|four) clause) bsd {LICENSE}"),
    ("bsl-1.0", "boost", f"boost software {LICENSE}(?: {VERSION_PREFIX}1 0)?"),
    ("busl-1.1", "business", f"business source {LICENSE}(?: {VERSION_PREFIX}1 1)?"),
    ("cc", "commons", f"creative commons (?:public )?(?:{LICENSE}|lizenz)"),
    ("cc", "commons", "(?:licence|licencia|licenza) creative commons"),
    ("cc-by", "attribution", CC),
    ("cc-by", "namensnennung", "creative commons namensnennung"),
    ("cc-by", "commons", "creative commons (?:atribución|reconocimiento|paternité)"),
    ("cc-by-nc", "attribution", f"{CC} {NC}"),
    ("cc-by-nc", "namensnennung", "creative commons namensnennung nicht ?kommerziell"),
    ("cc-by-nc", "commerciale", f"{CC} pas d[ ’]utilisation commerciale"),
    (
        "cc-by-nc",
        "commons",
        "creative commons (?:atribución|reconocimiento) no ?comercial",
    ),
    ("cc-by-nc-nd", "attribution", f"{CC} {NC} {ND}"),
    ("cc-by-nc-sa", "attribution", f"{CC} {NC} {SA}"),
    ("cc-by-nd", "attribution", f"{CC} {ND}"),
    (
        "cc-by-nd",
        "namensnennung",
        "creative commons namensnennung keine bearbeitung(?:en)?",
    ),
    ("cc-by-sa", "attribution", f"{CC} {SA}"),
    (
        "cc-by-sa",
        "namensnennung",
        "creative commons namensnennung weitergabe unter gleichen bedingungen",
    ),
    ("cc-by-sa", "partage", f"{CC} partage dans les mêmes conditions"),
    (
        "cc-by-sa",
        "commons",
        "creative commons (?:atribución|reconocimiento) compartir ?igual",
    ),
    ("cc0-1.0", "commons", "creative commons (?:zero|cc0|public domain dedication)"),
    ("cddl", "distribution", f"common development and distribution {LICENSE}"),
    ("cdla-permissive", "permissive", f"community data {LICENSE} agreement permissive"),
    ("cdla-sharing", "sharing", f"community data {LICENSE} agreement sharing"),
    (
        "cecill",
        "cecill",
        f"cecill (?:[bc] )?(?:free software )?{LICENSE}|licence cecill",
    ),
    ("commons-clause", "commons", f"commons clause {LICENSE} condition"),
    ("cpal-1.0", "attribution", f"common public attribution {LICENSE}"),
    ("cpl-1.0", "common", f"common public {LICENSE}"),
    ("cpol", "project", f"code project open {LICENSE}"),
    ("dl-de", "datenlizenz", "datenlizenz deutschland"),
    ("ecl", "educational", f"educational community {LICENSE}"),
    ("efl", "eiffel", f"eiffel forum {LICENSE}"),
    ("elastic-2.0", "elastic", f"elastic {LICENSE} {VERSION_PREFIX}2(?: 0)?"),
    ("epl", "eclipse", f"eclipse public {LICENSE}"),
    ("epl-1.0", "eclipse", f"eclipse public {LICENSE} {VERSION_PREFIX}1(?: 0)?"),
    ("epl-2.0", "eclipse", f"eclipse public {LICENSE} {VERSION_PREFIX}2(?: 0)?"),
    (
        "etalab",
        "ouverte",
        f"licence ouverte (?:etalab|open licence|{VERSION_PREFIX}2 0)",
    ),
    ("eula", "agreement", f"end user {LICENSE} agreement"),
    ("eupl", "european", f"european union public {LICENSE}"),
    (
        "eupl-1.2",
        "european",
        f"european union public {LICENSE} (?:eupl )?{VERSION_PREFIX}1 2",
    ),
    ("fal", "art", f"free art {LICENSE}|licence art libre"),
    ("ftl", "freetype", f"freetype (?:project )?{LICENSE}"),
    ("gfdl", "documentation", f"free documentation {LICENSE}"),
    ("gfdl-1.2", "documentation", f"free documentation {LICENSE} {VERSION_PREFIX}1 2"),
    ("gfdl-1.3", "documentation", f"free documentation {LICENSE} {VERSION_PREFIX}1 3"),
    ("gpl", "general", "general public licence"),
    ("gpl", "gnu", f"gnu (?:public {LICENSE}|gpl)"),
    (
        "gpl",
        "gnu",
        "licence publique générale gnu|licencia pública general (?:de )?gnu",
    ),
    ("gpl-1.0", "general", f"{GPL} {PUBLISHED_BY_FSF}{VERSION_PREFIX}1(?: 0)?"),
    (
        "gpl-2.0",
        "general",
        f"{GPL} (?:gpl )?{PUBLISHED_BY_FSF}{VERSION_PREFIX}2(?: 0)?",
    ),
    ("gpl-2.0", "gnu", f"version 2 of the gnu {GPL}|gnu gpl {VERSION_PREFIX}2(?: 0)?"),
    (
        "gpl-2.0-or-later",
        "general",
        f"{GPL} (?:gpl )?{PUBLISHED_BY_FSF}{VERSION_PREFIX}2(?: 0)?{OR_LATER_SUFFIX}",
    ),
    (
        "gpl-3.0",
        "general",
        f"{GPL} (?:gpl )?{PUBLISHED_BY_FSF}{VERSION_PREFIX}3(?: 0)?",
    ),
    ("gpl-3.0", "gnu", f"version 3 of the gnu {GPL}|gnu gpl {VERSION_PREFIX}3(?: 0)?"),
    (
        "gpl-3.0-or-later",
        "general",
        f"{GPL} (?:gpl )?{PUBLISHED_BY_FSF}{VERSION_PREFIX}3(?: 0)?{OR_LATER_SUFFIX}",
    ),
    ("hippocratic", "hippocratic", f"hippocratic {LICENSE}"),
    ("hpnd", "historical", "historical permission notice and disclaimer"),
    ("ipl-1.0", "ibm", f"ibm public {LICENSE}"),
    ("isc", "isc", f"isc {LICENSE}d?"),
    ("lgpl", "lesser", f"lesser (?:gnu )?(?:{GPL}|gpl)"),
    ("lgpl", "library", f"library {GPL}"),
    (
        "lgpl-2.0",
        "general",
        f"(?:library|lesser) {GPL} {PUBLISHED_BY_FSF}{VERSION_PREFIX}2(?: 0)?",
    ),
    (
        "lgpl-2.0-or-later",
        "general",
        f"(?:library|lesser) {GPL} {PUBLISHED_BY_FSF}{VERSION_PREFIX}2(?: 0)?{OR_LATER_SUFFIX}",
    ),
    (
        "lgpl-2.1",
        "lesser",
        f"lesser {GPL} (?:lgpl )?{PUBLISHED_BY_FSF}{VERSION_PREFIX}2 1",
    ),
    (
        "lgpl-2.1-or-later",
        "lesser",
        f"lesser {GPL} (?:lgpl )?{PUBLISHED_BY_FSF}{VERSION_PREFIX}2 1{OR_LATER_SUFFIX}",
    ),
    (
        "lgpl-3.0",
        "lesser",
        f"lesser {GPL} (?:lgpl )?{PUBLISHED_BY_FSF}{VERSION_PREFIX}3(?: 0)?",
    ),
    (
        "lgpl-3.0-or-later",
        "lesser",
        f"lesser {GPL} (?:lgpl )?{PUBLISHED_BY_FSF}{VERSION_PREFIX}3(?: 0)?{OR_LATER_SUFFIX}",
    ),
    ("lpl", "lucent", f"lucent public {LICENSE}"),
    ("lppl", "latex", f"latex project public {LICENSE}"),
    ("mit", "licence", "mit licence|sous licence mit"),
    ("mit", "licensed", "mit licensed|licensed under (?:the )?mit"),
    ("mit", "lizenz", "unter der mit lizenz"),
    ("mit", "licencia", "licencia mit"),
    ("mit", "expat", f"expat {LICENSE}"),
    ("mit-0", "attribution", "mit no attribution"),
    ("mpl", "mozilla", f"mozilla public {LICENSE}"),
    ("mpl-1.1", "mozilla", f"mozilla public {LICENSE} {VERSION_PREFIX}1 1"),
    ("mpl-2.0", "mozilla", f"mozilla public {LICENSE} {VERSION_PREFIX}2(?: 0)?"),
    ("ms-pl", "microsoft", f"microsoft (?:public|permissive) {LICENSE}"),
    ("ms-rl", "reciprocal", f"microsoft reciprocal {LICENSE}"),
    ("mulanpsl", "mulan", f"mulan (?:psl|permissive software {LICENSE})"),
    ("nasa-1.3", "nasa", "nasa open source agreement"),
    ("ncsa", "ncsa", f"ncsa open source {LICENSE}"),
    ("npl", "netscape", f"netscape public {LICENSE}"),
    ("odbl-1.0", "database", f"open database {LICENSE}"),
    ("odc-by-1.0", "attribution", f"open data commons attribution {LICENSE}"),
    ("ofl", "font", f"open font {LICENSE}"),
    ("ofl-1.1", "font", f"open font {LICENSE} {VERSION_PREFIX}1 1"),
    ("ogl", "government", f"open government {LICENSE}"),
    ("oldap", "openldap", f"openldap public {LICENSE}"),
    ("openrail", "rail", f"open rail (?:m )?{LICENSE}"),
    ("openssl", "openssl", f"openssl {LICENSE}"),
    ("opl", "publication", f"open publication {LICENSE}"),
    ("osl", "software", f"open software {LICENSE}"),
    ("pddl-1.0", "dedication", f"public domain dedication and {LICENSE}"),
    ("php", "php", f"php {LICENSE}"),
    (
        "polyform",
        "polyform",
        f"polyform (?:{NC}|shield|strict|small business) {LICENSE}",
    ),
    ("postgresql", "postgresql", f"postgresql {LICENSE}"),
    (
        "proprietary",
        "proprietary",
        "proprietary and confidential|confidential and proprietary",
    ),
    ("psf-2.0", "python", f"python software foundation {LICENSE}"),
    (
        "public-domain",
        "domain",
        "(?:released|placed|dedicated) (?:in|into|to) the public domain",
    ),
    ("qpl-1.0", "q", f"q public {LICENSE}"),
    ("rpl", "reciprocal", f"reciprocal public {LICENSE}"),
    ("ruby", "ruby", f"ruby {LICENSE}"),
    ("sleepycat", "sleepycat", f"sleepycat (?:public )?{LICENSE}"),
    ("sspl-1.0", "server", f"server side public {LICENSE}"),
    ("unicode", "unicode", f"unicode (?:inc )?{LICENSE}"),
    ("upl-1.0", "permissive", f"universal permissive {LICENSE}"),
    ("vim", "vim", f"vim {LICENSE}"),
    (
        "w3c",
        "w3c",
        f"w3c (?:software |document )(?:and document )?(?:notice and )?{LICENSE}",
    ),
    ("x11", "x11", f"x11 {LICENSE}"),
    ("zlib", "zlib", f"zlib (?:libpng )?{LICENSE}"),
    ("zpl", "zope", f"zope public {LICENSE}"),
)

# Abbreviations, which also appear in text that only discusses licenses.
ABBREVIATIONS = (
    ("agpl", "agpl", "agpl"),
    ("agpl-3.0", "agpl", f"agpl {VERSION_PREFIX}3(?: 0)?"),
    ("agpl-3.0", "agplv3", "agplv3"),
    ("apache-2.0", "apache", f"{LICENSED_UNDER_PREFIX}apache {VERSION_PREFIX}2(?: 0)?"),
    ("bsd-2-clause", "bsd", "bsd 2 clause"),
    ("bsd-3-clause", "bsd", "bsd 3 clause"),
    ("cc-by", "cc", "cc by [1-4] [05]"),
    ("cc-by-nc", "cc", "cc by nc"),
    ("cc-by-nc-nd", "cc", "cc by nc nd"),
    ("cc-by-nc-sa", "cc", "cc by nc sa"),
    ("cc-by-nd", "cc", "cc by nd"),
    ("cc-by-sa", "cc", "cc by sa"),
    ("cc0-1.0", "cc0", "cc0(?: 1 0)?"),
    ("cddl", "cddl", "cddl"),
    ("epl-1.0", "epl", f"epl {VERSION_PREFIX}1 0"),
    ("epl-2.0", "epl", f"epl {VERSION_PREFIX}2 0"),
    ("eupl", "eupl", "eupl"),
    ("gfdl", "gfdl", "gfdl"),
    ("gpl", "gpl", "gpl"),
    ("gpl-2.0", "gpl", f"gpl {VERSION_PREFIX}2(?: 0)?"),
    ("gpl-2.0", "gplv2", "gplv2"),
    ("gpl-2.0-or-later", "gplv2", f"gplv2{OR_LATER_SUFFIX}"),
    ("gpl-3.0", "gpl", f"gpl {VERSION_PREFIX}3(?: 0)?"),
    ("gpl-3.0", "gplv3", "gplv3"),
    ("gpl-3.0-or-later", "gplv3", f"gplv3{OR_LATER_SUFFIX}"),
    ("lgpl", "lgpl", "lgpl"),
    ("lgpl-2.1", "lgpl", f"lgpl {VERSION_PREFIX}2 1"),
    ("lgpl-2.1", "lgplv2", "lgplv2 1"),
    ("lgpl-3.0", "lgpl", f"lgpl {VERSION_PREFIX}3(?: 0)?"),
    ("lgpl-3.0", "lgplv3", "lgplv3"),
    ("mpl-1.1", "mpl", f"mpl {VERSION_PREFIX}1 1"),
    ("mpl-2.0", "mpl", f"mpl {VERSION_PREFIX}2(?: 0)?"),
    ("odbl-1.0", "odbl", "odbl"),
    ("ofl-1.1", "ofl", f"ofl {VERSION_PREFIX}1 1"),
    ("sspl-1.0", "sspl", f"sspl {VERSION_PREFIX}1(?: 0)?"),
    ("unlicense", "unlicense", "the unlicense"),
    ("wtfpl", "wtfpl", "wtfpl"),
)

# URLs where the licenses are published.
LICENSE_URLS = (
    ("agpl", "gnu", "gnu org licenses agpl(?: 3 0)?"),
    ("apache-2.0", "apache", "apache org licenses license 2 0"),
    ("bsd-2-clause", "opensource", "opensource org licenses? bsd 2 clause"),
    ("bsd-3-clause", "opensource", "opensource org licenses? bsd 3 clause"),
    ("bsl-1.0", "boost", "boost org license 1 0"),
    ("cc-by", "creativecommons", "creativecommons org licenses by"),
    ("cc-by-nc", "creativecommons", "creativecommons org licenses by nc"),
    ("cc-by-nc-nd", "creativecommons", "creativecommons org licenses by nc nd"),
    ("cc-by-nc-sa", "creativecommons", "creativecommons org licenses by nc sa"),
    ("cc-by-nd", "creativecommons", "creativecommons org licenses by nd"),
    ("cc-by-sa", "creativecommons", "creativecommons org licenses by sa"),
    ("cc0-1.0", "creativecommons", "creativecommons org publicdomain zero"),
    ("epl-1.0", "eclipse", "eclipse org legal epl v10"),
    ("epl-2.0", "eclipse", "eclipse org legal epl (?:v20|2 0)"),
    ("gfdl", "gnu", "gnu org (?:licenses|copyleft) fdl"),
    ("gpl", "gnu", "gnu org (?:licenses|copyleft) gpl"),
    ("gpl-2.0", "gnu", "gnu org licenses (?:old licenses )?gpl 2 0"),
    ("gpl-3.0", "gnu", "gnu org licenses gpl 3 0"),
    ("lgpl", "gnu", "gnu org (?:licenses (?:old licenses )?lgpl|copyleft lesser)"),
    ("mit", "opensource", "opensource org licenses? mit"),
    ("mpl-2.0", "mozilla", "mozilla org (?:en us )?mpl 2 0"),
    ("odbl-1.0", "opendatacommons", "opendatacommons org licenses odbl"),
    ("ofl", "sil", "scripts sil org ofl"),
    ("public-domain", "creativecommons", "creativecommons org publicdomain mark"),
    ("unlicense", "unlicense", "unlicense org"),
)

# Phrases from the license texts and their standard headers.
LICENSE_PHRASES = (
    (
        "0bsd",
        "hereby",
        "distribute this software for any purpose with or without fee is hereby granted the software",
    ),
    (
        "agpl-3.0",
        "remotely",
        "offer all users interacting with it remotely through a computer network",
    ),
    (
        "apache-2.0",
        "apache",
        "licensed to the apache software foundation asf under one or more contributor",
    ),
    (
        "apache-2.0",
        "applicable",
        "unless required by applicable law or agreed to in writing software distributed",
    ),
    ("artistic", "perl", "under the same terms as perl itself"),
    ("beerware", "beer", "you can buy me a beer in return"),
    (
        "bsd",
        "redistribution",
        "redistribution and use in source and binary forms with or without modification",
    ),
    (
        "bsd-3-clause",
        "endorse",
        r"neither the name of (?:\S+ ){1,12}contributors may be used to endorse or promote",
    ),
    (
        "bsd-4-clause",
        "advertising",
        "all advertising materials mentioning features or use of this software",
    ),
    (
        "bsl-1.0",
        "hereby",
        "hereby granted free of charge to any person or organization obtaining a copy",
    ),
    (
        "cc0-1.0",
        "waived",
        "has waived all copyright and related or neighbou?ring rights",
    ),
    ("gfdl", "invariant", "with no invariant sections (?:with )?no front cover texts"),
    (
        "isc",
        "hereby",
        "for any purpose with or without fee is hereby granted provided that the above copyright",
    ),
    ("json", "evil", "the software shall be used for good not evil"),
    (
        "mit",
        "hereby",
        "permission is hereby granted free of charge to any person obtaining a copy of this software",
    ),
    ("mpl-2.0", "mpl", "if a copy of the mpl was not distributed with this file"),
    ("ofl", "font", "to any person obtaining a copy of the font software"),
    ("openssl", "openssl", "includes software developed by the openssl project"),
    (
        "postgresql",
        "hereby",
        "for any purpose without fee and without a written agreement is hereby granted",
    ),
    (
        "proprietary",
        "prohibited",
        "unauthori[sz]ed copying of this file (?:via any medium )?is strictly prohibited",
    ),
    (
        "proprietary",
        "reproduced",
        "no part of this (?:book|publication|document|work) may be reproduced",
    ),
    (
        "unlicense",
        "unencumbered",
        "this is free and unencumbered software released into the public domain",
    ),
    (
        "zlib",
        "misrepresented",
        "the origin of this software must not be misrepresented",
    ),
)

# SPDX tags identify a license by its label. Creative Commons and GNU tags may include a suffix.
SPDX_TAGS = tuple(
    (
        label,
        "spdx",
        f"spdx license identifier {label.replace('-', ' ').replace('.', ' ')}(?: [1-4] [05]| only)?",
    )
    for label in sorted(
        {
            label
            for label, _, _ in FAMILY_NAMES
            + LICENSE_NAMES
            + ABBREVIATIONS
            + LICENSE_PHRASES
        }
    )
)

RULES = tuple(
    LicenseRule(*signature, evidence)
    for evidence, signatures in (
        (Evidence.NAME, FAMILY_NAMES + LICENSE_NAMES),
        (Evidence.ABBREVIATION, ABBREVIATIONS),
        (Evidence.LINK, LICENSE_URLS),
        (Evidence.WORDING, LICENSE_PHRASES),
        (Evidence.TAG, sorted(SPDX_TAGS, key=lambda tag: -len(tag[0]))),
    )
    for signature in signatures
)
