"""Detection rules for licenses and rights statements, in descending order of confidence.

Patterns match whole words in normalized text: A to Z are lowercased and ASCII punctuation is
collapsed to single spaces, so ``GPL-2.0`` becomes ``gpl 2 0``. A rule's keyword is a word that
every match must contain. Labels are lowercase SPDX identifiers where one exists.
"""

from typing import NamedTuple


class Rule(NamedTuple):
    """A license detection rule. Earlier rules take priority over later ones."""

    label: str
    keyword: str
    pattern: str
    confidence: float


def _build_tier(
    confidence: float, *signatures: tuple[str, str, str]
) -> tuple[Rule, ...]:
    return tuple(Rule(*signature, confidence) for signature in signatures)


_LICENSE = "licen[cs]e"
_VERSION = "(?:version |ver |v ?)?"
_FSF = "(?:as published by the free software foundation )?(?:either )?"
_LATER = f"(?: of the {_LICENSE})? or (?:at your option )?(?:any )?(?:later|newer)(?: version)?"
_GPL = f"(?:gnu )?general public {_LICENSE} {_FSF}{_VERSION}"
_LGPL = f"(?:gnu )?lesser general public {_LICENSE} {_FSF}{_VERSION}"
_AGPL = f"(?:gnu )?affero general public {_LICENSE} {_FSF}{_VERSION}"
_CC = "creative commons attribution"
_NC = "non ?commercial"
_SA = "share ?alike"
_ND = "no ?deriv(?:s|atives|ative works)"
_CC_SITE = "creativecommons org licenses"
_OSI_SITE = "opensource org licenses?"
_YEAR = "(?:19|20)[0-9]{2}"
_UNDER = "(?:licen[cs]ed|released|distributed|available|published) under (?:the )?"

# License URLs.
_URL_RULES = _build_tier(
    1.0,
    ("cc-by-nc-nd", "creativecommons", f"{_CC_SITE} by nc nd"),
    ("cc-by-nc-sa", "creativecommons", f"{_CC_SITE} by nc sa"),
    ("cc-by-nc", "creativecommons", f"{_CC_SITE} by nc"),
    ("cc-by-nd", "creativecommons", f"{_CC_SITE} by nd"),
    ("cc-by-sa", "creativecommons", f"{_CC_SITE} by sa"),
    ("cc-by", "creativecommons", f"{_CC_SITE} by"),
    ("cc0-1.0", "creativecommons", "creativecommons org publicdomain zero"),
    ("public-domain", "creativecommons", "creativecommons org publicdomain mark"),
    ("apache-2.0", "apache", "apache org licenses license 2 0"),
    ("apache-1.1", "apache", "apache org licenses license 1 1"),
    ("agpl", "agpl", "gnu org licenses agpl"),
    ("lgpl", "lgpl", "gnu org (?:licenses|copyleft) (?:old licenses )?lgpl"),
    ("gpl", "gpl", "gnu org (?:licenses|copyleft) (?:old licenses )?gpl"),
    ("gfdl", "fdl", "gnu org (?:licenses|copyleft) fdl"),
    ("mit", "opensource", f"{_OSI_SITE} mit"),
    ("isc", "opensource", f"{_OSI_SITE} isc"),
    ("bsd-2-clause", "opensource", f"{_OSI_SITE} bsd 2 clause"),
    ("bsd-3-clause", "opensource", f"{_OSI_SITE} bsd 3 clause"),
    ("mpl-2.0", "mozilla", "mozilla org (?:en us )?mpl 2 0"),
    ("epl-2.0", "eclipse", "eclipse org legal epl (?:2 0|v20)"),
    ("epl-1.0", "eclipse", "eclipse org legal epl v10"),
    ("bsl-1.0", "boost", "boost org license 1 0"),
    ("unlicense", "unlicense", "unlicense org"),
    ("wtfpl", "wtfpl", "wtfpl net"),
    ("odbl-1.0", "opendatacommons", "opendatacommons org licenses odbl"),
    ("odc-by-1.0", "opendatacommons", "opendatacommons org licenses by"),
    ("pddl-1.0", "opendatacommons", "opendatacommons org licenses pddl"),
    ("ofl-1.1", "sil", "scripts sil org ofl"),
    (
        "ogl-uk",
        "nationalarchives",
        "nationalarchives gov uk doc open government licence",
    ),
)

# Wording from the license texts themselves.
_LICENSE_TEXT_RULES = _build_tier(
    0.98,
    (
        "mit",
        "hereby",
        "permission is hereby granted free of charge to any person obtaining",
    ),
    (
        "bsl-1.0",
        "hereby",
        "hereby granted free of charge to any person or organization",
    ),
    (
        "isc",
        "fee",
        "distribute this software for any purpose with or without fee is hereby",
    ),
    (
        "hpnd",
        "fee",
        "software and its documentation for any purpose and without fee is hereby",
    ),
    (
        "bsd-4-clause",
        "advertising",
        "all advertising materials mentioning features or use of",
    ),
    (
        "bsd-3-clause",
        "endorse",
        "contributors may be used to endorse or promote products",
    ),
    ("bsd", "redistribution", "redistribution and use in source and binary forms"),
    (
        "zlib",
        "misrepresented",
        "the origin of this software must not be misrepresented",
    ),
    (
        "unlicense",
        "unencumbered",
        "free and unencumbered software released into the public domain",
    ),
    (
        "apache-2.0",
        "asf",
        "licensed to the apache software foundation asf under one or more",
    ),
    ("mpl-2.0", "mpl", "if a copy of the mpl was not distributed with this file"),
    (
        "cc0-1.0",
        "waived",
        "has waived all copyright and related or neighbou?ring rights",
    ),
    ("beerware", "beer", "you can buy me a beer in return"),
    ("json", "evil", "the software shall be used for good not evil"),
    ("gfdl", "invariant", "with no invariant sections no front cover texts"),
    (
        "fsfap",
        "royalty",
        "are permitted in any medium without royalty provided the copyright",
    ),
    ("ofl-1.1", "font", "with reserved font names?"),
    ("blessing", "blessing", "in place of a legal notice here is a blessing"),
    (
        "postgresql",
        "fee",
        "without fee and without a written agreement is hereby granted",
    ),
    ("ncsa", "deal", "to deal with the software without restriction"),
)

# Full names with a version or variant.
_VERSIONED_NAME_RULES = _build_tier(
    0.95,
    ("agpl-3.0-or-later", "affero", f"{_AGPL}3(?: 0)?{_LATER}"),
    ("agpl-3.0", "affero", f"{_AGPL}3(?: 0)?"),
    ("agpl-1.0", "affero", f"{_AGPL}1(?: 0)?"),
    ("lgpl-3.0-or-later", "lesser", f"{_LGPL}3(?: 0)?{_LATER}"),
    ("lgpl-3.0", "lesser", f"{_LGPL}3(?: 0)?"),
    ("lgpl-2.1-or-later", "lesser", f"{_LGPL}2 1{_LATER}"),
    ("lgpl-2.1", "lesser", f"{_LGPL}2 1"),
    (
        "lgpl-2.0",
        "library",
        f"(?:gnu )?library general public {_LICENSE} {_FSF}{_VERSION}2(?: 0)?",
    ),
    ("lgpl-2.0-or-later", "library", f"(?:gnu )?library {_GPL}2(?: 0)?{_LATER}"),
    ("gpl-3.0-or-later", "general", f"{_GPL}3(?: 0)?{_LATER}"),
    ("gpl-3.0", "general", f"{_GPL}3(?: 0)?"),
    ("gpl-2.0-or-later", "general", f"{_GPL}2(?: 0)?{_LATER}"),
    ("gpl-2.0", "general", f"{_GPL}2(?: 0)?"),
    ("gpl-1.0", "general", f"{_GPL}1(?: 0)?"),
    (
        "gfdl-1.3",
        "documentation",
        f"(?:gnu )?free documentation {_LICENSE} {_VERSION}1 3",
    ),
    (
        "gfdl-1.2",
        "documentation",
        f"(?:gnu )?free documentation {_LICENSE} {_VERSION}1 2",
    ),
    (
        "gfdl-1.1",
        "documentation",
        f"(?:gnu )?free documentation {_LICENSE} {_VERSION}1 1",
    ),
    ("apache-2.0", "apache", f"apache (?:software )?{_LICENSE} {_VERSION}2(?: 0)?"),
    ("apache-1.1", "apache", f"apache (?:software )?{_LICENSE} {_VERSION}1 1"),
    ("apache-1.0", "apache", f"apache (?:software )?{_LICENSE} {_VERSION}1 0"),
    ("mpl-2.0", "mozilla", f"mozilla public {_LICENSE} {_VERSION}2(?: 0)?"),
    ("mpl-1.1", "mozilla", f"mozilla public {_LICENSE} {_VERSION}1 1"),
    ("mpl-1.0", "mozilla", f"mozilla public {_LICENSE} {_VERSION}1 0"),
    ("epl-2.0", "eclipse", f"eclipse public {_LICENSE} {_VERSION}2(?: 0)?"),
    ("epl-1.0", "eclipse", f"eclipse public {_LICENSE} {_VERSION}1(?: 0)?"),
    ("eupl-1.2", "european", f"european union public {_LICENSE} {_VERSION}1 2"),
    ("eupl-1.1", "european", f"european union public {_LICENSE} {_VERSION}1 1"),
    ("artistic-2.0", "artistic", f"artistic {_LICENSE} {_VERSION}2(?: 0)?"),
    ("artistic-1.0", "artistic", f"artistic {_LICENSE} {_VERSION}1(?: 0)?"),
    ("afl-3.0", "academic", f"academic free {_LICENSE} {_VERSION}3(?: 0)?"),
    ("afl-2.1", "academic", f"academic free {_LICENSE} {_VERSION}2 1"),
    ("osl-3.0", "software", f"open software {_LICENSE} {_VERSION}3(?: 0)?"),
    ("ecl-2.0", "educational", f"educational community {_LICENSE} {_VERSION}2(?: 0)?"),
    ("ogl-uk-3.0", "government", f"open government {_LICENSE} {_VERSION}3(?: 0)?"),
    ("ogl-canada-2.0", "canada", f"open government {_LICENSE} canada"),
    ("0bsd", "bsd", f"(?:bsd zero clause|zero clause bsd)(?: {_LICENSE})?"),
    ("bsd-2-clause", "bsd", f"(?:(?:2|two) clause|simplified) bsd(?: {_LICENSE})?"),
    (
        "bsd-3-clause",
        "bsd",
        f"(?:(?:3|three) clause|new|modified|revised) bsd(?: {_LICENSE})?",
    ),
    ("bsd-4-clause", "bsd", f"(?:(?:4|four) clause|original) bsd(?: {_LICENSE})?"),
    ("mit-0", "mit", f"mit no attribution(?: {_LICENSE})?"),
    ("cc-by-nc-nd-4.0", "commons", f"{_CC} {_NC} {_ND} 4 0"),
    ("cc-by-nc-nd-3.0", "commons", f"{_CC} {_NC} {_ND} 3 0"),
    ("cc-by-nc-sa-4.0", "commons", f"{_CC} {_NC} {_SA} 4 0"),
    ("cc-by-nc-sa-3.0", "commons", f"{_CC} {_NC} {_SA} 3 0"),
    ("cc-by-nc-4.0", "commons", f"{_CC} {_NC} 4 0"),
    ("cc-by-nc-3.0", "commons", f"{_CC} {_NC} 3 0"),
    ("cc-by-nd-4.0", "commons", f"{_CC} {_ND} 4 0"),
    ("cc-by-nd-3.0", "commons", f"{_CC} {_ND} 3 0"),
    ("cc-by-sa-4.0", "commons", f"{_CC} {_SA} (?:{_LICENSE} )?4 0"),
    ("cc-by-sa-3.0", "commons", f"{_CC} {_SA} (?:{_LICENSE} )?3 0"),
    ("cc-by-4.0", "commons", f"{_CC} (?:{_LICENSE} )?4 0"),
    ("cc-by-3.0", "commons", f"{_CC} (?:{_LICENSE} )?3 0"),
)

# Short identifiers with a version, as in SPDX tags and package metadata.
_IDENTIFIER_RULES = _build_tier(
    0.9,
    ("cc-by-nc-nd-4.0", "cc", "cc by nc nd 4 0"),
    ("cc-by-nc-nd-3.0", "cc", "cc by nc nd 3 0"),
    ("cc-by-nc-sa-4.0", "cc", "cc by nc sa 4 0"),
    ("cc-by-nc-sa-3.0", "cc", "cc by nc sa 3 0"),
    ("cc-by-nc-4.0", "cc", "cc by nc 4 0"),
    ("cc-by-nc-3.0", "cc", "cc by nc 3 0"),
    ("cc-by-nd-4.0", "cc", "cc by nd 4 0"),
    ("cc-by-nd-3.0", "cc", "cc by nd 3 0"),
    ("cc-by-sa-4.0", "cc", "cc by sa 4 0"),
    ("cc-by-sa-3.0", "cc", "cc by sa 3 0"),
    ("cc-by-sa-2.5", "cc", "cc by sa 2 5"),
    ("cc-by-sa-2.0", "cc", "cc by sa 2 0"),
    ("cc-by-4.0", "cc", "cc by 4 0"),
    ("cc-by-3.0", "cc", "cc by 3 0"),
    ("cc-by-2.5", "cc", "cc by 2 5"),
    ("cc-by-2.0", "cc", "cc by 2 0"),
    ("cc0-1.0", "cc0", "cc0(?: 1 0)?(?: universal)?(?: public domain dedication)?"),
    ("agpl-3.0-or-later", "agpl", f"agpl {_VERSION}3(?: 0)?{_LATER}"),
    ("agpl-3.0", "agpl", f"agpl {_VERSION}3(?: 0)?(?: only)?"),
    ("agpl-3.0", "agplv3", "(?:gnu )?agplv3"),
    ("lgpl-3.0-or-later", "lgpl", f"lgpl {_VERSION}3(?: 0)?{_LATER}"),
    ("lgpl-3.0", "lgpl", f"lgpl {_VERSION}3(?: 0)?(?: only)?"),
    ("lgpl-3.0", "lgplv3", "(?:gnu )?lgplv3"),
    ("lgpl-2.1-or-later", "lgpl", f"lgpl {_VERSION}2 1{_LATER}"),
    ("lgpl-2.1", "lgpl", f"lgpl {_VERSION}2 1(?: only)?"),
    ("lgpl-2.1", "lgplv2", "(?:gnu )?lgplv2 1"),
    ("gpl-3.0-or-later", "gpl", f"gpl {_VERSION}3(?: 0)?{_LATER}"),
    ("gpl-3.0", "gpl", f"gpl {_VERSION}3(?: 0)?(?: only)?"),
    ("gpl-3.0", "gplv3", "(?:gnu )?gplv3"),
    ("gpl-2.0-or-later", "gpl", f"gpl {_VERSION}2(?: 0)?{_LATER}"),
    ("gpl-2.0", "gpl", f"gpl {_VERSION}2(?: 0)?(?: only)?"),
    ("gpl-2.0", "gplv2", "(?:gnu )?gplv2"),
    ("gfdl-1.3", "gfdl", f"gfdl {_VERSION}1 3"),
    (
        "apache-2.0",
        "apache",
        f"(?:identifier |{_LICENSE} |{_UNDER})apache {_VERSION}2(?: 0)?",
    ),
    ("apache-2.0", "apache", f"apache {_VERSION}2(?: 0)? {_LICENSE}d?"),
    ("mit-0", "mit", f"(?:identifier|{_LICENSE}) mit 0"),
    ("mit", "spdx", "spdx license identifier mit"),
    ("isc", "spdx", "spdx license identifier isc"),
    ("zlib", "spdx", "spdx license identifier zlib"),
    ("unlicense", "spdx", "spdx license identifier unlicense"),
    ("0bsd", "0bsd", f"0bsd(?: {_LICENSE})?"),
    ("bsd-2-clause", "bsd", "bsd 2 clause"),
    ("bsd-3-clause-clear", "bsd", "bsd 3 clause clear"),
    ("bsd-3-clause", "bsd", "bsd 3 clause"),
    ("bsd-4-clause", "bsd", "bsd 4 clause"),
    ("mpl-2.0", "mpl", f"mpl {_VERSION}2(?: 0)?"),
    ("mpl-1.1", "mpl", f"mpl {_VERSION}1 1"),
    ("epl-2.0", "epl", f"epl {_VERSION}2 0"),
    ("epl-1.0", "epl", f"epl {_VERSION}1 0"),
    ("eupl-1.2", "eupl", f"eupl {_VERSION}1 2"),
    ("cddl-1.1", "cddl", f"cddl {_VERSION}1 1"),
    ("cddl-1.0", "cddl", f"cddl {_VERSION}1 0"),
    ("bsl-1.0", "bsl", "bsl 1 0"),
    ("busl-1.1", "busl", "busl 1 1"),
    ("sspl-1.0", "sspl", f"sspl {_VERSION}1(?: 0)?"),
    ("ofl-1.1", "ofl", f"ofl {_VERSION}1 1"),
    ("lppl-1.3c", "lppl", f"lppl {_VERSION}1 3c"),
    ("odbl-1.0", "odbl", f"odbl(?: {_VERSION}1 0)?"),
    ("odc-by-1.0", "odc", "odc by(?: 1 0)?"),
    ("cdla-permissive-2.0", "cdla", "cdla permissive 2 0"),
    ("cdla-sharing-1.0", "cdla", "cdla sharing 1 0"),
    ("cecill-2.1", "cecill", f"cecill {_VERSION}2 1"),
    ("cecill-b", "cecill", "cecill b"),
    ("cecill-c", "cecill", "cecill c"),
)

# Names without a version.
_NAME_RULES = _build_tier(
    0.8,
    ("agpl", "affero", f"(?:gnu )?affero (?:general public {_LICENSE}|gpl)"),
    ("lgpl", "lesser", f"(?:gnu )?lesser (?:general public {_LICENSE}|gpl)"),
    ("lgpl", "library", f"(?:gnu )?library general public {_LICENSE}"),
    ("gpl", "gnu", f"gnu (?:(?:general )?public {_LICENSE}|gpl)"),
    ("gfdl", "documentation", f"(?:gnu )?free documentation {_LICENSE}"),
    ("cc-by-nc-nd", "commons", f"{_CC} {_NC} {_ND}"),
    ("cc-by-nc-sa", "commons", f"{_CC} {_NC} {_SA}"),
    ("cc-by-nc", "commons", f"{_CC} {_NC}"),
    ("cc-by-nd", "commons", f"{_CC} {_ND}"),
    ("cc-by-sa", "commons", f"{_CC} {_SA}"),
    ("cc-by", "commons", _CC),
    ("cc0-1.0", "commons", "creative commons zero"),
    ("cc-by-nc-nd", "cc", "cc by nc nd"),
    ("cc-by-nc-sa", "cc", "cc by nc sa"),
    ("cc-by-nc", "cc", "cc by nc"),
    ("cc-by-nd", "cc", "cc by nd"),
    ("cc-by-sa", "cc", "cc by sa"),
    (
        "cc-by-sa",
        "namensnennung",
        "namensnennung weitergabe unter gleichen bedingungen",
    ),
    ("cc-by-nc", "namensnennung", "namensnennung nicht ?kommerziell"),
    ("cc-by-sa", "partage", "attribution partage dans les mêmes conditions"),
    ("cc-by-nc", "commerciale", "attribution pas d[ ’]utilisation commerciale"),
    ("cc-by-sa", "compartirigual", "(?:atribución|reconocimiento) compartirigual"),
    ("cc-by-nc", "nocomercial", "(?:atribución|reconocimiento) nocomercial"),
    ("mit", "mit", f"mit (?:style )?{_LICENSE}d?"),
    ("mit", "mit", f"{_UNDER}mit"),
    ("mit", "expat", f"expat {_LICENSE}"),
    ("x11", "x11", f"x11 {_LICENSE}"),
    ("isc", "isc", f"isc {_LICENSE}d?"),
    ("bsd", "bsd", f"bsd (?:style |like )?{_LICENSE}d?"),
    ("bsd-2-clause", "freebsd", f"freebsd {_LICENSE}"),
    ("apache", "apache", f"apache (?:software )?{_LICENSE}d?"),
    ("mpl", "mozilla", f"mozilla public {_LICENSE}"),
    ("epl", "eclipse", f"eclipse public {_LICENSE}"),
    ("bsd-3-clause", "eclipse", f"eclipse distribution {_LICENSE}"),
    ("eupl", "european", f"european union public {_LICENSE}"),
    ("cddl", "distribution", f"common development and distribution {_LICENSE}"),
    ("cpl-1.0", "common", f"common public {_LICENSE}"),
    ("cpal-1.0", "attribution", f"common public attribution {_LICENSE}"),
    ("artistic", "artistic", f"{_UNDER}(?:perl )?artistic {_LICENSE}"),
    ("afl", "academic", f"academic free {_LICENSE}"),
    ("bsl-1.0", "boost", f"boost software {_LICENSE}"),
    ("zlib", "zlib", f"zlib (?:libpng )?{_LICENSE}"),
    ("psf-2.0", "python", f"python software foundation {_LICENSE}"),
    ("php", "php", f"the php {_LICENSE}"),
    ("ruby", "ruby", f"the ruby {_LICENSE}"),
    ("postgresql", "postgresql", f"postgresql {_LICENSE}"),
    ("openssl", "openssl", f"openssl {_LICENSE}"),
    ("oldap", "openldap", f"openldap public {_LICENSE}"),
    ("ncsa", "ncsa", f"ncsa open source {_LICENSE}"),
    ("ms-pl", "microsoft", f"microsoft public {_LICENSE}"),
    ("ms-rl", "microsoft", f"microsoft reciprocal {_LICENSE}"),
    ("apsl", "apple", f"apple public source {_LICENSE}"),
    ("ipl-1.0", "ibm", f"ibm public {_LICENSE}"),
    ("npl", "netscape", f"netscape public {_LICENSE}"),
    ("zpl", "zope", f"zope public {_LICENSE}"),
    ("upl-1.0", "permissive", f"universal permissive {_LICENSE}"),
    ("mulanpsl", "mulan", f"mulan (?:permissive software {_LICENSE}|psl)"),
    ("blueoak-1.0.0", "oak", f"blue oak model {_LICENSE}"),
    ("lppl", "latex", f"latex project public {_LICENSE}"),
    ("ofl", "font", f"(?:sil )?open font {_LICENSE}"),
    (
        "w3c",
        "w3c",
        f"w3c (?:software|document) (?:and document )?(?:notice and )?{_LICENSE}",
    ),
    ("unicode", "unicode", f"unicode (?:inc )?{_LICENSE}"),
    ("nasa-1.3", "nasa", "nasa open source agreement"),
    ("cecill", "cecill", f"{_LICENSE} cecill|cecill {_LICENSE}"),
    ("unlicense", "unlicense", "the unlicense"),
    ("wtfpl", "wtfpl", f"wtfpl(?: {_LICENSE})?"),
    ("sspl-1.0", "server", f"server side public {_LICENSE}"),
    ("busl-1.1", "business", f"business source {_LICENSE}"),
    ("elastic-2.0", "elastic", f"elastic {_LICENSE}"),
    ("polyform-noncommercial", "polyform", f"polyform {_NC}"),
    ("commons-clause", "commons", f"commons clause {_LICENSE} condition"),
    ("hippocratic", "hippocratic", f"hippocratic {_LICENSE}"),
    ("openrail", "openrail", "(?:creativeml |bigscience )?openrail(?: m)?"),
    ("odbl-1.0", "database", f"open database {_LICENSE}"),
    ("odc-by-1.0", "commons", f"open data commons attribution {_LICENSE}"),
    ("pddl-1.0", "dedication", f"public domain dedication and {_LICENSE}"),
    ("cdla", "community", f"community data {_LICENSE} agreement"),
    ("ogl-uk", "government", f"open government {_LICENSE}"),
    ("etalab-2.0", "ouverte", "licence ouverte"),
    ("dl-de", "datenlizenz", "datenlizenz deutschland"),
    ("lal", "libre", "licence art libre"),
    ("opubl-1.0", "publication", f"open publication {_LICENSE}"),
)

# Statements that reserve or waive rights without naming a license.
_STATEMENT_RULES = _build_tier(
    0.7,
    ("reserved", "vorbehalten", "alle rechte vorbehalten"),
    ("reserved", "droits", "tous droits r[ée]serv[ée]s"),
    (
        "reserved",
        "derechos",
        "todos los derechos reservados|reservados todos los derechos",
    ),
    ("reserved", "diritti", "tutti i diritti (?:sono )?riservati"),
    ("reserved", "direitos", "todos os direitos reservados"),
    ("reserved", "voorbehouden", "alle rechten voorbehouden"),
    ("reserved", "zastrzeżone", "wszelkie prawa zastrzeżone"),
    ("reserved", "защищены", "[Вв]се права защищены"),
    ("no-reproduction", "reproduced", "no part of this [a-z]{1,20} may be reproduced"),
    (
        "no-reproduction",
        "redistributed",
        "may not be (?:[a-z]{1,20} ){0,4}redistributed",
    ),
    (
        "no-reproduction",
        "prohibited",
        "unauthori[sz]ed (?:[a-z]{1,20} ){1,10}prohibited",
    ),
    (
        "no-reproduction",
        "interdite",
        "reproduction (?:même partielle )?(?:est )?interdite",
    ),
    ("no-reproduction", "prohibida", "prohibida (?:su|la) reproducción"),
    ("no-reproduction", "nachdruck", "nachdruck (?:verboten|nur mit genehmigung)"),
    ("no-mining", "mining", "including (?:those|rights) for text and data mining"),
    (
        "no-mining",
        "train",
        "(?:may|must) not be used to train (?:ai|artificial intelligence)",
    ),
    (
        "proprietary",
        "proprietary",
        "proprietary and confidential|confidential and proprietary",
    ),
    ("proprietary", "agreement", f"end user {_LICENSE} agreement"),
    (
        "non-commercial",
        "only",
        f"for (?:personal (?:and )?)?{_NC} (?:use|purposes) only",
    ),
    ("research-only", "research", "for (?:academic )?research (?:use|purposes) only"),
    (
        "public-domain",
        "domain",
        "(?:released|dedicated|placed) (?:in|to|into) the public domain",
    ),
    (
        "public-domain",
        "domain",
        "this (?:work|file|image|text|code) is in the public domain",
    ),
    ("public-domain", "gemeinfrei", "(?:ist|sind) gemeinfrei"),
    ("public-domain", "domaine", "est dans le domaine public"),
    ("public-domain", "dominio", "es de dominio público"),
)

# Generic phrases for three license families. Reports count them even inside longer detections.
BASE_RULES = _build_tier(
    0.6,
    ("cc-by", "cc", "cc by"),
    ("gpl", "general", "general public license"),
    ("reserved", "reserved", "all rights reserved"),
)

# Weak signals of a rights claim that do not specify the terms.
_HINT_RULES = _build_tier(
    0.3,
    ("creative-commons", "commons", f"creative commons(?: {_LICENSE})?"),
    ("some-rights-reserved", "reserved", "some rights reserved"),
    ("copyright", "copyright", f"copyright (?:c |© ?)?{_YEAR}"),
    ("copyright", "©", f"© {_YEAR}"),
    ("copyright", "urheberrechtlich", "urheberrechtlich geschützt"),
    ("dual-licensed", "dual", f"dual {_LICENSE}d"),
    ("see-license-file", "file", f"see the (?:{_LICENSE}|copying)(?: txt| md)? file"),
)

RULES = (
    *_URL_RULES,
    *_LICENSE_TEXT_RULES,
    *_VERSIONED_NAME_RULES,
    *_IDENTIFIER_RULES,
    *_NAME_RULES,
    *_STATEMENT_RULES,
    *BASE_RULES,
    *_HINT_RULES,
)
