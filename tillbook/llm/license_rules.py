"""Licence detection rules.

A pattern is a regular expression over normalised text: lowercase words without punctuation, separated by single
spaces. For example, "GPL-3.0" becomes ``gpl 3 0``. In a pattern, ``\\S+`` matches any one word and `` ... `` skips
up to eight words. Labels follow the SPDX identifiers, in lower case.
"""

from __future__ import annotations

from enum import IntEnum
from typing import NamedTuple


class Priority(IntEnum):
    """Rule priority by type of evidence. When detections overlap, the higher priority takes precedence."""

    MENTION = 1
    NAME = 2
    VERSIONED_NAME = 3
    PASSAGE = 4
    TAG = 5
    DENIAL = 6


CONFIDENCE = {
    Priority.MENTION: 0.5,
    Priority.NAME: 0.7,
    Priority.VERSIONED_NAME: 0.85,
    Priority.PASSAGE: 0.95,
    Priority.TAG: 1.0,
    Priority.DENIAL: 0.0,
}


class LicenseRule(NamedTuple):
    """A licence detection rule. A rule without a label reports no licence and only suppresses overlapping matches."""

    priority: Priority
    label: str | None
    keywords: str
    """Words that every match must contain, used to prefilter texts; ``a|b`` accepts either word."""
    pattern: str

    @property
    def regex(self) -> str:
        """The pattern with its `` ... `` placeholders expanded."""
        return self.pattern.replace(" ... ", r"(?: \S+){0,8}? ")


_LICENSE = "licen[cs]e"
_LICENSED_UNDER = "(?:licen[cs]ed|released|distributed|available|published|provided) under (?:the terms of )?(?:the |an? )?"
_PUBLISHER = "(?: as published by the free software foundation(?: either)?)?"
_GPL = f"(?:gnu )?(?:general public {_LICENSE}(?: gpl)?|gpl){_PUBLISHER}"
_OR_LATER = f"(?: of the {_LICENSE})? or (?:at your option )?(?:any )?(?:later|newer|higher)(?: version)?"


def _version(version: str, prefix: str = "(?: version | ver | v | v| )") -> str:
    """Build a pattern for the version after a licence name: "version 2.0", "v2.0", "v. 2" or just "2"."""
    return (
        prefix
        + version.removesuffix(".0").replace(".", " ")
        + ("(?: 0)?" if version.endswith(".0") else "")
    )


def _make_rules(
    priority: Priority, *specs: tuple[str | None, str, str]
) -> list[LicenseRule]:
    return [LicenseRule(priority, *spec) for spec in specs]


BASE_RULES = _make_rules(
    Priority.MENTION,
    ("mit", "mit license", "mit license"),
    ("apache", "apache license", "apache license"),
    ("gpl", "general public license", "general public license"),
)

_DENIAL_RULES = _make_rules(
    Priority.DENIAL,
    (
        None,
        "not|never|longer under",
        rf"(?:not|never|no longer) (?:be |been )?{_LICENSED_UNDER}\S+",
    ),
    (None, "not covered|governed", r"not (?:covered|governed) by (?:the |an? )?\S+"),
    (None, "compatible|incompatible with", r"(?:in)?compatible with (?:the )?\S+"),
    (None, "not public domain", "not (?:in the )?public domain"),
    (None, "not proprietary", "not proprietary"),
)

_PASSAGE_RULES = _make_rules(
    Priority.PASSAGE,
    (
        "mit",
        "hereby charge obtaining",
        "permission is hereby granted free of charge to any person obtaining a copy",
    ),
    (
        "mit",
        "substantial portions",
        "notice shall be included in all copies or substantial portions of the software",
    ),
    ("mit", "mit|expat under", f"{_LICENSED_UNDER}(?:mit|expat) {_LICENSE}"),
    (
        "x11",
        "consortium advertising",
        "the name of the x consortium shall not be used in advertising",
    ),
    ("json", "good evil software", "the software shall be used for good not evil"),
    (
        "isc",
        "hereby fee without",
        "for any purpose with or without fee is hereby granted provided that",
    ),
    (
        "0bsd",
        "hereby fee without",
        "for any purpose with or without fee is hereby granted",
    ),
    (
        "hpnd",
        "hereby fee documentation",
        "its documentation for any purpose (?:and )?without fee is hereby granted",
    ),
    (
        "postgresql",
        "written agreement fee",
        "without fee and without a written agreement is hereby granted",
    ),
    (
        "bsd",
        "redistribution binary",
        "redistribution and use in source and binary forms with or without modification",
    ),
    (
        "bsd",
        "redistributions retain",
        "redistributions of source code must retain the above copyright notice",
    ),
    ("bsd", "bsd style governed", f"governed by a bsd style {_LICENSE}"),
    (
        "bsd-3-clause",
        "endorse promote",
        "may be used to endorse or promote products derived from this software",
    ),
    (
        "bsd-4-clause",
        "advertising mentioning",
        "all advertising materials mentioning features or use of this software",
    ),
    (
        "bsd-3-clause-clear",
        "implied patent",
        "no express or implied licenses to any party s patent rights are granted",
    ),
    (
        "apache-2.0",
        "apache asf",
        "licensed to the apache software foundation asf under one or more contributor",
    ),
    (
        "apache-2.0",
        "reproduction conditions",
        "terms and conditions for use reproduction and distribution",
    ),
    (
        "apache-1.1",
        "apache developed",
        "includes software developed by the apache software foundation",
    ),
    (
        "openssl",
        "openssl toolkit",
        "developed by the openssl project for use in the openssl toolkit",
    ),
    (
        "zlib",
        "misrepresented",
        "the origin of this software must not be misrepresented",
    ),
    (
        "bsl-1.0",
        "organization obtaining",
        "free of charge to any person or organization obtaining a copy",
    ),
    ("ncsa", "deal restriction", "to deal with the software without restriction"),
    (
        "unlicense",
        "unencumbered",
        "free and unencumbered software released into the public domain",
    ),
    (
        "cc0-1.0",
        "waived copyright",
        "waived all copyright and related or neighbou?ring rights",
    ),
    ("beerware", "beer return", "you can buy me a beer in return"),
    (
        "blessing",
        "disclaims copyright",
        "the author disclaims copyright to this source code",
    ),
    (
        "fsfap",
        "medium royalty",
        "are permitted in any medium without royalty provided the copyright notice",
    ),
    (
        "fsful",
        "unlimited permission",
        "free software foundation gives unlimited permission to copy",
    ),
    (
        "gpl",
        "gnu received",
        f"you should have received a copy of the gnu general public {_LICENSE}",
    ),
    (
        "lgpl",
        "gnu received lesser|library",
        f"received a copy of the gnu (?:lesser|library) general public {_LICENSE}",
    ),
    (
        "agpl",
        "gnu received affero",
        f"received a copy of the gnu affero general public {_LICENSE}",
    ),
    (
        "gfdl",
        "invariant sections",
        "with no invariant sections ... no back cover texts",
    ),
    (
        "classpath-exception",
        "independent modules",
        "permission to link this library with independent modules",
    ),
    (
        "mpl-2.0",
        "mpl distributed",
        "if a copy of the mpl was not distributed with this file",
    ),
    ("ofl", "reserved font", "with reserved font names?"),
    ("artistic", "perl itself", "under the same terms as perl(?: 5)? itself"),
    ("php", "php freely", "this product includes php software freely available"),
    (
        "epl",
        "accompanying materials",
        "this program and the accompanying materials are made available under",
    ),
    (
        "ms-pl",
        "governs accompanying",
        "this license governs use of the accompanying software",
    ),
    (
        "unicode",
        "unicode obtaining",
        "to any person obtaining a copy of the unicode data files",
    ),
    (
        "ijg",
        "jpeg independent",
        "based in part on the work of the independent jpeg group",
    ),
    (
        "fair",
        "instrument retained",
        "usage of the works is permitted provided that this instrument is retained",
    ),
    (
        "verbatim-copying",
        "verbatim entire",
        "verbatim copying and distribution of this entire ... permitted",
    ),
    (
        "cc-by",
        "unrestricted cited",
        "permits unrestricted use ... provided the original work is properly cited",
    ),
    (
        "us-government-work",
        "government copyright",
        "work of the (?:u s|us|united states) government ... copyright",
    ),
    (
        "ogl-uk",
        "sector information",
        "contains public sector information licensed under",
    ),
    ("proprietary", "part reproduced", r"no part of this \S+ may be reproduced"),
    (
        "proprietary",
        "strictly prohibited",
        "unauthori[sz]ed (?:copying|reproduction|use) ... is strictly prohibited",
    ),
    (
        "proprietary",
        "rewritten redistributed",
        "may not be published broadcast rewritten or redistributed",
    ),
    ("proprietary", "licensed sold", "(?:is|are) licensed not sold"),
    (
        "proprietary",
        "reproduced written",
        "may not be reproduced ... without (?:the )?(?:prior |express )?written",
    ),
)

_NAME_RULES = _make_rules(
    Priority.NAME,
    (
        "mit",
        "mit|expat license|licence",
        f"(?:the mit|expat|mit x11|mit style) {_LICENSE}",
    ),
    ("mit", "mit license|licence", f"{_LICENSE} mit(?: {_LICENSE})?"),
    ("mit", "mit licence|lizenz|licencia", "mit licence|mit lizenz|licencia mit"),
    ("mit", "opensource mit", "opensource org licenses? mit"),
    ("mit-0", "mit attribution", "mit no attribution"),
    ("x11", "x11 license|licence", f"x11 {_LICENSE}"),
    ("isc", "isc license|licence", f"isc {_LICENSE}"),
    ("bsd", "bsd license|licence", f"bsd(?: style| like)? {_LICENSE}"),
    ("0bsd", "bsd zero clause", f"(?:zero clause bsd|bsd zero clause)(?: {_LICENSE})?"),
    (
        "bsd-2-clause",
        "bsd clause",
        f"(?:bsd (?:2|two) clause|(?:2|two) clause bsd)(?: {_LICENSE})?",
    ),
    (
        "bsd-2-clause",
        "simplified|freebsd license|licence",
        f"(?:simplified bsd|freebsd) {_LICENSE}",
    ),
    (
        "bsd-3-clause",
        "bsd clause",
        f"(?:bsd (?:3|three) clause|(?:3|three) clause bsd)(?: {_LICENSE})?",
    ),
    (
        "bsd-3-clause",
        "bsd new|modified|revised",
        f"(?:new|modified|revised) bsd {_LICENSE}",
    ),
    (
        "bsd-4-clause",
        "bsd clause",
        f"(?:bsd (?:4|four) clause|(?:4|four) clause bsd)(?: {_LICENSE})?",
    ),
    ("bsd-4-clause", "bsd original|old", f"(?:original|old) bsd {_LICENSE}"),
    ("apache", "apache software license|licence", f"apache software {_LICENSE}"),
    (
        "apache",
        "apache licence|lizenz|licencia",
        "apache (?:licence|lizenz)|(?:licence|licencia) apache",
    ),
    ("gpl", "gnu general|gpl", f"gnu (?:general public {_LICENSE}|gpl)"),
    ("gpl", "publique générale", "licence publique générale(?: gnu)?"),
    ("gpl", "licencia pública", "licencia pública general(?: de)?(?: gnu)?"),
    (
        "lgpl",
        "lesser|library general public",
        f"(?:gnu )?(?:lesser|library) general public {_LICENSE}",
    ),
    ("agpl", "affero", f"(?:gnu )?affero (?:general public {_LICENSE}|gpl)"),
    (
        "gfdl",
        "free documentation license|licence",
        f"(?:gnu )?free documentation {_LICENSE}",
    ),
    ("gfdl", "freie dokumentation", "gnu lizenz für freie dokumentation"),
    ("gcc-exception", "gcc runtime exception", "gcc runtime library exception"),
    ("classpath-exception", "classpath exception", "classpath exception"),
    ("llvm-exception", "llvm exception|exceptions", "llvm exceptions?"),
    ("mpl", "mozilla public", f"mozilla public {_LICENSE}"),
    ("npl", "netscape public", f"netscape public {_LICENSE}"),
    ("epl", "eclipse public", f"eclipse public {_LICENSE}"),
    ("bsd-3-clause", "eclipse distribution", f"eclipse distribution {_LICENSE}"),
    (
        "cddl",
        "common development distribution",
        f"common development and distribution {_LICENSE}",
    ),
    ("cpl", "common public license|licence", f"common public {_LICENSE}"),
    ("cpal", "common public attribution", f"common public attribution {_LICENSE}"),
    ("ipl", "ibm public", f"ibm public {_LICENSE}"),
    ("spl", "sun public license|licence", f"sun public {_LICENSE}"),
    ("sissl", "sun industry standards", f"sun industry standards source {_LICENSE}"),
    ("apsl", "apple public source", f"apple public source {_LICENSE}"),
    ("ms-pl", "microsoft public license|licence", f"microsoft public {_LICENSE}"),
    ("ms-rl", "microsoft reciprocal", f"microsoft reciprocal {_LICENSE}"),
    ("eupl", "european union license|licence", f"european union public {_LICENSE}"),
    ("cecill-b", "cecill b", "cecill b"),
    ("cecill-c", "cecill c", "cecill c"),
    ("osl", "open software license|licence", f"open software {_LICENSE}"),
    ("afl", "academic free license|licence", f"academic free {_LICENSE}"),
    (
        "ecl",
        "educational community license|licence",
        f"educational community {_LICENSE}",
    ),
    ("artistic", "artistic perl|clarified", f"(?:perl|clarified) artistic {_LICENSE}"),
    ("artistic", "artistic under", f"{_LICENSED_UNDER}artistic {_LICENSE}"),
    ("bsl-1.0", "boost software license|licence", f"boost software {_LICENSE}"),
    ("zlib", "zlib license|licence", f"zlib(?: libpng)? {_LICENSE}"),
    ("libpng", "libpng license|licence", f"libpng {_LICENSE}"),
    (
        "psf",
        "python|psf license|licence",
        f"(?:python software foundation|psf) {_LICENSE}",
    ),
    ("php", "php license|licence", f"the php {_LICENSE}"),
    ("ruby", "ruby license|licence", f"ruby(?: s)? {_LICENSE}"),
    ("vim", "vim license|licence", f"vim {_LICENSE}"),
    ("curl", "curl license|licence", f"curl {_LICENSE}"),
    ("postgresql", "postgresql license|licence", f"postgresql {_LICENSE}"),
    ("openssl", "openssl|ssleay license|licence", f"(?:openssl|ssleay) {_LICENSE}"),
    ("oldap", "openldap public", f"openldap public {_LICENSE}"),
    ("ncsa", "ncsa license|licence", f"ncsa(?: open source)? {_LICENSE}"),
    ("upl", "universal permissive", f"universal permissive {_LICENSE}"),
    ("blueoak", "blue oak model", f"blue oak model {_LICENSE}"),
    (
        "mulanpsl",
        "mulan permissive|psl",
        f"mulan (?:permissive software {_LICENSE}|psl)",
    ),
    ("zpl", "zope public", f"zope public {_LICENSE}"),
    ("qpl", "q public license|licence", f"q public {_LICENSE}"),
    ("lppl", "latex project public", f"latex project public {_LICENSE}"),
    ("lpl", "lucent public", f"lucent public {_LICENSE}"),
    ("erlpl", "erlang public", f"erlang public {_LICENSE}"),
    ("rpl", "reciprocal public", f"reciprocal public {_LICENSE}"),
    ("efl", "eiffel forum", f"eiffel forum {_LICENSE}"),
    ("nasa", "nasa source agreement", "nasa open source agreement"),
    ("sleepycat", "sleepycat", f"sleepycat(?: public)? {_LICENSE}"),
    ("ftl", "freetype license|licence", f"freetype(?: project)? {_LICENSE}"),
    ("icu", "icu license|licence", f"icu {_LICENSE}"),
    ("unicode", "unicode license|licence", f"unicode(?: inc)? {_LICENSE}"),
    (
        "w3c",
        "w3c license|licence",
        f"w3c (?:software|document)(?: and document)?(?: notice and)? {_LICENSE}",
    ),
    ("ofl", "open font license|licence", f"(?:sil )?open font {_LICENSE}"),
    ("ufl", "ubuntu font", f"ubuntu font {_LICENSE}"),
    ("ipa", "ipa font", f"ipa font {_LICENSE}"),
    ("cern-ohl", "cern hardware|ohl", f"cern (?:open hardware {_LICENSE}|ohl)"),
    ("unlicense", "unlicense", "the unlicense|unlicense org"),
    (
        "wtfpl",
        "want public license|licence",
        rf"do what the \S+ you want to public {_LICENSE}",
    ),
    ("beerware", "beer|beerware license|licence", f"beer ?ware {_LICENSE}"),
    ("sspl", "server side license|licence", f"server side public {_LICENSE}"),
    ("busl", "business source license|licence", f"business source {_LICENSE}"),
    ("elastic", "elastic license|licence", f"elastic {_LICENSE}"),
    ("fsl", "functional source license|licence", f"functional source {_LICENSE}"),
    ("commons-clause", "commons clause", "commons clause"),
    ("polyform-noncommercial", "polyform noncommercial", "polyform noncommercial"),
    ("polyform-small-business", "polyform small", "polyform small business"),
    ("hippocratic", "hippocratic license|licence", f"hippocratic {_LICENSE}"),
    ("parity", "parity public", f"parity public {_LICENSE}"),
    (
        "prosperity",
        "prosperity public license|licence",
        f"prosperity public {_LICENSE}",
    ),
    ("openrail", "openrail|rail", "openrail|open rail m"),
    ("odbl", "open database license|licence", f"open database {_LICENSE}"),
    ("odc-by", "data commons attribution", "open data commons attribution"),
    ("pddl", "domain dedication", f"public domain dedication and {_LICENSE}"),
    (
        "cdla-permissive",
        "community data permissive",
        f"community data {_LICENSE} agreement permissive",
    ),
    (
        "cdla-sharing",
        "community agreement sharing",
        f"community data {_LICENSE} agreement sharing",
    ),
    ("ogl-uk", "open government license|licence", f"open government {_LICENSE}"),
    (
        "ogl-canada",
        "government canada license|licence",
        f"open government {_LICENSE} canada",
    ),
    ("etalab", "licence ouverte", "licence ouverte"),
    ("dl-de", "datenlizenz", "datenlizenz deutschland"),
    ("iodl", "italian open data", f"italian open data {_LICENSE}"),
    (
        "open-parliament",
        "open parliament license|licence",
        f"open parliament {_LICENSE}",
    ),
    ("nlod", "norwegian licence", "norwegian licence for open government data"),
    ("opubl", "open publication license|licence", f"open publication {_LICENSE}"),
    (
        "open-game",
        "open game|gaming license|licence",
        f"open (?:game|gaming) {_LICENSE}",
    ),
    ("lal", "art libre|free license|licence", f"licence art libre|free art {_LICENSE}"),
    ("cc0-1.0", "cc0|zero", "(?:creative commons |cc )zero|cc0"),
    ("cc0-1.0", "creativecommons zero", "creativecommons org publicdomain zero"),
    ("public-domain", "creativecommons mark", "creativecommons org publicdomain mark"),
    (
        "public-domain",
        "public domain",
        "(?:released|placed|dedicated|work is) (?:in|into|to) the public domain",
    ),
    (
        "public-domain",
        "public domain mark|dedication",
        "public domain (?:mark|dedication)",
    ),
    ("public-domain", "gemeinfrei", "(?:ist|sind) gemeinfrei"),
    ("public-domain", "domaine public", "(?:est|sont) dans le domaine public"),
    ("public-domain", "dominio público", "(?:es de|está en el) dominio público"),
    ("proprietary", "rights reserved", "all rights reserved"),
    ("proprietary", "rechte vorbehalten", "alle rechte vorbehalten"),
    ("proprietary", "droits réservés|reserves", "tous droits (?:réservés|reserves)"),
    (
        "proprietary",
        "derechos reservados",
        "todos los derechos reservados|reservados todos los derechos",
    ),
    ("proprietary", "diritti riservati", "tutti i diritti(?: sono)? riservati"),
    ("proprietary", "direitos reservados", "todos os direitos reservados"),
    ("proprietary", "rechten voorbehouden", "alle rechten voorbehouden"),
    ("proprietary", "prawa zastrzeżone", "wszelkie prawa zastrzeżone"),
    ("proprietary", "rättigheter förbehållna", "alla rättigheter förbehållna"),
    ("proprietary", "rettigheder forbeholdes", "alle rettigheder forbeholdes"),
    (
        "proprietary",
        "rettigheter forbeholdt|reservert",
        "alle rettigheter (?:forbeholdt|reservert)",
    ),
    ("proprietary", "oikeudet pidätetään", "kaikki oikeudet pidätetään"),
    ("proprietary", "práva vyhrazena", "všechna práva vyhrazena"),
    ("proprietary", "jog fenntartva", "minden jog fenntartva"),
    ("proprietary", "drepturile rezervate", "toate drepturile(?: sunt)? rezervate"),
    ("proprietary", "hakları saklıdır", "tüm hakları saklıdır"),
    ("proprietary", "cipta dilindungi", "hak cipta dilindungi"),
    ("proprietary", "права защищены", "[Вв]се права защищены"),
    (
        "proprietary",
        "proprietary confidential",
        "proprietary and confidential|confidential and proprietary",
    ),
    ("proprietary", "end user agreement", f"end user {_LICENSE} agreement"),
    (
        "non-commercial",
        "commercial|noncommercial only",
        "for (?:personal )?non ?commercial (?:use|purposes) only",
    ),
    (
        "no-data-mining",
        "mining prohibited|reserved",
        "text and data mining ... (?:is|are) (?:prohibited|reserved)",
    ),
    (
        "research-only",
        "research|academic only",
        "for (?:research|academic) (?:use|purposes) only",
    ),
)

_MENTION_RULES = _make_rules(
    Priority.MENTION,
    ("gpl", "gpl", "gpl"),
    ("lgpl", "lgpl", "lgpl"),
    ("agpl", "agpl", "agpl"),
    ("gfdl", "gfdl", "gfdl"),
    ("cddl", "cddl", "cddl"),
    ("eupl", "eupl", "eupl"),
    ("cecill", "cecill", "cecill"),
    ("odbl", "odbl", "odbl"),
    ("sspl", "sspl", "sspl"),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("creative-commons", "creative commons", "creative commons"),
    ("creative-commons", "some rights reserved", "some rights reserved"),
)

# Versioned licence families: label, keywords, name pattern and versions.
_FAMILIES = (
    (
        "apache",
        "apache",
        f"apache(?: software)? {_LICENSE}|apache org licenses license",
        "1.0 1.1 2.0",
    ),
    ("mpl", "mozilla|mpl", f"mozilla public {_LICENSE}|mpl", "1.0 1.1 2.0"),
    ("epl", "eclipse|epl", f"eclipse public {_LICENSE}|epl", "1.0 2.0"),
    (
        "cddl",
        "distribution|cddl",
        f"common development and distribution {_LICENSE}|cddl",
        "1.0 1.1",
    ),
    ("eupl", "european|eupl", f"european union public {_LICENSE}|eupl", "1.0 1.1 1.2"),
    ("cecill", "cecill", "cecill", "1.1 2.0 2.1"),
    (
        "osl",
        "open software license|licence",
        f"open software {_LICENSE}",
        "1.0 2.0 2.1 3.0",
    ),
    ("afl", "academic license|licence", f"academic free {_LICENSE}", "2.0 2.1 3.0"),
    (
        "ecl",
        "educational license|licence",
        f"educational community {_LICENSE}",
        "1.0 2.0",
    ),
    ("artistic", "artistic license|licence", f"artistic {_LICENSE}", "1.0 2.0"),
    ("apsl", "apple license|licence", f"apple public source {_LICENSE}", "1.2 2.0"),
    ("lppl", "latex|lppl", f"latex project public {_LICENSE}|lppl", "1.2 1.3c"),
    ("ofl", "font license|licence", f"(?:sil )?open font {_LICENSE}", "1.0 1.1"),
    (
        "gfdl",
        "documentation|gfdl",
        f"(?:gnu )?free documentation {_LICENSE}|gfdl",
        "1.1 1.2 1.3",
    ),
    ("zpl", "zope|zpl", f"zope public {_LICENSE}|zpl", "2.0 2.1"),
    (
        "ogl-uk",
        "government license|licence",
        f"open government {_LICENSE}",
        "1.0 2.0 3.0",
    ),
)
# GNU licence families, which also have "or later" variants.
_GNU_FAMILIES = (
    ("gpl", "general|gpl", _GPL, "1.0 2.0 3.0"),
    (
        "lgpl",
        "lesser|library|lgpl",
        f"(?:gnu )?(?:(?:lesser|library) {_GPL}|lgpl)",
        "2.0 2.1 3.0",
    ),
    ("agpl", "affero|agpl", f"(?:gnu )?(?:affero {_GPL}|agpl)", "1.0 3.0"),
)
# Creative Commons licence elements, combinations and versions.
_CC_ELEMENTS = {
    "by": "attribution",
    "nc": "non ?commercial",
    "nd": "no ?deriv(?:s|atives|ative works)",
    "sa": "share ?alike",
}
_CC_COMBINATIONS = ("by", "by sa", "by nd", "by nc", "by nc sa", "by nc nd")
_CC_VERSIONS = ("1.0", "2.0", "2.5", "3.0", "4.0")


def _build_versioned_name_rules() -> list[LicenseRule]:
    specs = []
    for family in (*_FAMILIES, *_GNU_FAMILIES):
        label, keywords, name, versions = family
        for version in versions.split():
            prefilter = keywords
            pattern = f"(?:{name}){_version(version)}"
            if keywords.endswith(f"|{label}"):
                # An abbreviation and its version can form a single token, as in "GPLv3".
                prefilter = f"{prefilter}|{label}v{version[0]}"
                pattern = f"(?:{pattern}|{label}{_version(version, 'v')})"
            specs.append((f"{label}-{version}", prefilter, pattern))
            if family in _GNU_FAMILIES:
                specs.append(
                    (f"{label}-{version}-or-later", prefilter, pattern + _OR_LATER)
                )
    return _make_rules(Priority.VERSIONED_NAME, *specs)


def _build_creative_commons_rules() -> list[LicenseRule]:
    rules = []
    keywords = "cc|commons|creativecommons by|attribution"
    for code in _CC_COMBINATIONS:
        label = f"cc-{code.replace(' ', '-')}"
        full_name = " ".join(_CC_ELEMENTS[element] for element in code.split())
        name = f"(?:cc|creative commons|creativecommons org licenses) (?:{code}|{full_name})"
        rules.append(LicenseRule(Priority.NAME, label, keywords, name))
        for version in _CC_VERSIONS:
            rules.append(
                LicenseRule(
                    Priority.VERSIONED_NAME,
                    f"{label}-{version}",
                    keywords,
                    name + _version(version),
                )
            )
    return rules


def _build_spdx_rules(labels: list[str]) -> list[LicenseRule]:
    """Build a rule matching the machine-readable "SPDX-License-Identifier: ..." tag for each label."""
    normalised = {label: label.replace("-", " ").replace(".", " ") for label in labels}
    specs = (
        (label, f"spdx {words}", f"spdx license identifier {words}")
        for label, words in normalised.items()
    )
    return _make_rules(Priority.TAG, *specs)


_TEXT_RULES = [
    *_PASSAGE_RULES,
    *_build_versioned_name_rules(),
    *_build_creative_commons_rules(),
    *_NAME_RULES,
    *BASE_RULES,
    *_MENTION_RULES,
]

RULES = (
    *_DENIAL_RULES,
    *_build_spdx_rules([rule.label for rule in _TEXT_RULES]),
    *_TEXT_RULES,
)
"""All detection rules. If two detections have the same span and priority, the earlier rule takes precedence."""
