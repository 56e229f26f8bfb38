"""Signature rules for detecting license statements.

A signature is a regular expression over a text's lower-cased words, joined by single spaces, so
`CC BY-NC 4.0` becomes `cc by nc 4 0`. One word present in every match is written in upper case as
the rule's keyword: the rule only runs on texts that contain it. `_` matches any single word.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from enum import IntEnum

_KEYWORD = re.compile(r"[0-9]*[A-Z][A-Z0-9]*")


class Priority(IntEnum):
    """Match specificity. A match suppresses those of equal or lower priority within its span."""

    MENTION = 1
    NAME = 2
    VERSION = 3
    WORDING = 4


@dataclass(frozen=True)
class Rule:
    """A detection rule that maps a `signature` to a license `label`."""

    label: str
    signature: str
    priority: int = Priority.NAME

    def __post_init__(self) -> None:
        if len(_KEYWORD.findall(self.signature)) != 1:
            raise ValueError(f"Write exactly one word in capitals: {self.signature}")

    @property
    def keyword(self) -> str:
        return _KEYWORD.search(self.signature).group().lower()

    def pattern(self, separator_pattern: str, word_pattern: str) -> str:
        """Build the rule's regex from the patterns for a word separator and a wildcard word."""
        return (
            self.signature.lower()
            .replace(" ", separator_pattern)
            .replace("_", word_pattern)
        )


def _parse_rules(priority: Priority, table: str) -> tuple[Rule, ...]:
    return tuple(
        Rule(*line.split(maxsplit=1), priority) for line in table.strip().splitlines()
    )


# Excerpts from license texts and standard notices.
_WORDINGS = """
0bsd            distribute this software for any purpose with or without FEE is hereby granted the software is provided
agpl-3.0        specifically designed to ensure COOPERATION with the community in the case of network server software
agpl-3.0        remote network INTERACTION use with the gnu general public license
apache-1.1      the end user documentation included with the REDISTRIBUTION if any must include the following acknowledge?ment
apache-2.0      you may not use this file except in COMPLIANCE with the license you may obtain a copy of the license at https? www apache org
apache-2.0      licensed to the apache software foundation ASF under one or more contributor license agreements
artistic-1.0    the copyright holder maintains some SEMBLANCE of artistic control
beerware        you think this stuff is worth it you can buy me a BEER in return
bsd             REDISTRIBUTION and use in source and binary forms with or without modification are permitted
bsd             REDISTRIBUTIONS of source code must retain the above copyright notice
bsd             REDISTRIBUTIONS in binary form must reproduce the above copyright notice
bsd-3-clause    neither the name of( _){1,12} may be used to ENDORSE or promote products
bsd-4-clause    all advertising materials MENTIONING features or use of this software must display
bsl-1.0         solely in the form of machine EXECUTABLE object code generated by a source language processor
busl-1.1        effective on the change date or the fourth ANNIVERSARY of the first publicly available distribution
cc0-1.0         (has|have) WAIVED all copyright and related or neighbou?ring rights
cc0-1.0         dedicated all copyright and related and NEIGHBORING rights to this software to the public domain
cddl            when distributing covered code include this CDDL header
elastic-2.0     you may not provide the software to third parties as a HOSTED or managed service
epl             the accompanying program is provided under the terms of this ECLIPSE public license
fsfap           are permitted in any medium without ROYALTY provided the copyright notice and this notice are preserved
fsful           the free software foundation gives UNLIMITED permission to copy
gfdl            with no INVARIANT sections (with )?no front cover texts and (with )?no back cover texts
gpl-2.0         the licenses for most software are designed to take away your FREEDOM to share and change it
gpl-3.0         the gnu general public license is a free COPYLEFT license for software and other kinds of works
hpnd            not be used in advertising or publicity PERTAINING to distribution of the software
ijg             based in part on the work of the independent JPEG group
isc             distribute this software for any purpose with or without FEE is hereby granted provided that
json            the software shall be used for good not EVIL
libpng          the PNG reference library is supplied as is
lppl            this work has the LPPL maintenance status
mit             permission is HEREBY granted free of charge to any person obtaining a copy of this software
mit             shall be included in all copies or SUBSTANTIAL portions of the software
mpl-1.1         the initial DEVELOPER of the original code is
mpl-2.0         if a copy of the MPL was not distributed with this file
ncsa            to deal with the software without RESTRICTION including without limitation
ofl-1.1         neither the FONT software nor any of its individual components
openssl         includes software developed by the OPENSSL project
postgresql      for any purpose without FEE and without a written agreement is hereby granted
proprietary     UNAUTHORIZED copying of this file via any medium is strictly prohibited
public-domain   the author DISCLAIMS copyright to this source code
public-domain   work of the (united states|u s|us)( federal)? GOVERNMENT and is not subject to copyright
reserved        no part of this (publication|book|work|document|website) may be REPRODUCED
reserved        may not be published broadcast REWRITTEN or redistributed
unlicense       this is free and UNENCUMBERED software released into the public domain
vim             VIM is charityware
x11             the name of the x CONSORTIUM shall not be used in advertising
zlib            the origin of this software must not be MISREPRESENTED
zlib            altered source versions must be PLAINLY marked as such
"""

# Versioned license names, identifiers and URLs.
_VERSIONS = r"""
afl-2.1         ACADEMIC free licen[cs]e (version |v ?)?2 1
afl-3.0         ACADEMIC free licen[cs]e (afl )?(version |v ?)?3 0
agpl-3.0        (gnu )?AFFERO (general public licen[cs]e|gpl) (version |v ?)?3( 0)?
agpl-3.0        (gnu )?AFFERO general public license as published by the free software foundation (either )?version 3
agpl-3.0        AGPL (version |v ?)?3( 0)?
agpl-3.0        AGPLV3
apache-1.1      APACHE (software )?(licen[cs]e )?(version |v ?)?1 1
apache-2.0      APACHE (software )?licen[cs]e (version |v ?)?2( 0)?
apache-2.0      APACHE 2( 0)? licen[cs]ed?
apache-2.0      (spdx license identifier|licen[cs]e|under|under the) APACHE 2 0
apache-2.0      APACHE org licenses license 2 0
apsl-2.0        APPLE public source licen[cs]e (version |v ?)?2 0
artistic-1.0    ARTISTIC licen[cs]e (version |v ?)?1 0
artistic-2.0    ARTISTIC (licen[cs]e )?(version |v ?)?2 0
bsd-2-clause    BSD (2|two) clause( simplified)?( licen[cs]e)?
bsd-2-clause    (2 clause|two clause|simplified) BSD( licen[cs]e)?
bsd-3-clause    BSD (3|three) clause( licen[cs]e)?
bsd-3-clause    (3 clause|three clause|new|revised|modified) BSD licen[cs]e
bsd-3-clause-clear  BSD 3 clause clear( licen[cs]e)?
bsd-4-clause    BSD (4|four) clause( licen[cs]e)?
bsd-4-clause    (4 clause|four clause|original) BSD licen[cs]e
bsl-1.0         BOOST software licen[cs]e (version |v ?)?1 0
bsl-1.0         BOOST org license 1 0 txt
busl-1.1        BUSINESS source licen[cs]e (version |v ?)?1 1
cc-by-2.0       CC by 2 0
cc-by-2.5       CC by 2 5
cc-by-3.0       CC by 3 0
cc-by-3.0       (creative commons )?ATTRIBUTION 3 0( unported)?
cc-by-3.0       CREATIVECOMMONS org licenses by 3 0
cc-by-4.0       CC by 4 0
cc-by-4.0       (creative commons )?ATTRIBUTION 4 0( international)?
cc-by-4.0       CREATIVECOMMONS org licenses by 4 0
cc-by-nc-3.0    CC by nc 3 0
cc-by-nc-3.0    (creative commons )?ATTRIBUTION non ?commercial 3 0
cc-by-nc-4.0    CC by nc 4 0
cc-by-nc-4.0    (creative commons )?ATTRIBUTION non ?commercial 4 0
cc-by-nc-4.0    CREATIVECOMMONS org licenses by nc 4 0
cc-by-nc-nd-3.0 CC by nc nd 3 0
cc-by-nc-nd-3.0 (creative commons )?ATTRIBUTION non ?commercial no ?deriv(s|atives) 3 0
cc-by-nc-nd-4.0 CC by nc nd 4 0
cc-by-nc-nd-4.0 (creative commons )?ATTRIBUTION non ?commercial no ?deriv(s|atives) 4 0
cc-by-nc-nd-4.0 CREATIVECOMMONS org licenses by nc nd 4 0
cc-by-nc-sa-3.0 CC by nc sa 3 0
cc-by-nc-sa-3.0 (creative commons )?ATTRIBUTION non ?commercial share ?alike 3 0
cc-by-nc-sa-4.0 CC by nc sa 4 0
cc-by-nc-sa-4.0 (creative commons )?ATTRIBUTION non ?commercial share ?alike 4 0
cc-by-nc-sa-4.0 CREATIVECOMMONS org licenses by nc sa 4 0
cc-by-nd-3.0    CC by nd 3 0
cc-by-nd-4.0    CC by nd 4 0
cc-by-nd-4.0    (creative commons )?ATTRIBUTION no ?deriv(s|atives) 4 0
cc-by-nd-4.0    CREATIVECOMMONS org licenses by nd 4 0
cc-by-sa-2.0    CC by sa 2 0
cc-by-sa-2.5    CC by sa 2 5
cc-by-sa-3.0    CC by sa 3 0
cc-by-sa-3.0    (creative commons )?ATTRIBUTION share ?alike (license )?3 0
cc-by-sa-3.0    CREATIVECOMMONS org licenses by sa 3 0
cc-by-sa-4.0    CC by sa 4 0
cc-by-sa-4.0    (creative commons )?ATTRIBUTION share ?alike (license )?4 0
cc-by-sa-4.0    CREATIVECOMMONS org licenses by sa 4 0
cc0-1.0         CC0 1 0( universal)?( public domain dedication)?
cc0-1.0         CREATIVECOMMONS org publicdomain zero 1 0
cddl-1.0        common development and DISTRIBUTION licen[cs]e (cddl )?(version |v ?)?1 0
cddl-1.0        CDDL (version |v ?)?1 0
cddl-1.1        CDDL (version |v ?)?1 1
cdla-permissive-2.0 CDLA permissive 2 0
cdla-sharing-1.0    CDLA sharing 1 0
cecill-2.1      CECILL (version |v ?)?2 1
cpl-1.0         COMMON public licen[cs]e (version |v ?)?1 0
ecl-2.0         EDUCATIONAL community licen[cs]e (version |v ?)?2 0
elastic-2.0     ELASTIC licen[cs]e (version |v ?)?2( 0)?
epl-1.0         ECLIPSE public licen[cs]e (version |v ?)?1 0
epl-1.0         EPL (v10|1 0)
epl-2.0         ECLIPSE public licen[cs]e (version |v ?)?2 0
epl-2.0         EPL (v20|2 0)
eupl-1.1        EUPL (version |v ?)?1 1
eupl-1.2        EUPL (version |v ?)?1 2
gfdl-1.2        GNU free documentation licen[cs]e (version |v ?)?1 2
gfdl-1.3        GNU free documentation licen[cs]e (version |v ?)?1 3
gfdl-1.3        GFDL (version |v ?)?1 3
gpl-1.0         (gnu )?GENERAL public licen[cs]e (version |v ?)1
gpl-2.0         (gnu )?GENERAL public licen[cs]e (gpl )?(version |v ?)?2( 0)?
gpl-2.0         GNU general public license as published by the free software foundation (either )?version 2
gpl-2.0         version 2 of the GNU general public licen[cs]e
gpl-2.0         (gnu )?GPL (version |v ?)?2( 0)?
gpl-2.0         GPLV2
gpl-3.0         (gnu )?GENERAL public licen[cs]e (gpl )?(version |v ?)?3( 0)?
gpl-3.0         GNU general public license as published by the free software foundation (either )?version 3
gpl-3.0         version 3 of the GNU general public licen[cs]e
gpl-3.0         (gnu )?GPL (version |v ?)?3( 0)?
gpl-3.0         GPLV3
lgpl-2.0        (gnu )?LIBRARY general public licen[cs]e (version |v ?)?2( 0)?
lgpl-2.1        (gnu )?LESSER (general public licen[cs]e|gpl) (version |v ?)?2 1
lgpl-2.1        (gnu )?LESSER general public license as published by the free software foundation (either )?version 2 1
lgpl-2.1        LGPL (version |v ?)?2 1
lgpl-2.1        LGPLV2 1
lgpl-3.0        (gnu )?LESSER (general public licen[cs]e|gpl) (version |v ?)?3( 0)?
lgpl-3.0        (gnu )?LESSER general public license as published by the free software foundation (either )?version 3
lgpl-3.0        LGPL (version |v ?)?3( 0)?
lgpl-3.0        LGPLV3
lppl-1.3        LATEX project public licen[cs]e (either )?(version |v ?)?1 3[abc]?
mit             spdx license identifier MIT
mit             OPENSOURCE org licenses? mit
mit-0           (spdx license identifier|licen[cs]e) MIT 0
mit-0           MIT no attribution( licen[cs]e)?
mpl-1.1         MOZILLA public licen[cs]e (version |v ?)?1 1
mpl-1.1         MPL (version |v ?)?1 1
mpl-2.0         MOZILLA public licen[cs]e (version |v ?)?2 0
mpl-2.0         MPL (version |v ?)?2 0
mulanpsl-2.0    MULAN (psl|permissive software licen[cs]e) (version |v ?)?2
odbl-1.0        (open database licen[cs]e )?ODBL (version |v ?)?1 0
ofl-1.1         (sil )?open FONT licen[cs]e (version |v ?)?1 1
ofl-1.1         OFL 1 1
ogl-uk-3.0      open GOVERNMENT licen[cs]e (version |v ?)?3( 0)?
osl-3.0         open SOFTWARE licen[cs]e (osl )?(version |v ?)?3 0
python-2.0      PYTHON software foundation licen[cs]e (version |v ?)?2
sspl-1.0        SERVER side public licen[cs]e (version |v ?)?1
upl-1.0         universal PERMISSIVE licen[cs]e (upl )?(version |v ?)?1 0
zpl-2.1         ZOPE public licen[cs]e (zpl )?(version |v ?)?2 1
"""

# License names without a version.
_NAMES = """
0bsd            0BSD
0bsd            zero clause BSD( licen[cs]e)?
afl             ACADEMIC free licen[cs]e
agpl            (gnu )?AFFERO (general public licen[cs]e|gpl)
agpl            AGPL
apache          APACHE (software )?licen[cs]ed?
artistic        ARTISTIC licen[cs]e (file|terms|which comes with)
artistic        under the same terms as (the )?PERL( 5)?( programming language system)? itself
beerware        BEER ware licen[cs]e
bsd             BSD (style |like )?licen[cs]ed?
bsl             BOOST software licen[cs]e
busl            BUSINESS source licen[cs]e
cc-by           creative commons ATTRIBUTION
cc-by           creative commons NAMENSNENNUNG
cc-by           creative COMMONS (reconocimiento|atribución|paternité)
cc-by-nc        CC by nc
cc-by-nc        creative commons ATTRIBUTION non ?commercial
cc-by-nc-nd     CC by nc nd
cc-by-nc-nd     creative commons ATTRIBUTION non ?commercial no ?deriv(s|atives)
cc-by-nc-sa     CC by nc sa
cc-by-nc-sa     creative commons ATTRIBUTION non ?commercial share ?alike
cc-by-nd        CC by nd
cc-by-nd        creative commons ATTRIBUTION no ?deriv(s|atives)
cc-by-sa        CC by sa
cc-by-sa        creative commons ATTRIBUTION share ?alike
cc0-1.0         (creative commons )?CC0
cc0-1.0         creative COMMONS zero
cddl            common development and DISTRIBUTION licen[cs]e
cdla            COMMUNITY data licen[cs]e agreement
cecill          CECILL( [bc])?
epl             ECLIPSE public licen[cs]e
etalab          licence OUVERTE
eupl            EUROPEAN union public licen[cs]e
gfdl            GNU (free documentation licen[cs]e|fdl)
gfdl            GFDL
gpl             GNU (general public licen[cs]e|gpl|public licen[cs]e)
isc             ISC licen[cs]ed?
lgpl            (gnu )?LESSER (general public licen[cs]e|gpl)
lgpl            (gnu )?LIBRARY general public licen[cs]e
lgpl            LGPL
lppl            LATEX project public licen[cs]e
mit             MIT (style |expat |x11 )?(licen[cs]ed?|lizenz)
mit             (licen[cs]e|licencia|licen[cs]ed under( the)?) MIT
mit             EXPAT licen[cs]e
mpl             MOZILLA public licen[cs]e
ms-pl           MICROSOFT public licen[cs]e
ms-rl           microsoft RECIPROCAL licen[cs]e
ncsa            NCSA open source licen[cs]e
odbl            open DATABASE licen[cs]e
odbl            ODBL
odc-by          open data commons ATTRIBUTION licen[cs]e
ofl             open FONT licen[cs]e
ogl-uk          open GOVERNMENT licen[cs]e
openrail        OPENRAIL( m)?
pddl            public domain DEDICATION and licen[cs]e
polyform        POLYFORM (noncommercial|shield|strict|small business|perimeter)
postgresql      POSTGRESQL licen[cs]e
proprietary     PROPRIETARY and confidential
proprietary     confidential and PROPRIETARY
public-domain   (released|placed|dedicated) (in|into|to) the public DOMAIN
public-domain   public DOMAIN mark
python          PYTHON software foundation licen[cs]e
ruby            under the same terms as RUBY( itself)?
sspl            SERVER side public licen[cs]e
unicode         UNICODE (inc )?licen[cs]e( agreement)?
unlicense       UNLICENSE
w3c             W3C (software|document)( and document)?( notice and)? licen[cs]e
wtfpl           WTFPL
zlib            ZLIB( libpng)? licen[cs]e
"""

# The three most common license statements in crawled text.
_COMMON_PHRASES = """
cc-by           CC by
gpl             GENERAL public license
reserved        all rights RESERVED
"""

_MENTIONS = """
cc              creative COMMONS
cc              some rights RESERVED
gpl             GPL
non-commercial  for (personal (and |or )?)?non COMMERCIAL (use|purposes) only
public-domain   public DOMAIN
public-domain   GEMEINFREI
public-domain   DOMAINE public
public-domain   DOMINIO público
reserved        alle rechte VORBEHALTEN
reserved        tous DROITS réservés
reserved        todos los derechos RESERVADOS
reserved        todos os direitos RESERVADOS
reserved        tutti i diritti RISERVATI
reserved        alle rechten VOORBEHOUDEN
"""

COMMON_PHRASES = _parse_rules(Priority.MENTION, _COMMON_PHRASES)

RULES = (
    *_parse_rules(Priority.WORDING, _WORDINGS),
    *_parse_rules(Priority.VERSION, _VERSIONS),
    *_parse_rules(Priority.NAME, _NAMES),
    *COMMON_PHRASES,
    *_parse_rules(Priority.MENTION, _MENTIONS),
)
