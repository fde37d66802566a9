"""License signature rules: what a notice looks like, written over normalised words.

Patterns match lower-case words with single spaces between them; punctuation is already a
space, so ``Apache-2.0`` reads ``apache 2 0``. Each license is written once with its names;
the ordered rules follow from putting every license into every kind of statement.
"""

from __future__ import annotations

# Label, keyword that any statement of it must contain, pattern of its names.
LICENSES = [
    ("agpl-3.0", "affero", r"(?:gnu )?affero general public license(?: version)?(?: v?3(?: 0)?)?"),
    ("agpl-3.0", "agpl", r"agpl(?: v?3(?: 0)?)?(?: only| or later)?"),
    ("lgpl-2.1", "lesser", r"(?:gnu )?lesser general public license(?: version)? v?2(?: 1)?"),
    ("lgpl-3.0", "lesser", r"(?:gnu )?lesser general public license(?: version)? v?3(?: 0)?"),
    ("lgpl", "lesser", r"(?:gnu )?lesser general public license"),
    ("lgpl", "lgpl", r"lgpl(?: v?[23](?: [01])?)?(?: only| or later)?"),
    ("gpl-2.0", "general public", r"(?:gnu )?general public license(?: version)? v?2(?: 0)?"),
    ("gpl-3.0", "general public", r"(?:gnu )?general public license(?: version)? v?3(?: 0)?"),
    ("gpl", "general public", r"(?:gnu )?general public license"),
    ("gpl-2.0", "gpl", r"gpl ?v?2(?: 0)?(?: only| or later)?"),
    ("gpl-3.0", "gpl", r"gpl ?v?3(?: 0)?(?: only| or later)?"),
    ("apache-2.0", "apache", r"apache(?: software)?(?: license)?(?: version)? v?2(?: 0)?(?: license)?"),
    ("apache-1.1", "apache", r"apache(?: software)? license(?: version)? v?1 1"),
    ("apache", "apache", r"apache(?: software)? license"),
    ("mit", "mit", r"mit(?: expat)? license"),
    ("mit", "expat", r"expat license"),
    ("mit-0", "no attribution", r"mit no attribution(?: license)?"),
    ("bsd-2-clause", "bsd", r"(?:simplified|2 clause|two clause|freebsd) bsd(?: license)?|bsd (?:2|two) clause(?: license)?"),
    ("bsd-3-clause", "bsd", r"(?:new|modified|revised|3 clause|three clause) bsd(?: license)?|bsd (?:3|three) clause(?: license)?"),
    ("bsd-4-clause", "bsd", r"(?:original|4 clause|four clause) bsd(?: license)?|bsd (?:4|four) clause(?: license)?"),
    ("bsd", "bsd", r"bsd(?: style)? license"),
    ("isc", "isc", r"isc license"),
    ("zlib", "zlib", r"zlib(?: libpng)? license"),
    ("mpl-2.0", "mozilla", r"mozilla public license(?: version)?(?: v?2(?: 0)?)?"),
    ("mpl-2.0", "mpl", r"mpl v?2(?: 0)?"),
    ("epl-2.0", "eclipse", r"eclipse public license(?: version)?(?: v?[12](?: 0)?)?"),
    ("cddl-1.0", "common development", r"common development and distribution license(?: version)?(?: 1 [01])?"),
    ("eupl-1.2", "european union", r"european union public licen[cs]e(?: v?1 [12])?"),
    ("artistic-2.0", "artistic", r"artistic license(?: version)?(?: 2(?: 0)?)?"),
    ("bsl-1.0", "boost", r"boost software license(?: version)?(?: 1 0)?"),
    ("unlicense", "unlicense", r"(?:the )?unlicense"),
    ("wtfpl", "what the fuck", r"do what the fuck you want to public license"),
    ("ofl-1.1", "open font", r"(?:sil )?open font license(?: version)?(?: 1 1)?"),
    ("gfdl", "free documentation", r"(?:gnu )?free documentation license(?: version)?(?: 1 [123])?"),
    ("odbl-1.0", "open database", r"open (?:data commons open )?database license(?: v?1 0)?"),
    ("ms-pl", "microsoft", r"microsoft public license"),
    ("python-2.0", "python", r"python software foundation license(?: version)?(?: 2)?"),
    ("cc0-1.0", "cc0", r"(?:creative commons )?cc0(?: 1 0)?(?: universal)?"),
    ("cc-by-nc-nd", "nc nd", r"cc by nc nd(?: [1-4] 0)?"),
    ("cc-by-nc-sa", "nc sa", r"cc by nc sa(?: [1-4] 0)?"),
    ("cc-by-nc", "by nc", r"cc by nc(?: [1-4] 0)?"),
    ("cc-by-nd", "by nd", r"cc by nd(?: [1-4] 0)?"),
    ("cc-by-sa", "by sa", r"cc by sa(?: [1-4] 0)?"),
    ("cc-by-4.0", "cc by", r"cc by 4 0"),
    ("cc-by", "cc by", r"cc by(?: [1-3] [05])?"),
    ("cc-by-nc-nd", "noderivat", r"(?:creative commons )?attribution noncommercial noderivat\w+"),
    ("cc-by-nc-sa", "noncommercial", r"(?:creative commons )?attribution noncommercial sharealike"),
    ("cc-by-nc", "noncommercial", r"(?:creative commons )?attribution noncommercial"),
    ("cc-by-sa", "sharealike", r"(?:creative commons )?attribution share ?alike"),
    ("cc-by", "creative commons", r"creative commons attribution(?: [1-4] 0)?(?: international| unported)?"),
    ("public-domain", "public domain", r"public domain(?: dedication| mark)?"),
]

# Priority (1 is strongest), confidence, and the words around a license's name. Weaker
# kinds of statement come later, so a grant hides a bare mention inside it.
STATEMENTS = [
    (1, 1.0, r"spdx license identifier (?:{name})"),
    (1, 1.0, r"(?:is |are |be )?(?:re ?)?(?:licensed|released|distributed|available|published|dedicated)"
             r" (?:under|to|in|into) (?:the )?(?:terms of )?(?:the )?(?:{name})"),
    (1, 0.95, r"(?:under|subject to|governed by) the (?:terms|conditions)(?: and conditions)? of (?:the )?(?:{name})"),
    (2, 0.9, r"(?:licen[cs]e|copying) (?:is )?(?:the )?(?:{name})"),
    (2, 0.9, r"see (?:the )?(?:{name}) for (?:more )?details"),
    (3, 0.7, r"(?:{name})"),
]

# Label, keyword, priority, confidence and pattern of notices that name no license.
NOTICES = [
    ("mit", "permission is hereby granted", 1, 1.0,
     r"permission is hereby granted free of charge to any person obtaining a copy(?: of this software)?"),
    ("isc", "permission to use copy", 1, 1.0,
     r"permission to use copy modify and (?:or )?distribute this software for any purpose"),
    ("bsd", "redistribution and use", 1, 1.0,
     r"redistribution and use in source and binary forms with or without modification are permitted"),
    ("zlib", "provided as is", 1, 0.9, r"this software is provided as is without any express or implied warranty"),
    ("unlicense", "unencumbered", 1, 1.0, r"free and unencumbered software released into the public domain"),
    ("proprietary", "rights reserved", 3, 0.5, r"all rights reserved"),
    ("proprietary", "proprietary", 2, 0.8, r"proprietary and confidential"),
]


def signature_rules() -> list[tuple[str, str, int, float, str]]:
    """All rules in order: ``(label, keyword, priority, confidence, pattern)``."""
    stated = [
        (label, keyword, priority, confidence, statement.format(name=name))
        for priority, confidence, statement in STATEMENTS
        for label, keyword, name in LICENSES
    ]
    return NOTICES + stated
