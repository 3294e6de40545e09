"""License scan: which licenses a document names or grants.

Signature rules are regular expressions over the document's words (lower
case, one blank between words).  A rule is tried only in documents holding one
of its keywords.  Each has a priority by how explicit its form is; a detection
that lies inside another one of equal or higher priority is dropped, so
"cc by nc" does not also report "cc by".
"""

from __future__ import annotations

import re
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodgrid.llm.texts import fold_words, scanner

FOUND = ("n_words bigint, base array<struct<label:string,word:bigint>>, "
         "found array<struct<label:string,first:bigint,last:bigint,form:string>>, score double")

# Phrases every scan reports wherever their words stand in a row.
BASE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# label: how the license is named in running text, as patterns over words.
# "V" stands for an optional "version" or "v", "L" for license or licence.
NAMES = {
    "mit": [r"mit", r"expat", r"x11"],
    "mit-0": [r"mit no attribution", r"mit 0"],
    "apache-2": [r"apache(?: software)?(?: L)? V2(?: 0)?", r"asl 2 0", r"apache 2(?: 0)?"],
    "apache-1.1": [r"apache(?: software)?(?: L)? V1 1"],
    "gpl-1": [r"gnu general public L V1", r"gpl ?V1"],
    "gpl-2": [r"gnu general public L V2", r"gpl ?V2(?: 0)?", r"gplv2"],
    "gpl-3": [r"gnu general public L V3", r"gpl ?V3(?: 0)?", r"gplv3"],
    "gpl": [r"gnu general public L", r"gnu gpl"],
    "lgpl-2": [r"gnu library general public L V2", r"lgpl ?V2(?: 0)?"],
    "lgpl-2.1": [r"gnu lesser general public L V2 1", r"lgpl ?V2 1", r"lgplv2 1"],
    "lgpl-3": [r"gnu lesser general public L V3", r"lgpl ?V3(?: 0)?", r"lgplv3"],
    "lgpl": [r"gnu lesser general public L", r"gnu lgpl"],
    "agpl-3": [r"gnu affero general public L V3", r"agpl ?V3(?: 0)?", r"agplv3"],
    "agpl": [r"gnu affero general public L", r"gnu agpl"],
    "gfdl": [r"gnu free documentation L(?: V1 [123])?", r"gfdl"],
    "bsd-2": [r"bsd 2 clause", r"2 clause bsd", r"two clause bsd", r"simplified bsd", r"freebsd"],
    "bsd-3": [r"bsd 3 clause", r"3 clause bsd", r"three clause bsd", r"new bsd", r"modified bsd", r"revised bsd"],
    "bsd-4": [r"bsd 4 clause", r"4 clause bsd", r"original bsd"],
    "bsd-0": [r"0bsd", r"zero clause bsd", r"bsd zero clause"],
    "bsd": [r"bsd(?: style)?"],
    "mpl-1.1": [r"mozilla public L V1 1", r"mpl V1 1"],
    "mpl-2": [r"mozilla public L V2(?: 0)?", r"mpl V2(?: 0)?"],
    "mpl": [r"mozilla public L"],
    "epl-1": [r"eclipse public L V1(?: 0)?", r"epl V1(?: 0)?"],
    "epl-2": [r"eclipse public L V2(?: 0)?", r"epl V2(?: 0)?"],
    "edl": [r"eclipse distribution L(?: V1 0)?"],
    "cddl-1": [r"common development and distribution L(?: V1(?: 0)?)?", r"cddl(?: V1(?: 0)?)?"],
    "cpl-1": [r"common public L(?: V1 0)?"],
    "eupl-1.2": [r"european union public L(?: V1 2)?", r"eupl(?: V1 2)?"],
    "isc": [r"isc"],
    "zlib": [r"zlib(?: libpng)?"],
    "libpng": [r"libpng"],
    "boost-1": [r"boost software L(?: V1(?: 0)?)?", r"bsl 1 0"],
    "artistic-1": [r"artistic L V1(?: 0)?"],
    "artistic-2": [r"artistic L V2(?: 0)?"],
    "perl": [r"same terms as perl(?: itself)?"],
    "python-2": [r"python software foundation L(?: V2)?", r"psf"],
    "php-3": [r"php L(?: V3(?: 0?1)?)?"],
    "ruby": [r"ruby L"],
    "postgresql": [r"postgresql"],
    "openssl": [r"openssl"],
    "openldap": [r"openldap public L"],
    "ncsa": [r"university of illinois ncsa open source", r"uiuc ncsa"],
    "w3c": [r"w3c software(?: notice and)?"],
    "ms-pl": [r"microsoft public L", r"ms pl"],
    "ms-rl": [r"microsoft reciprocal L", r"ms rl"],
    "osl-3": [r"open software L V3(?: 0)?"],
    "afl-3": [r"academic free L V3(?: 0)?"],
    "ofl-1.1": [r"sil open font L(?: V1 1)?", r"open font L(?: V1 1)?"],
    "odbl-1": [r"open database L(?: V1 0)?", r"odbl"],
    "odc-by": [r"open data commons attribution"],
    "pddl": [r"public domain dedication and L"],
    "unlicense": [r"the unlicense", r"unlicense"],
    "wtfpl": [r"do what the fuck you want to public L", r"wtfpl"],
    "sspl-1": [r"server side public L", r"sspl"],
    "elastic-2": [r"elastic L(?: V2(?: 0)?)?"],
    "bsl-1.1": [r"business source L(?: V1 1)?"],
    "polyform-nc": [r"polyform noncommercial"],
    "openrail": [r"(?:creativeml |bigscience )?open ?rail(?: m)?"],
    "cc0": [r"cc0(?: 1 0)?", r"creative commons zero", r"cc zero"],
    "cc-by": [r"cc by(?: [1-4] [05])?", r"creative commons attribution"],
    "cc-by-sa": [r"cc by sa(?: [1-4] [05])?", r"creative commons attribution share ?alike"],
    "cc-by-nd": [r"cc by nd(?: [1-4] [05])?", r"creative commons attribution no ?deriv(?:ative)?s"],
    "cc-by-nc": [r"cc by nc(?: [1-4] [05])?", r"creative commons attribution non ?commercial"],
    "cc-by-nc-sa": [r"cc by nc sa(?: [1-4] [05])?",
                    r"creative commons attribution non ?commercial share ?alike"],
    "cc-by-nc-nd": [r"cc by nc nd(?: [1-4] [05])?",
                    r"creative commons attribution non ?commercial no ?deriv(?:ative)?s"],
    "public-domain": [r"(?:released|placed|dedicated) (?:in|into|to) the public domain"],
    "proprietary": [r"all rights reserved"],
}

# Web addresses of license texts, as words.
ADDRESSES = {
    "apache-2": r"apache org licenses license 2 0",
    "gpl-2": r"gnu org licenses (?:old licenses )?gpl 2 0",
    "gpl-3": r"gnu org licenses gpl(?: 3 0)?",
    "lgpl-3": r"gnu org licenses lgpl(?: 3 0)?",
    "agpl-3": r"gnu org licenses agpl(?: 3 0)?",
    "mpl-2": r"mozilla org mpl 2 0",
    "mit": r"opensource org licenses mit",
    "bsd-3": r"opensource org licenses bsd 3 clause",
    "cc0": r"creativecommons org publicdomain zero",
    "cc-by": r"creativecommons org licenses by [1-4]",
    "cc-by-sa": r"creativecommons org licenses by sa",
    "cc-by-nd": r"creativecommons org licenses by nd",
    "cc-by-nc": r"creativecommons org licenses by nc [1-4]",
    "cc-by-nc-sa": r"creativecommons org licenses by nc sa",
    "cc-by-nc-nd": r"creativecommons org licenses by nc nd",
}

# Opening words of license texts that are often pasted without their name.
TEXTS = {
    "mit": r"permission is hereby granted free of charge to any person obtaining a copy of this software",
    "isc": r"permission to use copy modify and or distribute this software for any purpose with or without fee",
    "bsd": r"redistribution and use in source and binary forms with or without modification are permitted",
    "zlib": r"this software is provided as is without any express or implied warranty in no event will the authors",
    "gpl": r"you can redistribute it and or modify it under the terms of the gnu general public license",
    "wtfpl": r"everyone is permitted to copy and distribute verbatim or modified copies of this license document "
             r"and changing it is allowed",
    "unlicense": r"this is free and unencumbered software released into the public domain",
}

# How a name can appear: words around it, priority, and confidence.
FORMS = {
    "tag": (r"spdx license identifier {}", 4, 1.0),
    "grant": (r"(?:licen[cs]ed|released|distributed|available|published|shared)"
              r"(?: (?:under|by|with))+(?: the)?(?: terms of the)? {}(?: L)?", 3, 0.95),
    "name": (r"{} L", 2, 0.8),
    "mention": (r"{}", 1, 0.5),
}
# Names that mean something else when they stand alone.
NEED_CONTEXT = {"mit", "mit-0", "isc", "zlib", "libpng", "bsd", "postgresql", "openssl", "python-2", "perl",
                "ms-pl", "ms-rl", "elastic-2"}


class Rule(NamedTuple):
    label: str
    form: str
    priority: int
    score: float
    keyword: str
    pattern: re.Pattern


def _rule(label: str, form: str, name: str, template: str, priority: int, score: float) -> Rule:
    """The longest plain word of the name gates the rule."""
    plain = [w for w in re.sub(r"\(\?:[^()]*\)\??|\[[^]]*\]|\w\?|\(\?:|[()|?]", " ", name).split()
             if w.isalnum() and not w.startswith("V") and w != "L"]
    text = template.format(f"(?:{name})").replace("V", r"(?:v ?|version )?").replace("L", r"licen[cs]es?")
    return Rule(label, form, priority, score, max(plain, key=len, default=""), re.compile(rf"(?<= )(?:{text})(?= )"))


def signature_rules() -> list[Rule]:
    """All rules, the most explicit first."""
    rules = [_rule(label, "text", text, "{}", 5, 1.0) for label, text in TEXTS.items()]
    rules += [_rule(label, "address", text, "{}", 4, 0.9) for label, text in ADDRESSES.items()]
    for form, (template, priority, score) in FORMS.items():
        rules += [_rule(label, form, name, template, priority, score)
                  for label, names in NAMES.items() for name in names
                  if form != "mention" or label not in NEED_CONTEXT]
    return sorted(rules, key=lambda r: -r.priority)


def license_finder():
    """Scanner returning the licenses named in a text."""
    rules = signature_rules()
    keywords = {rule.keyword for rule in rules}
    base = {f" {phrase} ": label for phrase, label in BASE_PHRASES.items()}

    def find(text: str) -> dict:
        words = fold_words(text)
        line = (b" " + b" ".join(words) + b" ").decode("latin-1")
        present = {word for word in keywords if word in line}
        places = []
        for phrase, label in base.items():
            at = line.find(phrase)
            while at >= 0:
                places.append((line.count(" ", 0, at + 1) - 1, label))
                at = line.find(phrase, at + 1)
        hits = [(m.start(), m.end(), rule) for rule in rules if rule.keyword in present
                for m in rule.pattern.finditer(line)]
        hits.sort(key=lambda h: (h[0], -h[1], -h[2].priority))
        kept = [h for i, h in enumerate(hits) if not _inside(h, i, hits)]
        return {"n_words": len(words),
                "base": [{"label": label, "word": word} for word, label in sorted(places)],
                "found": [{"label": r.label, "form": r.form, "first": line.count(" ", 0, a) - 1,
                           "last": line.count(" ", 0, b) - 1} for a, b, r in kept],
                "score": max([r.score for _, _, r in kept] + [1.0] * bool(places), default=0.0)}

    return find


def _inside(hit: tuple, at: int, hits: list[tuple]) -> bool:
    """Whether another detection of no lower priority, or a longer one, contains this one.

    `hits` are sorted by start, so containing ones stand before `at` and the
    search ends at the first whose longest possible reach is passed.
    """
    start, end, rule = hit
    for other_start, other_end, other in reversed(hits[:at]):
        if start - other_start > 400:
            return False
        if other_end >= end and (other.priority >= rule.priority or other_end - other_start > end - start):
            return True
    return False


def find_licenses(docs: DataFrame, text: str = "text", out: str = "licenses") -> DataFrame:
    """`docs` with a struct column `out` (replaced if it exists).

    Fields: n_words; base, every place of a base phrase with its label and
    first word; found, the detections that no other one contains, with label,
    form and word range; score, the confidence of the surest detection, 0
    without any.  A null or empty text has no words and no detections.
    """
    return docs.withColumn(out, scanner(license_finder, (), FOUND)(F.col(text)))
