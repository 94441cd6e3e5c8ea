"""License scans: which licences a text names or grants, by ordered signature rules.

Rules are regular expressions over the text's words joined by single spaces. First come signatures of
the licences' own wording: standard headers, grants and conditions, which often stand without any
name. Then every licence name below is looked for in the forms in which licences are stated, the most
telling forms first. A rule runs only if its keyword is in the text. Of overlapping detections, one
that lies inside another of an earlier rule is dropped.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstar.llm.text import ALNUM, annotated

#: label: (keyword, name as a pattern over words). Longer names come before those they contain.
NAMES = {
    "cc-by-nc-sa": ("cc|creative", r"(?:cc|creative commons) (?:by|attribution) (?:nc|non ?commercial) (?:sa|share ?alike)(?: [1-4] 0)?"),
    "cc-by-nc-nd": ("cc|creative", r"(?:cc|creative commons) (?:by|attribution) (?:nc|non ?commercial) (?:nd|no ?deriv\w*)(?: [1-4] 0)?"),
    "cc-by-nc": ("cc|creative", r"(?:cc|creative commons) (?:by|attribution) (?:nc|non ?commercial)(?: [1-4] 0)?"),
    "cc-by-sa": ("cc|creative", r"(?:cc|creative commons) (?:by|attribution) (?:sa|share ?alike)(?: [1-4] 0)?"),
    "cc-by-nd": ("cc|creative", r"(?:cc|creative commons) (?:by|attribution) (?:nd|no ?deriv\w*)(?: [1-4] 0)?"),
    "cc-by": ("cc|creative", r"(?:cc|creative commons) (?:by|attribution)(?: [1-4] 0)?"),
    "cc0": ("cc0|creative", r"(?:cc0|creative commons zero)(?: 1 0)?"),
    "agpl-3": ("agpl|affero", r"(?:agpl ?v?3|(?:gnu )?affero general public (?:license|licence)(?: (?:version|v) ?3)?)(?: 0)?"),
    "lgpl-3": ("lgpl|lesser", r"(?:lgpl ?v?3|(?:gnu )?lesser general public (?:license|licence) (?:version|v) ?3)(?: 0)?"),
    "lgpl-2": ("lgpl|lesser|library", r"(?:lgpl ?v?2|(?:gnu )?(?:lesser|library) general public (?:license|licence) (?:version|v) ?2)(?: [01])?"),
    "lgpl": ("lgpl|lesser", r"(?:lgpl|(?:gnu )?lesser general public (?:license|licence))"),
    "gpl-3": ("gpl|gnu", r"(?:gpl ?v?3|gnu (?:gpl|general public (?:license|licence)) (?:version|v) ?3)(?: 0)?"),
    "gpl-2": ("gpl|gnu", r"(?:gpl ?v?2|gnu (?:gpl|general public (?:license|licence)) (?:version|v) ?2)(?: 0)?"),
    "gpl": ("gpl|gnu", r"(?:gpl|gnu (?:gpl|general public (?:license|licence)))"),
    "gfdl": ("gfdl|gnu", r"(?:gfdl|gnu free documentation (?:license|licence))"),
    "apache-2": ("apache", r"apache(?: software)?(?: (?:license|licence))?(?: (?:version|v))? ?2(?: 0)?"),
    "apache": ("apache", r"apache(?: software)?(?: (?:license|licence))?"),
    "mit": ("mit", r"mit(?: (?:license|licence))?"),
    "bsd-2": ("bsd", r"(?:bsd 2 clause|2 clause bsd|simplified bsd)"),
    "bsd-3": ("bsd", r"(?:bsd 3 clause|3 clause bsd|(?:new|modified) bsd)"),
    "bsd": ("bsd", r"bsd"),
    "isc": ("isc", r"isc"),
    "mpl-2": ("mpl|mozilla", r"(?:mpl|mozilla public (?:license|licence)) ?(?:(?:version|v) ?)?2(?: 0)?"),
    "mpl": ("mpl|mozilla", r"(?:mpl|mozilla public (?:license|licence))"),
    "epl": ("epl|eclipse", r"(?:epl|eclipse public (?:license|licence))(?: (?:(?:version|v) ?)?[12](?: 0)?)?"),
    "eupl": ("eupl|european", r"(?:eupl|european union public (?:license|licence))"),
    "cddl": ("cddl|common", r"(?:cddl|common development and distribution (?:license|licence))"),
    "artistic": ("artistic", r"artistic (?:license|licence)(?: 2(?: 0)?)?"),
    "zlib": ("zlib", r"zlib"),
    "boost": ("boost|bsl", r"(?:boost software (?:license|licence)|bsl 1 0)"),
    "unlicense": ("unlicense", r"unlicense"),
    "wtfpl": ("wtfpl", r"wtfpl"),
    "odbl": ("odbl|database", r"(?:odbl|open database (?:license|licence))"),
    "ofl": ("ofl|font", r"(?:ofl|(?:sil )?open font (?:license|licence))"),
    "psf": ("psf|python", r"(?:psf|python software foundation)"),
    "public-domain": ("domain", r"public domain"),
}



def _gnu_header(name: str, version: str = "") -> str:
    """The notice the GNU licences ask for at the top of a file, up to where to find the licence."""
    name, by = f"gnu {name} (?:license|licence)", "as published by the free software foundation"
    stated = (rf"(?:version {version} of the {name} {by}"
              rf"|the {name} (?:version |v ?){version}(?: \S+){{0,10}}? {by}"
              rf"|the {name} {by} (?:either )?(?:version |v ?){version})") if version else f"the {name} {by}"
    return (rf"(?:\S+ ){{0,4}}under the terms of {stated}"
            rf"(?:(?: \S+){{0,80}}? you should have received a copy of the {name})?")


_FSF = "as published by the free software foundation"
_BSD = "redistribution and use in source and binary forms"
_CC = r"(?:licen[cs]ed under (?:a|an|the)|terms and conditions of this) creative commons attribution"
_CC_URL = "creativecommons org licenses"

#: (label, keyword, wording): longer wordings come before those they contain.
SIGNATURES = (
    # GNU licences: file headers, titles, and sentences that only one of them has
    ("agpl-3", _FSF, _gnu_header("affero general public", "3")),
    ("agpl-3", _FSF, _gnu_header("affero general public")),
    ("lgpl-3", _FSF, _gnu_header("lesser general public", "3")),
    ("lgpl-2", _FSF, _gnu_header("(?:lesser|library) general public", "2(?: [01])?")),
    ("lgpl", _FSF, _gnu_header("(?:lesser|library) general public")),
    ("gpl-3", _FSF, _gnu_header("general public", "3")),
    ("gpl-2", _FSF, _gnu_header("general public", "2")),
    ("gpl", _FSF, _gnu_header("general public")),
    ("agpl-3", "gnu", r"gnu affero general public license version 3 19 november 2007"),
    ("lgpl-3", "gnu", r"gnu lesser general public license version 3 29 june 2007"),
    ("lgpl-2", "gnu", r"gnu lesser general public license version 2 1 february 1999"),
    ("lgpl-2", "gnu", r"gnu library general public license version 2 june 1991"),
    ("gpl-3", "gnu", r"gnu general public license version 3 29 june 2007"),
    ("gpl-2", "gnu", r"gnu general public license version 2 june 1991"),
    ("agpl-3", "you should have received", r"you should have received a copy of the gnu affero general public license"),
    ("lgpl", "you should have received", r"you should have received a copy of the gnu (?:lesser|library) general public license"),
    ("gpl", "you should have received", r"you should have received a copy of the gnu general public license"),
    ("agpl-3", "your modified version must", r"your modified version must prominently offer all users interacting with it remotely through a computer network"),
    ("gpl-3", "gnu", r"you have permission to link or combine any covered work with a work licensed under version 3 of the gnu affero general public license"),
    ("gpl-2", "you must cause", r"you must cause any work that you distribute or publish that in whole or in part contains or is derived from the program"),
    ("lgpl-3", "gnu", r"without being bound by section 3 of the gnu gpl"),
    ("lgpl-2", "you may copy", r"you may copy and distribute verbatim copies of the library s complete source code"),
    ("gfdl", "gnu", r"permission is granted to copy distribute and or modify this document under the terms of the gnu free documentation license"),
    # grants that begin "Permission is hereby granted, free of charge"
    ("ncsa", "to deal with the software", r"permission is hereby granted free of charge to any person obtaining a copy(?: \S+){5,12}? to deal with the software without restriction(?: \S+){30,150}? to endorse or promote products"),
    ("mit", "permission is hereby", r"permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation(?: files)?(?: the software)? to deal in the software without restriction"),
    ("mit", "the above copyright", r"the above copyright notice and this permission notice(?: including the next paragraph)? shall be included in all copies or substantial portions of the software"),
    ("boost", "permission is hereby", r"permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation covered by this license"),
    ("boost", "the copyright notices", r"the copyright notices in the software and this entire statement including the above license grant"),
    ("ofl", "permission is hereby", r"permission is hereby granted free of charge to any person obtaining a copy of the font software"),
    ("ofl", "font", r"this font software is licensed under the sil open font license(?: version 1 [01])?"),
    # grants that begin "Permission to use, copy, modify"
    ("isc", "permission to use", r"permission to use copy modify and (?:or )?distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies"),
    ("0bsd", "permission to use", r"permission to use copy modify and (?:or )?distribute this software for any purpose with or without fee is hereby granted(?! provided)"),
    ("hpnd", "permission to use", r"permission to use copy modify (?:and )?(?:distribute|distribute and sell) this software and its documentation for any purpose(?: \S+){0,6}? is hereby granted"),
    # BSD: the clauses after the first two tell the variants apart
    ("apache", _BSD, _BSD + r"(?: \S+){50,110}? this product includes software developed by the apache (?:software foundation|group)(?:(?: \S+){5,90}? to endorse or promote products)?"),
    ("bsd-4", _BSD, _BSD + r"(?: \S+){50,90}? all advertising materials mentioning features or use of this software(?:(?: \S+){5,90}? to endorse or promote products)?"),
    ("bsd-3", _BSD, _BSD + r"(?: \S+){50,120}? to endorse or promote products"),
    ("bsd-2", _BSD, _BSD + r"(?: \S+){40,90}? provided with the distribution this software is provided by"),
    ("bsd", _BSD, _BSD),
    ("bsd", "redistributions", r"redistributions of source code must retain the above copyright notice"),
    ("bsd", "redistributions", r"redistributions in binary form must reproduce the above copyright notice"),
    # Apache
    ("apache-2", "apache", r"licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license"),
    ("apache-2", "apache", r"licenses this file to you under the apache license version 2 0"),
    ("apache-2", "apache", r"you may obtain a copy of the license at https? www apache org licenses license 2 0"),
    ("apache-2", "apache", r"apache license version 2 0 january 2004"),
    ("apache-2", "each contributor hereby", r"each contributor hereby grants to you a perpetual worldwide non exclusive no charge royalty free irrevocable (?:copyright license|except as stated in this section patent license)"),
    ("apache-2", "you must cause", r"you must cause any modified files to carry prominent notices stating that you changed the files"),
    # licences by file or by program
    ("mpl-2", "mozilla", r"this source code form is subject to the terms of the mozilla public license v(?:ersion)? 2 0"),
    ("mpl", "mozilla", r"the contents of this file are subject to the mozilla public license(?: version 1 [01])?"),
    ("epl", "eclipse", r"made available under the terms of the eclipse public license(?: (?:v|version) ?[12] 0)?"),
    ("epl", "eclipse", r"the accompanying program is provided under the terms of this eclipse public license"),
    ("eupl", "eupl", r"licen[cs]ed under the eupl(?: (?:v|version) ?1 [0-2])?"),
    ("eupl", "european", r"this european union public licence the eupl applies to the work"),
    ("cddl", "common", r"the contents of this file are subject to the terms of the common development and distribution license"),
    ("cddl", "any covered software", r"any covered software that you distribute or otherwise make available in executable form must also be made available in source code form"),
    ("artistic", "artistic", r"the copyright holder maintains some semblance of artistic control over the development of the package"),
    ("artistic", "this license establishes", r"this license establishes the terms under which a given free software package may be copied modified distributed and or redistributed"),
    ("perl", "perl", r"(?:redistribute it and or )?modify it under the same terms as perl(?: itself)?"),
    ("zlib", "permission is granted", r"permission is granted to anyone to use this software for any purpose including commercial applications and to alter it and redistribute it freely"),
    ("zlib", "the origin of", r"the origin of this software must not be misrepresented"),
    ("psf", "python", r"this license agreement is between the python software foundation psf and the individual or organization licensee"),
    ("psf", "psf", r"psf hereby grants licensee a nonexclusive royalty free world wide license"),
    ("wtfpl", "do what the", r"do what the f\w+ you want to(?: public license)?"),
    # Creative Commons: notices, legal codes and links
    ("cc-by-nc-sa", "creative", _CC + r" non ?commercial share ?alike"),
    ("cc-by-nc-nd", "creative", _CC + r" non ?commercial no ?deriv\w*"),
    ("cc-by-nc", "creative", _CC + r" non ?commercial"),
    ("cc-by-sa", "creative", _CC + r" share ?alike"),
    ("cc-by-nd", "creative", _CC + r" no ?deriv\w*"),
    ("cc-by", "creative", _CC),
    ("cc-by-nc-sa", _CC_URL, _CC_URL + " by nc sa"),
    ("cc-by-nc-nd", _CC_URL, _CC_URL + " by nc nd"),
    ("cc-by-nc", _CC_URL, _CC_URL + " by nc"),
    ("cc-by-sa", _CC_URL, _CC_URL + " by sa"),
    ("cc-by-nd", _CC_URL, _CC_URL + " by nd"),
    ("cc-by", _CC_URL, _CC_URL + " by"),
    ("cc0", "creativecommons", r"creativecommons org publicdomain zero 1 0"),
    ("cc0", "to the extent possible", r"to the extent possible under law(?: \S+){1,15}? (?:has|have) (?:waived|dedicated) all copyright and related (?:or|and) neighboring rights"),
    ("cc0", "affirmer", r"affirmer hereby overtly fully permanently irrevocably and unconditionally waives"),
    # databases and the public domain
    ("odbl", "database", r"made available under the open database license"),
    ("odbl", "database", r"terminable but only under section 9 license to use the database"),
    ("unlicense", "this is free and", r"this is free and unencumbered software released into the public domain"),
    ("unlicense", "anyone is free", r"anyone is free to copy modify publish use compile sell or distribute this software"),
    ("public-domain", "domain", r"(?:placed in(?:to)?|dedicated to) the public domain"),
    ("public-domain", "disclaims copyright", r"disclaims copyright to this source code"),
)

#: (form around a name, confidence): a statement by identifier, a grant, a notice, a name with its
#: version, a mention.
FORMS = (
    (r"spdx license identifier {}", 0.99),
    (r"(?:dual )?licen[cs]ed (?:to \w+ )?under (?:the )?(?:terms of )?(?:the )?{}", 0.95),
    (r"(?:released|distributed|published|available|provided|redistribute it) (?:in|under|into) "
     r"(?:the )?(?:terms of )?(?:the )?{}", 0.9),
    (r"modify (?:it|them|this \w+) under (?:the )?(?:terms of )?(?:the )?{}", 0.9),
    (r"(?:subject to|see|covered by|governed by) (?:the )?{} (?:license|licence|terms)", 0.8),
    (r"(?=\S+ (?:\S+ )?licen[cs]e (?:version |v )?v?[0-9]){}", 0.75),
    (r"(?:license|licence) {}", 0.7),
    (r"{} (?:license|licence|licensed)", 0.6),
)

#: Fixed phrases that are always reported, however rules judge the words around them.
PHRASES = {b"under the mit license": "mit", b"apache license version 2": "apache-2",
           b"cc by nc": "cc-by-nc"}



@dataclass(frozen=True)
class Rule:
    """One signature; earlier rules win."""

    label: str
    keywords: tuple[bytes, ...]
    pattern: re.Pattern
    confidence: float


def signature_rules() -> list[Rule]:
    """All rules in order of priority: the signatures, then every form with every name."""
    found = [(label, key, wording, 0.97) for label, key, wording in SIGNATURES]
    found += [(label, keys, form.format(name), confidence)
              for form, confidence in FORMS for label, (keys, name) in NAMES.items()]
    return [Rule(label, tuple(b" " + k.encode() for k in keys.split("|")),
                 re.compile(f" {pattern}(?= )".encode()), confidence)
            for label, keys, pattern, confidence in found]


def detect(text: bytes, rules: list[Rule]) -> list[tuple[int, int, Rule]]:
    """Detections (start, stop, rule) that no earlier rule's detection contains.

    ``text`` holds words with a single space before, between and after them.
    """
    kept: list[tuple[int, int, Rule]] = []
    starts, reach = [], []  # of those kept, in order: where they start, and how far any up to there reaches
    present: dict[bytes, bool] = {}
    for rule in rules:
        for key in rule.keywords:
            if key not in present:
                present[key] = key in text
        if any(present[key] for key in rule.keywords):
            new = []
            for found in rule.pattern.finditer(text):  # one rule's own detections never overlap
                before = bisect_right(starts, found.start())
                if not before or reach[before - 1] < found.end():
                    new.append((found.start(), found.end(), rule))
            if new:
                kept += new
                spans = sorted((a, b) for a, b, _ in kept)
                starts, reach = [a for a, _ in spans], list(accumulate((b for _, b in spans), max))
    return kept


def places(text: bytes, phrase: bytes) -> list[int]:
    """Numbers of the words at which the phrase's words stand in a row."""
    phrase, out, words, last = b" " + phrase + b" ", [], 0, 0
    at = text.find(phrase)
    while at >= 0:
        words, last = words + text.count(b" ", last, at), at
        out.append(words)
        at = text.find(phrase, at + 1)
    return out


def scan_licenses(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Licences found in each whole text.

    Returns the row as the struct ``doc`` with n_words, phrases (word numbers of fixed phrases),
    phrase_labels, labels (these and the rules') and score (confidence that the text states a
    licence). Null and empty texts have no words, labels or score above 0; repeated rows are judged
    alike.
    """
    def make():
        rules = signature_rules()

        def compute(texts: list[bytes]) -> list[tuple]:
            out = []
            for text in texts:
                words = text.translate(ALNUM).split()
                text = b" %s " % b" ".join(words)
                at, base = [], set()
                for phrase, label in PHRASES.items():
                    if found := places(text, phrase):
                        at += found
                        base.add(label)
                kept = detect(text, rules)
                doubt = 0.1 if base else 1.0
                for _, _, rule in kept:
                    doubt *= 1 - rule.confidence
                out.append((len(words), sorted(at), sorted(base),
                            sorted(base | {rule.label for _, _, rule in kept}), 1 - doubt))
            return out
        return compute

    return annotated(docs, text_col, "n_words long, phrases array<long>, phrase_labels array<string>,"
                                     " labels array<string>, score double", make)


def license_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document: licences stated, where fixed phrases stand, and how sure the scan is."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    return scan_licenses(docs).select(
        "doc.doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases").alias("first_word"), F.array_max("phrases").alias("last_word"),
        F.array_join("phrase_labels", ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"), "score")
