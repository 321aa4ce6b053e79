"""License wording in texts, matched by templates with optional and replaceable parts.

A template is a license's mandatory wording with two kinds of markup:
``[ ... ]`` encloses words that may be missing, and ``{n}`` stands for 1 to n
words of any kind, such as a name.  Templates are compiled to automata over
words.  A place matches if an automaton accepts the words that begin there, so
mandatory words must match exactly and in order.  Case, punctuation and line
breaks don't matter.
"""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Words are runs of digits, lower-case ASCII letters and non-ASCII characters.
WORDS = re.compile(rb"[0-9a-z\x80-\xff]+")
MARKUP = re.compile(rb"[\[\]]|\{[0-9]+\}|[0-9a-z\x80-\xff]+")

#: Short names by which texts refer to a license.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Notices and grants of common licenses: (template, label).  A text with only the opening of a
#: license may go on with other conditions, so openings have labels of their own.
TEMPLATES = [
    ("licensed under [the] [creative commons] cc by [4 0] [license]", "cc-by"),
    ("licensed under [the] [creative commons] cc by sa [4 0] [license]", "cc-by-sa"),
    ("licensed under [the] [creative commons] cc by nc [4 0] [license]", "cc-by-nc"),
    (
        "permission is hereby granted free of charge to any person obtaining a copy of {12} to deal in {3} without"
        " restriction including without limitation the rights to use copy modify merge publish distribute sublicense"
        " and or sell copies of",
        "mit-opening",
    ),
    (
        "permission is hereby granted free of charge to any person obtaining a copy of {12} to deal in {3} without"
        " restriction including without limitation the rights to use copy modify merge publish distribute sublicense"
        " and or sell copies of {3} and to permit persons to whom {3} is furnished to do so subject to the following"
        " conditions the above copyright notice and this permission notice [including the next paragraph] shall be"
        " included in all copies or substantial portions of {3} {3} is provided as is without warranty of any kind"
        " express or implied including but not limited to the warranties of merchantability fitness for a particular"
        " purpose and noninfringement in no event shall {8} be liable for any claim damages or other liability whether"
        " in an action of contract tort or otherwise arising from out of or in connection with {3} or the use or other"
        " dealings in",
        "mit",
    ),
    (
        "permission to use copy modify and [or] distribute this software for any purpose with or without fee is hereby"
        " granted provided that the above copyright notice and this permission notice appear in all copies",
        "isc",
    ),
    (
        "redistribution and use in source and binary forms with or without modification are permitted provided that"
        " the following conditions are met",
        "bsd-opening",
    ),
    (
        "redistribution and use in source and binary forms with or without modification are permitted provided that"
        " the following conditions are met [1] redistributions of source code must retain the above copyright notice"
        " this list of conditions and the following disclaimer [2] redistributions in binary form must reproduce the"
        " above copyright notice this list of conditions and the following disclaimer in the documentation and or"
        " other materials provided with the distribution [[3] neither the name of {12} may be used to endorse or"
        " promote products derived from this software without specific prior written permission] this software is"
        " provided by {8} as is and any express or implied warranties including but not limited to the implied"
        " warranties of merchantability and fitness for a particular purpose are disclaimed in no event shall {8} be"
        " liable for any direct indirect incidental special exemplary or consequential damages including but not"
        " limited to procurement of substitute goods or services loss of use data or profits or business interruption"
        " however caused and on any theory of liability whether in contract strict liability or tort including"
        " negligence or otherwise arising in any way out of the use of this software even if advised of the"
        " possibility of such damage",
        "bsd",
    ),
    ("licensed under the apache license version 2 0 [the license]", "apache-2.0"),
    (
        "under the terms of the gnu [lesser] general public license as published by the free software foundation"
        " [either] version {1} [of the license] [or at your option any later version]",
        "gpl",
    ),
    ("gnu general public license version 3", "gpl-3.0"),
]


@dataclass
class Automaton:
    """``moves[s]`` lists (word, next state); word None accepts any word."""

    label: str
    named: bool
    first: bytes
    moves: list[list[tuple[bytes | None, int]]]
    final: set[int]

    def match(self, words: list[bytes], at: int) -> int | None:
        """End of the longest accepted run of words from ``at``, or None."""
        states, end = {0}, None
        while states:
            if states & self.final:
                end = at
            if at == len(words):
                break
            states = {to for s in states for word, to in self.moves[s] if word is None or word == words[at]}
            at += 1
        return end


def compile_template(template: str, label: str, named: bool = False) -> Automaton:
    """The automaton of one template, which has to begin with a mandatory word."""
    # skips[s]: states that are reached from s without reading a word.
    moves: list[list[tuple[bytes | None, int]]] = [[]]
    skips: list[set[int]] = [set()]
    opened: list[int] = []

    def read(word: bytes | None) -> None:
        moves.append([])
        skips.append(set())
        moves[-2].append((word, len(moves) - 1))

    parts = MARKUP.findall(template.lower().encode())
    for part in parts:
        if part == b"[":
            opened.append(len(moves) - 1)
        elif part == b"]":
            skips[opened.pop()].add(len(moves) - 1)
        elif part[:1] == b"{":
            read(None)
            start = len(moves) - 1
            for _ in range(int(part[1:-1]) - 1):
                read(None)
            for s in range(start, len(moves) - 1):
                skips[s].add(len(moves) - 1)
        else:
            read(part)
    if opened or not parts or not WORDS.fullmatch(parts[0]):
        raise ValueError(f"a template begins with a word and closes its brackets: {template!r}")

    def reach(state: int) -> set[int]:
        found, new = set(), {state}
        while new:
            found |= new
            new = {t for s in new for t in skips[s]} - found
        return found

    closed = [reach(s) for s in range(len(moves))]
    return Automaton(
        label,
        named,
        parts[0],
        [sorted({m for t in c for m in moves[t]}, key=str) for c in closed],
        {s for s, c in enumerate(closed) if len(moves) - 1 in c},
    )


def scan(text: bytes | None, starts: dict[bytes, list[Automaton]]) -> tuple[int, list[tuple[int, int, str, bool]]]:
    """(number of words, [(first word, end, label, whether a short name)]) of one UTF-8 text."""
    words = WORDS.findall((text or b"").lower())
    found = []
    for at in [i for i, w in enumerate(words) if w in starts]:
        here = [(at, end, a.label, a.named) for a in starts[words[at]] if (end := a.match(words, at)) is not None]
        # A longer wording that begins alike is another license.
        longest = max((end for _, end, _, named in here if not named), default=0)
        found += [place for place in here if place[3] or place[1] == longest]
    return len(words), found


def find_licenses(
    docs: DataFrame, phrases: dict[str, str] | None = None, templates: list[tuple[str, str]] | None = None
) -> DataFrame:
    """(doc_id, n_words, places) for every row of ``docs`` (doc_id, text).

    ``places`` lists every match as (first_word, end_word, label, named), with
    words counted from 0 and the end exclusive; ``named`` tells short names
    (``phrases``) from template matches, of which only the longest from each
    word count.  Matches may overlap.  NULL and empty
    texts have no words and no places.  Repeated rows each keep their places.
    Other columns are ignored.
    """
    starts: dict[bytes, list[Automaton]] = defaultdict(list)
    compiled = [compile_template(t, label, True) for t, label in (PHRASES if phrases is None else phrases).items()]
    compiled += [compile_template(t, label) for t, label in (TEMPLATES if templates is None else templates)]
    for automaton in compiled:
        starts[automaton.first].append(automaton)
    starts = dict(starts)

    @F.pandas_udf("n_words bigint, places array<struct<first_word:bigint,end_word:bigint,label:string,named:boolean>>")
    def look(text: pd.Series) -> pd.DataFrame:
        names = ("first_word", "end_word", "label", "named")
        found = [scan(t, starts) for t in text]
        places = [[dict(zip(names, p, strict=True)) for p in ps] for _, ps in found]
        return pd.DataFrame({"n_words": [n for n, _ in found], "places": pd.Series(places, dtype=object)})

    return docs.select("doc_id", look(F.col("text").cast("binary")).alias("_found")).select("doc_id", "_found.*")
