"""License notices found by templates with optional and replaceable wording.

A template is plain text with markup: ``[words]`` may be left out, ``{pattern}`` stands for one word that
the regular expression matches in full, and ``{pattern*}`` for up to MOST_FREE such words, none included. All
other wording is mandatory and has to match word by word. Templates are compiled into one automaton over words, which follows every place where a
notice may begin.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from importlib.resources import files

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Every byte that is no part of a word becomes a space, and A-Z become a-z.
_WORDS = bytes(c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else c + 32 if 65 <= c <= 90 else 32 for c in range(256))

#: Words that ``{pattern*}`` takes at most: enough for the names of several holders, too few to reach from one
#: notice into the next and skip the conditions between them.
MOST_FREE = 25

#: Phrases that name a license, whatever stands around them.
PHRASES = {
    "gpl": ["gnu general public license"],
    "apache": ["apache license"],
    "cc-by": ["cc by"],
    "mit": ["mit license"],
}

#: Notices that also tell the version or the terms.
NOTICES = {
    "apache-2.0": ["apache license [version] 2 0"],
    "gpl-2.0": ["gnu general public license [as published by the free software foundation] [either] [version] 2 [0]"],
    "gpl-3.0": ["gnu general public license [as published by the free software foundation] [either] [version] 3 [0]"],
    "lgpl": ["gnu lesser general public license"],
    "agpl": ["gnu affero general public license"],
    "cc-by-4.0": ["cc by 4 0", "creative commons attribution 4 0 international [public] [license]"],
    "cc-by-nc-4.0": ["cc by nc 4 0", "creative commons attribution {non|noncommercial} [commercial] 4 0 international [public] [license]"],
    "cc-by-sa-4.0": ["cc by sa 4 0", "creative commons attribution {share|sharealike} [alike] 4 0 international [public] [license]"],
    "mit-notice": ["{released|licensed|distributed|available} under the [terms of the] mit license"],
}

#: Whole license texts, with all their conditions: a text with other conditions is another license.
NOTICES |= {f.name.removesuffix(".txt"): [f.read_text("utf-8")] for f in files(__package__).joinpath("license_texts").iterdir() if f.name.endswith("-text.txt")}


@dataclass
class Automaton:
    """States of all templates: words lead on, patterns lead on, and some states accept a label."""

    words: list[dict[str, list[int]]]
    patterns: list[list[tuple[re.Pattern, int]]]
    skips: list[list[int]]
    accepts: list[tuple[str, bool] | None]

    def reach(self, states: list[int]) -> set[int]:
        """The states and all that follow from them without a word."""
        found, open_ = set(states), list(states)
        while open_:
            for s in self.skips[open_.pop()]:
                if s not in found:
                    found.add(s)
                    open_.append(s)
        return found

    def step(self, states: set[int], word: str) -> set[int]:
        on = [t for s in states for t in self.words[s].get(word, ())]
        on += [t for s in states for p, t in self.patterns[s] if p.fullmatch(word)]
        return self.reach(on)


def compiled(phrases: dict[str, list[str]] = PHRASES, notices: dict[str, list[str]] = NOTICES) -> Automaton:
    """One automaton for all templates; state 0 is where every notice begins."""
    a = Automaton([{}], [[]], [[]], [None])

    def new() -> int:
        a.words.append({}), a.patterns.append([]), a.skips.append([]), a.accepts.append(None)
        return len(a.words) - 1

    for base, group in ((True, phrases), (False, notices)):
        for label, templates in group.items():
            for template in templates:
                state, opened = new(), []
                a.skips[0].append(state)
                for token in re.findall(r"\{[^}]*\}|\[|\]|[^\s\[\]{}]+", template):
                    if token == "[":
                        opened.append(state)
                    elif token == "]":
                        a.skips[opened.pop()].append(state)
                    elif token.endswith("*}"):
                        after, free = new(), re.compile(token[1:-2])
                        a.skips[state].append(after)
                        for _ in range(MOST_FREE):
                            a.patterns[state].append((free, new()))
                            state = a.patterns[state][-1][1]
                            a.skips[state].append(after)
                        state = after
                    else:
                        after = new()
                        if token[0] == "{":
                            a.patterns[state].append((re.compile(token[1:-1]), after))
                        else:
                            a.words[state].setdefault(token, []).append(after)
                        state = after
                a.accepts[state] = (label, base)
    return a


def notices(automaton: Automaton, words: list[str], starts: Iterator[int]) -> list[tuple[int, int, str, bool]]:
    """(first word, word after the last, label, whether a plain phrase) of every match; a template that
    matches several lengths from one start counts once, with the longest."""
    found: dict[tuple[int, str, bool], int] = {}
    begin = automaton.reach([0])
    for start in starts:
        states, at = begin, start
        while states and at < len(words):
            states, at = automaton.step(states, words[at]), at + 1
            for s in states:
                if automaton.accepts[s]:
                    found[(start, *automaton.accepts[s])] = at
    return [(start, end, label, base) for (start, label, base), end in found.items()]


def license_notices(docs: DataFrame, automaton: Automaton | None = None, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, n_words, notices) of every whole text.

    Words are runs of digits, letters and characters beyond ASCII, A-Z lower-cased. ``notices`` lists every
    match as (start, stop, label, phrase), counted in words; phrase is true for plain phrases. Null and
    empty texts have no words and no notices; repeated rows and null keys are reported each. Time grows with a
    text's length, however many notices it holds, as no template reaches further than its own words and MOST_FREE more for each free part.
    """
    automaton = automaton or compiled()
    first = automaton.reach([0])
    known = {w.encode() for s in first for w in automaton.words[s]}
    patterns = [p for s in first for p, _ in automaton.patterns[s]]
    alternatives = {w.encode() for p in patterns for w in p.pattern.split("|")} if all(re.fullmatch(r"[\w|]+", p.pattern) for p in patterns) else None
    rows = docs.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    match = pa.struct([("start", pa.int64()), ("stop", pa.int64()), ("label", pa.string()), ("phrase", pa.bool_())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        begins = known | (alternatives or set())
        for batch in batches:
            sizes, found = [], []
            for value in batch["text"].cast(pa.binary()):
                words = (value.as_py() or b"").translate(_WORDS).split()
                sizes.append(len(words))
                if alternatives is not None and begins.isdisjoint(words):
                    found.append([])
                    continue
                starts = range(len(words)) if alternatives is None else [i for i, w in enumerate(words) if w in begins]
                matches = notices(automaton, [w.decode("utf-8", "replace") for w in words], starts)
                found.append([dict(zip(("start", "stop", "label", "phrase"), m)) for m in sorted(matches)])
            yield pa.RecordBatch.from_arrays([batch["key"], pa.array(sizes, pa.int64()), pa.array(found, pa.list_(match))], ["key", "n_words", "notices"])

    schema = f"key {kind}, n_words long, notices array<struct<start: bigint, stop: bigint, label: string, phrase: boolean>>"
    return rows.mapInArrow(scan, schema).withColumnRenamed("key", key)
