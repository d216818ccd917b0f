"""License scans: template markup compiled to token automata, and license phrases."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, functions as F

_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_UPPER = {c: c + 32 for c in range(65, 91)}
_MARKUP = re.compile(r"<<(opt|/opt|any:\d+)>>|((?:(?!<<).)+)", re.S)

#: Phrases and the label each one stands for.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Licence wording by label. ``<<opt>>...<</opt>>`` may be missing; ``<<any:n>>`` stands for up to n words.
TEMPLATES = {
    "gpl-notice": "this <<any:3>> is licensed under the gnu general public license <<opt>>version <<any:2>><</opt>>",
    "gpl-grant": "<<opt>>this <<any:3>> is free software<</opt>> you can redistribute it and or modify it under the terms of "
                 "the gnu general public license as published by the free software foundation <<opt>>either<</opt>> "
                 "version <<any:1>> of the license <<opt>>or at your option any later version<</opt>>",
    "apache-notice": "licensed under the apache license <<opt>>version 2 0<</opt>>",
    "cc-by-notice": "<<opt>>this work is<</opt>> licensed under <<opt>>a<</opt>> cc by <<opt>>4 0<</opt>>",
    "cc-by-grant": "<<opt>>this work is<</opt>> licensed under <<opt>>a<</opt>> <<opt>>the<</opt>> creative commons attribution "
                   "<<any:2>> international license",
    "mit-notice": "<<opt>>released<</opt>> under the mit license",
    "mit-grant": "permission is hereby granted free of charge to any person obtaining a copy of this "
                 "software <<opt>>and associated documentation files<</opt>> <<opt>>the software<</opt>> to deal in the "
                 "software without restriction",
    "bsd-grant": "redistribution and use in source and binary forms with or without modification are permitted "
                 "provided that the following conditions are met",
}


def license_words(text: str | None) -> list[str]:
    return _WORD.findall((text or "").translate(_UPPER))


class Automaton:
    """Token automaton of one template: states are positions in its wording, empty moves skip optional parts."""

    def __init__(self, template: str):
        self.moves: list[str | None] = []
        skips: dict[int, set[int]] = {}
        opened: list[int] = []
        for mark, wording in _MARKUP.findall(template):
            if mark == "opt":
                opened.append(len(self.moves))
            elif mark == "/opt":
                skips.setdefault(opened.pop(), set()).add(len(self.moves))
            elif mark:
                first, count = len(self.moves), int(mark[4:])
                self.moves += [None] * count
                for k in range(count):
                    skips.setdefault(first + k, set()).add(first + count)
            else:
                self.moves += license_words(wording)
        self.end = len(self.moves)
        self.reach = [{s} for s in range(self.end + 1)]
        for s in range(self.end, -1, -1):
            for t in skips.get(s, ()):
                self.reach[s] |= self.reach[t]
        self.first = {self.moves[s] for s in self.reach[0] if s < self.end}

    def match(self, words: list[str], at: int) -> int:
        """The end of the longest match starting at word ``at``, or -1."""
        states, best = self.reach[0], -1
        while True:
            if self.end in states:
                best = at
            if at == len(words):
                return best
            word = words[at]
            states = set().union(*[self.reach[s + 1] for s in states if s < self.end and self.moves[s] in (None, word)])
            if not states:
                return best
            at += 1


def license_scan(docs: DataFrame, phrases: dict[str, str] = PHRASES, templates: dict[str, str] = TEMPLATES) -> DataFrame:
    """License wording in every text.

    Returns ``doc_id, n_words, n_base`` (places of a phrase), ``first_word`` and
    ``last_word`` (their smallest and largest start), ``base_labels``,
    ``labels`` (with the templates' labels), ``score`` (share of the words
    taken by license wording, 1 for a text that is nothing else) and
    ``matches`` (label, start, end of every template match).  Null and empty
    texts have no words and score 0; every other column is passed over.
    """
    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        starts: dict[str, list[tuple[list[str], str]]] = {}
        for phrase, label in phrases.items():
            starts.setdefault(phrase.split()[0], []).append((phrase.split(), label))
        automata = {label: Automaton(t) for label, t in templates.items()}
        begins: dict[str, list[str]] = {}
        for label, automaton in automata.items():
            for word in automaton.first:
                begins.setdefault(word, []).append(label)
        known = starts.keys() | begins.keys()
        for batch in batches:
            rows = []
            for text in batch["text"]:
                words = license_words(text)
                base, matches, covered = [], [], set()
                for at in [i for i, w in enumerate(words) if w in known] if not known.isdisjoint(words) else []:
                    for phrase, label in starts.get(words[at], ()):
                        if words[at:at + len(phrase)] == phrase:
                            base.append((at, label))
                            covered.update(range(at, at + len(phrase)))
                    for label in begins.get(words[at], ()):
                        end = automata[label].match(words, at)
                        if end > at:
                            matches.append({"label": label, "start": at, "end": end})
                            covered.update(range(at, end))
                labels = {label for _, label in base}
                rows.append((len(words), len(base), base[0][0] if base else None, base[-1][0] if base else None,
                             ",".join(sorted(labels)), ",".join(sorted(labels | {m["label"] for m in matches})),
                             len(covered) / len(words) if words else 0.0, matches))
            out = pd.DataFrame(rows, columns=["n_words", "n_base", "first_word", "last_word", "base_labels", "labels",
                                              "score", "matches"])
            out.insert(0, "doc_id", batch["doc_id"].array)
            yield out.astype({"doc_id": "Int64", "first_word": "Int64", "last_word": "Int64"})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(
        scan, "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, "
              "labels string, score double, matches array<struct<label: string, start: long, end: long>>")
