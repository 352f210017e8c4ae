"""Licence notices in documents, found with a generalised suffix automaton of licence texts.

The automaton accepts every run of words of every template.  A document's words are streamed
through it; at each word it knows the longest run ending there that some template contains
(matching statistics).  Long runs are chained, in template order, into spans of a template.  A chain's
share is the part that it covers of the template's words and of the words that it skips in the text.
Where spans overlap, only the closest template counts: the Affero notice differs from the plain one in
a single word.
"""

from __future__ import annotations

from bisect import bisect
from dataclasses import dataclass, field
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cirrus.llm.shared import add_from_text, words

# Statements and notices by which texts name their licence.
TEMPLATES = [
    ("apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
                   "compliance with the License. You may obtain a copy of the License at "
                   "http://www.apache.org/licenses/LICENSE-2.0"),
    ("mit", "Released under the MIT License."),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("gpl-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("gpl-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
                "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
                "option) any later version."),
    ("gpl-2.0", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General "
                "Public License as published by the Free Software Foundation; either version 2 of the License, or (at your "
                "option) any later version."),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
            "the following conditions are met"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
            "granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("lgpl-2.1", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General "
                 "Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your "
                 "option) any later version."),
    ("lgpl-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General "
                 "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
                 "option) any later version."),
    ("agpl-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General "
                 "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
                 "option) any later version."),
    ("epl-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 "
                "which is available at https://www.eclipse.org/legal/epl-2.0"),
    ("unlicense", "This is free and unencumbered software released into the public domain."),
    ("zlib", "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held "
             "liable for any damages arising from the use of this software."),
    ("cc0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."),
    ("cc0-1.0", "Licensed under CC0 1.0 Universal."),
    ("mpl-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("cc-by-nc-4.0", "Licensed under CC BY-NC 4.0."),
    ("cc-by-sa-4.0", "Licensed under CC BY-SA 4.0."),
    ("cc-by-4.0", "Licensed under CC BY 4.0."),
    ("cc-by-nc-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("cc-by-sa-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("cc-by-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("cc-by-nc-sa-4.0", "Licensed under CC BY-NC-SA 4.0."),
    ("cc-by-nc-sa-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License."),
    # Headings and first sentences of whole licence texts.
    ("apache-2.0", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/"),
    ("gpl-2.0", "GNU GENERAL PUBLIC LICENSE Version 2, June 1991"),
    ("gpl-3.0", "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("lgpl-2.1", "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999"),
    ("lgpl-3.0", "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("agpl-3.0", "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007"),
    ("cc0-1.0", "The laws of most jurisdictions throughout the world automatically confer exclusive Copyright and Related Rights"),
]
# Phrases that name a licence or a claim on their own.
PHRASES = [("cc by", "cc-by"), ("general public license", "gpl"), ("all rights reserved", "reserved")]
LEAST_RUN = 3
LEAST_COVER = 0.85


@dataclass
class State:
    """Runs of words that end at the same places of the templates."""

    length: int = 0
    link: int = -1
    next: dict[int, int] = field(default_factory=dict)
    ends: set[tuple[int, int]] = field(default_factory=set)


def automaton(texts: list[list[int]]) -> list[State]:
    """Generalised suffix automaton; a state's ``ends`` hold template and number of the last word."""
    states = [State()]

    def branch(last: int, word: int) -> int:
        """The state of ``last`` extended by a word that leads on from it already, split off if need be."""
        old = states[last].next[word]
        if states[old].length == states[last].length + 1:
            return old
        states.append(State(states[last].length + 1, states[old].link, dict(states[old].next)))
        new = states[old].link = len(states) - 1
        while last >= 0 and states[last].next.get(word) == old:
            states[last].next[word] = new
            last = states[last].link
        return new

    for t, text in enumerate(texts):
        last = 0
        for i, word in enumerate(text):
            if word in states[last].next:
                last = branch(last, word)
            else:
                states.append(State(states[last].length + 1))
                new, at = len(states) - 1, last
                while at >= 0 and word not in states[at].next:
                    states[at].next[word] = new
                    at = states[at].link
                states[new].link = 0 if at < 0 else branch(at, word)
                last = new
            states[last].ends.add((t, i))
    for state in sorted(states[1:], key=lambda s: -s.length):
        states[state.link].ends |= state.ends
    return states


def matches(ids: list[int], start: int, states: list[State], least: int) -> list[tuple[int, int, State]]:
    """Runs of at least ``least`` words that cannot be prolonged: first word, last word, state."""
    out, at, length = [], 0, 0
    for i, word in enumerate([*ids, 0]):
        if word not in states[at].next and length >= least:
            out.append((start + i - length, start + i - 1, states[at]))
        while at and word not in states[at].next:
            at = states[at].link
            length = states[at].length
        if word in states[at].next:
            at, length = states[at].next[word], length + 1
    return out


def chains(found: list[tuple[int, int, State]], sizes: list[int]) -> list[tuple[int, int, int, float]]:
    """Chain runs of one template that follow each other in text and template: template, span, share."""
    best: dict[int, tuple[int, int, int, int]] = {}
    done = []

    def close(t: int) -> None:
        span, to, _, covered = best[t]
        done.append((t, span, to, covered / (sizes[t] + to - span + 1 - covered)))

    for first, last, state in found:
        for t, end in sorted(state.ends):
            begin = end - (last - first)
            span, to, reached, covered = best.get(t, (first, first - 1, -1, 0))
            if begin > reached >= 0 and first > to and first - to <= sizes[t]:
                best[t] = span, last, end, covered + last - first + 1
            # A run that leads back in the template begins a new chain if it outweighs what the old one has or could still get.
            elif last - first + 1 >= min(covered, sizes[t] - 1 - reached) or first - to > sizes[t]:
                if t in best:
                    close(t)
                best[t] = first, last, end, last - first + 1
    for t in best:
        close(t)
    return done


def closest(spans: list[tuple[int, int, int, float]]) -> list[tuple[int, int, int, float]]:
    """Of spans that overlap, the one with the largest share (of equal ones the longest), in order of place."""
    kept: list[tuple[int, int, int, float]] = []
    for span in sorted(spans, key=lambda x: (-x[3], x[1] - x[2], x)):
        at = bisect(kept, span[1], key=lambda x: x[1])
        if (at == 0 or kept[at - 1][2] < span[1]) and (at == len(kept) or span[2] < kept[at][1]):
            kept.insert(at, span)
    return kept


def find_licences(documents: DataFrame, *, text_col: str = "text", templates: list[tuple[str, str]] = TEMPLATES,
                  phrases: list[tuple[str, str]] = PHRASES, least_run: int = LEAST_RUN,
                  least_cover: float = LEAST_COVER) -> DataFrame:
    """Licence notices of each text.

    Adds ``n_words``; ``phrases``, the places of phrases (label and first word); ``notices``, the
    template spans with a share of at least ``least_cover`` (label, first and last word, share); and
    ``score``, the largest share that any template or phrase reaches.  Word numbers start at 0.
    Null and empty texts have no words, no places and score 0.
    """
    texts = [words(text.encode()) for _, text in templates]
    sought = [(words(p.encode()), label) for p, label in phrases]
    numbers = {w: i + 1 for i, w in enumerate(sorted({w for t in texts + [p for p, _ in sought] for w in t}))}
    states = automaton([[numbers[w] for w in t] for t in texts])
    sizes = [len(t) for t in texts]
    least = min([least_run, *(len(p) for p, _ in sought)])

    def scan(text: bytes) -> tuple:
        ws = words(text)
        ids = np.fromiter(map(numbers.get, ws, repeat(0)), np.int64, len(ws))
        edges = np.flatnonzero(np.diff(np.concatenate([[0], ids != 0, [0]]))).reshape(-1, 2)
        places, found = [], []
        for start, end in edges[edges[:, 1] - edges[:, 0] >= least].tolist():
            run = ids[start:end].tolist()
            found += matches(run, start, states, least_run)
            places += [{"label": label, "word": i} for p, label in sought for i in range(start, end - len(p) + 1)
                       if ws[i:i + len(p)] == p]
        spans = chains(found, sizes)
        notices = closest([x for x in spans if x[3] >= least_cover])
        return (len(ws), places, [{"label": templates[t][0], "first": s, "last": e, "share": share} for t, s, e, share in notices],
                1.0 if places else max([0.0, *(x[3] for x in spans)]))

    place = pa.struct([("label", pa.string()), ("word", pa.int64())])
    notice = pa.struct([("label", pa.string()), ("first", pa.int64()), ("last", pa.int64()), ("share", pa.float64())])
    return add_from_text(documents, text_col, [
        ("n_words", "bigint", pa.int64()), ("phrases", "array<struct<label:string,word:bigint>>", pa.list_(place)),
        ("notices", "array<struct<label:string,first:bigint,last:bigint,share:double>>", pa.list_(notice)),
        ("score", "double", pa.float64())], lambda: lambda texts: list(zip(*map(scan, texts))) or [[], [], [], []])
