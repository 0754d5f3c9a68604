"""Find licence wording in texts by matching marked-up templates.

A template is licence text with two kinds of marked regions: ``[[ ... ]]`` may be left out, and
``<<n>>`` stands for up to ``n`` words of any wording, such as a holder's name. Each template is
compiled into an automaton over words. A place in a text matches only if all wording outside the
marked regions stands there exactly; case and punctuation don't count.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tidemark.llm.words import NOT_ALPHANUMERIC, hash_blocks

#: Phrases that name a licence, with their labels.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Licence notices and texts, with their labels.
TEMPLATES = {
    "mit-notice": "[[this <<3>> is]] <<1>> under the MIT License",
    "apache-2.0-notice": "licensed under the Apache License [[,]] Version 2.0",
    "gpl-notice": "licensed under the [[terms of the]] GNU General Public License [[as published by the Free Software "
    "Foundation]] [[either]] version <<1>>",
    "cc-notice": "licensed under [[a]] [[Creative Commons]] CC BY [[NC]] [[SA]] [[ND]] <<2>>",
    "mit-text": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
    "associated documentation files [[(the \"Software\")]], to deal in the Software without restriction, including "
    "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies "
    "of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following "
    "conditions: The above copyright notice and this permission notice [[(including the next paragraph)]] shall be "
    "included in all copies or substantial portions of the Software.",
    "isc-text": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
    "is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "bsd-text": "Redistribution and use in source and binary forms, with or without modification, are permitted "
    "provided that the following conditions are met: [[1.]] Redistributions of source code must retain the above "
    "copyright notice, this list of conditions and the following disclaimer. [[2.]] Redistributions in binary form "
    "must reproduce the above copyright notice, this list of conditions and the following disclaimer in the "
    "documentation and/or other materials provided with the distribution.",
}


def word_hashes(text: str) -> np.ndarray:
    """Hashes of the words of one string, comparable with those of a text column."""
    return np.concatenate([b.hashes for b in hash_blocks(pa.array([text]), NOT_ALPHANUMERIC)])


@dataclass
class Automaton:
    """States 0 ... n; state n accepts. ``skips`` leads past optional regions without reading a word."""

    label: str
    words: list[int | None]
    skips: dict[int, list[int]]

    @classmethod
    def compile(cls, label: str, template: str) -> Automaton:
        words: list[int | None] = []
        skips: dict[int, list[int]] = {}
        opened: list[int] = []
        for part in re.findall(r"\[\[|\]\]|<<\d+>>|(?:(?!\[\[|\]\]|<<\d+>>).)+", template, re.DOTALL):
            if part == "[[":
                opened.append(len(words))
            elif part == "]]":
                skips.setdefault(opened.pop(), []).append(len(words))
            elif part.startswith("<<"):
                for _ in range(int(part[2:-2])):
                    skips.setdefault(len(words), []).append(len(words) + 1)
                    words.append(None)
            else:
                words += word_hashes(part).tolist()
        return cls(label, words, skips)

    def reach(self, states: set[int]) -> set[int]:
        """``states`` and all that can be reached from them without a word."""
        todo, seen = list(states), set(states)
        while todo:
            for state in self.skips.get(todo.pop(), ()):
                if state not in seen:
                    seen.add(state)
                    todo.append(state)
        return seen

    def first_words(self) -> tuple[set[int], int]:
        """The mandatory word that is safest to search for, and the most words that may precede it."""
        fixed = set(range(len(self.words)))
        for a, ends in self.skips.items():
            fixed -= set(range(a, max(ends)))
        anchor = min(k for k in fixed if self.words[k] is not None)
        return {self.words[anchor]}, anchor

    def match(self, words: np.ndarray) -> int:
        """The length of the longest match at the beginning of ``words``, or 0."""
        states, longest = self.reach({0}), 0
        for k, word in enumerate(words.tolist(), 1):
            states = self.reach({s + 1 for s in states if s < len(self.words) and self.words[s] in (None, word)})
            if not states:
                break
            if len(self.words) in states:
                longest = k
        return longest


def scan_licenses(docs: DataFrame, templates: dict[str, str] = TEMPLATES, phrases: dict[str, str] = PHRASES) -> DataFrame:
    """Per row: doc_id, n_words, the phrases found, and the licence templates matched.

    ``base`` holds (label, word) for every place of a phrase, ``matches`` (label, word, length) for
    the longest match of a template at each place; words count from 0. ``score`` is the share of
    the text's words inside matches and phrases. A null or empty text has no words and score 0.
    """
    named = [(label, word_hashes(phrase)) for phrase, label in phrases.items()]
    automata = [Automaton.compile(label, template) for label, template in templates.items()]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors = [(a, *a.first_words()) for a in automata]
        for batch in batches:
            n_words, covered = np.zeros(len(batch), np.int64), np.zeros(len(batch), np.int64)
            base: list[list[dict]] = [[] for _ in range(len(batch))]
            matches: list[list[dict]] = [[] for _ in range(len(batch))]
            for block in hash_blocks(batch["text"], NOT_ALPHANUMERIC):
                words, bounds = block.hashes, block.bounds
                n_words[block.first_row : block.first_row + len(bounds) - 1] = np.diff(bounds)
                inside = np.zeros(len(words), bool)

                def row_of(at: int, bounds=bounds) -> int:
                    return int(np.searchsorted(bounds, at, "right")) - 1

                for label, phrase in named:
                    here = np.ones(max(0, len(words) - len(phrase) + 1), bool)
                    for k, word in enumerate(phrase):
                        here &= words[k : k + len(here)] == word
                    for at in np.flatnonzero(here).tolist():
                        row = row_of(at)
                        if at + len(phrase) <= bounds[row + 1]:
                            base[block.first_row + row].append({"label": label, "word": at - int(bounds[row])})
                            inside[at : at + len(phrase)] = True
                for automaton, first, ahead in anchors:
                    done = 0
                    for anchor in np.flatnonzero(words == next(iter(first))).tolist():
                        row = row_of(anchor)
                        for at in range(max(int(bounds[row]), anchor - ahead, done), anchor + 1):
                            if length := automaton.match(words[at : bounds[row + 1]]):
                                matches[block.first_row + row].append({"label": automaton.label, "word": at - int(bounds[row]), "length": length})
                                inside[at : at + length] = True
                                done = at + length
                                break
                total = np.r_[0, np.cumsum(inside)]
                covered[block.first_row : block.first_row + len(bounds) - 1] = np.diff(total[bounds])
            score = covered / np.maximum(n_words, 1)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(n_words), pa.array(base, _PLACE), pa.array(matches, _MATCH), pa.array(score)],
                ["doc_id", "n_words", "base", "matches", "score"],
            )

    return docs.select("doc_id", "text").mapInArrow(
        scan,
        "doc_id long, n_words long, base array<struct<label:string,word:bigint>>, "
        "matches array<struct<label:string,word:bigint,length:bigint>>, score double",
    )


_PLACE = pa.list_(pa.struct([("label", pa.string()), ("word", pa.int64())]))
_MATCH = pa.list_(pa.struct([("label", pa.string()), ("word", pa.int64()), ("length", pa.int64())]))
