"""Find license notices in documents, whole, reworded or broken over lines.

This is an exact set-similarity join between the blocks of all texts and a set
of templates: a block is found if it has a given share of a template's words.
Words are ordered by the number of texts that have them, rarest first.  A block
with enough of a template's words must have one of the template's first few,
so only blocks around such a rare word are looked at, and only those with
enough words from there on are compared.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtally._shipping import ship_with_tasks
from logtally.llm.shared import share

ship_with_tasks(__name__)

# Short phrases that are found only word for word.
PHRASES = {
    "cc-by": ["CC BY"],
    "gpl": ["General Public License"],
    "reserved": ["all rights reserved"],
}
# Opening or closing sentences of common licenses.
NOTICES = {
    "agpl": ["under the terms of the GNU Affero General Public License"],
    "apache-2.0": ["Licensed under the Apache License, Version 2.0"],
    "bsd": [
        "Redistribution and use in source and binary forms, with or without modification, "
        "are permitted provided that the following conditions are met",
    ],
    "cc-by-nc": ["Licensed under CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"],
    "cc-by-nd": ["Licensed under CC BY-ND 4.0", "Creative Commons Attribution-NoDerivatives 4.0 International License"],
    "cc-by-sa": ["Licensed under CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International License"],
    "cc0": ["Creative Commons CC0 1.0 Universal"],
    "gpl-2.0": ["GNU General Public License, version 2", "either version 2 of the GNU General Public License, or any later version"],
    "gpl-3.0": ["GNU General Public License, version 3", "either version 3 of the GNU General Public License, or any later version"],
    "isc": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"],
    "lgpl": ["under the terms of the GNU Lesser General Public License"],
    "mit": [
        "under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files, to deal in the Software without restriction",
    ],
    "mpl-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"],
    "public-domain": ["This is free and unencumbered software released into the public domain"],
}
# Templates go to every task, so together they have a bound.
MOST_TEMPLATE_WORDS = 1_000_000
LEAST_STEP = 8

_KEPT = b"0123456789abcdefghijklmnopqrstuvwxyz"
_WORD_BYTES = bytes(b if b >= 128 or b in _KEPT else b + 32 if 65 <= b <= 90 else 32 for b in range(256))


def words(text: str) -> list[bytes]:
    """Runs of digits, letters and non-ASCII characters, with A-Z lower-cased."""
    return text.encode().translate(_WORD_BYTES).split()


def find_notices(
    documents: DataFrame,
    notices: Mapping[str, Iterable[str]] = NOTICES,
    phrases: Mapping[str, Iterable[str]] = PHRASES,
    threshold: int = 90,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Per row ``<id>, n_words, places, notices``.

    ``places`` has a ``label, first_word`` for each place where the words of a
    phrase follow each other.  ``notices`` has a ``label, first_word, n_words,
    contained`` for each block of text with ``threshold`` percent or more of
    the distinct words of a notice, ``contained`` being their exact share.
    A notice of ``n`` words is sought in blocks of two to four times as many
    words, each starting in the middle of the one before, so a whole notice
    always lies in one block.  Words count from 0.

    Null and empty texts have no words, rows with equal or null ids are kept
    as they are, an empty table gives no rows, and other columns are ignored.
    """
    texts = documents.select(F.col(id_column).alias("id"), F.coalesce(text_column, F.lit("")).alias("text"))
    sought = [(label, words(text), False) for label, group in notices.items() for text in group]
    sought += [(label, words(text), True) for label, group in phrases.items() for text in group]
    if not all(found for _, found, _ in sought):
        raise ValueError("a template needs a word")
    if sum(len(found) for _, found, _ in sought) > MOST_TEMPLATE_WORDS:
        raise ValueError(f"templates have more than {MOST_TEMPLATE_WORDS} words together")
    index = share(documents.sparkSession, _Templates(sought, threshold, _frequencies(texts, {w for _, found, _ in sought for w in found})))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = pa.list_(pa.struct({"label": pa.string(), "first_word": pa.int64()}))
        notice = pa.list_(pa.struct({"label": pa.string(), "first_word": pa.int64(), "n_words": pa.int64(), "contained": pa.float64()}))
        for batch in batches:
            counts, places, found = [], [], []
            for text in batch["text"]:
                own = words(text.as_py())
                counts.append(len(own))
                both = index().search(own)
                places.append(both[0])
                found.append(both[1])
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array(counts, pa.int64()), pa.array(places, place), pa.array(found, notice)],
                names=["id", "n_words", "places", "notices"],
            )

    schema = (
        f"id {texts.schema['id'].dataType.simpleString()}, n_words long, places array<struct<label string, first_word long>>,"
        " notices array<struct<label string, first_word long, n_words long, contained double>>"
    )
    return texts.mapInArrow(scan, schema).withColumnRenamed("id", id_column)


def _frequencies(texts: DataFrame, vocabulary: set[bytes]) -> dict[bytes, int]:
    """Number of texts that have each word of ``vocabulary``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch["text"]:
                found.update(vocabulary.intersection(words(text.as_py())))
        yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.binary()), pa.array(found.values(), pa.int64())], names=["word", "n"])

    rows = texts.select("text").mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n")).collect()
    return {bytes(r.word): r.n for r in rows}


@dataclass
class _Template:
    label: str
    words: list[bytes]
    exact: bool
    distinct: frozenset[bytes]
    least: int
    step: int


class _Templates:
    """Templates by the rare words of which a matching block must have one."""

    def __init__(self, sought: list[tuple[str, list[bytes], bool]], threshold: int, frequencies: dict[bytes, int]) -> None:
        vocabulary = {w for _, found, _ in sought for w in found}
        self.ranks = {w: i for i, w in enumerate(sorted(vocabulary, key=lambda w: (frequencies.get(w, 0), w)))}
        self.by_rare_word: dict[bytes, list[tuple[int, _Template]]] = defaultdict(list)
        for label, found, exact in sought:
            ordered = sorted(set(found), key=self.ranks.__getitem__)
            least = len(ordered) if exact else max(1, -(-threshold * len(ordered) // 100))
            step = max(LEAST_STEP, 1 << (len(found) - 1).bit_length())
            template = _Template(label, found, exact, frozenset(ordered), least, step)
            for at, word in enumerate(ordered[: len(ordered) - least + 1]):
                self.by_rare_word[word].append((at, template))

    def search(self, text: list[bytes]) -> tuple[list[dict], list[dict]]:
        """Places of phrases and blocks with notices in the words of a text."""
        places: list[dict] = []
        notices: list[dict] = []
        if self.by_rare_word.keys().isdisjoint(text):
            return places, notices
        # The rarest word that a block has in common with a template, by its place in the template.
        first: dict[tuple[int, int], tuple[int, bytes, _Template]] = {}
        for i, word in enumerate(text):
            for at, template in self.by_rare_word.get(word, ()):
                for block in {max(0, i // template.step - 1), i // template.step}:
                    key = (id(template), block)
                    if key not in first or at < first[key][0]:
                        first[key] = (at, word, template)
        blocks: dict[tuple[int, int], list[int]] = {}
        for (_, block), (at, word, template) in first.items():
            start, end = block * template.step, (block + 2) * template.step
            key = (template.step, block)
            if key not in blocks:
                blocks[key] = sorted(self.ranks[w] for w in self.ranks.keys() & set(text[start:end]))
            own = blocks[key]
            if len(own) < template.least:
                continue
            # Words that both can still have in common, from this one on.
            if min(len(template.distinct) - at, len(own) - own.index(self.ranks[word])) < template.least:
                continue
            shared = len(template.distinct.intersection(text[start:end]))
            if shared < template.least:
                continue
            if template.exact:
                n = len(template.words)
                found = (i for i in range(start, min(start + template.step, len(text) - n + 1)) if text[i : i + n] == template.words)
                places += [{"label": template.label, "first_word": i} for i in found]
            else:
                size = min(end, len(text)) - start
                notices.append({"label": template.label, "first_word": start, "n_words": size, "contained": shared / len(template.distinct)})
        return places, notices
