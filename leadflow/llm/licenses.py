"""License notices in texts, found through a positional index of rare words.

Every notice has a key phrase that must be present. How many documents have
each word of the key phrases is counted over the whole corpus, and the two
rarest words of a phrase index it together with their places in it. The places
of those words in a document, each less its place in the phrase, must meet in
one start; there the whole phrase is compared word by word. A common word, as
"mit" is in German, is thus never looked up if the phrase has a rarer one.

License texts and file headers are often changed in places. They are found by
their rarest words, a dozen for each template. Every such word in a document
votes for a place where the template would begin. Where at least half of them
agree, give or take a few words put in or left out, the phrases that the license
can't do without are looked for.

All steps are SQL functions within one row. Texts are never shuffled.

Edge cases: null and empty texts have no words and no notices; a notice that
is repeated is reported at every place; equal texts have equal results; ties
in rarity go to the word that sorts first; an empty table gives no rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.sources.tables import read_table

#: How the headers of source files name the license, before its version.
GPL_HEADER = "gnu general public license as published by the free software foundation"
#: Label, usual wording, and the key phrase within it.
NOTICES = [
    ("mit", "released under the mit license", "under the mit license"),
    ("apache-2", "licensed under the apache license version 2 0", "apache license version 2"),
    ("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc"),
    ("cc-by-sa", "licensed under cc by sa 4 0", "cc by sa"),
    ("gpl-2", "licensed under the gnu general public license version 2", "gnu general public license version 2"),
    ("gpl-3", "licensed under the gnu general public license version 3", "gnu general public license version 3"),
    ("gpl-2", f"{GPL_HEADER} either version 2 of the license", f"{GPL_HEADER} either version 2"),
    ("gpl-3", f"{GPL_HEADER} either version 3 of the license", f"{GPL_HEADER} either version 3"),
    ("gpl-2", f"{GPL_HEADER} version 2", f"{GPL_HEADER} version 2"),
    ("gpl-3", f"{GPL_HEADER} version 3", f"{GPL_HEADER} version 3"),
    ("lgpl", "licensed under the gnu lesser general public license", "gnu lesser general public license"),
    ("mpl-2", "subject to the terms of the mozilla public license version 2 0", "mozilla public license version 2"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy", "permission is hereby granted free of charge"),
    ("bsd", "redistribution and use in source and binary forms with or without modification", "redistribution and use in source and binary forms"),
]
#: Label, the phrases without which it doesn't hold, and the text of a license or
#: of the header that files carry, without punctuation.
TEMPLATES = [
    ("mit", ["permission is hereby granted", "without restriction"], """
permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the
software to deal in the software without restriction including without limitation the rights to use copy modify merge publish
distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so subject to
the following conditions the above copyright notice and this permission notice shall be included in all copies or substantial
portions of the software the software is provided as is without warranty of any kind express or implied"""),
    ("bsd", ["redistribution and use", "binary form"], """
redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions
are met redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer
redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the
documentation and or other materials provided with the distribution"""),
    ("isc", ["permission to use copy modify", "the author disclaims"], """
permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that the
above copyright notice and this permission notice appear in all copies the software is provided as is and the author disclaims all
warranties with regard to this software including all implied warranties of merchantability and fitness"""),
    ("apache-2", ["apache license", "version 2"], """
licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license you may
obtain a copy of the license at http www apache org licenses license 2 0 unless required by applicable law or agreed to in writing
software distributed under the license is distributed on an as is basis without warranties or conditions of any kind either express
or implied see the license for the specific language governing permissions and limitations under the license"""),
    *[(f"gpl-{version}", ["gnu general public license", f"version {version}"], f"""
this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as published
by the free software foundation either version {version} of the license or at your option any later version this program is distributed in
the hope that it will be useful but without any warranty without even the implied warranty of merchantability or fitness for a
particular purpose see the gnu general public license for more details""") for version in (2, 3)],
    ("mpl-2", ["mozilla public license"], """
this source code form is subject to the terms of the mozilla public license v 2 0 if a copy of the mpl was not distributed with this
file you can obtain one at https mozilla org mpl 2 0"""),
]
#: Indexed words of a template, and how many words may be put in or left out.
RARE, SHIFT = 12, 10
#: Key phrases that decide a license by themselves.
PLAIN = ("under the mit license", "apache license version 2", "cc by nc")
#: Letters and digits, those beyond ASCII included.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(WORD), F.lit(0))


def literal(items: list[str]) -> Column:
    return F.array(*map(F.lit, items))


def document_counts(docs: DataFrame, text_col: str) -> dict[str, int]:
    """In how many documents each word of the key phrases and templates stands:
    one number for each of some hundred words, summed before the shuffle."""
    known = sorted({w for *_, text in NOTICES + TEMPLATES for w in text.split()})
    found = docs.select(F.explode(F.array_intersect(literal(known), words(F.col(text_col)))).alias("word"))
    return dict.fromkeys(known, 0) | {r["word"]: r["count"] for r in found.groupBy("word").count().collect()}


def key_starts(key: str, hits: Column, text: Column, index: list[str]) -> Column:
    """Where the key phrase begins, by the places of its indexed words."""
    phrase = key.split()

    def starts(word: str) -> Column:
        return F.transform(F.filter(hits, lambda h: h["word"] == word), lambda h: h["at"] - phrase.index(word))

    return F.filter(reduce(F.array_intersect, map(starts, index)), lambda s: (s >= 0) & (F.slice(text, s + 1, len(phrase)) == literal(phrase)))


def wording_share(wording: str, key: str, start: Column, text: Column) -> Column:
    """The share of the usual wording that stands around the key phrase."""
    usual = wording.split()
    before = len(wording[: wording.index(key)].split())
    same = [F.coalesce((F.get(text, start + (i - before)) == w).cast("int"), F.lit(0)) for i, w in enumerate(usual)]
    return reduce(Column.__add__, same) / len(usual)


def template_index(template: str, counts: dict[str, int]) -> dict[str, int]:
    """The rarest words that stand once in a template, and their places."""
    text = template.split()
    once = [w for w in text if text.count(w) == 1]
    return {w: text.index(w) for w in sorted(once, key=lambda w: (counts[w], w))[:RARE]}


def template_starts(template: str, phrases: list[str], index: dict[str, int], hits: Column, text: Column) -> Column:
    """(start, share) of a template's places in a document: where most of its
    indexed words agree, and all of ``phrases`` stand near."""
    places = F.create_map(*[F.lit(x) for item in index.items() for x in item])
    own = F.filter(hits, lambda h: h["word"].isin(list(index)))
    votes = F.array_sort(F.transform(own, lambda h: F.struct((h["at"] - places[h["word"]]).alias("start"), h["word"].alias("word"))))
    near = lambda start: F.size(F.array_distinct(F.filter(votes, lambda v: v["start"].between(start, start + SHIFT))["word"]))
    # A place is named by the first vote for it; votes soon after are for the same one.
    first = lambda v, i: F.when((i == 0) | (F.get(votes, i - 1)["start"] < v["start"] - SHIFT), F.struct(v["start"].alias("start"), (near(v["start"]) / len(index)).alias("share")))

    def holds(start: Column, phrase: str) -> Column:
        around = F.slice(text, F.greatest(start - SHIFT, F.lit(0)) + 1, len(template.split()) + 2 * SHIFT)
        return F.concat(F.lit(" "), F.array_join(around, " "), F.lit(" ")).contains(f" {phrase} ")

    enough = lambda s: (s["share"] >= 0.5) & reduce(Column.__and__, [holds(s["start"], phrase) for phrase in phrases])
    return F.when(F.size(own) * 2 >= len(index), F.filter(F.array_compact(F.transform(votes, first)), enough))


def with_notices(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Each row as struct ``doc``, with ``n_words`` and ``notices``, an array
    of (label, phrase, start, share), ``start`` counting words from 0."""
    counts = document_counts(docs, text_col)
    index = {key: sorted(set(key.split()), key=lambda w: (counts[w], w))[:2] for _, _, key in NOTICES}
    templates = [(label, phrases, text, template_index(text, counts)) for label, phrases, text in TEMPLATES]
    indexed = sorted({w for words in (*index.values(), *(t[-1] for t in templates)) for w in words})
    split = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc"), words(docs[text_col]).alias("words"))
    placed = F.transform("words", lambda w, i: F.when(w.isin(indexed), F.struct(i.alias("at"), w.alias("word"))))
    hits = split.withColumn("hits", F.filter(placed, lambda h: h.isNotNull()))

    def places(label: str, wording: str, key: str) -> Column:
        return F.transform(
            key_starts(key, F.col("hits"), F.col("words"), index[key]),
            lambda s: F.struct(
                F.lit(label).alias("label"), F.lit(key).alias("phrase"), s.alias("start"),
                wording_share(wording, key, s, F.col("words")).alias("share"),
            ),
        )

    def whole(label: str, phrases: list[str], text: str, rare: dict[str, int]) -> Column:
        starts = template_starts(text, phrases, rare, F.col("hits"), F.col("words"))
        notice = lambda s: F.struct(F.lit(label).alias("label"), F.lit("template").alias("phrase"), F.greatest(s["start"], F.lit(0)).alias("start"), s["share"].alias("share"))
        return F.coalesce(F.transform(starts, notice), F.array())

    found = [places(*notice) for notice in NOTICES] + [whole(*template) for template in templates]
    notices = F.when(F.size("hits") > 1, F.concat(*found)).otherwise(F.slice(F.concat(*found[:1]), 1, 0))
    return hits.select("doc", F.size("words").cast("long").alias("n_words"), notices.alias("notices"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """The licenses that every document names: how often and between which
    words the plain phrases stand, all labels, and how close the best notice
    comes to its usual wording."""
    found = with_notices(read_table(spark, folder, "documents"))
    found = found.withColumn("plain", F.filter("notices", lambda n: n["phrase"].isin(*PLAIN)))
    labels = lambda notices: F.array_join(F.array_sort(F.array_distinct(notices["label"])), ",")
    return found.select(
        F.col("doc.doc_id").alias("doc_id"), "n_words", F.size("plain").cast("long").alias("n_base"),
        F.array_min("plain.start").cast("long").alias("first_word"), F.array_max("plain.start").cast("long").alias("last_word"),
        labels(F.col("plain")).alias("base_labels"), labels(F.col("notices")).alias("labels"),
        F.coalesce(F.array_max("notices.share"), F.lit(0.0)).alias("score"),
    )
