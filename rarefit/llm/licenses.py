"""Licence scans by sentence rules (German, Manabe and Inoue, 2010), in built-in functions only.

A text is cut into sentences, and those with legal wording are normalised and mapped to identifiers of known
sentences. Ordered rules then claim runs of identifiers. A licence text with a clause added, missing or moved matches
no rule, and is reported as unrecognised instead of passing for the original.
"""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rarefit.functions.values import constant
from rarefit.llm.frames import let, text_or_empty
from rarefit.llm.license_rules import (
    CUE_KEYWORDS,
    LEGAL_WORDING,
    QUALIFIER_CONTEXT,
    QUALIFIERS,
    RULES,
    SENTENCES,
    TERMS,
    UNKNOWN,
    Rule,
)

# A stop before white space, but not that of "v. 2.0"; or a line that holds at most comment marks.
SENTENCE_END = r"(?<!\bv)[.!?](?=\s|$)|\n[ \t\r#*/]*\n"
NOT_NEGATED = r"(?<!\b(?:not|never) (?:licensed|released|distributed|available|covered)[a-z ]{0,40})"


def scan_licenses(
    documents: DataFrame,
    sentences: Mapping[str, str] = SENTENCES,
    rules: Sequence[Rule] = RULES,
    cues: Sequence[str] = CUE_KEYWORDS,
) -> DataFrame:
    """Add to every row what its whole ``text`` says about licences. Nothing is shuffled.

    ``sentence_ids`` are its legal sentences in order, ``licenses`` the distinct licences that rules found there,
    ``n_unmatched`` the sentences that no rule claimed, and ``terms`` the most restrictive of ``TERMS`` that applies.
    A text without legal wording, null and empty text included, has empty lists and the terms "none". Where rules
    compete, the earlier wins. Columns with those four names are replaced; all others, and repeated rows, are kept.
    """
    identifiers = let(
        F.lower(text_or_empty()),
        lambda text: _extract_sentence_ids(text, sentences, cues),
    )
    scanned = let(identifiers, lambda found: _apply_rules(found, rules))
    rows = documents.select(F.struct("*").alias("row"), F.inline(F.array(scanned)))
    added = rows.columns[1:]
    return rows.select(
        *(
            F.col("row")[n].alias(n)
            for n in documents.columns
            if n.lower() not in added
        ),
        *added,
    )


def _has_cue(text: Column, cues: Sequence[str]) -> Column:
    return reduce(operator.or_, (text.contains(cue) for cue in cues))


def _normalise_sentence(sentence: Column) -> Column:
    """Words without web addresses, comment marks, line breaks and signs, and with one spelling of "license"."""
    for pattern, replacement in (
        (r"https?://\S+", " "),
        ("licenc", "licens"),
        (r"(?<=\d)\+", " or later"),
    ):
        sentence = F.regexp_replace(sentence, pattern, replacement)
    return F.trim(F.regexp_replace(sentence, r"[^\p{L}\p{N}]+", " "))


def _find_match_position(pattern: str, sentence: Column) -> Column:
    """Where the sentence has the pattern without denying it, or 0. The look ahead spares the costly look behind."""
    return F.regexp_instr(
        sentence, F.lit(rf"\b(?={pattern}){NOT_NEGATED}(?:{pattern})\b")
    )


def _extract_sentence_ids(
    text: Column, sentences: Mapping[str, str], cues: Sequence[str]
) -> Column:
    def identify(sentence: Column) -> Column:
        """Headings and notices often lack a stop, so one sentence may hold several known ones."""
        places = (
            F.struct(
                _find_match_position(pattern, sentence).alias("place"),
                F.lit(name).alias("name"),
            )
            for name, pattern in sentences.items()
        )
        known = F.sort_array(
            F.filter(F.array(*places), lambda match: match["place"] > 0)
        )["name"]
        is_legal = sentence.rlike(rf"\b(?:{LEGAL_WORDING})\b")

        def counted(names: Column) -> Column:
            stands = F.exists(
                names,
                lambda name: ~name.isin(*QUALIFIERS)
                | sentence.rlike(QUALIFIER_CONTEXT),
            )
            return (
                F.when(stands, names)
                .when(is_legal, F.array(F.lit(UNKNOWN)))
                .otherwise(F.array())
            )

        return let(known, counted)

    cued = F.filter(
        F.split(text, SENTENCE_END), lambda sentence: _has_cue(sentence, cues)
    )
    found = F.flatten(
        F.transform(cued, lambda sentence: let(_normalise_sentence(sentence), identify))
    )
    return F.when(_has_cue(text, cues), found).otherwise(F.array())


def _apply_rules(identifiers: Column, rules: Sequence[Rule]) -> Column:
    """Identifiers are written as ``<A><B>``, and each rule in turn replaces its runs by ``[its number]``."""
    written = F.array_join(
        F.transform(identifiers, lambda name: F.concat(F.lit("<"), name, F.lit(">"))),
        "",
    )
    for number, rule in enumerate(rules):
        run = "".join(
            f"(?:<{name[:-1]}>)?" if name.endswith("?") else f"<{name}>"
            for name in rule.sentences.split()
        )
        written = F.regexp_replace(written, run, f"[{number}]")
    names = constant([rule.license for rule in rules], "array<string>")
    ranks = constant([TERMS.index(rule.terms) for rule in rules], "array<int>")

    def read(claimed: Column) -> Column:
        numbers = F.regexp_extract_all(claimed, F.lit(r"\[(\d+)\]")).cast("array<int>")
        unmatched = F.regexp_count(claimed, F.lit("<"))
        worst = F.greatest(
            F.array_max(F.transform(numbers, lambda number: ranks[number])),
            F.when(unmatched > 0, TERMS.index("unrecognised")),
        )
        return F.struct(
            F.array_distinct(F.transform(numbers, lambda number: names[number])).alias(
                "licenses"
            ),
            F.coalesce(constant(TERMS, "array<string>")[worst], F.lit("none")).alias(
                "terms"
            ),
            identifiers.alias("sentence_ids"),
            unmatched.cast("bigint").alias("n_unmatched"),
        )

    return let(F.when(F.size(identifiers) > 0, written).otherwise(""), read)
