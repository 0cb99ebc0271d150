"""Language identification by cross-parsing entropy.

Each language is modelled by a suffix automaton built from labelled text. A document is greedily parsed into the
longest phrases found in that text. The phrase count times the bits needed to encode a phrase estimates the
document's cross-entropy (Ziv and Merhav, 1993), and the language with the lowest estimate is predicted.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rarefit.functions.chance import DEFAULT_SEED, seeded_hash, uniform
from rarefit.llm.arrays import iter_text_slices
from rarefit.llm.cross_parsing import (
    PhraseCounter,
    normalise_to_bytes,
    interleave_blocks,
)
from rarefit.llm.frames import limit_arrow_batch_size, let, text_or_empty
from rarefit.runtime import collect_bounded, create_small_dataframe

UNDETERMINED = "und"
MAX_LANGUAGES = 256
PASSAGE_CHARS = 128
# Oversample because duplicates and passages without letters add nothing to a sample.
OVERSAMPLING = 4
# A margin of this many bits makes a language e times as likely. It exceeds 1.44 because phrases are not independent.
BITS_PER_NAT = 8.0
# Baseline cost of encoding letters in any script without a model; a phrase always costs more.
RAW_BITS_PER_BYTE = 7.0
PARSED_BYTES = 5 << 19


@dataclass(frozen=True)
class LanguageIdentifier:
    counters: Mapping[str, PhraseCounter]

    @classmethod
    def fit(
        cls,
        labelled_df: DataFrame,
        sample_bytes: int = 32_768,
        seed: int = DEFAULT_SEED,
    ) -> LanguageIdentifier:
        """Fit a model for each language in ``lang`` from ``text``, ignoring rows where either is missing.

        ``sample_bytes`` caps the training text per language, which is sampled as short passages from all parts of
        all documents. An automaton has at most twice that many states, each using four bytes per distinct byte value:
        about 8 MB for a Latin alphabet. Duplicate rows count once. More than 256 languages raises an error.
        """
        df = labelled_df.select(
            F.col("lang").cast("string"), text_or_empty().alias("text")
        )
        passages = _sample_passages(
            df.filter("lang IS NOT NULL AND text != ''"),
            OVERSAMPLING * sample_bytes,
            seed,
        )
        samples = {
            lang: normalise_to_bytes(pa.array(texts))[0][:sample_bytes].tobytes()
            for lang, texts in passages.items()
        }
        return cls(
            {
                lang: PhraseCounter.of(samples[lang])
                for lang in sorted(samples)
                if samples[lang]
            }
        )

    def predict(self, documents: DataFrame) -> DataFrame:
        """Add ``lang_pred`` and ``score`` to each row, based only on its full ``text``. Requires no shuffle.

        The score ranges from 0 to 1. It compares the predicted language with the other languages and a byte-by-byte
        encoding baseline, so it is low for an unknown script. Ties go to the first language in code point order.
        Null text and text without letters get "und" and 0, as does all text if the model has no languages.
        Existing columns with those two names are replaced; other columns and duplicate rows are preserved.
        """

        @F.arrow_udf("lang_pred string, score double")
        def identify(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [
                    self._identify(batch)
                    for batch in iter_text_slices(texts, PARSED_BYTES)
                ]
            )

        pred = identify(text_or_empty())
        return limit_arrow_batch_size(documents).withColumns(
            {"lang_pred": pred["lang_pred"], "score": pred["score"]}
        )

    def keep_identified(
        self, documents: DataFrame, min_score: float = 0.5
    ) -> DataFrame:
        """Filter to rows identified as a known language with at least ``min_score``, leaving the columns unchanged."""
        scored_df = self.predict(documents.select(F.struct("*").alias("row"), "text"))
        return scored_df.filter(
            (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= min_score)
        ).select("row.*")

    def _identify(self, texts: pa.Array) -> pa.Array:
        languages = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.counters:
            data, offsets = normalise_to_bytes(texts)
            blocks, text_indices = interleave_blocks(data, offsets)
            counters = self.counters.values()
            bits = [
                np.bincount(text_indices, c.phrases(blocks), len(texts))
                * c.bits_per_phrase
                for c in counters
            ]
            costs = np.array([*bits, RAW_BITS_PER_BYTE * np.diff(offsets)])
            odds = np.exp((costs.min(axis=0) - costs) / BITS_PER_NAT)
            has_letters = pc.match_substring_regex(texts, r"\pL").to_numpy(
                zero_copy_only=False
            )
            languages[has_letters] = np.array(list(self.counters), object)[
                costs[:-1].argmin(axis=0)
            ][has_letters]
            scores[has_letters] = (odds[:-1].max(axis=0) / odds.sum(axis=0))[
                has_letters
            ]
        return pa.StructArray.from_arrays(
            [pa.array(languages, pa.string()), pa.array(scores)], ["lang_pred", "score"]
        )


def _sample_passages(
    rows: DataFrame, num_chars: int, seed: int
) -> dict[str, list[str]]:
    """Sample distinct passages totalling about ``num_chars`` characters per language, in random order."""
    sizes_df = rows.groupBy("lang").agg(F.sum(F.length("text")).alias("chars"))
    rates = [
        (row["lang"], num_chars / row["chars"])
        for row in collect_bounded(sizes_df, MAX_LANGUAGES, "languages")
    ]

    def sample_start_positions(text_hash: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.length("text"), F.lit(1)), F.lit(PASSAGE_CHARS)
        )
        return F.filter(
            starts,
            lambda start: uniform(seed, "passage", text_hash, start) < F.col("share"),
        )

    passages_df = (
        rows.join(
            F.broadcast(
                create_small_dataframe(
                    rows.sparkSession, rates, "lang string, share double"
                )
            ),
            "lang",
        )
        .select(
            "lang",
            "text",
            F.explode(let(F.xxhash64("text"), sample_start_positions)).alias("start"),
        )
        .select(
            "lang", F.substring("text", F.col("start"), PASSAGE_CHARS).alias("passage")
        )
        .distinct()
        .withColumn("ticket", seeded_hash(seed, "order", "passage"))
    )
    passages_by_lang: dict[str, list[str]] = {}
    max_rows = (2 * num_chars + 1000) * len(rates)
    for row in sorted(
        collect_bounded(passages_df, max_rows, "passages"),
        key=lambda row: row["ticket"],
    ):
        passages_by_lang.setdefault(row["lang"], []).append(row["passage"])
    return passages_by_lang
