"""Text quality rules using only Spark built-in functions: per-document statistics and frequent line removal."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rarefit.llm.frames import (
    WORD_PATTERN,
    let,
    aggregate_for_skew_join,
    text_or_empty,
    split_words,
)
from rarefit.operators.joins import hint_sort_merge
from rarefit.sources.folders import checkpoint

SYMBOL_PATTERN = r"[#*$%&|<>]"
WINDOW_WORDS = 3


def text_statistics(text: Column) -> Column:
    """Return a struct of five counts over the whole text, all 0 for null or empty text.

    ``n_words`` and ``word_chars`` count the words and their code points, ``n_symbols`` the characters ``#*$%&|<>``,
    ``n_dup_lines`` the lines that contain a word and duplicate an earlier line, and ``n_repeat_words`` the words
    covered by repeated trigrams. Runs in O(n log n) time in the length of the text.
    """
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))

    def compute_counts(words: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
            "n_dup_lines": let(
                lines, lambda items: F.size(items) - F.size(F.array_distinct(items))
            ),
            "n_repeat_words": F.when(
                F.size(words) > WINDOW_WORDS, _count_repeated_words(words)
            ).otherwise(0),
        }
        return F.struct(
            *(value.cast("bigint").alias(name) for name, value in counts.items())
        )

    return let(split_words(text), compute_counts)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams.

    N-grams are sorted by hash, with the start index in the low bits. Only those with equal hashes are compared as text.
    """
    starts = F.sequence(F.lit(0), F.size(words) - WINDOW_WORDS)

    def get_ngram(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(WINDOW_WORDS)]

    hashed = F.transform(
        starts,
        lambda start: F.shiftleft(F.xxhash64(*get_ngram(start)), 32).bitwiseOR(start),
    )
    hash_matches = _items_with_duplicate_keys(hashed, lambda key: F.shiftright(key, 32))
    candidate_starts = F.transform(
        hash_matches, lambda key: key.bitwiseAND(0xFFFFFFFF).cast("int")
    )
    candidate_ngrams = F.transform(
        candidate_starts,
        lambda start: F.struct(
            F.concat_ws(" ", *get_ngram(start)).alias("text"), start.alias("start")
        ),
    )
    repeated_starts = F.sort_array(
        _items_with_duplicate_keys(candidate_ngrams, lambda item: item["text"])["start"]
    )

    def count_covered_words(sorted_starts: Column) -> Column:
        increments = F.transform(
            sorted_starts,
            lambda start, i: F.least(
                start - F.get(sorted_starts, i - 1), F.lit(WINDOW_WORDS)
            ),
        )
        return F.reduce(increments, F.lit(0), lambda total, count: total + count)

    return let(repeated_starts, count_covered_words)


def _items_with_duplicate_keys(items: Column, key) -> Column:
    """Return the items whose key occurs more than once. The key must be a prefix of the items' sort order."""

    def filter_adjacent_duplicates(ordered: Column) -> Column:
        return F.filter(
            ordered,
            lambda item, i: key(item).isin(
                key(F.get(ordered, i - 1)), key(F.get(ordered, i + 1))
            ),
        )

    return let(F.sort_array(items), filter_adjacent_duplicates)


def normalise_line(line: Column) -> Column:
    """Reduce a line to its lower-case letters, so lines differing only in digits, symbols or whitespace are equal."""
    return F.lower(F.regexp_replace(F.replace(line, F.lit(" ")), r"[^\p{L}\p{M}]+", ""))


@dataclass(frozen=True)
class FrequentLineFilter:
    """Removes lines repeated across a host's documents, such as menus, notices and signatures.

    A line is frequent if it appears in more than ``max_documents`` of a host's documents, regardless of host size.
    A ``max_share`` above 0 exempts lines in at most that fraction of them, which makes results depend on host size.
    A document is flagged as ``depleted`` if frequent lines contain more than ``max_removed_share`` of its letters.
    """

    max_documents: int = 5
    max_share: float = 0.0
    max_removed_share: float = 0.5

    def remove(self, documents: DataFrame, host: str) -> DataFrame:
        """Add ``clean_text``, ``n_removed_lines``, ``removed_share`` and ``depleted`` to every row.

        Lines are compared by a hash of ``normalise_line``, grouped by the column ``host``; null is a valid host.
        Lines without letters are always kept. Rows with the same ``doc_id``, host and ``text`` count as one document
        and get the same result. Null text stays null, and neither null nor empty text is flagged as ``depleted``.
        Existing columns with those four names are replaced and all others are kept. Only hashes are counted and
        shuffled; the texts themselves are joined only if the caller selects them.
        """
        join_key = F.struct(
            F.col("doc_id").alias("id"),
            F.xxhash64(host).alias("host"),
            F.xxhash64("text").alias("text"),
        )
        removed_lines = self._removed_lines(
            documents.select(join_key.alias("document"), text_or_empty().alias("text"))
        )
        rows = documents.select(
            F.struct("*").alias("row"), join_key.alias("document"), "text"
        )
        joined = rows.join(hint_sort_merge(removed_lines), "document", "left")

        line_numbers = F.coalesce("line_numbers", F.array().cast("array<int>"))
        removed_share = F.coalesce("removed_share", F.lit(0.0))
        new_columns = {
            "clean_text": let(
                F.split("text", "\n"), lambda lines: _remove_lines(lines, line_numbers)
            ),
            "n_removed_lines": F.size(line_numbers).cast("bigint"),
            "removed_share": removed_share,
            "depleted": removed_share > self.max_removed_share,
        }
        passthrough_columns = [
            F.col("row")[name].alias(name)
            for name in documents.columns
            if name.lower() not in new_columns
        ]
        return joined.select(
            *passthrough_columns,
            *(value.alias(name) for name, value in new_columns.items()),
        )

    def _removed_lines(self, rows: DataFrame) -> DataFrame:
        """For each document with frequent lines, return their line numbers and their share of its letters."""

        def digest(line: Column) -> Column:
            return F.struct(
                F.xxhash64("document.host", line).alias("line"),
                F.length(line).alias("letters"),
            )

        digests = F.transform(
            F.split("text", "\n"), lambda line: let(normalise_line(line), digest)
        )
        hashed = checkpoint(rows.select("document", digests.alias("lines")).distinct())

        host = F.col("document.host").alias("host")
        # Deduplicate the hashes alone: array_distinct uses a hash set for numbers but compares structs pairwise.
        distinct_hashes = F.array_distinct(
            F.filter("lines", lambda line: line["letters"] > 0)["line"]
        )
        doc_frequencies = (
            hashed.select(host, F.explode(distinct_hashes).alias("line"))
            .groupBy("host", "line")
            .count()
        )
        above_threshold = doc_frequencies.filter(F.col("count") > self.max_documents)
        if self.max_share:
            host_sizes = aggregate_for_skew_join(
                hashed.select(host), "host", F.count("*").alias("host_documents")
            )
            above_threshold = above_threshold.join(host_sizes, "host").filter(
                F.col("count") > F.col("host_documents") * self.max_share
            )
        frequent_lines = above_threshold.select("line")

        total_letters = F.reduce(
            "lines.letters", F.lit(0), lambda total, count: total + count
        ).alias("total")
        lines = hashed.select("document", total_letters, "lines").select(
            "document", "total", F.posexplode("lines")
        )
        matched = lines.select("document", "total", "pos", "col.*").join(
            hint_sort_merge(frequent_lines), "line", "semi"
        )
        return matched.groupBy("document", "total").agg(
            F.collect_list("pos").alias("line_numbers"),
            (F.sum("letters") / F.col("total")).alias("removed_share"),
        )


def _remove_lines(lines: Column, line_numbers: Column) -> Column:
    remaining_indices = F.array_except(F.transform(lines, lambda _, i: i), line_numbers)
    return F.array_join(F.transform(remaining_indices, lambda i: lines[i]), "\n")
