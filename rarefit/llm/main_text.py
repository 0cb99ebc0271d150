"""The main text of web pages, found by what the pages of a host do not share.

The token streams of a host's pages are concatenated, and a suffix array finds the long runs that distinct pages
repeat. Blocks that those runs cover are boilerplate if many pages have them, or if they stand in a slot of the
layout that holds little else, as rotating adverts do. An article that is merely published twice is neither, so both
copies keep it. What repetition cannot reveal, such as reader comments or the menu of a host's only page, is then
removed as far as the markup names it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rarefit.llm.arrays import (
    list_array,
    lengths_to_offsets,
    non_whitespace_mask,
    offsets_to_parent_indices,
    splitmix64,
    iter_text_slices,
    utf8_buffers,
    word_hashes,
)
from rarefit.llm.frames import limit_arrow_batch_size, text_or_empty
from rarefit.llm.html_blocks import ARTICLE, FURNITURE, UNMARKED, extract_blocks
from rarefit.llm.shard_sketches import SKETCH_SCHEMA, Sketch, shared_cells
from rarefit.llm.shard_tallies import MESSAGE_SCHEMA, Tally, replies_to
from rarefit.llm.suffix_array import RepeatIndex
from rarefit.operators.joins import broadcast_if_small
from rarefit.sources.folders import checkpoint

HOST_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*://|//)?(?:[^/?#@]*@)?([^/?#:\s]*)"

# The share of its tokens that repeats must cover for a block, or a slot, to count as repeated.
MAJORITY_THRESHOLD = 0.7
# A block with this many tokens of its own stays, even in a slot of the template.
MIN_UNIQUE_TOKENS = 30

# A host's sketch has this many cells for each byte of its HTML, so that few runs meet by chance.
CELLS_PER_BYTE = 2
# A run is sketched by the least of this many overlapping parts, which it often has in common with the next run.
ANCHOR_CHOICES = 3

# What the shards of a host tell each other, in this order.
_SKETCH, _SIGHTINGS, _EVIDENCE = range(3)


def extract_host(url: Column) -> Column:
    """The lower-case host of an address; empty if it has none."""
    return F.lower(
        F.regexp_extract(F.coalesce(url.cast("string"), F.lit("")), HOST_PATTERN, 1)
    )


@dataclass(frozen=True)
class MainTextExtractor:
    """Repeats count from ``min_tokens`` words and block marks.

    A run is part of the template if ``min_pages`` pages and ``min_share`` of a host's pages have it, or
    ``many_pages`` whatever their share. Inside an ``article`` element, where a shared passage is more likely to be
    text, it takes ``article_pages`` and ``article_share``. Only pages with some text of their own count.

    A host of more than ``shard_pages`` pages or ``shard_bytes`` of HTML is dealt at random to shards of about that
    size, each with a suffix array of its own. Spark adds their counts up over the whole host before any block is
    judged, so the result does not depend on the shards. A sketch first rules out most runs that no other shard has,
    so only the rest travel to be counted.
    """

    min_tokens: int = 8
    min_pages: int = 2
    min_share: float = 0.5
    article_pages: int = 5
    article_share: float = 0.8
    shard_pages: int = 256
    shard_bytes: int = 16 << 20
    many_pages: int = 20

    def extract(self, pages: DataFrame) -> DataFrame:
        """One row per input row: ``page_id``, ``url``, ``text``, ``n_chars`` and how many blocks went for what reason.

        ``text`` joins the blocks that stay by blank lines. ``n_repeated_blocks`` went as boilerplate of the host, and
        ``n_marked_blocks`` more because of their markup. Null or empty ``html`` gives empty text. Pages whose ``url``
        has no host are compared with nothing else. Repeated rows each give a row; other columns are ignored.
        """
        rows = pages.select(
            "page_id",
            "url",
            extract_host(F.col("url")).alias("host"),
            text_or_empty("html").alias("html"),
        )
        size = F.sum(F.octet_length("html"))
        by_size = F.ceil(
            F.greatest(F.count("*") / self.shard_pages, size / self.shard_bytes)
        )
        hosts = rows.groupBy("host").agg(
            by_size.alias("shards"), (CELLS_PER_BYTE * size + 1).alias("cells")
        )
        large = checkpoint(hosts.filter("shards > 1"))
        draw = F.xxhash64("page_id", "url", "html")
        shards = F.expr("if(host = '', 1, coalesce(shards, 1))")
        shard = F.when(F.col("host") == "", draw).otherwise(F.pmod(draw, shards))
        dealt = rows.join(broadcast_if_small(large), "host", "left").withColumns(
            {"shard": shard, "shards": shards}
        )

        blocks = F.arrow_udf(_parse_pages, "binary")("html").alias("blocks")
        cells = F.expr("coalesce(cells, 1) AS cells")
        parsed = limit_arrow_batch_size(dealt).select(
            "host", "shard", "shards", cells, "page_id", "url", blocks
        )
        names = pages.select("page_id", "url").schema.toNullable().toDDL()
        schema = (
            f"{names}, text string, n_repeated_blocks bigint, n_marked_blocks bigint"
        )
        # All passes read one shuffle, so pages are parsed and moved only once.
        by_shard = parsed.repartition("host", "shard").groupBy("host", "shard")

        def told(
            replies: list[DataFrame], work: Callable[[_Shard], pa.Table], result: str
        ) -> DataFrame:
            marked = (
                own.withColumn("topic", F.lit(topic))
                for topic, own in enumerate(replies)
            )
            together = by_shard.cogroup(
                reduce(DataFrame.union, marked).groupBy("host", "shard")
            )
            return together.applyInArrow(
                lambda own, heard: work(_Shard(self, own, heard)), result
            )

        met = shared_cells(
            by_shard.applyInArrow(
                lambda own: _Shard(self, own).sketch().notes(), SKETCH_SCHEMA
            )
        )
        seen = replies_to(
            told([met], lambda own: own.sightings().notes(), MESSAGE_SCHEMA)
        )
        counted = replies_to(
            told([met, seen], lambda own: own.evidence().notes(), MESSAGE_SCHEMA)
        )
        texts = told([met, seen, counted], self._extract, schema)
        n_chars = F.length("text").cast("bigint").alias("n_chars")
        return texts.select(
            "page_id", "url", "text", n_chars, "n_repeated_blocks", "n_marked_blocks"
        )

    def _extract(self, own: _Shard) -> pa.Table:
        shard = own.pages
        page_of = own.page_of
        zones = own.zones
        repeated = own.boilerplate()

        best_zones = np.full(len(shard), UNMARKED, np.int8)
        np.maximum.at(best_zones, page_of[~repeated], zones[~repeated])
        kept = ~repeated & (zones == best_zones[page_of])

        def per_page(chosen: np.ndarray) -> np.ndarray:
            return np.bincount(page_of[chosen], minlength=len(shard))

        texts = list_array(own.texts.filter(kept), lengths_to_offsets(per_page(kept)))
        removed = (per_page(repeated), per_page(~repeated & ~kept))
        columns = [
            shard["page_id"],
            shard["url"],
            pc.binary_join(texts, "\n\n"),
            *removed,
        ]
        return pa.table(
            columns, ["page_id", "url", "text", "n_repeated_blocks", "n_marked_blocks"]
        )


class _Shard:
    """Some pages of a host and their suffix array.

    ``replies`` are the other shards' answers so far to this one's ``sketch``, ``sightings`` and ``evidence``.
    """

    def __init__(
        self,
        settings: MainTextExtractor,
        pages: pa.Table,
        replies: pa.Table | None = None,
    ):
        self._settings = settings
        self.pages = pages
        self._replies = replies
        self.texts, slots, self.zones, self.page_of = _unpack_blocks(pages["blocks"])
        data, offsets = utf8_buffers(
            pc.binary_join_element_wise("<", slots, "> ", self.texts, " ", "")
        )
        self._tokens, token_offsets = word_hashes(
            data, offsets, non_whitespace_mask(data)
        )
        self._token_pages = self.page_of[offsets_to_parent_indices(token_offsets)]
        self._starts = token_offsets[:-1]
        self._sizes = np.diff(token_offsets)
        self._slots, self._slot_of = np.unique(
            self._tokens[self._starts], return_inverse=True
        )
        # A host's only shard has nobody to ask about its runs.
        asked = slice(None if pages["shards"][0].as_py() > 1 else 0)
        self._runs = _NgramHashes(
            self._tokens[asked], self._token_pages[asked], settings.min_tokens
        )

    def sketch(self) -> Sketch:
        """Every run that these pages have, in brief."""
        return Sketch(self.pages, self._runs.anchors())

    def sightings(self) -> Tally:
        """The runs that another shard may have too."""
        _, runs, _ = self._suspects
        return Tally(self.pages, runs, np.ones(len(runs), np.uint8))

    def evidence(self) -> Tally:
        """What the pages with text of their own show of each slot, and of each run that another shard has too."""
        return self._evidence(*self._originality())[0]

    def boilerplate(self) -> np.ndarray:
        """For each block, whether repeats across all pages of its host show it to be part of the template."""
        rule, (shared, own, own_text, original) = self._settings, self._originality()
        tally, by_slot = self._evidence(shared, own, own_text, original)
        others, is_main_slot = tally.read(self._heard(_EVIDENCE))
        originals = original.sum() + others[0]
        elsewhere = np.zeros(len(shared), np.int64)
        shared_tokens, all_tokens, voters = by_slot + others[
            1 : 1 + by_slot.size
        ].reshape(by_slot.shape)
        elsewhere[shared] = others[1 + by_slot.size :]

        widespread = np.where(
            self.zones == ARTICLE,
            self._covered(
                original,
                max(rule.article_pages, rule.article_share * originals),
                elsewhere,
            ),
            self._covered(
                original,
                max(rule.min_pages, min(rule.many_pages, rule.min_share * originals)),
                elsewhere,
            ),
        )
        is_template = (shared_tokens > MAJORITY_THRESHOLD * all_tokens) & ~is_main_slot
        enough = voters[self._slot_of] >= np.where(
            self.zones == ARTICLE, rule.article_pages, rule.min_pages
        )
        return (widespread >= MAJORITY_THRESHOLD * self._sizes) | (
            is_template[self._slot_of] & enough & (own < MIN_UNIQUE_TOKENS)
        )

    @cached_property
    def _repeats(self) -> RepeatIndex:
        return RepeatIndex(self._tokens, self._token_pages, self._settings.min_tokens)

    @cached_property
    def _suspects(self) -> tuple[np.ndarray, ...]:
        """The starts of the runs that the sketch did not rule out, their distinct digests and each start's number."""
        starts = self._runs.starts[self.sketch().read(self._heard(_SKETCH))]
        return starts, *np.unique(self._runs.digests(starts), return_inverse=True)

    def _heard(self, topic: int) -> pa.Table:
        return self._replies.filter(np.asarray(self._replies["topic"]) == topic)

    def _covered(
        self, counted_pages: np.ndarray, min_pages: float, elsewhere: np.ndarray
    ) -> np.ndarray:
        return np.add.reduceat(
            self._repeats.covered(counted_pages, min_pages, elsewhere),
            self._starts,
            dtype=np.int64,
        )

    def _originality(self) -> tuple[np.ndarray, ...]:
        """Which runs other shards have, each block's unrepeated tokens, those that are text, and who has text."""
        (starts, _, run_no), by_start = self._suspects, np.zeros(
            len(self._tokens), np.int64
        )
        by_start[starts] = self.sightings().read(self._heard(_SIGHTINGS))[0][run_no]
        everyone = np.ones(len(self.pages), bool)
        elsewhere = by_start[self._repeats.firsts]
        own = self._sizes - self._covered(everyone, 2, elsewhere)
        own_text = own * (
            (own > MAJORITY_THRESHOLD * self._sizes) & (self.zones != FURNITURE)
        )
        original = (
            np.bincount(self.page_of, own_text, len(everyone))
            >= self._settings.min_tokens
        )
        return elsewhere > 0, own, own_text, original

    def _evidence(
        self,
        shared: np.ndarray,
        own: np.ndarray,
        own_text: np.ndarray,
        original: np.ndarray,
    ) -> tuple[Tally, np.ndarray]:
        """The tally, and the part of it that gives each slot's shared tokens, all its tokens and its pages."""
        slot_of = self._slot_of
        slots = len(self._slots)
        pages = len(self.pages)
        votes = original[self.page_of]
        voters = np.bincount(
            np.unique((slot_of * pages + self.page_of)[votes]) // pages, minlength=slots
        )
        tokens = (
            np.bincount(slot_of, sizes * votes, slots)
            for sizes in (self._sizes - own, self._sizes)
        )
        by_slot = np.array([*tokens, voters])
        slot_keys = splitmix64(
            self._slots + np.arange(1, 4, dtype=np.uint64)[:, None]
        ).ravel()
        keys = np.concatenate(
            [
                np.zeros(1, np.uint64),
                slot_keys,
                self._runs.digests(self._repeats.firsts[shared]),
            ]
        )
        amounts = np.concatenate(
            [[original.sum()], by_slot.ravel(), self._repeats.spread(original)[shared]]
        )
        text_by_slot = np.bincount(slot_of, own_text, slots)
        return (
            Tally(
                self.pages, keys, amounts.astype(np.uint64), self._slots, text_by_slot
            ),
            by_slot,
        )


class _NgramHashes:
    """Hashes of the runs of ``length`` tokens, which begin at ``starts`` and stay within their page."""

    def __init__(self, tokens: np.ndarray, page_of: np.ndarray, length: int):
        self._tokens = tokens
        self._length = length
        self._part_length = max(1, length + 1 - ANCHOR_CHOICES)
        last_pages = page_of[length - 1 :]
        self.starts = np.flatnonzero(last_pages == page_of[: len(last_pages)])
        self._parts = splitmix64(tokens)
        for place in range(1, self._part_length):
            self._parts = splitmix64(self._parts[:-1] + tokens[place:])

    def anchors(self) -> np.ndarray:
        """For each run, the hash of one of its parts. Equal runs choose the same part."""
        parts = (
            self._parts[shift:][self.starts]
            for shift in range(self._length - self._part_length + 1)
        )
        return splitmix64(reduce(np.minimum, parts))

    def digests(self, starts: np.ndarray) -> np.ndarray:
        """A 64-bit hash of the whole run at each of these ``starts``."""
        digests = self._parts[starts]
        for place in range(self._part_length, self._length):
            digests = splitmix64(digests + self._tokens[starts + place])
        return digests


def _parse_pages(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Each page's blocks, a line for every field, behind their size. Spark's default codec shrinks prose far less."""
    codec = pa.Codec("zstd", 3)

    def packed(html: str) -> bytes:
        lines = "".join(
            f"{text}\n{slot}\n{zone}\n" for text, slot, zone in extract_blocks(html)
        ).encode()
        return len(lines).to_bytes(4, "little") + codec.compress(lines, asbytes=True)

    for batch in batches:
        for part in iter_text_slices(batch):
            yield pa.array([packed(html) for html in part.to_pylist()], pa.binary())


def _unpack_blocks(
    parsed: pa.ChunkedArray,
) -> tuple[pa.Array, pa.Array, np.ndarray, np.ndarray]:
    """The text, slot, zone and page of all blocks."""
    codec = pa.Codec("zstd")
    pages = [
        codec.decompress(own[4:], int.from_bytes(own[:4], "little"), asbytes=True)
        for own in parsed.to_pylist()
    ]
    page_of = np.repeat(
        np.arange(len(pages)), [page.count(b"\n") // 3 for page in pages]
    )
    lines = pc.split_pattern(
        pa.array([b"".join(pages)]).view(pa.string()), "\n"
    ).flatten()
    texts, slots, zones = (
        lines.take(np.arange(field, 3 * len(page_of), 3)) for field in range(3)
    )
    return texts, slots, zones.cast(pa.int8()).to_numpy(), page_of
