"""Extract the main text of web pages with a two-pass, rule-based block classifier, following Pomikálek (2011).

The first pass classifies each block independently as good (G), bad (B), near-good (N), short (S) or heading (H).
The second resolves undecided blocks from their nearest good or bad neighbours. A page's classes are encoded as one
string, so that pass needs only a few regular expressions and no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridflow.llm.html_blocks import split_blocks
from gridflow.llm.rows import pack_row, unpack_row
from gridflow.llm.texts import apply_text_kernel

# The most common function words in English, German, French and Spanish.
STOP_WORDS = frozenset("""
    a an and are as at be but by for from had has have he in is it not of on or she that the they this to was we were
    which will with you
    auch auf aus bei das dem den der des die ein eine er es für hat im in ist mit nach nicht sich sie sind und von war
    wird zu
    au aux avec ce dans de des du elle en est et il la le les mais ne par pas plus pour que qui se sont sur un une à
    al como con de del el en es la las lo los más no para pero por que se su sus un una y
    """.split())

_BLOCKS = pa.list_(
    pa.struct(
        {
            "text": pa.string(),
            "link_chars": pa.int32(),
            "heading": pa.int32(),
            "zone": pa.string(),
        }
    )
)


@dataclass(frozen=True)
class BlockRules:
    """Thresholds for the first pass. Densities are fractions of a block's words or characters."""

    stop_words: frozenset[str] = STOP_WORDS
    short_chars: int = 70
    long_chars: int = 200
    low_stop_density: float = 0.1
    high_stop_density: float = 0.2
    max_link_density: float = 0.3
    max_article_link_density: float = 0.6


def extract_main_text(pages: DataFrame, rules: BlockRules = BlockRules()) -> DataFrame:
    """Add `text`: the good blocks of the full `html` in page order, separated by blank lines.

    Also adds `n_chars` of that text, `n_blocks` and `n_good_blocks`; existing columns with these names are replaced.
    Pages that are null, empty or have no good blocks yield an empty string. Malformed HTML is parsed on a best-effort
    basis. Rows are processed independently, so duplicates are preserved and empty input stays empty.
    """
    blocks = apply_text_kernel(
        _split_pages,
        "array<struct<text string, link_chars int, heading int, zone string>>",
        "html",
    )
    classes = F.array_join(
        F.transform("blocks", lambda block: _classify_block(block, rules)), ""
    )
    # The boundaries of a marked article count as good neighbours; page boundaries count as bad ones.
    boundary_label = F.when(F.array_contains("blocks.zone", "article"), "G").otherwise(
        "B"
    )
    labels = F.split(propagate_labels(classes, boundary_label), "")

    def get_text_if_good(block: Column, label: Column) -> Column:
        return F.when((label == "G") & (block.zone != "outside"), block.text)

    classified = pack_row(pages, blocks.alias("blocks")).withColumn(
        "good", F.array_compact(F.zip_with("blocks", labels, get_text_if_good))
    )
    with_text = classified.withColumns(
        {
            "text": F.array_join("good", "\n\n"),
            "n_blocks": F.size("blocks"),
            "n_good_blocks": F.size("good"),
        }
    )
    with_length = with_text.withColumn("n_chars", F.length("text").cast("long"))
    return unpack_row(with_length, "text", "n_chars", "n_blocks", "n_good_blocks")


def _split_pages(pages: pa.Array) -> pa.Array:
    decoded = (
        (html or b"").decode(errors="replace")
        for html in pages.cast(pa.large_binary()).to_pylist()
    )
    return pa.array([split_blocks(html) for html in decoded], _BLOCKS)


def _classify_block(block: Column, rules: BlockRules) -> Column:
    """The first pass. Inside a marked article, lists and foreign text lack stop words too, so only links condemn."""
    length = F.length(block.text)
    words = F.split(F.lower(block.text), " ")
    stop_density = F.size(
        F.filter(words, lambda word: word.isin(sorted(rules.stop_words)))
    ) / F.size(words)
    stop_bucket = F.width_bucket(
        stop_density,
        F.lit(rules.low_stop_density),
        F.lit(rules.high_stop_density),
        F.lit(1),
    )
    in_article = block.zone == "article"
    max_link_density = F.when(in_article, rules.max_article_link_density).otherwise(
        rules.max_link_density
    )
    class_by_bucket = F.array(
        F.when(in_article, "N").otherwise("B"),
        F.lit("N"),
        F.when(length > rules.long_chars, "G").otherwise("N"),
    )
    return (
        F.when(block.zone == "furniture", "B")
        # An ad embedded in an article is dropped later, and must not penalise the surrounding blocks.
        .when(block.zone == "outside", "S")
        .when(in_article & (block.heading == 1), "G")
        .when(block.link_chars > max_link_density * length, "B")
        .when((block.heading > 0) & (length <= rules.long_chars), "H")
        .when(length < rules.short_chars, F.when(in_article, "N").otherwise("S"))
        .otherwise(F.get(class_by_bucket, stop_bucket.cast("int")))
    )


def propagate_labels(classes: Column, boundary_label: Column) -> Column:
    """Resolve a string of first-pass classes to G and B labels (second pass). `boundary_label` pads both ends.

    A heading shortly before a good or near-good block becomes near-good, and otherwise short. If no block is good,
    near-good blocks are promoted to good. Undecided blocks between neighbours with the same label inherit it. Between
    a good and a bad neighbour, they are good from the good side up to the farthest near-good block.
    """
    padded = F.concat(boundary_label, classes, boundary_label)
    headings_resolved = F.translate(
        F.regexp_replace(padded, "H(?=[HS]{0,3}[GN])", "N"), "H", "S"
    )

    def promote_near_good(labels: Column) -> Column:
        return F.when(labels.contains("G"), labels).otherwise(
            F.translate(labels, "N", "G")
        )

    def resolve_run(run: Column) -> Column:
        num_good_left = F.length(F.regexp_extract(run, "^G([SN]*(?=G)|[SN]*N)", 1))
        num_good_right = F.length(F.regexp_extract(run, "^BS*(N[SN]*)G", 1))
        num_bad = F.length(run) - 2 - num_good_left - num_good_right
        segments = (("G", num_good_left), ("B", num_bad), ("G", num_good_right))
        return F.concat(
            *(F.repeat(F.lit(label), count) for label, count in segments),
            F.right(run, F.lit(1)),
        )

    # A one-element array makes the first pass evaluate once, however often `promote_near_good` references it.
    labels = F.transform(F.array(headings_resolved), promote_near_good)[0]
    runs_with_neighbours = F.regexp_extract_all(labels, F.lit("(?=([GB][SN]*[GB]))"), 1)
    return F.regexp_replace(
        F.array_join(F.transform(runs_with_neighbours, resolve_run), ""), ".$", ""
    )
