"""Test main-text extraction on synthetic pages, and label propagation against a reference implementation."""

from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gridflow.llm.extraction import extract_main_text, propagate_labels
from gridflow.llm.html_blocks import split_blocks
from tests.llm.corpus import assert_columns_preserved, make_text, with_clashing_columns
from tests.plans import get_plan_operators

ENGLISH_PARAGRAPH = " ".join(
    ["The ferry to the island is late, and it has been so for most of the week."] * 4
)
GERMAN_PARAGRAPH = " ".join(
    ["Die Fähre ist nicht pünktlich, und das hat mit dem Wetter auf der Insel zu tun."]
    * 3
)
KEYWORDS = make_text(40, 0)
NAV_LINKS_HTML = (
    '<ul><li><a href="/a">Home</a><li><a href="/b">All the news of the day</a></ul>'
)

PAGES = {
    "marked article": (
        f"<title>T</title><header><h1>Site</h1></header><nav>{NAV_LINKS_HTML}</nav><div class='cookieNotice'>{ENGLISH_PARAGRAPH}</div>"
        f"<article><header><h1>Late</h1><p>By someone</p></header><p>{ENGLISH_PARAGRAPH}<div class='ad'>Buy</div><p>Yes."
        f"<h2>More</h2><p>{KEYWORDS}</p><h3>See also</h3>{NAV_LINKS_HTML}<form><p>{GERMAN_PARAGRAPH}</form><p>End.</article>"
        f"<section id='comments'><article>{GERMAN_PARAGRAPH}</article></section><div>{GERMAN_PARAGRAPH}</div><footer>{ENGLISH_PARAGRAPH}</footer>",
        ["Late", ENGLISH_PARAGRAPH, "Yes.", "More", KEYWORDS, "End."],
    ),
    "no telling markup": (
        f"<div>Welcome</div>{NAV_LINKS_HTML}<h2>Late</h2><div>{ENGLISH_PARAGRAPH}</div><div>Yes.</div><div>{GERMAN_PARAGRAPH}</div>"
        f"<div>Print</div>{NAV_LINKS_HTML}<div>{KEYWORDS}</div><div>Imprint</div>",
        ["Late", ENGLISH_PARAGRAPH, "Yes.", GERMAN_PARAGRAPH],
    ),
    "references, inline tags and white space": (
        "<main><p> a&amp;b\n <b>bo</b>ld<br>&#x1F600;&nbsp;&lt;p&gt; <a href='x'>link</a> <!-- no --></main>",
        ["a&b bold 😀 <p> link"],
    ),
    "scripts, styles and hidden text": (
        "<article><style>p{}</style><p>One<script>x='</p>'</script> two<p hidden>no<p style='display: none'>no<p>3",
        ["One two", "3"],
    ),
    "a class that only describes": (
        f"<div class='has-sidebar'><p>{ENGLISH_PARAGRAPH}</p><aside>{GERMAN_PARAGRAPH}</aside></div>",
        [ENGLISH_PARAGRAPH],
    ),
    "broken markup": (
        "</div><article><![odd]><p><b>One<p>1 < 2</i></span><a hre",
        ["One", "1 < 2"],
    ),
    "references to no character": (
        f"<main><p>a&#{'9' * 5000};b<p>&#1;<p>c",
        ["a\ufffdb", "c"],
    ),
    "paragraphs made with line breaks": (
        f"<td>{NAV_LINKS_HTML}<td>{ENGLISH_PARAGRAPH}<br> <br/>{GERMAN_PARAGRAPH}",
        [ENGLISH_PARAGRAPH, GERMAN_PARAGRAPH],
    ),
    "only furniture": (
        f"<nav>{NAV_LINKS_HTML}</nav><footer>{ENGLISH_PARAGRAPH}</footer>",
        [],
    ),
    "very many blocks": ("<article>" + "<div><p>Line." * 30_000, ["Line."] * 30_000),
    "empty": ("", []),
    "null": (None, []),
}


@pytest.fixture(scope="module")
def extracted(spark):
    pages = spark.createDataFrame(
        [(name, html) for name, (html, _) in PAGES.items()], "name string, html string"
    )
    return {row.name: row for row in extract_main_text(pages).collect()}


@pytest.mark.parametrize("name", PAGES)
def test_extracts_main_text(extracted, name):
    expected = "\n\n".join(PAGES[name][1])
    assert (extracted[name].text, extracted[name].n_chars) == (expected, len(expected))


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(
        st.sampled_from(
            [
                *"<>/!?[]-=\"' &#;1x\n\0",
                "p",
                "a",
                "br",
                "script",
                "class",
                "<p>",
                "</p>",
                "<!",
            ]
        )
    )
)
def test_blocks_are_non_empty_and_whitespace_normalized(fragments):
    assert all(
        block.text == " ".join(block.text.split()) != ""
        for block in split_blocks("".join(fragments))
    )


def classify_from_neighbours(classes, index):
    """Resolve a short (S) or near-good (N) block using its nearest good (G) or bad (B) neighbours.

    If they disagree, the block is good only if it or the first non-short block on the bad side is near-good.
    """
    left = classes[:index][::-1] + "B"
    right = classes[index + 1 :] + "B"
    neighbour_labels = [side.lstrip("SN")[0] for side in (left, right)]
    if classes[index] in "GB" or neighbour_labels[0] == neighbour_labels[1]:
        return classes[index] if classes[index] in "GB" else neighbour_labels[0]
    bad_side = (left, right)[neighbour_labels.index("B")]
    return "G" if "N" in (classes[index], bad_side.lstrip("S")[0]) else "B"


def test_label_propagation_matches_reference_on_short_pages(spark):
    pages = [
        "".join(classes)
        for n_blocks in range(1, 7)
        for classes in product("GBNS", repeat=n_blocks)
        if "G" in classes
    ]
    df = spark.createDataFrame([(classes,) for classes in pages], "classes string")
    for classes, labels in df.select(
        "classes", propagate_labels(F.col("classes"), F.lit("B"))
    ).collect():
        assert labels == "".join(
            classify_from_neighbours(classes, i) for i in range(len(classes))
        ), classes


def test_handles_duplicate_rows_clashing_columns_and_empty_input(spark):
    rows = [(None, f"<p>{ENGLISH_PARAGRAPH}", "old")] * 2
    pages = with_clashing_columns(
        spark.createDataFrame(rows, "page_id long, html string, text string")
    )
    result = extract_main_text(pages)
    assert_columns_preserved(
        result, pages, "text", "n_chars", "n_blocks", "n_good_blocks"
    )
    assert [row.text for row in result.collect()] == [ENGLISH_PARAGRAPH] * 2
    assert "Exchange" not in get_plan_operators(result)
    assert extract_main_text(pages.limit(0)).isEmpty()
