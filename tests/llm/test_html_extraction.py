"""Tests for HTML main-text extraction. All pages are synthetic."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.made_up import TextGenerator, assert_extra_columns_preserved, table
from tests.support.compare import count_values, collect_rows, get_physical_plan
from weirflow.llm.html_extraction import extract_text, extract_main_text

TEXT_GENERATOR = TextGenerator()
BLOCKS = [
    "A headline",
    "Short.",
    TEXT_GENERATOR.text(90),
    "Yes.",
    TEXT_GENERATOR.text(70),
    TEXT_GENERATOR.text(60),
    "End.",
]
ARTICLE = f"<h1>{BLOCKS[0]}</h1>" + "".join(f"<p>{block}</p>" for block in BLOCKS[1:])
LINKS = "<ul>" + '<li><a href="/x">Section name</a>' * 8 + "</ul>"
ASIDE_TEXT = TEXT_GENERATOR.text(120)
LAYOUTS = {
    "semantic": f"<header><h1><a href=/>Site</a></h1></header><nav>{LINKS}</nav><main><article>"
    f"{ARTICLE}</article><section id=comments><article><p>{ASIDE_TEXT * 5}</p></article></section>"
    f"</main><aside><p>{ASIDE_TEXT}</p></aside><footer>{ASIDE_TEXT}</footer>",
    "labelled": f"<div class='cookie-bar'>{ASIDE_TEXT}</div><div class='page has-sidebar'><div>{ARTICLE}"
    f"</div><div class=rightSidebar>{ASIDE_TEXT}</div></div><div id=site_footer>{ASIDE_TEXT}</div>",
    "unlabelled": f"<div>{LINKS}</div><div>Buy one now.</div><div>{ARTICLE}</div>"
    f"<div>{LINKS}</div><div><b>All</b> rights <i>reserved</i> by the owner.</div>",
    "table": f"<table><tr><td>{LINKS}<td>{ARTICLE}<td>{LINKS}<tr><td>Small print</table>",
    "flat": f"{LINKS}<div>Buy one now.</div>{ARTICLE}<div>Small print</div>{LINKS}",
    "in a form": f"<form><div>{LINKS}</div><div>{ARTICLE}</div><input><button>Go</button></form>",
    "site name first": f"<header><h1>Site</h1></header><article>{ARTICLE}</article>",
    "labelled site name": f"<div class=site-header><h1>Site</h1></div><div>{ARTICLE}</div>",
    "interrupted": "<article>"
    + ARTICLE.replace(
        "<p>Yes.", f"<div class=ad>{ASIDE_TEXT}</div><form><p>Join us</form><p>Yes."
    )
    + f"<p hidden>{ASIDE_TEXT}</p><script>let a = '</p>x'</script><!-- {ASIDE_TEXT} -->{LINKS}</article>",
    "own header": "<article>"
    + ARTICLE.replace("<h1>", "<header><h1>").replace(
        "</h1>", "</h1><p>By someone</header>"
    ),
    "unclosed": f"<nav>{LINKS}</nav><div>{ARTICLE.replace('</p>', '<b>')}</div><footer>{ASIDE_TEXT}",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    page = f"<!DOCTYPE html><html><head><title>Tab</title></head><body>{LAYOUTS[layout]}</body>"
    assert extract_main_text(page) == " ".join(BLOCKS)


HEAD, BODY = ARTICLE.split("</p>", 1)
TEASER = "<article><h1>Teaser</h1><p>x</p></article>"
FRAGMENTED_LAYOUTS = {
    "teaser in an aside": f"<div class=post>{ARTICLE}</div><aside>{TEASER}</aside>",
    "labelled teaser": f"<div class=related>{TEASER}</div><div class=post>{ARTICLE}</div>",
    "body beside the article": f"<article>{HEAD}</article><div>{BODY}</div>",
    "two articles": f"<article>{ARTICLE.replace('<p>Yes.', '</article><article><p>Yes.')}",
}


@pytest.mark.parametrize("layout", FRAGMENTED_LAYOUTS)
def test_extracts_text_outside_article_element(layout):
    assert extract_main_text(FRAGMENTED_LAYOUTS[layout]) == " ".join(BLOCKS)


def test_excludes_teaser_containing_the_only_h1():
    page = f"<div>{ARTICLE.replace('h1>', 'h2>')}</div><aside>{TEASER}</aside>"
    assert extract_main_text(page) == " ".join(BLOCKS)


@pytest.mark.parametrize("tag", ["article", "div"])
def test_keeps_small_dense_region_and_drops_sparse_lines(tag):
    main_region = f"<{tag}>{ARTICLE}{BODY * 5}</{tag}>"
    page = (
        f"{main_region}{LINKS}<div>Buy one now.</div>{LINKS}<section>{BODY}</section>"
    )
    assert extract_main_text(page) == " ".join(BLOCKS + BLOCKS[2:] * 6)


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("<p>a &amp;lt; &#233;&#x1F600; &copy;</p>", "a &lt; é😀 ©"),
        ("<p> one\n\t two<br>th<b>r</b>ee </p><p>four", "one two three four"),
        (
            "<p>see <a href=x>this long linked title</a></p>",
            "see this long linked title",
        ),
        ("no markup, 1 < 2", "no markup, 1 < 2"),
        ("\ufeff<p>a<![odd b]>c &#" + "9" * 5000 + ";", "ac �"),
        ("<div>" * 5000 + "deep", "deep"),
        (f"<nav>{ASIDE_TEXT}</nav>{LINKS}", ""),
    ],
    ids=["references", "spacing", "link", "plain", "damaged", "deep", "no article"],
)
def test_handles_markup_edge_cases(html, text):
    assert extract_main_text(html) == text


MARKUP_FRAGMENTS = "< > </ <p> </p> <div> </div> <h1> <li> <td> <nav> <article> <script> <svg> <!-- &".split()


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from([*MARKUP_FRAGMENTS, "x", " ", "<a href=x>", "<p hidden>"])
    ).map("".join)
)
def test_normalizes_whitespace_for_arbitrary_markup(html):
    text = extract_main_text(html)
    assert text == " ".join(text.split())


def test_extracts_text_for_every_row_without_shuffle(spark):
    paragraphs = [TEXT_GENERATOR.text(40) for _ in range(5_000)]
    rows = [
        (1, None),
        (2, ""),
        (None, "<p>a"),
        (3, ARTICLE),
        (3, ARTICLE),
        (4, "<p>".join(paragraphs)),
    ]
    extracted_df = extract_text(table(spark, rows, "page_id bigint, html string"))
    result_rows = collect_rows(extracted_df)
    assert count_values(result_rows, "page_id", "text") == {
        (1, ""): 1,
        (2, ""): 1,
        (None, "a"): 1,
        (3, " ".join(BLOCKS)): 2,
        (4, " ".join(paragraphs)): 1,
    }
    assert_extra_columns_preserved(result_rows)
    assert "Exchange" not in get_physical_plan(extracted_df)


def test_empty_input_returns_no_rows_and_replaces_existing_text_column(spark):
    extracted_df = extract_text(table(spark, [], "text int, html string"))
    assert collect_rows(extracted_df) == [] and extracted_df.dtypes[0] == (
        "text",
        "string",
    )
