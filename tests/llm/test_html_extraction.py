"""Tests that synthetic articles are extracted exactly from a range of HTML layouts."""

from html import escape

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerlake.llm.html_extraction import extract_main_text, extract_page_text
from tests.llm.corpus import generate_text, with_conflicting_columns
from tests.support import make_df, collect_rows

TITLE = "A short title"
PARAGRAPHS = [generate_text(1, 60), "Yes.", generate_text(2, 90), "1 < 2 & so on"]
PAGE_FRAGMENTS = {
    "title": TITLE,
    "body": "".join(f"<p>{escape(text)}</p>" for text in PARAGRAPHS),
    "lead": PARAGRAPHS[0],
    "rest": "".join(f"<p>{escape(text)}</p>" for text in PARAGRAPHS[1:]),
    "unclosed": "".join(f"<p><b>{escape(text)}<br>" for text in PARAGRAPHS),
    "divs": "".join(f"<div>{escape(text)}</div>" for text in PARAGRAPHS),
    "wrapped": "".join(f"<div><p>{escape(text)}</p></div>" for text in PARAGRAPHS),
    "breaks": "<br><br>".join(map(escape, PARAGRAPHS)),
    "menu": "<ul>"
    + "".join(f'<li><a href="/{n}">{generate_text(n, 2)}</a>' for n in range(8))
    + "</ul>",
    "blurb": generate_text(3, 14),
    "rant": generate_text(4, 400),
    "remarks": "".join(
        f"<div><p>{generate_text(n, 2)}</p><p>{generate_text(n, 25)}</p></div>"
        for n in range(6)
    ),
}
PAGE_TEMPLATES = {
    "semantic": "<header><h1>Site</h1></header><nav>{menu}</nav><main><article><header><h1>{title}</h1></header>{body}"
    "<footer>{blurb}</footer></article><section id=comments><article><p>{rant}</article></section></main>"
    "<aside><p>{rant}</aside><footer>{blurb}</footer>",
    "named": '<div class="cookieNotice">{blurb}</div><div class="page with-sidebar"><div class=top>{menu}</div>'
    '<div class=post><h1>{title}</h1><div class="ad-slot">{blurb}</div>{body}</div>'
    "<div class=sidebar><p>{blurb}</div></div>",
    "bare": "<div><div>{menu}</div><div><p>{blurb}</p></div><div><h2>{title}</h2>{body}</div><div>{remarks}</div>"
    "<div>{blurb}</div></div>",
    "long remarks": "<div><div><h1>Site</h1>{menu}</div><div><h1>{title}</h1>{body}</div>"
    "<div><p>{rant}<p>{rant}</div></div>",
    "tagged": "<article class='post tag-social'><h1>{title}</h1>{body}</article><div class=comments>{rant}</div>",
    "lead apart": "<div>{menu}</div><div><div><h1>{title}</h1><p>{lead}</div><div>{rest}</div></div><div>{blurb}</div>",
    "site name": "<div><h1>Site</h1>{menu}</div><div><h2>{title}</h2>{body}</div>",
    "teaser": "<div><h2>{title}</h2>{body}</div><article><p>{blurb}</article>",
    "obscure": "<div class=q1>{menu}</div><div class=z7><h1>{title}</h1><div class=k2>{divs}</div></div>"
    "<div class=x9>{blurb}</div>",
    "wrapped": "<div>{menu}</div><div><h1>{title}</h1>{wrapped}{menu}</div><div>{blurb}</div>",
    "table": "<table><tr><td>{menu}<td><b>{title}</b><br>{breaks}<tr><td>{blurb}</table>",
    "form": "<form><div>{menu}</div><div><h1>{title}</h1>{body}<button>Send</button></div></form>",
    "hidden": "<head><title>No</title><style>p {{}}</style><script>a = '</p><p>no'</script></head><!-- <p>no -->"
    "<article><h1>{title}</h1><p hidden>{rant}</p><div style='display: none'>{rant}</div>{body}</article>",
    "role": "<div role=main><h2>{title}</h2>{body}</div><div class=x><p>{rant}<p>{rant}</div>",
    "state": "<div class='post has-comments'><h2>{title}</h2>{body}</div><div class=sitefooter>{rant}</div>",
    "glued": "<div><h1>{title}</h1>{body}<ol class=commentlist><li><p>{rant}</ol></div>",
    "inline": "<article><h1>{title}</h1>{body} <ins class=adslot><p>{blurb}</p></ins> <small class=copyright>{blurb}"
    "</small></article>",
    "custom": "<site-header>{blurb}</site-header><cookie-banner><p>{blurb}</p></cookie-banner><h1>{title}</h1>{body}"
    "<site-footer>{blurb}</site-footer>",
    "custom layout": "<side-panels><main><h1>{title}</h1>{body}</main><div>{blurb}</div></side-panels>",
    "nested": "<article><h1>{title}</h1>{body}<section><article><p>{rant}</article></section></article>",
    "wrapped article": "<article><h1>{title}</h1><article>{body}</article></article>",
    "headed": "<article><h1>{title}</h1>{body}<section><h3>2 Comments</h3><p>{rant}<p>{blurb}</section></article>",
    "cut off": "<div class=ad>{rant}</div><article><h1><a href=/ title='a > b'>{title}</a></h1>{unclosed}<foo",
}


@pytest.mark.parametrize("layout", PAGE_TEMPLATES)
def test_extracts_exact_article_text(layout):
    assert extract_page_text(
        PAGE_TEMPLATES[layout].format(**PAGE_FRAGMENTS)
    ) == "\n".join([TITLE, *PARAGRAPHS])


def test_preserves_lists_quotes_and_tables_in_document_order():
    html = (
        f"<div>{PAGE_FRAGMENTS['menu']}</div><div><p>{generate_text(1)}<h2>Next</h2><ul><li>one<li>two</ul>"
        f"<blockquote>Quo<i>ted</i> <a href=x>here</a>, a\n\t b&nbsp;&eacute;&#33;</blockquote>"
        f"<table><tr><td>1<td>2</table><div><pre>x</pre><pre>y</pre></div><p>{generate_text(2)}</div>"
    )
    expected = [
        generate_text(1),
        "Next",
        "one",
        "two",
        "Quoted here, a b é!",
        "1",
        "2",
        "x",
        "y",
        generate_text(2),
    ]
    assert extract_page_text(html).split("\n") == expected


def test_prefers_short_article_over_long_unlabelled_comment_thread():
    comments = "".join(
        f"<div><b>reader {i}</b><p>{generate_text(i, 90)}</div>" for i in range(8)
    )
    html = (
        f"<div><div><h1>{TITLE}</h1><p>{PARAGRAPHS[0]}</div><div>{comments}</div></div>"
    )
    assert extract_page_text(html).split("\n") == [TITLE, PARAGRAPHS[0]]


def test_interview_in_article_is_not_treated_as_comment_thread():
    turns = [line for i in range(4) for line in (f"Question {i}", generate_text(i, 40))]
    interview = "".join(
        f"<div><b>{question}</b><p>{answer}</div>"
        for question, answer in zip(turns[::2], turns[1::2])
    )
    html = f"<div><h1>{TITLE}</h1><p>{PARAGRAPHS[0]}<div>{interview}</div></div>"
    assert extract_page_text(html).split("\n") == [TITLE, PARAGRAPHS[0], *turns]


def test_removes_only_ads_from_inline_text():
    html = (
        "<p>One <span class=ad>Buy now!</span>and <a class=related href=x>two</a>, then three."
        "<pre><span class=comment># a remark</span> x = 1</pre>"
    )
    assert extract_page_text(html) == "One and two, then three.\n# a remark x = 1"


def test_decodes_character_references_of_any_length():
    html = f"&#{'0' * 5000}65; &#{'9' * 5000}; &#x{'f' * 5000}; &#0; &#128512"
    assert extract_page_text(html) == "A \ufffd \ufffd \ufffd \U0001f600"


def test_keeps_both_dom_paths_when_scores_tie():
    assert (
        extract_page_text("<div class=a>One, two.</div><div class=b>Six, ten.</div>")
        == "One, two.\nSix, ten."
    )


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <div> </div> <a href=x> </a> <li> <td> <article> <h1> <b < ' x &".split()
        )
    )
)
def test_arbitrary_markup_yields_non_empty_whitespace_normalised_blocks(tokens):
    text = extract_page_text(" ".join(tokens))
    assert not text or all(
        line and line == " ".join(line.split()) for line in text.split("\n")
    )


def test_handles_edge_case_pages(spark):
    long_article = [generate_text(seed, 30) for seed in range(5000)]
    cases = [
        (None, ""),
        ("", ""),
        ("<nav>Home</nav><footer>Bye.</footer>", ""),
        ("no markup", "no markup"),
        ("no markup", "no markup"),
        ("<div>" * 20_000 + "deep", "deep"),
        ("<article><p>" + "<p>".join(long_article), "\n".join(long_article)),
    ]
    pages = make_df(
        spark,
        "page_id long, html string, text int",
        [(None, html, 0) for html, _ in cases],
    )
    pages = with_conflicting_columns(pages)
    extracted_df = extract_main_text(pages)
    assert extracted_df.columns == pages.columns
    assert sorted(collect_rows(extracted_df, "html", "text"), key=str) == sorted(
        cases, key=str
    )
    assert extract_main_text(pages.limit(0)).collect() == []
