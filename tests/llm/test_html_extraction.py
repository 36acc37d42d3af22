"""Test that inferred wrappers match their source pages and separate articles from boilerplate."""

import re
from functools import reduce
from html import escape, unescape
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import collect_tuples
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_docs_df,
    generate_prose,
    read_sample_rows,
)
from vaultmere.llm import jobs
from vaultmere.llm.html_extraction import extract_main_text, infer_wrappers
from vaultmere.llm.html_tokens import END, Tag, tokenize
from vaultmere.llm.main_text import extract_article_text
from vaultmere.llm.wrappers import (
    from_json,
    generalize,
    build_page_wrapper,
    prune,
    to_json,
)

# Synthetic site layouts. The last two have no semantic hints in their tag or class names.
LAYOUTS = {
    "semantic": """<header><h1>Site</h1></header><nav>{menu}</nav><main><article><header>
        <h1><a href=/>{title}</a></h1></header>{body}<section id="comments">{comments}</section>
        </article><aside>{teaser}</aside></main><footer>All rights reserved</footer>""",
    "classes": """<form><div class="page has-sidebar"><div id=topMenu>{menu}</div><h1>{title}</h1>
        <div class="post">{body}<div class="ad-slot">{teaser}</div></div>
        <div class=commentList>{comments}</div></div></form>""",
    "soup": """<div>{menu}</div><div class=x1>We use cookies.</div><div><h1>{title}</h1>{body}
        <p>Did you like this?</p><div class=x2>{advert}</div></div><div class=y>{comments}</div>""",
    "table": """<table><tr><td>{menu}<td><h1>{title}</h1>{body}<td class=r>{advert}
        <tr><td>Imprint and privacy</table>""",
}


def build_wrapper(*pages):
    return reduce(generalize, (build_page_wrapper(tokenize(html))[0] for html in pages))


def generate_page(rng, layout):
    def make_line(num_words):
        return " ".join(generate_prose(rng, num_words).split())

    title, *paragraphs = [
        make_line(5),
        *(make_line(40) for _ in range(rng.randint(1, 7))),
    ]
    templates = [
        "<p>{}</p>",
        "<p>{}",
        "<p><em>{}</em></p>",
        "<ul><li>{}</ul>",
        "<h2>{}</h2>",
    ]
    html = LAYOUTS[layout].format(
        menu="<ul>"
        + "".join(f"<li><a href='/{n}'>{make_line(2)}</a>" for n in range(5))
        + "</ul>",
        title=escape(title),
        body="".join(rng.choice(templates).format(escape(text)) for text in paragraphs),
        comments="".join(
            f"<div><p>{make_line(30)}</p></div>" for _ in range(rng.randint(0, 6))
        ),
        teaser=make_line(30),
        advert=rng.choice(["Buy now", "Half price", "Last chance"]),
    )
    return html, "\n".join([title, *paragraphs])


def test_mismatches_generalize_to_text_slots_optionals_and_repeats():
    wrapper = build_wrapper(
        "<h1>Books</h1><dl><dt>A<dd>1<dt>B<dd>2</dl>",
        "<h1>Books</h1><p>Sale</p><dl><dt>C<dd>3</dl>",
    )
    assert str(wrapper) == (
        "<html><h1>#FIXED</h1>(<p>#FIXED</p>)?<dl>(<dt>#TEXT</dt><dd>#TEXT</dd>)+</dl></html>"
    )
    assert str(from_json(to_json(wrapper))) == str(wrapper)


@settings(max_examples=300)
@given(
    st.lists(
        st.lists(
            st.sampled_from("<div> </div> <p> </p> <ul> <li> <h1> <br> x".split()),
            max_size=14,
        ),
        min_size=1,
        max_size=4,
    )
)
def test_wrapper_regex_matches_all_source_pages(token_lists):
    pages = ["".join(tokens) for tokens in token_lists]
    pattern = str(build_wrapper(*pages)).replace("#FIXED", "#TEXT")
    assert "|" not in pattern
    for html in pages:
        token_stream = "".join(
            (
                "</>"
                if token is END
                else f"<{token.name}>" if isinstance(token, Tag) else "#TEXT"
            )
            for token in tokenize(html)
        )
        assert re.fullmatch(
            re.sub(r"</\w+>", "</>", pattern), f"<html>{token_stream}</>"
        )


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("<p>a &amp;lt;\n\t b&#233;<b>c</b> <!-- <p>no --> d", "a &lt; béc d"),
        (
            '<title>T</title><script>x="</p><p>no"</script><P title="a>b">1 < 2<br>two',
            "1 < 2\ntwo",
        ),
        (
            "<p>a <span hidden>no</span><button>no</button>b</p><form><p>no</p></form>",
            "a b",
        ),
        (
            "<div class='post with-sidebar'><h2><a href=#a>Part</a></h2><p>Text</div>",
            "Part\nText",
        ),
        ("<nav>only a menu</nav><style>p{}", ""),
        ("<div>" * 5_000 + "deep", "deep"),
        ("<p>cut off <a href='" + "<a " * 50_000, "cut off"),
    ],
    ids=[
        "references",
        "raw text",
        "controls",
        "linked heading",
        "no article",
        "deep",
        "cut off",
    ],
)
def test_extracts_text_from_single_page(html, text):
    assert (
        extract_article_text(html, None)
        == extract_article_text(html, build_wrapper(html))
        == text
    )


@pytest.mark.parametrize(
    ("layout", "paragraph"),
    [
        ("<div class=m><h2>{title}</h2>{first}{rest}</div>{replies}", "<p>{}</p>"),
        (
            "<div class=m><h1>{title}</h1>{first}{rest}</div>{replies}",
            "<div class=p>{}</div>",
        ),
        (
            "<div><h1>{title}</h1><div class=b>{first}{rest}</div>{replies}</div>",
            "<p>{}</p>",
        ),
        (
            "<h1>{title}</h1><div class=l>{first}</div><div class=b>{rest}</div>",
            "<p>{}</p>",
        ),
        ("<article><h1>{title}</h1>{first}{rest}{replies}</article>", "<p>{}</p>"),
        (
            "<div><h1>{title}</h1>{first}<div>Anzeige<p>{offer}</p></div>{rest}</div>",
            "<p>{}</p>",
        ),
        (
            "<div><h1>{title}</h1>{first}<div>{offer} <a href=/>Buy</a></div>{rest}</div>",
            "<p>{}",
        ),
    ],
    ids=[
        "no h1",
        "no p",
        "nested",
        "lead",
        "replies inside",
        "labelled advert",
        "linked advert",
    ],
)
def test_detects_unlabeled_replies_teasers_and_ads_by_structure(layout, paragraph):
    rng = Random(2)

    def make_line(num_words):
        return " ".join(generate_prose(rng, num_words).split())

    def make_page():
        title, *paragraphs = [
            make_line(5),
            *(make_line(25) for _ in range(rng.randint(2, 5))),
        ]
        first, *rest = map(paragraph.format, paragraphs)
        replies = (
            f"<div><b>{make_line(2)}</b><p>{make_line(80)}</div>"
            for _ in range(rng.randint(0, 9))
        )
        teasers = (
            f"<div><a href=/>{make_line(5)}</a><p>{make_line(30)}</div>"
            for _ in range(6)
        )
        parts = {
            "first": first,
            "rest": "".join(rest),
            "offer": make_line(12),
            "title": title,
        }
        html = layout.format(replies=f"<div class=z>{''.join(replies)}</div>", **parts)
        return f"{html}<div class=q>{''.join(teasers)}</div>", "\n".join(
            [title, *paragraphs]
        )

    wrapper = build_wrapper(*(make_page()[0] for _ in range(20)))
    for html, text in (make_page() for _ in range(20)):
        assert extract_article_text(html, wrapper) == text


@pytest.mark.parametrize("depth", [99, 100, 5_000])
def test_markup_hints_apply_at_any_nesting_depth(depth):
    html = "<div>" * depth + "<nav>Menu</nav><article><p>One</p><div hidden>No</div>"
    html += (
        "<div class=ad>Buy" * 500
        + "</div>" * 500
        + "<p>Two</article><footer>Imprint</footer>"
    )
    wrapper = from_json(to_json(build_wrapper(html)))
    assert (
        extract_article_text(html, None)
        == extract_article_text(html, wrapper)
        == "One\nTwo"
    )


def test_deeply_nested_end_tags_do_not_close_ancestors():
    ad_html = f"<div class=ad>{'<div>' * 150}Buy{'</div>' * 150}now</div>"
    assert (
        extract_article_text(f"<div><p>One</p>{ad_html}<p>Two</p></div>", None)
        == "One\nTwo"
    )


def test_keeps_records_when_page_has_no_other_content():
    posts = [
        ("ana", "What is the answer to this? " * 3),
        ("bo", "It is all in the manual. " * 3),
    ]
    html = "".join(f"<div><b>{name}</b><p>{text}</p></div>" for name, text in posts)
    expected = "\n".join(part.strip() for post in posts for part in post)
    assert extract_article_text(f"<div>{html}</div>", None) == expected


def test_duplicate_articles_are_not_treated_as_boilerplate():
    html, text = generate_page(Random(0), "semantic")
    assert extract_article_text(html, build_wrapper(*[html] * 20)) == text


def test_removes_boilerplate_paragraph_inside_article():
    rng, pages = Random(4), []
    for _ in range(10):
        paragraphs = [" ".join(generate_prose(rng, 30).split()) for _ in range(8)]
        blocks = [*paragraphs[:4], "Story continues below", *paragraphs[4:]]
        pages.append(
            (
                "".join(f"<p>{escape(text)}</p>" for text in blocks),
                "\n".join(paragraphs),
            )
        )
    wrapper = build_wrapper(*(html for html, _ in pages))
    assert all(extract_article_text(html, wrapper) == text for html, text in pages)


def test_pruned_wrapper_preserves_article_text():
    pages = [generate_page(Random(seed), "semantic") for seed in range(10)]
    wrapper = build_wrapper(*(html for html, _ in pages))
    wrapper = prune(wrapper, sorted(wrapper.walk(), key=lambda term: -term.pages)[6:])
    assert len(list(wrapper.walk())) == 6
    assert all(extract_article_text(html, wrapper) == text for html, text in pages)


@pytest.mark.usefixtures("as_if_large")
def test_extracts_held_out_pages_across_site_templates(spark):
    rng = Random(1)
    rows = [
        (f"https://{layout}.example/{page_num}", *generate_page(rng, layout))
        for page_num in range(40)
        for layout in LAYOUTS
    ]
    edge_cases = [
        (None, "<p>no host", "no host"),
        ("http://new.example", None, ""),
        rows[-1],
    ]
    edge_cases += [
        ("//plain.example", text, " ".join((text or "").split()))
        for text in EDGE_CASE_TEXTS
    ]
    schema = "url string, html string, article string"
    wrappers_df = infer_wrappers(create_docs_df(spark, rows[:100], schema))
    assert (
        sorted(
            from_json(wrapper_json).pages
            for _, wrapper_json in collect_tuples(wrappers_df)
        )
        == [25] * 4
    )
    extracted_df = extract_main_text(
        create_docs_df(spark, [*rows[100:], *edge_cases], schema), wrappers_df
    )
    pairs = collect_tuples(extracted_df.select("text", "article"))
    assert len(pairs) == 60 + len(edge_cases)
    assert [text for text, _ in pairs] == [article for _, article in pairs]


def make_class_name(number):
    return "".join(chr(ord("q") + int(digit)) for digit in str(number))


def test_removes_unlabeled_boilerplate_from_large_layout_late_in_input(spark):
    rng, rows = Random(3), []
    for page_num, layout in enumerate(["first"] * 12 + ["late"] * 6):
        title, *paragraphs = (
            " ".join(generate_prose(rng, num_words).split())
            for num_words in (5, 60, 60)
        )
        menu = "".join(
            f"<div class={make_class_name(n)}><a href=/>Go</a></div>"
            for n in range(300)
        )
        body = "".join(f"<p>{escape(text)}</p>" for text in paragraphs)
        html = f"""<div class={layout}>{menu}<div class=a><h1>{escape(title)}</h1>{body}
            <div class=b><p>All prices include tax.</p></div></div></div>"""
        rows.append(
            (f"//site.example/{page_num}", html, "\n".join([title, *paragraphs]))
        )
    pages_df = create_docs_df(spark, rows, "url string, html string, article string")
    for partitioned_df in (pages_df.coalesce(1), pages_df.repartition(len(rows))):
        texts_df = extract_main_text(pages_df, infer_wrappers(partitioned_df)).select(
            "url", "text"
        )
        assert dict(collect_tuples(texts_df)) == {
            url: article for url, _, article in rows
        }


def test_prunes_only_terms_unique_to_one_page(spark):
    def make_page(page_num):
        unique_divs = (
            f"<div class={make_class_name(100 * page_num + n)}>own</div>"
            for n in range(100)
        )
        rare_div = "<div class=rare>Twice</div>" * (page_num in (0, 19))
        return (
            f"//site.example/{page_num}",
            f"<h1>{page_num}</h1>{''.join(unique_divs)}{rare_div}",
        )

    pages_df = create_docs_df(
        spark, [*map(make_page, range(20))], "url string, html string"
    ).coalesce(1)
    [(_, wrapper_json)] = collect_tuples(infer_wrappers(pages_df))
    assert (
        str(from_json(wrapper_json))
        == "<html><h1>#TEXT</h1>(<div.rare>#FIXED</div>)?</html>"
    )
    assert [term.pages for term in from_json(wrapper_json).body] == [20, 2]


def test_page_texts_job_on_sample_data(spark, sample_source):
    expected = []
    for page_id, url, html in read_sample_rows(
        sample_source, "page_id", "url", "html", table="pages"
    ):
        article = re.search("<article>(.*)</article>", html, re.DOTALL)[1]
        blocks = (
            " ".join(unescape(block).split()) for block in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, blocks))
        expected.append((page_id, url, text, len(text)))
    assert sorted(collect_tuples(jobs.page_texts(spark, sample_source))) == sorted(
        expected
    )
