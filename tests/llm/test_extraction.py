"""Tests for HTML block parsing, BiLSTM training and main text extraction. All pages are synthetic."""

import html
import re
from random import Random

import numpy as np
import pytest

from skyledger.llm import jobs
from skyledger.llm.arrays import lengths_to_offsets, offsets_to_row_indices
from skyledger.llm.extraction import extract_main_text, fit_labeller
from skyledger.llm.frames import read_table
from skyledger.llm.html_blocks import HINTS, FLAG_BITS, extract_leaf_blocks
from skyledger.llm.lstm import BiLSTM
from tests.llm.samples import collect_dicts, prose, table, with_clashing_columns

PAGE_SCHEMA = "page_id long, url string, html string"

LINKS = "<a href='/'>Home</a> <a href='/news'>News</a> <a href='/about'>About us</a>"
MENU = "<ul><li><a href='/'>Home</a><li><a href='/news'>News</a><li><a href='/about'>About us</a></ul>"

# Handwritten layouts. The labeller trains on random layouts with similar components, but never on these pages.
LAYOUTS = {
    "semantic": """<header><h2>Daily Paper</h2>{menu}</header><div id="cookie-bar"><p>{other}</p></div><main><article>
        <h1>{title}</h1>{first}<aside><p>{other}</p></aside>{rest}</article><section id="comments"><h3>3 comments</h3>
        <div><b>Ann</b><p>{other}</p></div><div><b>Bo</b><p>{other}</p><p>{other}</p></div></section></main>
        <form><label>Email</label><input name=e><button>Send</button></form><footer><p>{other}</p></footer>""",
    "classes": """<div class="siteHeader"><div class="logo">Daily Paper</div><div class="nav">{links}</div></div>
        <div class="row"><div class="col-8 post"><h1>{title}</h1><div class="entry-content">{first}
        <div class="ad-slot">{other}</div>{rest}</div><div class="share">{links}</div></div><div class="col-4 sidebar">
        <h3>About</h3><p>{other}</p>{menu}</div></div><div class="comment-list"><div class="comment">
        <p>{other}</p></div></div><div class="footer">&copy; Daily Paper</div>""",
    "bare": """<div class="x1">{menu}</div><div class="x2"><div class="q7"><h1>{title}</h1>{first}{rest}</div>
        <div class="q8"><h3>Read more</h3>{menu}</div></div><div class="z"><div><div>Ann</div><p>{other}</p></div>
        <div><div>Bo</div><p>{other}</p></div></div><div class="x3">&copy; Daily Paper {links}</div>""",
    "table": """<table><tr><td colspan=2>{links}<tr><td>{menu}<td><h1>{title}</h1>{first}{rest}
        <tr><td colspan=2>&copy; Daily Paper {links}</table>""",
    "misleading wrappers": """<form id="page"><div class="layout has-sidebar"><nav>{menu}</nav><div class="content">
        <article><h1>{title}</h1>{first}{rest}</article></div><div class="sidebar"><p>{other}</p></div></div>
        <footer>&copy; Daily Paper</footer></form>""",
    "listed comments": """<div>{menu}</div><div><h1>{title}</h1>{first}{rest}</div><section><h2>2 comments</h2>
        <ul><li>{other}<li>{other}</ul></section><div>&copy; Daily Paper</div>""",
    "quoted comments": """<div>{menu}</div><div><h1>{title}</h1>{first}{rest}</div><div><h4>2 responses</h4>
        <blockquote>{other}</blockquote><blockquote>{other}</blockquote></div>""",
    "names run together": """<div id="topnav">{links}</div><div id="cookiebar">{other}</div><div id="maincontent">
        <h1>{title}</h1>{first}<div class="adbox"><p>{other}</p></div>{rest}</div><div id="rightsidebar"><p>{other}</p>
        </div><ol class="commentlist"><li><cite>Ann</cite> says:<p>{other}</p></ol><p id="pagefooter">{other}</p>""",
    "descriptive names": """<nav>{menu}</nav><article class="post category-social tag-search has-comments">
        <h1>{title}</h1>{first}{rest}</article><aside><p>{other}</p></aside>""",
    "roles": """<div role="dialog"><p>{other}</p></div><div role="main"><h1>{title}</h1>{first}{rest}</div>
        <div role="complementary"><p>{other}</p><p>{other}</p></div><div role="contentinfo">{other}</div>""",
    "flat": """<body><p>{links}</p><h1>{title}</h1>{first}{rest}<p><small>Copyright Daily Paper</small></p></body>""",
}

# Article text that resembles boilerplate. ``one`` and ``two`` are extra paragraphs that follow a ``heading``.
LOOKALIKES = {
    "linked title": "<h1><a href='/post'>{title}</a></h1>{first}<h2>{heading}</h2><p>{one}</p><p>{two}</p>{rest}",
    "section anchor": """<h1>{title}</h1>{first}<section id="related-work"><h2>{heading}</h2><p>{one}</p><p>{two}</p>
        </section>{rest}""",
    "heading anchor": "<h1>{title}</h1>{first}<h2 id='social-media'>{heading}</h2><p>{one}</p><p>{two}</p>{rest}",
    "linked paragraph": "<h1>{title}</h1>{first}<h2>{heading}</h2><p><a href='/source'>{one}</a></p><p>{two}</p>{rest}",
}

# Held-out layouts: written after the training layout generator, and never used to tune it or the features.
UNSEEN_LAYOUTS = [
    """<div class="skip"><a href="#m">Skip to text</a></div><header><p>Daily Paper</p><nav>{menu}</nav></header>
    <main id="m"><article><header><h1><a href="/p">{title}</a></h1></header><div class="prose">{first}{rest}</div>
    <footer>{links}</footer></article></main><aside><h2>Elsewhere</h2>{menu}</aside>""",
    """<div id="hd">{links}</div><div id="bd"><div class="yui-b">{menu}</div><div class="yui-main"><div class="doc">
    <h1>{title}</h1>{first}{rest}</div></div></div><div id="ft">&copy; Daily Paper, all rights reserved</div>""",
    """<nav class="crumbs">{links}</nav><div class="grid"><div class="cell"><h2>{title}</h2>{first}
    <div class="promo-box"><h4>Offer</h4><p>{other}</p></div>{rest}</div><div class="cell rail"><div class="widget">
    <p>{other}</p></div></div></div>""",
    """<center>{links}</center><hr><h1>{title}</h1>{first}{rest}<hr><address>Contact the editor</address>""",
    """<header>{menu}</header><article><h1>{title}</h1><section>{first}{rest}</section><section class="replies">
    <article><footer>Ann</footer><p>{other}</p></article><article><footer>Bo</footer><p>{other}</p></article></section>
    </article>""",
    """<div class="app"><div class="drawer" role="navigation">{menu}</div><div class="view"><div class="card"><div>
    <h1>{title}</h1></div><div>{first}{rest}</div></div><div class="card newsletter"><p>{other}</p><button>Join</button>
    </div></div></div>""",
    """<dialog open><p>{other}</p><button>Accept</button></dialog><main><h1>{title}</h1>{first}{rest}<nav>
    <a href="/a">Older</a> <a href="/b">Newer</a></nav></main><footer>{menu}<p>{other}</p></footer>""",
    """<table class="frame"><tr><td class="menu">{menu}</td><td class="story"><h2>{title}</h2>{first}{rest}</td>
    <td class="ads"><p>{other}</p></td></tr></table><div class="copyright">{other}</div>""",
    """<div class="a1">{links}</div><div class="a2"><h1>{title}</h1>{first}{rest}</div><div class="a3">
    <h3>More from us</h3><div><h4><a href="/x">Another story</a></h4><p>{other}</p></div>
    <div><h4><a href="/y">A third story</a></h4><p>{other}</p></div></div>""",
    """<nav>{menu}</nav><section id="content"><h1>{title}</h1>{first}{rest}</section><section id="sidebar">
    <h3>About</h3><p>{other}</p>{menu}</section><section id="footer"><p>&copy; Daily Paper</p></section>""",
]


@pytest.fixture(scope="module")
def labeller(spark, sample_dir):
    return fit_labeller(read_table(spark, sample_dir, "pages"))


def extract_article_text(page):
    """Return a sample page's expected main text, which is the only content of its single ``article`` element."""
    blocks = re.split(
        "</?(?:p|h1)>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
    )
    return "\n\n".join(
        filter(
            None,
            (
                " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
                for block in blocks
            ),
        )
    )


@pytest.mark.parametrize(
    ("page", "texts"),
    [
        (
            "<p>a <b>b</b>c<br>d<P>e &amp;lt; &#x41;&nbsp;\n f</p>g",
            ["a bc d", "e &lt; A f", "g"],
        ),
        (
            "<title>t</title><script>'</p>'</SCRIPT><style>p{}</style><!-- <p>c --><p title='>'>x<svg/>y",
            ["xy"],
        ),
        (
            "<ul><li>a<li>b</ul></div><div hidden>h</div><noscript><p>n</p></noscript>1 < 2 <i",
            ["a", "b", "1 < 2"],
        ),
        pytest.param(
            f"&#{'0' * 5000}65;&#x{'0' * 5000}42;&#000;", ["AB�"], id="padded"
        ),
        pytest.param(
            "<div>" * 20_000 + "deep &#" + "9" * 5000 + "<a " * 20_000,
            ["deep �"],
            id="hostile",
        ),
    ],
)
def test_extracts_blocks_from_malformed_html(page, texts):
    assert [block.text for block in extract_leaf_blocks(page)] == texts


@pytest.mark.parametrize(
    ("names", "hints"),
    [
        ("commentlist", {"comment"}),
        ("leftnav", {"chrome"}),
        ("adBox entry", {"chrome", "content"}),
        ("shadow inside navy commentary", set()),
        ("post has-sidebar tag-social", {"content"}),
    ],
)
def test_detects_hints_in_class_names(names, hints):
    (block,) = extract_leaf_blocks(f"<div class='{names}'>text</div>")
    assert {kind for kind in HINTS if block.path & FLAG_BITS[kind]} == hints


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = BiLSTM.untrained(3, rng, embedding=4, hidden=2)
    offsets = lengths_to_offsets(np.array([2, 0, 5, 1]))
    network.weights = {
        name: value + 0.3 * rng.standard_normal(value.shape)
        for name, value in network.weights.items()
    }
    features = rng.standard_normal((8, 3))
    labels = rng.integers(0, 2, 8)

    def compute_loss():
        log_odds = network.log_odds(features, offsets)
        return np.mean(np.logaddexp(0, log_odds) - labels * log_odds)

    for name, gradient in network.gradients(features, offsets, labels).items():
        base_loss = compute_loss()
        delta = 1e-7 * rng.standard_normal(gradient.shape)
        network.weights[name] += delta
        assert compute_loss() - base_loss == pytest.approx(
            (gradient * delta).sum(), rel=1e-3, abs=1e-14
        )


def test_bilstm_learns_labels_that_depend_on_both_sequence_ends():
    rng = np.random.default_rng(0)
    offsets = lengths_to_offsets(np.full(600, 7))
    features = rng.integers(0, 2, (4200, 1)).astype(np.float32)
    sequence_ids = offsets_to_row_indices(offsets)
    labels = (
        features[offsets[sequence_ids], 0] * features[offsets[sequence_ids + 1] - 1, 0]
    )
    network = BiLSTM.untrained(1, rng)
    network.train(features[:3500], offsets[:501], labels[:3500], rng, epochs=15)

    assert (
        np.mean((network.log_odds(features[3500:], offsets[:101]) > 0) == labels[3500:])
        > 0.99
    )


def test_job_returns_exact_article_text(spark, data_root):
    pages = table(data_root / "sf0.1", "pages")
    expected = [
        (page["page_id"], page["url"], text, len(text))
        for page in pages
        for text in [extract_article_text(page["html"])]
    ]
    assert (
        sorted(map(tuple, jobs.page_main_texts(spark, data_root / "sf0.1").collect()))
        == expected
    )


def count_exact_matches(labeller, layout):
    pages, articles = [], []
    for rng in map(Random, range(100)):
        title = prose(rng.random(), rng.randint(2, 10))
        boilerplate = prose(rng.random(), rng.randint(8, 50))
        paragraphs = [
            prose(rng.random(), rng.choice([3, 20, 60, 120]))
            for _ in range(rng.randint(3, 12))
        ]
        sizes = {"heading": 3, "one": 40, "two": 30} if "{heading}" in layout else {}
        extra_parts = {name: prose(rng.random(), size) for name, size in sizes.items()}
        first, *rest = [f"<p>{paragraph}</p>" for paragraph in paragraphs]
        parts = {
            "title": title,
            "first": first,
            "rest": "".join(rest),
            "other": boilerplate,
            "menu": MENU,
            "links": LINKS,
        }
        pages.append(layout.format(**parts, **extra_parts))
        articles.append(
            "\n\n".join([title, paragraphs[0], *extra_parts.values(), *paragraphs[1:]])
        )
    return sum(
        extracted == article
        for extracted, article in zip(labeller.main_texts(pages), articles)
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_exact_match_rate_on_common_layouts(labeller, layout):
    assert count_exact_matches(labeller, LAYOUTS[layout]) >= 90


@pytest.mark.parametrize("case", LOOKALIKES)
def test_preserves_links_and_anchors_within_article(labeller, case):
    page = f"<nav>{{menu}}</nav><article>{LOOKALIKES[case]}</article><footer>{{other}}</footer>"
    assert count_exact_matches(labeller, page) == 100


def test_exact_match_rate_on_unseen_layouts(labeller):
    assert (
        np.mean([count_exact_matches(labeller, layout) for layout in UNSEEN_LAYOUTS])
        >= 90
    )


def test_preserves_article_containing_boilerplate_keywords(labeller):
    paragraphs = [
        "The new privacy policy changes how cookies are stored, the company says, and who may read them afterwards.",
        prose(1, 60),
        "Asked for comment, the minister wrote that readers have rights, and that the terms on offer were too vague.",
    ]
    page = f"<div>{MENU}</div><div><h1>Cookies and privacy</h1><p>{'<p>'.join(paragraphs)}</div><div>{LINKS}</div>"
    assert labeller.main_texts([page]) == [
        "\n\n".join(["Cookies and privacy", *paragraphs])
    ]


def test_handles_null_empty_duplicate_and_very_long_pages(spark, labeller):
    paragraphs = [prose(seed, 30) for seed in range(5000)]
    long_page = f"<nav>{MENU}</nav><article><p>{'<p>'.join(paragraphs)}</article>"
    pages = [
        None,
        "",
        "<html><body> </body></html>",
        f"<nav>{MENU}</nav>",
        long_page,
        long_page,
    ]
    df = with_clashing_columns(
        spark.createDataFrame([(None, None, page) for page in pages], PAGE_SCHEMA),
        "text",
    )

    assert [row["text"] for row in collect_dicts(extract_main_text(df, labeller))] == [
        ""
    ] * 4 + ["\n\n".join(paragraphs)] * 2


def test_handles_empty_input(spark):
    assert (
        collect_dicts(extract_main_text(spark.createDataFrame([], PAGE_SCHEMA))) == []
    )
