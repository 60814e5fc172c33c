import random
import time

import pytest

from dispensary.llm.extraction import PARAGRAPHS, Tree, extract, main_text, points

LONG = "A sentence, with several commas, goes on for a while, so that it scores well. " * 4

CASES = {
    "article with unclosed paragraphs": (
        "<html><head><title>T</title><style>p{}</style></head><body><nav><ul><li><a href=/x>Home</a></ul></nav>"
        "<div class='ad'>Buy, buy, buy.</div><article><h1>A &amp; B</h1><p><b>One\n two<br><p>Three.</p></article>"
        "<footer>&copy; site</footer>", "A & B\n\nOne two\n\nThree."),
    "plain containers": (
        f"<body><div id=header>Site</div><div class='sidebar-left'>{LONG}</div><div class=content><h2>T</h2><p>{LONG}"
        f"<p>Short.</div><div class='comments'><p>{LONG}</p></div>", f"T\n\n{LONG.strip()}\n\nShort."),
    "article in sections": (
        f"<main><header><h1>Title</h1></header><section><p>{LONG}</p></section><section><p>End.</p></section>"
        f"<form>Mail <input></form><aside>{LONG}</aside></main>", f"Title\n\n{LONG.strip()}\n\nEnd."),
    "markup inside scripts and comments": (
        "<article><script>var t='<p>no</p>';</script><!-- <p>no</p> --><p>Yes &lt;b&gt; &eacute;&#33;</p></article>",
        "Yes <b> é!"),
    "link lists go, linked paragraphs stay": (
        "<article><p>Text <a href=x>link</a>.</p><ul><li><a href=1>One more</a><li><a href=2>Two more</a></ul>"
        "<ul><li>First point<li>Second</ul></article>", "Text link.\n\nFirst point\n\nSecond"),
    "layout wrappers with unwanted names": (
        f"<div class='content-sidebar-wrap'><main><h1>T</h1><p>{LONG}</p><div id=comments><article><p>{LONG * 3}</p>"
        f"</article></div></main><div class=sidebar><p>{LONG * 3}</p></div></div>", f"T\n\n{LONG.strip()}"),
    "a wrapper around the only article": (
        f"<div class=promo-layout><article><p>{LONG}</p></article></div><div class=more><p>More.</p></div>", LONG.strip()),
    "blocks that each have an unwanted name": (
        "<article>" + "".join(f"<div class='elementor-widget elementor-widget-{kind}'>{block}</div>" for kind, block in
                              [("heading", "<h1>T</h1>"), *[("text", f"<p>{LONG}</p>")] * 4]) + "</article>",
        "\n\n".join(["T", *[LONG.strip()] * 4])),
    "text beside the best container": (
        f"<div><h1>T</h1><p>Lead.</p>Loose text.<div><p>{LONG * 3}</p><p>{LONG}</p></div><div><h2>E</h2><p>End.</p></div>"
        "<div>Final words.</div><div>Label</div><p><a href=1>One</a> <a href=2>Two</a></p></div>",
        "\n\n".join(["T", "Lead.", "Loose text.", (LONG * 3).strip(), LONG.strip(), "E", "End.", "Final words."])),
    "adverts within a line": (
        "<article><p>Text <span class='advert'>BUY <span>NOW</span></span> goes on.<i id=ad-7>Buy.<p>End.</article>",
        "Text goes on.\n\nEnd."),
    "lists of links with a heading": (
        "<article><p>Text.</p><ul><li><a href=0>Menu</a></ul><h2>Sources</h2><ul><li><a href=1>One</a><li><a href=2>Two</a>"
        "</ul><p>See also:</p><ul><li><a href=3>Three</a></ul></article>",
        "Text.\n\nSources\n\nOne\n\nTwo\n\nSee also:\n\nThree"),
    "no markup": ("just text", "just text"),
    "nothing": ("<nav>menu</nav>", ""),
    "odd tags": ("</p></div><p>a<</p><p", "a<"),
}


@pytest.mark.parametrize("name", CASES)
def test_main_text(name):
    html, expected = CASES[name]
    assert main_text(html) == expected


def test_table(spark):
    pages = spark.createDataFrame([(1, "u", None), (1, "u", ""), (2, None, "<p>é</p>" * 2), (3, "v", "<p>" * 50_000)],
                                  "page_id long, url string, html string")
    found = sorted((r.page_id, r.url or "", r.text, r.n_chars) for r in extract(pages).collect())
    assert found == [(1, "u", "", 0), (1, "u", "", 0), (2, "", "é\n\né", 4), (3, "v", "", 0)]
    assert extract(pages.where("false")).collect() == []


def test_scores_equal_those_given_block_by_block():
    chance = random.Random(5)
    for _ in range(200):
        html = "".join(chance.choice(["<div>", "<div>", "</div>", "<section>", "</section>", "<p>", "<ul><li>", "</ul>", "Some text, and more. ",
                                      "<a href=x>A link</a> "]) for _ in range(60))
        tree = Tree(html)
        score, letters = dict.fromkeys(tree.elements, 0.0), dict.fromkeys(tree.elements, 0)
        for element, text, linked in tree.blocks:
            around, level = element, 0
            while around:
                letters[around] += len(text)
                if around is not element or element.tag not in PARAGRAPHS:
                    score[around] += points(text, linked) / (1, 2, 6, 9, 12)[min(level, 4)]
                    level += 1
                around = around.parent
        for e in tree.elements:
            assert e.score == pytest.approx(score[e]) and e.letters == letters[e]


@pytest.mark.parametrize("start", ["<div>", "<div class='promo-{}'>", "<main><div id='ad-{}'>"])
def test_deeply_nested_pages_take_no_longer(start):
    begun = time.process_time()
    html = "".join(start.format("x" * (i % 99)) + "<p>Some text, and more.</p>" for i in range(50_000))
    main_text(html)
    assert time.process_time() - begun < 30
