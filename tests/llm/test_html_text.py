"""Main texts of pages made up for the tests, with templates marked by tags, by class names and by nothing at all."""

from __future__ import annotations

import html
import random

from shoplake.llm.html_text import Page, aligned, main_text

SCHEMA = "page_id bigint, url string, html string, text string"


def texts(spark, rows):
    found = main_text(spark.createDataFrame([(k, u, h, "other") for k, (u, h) in enumerate(rows)], SCHEMA)).collect()
    assert len(found) == len(rows)
    return [r.text for r in sorted(found, key=lambda r: r.page_id)]


def article(prose, seed, n=5):
    return [" ".join(prose(12 + 7 * k, seed * 100 + k).split()) for k in range(n)]


def test_marked_elements_go_and_the_article_stays(spark, prose):
    rows, expected = [], []
    for k in range(30):
        parts = article(prose, k)
        parts[1] = f"5 < 6 & “{parts[1]}” é"
        body = "".join(f"<p>{html.escape(p)}" for p in parts[1:])
        if k % 3 == 0:  # a list that other articles lack, and an advert inside
            body += "<ul><li>one\n  thing<li><b>another</b> <a href=x>thing</a></ul><div class='ad-slot-7'>buy</div>"
        rows.append((f"https://a.example/{k}", f"""<html><head><title>{parts[0]}</title><style>p {{}}</style></head><body class="with-sidebar">
            <header>Site {k}</header><nav><ul><li><a href=/>Home {k}</a></ul></nav><div class="cookieNotice">We use cookies {k}</div>
            <div class="page sidebar-left"><aside>Read also {k}</aside><article class="post cat-{'xyz'[k % 3]}"><header><h1>{parts[0]}</h1></header>{body}</article>
            <section id="comments"><article>Reader {k}: <p>nice</p></article></section></div><form>Mail <input></form>
            <script>var t = "</p>";</script><footer>&copy; {k}</footer></body></html>"""))
        expected.append("\n".join(parts + (["one thing", "another thing"] if k % 3 == 0 else [])))
    assert texts(spark, rows) == expected


def test_unmarked_template_is_found_by_what_the_host_repeats(spark, prose):
    rng, rows, expected = random.Random(1), [], []
    slogans = [" ".join(prose(9, 7000 + k).split()) for k in range(4)]
    for k in range(60):
        parts = article(prose, k, 3)
        rows.append((f"http://b.example/{k}", f"<body><div class=x>All rights reserved by b</div><div class=y>{rng.choice(slogans)}</div><table><tr>"
                     f"<td><a href=q>Other story {prose(3, k)}</a></table><div class=z><h2>{parts[0]}</h2><p>{parts[1]}<br>{parts[2]}<p>Follow us on b</div>"))
        expected.append(f"{parts[0]}\n{parts[1]} {parts[2]}")
    assert texts(spark, rows) == expected


def test_copies_on_one_host_stay_whole(spark, prose):
    same = "".join(f"<p>{p}</p>" for p in article(prose, 1))
    rows = [("http://c.example/x", f"<nav>Home</nav><article>{same}<p>{prose(5, k)}</p></article>") for k in range(20)]
    assert texts(spark, rows) == ["\n".join([*article(prose, 1), " ".join(prose(5, k).split())]) for k in range(20)]


def test_another_layout_on_the_same_host(spark, prose):
    usual = [("http://d.example/", f"<body><main><p>{prose(20, k)}</main>") for k in range(15)]
    other = ("http://d.example/old", f"<body><div><font>{prose(30, 99)}</font></div>")
    assert texts(spark, [*usual, other])[-1] == " ".join(prose(30, 99).split())


def test_odd_pages(spark):
    deep = "<div>" * 3000 + "deep" + "</div>" * 3000
    rows = [(None, None), ("", ""), ("no url", "plain text"), ("http://e/", "<p>a</b></i> <!-- x --> b &amp; c &#233;<td>d"), ("http://e/", deep),
            ("http://f/", "<article>" + "<p>w</p>" * 20_000), ("http://f/", "<article>x"), ("http://f/", "<article>x"), ("http://g/", "<script>never closed")]
    assert texts(spark, rows) == ["", "", "plain text", "a b & c é\nd", "deep", "\n".join("w" * 20_000), "x", "x", ""]
    assert main_text(spark.createDataFrame([], SCHEMA)).count() == 0


def test_simple_tree_matching_keeps_order_and_prefers_equal_classes():
    a = Page("<div class=a>1</div><div class=b>2<p>3</p></div><ul><li>4</ul>").outline
    b = Page("<div class=b>2<p>3</p></div><div class=c>9</div><ul><li>4</ul>").outline
    names = {(a[x][1], a[x][2], b[y][2]) for x, y in aligned(a, b).items()}
    assert names == {("html", "", ""), ("div", "b", "b"), ("p", "", ""), ("ul", "", ""), ("li", "", "")}
