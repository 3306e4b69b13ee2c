"""Visible text of small pages."""

import random
import time

import pytest

from vigil.llm import html


def text(page):
    return html.render(html.parse(page))


@pytest.mark.parametrize("page, shown", [
    ("", ""), ("plain\n  text", "plain text"),
    ("<p>One<p>Two<br>three", "One\n\nTwo\nthree"),
    ("<ul><li>a<li>b<ol start=3><li>x<li>y</ol><li>c</ul>", "- a\n- b\n  3. x\n  4. y\n- c"),
    ("<table><tr><th>Name<th>Qty<tr><td>Apple<td>12<tr><td>Pear pie<td>3</table>", "Name      Qty\nApple     12\nPear pie  3"),
    ("<table><tr><td rowspan=2>a<td>b<tr><td>c</table>", "a  b\n   c"),
    ("a<div hidden>no</div><div style='display: none'>no</div><script>'</p>'</script><!-- no --><template>no</template>b", "a\nb".replace("\n", "")),
    ("<div style='visibility:hidden'>no <b style='visibility:visible'>yes</b></div>", "yes"),
    ("<pre>  a\n   b\n</pre>", "  a\n   b"),
    ("<a title=it's>link</a> 1 < 2 &lt;b&gt; &eacute;", "link 1 < 2 <b> é"),
    ("<details><summary>S</summary>no</details><details open><summary>T</summary>yes</details>", "S\nT\nyes"),
    ("<head><title>T</title>plain text <a href=x>link</a>", "plain text link"), ("<head><meta a=b> <style>no</style><i>x</i> y", "x y"),
    ("<head><title>T</title> </head> <body>x", "x"), ("<head><title>T</title>end", "end"), ("<p>a<head>b", "ab"),
    ("<dialog>no</dialog><dialog open>yes</dialog>", "yes"),
    ("</p></div>x</table>", "x"), ("x<!-- never ends", "x"), ("x<script>never ends", "x"), ("x<a href='never ends", "x"),
])
def test_layout(page, shown):
    assert text(page) == shown


#: Elements that random pages are made of, with what may stand in them.
INLINE = ["b", "i", "a", "span", "em"]
INSIDE = {"body": ["p", "div", "ul", "table", "section", "h2", "script", "template", *INLINE], "div": ["p", "div", "ul", "table", "h2", "style", *INLINE],
          "section": ["p", "div", "ol"], "li": ["p", "ul", "div", *INLINE], "ul": ["li"], "ol": ["li"], "table": ["tr"], "tr": ["td", "th"],
          "td": ["p", "div", "ul", "table", *INLINE], "th": INLINE, "p": INLINE, "h2": INLINE} | dict.fromkeys(INLINE, ["b", "i"])
#: End tags that authors may leave out when the parent ends or a like element follows.
OPTIONAL_ENDS = {"li", "td", "th", "tr"}


def random_page(rnd, tag, depth, shown, words):
    """Markup of an element; its visible words are added to ``words``."""
    hidden = tag in ("script", "style", "template") or rnd.random() < 0.08
    attribute = rnd.choice([" hidden", " style='display:none'"]) if hidden and tag not in ("script", "style", "template") else rnd.choice(["", " class=x", ' title="a > b"'])
    shown, parts = shown and not hidden, []
    for _ in range(rnd.randrange(1, 5)):
        if tag not in ("ul", "ol", "table", "tr") and rnd.random() < 0.6:
            word = f"w{rnd.randrange(10**6)}"
            parts.append(f" {word} ")
            words += [word] * shown
        if depth and tag in INSIDE:
            parts.append(random_page(rnd, rnd.choice(INSIDE[tag]), depth - 1, shown, words))
    end = "" if tag in OPTIONAL_ENDS and rnd.random() < 0.5 else f"</{tag}>"
    return f"<{tag}{attribute}>{''.join(parts)}{end}"


def test_random_pages_keep_their_visible_words():
    for seed in range(400):
        rnd, words = random.Random(seed), []
        head = rnd.choice(["", "<head><title>no</title>", "<head><meta x=y></head>", "<!doctype html><html><head><style>no</style>"])
        page = head + random_page(rnd, "body", 6, True, words).removeprefix(rnd.choice(["<body>", "-"]))
        got = [word for word in text(page).split() if word != "-" and not word.rstrip(".").isdigit()]
        assert sorted(got) == sorted(words), page


@pytest.mark.parametrize("page", ["<div>" * 30_000, "<li>" * 20_000, "<table><tr><td>" * 2_000, "<p>" * 30_000, '<a b="' * 5_000])
def test_deep_nesting_takes_linear_time(page):
    began = time.process_time()
    assert text(page + "x").strip().endswith(("x", "")) and time.process_time() - began < 10


def test_pages(spark):
    rows = [(1, "<title> A  b </title><p>x"), (2, None), (None, "y"), (2, None)]
    pages = spark.createDataFrame([(*row, "other") for row in rows], "page_id long, html string, text string")
    got = sorted(map(tuple, html.extract_text(pages).collect()), key=str)
    assert got == sorted([(1, "A b", "x"), (2, None, ""), (None, None, "y"), (2, None, "")], key=str)
    assert html.extract_text(pages.limit(0)).count() == 0
