"""Pages with end tags left out; all are made up for the tests."""

import pytest

from kestrel.llm.html_text import Blocks, main_text


@pytest.mark.parametrize("before", [
    "<select>" + "<option>Land" * 200 + "</select>", "<nav><ul>" + "<li>Menu" * 200 + "</ul></nav>", "<aside>" + "<p>Advert" * 200 + "</aside>",
    "<nav>" + "<b>" * 200 + "Menu</nav>", "<nav><table>" + "<tr><td>Menu<td>Menu" * 200 + "</table></nav>", "<nav><dl>" + "<dt>Menu<dd>Menu" * 200 + "</dl></nav>"])
def test_left_out_end_tags(before):
    assert main_text(f"{before}<article><h1>Title</h1><p>First line of the story.<p>Second line.</article>") == "Title\n\nFirst line of the story.\n\nSecond line."


def test_items_end_where_the_next_begins():
    page = Blocks("<ul><li>a<ul><li>b<li>c</ul><li>d</ul><table><tr><td><p><a>e<p>f</a>g<tr><td>h</table><p>i<div>j</div>")
    assert [b[0] for b in page.found] == list("abcde") + ["fg", "h", "i", "j"] and [b[1] for b in page.found] == [0, 0, 0, 0, 1, 1, 0, 0, 0]
    assert not page.open and not any(page.places.values())


STORY = "The harbour was quiet this morning, and nobody expected what the tide would bring. " * 3
ARTICLE = f"<h1>A quiet morning</h1><p>{STORY}</p><p>{STORY}</p>"
MENU = "<ul><li><a>Home</a></li><li><a>News</a></li></ul>"


@pytest.mark.parametrize("page", [
    f'<body><div class="site has-sidebar"><nav>{MENU}</nav><article>{ARTICLE}</article><div class="sidebar">{STORY}</div></div></body>',
    f"<body><form action='/'><nav>{MENU}</nav><article>{ARTICLE}</article><footer>All rights reserved</footer></form></body>",
    f'<body><div class="post comments-open">{ARTICLE}</div><div id="comments"><p>{STORY * 4}</p></div></body>',
    f"<html><head><title>Harbour</title><meta charset=utf-8><nav>{MENU}</nav><article>{ARTICLE}</article>",
    f'<div class="header"><p>The Daily Paper</p></div><main>{ARTICLE}</main><section id="comments"><article>{STORY * 4}</article></section>',
])
def test_frames_around_an_article(page):
    """Layouts made up for the test."""
    assert main_text(page) == "\n\n".join(["A quiet morning", STORY.strip(), STORY.strip()])
