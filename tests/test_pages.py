"""Extractors on hand-written pages: fields, text rules, missing parts and truncation.

The pages, names and texts below are made up for the test.
"""

from __future__ import annotations

from rentlens.sources.pages import parse_articles, parse_listing, parse_post_media, parse_profile_text, \
    parse_search_page

ARTICLE = ('<div role="article" aria-describedby=":r1:">'
           '<div data-ad-rendering-role="profile_name"><a role="link" href="/groups/1/user/2/">Somchai &amp; Co</a></div>'
           '<div data-ad-rendering-role="profile_name"><span>Shared <b>Name</b></span></div>'
           '<a role="link" href="https://x/groups/1/posts/9/?q=1" aria-label="3วัน">3วัน</a>'
           '<div data-ad-comet-preview="message"></div>'
           '<div data-ad-preview="message"><div>line one<br>line two<script>var x=1;</script>'
           '<style>.a{}</style>  spaced  </div></div></div>')


def test_article_fields():
    [a] = parse_articles("<html><body>" + ARTICLE + "</body></html>")
    assert a == {"post_id": ":r1:", "author": "Somchai & Co", "shared_author": "Shared Name",
                 "date_label": "3วัน", "content": "line one\nline two  spaced  ",
                 "post_link": "https://x/groups/1/posts/9/?q=1"}


def test_article_defaults_and_order():
    html = ('<div role="article"><div data-ad-rendering-role="profile_name"><a role="link" href="/pages/1">P</a>'
            '</div></div><div role="article"><div data-ad-rendering-role="story_message">third block</div></div>')
    first, second = parse_articles(html)
    assert first == {"post_id": None, "author": "Unknown", "shared_author": None, "date_label": None,
                     "content": "", "post_link": None}
    assert second["content"] == "third block"


def test_truncated_page_keeps_articles_that_begin():
    html = "<div role='article'><a role='link' href='/posts/1'>a</a></div><div role='article'><div data-ad-prev"
    arts = parse_articles(html)
    assert len(arts) == 2 and arts[0]["post_link"] == "/posts/1" and arts[1]["content"] == ""


def test_post_media():
    html = ('<div role="dialog"><div data-ad-preview="message">Room &lt;3</div>'
            '<img src="https://cdn.example.org/a.jpg?x=1&amp;y=2"><img alt="none">'
            '<img src="https://cdn.example.org/emoji/b.png"><img src="data:x"><img src="/rel.jpg">'
            '<img src="https://cdn.example.org/a.jpg?x=1&amp;y=2"></div>')
    got = parse_post_media(html)
    assert got["content"] == "Room <3"
    assert got["image_srcs"] == ["https://cdn.example.org/a.jpg?x=1&y=2", "https://cdn.example.org/emoji/b.png",
                                 "data:x", "/rel.jpg", "https://cdn.example.org/a.jpg?x=1&y=2"]
    assert parse_post_media("<p>This content isn't available</p>")["has_dialog"] is False


def test_search_page():
    html = ('<div class="col padding_topic"><a class="image-ratio-4-3" href="/d/1">x</a></div>'
            '<div class="padding_topic"><p>no link</p></div>'
            '<ul class="pagination"><li><a class="loading_page" href="/p/1">1</a></li>'
            '<li><a class="loading_page" href="/p/2"> Next ›</a></li></ul>')
    assert parse_search_page(html) == (["/d/1", None], " Next ›", "/p/2")
    assert parse_search_page("<div></div>") == ([], None, None)


def test_listing():
    html = ('<div class="x main-detail-content"><h1 class="show-title">Title</h1><label>Owner A</label>'
            '<span class="text_project_detail_green">Condo</span><div class="price-detail"><b>฿12,000/ด.</b></div>'
            '<div class="detail-row"><span class="detail-property-list-text">\n 28 sqm\n</span>'
            '<span class="detail-property-list-text">5</span></div><p class="wordwrap">Body</p></div>'
            '<div class="box-star-detail" onclick="gotoReviewpage(\'1001\')"></div>')
    got = parse_listing(html)
    assert got == {"title": "Title", "owner": "Owner A", "content": "Body", "condo_name": "Condo",
                   "price_text": "฿12,000/ด.", "properties": ["28sqm", "5"], "onclick": "gotoReviewpage('1001')",
                   "error": None}
    gone = parse_listing("<div class='removed'>gone</div>")
    assert gone["error"] == "no_detail" and gone["properties"] is None


def test_profile_text():
    assert parse_profile_text('<div class="text-body-info-profile"> Hi <br>there </div>') == " Hi \nthere "
    assert parse_profile_text('<div class="text-body-info-profile"></div>') == ""
    assert parse_profile_text("<div></div>") is None
