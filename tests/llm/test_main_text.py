"""The main text of small pages made up for these tests."""

from quarry.llm.main_text import extract_main_text, main_text

ARTICLE = "<h2>A title</h2><p>First   paragraph &amp; a <a href=x>link</a>\n in it.<p>Second<br>one &#233;.</p><p>Ok.</p>"
TEXT = "A title\n\nFirst paragraph & a link in it.\n\nSecond one é.\n\nOk."
FURNITURE = (
    "<nav><ul><li><a href=/a>Home</a></ul></nav><header>Site</header><div class='cookie-notice'>We use cookies.</div>"
    "<script>if (a < b) document.write('</p>')</script><style>p{}</style><!-- <p>gone</p> --><form><p>Search</p></form>"
    "<div id=sidebar><p>Other stories</p></div><div class='ad'>Buy this</div>"
)


def test_article_between_furniture():
    for inner in (f"<article>{ARTICLE}</article>", f"<div class=post>{ARTICLE}</div>", f"<main><div>{ARTICLE}</div></main>"):
        page = f"<html><head><title>T</title></head><body>{FURNITURE}{inner}<footer>(c)</footer></body></html>"
        assert main_text(page) == TEXT


def test_comments_of_readers_inside_an_article_go():
    assert main_text(f"<article>{ARTICLE}<div class=comments><p>Nice post, thank you so much!</p></div></article>") == TEXT


def test_broken_and_empty_pages():
    assert main_text(None) == main_text("") == main_text("<p") == main_text("<script>x") == ""
    assert main_text("just text &am") == "just text &am"
    assert main_text("<body><article><p>cut off <b>here</article") == "cut off here"
    assert main_text("<div>" * 5000 + "deep") == "deep"
    assert main_text("<p>a 'quote <i x=\"1>2\">b</i></p>") == "a 'quote b"


def test_whole_table(spark):
    long_page = "<article>" + "<p>word word</p>" * 20_000 + "</article>"
    rows = [(1, "u", f"<article>{ARTICLE}</article>", "x"), (1, "u", None, "x"), (2, None, long_page, "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    got = sorted((r["page_id"], r["text"], r["n_chars"]) for r in extract_main_text(pages, keep=("url",)).collect())
    whole = "\n\n".join(["word word"] * 20_000)
    assert got == [(1, "", 0), (1, TEXT, len(TEXT)), (2, whole, len(whole))]
    assert extract_main_text(pages.limit(0)).count() == 0


def test_wrappers_named_like_furniture_keep_their_article():
    comments = "<div class=comments><p>Nice post, thank you so much!</p></div>"
    for start, end in [
        ("<form action=/page><input value=x><select><option>one</select>", "<button>Send</button></form>"),
        ("<div class=content-sidebar-wrap>", "</div>"),
        ("<form><div class='page-with-sidebar'><div id=category-social>", "</div></div></form>"),
    ]:
        assert main_text(f"<body>{start}<div>{ARTICLE}</div>{end}") == TEXT
        assert main_text(f"<body>{start}<main>{ARTICLE}{comments}</main>{end}") == TEXT


def test_a_long_discussion_is_not_the_article():
    comments = "<p>Nice post, thank you so much!</p>" * 20
    assert main_text(f"<body><article>{ARTICLE}</article><div class=comments>{comments}</div>") == TEXT
    assert main_text("<body><form class=search>Find <input></form><p>Short text of the page</p>") == "Short text of the page"


def test_density_finds_the_article_without_any_telling_name():
    """Plain divs only: links, a notice, the article, an imprint. The text is made up for this test."""
    passage = "The river rises in the hills and passes four villages before it meets the sea. " * 3
    links = "".join(f"<div><a href=/{i}>Part {i}</a></div>" for i in range(8))
    notice, imprint = "<div>This page is checked by hand every spring.</div>", "<div>&copy; Example Press, all rights reserved</div>"
    title = "<h1>The river</h1>"
    for count in (3, 12):
        text = "\n\n".join(["The river"] + [passage.strip()] * count)
        body = f"<p>{passage}</p>" * count
        for article in (f"<div>{title}{body}</div>", f"<div><div>{title}</div>{body}</div>", f"<div><div>{title}{body}</div></div>"):
            assert main_text(f"<body><div>{links}</div>{notice}{article}{imprint}</body>") == text


def test_an_article_split_into_sections_is_whole():
    passage = "The river rises in the hills and passes four villages before it meets the sea. " * 3
    sections = "".join(f"<div><h2>Part {i}</h2>" + f"<p>{passage}</p>" * n + "</div>" for i, n in enumerate((2, 9, 3)))
    links = "".join(f"<a href=/{i}>Part {i}</a>" for i in range(8))
    found = main_text(f"<body><div>{links}</div><p>{passage}</p>{sections}<div>Example Press</div>")
    assert found.count("The river") == 3 * 15 and found.count("Part") == 3 and "Press" not in found


def test_the_header_of_an_article_stays():
    page = "<body><header>Site</header><article><header><h1>A title</h1><nav><a href=/>Up</a></nav></header><p>Text.</p></article>"
    assert main_text(page) == "A title\n\nText."
