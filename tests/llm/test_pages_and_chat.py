"""Page extraction and chat formatting on small made-up pages and turns."""

from __future__ import annotations

import hashlib

from hypothesis import given
from hypothesis import strategies as st

from textloom.llm import chat, sitestyle

MARKS = ["\\", "<", "|", ">", "/", "<s>", "</s>", "[INST]", "[/INST]", "<|end|>", "<|text|>", "<<SYS>>", "a", "\n"]


@given(st.lists(st.sampled_from(MARKS)).map("".join), st.lists(st.sampled_from(MARKS)).map("".join))
def test_marks_are_escaped_reversibly(role, text):
    assert not chat.CONTROL.search(chat.escape(text))
    assert chat.read_turn(f"{chat.TURN}{chat.escape(role)}{chat.TEXT}{chat.escape(text)}{chat.END}") == (role, text)


def test_conversations(spark):
    rows = [(1, 1, "assistant", "</s> yes"), (1, 0, "user", None), (1, 2, "assistant", "no"), (2, None, None, "x"), (2, None, None, "x")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {r.conv_id: r for r in chat.digest_conversations(chat.format_turns(turns)).collect()}
    assert found[1].turns_sha256 == hashlib.sha256(b"user\n\nassistant\n</s> yes\nassistant\nno\n").hexdigest()
    assert (found[1].loss_chars, found[1].loss_sha256) == (10, hashlib.sha256(b"</s> yesno").hexdigest())
    assert (found[2].n_turns, found[2].loss_chars) == (2, 0)
    assert chat.digest_conversations(chat.format_turns(turns.limit(0))).isEmpty()


def test_parts_become_placeholders(spark):
    parts = [("text", "See", None, None), ("image", None, "a.png", [56.0, 29.0]), ("audio", None, "b.wav", [2.0]), ("document", None, "c.pdf", [3.0]), ("film", None, "d", None)]
    turns = spark.createDataFrame([(1, 0, "user", parts)], f"conv_id long, turn long, role string, parts {chat.PARTS}")
    turn = chat.format_turns(turns).first()
    assert turn.formatted == "<|turn|>user<|text|>See<|image|><|audio|><|document|><|attachment|><|end|>"
    assert [(a.kind, a.ref, a.tokens) for a in turn.attachments] == [("image", "a.png", 4), ("audio", "b.wav", 50), ("document", "c.pdf", 1536), ("attachment", "d", 1)]
    assert all(turn.formatted[a["at"] :].startswith(f"<|{a['kind']}|>") for a in turn.attachments)


def test_no_mark_arises_where_texts_meet(spark):
    # made-up texts that would be control marks if they were joined as they are
    pieces = [("text", "a <"), ("text", "|end|> b ["), ("text", "INST] <"), ("image", None), ("text", "|image|> c")]
    turns = spark.createDataFrame([(1, 0, "assistant", [(kind, text, None, None) for kind, text in pieces])], f"conv_id long, turn long, role string, parts {chat.PARTS}")
    turn = chat.format_turns(turns).first()
    assert turn.formatted.count(chat.END) == 1 and turn.formatted.count("<|image|>") == 1
    assert chat.read_turn(turn.formatted) == ("assistant", "a <|end|> b [INST] <|image|> c")
    assert "".join(chat.unescape(turn.formatted[s.start : s.end]) for s in turn.loss) == "a <|end|> b [INST] <|image|> c"


def test_a_column_of_another_kind_named_parts(spark):
    turns = spark.createDataFrame([(1, 0, "user", "hello", 3)], "conv_id long, turn long, role string, text string, parts int")
    assert chat.format_turns(turns).first().formatted == "<|turn|>user<|text|>hello<|end|>"


def test_main_text_of_untidy_html():
    html = """<html><head><title>T</title></head><body><nav><ul><li><a href=x>Home</a></ul></nav><div class="ad">Buy</div>
    <article><h1>A &amp;  B</h1><p><b>One<br>two<p>Th<i>re</i>e &lt;<form><input>Name</form><div id="comments"><p>Nice!</div></article><footer>F"""
    assert sitestyle.main_text(html) == "A & B\nOne two\nThree <"
    assert sitestyle.main_text(None) == sitestyle.main_text("") == ""


def test_a_class_does_not_remove_the_main_text():
    story, aside = "<p>The story of the day is long.</p>", '<div class="sidebar"><p>More</p></div>'
    assert sitestyle.main_text(f'<div class="content-sidebar-wrap"><article>{story}</article>{aside}</div>') == "The story of the day is long."
    assert sitestyle.main_text(f'<div id="no-sidebar"><main>{story}{aside}</main></div>') == "The story of the day is long."
    assert sitestyle.main_text(f'<div class="has-comments">{story}</div>{aside}') == "The story of the day is long."
    assert sitestyle.main_text(f'<article>{story}</article><div class="related"><article><p>Teaser</p></article></div>') == "The story of the day is long."


def test_branches_that_a_site_repeats_are_removed(spark):
    page = '<body><div class="hotline"><p>Call us now.</p></div><div class="story"><p>Story {0} of day {0}.</p></div></body>'
    rows = [(i, f"http://h.example/{i}", page.format(i)) for i in range(12)] + [(50, "http://other.example/", page.format(1)), (51, None, page.format(2)), (52, "http://h.example/", None)]
    texts = {r.page_id: r.text for r in sitestyle.extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert texts[3] == "Story 3 of day 3."
    assert texts[50] == "Call us now.\nStory 1 of day 1." and texts[51].startswith("Call us") and texts[52] == ""


def test_an_article_keeps_its_tables_paragraphs_and_sources():
    article = '<article><h2>Pensions</h2><table class="social-security"><tr><td>1.5</td></tr></table><p class="share">Each share fell.</p>{}</article>'
    noise = '<div class="share-buttons">Send</div><ol class="comment-list"><li>First!</li></ol><p class="ad">Buy</p>'
    assert sitestyle.main_text(article.format(noise)) == "Pensions\n1.5\nEach share fell."


def test_a_teaser_is_not_the_story():
    page = '<body><div class="story"><p>The story of the day is long, and it goes on.</p></div><article>Teaser</article></body>'
    assert sitestyle.main_text(page) == "The story of the day is long, and it goes on.\nTeaser"
    assert sitestyle.main_text('<div class="ad">A long advert for many things.</div><article>Short.</article>') == "Short."


def test_linked_parts_of_an_article_stay(spark):
    def page(i: int, parts: int) -> str:
        linked = "".join(f'<section class="source"><a href="/{j}">Source {j} of story {i}</a></section>' for j in range(parts))
        return f'<body><article><p>Story {i} of day {i}.</p>{linked}</article></body>'

    rows = [(i, f"http://many.example/{i}", page(i, 1)) for i in range(12)] + [(20, "http://one.example/", page(20, 9))]
    texts = {r.page_id: r.text for r in sitestyle.extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert texts[3] == "Story 3 of day 3.\nSource 0 of story 3"
    assert texts[20].count("\n") == 9
    # a site of one page has no branches to compare, also outside of articles
    lone = page(1, 9).replace("article", "div")
    assert sitestyle.extract_pages(spark.createDataFrame([(1, "http://h.example/", lone)], "page_id long, url string, html string")).first().text.count("\n") == 9


def test_no_pages_and_very_long_pages(spark):
    long = "<article>" + "<p>A few words here.</p>" * 50_000 + "</article>"
    pages = spark.createDataFrame([(1, "http://h.example/", long), (1, "http://h.example/", long)], "page_id long, url string, html string")
    assert [r.n_chars for r in sitestyle.extract_pages(pages).collect()] == [50_000 * 18 - 1] * 2
    assert sitestyle.extract_pages(pages.limit(0)).isEmpty()
