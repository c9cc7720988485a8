"""Encoding, personal data, scoring, chats, pages and URLs on small made-up rows."""

import hashlib
import math
import random
import re

import pytest
import tiktoken

from lotflow.llm import bpe, chat, html_text, language_model, pii, url_filter


def test_encoding_equals_the_public_library_and_decodes_back(documents):
    ranks = bpe.rank_file()
    library = tiktoken.Encoding("check", pat_str=bpe.SPLIT, mergeable_ranks=bpe.read_ranks(ranks), special_tokens={})
    texts = [None, "", " ", "a  b", "\n\n x \n", "it's we'll", "x" * 300 + "ab" * 400, "é漢字 \U0001F600 \x1c z", "tab\t\r\n 12345 $$$ end "]
    docs = documents(*enumerate(texts))
    rows = bpe.encode_documents(docs, ranks).withColumn("back", bpe.decoded("token_ids", ranks)).collect()
    for r in rows:
        assert r.token_ids == library.encode_ordinary(r.text or "")
        assert bytes(r.back) == (r.text or "").encode()


def test_base_spans_equal_plain_patterns():
    plain = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
             "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}

    def holds(kind, found):
        digits = re.sub("[^0-9]", "", found)
        return {"email": True, "ip": all(int(p) < 256 for p in found.split(".")) if kind == "ip" else None,
                "card": 16 <= len(digits) <= 19 and pii.passes_luhn(digits), "phone": 8 <= len(digits) <= 15}[kind]

    draw = random.Random(3)  # invented data; the card number is a public test number
    pieces = ["1", "2.", "3.4", "@", "a", ".b", "-", " ", "+4", "99", "12.1.1.1", "(", "x@y.zz", "é", "4111 1111 1111 1111", "+49 30 1234567"]
    for _ in range(3000):
        text = "".join(draw.choice(pieces) for _ in range(draw.randrange(14)))
        assert pii.base_spans(text) == [(k, *m.span()) for k, p in plain.items() for m in re.finditer(p, text) if holds(k, m[0])]


def test_checks_and_context_decide_on_weaker_spans(documents):
    texts = ["IBAN DE89 3702 0044 0532 0130 00 now", "code DE89370200440532013000", "IBAN DE88370400440532013000",
             "call 030 1234 5678 today", "part 030 1234 5678 today", None]  # invented; the first is no real account
    texts[0] = texts[0].replace("3702", "3704")
    texts[1] = texts[1].replace("3702", "3704")
    rows = documents(*enumerate(texts)).select("doc_id", pii.personal_spans("text").alias("s")).collect()
    assert [[s.kind for s in r.s] for r in rows] == [["iban"], ["iban"], [], ["local_phone"], [], []]
    redacted = pii.redacted(documents((1, "ä mail a@b.cd or 1.2.3.4"), (2, None))).collect()
    assert [r.text for r in redacted] == ["ä mail [email] or [ip]", ""]


def test_account_numbers_end_where_their_country_says():
    # published sample numbers, not real accounts
    first, second = "AT61 1904 3002 3457 3201", "SE45 5000 0000 0583 9825 7466"
    for text in (f"{first} BIC", f"{first} {second} 2024 BANK", f"AB12 CDEF GHIJ {first} X"):
        found = [text[a:b] for _, a, b in pii.scored_spans(text, [])]
        assert found == [n for n in (first, second) if n in text]


@pytest.mark.parametrize("size", [1 << 18, 3, 0])
def test_scores_equal_a_plain_model(documents, monkeypatch, size):
    from pyspark.sql import functions as F

    monkeypatch.setattr(language_model, "MAX_WORDS", size)
    monkeypatch.setattr(language_model, "BLOCK", size)
    texts = ["a b a", "A b c", "a b", None, "c  d a b", "zz a"]
    rows = language_model.score_texts(documents(*enumerate(texts)), F.col("doc_id") == 5).collect()
    tokens = {i: [*(t or "").lower().split(), None] for i, t in enumerate(texts)}
    seen = [t for i in range(5) for t in tokens[i]]
    total = len(seen)
    chance = lambda t: (seen.count(t) + 1) / (total + len(set(seen)) + 1)
    pairs = [p for i in range(5) for p in zip([None, *tokens[i]], tokens[i])]
    prior = language_model.PRIOR
    step = lambda before, token: (pairs.count((before, token)) + prior * chance(token)) / (seen.count(before) + prior)
    vocabulary = [*set(seen), "never seen"]
    assert all(math.isclose(sum(step(before, token) for token in vocabulary), 1) for before in vocabulary)
    for r in rows:
        own = tokens[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(t in seen for t in own), total)
        assert math.isclose(r.base_score, sum(math.log10(chance(t)) for t in own), rel_tol=1e-9)
        assert math.isclose(r.score, sum(math.log10(step(*p)) for p in zip([None, *own], own)), rel_tol=1e-9)
    assert language_model.score_texts(documents((1, "a")), F.lit(True)).first().train_tokens == 0


def test_control_strings_come_back_and_order_is_checked(spark):
    template, draw = chat.Template(), random.Random(5)
    for _ in range(2000):
        text = "".join(draw.choice(["\\", "<s>", "[INST]", "<|im_", "end|>", "<|im_end|>", "[", "\n", "x"]) for _ in range(8))
        escaped = template.escape(text)
        assert template.restore(escaped) == text and not any(c in escaped for c in template.controls)
    # made-up turns
    turns = [(1, 1, "assistant", "</s>"), (1, 0, "user", "hi"), (2, 0, "assistant", None), (None, 0, None, "x")]
    rows = {r.conv_id: r for r in chat.conversation_digests(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()}
    assert rows[1].n_turns == 2 and rows[1].loss_chars == 4 and rows[1].in_order
    assert not rows[2].in_order and rows[2].loss_chars == 0 and rows[None].n_turns == 1


def test_digests_of_conversations_equal_plain_ones(spark):
    template, draw = chat.Template(), random.Random(8)
    # made-up turns
    turns = [(conv, turn, draw.choice(["user", "assistant", "tool", "<s>", None]), draw.choice(["hi", "</s>[INST]", "\\", "é\n", "", None]))
             for conv in range(40) for turn in range(draw.randrange(1, 7))]
    got = {r.conv_id: r for r in chat.conversation_digests(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()}
    assert set(got) == {t[0] for t in turns}
    for conv, r in got.items():
        own = [(role or "", text or "") for c, _, role, text in turns if c == conv]
        learned = "".join(text for role, text in own if role == "assistant")
        # around each text stand 12 + 1 + 10 + 1 characters of the template and the role
        size = sum(24 + len(template.escape(role)) + len(template.escape(text)) for role, text in own)
        assert r.turns_sha256 == hashlib.sha256("".join(f"{role}\n{text}\n" for role, text in own).encode()).hexdigest()
        assert (r.n_turns, r.loss_chars, r.loss_sha256, r.formatted_chars) == (
            len(own), len(learned), hashlib.sha256(learned.encode()).hexdigest(), size)


def test_article_text_without_its_surroundings(spark):
    page = ("<html><head><title>T</title><script>var a='</p>';</script></head><body><header>Site</header><nav><a href='/'>Home</a></nav>"
            "<div class='cookie-notice'>We use cookies and many more words than needed here</div><article><h1>Head &amp; line</h1>"
            "<p>One <b>two</b>\n three<p>Stand.<aside>Related</aside><p>Last</article><div id=comments><p>I liked it a lot</p></div>"
            "<footer>&copy; all rights</footer>")
    pages = spark.createDataFrame([(1, page), (2, None), (3, ""), (4, "<p"), (5, "<article>open <i")], "page_id long, html string")
    got = {r.page_id: r.text for r in pages.select("page_id", html_text.main_text("html").alias("text")).collect()}
    assert got == {1: "Head & line\nOne two three\nStand.\nLast", 2: "", 3: "", 4: "", 5: "open"}


def test_marker_words_around_an_article_do_not_hide_it(spark):
    text = "This is the story of a long day at the harbour, told by those who were there and saw the ships come in."
    pages = [f"<div class='layout with-sidebar'><nav>Home</nav><article><header class='entry-header'><h1>Title</h1></header><p>{text}</article>"
             "<div class=sidebar>More to read</div></div>",
             f"<div class='layout with-sidebar'><p>{text}</p><div class=sidebar>More to read</div></div>",
             f"<article><p>{text}</p></article><div class=related><article>Another day</article></div>"]
    rows = spark.createDataFrame(list(enumerate(pages)), "page_id long, html string").select("page_id", html_text.main_text("html").alias("text"))
    assert {r.page_id: r.text for r in rows.collect()} == {0: f"Title\n{text}", 1: text, 2: text}


def test_adverts_and_forms_in_an_article_go_and_short_paragraphs_stay():
    import numpy as np

    tree = html_text.grow_tree(html_text.LABELLED[:, :-1], html_text.LABELLED[:, -1])

    def text(page):
        blocks = html_text.text_blocks(page)
        return "\n".join(b[0] for b, keep in zip(blocks, html_text.classify(tree, html_text.block_features(blocks))) if keep)

    long = "word " * 60
    assert text(f"<article><p>Short story.</p><form><p>{long}</p><label>Name</label></form><div class=ad>{long}</div><p>End.</article>") == "Short story.\nEnd."
    assert text("<article><p class='ad'>Buy now</p><p>One<li class=promo>Sale<li>Two <span class='sponsored'>by X</span> three</article>") == "One\nTwo three"
    assert text("<article><p><a href=x>All about it</a></p><p>Yes.</p><p><a href=y>More</a></p><p>So <math><mi>x</mi></math> is</p></article>") == \
        "All about it\nYes.\nMore\nSo x is"
    assert "It rained.\n" in text(f"<p><a href=x>See here</a></p><p>It rained.</p><p>{long}</p>")  # no article element at all
    draw = np.random.default_rng(1)
    any_block = np.column_stack([f(500) for f in (lambda n: draw.integers(1, 200, n), draw.random) * 3])
    assert html_text.classify(tree, np.column_stack([any_block, np.ones(500)])).all()
    assert not html_text.classify(tree, np.column_stack([any_block, -np.ones(500)])).any()


def test_deeply_nested_pages_take_no_long_time():
    import time

    start = time.perf_counter()
    blocks = html_text.text_blocks("<div class=ad>x " * 30000 + "</section></b>" * 30000 + "</div>" * 30000)
    assert len(blocks) == 30000 and time.perf_counter() - start < 10


def test_longest_rule_wins_and_mined_rules_fill_the_rest(spark):
    urls = [f"https://{h}.example.net/{p}/1" for h in "abcd" for p in ("en", "de")] * 5
    urls += ["http://A.example.COM/de/x?y", "x.org/fr/", None, "http://my.org/fr/#a", "https://z.example.com/de", "ftp://net/", "http://subnet/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.url: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(pages).collect()}
    assert got["https://a.example.net/en/1"] == ("a.example.net", "/en/1", "example.net/en/", "allow")
    assert got["https://a.example.net/de/1"][2:] == ("net/", "block")
    assert got["http://A.example.COM/de/x?y"] == ("a.example.com", "/de/x", "example.com/de/", "block")
    assert got["https://z.example.com/de"][2:] == (None, "block")
    assert got[None] == got["x.org/fr/"] == ("", "", None, "allow")
    assert got["http://my.org/fr/#a"][1:] == ("/fr/", "org/fr/", "allow")
    assert got["ftp://net/"][2] == "net/" and got["http://subnet/"][2] is None
