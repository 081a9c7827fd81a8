"""Quality rules, URL filter, license scan, language identification and HTML extraction."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
from texts import words
from pyspark.sql import functions as F

from adcredit.llm import html_text, language, licenses, quality, queries, urls


def test_measures_match_a_plain_count():
    text = "a b c d e x a b c d e\n\nsame line\nsame line\n \n$5 *** |\tz"
    n = dict(zip(quality.MEASURES, quality.measure(text), strict=True))
    assert n["n_words"] == 19 and n["word_chars"] == len("".join(text.split()))
    assert n["n_symbols"] == 5 and n["n_dup_lines"] == 1
    assert n["n_repeat_words"] == 10
    assert quality.measure(None) == quality.measure("") == (0,) * len(quality.MEASURES)


def test_repeated_words_match_brute_force():
    rng = random.Random(3)
    for _ in range(50):
        text = [rng.choice("ab") for _ in range(rng.randint(0, 40))]
        windows = [tuple(text[i : i + 5]) for i in range(len(text) - 4)]
        covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
        assert quality.repeated_words(text) == len(covered)


def test_rules_find_junk_without_labels(spark):
    good = [(i, words(60 + i, i) + ".\n" + words(30, i + 500) + ".") for i in range(80)]
    junk = [(100 + i, " ".join(w + "***" for w in words(60, i).split())) for i in range(10)]
    junk += [(200 + i, words(60, i).upper().replace(" ", "!! ")) for i in range(10)]
    kept = quality.keep_good(spark.createDataFrame(good + junk, "doc_id long, text string"))
    assert sorted(r["doc_id"] for r in kept.collect()) == list(range(80))


def test_quality_of_odd_and_empty_tables(odd_documents, no_documents):
    kept = quality.keep_good(odd_documents)
    assert kept.columns == odd_documents.columns
    ids = [r["doc_id"] for r in kept.select("doc_id").collect()]
    assert ids.count(7) == 2 and not {3, 4, 5} & set(ids)
    assert quality.keep_good(no_documents).count() == 0


def test_url_rules_and_trees(spark):
    rows = [
        (1, "HTTP://Shop.Example.NET/en/x?y://z"),
        (2, "http://example.net"),
        (3, "http://a.net/q"),
        (4, "http://b.example.com/de/1#t"),
        (5, "https://notexample.com/de/1"),
        (6, None),
        (7, "no scheme/en/"),
        (7, "no scheme/en/"),
        (8, "x://a.org/fr/"),
        (9, "http://anet/"),
    ]
    pages = spark.createDataFrame(rows, "page_id long, url string").withColumn("host", F.lit("own")).withColumn("found", F.lit(1))
    found = {r["page_id"]: r for r in urls.judge_urls(pages).collect()}
    assert (found[1]["host"], found[1]["path"], found[1]["rule"], found[1]["verdict"]) == ("shop.example.net", "/en/x", "example.net/en/", "allow")
    assert found[2]["rule"] is None and found[2]["path"] == ""
    assert found[3]["rule"] == "net/" and found[3]["verdict"] == "block"
    assert found[4]["rule"] == "example.com/de/" and found[5]["rule"] is None
    assert found[6]["host"] == found[7]["host"] == found[6]["path"] == ""
    assert found[8]["verdict"] == "allow" and found[9]["rule"] is None
    assert {r["verdict"] for r in found.values()} <= {"allow", "block"}
    assert urls.judge_urls(pages.limit(0)).count() == 0


def test_license_scan_finds_exact_and_edited_notices():
    scanner = licenses.Scanner()
    text = "x GNU General-Public License, then the Apache Licence and mit license mit license"
    n, found = scanner.scan(text)
    assert n == 14
    assert [(m.notice.label, m.first_word, m.edits) for m in found] == [("gpl", 1, 0), ("apache", 7, 1), ("mit", 10, 0), ("mit", 12, 0)]
    assert scanner.scan("gnugeneral public licenses submit license occ by")[1] == [] or all(m.edits for m in scanner.scan("submit license")[1])
    assert scanner.scan(None) == scanner.scan("") == (0, [])


def test_exact_places_match_brute_force():
    rng, scanner = random.Random(5), licenses.Scanner()
    vocabulary = ["gnu", "general", "public", "license", "apache", "mit", "cc", "by", "ü"]
    base = [n.phrase.split() for n in licenses.NOTICES if n.base]
    for _ in range(200):
        text = [rng.choice(vocabulary) for _ in range(rng.randint(0, 60))]
        places = sorted(i for p in base for i in range(len(text)) if text[i : i + len(p)] == p)
        found = scanner.scan(", ".join(text))[1]
        assert sorted(m.first_word for m in found if m.notice.base and not m.edits) == places


def test_license_names_are_not_guessed(spark, tmp_path):
    texts = ["a bad license", "bit license, kit license or it license", "Apache licence", "The BSD licence and the MIT License", None, "gnu general public license " * 2]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = [tuple(r)[1:7] for r in queries.license_notices(spark, str(tmp_path)).orderBy("doc_id").collect()]
    assert found == [
        (3, 0, None, None, "", ""),
        (7, 0, None, None, "", ""),
        (2, 0, None, None, "", "apache"),
        (7, 1, 5, 5, "mit", "bsd,mit"),
        (0, 0, None, None, "", ""),
        (8, 2, 0, 4, "gpl", "gpl"),
    ]


def test_license_scan_of_odd_and_empty_tables(odd_documents, no_documents):
    assert licenses.scan_licenses(odd_documents).count() == odd_documents.count()
    assert licenses.scan_licenses(no_documents).count() == 0


def test_forward_backward_matches_the_plain_recursion():
    rng = np.random.default_rng(1)
    scores, moves, starts = rng.normal(size=(41, 3)), rng.normal(size=(3, 3)), rng.normal(size=3)
    first = np.zeros(41, bool)
    first[[0, 7, 8, 20]] = True
    expected = []
    for part in np.split(scores, [7, 8, 20]):
        ahead, behind = [np.exp(starts + part[0])], [np.ones(3)]
        for row in part[1:]:
            ahead.append((ahead[-1] @ np.exp(moves)) * np.exp(row))
        for row in part[:0:-1]:
            behind.append(np.exp(moves) @ (np.exp(row) * behind[-1]))
        joint = np.array(ahead) * np.array(behind[::-1])
        expected.append(joint / joint.sum(axis=1, keepdims=True))
    assert np.allclose(language.marginals(scores, moves, starts, first), np.concatenate(expected))


def _text(syllables: str, n: int, seed: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice(syllables.split()) for _ in range(rng.randint(1, 3))) for _ in range(n))


ONE, TWO = "the ing er sho", "que ción ado ñe"


def test_language_of_words_in_mixed_text():
    texts = [_text(ONE, 50, i) for i in range(40)] + [_text(TWO, 50, i) for i in range(40)]
    model = language.fit_language_model(texts, ["one"] * 40 + ["two"] * 40)
    mixed = _text(ONE, 20, 901) + ", " + _text(TWO, 15, 902) + " " + _text(ONE, 10, 903)
    chances, counts, _ = model.word_languages(pa.array([mixed, None, "12 !"]))
    truth = np.repeat([0, 1, 0], [20, 15, 10])
    assert counts.tolist() == [45, 0, 0]
    assert (chances.argmax(axis=1) == truth).mean() > 0.9
    assert np.trace(model.transitions) > 0


def test_language_held_out_accuracy(spark, sf01):
    documents = spark.read.parquet(f"{sf01}/documents.parquet")
    found = language.identify(documents, language.fit_on(documents)).join(documents.select("doc_id", "lang"), "doc_id")
    unseen = found.where(language.held_out(F.col("doc_id")) & F.col("lang").isNotNull()).agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")))
    assert unseen.first()[0] > 0.97


def test_language_of_odd_and_empty_tables(odd_documents, no_documents):
    found = language.identify(odd_documents, language.fit_on(odd_documents)).collect()
    assert len(found) == odd_documents.count()
    assert {r["lang_pred"] for r in found if r["doc_id"] in (3, 4, 5)} == {"und"}
    assert language.identify(odd_documents, language.fit_on(no_documents)).where("lang_pred <> 'und'").count() == 0
    assert language.identify(no_documents, language.fit_on(no_documents)).count() == 0


PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p><article>";</script></head><body>
<nav><ul><li><a href="/x">Menu</a></li></ul></nav><!-- <p>no</p> --><div class="ad">Buy</div>{article}
<section id="comments"><article class="comment"><p>First!</p></article></section><footer>&copy; me</footer></body></html>"""


def test_html_main_text():
    article = "<article><h1>Head &amp; tail</h1><p><b>One\n  two<br>three<p>a &lt; b <form><p>Mail</p></form><div class='cookie-notice'><div>OK</div></div><p>end</article>"
    assert html_text.main_text(PAGE.replace("{article}", article)) == "Head & tail One two three a < b end"
    long = "words of the story " * 8
    plain = f"<div><p>{long}</p><p>short</p><p>{long}</p></div>"
    assert html_text.main_text(PAGE.replace("{article}", plain).replace("<article class=", "<div class=")) == " ".join(f"{long} short {long}".split())
    assert html_text.main_text(None) == html_text.main_text("") == html_text.main_text("<script>x") == ""


def test_html_article_elements_do_not_hide_a_longer_story():
    long = ("words of the story " * 8).strip()
    teasers = "<article class=teaser><h2>Other news</h2><p>Read on</p></article>" * 3
    page = f"<body><div id=content><p>{long}</p><p>{long}</p></div>{teasers}</body>"
    assert html_text.main_text(page) == f"{long} {long}"


def test_html_short_end_after_an_advert_is_kept():
    long = ("words of the story " * 8).strip()
    page = f"<body><nav>Menu</nav><div><p>{long}</p><div class=ad>Buy</div><p>The end.</p></div><div><footer>Us</footer></div></body>"
    assert html_text.main_text(page) == f"{long} The end."


def test_html_wrappers_of_the_article_are_kept():
    story = "<p>One</p><div class='ad-slot'>Buy</div><p>Two</p>"
    assert html_text.main_text(f"<body><div class='layout has-sidebar'>{story}</div></body>") == "One Two"
    assert html_text.main_text(f"<body><div class='widget'><article>{story}</article></div><div id='site-footer'>Us</div></body>") == "One Two"


def test_html_form_around_the_whole_page_is_kept():
    story = f"<h1>Head</h1><p>{words(40, 1)}</p><p>{words(30, 2)}</p>"
    expected = f"Head {words(40, 1)} {words(30, 2)}"
    inner = "<form><label>Search the site</label><input></form>"
    for body in (story, f"<article>{story}</article>", f"<div id='content'>{story}</div>"):
        page = f"<body><form id='aspnetForm'><input type='hidden' value='{'x' * 5000}'><nav><a>Home</a></nav>{body}<footer>Us</footer></form></body>"
        assert html_text.main_text(page) == expected
        assert html_text.main_text(f"<body>{inner}{body}</body>") == expected


def test_html_unclosed_menu_ends_where_text_starts():
    story = f"<h1>Head</h1><p>{words(40, 1)}</p>"
    for menu in ("nav", "header", "div class='menu'"):
        assert html_text.main_text(f"<body><{menu}><ul><li><a>Home</a><li><a>News</a></ul>{story}</body>") == f"Head {words(40, 1)}"


def test_html_of_odd_tables(spark):
    rows = [(1, None, None), (2, "u", ""), (2, "u", ""), (None, "u", "<p>" + "long text " * 50_000), (3, None, "<" * 2000 + "<p a='")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("text", F.lit("own"))
    found = html_text.extract_text(pages).collect()
    assert sorted(r["n_chars"] for r in found)[-1] == 499_999 and len(found) == 5
    assert html_text.extract_text(pages.limit(0)).count() == 0
