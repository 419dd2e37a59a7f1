"""URL rules, page texts and web archives on made-up pages."""

import base64
import gzip
import hashlib
import random
import re

from tidepool.llm import page_text, url_rules, web_archive
from tidepool.session import work_path

URLS = [None, "", "no scheme", "http://Example.COM/en/1", "https://www.example.com/en/?q", "http://notexample.com/en/x", "http://a.net/es/", "http://a.net/english",
        "http://a.net", "x://casino-win.net/a#b", "http://a.org/en/a*b", "http://com", "http://a.b.c.com/", "http://x.net?u=http://y.com/", "http://a.net/fr/é\n"]
RULES = [("com/", "allow", 0), ("example.com/en/", "block", 0), ("www.example.com/en/", "allow", 0), ("net/es/", "block", 0), ("net/en", "block", 0), ("casino-*", "block", 1)]


def test_the_longest_fitting_rule_decides(spark):
    def judged(url):
        rest = (url or "").partition("://")[2]
        cut = min([rest.find(c) for c in "/?#" if c in rest] or [len(rest)])
        host, path = rest[:cut].lower(), rest[cut:].partition("?")[0].partition("#")[0]
        fits = []
        for rule, verdict, _ in RULES[:-1]:
            own, slash, start = rule.partition("/")
            if (host == own or host.endswith("." + own)) and path.startswith(slash + start):
                fits.append((len(rule), rule, verdict))
        return (host, path, *(max(fits)[1:] if fits else ("casino-*", "block") if host.startswith("casino-") else (None, None)))

    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(URLS + URLS[:5])], "page_id long, url string, rule string")
    rules = spark.createDataFrame(RULES, "rule string, verdict string, tier int")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_rules.judge(pages, rules).collect()}
    assert got == {i: judged(u) for i, u in enumerate(URLS + URLS[:5])}
    assert url_rules.judge(pages.limit(0), rules).count() == 0
    assert url_rules.judge(pages, rules.limit(0)).where("rule is null").count() == len(URLS) + 5


ARTICLE = """<html><head><title>T</title><script>var a = "<p>no</p>"</script></head><body><nav><p>Menu</p></nav><div class="ad">Buy</div>
<article><header><h1>A &amp; B</h1></header><p><b>First <br>line<p>Second&nbsp;line</p><aside>Notice</aside><section id="comments"><p>I agree</p></section>
<form><p>Name</p></form><p>Last</p></article><footer>&copy; us</footer>"""


def test_main_text_of_marked_and_unmarked_pages(spark):
    shared = "<div>all of these words stand on every page here</div>"
    pages = [(1, "http://a.b/1", ARTICLE), (2, None, None), (3, "http://h.c/3", f"<body>{shared}<p>one page of its own kind</p>"),
             (4, "http://h.c/4", f"<body>{shared}<p>another text</p>"), (5, "http://other.c/", f"<body>{shared}"), (6, "http://a.b/6", "<article><p>open <a href='x"),
             (7, "u", "plain &lt;text&gt;")]
    df = spark.createDataFrame([(*p, "x") for p in pages], "page_id long, url string, html string, text string")
    got = {r.page_id: r.text for r in page_text.main_text(df).collect()}
    assert got == {1: "A & B\nFirst line\nSecond line\nLast", 2: "", 3: "one page of its own kind", 4: "another text",
                   5: "all of these words stand on every page here", 6: "open <a href='x", 7: "plain <text>"}
    assert page_text.main_text(df.limit(0)).count() == 0


def test_articles_survive_open_heads_foreign_elements_and_layout_classes():
    story = "<article><p>Story</p></article>"
    for page in (f"<html><head><title>T</title><meta charset=utf-8><body>{story}", f"<head><title>T</title>{story}", f"<body><svg class='x' />{story}<svg><text>no</text></svg>",
                 f"<body><select><option>1{story}", f"<div class='site no-sidebar'>{story}</div>", "<article class='post comments-open'><p>Story</p></article>", "<article class='widget'><p>Story",
                 f"<div class='elementor-widget'>{story}</div>", f"<div class='sidebar'>{story}</div>", f"<form id=page>{story}</form>", f"<div id='comments'>{story}</div>",
                 "<main><div class='widget'><p>Story</p><article></article></div></main>", f"{story}<div id='comments'><article><p>I agree</p></article></div>",
                 f"<main>{story}<div class='cookie-banner'>Accept</div><div class='ad'>Buy</div></main>"):
        assert page_text.blocks_of(page)[0] == ["Story"], page
    assert page_text.blocks_of("<head><title>T</title><body><div class='site no-sidebar'><p>Text</p></div>") == ([], ["Text"])


def test_copies_and_common_phrases_stay_on_unmarked_pages(spark):
    menu = "<div>all of these words stand on every page here</div>"
    story = " ".join(f"w{i}" for i in range(80))
    phrase = "as the old saying goes among sailors"
    pages = {1: f"{menu}<p>{story}", 2: f"{menu}<p>{story}", 3: f"{menu}<p>one thing, {phrase}, is true", 4: f"{menu}<p>yet {phrase} it is not",
             5: f"{menu}<p>{story[::-1]}<p>printed", 6: f"{menu}<p>{story[::-1]}<p>on screen"}
    df = spark.createDataFrame([(i, f"http://h.c/{i}", h) for i, h in pages.items()], "page_id long, url string, html string")
    got = {r.page_id: r.text for r in page_text.main_text(df).collect()}
    assert got == {1: story, 2: story, 3: f"one thing, {phrase}, is true", 4: f"yet {phrase} it is not", 5: f"{story[::-1]}\nprinted", 6: f"{story[::-1]}\non screen"}


def test_archives_round_trip(spark):
    end = web_archive.END
    html = ["a", "", None, f"x{end}WARC/1.1\r\nContent-Length: 3{end}abc{end}", "a", "é\r\n", end, end * 2, "z" * 200_000, "a"]
    rows = [(i, None if i == 1 else f"http://s{i % 3}.org/{i}\n", h) for i, h in enumerate(html)]
    df, path = spark.createDataFrame(rows, "page_id long, url string, html string"), work_path(spark, "test")
    web_archive.write_archives(df, path, "2026-01-01T00:00:00Z")
    got = web_archive.capture_history(web_archive.read_archives(spark, path), range_size=3).collect()
    assert len({r.part for r in got}) > 1
    last = {h or "": i for i, h in enumerate(html)}
    want = {i: (len((h or "").encode()), base64.b32encode(hashlib.sha1((h or "").encode()).digest()).decode(),
                "response" if last[h or ""] == i else "revisit", None if last[h or ""] == i else last[h or ""]) for i, h in enumerate(html)}
    assert {r.page_id: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in got} == want
    in_order = [(r.url_key, r.captured, r.page_id) for r in sorted(got, key=lambda r: (r.part, r.position))]
    assert in_order == sorted(in_order)
    for r in got:  # the index leads to the record
        with gzip.open(f"{path}/{r.file}") as archive:
            archive.seek(r.record_start)
            assert archive.readline() == b"WARC/1.1\r\n" and f"<urn:page:{r.page_id}>".encode() in archive.read(150)


def test_archives_of_pages_without_an_id_and_repeated_pages(spark):
    big = 2 ** 60 + 1
    rows = [(None, "http://a.org", "x"), (None, "http://a.org", "x"), (big, "http://a.org", "x"), (big, "http://a.org", "x"), (3, "http://a.org", "x"), (-4, None, "y")]
    df, path = spark.createDataFrame(rows, "page_id long, url string, html string"), work_path(spark, "test")
    web_archive.write_archives(df, path, "2026-01-01T00:00:00Z")
    got = web_archive.capture_history(web_archive.read_archives(spark, path)).orderBy("part", "position").collect()
    assert [(r.page_id, r.record_type, r.refers_to) for r in got] == [
        (-4, "response", None), (None, "response", None), (None, "response", None), (3, "revisit", big), (big, "response", None), (big, "response", None)]
    web_archive.write_archives(df.limit(0), f"{path}-none", "2026-01-01T00:00:00Z")
    assert web_archive.capture_history(web_archive.read_archives(spark, f"{path}-none")).count() == 0


def test_loser_tree_merges_any_runs():
    rng = random.Random(5)
    for _ in range(300):
        runs = [sorted(rng.choices(range(30), k=rng.randint(0, 9))) for _ in range(rng.randint(0, 7))]
        assert list(web_archive.merge(runs)) == sorted(x for run in runs for x in run)


def test_longest_shared_passages_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(7)
    rows = [(i, i, 0, "\0".join([rng.choice(["a.b", "a.c"]), *rng.choices("xyz", k=rng.randint(1, 9))]), rng.randint(0, 5)) for i in range(200)]
    rows += [(i, i, 0, "a.d\0x\0y", 1 if i < 260 else i) for i in range(200, 263)]  # many suffixes of one owner lie between two others
    got = page_text.longest_shared(spark.createDataFrame(rows, "page long, id long, at int, key string, owner long"), 9, work_path(spark, "test"))

    def same(a, b):
        return max(next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b))) - 1, 0)

    want = {}
    for page, _, _, key, owner in rows:
        best = {}
        for *_, other, by in rows:
            if by != owner:
                best[by] = max(best.get(by, 0), same(key.split("\0"), other.split("\0")))
        want[page] = tuple(sorted(best.values(), reverse=True)[:2])
    assert {r.page: (r.length, r.common) for r in got.collect()} == want


def test_words_that_other_pages_repeat_are_counted_in_marked_articles_too(spark):
    story = " ".join(f"w{i}" for i in range(120))
    pages = {1: f"<nav>Home</nav><article><p>{story}<p>printed</article>", 2: f"<article><p>{story}<p>on screen</article>", 3: "<article><p>a text that no other page has"}
    df = spark.createDataFrame([(i, "http://h.c/", h) for i, h in pages.items()], "page_id long, url string, html string")
    assert {r.page_id: (r.text, r.shared_words) for r in page_text.main_text(df).collect()} == {
        1: (f"{story}\nprinted", 120), 2: (f"{story}\non screen", 120), 3: ("a text that no other page has", 0)}


def test_a_notice_is_known_from_pages_that_mark_their_article(spark):
    notice = "we use cookies to make this site better"
    pages = {1: f"<aside>{notice}</aside><article><p>one story of its own</article>", 2: f"<div>{notice}</div><p>another story of its own"}
    df = spark.createDataFrame([(i, "http://h.c/", h) for i, h in pages.items()], "page_id long, url string, html string")
    assert {r.page_id: r.text for r in page_text.main_text(df).collect()} == {1: "one story of its own", 2: "another story of its own"}


def test_joins_move_no_texts(spark, monkeypatch, capsys):
    written = page_text._written

    def explained(rows, path):
        rows.explain("formatted")
        return written(rows, path)

    monkeypatch.setattr(page_text, "_written", explained)
    df = spark.createDataFrame([(i, "http://h.c/", f"<p>all of these words stand on every page<p>{i}") for i in range(9)], "page_id long, url string, html string")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if all tables were large
    try:
        texts = page_text.main_text(df)
        texts.explain("formatted")
        assert sorted(r.text for r in texts.collect()) == [str(i) for i in range(9)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    moved = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", capsys.readouterr().out)
    assert moved and not [columns for columns in moved if re.search(r"\b(blocks|html)#", columns)]
