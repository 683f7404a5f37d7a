"""Sharding, URL filter, article extraction, nearest neighbours and the pipeline, on small rows made for the test."""

from collections import Counter
from itertools import product

import numpy as np

import corpus_pipeline
from tests.conftest import sf_dir
from pyspark.sql import functions as F

from tidemark.llm import html_template, neighbours, sharding, url_filter
from tidemark.llm.url_filter import UrlRule


def test_curve_visits_neighbouring_cells(spark):
    for dimensions, bits in ((2, 3), (3, 2), (1, 4), (2, 1), (5, 1)):
        grid = [list(p) for p in product(range(1 << bits), repeat=dimensions)]
        index = sharding.hilbert_index(F.col("p"), dimensions, bits)
        rows = spark.createDataFrame([(p,) for p in grid], "p array<int>").select("p", index.alias("i")).orderBy("i").collect()
        assert [r.i for r in rows] == list(range(len(grid)))
        points = [r.p for r in rows]
        assert all(sum(abs(a - b) for a, b in zip(p, q)) == 1 for p, q in zip(points, points[1:]))


def test_places_of_very_large_tables(spark):
    total = 400_000_000
    shard, slot = sharding.shard_and_slot(total, 8)
    places = spark.createDataFrame([(0,), (49_999_999,), (50_000_000,), (total - 1,)], "_place long")
    assert [tuple(r) for r in places.select(shard, slot).collect()] == [(0, 0), (0, 49_999_999), (1, 0), (7, 49_999_999)]


def test_long_common_starts_still_part_strings(spark):
    rows = spark.range(2000).selectExpr("id", "concat('https://example.org/', lpad(id, 6, '0')) AS url")
    placed = sharding.shard_rows(rows, "id", ["url"], 8).groupBy("shard").agg(F.min("id").alias("low"), F.max("id").alias("high"))
    widths = [r.high - r.low for r in placed.collect()]  # in order of the URLs; an even share is 250
    assert len(widths) == 8 and max(widths) < 400


def test_steps_of_a_long_string_column_are_equally_full(spark):
    rows = spark.range(20_160).selectExpr("id", "lpad(id, 6, '0') AS name")
    placed = sharding.shard_rows(rows, "id", ["name"], 16).groupBy("shard").agg(F.min("id").alias("low"), F.max("id").alias("high"))
    assert sorted((r.low, r.high) for r in placed.collect()) == [(i, i + 1259) for i in range(0, 20_160, 1260)]


def test_written_shards_keep_all_rows_and_columns(spark, scratch_dir):
    rows = [(i // 2, f"s{i % 3}", i, "mine") for i in range(50)]
    df = spark.createDataFrame(rows, "id long, shard string, slot long, lang string")
    sharding.write_shards(df, "id", ["shard", "slot"], 4, f"{scratch_dir}/shards")
    back = spark.read.parquet(f"{scratch_dir}/shards")
    assert sorted(map(tuple, back.select(df.columns).collect())) == sorted(rows)
    assert back.select("shard_").distinct().count() == 4 and "slot_" in back.columns


def test_shards_are_even_and_narrow(spark):
    """A third of the rows share all metadata; some have none."""
    rows = [(i, f"s{i % 20:02}", i * 7 % 1000, "x") if i % 3 else (i, None if i % 2 else "s00", None if i % 2 else 5, "x") for i in range(1003)]
    df = spark.createDataFrame(rows, "id long, source string, size long, shard_name string")
    placed = sharding.shard_rows(df, "id", ["source", "size"], 8).collect()
    sizes = Counter(r.shard for r in placed)
    assert len(placed) == 1003 and set(sizes) == set(range(8)) and max(sizes.values()) - min(sizes.values()) <= 1
    assert all(sorted(r.slot for r in placed if r.shard == s) == list(range(n)) for s, n in sizes.items())
    holding = sum(len({r.shard for r in placed if r.source == s}) for s in {r.source for r in placed} - {None})
    assert holding < 20 * 8 / 2  # a reader of one source skips most shards
    assert sharding.shard_rows(df.limit(0), "id", ["source", "size"], 8).count() == 0


def test_url_rules_and_learned_verdicts(spark):
    """Made-up hosts: the bad ones have digits and many parameters, and half of each kind has a rule's host."""
    rules = [UrlRule("block", "bad.com", "/"), UrlRule("allow", "good.com", "/"), UrlRule("allow", "bad.com", "/ok/")]
    bad = [f"http://x{i}.{h}/{i * 7919}{i}?a={i}&b={i}&c={i * 31}" for i in range(200) for h in ("bad.com", "else.com")]
    good = [f"http://www.{h}/news/{w}{v}" for w in ("spring", "summer", "autumn", "winter") for v in "abcdefghij" * 5 for h in ("good.com", "other.com")]
    odd = [None, "", "no-scheme.com/x", "HTTP://WWW.Good.COM", "http://notbad.com/", "http://a.bad.com/ok/1#x", "http://bad.com?q=/ok/"]
    urls = [*bad, *good, *odd]
    df = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rows = {r.page_id: r for r in url_filter.filter_urls(df, rules).collect()}
    assert len(rows) == len(urls)
    by_url = {urls[i]: r for i, r in rows.items()}
    assert [(by_url[u].host, by_url[u].path, by_url[u].rule) for u in odd] == [
        ("", "", None), ("", "", None), ("", "", None), ("www.good.com", "", None), ("notbad.com", "/", None),
        ("a.bad.com", "/ok/1", "bad.com/ok/"), ("bad.com", "", None),
    ]
    held_out = [(by_url[u].verdict, "block" if u in bad else "allow") for u in bad + good if "else.com" in u or "other.com" in u]
    assert sum(got == want for got, want in held_out) >= 0.95 * len(held_out)
    assert url_filter.filter_urls(df.limit(0), rules).count() == 0
    # Columns called like the features come back as they were, and change nothing.
    clashing = df.selectExpr("page_id", "url", "'mine' AS label", "page_id AS entropy", "'x' AS suffix", "'old' AS host")
    again = {r.page_id: r for r in url_filter.filter_urls(clashing, rules).collect()}
    assert all((r.label, r.entropy, r.suffix, r.host, r.verdict) == ("mine", i, "x", rows[i].host, rows[i].verdict) for i, r in again.items())
    assert again.keys() == rows.keys()


def test_article_without_its_surroundings(spark):
    """An invented page with every kind of surrounding, an entity, broken markup and no closing tags at the end."""
    page = (
        "<html><head><title>T</title><script>var x='</p>';</script></head><body><header>Site</header><nav><a href=/>Home</a></nav>"
        "<div class='cookie-notice'>We use cookies</div><main><h1>A &amp; B</h1><p>First\n  line<br>goes <b>on<p>Second<!-- no -->"
        "<aside>Read also</aside><form><input>Mail</form><div class=\"ad box\">Buy</div><section id=comments><p>Nice!</section>"
        "<ul><li>One<li>Two</ul></main><footer>&copy; us</footer>"
    )
    plain = "<html><body><div id=wrap><p>Only &lt;text&gt;</p></div></body></html>"
    rows = [(1, "http://h.org/1", page), (2, "http://h.org/2", page.replace("First", "Other")), (3, None, plain), (4, "x", None), (5, "http://h.org/5", "")]
    df = spark.createDataFrame(rows, "page_id long, url string, html string")
    text = {r.page_id: r.text for r in html_template.extract_articles(df).collect()}
    want = "A & B\n\nFirst line goes on\n\nSecond\n\nOne\n\nTwo"
    assert text == {1: want, 2: want.replace("First", "Other"), 3: "Only <text>", 4: "", 5: ""}
    assert html_template.extract_articles(df.limit(0)).count() == 0


def text_of(page):
    return "\n\n".join(b.text for b in html_template.parse(page)[0])


def test_markup_as_browsers_read_it():
    """Made-up fragments: inline adverts, stray quotes, names that only look like boilerplate, a form around everything."""
    assert text_of('<p>Go <span class="advert">buy <span>now</span> this</span>on</p>') == "Go on"
    assert text_of('<p class="a"">Hello') == "Hello"
    assert text_of("<p title=Bob's>One</p><p>Two</p><p title=Ann's>Three</p>") == "One\n\nTwo\n\nThree"
    assert text_of('<article><section class="related-work">A</section><div id=share-price>B</div><ul class="comment-list"><li>C</ul></article>') == "A\n\nB"
    assert text_of("<form action=/><nav>Home</nav><article><p>All of it</article><input></form>") == "All of it"
    assert text_of("<form action=/><div>The whole page lies in a form</div></form><p>Foot") == "The whole page lies in a form\n\nFoot"
    assert text_of("<p>A long enough text</p><form>Search</form>") == "A long enough text"


def test_shared_text_goes_without_any_name(spark):
    """Made-up pages without telling names: what all pages of the host say stands in one element, the article in another."""
    page = "<body><div><div class=x1><p>Part of the Daily Group</p><p>Write to us</p></div><div class=x2><p>{0} is new.</p><p>{0} costs {1}.</p></div></div>"
    rows = [(i, f"http://h.org/{i}", page.format(f"Thing {i}", i)) for i in range(6)]
    rows += [(10 + i, "http://copy.org/", page.format("Copy", 1)) for i in range(3)]  # nothing differs: all of it stays
    found = html_template.extract_articles(spark.createDataFrame(rows, "page_id long, url string, html string"))
    text = {r.page_id: r.text for r in found.collect()}
    assert [text[i] for i in range(6)] == [f"Thing {i} is new.\n\nThing {i} costs {i}." for i in range(6)]
    assert text[10] == text[12] == "Part of the Daily Group\n\nWrite to us\n\nCopy is new.\n\nCopy costs 1."


def test_template_takes_ordered_and_nested_classes():
    tokens = list(range(1, 11))
    assert html_template.nested_template(tokens, [[1, 5, 10], [2, 3], [6, 7]]) == {1, 2, 3, 5, 6, 7, 10}
    assert html_template.nested_template(tokens, [[1, 5, 10], [3, 2], [4, 6], [7, 99]]) == {1, 5, 10}


def test_neighbours_recall_ties_and_unusable_vectors(spark):
    """Random vectors, 300 equal ones among them, and some that take no part."""
    random = np.random.default_rng(2)
    vectors = random.standard_normal((1500, 16))
    vectors[600:900] = vectors[600]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(2000, None), (2001, [0.0] * 16), (2002, [float("nan")] * 16), (2003, [None] * 16), (2004, [float("inf")] * 16)]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found: dict[int, list] = {}
    for r in neighbours.nearest_neighbours(df.filter("vec_id % 50 = 0"), df).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    hits = 0
    for q in range(0, 1500, 50):
        score = (vectors * vectors[q]).sum(axis=1)
        score[q] = -np.inf
        best = np.lexsort((np.arange(1500), -score))[:20]
        hits += len(set(best.tolist()) & set(found[q]))
    assert set(found) == set(range(0, 1500, 50)) and hits >= 0.9 * 20 * 30
    assert found[600] == list(range(601, 621))
    assert neighbours.nearest_neighbours(df.limit(0), df.limit(0)).count() == 0
    few = df.filter("vec_id < 15").union(df.filter("vec_id = 3"))  # one row stands twice
    assert neighbours.nearest_neighbours(few, few).groupBy("query_id").count().filter("count = 14").count() == 15


def test_pipeline_stages_pass_on_documents(spark):
    docs = spark.read.parquet(f"{sf_dir('sf0.001')}/documents.parquet")
    n = docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, sf_dir("sf0.001")), "test-stage")
        assert docs.columns == corpus_pipeline.COLUMNS and 0 < docs.count() <= n
        n = docs.count()
    packed = corpus_pipeline.pack_sequences(spark, docs, sf_dir("sf0.001"))
    assert packed.select("doc_id").distinct().count() == n
