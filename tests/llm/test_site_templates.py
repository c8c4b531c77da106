import html
import random
import re
from collections import Counter

import pytest

from bankspark.llm.queries import page_main_texts
from bankspark.llm.site_templates import extract_main_text
from tests.llm.corpora import (
    collect_multiset,
    to_multiset,
    generate_text,
    read_rows,
    with_clashing_columns,
)

# Synthetic pages, some deliberately malformed, mapped to their expected main text.
SINGLE_PAGES = {
    None: "",
    "": "",
    "just  text": "just text",
    "<p>a &amp; b&#233;&nbsp;c\n d<p>un<b>closed<br>line</p>": "a & bé c d\n\nunclosed line",
    '<head><title>t</title><script>x="</p>"</script><style>p{}</style></head><!-- c --><p>kept': "kept",
    "<header>site</header><nav>menu</nav><div>body</div><aside>side</aside><footer>foot</footer>": "body",
    "<div>teaser</div><article><header><h1>Title</h1></header>story<footer>by</footer></article>": "Title\n\nstory",
    '<article>story<div id="comments"><article>reply</article></div><form>name</form></article>': "story",
    '<p>before <span class="ad">buy <span>it</span> now</span> after <button>go</button></p>': "before after",
    '<body class="nav-open"><div class="has-sidebar loaded"><h2 id="cookies">Cookies</h2></div>': "Cookies",
    '<form><div role="navigation">menu</div><main>inside a form</main></form>': "inside a form",
    '<div class="content sidebar-left"><p>The story.</p></div><div class="sidebar">Links</div>': "The story.",
    '<article><p>It closed at <span class="share-price">41.20</span> today</p></article>': "It closed at 41.20 today",
    '<article class="post comments-open"><p>Story</p></article><p>Copyright 2025</p>': "Story",
    "<form><nav>Home</nav><div><p>The whole page is a form.</p></div></form>": "The whole page is a form.",
    "<article><p>Story</p><article><p>A reader's much longer reply</p></article></article>": "Story",
    "<article><h1>Title</h1><article><p>A wrapped story</p></article></article>": "Title\n\nA wrapped story",
    '<div class="notice"><p>This is the story</p></div><p>Contact</p>': "This is the story\n\nContact",
    '<p>Story</p><div class="comments"><p>Readers have much more to say</p></div>': "Story",
    "<nav>only a menu</nav><p hidden>unseen</p>": "",
    "<ul><li>one<li>two</ul><table><tr><td>a<td>b<tr><td>c</table></div></p>end": "one\n\ntwo\n\na\n\nb\n\nc\n\nend",
    "<![unknown[ x ]]><p>big &#" + "9" * 5000 + "; number &#xD800;": "big � number �",
    "<div>" * 5000 + "deep": "deep",
    f"<p>{generate_text(1, 50_000)}</p>": generate_text(1, 50_000),
}


def run_spark_extraction(spark, rows: list[tuple]):
    pages_df = spark.createDataFrame(rows, "page_id long, url string, html string")
    return extract_main_text(
        with_clashing_columns(pages_df).withColumn("text", pages_df["url"])
    )


def make_non_semantic_page(article: str, class_suffix: int = 0) -> str:
    return f'<div class="x{class_suffix}"><div>Home</div><div>News</div></div><div><p>{article}</p><p>All rights kept</p></div>'


def test_extracts_exact_article_text_from_sample_pages(spark, data_dir):
    expected = []
    for page_id, url, page in read_rows(
        str(data_dir / "sf0.1"), "pages", "page_id", "url", "html"
    ):
        parts = re.split("<[^>]*>", re.search("<article>(.*)</article>", page, re.S)[1])
        text = "\n\n".join(
            filter(None, (" ".join(html.unescape(part).split()) for part in parts))
        )
        expected.append((page_id, url, text, len(text)))
    result_df = page_main_texts(spark, str(data_dir / "sf0.1"))
    assert collect_multiset(
        result_df, "page_id", "url", "text", "n_chars"
    ) == to_multiset(expected)


def test_removes_recurring_subtrees_per_host(spark):
    hosts = ["user@a.example", "A.example:80"] * 3
    rows = [
        (n, f"https://{host}/{n}", make_non_semantic_page(f"story {n}", n))
        for n, host in enumerate(hosts)
    ]
    rows += [
        (6, "https://b.example/", make_non_semantic_page("alone")),
        (7, None, make_non_semantic_page("nowhere")),
    ]
    expected = [(n, f"story {n}", 3) for n in range(6)]
    expected += [
        (n, f"Home\n\nNews\n\n{article}\n\nAll rights kept", 0)
        for n, article in [(6, "alone"), (7, "nowhere")]
    ]
    assert collect_multiset(
        run_spark_extraction(spark, rows), "page_id", "text", "template_blocks"
    ) == to_multiset(expected)


@pytest.mark.parametrize(("pages_with_line", "stays"), [(6, True), (10, False)])
def test_removes_article_line_only_if_on_nearly_all_pages(
    spark, pages_with_line, stays
):
    lines = ["<p>Follow us</p>" if n < pages_with_line else "" for n in range(10)]
    rows = [
        (n, "http://a.example/", f"<article><p>story {n}</p>{line}</article>")
        for n, line in enumerate(lines)
    ]
    assert (
        run_spark_extraction(spark, rows).filter("page_id = 0").first().text
        == "story 0" + "\n\nFollow us" * stays
    )


def test_removes_rotating_ads_but_keeps_repeated_lines_and_articles(spark):
    articles = [
        [generate_text(max(n, 10), 30), *["Thanks for reading"] * (n % 2)]
        for n in range(60)
    ]
    pages = [
        f"<div>Offer {n % 12}</div><div><p>{'<p>'.join(article)}</div>"
        for n, article in enumerate(articles)
    ]
    result_df = run_spark_extraction(
        spark, [(n, "http://a.example/", page) for n, page in enumerate(pages)]
    )
    assert collect_multiset(result_df, "page_id", "text") == to_multiset(
        enumerate(map("\n\n".join, articles))
    )


def test_duplicate_articles_are_not_treated_as_templates(spark):
    rows = [
        (
            n,
            f"http://a.example/?{n}",
            f'<div class="ad">offer {n}</div><p>one story</p>',
        )
        for n in range(20)
    ]
    assert collect_multiset(run_spark_extraction(spark, rows), "text") == {
        ("one story",): 20
    }


@pytest.mark.parametrize("wrapper", ["article", "div"])
def test_near_duplicate_articles_are_not_treated_as_templates(spark, wrapper):
    articles = [
        ["A title", generate_text(1, 12), f"Viewed {n} times"] for n in range(5)
    ]
    rows = [
        (n, "http://a.example/", f"<{wrapper}><p>{'<p>'.join(article)}</{wrapper}>")
        for n, article in enumerate(articles)
    ]
    assert collect_multiset(
        run_spark_extraction(spark, rows), "page_id", "text"
    ) == to_multiset(enumerate(map("\n\n".join, articles)))


def test_preserves_shared_paragraphs_across_tagged_article_versions(spark):
    articles = [
        [generate_text(1, 30), generate_text(2, 30), generate_text(10 + n, 12)]
        for n in range(9)
    ]
    rows = [
        (n, "//a.example", f"<article><p>{'<p>'.join(article)}<p>Follow us</article>")
        for n, article in enumerate(articles)
    ]
    assert collect_multiset(
        run_spark_extraction(spark, rows), "page_id", "text"
    ) == to_multiset(enumerate(map("\n\n".join, articles)))


def test_non_semantic_pages_match_per_host_subtree_count_reference(spark):
    """Each DOM tree is a tuple of a tag followed by its children or its text."""
    rng = random.Random(0)
    hosts = [*["big"] * 300, *["small"] * 12, *["tiny"] * 4]

    def make_page_tree(page_id: int, host: str) -> tuple:
        menu = (
            "ul",
            *(
                ("li", f"{host} {item}")
                for item in ("Home", "News", rng.choice(["Shop", "Help"]))
            ),
        )
        lines = [
            ("p", line)
            for line, probability in (("Follow us", 0.95), ("Thanks", 0.5))
            if rng.random() < probability
        ]
        offer = ("div", ("p", f"Offer {int(rng.paretovariate(0.5))}"))
        return (
            "body",
            menu,
            ("div", ("p", generate_text(page_id, 40)), *lines),
            offer,
            ("p", f"All of {host} " * 5 + "kept"),
        )

    def render_html(tree: tuple | str) -> str:
        return (
            tree
            if isinstance(tree, str)
            else f"<{tree[0]}>{''.join(map(render_html, tree[1:]))}</{tree[0]}>"
        )

    def get_subtrees(tree: tuple | str) -> set:
        return (
            set()
            if isinstance(tree, str)
            else {tree}.union(*map(get_subtrees, tree[1:]))
        )

    def extract_content(tree: tuple | str, host: str) -> list[str]:
        if isinstance(tree, str):
            return [tree]
        template_threshold = max(
            5, (0.02 if tree[0] in ("div", "ul") else 0.9) * hosts.count(host)
        )
        return (
            []
            if subtree_counts[host, tree] >= template_threshold
            else [text for child in tree[1:] for text in extract_content(child, host)]
        )

    pages = [
        (host, make_page_tree(page_id, host)) for page_id, host in enumerate(hosts)
    ]
    subtree_counts = Counter(
        (host, subtree) for host, tree in pages for subtree in get_subtrees(tree)
    )
    expected = [extract_content(tree, host) for host, tree in pages]
    assert {1, 2, 3, 7} <= set(map(len, expected))
    result_df = run_spark_extraction(
        spark,
        [
            (n, f"//{host}.example/{n}", render_html(tree))
            for n, (host, tree) in enumerate(pages)
        ],
    )
    assert collect_multiset(result_df, "page_id", "text") == to_multiset(
        enumerate(map("\n\n".join, expected))
    )


def test_edge_case_pages(spark):
    rows = [
        (n % 3 or None, f"no host {n}", page) for n, page in enumerate(SINGLE_PAGES)
    ] * 2
    expected = [(page_id, url, SINGLE_PAGES[page]) for page_id, url, page in rows]
    assert collect_multiset(
        run_spark_extraction(spark, rows), "page_id", "url", "text"
    ) == to_multiset(expected)


def test_empty_input(spark):
    assert run_spark_extraction(spark, []).count() == 0
