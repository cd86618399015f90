"""Tests for main text extraction on synthetic pages, and for the suffix array against brute force."""

import html
import random
import re
import time
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from perilbook.llm import queries
from perilbook.llm.html_blocks import parse_blocks
from perilbook.llm.main_text import extract_main_text
from perilbook.llm.page_layout import classify_blocks
from perilbook.llm.suffix_array import (
    max_over_covering_windows,
    build_suffix_array,
    compute_window_doc_frequencies,
)
from tests.llm.samples import generate_prose, read_column_mapping
from tests.plans import get_executed_steps

WELCOME = "Welcome to our humble site, where every visitor is a friend"
SHARING = "If you liked this story then please tell all of your friends"


def extract_texts(spark, pages, **options):
    columns = {
        "page_id": pa.array(range(len(pages)), pa.int64()),
        "url": pa.array([url for url, _ in pages], pa.string()),
        "html": pa.array([markup for _, markup in pages], pa.string()),
    }
    table = pa.table(
        {**columns, "text": columns["page_id"], "host": columns["page_id"]}
    )
    rows = sorted(extract_main_text(spark.createDataFrame(table), **options).collect())
    assert [row.url for row in rows] == [url for url, _ in pages]
    return [row.text for row in rows]


def make_non_semantic_page(page_number, paragraphs):
    """Build a page of plain divs, whose boilerplate can only be detected by repetition."""
    byline = f"Page {page_number} was put together by the editors of this site for you"
    rotating_banner = generate_prose(random.Random(page_number % 4), 12)
    return "".join(
        f"<div>{text}</div>" for text in (WELCOME, rotating_banner, *paragraphs, byline)
    )


@pytest.mark.parametrize("shard_pages", [1000, 60])
def test_removes_non_semantic_boilerplate_and_keeps_shared_passages(spark, shard_pages):
    rng = random.Random(18)
    quote = generate_prose(rng, 60)
    articles = [
        [generate_prose(rng, 30), *[quote] * (n % 5 == 0), generate_prose(rng, 15)]
        for n in range(200)
    ]
    pages = [
        (f"https://A.example:80/{n}", make_non_semantic_page(n, a))
        for n, a in enumerate(articles)
    ]
    other_host_page = ("http://b.example/", f"<div>{WELCOME}</div>")
    texts = extract_texts(
        spark, [*pages, *[pages[1]] * 100, other_host_page], shard_pages=shard_pages
    )
    assert texts == [*map("\n".join, [*articles, *[articles[1]] * 100]), WELCOME]


@pytest.mark.parametrize("options", [{}, {"shard_pages": 4}, {"shard_bytes": 100}])
def test_removes_rare_footer_regardless_of_sharding(spark, options):
    rng = random.Random(23)
    articles = [generate_prose(rng, 40) for _ in range(60)]
    footers = [f"<div>{SHARING} today{n}</div>" * (n % 20 == 0) for n in range(60)]
    pages = [
        ("//a.example", f"<div>{x}</div>{footer}")
        for x, footer in zip(articles, footers)
    ]
    other_host_page = ("//b.example", pages[0][1])
    texts = extract_texts(spark, [*pages, *[other_host_page] * 20], **options)
    assert texts == [*articles, *[f"{articles[0]}\n{SHARING} today0"] * 20]


def test_texts_and_template_counts_are_independent_of_shard_count(spark):
    rng = random.Random(24)
    passages = {
        generate_prose(rng, 12): rate for rate in (0.03, 0.05, 0.45, 0.55, 0.85, 0.95)
    }
    pages = [None, "", "short"]
    for _ in range(90):
        blocks = [text for text, rate in passages.items() if rng.random() < rate]
        blocks += [generate_prose(rng, 40), generate_prose(rng, 40)]
        body = "".join(f"<p>{text}</p>" for text in rng.sample(blocks, len(blocks)))
        pages.append(
            rng.choice(["{}", "<article>{}</article>", "<aside>{}</aside>"]).format(
                body
            )
        )
    rows = [
        (n, "//a.example", markup) for n, markup in enumerate(pages + pages[:9] * 10)
    ]
    pages_df = spark.createDataFrame(rows, "page_id long, url string, html string")
    single_shard_rows = sorted(extract_main_text(pages_df).collect())
    assert (
        sorted(extract_main_text(pages_df, shard_pages=2).collect())
        == single_shard_rows
    )


def test_removes_boilerplate_inside_articles_but_keeps_duplicate_articles(spark):
    rng = random.Random(19)
    articles = [generate_prose(rng, 40) for _ in range(10)]
    distinct_pages = [
        ("//a.example", f"<article><p>{x}<p>{SHARING}</article>") for x in articles
    ]
    duplicate_pages = [
        ("//b.example", f"<p>{n} views<article>{articles[0]}</article>")
        for n in range(10)
    ]
    assert (
        extract_texts(spark, distinct_pages + duplicate_pages)
        == articles + [articles[0]] * 10
    )


@pytest.mark.parametrize("copies, others", [(2, 0), (2, 2), (2, 3), (3, 3), (30, 20)])
def test_keeps_duplicate_article_regardless_of_host_size(spark, copies, others):
    rng = random.Random(25)
    articles = [
        [generate_prose(rng, 12), generate_prose(rng, 60), generate_prose(rng, 20)]
        for _ in range(1 + others)
    ]
    articles += articles[:1] * (copies - 1)
    texts = [[*blocks, f"{n} views"] for n, blocks in enumerate(articles)]
    pages = [
        ("//a.example", "<div>".join([WELCOME] * (others > 0) + blocks))
        for blocks in texts
    ]
    assert extract_texts(spark, pages) == list(map("\n".join, texts))


def test_keeps_first_paragraph_shared_by_two_articles(spark):
    rng = random.Random(26)
    shared_intro = generate_prose(rng, 20)
    articles = [
        [shared_intro if n < 2 else generate_prose(rng, 20), generate_prose(rng, 60)]
        for n in range(22)
    ]
    pages = [
        ("//a.example", make_non_semantic_page(n, blocks))
        for n, blocks in enumerate(articles)
    ]
    assert extract_texts(spark, pages) == list(map("\n".join, articles))


def reference_main_text(pages):
    """Yield the expected main text of one host's paragraph-only pages under the default settings.

    Counts every token window by brute force.
    """
    streams = {
        page: " ".join(f"<p> {text}" for text in page).split() + [""] for page in pages
    }
    window_freqs = Counter(
        w for s in streams.values() for w in {*zip(*(s[n:] for n in range(8)))}
    )
    min_pages = max(2, min(3, len(streams)), len(streams) / 2)
    lengths = {text: len(text.split()) for page in pages for text in page}
    articles_by_run = defaultdict(set)
    runs = defaultdict(dict)
    for page in pages:
        for first, end in combinations(range(len(page) + 1), 2):
            run = " <p> ".join(page[first:end])
            if len(run.split()) >= 8 and max(map(lengths.get, page[first:end])) <= 50:
                _, key = runs[page].setdefault(first, (end, re.sub("[0-9]+", "", run)))
                articles_by_run[key].add(max(page, key=lengths.get))
    for page in pages:
        stream, block_freqs, start = streams[page], [], 1
        counts = [window_freqs[tuple(stream[n : n + 8])] for n in range(len(stream))]
        for text in page:
            token_freqs = [
                max(counts[max(n - 7, 0) : n + 1])
                for n in range(start, start + lengths[text])
            ]
            freq = sorted(token_freqs)[(lengths[text] - 1) // 2]
            block_freqs.append(freq if freq >= min_pages else 0)
            start += lengths[text] + 1
        drop_mask = [freq > 0 for freq in block_freqs]
        notices = [
            range(n, end)
            for n, (end, key) in runs[page].items()
            if len(articles_by_run[key]) >= 3
        ]
        content = [
            n
            for n in range(len(page))
            if not drop_mask[n] and n not in set().union(*notices)
        ]
        drop_mask = [
            drop or not (content and content[0] <= n <= content[-1])
            for n, drop in enumerate(drop_mask)
        ]
        longest = page.index(max(page, key=lengths.get))
        if (
            drop_mask[longest]
            and sum(
                lengths[x] * (1 if drop else -1) for x, drop in zip(page, drop_mask)
            )
            > 0
        ):
            drop_mask = [freq > block_freqs[longest] for freq in block_freqs]
        yield "\n".join(text for text, drop in zip(page, drop_mask) if not drop)


@pytest.mark.parametrize("shard_pages", [1000, 5])
def test_random_pages_match_reference(spark, shard_pages):
    rng = random.Random(27)
    rates = (0.02, 0.04, 0.1, 0.45, 0.5, 0.55, 0.9)
    passages = {
        generate_prose(rng, num_words): rate
        for rate in rates
        for num_words in (5, 14, 60)
    }
    pages = []
    for page_number in range(80):
        blocks = [text for text, rate in passages.items() if rng.random() < rate]
        blocks += [generate_prose(rng, rng.choice([3, 30, 90]))] + [
            f"{SHARING} {page_number}"
        ] * (page_number < 9)
        pages.append(tuple(rng.sample(blocks, len(blocks))))
    pages += pages[:3] * 20
    html_pages = [("//a.example", "<p>" + "<p>".join(page)) for page in pages]
    assert extract_texts(spark, html_pages, shard_pages=shard_pages) == list(
        reference_main_text(pages)
    )


def test_extracts_corpus_articles_without_semantic_markup(spark, corpus):
    # Only the suffix array can detect boilerplate in the middle of every article.
    injected_line = f"</h1><p>{WELCOME}</p>"
    semantic_tag_pattern = r"<(/?)(a|nav|article|aside|header|footer|div)\b[^>]*>"
    pages, expected = [], []
    for markup in read_column_mapping(corpus, "pages", "page_id", "html").values():
        markup = re.sub(r"(?<=&copy; )\S+", "a.example", markup)
        plain_markup = re.sub(
            semantic_tag_pattern,
            r"<\1div>",
            re.sub('<div class="ad">.*?</div>', "", markup),
        )
        pages.append(("//a.example", plain_markup.replace("</h1>", injected_line)))
        article = re.search("<article>(.*)</article>", markup, re.DOTALL)[1]
        expected.append([block.text for block in parse_blocks(article)[0]])
    texts = [text.split("\n") for text in extract_texts(spark, pages)]
    # A page whose longest line is the injected one is treated as a duplicate and keeps that line.
    assert np.mean([WELCOME in lines for lines in texts]) < 0.02
    line_counts = Counter(
        line for article in set(map(tuple, expected)) for line in set(article)
    )
    for lines, article in zip(texts, expected):
        assert all(line in lines for line in article if line_counts[line] < 3)
    # A menu or footer on fewer than three of these pages cannot be detected as boilerplate.
    assert np.mean([article == text for text, article in zip(texts, expected)]) > 0.6


def test_preserves_rows_with_null_or_duplicate_page_ids(spark):
    input_rows = [
        (None, None, "<p>a"),
        (None, None, "<p>b"),
        (1, "//x", "<p>c"),
        (1, "//x", "<p>c"),
    ]
    pages_df = spark.createDataFrame(
        input_rows, "page_id long, url string, html string"
    )
    result = extract_main_text(pages_df).orderBy("text").collect()
    assert [(row.page_id, row.url, f"<p>{row.text}") for row in result] == input_rows


CLUTTERED_PAGE = (
    "<header>Site</header><nav>Menu</nav><p>Stray<article><header><h1>Head</h1></header>"
    "<p>Body<span class=ad>Buy</span>.<div class='ad-slot'>Buy</div><aside>More</aside>"
    "<form>Mail <input></form><p hidden>No</p><ul><li>One<li><a href=/>Two</a></ul>"
    "<section id=comments><article>First!</article></section></article><footer>Legal"
)
STORY = " ".join(["A story of some length."] * 40)
SINGLE_PAGE_CASES = {
    None: "",
    "": "",
    "<html><head><title>Title</title></head><body> </body>": "",
    "no markup, 1 < 2 > 0": "no markup, 1 < 2 > 0",
    "<p>a&amp;b &lt;p&gt; &#x41;&nbsp;\n &eacute;</p>": "a&b <p> A é",
    f"&#{'9' * 5000}; &#{'0' * 5000}65;": "\ufffd A",
    "<P>un<b>bro</b>ken<br>next": "unbroken\nnext",
    "<script>x = '<p>no</p>'</script><style>p {}</style><!-- <p>no --><p title='a > b'>yes": "yes",
    "<p>cut<script>never closed <p>no": "cut",
    "<div><a href=/>Home</a> | <a href=/x>News</a></div><p>See <a href=/y>this</a>.": "See this.",
    CLUTTERED_PAGE: "Head\nBody.\nOne\nTwo",
    "<div class=has-sidebar><div role=main>Kept</div></i></p><div>Beside</div></div>": "Kept",
    "<form><label>Search</label><main><p>Wrapped</main>Send</form>": "Wrapped",
    "<form>Search<article><p>In a form</p></article></form>": "In a form",
    "<div class=content-sidebar-wrap><article>Wrapped</article><div>Beside</div></div>": "Wrapped",
    "<article class='post comments-open'>Open<div class=comments>First!</div></article>": "Open",
    "<main><p>The story itself</p></main><article>Next story</article>": "The story itself",
    "<main><h1>Title</h1><article><p>Body</p></article></main>": "Title\nBody",
    "<div class=sidebar-left><article>Mislabelled</article></div>": "Mislabelled",
    f"<form><div>{STORY}</div><footer>Legal</footer></form>": STORY,
    f"<div>{STORY}</div><article>Next story</article>": f"{STORY}\nNext story",
    f"<article>Short</article><div id=comments><article>{STORY[:90]}</article></div>": "Short",
    f"<article>Brief</article><div id=comments><article>{STORY}</article></div>": "Brief",
    f"<article>{STORY}</article><article>{STORY}</article><article>Next": f"{STORY}\n{STORY}",
    "<article></article><form>Mail <input></form><div class=cookie>We use cookies": "",
    "<div>" * 50_000 + "deep " * 100_000: " ".join(["deep"] * 100_000),
}


def test_extracts_text_from_single_pages(spark):
    pages = [
        (f"http://host{n}.example" if n % 4 else None, x)
        for n, x in enumerate(SINGLE_PAGE_CASES)
    ]
    assert extract_texts(spark, pages) == list(SINGLE_PAGE_CASES.values())
    assert extract_texts(spark, []) == []


@pytest.mark.parametrize(
    "broken", ["<a ", "<a b='", '<a b="c" ', "<", "<!", "</p>", "<a =", "<a"]
)
def test_parses_malformed_html_in_linear_time(broken):
    start_time = time.process_time()
    parse_blocks(broken * 100_000)
    assert time.process_time() - start_time < 3


def test_corpus_main_text_matches_article_content(spark, corpus):
    expected = {}
    for page_id, markup in read_column_mapping(
        corpus, "pages", "page_id", "html"
    ).items():
        article = re.search("<article>(.*)</article>", markup, re.DOTALL)[1].replace(
            "<b>", ""
        )
        blocks = (
            " ".join(html.unescape(x).split()) for x in re.split("<[^>]*>", article)
        )
        expected[page_id] = "\n".join(filter(None, blocks))
    rows = queries.page_texts(spark, corpus).collect()
    assert {row.page_id: row.text for row in rows} == expected
    assert all(row.n_chars == len(row.text) for row in rows)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from(
            [*"<>/='\" \n&#;!-p", "<p", "</", "<nav", "<main", "<!--", "id"]
        )
    )
)
def test_arbitrary_markup_yields_trimmed_single_line_blocks(parts):
    blocks, last_tags, regions = parse_blocks("".join(parts))
    assert len(classify_blocks(blocks, regions)) == len(blocks)
    assert all(block.text == " ".join(block.text.split()) != "" for block in blocks)
    assert "\n" not in "".join([*(block.tags for block in blocks), last_tags])


STREAMS = st.lists(st.lists(st.integers(0, 2), max_size=12), min_size=1, max_size=6)


@settings(deadline=None)
@given(st.lists(st.integers(0, 3), min_size=1, max_size=40))
def test_suffix_array_sorts_suffixes(tokens):
    order, _ = build_suffix_array(np.array(tokens), len(tokens))
    assert order.tolist() == sorted(
        range(len(tokens)), key=lambda start: tokens[start:]
    )


@settings(deadline=None)
@given(STREAMS, st.integers(1, 5))
def test_doc_frequencies_match_brute_force_substring_search(streams, min_tokens):
    texts = ["".join(map(str, stream)) for stream in streams]
    expected = [
        max(
            [
                sum(text[start:end] in other for other in texts)
                for start in range(position + 1)
                for end in range(max(position + 1, start + min_tokens), len(text) + 1)
            ],
            default=1,
        )
        for text in texts
        for position in range(len(text))
    ]
    tokens = np.array(sum(streams, []), int)
    lengths = np.array(list(map(len, streams)))
    doc_freqs = compute_window_doc_frequencies(tokens, lengths, min_tokens)
    assert max_over_covering_windows(doc_freqs, min_tokens).tolist() == expected


def test_pages_are_parsed_and_shuffled_once(spark, corpus):
    texts = queries.page_texts(spark, corpus)
    texts.collect()
    assert [step.name for step in get_executed_steps(texts)].count(
        "ArrowEvalPython"
    ) == 1
