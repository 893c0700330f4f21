import html
import random
import re
from collections import Counter
from functools import cache

import pytest

from tests.llm.corpus import (
    collect_by_id,
    random_text,
    collect_rows,
    read_sample_rows,
    with_clashing_columns,
)
from tests.support.comparison import values
from tests.support.environment import get_sample_dir
from tillhouse.llm.alignment import lcs_indices
from tillhouse.llm.html_lines import extract_lines
from tillhouse.llm.page_diff import extract_main_text
from tillhouse.llm.queries import main_text
from tillhouse.session import changed_settings
from tillhouse.sources.literals import create_literal_df

# The sites, pages and reader comments in this file are synthetic test data.


def make_pages_df(spark, rows):
    return create_literal_df(spark, rows, "page_id long, url string, html string")


def make_non_semantic_page(*paragraphs, template="Shop"):
    """Build a page with no semantic markup to identify the article."""
    return "".join(
        f"<div>{line}</div>"
        for line in (f"{template} home", "Contact", *paragraphs, f"By {template} Ltd")
    )


def extract_article_text(page):
    article_html = re.search(r"(?s)<article>(.*)</article>", page)[1]
    blocks = (
        html.unescape(re.sub(r"<[^>]*>", "", block))
        for block in re.split(r"</?(?:h1|p|br)>", article_html)
    )
    return "\n".join(" ".join(block.split()) for block in blocks if block.strip())


def test_extracts_article_from_every_sample_page(spark):
    expected = [
        (row["page_id"], row["url"], extract_article_text(row["html"]))
        for row in read_sample_rows("pages")
    ]
    extracted = values(
        main_text(spark, get_sample_dir("sf0.01")), "page_id", "url", "text", "n_chars"
    )
    assert extracted == sorted((*row, len(row[2])) for row in expected)


def test_diff_only_extraction_is_accurate_with_one_template_per_host(spark):
    rows = read_sample_rows("pages")
    parts = [
        re.fullmatch(
            r"(?s).*<body>(.*)(<article>.*</article>)(.*)", row["html"]
        ).groups()
        for row in rows
    ]
    input_rows = [
        (
            n,
            f"http://site{n % 20}.example/{n}",
            parts[n % 20][0] + article + parts[n % 20][2],
        )
        for n, (_, article, _) in enumerate(parts)
    ]
    extracted = collect_by_id(
        extract_main_text(make_pages_df(spark, input_rows), use_markup=False), "page_id"
    )
    expected = Counter(
        (page_id, line)
        for page_id, _, page in input_rows
        for line in extract_article_text(page).split("\n")
    )
    actual = Counter(
        (page_id, line)
        for page_id, row in extracted.items()
        for line in row["text"].split("\n")
    )
    assert (expected & actual).total() >= 0.97 * max(expected.total(), actual.total())


@pytest.mark.parametrize("partitions", [1, 8, 40])
def test_removes_section_template_regardless_of_partition_boundaries(spark, partitions):
    sections = ["blog", "docs", "news"]
    rows = [
        (
            n,
            f"https://a.example/{sections[n % 3]}/{n}",
            make_non_semantic_page(
                random_text(n, 9), random_text(-n - 100, 5), template=n % 3
            ),
        )
        for n in range(30)
    ]
    with changed_settings(spark, {"spark.sql.shuffle.partitions": partitions}):
        extracted = values(
            extract_main_text(make_pages_df(spark, rows)),
            "page_id",
            "text",
            "n_shared_lines",
        )
    assert extracted == [
        (n, f"{random_text(n, 9)}\n{random_text(-n - 100, 5)}", 3) for n in range(30)
    ]


def test_pairing_skips_duplicates_and_other_hosts_and_handles_edge_cases(spark):
    story = random_text(1, 30)
    other_story = random_text(2, 30)
    long_story = [random_text(seed, 5) for seed in range(10, 20_010)]
    rows = [
        (page_id, "http://a.example/story", make_non_semantic_page(story, "Contact"))
        for page_id in (1, 1, None, *range(10, 30))
    ]
    rows += [
        (
            2,
            "HTTPS://user@A.example:443/story?from=feed#top",
            make_non_semantic_page(story, "Contact"),
        ),
        (3, "http://a.example/tale", make_non_semantic_page(*long_story)),
        (4, "http://b.example/story", make_non_semantic_page(other_story)),
        (5, None, make_non_semantic_page(story)),
        (6, None, make_non_semantic_page(other_story)),
        (7, "http://c.example/", None),
        (8, "not a url", ""),
    ]
    extracted_df = extract_main_text(with_clashing_columns(make_pages_df(spark, rows)))
    format_full_text = "Shop home\nContact\n{}\nBy Shop Ltd".format
    assert values(extracted_df, "page_id", "text") == [
        *((page_id, f"{story}\nContact") for page_id in (1, 1, 2)),
        (3, "\n".join(long_story)),
        *(
            (4, format_full_text(other_story)),
            (5, format_full_text(story)),
            (6, format_full_text(other_story)),
            (7, ""),
            (8, ""),
        ),
        *((page_id, f"{story}\nContact") for page_id in (*range(10, 30), None)),
    ]


def test_markup_classifies_lines_that_diffing_cannot(spark):
    def make_page(n):
        return (
            f"<title>Title {n}</title><body class='has-sidebar'><header>Visitor {n}</header><div>Offer {n}</div>"
            f"<article><header><h1>Title {n}</h1></header><p>A quoted line.<p>Body {n}<div>Send this to a friend</div>"
            f"<div class='ad-slot'>Buy {n}</div><section id=comments><article><p>Nice {n}</article></section></article>"
            f"<aside>See {n}</aside><form>Code {n}</form>"
        )

    extracted_df = extract_main_text(
        make_pages_df(
            spark, [(n, f"http://a.example/{n}", make_page(n)) for n in (1, 2)]
        )
    )
    assert values(extracted_df, "text") == [
        f"Title {n}\nA quoted line.\nBody {n}" for n in (1, 2)
    ]


def test_keeps_content_inside_page_wrappers_and_drops_link_lines(spark):
    story = random_text(1, 40)
    links = "<div><a href=/a>Older story</a> | <a href=/b>Newer story</a></div>"
    body = f"<h1>Title</h1><p>{story}</p>"
    expected = {
        f"<form><nav>Menu</nav><article>{body}</article><div class=comments>Nice</div></form>": f"Title\n{story}",
        f"<div class=sidebar-layout>{body}<div class=sidebar>See also</div></div>": f"Title\n{story}",
        f"{links}{body}<p>See <a href=/c>this</a>.<p><a name=end>The end": f"Title\n{story}\nSee this.\nThe end",
        f"<article><p>Brief.</article><aside>{body}</aside>": "Brief.",
        f"<header><h1>A site with a long name</h1>{links}</header><footer>Legal</footer>": "",
    }
    extracted = collect_by_id(
        extract_main_text(
            make_pages_df(spark, [(n, None, page) for n, page in enumerate(expected)])
        ),
        "page_id",
    )
    assert [extracted[n]["text"] for n in range(len(expected))] == list(
        expected.values()
    )


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(extract_main_text(make_pages_df(spark, []))) == []


@pytest.mark.parametrize(
    ("page", "lines"),
    [
        ("<p>a <b>b</b>c\n  d</p><p> </p>e<br>f", ["a bc d", "e", "f"]),
        ("<p>&lt;p&gt; &amp;amp; &#233;&#x1F600; &copy", ["<p> &amp; é😀 ©"]),
        (
            "<script>x='</p>'</script><style>p{}</style><!-- <p>no -->yes<p hidden>no<p>so",
            ["yes", "so"],
        ),
        ("</div>1 < 2<![odd[ x ]]><ul><li>a<li>b", ["1 < 2", "a", "b"]),
        ("<p>one <span class=ad>buy</span> sentence", ["one sentence"]),
        (
            "<body style='display:none'><p style='color:red; DISPLAY: none'>no<p style>yes",
            ["yes"],
        ),
    ],
)
def test_extract_lines_returns_visible_blocks(page, lines):
    assert [line.text for line in extract_lines(page)] == lines


@cache
def longest_common(ours, theirs):
    if not (ours and theirs):
        return 0
    if ours[0] == theirs[0]:
        return 1 + longest_common(ours[1:], theirs[1:])
    return max(longest_common(ours[1:], theirs), longest_common(ours, theirs[1:]))


def test_alignment_is_longest_common_subsequence():
    rng = random.Random(0)
    for _ in range(500):
        ours, theirs = (
            "".join(rng.choices("abcde", k=rng.randrange(14))) for _ in range(2)
        )
        subsequence = [ours[index] for index in sorted(lcs_indices(ours, theirs))]
        assert re.search(".*".join(subsequence), theirs)
        assert len(subsequence) == longest_common(ours, theirs)
