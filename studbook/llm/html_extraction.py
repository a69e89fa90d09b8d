"""Extraction of a page's main text by tag ratios (Weninger, Hsu and Han, WWW 2010).

Each line gets a text-to-tag ratio, excluding link text and text that the markup identifies as
boilerplate. The ratios are smoothed with a Gaussian kernel and clustered into dense and sparse
lines by a threshold. Page regions are then scored by their dense lines, and the best region is
returned, including its short lines but excluding its menus.
"""

import re
from collections import defaultdict
from collections.abc import Hashable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studbook.llm.frames import text_or_empty, with_derived_columns
from studbook.llm.html_lines import ADVERT_WORDS, Element, Line, parse_lines
from studbook.llm.tasks import make_row_udf

SMOOTHING_LINES = 1.0
# Boost the score of a region that contains the headline or starts within a few lines of it.
HEADLINE_WEIGHT, HEADLINE_REACH = 4, 3
MENU_LINKS = 3
WRAPPER_CHARS = 200
SIGNATURE_CHARS = 60

# Tags, roles, and class or id keywords that identify boilerplate.
BOILERPLATE_TAGS = frozenset("aside dialog footer header menu nav search".split())
BOILERPLATE_ROLES = frozenset(
    """alert alertdialog banner comment complementary contentinfo dialog form menu menubar
    navigation search toolbar""".split()
)
BOILERPLATE_WORDS = ADVERT_WORDS.union(
    """aside banner breadcrumb breadcrumbs comment commentlist comments consent cookie cookies
    copyright disclaimer disqus foot footer gdpr header login masthead menu modal nav navbar
    navigation newsletter notice notification overlay pager pagination popup recommended related
    replies reply respond share sharing sidebar signup social subscribe toolbar topbar
    widget""".split()
)
# Combined with one of these keywords, "header" means the article header and is not boilerplate.
ARTICLE_WORDS = frozenset("article entry post story".split())
# Matches the heading of a comments section in English, German, French or Spanish.
COMMENTS_HEADING = re.compile(
    r"[\d\W]*((reader )?comments?|leave a (comment|reply)"
    r"|kommentare|commentaires|comentarios)[\d\W]*",
    re.IGNORECASE,
)

_HEADING_TAGS = ("h1", "h2", "h3", "h4", "h5", "h6")
_PAGE_TAGS = ("html", "body")
_CONTAINER_TAGS = frozenset(
    [*_PAGE_TAGS, "article", "center", "div", "form", "main", "section"]
)


def extract_main_text(
    pages: DataFrame, smoothing: float = SMOOTHING_LINES, html_col: str = "html"
) -> DataFrame:
    """Add the main ``text`` of each full HTML page and its length in code points as ``n_chars``.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with newlines in page order. A null or empty page, or one without an article, yields an empty
    string. Malformed HTML is parsed on a best-effort basis. Rows are processed independently, so
    duplicates get identical results. ``smoothing`` is the kernel's standard deviation in lines.
    """

    def extract(html: str) -> str:
        return extract_page_text(html, smoothing)

    extracted = make_row_udf(pages.sparkSession, extract, "string")(
        text_or_empty(html_col)
    )
    return with_derived_columns(
        pages,
        extracted,
        lambda text: {"text": text, "n_chars": F.length(text).cast("long")},
    )


def extract_page_text(html: str, smoothing: float = SMOOTHING_LINES) -> str:
    """Extract the main text of a single page."""
    lines, blocks = parse_lines(html)
    char_counts = np.array(
        [max(len(line.text) - line.link_chars, 0) for line in lines], int
    )
    is_headline = np.array([line.block.tag == "h1" for line in lines], bool)
    is_candidate = _find_candidate_lines(lines, blocks, char_counts, is_headline)
    if not char_counts[is_candidate].any():
        return ""

    # Use a log scale so that one huge paragraph does not make all the others look sparse.
    ratios = np.log1p(
        char_counts * is_candidate / np.maximum([line.tags for line in lines], 1)
    )
    is_dense = find_dense_lines(smooth_ratios(ratios, smoothing))
    is_link_heavy = is_candidate & np.array(
        [2 * line.link_chars > len(line.text) for line in lines]
    )
    scores = char_counts * is_candidate * is_dense
    region = _select_main_region(
        _group_lines_by_region(lines, blocks, is_link_heavy),
        scores,
        is_headline & is_candidate,
    )

    is_selected = np.zeros(len(lines), bool)
    is_selected[region] = (
        is_candidate & ~_find_menu_lines(lines, is_link_heavy, is_dense) | is_headline
    )[region]
    lookback = slice(max(region.start - HEADLINE_REACH, 0), region.start)
    if not is_headline[region].any():
        is_selected[lookback] = np.logical_or.accumulate(
            (is_headline & is_candidate)[lookback]
        )
        is_selected[lookback] &= (char_counts * is_candidate)[lookback] > 0
    return "\n".join(line.text for line, keep in zip(lines, is_selected) if keep)


def smooth_ratios(ratios: np.ndarray, sigma: float) -> np.ndarray:
    """Smooth the per-line ratios with a Gaussian kernel of standard deviation ``sigma``."""
    radius = int(np.ceil(2 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    return np.convolve(ratios, kernel / kernel.sum())[radius:-radius]


def find_dense_lines(ratios: np.ndarray) -> np.ndarray:
    """Return a mask of dense lines, using k-means (k=2) with the sparse centroid fixed at zero."""
    is_dense = ratios >= ratios.max() / 2
    while (new_mask := ratios >= ratios[is_dense].mean() / 2).sum() > is_dense.sum():
        is_dense = new_mask
    return is_dense


def _is_main(block: Element) -> bool:
    return "main" in (block.tag, block.role)


def _is_article(block: Element) -> bool:
    return block.tag == "article" or block.role in ("article", "articlebody")


def _is_boilerplate(block: Element, first_line: Line) -> bool:
    if block.tag in (*_PAGE_TAGS, *_HEADING_TAGS) or _is_main(block):
        return False
    has_comments_heading = (
        first_line.block.tag in _HEADING_TAGS[1:]
        and first_line.block.parent is block
        and COMMENTS_HEADING.fullmatch(first_line.text)
    )
    words = block.words - {"header"} if block.words & ARTICLE_WORDS else block.words
    has_marker = block.role in BOILERPLATE_ROLES or words & BOILERPLATE_WORDS
    return bool(
        block.tag in BOILERPLATE_TAGS
        or block.tag == "form"
        or has_marker
        or has_comments_heading
    )


def _find_comment_threads(lines: list[Line], blocks: list[Element]) -> set[Element]:
    """Find blocks that contain only an optional heading and posts that start with a byline."""
    posts_by_parent = defaultdict(list)
    for block in blocks[1:]:
        first = lines[block.start]
        has_byline = (
            len(first.text) <= SIGNATURE_CHARS and first.block.tag not in _HEADING_TAGS
        )
        is_prose = first.block.tag == "p" and not (first.links or first.block.names)
        if block.tag in ("div", "article") and block.end - block.start > 1:
            posts_by_parent[block.parent] += (
                [block] if has_byline and not is_prose else []
            )

    def is_thread(parent: Element, posts: list[Element]) -> bool:
        has_heading = lines[parent.start].block.tag in _HEADING_TAGS[1:]
        n_covered = has_heading + sum(post.end - post.start for post in posts)
        return n_covered == parent.end - parent.start and has_heading + len(posts) > 1

    return {
        parent for parent, posts in posts_by_parent.items() if is_thread(parent, posts)
    }


def _find_candidate_lines(
    lines: list[Line],
    blocks: list[Element],
    char_counts: np.ndarray,
    is_headline: np.ndarray,
) -> np.ndarray:
    """Return a mask of the lines that may belong to the article, based on the markup."""
    articles, main_blocks = (
        list(filter(predicate, blocks)) for predicate in (_is_article, _is_main)
    )
    titled_articles = [
        article for article in articles if is_headline[article.lines].any()
    ]
    primary = max(
        titled_articles or main_blocks,
        key=lambda block: char_counts[block.lines].sum(),
        default=None,
    )

    def is_article_wrapper(block: Element) -> bool:
        # Wrappers can look like boilerplate: a page-wide form, or a layout named after its sidebar.
        if primary and block.start <= primary.start and primary.end <= block.end:
            return True
        n_chars = char_counts[block.lines].sum()
        is_large = 2 * n_chars >= char_counts.sum() and n_chars >= WRAPPER_CHARS
        has_title = not titled_articles and is_headline[block.lines].any()
        return block.tag not in BOILERPLATE_TAGS and is_large and has_title

    def is_comment_block(block: Element) -> bool:
        # An <article> nested in the primary article, after its text, also counts as a comment.
        follows_text = (
            bool(titled_articles)
            and primary.start + HEADLINE_REACH <= block.start < primary.end
        )
        is_reply = (
            block in threads
            and block.start > body_start
            or block.tag == "article"
            and follows_text
        )
        return is_reply and not is_headline[block.lines].any()

    threads = _find_comment_threads(lines, blocks)
    body_start = is_headline.argmax() + 1 if is_headline.any() else len(lines)
    is_candidate = np.ones(len(lines), bool)
    for block in blocks:
        is_non_content = _is_boilerplate(block, lines[block.start]) or is_comment_block(
            block
        )
        if (
            is_candidate[block.start]
            and is_non_content
            and not is_article_wrapper(block)
        ):
            is_candidate[block.lines] = False

    def filter_nonempty(elements: list[Element]) -> list[Element]:
        return [
            block
            for block in elements
            if char_counts[block.lines][is_candidate[block.lines]].any()
        ]

    articles = filter_nonempty(articles)
    content_blocks = filter_nonempty(titled_articles) or (
        articles if len(articles) == 1 else filter_nonempty(main_blocks)
    )
    in_content = np.full(len(lines), not content_blocks)
    for block in content_blocks:
        in_content[block.lines] = True
    return is_candidate & (in_content | is_headline & (not titled_articles))


def _group_lines_by_region(
    lines: list[Line], blocks: list[Element], is_link_heavy: np.ndarray
) -> list[list[int]]:
    """Group line indices by article, container, or set of containers with the same DOM path."""

    def is_part_of_parent(block: Element) -> bool:
        if block.parent is None or block.parent.tag in _PAGE_TAGS:
            return False
        first_block = lines[block.parent.start].block
        under_headline = first_block.tag == "h1" and first_block.parent is block.parent
        return under_headline or block.tag == "section" and not block.names

    path_ids: dict[tuple, int] = {}
    block_path_ids: dict[Element | None, int] = {None: -1}
    region_by_block: dict[Element | None, Hashable] = {None: None}
    for block in blocks:
        block_path_ids[block] = path_ids.setdefault(
            (block_path_ids[block.parent], block.tag, block.names), len(path_ids)
        )
        parent_region = region_by_block[block.parent]
        is_one_line = block.end - block.start == 1
        in_article = isinstance(parent_region, Element) and _is_article(parent_region)
        in_main = (
            isinstance(parent_region, Element)
            and _is_main(parent_region)
            and not _is_article(block)
        )
        is_container = (
            block.tag in _CONTAINER_TAGS or block.tag == "td" and not is_one_line
        )
        inherits_region = (in_main or is_part_of_parent(block)) and not is_link_heavy[
            block.lines
        ].any()
        if in_article or inherits_region or not is_container:
            region_by_block[block] = parent_region
        elif _is_article(block) or _is_main(block) or not (block.names or is_one_line):
            region_by_block[block] = block
        else:
            region_by_block[block] = block_path_ids[block]

    indices_by_region = defaultdict(list)
    for index, line in enumerate(lines):
        indices_by_region[region_by_block[line.block]].append(index)
    return list(indices_by_region.values())


def _select_main_region(
    regions: list[list[int]], scores: np.ndarray, is_headline: np.ndarray
) -> slice:
    """Return the line range of the region with the most dense text.

    Fragmented text, such as comments, is penalized.
    """

    def score_region(indices: list[int]) -> float:
        dense_indices = np.compress(scores[indices], indices)
        n_runs = 1 + np.count_nonzero(np.diff(dense_indices) > 1)
        follows_headline = is_headline[
            max(indices[0] - HEADLINE_REACH, 0) : indices[0]
        ].any()
        boost = (
            HEADLINE_WEIGHT**2
            if is_headline[indices].any()
            else HEADLINE_WEIGHT**follows_headline
        )
        return (
            scores[indices] * np.where(is_headline[indices], 1, boost)
        ).sum() / n_runs**0.5

    best_region = max(regions, key=score_region)
    return slice(best_region[0], best_region[-1] + 1)


def _find_menu_lines(
    lines: list[Line], is_link_heavy: np.ndarray, is_dense: np.ndarray
) -> np.ndarray:
    """Return a mask of menu lines.

    A run of link-heavy lines is a menu if it has its own ``div``, contains a navigation bar, or is
    a list of links with at least one sparse line.
    """

    def is_navbar(line: Line) -> bool:
        return (
            line.links >= MENU_LINKS
            and len(line.text) - line.link_chars <= 3 * line.links
        )

    is_menu = is_link_heavy.copy()
    for start, end in np.flatnonzero(
        np.diff(is_link_heavy, prepend=False, append=False)
    ).reshape(-1, 2):
        run = lines[start:end]
        ancestors = filter(None, [run[0].block, run[0].block.parent])
        has_own_div = any(
            block.tag == "div" and start <= block.start and block.end <= end
            for block in ancestors
        )
        is_list = (
            sum(line.links for line in run) >= MENU_LINKS
            and not is_dense[start:end].all()
        )
        is_menu[start:end] = has_own_div or is_list or any(map(is_navbar, run))
    return is_menu
