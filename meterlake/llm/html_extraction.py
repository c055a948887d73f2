"""Extract the main text of web pages using composite text density (Sun, Song and Liao, SIGIR 2011).

A node's density is its characters per tag, penalized for link text and link tags. Main content usually consists of
many dense sibling blocks, so the node with the largest sum of child densities is selected. The minimum density on
the path from the body to that node is the threshold for including content elsewhere on the page. The enclosing
article, `main` or headline container is kept whole rather than filtered by that threshold.

Density alone cannot distinguish prose from text-heavy ads or comments. Elements identified as boilerplate by tag,
role, class or id therefore count as link text and are excluded from the output. The same applies to unlabeled
comment threads, which are detected as a series of containers with bylines after the article.
"""

import math
import re
from collections import Counter
from collections.abc import Iterable
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.llm.arrays import encode_utf8

# HTML tag categories.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INVISIBLE_TAGS = frozenset(
    "audio canvas datalist iframe noscript object script style svg template title video".split()
)
_LINK_TAGS = frozenset("a button select".split())
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header menu nav select textarea".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_CONTAINER_TAGS = frozenset("article body center div form main section td".split())
_GROUPING_TAGS = frozenset("div dl ol section table ul".split())
_PROSE_TAGS = _HEADING_TAGS | frozenset(
    "blockquote dl figure ol p pre section table ul".split()
)
_BLOCK_TAGS = (
    _HEADING_TAGS
    | _CONTAINER_TAGS
    | frozenset(
        "address aside blockquote br caption dd details dialog dl dt fieldset figcaption figure footer header hgroup hr "
        "legend li menu nav ol p pre summary table tbody tfoot th thead tr ul".split()
    )
)
# Start tag -> (open tags it implicitly closes, ancestor tags that bound the search).
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dd": ({"dd", "dt"}, {"dl"}),
    "dt": ({"dd", "dt"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
    "a": ({"a"}, _CONTAINER_TAGS),
}
# Tokens in a role, class or id that indicate boilerplate.
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts alert alertdialog banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies dialog footer header masthead menu modal nav navbar navigation "
    "newsletter notice pagination popup promo related replies reply share sidebar social sponsor sponsored "
    "subscribe".split()
)
# Tokens indicating that a class describes the surrounding layout rather than the element, e.g. "has-sidebar".
_LAYOUT_WORDS = frozenset("category has no tag with without".split())
_ARTICLE_WORDS = frozenset("article entry post story".split())
# Boilerplate markers that can also appear on a page-level wrapper. For the first set, a nested `h1` identifies a
# wrapper. The additional markers can enclose the site title, so they require a nested `main` or article headline.
_MAY_WRAP_HEADING = frozenset("ads form sidebar".split())
_MAY_WRAP_ARTICLE = _MAY_WRAP_HEADING | frozenset(
    "banner footer header masthead menu nav navbar navigation".split()
)
_NAMING_ATTRIBUTES = frozenset("class id itemprop role".split())
_TABLE_HEADER_TAGS = frozenset("th thead tr".split())
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Minimum density sum for content outside the article, as a fraction of the best node's.
_MIN_SHARE_OF_BEST = 0.5
# Minimum characters, excluding the headline, for a container to count as an article.
_MIN_ARTICLE_CHARS = 200
# A comment is a container that starts with a short byline. A thread has most of its text in multiple comments.
_COMMENT_CONTAINER_TAGS = frozenset("article blockquote div li tr".split())
_BYLINE_TAGS = frozenset("a address b cite div em i small span strong td time".split())
_MAX_BYLINE_CHARS = 60
_MIN_COMMENT_TEXT_RATIO = 0.8


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Extract the main text from `html`, returning `page_id`, `url`, `text` and `n_chars` for each input row.

    Null or empty HTML yields an empty string. IDs and URLs may be null or duplicated; other columns are ignored.
    """

    @F.arrow_udf("string")
    def main_text_udf(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            [main_text(html.as_py().decode(errors="replace")) for html in html_batch],
            pa.string(),
        )

    extracted = pages.select(
        "page_id", "url", main_text_udf(encode_utf8("html")).alias("text")
    )
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def main_text(html: str) -> str:
    """Return the content blocks in document order, one per line, with entities decoded and whitespace collapsed."""
    page = _PageParser(html)
    if page.wrappers:
        page = _PageParser(html, page.wrappers)
    _measure(page.nodes)
    if thread_indices := _threads(page.nodes):
        page = _PageParser(html, page.wrappers, thread_indices)
        _measure(page.nodes)
    content_nodes, teasers = _select_content_nodes(_find_best_node(page.nodes))
    cleared_until = 0
    for node in page.nodes:
        if node.first_piece >= cleared_until and (node in teasers or _is_menu(node)):
            page.pieces[node.first_piece : node.end_piece] = "\n" * (
                node.end_piece - node.first_piece
            )
            cleared_until = node.end_piece
    fragments = []
    for node in sorted(content_nodes, key=lambda node: node.first_piece):
        fragments += [*page.pieces[node.first_piece : node.end_piece], "\n"]
    blocks = (" ".join(block.split()) for block in "".join(fragments).split("\n"))
    return "\n".join(block for block in blocks if block)


class _Node:
    """A DOM element. After `_measure` runs, its counts cover the entire subtree."""

    chars = link_chars = tags = link_tags = anchors = anchor_chars = end_piece = 0
    density = density_sum = 0.0
    opens_with_text = is_main = has_headline = False
    best = None

    def __init__(
        self,
        tag: str,
        parent: "_Node | None",
        first_piece: int,
        furniture: bool,
        invisible: bool,
    ):
        self.tag = tag
        self.parent = parent
        self.first_piece = first_piece
        self.children = []
        self.furniture = furniture
        self.invisible = invisible
        self.in_link = furniture or tag in _LINK_TAGS
        if parent:
            parent.children.append(self)
            self.furniture |= parent.furniture
            self.invisible |= parent.invisible
            self.in_link |= parent.in_link


class _PageParser(HTMLParser):
    """Parse a page into nodes in document order (body first) and text fragments with newlines between blocks.

    `wrapper_indices` identifies nodes that look like boilerplate but contain the headline, such as a form around
    the whole page. They are treated as ordinary containers and stored in `wrappers`, along with any newly detected
    ones. `thread_indices` identifies nodes that contain unlabeled comment threads.
    """

    def __init__(
        self,
        html: str,
        wrapper_indices: Iterable[int] = (),
        thread_indices: Iterable[int] = (),
    ):
        super().__init__()
        self.wrappers = set(wrapper_indices)
        self._threads = set(thread_indices)
        # Stack of (node index, own and inherited markers) for open elements with boilerplate markers.
        self._marked: list[tuple[int, set[str]]] = []
        self.pieces: list[str] = []
        self.nodes = [_Node("body", None, 0, furniture=False, invisible=False)]
        self._open = self.nodes[:]
        self._open_tags = Counter()
        self.feed(html.removeprefix("﻿").replace("<![", "<!-["))
        self.close()
        for node in self._open:
            node.end_piece = len(self.pieces)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "head", "body"):
            return
        self._end_implied(tag)
        if tag in _BLOCK_TAGS:
            self.pieces.append("\n")
        if tag in _VOID_TAGS:
            self._open[-1].tags += tag not in ("meta", "link", "base")
            return
        invisible = tag in _INVISIBLE_TAGS or bool(attrs) and _is_hidden(dict(attrs))
        markers = (
            set()
            if len(self.nodes) in self.wrappers
            else self._furniture_marks(tag, attrs)
        )
        node = _Node(
            tag,
            self._open[-1],
            len(self.pieces),
            bool(markers) or len(self.nodes) in self._threads,
            invisible,
        )
        node.is_main = tag == "main" or ("role", "main") in attrs
        node.has_headline = tag == "h1" and not node.in_link
        if tag in ("h1", "main") and self._marked and not node.invisible:
            self._note_wrappers(tag)
        if markers:
            self._marked.append(
                (
                    len(self.nodes),
                    markers | self._marked[-1][1] if self._marked else markers,
                )
            )
        self.nodes.append(node)
        self._open.append(node)
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if self._open_tags[tag]:
            while self._end_innermost() != tag:
                pass
        elif tag in ("p", "br"):
            self.pieces.append("\n")

    def handle_data(self, data: str) -> None:
        node = self._open[-1]
        if node.invisible:
            return
        chars = len(data.strip())
        if chars and not node.children:
            node.opens_with_text = True
        node.chars += chars
        node.link_chars += chars * node.in_link
        if not node.furniture:
            self.pieces.append(data.replace("\n", " "))

    def _note_wrappers(self, tag: str) -> None:
        """Record the marked ancestors of a `main` or `h1` as layout wrappers if all their markers allow it."""
        allowed_markers = (
            _MAY_WRAP_ARTICLE
            if tag == "main" or self._open_tags["article"]
            else _MAY_WRAP_HEADING
        )
        if self._marked[-1][1] <= allowed_markers:
            self.wrappers.update(index for index, _ in self._marked)
            self._marked.clear()

    def _end_innermost(self) -> str:
        node = self._open.pop()
        self._open_tags[node.tag] -= 1
        if self._marked and self.nodes[self._marked[-1][0]] is node:
            self._marked.pop()
        node.end_piece = len(self.pieces)
        if node.tag in _BLOCK_TAGS:
            self.pieces.append("\n")
        return node.tag

    def _end_implied(self, tag: str) -> None:
        if self._open_tags["p"] and tag in _BLOCK_TAGS and tag != "br":
            self.handle_endtag("p")
        tags_to_close, scope = _IMPLIED_END_TAGS.get(tag, ((), ()))
        if tags_to_close and any(self._open_tags[name] for name in tags_to_close):
            nearest = next(
                node.tag
                for node in reversed(self._open)
                if node.tag in tags_to_close or node.tag in scope
            )
            if nearest in tags_to_close:
                self.handle_endtag(nearest)

    def _furniture_marks(
        self, tag: str, attrs: list[tuple[str, str | None]]
    ) -> set[str]:
        """Return an element's boilerplate markers. Article and table headers count as content.

        Attributes of code spans (syntax highlighting) and heading IDs (derived from the heading text) are ignored.
        """
        markers = {tag} & _BOILERPLATE_TAGS
        in_article = bool(self._open_tags["article"])
        if (
            tag == "main"
            or tag == "span"
            and (self._open_tags["pre"] or self._open_tags["code"])
        ):
            return markers
        for attribute, value in attrs:
            if (
                attribute in _NAMING_ATTRIBUTES
                and value
                and not (attribute == "id" and tag in _HEADING_TAGS)
            ):
                for name in value.split():
                    tokens = {
                        token.lower() for token in _NAME_TOKEN_PATTERN.findall(name)
                    }
                    if not tokens & _LAYOUT_WORDS:
                        markers |= tokens & _BOILERPLATE_WORDS
                        in_article |= bool(tokens & _ARTICLE_WORDS)
        return (
            markers - {"header"} if in_article or tag in _TABLE_HEADER_TAGS else markers
        )


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    style = (attributes.get("style") or "").replace(" ", "").lower()
    return (
        "hidden" in attributes
        or "display:none" in style
        or "visibility:hidden" in style
    )


def composite_density(
    chars: int, tags: int, link_chars: int, link_tags: int, page_link_ratio: float
) -> float:
    """Compute characters per tag, weighted by a log factor that grows as link text and link tag ratios decrease."""
    if chars == link_chars:
        return 0.0
    tags = max(tags, 1)
    base = math.log(
        chars / (chars - link_chars) * link_chars + page_link_ratio * chars + math.e
    )
    return (
        chars
        / tags
        * math.log((chars + 1) / max(link_chars, 1) * tags / max(link_tags, 1))
        / math.log(base)
    )


def _measure(nodes: list[_Node]) -> None:
    """Compute each node's density, density sum and `best` (the node in its subtree with the largest sum)."""
    direct_char_counts = [node.chars - node.link_chars for node in nodes]
    link_ratio = (sum(node.link_chars for node in nodes) + 1) / (
        sum(node.chars for node in nodes) + 1
    )
    for node, direct_chars in zip(reversed(nodes), reversed(direct_char_counts)):
        if node.invisible:
            continue
        node.density = composite_density(
            node.chars, node.tags, node.link_chars, node.link_tags, link_ratio
        )
        if node.tag in _CONTAINER_TAGS:
            # Count text directly inside a container as an additional paragraph.
            node.density_sum += composite_density(direct_chars, 1, 0, 0, link_ratio)
        if node.best is None or node.density_sum > node.best.density_sum:
            node.best = node
        if parent := node.parent:
            parent.chars += node.chars
            parent.link_chars += node.link_chars
            parent.anchors += node.anchors + (node.tag == "a" and not node.furniture)
            parent.anchor_chars += (
                node.chars
                if node.tag == "a" and not node.furniture
                else node.anchor_chars
            )
            parent.has_headline |= node.has_headline
            parent.tags += node.tags + 1
            parent.link_tags += node.link_tags + node.in_link
            parent.density_sum += node.density
            if parent.best is None or node.best.density_sum >= parent.best.density_sum:
                parent.best = node.best


def _is_menu(node: _Node) -> bool:
    """Check for a group of links with only separators between them. Menus are removed even inside main content."""
    return (
        node.anchors > 1
        and node.tag in _GROUPING_TAGS
        and node.chars - node.link_chars <= node.anchors
    )


def _find_article(nodes: list[_Node]) -> _Node:
    """Return the first headline's article, falling back to its nearest ancestor with enough text, then the body."""
    headline = next(
        (
            node
            for node in nodes
            if node.tag == "h1" and not (node.in_link or node.invisible)
        ),
        nodes[0],
    )
    candidates = [
        node
        for node in _path_to_root(headline)
        if node.chars - node.link_chars - headline.chars >= _MIN_ARTICLE_CHARS
    ]
    return next(
        (node for node in candidates if node.tag == "article"), (candidates or nodes)[0]
    )


def _threads(nodes: list[_Node]) -> list[int]:
    """Return the node indices of comment threads that follow the article."""
    article_end = _find_article(nodes).end_piece
    return [
        index
        for index, node in enumerate(nodes)
        if node.first_piece >= article_end and _is_comment_thread(node)
    ]


def _is_comment_thread(node: _Node) -> bool:
    comment_lengths = [
        child.chars
        for child in node.children
        if child.density > 0 and _starts_with_byline(child)
    ]
    return (
        len(comment_lengths) > 1
        and sum(comment_lengths) >= _MIN_COMMENT_TEXT_RATIO * node.chars
    )


def _starts_with_byline(node: _Node) -> bool:
    first_child = next((child for child in node.children if child.chars), None)
    if (
        node.tag not in _COMMENT_CONTAINER_TAGS
        or first_child is None
        or node.opens_with_text
    ):
        return False
    return first_child.tag in _BYLINE_TAGS and first_child.chars <= min(
        _MAX_BYLINE_CHARS, node.chars // 2
    )


def _find_best_node(nodes: list[_Node]) -> _Node:
    """Return the node with the largest density sum, preferring the headline's article to text outside any article."""
    best = nodes[0].best
    article = _find_article(nodes)
    in_article = any(node.tag == "article" for node in _path_to_root(best))
    return article.best if article.tag == "article" and not in_article else best


def _select_content_nodes(best: _Node) -> tuple[list[_Node], set[_Node]]:
    """Return content nodes (the article around `best` and each other dense branch's best node) and teasers to drop."""
    path = _path_to_root(best)
    threshold = min(node.density for node in path)
    content_root = _find_content_root(path)
    if content_root.tag == "article":
        return [content_root], set()
    path = path[path.index(content_root) :]
    if container := _find_article_container(path):
        article_nodes = (
            {container}
            if container.is_main
            else {container, *_find_continuation_nodes(container, threshold)}
        )
    else:
        container = _find_enclosing_section(path)
        article_nodes = set(_expand_to_prose_siblings(container, threshold))
    level = path.index(container)
    teasers = {
        branch
        for branch in _sibling_branches(path[: level + 1])
        if branch.density < threshold and _is_teaser_list(branch)
    }
    content_nodes = list(article_nodes)
    for branch in _sibling_branches(path[level:]):
        if branch in article_nodes or branch.density <= 0:
            continue
        if (
            branch.parent is content_root.parent
            and branch.first_piece < content_root.first_piece
            and _is_headline(branch)
        ):
            content_nodes.append(branch)
        elif (
            branch.density >= threshold
            and branch.best.density_sum >= _MIN_SHARE_OF_BEST * best.density_sum
        ):
            content_nodes.append(branch.best)
    return content_nodes, teasers


def _find_article_container(path: list[_Node]) -> _Node | None:
    """Return the `main` element on `path`, falling back to the innermost container with a headline.

    A page-level container qualifies only if the headline is a direct child, since a deeper one may be the site title.
    """
    if main := next((node for node in path if node.is_main), None):
        return main
    container = next((node for node in path if node.has_headline), None)
    if container is None or container.chars < path[-1].chars:
        return container
    return (
        container
        if any(child.tag == "h1" and child.has_headline for child in container.children)
        else None
    )


def _find_enclosing_section(path: list[_Node]) -> _Node:
    """Return the nearest section on `path` (or its first node), expanded to any ancestors that add no text."""
    section = next(
        (
            node
            for node in path
            if node.tag == "section" and node.chars < path[-1].chars
        ),
        path[0],
    )
    return next(node for node in reversed(path) if node.chars == section.chars)


def _expand_to_prose_siblings(seed: _Node, threshold: float) -> list[_Node]:
    """Collect an article with no container: `seed` and its prose siblings, from the heading to the last dense block."""
    blocks = [
        node
        for node in (seed.parent.children if seed.parent else [seed])
        if node is seed or _is_prose(node)
    ]
    dense_indices = [
        i
        for i, node in enumerate(blocks)
        if node is seed or node.tag == "section" or node.density >= threshold
    ]
    heading_indices = [
        i
        for i, node in enumerate(blocks)
        if node.tag in _HEADING_TAGS or node.has_headline
    ]
    return blocks[min(dense_indices + heading_indices) : dense_indices[-1] + 1]


def _find_continuation_nodes(container: _Node, threshold: float) -> list[_Node]:
    """The prose that goes on after the box with the headline. A lone paragraph in a box of its own is a notice."""
    blocks = _expand_to_prose_siblings(container, threshold)
    return [
        block
        for block in blocks[blocks.index(container) + 1 :]
        if block.tag in _PROSE_TAGS or len(block.children) > 1
    ]


def _is_prose(node: _Node) -> bool:
    """Check whether a node is a prose block or a container of paragraphs."""
    while (
        len(node.children) == 1
        and node.tag not in _PROSE_TAGS
        and node.children[0].tag != "h1"
    ):
        node = node.children[0]
    has_text = node.tag in _PROSE_TAGS or any(
        child.tag == "p" for child in node.children
    )
    return (
        has_text
        and node.density > 0
        and not (_is_teaser_list(node) or _is_comment_thread(node))
    )


def _is_teaser_list(node: _Node) -> bool:
    """Check whether a node groups multiple links and has more anchor text than non-link text."""
    return (
        node.anchors > 1
        and node.tag in _GROUPING_TAGS
        and node.chars - node.link_chars < node.anchor_chars
    )


def _is_headline(node: _Node) -> bool:
    """Check for an `h1` or its parent, excluding parents directly under the body, which may be the site header."""
    return (
        node.tag == "h1"
        or bool(node.parent.parent)
        and any(child.tag == "h1" for child in node.children)
    )


def _sibling_branches(path: list[_Node]) -> list[_Node]:
    """Return the siblings of every node on `path` except the last."""
    return [
        branch
        for path_node, parent in zip(path, path[1:])
        for branch in parent.children
        if branch is not path_node
    ]


def _path_to_root(node: _Node) -> list[_Node]:
    """Return the node and its ancestors, innermost first."""
    path = [node]
    while path[-1].parent:
        path.append(path[-1].parent)
    return path


def _find_content_root(path: list[_Node]) -> _Node:
    """Resolve a dense node, such as a list, quote or section, to its nearest article, or else its nearest container."""
    articles = (node for node in path if node.tag == "article")
    return next(articles, None) or next(
        node for node in path if node.tag in _CONTAINER_TAGS
    )
