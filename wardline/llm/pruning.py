"""Prune boilerplate subtrees from a page's DOM.

The site style tree measures how much each node varies across pages. This is combined with hints
from the page's own markup, which are the only signal for single-page sites and for boilerplate
whose text changes on every page, such as ads and comments.
"""

from collections.abc import Mapping
from typing import NamedTuple

from wardline.llm.dom import Node, Page

# Prune a subtree if its importance is below this fraction of the main text's importance.
MIN_IMPORTANCE = 0.5
# Fraction of a subtree's importance that comes from content; the rest comes from layout.
CONTENT_WEIGHT = 0.9
# Weight of text outside the element that the page marks as its article.
OUTSIDE_ARTICLE_WEIGHT = 0.25
# Minimum weight of text repeated on every page, so duplicates of a single page keep their article.
MIN_CONTENT_IMPORTANCE = 0.01
# A title node whose layout varies more than this is treated as the article body, however short.
BODY_PRESENTATION = 0.25

# Tags and class, id or role keywords that mark an element as boilerplate.
BOILERPLATE_TAGS = frozenset(("aside", "dialog", "footer", "menu", "nav"))
BOILERPLATE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment "
    "comments complementary consent contentinfo cookie cookies disqus foot footer gdpr masthead "
    "menu modal nav navbar navigation newsletter notice pager pagination popup promo recommended "
    "related replies reply share sharing side sidebar signup social sponsor sponsored subscribe "
    "toolbar widget".split()
)
# Keywords that mark a header as part of the article, as in `entry-header`.
ARTICLE_NAMES = frozenset(("article", "content", "entry", "post", "story"))


class Importance(NamedTuple):
    """A node's variation across a site's pages, from 0 to 1. Unknown nodes default to 1."""

    presentation: float = 1.0
    content: float = 1.0


_DEFAULT_IMPORTANCE = Importance()


def select_main_text(page: Page, style_tree: Mapping[int, Importance]) -> str:
    """Return the text blocks left after pruning, one per line. `style_tree` is keyed by node key."""
    site_importance = {
        node: style_tree.get(node.key, _DEFAULT_IMPORTANCE) for node in page.nodes
    }
    node_scores = dict.fromkeys(page.nodes, 0.0)
    for node in _find_non_boilerplate_nodes(page):
        node_scores[node] = max(
            site_importance[node].content, MIN_CONTENT_IMPORTANCE
        ) * max(node.n_chars - node.n_linked, 0)
    article_nodes = _find_article_nodes(page, node_scores, site_importance)
    node_scores = {
        node: score * (1 if node in article_nodes else OUTSIDE_ARTICLE_WEIGHT)
        for node, score in node_scores.items()
    }

    subtree_scores = dict(node_scores)
    subtree_chars = {node: node.n_chars for node in page.nodes}
    for node in reversed(page.nodes[1:]):
        subtree_scores[node.parent] += subtree_scores[node]
        subtree_chars[node.parent] += subtree_chars[node]

    def compute_importance(
        node: Node, informative_chars: float, total_chars: int
    ) -> float:
        layout_factor = (
            CONTENT_WEIGHT + (1 - CONTENT_WEIGHT) * site_importance[node].presentation
        )
        return layout_factor * informative_chars / max(total_chars, 1)

    main_node = max(
        (node for node in page.nodes if node in article_nodes), key=node_scores.get
    )
    if not node_scores[main_node]:
        return ""
    threshold = MIN_IMPORTANCE * compute_importance(
        main_node, node_scores[main_node], main_node.n_chars
    )
    unpruned = {*main_node.ancestry()}
    for node in page.nodes:
        if (
            node.parent in unpruned
            and compute_importance(node, subtree_scores[node], subtree_chars[node])
            >= threshold
        ):
            unpruned.add(node)
    candidates = (node for node in page.nodes if node in unpruned or node.has_title)
    content_nodes = {
        node
        for node in candidates
        if compute_importance(node, node_scores[node], node.n_chars) >= threshold
    }
    return "\n".join(text for node, text in page.blocks if node in content_nodes)


def _find_non_boilerplate_nodes(page: Page) -> set[Node]:
    """Return the nodes outside any element marked up as boilerplate (menu, footer, ad, etc.)."""
    wrappers = _find_wrapper_nodes(page)
    content_nodes = {page.nodes[0]}
    article_nodes = set()
    for node in page.nodes[1:]:
        if node.parent in article_nodes or _is_article_node(node):
            article_nodes.add(node)
        keywords = {node.tag, *node.name_words}
        is_site_header = (
            "header" in keywords
            and node not in article_nodes
            and keywords.isdisjoint(ARTICLE_NAMES)
        )
        has_boilerplate_hint = (
            is_site_header
            or node.tag == "form"
            or not keywords.isdisjoint(BOILERPLATE_NAMES)
        )
        is_boilerplate = node.tag in BOILERPLATE_TAGS or (
            has_boilerplate_hint and node not in wrappers
        )
        if node.parent in content_nodes and not is_boilerplate:
            content_nodes.add(node)
    return content_nodes


def _find_wrapper_nodes(page: Page) -> set[Node]:
    """Return the article's wrapper nodes, whose names (`has-sidebar`) don't imply boilerplate."""
    has_main = set()
    has_title = set()
    n_paragraphs = dict.fromkeys([None, *page.nodes], 0)
    for node in reversed(page.nodes):
        n_paragraphs[node] += node.style.count("p") + (node.tag == "p")
        n_paragraphs[node.parent] += n_paragraphs[node]
        if node.has_title or node in has_title:
            has_title.update((node, node.parent))
        if (
            node.tag == "main"
            or node in has_main
            or (node.tag == "article" and node in has_title)
        ):
            has_main.update((node, node.parent))
    return has_main | {node for node in has_title if n_paragraphs[node] > 1}


def _find_article_nodes(
    page: Page, node_scores: dict[Node, float], site_importance: dict[Node, Importance]
) -> set[Node]:
    """Return the nodes in the article's container, or all nodes if no container is found."""
    body = max(page.nodes, key=node_scores.get)
    titles = [node for node in page.nodes if node.has_title and node_scores[node]]
    title = max(titles, key=node_scores.get, default=None)
    if (
        title
        and site_importance[title] is not _DEFAULT_IMPORTANCE
        and site_importance[title].presentation > BODY_PRESENTATION
    ):
        body = title

    ancestors = [*(title.ancestry() if title else ()), *body.ancestry()]
    container = next(filter(_is_article_node, ancestors), None)
    if not container and title and (title is not body or "p" in body.style):
        title_ancestors = set(title.ancestry())
        common_ancestors = (node for node in body.ancestry() if node in title_ancestors)
        container = next(node for node in common_ancestors if node.tag != "section")
    container = container or page.nodes[0]

    article_nodes = {container}
    if container.name:
        # An article may be split across sibling elements with the same label.
        article_nodes.update(
            node for node in container.parent.children if node.label == container.label
        )
    for node in page.nodes[1:]:
        if node.parent in article_nodes:
            article_nodes.add(node)
    return article_nodes | {title or container}


def _is_article_node(node: Node) -> bool:
    return node.tag in ("article", "main")
