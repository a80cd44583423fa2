"""Prune low-importance subtrees from a page, using site-level statistics for each node."""

import re
from itertools import pairwise

from newsloom.llm.page_tree import (
    ARTICLE,
    BOX,
    FURNITURE,
    HEADLINE,
    NAMED,
    SECTION,
    TEXT,
)

# Weight of the descendants in a node's importance, applied once per style of the node.
_ATTENUATION = 0.9
# A subtree contains the main content if it has at least this share of its parent's information.
_MAIN_CONTENT_SHARE = 0.6
# The subtree with the headline also qualifies if its non-headline text has at least this share.
_HEADED_SHARE = 0.25
# Siblings of a main subtree without a headline are kept only with this share of its importance.
_PEER_SHARE = 0.9
# Importance floor for text repeated site-wide. Without it, a site of duplicates has no content.
_MIN_IMPORTANCE = 0.01
# Up to this many lines under a headline may be just a lead, with the article body elsewhere.
_LEAD_LINES = 2
# Maximum length, in characters, of a byline, teaser or notice.
_SHORT_LINE_CHARS = 100
# A comment's byline must appear within this many lines of its start.
_BYLINE_WINDOW = 3

_COPYRIGHT = re.compile(r"©|copyright (?:©|\(c\)|\d{4})", re.IGNORECASE)
_MONTH = r"(?:jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec)[a-z]*\.?"
_DATE = re.compile(
    rf"""\b(?: \d{{1,4}}[-./]\d\d?[-./]\d{{1,4}} | \d\d?\ {_MONTH} | {_MONTH}\ \d\d?
             | \d+\ [a-z]+\ ago )\b""",
    re.IGNORECASE | re.VERBOSE,
)


def extract_main_text(
    nodes: list[dict], blocks: list[dict], site_stats: list[dict], threshold: float
) -> str:
    """Return the text blocks that remain after pruning, joined by newlines.

    ``site_stats`` has one entry per node: its number of ``styles``, their normalised entropy
    (``presentation``), the importance of its own ``content``, and the size of that content per page
    in ``chars`` and ``lines``.
    """
    keep_mask = _Page(nodes, blocks, site_stats).kept_nodes(threshold)
    return "\n".join(block["text"] for block in blocks if keep_mask[block["node"]])


def _is_byline(text: str) -> bool:
    """Check whether a line is a date with a few words, such as a name, rather than a sentence."""
    if len(text) > _SHORT_LINE_CHARS or text.endswith((".", "!", "?")):
        return False
    remainder, n_dates = _DATE.subn("", text)
    return n_dates > 0 and any(map(str.isalpha, remainder))


def _is_comment_thread(lines: list[str]) -> bool:
    """Check whether the lines form a series of comments, each with an author, date and text."""
    byline_indices = [i for i, text in enumerate(lines) if _is_byline(text)]
    comment_lengths = [end - start for start, end in pairwise(byline_indices)]
    if not comment_lengths or min(comment_lengths) < 2:
        return False
    return byline_indices[0] < _BYLINE_WINDOW and len(lines) - byline_indices[
        -1
    ] <= 2 * max(comment_lengths)


class _Page:
    def __init__(
        self, nodes: list[dict], blocks: list[dict], site_stats: list[dict]
    ) -> None:
        self.parents = [node["parent"] for node in nodes]
        self.roles = [node["role"] for node in nodes]
        self.kinds = [node["kind"] for node in nodes]
        self.site = site_stats
        self.texts: list[list[tuple[int, str]]] = [[] for _ in nodes]
        for i, block in enumerate(blocks):
            self.texts[block["node"]].append((i, block["text"]))
        self.children: list[list[int]] = [[] for _ in nodes]
        self.removed = self._declared_furniture()
        # Wrapper nodes around a complete article. Their direct text is not part of the article.
        self.frames: set[int] = set()
        for node, parent in enumerate(self.parents):
            if node and node not in self.removed:
                self.children[parent].append(node)

        self.chars = self._totals([stats["chars"] for stats in site_stats])
        self.lines = self._totals(
            [s["lines"] * (r != HEADLINE) for s, r in zip(site_stats, self.roles)]
        )
        node_information = [
            stats["chars"] * max(stats["content"], _MIN_IMPORTANCE)
            for stats in site_stats
        ]
        self.information = self._totals(node_information)
        self.below_headline = self._totals(
            [n * (r != HEADLINE) for n, r in zip(node_information, self.roles)]
        )
        self.articles = self._totals([role == ARTICLE for role in self.roles])
        self.importance, self.peak = self._composite_importance()

    def kept_nodes(self, threshold: float) -> list[bool]:
        main_node = self._descend_to_main(threshold)
        cutoff = threshold * min(self.importance[main_node], self._density(main_node))
        keep_mask: list[bool] = []
        for node, parent in enumerate(self.parents):
            is_noise = self.roles[node] == BOX and self.peak[node] < cutoff
            keep_mask.append(
                node == 0
                or keep_mask[parent]
                and node not in self.removed
                and not is_noise
            )
        return [keep and node not in self.frames for node, keep in enumerate(keep_mask)]

    def _declared_furniture(self) -> set[int]:
        """Return nodes marked up as boilerplate, unless they wrap the headline and most text."""
        subtree_chars = [stats["chars"] for stats in self.site]
        subtree_roles = [{role} for role in self.roles]
        for node in range(len(subtree_chars) - 1, 0, -1):
            subtree_chars[self.parents[node]] += subtree_chars[node]
            subtree_roles[self.parents[node]] |= subtree_roles[node]
        return {
            node
            for node, role in enumerate(self.roles)
            if role == FURNITURE
            and not (
                {HEADLINE, TEXT} <= subtree_roles[node]
                and subtree_chars[node] >= _MAIN_CONTENT_SHARE * subtree_chars[0]
            )
        }

    def _totals(self, values: list[float]) -> list[float]:
        """Sum per-node values over each node's subtree."""
        totals = list(values)
        for node in reversed(range(len(totals))):
            totals[node] += sum(totals[child] for child in self.children[node])
        return totals

    def _composite_importance(self) -> tuple[list[float], list[float]]:
        """Return each node's weighted presentation and content score, and its subtree's maximum."""
        importance = [0.0] * len(self.site)
        peak = [0.0] * len(self.site)
        for node in reversed(range(len(self.site))):
            stats, children = self.site[node], self.children[node]
            scores = [importance[child] for child in children if self.chars[child]]
            scores += [stats["content"]] if stats["chars"] else []
            content_weight = _ATTENUATION ** stats["styles"] if children else 1.0
            mean_score = sum(scores) / len(scores) if scores else 0.0
            importance[node] = (1 - content_weight) * stats[
                "presentation"
            ] + content_weight * mean_score
            peak[node] = max(
                importance[node], stats["content"], *(peak[c] for c in children)
            )
        return importance, peak

    def _density(self, node: int) -> float:
        return self.information[node] / self.chars[node] if self.chars[node] else 0.0

    def _descend_to_main(self, threshold: float) -> int:
        """Descend by information to the main content node, pruning siblings along the path."""
        # A heading repeated on every page is the site name, not the article's headline.
        cutoff = threshold * (self._density(0) - _MIN_IMPORTANCE)
        headline_counts = self._totals(
            [
                role == HEADLINE and self._density(n) >= cutoff
                for n, role in enumerate(self.roles)
            ]
        )
        node = 0
        while self.roles[node] != ARTICLE and self.children[node]:
            children = self.children[node]
            min_information = _HEADED_SHARE * self.information[node]
            with_headline = (c for c in children if headline_counts[c])
            candidates = [
                c
                for c in with_headline
                if self.articles[c] or self.below_headline[c] >= min_information
            ]
            main_child = max(candidates or children, key=self.information.__getitem__)
            is_dominant = (
                candidates
                or self.information[main_child]
                >= _MAIN_CONTENT_SHARE * self.information[node]
            )
            is_complete = (
                candidates or headline_counts[main_child] == headline_counts[node]
            )
            if (
                not is_dominant
                or not is_complete
                or self.roles[main_child] in (TEXT, HEADLINE)
            ):
                break
            if self.articles[main_child]:
                self.removed.update(c for c in children if c != main_child)
                self.frames.add(node)
            elif headline_counts[main_child]:
                self._prune_beside_headline(node, main_child, threshold)
            elif any(self.roles[c] == TEXT for c in children):
                break
            else:
                min_density = _PEER_SHARE * self._density(main_child)
                self.removed.update(
                    c for c in children if self._density(c) < min_density
                )
            node = main_child
        return node

    def _prune_beside_headline(
        self, node: int, main_child: int, threshold: float
    ) -> None:
        """Prune the headline subtree's siblings conservatively, as the article may extend there."""
        cutoff = threshold * min(self.importance[main_child], self._density(main_child))
        siblings = [c for c in self.children[node] if c != main_child]
        for container in (s for s in siblings if self.roles[s] == BOX):
            if (
                self.peak[container] < cutoff
                or self._is_apart(container, main_child)
                or self._reads_as_noise(container)
            ):
                self.removed.add(container)
        article_continues = any(
            self.peak[s] >= cutoff for s in siblings if s not in self.removed
        )
        if not article_continues and self.site[node]["content"] < cutoff:
            self.removed.update(siblings)
            self.frames.add(node)

    def _is_apart(self, container: int, main_child: int) -> bool:
        """Check whether the layout separates a container from the article, even if its text varies.

        This is true for a single short line that is top-level or next to a full article body, and
        for a named top-level container next to another one that holds a full article body.
        """
        if self.kinds[container] == SECTION:
            return False
        is_top_level = self.parents[container] == 0
        has_body = self.lines[main_child] > _LEAD_LINES
        if self.lines[container] <= 1 and self.chars[container] <= _SHORT_LINE_CHARS:
            return is_top_level or has_body
        return (
            is_top_level
            and has_body
            and self.kinds[container] == self.kinds[main_child] == NAMED
        )

    def _reads_as_noise(self, container: int) -> bool:
        """Check whether a container holds only copyright notices or a comment thread."""
        subtree = [container]
        for node in subtree:
            subtree.extend(self.children[node])
        lines = [
            text
            for _, text in sorted(line for node in subtree for line in self.texts[node])
        ]
        return all(map(_COPYRIGHT.match, lines)) or _is_comment_thread(lines)
