"""A conditional random field (CRF) over the DOM that labels each node as content or boilerplate.

A node's unary potential is the sum of its feature weights, and each parent-child edge adds a
pairwise potential. Since a page is a tree, one upward and one downward sum-product pass give exact
marginals. All pages in a batch are processed together, one depth level at a time.

One feature is a hint predicted from the node's names (tag, class, id, role) by a model trained on
the same labels. Named inline elements are leaves under their text run: if the run is content, they
are classified by their names alone.
"""

import itertools
from collections.abc import Iterable, Sequence
from typing import NamedTuple

import numpy as np

from clickrank.llm.kernels import dom
from clickrank.llm.kernels.arrays import (
    sizes_to_offsets,
    offsets_to_row_ids,
    run_bounds,
)
from clickrank.llm.kernels.fitting import minimise, sigmoid
from clickrank.llm.kernels.names import Mention, NameModel, fit_name_model

RUN, PARAGRAPH, CONTAINER = KINDS = range(3)
# Exclusive upper bound on feature codes. Each has a weight per node kind and boilerplate flag.
CODES = 64
WEIGHT_SETS = 2 * len(KINDS)
# Minimum prose length that counts as an article during boilerplate detection.
ARTICLE_CHARS = 80
# Hints from a node's tag and names, and the boilerplate (FURNITURE) log-odds thresholds for names.
PLAIN, STORY, LANDMARK, HEADER, FURNITURE = range(5)
STORY_LOG_ODDS, FURNITURE_LOG_ODDS = -2.5, 1.5
# Name contexts: generic block, article wrapper, prose section within the article, inline element,
# code listing, and heading text.
BOX, FRAME, CHAPTER, INLINE, CODE, TITLE = range(6)
# Name features are numerous and sparse, so their weights are regularised less than the others.
NAME_PENALTY_SHARE = 0.02


class NameHints(NamedTuple):
    """Name model output: a hint per node, and run texts with inline boilerplate removed."""

    hint: np.ndarray
    texts: list[str]


class Forest:
    """A batch of DOM trees as preorder arrays. A node's subtree ends just before its `stop`."""

    def __init__(self, pages: Iterable[str | None]) -> None:
        trees = [dom.parse(page) for page in pages]
        nodes = [node for tree in trees for node in tree]
        self.bounds = sizes_to_offsets([len(tree) for tree in trees])
        self.root = self.bounds[offsets_to_row_ids(self.bounds)]
        self.texts = [node.text for node in nodes]
        self.names = {n: node.names for n, node in enumerate(nodes) if node.names}
        self.pieces = {n: node.pieces for n, node in enumerate(nodes) if node.pieces}
        columns = (
            np.array([node[:5] for node in nodes], np.int64).reshape(-1, 5).T.copy()
        )
        parent, depth, self.tag, self.chars, self.link_chars = columns
        self.parent = self.root + np.maximum(parent, 0)
        self.kind = np.select(
            [self.chars > 0, self.tag < len(dom.PARAGRAPHS)], KINDS[:2], CONTAINER
        )
        by_depth = np.argsort(depth, kind="stable")
        self.levels = np.split(by_depth, run_bounds(depth[by_depth])[1:-1])[1:]
        self.stop = np.arange(len(nodes)) + 1
        for level in reversed(self.levels):
            np.maximum.at(self.stop, self.parent[level], self.stop[level])

        self.landmark = self.tagged("article", "main") & (self.kind == CONTAINER)
        roles = {("role", "main"), ("role", "article")}
        self.landmark[
            [n for n, names in self.names.items() if roles.intersection(names)]
        ] = True

    def tagged(self, *tags: str) -> np.ndarray:
        """Return a mask of the elements with any of the tags, including their direct text runs."""
        return np.isin(self.tag, [dom.BLOCKS[tag] for tag in tags])

    def below(self, values: np.ndarray) -> np.ndarray:
        """Sum `values` over each node's subtree, including the node itself."""
        prefix_sums = sizes_to_offsets(values)
        return prefix_sums[self.stop] - prefix_sums[:-1]

    def inside(self, mask: np.ndarray) -> np.ndarray:
        """Return whether each node, or any of its ancestors, is in `mask`."""
        return np.maximum.accumulate(self.stop * mask) > np.arange(len(mask))

    def innermost(self, mask: np.ndarray) -> np.ndarray:
        """Restrict `mask` to nodes with no descendant in `mask`."""
        return mask & (self.below(mask) == 1)

    def per_page(self, mask: np.ndarray, texts: list[str]) -> list[str]:
        """Join each page's selected text runs, one per line."""
        runs = np.flatnonzero(mask & (self.kind == RUN))
        offsets = np.searchsorted(runs, self.bounds).tolist()
        lines = [texts[run] for run in runs.tolist()]
        return [
            "\n".join(filter(None, lines[start:stop]))
            for start, stop in zip(offsets, offsets[1:])
        ]

    def marked_articles(self) -> list[str]:
        """Extract each page's text from semantic markup alone, or an empty string if ambiguous.

        The page must have exactly one article, with no named elements, divs or sections inside it.
        """
        articles = self.innermost(self.landmark)
        ambiguous = self.tagged("div", "section") & ~articles
        ambiguous[[*self.names, *self.pieces]] = True
        unambiguous = articles & (self.below(ambiguous) == ambiguous)
        has_one_article = self.below(articles)[self.root] == 1
        in_boilerplate = self.inside(self.tagged("nav", "aside", "footer"))
        has_heading = self.below(self.tagged("h1", "h2")) > 0
        return self.per_page(
            self.inside(unambiguous & has_heading) & has_one_article & ~in_boilerplate,
            self.texts,
        )

    def mentions(self) -> tuple[list[Mention], np.ndarray, np.ndarray]:
        """Return all name mentions with their node and piece indices (-1 for a whole node)."""
        contexts = self._contexts().tolist()
        entries = [
            (Mention(contexts[n], *name), n, -1)
            for n in self.names
            for name in self.names[n]
        ]
        for n, pieces in self.pieces.items():
            has_unnamed_text = any(
                piece.text.strip() and not piece.names for piece in pieces
            )
            text_context = (
                INLINE
                if has_unnamed_text or self.tag[n] in dom.HEADINGS
                else contexts[n]
            )
            for piece_id, piece in enumerate(pieces):
                context = CODE if piece.is_code else text_context
                entries += [
                    (Mention(context, *name), n, piece_id) for name in piece.names
                ]

        titles = (
            np.isin(self.tag, dom.HEADINGS[1:])
            & (self.kind == RUN)
            & (self.link_chars == 0)
        )
        entries += [
            (Mention(TITLE, "heading", self.texts[n]), n, -1)
            for n in np.flatnonzero(titles)
        ]
        nodes, piece_ids = (
            np.array([entry[1:] for entry in entries], np.int64).reshape(-1, 2).T
        )
        return [entry[0] for entry in entries], nodes, piece_ids

    def read(self, name_model: NameModel) -> NameHints:
        """Apply the name model. A boilerplate name takes precedence over an element's others."""
        mentions, nodes, piece_ids = self.mentions()
        log_odds = name_model.log_odds(mentions)
        is_node_level = piece_ids < 0
        is_boilerplate = log_odds > FURNITURE_LOG_ODDS
        hint = np.full(len(self.texts), PLAIN)
        hint[
            nodes[
                is_node_level & (log_odds < STORY_LOG_ODDS) & (self.kind[nodes] != RUN)
            ]
        ] = STORY
        hint[self.landmark] = LANDMARK
        hint[self.tagged("header") & (self.kind == CONTAINER)] = HEADER
        hint[nodes[is_node_level & is_boilerplate]] = FURNITURE
        in_boilerplate_section = self._announced(hint == FURNITURE)
        hint[in_boilerplate_section & ~in_boilerplate_section[self.parent]] = FURNITURE

        inline = ~is_node_level & is_boilerplate
        omitted = set(zip(nodes[inline].tolist(), piece_ids[inline].tolist()))
        texts = list(self.texts)
        for n in {n for n, _ in omitted}:
            content_parts = (
                piece.text
                for i, piece in enumerate(self.pieces[n])
                if (n, i) not in omitted
            )
            texts[n] = " ".join("".join(content_parts).split())
            hint[n] = hint[n] if texts[n] else FURNITURE
        return NameHints(hint, texts)

    def features(self, hint: np.ndarray) -> np.ndarray:
        """Return a matrix of weight indices, with one row per node and one column per feature."""
        in_boilerplate = self.inside(hint == FURNITURE)
        in_landmark = self.inside((hint == LANDMARK) & ~in_boilerplate)
        chars = self.below(self.chars)
        link_chars = self.below(self.link_chars)
        prose_chars = (self.chars - self.link_chars) * ~in_boilerplate
        in_headline = self.inside(self.tagged("h1") & ~in_boilerplate)
        subtree_prose = self.below(prose_chars * ~in_headline)
        prose_ratio = subtree_prose / np.maximum(subtree_prose[self.root], 1)
        length_bin = np.digitize(chars, (12, 30, 70, 160, 400))
        link_density_bin = np.digitize(
            link_chars / np.maximum(chars, 1), (0.01, 0.2, 0.5, 0.9)
        )

        is_container = self.kind == CONTAINER
        has_headline = self.below(prose_chars * in_headline) > 0
        in_core = self.inside(self.innermost(is_container & (prose_ratio > 0.6)))
        in_h1_container = self.inside(
            self.innermost(is_container & has_headline & (prose_ratio > 0.1))
        )
        in_header, in_story = (self.inside(hint == kind) for kind in (HEADER, STORY))
        has_landmark, has_story = (
            self.below(mask)[self.root] > 0 for mask in (in_landmark, in_story)
        )
        in_article = self.inside(self.tagged("article"))
        # Comments and teasers usually start with a link to their author or target page.
        runs = np.append(np.flatnonzero(self.kind == RUN), 0)
        starts_with_link = (
            link_density_bin[runs[np.searchsorted(runs[:-1], np.arange(len(chars)))]]
            == 4
        )
        in_post = self.inside(
            self.innermost(is_container & starts_with_link & (link_density_bin < 4))
            & ~has_headline
        )
        # A line of links is part of the text if the same container has prose before and after it.
        prose_offsets = sizes_to_offsets(prose_chars * (link_density_bin < 3))
        follows_prose = prose_offsets[:-1] > prose_offsets[self.parent]
        end_offsets = prose_offsets[self.stop]
        between_prose = follows_prose & (end_offsets < end_offsets[self.parent])
        in_flow = self.inside(between_prose & ~is_container & is_container[self.parent])

        def pack_bits(*flags: np.ndarray) -> np.ndarray:
            return sum(flag * (1 << bit) for bit, flag in enumerate(flags))

        codes = [
            self.tag,
            hint,
            pack_bits(in_boilerplate[self.parent]),
            pack_bits(in_header, in_headline, in_landmark | in_h1_container),
            pack_bits(in_landmark, has_landmark, in_story, has_story),
            pack_bits(
                in_core,
                in_h1_container,
                has_headline[self.root],
                in_article,
                in_headline,
            ),
            pack_bits(in_post, in_landmark, in_h1_container, in_article),
            pack_bits(
                link_density_bin >= 3,
                starts_with_link,
                in_flow,
                in_landmark,
                in_headline,
            ),
            length_bin * 5 + link_density_bin,
            link_density_bin[self.parent[self.parent]] * 2 + in_h1_container,
            np.digitize(prose_ratio, (0.001, 0.05, 0.2, 0.6, 0.95, 0.999)),
        ]
        features = np.column_stack(codes) + CODES * np.arange(len(codes))
        return features * WEIGHT_SETS + (2 * self.kind + in_boilerplate)[:, None]

    def states(
        self, main_texts: Sequence[str]
    ) -> tuple[np.ndarray, set[tuple[int, int]]]:
        """Derive node labels and the omitted (run, piece) pairs from each page's main text.

        Lines are aligned to runs in order, as close together as possible. An element is content if
        it contains a matched run and lies within the smallest container of all matched runs.
        """
        is_matched = np.zeros(len(self.texts), bool)
        omitted = set()
        for start, stop, main_text in zip(self.bounds, self.bounds[1:], main_texts):
            lines = [
                " ".join(words)
                for line in main_text.split("\n")
                if (words := line.split())
            ]
            texts = dict(enumerate(self.texts[start:stop], start))
            unmatched_lines = sorted(set(lines) - set(texts.values()))
            for n, line in itertools.product(
                self.pieces.keys() & texts.keys(), unmatched_lines
            ):
                if piece_ids := _find_omitted_pieces(self.pieces[n], line):
                    texts[n] = line
                    omitted |= {(n, piece_id) for piece_id in piece_ids}
            forward = _match(lines, range(start, stop), texts)
            backward = range(max(forward, default=start), start, -1)
            is_matched[
                _match([texts[run] for run in reversed(forward)], backward, texts)
            ] = True
        n_matches = self.below(is_matched)
        content_root = self.innermost(
            (self.kind == CONTAINER) & (n_matches == n_matches[self.root])
        )
        return self.inside(content_root) & (n_matches > 0), omitted

    def _contexts(self) -> np.ndarray:
        """Classify each node's context as FRAME, CHAPTER or BOX using only the page structure."""
        node_chars = self.chars - self.link_chars
        non_link_chars = self.below(node_chars)
        h1_chars = self.below(node_chars * self.tagged("h1"))
        has_most_text = 2 * non_link_chars > non_link_chars[self.root]
        is_wrapper = (h1_chars > 0) | has_most_text & (
            self.below(self.tagged("h1", "main")) > 0
        )

        is_heading = np.isin(self.tag, dom.HEADINGS)
        n_headings = self.below(is_heading & (self.kind == RUN))
        is_dominant = non_link_chars >= np.maximum(
            0.8 * non_link_chars[self.root], 2 * ARTICLE_CHARS
        )
        covers_page = (
            is_dominant & (n_headings > 0) & (n_headings == n_headings[self.root])
        )

        has_body = (self.kind == CONTAINER) & (
            non_link_chars - h1_chars >= ARTICLE_CHARS
        )
        is_core = self.innermost(has_body & has_most_text & (h1_chars[self.root] == 0))
        in_article = self.inside(
            self.innermost(has_body & (h1_chars > 0)) | is_core | self.landmark
        )
        is_prose = 2 * non_link_chars > self.below(self.chars)
        is_section = covers_page | is_prose & (in_article | self.tagged("section"))
        return np.select(
            [is_wrapper | covers_page & self.tagged("form"), is_section],
            [FRAME, CHAPTER],
            BOX,
        )

    def _announced(self, is_boilerplate: np.ndarray) -> np.ndarray:
        """Flag boilerplate headings like "12 comments", and their sections if after article text.

        A section ends at the next heading of equal or higher rank, or at the end of its parent.
        """
        is_heading = np.isin(self.tag, dom.HEADINGS)
        prose_offsets = sizes_to_offsets(
            (self.chars - self.link_chars) * ~(self.inside(is_boilerplate) | is_heading)
        )
        starts = self.parent[is_boilerplate & (self.kind == RUN)]
        stops = np.zeros_like(self.stop)
        stops[starts] = self.stop[starts]
        article_starts = np.maximum.accumulate(
            np.where(self.tagged("h1"), self.parent, self.root)
        )
        starts = starts[
            prose_offsets[starts] - prose_offsets[article_starts[starts]]
            >= ARTICLE_CHARS
        ]
        for rank in np.unique(self.tag[starts]):
            headings = starts[self.tag[starts] == rank]
            boundaries = np.flatnonzero(
                is_heading & (self.tag <= rank) & (self.kind != RUN)
            )
            next_boundary = np.append(boundaries, len(stops))[
                np.searchsorted(boundaries, headings, "right")
            ]
            stops[headings] = np.minimum(
                next_boundary, self.stop[self.parent[headings]]
            )
        return np.maximum.accumulate(stops) >= self.stop


def _match(lines: list[str], nodes: range, texts: dict[int, str]) -> list[int]:
    node_texts = {texts[node] for node in nodes}
    matched = []
    lines = [line for line in lines if line in node_texts]
    for node in nodes:
        if len(matched) < len(lines) and texts[node] == lines[len(matched)]:
            matched.append(node)
    return matched


def _find_omitted_pieces(pieces: Sequence[dom.Piece], line: str) -> list[int]:
    """Return the indices of named pieces to drop so the rest match `line`, or [] if no match."""
    remaining, omitted = "".join(line.split()), []
    for piece_id, piece in enumerate(pieces):
        chars = "".join(piece.text.split())
        if remaining.startswith(chars):
            remaining = remaining[len(chars) :]
        elif piece.names:
            omitted.append(piece_id)
        else:
            return []
    return [] if remaining else omitted


class Beliefs(NamedTuple):
    """Per-node P(content) and P(node and parent are content), plus the log partition function."""

    content: np.ndarray
    with_parent: np.ndarray
    log_normaliser: float


def sum_product(forest: Forest, unary: np.ndarray, coupling: np.ndarray) -> Beliefs:
    """Run exact inference. A content node scores `unary`, plus `coupling` under a content parent."""
    upward = unary.copy()
    for level in reversed(forest.levels):
        message = np.logaddexp(0, upward[level] + coupling[level]) - np.logaddexp(
            0, upward[level]
        )
        np.add.at(upward, forest.parent[level], message)
    marginals = sigmoid(upward)
    conditional = sigmoid(upward + coupling)
    joint = np.zeros(len(unary))
    for level in forest.levels:
        parent_prob = marginals[forest.parent[level]]
        joint[level] = parent_prob * conditional[level]
        marginals[level] = joint[level] + (1 - parent_prob) * marginals[level]
    return Beliefs(marginals, joint, np.logaddexp(0, upward).sum())


class ContentModel(NamedTuple):
    """A fitted CRF: the name model, parent-child couplings per node kind, and feature weights."""

    names: NameModel
    couplings: np.ndarray
    weights: np.ndarray

    def extract(self, forest: Forest) -> tuple[list[str], np.ndarray]:
        """Return each page's main text and each node's probability of being content."""
        hint, texts = forest.read(self.names)
        unary = self.weights[forest.features(hint)].sum(axis=1)
        marginals = sum_product(forest, unary, self.couplings[forest.kind]).content
        return forest.per_page(marginals >= 0.5, texts), marginals


def fit_content_model(
    forest: Forest, main_texts: Sequence[str], l2_penalty: float
) -> ContentModel:
    """Fit the CRF by maximising the log-likelihood minus `l2_penalty / 2 * ||weights||^2`."""
    labels, omitted = forest.states(main_texts)
    mentions, nodes, piece_ids = forest.mentions()
    is_omitted = np.array(
        [pair in omitted for pair in zip(nodes.tolist(), piece_ids.tolist())], bool
    )
    has_no_content = forest.below(labels) == 0
    # Skip names nested deep inside boilerplate, since they do not explain the label.
    elements = np.where(forest.kind[nodes] == RUN, forest.parent[nodes], nodes)
    grandparents = forest.parent[forest.parent[elements]]
    informative = np.flatnonzero(
        ~has_no_content[grandparents] | (grandparents == forest.root[grandparents])
    )
    is_boilerplate = (has_no_content[nodes] | is_omitted)[informative]
    name_model = fit_name_model(
        [mentions[i] for i in informative],
        is_boilerplate,
        NAME_PENALTY_SHARE * l2_penalty,
    )

    features = forest.features(forest.read(name_model).hint)
    edge_labels = (
        labels & labels[forest.parent] & (forest.parent != np.arange(len(labels)))
    )
    n_weights = features.shape[1] * CODES * WEIGHT_SETS

    def count_features(marginals: np.ndarray, joint: np.ndarray) -> np.ndarray:
        unary_counts = np.bincount(
            features.ravel(), np.repeat(marginals, features.shape[1]), n_weights
        )
        return np.concatenate(
            [np.bincount(forest.kind, joint, len(KINDS)), unary_counts]
        )

    observed = count_features(labels, edge_labels)

    def loss(params: np.ndarray) -> tuple[float, np.ndarray]:
        couplings, weights = np.split(params, [len(KINDS)])
        beliefs = sum_product(
            forest, weights[features].sum(axis=1), couplings[forest.kind]
        )
        value = (
            beliefs.log_normaliser
            - observed @ params
            + l2_penalty / 2 * (params @ params)
        )
        return (
            value,
            count_features(beliefs.content, beliefs.with_parent)
            - observed
            + l2_penalty * params,
        )

    best_params = minimise(loss, np.zeros(len(observed)), max_steps=300, tolerance=1e-5)
    return ContentModel(name_model, *np.split(best_params, [len(KINDS)]))
