"""Main text extraction from web pages by wrapper induction.

A host's pages are aligned incrementally with a growing template by simple tree matching (Yang,
1991; Zhai and Liu, 2005). Text that nearly all pages have in the same slot is template text. Text
that varies is content, and the article is the subtree containing most of it. Menus, adverts and
comments vary too, so slots that are marked as boilerplate or consist of links are excluded.

To limit skew, each host's pages are partitioned into cohorts of bounded size. The first pass aligns
each cohort and emits observations of which articles have which text in which slot. These are
aggregated per host, counting duplicate articles once. The second pass replicates the host's
template to each of its cohorts and extracts the articles.
"""

from collections import Counter
from collections.abc import Container, Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from faunaflow.llm.dom import HEADING_TAGS, Node, parse_page
from faunaflow.llm.texts import sanitize_text
from faunaflow.operators.joins import join_lookup
from faunaflow.sources.scratch import materialize

COHORT_PAGES = 48
COHORT_BYTES = 8 << 20

# Tags, and keywords in a class, id or role attribute, that indicate boilerplate.
_BOILERPLATE_TAGS = {"aside", "dialog", "footer", "form", "header", "menu", "nav"}
_COMMENT_HINTS = {
    "comment",
    "comments",
    "discussion",
    "disqus",
    "replies",
    "reply",
    "responses",
}
_BOILERPLATE_HINTS = _COMMENT_HINTS | set(
    """ad ads advert advertisement adverts banner breadcrumb breadcrumbs complementary consent
    contentinfo cookie cookies copyright footer header masthead menu modal nav navbar navigation
    newsletter notice pagination popup promo related share sharing sidebar signup social sponsor
    sponsored subscribe widget""".split()
)
_LAYOUT_TAGS = {
    "center",
    "div",
    "form",
    "main",
    "section",
    "table",
    "tbody",
    "td",
    "tr",
}
_PROSE_TAGS = HEADING_TAGS | {"blockquote", "p", "pre"}

# Template text must occur in this many articles, and in this fraction of those that have its
# container element (`box`).
_TEMPLATE_ARTICLES, _TEMPLATE_SHARE = 3, 0.9
_MAIN_SHARE = 0.6
_LINK_SHARE = 0.8
_COPY_SHARE = 0.6
# Children of a slot beyond this limit are treated as repeats, which bounds the cost of matching.
_MAX_CHILDREN = 48
_OBSERVATIONS_SCHEMA = pa.schema(
    {"host": pa.string()} | dict.fromkeys(("box", "entry", "article"), pa.int64())
)
# Sentinel entry recording that a container is present; all other entries are hashes of its texts.
_PRESENT = 0


def extract_main_text(pages: DataFrame, cohort_pages: int = COHORT_PAGES) -> DataFrame:
    """Return (page_id, url, text) for each (page_id, url, html) row, with blank lines between blocks.

    Null or empty pages yield empty text, and long pages are never truncated. A page whose URL is
    null or has no host is processed on its own, using only its markup and the amount of text.
    Duplicate pages count once in the alignment, but every input row is returned regardless of its
    id. Other columns are ignored, and empty input yields no rows.
    """
    host = F.regexp_extract(
        sanitize_text("url"), r"^(?:[\w+.-]+:)?//(?:[^/?#@]*@)?([^/?#:]*)", 1
    )
    rows = pages.select(
        F.col("page_id").cast("long"),
        "url",
        sanitize_text("html").alias("html"),
        F.lower(host).alias("host"),
    )
    required_cohorts = F.greatest(
        F.count("*") / cohort_pages, F.sum(F.octet_length("html")) / COHORT_BYTES
    )
    large_hosts = (
        rows.groupBy("host")
        .agg(F.ceil(required_cohorts).alias("cohorts"))
        .filter("cohorts > 1")
    )
    large_hosts, cohort_count = materialize(large_hosts), F.coalesce(
        "cohorts", F.lit(1)
    )
    cohort = F.pmod(F.xxhash64("page_id", "url", "html"), cohort_count)

    def partition_by_cohort() -> DataFrame:
        """Repartition by host and cohort. Both passes use this plan, so Spark reuses the shuffle."""
        joined_df = join_lookup(rows, large_hosts, ["host"])
        return joined_df.select(*rows.columns, cohort.alias("cohort")).repartition(
            "host", "cohort"
        )

    observations = (
        partition_by_cohort()
        .groupBy("host", "cohort")
        .applyInArrow(
            _collect_cohort_observations,
            "host string, box bigint, entry bigint, article bigint",
        )
    )
    templates = join_lookup(
        _infer_host_templates(observations), large_hosts, ["host"]
    ).select(
        "host",
        "box",
        "entry",
        F.explode(F.sequence(F.lit(0), cohort_count - 1)).alias("cohort"),
    )
    # Duplicate rows share a cohort, which is loaded whole, so collapse them to one row and a count.
    deduplicated_df = (
        partition_by_cohort()
        .groupBy("host", "cohort", "page_id", "url", "html")
        .count()
    )
    return (
        deduplicated_df.groupBy("host", "cohort")
        .cogroup(templates.groupBy("host", "cohort"))
        .applyInArrow(
            _extract_cohort, "page_id bigint, url string, count bigint, text string"
        )
        .withColumn("copy", F.explode(F.sequence(F.lit(1), "count")))
        .select("page_id", "url", "text")
    )


def extract_host_texts(pages: Sequence[str]) -> dict[str, str]:
    """Return the main text of each page from a single host, keyed by its HTML."""
    page_template = _PageTemplate(_parse_distinct_pages(pages))
    article_counts = Counter(
        (box, entry) for box, entry, _ in page_template.sightings()
    )
    return page_template.texts(
        {
            (box, entry)
            for (box, entry), count in article_counts.items()
            if count
            >= max(_TEMPLATE_ARTICLES, _TEMPLATE_SHARE * article_counts[box, _PRESENT])
        }
    )


def _infer_host_templates(observations: DataFrame) -> DataFrame:
    """Return template (host, box, entry) rows, applying the `extract_host_texts` rule per host."""
    presence_count = F.when(F.col("entry") == _PRESENT, F.col("articles"))
    articles_with_box = F.max(presence_count).over(Window.partitionBy("host", "box"))
    return (
        observations.groupBy("host", "box", "entry")
        .agg(F.count_distinct("article").alias("articles"))
        .filter(F.col("articles") >= _TEMPLATE_ARTICLES)
        .withColumn("with_box", articles_with_box)
        .filter(F.col("articles") >= _TEMPLATE_SHARE * F.col("with_box"))
        .select("host", "box", "entry")
    )


@dataclass(eq=False)
class Slot:
    """A template node, with text statistics for the page nodes aligned to it."""

    label: str
    children: list["Slot"] = field(default_factory=list)
    texts: Counter = field(default_factory=Counter)
    varying: int = 0
    constant: int = 0


def match_trees(slot: Slot, node: Node) -> tuple[int, tuple]:
    """Return the weight and pairs of the best top-down matching that preserves sibling order.

    A pair has weight 1, or 3 if the node's text has already occurred in the slot. Matched children
    are returned as (slot, node, descendant pairs).
    """
    root_weight = 3 if node.text in slot.texts else 1
    if not (slot.children and node.children):
        return root_weight, ()
    best = [(0, ())] * (len(slot.children) + 1)
    for child in node.children:
        diagonal = best[0]
        for column, candidate in enumerate(slot.children, 1):
            above, left = best[column], best[column - 1]
            choice = above if above[0] > left[0] else left
            if candidate.label == child.label:
                weight, pairs = match_trees(candidate, child)
                if diagonal[0] + weight > choice[0]:
                    choice = diagonal[0] + weight, (
                        *diagonal[1],
                        (candidate, child, pairs),
                    )
            best[column], diagonal = choice, above
    return root_weight + best[-1][0], best[-1][1]


class _PageTemplate:
    """A template induced from a set of pages, tracking each node's slot and content length."""

    def __init__(self, trees: dict[str, Node]):
        self._trees = trees
        self._slots: dict[Node, Slot] = {}
        self._content: dict[Node, int] = {}
        self._template: set[tuple[Slot, str]] = set()
        self._compared: set[Node] = set()
        root = Slot("body")
        for tree in trees.values():
            self._merge(root, tree, match_trees(root, tree)[1])
            slot_texts = {(self._slots[node], node.text) for node in tree.walk()}
            for slot, text in slot_texts:
                if text:
                    slot.texts[text] += 1

    def sightings(self) -> set[tuple[int, int, int]]:
        """Return (box, entry, article) hashes for the texts and containers of all pages."""
        observations = set()
        for html, tree in self._trees.items():
            single_page = _PageTemplate({html: tree})
            article = single_page._fingerprint(tree)
            for _, box, entry in self._entries(tree, single_page._content):
                observations.update([(box, entry, article), (box, _PRESENT, article)])
        return observations

    def texts(self, template: Container[tuple[int, int]]) -> dict[str, str]:
        """Return the main text of each page, given the host's template (box, entry) pairs."""
        lengths = {tree: _text_length(tree) for tree in self._trees.values()}
        for tree, length in lengths.items():
            for leaf, box, entry in self._entries(
                tree, set(_iter_content_nodes(tree, length))
            ):
                if (box, entry) in template:
                    self._template.add((self._slots[leaf], leaf.text))
                if (box, _PRESENT) in template:
                    self._compared.add(leaf)
        for tree, length in lengths.items():
            self._weigh(tree, length)
        return {
            html: "\n\n".join(self._article(tree)) for html, tree in self._trees.items()
        }

    def _entries(
        self, tree: Node, content_nodes: Container[Node]
    ) -> Iterator[tuple[Node, int, int]]:
        """Yield (leaf, box, entry) for a page's content leaves and h1 headings.

        `box` is a hash of the container's path: each label with its rank among same-label
        siblings. Template ranks are stable when some pages lack a container, and page ranks are
        stable when cohorts have different templates, so each leaf is emitted under both paths.
        """
        stack = [(tree, _hash_text(tree.label), _hash_text(tree.label))]
        while stack:
            parent, template_path, page_path = stack.pop()
            slot_ranks = _sibling_ranks(self._slots[parent].children)
            for node, rank in _sibling_ranks(parent.children).items():
                if node not in content_nodes and not _contains_tag(node, {"h1"}):
                    continue
                if node.text:
                    entry = _hash_text(f"{node.label} {node.text}")
                    yield from (
                        (node, box, entry) for box in {template_path, page_path}
                    )
                else:
                    slot_path = _hash_text(
                        f"{node.label} {slot_ranks.get(self._slots[node])}",
                        template_path,
                    )
                    stack.append(
                        (node, slot_path, _hash_text(f"{node.label} {rank}", page_path))
                    )

    def _fingerprint(self, tree: Node) -> int:
        """Return a hash shared by duplicates of an article. Call on a single-page template."""
        self._weigh(tree, _text_length(tree))
        region = self._main_region(tree)
        leaves, region_leaves = self._leaves(tree), self._leaves(region)
        headlines = [node for node in leaves if node.tag == "h1"]
        if region.tag == "article" or (headlines and headlines[-1] in region_leaves):
            leaves = region_leaves
        return _hash_text("\n".join(node.text for node in leaves))

    def _leaves(self, region: Node) -> list[Node]:
        return [node for node in region.walk() if node.text and node in self._content]

    def _is_template(self, node: Node) -> bool:
        return (self._slots[node], node.text) in self._template

    def _article(self, tree: Node) -> list[str]:
        """Return the article's text blocks, including a headline that precedes them."""
        region = self._main_region(tree)
        slot = self._slots[region]
        # A mostly constant article indicates duplicate pages rather than template text.
        is_duplicate = slot.constant > _COPY_SHARE * (slot.constant + slot.varying)
        keep_all = is_duplicate and (region.tag == "article" or not slot.varying)
        leaves = [
            node
            for node in self._leaves(region)
            if keep_all or not self._is_template(node)
        ]
        if leaves and all(node.tag != "h1" for node in leaves):
            leaves = self._headlines(tree, region, before=leaves[0])[-1:] + leaves
        return [node.text for node in leaves]

    def _merge(self, slot: Slot, node: Node, pairs: tuple) -> None:
        """Merge a node into a slot. Unmatched children reuse a same-label slot or get a new one."""
        self._slots[node] = slot
        if not node.children:
            return
        matched = {
            child: (child_slot, child_pairs) for child_slot, child, child_pairs in pairs
        }
        slots_by_label = {child_slot.label: child_slot for child_slot in slot.children}
        insert_index = 0
        for child in node.children:
            child_slot, child_pairs = matched.get(child) or (
                slots_by_label.get(child.label),
                None,
            )
            if child_slot:
                slots_by_label[child.label] = child_slot
                insert_index = (
                    slot.children.index(child_slot) + 1
                    if child in matched
                    else insert_index
                )
            elif len(slot.children) < _MAX_CHILDREN:
                slot.children.insert(insert_index, child_slot := Slot(child.label))
                insert_index += 1
            else:
                child_slot = slots_by_label[child.label] = Slot(child.label)
            self._merge(
                child_slot,
                child,
                (
                    match_trees(child_slot, child)[1]
                    if child_pairs is None
                    else child_pairs
                ),
            )

    def _weigh(self, node: Node, page_length: int) -> tuple[int, int]:
        """Count a subtree's varying and constant characters. Boilerplate nodes are not recorded."""
        if _is_boilerplate(node, page_length):
            return 0, 0
        slot = self._slots[node]
        varying, constant = len(node.text), 0
        if self._is_template(node):
            varying, constant = constant, varying
        for child in node.children:
            child_counts = self._weigh(child, page_length)
            varying = varying + child_counts[0]
            constant = constant + child_counts[1]
        self._content[node] = varying
        slot.varying += varying
        slot.constant += constant
        return varying, constant

    def _main_region(self, tree: Node) -> Node:
        articles = [
            node
            for node in tree.walk()
            if node.tag == "article" and node in self._content
        ]
        if articles:
            best = max(
                articles,
                key=lambda node: (_contains_tag(node, {"h1"}), self._content[node]),
            )
            if (
                _contains_tag(best, {"h1"})
                or 3 * self._content[best] >= self._content[tree]
            ):
                return best
        region = tree
        while child := self._main_child(region):
            region = child
        return region

    def _main_child(self, node: Node) -> Node | None:
        """Return the child container with most of the varying text, unless siblings continue it."""
        children = [child for child in node.children if self._content.get(child)]
        if not children:
            return None
        best = max(children, key=lambda child: self._slots[child].varying)
        # Exclude slots that are only used by pages with a different layout.
        child_slots = {self._slots[child] for child in node.children}
        is_dominant = self._slots[best].varying >= _MAIN_SHARE * sum(
            slot.varying for slot in child_slots
        )
        continues_in_sibling = any(
            sibling.tag in _PROSE_TAGS - {"h1"}
            or self._slots[sibling] is self._slots[best]
            or sibling.label == best.label not in ("div", "td", "tr")
            for sibling in children
            if sibling is not best
        )
        is_container = best.tag in _LAYOUT_TAGS and best.children
        return (
            best if is_container and is_dominant and not continues_in_sibling else None
        )

    def _headlines(self, tree: Node, region: Node, before: Node) -> list[Node]:
        """Return the h1 headings preceding `before` that are in the region or vary across pages."""
        headlines, in_region = [], False
        for node in tree.walk():
            if node is before:
                break
            in_region = in_region or node is region is not tree
            slot = self._slots[node]
            is_evaluated = node in self._compared or node in self._content
            is_page_specific = (
                in_region
                or len(slot.texts) > 1
                or (is_evaluated and not self._is_template(node))
            )
            if node.tag == "h1" and node.text and is_page_specific:
                headlines.append(node)
        return headlines


def _parse_distinct_pages(pages: Iterable[str]) -> dict[str, Node]:
    # Sorting smallest first keeps the template small and the result independent of row order.
    return {
        html: parse_page(html) for html in sorted(set(pages), key=lambda h: (len(h), h))
    }


def _hash_text(text: str, seed: int = 0) -> int:
    return xxh3_64_intdigest(text.encode(errors="surrogatepass"), seed) >> 1


def _sibling_ranks(siblings: Sequence[Node | Slot]) -> dict[Node | Slot, int]:
    ranks, label_counts = {}, {}
    for sibling in siblings:
        ranks[sibling] = label_counts[sibling.label] = (
            label_counts.get(sibling.label, 0) + 1
        )
    return ranks


def _text_length(node: Node) -> int:
    return sum(len(leaf.text) for leaf in node.walk())


def _contains_tag(node: Node, tags: set[str]) -> bool:
    return any(descendant.tag in tags for descendant in node.walk())


def _is_boilerplate(node: Node, page_length: int) -> bool:
    """Check for boilerplate markup that does not wrap the article, or a link-heavy list or div."""
    if node.tag in _BOILERPLATE_TAGS or not _BOILERPLATE_HINTS.isdisjoint(node.hints):
        article_tags = (
            {"h1", "main", "article"}
            if _COMMENT_HINTS.isdisjoint(node.hints)
            else {"h1"}
        )
        return not (
            _contains_tag(node, article_tags) and 2 * _text_length(node) > page_length
        )
    if node.tag not in ("div", "ol", "ul"):
        return False
    return sum(leaf.linked - _LINK_SHARE * len(leaf.text) for leaf in node.walk()) > 0


def _iter_content_nodes(node: Node, page_length: int) -> Iterator[Node]:
    if not _is_boilerplate(node, page_length):
        yield node
        for child in node.children:
            yield from _iter_content_nodes(child, page_length)


def _collect_cohort_observations(
    key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    pages = {html for batch in batches for html in batch["html"].to_pylist()}
    if (host := key[0].as_py()) and (
        observations := sorted(_PageTemplate(_parse_distinct_pages(pages)).sightings())
    ):
        yield pa.record_batch(
            [[host] * len(observations), *zip(*observations)],
            schema=_OBSERVATIONS_SCHEMA,
        )


def _extract_cohort(
    key: tuple[pa.Scalar, ...], rows: pa.Table, entries: pa.Table
) -> pa.Table:
    template = set(zip(entries["box"].to_pylist(), entries["entry"].to_pylist()))
    pages, texts = rows["html"].to_pylist(), {}
    for page_group in [pages] if key[0].as_py() else batched(set(pages), 1):
        texts |= _PageTemplate(_parse_distinct_pages(page_group)).texts(template)
    extracted = pa.array([texts[html] for html in pages], pa.string())
    return rows.select(["page_id", "url", "count"]).append_column("text", extracted)
