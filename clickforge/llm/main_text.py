"""Extract the main text of web pages with a tree-structured graphical model.

Every element and every run of text of a page is a node that is main text or
not.  A node has a potential from what it is: tag, names, length, share of
links.  Parent and child have a potential for being of one kind.  One pass up
the tree and one down give the exact probability of each node, so a paragraph
is judged with its surroundings and these with their contents.

Both potentials are trained on labelled pages: those that mark their article,
and a few made-up ones below that show where menus, notices, adverts and
comments may hide.  A part of an article whose name suggests that it stands
beside the text has no label, so the names are weighed by the made-up pages.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from clickforge.sources.tables import read_table

#: Pages of the input that the model is trained on at most.
SAMPLE_PAGES = 200
#: Log-potentials of a child being of its parent's kind, before training.
TIES = {"tie element": 2.0, "tie text": 3.5}

# Elements whose text is never shown as text.
HIDDEN = "script style title noscript template textarea select svg iframe object"
# Elements that run on within a line of text.
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span "
                   "strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base col embed hr img input link meta param source track".split())
# Elements that end an open element of the same group.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
          "th": {"td", "th"}, "option": {"option"}}
# Tags, and words in class, id and role, that name parts beside the main text.
SIDE_TAGS = frozenset("nav footer aside form button menu dialog header".split())
SIDE_NAMES = frozenset("""ad ads advert advertisement sponsor sponsored promo banner nav navigation navbar menu
breadcrumb breadcrumbs header masthead footer sidebar side aside widget related recommended share social follow
subscribe newsletter signup login search form cookie cookies consent notice alert popup modal overlay comment comments
discussion respond reply replies disqus pagination pager tags toolbar legal copyright complementary contentinfo
""".split())
MAIN_TAGS = frozenset(("article", "main"))
MAIN_NAMES = frozenset("article content main story post entry body text".split())

_TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(?P<raw>{HIDDEN.replace(' ', '|')})\b.*?(?:</(?P=raw)\s*>|\Z)|<[!?][^>]*>"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>"
    r"|<(?P<end2>/?)(?P<tag2>[a-z][^\s/>]*)[^>]*(?:>|\Z)|(?P<text>[^<]+|<)", re.I | re.S)
_NAMES = re.compile(r"""(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_WORD = re.compile(r"[a-z]+")
_HEADING = re.compile(r"h[1-6]")
_LABEL = re.compile(r"data-main=(\w+)")

# Made up for training: data-main marks which parts are main text.
EXAMPLES = tuple(
    page for box in ("article", "main", "div class=content", "div") for part in ("section", "div")
    for short, line in (("Short words", "A line of some words, as long as a sentence may be, with a stop."),
                        ("One", "Two more lines. They say little, but they say it in full sentences."))
    for page in (
        f"<body><header class=top><p>{short}</p></header><nav class=menu><ul><li><a href=/>{short}</a>"
        f"<li><a href=/a>{short}</a></ul></nav><div class=notice><p>{line}</p></div>"
        f"<{box} data-main=yes><h1>{short}</h1><p>{line}</p><aside data-main=no><p>{line}</p></aside>"
        f"<section><h2>{short}</h2><p>{line} {line}</p></section><ul><li>{line}<li>{short}</ul>"
        f"<p><a href=/a>{short}</a></p><p>{line} <span class=ad data-main=no>{line}</span> {line}</p>"
        f"<p><a href=/b>{line}</a></p><p><span class=ad data-main=no>{short}</span></p>"
        f"<blockquote>{line}</blockquote><div class=ad data-main=no><p>{line}</p></div>"
        f"<form data-main=no><p>{short}</p></form><p>{short}.</p>"
        f"<{part} class=comments data-main=no><h3>{short}</h3><div class=comment><p>{line}</p></div>"
        f"<ul><li><p>{line}</p></ul></{part}></{box}><div class=sidebar><h3>{short}</h3><p>{line}</p></div>"
        f"<{part} id=comments><h2>{short}</h2><p>{line}</p><p>{line} {line}</p><p>{line}</p></{part}>"
        f"<footer><p>{line}</p></footer></body>",
        f"<body data-main=yes><{part} class=notice data-main=no>{line}</{part}><h2>{short}</h2><p>{line}</p>"
        f"<p>{line} {line}</p>{line}<{part} class=comments data-main=no><p>{line}</p></{part}></body>"))


@dataclass(slots=True)
class Node:
    """An element, or a run of text inside one.

    A run's pieces are text, or the number of a run that an inline element with
    a name of its own, such as an advert, puts between them.
    """

    parent: int
    features: list[str]
    text: list[str | int] | None = None
    linked: int = 0
    label: bool | None = None
    tag: str = ""
    own: str = ""


def _names(attributes: str | None) -> list[str]:
    return _WORD.findall(" ".join("".join(x) for x in _NAMES.findall(attributes)).lower()) if attributes else []


def _label(parent: bool | None, tag: str, named_side: bool, attributes: str) -> bool | None:
    """Whether an element of a training page is main text; None if the page doesn't tell."""
    mark = _LABEL.search(attributes)
    if mark:
        return mark[1] == "yes"
    if tag == "article" or tag in SIDE_TAGS:
        return tag == "article"
    return None if parent and named_side else parent


def _line(pieces: Iterable[str]) -> str:
    return " ".join(unescape("".join(pieces)).split())


def parse(html: str, labelled: bool = False) -> list[Node]:
    """The nodes of a page, parents before children, texts in page order.

    Broken markup is read as browsers do: paragraphs and list items end where
    the next block begins, stray end tags are ignored, and missing ones are
    added at the end.
    """
    nodes = [Node(-1, ["root"], label=False)]
    open_elements = [0]
    run: Node | None = None
    inset: Node | None = None  # the run of a named inline element, open at ``inset_depth`` elements of its tag
    inset_tag, inset_depth = "", 0
    in_link = False

    def start_run(parent: int, tag: str = "") -> Node:
        nodes.append(Node(parent, [], [], label=nodes[parent].label, tag=tag))
        return nodes[-1]

    for token in _TOKEN.finditer(html):
        text = token["text"]
        if text is not None:
            if run is None:
                if text.isspace():
                    continue
                run = start_run(open_elements[-1])
            into = inset or run
            into.text.append(text)
            if in_link:
                into.linked += len(text)
            continue
        tag = (token["tag"] or token["tag2"] or "").lower()
        if not tag:
            continue
        ends = bool(token["end"] or token["end2"])
        if tag == "br":
            if run is not None:
                (inset or run).text.append(" ")
            continue
        if tag in INLINE:
            if tag == "a":
                in_link = not ends
            if inset is not None:
                inset_depth += (tag == inset_tag) * (-1 if ends else 1)
                if not inset_depth:
                    inset = None
            elif not ends and tag != "wbr" and not SIDE_NAMES.isdisjoint(_names(token["attributes"])):
                run = run or start_run(open_elements[-1])
                run.text.append(len(nodes) + 1)
                parent = nodes[open_elements[-1]].label
                nodes.append(Node(open_elements[-1], ["tag=inline", "side"], tag=tag,
                                  label=_label(parent, tag, True, token["attributes"]) if labelled else None))
                inset, inset_tag, inset_depth = start_run(len(nodes) - 1, "inset"), tag, 1
            continue
        run, inset, in_link = None, None, False
        if tag in VOID:
            continue
        if ends:
            for depth in range(len(open_elements) - 1, 0, -1):
                if nodes[open_elements[depth]].tag == tag:
                    del open_elements[depth:]
                    break
            continue
        if nodes[open_elements[-1]].tag == "p" or nodes[open_elements[-1]].tag in CLOSES.get(tag, ()):
            open_elements.pop()
            if nodes[open_elements[-1]].tag in CLOSES.get(tag, ()):
                open_elements.pop()
        attributes = token["attributes"] or ""
        features = ["tag=" + ("h" if _HEADING.fullmatch(tag) else tag)]
        names = _names(attributes)
        if tag in SIDE_TAGS or not SIDE_NAMES.isdisjoint(names):
            features.append("side")
        elif tag in MAIN_TAGS or not MAIN_NAMES.isdisjoint(names):
            features.append("main")
        parent = nodes[open_elements[-1]]
        if "main" not in features and tag != "body" and not {"side", "beside"}.isdisjoint(parent.features):
            features.append("beside")
        node = Node(open_elements[-1], features, tag=tag)
        if labelled:
            node.label = _label(parent.label, tag, "side" in features, attributes)
        open_elements.append(len(nodes))
        nodes.append(node)
    for node in nodes:
        if node.text is not None:
            node.own = own = _line(piece for piece in node.text if isinstance(piece, str))
            if own:
                words = own.count(" ") + 1
                node.features = [f"words={min(words.bit_length(), 6)}", f"links={round(3 * node.linked / len(own))}",
                                 "stop" if own[-1] in ".!?:\"" else "no stop"]
                if not {"side", "beside"}.isdisjoint(nodes[node.parent].features):
                    node.features.append("beside")
    return nodes


def marginals(nodes: list[Node], weights: dict[str, float], alike: list[float] | None = None) -> list[float]:
    """Probability of each node being main text, by message passing up and down the tree.

    With two kinds a message is one ratio.  ``alike`` receives the probability
    of each node but the root being of its parent's kind.
    """
    element, text = (math.exp(weights.get(tie, start)) for tie, start in TIES.items())
    ties = [element if node.text is None else text for node in nodes]
    own = [math.exp(max(-30.0, min(30.0, sum([weights.get(f, 0.0) for f in node.features])))) for node in nodes]
    up = [1.0] * len(nodes)
    for i in range(len(nodes) - 1, 0, -1):
        r, tie = own[i], ties[i]
        up[i] = message = (1 + tie * r) / (tie + r)
        parent = nodes[i].parent
        own[parent] = min(max(own[parent] * message, 1e-100), 1e100)
    for i in range(1, len(nodes)):
        r, tie = own[nodes[i].parent] / up[i], ties[i]
        if alike is not None:
            same = tie * (r * own[i] + 1)
            alike.append(same / (same + r + own[i]))
        own[i] = min(max(own[i] * (1 + tie * r) / (tie + r), 1e-100), 1e100)
    return [r / (1 + r) for r in own]


def fit(pages: list[str], steps: int = 60) -> dict[str, float]:
    """Train the weights of all potentials on labelled pages, with the full model in the loop.

    Every second page is learnt without its strongest hint, the element that
    marks the article, so that pages that mark none are read as well.
    """
    trees = [parse(html, labelled=True) for html in [*EXAMPLES, *pages]]
    for tree in trees[::2]:
        for node in tree:
            if "main" in node.features:
                node.features = [f for f in node.features if f not in ("main", "tag=article", "tag=main")]
    weights: dict[str, float] = defaultdict(float, TIES)
    grown: dict[str, float] = defaultdict(lambda: 1e-6)
    for _ in range(steps):
        slope: dict[str, float] = defaultdict(float)
        for tree in trees:
            alike: list[float] = []
            for node, p, same in zip(tree[1:], marginals(tree, weights, alike)[1:], alike):
                if node.label is None:
                    continue
                for f in node.features:
                    slope[f] += p - node.label
                if tree[node.parent].label is not None:
                    slope["tie element" if node.text is None else "tie text"] += same - (
                        node.label == tree[node.parent].label)
        for f, s in slope.items():
            s += 0.01 * weights[f]
            grown[f] += s * s
            weights[f] -= s / math.sqrt(grown[f])
    return dict(weights)


def main_text(html: str | None, weights: dict[str, float]) -> str:
    """The main text of a page, one line per block; empty if there is none."""
    if not html:
        return ""
    nodes = parse(html)
    main = [p >= 0.5 for p in marginals(nodes, weights)]
    lines = []
    for node, kept in zip(nodes, main):
        if node.text is None or node.tag == "inset":
            continue
        if len(node.text) > 1 and any(isinstance(piece, int) for piece in node.text):
            lines.append(_line("".join(nodes[piece].text) if isinstance(piece, int) else piece
                               for piece in node.text if (main[piece] if isinstance(piece, int) else kept)))
        elif kept:
            lines.append(node.own)
    return "\n".join(filter(None, lines))


def train(pages: DataFrame, sample: int = SAMPLE_PAGES) -> dict[str, float]:
    """Fit on at most ``sample`` pages that mark their article, drawn by a hash of the page."""
    marked = pages.select("html").filter(F.col("html").contains("<article") & (F.length("html") < 20_000))
    return fit([row.html for row in marked.orderBy(F.xxhash64("html")).limit(sample).collect()])


def extract(pages: DataFrame, weights: dict[str, float]) -> DataFrame:
    """Add ``text`` to ``pages``, in place of a column of this name.

    A null or empty ``html``, and a page without main text, give an empty text.
    """
    pages = pages.drop("text")
    place, names = pages.columns.index("html"), [*pages.columns, "text"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.slice(start, 500)
                texts = [main_text(html.as_py(), weights) for html in part.column(place)]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], names=names)

    return pages.mapInArrow(read, StructType([*pages.schema.fields, StructField("text", StringType())]))


def run_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    pages = read_table(spark, folder, "pages", ["page_id", "url", "html"])
    found = extract(pages, train(pages))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
