"""Parse an HTML page into a sequence of leaf text blocks with ancestor and text features."""

import re
from collections import Counter
from dataclasses import dataclass, field
from functools import lru_cache
from html.parser import HTMLParser
from typing import NamedTuple

# HTML elements grouped by how they affect text flow. All other elements are treated as inline.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table tbody "
    "td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HIDDEN_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
# Maps a start tag to the open elements it implicitly closes, unless a container element is nested in between.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"tr"},
}
_CONTAINER_TAGS = frozenset("dl menu ol table ul".split())

# Page regions, identified by semantic tags and by keywords in the class, id and role attributes.
_REGION_TAGS = {
    "article": "article",
    "main": "content",
    "nav": "menu",
    "menu": "menu",
    "header": "header",
    "footer": "footer",
    "aside": "sidebar",
    "form": "form",
    "dialog": "notice",
}
_REGION_WORDS = {
    "comments": "comment comments commentlist reply replies respond responses discussion disqus feedback",
    "advert": "ad ads adv advert adverts advertisement advertising adsense sponsor sponsored promo promotion banner",
    "notice": "cookie cookies consent gdpr notice alert popup modal dialog overlay paywall disclaimer",
    "form": "form newsletter subscribe signup login search",
    "extra": "share sharing social related recommended tags byline meta pagination pager",
    "menu": "nav navbar navigation menu breadcrumb breadcrumbs toolbar",
    "sidebar": "sidebar side aside widget rail complementary",
    "footer": "footer foot bottom copyright legal contentinfo",
    "header": "header head masthead top topbar logo",
    "content": "article content main post entry story body text prose",
}
_REGION_BY_WORD = {
    word: region for region, words in _REGION_WORDS.items() for word in words.split()
}
# Keywords that typically indicate boilerplate.
_CUE_WORDS = re.compile(
    r"©|\b(?:cookies?|privacy|subscribe|newsletter|advertisement|sponsored|log in|sign in|share"
    r"|comments?|reply|wrote|says)\b"
)


class Block(NamedTuple):
    """A contiguous run of text with no block-level tag inside it."""

    text: str
    features: list[str]


@dataclass(slots=True, eq=False)
class _Element:
    """An open element with the tags and regions (outermost first) inherited from its ancestors."""

    tag: str
    tags: frozenset[str] = frozenset()
    regions: tuple[str, ...] = ()
    is_shown: bool = True
    outer_block: "_Element | None" = None

    @property
    def block(self) -> "_Element":
        return self if self.tag in _BLOCK_TAGS else self.outer_block


@dataclass(slots=True)
class _TextRun:
    element: _Element
    parts: list[str] = field(default_factory=list)
    link_chars: int = 0


@lru_cache(maxsize=4096)
def _detect_region(tag: str, names: str) -> str | None:
    """Infer an element's page region, ignoring names like ``has-sidebar`` that describe something else."""
    filtered_names = re.sub(r"\b(?:has|with|no|tag|category)[-_]\S*", "", names)
    matched_regions = {
        _REGION_BY_WORD.get(word.lower())
        for word in re.findall("[A-Z]?[a-z]+|[A-Z]+", filtered_names)
    }
    region = next(
        (region for region in _REGION_WORDS if region in matched_regions), None
    )
    return _REGION_TAGS.get(tag, region) if region in (None, "content") else region


class _BlockParser(HTMLParser):
    """Tracks open elements and collects visible text runs, tolerating missing and unmatched end tags."""

    def __init__(self) -> None:
        super().__init__()
        self.open = [_Element("html")]
        self.depths: dict[str, list[int]] = {}
        self.runs: list[_TextRun] = []
        self.in_run = False
        self.title = ""

    def _innermost(self, tags: frozenset[str] | set[str]) -> int:
        return max(
            (depths[-1] for tag in tags if (depths := self.depths.get(tag))), default=0
        )

    def _close_from(self, depth: int) -> None:
        while depth and len(self.open) > depth:
            closed = self.open.pop()
            self.depths[closed.tag].pop()
            self.in_run &= closed.tag not in _BLOCK_TAGS

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS and self.open[-1].tags.isdisjoint(_HIDDEN_TAGS):
            self.in_run = False
            self._close_from(self._innermost({"p"}))
            if tag in _IMPLIED_END_TAGS and self._innermost(
                _IMPLIED_END_TAGS[tag]
            ) > self._innermost(_CONTAINER_TAGS):
                self._close_from(self._innermost(_IMPLIED_END_TAGS[tag]))
        if tag == "br":
            self.handle_data(" ")
        if tag in _VOID_TAGS or tag in ("html", "head", "body"):
            return
        parent = self.open[-1]
        attributes = {name: value or "" for name, value in attrs}
        region = _detect_region(
            tag, " ".join(attributes.get(name, "") for name in ("class", "id", "role"))
        )
        is_hidden = "hidden" in attributes or "display:none" in attributes.get(
            "style", ""
        ).replace(" ", "")
        element = _Element(
            tag,
            (
                parent.tags | {tag}
                if tag in _BLOCK_TAGS or tag in _HIDDEN_TAGS or tag == "a"
                else parent.tags
            ),
            (
                (*(other for other in parent.regions if other != region), region)
                if region
                else parent.regions
            ),
            parent.is_shown and tag not in _HIDDEN_TAGS and not is_hidden,
            parent.block,
        )
        self.depths.setdefault(tag, []).append(len(self.open))
        self.open.append(element)

    def handle_endtag(self, tag: str) -> None:
        depth = self._innermost({tag})
        # An inline end tag does not close block elements that were opened inside it.
        if (
            tag in _BLOCK_TAGS
            or tag in _HIDDEN_TAGS
            or self.open[depth].block is self.open[-1].block
        ):
            self._close_from(depth)
        self.in_run &= tag not in _BLOCK_TAGS or not self.open[-1].is_shown

    def handle_data(self, data: str) -> None:
        element = self.open[-1]
        if element.tag == "title" and not self.title:
            self.title = " ".join(data.split())
        if element.is_shown and (self.in_run or not data.isspace()):
            if not self.in_run:
                self.runs.append(_TextRun(element.block))
                self.in_run = True
            self.runs[-1].parts.append(data)
            self.runs[-1].link_chars += len(data.strip()) * ("a" in element.tags)

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Parse ``<![...]>`` as a comment, as browsers do. The base class may raise on it."""
        return self.parse_bogus_comment(start, report)


def parse_blocks(html: str) -> list[Block]:
    """Return the visible blocks in document order, with character references decoded and whitespace collapsed."""
    parser = _BlockParser()
    # A decimal character reference with thousands of digits is invalid and exceeds Python's int conversion limit.
    parser.feed(re.sub(r"&#[0-9]{100,};?", "�", html))
    parser.close()
    runs = [
        (text, run)
        for run in parser.runs
        if (text := " ".join("".join(run.parts).split()))
    ]

    non_link_chars = Counter()
    for text, run in runs:
        non_link_chars[run.element.outer_block] += max(len(text) - run.link_chars, 0)
    max_non_link_chars = max(non_link_chars.values(), default=0) or 1
    page_regions = {region for _, run in runs for region in run.element.regions}
    main_region = next(
        (region for region in ("article", "content") if region in page_regions), None
    )
    headline = next(
        (
            run.element
            for text, run in runs
            if run.element.tag == "h1" and text in parser.title
        ),
        None,
    )

    blocks, previous = [], None
    for text, run in runs:
        element = run.element
        nearest_region = element.regions[-1] if element.regions else None
        link_density_bucket = min(-(-3 * run.link_chars // len(text)), 3)
        features = [
            *(f"within {tag}" for tag in element.tags),
            *(f"region {region}" for region in element.regions),
            f"tag {element.tag}",
            f"nearest {nearest_region}",
            f"tag {element.tag} nearest {nearest_region}",
            f"innermost {element.regions[-2:]}",
            f"best {main_region} {main_region in element.regions}",
            f"words {min((text.count(' ') + 1).bit_length(), 7)}",
            f"links {link_density_bucket}",
            f"sentence {text[-1] in '.!?'}",
            f"cue {len(text) < 200 and bool(_CUE_WORDS.search(text.lower()))}",
            f"titled {element.tag[0] == 'h' and parser.title.startswith(text)}",
            f"siblings {4 * non_link_chars[element.outer_block] // max_non_link_chars}",
            f"continues {previous is not None and previous.outer_block is element.outer_block}",
            f"by headline {headline is not None and headline.outer_block is element.outer_block}",
        ]
        blocks.append(Block(text, features))
        previous = element
    return blocks
