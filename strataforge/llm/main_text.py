"""The main text of web pages, by text density.

A streaming parser turns a page into lines (one per block of text) with the
number of tags around them. Lines with much text per tag, after smoothing over
their neighbours, mark the content; the smallest page section that holds all of
them gives the text, with the headings and paragraphs next to it. Parts that are marked as something else, such as menus, are left out
unless they hold the content.
"""

from __future__ import annotations

import re
from collections import defaultdict
from functools import lru_cache
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from strataforge.llm.words import slices

#: Elements that end a line of text.
BLOCKS = frozenset("""address article aside blockquote body dd details dialog div dl dt fieldset figcaption figure footer form
h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol option p pre section summary table tbody tfoot thead tr ul""".split())
#: Elements that can hold the content of a page.
SECTIONS = frozenset("html body main article section div table tbody td center".split())
#: Elements that never hold it.
DROPPED = frozenset("""head title script style noscript template nav aside footer menu iframe object svg math canvas audio video
select button textarea label legend dialog""".split())
#: Elements of a page's head. Any other one ends it.
IN_HEAD = frozenset("head title base basefont bgsound link meta noscript script style template".split())
#: Words in a class, id or role that hint at other parts of a page.
MARKS = frozenset("""ad ads adv advert adverts advertisement advertising adsense sponsor sponsored promo promotion banner
nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar sidebar sidebars rail complementary widget widgets
footer foot colophon contentinfo masthead header topbar cookie cookies consent gdpr notice notices alert popup modal overlay
comment comments disqus respond reply replies share sharing social related recommended newsletter subscribe signup login
search""".split())
#: Words beside them that only speak of layout: "sidebar-left" is as sure a mark as "sidebar", "has-sidebar" is not.
LAYOUT = frozenset("""area bar block body bottom box button buttons col column container fixed global group holder inner item items left
link links list main outer panel posts articles right row section site slot thread top unit wrap wrapper""".split())
#: Smoothing over neighbouring lines, in lines.
SIGMA = 1.0
#: Lines beside the content that belong to it.
BESIDE = frozenset("h1 h2 h3 h4 h5 h6 p".split())
#: A title belongs to the content if it begins at most so many lines before it, with a byline or date between.
TITLE_LINES = 4

_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_SPACES = re.compile(r"\s+")
#: Elements whose own names mark nothing.
_UNMARKED = frozenset("html body main article h1 h2 h3 h4 h5 h6".split())
#: Elements that the start of another one ends, as their own end tags may be left out. A block also ends an open p.
_ENDED_BY = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "td": ("td", "th"), "th": ("td", "th"), "tr": ("tr",)}
_ENDED_BY |= dict.fromkeys(("tbody", "thead", "tfoot"), ("tbody", "thead", "tfoot", "tr"))
#: Elements that a missing end tag of a p, and the end tags of list items, cells and others, don't reach out of.
_KEEP_P = ("td", "th", "button", "object", "select", "template", "noscript", "svg", "math", "canvas", "audio", "video")
_BOUNDS = dict.fromkeys(("td", "th", "tr", "tbody", "thead", "tfoot"), ("table",)) | {"table": ()}
_BOUNDS |= dict.fromkeys(("li", "dt", "dd"), ("ul", "ol", "menu", "dl", "section", "article", "td", "th"))


def main_text(html: Column) -> Column:
    """The main text of a page: its blocks in page order, one per line, with
    character references decoded and white space in a block as one space.

    Nothing inside the chosen section is cut or dropped but hidden parts, those
    named in `DROPPED` and those marked by `MARKS`. A marked part stays if it
    holds an article, the main element or most of the dense text, and if the
    mark is only part of a name, also with any dense text or the title. A form
    counts as marked. A null page, or one without text, gives an empty string.
    Broken markup is read as far as it goes.
    """

    def extract(pages: pa.Array) -> pa.Array:
        parts = slices([pa.RecordBatch.from_arrays([pages], ["html"])], "html")
        return pa.array([extract_text(page or "") for part in parts for page in part.column("html").to_pylist()], pa.string())

    return F.arrow_udf(extract, "string")(html)


def extract_text(html: str) -> str:
    page = _Lines()
    page.feed(html)
    page.close()
    page.end_line()
    lines = _without_marked(page) if page.sure else [line[:4] for line in page.lines]
    if not lines:
        return ""
    dense = np.flatnonzero(_dense(lines))
    # The innermost section with all of the dense text; an article is not divided further.
    common = set(lines[dense[0]][2]).intersection(*(lines[i][2] for i in dense))
    section = next((i for i in sorted(common) if page.sections[i] in ("article", "main")), max(common))
    inside = dense if page.sections[section] in ("html", "body") else [i for i, line in enumerate(lines) if section in line[2]]
    first, last = inside[0], inside[-1]
    kinds = [kind for *_, kind in lines]
    while first and (kinds[first - 1] in BESIDE or "h1" in kinds[max(first - TITLE_LINES, 0) : first]):
        first -= 1
    while last + 1 < len(lines) and kinds[last + 1] in BESIDE:
        last += 1
    return "\n".join(text for text, *_ in lines[first : last + 1])


def _without_marked(page: _Lines) -> list[tuple[str, int, tuple[int, ...], str]]:
    """The lines without the marked parts whose text density doesn't speak
    against the mark."""
    weight = [0] * len(page.sure)
    total = 0
    for (text, _, _, _, pieces), chosen in zip(page.lines, _dense(page.lines, smoothed=False) if page.lines else ()):
        if chosen:
            total += len(text)
            for piece, marks in pieces:
                for part in marks:
                    weight[part] += len(_clean(piece))
    dropped = {i for i, sure in enumerate(page.sure) if i not in page.content and 2 * weight[i] <= total and (sure or not weight[i])}
    lines, before = [], 0
    for text, tags, path, kind, pieces in page.lines:
        before += tags
        if any(marks for _, marks in pieces):
            text = _clean("".join(piece for piece, marks in pieces if dropped.isdisjoint(marks)))
        if text:
            lines.append((text, before, path, kind))
            before = 0
    return lines


def _clean(text: str) -> str:
    return _SPACES.sub(" ", text).strip()


def _dense(lines: list[tuple], smoothed: bool = True) -> np.ndarray:
    """Whether each line belongs to the denser of two clusters of text-to-tag
    ratios, smoothed over neighbouring lines or each line's own."""
    chars, tags = (np.array(x, float) for x in zip(*((len(text), tags) for text, tags, *_ in lines)))
    reach = np.arange(-3, 4)
    kernel = np.exp(-(reach**2) / (2 * SIGMA**2))
    ratio = np.log1p(chars / np.maximum(tags, 1))
    smooth = np.convolve(ratio, kernel, "full")[3:-3] / np.convolve(np.ones(len(ratio)), kernel, "full")[3:-3] if smoothed else ratio
    cut = (smooth.min() + smooth.max()) / 2
    for _ in range(10):
        low, high = smooth[smooth < cut], smooth[smooth >= cut]
        if not len(low) or not len(high):
            break
        cut = (low.mean() + high.mean()) / 2
    return smooth >= min(cut, smooth.max())


@lru_cache(1 << 12)
def _mark(names: str) -> int:
    """2 if one of the names is a mark, 1 if a mark is only part of one."""
    words = [set(re.findall("[a-z]+", name)) for name in names.lower().split()]
    return max((2 if w <= MARKS | LAYOUT else 1 for w in words if not MARKS.isdisjoint(w)), default=0)


class _Lines(HTMLParser):
    """Collects lines of text: text, tags in and before it, enclosing sections,
    innermost block, and its pieces with the marked parts around each."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, int, tuple[int, ...], str, list[tuple[str, tuple[int, ...]]]]] = []
        self.sections = ["html"]
        self.path = (0,)
        self.sure: list[bool] = []  # of each marked part, whether a whole name marks it
        self.content: set[int] = set()  # marked parts that hold content for certain
        self.marks: tuple[int, ...] = ()
        # Element, and outside it: path, marked parts, whether text was dropped.
        self.open: list[tuple[str, tuple[int, ...], tuple[int, ...], bool]] = []
        self.places: defaultdict[str, list[int]] = defaultdict(list)  # where the elements of a name are in `open`
        self.dropping = False
        self.text: list[str] = []
        self.pieces: list[tuple[str, tuple[int, ...]]] = []
        self.tags = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.tags += 1
        if self.places["head"] and tag not in IN_HEAD and not self.places["noscript"]:
            self._end(("head",), ())
        if tag in BLOCKS:
            self.end_line()
        elif tag in ("br", "td", "th"):
            self.text.append(" ")
        if tag in BLOCKS and tag != "option":
            self._end(("p",), _KEEP_P)
        if tag in _ENDED_BY:
            self._end(_ENDED_BY[tag], _BOUNDS[tag])
        if tag in _VOID:
            return
        hidden, mark = self._judge(tag, attrs) if attrs and not self.dropping else (False, 0)
        if tag == "form":  # some sites put the whole page into one
            mark = 2
        # Inline elements matter only if they are marked, or to tell the end tags of a marked one and of those in it apart.
        if not (tag in BLOCKS or tag in SECTIONS or tag in DROPPED or self.places[tag] or hidden or mark):
            return
        self.places[tag].append(len(self.open))
        self.open.append((tag, self.path, self.marks, self.dropping))
        if self.dropping:
            return
        inside = any(self.sections[i] in ("article", "main") for i in self.path)
        self.dropping = tag in DROPPED or tag == "header" and not inside or hidden
        if self.dropping:
            return
        if tag == "main" or tag == "article" and mark < 2:  # comments and teasers can be articles too
            self.content.update(self.marks)
        elif tag == "h1":
            self.content.update(part for part in self.marks if not self.sure[part])
        if mark and tag not in _UNMARKED:
            self._end_piece()
            self.marks += (len(self.sure),)
            self.sure.append(mark == 2)
        if tag in SECTIONS:
            self.path += (len(self.sections),)
            self.sections.append(tag)

    def handle_endtag(self, tag: str) -> None:
        self.tags += 1
        if tag in BLOCKS:
            self.end_line()
        self._end((tag,), _BOUNDS.get(tag, ("td", "th")))

    def _end(self, tags: tuple[str, ...], bounds: tuple[str, ...]) -> None:
        """End the outermost of these elements, and all in it, that is open
        inside the innermost of `bounds`."""
        if not any(self.places[tag] for tag in tags):
            return
        bound = max((self.places[tag][-1] for tag in bounds if tag not in tags and self.places[tag]), default=-1)
        place = min((self.places[tag][-1] for tag in tags if self.places[tag] and self.places[tag][-1] > bound), default=None)
        if place is not None:
            if self.marks != self.open[place][2]:
                self._end_piece()
            _, self.path, self.marks, self.dropping = self.open[place]
            for tag, *_ in self.open[place:]:
                self.places[tag].pop()
            del self.open[place:]

    def handle_data(self, data: str) -> None:
        if not self.dropping:
            self.text.append(data)

    def _end_piece(self) -> None:
        if self.text:
            self.pieces.append(("".join(self.text), self.marks))
            self.text = []

    def end_line(self) -> None:
        self._end_piece()
        text = _clean("".join(piece for piece, _ in self.pieces))
        if text:
            kind = next((tag for tag, *_ in reversed(self.open) if tag in BLOCKS), "")
            self.lines.append((text, self.tags, self.path, kind, self.pieces))
            self.tags = 0
        self.pieces = []

    @staticmethod
    def _judge(tag: str, attrs: list[tuple[str, str | None]]) -> tuple[bool, int]:
        """Whether an element is hidden, and how surely it is marked."""
        hidden, mark = False, 0
        for name, value in attrs:
            if name == "hidden" or name == "aria-hidden" and value == "true":
                hidden = tag not in ("html", "body", "main", "article", "h1")
            elif name in ("class", "role") and value:
                mark = max(mark, _mark(value))
            elif name == "id" and value and tag != "section" and _mark(value) == 2:  # other ids are often made from titles
                mark = 2
        return hidden, mark
