"""Main text of web pages by text density.

A streaming parse cuts a page into lines, one per block element, with their text
length and tag count. Text-to-tag ratios, smoothed by a Gaussian along the page,
are split into two clusters at a threshold; the dense lines mark the content
region. Lines of page furniture (menus, forms, adverts, comments and the like,
told by element or class name) never count. Some names say little: within an
article, ``share`` may name buttons or a paragraph on share prices. There the
line's own density decides. Within the region found every remaining line is
kept, however short.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

BLOCKS = set(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hgroup hr html li main menu nav ol p pre section summary table tbody td tfoot th thead title tr ul".split()
)
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose text is never content.
SKIPPED = set("aside button dialog footer form head iframe menu nav noscript object option script select style svg template textarea title".split())
#: Elements that hold the main text of a page by definition.
MAIN = {"article", "main"}
ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "dialog", "alert", "menu", "menubar", "form"}
#: Words in class names and ids that mark page furniture.
FURNITURE = set(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer gdpr masthead menu "
    "modal nav navbar navigation newsletter notice notices pagination popup promo promoted related share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
#: Names among these that content may have too, as in ``related-work`` or ``share-price``.
DOUBTFUL = set("banner menu related share sharing social toolbar widget".split())
#: An unclosed paragraph or list item ends where the next begins.
CLOSED_BY = {"p": BLOCKS, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "option": {"option"}}


class Lines(HTMLParser):
    """Collects [text parts, tags, main-element number, doubtful] per line outside page furniture."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[list] = [[[], 0, 0, False]]
        self.open: list[tuple[str, bool, int, bool]] = []
        self.mains = 0

    def state(self) -> tuple[bool, int, bool]:
        return self.open[-1][1:] if self.open else (False, 0, False)

    def cut(self) -> None:
        self.lines.append([[], 0, *self.state()[1:]])

    def furniture(self, tag: str, attrs) -> bool:
        if tag in SKIPPED:
            return True
        if tag in MAIN or tag in ("html", "body"):
            return any(k in ("class", "id") and {"comment", "comments"} & set(words_in(v)) for k, v in attrs) and tag == "article"
        if tag == "header":
            return not self.state()[1]
        for key, value in attrs:
            if key == "role" and (value or "").lower() in ROLES or key == "hidden" or key == "aria-hidden" and value == "true":
                return True
            if key in ("class", "id") and (FURNITURE - DOUBTFUL if self.state()[1] else FURNITURE) & set(words_in(value)):
                return True
        return False

    def doubtful(self, attrs) -> bool:
        return any(key in ("class", "id") and DOUBTFUL & set(words_in(value)) for key, value in attrs)

    def handle_starttag(self, tag, attrs):
        while self.open and tag in CLOSED_BY.get(self.open[-1][0], ()):
            self.open.pop()
        skipped, main, doubtful = self.state()
        if tag == "br":
            self.lines[-1][0].append(" ")
        if tag not in VOID:
            skipped = skipped or self.furniture(tag, attrs)
            if tag in MAIN and not skipped and not main:
                self.mains += 1
                main = self.mains
            self.open.append((tag, skipped, main, doubtful or tag not in MAIN and self.doubtful(attrs)))
        if tag in BLOCKS:
            self.cut()
        self.lines[-1][1] += 1

    def handle_endtag(self, tag):
        # A closing tag ends what was left open inside it, but a stray inline one doesn't reach past its block.
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at][0] == tag:
                del self.open[at:]
                break
            if tag not in BLOCKS and self.open[at][0] in BLOCKS:
                break
        if tag in BLOCKS:
            self.cut()

    def handle_data(self, data):
        if not self.state()[0]:
            self.lines[-1][0].append(data)


def words_in(value: str | None) -> list[str]:
    """Words of a class name or id: ``siteNav-main ad_2`` has site, nav, main, ad."""
    return re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", value or "").lower())


def smooth(ratios: np.ndarray, sigma: float) -> np.ndarray:
    reach = int(3 * sigma)
    kernel = np.exp(-0.5 * (np.arange(-reach, reach + 1) / sigma) ** 2)
    return np.convolve(np.pad(ratios, reach, mode="edge"), kernel / kernel.sum(), mode="valid")


def least_dense(ratios: np.ndarray) -> float:
    """Where the upper of two clusters begins, split where the mean of the cluster means settles."""
    if ratios.max() <= 3 * ratios.min():
        return ratios.min()
    cut = ratios.mean()
    for _ in range(50):
        new = (ratios[ratios >= cut].mean() + ratios[ratios < cut].mean()) / 2 if (ratios < cut).any() else cut
        if abs(new - cut) < 1e-9:
            break
        cut = new
    # The lower quartile of the way keeps moderately dense lines, such as short paragraphs, with the content.
    return ratios.min() + (cut - ratios.min()) / 4


def main_text(html: str | None, sigma: float = 1.0) -> str:
    """The page's main text: blocks with single spaces, joined by blank lines; empty if there is none.

    Elements that declare the main text settle the region as long as they are
    dense; on pages without them it runs from the first dense line to the last.
    """
    parser = Lines()
    parser.feed(html or "")
    parser.close()
    found = [(" ".join("".join(parts).split()), tags, main, doubtful) for parts, tags, main, doubtful in parser.lines]
    found = [f for f in found if f[0]]
    if not found:
        return ""
    ratios = np.array([len(text) / max(1, tags) for text, tags, _, _ in found], float)
    smoothed = smooth(ratios, sigma)
    least = least_dense(smoothed)
    mains = {main for (_, _, main, _), ratio in zip(found, smoothed, strict=True) if ratio >= least and main}
    if mains:
        return "\n\n".join(text for (text, _, main, doubtful), ratio in zip(found, ratios) if main in mains and (ratio >= least or not doubtful))
    at = np.flatnonzero(smoothed >= least)
    return "\n\n".join(text for text, _, _, _ in found[at[0] : at[-1] + 1])


def main_text_column(html):
    """Column expression: ``main_text`` of every page; null and text-free pages give an empty string."""

    @F.pandas_udf("string")
    def of(pages: pd.Series) -> pd.Series:
        return pd.Series([main_text(p) for p in pages], dtype=object)

    return of(html)
