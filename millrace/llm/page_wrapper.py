"""Main text of web pages by wrapper induction.

Pages of one host are aligned by simple tree matching: two trees match where their labels agree,
and the children of matched elements are paired in order so that most elements match. The pages of
a host fold into one template in this way. Texts that a place of the template shows on every page
belong to the template; places whose text varies are content. The article is the part of the
template that holds most of the varying text, and a page's main text is what it shows there.
"""

from __future__ import annotations

import json
import zlib

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import work_dir
from .html_blocks import Element, parse
from .words import slices, text_column

LEAST_PAGES = 5
RARE_SHARE = 0.02


class Place:
    """A place in the page layout, taken by one element or a row of like elements."""

    __slots__ = ("label", "pages", "mass", "constant", "varies", "kids", "elements")

    def __init__(self, label: str, pages: int = 1, mass: int = 0,
                 constant: set[int] | None = None, varies: bool = False,
                 kids: list["Place"] | None = None):
        self.label, self.pages, self.mass = label, pages, mass
        self.constant = set() if constant is None else constant  # texts shown on every page
        self.varies = varies
        self.kids = [] if kids is None else kids
        self.elements: list[Element] = []

    def pack(self) -> list:
        return [self.label, self.pages, self.mass, sorted(self.constant), self.varies,
                [kid.pack() for kid in self.kids]]

    @classmethod
    def unpack(cls, packed: list) -> "Place":
        label, pages, mass, constant, varies, kids = packed
        return cls(label, pages, mass, set(constant), varies, [cls.unpack(kid) for kid in kids])


def text_key(text: str) -> int:
    data = " ".join(text.split()).encode()
    return len(data) << 32 | zlib.crc32(data)


def layout(elements: list[Element]) -> Place:
    """Layout of a page under like elements; neighbours with the same label share a place."""
    place = Place(elements[0].label)
    place.elements = elements
    groups: list[list[Element]] = []
    for element in elements:
        place.mass -= element.linked
        for part in element.parts:
            if isinstance(part, str):
                if part and not part.isspace():
                    place.constant.add(text_key(part))
                    place.mass += len(part)
            elif not part.off:
                if groups and groups[-1][0].label == part.label:
                    groups[-1].append(part)
                else:
                    groups.append([part])
    place.kids = [layout(group) for group in groups]
    place.mass = max(0, place.mass) + sum(kid.mass for kid in place.kids)
    return place


def match(a: Place, b: Place) -> tuple[int, list[tuple[int, int]]]:
    """Simple tree matching: most matched places under a and b, and the pairs of children."""
    if a.label != b.label:
        return 0, []
    rows, columns = len(a.kids), len(b.kids)
    if [x.label for x in a.kids] == [x.label for x in b.kids]:
        return 1 + sum(match(x, y)[0] for x, y in zip(a.kids, b.kids, strict=True)), \
            [(i, i) for i in range(rows)]
    best = [[0] * (columns + 1) for _ in range(rows + 1)]
    score = [[match(x, y)[0] if x.label == y.label else 0 for y in b.kids] for x in a.kids]
    for i in range(rows):
        for j in range(columns):
            best[i + 1][j + 1] = max(best[i][j + 1], best[i + 1][j], best[i][j] + score[i][j])
    pairs, i, j = [], rows, columns
    while i and j:
        if score[i - 1][j - 1] and best[i][j] == best[i - 1][j - 1] + score[i - 1][j - 1]:
            i, j = i - 1, j - 1
            pairs.append((i, j))
        elif best[i][j] == best[i - 1][j]:
            i -= 1
        else:
            j -= 1
    return 1 + best[rows][columns], pairs[::-1]


def fold(template: Place, page: Place) -> Place:
    """Add the layout of another page, or another template of the same host, to a template."""
    _, pairs = match(template, page)
    template.pages += page.pages
    template.mass += page.mass
    template.varies |= page.varies or template.constant != page.constant
    template.constant &= page.constant
    kids, i, j = [], 0, 0
    for x, y in [*pairs, (len(template.kids), len(page.kids))]:
        kids += template.kids[i:x] + page.kids[j:y]
        if x < len(template.kids) and y < len(page.kids):
            kids.append(fold(template.kids[x], page.kids[y]))
        i, j = x + 1, y + 1
    if template.pages >= 100:  # places on hardly any page say nothing about the host
        kids = [kid for kid in kids if kid.pages >= RARE_SHARE * template.pages]
    template.kids = kids
    for kid in kids:
        kid.elements = []
    return template


def article_place(root: Place) -> Place:
    """The place of the article: the largest article or main element, or else the innermost
    block that holds most of the text and has no heading beside it."""
    named, queue = [], [root]
    while queue:
        place = queue.pop()
        queue += place.kids
        if place.label.split(".")[0] in ("article", "main") and place.mass:
            named.append(place)
    if named:
        articles = [x for x in named if x.label.startswith("article")]
        most = max(named, key=lambda x: x.mass)
        return max((x for x in articles if 2 * x.mass >= most.mass), default=most,
                   key=lambda x: x.mass)
    place = root
    while True:
        inner = [kid for kid in place.kids if 2 * kid.mass > place.mass
                 and kid.label.split(".")[0] in ("html", "body", "div", "section", "table", "tbody",
                                                 "tr", "td", "center")]
        if not inner or any(kid.label[:2] in ("h1", "h2") for kid in place.kids):
            return place
        place = inner[0]


def _varies(place: Place) -> bool:
    return place.varies or any(map(_varies, place.kids))


def page_text(html: str, template: Place | None) -> str:
    """Main text of a page: its article's blocks without those that belong to the template."""
    page = layout([parse(html)])
    drop: dict[int, set[int]] = {}
    region = None
    if template is not None:
        wanted = article_place(template)
        learned = template.pages >= LEAST_PAGES and _varies(wanted)
        queue = [(template, page)]
        while queue:
            known, place = queue.pop()
            if known is wanted:
                region = place
            if learned and known.pages >= LEAST_PAGES and 2 * known.pages > template.pages:
                drop.update((id(element), known.constant) for element in place.elements)
            queue += [(known.kids[i], place.kids[j]) for i, j in match(known, place)[1]]
    if region is None or not region.mass:
        region = article_place(page)
    out: list[str] = []

    def collect(element: Element) -> None:
        constant = drop.get(id(element), ())
        for part in element.parts:
            if not isinstance(part, str):
                if not part.off:
                    out.append(" ")
                    collect(part)
                out.append(" " if part.tag != "span" else "")
            elif not constant or text_key(part) not in constant:
                out.append(part)

    for element in region.elements:
        out.append(" ")
        collect(element)
    return " ".join("".join(out).split())


def _dump(template: Place) -> bytes:
    return zlib.compress(json.dumps(template.pack()).encode())


def _load(packed: bytes | None) -> Place | None:
    return None if packed is None else Place.unpack(json.loads(zlib.decompress(packed)))


def host_templates(pages: DataFrame) -> DataFrame:
    """Template of each host (host, template) learned from all rows (host, html).

    Every task folds its own pages; the partial templates are merged in two steps, so that a
    host with many pages is not one task's work.
    """
    def learn(batches):
        found: dict[str, Place] = {}
        for batch in slices(batches, "html"):
            for host, html in zip(batch["host"].to_pylist(),
                                  text_column(batch["html"]).to_pylist(), strict=True):
                page = layout([parse(html)])
                found[host] = fold(found[host], page) if host in found else page
        yield pa.RecordBatch.from_arrays(
            [pa.array(found, pa.string()), pa.array(map(_dump, found.values()), pa.binary())],
            ["host", "template"])

    def merge(rows: pa.Table) -> pa.Table:
        packed = sorted(rows["template"].to_pylist())
        template = _load(packed[0])
        for other in packed[1:]:
            template = fold(template, _load(other))
        return pa.table({"host": rows["host"][:1].cast(pa.string()),
                         "template": pa.array([_dump(template)], pa.binary())})

    partial = pages.select("host", "html").mapInArrow(learn, "host string, template binary")
    some = partial.withColumn("part", F.pmod(F.xxhash64("template"), F.lit(32)))
    return some.groupBy("host", "part").applyInArrow(merge, "host string, template binary") \
        .groupBy("host").applyInArrow(merge, "host string, template binary")


def main_text(pages: DataFrame) -> DataFrame:
    """Rows (page_id, url, text) with the main text of each (page_id, url, html) row.

    NULL or empty html gives an empty text. Pages without a URL share the empty host. Nothing is
    dropped or cut off; repeated rows give repeated results.
    """
    pages = pages.select("page_id", "url", "html", F.coalesce(F.lower(F.regexp_extract(
        "url", r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//([^/?#]*)", 1)), F.lit("")).alias("host"))
    path = work_dir(pages.sparkSession, "templates")
    host_templates(pages).write.parquet(path)

    def extract(batches):
        known: dict[str, tuple[bytes, Place | None]] = {}
        for batch in slices(batches, "html"):
            texts = []
            for host, packed, html in zip(batch["host"].to_pylist(), batch["template"].to_pylist(),
                                          text_column(batch["html"]).to_pylist(), strict=True):
                if host not in known:
                    if len(known) > 1000:
                        known.clear()
                    known[host] = _load(packed)
                texts.append(page_text(html, known[host]))
            yield pa.RecordBatch.from_arrays(
                [batch["page_id"], batch["url"], pa.array(texts, pa.string())],
                ["page_id", "url", "text"])

    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.join(pages.sparkSession.read.parquet(path), "host", "left").select(
        "page_id", "url", "html", "host", "template").mapInArrow(
        extract, f"page_id {kind}, url string, text string")


def page_main_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text and its length in characters for every page."""
    return main_text(spark.read.parquet(f"{sf_dir}/pages.parquet")) \
        .withColumn("n_chars", F.length("text").cast("long"))
