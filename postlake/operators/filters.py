"""Capture filters: keywords, boxes and languages, for one spec or many.

A spec is ``(terms, boxes, languages, size)``.  For one spec the filter is
a single boolean ``Column`` usable on batch or streaming frames.  For many
specs at once (``match_specs``) posts are joined to the specs' terms on
their text tokens and to the specs' boxes on coarse grid cells, so the
feed is read once whatever the number of specs and no post is paired with
a box it cannot touch.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlake.functions import geo
from postlake.functions.text import (TOKEN_REGEX, is_single_token, normalise_term, normalise_term_col,
                                     split_terms, split_terms_col, text_tokens)
from postlake.session import broadcast_if_small

DEFAULT_LANGUAGES = ("en",)
DEFAULT_SIZE = 100


@dataclass
class CaptureSpec:
    """Filter arguments of one capture.  ``languages=None`` means English only."""

    terms: list[str] = field(default_factory=list)
    boxes: list[tuple[float, float, float, float]] = field(default_factory=list)
    languages: list[str] | None = None
    size: int | None = None

    @classmethod
    def from_row(cls, row) -> "CaptureSpec":
        boxes = [(b["west"], b["south"], b["east"], b["north"]) for b in (row["boxes"] or []) if b is not None]
        return cls(terms=split_terms(row["terms"]), boxes=boxes,
                   languages=list(row["languages"]) if row["languages"] is not None else None,
                   size=row["size"])

    @property
    def norm_terms(self) -> list[str]:
        return sorted({normalise_term(t) for t in self.terms})

    @property
    def effective_languages(self) -> list[str]:
        return list(DEFAULT_LANGUAGES) if self.languages is None else list(self.languages)

    @property
    def effective_size(self) -> int:
        return DEFAULT_SIZE if self.size is None else int(self.size)

    def problems(self) -> list[str]:
        out = set()
        if not self.terms and not self.boxes:
            out.add("no_filter")
        if any(not is_single_token(t) for t in self.norm_terms):
            out.add("bad_term")
        for w, s, e, n in self.boxes:
            if None in (w, s, e, n) or not (-180 <= w <= e <= 180 and -90 <= s <= n <= 90):
                out.add("bad_box")
        if self.effective_size < 1:
            out.add("bad_size")
        return sorted(out)

    def validate(self) -> None:
        probs = self.problems()
        if probs:
            raise ValueError(f"invalid capture spec: {', '.join(probs)}")


# -- single-spec filters -------------------------------------------------------

def keyword_match(text: Column, terms: list[str]) -> Column:
    """Some term is a whole token of the text, case ignored; null text never matches."""
    norm = sorted({normalise_term(t) for t in terms if t})
    if not norm:
        return F.lit(False)
    return F.coalesce(F.arrays_overlap(text_tokens(text), F.array(*[F.lit(t) for t in norm])), F.lit(False))


def box_match(coords: Column, place: Column, boxes) -> Column:
    """Inside any box: by the point when present, else by place-rectangle overlap."""
    cond = F.lit(False)
    for w, s, e, n in boxes:
        cond = cond | geo.located_in(coords, place, F.lit(w), F.lit(s), F.lit(e), F.lit(n))
    return cond


def language_match(lang: Column, languages) -> Column:
    """Tag listed exactly; null tags never match (the predicate is null, so
    ``where`` drops the row, and the scan can take it as a pushed filter)."""
    langs = list(DEFAULT_LANGUAGES) if languages is None else list(languages)
    if not langs:
        return F.lit(False)
    return lang.isin(*langs)


def spec_condition(spec: CaptureSpec, text: Column, coords: Column, place: Column, lang: Column) -> Column:
    """(keyword or box) and language.  A spec with neither terms nor boxes is refused."""
    if not spec.terms and not spec.boxes:
        raise ValueError("a capture spec needs terms or boxes")
    where = keyword_match(text, spec.terms) | box_match(coords, place, spec.boxes)
    return where & language_match(lang, spec.languages)


def filter_keywords(df: DataFrame, terms: list[str], text_col: str = "text") -> DataFrame:
    if not [t for t in terms if t]:
        raise ValueError("no keywords given")
    return df.where(keyword_match(F.col(text_col), terms))


def filter_locations(df: DataFrame, boxes) -> DataFrame:
    return df.where(box_match(F.col("coordinates"), F.col("place"), boxes))


def filter_languages(df: DataFrame, languages=DEFAULT_LANGUAGES) -> DataFrame:
    return df.where(language_match(F.col("lang"), languages))


def filter_feed(df: DataFrame, spec: CaptureSpec) -> DataFrame:
    return df.where(spec_condition(spec, F.col("text"), F.col("coordinates"), F.col("place"), F.col("lang")))


# -- spec tables ---------------------------------------------------------------

def check_specs(specs: DataFrame) -> DataFrame:
    """Add ``norm_terms``, ``valid`` and sorted ``problems`` to a capture-spec table."""
    raw_terms = split_terms_col(F.coalesce(F.col("terms"), F.lit("")))
    norm = F.transform(raw_terms, normalise_term_col)
    has_terms = F.size(raw_terms) > 0
    has_boxes = F.coalesce(F.size(F.col("boxes")) > 0, F.lit(False))
    bad_term = F.coalesce(F.exists(norm, lambda t: ~t.rlike(TOKEN_REGEX)), F.lit(False))
    bad_box = F.coalesce(F.exists(F.col("boxes"), lambda b: ~geo.box_is_valid(b)), F.lit(False))
    bad_size = F.coalesce(F.col("size"), F.lit(DEFAULT_SIZE)) < 1
    no_filter = ~has_terms & ~has_boxes
    problems = F.array_compact(F.array(
        F.when(bad_box, F.lit("bad_box")), F.when(bad_size, F.lit("bad_size")),
        F.when(bad_term, F.lit("bad_term")), F.when(no_filter, F.lit("no_filter"))))
    return (specs.withColumn("norm_terms", F.array_distinct(norm))
            .withColumn("problems", problems)
            .withColumn("valid", F.size("problems") == 0))


def valid_specs(specs: DataFrame) -> DataFrame:
    return (check_specs(specs).where("valid")
            .withColumn("eff_languages", F.coalesce(F.col("languages"), F.array(*[F.lit(x) for x in DEFAULT_LANGUAGES])))
            .withColumn("eff_size", F.coalesce(F.col("size"), F.lit(DEFAULT_SIZE))))


def spec_terms(specs: DataFrame) -> DataFrame:
    """(spec_id, term) for every normalised term of every spec."""
    return specs.select("spec_id", F.explode("norm_terms").alias("term")).distinct()


def spec_boxes(specs: DataFrame, only_valid_boxes: bool = True) -> DataFrame:
    """(spec_id, box_no, west, south, east, north); box_no is 1-based array order."""
    b = specs.select("spec_id", F.posexplode("boxes").alias("pos", "box"))
    b = b.select("spec_id", (F.col("pos") + 1).cast("int").alias("box_no"),
                 *[F.col("box")[c].alias(c) for c in ("west", "south", "east", "north")])
    if only_valid_boxes:
        b = b.where(geo.box_is_valid(F.struct("west", "south", "east", "north")))
    return b


def box_cells(boxes: DataFrame) -> DataFrame:
    """Boxes exploded to the grid cells they cover (bounded by the globe's cell count)."""
    return boxes.withColumn("cell", F.explode(geo.cells_of_rect(F.col("west"), F.col("south"),
                                                                F.col("east"), F.col("north"))))


def posts_in_boxes(posts: DataFrame, boxes: DataFrame, key: str, carry: tuple[str, ...] = ()) -> DataFrame:
    """(key, spec_id, box_no) for every post inside every box, via a cell equi-join.

    ``posts`` needs ``key``, ``coordinates`` and ``place``.  The small box
    side is broadcast after a size check; the exact containment test runs
    only on candidate pairs that share a cell.
    """
    cells = broadcast_if_small(box_cells(boxes))
    probe = posts.select(key, *carry, "coordinates", "place",
                         F.explode(geo.post_cells(F.col("coordinates"), F.col("place"))).alias("cell"))
    j = probe.join(cells, ["cell"])
    hit = geo.located_in(F.col("coordinates"), F.col("place"), F.col("west"), F.col("south"), F.col("east"), F.col("north"))
    return j.where(hit).select(key, *carry, "spec_id", "box_no").distinct()


def match_any_language(posts: DataFrame, specs: DataFrame, key: str) -> DataFrame:
    """(key, lang, spec_id) for every post that has a spec's keyword or lies in one
    of its boxes, whatever its language; rows can repeat.

    ``posts`` needs ``key``, ``text``, ``coordinates``, ``place`` and ``lang``;
    ``specs`` is the output of ``valid_specs``.  Each post is read once: its
    text tokens and grid cells become probe keys (``t:<token>``,
    ``c:<x>,<y>``) joined in one equi-join with the specs' terms and box
    cells; box candidates then get the exact containment test.
    """
    def cell_key(cell):
        return F.concat(F.lit("c:"), cell["cx"].cast("string"), F.lit(","), cell["cy"].cast("string"))

    term_keys = spec_terms(specs).select("spec_id", F.concat(F.lit("t:"), "term").alias("k"),
                                         *[F.lit(None).cast("double").alias(c) for c in ("west", "south", "east", "north")])
    box_keys = box_cells(spec_boxes(specs)).select("spec_id", cell_key(F.col("cell")).alias("k"),
                                                   "west", "south", "east", "north")
    keys = broadcast_if_small(term_keys.unionByName(box_keys))
    probe_keys = F.concat(
        F.coalesce(F.transform(text_tokens(F.col("text")), lambda t: F.concat(F.lit("t:"), t)), F.array()),
        F.coalesce(F.transform(geo.post_cells(F.col("coordinates"), F.col("place")), cell_key), F.array()))
    probe = posts.select(key, "lang", "coordinates", "place", F.explode(probe_keys).alias("k"))
    j = probe.join(keys, ["k"])
    is_box = F.col("k").startswith("c:")
    inside = geo.located_in(F.col("coordinates"), F.col("place"), F.col("west"), F.col("south"),
                            F.col("east"), F.col("north"))
    return j.where(~is_box | inside).select(key, "lang", "spec_id")


def match_specs(posts: DataFrame, specs: DataFrame, key: str) -> DataFrame:
    """(key, spec_id) for every post that a spec matches: (keyword or box) and language."""
    hits = match_any_language(posts, specs, key)
    langs = broadcast_if_small(specs.select("spec_id", "eff_languages"))
    hits = hits.join(langs, ["spec_id"]).where(F.coalesce(F.array_contains("eff_languages", F.col("lang")), F.lit(False)))
    return hits.select(key, "spec_id").distinct()
