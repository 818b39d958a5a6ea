"""Find benchmark items in documents, small edits included.

An item with an error budget of k edits is cut into k + 1 pieces. Any passage within k edits
of it holds at least one piece unchanged, so an Aho-Corasick search for all pieces misses
none; each hit is then verified with Myers' bit-parallel edit distance around it. Texts are
compared in lower case with everything but letters and digits read as one space.

Items shorter than ``MIN_CHARS`` after that may hold no edits and must be whole words in the
text; scripts that put no spaces between words have no such borders. The benchmark is searched
in blocks of bounded size, so that neither Spark's driver nor a task ever holds more than one.
Each block after the first one costs another pass over the documents.

Null and empty texts, and items without letters or digits, hold and match nothing. Items without
an id are searched like all others and reported with a null id. Texts of any length are searched
whole. Repeated rows get equal results, and an empty table on either side gives no leaks. Columns
of the documents pass through unchanged, but for one named ``_leaks``, which is replaced.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.workspace import stored

MIN_CHARS = 30
CHARS_PER_EDIT = 20
BLOCK_CHARS = 4_000_000
WORD = re.compile(r"[^\W_]+")
# Scripts without spaces between words: Thai, Lao, Tibetan, Burmese, Khmer, Japanese, Chinese.
UNSPACED = re.compile("[\u0e00-\u0fff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff]")


def normalised(text: str | None) -> str:
    """Lower-case words parted by single spaces."""
    return " ".join(WORD.findall(text.lower())) if text else ""


def nearest(pattern: str, masks: dict[str, int], text: str) -> int:
    """Fewest edits between ``pattern`` and any part of ``text`` (Myers, 1999)."""
    size = len(pattern)
    full, top = (1 << size) - 1, 1 << (size - 1)
    more, less, edits, best = full, 0, size, size
    for char in text:
        equal = masks.get(char, 0)
        across = (((equal & more) + more) ^ more) | equal
        up, down = less | (full & ~(across | more)), more & across
        edits += bool(up & top) - bool(down & top)
        best = min(best, edits)
        up, down = (up << 1) & full, (down << 1) & full
        more, less = down | (full & ~(equal | less | up)), up & (equal | less)
    return best


def budget_of(item: str) -> int:
    """Edits that a normalised item may hold."""
    return len(item) // CHARS_PER_EDIT if len(item) >= MIN_CHARS else 0


def at_borders(item: str, text: str, start: int) -> bool:
    """Whether ``item``, found at ``start``, begins and ends where a word may."""
    end = start + len(item)
    return ((start == 0 or text[start - 1] == " " or bool(UNSPACED.match(item[0])))
            and (end == len(text) or text[end] == " " or bool(UNSPACED.match(item[-1]))))


def searcher(items: list[tuple[int | None, str]]) -> Callable[[str], dict[int | None, int]]:
    """A function from a normalised text to the items in it, each with its fewest edits."""
    pieces: dict[str, list[tuple[int, int]]] = {}
    for number, (_, item) in enumerate(items):
        count = budget_of(item) + 1
        bounds = [len(item) * i // count for i in range(count + 1)]
        for start, end in zip(bounds, bounds[1:]):
            pieces.setdefault(item[start:end], []).append((number, start))
    if not pieces:
        return lambda text: {}
    automaton = ahocorasick.Automaton()
    for piece, places in pieces.items():
        automaton.add_word(piece, (len(piece), places))
    automaton.make_automaton()
    masks: dict[int, dict[str, int]] = {}

    def masks_of(number: int) -> dict[str, int]:
        if number not in masks:
            masks[number] = {}
            for place, char in enumerate(items[number][1]):
                masks[number][char] = masks[number].get(char, 0) | 1 << place
        return masks[number]

    def search(text: str) -> dict[int | None, int]:
        found: dict[int | None, int] = {}
        tried: dict[int, int] = {}
        for last, (size, places) in automaton.iter(text):
            for number, offset in places:
                item_id, item = items[number]
                budget = budget_of(item)
                start = last + 1 - size - offset
                if len(item) < MIN_CHARS:
                    if at_borders(item, text, start):
                        found[item_id] = 0
                    continue
                # Hits that place the item within ``budget`` of a tried place share its window.
                if found.get(item_id) == 0 or abs(start - tried.get(number, -len(text) - len(item))) <= budget:
                    continue
                tried[number] = start
                window = text[max(0, start - 2 * budget): start + len(item) + 2 * budget]
                edits = 0 if item in window else nearest(item, masks_of(number), window)
                if edits <= budget:
                    found[item_id] = min(edits, found.get(item_id, edits))
        return found

    return search


def _leaks(items: list[tuple[int | None, str]]) -> Callable[..., Column]:
    made = []  # built once in each Python worker's task, from the items sent with it

    @F.pandas_udf("array<struct<item_id:long,edits:int>>")
    def leaks(texts: pd.Series) -> pd.Series:
        if not made:
            made.append(searcher(items))
        return pd.Series([
            [{"item_id": i, "edits": e} for i, e in sorted(made[0](normalised(t)).items(), key=lambda x: (x[0] is None, x))] for t in texts
        ], dtype=object)

    return leaks.asNondeterministic()  # so that a filter on the result doesn't search twice


def with_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` with ``_leaks``: the items (item_id, text of ``benchmark``) that each text holds."""
    items = benchmark.where(F.col("text").isNotNull()).select("item_id", "text").distinct()
    blocks = 1 + (items.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_CHARS
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    for number in range(blocks):
        known = [(r.item_id, normalised(r.text)) for r in items.where(block == number).collect()]
        found = _leaks([x for x in known if x[1]])("text")
        # Stored between two blocks, so that no plan holds several of them.
        docs = stored(docs, "leaks").withColumn("_leaks", F.concat("_leaks", found)) if number else docs.withColumn("_leaks", found)
    return docs
